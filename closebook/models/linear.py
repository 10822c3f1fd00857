"""Feature engineering helpers and the ML pipeline shared by the claim and policy models."""

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, greatest, least, lit

from closebook.session import create_local_df

# Categorical features are hashed into this many buckets, so none is dropped at any cardinality.
_NUM_HASH_FEATURES = 1 << 16


def categorical_feature(name: str, value: Column) -> Column:
    """Encode a categorical feature as a token like ``cause=theft``, or just its name if null."""
    return concat_ws("=", lit(name), value.cast("string"))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Replace null with 0, then clamp the value to the given bounds."""
    imputed = coalesce(value.cast("double"), lit(0.0))
    return least(greatest(imputed, lit(lower)), lit(upper))


def add_prior_examples(examples: DataFrame, numeric_cols: list[str]) -> DataFrame:
    """Add a ``weight`` column and two synthetic examples, labelled 0 and 1, with near-zero weight.

    They barely affect the fit, but allow training when the data is empty or has only one label.
    """
    weighted_df = examples.select(
        "label", lit(1.0).alias("weight"), "traits", *numeric_cols
    )
    prior_rows = [
        (label, 1e-6, [f"blank{label}"], *[0.0] * len(numeric_cols))
        for label in (0.0, 1.0)
    ]
    return weighted_df.unionByName(
        create_local_df(examples.sparkSession, prior_rows, weighted_df.schema)
    )


def build_linear_pipeline(numeric_cols: list[str], estimator: Estimator) -> Pipeline:
    """Build a linear model pipeline over numeric columns and the categorical ``traits`` array.

    Hashed features with zero variance carry no signal and are dropped before fitting.
    """
    return Pipeline(
        stages=[
            HashingTF(
                inputCol="traits",
                outputCol="hashed",
                binary=True,
                numFeatures=_NUM_HASH_FEATURES,
            ),
            VarianceThresholdSelector(featuresCol="hashed", outputCol="trait_flags"),
            VectorAssembler(
                inputCols=[*numeric_cols, "trait_flags"], outputCol="features"
            ),
            estimator,
        ]
    )
