"""Predict the early cancellation risk of a new policy term from features known at its start."""

from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    lit,
    log,
    try_divide,
    when,
)

from closebook.functions.money import safe_divide
from closebook.models.linear import (
    clamp,
    build_linear_pipeline,
    categorical_feature,
    add_prior_examples,
)
from closebook.models.store import ModelStore
from closebook.operators.ordered import scan_large_groups, sum_before
from closebook.sources.tables import load_table
from closebook.storage.scratch import output_folder

EARLY_CANCELLATION_DAYS = 90

_NUMERIC_FEATURES = ["score", "exposure", "price"]
_TYPICAL_SCORE = 70
_TYPICAL_DAILY_PREMIUM = 6


class FeatureLimits(NamedTuple):
    """Plausible ranges for the numeric features, so that data entry errors cannot skew the fit.

    Out-of-range values are clamped; no term is dropped. ``log_price`` is the log of the ratio of
    the daily premium to the typical daily premium.
    """

    term_days: tuple[float, float] = (28, EARLY_CANCELLATION_DAYS)
    log_price: tuple[float, float] = (-2, 2)


def build_term_features(
    policies: DataFrame, limits: FeatureLimits = FeatureLimits()
) -> DataFrame:
    """Build each term's features as of its start date, along with the ``cancelled_early`` label."""
    score = col("driving_score")
    valid_score = when(score.between(0, 100), score)
    # A short term is exposed to only part of the early cancellation window.
    term_days = coalesce(
        datediff("term_end", "term_start"), lit(EARLY_CANCELLATION_DAYS)
    )
    price_ratio = safe_divide(
        col("premium") / _TYPICAL_DAILY_PREMIUM, datediff("term_end", "term_start")
    )
    cancelled_early = datediff("cancelled_on", "term_start") < EARLY_CANCELLATION_DAYS
    categorical_features = array(
        categorical_feature("autopay", col("autopay")),
        categorical_feature("renewal", col("prior_policy_id").isNotNull()),
        categorical_feature("scored", valid_score.isNotNull()),
    )
    return policies.filter(col("term_start").isNotNull()).select(
        "policy_id",
        "term_start",
        coalesce(cancelled_early, lit(False)).alias("cancelled_early"),
        categorical_features.alias("traits"),
        coalesce(valid_score - _TYPICAL_SCORE, lit(0.0)).alias("score"),
        log(clamp(term_days, *limits.term_days) / EARLY_CANCELLATION_DAYS).alias(
            "exposure"
        ),
        clamp(log(price_ratio), *limits.log_price).alias("price"),
    )


def score_terms(features_df: DataFrame, store: ModelStore) -> DataFrame:
    """Add ``risk``, the early cancellation probability predicted by the saved model."""
    scored_df = store.load().transform(features_df)
    return scored_df.select(
        *features_df.columns, vector_to_array("probability")[1].alias("risk")
    )


def evaluate_scores(scored_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC (ties count half), mean risk and observed cancellation rate."""
    positives = col("lost")
    negatives = col("kept")
    counts_df = scored_df.groupBy("risk").agg(
        count_if("cancelled_early").alias("lost"),
        count_if(~col("cancelled_early")).alias("kept"),
    )
    cumulative_df = scan_large_groups(
        counts_df, [], ["risk"], kept_below=sum_before("kept")
    )
    n_terms = F.sum(positives + negatives)
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return cumulative_df.agg(
        n_terms.alias("terms"),
        try_divide(
            F.sum(positives * (col("kept_below") + negatives / 2)), n_pairs
        ).alias("roc_area"),
        try_divide(F.sum((positives + negatives) * col("risk")), n_terms).alias(
            "mean_risk"
        ),
        try_divide(F.sum(positives), n_terms).alias("cancelled_share"),
    )


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_before: date = date(2023, 10, 1),
    score_from: date = date(2024, 1, 1),
    measure_before: date = date(2024, 10, 1),
    limits: FeatureLimits = FeatureLimits(),
) -> DataFrame:
    """Train on terms starting before ``learn_before`` and score those from ``score_from`` onward.

    Metrics use the scored terms starting before ``measure_before``, whose outcome is known.
    """
    store = ModelStore(spark, output_folder(spark, out_dir), "cancellation_risk")
    features_df = build_term_features(load_table(spark, data_dir, "policies"), limits)
    term_start = col("term_start")

    label = col("cancelled_early").cast("double")
    train_df = add_prior_examples(
        features_df.filter(term_start < learn_before).withColumn("label", label),
        _NUMERIC_FEATURES,
    )
    classifier = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-5)
    store.train(build_linear_pipeline(_NUMERIC_FEATURES, classifier), train_df)

    scored_df = score_terms(features_df.filter(term_start >= score_from), store)
    store.quality.overwrite(
        evaluate_scores(scored_df.filter(term_start < measure_before))
    )
    return scored_df.select("policy_id", "cancelled_early", "risk")
