"""Predict a claim's payments in its first 180 days from features known at first notice of loss."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    datediff,
    exp,
    lit,
    log,
    log1p,
    percentile_approx,
    transform,
    year,
)

from closebook.functions.clock import timestamp_ntz_lit
from closebook.functions.money import to_money
from closebook.models.linear import (
    clamp,
    build_linear_pipeline,
    categorical_feature,
    add_prior_examples,
)
from closebook.models.store import ModelStore
from closebook.operators.joins import join_lookup
from closebook.plans.facts import deduplicate_transactions, is_kind
from closebook.sources.tables import load_tables
from closebook.storage.scratch import materialize, output_folder

HORIZON = timedelta(days=180)

_NUMERIC_FEATURES = ["vehicle_age", "report_delay"]
_TYPICAL_VEHICLE_AGE = 7

# Regularization shrinks a category's coefficient toward zero until about this many claims have it.
_PRIOR_CLAIMS = 3


class FeatureLimits(NamedTuple):
    """Bounds for each numeric feature, so that data entry errors cannot distort the fit.

    Out-of-range values are clamped; no claims are dropped. Vehicle age is in years relative to the
    typical age of seven, and report delay is in days from the loss date to the report date.
    """

    vehicle_age: tuple[float, float] = (-10, 30)
    report_delay: tuple[float, float] = (0, 1000)


def build_claim_features(
    claims: DataFrame,
    transactions: DataFrame,
    policies: DataFrame,
    limits: FeatureLimits = FeatureLimits(),
) -> DataFrame:
    """Return each reported claim with its first-notice features and the target, ``paid_180``."""
    reported_claims = claims.filter(col("reported_at").isNotNull())
    payments = deduplicate_transactions(
        transactions.filter(is_kind("payment")), "claim_id", "booked_at", "amount"
    )
    report_times = reported_claims.select("claim_id", "reported_at")
    paid_per_claim = (
        join_lookup(payments, report_times, "claim_id", "txn_id", source=transactions)
        .filter(col("booked_at") < col("reported_at") + HORIZON)
        .groupBy("claim_id")
        .agg(F.sum("amount").alias("amount"))
    )

    report_date = col("reported_at").cast("date")
    age = (
        year(report_date)
        - col("vehicle.model_year").cast("double")
        - _TYPICAL_VEHICLE_AGE
    )
    delay = datediff(report_date, col("loss_at").cast("date"))
    categoricals = array(
        *(
            categorical_feature(name, col(name))
            for name in ("cause", "injured", "vehicle.body")
        )
    )
    coverages = transform(
        coalesce("coverages", array()), lambda code: categorical_feature("cover", code)
    )
    policy_details = policies.select("policy_id", "vehicle", "coverages")
    return (
        join_lookup(reported_claims, policy_details, "policy_id", "claim_id")
        .join(paid_per_claim, "claim_id", "left")
        .select(
            "claim_id",
            "reported_at",
            to_money("amount").alias("paid_180"),
            concat(categoricals, coverages).alias("traits"),
            clamp(age, *limits.vehicle_age).alias("vehicle_age"),
            log1p(clamp(delay, *limits.report_delay)).alias("report_delay"),
        )
    )


def predict(features_df: DataFrame, store: ModelStore) -> DataFrame:
    """Add ``predicted_amount`` using the saved model."""
    scored_df = store.load().transform(features_df)
    return scored_df.select(
        *features_df.columns, exp("prediction").alias("predicted_amount")
    )


def evaluate_predictions(predictions: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the model and of a training-median baseline."""
    median = training_df.agg(percentile_approx("paid_180", 0.5)).first()[0]
    log_actual = log("paid_180")
    return predictions.filter(col("paid_180") > 0).agg(
        count("*").alias("claims"),
        avg(F.abs(log("predicted_amount") - log_actual)).alias("model_error"),
        avg(F.abs(log(lit(median)) - log_actual)).alias("baseline_error"),
    )


def claim_cost_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: date = date(2024, 1, 1),
    measure_before: date = date(2024, 7, 1),
    limits: FeatureLimits = FeatureLimits(),
) -> DataFrame:
    """Fit log cost on paid claims reported before ``score_from``, and score all later claims.

    Evaluation uses scored claims reported before ``measure_before``, whose 180 days have elapsed.
    """
    store = ModelStore(spark, output_folder(spark, out_dir), "claim_cost")
    sources = load_tables(spark, data_dir, "claims", "claim_transactions", "policies")
    features_df = materialize(build_claim_features(*sources, limits))
    is_new = col("reported_at") >= timestamp_ntz_lit(score_from)

    training_df = features_df.filter(~is_new & (col("paid_180") > 0))
    reg_param = _PRIOR_CLAIMS / max(training_df.count(), 1)
    regression = LinearRegression(
        weightCol="weight", regParam=reg_param, standardization=False
    )
    examples = add_prior_examples(
        training_df.withColumn("label", log("paid_180")), _NUMERIC_FEATURES
    )
    store.train(build_linear_pipeline(_NUMERIC_FEATURES, regression), examples)

    predictions = predict(features_df.filter(is_new), store)
    matured_df = predictions.filter(
        col("reported_at") < timestamp_ntz_lit(measure_before)
    )
    store.quality.overwrite(evaluate_predictions(matured_df, training_df))
    return predictions.select("claim_id", "paid_180", "predicted_amount")
