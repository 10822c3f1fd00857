"""Forecast the row count of each daily payment report to help detect volume anomalies."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    greatest,
    least,
    lit,
)

from closebook.functions.periods import DAILY, run_dates
from closebook.models.store import ModelStore
from closebook.operators.runs import run_calendar
from closebook.plans.facts import deduplicate_payments, payment_run_date
from closebook.sources.tables import load_table
from closebook.storage.scratch import materialize, output_folder

# Instalment due days of the month, plus the following days, whose runs include evening payments.
_DUE_DAYS = (1, 2, 15, 16)
_TREND_ORIGIN = date(2024, 1, 1)
_HALF_LIFE_DAYS = 180


def count_daily_runs(payments: DataFrame) -> DataFrame:
    """Count the distinct payments in each non-empty daily run as ``actual_count``."""
    by_run = deduplicate_payments(payments, payment_run_date(DAILY)).groupBy("run_date")
    return by_run.agg(count("*").alias("actual_count"))


def _build_features(calendar: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each date's count and ``features``: an indicator and a trend per weekday and due day."""
    day_flags = [dayofweek("run_date") == day for day in range(1, 8)]
    day_flags += [dayofmonth("run_date") == day for day in _DUE_DAYS]
    indicators = [flag.cast("double") for flag in day_flags]
    years = datediff("run_date", lit(_TREND_ORIGIN)) / 365.25
    features = array_to_vector(
        array(*indicators, *(indicator * years for indicator in indicators))
    )
    return (
        calendar.join(counts, "run_date", "left")
        .fillna(0)
        .withColumn("features", features)
    )


def train(counts: DataFrame, cutoff_date: date, store: ModelStore) -> None:
    """Train on runs before the cutoff, including empty ones, with exponential recency weighting."""
    last_day = date_sub(lit(cutoff_date), 1)
    first_day_df = counts.agg(least(F.min("run_date"), last_day).alias("first_day"))
    calendar = first_day_df.select(
        explode(run_dates(DAILY, "first_day", last_day)).alias("run_date")
    )
    weight = F.pow(0.5, datediff(last_day, "run_date") / _HALF_LIFE_DAYS)
    regression = LinearRegression(
        labelCol="actual_count", weightCol="weight", regParam=1e-3, solver="normal"
    )
    examples = _build_features(calendar, counts).withColumn("weight", weight)
    store.train(
        Pipeline(stages=[regression]), materialize(examples.orderBy("run_date"))
    )


def forecast(
    counts: DataFrame, first_run: date, last_run: date, store: ModelStore
) -> DataFrame:
    """Return actual and expected counts for each daily run in a range, using the saved model."""
    calendar = run_calendar(counts.sparkSession, [DAILY], first_run, last_run)
    expected_count = greatest("prediction", lit(0.0)).alias("expected_count")
    scored_df = store.load().transform(_build_features(calendar, counts))
    return scored_df.select("run_date", "actual_count", expected_count)


def payment_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_run: date = date(2024, 10, 1),
    last_run: date = date(2024, 12, 31),
) -> DataFrame:
    """Train on daily payment volume before ``first_run``, then forecast through ``last_run``."""
    store = ModelStore(spark, output_folder(spark, out_dir), "payment_volume")
    counts = materialize(count_daily_runs(load_table(spark, data_dir, "payments")))
    train(counts, first_run, store)
    return forecast(counts, first_run, last_run, store)
