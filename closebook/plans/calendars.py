"""Apply the business time and reporting period rules to source tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from closebook.functions import clock
from closebook.functions.periods import (
    DAILY,
    MONTHLY,
    SCHEDULES,
    WEEKLY,
    due_date,
    period,
)
from closebook.operators.copies import deduplicate_by_id
from closebook.operators.runs import assign_runs, filter_period, union_all
from closebook.plans.requests import with_run_clock
from closebook.sources.tables import load_table
from closebook.storage.runs import Run


def business_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's load time in the business time zone, with its date and UTC offset."""
    payments = deduplicate_by_id(
        load_table(spark, data_dir, "payments"), "payment_id", "loaded_at"
    )
    local_time = clock.to_business_time("loaded_at")
    offset_minutes = (
        clock.seconds_between(clock.to_utc_time("loaded_at"), local_time) / 60
    )
    return payments.select(
        "payment_id",
        local_time.alias("local_time"),
        local_time.cast("date").alias("business_date"),
        offset_minutes.cast("int").alias("offset_minutes"),
    )


def run_date_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's run timestamp after applying its run date override, if any."""
    outcome = (
        when(clock.is_blank(col("odate")), "clock")
        .when(col("run_at").isNotNull(), "overridden")
        .otherwise("invalid")
    )
    requests = with_run_clock(load_table(spark, data_dir, "report_requests"))
    return requests.select("request_id", outcome.alias("outcome"), "run_at")


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schedule's period and its elapsed hours for every request with a valid date."""
    return (
        with_run_clock(load_table(spark, data_dir, "report_requests"))
        .filter(col("run_date").isNotNull())
        .withColumn("period_type", explode(lit(list(SCHEDULES))))
        .withColumn("period", period(col("period_type"), "run_date"))
        .select("request_id", "period_type", "run_date", "period.*")
        .withColumn(
            "real_hours", clock.real_hours(col("start_time"), col("end_exclusive"))
        )
    )


def _period_calendar(spark: SparkSession, data_dir: str, schedule: str) -> DataFrame:
    load_dates = load_table(spark, data_dir, "payments").select(
        clock.to_business_time("loaded_at").cast("date").alias("run_date")
    )
    periods_df = load_dates.distinct().withColumn(
        "period", period(schedule, "run_date")
    )
    return periods_df.select(
        "run_date", due_date(schedule, "run_date").alias("due_date"), "period.*"
    )


def daily_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily period for every business date on which payments were loaded."""
    return _period_calendar(spark, data_dir, DAILY)


def weekly_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly period for every business date on which payments were loaded."""
    return _period_calendar(spark, data_dir, WEEKLY)


def monthly_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly period for every business date on which payments were loaded."""
    return _period_calendar(spark, data_dir, MONTHLY)


def prior_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Thursday-to-Wednesday week ending on or before each request's submission time."""
    return (
        load_table(spark, data_dir, "report_requests")
        .withColumn("clock", clock.to_business_time("submitted_at"))
        .withColumn("week", clock.prior_week(col("clock")))
        .select("request_id", "clock", "week.*")
    )


def period_filter(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = (
        Run(DAILY, date(2024, 1, 15)),
        Run(WEEKLY, date(2024, 1, 17)),
        Run(MONTHLY, date(2024, 3, 1)),
    ),
) -> DataFrame:
    """Return the raw payment rows for the given runs.

    ``within_closed`` flags the rows that an inclusive whole-second end bound would keep.
    """
    payments = load_table(spark, data_dir, "payments")

    def get_run_payments(schedule: str, run_date: date) -> DataFrame:
        inclusive_end = period(schedule, lit(run_date))["end_time"]
        return filter_period(payments, "paid_at", schedule, run_date).select(
            lit(schedule).alias("schedule_type"),
            "payment_id",
            "paid_at",
            "amount",
            (col("paid_at") <= inclusive_end).alias("within_closed"),
        )

    return union_all(*(get_run_payments(*run) for run in runs))


def period_backfill(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2023, 2, 1),
    last_run: date = date(2024, 12, 28),
) -> DataFrame:
    """Assign each claim transaction to its reporting run per schedule, within a range of runs."""
    transactions = deduplicate_by_id(
        load_table(spark, data_dir, "claim_transactions"), "txn_id", "booked_at"
    )
    tagged_df = assign_runs(transactions, "booked_at", between=(first_run, last_run))
    return tagged_df.select("schedule_type", "txn_id", "booked_at", "run_date")
