"""Claim-level loss reporting: point-in-time snapshots, open claim ageing and large loss alerts."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from closebook.functions import periods
from closebook.functions.money import to_money, total, sum_over_window
from closebook.functions.periods import MONTHLY, WEEKLY
from closebook.operators.copies import latest
from closebook.operators.runs import cumulative_window, union_all
from closebook.plans.facts import (
    UNKNOWN,
    transaction_run_date,
    deduplicate_transactions,
    is_kind,
)
from closebook.sources.tables import load_tables


def claims_as_of(
    claims: DataFrame,
    statuses: DataFrame,
    transactions: DataFrame,
    schedule: str,
    run_date: date,
) -> DataFrame:
    """Return every claim reported by a run's period end, with its status and balances as of then."""
    period_end = periods.period(schedule, lit(run_date))["end_exclusive"]
    status_history = statuses.filter(
        (col("changed_at") < period_end) & col("status").isNotNull()
    )
    booked_df = transactions.filter(col("booked_at") < period_end)
    balances = (
        deduplicate_transactions(booked_df, "claim_id", "kind", "amount", "booked_at")
        .groupBy("claim_id")
        .agg(
            total(where=is_kind("payment")).alias("paid"),
            total(where=is_kind("reserve")).alias("reserved"),
            total(where=is_kind("recovery")).alias("recovered"),
            total().alias("incurred"),
            F.max("booked_at").alias("last_booked_at"),
        )
    )
    return (
        claims.filter(col("reported_at") < period_end)
        .join(
            latest(status_history, ["claim_id"], ["changed_at", "status_id"]),
            "claim_id",
            "left",
        )
        .join(balances, "claim_id", "left")
        .select(
            "claim_id",
            "customer_id",
            coalesce("status", lit(UNKNOWN)).alias("status"),
            *(
                to_money(name).alias(name)
                for name in ("paid", "reserved", "recovered", "incurred")
            ),
            "last_booked_at",
        )
    )


def claim_detail_pit(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of the claims underlying one monthly loss report."""
    sources = load_tables(
        spark, data_dir, "claims", "claim_statuses", "claim_transactions"
    )
    return claims_as_of(*sources, MONTHLY, run_date)


def _weekly_events(
    claims: DataFrame,
    statuses: DataFrame,
    transactions: DataFrame,
    first_run: date,
    last_run: date,
) -> DataFrame:
    """Return one row per claim and weekly run where it was reported or changed status or reserve.

    Events before the first run are assigned to the first run.
    """

    def with_run_date(df: DataFrame, time_col: str) -> DataFrame:
        filtered_df = df.filter(
            col(time_col) < periods.closing_time(WEEKLY, lit(last_run))
        )
        run_date = greatest(
            periods.reporting_run_date(WEEKLY, time_col), lit(first_run)
        )
        return filtered_df.withColumn("run_date", run_date)

    status_struct = struct(
        "changed_at", "status_id", (col("status") == "closed").alias("closed")
    )
    status_changes = statuses.filter(col("status").isNotNull()).withColumn(
        "entry", status_struct
    )
    reserves = transactions.filter(is_kind("reserve"))
    return (
        union_all(
            with_run_date(claims.select("claim_id", "reported_at"), "reported_at"),
            with_run_date(status_changes, "changed_at"),
            with_run_date(
                deduplicate_transactions(reserves, "claim_id", "booked_at", "amount"),
                "booked_at",
            ),
        )
        .groupBy("claim_id", "run_date")
        .agg(
            F.max(col("reported_at").cast("date")).alias("reported_on"),
            F.max("entry")["closed"].alias("closed"),
            F.sum("amount").alias("amount"),
        )
    )


def age_open_claims(
    claims: DataFrame,
    statuses: DataFrame,
    transactions: DataFrame,
    first_run: date,
    last_run: date,
) -> DataFrame:
    """Aggregate open claims and their reserves by age band for each Saturday in an inclusive range.

    A claim's state is valid from one event until the next. These intervals are pre-aggregated
    across claims with the same report date before being exploded into runs, so the work doesn't
    scale with claims times runs.
    """
    to_date_window = cumulative_window("claim_id")
    next_event_date = lead("run_date").over(
        Window.partitionBy("claim_id").orderBy("run_date")
    )
    open_intervals = (
        _weekly_events(claims, statuses, transactions, first_run, last_run)
        .select(
            F.max("reported_on").over(to_date_window).alias("reported_on"),
            last("closed", ignorenulls=True).over(to_date_window).alias("closed"),
            sum_over_window("amount", to_date_window).alias("reserved"),
            col("run_date").alias("since"),
            coalesce(date_sub(next_event_date, 1), lit(last_run)).alias("until"),
        )
        .filter(col("reported_on").isNotNull() & ~col("closed").eqNullSafe(True))
        .groupBy("reported_on", "since", "until")
        .agg(count("*").alias("claims"), total("reserved").alias("reserved"))
    )
    age_days = datediff("run_date", "reported_on")
    age_band = (
        when(age_days <= 30, "1-30")
        .when(age_days <= 90, "31-90")
        .when(age_days <= 180, "91-180")
    )
    return (
        open_intervals.withColumn(
            "run_date", explode(periods.run_dates(WEEKLY, "since", "until"))
        )
        .groupBy("run_date", age_band.otherwise("181+").alias("age_band"))
        .agg(F.sum("claims").alias("open_claims"), total("reserved").alias("reserved"))
    )


def open_claim_ageing(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2023, 1, 7),
    last_run: date = date(2025, 1, 4),
) -> DataFrame:
    """Return open claim counts and reserves by age band for every weekly run."""
    sources = load_tables(
        spark, data_dir, "claims", "claim_statuses", "claim_transactions"
    )
    return age_open_claims(*sources, first_run, last_run)


def find_large_losses(
    transactions: DataFrame, claims: DataFrame, threshold: Decimal
) -> DataFrame:
    """Find the weekly runs where a claim's closing total goes from below ``threshold`` to at least it."""
    alert_window = Window.partitionBy("claim_id").orderBy("run_date")
    return (
        deduplicate_transactions(
            transactions, "claim_id", transaction_run_date(WEEKLY), "amount"
        )
        .groupBy("claim_id", "run_date")
        .agg(total().alias("amount"))
        .withColumn(
            "to_date_amount", sum_over_window("amount", cumulative_window("claim_id"))
        )
        .withColumn("previous_amount", to_money(col("to_date_amount") - col("amount")))
        .filter(
            (col("previous_amount") < threshold) & (col("to_date_amount") >= threshold)
        )
        .withColumn("alert_no", row_number().over(alert_window))
        .join(claims, "claim_id")
        .select(
            "claim_id",
            "run_date",
            "customer_id",
            "previous_amount",
            "to_date_amount",
            "alert_no",
        )
    )


def large_loss_alerts(
    spark: SparkSession, data_dir: str, threshold: Decimal = Decimal("10000.00")
) -> DataFrame:
    """Return an alert for every week in which a claim becomes a large loss, including repeats."""
    sources = load_tables(spark, data_dir, "claim_transactions", "claims")
    return find_large_losses(*sources, threshold)
