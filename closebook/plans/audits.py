"""Report audits: cutoff gaps, reconciliation, source data quality and audit sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    minute,
    second,
    size,
    trunc,
    when,
)

from closebook.functions.clock import to_business_time
from closebook.functions.money import to_money, total
from closebook.functions.periods import DAILY, MONTHLY, period, reporting_run_date
from closebook.operators.joins import join_lookup
from closebook.operators.ordered import scan_large_groups, sum_before
from closebook.operators.runs import RUN_COLUMNS, assign_runs, union_all
from closebook.plans.facts import (
    deduplicate_payments,
    union_payments_and_transactions,
    payment_run_date,
    settled,
)
from closebook.sources.tables import load_table, load_tables
from closebook.storage.scratch import materialize, output_folder
from closebook.storage.tables import save_table

QUALITY_CHECKS = (
    "null_time",
    "null_amount",
    "null_parent",
    "unknown_parent",
    "future_time",
)


def find_cutoff_gaps(payments: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count and sum the rows in a period's last second that a whole-second ``BETWEEN`` misses."""
    event_time = col("time")
    candidates = union_payments_and_transactions(payments, transactions).filter(
        (second(event_time) == 59) & (minute(event_time) == 59)
    )
    return (
        assign_runs(candidates.drop("loaded_at").distinct(), "time")
        .filter(event_time > period(col("schedule_type"), "run_date")["end_time"])
        .groupBy("source_table", *RUN_COLUMNS)
        .agg(count("*").alias("lost_rows"), total().alias("lost_amount"))
    )


def cutoff_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and amounts lost when periods end at an inclusive whole second."""
    return find_cutoff_gaps(
        *load_tables(spark, data_dir, "payments", "claim_transactions")
    )


def reconcile_months(payments: DataFrame) -> DataFrame:
    """Compare monthly settled totals by calendar date and by daily run, including carryover."""
    paid_month = trunc(col("paid_at").cast("date"), "month").alias("paid_month")
    run_month = trunc(reporting_run_date(DAILY, "paid_at"), "month").alias("run_month")
    paid_in_month, reported_in_month = (
        col(c) == col("month_start") for c in ("paid_month", "run_month")
    )
    return (
        deduplicate_payments(settled(payments), paid_month, run_month, "amount")
        .groupBy("paid_month", "run_month")
        .agg(total().alias("amount"))
        .withColumn(
            "month_start", explode(array_distinct(array("paid_month", "run_month")))
        )
        .groupBy("month_start")
        .agg(
            total(where=paid_in_month).alias("monthly_amount"),
            total(where=reported_in_month).alias("daily_amount"),
            total(where=~paid_in_month).alias("carried_in"),
            total(where=~reported_in_month).alias("carried_out"),
        )
    )


def daily_monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily reports (17:00 cutoff) with the monthly report (midnight cutoff)."""
    return reconcile_months(load_table(spark, data_dir, "payments"))


def check_row_quality(
    df: DataFrame, id_col: str, time_col: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Run the quality checks per ``load_date``: one row per failing ID and one for all clean IDs.

    Each row lists its failed checks in ``faults``, with the counts of ``ids`` and ``raw_rows``
    it represents.
    """
    row_counts = df.groupBy(id_col, time_col, "amount", parent_key, "loaded_at").count()
    parent_lookup = parent_df.select(parent_key, lit(True).alias("known"))
    load_time = to_business_time("loaded_at")
    conditions = (
        col(time_col).isNull(),
        col("amount").isNull(),
        col(parent_key).isNull(),
        col(parent_key).isNotNull() & col("known").isNull(),
        coalesce(col(time_col) > load_time, lit(False)),
    )
    return (
        join_lookup(row_counts, parent_lookup, parent_key, id_col, source=df)
        .groupBy(
            load_time.cast("date").alias("load_date"),
            when(greatest(*conditions), col(id_col)).alias("row_id"),
            *(
                cond.alias(check)
                for check, cond in zip(QUALITY_CHECKS, conditions, strict=True)
            ),
        )
        .agg(count("*").alias("ids"), F.sum("count").alias("raw_rows"))
        .withColumn(
            "faults", array_compact(array(*(when(col(c), c) for c in QUALITY_CHECKS)))
        )
        .drop(*QUALITY_CHECKS)
    )


def count_quality_issues(check_results: DataFrame) -> DataFrame:
    """Aggregate the results of ``check_row_quality`` by ``source_table`` and load date."""

    def count_ids(condition: Column) -> Column:
        return F.sum(when(condition, col("ids")).otherwise(0))

    return check_results.groupBy("source_table", "load_date").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum(col("raw_rows") - col("ids")).alias("repeated_rows"),
        *(
            count_ids(array_contains("faults", check)).alias(f"{check}s")
            for check in QUALITY_CHECKS
        ),
        count_ids(size("faults") == 0).alias("clean_rows"),
    )


def source_quality_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count daily quality issues in both fact tables and write failing IDs to ``faulty_rows``."""
    payments, policyholders, transactions, claims = load_tables(
        spark, data_dir, "payments", "policyholders", "claim_transactions", "claims"
    )
    results_by_table = {
        "payments": check_row_quality(
            payments, "payment_id", "paid_at", policyholders, "customer_id"
        ),
        "claim_transactions": check_row_quality(
            transactions, "txn_id", "booked_at", claims, "claim_id"
        ),
    }
    tagged_dfs = (
        df.withColumn("source_table", lit(name))
        for name, df in results_by_table.items()
    )
    check_results = materialize(union_all(*tagged_dfs))
    save_table(
        check_results.filter(col("row_id").isNotNull()).drop("ids", "raw_rows"),
        f"{output_folder(spark, out_dir)}/faulty_rows",
    )
    return count_quality_issues(check_results)


def sample_monetary_units(payments: DataFrame, interval: int = 5000) -> DataFrame:
    """Return a monetary-unit sample of each monthly run's settled charges.

    Amounts are accumulated in payment order, with a sampling point at the integer midpoint of
    every ``interval``. A payment is selected if its part of the running total contains a sampling
    point, and ``hits`` is the number of points it contains.
    """

    def count_sampling_points(amount: Column) -> Column:
        return call_function(
            "div", amount.cast("bigint") + interval // 2, lit(interval)
        )

    charges = settled(payments).filter(col("amount") > 0)
    cumulative_df = scan_large_groups(
        deduplicate_payments(charges, "paid_at", "amount").select(
            "*", payment_run_date(MONTHLY)
        ),
        keys=["run_date"],
        order=["paid_at", "payment_id"],
        before=sum_before("amount"),
    )
    running_total = col("before") + col("amount")
    return cumulative_df.select(
        "run_date",
        "payment_id",
        "amount",
        to_money(running_total).alias("running_amount"),
        (
            count_sampling_points(running_total) - count_sampling_points(col("before"))
        ).alias("hits"),
    ).filter(col("hits") > 0)


def payment_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, amount-weighted audit sample of every monthly payment report."""
    return sample_monetary_units(load_table(spark, data_dir, "payments"))
