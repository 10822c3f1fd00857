"""Payment analytics: methods, trends, double charges, failed payments and distinct payer counts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    lower,
    nullif,
    struct,
    trim,
    trunc,
    when,
)

from closebook.functions.money import to_money, safe_divide, total, sum_over_window
from closebook.functions.periods import DAILY, WEEKLY, reporting_run_date
from closebook.operators.ordered import first_after, last_before, scan_groups
from closebook.operators.runs import fill_missing_runs, cumulative_window
from closebook.plans.facts import (
    UNKNOWN,
    deduplicate_payments,
    payment_run_date,
    settled,
)
from closebook.sources.tables import load_table
from closebook.storage.scratch import output_folder
from closebook.storage.tables import save_table

DOUBLE_CHARGE_GAP = timedelta(minutes=10)
RECOVERY_WINDOW = timedelta(days=14)

# 2^14 registers per sketch: about 16 kB, and a standard error of 0.8%.
_SKETCH_BITS = 14
_WEEKS_IN_QUARTER = 13


def normalize_pay_method() -> Column:
    """Trim and lowercase ``pay_method``, mapping null or blank values to ``UNKNOWN``."""
    return coalesce(lower(nullif(trim("pay_method"), lit(""))), lit(UNKNOWN))


def summarise_methods(payments: DataFrame) -> DataFrame:
    """Aggregate counts and amounts by weekly run and payment method, with a column per outcome."""
    amount, status = col("amount"), col("status")
    method = normalize_pay_method().alias("pay_method")
    collected_per_run = F.sum("collected").over(Window.partitionBy("run_date"))
    return (
        deduplicate_payments(
            payments,
            payment_run_date(WEEKLY),
            method,
            "customer_id",
            "amount",
            "status",
        )
        .groupBy("run_date", "pay_method")
        .agg(
            count("*").alias("payment_count"),
            count_distinct("customer_id").alias("payers"),
            total(where=(status == "settled") & (amount > 0)).alias("collected"),
            total(where=(status == "settled") & (amount < 0)).alias("refunded"),
            total(where=status == "failed").alias("failed_amount"),
            total(where=status == "pending").alias("pending_amount"),
        )
        .withColumn("collected_share", safe_divide("collected", collected_per_run))
    )


def payment_method_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collected, refunded, failed and pending amounts by weekly run and payment method."""
    return summarise_methods(load_table(spark, data_dir, "payments"))


def daily_trend(payments: DataFrame) -> DataFrame:
    """Compute daily settled totals and trend metrics. The windows process one row per date."""
    daily_totals = (
        deduplicate_payments(settled(payments), payment_run_date(DAILY), "amount")
        .groupBy("run_date")
        .agg(F.sum("amount").alias("amount"))
    )
    date_window = Window.orderBy("run_date")
    month_window = date_window.partitionBy(trunc("run_date", "month"))
    return (
        fill_missing_runs(daily_totals, DAILY)
        .select("run_date", to_money("amount").alias("total_amount"))
        .withColumn("week_ago_amount", lag("total_amount", 7).over(date_window))
        .withColumn("week_ratio", safe_divide("total_amount", "week_ago_amount"))
        .withColumn(
            "trailing_amount",
            sum_over_window("total_amount", date_window.rowsBetween(-6, 0)),
        )
        .withColumn("month_to_date", sum_over_window("total_amount", month_window))
    )


def payment_run_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals with week-over-week, trailing 7-day and month-to-date metrics."""
    return daily_trend(load_table(spark, data_dir, "payments"))


def find_double_charges(
    payments: DataFrame, max_gap: timedelta = DOUBLE_CHARGE_GAP
) -> DataFrame:
    """Find settled charges within ``max_gap`` of a previous one with the same policy and amount."""
    charges = settled(payments).filter(
        (col("amount") > 0) & col("policy_id").isNotNull()
    )
    with_previous = scan_groups(
        deduplicate_payments(charges, "policy_id", "paid_at", "amount"),
        keys=["policy_id", "amount"],
        order=["paid_at", "payment_id"],
        source=charges,
        previous=last_before(struct("payment_id", "paid_at")),
    )
    crosses_cutoff = reporting_run_date(
        DAILY, "previous.paid_at"
    ) != reporting_run_date(DAILY, "paid_at")
    return with_previous.filter(
        col("paid_at") - col("previous.paid_at") <= max_gap
    ).select(
        "payment_id",
        col("previous.payment_id").alias("previous_payment_id"),
        "policy_id",
        "paid_at",
        "amount",
        payment_run_date(DAILY),
        crosses_cutoff.alias("crosses_cutoff"),
    )


def double_charge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely double charges by daily run, including pairs that span the daily cutoff."""
    return find_double_charges(load_table(spark, data_dir, "payments"))


def match_payment_retries(
    payments: DataFrame, max_gap: timedelta = RECOVERY_WINDOW
) -> DataFrame:
    """Match each failed payment to the customer's next settled payment of the same amount.

    The match is null unless it falls within ``max_gap``. Failed and settled payments are scanned
    as one ordered sequence to avoid a self-join. Settled payments sort first on timestamp ties,
    because a recovery must be strictly later than the failure.
    """
    status = col("status")
    has_match_keys = col("customer_id").isNotNull() & col("amount").isNotNull()
    attempts = payments.filter(
        (status == "failed") | ((status == "settled") & has_match_keys)
    )
    is_failed = (status == "failed").alias("failed")
    with_next_settled = scan_groups(
        deduplicate_payments(attempts, "customer_id", "amount", "paid_at", is_failed),
        keys=["customer_id", "amount"],
        order=["paid_at", "failed", "payment_id"],
        source=attempts,
        later=first_after(when(~col("failed"), struct("payment_id", "paid_at"))),
    )
    recovery = when(col("later.paid_at") - col("paid_at") <= max_gap, col("later"))
    return (
        with_next_settled.filter("failed")
        .select(
            "payment_id",
            "customer_id",
            "amount",
            payment_run_date(DAILY),
            recovery["payment_id"].alias("recovery_payment_id"),
            recovery["paid_at"].alias("recovered_at"),
        )
        .withColumn(
            "runs_later",
            datediff(reporting_run_date(DAILY, "recovered_at"), "run_date"),
        )
    )


def failed_payment_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failed payment with its successful retry within 14 days, if any."""
    return match_payment_retries(load_table(spark, data_dir, "payments"))


def build_payer_sketches(payments: DataFrame) -> DataFrame:
    """Build a compact, mergeable HyperLogLog ``sketch`` of paying customers per weekly run."""
    return (
        settled(payments)
        .filter(col("customer_id").isNotNull() & col("paid_at").isNotNull())
        .groupBy(payment_run_date(WEEKLY))
        .agg(hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"))
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    return coalesce(hll_sketch_estimate(sketch), lit(0))


def estimate_payers_between(
    sketches: DataFrame, first_run: date, last_run: date
) -> int:
    """Estimate distinct payers over a range of weekly runs by merging their sketches."""
    sketches_in_range = sketches.filter(col("run_date").between(first_run, last_run))
    return sketches_in_range.agg(
        _estimate_distinct_count(hll_union_agg("sketch"))
    ).first()[0]


def payer_history(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, trailing-quarter and cumulative distinct payers.

    The windows process only one row per week.
    """
    merged_sketch = hll_union_agg("sketch")
    quarter_window = Window.orderBy("run_date").rowsBetween(1 - _WEEKS_IN_QUARTER, 0)
    return fill_missing_runs(sketches, WEEKLY).select(
        "run_date",
        _estimate_distinct_count(col("sketch")).alias("week_payers"),
        _estimate_distinct_count(merged_sketch.over(quarter_window)).alias(
            "quarter_payers"
        ),
        _estimate_distinct_count(merged_sketch.over(cumulative_window())).alias(
            "to_date_payers"
        ),
    )


def approx_distinct_payers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the ``payer_sketches`` table and use it to estimate distinct payers per weekly run."""
    sketches = build_payer_sketches(load_table(spark, data_dir, "payments"))
    return payer_history(
        save_table(sketches, f"{output_folder(spark, out_dir)}/payer_sketches")
    )
