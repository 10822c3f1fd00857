"""Analyze late-arriving data: the rows each run missed and how long runs should wait for them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from closebook.functions import periods
from closebook.functions.clock import to_business_time, seconds_between
from closebook.functions.labels import CUST_LOSS, PAYMENT
from closebook.functions.money import to_money, total, sum_over_window
from closebook.functions.periods import DAILY, MONTHLY, WEEKLY, reporting_run_date
from closebook.operators.ordered import scan_large_groups, sum_after, sum_before
from closebook.operators.runs import (
    RUN_COLUMNS,
    assign_runs,
    cumulative_window,
    union_all,
)
from closebook.plans.facts import (
    transaction_run_date,
    deduplicate_payments,
    deduplicate_transactions,
    union_payments_and_transactions,
    sum_by_owner,
)
from closebook.plans.requests import get_valid_requests
from closebook.sources.tables import load_tables
from closebook.storage.scratch import materialize, output_folder
from closebook.storage.tables import save_table

# Accuracy for percentile_approx: the relative rank error is at most 1 / _DELAY_ACCURACY.
_DELAY_ACCURACY = 2000


def find_reruns(payments: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the delivered runs that closed before all of their rows were loaded.

    A late payment affects only its own run. Loss reports are cumulative, so a late transaction
    affects every run from its own until it is loaded. Transactions are pre-aggregated by range of
    affected runs before each range is exploded into run dates.
    """
    load_time = to_business_time("loaded_at")
    missed_aggs = (
        count("*").alias("rows"),
        total().alias("amount"),
        F.max("loaded_at").alias("last"),
    )

    late_payments = payments.filter(
        reporting_run_date(DAILY, load_time) > reporting_run_date(DAILY, "paid_at")
    )
    payment_runs = (
        assign_runs(
            deduplicate_payments(late_payments, "paid_at", "amount", "loaded_at"),
            "paid_at",
            [DAILY],
        )
        .groupBy(lit(PAYMENT).alias("report_type"), *RUN_COLUMNS)
        .agg(*missed_aggs)
    )

    schedule = col("schedule_type")
    late_losses = (
        assign_runs(transactions, "booked_at", [WEEKLY, MONTHLY])
        .withColumn("known_from", reporting_run_date(schedule, load_time))
        .filter(col("known_from") > col("run_date"))
    )
    affected_run_dates = periods.run_dates(
        schedule, "run_date", date_sub("known_from", 1)
    )
    loss_runs = (
        deduplicate_transactions(
            late_losses, *RUN_COLUMNS, "known_from", "amount", "loaded_at"
        )
        .groupBy(lit(CUST_LOSS).alias("report_type"), *RUN_COLUMNS, "known_from")
        .agg(*missed_aggs)
        .withColumn("run_date", explode(affected_run_dates))
    )
    return (
        union_all(payment_runs, loss_runs)
        .groupBy("report_type", *RUN_COLUMNS)
        .agg(
            F.sum("rows").alias("missed_rows"),
            total().alias("missed_amount"),
            to_business_time(F.max("last")).alias("complete_at"),
        )
    )


def late_row_reruns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``runs_to_redo``: delivered runs that missed late rows, with the latest load time."""
    reruns = find_reruns(
        *load_tables(spark, data_dir, "payments", "claim_transactions")
    )
    return save_table(reruns, f"{output_folder(spark, out_dir)}/runs_to_redo")


def losses_as_known(transactions: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each customer's cumulative loss per monthly run, in full and as of the run's close.

    Each transaction is exploded into two entries: one for the run it was booked in and one for the
    first run that could see it. A running sum over each entry type gives the two totals.
    """
    first_visible_run = reporting_run_date(
        MONTHLY, greatest("booked_at", to_business_time("loaded_at"))
    )
    losses = deduplicate_transactions(
        transactions,
        "claim_id",
        "amount",
        transaction_run_date(MONTHLY),
        first_visible_run.alias("known_from"),
    )
    entries = losses.select(
        "claim_id",
        "amount",
        posexplode(array("run_date", "known_from")).alias("n", "run_date"),
    )
    is_booking = col("n") == 0
    run_totals = sum_by_owner(
        entries,
        claims,
        "customer_id",
        ["run_date"],
        booked=is_booking.cast("int"),
        booked_amount=when(is_booking, col("amount")),
        known=(~is_booking).cast("int"),
        known_amount=when(~is_booking, col("amount")),
    )
    customer_window = cumulative_window("customer_id")
    return (
        run_totals.select(
            "run_date",
            "customer_id",
            sum_over_window("booked_amount", customer_window).alias("to_date_amount"),
            sum_over_window("known_amount", customer_window).alias(
                "known_to_date_amount"
            ),
            F.sum(col("booked") - col("known"))
            .over(customer_window)
            .alias("unknown_losses"),
            "booked",
        )
        .filter(col("booked") > 0)
        .drop("booked")
    )


def cust_loss_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly loss report as of its close with what a rerun would show now."""
    return losses_as_known(
        *load_tables(spark, data_dir, "claim_transactions", "claims")
    )


def measure_shortfalls(requests: DataFrame, payments: DataFrame) -> DataFrame:
    """For each valid payment request, count its period's payments loaded before and after it.

    Load events and requests are unioned into one timeline per period, and running sums are
    evaluated at each request. This avoids joining requests to payments.
    """
    request_events = get_valid_requests(
        requests.filter(col("report_type") == PAYMENT)
    ).select(
        "schedule_type",
        periods.due_date(col("schedule_type"), "run_date").alias("due_date"),
        col("submitted_at").alias("moment"),
        "request_id",
        "run_date",
    )
    # The timeline is counted, sampled and then sorted. Materialize to deduplicate only once.
    deduped_payments = materialize(
        deduplicate_payments(payments, "paid_at", "amount", "loaded_at")
    )
    load_events = (
        assign_runs(deduped_payments, "paid_at")
        .withColumnsRenamed({"run_date": "due_date", "loaded_at": "moment"})
        .drop("paid_at")
    )
    # Loads have a null request_id, so on a timestamp tie they sort first and count as seen.
    is_load = col("request_id").isNull()
    timeline = scan_large_groups(
        union_all(load_events, request_events),
        keys=["schedule_type", "due_date"],
        order=["moment", "request_id", "payment_id"],
        seen_count=sum_before(is_load.cast("int")),
        missed_count=sum_after(is_load.cast("int")),
        missed_amount=sum_after("amount"),
    )
    close_time = periods.closing_time(col("schedule_type"), "due_date")
    return timeline.filter(~is_load).select(
        "request_id",
        "run_date",
        (to_business_time("moment") < close_time).alias("period_open"),
        "seen_count",
        "missed_count",
        to_money("missed_amount").alias("missed_amount"),
    )


def open_period_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how complete each payment run's period was when the run was requested."""
    return measure_shortfalls(
        *load_tables(spark, data_dir, "report_requests", "payments")
    )


def estimate_load_delays(payments: DataFrame, transactions: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds from event time to load time, per table and monthly run."""
    delay = greatest(
        seconds_between(col("time"), to_business_time("loaded_at")), lit(0)
    )
    quantiles = percentile_approx("delay", [0.5, 0.95, 0.99], _DELAY_ACCURACY)
    run_date = reporting_run_date(MONTHLY, "time").alias("run_date")
    return (
        union_payments_and_transactions(payments, transactions)
        .select("source_table", "row_id", run_date, delay.alias("delay"))
        .distinct()
        .groupBy("source_table", "run_date")
        .agg(
            count("*").alias("row_count"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p95_seconds"),
            quantiles[2].alias("p99_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )


def approx_load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion latency, which indicates how long after a cut-off reports should run."""
    return estimate_load_delays(
        *load_tables(spark, data_dir, "payments", "claim_transactions")
    )
