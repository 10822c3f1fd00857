"""Streaming jobs that update the daily payment reports and totals from payments and corrections."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from closebook.functions.clock import to_business_time
from closebook.functions.money import total
from closebook.functions.periods import DAILY, closing_time, reporting_run_date
from closebook.operators.joins import join_lookup
from closebook.plans.corrections import CorrectedPayments
from closebook.plans.facts import deduplicate_payments, payment_run_date, settled
from closebook.sources.tables import load_table, stream_table
from closebook.storage.scratch import materialize, output_folder
from closebook.storage.tables import KeyedTable, Table
from closebook.streaming.batches import (
    add_to_totals,
    run_stream,
    run_deduplicated_totals,
)


def _loaded_after_close(grace: timedelta = timedelta()) -> Column:
    close_time = closing_time(DAILY, reporting_run_date(DAILY, "paid_at"))
    return to_business_time("loaded_at") >= close_time + grace


def stream_payment_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append new payments to their daily run in ``live_payment_report``, including late arrivals."""
    customer_names = load_table(spark, data_dir, "policyholders").select(
        "customer_id", "customer_name"
    )
    report_table = Table(
        spark, f"{output_folder(spark, out_dir)}/live_payment_report", ["run_date"]
    )
    payments = stream_table(spark, data_dir, "payments").select(
        "payment_id",
        "paid_at",
        "customer_id",
        "amount",
        _loaded_after_close().alias("late"),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deduped_df = deduplicate_payments(
            batch_df,
            payment_run_date(DAILY),
            "paid_at",
            "customer_id",
            "amount",
            "late",
        )
        report_df = join_lookup(
            deduped_df, customer_names, "customer_id", "payment_id", source=batch_df
        ).select(
            "payment_id",
            "run_date",
            "paid_at",
            "customer_id",
            "customer_name",
            "amount",
            "late",
        )
        report_table.append_new(report_df, "payment_id")

    run_stream(payments, report_table, process_batch, every)
    return report_table.read()


def stream_daily_payment_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    grace: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Maintain ``daily_payment_totals``, splitting settled payments into timely and late.

    A payment is late if it is loaded once the grace period after its run's close has ended.
    """
    path = f"{output_folder(spark, out_dir)}/daily_payment_totals"
    totals = KeyedTable(spark, path, ["run_date"])
    payments = (
        settled(stream_table(spark, data_dir, "payments"))
        .filter(col("paid_at").isNotNull())
        .select("payment_id", "paid_at", "amount", "loaded_at")
    )

    def compute_deltas(new_payments: DataFrame) -> DataFrame:
        is_late = _loaded_after_close(grace)
        return new_payments.select(
            payment_run_date(DAILY),
            (~is_late).cast("int").alias("timely_count"),
            when(~is_late, col("amount")).alias("timely_amount"),
            is_late.cast("int").alias("late_count"),
            when(is_late, col("amount")).alias("late_amount"),
        )

    aggregates = (
        F.sum("timely_count").alias("timely_count"),
        total("timely_amount").alias("timely_amount"),
        F.sum("late_count").alias("late_count"),
        total("late_amount").alias("late_amount"),
    )

    def process_batch(new_payments: DataFrame, batch_id: int) -> None:
        add_to_totals(totals, compute_deltas(new_payments), aggregates, batch_id)

    run_deduplicated_totals(payments, "payment_id", totals, process_batch, every)
    return totals.read()


def _run_total_deltas(payments: DataFrame, sign: int) -> DataFrame:
    """Return each settled payment's delta to its daily run's totals. A sign of -1 retracts it."""
    return (
        settled(payments)
        .filter(col("paid_at").isNotNull())
        .select(
            payment_run_date(DAILY),
            lit(sign).alias("payment_count"),
            (col("amount") * sign).alias("total_amount"),
        )
    )


def stream_restated_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``restated_totals`` as corrections update payments, change their run or delete them.

    Each correction retracts the payment's stored state from its run and adds the new state. Totals
    are committed before the corrected payments, so a replayed batch reads the same previous states.
    """
    out_dir = output_folder(spark, out_dir)
    corrected = CorrectedPayments(spark, f"{out_dir}/restated")
    totals = KeyedTable(spark, f"{out_dir}/restated_totals", ["run_date"])
    aggregates = (
        F.sum("payment_count").alias("payment_count"),
        total("total_amount").alias("total_amount"),
    )
    if not totals.exists():
        corrected.take_in(load_table(spark, data_dir, "payments"))
        totals.overwrite(
            _run_total_deltas(corrected.read(), 1).groupBy("run_date").agg(*aggregates)
        )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        corrected.set_aside(changes)
        updates = materialize(corrected.pending(changes))
        deltas = _run_total_deltas(corrected.table.matching(updates), -1).unionByName(
            _run_total_deltas(updates, 1)
        )
        add_to_totals(totals, deltas, aggregates, batch_id)
        corrected.table.upsert(updates)

    run_stream(
        stream_table(spark, data_dir, "payment_changes"), totals, process_batch, every
    )
    return totals.read().filter(col("payment_count") > 0)
