"""Streaming jobs that maintain loss balances, claim statuses and attributed losses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, struct

from closebook.functions.money import total
from closebook.functions.periods import WEEKLY, reporting_run_date
from closebook.operators.joins import join_lookup, filter_to_key_range
from closebook.operators.runs import union_all
from closebook.plans.facts import (
    transaction_run_date,
    deduplicate_transactions,
    is_kind,
)
from closebook.sources.tables import load_table, stream_table
from closebook.storage.scratch import materialize, output_folder
from closebook.storage.tables import KeyedTable, Table
from closebook.streaming.batches import (
    RunningTotals,
    run_stream,
    run_deduplicated_totals,
)


def loss_balances(spark: SparkSession, out_dir: str) -> RunningTotals:
    """Return the ``cust_loss_balances`` table under ``out_dir``."""
    aggregates = (
        F.sum("losses").alias("losses"),
        total("to_date_amount").alias("to_date_amount"),
        total("reserved").alias("reserved"),
        F.max("last_booked_at").alias("last_booked_at"),
    )
    return RunningTotals(
        spark, f"{out_dir}/cust_loss_balances", "customer_id", aggregates
    )


def stream_cust_loss_balances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``cust_loss_balances`` with each customer's losses and reserve to date."""
    claims_df = load_table(spark, data_dir, "claims").filter(
        col("customer_id").isNotNull()
    )
    balances_table = loss_balances(spark, output_folder(spark, out_dir))
    transactions_df = (
        stream_table(spark, data_dir, "claim_transactions")
        .filter(col("booked_at").isNotNull())
        .drop("coverage_type_id")
    )

    def update_balances(batch_df: DataFrame, batch_id: int) -> None:
        claim_totals_df = batch_df.groupBy("claim_id").agg(
            count("*").alias("losses"),
            total().alias("to_date_amount"),
            total(where=is_kind("reserve")).alias("reserved"),
            F.max("booked_at").alias("last_booked_at"),
        )
        pruned_claims_df = filter_to_key_range(claims_df, batch_df, "claim_id").select(
            "claim_id", "customer_id"
        )
        balances_table.upsert(
            claim_totals_df.join(pruned_claims_df, "claim_id"), batch_id
        )

    run_deduplicated_totals(
        transactions_df, "txn_id", balances_table, update_balances, every
    )
    return balances_table.read()


def current_statuses(statuses_df: DataFrame) -> DataFrame:
    """Return each claim's latest status by event time, for a batch or streaming DataFrame.

    Min and max are unaffected by ordering and duplicates, so the state is one row per claim and no
    IDs need to be tracked for deduplication.
    """
    return (
        statuses_df.dropna(subset=["claim_id", "status", "changed_at"])
        .groupBy("claim_id")
        .agg(
            F.max(struct("changed_at", "status_id", "status")).alias("entry"),
            F.min("changed_at").alias("first_changed_at"),
        )
        .select(
            "claim_id",
            "entry.status_id",
            "entry.status",
            "entry.changed_at",
            "first_changed_at",
            reporting_run_date(WEEKLY, "entry.changed_at").alias("run_date"),
        )
    )


def stream_claim_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each claim's latest status in ``claim_status``. Backdated rows never replace it."""
    path = f"{output_folder(spark, out_dir)}/claim_status"
    table = KeyedTable(spark, path, ["claim_id"], ranged_by="claim_id")
    statuses_df = current_statuses(stream_table(spark, data_dir, "claim_statuses"))
    run_stream(
        statuses_df, table, lambda updates_df, _: table.upsert(updates_df), every
    )
    return table.read()


def stream_loss_attribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join transactions to their claims in ``attributed_losses``, regardless of arrival order.

    Either side can be arbitrarily late, so a stream-stream join would keep every transaction in
    state indefinitely, with all of a claim's rows in one task. Instead, only unmatched transactions
    are buffered, in a table, and each batch runs a regular join on the claim ID ranges it touches.
    """
    out_dir = output_folder(spark, out_dir)
    attributed_table = Table(spark, f"{out_dir}/attributed_losses", ["run_date"])
    claims_table = Table(
        spark, f"{out_dir}/attributed_losses_claims", ranged_by="claim_id"
    )
    pending_table = Table(
        spark, f"{out_dir}/attributed_losses_waiting", ranged_by="claim_id"
    )
    claim_columns = ["claim_id", "customer_id", "reported_at"]
    loss_columns = ["claim_id", "booked_at", "amount"]
    events_df = union_all(
        stream_table(spark, data_dir, "claims").select(claim_columns),
        stream_table(spark, data_dir, "claim_transactions").select(
            "txn_id", *loss_columns
        ),
    ).filter(col("claim_id").isNotNull())

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_claims_df = batch_df.filter(col("txn_id").isNull()).select(claim_columns)
        claims_table.append_new(new_claims_df.distinct(), "claim_id")
        retry_partitions = (
            pending_table.partitions_of(new_claims_df) if pending_table.exists() else []
        )
        candidates_df = (
            union_all(batch_df, pending_table.read(retry_partitions))
            if retry_partitions
            else batch_df
        )
        pruned_claims_df = claims_table.read(claims_table.partitions_of(batch_df))
        claims_df = pruned_claims_df.withColumn("found", lit(True))
        losses_df = deduplicate_transactions(candidates_df, *loss_columns)
        joined_df = materialize(
            join_lookup(
                losses_df, claims_df, "claim_id", "txn_id", source=candidates_df
            )
        )
        claim_age_days = datediff(
            col("booked_at").cast("date"), col("reported_at").cast("date")
        )
        matched_df = joined_df.filter("found").select(
            "txn_id",
            "claim_id",
            "customer_id",
            transaction_run_date(WEEKLY),
            "amount",
            claim_age_days.alias("claim_age_days"),
        )
        attributed_table.append_new(matched_df, "txn_id")
        unmatched_df = joined_df.filter(col("found").isNull()).select(
            "txn_id", *loss_columns
        )
        pending_table.register.publish(
            pending_table.stage(unmatched_df), replaces=retry_partitions
        )
        pending_table.compact()

    run_stream(events_df, attributed_table, process_batch, every)
    return attributed_table.read()
