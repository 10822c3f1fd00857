"""Customer loss reports: incremental history, statements, rankings and merged accounts."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from closebook.functions.money import to_money, total, sum_over_window
from closebook.functions.periods import MONTHLY, shift_run_date
from closebook.operators.chains import resolve_chain_roots
from closebook.operators.joins import join_lookup
from closebook.operators.ordered import number_rows
from closebook.operators.runs import cumulative_window, union_all
from closebook.plans.facts import (
    transaction_run_date,
    deduplicate_payments,
    deduplicate_transactions,
    payment_run_date,
    settled,
    sum_by_owner,
)
from closebook.sources.loads import Load
from closebook.sources.tables import load_tables
from closebook.storage.scratch import materialize, output_folder
from closebook.storage.tables import KeyedTable


def monthly_losses(transactions: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate ``period_losses`` and ``period_amount`` per customer and monthly run."""
    losses = deduplicate_transactions(
        transactions, "claim_id", transaction_run_date(MONTHLY), "amount"
    )
    return sum_by_owner(
        losses,
        claims,
        "customer_id",
        ["run_date"],
        period_losses=lit(1),
        period_amount="amount",
    ).withColumn("period_amount", to_money("period_amount"))


class LossHistory:
    """The ``cust_loss_history`` table of all monthly loss reports, updated incrementally."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.table = KeyedTable(
            spark, f"{out_dir}/cust_loss_history", ["run_date", "customer_id"]
        )

    def update(
        self, transactions: DataFrame, claims: DataFrame, cutoff: datetime | None = None
    ) -> None:
        """Aggregate and upsert the transactions loaded between the last watermark and ``cutoff``.

        This is a no-op if the watermark has already reached ``cutoff``. Earlier transactions are
        not reread, and only the batch's customers are rewritten, from their first affected month.
        """
        load = Load.next_for(self.table, transactions, cutoff)
        if load is None:
            return
        batch_id = lit(load.number)
        losses = monthly_losses(load.new(transactions), claims).withColumn(
            "last_batch", batch_id
        )
        if self.table.exists():
            losses = materialize(losses)
            existing = self.table.read().join(
                losses.select("customer_id"), "customer_id", "left_semi"
            )
            losses = (
                union_all(losses, existing)
                .repartition("customer_id")
                .groupBy(self.table.key)
                .agg(
                    F.sum("period_losses").alias("period_losses"),
                    total("period_amount").alias("period_amount"),
                    F.max("last_batch").alias("last_batch"),
                )
            )
        restated = losses.select(
            *self.table.key,
            "period_losses",
            "period_amount",
            sum_over_window("period_amount", cumulative_window("customer_id")).alias(
                "to_date_amount"
            ),
            F.max("last_batch")
            .over(cumulative_window("customer_id"))
            .alias("last_batch"),
        )
        self.table.upsert(restated.filter(col("last_batch") == batch_id), **load.marks)


def cust_loss_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    splits: Sequence[datetime] = (
        datetime(2023, 7, 1, tzinfo=timezone.utc),
        datetime(2024, 1, 1, tzinfo=timezone.utc),
        datetime(2024, 7, 1, tzinfo=timezone.utc),
    ),
) -> DataFrame:
    """Build the monthly loss history with incremental upserts, including late-arriving rows.

    Each load timestamp in ``splits`` after the current watermark ends a batch. A final batch
    processes the remaining rows.
    """
    history = LossHistory(spark, output_folder(spark, out_dir))
    sources = load_tables(spark, data_dir, "claim_transactions", "claims")
    for cutoff in (*splits, None):
        history.update(*sources, cutoff)
    return history.table.read()


def build_statements(
    payments: DataFrame, transactions: DataFrame, claims: DataFrame
) -> DataFrame:
    """Sum settled payments and losses per customer and monthly run, with running totals."""
    settled_payments = settled(payments).filter(col("customer_id").isNotNull())
    deduplicated = deduplicate_payments(
        settled_payments, "customer_id", payment_run_date(MONTHLY), "amount"
    )
    return (
        union_all(deduplicated, monthly_losses(transactions, claims))
        .groupBy("customer_id", "run_date")
        .agg(
            total("amount").alias("paid_amount"),
            total("period_amount").alias("loss_amount"),
        )
        .withColumns(
            {
                "paid_to_date": sum_over_window(
                    "paid_amount", cumulative_window("customer_id")
                ),
                "loss_to_date": sum_over_window(
                    "loss_amount", cumulative_window("customer_id")
                ),
            }
        )
        .withColumn("net_to_date", to_money(col("paid_to_date") - col("loss_to_date")))
    )


def customer_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the payment and loss reports into one row per customer and month."""
    sources = load_tables(spark, data_dir, "payments", "claim_transactions", "claims")
    return build_statements(*sources)


def rank_customers(
    losses: DataFrame, policyholders: DataFrame, top_n: int
) -> DataFrame:
    """Return the top N customers per run in ``monthly_losses``, with their previous month's rank.

    Ranking uses a single distributed sort, so neither a large run nor a large ``top_n`` has to fit
    in one task or a broadcast.
    """
    positive_losses = losses.filter(col("period_amount") > 0).select(
        "run_date",
        "customer_id",
        "period_amount",
        (-col("period_amount")).alias("saving"),
    )
    ranked = number_rows(positive_losses, ["run_date"], ["saving", "customer_id"])
    rank = col("row_no").cast("int")
    top_customers = ranked.filter(col("row_no") <= top_n).withColumn("place", rank)

    join_keys = ["run_date", "customer_id"]
    next_run_date = shift_run_date(MONTHLY, "run_date", 1).alias("run_date")
    previous_ranks = ranked.select(
        next_run_date, "customer_id", rank.alias("previous_place")
    )
    names = policyholders.join(top_customers, "customer_id", "left_semi")
    enriched = top_customers.join(previous_ranks, join_keys, "left").join(
        names, "customer_id", "left"
    )
    return enriched.select(
        "run_date",
        "place",
        "customer_id",
        "customer_name",
        "period_amount",
        "previous_place",
    )


def top_loss_customers(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the customers with the highest loss amounts in each monthly report."""
    transactions, claims, policyholders = load_tables(
        spark, data_dir, "claim_transactions", "claims", "policyholders"
    )
    return rank_customers(monthly_losses(transactions, claims), policyholders, top_n)


def group_merged_accounts(
    policyholders: DataFrame, claims: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each account with its surviving account id, its own losses and its group's totals."""
    losses = deduplicate_transactions(transactions, "claim_id", "amount")
    account_losses = sum_by_owner(
        losses, claims, "customer_id", [], own_amount="amount"
    )
    accounts = materialize(
        resolve_chain_roots(policyholders, "customer_id", "merged_into_id")
        .join(account_losses, "customer_id", "left")
        .select(
            "customer_id",
            col("root").alias("survivor_id"),
            "looped",
            to_money("own_amount").alias("own_amount"),
        )
    )
    group_totals = materialize(
        accounts.groupBy("survivor_id").agg(
            count("*").alias("group_accounts"),
            total("own_amount").alias("group_amount"),
        )
    )
    enriched = join_lookup(accounts, group_totals, "survivor_id", "customer_id")
    return enriched.select(*accounts.columns, "group_accounts", "group_amount")


def merged_account_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve merged accounts to the surviving customer and sum losses across the duplicates."""
    sources = load_tables(
        spark, data_dir, "policyholders", "claims", "claim_transactions"
    )
    return group_merged_accounts(*sources)
