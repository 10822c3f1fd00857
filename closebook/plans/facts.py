"""Shared fact table transformations: run dates, deduplication and dimension lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from closebook.functions.periods import reporting_run_date
from closebook.operators.copies import deduplicate_by_id
from closebook.operators.joins import join_lookup

UNKNOWN = "unknown"


def settled(payments: DataFrame) -> DataFrame:
    """Filter to settled payments."""
    return payments.filter(col("status") == "settled")


def is_kind(kind: str) -> Column:
    """Match claim transactions of the given kind: ``payment``, ``reserve`` or ``recovery``."""
    return col("kind") == kind


def payment_run_date(schedule: str) -> Column:
    """Derive a payment's ``run_date`` from ``paid_at``."""
    return reporting_run_date(schedule, "paid_at").alias("run_date")


def transaction_run_date(schedule: str) -> Column:
    """Derive a claim transaction's ``run_date`` from ``booked_at``."""
    return reporting_run_date(schedule, "booked_at").alias("run_date")


def deduplicate_payments(payments: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate payments with a non-null ``paid_at``, keeping ``payment_id`` and ``columns``."""
    return deduplicate_by_id(
        payments.filter(col("paid_at").isNotNull()), "payment_id", *columns
    )


def deduplicate_transactions(
    transactions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Deduplicate transactions with a non-null ``booked_at``, keeping ``txn_id`` and ``columns``."""
    return deduplicate_by_id(
        transactions.filter(col("booked_at").isNotNull()), "txn_id", *columns
    )


def union_payments_and_transactions(
    payments: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Union raw payments and transactions under a common schema, dropping null event times."""

    def to_common_schema(
        df: DataFrame, table_name: str, id_col: str, time_col: str
    ) -> DataFrame:
        return df.filter(col(time_col).isNotNull()).select(
            lit(table_name).alias("source_table"),
            col(id_col).alias("row_id"),
            col(time_col).alias("time"),
            "amount",
            "loaded_at",
        )

    return to_common_schema(payments, "payments", "payment_id", "paid_at").unionByName(
        to_common_schema(transactions, "claim_transactions", "txn_id", "booked_at")
    )


def sum_by_owner(
    df: DataFrame,
    claims: DataFrame,
    owner_col: str,
    keys: Sequence[str],
    **measures: Column | str
) -> DataFrame:
    """Sum ``measures`` by ``keys`` and ``owner_col``, the claim's ``customer_id`` or ``policy_id``.

    Rows without a known owner are dropped. Rows are pre-aggregated per claim before the join to
    avoid data skew from very large claims or fleet customers.
    """
    owners = claims.filter(col(owner_col).isNotNull()).select("claim_id", owner_col)
    return (
        df.groupBy("claim_id", *keys)
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .join(owners, "claim_id")
        .groupBy(owner_col, *keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def with_territory(df: DataFrame, id_col: str, policyholders: DataFrame) -> DataFrame:
    """Add the ``territory`` of each row's customer, defaulting to 'unknown'."""
    territories = policyholders.select("customer_id", "territory")
    return join_lookup(df, territories, "customer_id", id_col).fillna(
        {"territory": UNKNOWN}
    )


def with_claim_territory(
    per_claim: DataFrame, claims: DataFrame, policyholders: DataFrame
) -> DataFrame:
    """Add the customer's ``territory`` to per-claim aggregates, defaulting to 'unknown'."""
    territories = with_territory(claims, "claim_id", policyholders).select(
        "claim_id", "territory"
    )
    return per_claim.join(territories, "claim_id", "left").fillna(
        {"territory": UNKNOWN}
    )
