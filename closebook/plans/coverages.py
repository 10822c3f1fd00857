"""Monthly loss reports by coverage: breakdowns, reserve roll-forwards and payment quantiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
    percentile_approx,
)

from closebook.functions.money import to_money, total, sum_over_window
from closebook.functions.periods import MONTHLY
from closebook.operators.joins import join_lookup
from closebook.operators.runs import fill_missing_runs, cumulative_window
from closebook.plans.facts import (
    UNKNOWN,
    transaction_run_date,
    deduplicate_transactions,
    is_kind,
    with_claim_territory,
)
from closebook.sources.tables import load_tables

# The relative rank error of the approximate payment quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _transactions_with_coverage(
    transactions: DataFrame, coverage_types: DataFrame, *columns: str
) -> DataFrame:
    """Return deduplicated transactions with monthly ``run_date``, ``typecode`` and ``amount``."""
    deduplicated = deduplicate_transactions(
        transactions,
        transaction_run_date(MONTHLY),
        "coverage_type_id",
        "amount",
        *columns
    )
    typecodes = coverage_types.select("coverage_type_id", "typecode")
    enriched = join_lookup(
        deduplicated, typecodes, "coverage_type_id", "txn_id", source=transactions
    )
    return enriched.fillna({"typecode": UNKNOWN})


def break_down_losses(
    transactions: DataFrame,
    claims: DataFrame,
    policyholders: DataFrame,
    coverage_types: DataFrame,
) -> DataFrame:
    """Aggregate each monthly run by coverage and territory, with subtotals and a grand total."""
    per_claim = (
        _transactions_with_coverage(transactions, coverage_types, "claim_id")
        .groupBy("run_date", "typecode", "claim_id")
        .agg(count("*").alias("losses"), F.sum("amount").alias("amount"))
    )

    def label_subtotal(name: str) -> Column:
        return coalesce(name, lit("all")).alias(name)

    levels = lit(["detail", "coverage", "territory", "total"])
    grouping_sets = [("typecode", "territory"), ("typecode",), ("territory",), ()]
    return (
        with_claim_territory(per_claim, claims, policyholders)
        .groupingSets(
            [("run_date", *dims) for dims in grouping_sets],
            "run_date",
            *grouping_sets[0]
        )
        .agg(
            levels[grouping_id().cast("int")].alias("level"),
            F.sum("losses").alias("losses"),
            count_distinct("claim_id").alias("claim_count"),
            total().alias("loss_amount"),
        )
        .select(
            "run_date",
            "level",
            label_subtotal("typecode"),
            label_subtotal("territory"),
            "losses",
            "claim_count",
            "loss_amount",
        )
    )


def loss_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down every monthly loss report by coverage and territory, with subtotals."""
    table_names = "claim_transactions", "claims", "policyholders", "coverage_types"
    return break_down_losses(*load_tables(spark, data_dir, *table_names))


def roll_reserves_forward(
    transactions: DataFrame, coverage_types: DataFrame
) -> DataFrame:
    """Compute each coverage's monthly opening reserve, increases, releases and closing reserve.

    Months with no activity are included.
    """
    movements = (
        _transactions_with_coverage(
            transactions.filter(is_kind("reserve")), coverage_types
        )
        .groupBy("typecode", "run_date")
        .agg(
            total(where=col("amount") > 0).alias("raised"),
            total(where=col("amount") < 0).alias("released"),
        )
    )
    net_change = to_money("raised") + to_money("released")
    closing_balance = sum_over_window(net_change, cumulative_window("typecode"))
    return fill_missing_runs(movements, MONTHLY, ["typecode"]).select(
        "typecode",
        "run_date",
        to_money(closing_balance - net_change).alias("opening"),
        to_money("raised").alias("raised"),
        to_money("released").alias("released"),
        closing_balance.alias("closing"),
    )


def reserve_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly loss reserve roll-forward for each coverage."""
    sources = load_tables(spark, data_dir, "claim_transactions", "coverage_types")
    return roll_reserves_forward(*sources)


def estimate_payment_sizes(
    transactions: DataFrame, coverage_types: DataFrame
) -> DataFrame:
    """Estimate claim payment quantiles per monthly run and coverage using mergeable sketches."""
    claim_payments = transactions.filter(is_kind("payment") & col("amount").isNotNull())
    quantiles = percentile_approx("amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        _transactions_with_coverage(claim_payments, coverage_types)
        .groupBy("run_date", "typecode")
        .agg(
            count("*").alias("payment_count"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
            quantiles[2].alias("p99"),
            F.max("amount").alias("max_amount"),
        )
    )


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail claim payments per monthly run and coverage."""
    sources = load_tables(spark, data_dir, "claim_transactions", "coverage_types")
    return estimate_payment_sizes(*sources)
