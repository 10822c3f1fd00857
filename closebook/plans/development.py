"""Loss development by accident month: the loss triangle and its chain-ladder projection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lead,
    lit,
    product,
    trunc,
    when,
)

from closebook.functions.money import safe_divide, total, sum_over_window
from closebook.functions.periods import MONTHLY, calendar_months_between, shift_run_date
from closebook.operators.runs import fill_missing_runs, cumulative_window
from closebook.plans.facts import (
    transaction_run_date,
    deduplicate_transactions,
    is_kind,
)
from closebook.sources.tables import load_tables


def build_triangle(transactions: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute cumulative paid and incurred losses and claim counts by accident month and age.

    A claim is counted in its first booking month, so a running sum of new claims gives the distinct
    count. After the second aggregation there is only one row per accident month and monthly run.
    """
    loss_month = trunc(col("loss_at").cast("date"), "month").alias("loss_month")
    first_run = shift_run_date(MONTHLY, "loss_month", 1)
    is_new_claim = col("run_date") == F.min("run_date").over(
        Window.partitionBy("claim_id")
    )
    incremental_losses = (
        deduplicate_transactions(
            transactions, "claim_id", transaction_run_date(MONTHLY), "kind", "amount"
        )
        .groupBy("claim_id", "run_date")
        .agg(total(where=is_kind("payment")).alias("paid"), total().alias("incurred"))
        .join(claims.select("claim_id", loss_month), "claim_id")
        .filter(col("run_date") >= first_run)
        .withColumn("is_new", is_new_claim)
        .groupBy("loss_month", "run_date")
        .agg(
            total("paid").alias("paid"),
            total("incurred").alias("incurred"),
            count_if("is_new").alias("new_claims"),
        )
    )
    to_date_window = cumulative_window("loss_month")
    return fill_missing_runs(
        incremental_losses, MONTHLY, ["loss_month"], since=first_run
    ).select(
        "loss_month",
        calendar_months_between(first_run, "run_date").alias("age_months"),
        sum_over_window("paid", to_date_window).alias("paid_to_date"),
        sum_over_window("incurred", to_date_window).alias("incurred_to_date"),
        coalesce(F.sum("new_claims").over(to_date_window), lit(0)).alias(
            "claims_to_date"
        ),
    )


def loss_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly loss development triangle by accident month."""
    return build_triangle(*load_tables(spark, data_dir, "claim_transactions", "claims"))


def chain_ladder(triangle: DataFrame) -> DataFrame:
    """Project each accident month's ultimate paid loss using older months' age-to-age factors."""
    loss_month_window = Window.partitionBy("loss_month").orderBy("age_months")
    age_window = Window.partitionBy("age_months")
    base_paid = when(col("next_paid").isNotNull(), col("paid_to_date"))
    link_ratio = safe_divide(
        F.sum("next_paid").over(age_window), F.sum(base_paid).over(age_window)
    )
    is_oldest_month = col("loss_month") == F.min("loss_month").over(age_window)
    age_desc_window = Window.orderBy(desc("age_months"))
    cumulative_factor = coalesce(product("growth").over(age_desc_window), lit(1.0))
    return (
        triangle.withColumn("next_paid", lead("paid_to_date").over(loss_month_window))
        .withColumn("growth", when(is_oldest_month, link_ratio))
        .withColumn("development_factor", cumulative_factor)
        .filter(col("next_paid").isNull())
        .select(
            "loss_month",
            col("age_months").alias("latest_age"),
            "paid_to_date",
            "development_factor",
            (col("paid_to_date") * col("development_factor")).alias("projected_amount"),
        )
    )


def loss_development_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain-ladder projection of ultimate paid loss for each accident month."""
    transactions, claims = load_tables(spark, data_dir, "claim_transactions", "claims")
    return chain_ladder(build_triangle(transactions.filter(is_kind("payment")), claims))
