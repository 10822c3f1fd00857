"""Policy exposure analytics: in-force coverage, earned premium, arrears, lapses and renewals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    struct,
    trunc,
    when,
)

from closebook.functions.clock import timestamp_ntz_lit
from closebook.functions.money import (
    TOTAL_TYPE,
    to_money,
    safe_divide,
    total,
    sum_over_window,
)
from closebook.functions.periods import (
    MONTHLY,
    WEEKLY,
    reporting_run_date,
    run_dates,
    shift_run_date,
)
from closebook.operators.chains import resolve_chain_roots
from closebook.operators.runs import in_runs, cumulative_window, union_all
from closebook.operators.spans import merge_spans
from closebook.plans.facts import (
    transaction_run_date,
    deduplicate_payments,
    deduplicate_transactions,
    settled,
    sum_by_owner,
    with_claim_territory,
    with_territory,
)
from closebook.sources.tables import load_table, load_tables
from closebook.storage.scratch import materialize

# Minimum earned premium for a loss ratio to be meaningful.
_MIN_PREMIUM = 0.01


def with_cover_end(policies: DataFrame) -> DataFrame:
    """Add ``cover_end``, the exclusive end date, and keep policies that cover at least one day."""
    return (
        policies.filter(col("term_end").isNotNull())
        .withColumn("cover_end", least("term_end", "cancelled_on"))
        .filter(col("term_start") < col("cover_end"))
    )


def count_in_force(
    policies: DataFrame, coverage_types: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Count in-force policies and customers per coverage on the day before each monthly run.

    ``first_run`` and ``last_run`` must each be the first of a month. A policy is in force for a
    span of runs. Each customer's spans are merged so that the customer is counted once per run,
    and identical spans are pre-aggregated before being exploded into runs.
    """
    exclusive_end = shift_run_date(
        MONTHLY, least(trunc("cover_end", "month"), lit(last_run)), 1
    )
    policy_spans = (
        with_cover_end(policies)
        .select(
            "customer_id",
            "coverages",
            greatest(reporting_run_date(MONTHLY, "term_start"), lit(first_run)).alias(
                "since"
            ),
            exclusive_end.alias("end"),
        )
        .filter(col("since") < col("end"))
        .withColumn("typecode", explode(array_distinct("coverages")))
        .drop("coverages")
    )
    customer_spans = merge_spans(
        policy_spans.filter(col("customer_id").isNotNull()),
        ["customer_id", "typecode"],
        "since",
        "end",
    )

    def count_per_run(spans: DataFrame, count_col: str) -> DataFrame:
        span_counts = spans.groupBy("typecode", "since", "end").agg(
            count("*").alias(count_col)
        )
        runs = run_dates(MONTHLY, "since", date_sub("end", 1))
        return span_counts.select(
            explode(runs).alias("run_date"), "typecode", count_col
        )

    counts = (
        union_all(
            count_per_run(policy_spans, "policy_count"),
            count_per_run(customer_spans, "customer_count"),
        )
        .groupBy("run_date", "typecode")
        .agg(*(F.sum(name).alias(name) for name in ("policy_count", "customer_count")))
    )
    all_runs = explode(run_dates(MONTHLY, lit(first_run), lit(last_run))).alias(
        "run_date"
    )
    spine = coverage_types.select(all_runs, "typecode")
    return spine.join(counts, spine.columns, "left").fillna(0)


def coverage_in_force(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2023, 2, 1),
    last_run: date = date(2025, 1, 1),
) -> DataFrame:
    """Return in-force policy and customer counts per coverage at each month end."""
    sources = load_tables(spark, data_dir, "policies", "coverage_types")
    return count_in_force(*sources, first_run, last_run)


def earn_premium(policies: DataFrame, first_run: date, last_run: date) -> DataFrame:
    """Compute each policy's pro rata ``earned_premium`` per monthly run it overlaps in the range."""
    runs = run_dates(
        MONTHLY,
        greatest(reporting_run_date(MONTHLY, "term_start"), lit(first_run)),
        least(reporting_run_date(MONTHLY, date_sub("cover_end", 1)), lit(last_run)),
    )
    covered_days = datediff(
        least("cover_end", "run_date"),
        greatest("term_start", shift_run_date(MONTHLY, "run_date", -1)),
    )
    earned_premium = (
        col("premium").cast("double")
        * covered_days
        / datediff("term_end", "term_start")
    )
    return (
        with_cover_end(policies)
        .withColumn("run_date", explode(runs))
        .withColumn("earned_premium", earned_premium)
    )


def compare_losses_with_premium(
    policies: DataFrame,
    policyholders: DataFrame,
    claims: DataFrame,
    transactions: DataFrame,
    first_run: date,
    last_run: date,
) -> DataFrame:
    """Compute earned premium, booked losses and the loss ratio by monthly run and territory."""
    premiums = earn_premium(
        with_territory(policies, "policy_id", policyholders), first_run, last_run
    )
    transactions_in_range = transactions.filter(
        in_runs("booked_at", [MONTHLY], first_run, last_run)
    )
    booked_losses = (
        deduplicate_transactions(
            transactions_in_range, "claim_id", transaction_run_date(MONTHLY), "amount"
        )
        .groupBy("claim_id", "run_date")
        .agg(F.sum("amount").alias("amount"))
    )
    earned_premium = col("earned_premium")
    return (
        union_all(premiums, with_claim_territory(booked_losses, claims, policyholders))
        .groupBy("run_date", "territory")
        .agg(
            coalesce(F.sum(earned_premium), lit(0.0)).alias("earned_premium"),
            total().alias("loss_amount"),
        )
        .withColumn(
            "loss_ratio",
            when(
                earned_premium >= _MIN_PREMIUM,
                safe_divide("loss_amount", earned_premium),
            ),
        )
    )


def monthly_loss_ratio(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2023, 2, 1),
    last_run: date = date(2025, 1, 1),
) -> DataFrame:
    """Return the monthly ratio of booked losses to earned premium by territory."""
    table_names = "policies", "policyholders", "claims", "claim_transactions"
    return compare_losses_with_premium(
        *load_tables(spark, data_dir, *table_names), first_run, last_run
    )


def find_arrears(
    policies: DataFrame, payments: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Find policies whose settled payments are less than their earned premium at each monthly run.

    Payments are aggregated per policy and run before the join, and policies are exploded into runs
    only after it, so each window partition has at most one row per run.
    """
    run_date = col("run_date")
    settled_payments = settled(payments).filter(
        col("policy_id").isNotNull() & (col("paid_at") < timestamp_ntz_lit(last_run))
    )
    receipt_run_date = greatest(
        reporting_run_date(MONTHLY, "paid_at"), lit(first_run)
    ).alias("run_date")
    receipts = (
        deduplicate_payments(settled_payments, "policy_id", receipt_run_date, "amount")
        .groupBy("policy_id", "run_date")
        .agg(total().alias("amount"))
        .groupBy("policy_id")
        .agg(
            map_from_entries(collect_list(struct("run_date", "amount"))).alias(
                "receipts"
            )
        )
    )

    policy_first_run = greatest(
        reporting_run_date(MONTHLY, "term_start"), lit(first_run)
    )
    covered_days = datediff(least("term_end", "cancelled_on", run_date), "term_start")
    cent_days = (col("premium") * 100).cast("bigint") * greatest(covered_days, lit(0))
    earned_cents = call_function("div", cent_days, datediff("term_end", "term_start"))
    # A policy's first run also includes payments made before its term started.
    receipts_to_date = map_values(
        map_filter("receipts", lambda run, _: run <= run_date)
    )
    opening_balance = aggregate(
        receipts_to_date, to_money(lit(0)), lambda acc, x: to_money(acc + x)
    )
    collected_in_run = when(run_date == policy_first_run, opening_balance).otherwise(
        col("receipts")[run_date]
    )
    policy_window = cumulative_window("policy_id")
    last_paid_up_run = F.max(when(col("arrears") <= 0, run_date)).over(policy_window)
    return (
        policies.filter((col("premium") > 0) & (col("term_start") < col("term_end")))
        .join(receipts, "policy_id", "left")
        .withColumn(
            "run_date", explode(run_dates(MONTHLY, policy_first_run, lit(last_run)))
        )
        .select(
            "run_date",
            "policy_id",
            "customer_id",
            to_money(earned_cents.cast("decimal(20,0)") / 100).alias("earned"),
            collected_in_run.alias("collected"),
        )
        .withColumn("collected", sum_over_window("collected", policy_window))
        .withColumn("arrears", to_money(col("earned") - col("collected")))
        .withColumn(
            "behind_since",
            coalesce(
                shift_run_date(MONTHLY, last_paid_up_run, 1),
                F.min(run_date).over(policy_window),
            ),
        )
        .filter(col("arrears") > 0)
    )


def premium_arrears_pit(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2023, 2, 1),
    last_run: date = date(2025, 1, 1),
) -> DataFrame:
    """Return policies in arrears on the first of each month in a range, and when arrears began."""
    return find_arrears(
        *load_tables(spark, data_dir, "policies", "payments"), first_run, last_run
    )


def find_lost_customers(policies: DataFrame, before: date) -> DataFrame:
    """Find each customer's continuous coverage spans that ended before a date, with the reason."""
    terms = with_cover_end(policies.filter(col("customer_id").isNotNull())).select(
        "customer_id",
        col("term_start").alias("covered_since"),
        col("cover_end").alias("lost_on"),
        when(col("cancelled_on") < col("term_end"), col("cancelled_on")).alias(
            "cut_on"
        ),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("covered_since")
    reason = when(col("cut_on") == col("lost_on"), "cancelled").otherwise("expired")
    is_lost_at_run = col("returned_on").isNull() | (
        col("returned_on") >= col("run_date")
    )
    return (
        merge_spans(terms, ["customer_id"], "covered_since", "lost_on")
        .select(
            "customer_id",
            "lost_on",
            reporting_run_date(WEEKLY, "lost_on").alias("run_date"),
            "covered_since",
            reason.alias("reason"),
            lead("covered_since").over(customer_window).alias("returned_on"),
        )
        .filter(col("lost_on") < before)
        .withColumn("lost_at_run", is_lost_at_run)
    )


def lost_customers_pit(
    spark: SparkSession, data_dir: str, before: date = date(2025, 1, 1)
) -> DataFrame:
    """Return customer churn: the customers whose last active policy ended in each weekly period."""
    return find_lost_customers(load_table(spark, data_dir, "policies"), before)


def total_renewal_chains(
    policies: DataFrame, claims: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute each term's original policy, term number, and cumulative premium and losses.

    These values are null if the renewal chain contains a cycle.
    """
    losses = deduplicate_transactions(transactions, "claim_id", "amount")
    terms = policies.select("policy_id", "prior_policy_id", "premium").join(
        sum_by_owner(losses, claims, "policy_id", [], loss="amount"),
        "policy_id",
        "left",
    )
    chains = resolve_chain_roots(
        materialize(terms), "policy_id", "prior_policy_id", ["premium", "loss"]
    )
    return chains.select(
        "policy_id",
        when(~col("looped"), col("root")).alias("first_policy_id"),
        col("length").cast("int").alias("term_no"),
        col("premium").cast(TOTAL_TYPE).alias("chain_premium"),
        col("loss").cast(TOTAL_TYPE).alias("chain_loss"),
    )


def renewal_chain_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every policy term with cumulative premium and losses over its renewal chain."""
    sources = load_tables(spark, data_dir, "policies", "claims", "claim_transactions")
    return total_renewal_chains(*sources)
