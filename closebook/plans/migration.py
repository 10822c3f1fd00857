"""Reconcile legacy SQL templates with the built-in reports, row by row, before migrating.

The old side is the output of user-supplied templates, so each historical run is a separate query
with its period bound as literals. The runs share one scan of the table filtered by those bounds,
and are batched several to a query plan. The new side computes all runs in one scan. The two sides
are then compared in a single aggregation by run and row ID, which treats null as a regular ID.
"""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, isnull, lit, when

from closebook.functions.columns import quote_name
from closebook.functions.labels import CUST_LOSS, PAYMENT
from closebook.functions.money import TOTAL_TYPE
from closebook.functions.periods import MONTHLY, period
from closebook.operators.runs import RUN_COLUMNS, run_calendar, union_all
from closebook.plans.backfills import loss_rows_through, payment_report_rows
from closebook.plans.reports import Source
from closebook.session import create_local_df, map_concurrently
from closebook.sources.tables import load_table, load_tables
from closebook.sources.templates import (
    SUFFIX,
    Period,
    SparkTables,
    bind_template,
    load_templates,
)
from closebook.storage.scratch import materialize, output_folder
from closebook.storage.tables import save_table

log = logging.getLogger(__name__)

OLD_ONLY, NEW_ONLY, DIFFERS = VERDICTS = "old_only", "new_only", "differs"

# Row count per run and row ID. Compared like a column to detect templates that return duplicates.
COPIES = "copies"

# More concurrent runs would keep more shuffle data on disk. More runs per plan would slow down
# query planning, which Spark repeats after each stage.
_RUNS_AT_ONCE, _RUNS_PER_PLAN = 8, 4

_SUMMARY_SCHEMA = f"""report_type string, run_date date, row_id bigint, verdict string,
    changed_columns string, old_amount {TOTAL_TYPE}, new_amount {TOTAL_TYPE}"""


class ComparisonSpec(NamedTuple):
    """The key column that identifies a row within a run, and the columns to compare."""

    row_id: str
    columns: Sequence[str]

    def of(self, df: DataFrame) -> DataFrame:
        """Select the run columns, the key as ``row_id`` and the compared columns."""
        row_id = col(quote_name(self.row_id)).alias("row_id")
        return df.select(*RUN_COLUMNS, row_id, *map(quote_name, self.columns))


COMPARISON_SPECS = {
    PAYMENT: ComparisonSpec("payment_id", ["amount", "customer_id", "paid_at"]),
    CUST_LOSS: ComparisonSpec("customer_id", ["amount", "to_date_amount"]),
}


def template_rows(
    source: Source,
    template: str,
    runs: DataFrame,
    spec: ComparisonSpec,
    runs_per_plan: int = 1,
) -> list[DataFrame]:
    """Evaluate a template for the given runs, either in Spark or in a database.

    Returns one DataFrame per batch of ``runs_per_plan`` runs. Within a batch, Spark reuses work
    that doesn't depend on the period, such as scanning and shuffling a joined table.
    """
    run_periods = runs.withColumn(
        "bounds", period(col("schedule_type"), "run_date")
    ).collect()
    queries = [
        bind_template(template, Period(run.bounds.start_time, run.bounds.end_time))
        for run in run_periods
    ]
    if isinstance(source, SparkTables):
        results = source.repeated(len(run_periods)).queries(queries)
    else:
        results = map_concurrently(runs.sparkSession, source.query, queries)

    def with_run_columns(run: Row, df: DataFrame) -> DataFrame:
        # The rebalance hint replaces the template's ORDER BY, which would scan the rows twice.
        run_columns = {name: lit(run[name]) for name in RUN_COLUMNS}
        return spec.of(df.hint("rebalance").withColumns(run_columns))

    plans = [
        union_all(*batch)
        for batch in batched(map(with_run_columns, run_periods, results), runs_per_plan)
    ]
    max_workers = max(_RUNS_AT_ONCE // runs_per_plan, 1)
    return map_concurrently(runs.sparkSession, materialize, plans, max_workers)


def match_rows(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Match both sides by run and ``row_id``, returning ``old_``/``new_`` values and a ``verdict``.

    The verdict is null if the sides match. Comparisons are null-safe. For rows present on both
    sides, ``changed_columns`` lists the differing columns in alphabetical order.
    """
    compared_columns = sorted([*columns, COPIES])
    combined = union_all(
        new_df.withColumn("side", lit("new")), old_df.withColumn("side", lit("old"))
    )

    def aggregate_side(side: str, name: str):
        is_side = col("side") == side
        value = (
            count_if(is_side)
            if name == COPIES
            else F.max(when(is_side, col(quote_name(name))))
        )
        return value.alias(f"{side}_{name}")

    def name_if_changed(name: str):
        old_value, new_value = (
            col(quote_name(f"{side}_{name}")) for side in ("old", "new")
        )
        return when(~old_value.eqNullSafe(new_value), name)

    agg_exprs = (
        aggregate_side(side, name)
        for name in compared_columns
        for side in ("old", "new")
    )
    changed_columns = concat_ws(",", *map(name_if_changed, compared_columns))
    verdict = (
        when(col(f"new_{COPIES}") == 0, OLD_ONLY)
        .when(col(f"old_{COPIES}") == 0, NEW_ONLY)
        .when(changed_columns != "", DIFFERS)
    )
    matched = (
        combined.groupBy(*RUN_COLUMNS, "row_id")
        .agg(*agg_exprs)
        .withColumn("verdict", verdict)
    )
    return matched.withColumn(
        "changed_columns", when(col("verdict") == DIFFERS, changed_columns)
    )


def count_matches(matched: DataFrame, runs: DataFrame) -> DataFrame:
    """Count old, new and matching rows and each verdict per run, including empty runs."""
    counts = matched.groupBy(RUN_COLUMNS).agg(
        F.sum(f"old_{COPIES}").alias("old_rows"),
        F.sum(f"new_{COPIES}").alias("new_rows"),
        count_if(isnull("verdict")).alias("agreeing_rows"),
        *(count_if(col("verdict") == verdict).alias(verdict) for verdict in VERDICTS),
    )
    return runs.join(counts, RUN_COLUMNS, "left").fillna(0)


def check_report(
    source: Source,
    template: str,
    builtin_rows: DataFrame,
    runs: DataFrame,
    spec: ComparisonSpec,
    folder: str,
) -> DataFrame:
    """Compare a template's output with ``builtin_rows`` for the same runs and return mismatches.

    Saves the mismatches as ``disagreements`` and every run's counts as ``run_counts`` in ``folder``.
    """
    new_df = spec.of(builtin_rows)
    template_dfs = template_rows(source, template, runs, spec, _RUNS_PER_PLAN)
    old_df = union_all(new_df.limit(0), *template_dfs)
    matched = materialize(match_rows(old_df, new_df, spec.columns))
    save_table(count_matches(matched, runs), f"{folder}/run_counts")
    return save_table(
        matched.filter(col("verdict").isNotNull()), f"{folder}/disagreements"
    )


def report_migration_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_run: date = date(2023, 2, 1),
    last_run: date = date(2025, 1, 1),
    schedule: str = MONTHLY,
    template_dir: str | None = None,
) -> DataFrame:
    """Return the rows of historical runs that differ between user templates and built-in reports.

    Templates are standard SQL, loaded from ``template_dir`` if given and otherwise from the
    ``source_templates`` table. Reports without a template are skipped. The values from both sides
    and the per-run counts are saved under ``migration``.
    """
    if template_dir:
        templates = load_templates(spark, template_dir)
    else:
        all_templates = load_table(spark, data_dir, "source_templates")
        report_templates = all_templates.filter(
            col("file_name").isin([name + SUFFIX for name in COMPARISON_SPECS])
        )
        templates = {
            name.removesuffix(SUFFIX): sql for name, sql in report_templates.collect()
        }
    if missing := sorted(COMPARISON_SPECS.keys() - templates.keys()):
        log.warning("no template to compare with for: %s", ", ".join(missing))

    runs = run_calendar(spark, [schedule], first_run, last_run)
    payment_tables = load_tables(spark, data_dir, "payments", "policyholders")
    losses = loss_rows_through(
        *load_tables(spark, data_dir, "claim_transactions", "claims"), runs
    )
    losses = losses.filter(col("run_date") >= first_run)
    builtin_rows = {
        PAYMENT: payment_report_rows(
            *payment_tables, [schedule], (first_run, last_run)
        ),
        CUST_LOSS: losses.withColumnRenamed("period_amount", "amount"),
    }
    source, out_dir = SparkTables(spark, data_dir, standard_sql=True), output_folder(
        spark, out_dir
    )

    def find_mismatches(report: str) -> DataFrame:
        folder = f"{out_dir}/migration/report={report}"
        return check_report(
            source,
            templates[report],
            builtin_rows[report],
            runs,
            COMPARISON_SPECS[report],
            folder,
        ).withColumn("report_type", lit(report))

    empty_summary = create_local_df(spark, [], _SUMMARY_SCHEMA)
    mismatch_dfs = map_concurrently(
        spark, find_mismatches, sorted(COMPARISON_SPECS.keys() & templates.keys())
    )
    return union_all(
        empty_summary, *(df.to(empty_summary.schema) for df in mismatch_dfs)
    )
