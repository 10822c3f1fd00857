"""Publish the delivered reports as catalog tables that can be queried by name in SQL."""

import posixpath
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from closebook.functions.labels import CUST_LOSS, PAYMENT, REPORTS
from closebook.functions.money import total
from closebook.functions.periods import DAILY, MONTHLY, WEEKLY, period
from closebook.operators.runs import RUN_COLUMNS, union_all
from closebook.plans.backfills import loss_report_rows, payment_report_rows
from closebook.plans.reports import published_folder
from closebook.plans.requests import PROD
from closebook.sources.tables import load_tables
from closebook.storage.published import CatalogTable
from closebook.storage.runs import RunStore


def _resolve_store(
    spark: SparkSession, schema: str, report: str, root: str | None
) -> RunStore:
    """Return a report's store in ``root``, falling back to its table's source, then the warehouse."""
    if (source_path := CatalogTable(spark, schema, report).source()) and root is None:
        root = posixpath.dirname(source_path)
    warehouse_dir = unquote(spark.conf.get("spark.sql.warehouse.dir"))
    return RunStore(
        spark, root or f"{warehouse_dir}/closebook/published/{schema}", report, schema
    )


def published_run_totals(spark: SparkSession, catalog_schema: str) -> DataFrame:
    """Return the row count and total of each non-empty published run, reading tables by name."""

    def compute_totals(report: str) -> DataFrame:
        rows = spark.table(CatalogTable(spark, catalog_schema, report).name)
        return rows.groupBy(lit(report).alias("report_type"), *RUN_COLUMNS).agg(
            count("*").alias("record_count"),
            total("amount" if report == PAYMENT else "period_amount").alias(
                "total_amount"
            ),
        )

    return union_all(*map(compute_totals, REPORTS))


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    environment: str = PROD,
    catalog_schema: str = "reports",
    since: date | None = None,
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Publish the daily payment runs and the weekly and monthly loss runs as two catalog tables.

    ``<schema>.payment`` and ``<schema>.cust_loss`` hold the full report rows by schedule and run
    date. ``since`` recomputes only the runs due on or after that date, and clears those that no
    longer have rows. ``loaded_before`` reads the sources as of that timestamp. Individual runs in
    the same environment also update these tables. Returns ``published_run_totals``.
    """
    root = out_dir and published_folder(out_dir, environment)
    payment_store, loss_store = (
        _resolve_store(spark, catalog_schema, report, root)
        for report in (PAYMENT, CUST_LOSS)
    )
    payments, policyholders, transactions, claims = load_tables(
        spark, data_dir, "payments", "policyholders", "claim_transactions", "claims"
    )
    if loaded_before:
        as_of_filter = col("loaded_at") < loaded_before
        payments = payments.filter(as_of_filter)
        transactions = transactions.filter(as_of_filter)
    if since:
        # This filter is pushed down to the scan. Losses need full history for their running totals.
        payments = payments.filter(
            col("paid_at") >= period(DAILY, lit(since))["start_time"]
        )

    rows = payment_report_rows(payments, policyholders, [DAILY])
    payment_store.replace_since(rows, [DAILY], since)
    rows = loss_report_rows(transactions, claims, [WEEKLY, MONTHLY])
    loss_store.replace_since(rows, [WEEKLY, MONTHLY], since)
    return published_run_totals(spark, catalog_schema)
