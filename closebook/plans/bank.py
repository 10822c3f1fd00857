"""Ingest bank settlement files and reconcile them with check payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    get,
    greatest,
    lit,
    size,
    split,
    substring,
    when,
)

from closebook.functions.clock import utc_to_business
from closebook.functions.money import total
from closebook.functions.periods import DAILY, reporting_run_date
from closebook.operators.copies import deduplicate_by_id
from closebook.operators.runs import union_all
from closebook.plans.facts import settled
from closebook.plans.payments import normalize_pay_method
from closebook.sources.tables import load_table, load_tables
from closebook.storage.scratch import output_folder
from closebook.storage.tables import Table

# The bank's formats: a UTC time like 2024-01-15T23:04:00Z, and an amount like -12.50.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"
)
_AMOUNT_PATTERN = r"\A-?[0-9]{1,10}\.[0-9]{2}\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each ``raw_line``, formatted as ``bank_ref|settled_at|amount|note``.

    ``verdict`` is ``ok`` or the first validation error. The typed fields are only reliable when
    it is ``ok``.
    """
    bank_ref, settled_at, amount, note = (get("fields", index) for index in range(4))
    settled_utc = when(
        settled_at.rlike(_TIMESTAMP_PATTERN),
        substring(settled_at, 1, 19).try_cast("timestamp_ntz"),
    )
    validation_status = (
        when(size("fields") != 4, "bad_shape")
        .when(bank_ref == "", "bad_ref")
        .when(col("settled_local").isNull(), "bad_time")
        .when(~amount.rlike(_AMOUNT_PATTERN), "bad_amount")
        .otherwise("ok")
    )
    return (
        lines.withColumn("fields", split("raw_line", r"\|"))
        .withColumn("settled_local", utc_to_business(settled_utc))
        .select(
            *lines.columns,
            validation_status.alias("verdict"),
            bank_ref.alias("bank_ref"),
            "settled_local",
            reporting_run_date(DAILY, "settled_local").alias("run_date"),
            amount.try_cast("decimal(12,2)").alias("amount"),
            note.alias("note"),
        )
    )


def ingest_lines(lines: DataFrame, out_dir: str) -> tuple[Table, Table]:
    """Append new valid lines to ``bank_settlements`` and invalid ones to ``rejected_bank_lines``.

    Settlements are partitioned by daily run date.
    """
    parsed_df = parse_lines(lines)
    is_valid = col("verdict") == "ok"
    settlements = Table(lines.sparkSession, f"{out_dir}/bank_settlements", ["run_date"])
    settlements.append_new(parsed_df.filter(is_valid).drop("raw_line"), "line_id")
    quarantine = Table(lines.sparkSession, f"{out_dir}/rejected_bank_lines")
    quarantine.append_new(
        parsed_df.filter(~is_valid).select(*lines.columns, "verdict"), "line_id"
    )
    return settlements, quarantine


def bank_file_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the bank lines and return every stored line with its ``verdict`` and typed fields."""
    tables = ingest_lines(
        load_table(spark, data_dir, "bank_lines"), output_folder(spark, out_dir)
    )
    return union_all(*(table.read() for table in tables)).drop("file_name", "raw_line")


def reconcile_checks(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare bank and book totals for every ``bank_ref`` on a valid line or a settled check.

    The two sides are unioned and aggregated rather than joined, so a reference shared by many
    rows causes no join fan-out.
    """
    valid_lines = parse_lines(lines.select("raw_line").distinct()).filter(
        col("verdict") == "ok"
    )
    book_payments = deduplicate_by_id(
        settled(payments).filter(col("bank_ref").isNotNull()),
        "payment_id",
        "bank_ref",
        "amount",
        (normalize_pay_method() == "check").alias("is_check"),
    )
    is_book_entry = col("payment_id").isNotNull()
    outcome = (
        when(col("book_count") == 0, "bank_only")
        .when(col("bank_count") == 0, "book_only")
        .when(greatest("bank_count", "book_count") > 1, "ambiguous")
        .when(col("bank_amount") != col("book_amount"), "amount_differs")
        .otherwise("matched")
    )
    return (
        union_all(
            book_payments,
            valid_lines.select("bank_ref", "amount", lit(True).alias("is_check")),
        )
        .groupBy("bank_ref")
        .agg(
            count_if(~is_book_entry).alias("bank_count"),
            total(where=~is_book_entry).alias("bank_amount"),
            count_if(is_book_entry).alias("book_count"),
            total(where=is_book_entry).alias("book_amount"),
            bool_or("is_check").alias("is_check"),
        )
        .filter("is_check")
        .drop("is_check")
        .withColumn("outcome", outcome)
    )


def bank_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile settled check payments with the bank lines and classify each discrepancy."""
    return reconcile_checks(*load_tables(spark, data_dir, "bank_lines", "payments"))
