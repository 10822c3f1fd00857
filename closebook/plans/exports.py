"""CSV and Excel report exports. Each job returns data read back from the files it wrote."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, min_by, when

from closebook import xlsx
from closebook.functions.clock import to_business_time, truncate_to_seconds
from closebook.functions.labels import PAYMENT, parse_file_name
from closebook.functions.money import total
from closebook.functions.periods import MONTHLY, reporting_run_date
from closebook.operators.copies import deduplicate_if_skewed
from closebook.operators.joins import join_lookup
from closebook.operators.runs import assign_runs
from closebook.sources.tables import load_table, load_tables
from closebook.sources.workbooks import base_name
from closebook.storage.runs import CsvRunStore
from closebook.storage.scratch import output_folder
from closebook.storage.workbooks import WorkbookStore


def report_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the claims reported in each month as CSV, preserving free-text fields."""
    claims = load_table(spark, data_dir, "claims").select(
        "claim_id", "customer_id", "reported_at", "injured", "description"
    )
    store = CsvRunStore(spark, output_folder(spark, out_dir), "new_claims")
    exported = store.replace_schedules(
        assign_runs(claims, "reported_at", [MONTHLY]), MONTHLY
    )
    return exported.drop("schedule_type")


def control_totals(sheets: DataFrame, prefix: str) -> DataFrame:
    """Compute each workbook's row count, total amount, and first and last payment id."""
    data_row_no = when(col("row_no") > 0, col("row_no"))
    parsed_name = parse_file_name(prefix, col("file_name"))
    return (
        sheets.groupBy(base_name().alias("file_name"))
        .agg(
            count(data_row_no).alias("record_count"),
            total("values.amount").alias("total_amount"),
            min_by("values.payment_id", data_row_no).alias("first_payment_id"),
            max_by("values.payment_id", data_row_no).alias("last_payment_id"),
        )
        .select(
            parsed_name["run_date"].alias("run_date"),
            parsed_name["part"].alias("part"),
            "*",
        )
    )


def workbook_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_file: int = 5000,
    expected_runs: Sequence[date] = (date(2025, 2, 1),),
    catalog_schema: str | None = None,
    refuse_surplus_parts: bool = False,
    keep_part_count: bool = False,
) -> DataFrame:
    """Write workbooks for all monthly payment runs and return each file's control totals.

    A run in ``expected_runs`` gets a workbook even if it has no payments. See ``WorkbookStore`` for
    how the last three options protect readers from stale part files after a smaller rerun.
    """
    payments = load_table(spark, data_dir, "payments")
    report_rows = deduplicate_if_skewed(
        payments, "payment_id", "paid_at", "customer_id", "amount", "status"
    )
    run_rows = assign_runs(report_rows, "paid_at", [MONTHLY]).drop("schedule_type")
    root = f"{output_folder(spark, out_dir)}/workbooks"
    store = WorkbookStore(
        spark,
        root,
        PAYMENT,
        rows_per_file=rows_per_file,
        catalog_schema=catalog_schema,
        refuse_surplus_parts=refuse_surplus_parts,
        keep_part_count=keep_part_count,
    )
    runs = store.write_runs(
        run_rows, MONTHLY, ["paid_at", "payment_id"], expected_runs, distinct=True
    )
    return control_totals(store.read(runs), store.prefix)


def payment_details(payments: DataFrame, policies: DataFrame) -> DataFrame:
    """Return payments with their memo and policy terms, assigned to monthly runs by load time.

    The result may contain duplicates, which the workbook writer drops while sorting.
    """
    term_columns = "term_start", "autopay", "driving_score", "coverages"
    payment_rows = deduplicate_if_skewed(
        payments, "payment_id", "policy_id", "amount", "loaded_at", "memo"
    )
    policy_terms = policies.select("policy_id", *term_columns)
    return join_lookup(
        payment_rows, policy_terms, "policy_id", "payment_id", source=payments
    ).select(
        reporting_run_date(MONTHLY, to_business_time("loaded_at")).alias("run_date"),
        "payment_id",
        "amount",
        "loaded_at",
        "memo",
        *term_columns,
    )


def workbook_cell_types(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_file: int = 50_000,
) -> DataFrame:
    """Export payment details covering every column type and return the cell values read back."""
    root = f"{output_folder(spark, out_dir)}/workbooks"
    store = WorkbookStore(
        spark, root, "payment_detail", rows_per_file=rows_per_file, cut_long_text=True
    )
    details = payment_details(*load_tables(spark, data_dir, "payments", "policies"))
    sheets = store.read(
        store.write_runs(details, MONTHLY, ["payment_id"], distinct=True)
    )

    score = col("values.driving_score")
    score_cell_type = col("kinds.driving_score")
    infinity_text = when(score == float("inf"), "inf").when(
        score == float("-inf"), "-inf"
    )
    return sheets.filter(col("row_no") > 0).select(
        "values.payment_id",
        "values.amount",
        truncate_to_seconds(col("values.loaded_at")).alias("loaded_local"),
        "values.memo",
        "values.term_start",
        "values.autopay",
        when(score_cell_type == xlsx.NUMBER, score).alias("driving_score"),
        when(score_cell_type == xlsx.TEXT, infinity_text).alias("score_text"),
        "values.coverages",
    )
