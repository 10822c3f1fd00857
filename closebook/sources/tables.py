"""Source table schemas and readers. Each table is a file or folder ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from closebook.storage.files import Folder

SCHEMAS = {
    "report_requests": """request_id bigint, submitted_at timestamp_ltz, environment string,
        report_type string, schedule_type string, odate string""",
    "report_settings": "environment string, email string, email_list array<string>",
    "report_templates": "file_name string, sql_text string",
    "source_templates": "file_name string, sql_text string",
    "coverage_types": """coverage_type_id bigint, typecode string, coverage_name string,
        retired boolean""",
    "policyholders": """customer_id bigint, customer_name string, territory string,
        merged_into_id bigint""",
    "policies": """policy_id bigint, customer_id bigint, prior_policy_id bigint, term_start date,
        term_end date, cancelled_on date, premium decimal(12,2), autopay boolean,
        driving_score double, coverages array<string>,
        vehicle struct<body: string, model_year: int>""",
    "payments": """payment_id bigint, customer_id bigint, policy_id bigint, paid_at timestamp_ntz,
        amount decimal(12,2), pay_method string, status string, bank_ref string, memo string,
        loaded_at timestamp_ltz""",
    "payment_changes": """change_id bigint, payment_id bigint, op string, customer_id bigint,
        paid_at timestamp_ntz, amount decimal(12,2), status string, changed_at timestamp_ltz""",
    "bank_lines": "line_id bigint, file_name string, raw_line string",
    "claims": """claim_id bigint, customer_id bigint, policy_id bigint, loss_at timestamp_ntz,
        reported_at timestamp_ntz, cause string, injured boolean, description string""",
    "claim_statuses": "status_id bigint, claim_id bigint, status string, changed_at timestamp_ntz",
    "claim_transactions": """txn_id bigint, claim_id bigint, coverage_type_id bigint, kind string,
        amount decimal(12,2), booked_at timestamp_ntz, loaded_at timestamp_ltz""",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables and return them in the order given."""
    return [load_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a source table as a stream of its existing and newly arriving files."""
    if not Folder(spark, data_dir).exists(f"{name}.parquet"):
        raise FileNotFoundError(f"no table {name} in {data_dir}")
    # The braces make the path a glob, since the file source only accepts a single file as a glob.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
