"""Process the run request queue: validate requests, derive their outputs and find missed runs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from closebook.functions import labels
from closebook.functions.clock import BUSINESS_ZONE, to_business_time, with_run_date
from closebook.functions.periods import SCHEDULES, closing_time, due_date, period
from closebook.operators.runs import run_calendar, union_all
from closebook.sources.tables import load_table, load_tables
from closebook.storage.scratch import output_folder
from closebook.storage.tables import KeyedTable, Table, save_table

ENVIRONMENTS = DEV, PROD = ("dev", "prod")


def _is_null_or_not_in(col_name: str, allowed: tuple[str, ...]) -> Column:
    return col(col_name).isNull() | ~col(col_name).isin(*allowed)


def with_run_clock(requests: DataFrame) -> DataFrame:
    """Add ``run_at`` and its ``run_date``; both are null if the requested date is invalid."""
    run_at = with_run_date(to_business_time("submitted_at"), col("odate"))
    with_run_at = requests.withColumn("run_at", run_at)
    return with_run_at.withColumn("run_date", col("run_at").cast("date"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``run_at``, ``run_date`` and a ``verdict``: ``ok`` or the first validation error."""
    verdict = (
        when(~col("environment").isin(*ENVIRONMENTS), "bad_environment")
        .when(_is_null_or_not_in("report_type", labels.REPORTS), "bad_report")
        .when(_is_null_or_not_in("schedule_type", SCHEDULES), "bad_schedule")
        .when(col("run_at").isNull(), "bad_date")
        .otherwise("ok")
    )
    return with_run_clock(requests).withColumn("verdict", verdict)


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return valid requests with ``run_at`` and ``run_date``; the environment defaults to ``dev``."""
    valid = validate_requests(requests).filter(col("verdict") == "ok")
    return valid.fillna({"environment": DEV})


def get_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return invalid requests with their original values and their ``verdict``."""
    invalid = validate_requests(requests).filter(col("verdict") != "ok")
    return invalid.select(*requests.columns, "verdict")


def quarantine_requests(requests: DataFrame, out_dir: str) -> Table:
    """Append new invalid requests to the ``rejected_requests`` table."""
    rejected_table = Table(requests.sparkSession, f"{out_dir}/rejected_requests")
    rejected_table.append_new(get_invalid_requests(requests), "request_id")
    return rejected_table


def request_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the queue into ``accepted_requests`` and ``rejected_requests``; return each verdict."""
    out_dir = output_folder(spark, out_dir)
    requests = load_table(spark, data_dir, "report_requests")
    accepted_table = Table(spark, f"{out_dir}/accepted_requests")
    accepted_table.append_new(get_valid_requests(requests), "request_id")
    return union_all(
        accepted_table.read().select(
            "request_id", "verdict", "environment", "run_date"
        ),
        quarantine_requests(requests, out_dir).read().select("request_id", "verdict"),
    )


def requested_file_name(prefix: str) -> Column:
    """Return the ``file_name`` of the first workbook that a request produces."""
    run_columns = col("report_type"), col("schedule_type"), col("run_date")
    return labels.file_name(prefix, *run_columns).alias("file_name")


def with_addresses(runs: DataFrame, settings: DataFrame) -> DataFrame:
    """Add ``addresses``: the environment's ``email_list``, falling back to its single ``email``."""
    fallback_addresses = when(col("email").isNotNull(), array("email"))
    # At most two rows, one per environment, so this is safe to broadcast.
    address_lookup = settings.filter(col("environment").isin(*ENVIRONMENTS)).select(
        "environment",
        array_compact(coalesce("email_list", fallback_addresses)).alias("addresses"),
    )
    return runs.join(broadcast(address_lookup), "environment", "left")


def with_delivery_metadata(
    runs: DataFrame, settings: DataFrame, prefix: str
) -> DataFrame:
    """Add the columns needed for email delivery: period, file name, labels and routing.

    ``runs`` must already have ``run_at`` and ``run_date``.
    """
    report = col("report_type")
    schedule = col("schedule_type")
    run_date = col("run_date")
    bounds = period(schedule, run_date)
    return with_addresses(runs, settings).select(
        *runs.columns,
        lit(BUSINESS_ZONE).alias("time_zone"),
        bounds["start_time"].alias("start_time"),
        bounds["end_time"].alias("end_time"),
        requested_file_name(prefix),
        labels.run_label(col("run_at")).alias("run_label"),
        labels.month_label(run_date).alias("month_label"),
        labels.subject(prefix, report, schedule, run_date).alias("subject"),
        labels.is_delivered(report, schedule).alias("deliver"),
        array_join("addresses", ",").alias("recipients"),
    )


def run_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefix: str = labels.DEFAULT_PREFIX,
) -> DataFrame:
    """Write ``run_manifest`` with one row per valid request, and return its labels and routing."""
    requests, settings = load_tables(
        spark, data_dir, "report_requests", "report_settings"
    )
    manifest = with_delivery_metadata(
        get_valid_requests(requests).drop("verdict"), settings, prefix
    )
    return save_table(manifest, f"{output_folder(spark, out_dir)}/run_manifest").select(
        "request_id",
        "file_name",
        "run_label",
        "month_label",
        "subject",
        "deliver",
        "recipients",
    )


def register_files(requests: DataFrame, out_dir: str, prefix: str) -> KeyedTable:
    """Upsert the latest request for each file into ``report_files``.

    Each valid request is logged once in ``file_requests``, and the affected files' rows are
    recomputed from that log, so the update is idempotent and independent of arrival order.
    """
    spark = requests.sparkSession
    request_log = Table(spark, f"{out_dir}/file_requests")
    report_files = KeyedTable(
        spark, f"{out_dir}/report_files", ["environment", "file_name"]
    )
    log_entries = get_valid_requests(requests).select(
        "request_id",
        "submitted_at",
        "environment",
        requested_file_name(prefix),
        "run_date",
    )
    request_log.append_new(log_entries, "request_id")
    report_files.upsert(
        request_log.read()
        .groupBy(*report_files.key, "run_date")
        .agg(
            F.max(struct("submitted_at", "request_id"))["request_id"].alias(
                "request_id"
            ),
            (count("*") - 1).alias("overwritten"),
        )
        .join(
            log_entries.select(report_files.key).distinct(),
            report_files.key,
            "left_semi",
        )
    )
    return report_files


def latest_report_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefix: str = labels.DEFAULT_PREFIX,
) -> DataFrame:
    """Return each report file with its latest request and the number of times it was overwritten."""
    requests = load_table(spark, data_dir, "report_requests")
    return register_files(requests, output_folder(spark, out_dir), prefix).read()


def find_missed_runs(requests: DataFrame, first_run: date, last_run: date) -> DataFrame:
    """Find deliverable runs due in a range with no valid production request after period close."""
    due_runs = union_all(
        *(
            run_calendar(requests.sparkSession, [schedule], first_run, last_run).select(
                lit(report).alias("report_type"), "*"
            )
            for report, schedule in labels.SUBJECTS
        )
    )
    schedule = col("schedule_type")
    is_early = to_business_time("submitted_at") < closing_time(schedule, "run_date")
    request_counts = (
        get_valid_requests(requests.filter(col("environment") == PROD))
        .withColumn("run_date", due_date(schedule, "run_date"))
        .groupBy(due_runs.columns)
        .agg(
            count_if(is_early).alias("early_requests"),
            count_if(~is_early).alias("complete"),
        )
    )
    return (
        due_runs.join(request_counts, due_runs.columns, "left")
        .fillna(0)
        .filter("complete = 0")
        .drop("complete")
    )


def missed_runs(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2023, 1, 1),
    last_run: date = date(2024, 12, 31),
) -> DataFrame:
    """Return due runs to backfill after an outage: never requested, or only requested too early."""
    return find_missed_runs(
        load_table(spark, data_dir, "report_requests"), first_run, last_run
    )
