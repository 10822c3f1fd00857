"""Ingest a folder of historical report workbooks into a table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    isnull,
    lit,
    regexp_replace,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from closebook.functions.labels import DEFAULT_PREFIX, parse_file_name
from closebook.operators.runs import union_all
from closebook.sources.workbooks import base_name, read_sheets, workbook_files
from closebook.storage.runs import Run, RunStore
from closebook.storage.scratch import materialize
from closebook.storage.tables import save_table


def _empty_files(files: DataFrame, opened_files: DataFrame) -> DataFrame:
    """Return an error row for each zero-byte file, which Spark lists but never opens."""
    spark = files.sparkSession
    input_files = spark._jvm.scala.Predef.genericWrapArray(
        files._jdf.inputFiles()
    ).toList()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = DataFrame(
        spark._jsparkSession.createDataset(input_files, string_encoder).toDF(), spark
    )
    listed_files = uris.select(
        url_decode(replace("value", lit("+"), lit("%2B"))).alias("path")
    )
    normalized_path = regexp_replace("path", r"\A\w+:(//[^/]*)?", "").alias("place")
    unopened_files = listed_files.select("path", normalized_path).join(
        opened_files.select(normalized_path), "place", "left_anti"
    )
    return unopened_files.select("path", lit("the file is empty").alias("error"))


def _is_superseded() -> Column:
    """Test whether a file's write or folder differs from that of its run's newest first part."""
    write_key = struct(regexp_replace("path", "[^/]*$", "").alias("folder"), "stamp")
    precedence_window = Window.partitionBy("run.schedule_type", "run.run_date").orderBy(
        isnull("stamp"), "run.part", desc("written_at"), desc("path")
    )
    return write_key != first(write_key).over(precedence_window)


def load_archive(
    spark: SparkSession,
    folders: list[str],
    report: str,
    schema: str,
    out_dir: str,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Load a report's workbooks into ``archive``, partitioned by run, and return that table.

    Folders are searched recursively. Each file's run is parsed from its name, and files of other
    reports are skipped. A file is rejected and logged to ``unreadable_workbooks`` with the reason
    if its name is invalid, it is not a workbook, or a header or cell doesn't match ``schema``. If a
    run was written more than once, only the latest write is loaded; older versions and stale part
    files are logged there as well.
    """
    parsed_name = parse_file_name(prefix, base_name())
    is_candidate = coalesce(parsed_name["report_type"] == report, lit(True))
    files = workbook_files(spark, folders).filter(is_candidate)
    sheets = materialize(
        read_sheets(files, report, StructType.fromDDL(schema)).drop("kinds")
    )

    name_error = when(col("run").isNull(), "the name is not that of a report")
    superseded_error = when(_is_superseded(), "a later write of its run supersedes it")
    opened_files = materialize(
        sheets.groupBy("path")
        .agg(F.min("error").alias("error"), F.min("stamp").alias("stamp"))
        .join(files.select("path", "written_at"), "path")
        .withColumn("run", parsed_name)
        .withColumn("error", coalesce(name_error, "error", superseded_error))
    )
    rejected_files = union_all(
        opened_files.filter(col("error").isNotNull()).select("path", "error"),
        _empty_files(files, opened_files).filter(is_candidate),
    )
    save_table(rejected_files, f"{out_dir}/unreadable_workbooks/report={report}")

    valid_files = opened_files.filter(col("error").isNull()).select("path", "run")
    runs = valid_files.select("run.schedule_type", "run.run_date").distinct().collect()
    records_df = sheets.filter(col("row_no") > 0).join(valid_files, "path")
    store = RunStore(spark, f"{out_dir}/archive", report)
    store.replace_runs(
        records_df.select(
            "run.report_type", "run.schedule_type", "run.run_date", "values.*"
        ),
        [Run(*run) for run in runs],
    )
    return store.read()
