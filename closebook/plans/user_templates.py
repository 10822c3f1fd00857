"""Evaluate user SQL templates in bulk, isolating failures so a bad template blocks no others."""

from collections.abc import Iterator
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException, PythonException
from pyspark.sql import DataFrame, SparkSession

from closebook.functions.periods import SCHEDULES
from closebook.plans.reports import Source
from closebook.session import create_local_df, map_concurrently
from closebook.sources.tables import load_table
from closebook.sources.templates import SparkTables, bind_template, get_run_period
from closebook.storage.files import escape_folder_name
from closebook.storage.runs import Run
from closebook.storage.scratch import output_folder
from closebook.storage.tables import Table, save_table, to_parquet_compatible

_OUTCOME_SCHEMA = """run_date date, file_name string, schedule_type string, bound_sql string,
    succeeded boolean, record_count bigint, error string"""

# SQLSTATE classes caused by the query itself: unsupported feature, cardinality violation, data
# exception, external routine exception, syntax or name resolution error, and user-raised error.
_QUERY_ERROR_CLASSES = ("0A", "21", "22", "38", "42", "P0")


def _sql_states(error: Exception) -> Iterator[str]:
    """Yield the Spark or database SQLSTATE codes of an error and its chain of causes."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        for getter in {"getSqlState", "getSQLState"}.intersection(dir(cause)):
            yield getattr(cause, getter)() or ""
        cause = cause.getCause()


def _is_query_error(error: Exception) -> bool:
    """Return whether the query caused the error, rather than storage, a database or an executor."""
    if isinstance(error, AnalysisException):
        return not (error.getCondition() or "").startswith("PATH_")
    states = _sql_states(error)
    return isinstance(error, PythonException) or any(
        s.startswith(_QUERY_ERROR_CLASSES) for s in states
    )


def result_path(out_dir: str, file_name: str, run: Run) -> str:
    """Return a template's result path for a run, escaping its name to prevent path traversal."""
    return f"{out_dir}/template_results/template={escape_folder_name(file_name)}/{run.partition}"


def evaluate_templates(
    templates: DataFrame, source: Source, run_date: date, out_dir: str
) -> DataFrame:
    """Run each template for every schedule and record the outcomes in ``template_runs``.

    Templates are SQL text, so the driver must submit them as individual queries. Executors write
    each result directly to its own table. Storage, database and cluster errors fail the job
    instead of being recorded as template failures.
    """
    spark = templates.sparkSession
    bounds = {
        schedule: get_run_period(spark, schedule, run_date) for schedule in SCHEDULES
    }

    def evaluate(task: tuple[str, str, str]) -> tuple:
        file_name, schedule, sql = task
        try:
            result_df = to_parquet_compatible(source.query(sql))
            saved_df = save_table(
                result_df, result_path(out_dir, file_name, Run(schedule, run_date))
            )
            return run_date, *task, True, saved_df.count(), None
        except (PySparkException, Py4JJavaError) as error:
            if not _is_query_error(error):
                raise
            return (
                run_date,
                *task,
                False,
                None,
                str(error).strip().partition("\n\tat ")[0],
            )

    tasks = (
        (file_name, schedule, bind_template(sql_text, bounds[schedule]))
        for file_name, sql_text in templates.select(
            "file_name", "sql_text"
        ).toLocalIterator()
        for schedule in SCHEDULES
    )
    outcomes = create_local_df(
        spark, map_concurrently(spark, evaluate, tasks), _OUTCOME_SCHEMA
    )
    Table(spark, f"{out_dir}/template_runs", ["run_date"]).replace_partition(
        outcomes, [run_date]
    )
    return outcomes


def sql_template(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = date(2024, 3, 1),
) -> DataFrame:
    """Run each user template for every schedule and return its bound SQL, status and row count."""
    templates = load_table(spark, data_dir, "report_templates")
    source = SparkTables(spark, data_dir)
    outcomes = evaluate_templates(
        templates, source, run_date, output_folder(spark, out_dir)
    )
    return outcomes.drop("run_date", "error")
