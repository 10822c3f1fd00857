"""SQL templates: a report is a file ``<report>_template.sql`` with tokens for its period."""

import re
from collections.abc import Sequence
from copy import copy
from datetime import date, datetime, timedelta
from pathlib import Path
from threading import Lock
from typing import NamedTuple, Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebook.functions.clock import BUSINESS_ZONE
from closebook.functions.periods import period
from closebook.session import create_local_df, map_concurrently
from closebook.sources.scans import file_scans, split_by_month
from closebook.storage.files import Folder

SUFFIX = "_template.sql"
START_TOKEN, END_TOKEN = "#start_time#", "#end_time#"

_BUILT_IN_TEMPLATE_DIR = Path(__file__).parent.parent / "templates"

_TEMPLATE_SETTINGS = {
    "spark.sql.session.timeZone": BUSINESS_ZONE,
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_ANSI_SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}

# Unless the caller overrides these, split a skewed join partition at twice the median size.
# Spark's defaults require five times the median and more than 256 MB.
_SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
}


class Period(NamedTuple):
    """A run's bounds in business wall-clock time. ``end_time`` is its last whole second."""

    start_time: datetime
    end_time: datetime

    @property
    def end_exclusive(self) -> datetime:
        """The exclusive upper bound of the period."""
        return self.end_time + timedelta(seconds=1)


def get_run_period(spark: SparkSession, schedule: str, run_date: date) -> Period:
    """Compute a single run's period with the same column expression used for full tables."""
    run_df = create_local_df(spark, [(run_date,)], "run_date date")
    bounds = run_df.select(period(schedule, "run_date")).first()[0]
    return Period(bounds.start_time, bounds.end_time)


def bind_template(template: str, bounds: Period) -> str:
    """Replace each placeholder with its ``YYYY-MM-DD HH:MM:SS`` bound. The template adds quotes."""
    sql = template.replace(START_TOKEN, bounds.start_time.isoformat(" "))
    return sql.replace(END_TOKEN, bounds.end_time.isoformat(" "))


def load_templates(
    spark: SparkSession, template_dir: str | None = None
) -> dict[str, str]:
    """Load template SQL by report name from ``template_dir``, or the two built-in templates."""
    folder = Folder(spark, template_dir or f"file:{_BUILT_IN_TEMPLATE_DIR}")
    return {
        name.removesuffix(SUFFIX): folder.read_text(name)
        for name in folder.glob(f"*{SUFFIX}")
    }


def _clone_session(spark: SparkSession) -> SparkSession:
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


class SparkTables:
    """Evaluates templates as Spark SQL against the tables in a data folder and the catalog.

    Queries run in a clone of the caller's session. They can use the caller's functions and views,
    their own views don't leak back, and period bounds are always business wall-clock time whatever
    the caller's time zone. With ``loaded_before``, tables that have a ``loaded_at`` column are
    filtered to rows loaded before that timestamp. With ``standard_sql``, double quotes delimit
    identifiers, as in most databases, rather than string literals.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        loaded_before: datetime | None = None,
        standard_sql: bool = False,
    ):
        self.session = _clone_session(spark)
        skew_defaults = {
            k: v for k, v in _SKEW_SETTINGS.items() if spark.conf.get(k, None) is None
        }
        dialect_settings = _ANSI_SQL_SETTINGS if standard_sql else {}
        for key, value in (
            skew_defaults | _TEMPLATE_SETTINGS | dialect_settings
        ).items():
            self.session.conf.set(key, value)
        self._loaded_before = loaded_before
        folder = Folder(spark, data_dir)
        self._unopened = {
            name.removesuffix(".parquet").lower(): f"{folder.path}/{name}"
            for name in folder.glob("*.parquet")
        }
        self._names = sorted(self._unopened)
        self.origin = spark, folder.path, loaded_before, standard_sql
        self._opening = Lock()

    def repeated(self, num_evaluations: int) -> Self:
        """Return a copy tuned for evaluating a template many times, such as in a backfill.

        Each query collects its broadcast tables to the driver again, so the session's broadcast
        threshold is divided among the evaluations. Tables above that limit use a shuffle join.
        """
        clone = copy(self)
        with self._opening:
            clone.session, clone._unopened = _clone_session(self.session), dict(
                self._unopened
            )
        threshold = (
            self.session._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        clone.session.conf.set(
            "spark.sql.autoBroadcastJoinThreshold", threshold // max(num_evaluations, 1)
        )
        clone.session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
        return clone

    def _open_tables(self, sql: str) -> None:
        """Register views only for tables named in the query, as each requires a file listing."""
        with self._opening:
            for name in self._unopened.keys() & re.findall(r"\w+", sql.lower()):
                try:
                    df = self.session.read.parquet(self._unopened[name])
                except AnalysisException as error:
                    raise OSError(f"cannot open {self._unopened[name]}") from error
                if self._loaded_before and "loaded_at" in df.columns:
                    df = df.filter(col("loaded_at") < self._loaded_before)
                df.createOrReplaceTempView(f"`{name}`")
                del self._unopened[name]

    def query(self, sql: str) -> DataFrame:
        """Return the result of a query. Other statements are rejected before they can execute."""
        self._open_tables(sql)
        self.session.sql(f"DESCRIBE QUERY\n{sql}")
        return self.session.sql(sql)

    def queries(self, sql_texts: Sequence[str]) -> list[DataFrame]:
        """Return the results of several queries, such as one template bound to several periods.

        A table that each query filters by time range is scanned once into a copy partitioned by
        month. Each query then runs unmodified but reads only the months it needs.
        """
        results = map_concurrently(self.session, self.query, sql_texts)
        scans = map_concurrently(self.session, file_scans, results)
        with self._opening:
            session = _clone_session(self.session)
            tables = {
                n: session.table(f"`{n}`")
                for n in self._names
                if n not in self._unopened
            }
        pruned_tables = {
            name: split_by_month(table, scans) for name, table in tables.items()
        }
        for index, sql in enumerate(sql_texts):
            if any(index in dfs_by_query for dfs_by_query in pruned_tables.values()):
                for name, table in tables.items():
                    pruned_tables[name].get(index, table).createOrReplaceTempView(
                        f"`{name}`"
                    )
                results[index] = session.sql(sql)
        return results
