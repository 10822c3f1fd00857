"""Source and output settings, loaded from a TOML file with one table per environment."""

import os
import tomllib
from dataclasses import dataclass, field, fields
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.labels import DEFAULT_PREFIX
from closebook.plans.reports import ReportJob
from closebook.session import create_local_df
from closebook.sources.catalog import Catalog
from closebook.sources.database import Database, Split
from closebook.sources.tables import SCHEMAS, load_table
from closebook.sources.templates import SparkTables

DEFAULT_FILE = "closebook.toml"


def _from_toml_table(kind: type, table: dict):
    if unknown_keys := table.keys() - {f.name for f in fields(kind)}:
        raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
    return kind(**table)


@dataclass(frozen=True)
class DatabaseSettings:
    """Source database settings. Credentials come from environment variables named in the file.

    A report with an entry in ``splits`` is read in parallel over all ``connections``.
    """

    url: str = field(default="", repr=False)
    user_variable: str | None = None
    password_variable: str | None = None
    connections: int = 8
    splits: dict[str, Split] = field(default_factory=dict)

    def credentials(self) -> dict[str, str]:
        """Return the user and password as JDBC connection properties."""
        env_vars = {"user": self.user_variable, "password": self.password_variable}
        if missing := [
            name for name in env_vars.values() if name and name not in os.environ
        ]:
            raise ValueError(f"not set in the environment: {', '.join(missing)}")
        return {key: os.environ[name] for key, name in env_vars.items() if name}


@dataclass(frozen=True)
class Settings:
    """Settings for a single environment.

    Templates run against ``database`` if it is set, and otherwise against the tables in
    ``data_dir``. ``recipients`` is one address or a list, and defaults to the ``report_settings``
    table. Workbooks are written to ``report_dir``, by default ``<out_dir>/<environment>/workbooks``.
    ``keep_part_count`` distributes a smaller rerun across all of the run's existing part files, and
    ``refuse_surplus_parts`` fails a rerun that would leave stale part files behind. If
    ``catalog_schema`` is set, jobs publish their current rows as tables in that schema.
    """

    environment: str
    data_dir: str | None = None
    out_dir: str | None = None
    report_dir: str | None = None
    template_dir: str | None = None
    prefix: str = DEFAULT_PREFIX
    recipients: str | list[str] | None = None
    database: DatabaseSettings | None = None
    catalog_schema: str | None = None
    refuse_surplus_parts: bool = False
    keep_part_count: bool = False

    def __post_init__(self):
        if not self.out_dir:
            raise ValueError(f"{self.environment} has no out_dir")
        if not self.data_dir and (not self.database or self.recipients is None):
            raise ValueError(
                f"{self.environment} needs a data_dir, or a database and recipients"
            )
        if self.database:
            if not (self.database.url and self.template_dir):
                raise ValueError(
                    "a database needs its url, and a template_dir in its dialect"
                )
            self.database.credentials()

    @classmethod
    def load(
        cls, environment: str, file: str | None = None, **overrides: str | None
    ) -> "Settings":
        """Load an environment's settings, from ``closebook.toml`` by default, and apply overrides."""
        config = {}
        if file or Path(DEFAULT_FILE).exists():
            text = Path(file or DEFAULT_FILE).read_text(encoding="utf-8")
            config = tomllib.loads(text).get(environment, {})
        config |= {
            name: value for name, value in overrides.items() if value is not None
        }
        if "database" in config:
            db_config = config["database"]
            splits = {
                name: _from_toml_table(Split, s)
                for name, s in db_config.get("splits", {}).items()
            }
            config["database"] = _from_toml_table(
                DatabaseSettings, db_config | {"splits": splits}
            )
        return _from_toml_table(cls, config | {"environment": environment})

    def _recipients(self, spark: SparkSession) -> DataFrame:
        if self.recipients is None:
            return load_table(spark, self.data_dir, "report_settings")
        addresses = (
            [self.recipients] if isinstance(self.recipients, str) else self.recipients
        )
        return create_local_df(
            spark, [(self.environment, None, addresses)], SCHEMAS["report_settings"]
        )

    def source(self, spark: SparkSession) -> Database | Catalog:
        """Return the source for qualified table names: the database if set, else the catalog."""
        if database := self.database:
            return Database(
                spark, database.url, database.credentials(), database.connections
            )
        return Catalog(spark)

    def report_job(
        self, spark: SparkSession, loaded_before: datetime | None = None
    ) -> ReportJob:
        """Build this environment's report job, optionally reading as of ``loaded_before``."""
        if self.database and loaded_before:
            raise ValueError("a database cannot be read as of an earlier load")
        tables = (
            None if self.database else SparkTables(spark, self.data_dir, loaded_before)
        )
        return ReportJob(
            tables or self.source(spark),
            self._recipients(spark),
            self.out_dir,
            self.prefix,
            self.template_dir,
            report_dir=self.report_dir,
            splits=self.database.splits if self.database else None,
            catalog_schema=self.catalog_schema,
            refuse_surplus_parts=self.refuse_surplus_parts,
            keep_part_count=self.keep_part_count,
        )
