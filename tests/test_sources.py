"""Test reading from the catalog and from a database embedded in the test JVM."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from closebook import jobs
from closebook.plans.extracts import snapshot_schema, table_scan
from closebook.sources.catalog import Catalog
from closebook.storage.tables import Table

# Dummy credentials for testing only.
CREDENTIALS = {"user": "app", "password": "made-up-secret"}


@contextmanager
def machine_zone(spark, name: str) -> Iterator[None]:
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone(name))
    try:
        yield
    finally:
        time_zone_class.setDefault(original_zone)


@pytest.fixture(scope="module")
def catalog(spark) -> Catalog:
    spark.sql("CREATE SCHEMA billing")
    fees_sql = """SELECT * FROM VALUES
        (1, 1.50, 'é🚗', true, TIMESTAMP_NTZ '1970-01-01 00:00:01.000002', timestamp_micros(-7)),
        (1, 1.50, '', NULL, NULL, NULL) AS t(Id, fee, note, paid, wall, instant)"""
    spark.sql(fees_sql).write.saveAsTable("billing.fees")
    spark.sql("CREATE VIEW billing.nothing AS SELECT Id FROM billing.fees WHERE false")
    return Catalog(spark)


def test_table_scan_reads_existing_table_without_modifying_catalog(
    spark, catalog, tmp_path
):
    dir_args = ["--data_dir", str(tmp_path), "--out_dir", str(tmp_path)]
    jobs.main(["table_scan", "--table", "billing.fees", *dir_args])
    result_df = Table(spark, tmp_path / "results/table_scan").read()
    assert result_df.columns[:2] == ["Id", "fee"] and result_df.count() == 2
    assert table_scan(catalog, "billing.nothing").isEmpty()

    for name in ("billing.no_such_table", "no_such_schema.fees"):
        with pytest.raises(AnalysisException):
            table_scan(catalog, name)
    with pytest.raises(ValueError, match="schema"):
        table_scan(catalog, "fees")
    assert not spark.catalog.databaseExists("no_such_schema")


def test_snapshot_copies_every_table_with_control_totals(catalog, tmp_path):
    snapshot_schema(catalog, "billing", tmp_path)
    assert sorted(snapshot_schema(catalog, "billing", tmp_path).collect()) == [
        ("fees", "fee", 2, 2, 0, 3),
        ("fees", "id", 1, 2, 0, 2),
        ("fees", "instant", 6, 2, 1, -7),
        ("fees", "note", 3, 2, 0, 2),
        ("fees", "paid", 4, 2, 1, 1),
        ("fees", "wall", 5, 2, 1, 1_000_002),
        ("nothing", "id", 1, 0, 0, 0),
    ]
    with pytest.raises(AnalysisException):
        snapshot_schema(catalog, "no_such_schema", tmp_path)
