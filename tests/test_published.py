"""Test the published output that SQL clients and direct file readers see after reruns."""

from datetime import date, datetime, timezone
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from closebook import cli, jobs
from closebook.plans.exports import workbook_export
from closebook.plans.extracts import snapshot_schema
from closebook.plans.publishing import publish_reports, published_run_totals
from closebook.session import create_local_df, map_concurrently
from closebook.sources.catalog import Catalog
from closebook.storage.published import CatalogTable
from closebook.storage.runs import RUN_SCHEMA, Run, RunStore
from tests.sheets import Workbook, local
from tests.tables import write_tables


@pytest.fixture
def schema(request) -> str:
    """Return a catalog schema name unique to the test."""
    return request.node.name


@pytest.fixture(scope="module")
def read(spark):
    """Return a SQL runner whose separate session outlives reruns and never refreshes a table."""
    session = spark.newSession()
    return lambda sql: sorted(map(tuple, session.sql(sql).collect()))


def run(day: int) -> Run:
    return Run("daily", date(2024, 6, day))


def create_run_df(spark, **ids_by_day: list[int]):
    rows = [(*run(int(day[-1])), n) for day, ids in ids_by_day.items() for n in ids]
    return create_local_df(spark, rows, f"{RUN_SCHEMA}, id int")


def test_table_shows_only_current_rows_and_keeps_old_files(
    spark, schema, read, tmp_path
):
    root = tmp_path / "it's 100% ${here}"
    query = f"SELECT day(run_date), id FROM {schema}.payment"
    store = RunStore(spark, root, "payment", schema)
    store.replace_runs(create_run_df(spark, day1=[1, 2], day2=[3], day3=[4]))
    assert read(query) == [(1, 1), (1, 2), (2, 3), (3, 4)]
    files = set(root.rglob("*.parquet"))
    unchanged_folder = store.finished()[run(3)].folder

    for _ in range(2):
        rerun_store = RunStore(spark, root, "payment")
        rerun_store.replace_runs(create_run_df(spark, day1=[2], day4=[5]), [run(2)])
        assert read(query) == [(1, 2), (3, 4), (4, 5)]
    assert len(set(root.rglob("*.parquet")) - files) == 2 and all(
        f.exists() for f in files
    )
    assert store.finished()[run(3)].folder == unchanged_folder
    assert len(read(f"SHOW PARTITIONS {schema}.payment")) == 3


def test_next_publish_completes_interrupted_publish(spark, schema, read, tmp_path):
    store = RunStore(spark, tmp_path, "payment", schema)
    original_alter = CatalogTable._alter

    def fail_alter_on(keyword: str):
        def failing_alter(table: CatalogTable, change: str) -> None:
            assert keyword not in change, "stopped on purpose"
            original_alter(table, change)

        return patch.object(CatalogTable, "_alter", failing_alter)

    for keyword, ids in (("ADD", [1]), ("SET LOCATION", [2]), ("TBLPROPERTIES", [3])):
        with fail_alter_on(keyword), pytest.raises(AssertionError, match="on purpose"):
            store.replace_runs(create_run_df(spark, day1=ids, day2=ids))
        store.replace_runs(create_run_df(spark), [run(2)])
        assert read(f"SELECT day(run_date), id FROM {schema}.payment") == [(1, *ids)]


def test_table_reflects_schema_evolution_and_concurrent_writes(spark, schema, tmp_path):
    def write_run(day: int) -> None:
        store = RunStore(spark, tmp_path, "my report", schema)
        store.replace_run(spark.sql(f"SELECT {day} AS id"), run(day))

    map_concurrently(spark, write_run, range(1, 5))
    store = RunStore(spark, tmp_path, "my report")
    table = f"{schema}.my_report"
    store.replace_runs(create_run_df(spark, day4=[9]).withColumn("a note", lit("new")))
    actual = spark.table(table).select("id", "a note").collect()
    assert sorted(actual) == [(1, None), (2, None), (3, None), (9, "new")]

    store.replace_schedules(
        create_run_df(spark, day5=[5]).withColumn("id", lit("text")), "daily"
    )
    assert spark.table(table).collect() == [("text", *run(5))]


def test_repointing_requires_explicit_schema_and_library_owned_table(
    spark, schema, tmp_path
):
    for folder, catalog_schema in (("old", schema), ("new", schema), ("old", None)):
        store = RunStore(spark, tmp_path / folder, "payment", catalog_schema)
        store.replace_runs(create_run_df(spark, day1=[1]).withColumn("id", lit(folder)))
    assert spark.table(f"{schema}.payment").first().id == "new"
    assert store.read().first().id == "old"

    spark.range(3).write.saveAsTable(f"{schema}.fees")
    with pytest.raises(ValueError, match="not a table that this library published"):
        RunStore(spark, tmp_path, "fees", schema)
    with pytest.raises(ValueError, match="cannot be the name"):
        RunStore(spark, tmp_path, "fees", "a; DROP SCHEMA b")
    assert spark.table(f"{schema}.fees").count() == 3


def test_backfills_reruns_and_single_runs_share_tables(spark, schema, read, tmp_path):
    def load_time(day: int) -> datetime:
        return datetime(2024, 6, day, tzinfo=timezone.utc)

    payments = [
        {
            "payment_id": n,
            "paid_at": datetime(2024, 6, paid_day),
            "loaded_at": load_time(load_day),
        }
        for n, (paid_day, load_day) in enumerate([(1, 20), (2, 2), (2, 20), (3, 20)])
    ]
    empty_tables = dict.fromkeys(
        ["policyholders", "claims", "claim_transactions", "report_settings"], []
    )
    data_dir = write_tables(tmp_path, {"payments": payments} | empty_tables)
    args = [
        f"--data_dir={data_dir}",
        f"--out_dir={tmp_path}/out",
        f"--catalog_schema={schema}",
    ]
    query = f"SELECT day(run_date), payment_id FROM {schema}.payment"

    jobs.main(["publish_reports", *args])
    assert read(query) == [(1, 0), (2, 1), (2, 2), (3, 3)]
    jobs.main(
        ["publish_reports", *args, "--since=2024-06-02", "--loaded_before=2024-06-10"]
    )
    assert read(query) == [(1, 0), (2, 1)]
    for _ in range(2):
        cli.main(["-r", "payment", "-s", "daily", "-o", "2024-6-3", *args])
        assert read(query) == [(1, 0), (2, 1), (3, 3)]
        ((files, count),) = read(
            f"SELECT files, record_count FROM {schema}.report_notices"
        )
        assert count == 1 and read(f"SELECT path FROM {schema}.payment_workbooks") == [
            tuple(files)
        ]


def test_snapshot_is_queryable_by_name_and_not_duplicated_if_unchanged(
    spark, schema, tmp_path
):
    spark.sql(f"CREATE SCHEMA {schema}")
    for row_count, expected_writes in ((3, 1), (3, 1), (2, 2)):
        spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.fees AS SELECT * FROM range({row_count})"
        )
        snapshot_schema(Catalog(spark), schema, tmp_path, "copies")
        assert spark.newSession().table(f"copies.{schema}_fees").count() == row_count
        assert len(list(tmp_path.rglob("table=fees/write_id=*"))) == expected_writes
    with pytest.raises(ValueError, match="their own source"):
        snapshot_schema(Catalog(spark), schema, tmp_path, schema)


def test_workbook_manifest_lists_only_latest_export_parts(
    spark, schema, read, tmp_path
):
    payments = [
        {"payment_id": n, "paid_at": datetime(2024, 1 + n % 2, 5)} for n in range(10)
    ]
    data_dir = write_tables(tmp_path, {"payments": payments})
    for rows_per_file, schema_name, file_count in ((2, schema, 7), (4, None, 5)):
        files_df = workbook_export(
            spark, data_dir, tmp_path, rows_per_file, catalog_schema=schema_name
        )
        manifest = read(
            f"SELECT run_date, part, file_name, path FROM {schema}.payment_workbooks"
        )
        assert [row[:3] for row in manifest] == sorted(
            row[:3] for row in files_df.collect()
        )
        ids = [
            int(cells[0])
            for row in manifest
            for cells in Workbook(local(row[3])).texts[1:]
        ]
        assert len(manifest) == file_count and sorted(ids) == list(range(10))
