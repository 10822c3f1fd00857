"""Test that tables and report stores commit atomically and never modify existing files."""

import csv
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from closebook.session import create_local_df, session_settings, map_concurrently
from closebook.storage import scratch
from closebook.storage.runs import RUN_SCHEMA, CsvRunStore, Run, RunStore
from closebook.storage.tables import (
    KeyedTable,
    Table,
    save_table,
    to_parquet_compatible,
)
from tests.sheets import local

JUNE_1 = date(2024, 6, 1)
JUNE_8 = date(2024, 6, 8)


def read_sorted_rows(table: Table) -> list:
    return sorted(table.read().collect())


def read_file_contents(folder: Path) -> dict:
    return {file: file.read_bytes() for file in folder.rglob("*") if file.is_file()}


def test_unpublished_table_cannot_be_read(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.stage(spark.range(3))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_write_preserves_rows_and_commit_metadata(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(2), step=1)
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(
            spark.range(9).filter("assert_true(id < 8, 'disk full') IS NULL"), step=2
        )
    assert read_sorted_rows(table) == [(0,), (1,)]
    assert table.mark("step") == 1


def test_reads_are_snapshot_isolated(spark, tmp_path):
    old_df = save_table(spark.range(2), tmp_path / "a name with 100% spaces")
    new_df = save_table(spark.range(5), tmp_path / "a name with 100% spaces")
    assert (old_df.count(), new_df.count()) == (2, 5)


def test_rerun_replaces_only_targeted_runs(spark, tmp_path):
    def make_df(*rows):
        return create_local_df(spark, rows, f"{RUN_SCHEMA}, id int")

    store = RunStore(spark, tmp_path, "payment")
    store.replace_runs(
        make_df(("weekly", JUNE_1, 1), ("weekly", JUNE_8, 2), ("monthly", JUNE_1, 3))
    )
    old_runs = store.finished()
    old_files = read_file_contents(tmp_path)

    store.replace_runs(make_df(("weekly", JUNE_8, 4)), [Run("weekly", JUNE_1)])

    assert read_sorted_rows(store) == [("monthly", JUNE_1, 3), ("weekly", JUNE_8, 4)]
    assert store.finished()[Run("weekly", JUNE_1)].folder is None
    assert store.finished()[Run("monthly", JUNE_1)] == old_runs[Run("monthly", JUNE_1)]
    assert old_files.items() <= read_file_contents(tmp_path).items()
    assert store.register.superseded() == [
        old_runs["weekly", day].folder for day in (JUNE_1, JUNE_8)
    ]
    assert (
        tmp_path / "report=payment/schedule_type=weekly/run_date=2024-06-08"
    ).is_dir()

    store.replace_schedules(make_df(), "weekly")
    assert read_sorted_rows(store) == [("monthly", JUNE_1, 3)]


def test_replace_runs_is_idempotent_on_disk(spark, tmp_path):
    rows = [
        ("weekly", JUNE_1, 1, None),
        ("weekly", JUNE_1, 1, None),
        ("weekly", JUNE_8, None, 2),
    ]
    df = create_local_df(spark, rows, f"{RUN_SCHEMA}, a int, b int")
    store = RunStore(spark, tmp_path, "payment")
    store.replace_runs(df)
    files = set(tmp_path.rglob("*.parquet"))

    store.replace_runs(df.repartition(3))
    assert set(tmp_path.rglob("*.parquet")) == files
    assert spark.read.parquet(store.path).count() == 3

    changed_rows = [rows[0], ("weekly", JUNE_8, 2, None)]
    store.replace_runs(create_local_df(spark, changed_rows, df.schema))
    assert read_sorted_rows(store) == changed_rows


def test_write_can_add_columns_but_not_drop_them_from_existing_runs(spark, tmp_path):
    store = RunStore(spark, tmp_path, "payment")
    initial_rows = [("monthly", JUNE_1, 1, "Ann")]
    store.replace_runs(
        create_local_df(spark, initial_rows, f"{RUN_SCHEMA}, id int, name string")
    )
    narrow_df = create_local_df(spark, [("weekly", JUNE_8, 2)], f"{RUN_SCHEMA}, id int")

    with pytest.raises(ValueError, match="has the columns"):
        store.replace_runs(narrow_df)
    assert read_sorted_rows(store) == initial_rows and not store.register.superseded()

    store.replace_runs(narrow_df, store.finished())
    assert read_sorted_rows(store) == [("weekly", JUNE_8, 2)]
    store.replace_runs(
        create_local_df(spark, initial_rows, f"{RUN_SCHEMA}, id int, name string")
    )
    assert read_sorted_rows(store) == [*initial_rows, ("weekly", JUNE_8, 2, None)]
    with pytest.raises(ValueError, match="partitioned differently"):
        Table(spark, store.path, ranged_by="id").append(store.read())


def test_range_partitioned_table_reads_and_compacts_only_affected_ranges(
    spark, tmp_path
):
    def make_df(*ids: int, value: int = 0):
        return create_local_df(spark, [(n, value) for n in ids], "id bigint, value int")

    table = KeyedTable(spark, tmp_path, ["id"], ranged_by="id")
    distant_ids = [-(2**63) + 2**22, 5_000_000]
    table.max_writes = 2
    table.upsert(make_df(1, 2, *distant_ids))
    before = table.register.latest().writes
    for value in (1, 2):
        table.upsert(make_df(1, value=value))

    after = table.register.latest().writes
    assert [name for name in after if after[name] != before[name]] == ["key_range=0"]
    assert len(after["key_range=0"]) == 1
    assert all(
        "/key_range=0/" in file for file in table.matching(make_df(2)).inputFiles()
    )
    assert read_sorted_rows(table) == [
        (distant_ids[0], 0),
        (1, 2),
        (2, 0),
        (distant_ids[1], 0),
    ]


def test_append_new_skips_existing_keys(spark, tmp_path):
    table = Table(spark, tmp_path, ["day"])
    for batch in (
        [(1, JUNE_1)],
        [(1, JUNE_1), (2, JUNE_1), (3, JUNE_8)],
        [(3, JUNE_8)],
        [],
    ):
        table.append_new(create_local_df(spark, batch, "id int, day date"), "id")
    assert read_sorted_rows(table) == [(1, JUNE_1), (2, JUNE_1), (3, JUNE_8)]


def test_upserts_keep_latest_row_through_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    expected = {}
    table.max_writes = 3
    for step in range(6):
        updates = {step: step, step + 1: None, 0: step}
        table.upsert(create_local_df(spark, updates.items(), "id int, value int"))
        expected |= updates
        assert read_sorted_rows(table) == sorted(expected.items())
        assert len(table.register.contents()[1]) <= 3


def test_jobs_replace_different_partitions_concurrently(spark, tmp_path):
    def write_partition(n: int) -> None:
        df = create_local_df(spark, [(n, n)], "part int, value int")
        Table(spark, tmp_path, ["part"]).replace_partition(df, [n])

    map_concurrently(spark, write_partition, range(8))
    assert read_sorted_rows(Table(spark, tmp_path, ["part"])) == [
        (n, n) for n in range(8)
    ]


def test_arbitrary_query_result_can_be_saved_as_parquet(spark, tmp_path):
    df = spark.sql(
        "SELECT 1 a, 2 A, NULL `b.c`, count(*), 3 write_id, make_interval(1) i"
    )
    saved_df = save_table(to_parquet_compatible(df), tmp_path)
    assert saved_df.columns == ["a", "A_", "b.c", "count(1)", "write_id_", "i"]
    assert saved_df.collect() == [(1, 2, None, 1, 3, "1 years")]


def test_csv_round_trips_arbitrary_text_for_spark_and_other_readers(spark, tmp_path):
    # Synthetic, deliberately malformed text for fuzzing.
    tokens = [
        *"\",\\\n\r \t\0\a\x1a#'a\ufeff\uffff\u2028\x85🚗",
        "\r\n",
        '""',
        "NULL",
        "\\N",
    ]
    rng = random.Random(0)
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=n % 7)) for n in range(4000)),
    ]
    input_rows = [("monthly", JUNE_1, text, n, text) for n, text in enumerate(texts)]
    store = CsvRunStore(spark, tmp_path, "notes")
    store.replace_runs(
        create_local_df(spark, input_rows, f"{RUN_SCHEMA}, a string, id int, b string")
    )

    assert store.read().orderBy("id").collect() == input_rows
    assert store.read().filter("a IS NULL").count() == 1
    text_by_id = {}
    for file in tmp_path.rglob("*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == ["a", "id", "b"]
        text_by_id |= {int(n): a for a, n, _ in rows}
    assert text_by_id == {n: text or "" for n, text in enumerate(texts)}


def test_scratch_folder_uses_shared_storage():
    def make_session(master: str, checkpoint_dir: str | None):
        context = SimpleNamespace(
            master=master, applicationId="a1", getCheckpointDir=lambda: None
        )
        conf = {
            "spark.checkpoint.dir": checkpoint_dir,
            "spark.sql.warehouse.dir": "/warehouse",
        }
        return SimpleNamespace(sparkContext=context, conf=conf)

    folder = scratch.new_scratch_folder(make_session("yarn", "hdfs:///shared/"), "rows")
    assert folder.startswith("hdfs:///shared/closebook/a1/rows-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(make_session("yarn", None), "rows")
    assert scratch.new_scratch_folder(
        make_session("local[2]", None), "rows"
    ).startswith("/warehouse/closebook/")


def test_scratch_scope_deletes_only_data_materialized_inside_it(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        files = scratch.materialize(outer_df).inputFiles()
        assert all(local(file).exists() for file in files)
    assert files and not any(local(file).exists() for file in files)
    assert outer_df.count() == 3


def test_session_settings_respect_user_config_and_are_restored(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with session_settings(spark, {user_key: "3", unset_key: "1k"}):
        with session_settings(spark, {unset_key: "1k"}):
            pass
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "1k")
    assert spark.conf.get(unset_key, None) is None


def test_save_table_is_idempotent_on_disk(spark, tmp_path):
    def save_and_read(*arrays: list) -> list:
        df = create_local_df(spark, enumerate(arrays), "id int, texts array<string>")
        return [row.texts for row in sorted(save_table(df, tmp_path).collect())]

    assert save_and_read(["a", "b"], None) == save_and_read(["a", "b"], None)
    assert spark.read.parquet(str(tmp_path)).count() == 2
    assert not Table(spark, tmp_path).register.superseded()
    assert save_and_read(["a, b"], None) == [["a, b"], None]
    assert save_and_read() == save_and_read() == []
