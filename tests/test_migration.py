"""Test that the migration check runs user SQL templates as written and diffs them against built-in reports."""

import re
from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from closebook.operators.runs import run_calendar
from closebook.plans import migration
from closebook.plans.migration import report_migration_check
from closebook.sources.templates import SparkTables, bind_template, get_run_period
from closebook.storage.tables import Table
from tests.compare import run_duckdb
from tests.tables import LEGACY_TEMPLATES, write_tables

FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (2, 3, 4))
EARLY = datetime(2024, 1, 5)
LAST_SECOND = datetime(2024, 1, 31, 23, 59, 59, 500_000)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    payments = [
        (1, EARLY, "settled"),
        (2, EARLY, "failed"),
        (3, LAST_SECOND, "settled"),
    ]
    transactions = [
        (1, EARLY, 10),
        (1, LAST_SECOND, 5),
        (2, EARLY, None),
        (3, EARLY, 7),
    ]
    tables = {
        "payments": [
            {
                "payment_id": n,
                "customer_id": 1,
                "paid_at": paid_at,
                "status": status,
                "amount": n,
            }
            for n, paid_at, status in [*payments, payments[0]]
        ],
        "claim_transactions": [
            {
                "txn_id": n,
                "claim_id": claim_id,
                "booked_at": booked_at,
                "amount": amount,
            }
            for n, (claim_id, booked_at, amount) in enumerate(
                [*transactions, (1, datetime(2024, 2, 9), 1)]
            )
        ],
        "claims": [{"claim_id": n, "customer_id": n} for n in (1, 2)],
        "policyholders": [{"customer_id": 1}],
    }
    return write_tables(tmp_path_factory.mktemp("migration"), tables)


def check(
    spark, data_dir: str, work_dir, templates: dict[str, str], last_run: date = APRIL
) -> list:
    for report_type, sql in templates.items():
        (work_dir / f"{report_type}_template.sql").write_text(sql)
    mismatches_df = report_migration_check(
        spark, data_dir, work_dir, FEBRUARY, last_run, template_dir=work_dir
    )
    return mismatches_df.orderBy("report_type", "row_id").collect()


def read_migration_table(spark, out_dir, report_type: str, table_name: str):
    return Table(spark, out_dir / f"migration/report={report_type}/{table_name}").read()


def test_reports_each_mismatch_type(spark, data_dir, tmp_path):
    assert check(spark, data_dir, tmp_path, LEGACY_TEMPLATES) == [
        ("cust_loss", FEBRUARY, None, "old_only", None, 7, None),
        ("cust_loss", FEBRUARY, 1, "differs", "amount,to_date_amount", 10, 15),
        ("cust_loss", FEBRUARY, 2, "differs", "amount,to_date_amount", None, 0),
        ("payment", FEBRUARY, 2, "new_only", None, None, 2),
        ("payment", FEBRUARY, 3, "new_only", None, None, 3),
    ]
    counts_df = read_migration_table(spark, tmp_path, "cust_loss", "run_counts").drop(
        "schedule_type"
    )
    assert sorted(counts_df.collect()) == [
        (FEBRUARY, 3, 2, 0, 1, 0, 2),
        (MARCH, 1, 1, 1, 0, 0, 0),
        (APRIL, 0, 0, 0, 0, 0, 0),
    ]
    mismatch = (
        read_migration_table(spark, tmp_path, "cust_loss", "disagreements")
        .filter("row_id = 1")
        .first()
    )
    assert (mismatch.old_to_date_amount, mismatch.new_to_date_amount) == (10, 15)


def test_mismatches_depend_on_template_sql(spark, data_dir, tmp_path, caplog):
    faulty_template = """SELECT payment_id, nullif(customer_id, payment_id - 2) AS "customer_id", amount,
        date_trunc('second', paid_at)::timestamp_ntz AS paid_at
        FROM payments WHERE paid_at::date BETWEEN '#start_time#' AND '#end_time#'"""
    mismatches = check(
        spark, data_dir, tmp_path, {"payment": faulty_template}, FEBRUARY
    )
    assert [row[2:5] for row in mismatches] == [
        (1, "differs", "copies"),
        (3, "differs", "customer_id,paid_at"),
    ]
    assert "cust_loss" in caplog.text

    assert (
        check(spark, data_dir, tmp_path, LEGACY_TEMPLATES, last_run=date(2024, 1, 1))
        == []
    )
    with pytest.raises(AnalysisException, match="paid_at"):
        check(
            spark,
            data_dir,
            tmp_path,
            {"payment": "SELECT * EXCEPT (paid_at) FROM payments"},
        )


def test_legacy_row_counts_match_duckdb(spark, sample_dir, tmp_path):
    report_migration_check(
        spark, sample_dir, tmp_path, MARCH, date(2024, 3, 9), "weekly"
    )
    for template in run_duckdb(sample_dir, "FROM source_templates").to_pylist():
        report_type = template["file_name"].removesuffix("_template.sql")
        runs = read_migration_table(
            spark, tmp_path, report_type, "run_counts"
        ).collect()
        assert len(runs) == 2
        for run in runs:
            bound_sql = bind_template(
                template["sql_text"], get_run_period(spark, "weekly", run.run_date)
            )
            assert run.old_rows == run_duckdb(sample_dir, bound_sql).num_rows > 0
            assert run.old_rows == run.agreeing_rows + run.old_only + run.differs


def test_joined_table_is_not_rebroadcast_for_each_run(
    spark, settings, data_dir, monkeypatch, capsys
):
    file_size = (
        spark.read.parquet(f"{data_dir}/claims.parquet")
        .select("_metadata.file_size")
        .first()[0]
    )
    threshold_keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    settings(dict.fromkeys(threshold_keys, str(file_size)))
    materialize_spy = Mock(wraps=migration.materialize)
    monkeypatch.setattr(migration, "materialize", materialize_spy)
    source = SparkTables(spark, data_dir, standard_sql=True)
    template = LEGACY_TEMPLATES["cust_loss"]
    comparison_spec = migration.COMPARISON_SPECS["cust_loss"]

    def run_template(last_run: date) -> tuple[set, int]:
        materialize_spy.reset_mock()
        runs_df = run_calendar(spark, ["monthly"], FEBRUARY, last_run)
        february_df, *_ = migration.template_rows(
            source, template, runs_df, comparison_spec
        )
        broadcast_count = 0
        for (df,), _ in materialize_spy.call_args_list:
            df.collect()
            df.explain()
            broadcast_count += "BroadcastExchange" in capsys.readouterr().out
        return set(february_df.collect()), broadcast_count

    february_rows, broadcast_count = run_template(date(2025, 1, 1))
    assert (len(february_rows), materialize_spy.call_count, broadcast_count) == (
        3,
        12,
        0,
    )
    assert run_template(FEBRUARY) == (february_rows, 1)


@pytest.mark.usefixtures("as_if_large")
def test_table_scans_are_reused_across_runs(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    materialize_spy = Mock(wraps=migration.materialize)
    monkeypatch.setattr(migration, "materialize", materialize_spy)
    join_template = LEGACY_TEMPLATES["payment"].replace(
        "FROM payments", "FROM payments LEFT JOIN policyholders USING (customer_id)"
    )
    join_template = join_template.replace("amount FROM", "amount, territory FROM")
    mismatches = check(spark, data_dir, tmp_path, {"payment": join_template})
    assert [row[2:4] for row in mismatches] == [(2, "new_only"), (3, "new_only")]

    (all_runs_df,) = (
        df for (df,), _ in materialize_spy.call_args_list if "verdict" not in df.columns
    )
    assert not any("payments.parquet" in file for file in all_runs_df.inputFiles())
    all_runs_df.collect()
    all_runs_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert len(re.findall("FileScan parquet .*territory", final_plan)) == 1
