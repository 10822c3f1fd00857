"""End-to-end tests for report runs: arguments, templates, workbooks, notices and the CLI."""

import logging
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from closebook import cli, jobs
from closebook.plans.user_templates import result_path, sql_template
from closebook.settings import Settings
from closebook.sources.templates import Period, SparkTables, bind_template
from closebook.storage.runs import Run
from closebook.storage.tables import Table
from tests.compare import assert_matches_sql, run_duckdb
from tests.tables import BAD_RUN_DATES, write_tables


def test_failed_run_writes_no_notice(spark, odd_dir, tmp_path):
    (tmp_path / "payment_template.sql").write_text(
        "SELECT raise_error('broken') FROM payments"
    )
    args = [
        "--data_dir",
        odd_dir,
        "--out_dir",
        f"{tmp_path}",
        "--template_dir",
        f"{tmp_path}",
    ]
    with pytest.raises(Exception, match="broken"):
        cli.main(["-r", "payment", "-s", "daily", *args])
    with pytest.raises(ValueError, match="unknown report"):
        cli.main(["-r", "cust_loss", "-s", "daily", *args])
    assert not (tmp_path / "dev").exists()


def test_cli_loads_environment_settings_and_routes_run(
    spark, odd_dir, tmp_path, caplog
):
    settings_file = tmp_path / "settings.toml"
    dir_settings = f"data_dir='{odd_dir}'\nout_dir='{tmp_path}'"
    settings_file.write_text(f"[prod]\n{dir_settings}\nrecipients='x@example.com'")
    with caplog.at_level(logging.INFO, "closebook"):
        for schedule in ("daily", "weekly"):
            cli.main(
                f"-e prod -r cust_loss -s {schedule} -o 2024-3-16 --settings {settings_file}".split()
            )

    (notice,) = Table(spark, tmp_path / "prod/notices").read().collect()
    assert (notice.schedule_type, notice.recipients) == ("weekly", "x@example.com")
    assert notice.subject == "Acme Weekly Customer loss PIT Report - 03162024"
    assert len(list(tmp_path.rglob("*.xlsx"))) == 2
    assert (
        f"{notice.record_count} rows in" in caplog.text
        and "is not delivered" in caplog.text
    )


@pytest.mark.parametrize(
    "bad",
    [
        ["-e", "Prod"],
        ["-r", "claims"],
        ["-s", "hourly"],
        *(["-o", text] for text in BAD_RUN_DATES),
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(bad, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", None)
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            [
                "-r",
                "payment",
                "-s",
                "daily",
                "--data_dir",
                "in",
                "--out_dir",
                "out",
                *bad,
            ]
        )


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("data_dir='in'", "no out_dir"),
        ("out_dir='out'", "needs a data_dir"),
        ("out_dir='out'\ndatadir='in'", "unknown settings: datadir"),
        ("out_dir='out'\ndata_dir='in'\ndatabase.url='jdbc:x'", "template_dir"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, text, complaint):
    (tmp_path / "settings.toml").write_text(f"[dev]\n{text}")
    with pytest.raises(ValueError, match=complaint):
        Settings.load("dev", tmp_path / "settings.toml")


def test_job_runs_by_name(spark, odd_dir, tmp_path):
    dir_args = ["--data_dir", odd_dir, "--out_dir", str(tmp_path)]
    result_table = Table(spark, tmp_path / "results/claim_detail_pit")
    jobs.main(["claim_detail_pit", *dir_args, "--run_date", "2024-07-01"])
    assert_matches_sql(
        result_table.read(), jobs.discover_jobs()["claim_detail_pit"], odd_dir
    )
    jobs.main(["claim_detail_pit", *dir_args, "--run_date", "2020-01-01"])
    assert result_table.read().isEmpty()


def test_bind_template_replaces_only_start_and_end_placeholders():
    period = Period(datetime(2024, 2, 1), datetime(2024, 2, 29, 23, 59, 59))
    assert bind_template(
        "-- #start_time#\n'#end_time#' #START_TIME# {x} :y #start_time#", period
    ) == (
        "-- 2024-02-01 00:00:00\n'2024-02-29 23:59:59' #START_TIME# {x} :y 2024-02-01 00:00:00"
    )


def test_bounds_use_business_time_zone_and_views_are_isolated(spark, odd_dir):
    actual_df = SparkTables(spark, odd_dir).query(
        """SELECT count_if(loaded_at < '2024-01-15 17:00:00'),
                  count_if(paid_at < TIMESTAMP '2024-03-10 03:00:00') FROM Payments"""
    )
    expected = run_duckdb(
        odd_dir,
        """SELECT count_if(loaded_at < '2024-01-15 23:00:00+00'),
                  count_if(paid_at < '2024-03-10 03:00:00') FROM payments""",
    )
    assert actual_df.first() == tuple(expected.to_pylist()[0].values())
    with pytest.raises(AnalysisException):
        spark.table("payments")


def test_user_template_row_counts_match_duckdb(spark, sample_dir):
    outcomes = sql_template(spark, sample_dir).collect()
    assert len(outcomes) == 3 * run_duckdb(sample_dir, "FROM report_templates").num_rows
    for outcome in outcomes:
        should_fail = outcome.file_name.startswith(("draft", "agent_fees"))
        expected_count = (
            None if should_fail else run_duckdb(sample_dir, outcome.bound_sql).num_rows
        )
        assert (outcome.succeeded, outcome.record_count) == (
            not should_fail,
            expected_count,
        )


def test_only_single_queries_run_as_templates(spark, tmp_path):
    leak_dir = tmp_path / "stolen"
    valid_sql = [
        "SELECT NULL, 1 a, 2 a; -- done;",
        "/* ; */ (FROM claims);",
        "VALUES (';')",
    ]
    failing_sql = [
        "",
        "SELECT 1; SELECT 2",
        "DROP VIEW claims",
        "SET spark.sql.ansi.enabled=false",
        f"WITH a AS (SELECT 1 x) INSERT OVERWRITE DIRECTORY '{leak_dir}' USING csv SELECT * FROM a",
        "SELECT raise_error('fails late') FROM claims",
        "SELECT 1 / (claim_id - 1) FROM claims",
    ]
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION doubled(n BIGINT) RETURNS BIGINT RETURN 2 * n"
    )
    valid_sql.append("SELECT doubled(claim_id) FROM claims")
    all_sql = valid_sql + failing_sql
    templates = [
        {"file_name": f"../{n}", "sql_text": sql} for n, sql in enumerate(all_sql)
    ]
    data_dir = write_tables(
        tmp_path, {"report_templates": templates, "claims": [{"claim_id": 1}]}
    )

    outcomes = sql_template(spark, data_dir, tmp_path / "out").collect()

    assert {row.bound_sql for row in outcomes if row.record_count == 1} == set(
        valid_sql
    )
    assert not leak_dir.exists()
    failures_df = (
        Table(spark, tmp_path / "out/template_runs").read().filter("error IS NOT NULL")
    )
    assert {row.bound_sql for row in failures_df.collect()} == set(failing_sql)
    first_result_path = result_path(
        tmp_path / "out", "../0", Run("daily", date(2024, 3, 1))
    )
    assert Table(spark, first_result_path).read().collect() == [(None, 1, 2)]


@pytest.mark.parametrize("damaged", ["out/template_results", "claims.parquet"])
def test_storage_error_fails_job_without_recording_template_failure(
    spark, tmp_path, damaged
):
    sql = "SELECT * FROM claims" if "claims" in damaged else "SELECT 1 x"
    data_dir = write_tables(
        tmp_path, {"report_templates": [{"file_name": "a", "sql_text": sql}]}
    )
    (tmp_path / "out").mkdir()
    (tmp_path / damaged).write_text(
        "Made up for the test: neither a folder nor Parquet."
    )
    with pytest.raises(Exception, match="template_results|claims.parquet"):
        sql_template(spark, data_dir, tmp_path / "out")
    assert not Table(spark, tmp_path / "out/template_runs").exists()
