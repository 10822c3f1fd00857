"""Test that jobs with persistent output handle interruptions, reruns and incremental input."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from closebook.plans import (
    audits,
    backfills,
    bank,
    corrections,
    customers,
    extracts,
    requests,
)
from closebook.sources.tables import SCHEMAS, load_table, load_tables
from closebook.storage.runs import RunStore
from closebook.storage.tables import Table
from tests.compare import assert_matches_sql, assert_same, run_duckdb
from tests.faults import stop_at_publish
from tests.tables import generate_edge_case_tables, write_tables


@pytest.mark.parametrize(
    "job, stop_at",
    [
        (requests.request_validation, 2),
        (requests.latest_report_files, 2),
        (bank.bank_file_ingest, 2),
        (backfills.payment_report_backfill, 1),
        (backfills.cust_loss_backfill, 1),
        (backfills.payment_report_refresh, 2),
        (corrections.payment_change_merge, 3),
        (customers.cust_loss_incremental, 3),
    ],
)
def test_job_is_resumable_and_idempotent(spark, odd_dir, tmp_path, job, stop_at):
    with stop_at_publish(stop_at):
        job(spark, odd_dir, tmp_path)
    job(spark, odd_dir, tmp_path)
    assert_matches_sql(job(spark, odd_dir, tmp_path), job, odd_dir)


def test_backfill_resumes_after_last_completed_step(spark, odd_dir, tmp_path):
    store = RunStore(spark, tmp_path / "stopped", "payment")
    # The attempt number is published first, followed by the runs for 2022, 2023 and 2024.
    with stop_at_publish(4):
        backfills.resume_payment_backfill(spark, odd_dir, tmp_path / "stopped")
    first_attempt = store.finished()
    stored_runs = backfills.stored_payment_runs(store, "attempt").collect()
    assert max(stored_runs).run_date == date(2023, 12, 30)
    assert (
        store.register.superseded()
        and store.read().filter("year(run_date) > 2023").isEmpty()
    )

    resumed_df = backfills.resume_payment_backfill(spark, odd_dir, tmp_path / "stopped")
    baseline_df = backfills.resume_payment_backfill(
        spark, odd_dir, tmp_path / "unbroken"
    )

    assert first_attempt.items() <= store.finished().items()
    assert sorted(resumed_df.drop("attempt").collect()) == sorted(
        baseline_df.drop("attempt").collect()
    )
    attempts = {(row.run_date.year, row.attempt) for row in resumed_df.collect()}
    assert attempts == {(2022, 1), (2023, 1), (2024, 2), (2025, 2)}
    assert not resumed_df.filter("record_count = 0").isEmpty()


def test_refresh_rewrites_only_runs_with_newly_loaded_payments(spark, tmp_path):
    def load_and_refresh(payment_id: int, paid_day: int, loaded_day: int) -> dict:
        payment = {
            "payment_id": payment_id,
            "paid_at": datetime(2024, 1, paid_day),
            "loaded_at": datetime(2024, 1, loaded_day, tzinfo=timezone.utc),
        }
        write_tables(tmp_path, {"payments": [payment], "policyholders": []})
        backfills.payment_report_refresh(spark, tmp_path, tmp_path / "out", splits=[])
        return store.finished()

    store = RunStore(spark, tmp_path / "out", "payment")
    load_and_refresh(1, paid_day=1, loaded_day=1)
    before = load_and_refresh(2, paid_day=2, loaded_day=2)
    after = load_and_refresh(3, paid_day=1, loaded_day=30)

    assert [run.run_date.day for run in after if after[run] != before[run]] == [1]
    rows = store.read().collect()
    assert sorted((row.run_date.day, row.payment_id) for row in rows) == [
        (1, 1),
        (1, 3),
        (2, 2),
    ]


def test_backfill_processes_century_long_gap_in_one_step(spark, tmp_path):
    payments = [
        {"payment_id": year, "paid_at": datetime(year, 6, 1)} for year in (2024, 2124)
    ]
    data_dir = write_tables(tmp_path, {"payments": payments, "policyholders": []})
    runs = backfills.resume_payment_backfill(
        spark, data_dir, tmp_path / "out"
    ).collect()
    assert len(runs) > 5200 and sum(run.record_count for run in runs) == 2
    assert RunStore(spark, tmp_path / "out", "payment").register.latest().number == 4


def test_payment_in_year_9999_keeps_commit_log_small(spark, tmp_path):
    def run_backfill(*times: datetime) -> dict:
        payments = [{"payment_id": time.year, "paid_at": time} for time in times]
        data_dir = write_tables(tmp_path, {"payments": payments, "policyholders": []})
        runs_df = backfills.resume_payment_backfill(spark, data_dir, tmp_path / "out")
        totals_df = runs_df.groupBy("attempt").agg(count("*"), F.sum("record_count"))
        return {attempt: counts for attempt, *counts in totals_df.collect()}

    num_saturdays = (date.max - date(2024, 6, 8)).days // 7 + 1
    assert run_backfill(datetime(2024, 6, 1), datetime.max) == {
        1: [num_saturdays + 1, 2]
    }
    assert run_backfill(datetime(2023, 6, 3)) == {1: [num_saturdays + 1, 2], 2: [52, 1]}
    entries = list(tmp_path.glob("out/report=payment/_register/*.json"))
    assert len(entries) < 10 and max(entry.stat().st_size for entry in entries) < 2000


def test_merge_detects_backdated_payment_when_source_row_count_is_unchanged(
    spark, tmp_path
):
    def run_merge(*ids: int) -> list[int]:
        payments = [
            {"payment_id": n, "loaded_at": datetime(2024, 1, 9 - n)} for n in ids
        ]
        tables = {"payments": payments, "payment_changes": []}
        data_dir = write_tables(tmp_path / str(max(ids)), tables)
        merged_df = corrections.payment_change_merge(spark, data_dir, tmp_path / "out")
        return sorted(row.payment_id for row in merged_df.collect())

    assert run_merge(1, 2) == [1, 2]
    assert run_merge(1, 3) == [1, 2, 3]


def test_later_merge_ingests_new_payments_without_reverting_changes(spark, tmp_path):
    tables = generate_edge_case_tables()
    job = corrections.payment_change_merge
    sorted_payments = sorted(
        tables["payments"], key=lambda payment: payment["loaded_at"]
    )
    write_tables(tmp_path, {"payment_changes": tables["payment_changes"]})
    for batch in (
        sorted_payments[100:500],
        sorted_payments[500:],
        sorted_payments[:100],
    ):
        data_dir = write_tables(tmp_path, {"payments": batch})
        assert_matches_sql(job(spark, data_dir, tmp_path / "out"), job, data_dir)


def test_backfill_without_payments_produces_no_runs(spark, empty_dir):
    assert backfills.resume_payment_backfill(spark, empty_dir).isEmpty()


def test_extract_commits_watermark_atomically_with_rows(spark, odd_dir, tmp_path):
    target_table = Table(spark, tmp_path / "payments_copy")
    cutoff = datetime(2024, 1, 1, tzinfo=timezone.utc)
    extracts.extract_new_rows(
        load_table(spark, odd_dir, "payments"), target_table, cutoff
    )
    with stop_at_publish(1):
        extracts.extract_payments(spark, odd_dir, tmp_path)
    extracts.extract_payments(spark, odd_dir, tmp_path)
    extracted_df = extracts.extract_payments(spark, odd_dir, tmp_path)

    expected_sql = "SELECT DISTINCT *, 1 + (year(loaded_at) >= 2024)::INT AS extract_no FROM payments"
    assert_same(extracted_df, run_duckdb(odd_dir, expected_sql))


def test_change_merge_is_order_independent_and_atomic(spark, odd_dir, tmp_path):
    payments_df, changes_df = load_tables(spark, odd_dir, "payments", "payment_changes")
    corrected = corrections.CorrectedPayments(spark, tmp_path)
    corrected.take_in(payments_df)
    before = sorted(corrected.read().collect())
    with stop_at_publish(2):
        corrected.merge(changes_df)
    assert sorted(corrected.read().collect()) == before

    for batch_filter in (
        "change_id >= 250",
        "change_id BETWEEN 100 AND 300",
        "change_id < 100",
    ):
        corrected.merge(changes_df.filter(batch_filter))
    assert_matches_sql(corrected.read(), corrections.payment_change_merge, odd_dir)
    rejected_sql = (
        "SELECT DISTINCT * FROM payment_changes WHERE op IS NULL OR op = 'UPDATE'"
    )
    assert_same(corrected.quarantine.read(), run_duckdb(odd_dir, rejected_sql))


def test_file_registration_is_order_independent(spark, odd_dir, tmp_path):
    requests_df = load_table(spark, odd_dir, "report_requests")
    for batch_filter in (
        "request_id > 300",
        "request_id < 200",
        "request_id BETWEEN 100 AND 400",
    ):
        files_table = requests.register_files(
            requests_df.filter(batch_filter), tmp_path, "Acme"
        )
    assert_matches_sql(files_table.read(), requests.latest_report_files, odd_dir)


def test_loss_history_incorporates_late_arriving_rows(spark, tmp_path):
    def load_and_update(txn_id: int, booked_month: int, loaded_year: int) -> list:
        transaction = {
            "txn_id": txn_id,
            "claim_id": 1,
            "amount": 10,
            "booked_at": datetime(2024, booked_month, 5),
            "loaded_at": datetime(loaded_year, 9, 1, tzinfo=timezone.utc),
        }
        write_tables(tmp_path, {"claim_transactions": [transaction]})
        history = customers.cust_loss_incremental(
            spark, tmp_path, tmp_path / "out"
        ).collect()
        return sorted(
            (row.run_date.month, row.to_date_amount, row.last_batch) for row in history
        )

    write_tables(tmp_path, {"claims": [{"claim_id": 1, "customer_id": 1}]})
    assert load_and_update(1, booked_month=8, loaded_year=2024) == [(9, 10, 4)]
    assert load_and_update(2, booked_month=2, loaded_year=2025) == [
        (3, 10, 5),
        (9, 20, 5),
    ]


def test_jobs_handle_maximum_dates(spark, tmp_path):
    request = {"request_id": 1, "report_type": "payment", "schedule_type": "weekly"}
    tables = {
        "report_requests": [
            request | {"submitted_at": datetime.now(), "odate": "9999-12-31"}
        ],
        "payments": [
            {"payment_id": 1, "paid_at": datetime.max, "loaded_at": datetime.now()}
        ],
        "bank_lines": [{"line_id": 1, "raw_line": "P1|9999-12-31T23:59:59Z|1.00|"}],
    }
    dirs = write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | tables), tmp_path / "out"

    assert backfills.report_request_batch(spark, *dirs).first().record_count == 1
    assert [bank.bank_file_ingest(spark, *dirs).count() for _ in range(2)] == [1, 1]


def test_audit_faulty_rows_match_summary_counts(spark, odd_dir, tmp_path):
    counts = (
        audits.source_quality_audit(spark, odd_dir, tmp_path).groupBy().sum().first()
    )
    faulty_rows = Table(spark, tmp_path / "faulty_rows").read().collect()
    distinct_id_count = counts["sum(raw_rows)"] - counts["sum(repeated_rows)"]
    faulty_keys = {(row.source_table, row.row_id) for row in faulty_rows}
    assert (
        len(faulty_keys)
        == len(faulty_rows)
        == distinct_id_count - counts["sum(clean_rows)"]
    )
    for check in audits.QUALITY_CHECKS:
        assert (
            sum(check in row.faults for row in faulty_rows)
            == counts[f"sum({check}s)"]
            > 0
        )
