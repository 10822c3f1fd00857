"""Test that streaming results are correct regardless of arrival order, batching and restarts."""

import random
import threading
import time
from datetime import datetime

import pytest

from closebook.storage.tables import Table
from closebook.streaming import claims, deliveries, payments
from closebook.streaming.batches import RunningTotals
from tests.compare import assert_matches_sql
from tests.tables import generate_edge_case_tables, write_tables


def make_rows_by_table(base_id: int, id_offset: int) -> dict[str, list[dict]]:
    """Return test rows keyed by table name, with all IDs derived from `base_id`."""
    ids = dict.fromkeys(
        ["request_id", "payment_id", "claim_id", "customer_id"], base_id
    )
    ids |= {"change_id": base_id + id_offset, "txn_id": base_id + id_offset}
    timestamp = datetime(2024, 1, 1)
    times = dict.fromkeys(
        ["submitted_at", "paid_at", "booked_at", "loaded_at"], timestamp
    )
    row = (
        ids
        | times
        | {"report_type": "payment", "schedule_type": "daily", "op": "update"}
    )
    row |= {"amount": 1, "status": "settled"}
    orphan_txn = row | {"txn_id": base_id + id_offset + 10, "claim_id": base_id + 1}
    tables = {"payment_changes": [row], "claim_transactions": [row, orphan_txn]}
    tables["report_requests"] = [row | {"request_id": base_id + id_offset}]
    return tables if id_offset else tables | {"payments": [row], "claims": [row]}


def test_batch_spanning_key_ranges_reads_no_balances_until_compaction(
    spark, tmp_path, monkeypatch
):
    def run_batch(id_offset: int):
        for base_id in (1, 3 << 20, 7 << 20):
            write_tables(tmp_path, make_rows_by_table(base_id, id_offset))
        return claims.stream_cust_loss_balances(spark, tmp_path, tmp_path / "out")

    monkeypatch.setattr(RunningTotals, "max_writes", 2)
    run_batch(id_offset=0)
    backups = {
        file: file.read_bytes() for file in tmp_path.rglob("key_range=*/*/*.parquet")
    }
    for file in backups:
        file.write_text("Deliberately corrupted for the test.")
    run_batch(id_offset=1)
    for file, content in backups.items():
        file.write_bytes(content)

    assert_matches_sql(
        run_batch(id_offset=2), claims.stream_cust_loss_balances, tmp_path
    )
    compacted_df = claims.loss_balances(spark, tmp_path / "out").read()
    assert len(backups) == len(compacted_df.inputFiles()) == 3


def test_stream_accepts_empty_source_but_rejects_missing_table(spark, tmp_path):
    job = payments.stream_daily_payment_totals
    args = (spark, tmp_path, tmp_path / "out")
    with pytest.raises(FileNotFoundError, match="no table payments"):
        job(*args)
    (tmp_path / "payments.parquet").mkdir()
    assert job(*args).isEmpty()
    write_tables(tmp_path, {"payments": generate_edge_case_tables()["payments"]})
    assert_matches_sql(job(*args), job, tmp_path)


def test_every_request_is_delivered_or_dead_lettered_with_reason(spark, tmp_path):
    requests = generate_edge_case_tables()["report_requests"]
    dev_settings = [{"environment": "dev", "email": "dev@example.com"}]
    data_dir = write_tables(
        tmp_path, {"report_requests": requests, "report_settings": dev_settings}
    )

    outbox = deliveries.stream_request_deliveries(
        spark, data_dir, tmp_path / "out"
    ).collect()
    undelivered = Table(spark, tmp_path / "out/undelivered_requests").read().collect()

    assert sorted(row.request_id for row in outbox + undelivered) == list(
        range(len(requests))
    )
    validation_errors = {
        f"bad_{field}" for field in ("environment", "report", "schedule", "date")
    }
    assert {row.reason for row in undelivered} == validation_errors | {
        "not_routed",
        "no_recipients",
    }


def test_running_stream_ingests_new_files(spark, tmp_path):
    statuses = generate_edge_case_tables()["claim_statuses"]
    data_dir = write_tables(tmp_path, {"claim_statuses": statuses[::2]})
    args = spark, data_dir, tmp_path / "out"
    commit_log = Table(spark, tmp_path / "out/claim_status").register

    def await_batches(count: int) -> None:
        deadline = time.monotonic() + 120
        while commit_log.latest().number < count:
            assert time.monotonic() < deadline
            time.sleep(0.1)

    stream_thread = threading.Thread(
        target=claims.stream_claim_status, args=(*args, "1 second")
    )
    stream_thread.start()
    try:
        await_batches(1)
        write_tables(tmp_path, {"claim_statuses": statuses[1::2]})
        await_batches(2)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
    assert_matches_sql(
        claims.stream_claim_status(*args), claims.stream_claim_status, data_dir
    )
