"""Test that a request batch shuffles each payment once, however many runs include it."""

from datetime import datetime

from closebook.plans.backfills import report_request_batch
from closebook.sources.tables import SCHEMAS
from closebook.storage.runs import RunStore
from tests.tables import write_tables
from tests.test_plans import get_query_plan


def test_payments_are_not_shuffled_once_per_schedule(spark, tmp_path, monkeypatch):
    requested_runs = [
        ("daily", "2024-06-01"),
        ("weekly", "2024-06-01"),
        ("monthly", "2024-06-01"),
    ]
    times = [
        datetime(2024, 5, 31, 17),
        datetime(2024, 6, 1),
        datetime(2024, 6, 1, 17),
        None,
    ]
    payments = [{"payment_id": n, "paid_at": time} for n, time in enumerate(times)]
    request = {"report_type": "payment", "submitted_at": datetime(2024, 7, 1)}
    tables = {
        "payments": [*payments, payments[0]],
        "report_requests": [
            request | {"request_id": n, "schedule_type": schedule, "odate": odate}
            for n, (schedule, odate) in enumerate(
                [*requested_runs, ("daily", "2020-01-01")]
            )
        ],
    }
    plans = {}

    def recording_writer(store, df):
        plans[store.report] = get_query_plan(df)
        return df.write.format("parquet")

    monkeypatch.setattr(RunStore, "_writer", recording_writer)
    data_dir = write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | tables)
    result_df = report_request_batch(spark, data_dir, tmp_path / "out").orderBy(
        "request_id"
    )
    assert [row.record_count for row in result_df.collect()] == [2, 1, 1, 0]
    (rebalance_line,) = (
        line for line in plans["payment"].splitlines() if "REBALANCE" in line
    )
    assert "schedule_type" not in rebalance_line
