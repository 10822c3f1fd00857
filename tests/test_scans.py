"""Test that queries sharing a table scan return the same results as when run individually."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from closebook.sources.templates import Period, SparkTables, bind_template
from tests.tables import write_tables

STARTS = [datetime(2024, month, 1) for month in range(1, 10)]
PERIODS = [Period(a, b - timedelta(seconds=1)) for a, b in zip(STARTS, STARTS[1:])]
IN_PERIOD = "paid_at BETWEEN '#start_time#' AND '#end_time#'"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    boundaries = [
        start + timedelta(microseconds=n)
        for start in STARTS
        for n in (-(10**6), -1, 0, 1)
    ]
    times = [
        *boundaries,
        datetime(2024, 3, 10, 2, 30),
        datetime.min,
        datetime.max,
        None,
    ]
    payments = [
        {
            "payment_id": n,
            "customer_id": n % 3 or None,
            "paid_at": time,
            "memo": f"memo {n}" if n % 2 else None,
            "loaded_at": datetime(2024 + n % 2, 1, 1, tzinfo=timezone.utc),
        }
        for n, time in enumerate(times)
    ]
    return write_tables(
        tmp_path_factory.mktemp("scans"), {"payments": [*payments, *payments[:7]]}
    )


def uses_shared_scan(source: SparkTables, template: str, periods=PERIODS[:3]) -> bool:
    queries = [bind_template(template, period) for period in periods]
    results = source.queries(queries)
    for sql, df in zip(queries, results, strict=True):
        expected_df = source.query(sql)
        assert df.dtypes == expected_df.dtypes
        assert Counter(df.collect()) == Counter(expected_df.collect())
    return not any(
        "payments.parquet" in file for df in results for file in df.inputFiles()
    )


@pytest.mark.parametrize(
    "template, shared",
    [
        (f"SELECT * FROM payments WHERE {IN_PERIOD}", True),
        (
            f"SELECT count(*) FROM (SELECT DISTINCT * FROM payments) WHERE {IN_PERIOD}",
            True,
        ),
        (
            "SELECT * FROM payments WHERE paid_at > '#start_time#' AND paid_at < '#end_time#'",
            True,
        ),
        (
            f"""SELECT payment_id, (SELECT max(memo) FROM payments WHERE paid_at <= '#end_time#'
                AND paid_at >= TIMESTAMP_NTZ '#start_time#' - INTERVAL 2 MONTHS)
                FROM payments WHERE {IN_PERIOD}""",
            True,
        ),
        (
            f"SELECT memo, (SELECT count(*) FROM payments) FROM payments WHERE {IN_PERIOD}",
            False,
        ),
        (f"SELECT memo FROM payments WHERE {IN_PERIOD} OR paid_at IS NULL", False),
        (f"SELECT memo FROM payments WHERE NOT ({IN_PERIOD})", False),
        (
            f"""SELECT n FROM (SELECT paid_at, count(*) OVER (PARTITION BY customer_id) n
                FROM payments) WHERE {IN_PERIOD}""",
            False,
        ),
    ],
)
def test_shared_scan_prunes_only_data_no_query_reads(spark, data_dir, template, shared):
    assert uses_shared_scan(SparkTables(spark, data_dir), template) == shared


def test_cumulative_queries_share_scan_only_with_many_periods(spark, data_dir):
    source = SparkTables(
        spark, data_dir, loaded_before=datetime(2024, 6, 1, tzinfo=timezone.utc)
    )
    template = "SELECT customer_id, count(*) FROM payments WHERE paid_at <= '#end_time#' GROUP BY 1"
    assert not uses_shared_scan(source, template)
    assert uses_shared_scan(source, template, PERIODS)


def test_query_prunes_month_partitions_outside_its_period(spark, data_dir, empty_dir):
    template = f"SELECT input_file_name() FROM payments WHERE {IN_PERIOD}"
    queries = [bind_template(template, period) for period in PERIODS[:2]]
    for df in SparkTables(spark, data_dir).queries(queries):
        scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        assert scan.selectedPartitions().partitionCount() == 1
    assert [df.count() for df in SparkTables(spark, empty_dir).queries(queries)] == [
        0,
        0,
    ]
