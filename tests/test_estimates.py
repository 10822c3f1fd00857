"""Test that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from closebook.plans.coverages import approx_loss_quantiles
from closebook.plans.payments import approx_distinct_payers, estimate_payers_between
from closebook.plans.timeliness import approx_load_delays
from closebook.storage.tables import Table
from tests.compare import run_duckdb


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request, data_root, odd_dir, empty_dir) -> str:
    return {"large": str(data_root / "sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def assert_quantiles(
    result_df, exact_groups, quantiles: list[float], rank_error: float
) -> None:
    """Assert that each group's quantile estimates are within the allowed rank error.

    ``exact_groups`` has two key columns and a sorted list of values. ``result_df`` has the
    same keys, followed by the count, the quantile estimates and the maximum.
    """
    values_by_key = {
        (key1, key2): values
        for key1, key2, values in (row.values() for row in exact_groups.to_pylist())
    }
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(values_by_key)
    for key1, key2, count, *estimates, max_value in rows:
        values = values_by_key[key1, key2]
        assert (count, max_value, estimates) == (
            len(values),
            values[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = rank_error * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_loss_quantiles_are_within_rank_error(spark, data_dir):
    groups_sql = """SELECT last_day(booked_at) + 1, coalesce(typecode, 'unknown'),
                       list(amount ORDER BY amount)
                FROM (SELECT DISTINCT * FROM claim_transactions)
                LEFT JOIN coverage_types USING (coverage_type_id)
                WHERE kind = 'payment' AND booked_at IS NOT NULL AND amount IS NOT NULL
                GROUP BY ALL"""
    result_df = approx_loss_quantiles(spark, data_dir)
    assert_quantiles(
        result_df, run_duckdb(data_dir, groups_sql), [0.5, 0.9, 0.99], 0.005
    )


def test_load_delay_quantiles_are_within_rank_error(spark, data_dir):
    groups_sql = """WITH loads(source, id, moment, loaded_at) AS (
                    SELECT 'payments', payment_id, paid_at, loaded_at FROM payments
                    UNION
                    SELECT 'claim_transactions', txn_id, booked_at, loaded_at
                    FROM claim_transactions
                )
                SELECT source, last_day(moment) + 1, list_sort(list(greatest(0,
                    date_sub('second', moment, timezone('America/Chicago', loaded_at)))))
                FROM loads WHERE moment IS NOT NULL GROUP BY ALL"""
    result_df = approx_load_delays(spark, data_dir)
    assert_quantiles(
        result_df, run_duckdb(data_dir, groups_sql), [0.5, 0.95, 0.99], 0.002
    )


def test_distinct_payer_estimates_are_within_tolerance(spark, data_dir, tmp_path):
    weekly_payers = run_duckdb(
        data_dir,
        """WITH paid AS (
               SELECT date_trunc('week', paid_at + INTERVAL 2 DAY)::DATE + 5 AS run, customer_id
               FROM payments WHERE status = 'settled' AND customer_id IS NOT NULL
           )
           SELECT run, list(customer_id) AS payers
           FROM (SELECT unnest(generate_series(min(run), max(run), INTERVAL 7 DAY))::DATE AS run
                 FROM paid)
           LEFT JOIN paid USING (run) GROUP BY run ORDER BY run""",
    ).to_pydict()
    rows = sorted(approx_distinct_payers(spark, data_dir, tmp_path).collect())
    assert [row.run_date for row in rows] == weekly_payers["run"]

    def expect_count(payer_lists: list[list]):
        exact_count = len(set().union(*payer_lists) - {None})
        return pytest.approx(
            exact_count, abs=max(2, 0.05 * exact_count) if exact_count else 0
        )

    for n, row in enumerate(rows, 1):
        payers_to_date = weekly_payers["payers"][:n]
        assert row[1:] == (
            expect_count(payers_to_date[-1:]),
            expect_count(payers_to_date[-13:]),
            expect_count(payers_to_date),
        )

    payers_2024 = [
        payers
        for run_date, payers in zip(*weekly_payers.values())
        if run_date.year == 2024
    ]
    sketches_df = Table(spark, tmp_path / "payer_sketches").read()
    assert estimate_payers_between(
        sketches_df, date(2024, 1, 1), date(2024, 12, 31)
    ) == expect_count(payers_2024)
