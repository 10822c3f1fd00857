"""Small test cases for each analytics module, with expected results calculated by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from closebook.jobs import discover_jobs
from closebook.sources.tables import SCHEMAS
from tests.tables import write_tables

PARSERS = {
    "long": int,
    "decimal": Decimal,
    "date": date.fromisoformat,
    "timestamp": datetime.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "string": str,
}


def parse(table: str, text: str) -> list[dict]:
    """Parse whitespace-delimited text with a header line into rows. A dash represents null."""
    column_types = {
        f.name: f.dataType.typeName() for f in StructType.fromDDL(SCHEMAS[table])
    }
    columns, *rows = (line.split() for line in text.strip().splitlines())
    return [
        {c: PARSERS[column_types[c]](v) for c, v in zip(columns, row) if v != "-"}
        for row in rows
    ]


def spelt(value) -> str:
    if isinstance(value, datetime):
        return value.isoformat(timespec="minutes")
    return "-" if value is None else str(value)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name: str, expected: str, **tables: str) -> None:
        input_tables = {name: parse(name, text) for name, text in tables.items()}
        result_df = discover_jobs()[job_name](
            spark, write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | input_tables)
        )
        expected_rows = [line.split() for line in expected.strip().splitlines()]
        assert sorted(list(map(spelt, row)) for row in result_df.collect()) == sorted(
            expected_rows
        )

    return assert_job_output


def test_double_charge_report_flags_repeat_payments_within_ten_minutes(check):
    check(
        "double_charge_report",
        "2 1 7 2024-01-05T17:05 40.00 2024-01-06 True",
        payments="""payment_id policy_id paid_at amount status
            1 7 2024-01-05T16:55    40 settled
            1 7 2024-01-05T16:55    40 settled
            2 7 2024-01-05T17:05    40 settled
            3 7 2024-01-05T17:15:01 40 settled
            4 7 2024-01-05T17:16    41 settled
            5 7 2024-01-05T17:17    40 failed""",
    )


def test_claim_detail_returns_point_in_time_state_before_july_first(check):
    check(
        "claim_detail_pit",
        """1 9 review 30.00 70.00 -5.00 97.00 2024-06-30T23:59
           2 - unknown 0.00 0.00 0.00 0.00 -""",
        claims="""claim_id customer_id reported_at
            1 9 2024-05-01
            2 - 2024-06-30
            3 9 2024-07-01""",
        claim_statuses="""status_id claim_id status changed_at
            1 1 open   2024-06-01
            2 1 review 2024-06-01
            3 1 closed 2024-07-01""",
        claim_transactions="""txn_id claim_id kind amount booked_at
            1 1 reserve   70 2024-05-02
            2 1 payment   30 2024-05-03
            3 1 recovery  -5 2024-05-04
            4 1 -          2 2024-06-30T23:59
            5 1 payment  900 2024-07-01""",
    )


def test_reserves_roll_forward_through_months_without_transactions(check):
    check(
        "reserve_rollforward",
        """glass   2024-02-01  0.00 100.00 -10.00 90.00
           glass   2024-03-01 90.00   0.00   0.00 90.00
           glass   2024-04-01 90.00   0.00   0.00 90.00
           unknown 2024-04-01  0.00   0.00  -3.00 -3.00""",
        coverage_types="coverage_type_id typecode\n1 glass",
        claim_transactions="""txn_id coverage_type_id kind amount booked_at
            1 1 reserve 100 2024-01-10
            2 1 reserve -10 2024-01-31
            3 8 reserve  -3 2024-03-01
            4 1 payment  50 2024-09-01""",
    )


def test_loss_triangle_ignores_bookings_before_accident_month(check):
    check(
        "loss_triangle",
        """2024-01-01 0  0.00 100.00 1
           2024-01-01 1  0.00 100.00 1
           2024-01-01 2 25.00 125.00 2""",
        claims="claim_id loss_at\n1 2024-01-31\n2 2024-01-02",
        claim_transactions="""txn_id claim_id kind amount booked_at
            1 1 reserve 100 2024-01-31
            2 1 payment  20 2024-03-01
            3 2 payment   5 2024-03-31
            4 2 payment 999 2023-12-31""",
    )


def test_top_loss_customers_breaks_ties_by_id_and_includes_previous_rank(check):
    check(
        "top_loss_customers",
        """2024-02-01 1 1 Ann 50.00 -
           2024-02-01 2 2 -   50.00 -
           2024-03-01 1 2 -    7.00 2""",
        policyholders="customer_id customer_name\n1 Ann",
        claims="claim_id customer_id\n1 1\n2 2",
        claim_transactions="""txn_id claim_id amount booked_at
            1 2 50 2024-01-01
            2 1 50 2024-01-02
            3 1 -9 2024-02-01
            4 2  7 2024-02-01""",
    )


def test_arrears_reset_after_fully_paid_run(check):
    # The term is 153 days. Covered days per run are 31, 61, 92 and 101 (capped by cancellation).
    check(
        "premium_arrears_pit",
        """2024-09-01 1 - 20.26  9.00 11.26 2024-09-01
           2024-11-01 1 - 60.13 39.86 20.27 2024-11-01
           2024-12-01 1 - 66.01 39.86 26.15 2024-11-01""",
        policies="""policy_id term_start term_end cancelled_on premium
            1 2024-08-01 2025-01-01 2024-11-10 100""",
        payments="""payment_id policy_id paid_at amount status
            0 1 2024-06-15  9.00 settled
            1 1 2024-09-01 30.86 settled
            1 1 2024-09-01 30.86 settled
            2 1 2024-10-15 99.00 failed
            3 1 2024-12-31 26.15 settled""",
    )


def test_late_arriving_transaction_flags_every_run_that_missed_it(check):
    check(
        "late_row_reruns",
        """payment   daily   2024-01-05 1 10.00 2024-01-05T17:00
           cust_loss weekly  2024-01-27 1  3.00 2024-02-03T06:00
           cust_loss weekly  2024-02-03 1  3.00 2024-02-03T06:00
           cust_loss monthly 2024-02-01 1  3.00 2024-02-03T06:00""",
        payments="""payment_id paid_at amount loaded_at
            1 2024-01-05T16:00 10 2024-01-05T23:00Z
            2 2024-01-05T16:00 20 2024-01-05T22:59Z""",
        claim_transactions="txn_id booked_at amount loaded_at\n1 2024-01-26 3 2024-02-03T12:00Z",
    )


def test_cutoff_gap_contains_only_subsecond_timestamps_in_last_second(check):
    check(
        "cutoff_gap_audit",
        """payments daily   2024-01-05 1 2.00
           payments weekly  2024-06-01 1 8.00
           payments monthly 2024-06-01 1 8.00""",
        payments="""payment_id paid_at amount
            1 2024-01-05T16:59:59   1
            2 2024-01-05T16:59:59.5 2
            3 2024-01-05T17:00:00   4
            4 2024-05-31T23:59:59.9 8""",
    )


def test_bank_reconciliation_matches_bank_lines_to_payments(check):
    check(
        "bank_reconciliation",
        """A 1 5.00 1 5.00 matched
           B 1 6.00 1 6.50 amount_differs
           c 1 7.00 0 0.00 bank_only
           C 0 0.00 1 7.00 book_only""",
        bank_lines="""line_id raw_line
            1 A|2024-01-15T23:04:00Z|5.00|
            2 A|2024-01-15T23:04:00Z|5.00|
            3 B|2024-01-15T23:04:00Z|6.00|note
            4 c|2024-01-15T23:04:00Z|7.00|
            5 C|2024-02-30T23:04:00Z|7.00|""",
        payments="""payment_id bank_ref amount status pay_method
            1 A 5   settled check
            2 B 6.5 settled card
            3 C 7   settled CHECK
            4 D 8   settled card""",
    )


def test_restatement_moves_updated_payment_between_runs(check):
    check(
        "payment_restatement",
        """2024-01-05 0 1 1 -9.00
           2024-01-06 1 0 0 12.00""",
        payments="payment_id paid_at amount\n1 2024-01-05T16:00 10\n2 2024-01-05T16:00 20",
        payment_changes="""change_id payment_id op paid_at amount
            2 1 update 2024-01-05T17:00 12
            1 1 delete -                -
            3 2 update 2024-01-05T16:00 21
            4 2 undo   2024-01-09T16:00 99""",
    )
