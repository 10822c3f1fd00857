"""Test that jobs that number rows, traverse chains or write files are safe under stage retries."""

from closebook.plans import backfills, corrections, customers, exports, payments
from closebook.session import map_concurrently
from tests.compare import assert_matches_sql
from tests.faults import losing_shuffles

JOBS = [
    exports.workbook_export,
    exports.report_csv_export,
    backfills.cust_loss_backfill,
    corrections.payment_change_merge,
    customers.merged_account_losses,
    payments.double_charge_report,
    payments.failed_payment_followup,
]


def test_lost_shuffle_output_does_not_change_results(spark, sample_dir):
    def check_job(job) -> None:
        assert_matches_sql(job(spark, sample_dir), job, sample_dir)

    with losing_shuffles(spark):
        map_concurrently(spark, check_job, JOBS)
