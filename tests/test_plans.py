"""Test predicate pushdown, column pruning, and correctness when tables are too large to broadcast."""

import io
import re
from contextlib import redirect_stdout
from datetime import date
from unittest.mock import Mock

import pytest

from closebook.jobs import discover_jobs
from closebook.operators import ordered
from closebook.operators.joins import prefilter_by_keys
from closebook.plans.backfills import loss_rows_through, payment_rows_around
from closebook.session import create_local_df, map_concurrently
from closebook.sources.tables import load_tables
from closebook.sources.templates import SparkTables
from closebook.storage.runs import RUN_SCHEMA
from closebook.storage.scratch import materialize
from tests.compare import assert_matches_sql
from tests.tables import generate_edge_case_tables, write_tables

JOBS = discover_jobs()


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("period_filter", "GreaterThanOrEqual(paid_at,2024-01-14T17:00)"),
        ("period_backfill", "LessThan(booked_at,2024-12-28T17:00)"),
        ("record_count", "LessThan(paid_at,2025-02-01T17:00)"),
        ("claim_detail_pit", "LessThan(changed_at,2024-07-01T00:00)"),
        ("payment_run_trend", "EqualTo(status,settled)"),
        ("reserve_rollforward", "EqualTo(kind,reserve)"),
    ],
)
def test_filters_are_pushed_down_and_free_text_columns_are_pruned(
    spark, odd_dir, name, pushed
):
    plan = get_query_plan(JOBS[name](spark, odd_dir))
    assert pushed in " ".join(re.findall("PushedFilters.*", plan))
    assert not re.search(
        "ReadSchema.*(memo|description)|Cartesian|NestedLoop|EvalPython", plan
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_and_sliced_plans_match_reference_sql(spark, tmp_path):
    data_dir = write_tables(tmp_path, generate_edge_case_tables(seed=2))
    job_names = """payment_report_backfill source_quality_audit loss_by_coverage monthly_loss_ratio
        merged_account_losses renewal_chain_losses double_charge_report failed_payment_followup
        payment_audit_sample payment_versions open_period_shortfall top_loss_customers
        workbook_export stream_payment_report stream_loss_attribution""".split()

    def check_job(job_name: str) -> None:
        assert_matches_sql(JOBS[job_name](spark, data_dir), JOBS[job_name], data_dir)

    map_concurrently(spark, check_job, job_names, width=4)


def test_requested_period_filters_are_pushed_down(spark, odd_dir):
    runs = [
        ("daily", date(2023, 1, 1)),
        ("daily", date(2024, 6, 1)),
        ("daily", date(2024, 6, 2)),
    ]
    runs_df = create_local_df(spark, runs, RUN_SCHEMA)
    payments_df = payment_rows_around(
        *load_tables(spark, odd_dir, "payments", "policyholders"), runs_df
    )
    losses_df = loss_rows_through(
        *load_tables(spark, odd_dir, "claim_transactions", "claims"), runs_df
    )

    pushed_filters = " ".join(
        re.findall("PushedFilters.*", get_query_plan(payments_df))
    )
    assert re.findall(r"paid_at,([-\d]+)T17:00", pushed_filters) == [
        "2022-12-31",
        "2023-01-01",
        "2024-05-31",
        "2024-06-02",
    ]
    assert "LessThan(booked_at,2024-06-02T17:00)" in get_query_plan(losses_df)


@pytest.mark.usefixtures("as_if_large")
def test_restatement_shuffles_only_changed_payments(spark, odd_dir):
    keys_df = materialize(spark.range(0, 100_000, 100))
    assert 1000 <= prefilter_by_keys(spark.range(100_000), keys_df, "id").count() < 1010
    result_df = JOBS["payment_restatement"](spark, odd_dir)
    assert "SortAggregate" not in get_query_plan(
        result_df
    ) and "BroadcastHashJoin LeftSemi" in get_query_plan(result_df)
    assert_matches_sql(result_df, JOBS["payment_restatement"], odd_dir)


def test_workbook_sort_deduplicates_without_extra_shuffle(spark, monkeypatch):
    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr(ordered, "materialize", materialize_spy)
    input_df = spark.range(100).selectExpr("id % 2 run", "id % 10 n")
    assert ordered.number_rows(input_df, ["run"], ["n"], distinct=True).count() == 10
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange", get_query_plan(*materialize_spy.call_args.args)
            )
        )
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_aqe_skew_join_splits_hot_key_in_user_template(
    spark, settings, sample_dir, tmp_path
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    payments_df = spark.read.parquet(f"{sample_dir}/payments.parquet").repartition(4)
    payments_df.selectExpr("amount", "0L customer_id").write.parquet(
        f"{tmp_path}/payments.parquet"
    )
    write_tables(tmp_path, {"policyholders": [{"customer_id": 0}]})

    result_df = SparkTables(spark, tmp_path).query("""SELECT customer_id, sum(amount)
           FROM payments JOIN policyholders USING (customer_id) GROUP BY customer_id""")
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df)
