"""Test that the models beat their baselines on holdout data and have no target leakage."""

import math
import statistics
from datetime import date, datetime, timedelta

import pytest
from pyspark.ml.regression import LinearRegression

from closebook.models.cancellation import cancellation_risk_model
from closebook.models.claim_cost import claim_cost_model
from closebook.models.linear import build_linear_pipeline, add_prior_examples
from closebook.models.payment_volume import payment_volume_forecast
from closebook.models.store import ModelStore
from closebook.session import create_local_df, map_concurrently
from tests.compare import run_duckdb
from tests.tables import generate_edge_case_tables, write_tables

PAID_180_SQL = """
    SELECT claim_id, reported_at, coalesce(sum(amount) FILTER (
        kind = 'payment' AND booked_at < reported_at + INTERVAL 180 DAY), 0) AS paid
    FROM claims LEFT JOIN (SELECT DISTINCT * FROM claim_transactions) USING (claim_id)
    WHERE reported_at IS NOT NULL GROUP BY ALL"""


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def test_volume_forecast_halves_trailing_mean_baseline_error(spark, large_dir):
    daily_sql = "SELECT (paid_at + INTERVAL 7 HOUR)::DATE, count(DISTINCT payment_id) FROM payments"
    daily_counts = dict(
        zip(*run_duckdb(large_dir, f"{daily_sql} GROUP BY ALL").to_pydict().values())
    )
    trailing_mean = statistics.mean(
        daily_counts[date(2024, 10, 1) - timedelta(lag)] for lag in range(1, 92)
    )

    rows = payment_volume_forecast(spark, large_dir).collect()

    assert len(rows) == 92 and all(
        row.actual_count == daily_counts[row.run_date] for row in rows
    )
    model_error = sum(abs(row.expected_count - row.actual_count) for row in rows)
    assert model_error <= 0.5 * sum(
        abs(trailing_mean - row.actual_count) for row in rows
    )


def test_claim_cost_model_beats_median_baseline(spark, large_dir, tmp_path):
    claims = run_duckdb(large_dir, PAID_180_SQL).to_pylist()
    training_amounts = [
        c["paid"] for c in claims if c["reported_at"].year < 2024 and c["paid"] > 0
    ]
    scoring_claims = [c for c in claims if c["reported_at"].year >= 2024]

    rows_by_id = {
        row.claim_id: row
        for row in claim_cost_model(spark, large_dir, tmp_path).collect()
    }

    assert {claim_id: row.paid_180 for claim_id, row in rows_by_id.items()} == {
        c["claim_id"]: c["paid"] for c in scoring_claims
    }
    holdout_rows = [
        rows_by_id[c["claim_id"]]
        for c in scoring_claims
        if c["reported_at"] < datetime(2024, 7, 1)
    ]
    amount_pairs = [
        (float(row.paid_180), row.predicted_amount)
        for row in holdout_rows
        if row.paid_180 > 0
    ]
    median = float(statistics.median(training_amounts))
    model_error = statistics.mean(
        abs(math.log(predicted / actual)) for actual, predicted in amount_pairs
    )
    baseline_error = statistics.mean(
        abs(math.log(median / actual)) for actual, _ in amount_pairs
    )
    assert model_error <= 0.8 * baseline_error
    stored_metrics = ModelStore(spark, tmp_path, "claim_cost").quality.read().first()
    assert stored_metrics == (
        len(amount_pairs),
        pytest.approx(model_error),
        pytest.approx(baseline_error, rel=1e-3),
    )


def test_cancellation_risk_meets_auc_and_calibration_thresholds(
    spark, large_dir, tmp_path
):
    scored_df = cancellation_risk_model(spark, large_dir, tmp_path)
    (metrics,) = run_duckdb(
        large_dir,
        """WITH terms AS (
               SELECT *, coalesce(cancelled_on < term_start + 90, false) AS truth
               FROM policies LEFT JOIN scored USING (policy_id)
               WHERE term_start >= '2024-01-01' AND term_start < '2024-10-01'
           )
           SELECT count_if(truth = cancelled_early) = count(*) AS labelled, count(*) AS terms,
                  (SELECT avg((sign(a.risk - b.risk) + 1) / 2)
                   FROM terms a JOIN terms b ON a.truth AND NOT b.truth) AS roc_area,
                  avg(risk) AS mean_risk, avg(truth::INT) AS cancelled_share
           FROM terms""",
        scored=scored_df,
    ).to_pylist()

    assert metrics.pop("labelled")
    assert metrics["roc_area"] >= 0.70
    assert metrics["mean_risk"] == pytest.approx(metrics["cancelled_share"], abs=0.02)
    stored_metrics = (
        ModelStore(spark, tmp_path, "cancellation_risk").quality.read().first()
    )
    assert stored_metrics.asDict() == pytest.approx(metrics)


def test_rare_categorical_feature_affects_fit_at_high_cardinality(spark):
    rows = [(0.0, [f"common={n % 1100}"]) for n in range(3300)] + [(9.0, ["rare"])]
    training_df = create_local_df(spark, rows, "label double, traits array<string>")
    regression = LinearRegression(
        weightCol="weight", regParam=1e-6, solver="l-bfgs", maxIter=8
    )
    model = build_linear_pipeline([], regression).fit(
        add_prior_examples(training_df, [])
    )
    assert model.transform(training_df.filter("label > 0")).first().prediction > 8


def without_later_outcomes(tables: dict) -> dict:
    """Return the tables with all outcome data removed for the rows being predicted."""
    scoring_claim_ids = {
        c["claim_id"]
        for c in tables["claims"]
        if (c["reported_at"] or date.min).year >= 2024
    }
    training_cutoff = datetime(2024, 9, 30, 17)
    return tables | {
        "payments": [
            p
            for p in tables["payments"]
            if (p["paid_at"] or training_cutoff) < training_cutoff
        ],
        "claim_transactions": [
            t
            for t in tables["claim_transactions"]
            if t["claim_id"] not in scoring_claim_ids
        ],
        "policies": [
            (
                p | {"cancelled_on": None}
                if (p["term_start"] or date.min).year >= 2024
                else p
            )
            for p in tables["policies"]
        ],
    }


@pytest.mark.parametrize(
    "job", [payment_volume_forecast, claim_cost_model, cancellation_risk_model]
)
def test_edge_case_predictions_are_valid_and_have_no_target_leakage(
    spark, job, odd_dir, empty_dir, tmp_path
):
    def get_predictions(data_dir: str) -> dict:
        return {
            key: prediction for key, _, prediction in job(spark, data_dir).collect()
        }

    no_outcomes_dir = write_tables(
        tmp_path, without_later_outcomes(generate_edge_case_tables())
    )
    with_outcomes, without_outcomes, untrained = map_concurrently(
        spark, get_predictions, [odd_dir, no_outcomes_dir, empty_dir]
    )

    assert with_outcomes and all(
        0 <= value < math.inf for value in with_outcomes.values()
    )
    assert with_outcomes == pytest.approx(without_outcomes)
    assert not any(untrained.values())
