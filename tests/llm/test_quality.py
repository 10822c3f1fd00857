"""Test quality signals against a pure-Python reference, and cutoffs against their risk guarantee."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm import queries
from closebook.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from closebook.llm.quality import (
    RiskBudget,
    audit,
    calibrate_cutoffs,
    apply_quality_rules,
    filter_by_quality,
    add_quality_signals,
)
from closebook.llm.signals import SIGNAL_COLUMNS, count_signals
from closebook.storage.scratch import materialize
from tests.llm.corpus import (
    ODD_TEXTS,
    create_df,
    random_text,
    row_counter,
    with_conflicting_columns,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def expected_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        n_duplicate_lines,
        len(repeated_positions),
    )


def test_signals_match_reference(spark):
    rng = random.Random(11)
    fragments = ["a", "b", "é#", "<日>", " ", " ", " ", "\n", "\r\n", "\t", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(300)]
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(30)]
    texts += [
        *ODD_TEXTS * 2,
        random_text(rng, 150_000) * 2 + " end",
        "w" * 2_000_000,
        "la\n" * 700_000,
    ]
    signals_df = count_signals(
        with_conflicting_columns(create_df(spark, list(enumerate(texts))))
    )
    expected = [(doc_id, *expected_signals(text)) for doc_id, text in enumerate(texts)]
    assert row_counter(signals_df.select("doc_id", *SIGNAL_COLUMNS)) == row_counter(
        expected
    )


@settings(deadline=None, database=None)
@given(st.integers(-1, 70), st.integers(0, 60), st.integers(0, 100))
def test_binomial_cdf_matches_exact_sum(max_successes, trials, percent):
    probability = Fraction(percent, 100)
    counts = range(min(max_successes, trials) + 1)
    exact = sum(
        math.comb(trials, n) * probability**n * (1 - probability) ** (trials - n)
        for n in counts
    )
    assert binomial_cdf(max_successes, trials, percent / 100) == pytest.approx(
        float(exact), rel=1e-9, abs=0
    )


def test_clopper_pearson_bounds_match_known_values():
    assert clopper_pearson_upper_bound(0, 300, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 300)
    )
    assert clopper_pearson_upper_bound(5, 20, 0.025) == pytest.approx(0.49104587)
    assert clopper_pearson_upper_bound(10**7, 10**9, 0.05) == pytest.approx(
        0.01 + 1.645 * 3.146e-6, rel=1e-5
    )
    assert (
        clopper_pearson_upper_bound(4, 4, 0.05)
        == clopper_pearson_upper_bound(0, 0, 0.05)
        == 1
    )


def test_cutoff_level_requires_enough_samples_for_number_of_strata():
    # 0.95 ** 59 is just below 0.05, and 0.95 ** 86 is just below 0.05 / 4.
    cases = (58, 1), (59, 1), (85, 4), (86, 4)
    choices = [
        RiskBudget().choose([0, 0, n_good], [0, 7, 0], n_strata)
        for n_good, n_strata in cases
    ]
    assert [choice.rung for choice in choices] == [None, 1, None, 1]
    assert choices[1][1:5] == (59, 7, 0, 7) and choices[1].risk_bound <= 0.05
    assert RiskBudget().choose([0, 0, 0, 500], [0, 3, 0, 9], 1).rung == 1


def test_risk_guarantee_holds_simultaneously_across_strata():
    rng = np.random.default_rng(0)
    budget = RiskBudget(0.05, 0.9)
    n_strata = 10
    true_rates = np.array([0, 0.02, 0.04, 0.0501, 0.06, 0.1])
    bad_counts = [1000] * 7

    def simulate_calibration() -> list[float]:
        holdouts = rng.multinomial(
            1000, np.diff(true_rates, prepend=0, append=1), n_strata
        )
        return [
            true_rates[budget.choose(good_counts, bad_counts, n_strata).rung]
            for good_counts in holdouts
        ]

    rates = np.array([simulate_calibration() for _ in range(400)])
    assert 0 < (rates > 0.05).any(axis=1).mean() <= 0.1
    assert np.median(rates) >= 0.02


@pytest.fixture(scope="module")
def tables() -> tuple[list, list]:
    """Return synthetic documents and labels for prose, junk, and legitimately symbol-heavy text."""
    rng = random.Random(12)
    specs = (
        [("en", " ", 1)] * 300 + [("en", "## ", 0)] * 40 + [("code", "<> ", 1)] * 300
    )
    specs += [(None, " ", 1)] * 300 + [(None, " | ", 0)] * 40
    specs += [("rare", " ", 1), ("rare", "## ", 0)] * 20
    docs = [
        (n, random_text(rng, 60).replace(" ", separator), lang)
        for n, (lang, separator, _) in enumerate(specs)
    ]
    return docs, [(n, label) for n, (_, _, label) in enumerate(specs)]


def test_cutoffs_are_calibrated_per_stratum(spark, tables, as_if_large):
    docs, labels = tables
    signals_df = add_quality_signals(create_df(spark, docs, DOCUMENTS_SCHEMA))
    cutoffs = calibrate_cutoffs(
        signals_df,
        create_df(spark, [row for row in labels if row[0] % 5], LABELS_SCHEMA),
    )
    strata = {row.stratum: row for row in cutoffs.collect()}
    assert strata['["rare"]'].cutoffs is None
    assert all(row.risk_bound <= 0.05 for row in strata.values())
    assert strata['["en"]'].cutoffs.symbols < strata['["code"]'].cutoffs.symbols

    label_by_id = dict(labels)
    results = apply_quality_rules(signals_df, cutoffs).collect()
    rejected = Counter(
        (row.lang, label_by_id[row.doc_id]) for row in results if not row.kept
    )
    assert rejected.keys() == {("en", 0), (None, 0)} and min(rejected.values()) >= 38
    assert all(row.kept != bool(row.failed_rules) for row in results)


def test_audit_detects_stratum_with_drift_in_good_texts(spark, tables):
    baseline_df = add_quality_signals(create_df(spark, tables[0], DOCUMENTS_SCHEMA))
    rng = random.Random(13)
    cutoffs = calibrate_cutoffs(baseline_df, create_df(spark, tables[1], LABELS_SCHEMA))
    specs = [("en", " ")] * 160 + [("en", "## ")] * 40 + [("code", "<> ")] * 200
    specs += [(None, " ")] * 10 + [("new", "## ")] * 10
    docs = [
        (n, random_text(rng, 60).replace(" ", separator), lang)
        for n, (lang, separator) in enumerate(specs)
    ]
    edge_case_rows = [
        *docs[:5],
        (900, None, "en"),
        (901, "", "en"),
        (None, docs[0][1], "unlabelled"),
    ]
    current_df = add_quality_signals(
        with_conflicting_columns(
            create_df(spark, docs + edge_case_rows, DOCUMENTS_SCHEMA)
        )
    )
    labels = create_df(spark, [(n, 1) for n in (*range(1000), None)], LABELS_SCHEMA)

    rows = {row.stratum: row for row in audit(current_df, cutoffs, labels).collect()}
    assert {
        name: (r.n_good, r.good_rejected, r.guarantee) for name, r in rows.items()
    } == {
        '["en"]': (200, 40, "breached"),
        '["code"]': (200, 0, "confirmed"),
        "[null]": (10, 0, "open"),
        '["new"]': (10, 0, "open"),
    }
    drifted = rows['["en"]']
    alpha = pytest.approx(0.05 / 8)
    assert binomial_cdf(40, 200, drifted.risk_high) == alpha
    assert 1 - binomial_cdf(39, 200, drifted.risk_low) == alpha
    assert audit(current_df, cutoffs, labels.limit(0)).collect() == []


def test_cutoffs_generalize_to_held_out_texts(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    signals_df = materialize(add_quality_signals(docs).drop("text"))
    holdout_filter = "pmod(text_hash, 5) = 0"
    cutoffs = calibrate_cutoffs(signals_df.where(f"NOT {holdout_filter}"), labels)
    report = audit(signals_df.where(holdout_filter), cutoffs, labels).toPandas()
    assert "breached" not in set(report.guarantee)
    assert report.good_rejected.sum() < 0.05 * report.n_good.sum()
    assert report.bad_rejected.sum() > 0.8 * report.n_bad.sum()


def test_duplicate_texts_do_not_inflate_calibration_sample(spark, tables):
    unique_docs = tables[0][:30] + tables[0][300:305]
    docs = [(n, text, lang) for n, (_, text, lang) in enumerate(unique_docs * 30)]
    labels = [(n, int("#" not in text)) for n, text, _ in docs]
    signals_df = add_quality_signals(create_df(spark, docs, DOCUMENTS_SCHEMA))
    (stratum,) = calibrate_cutoffs(
        signals_df, create_df(spark, labels, LABELS_SCHEMA), by=[]
    ).collect()
    assert stratum.n_good < 30 and stratum.cutoffs is None


def test_filter_handles_edge_case_rows_labels_and_conflicting_columns(spark, tables):
    docs, labels = tables
    valid_rows = [
        (None, docs[0][1], "en"),
        docs[1],
        (5000, random_text(random.Random(1), 200_000), "new"),
    ]
    invalid_rows = [
        (6000 + n, text, "en") for n, text in enumerate(ODD_TEXTS[:5] + ["la " * 50])
    ]
    edge_case_labels = [(None, 0), (0, None), (1, 0), (1, 1), (99_999, 0)]
    input_df = with_conflicting_columns(
        create_df(spark, docs[:340] + valid_rows + invalid_rows, DOCUMENTS_SCHEMA)
    )
    filtered_df = filter_by_quality(
        input_df, create_df(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )
    assert filtered_df.dtypes == input_df.dtypes
    assert row_counter(filtered_df.select("doc_id", "text", "lang")) == row_counter(
        docs[:300] + valid_rows
    )


def test_empty_tables_fall_back_to_base_rules(spark, tables):
    docs = tables[0][295:305]
    empty_labels_df = create_df(spark, [], LABELS_SCHEMA)
    filtered_df = filter_by_quality(
        create_df(spark, [*docs, (7, "too short", "en")], DOCUMENTS_SCHEMA),
        empty_labels_df,
    )
    assert row_counter(filtered_df) == row_counter(docs)
    assert (
        filter_by_quality(
            create_df(spark, [], DOCUMENTS_SCHEMA),
            create_df(spark, tables[1], LABELS_SCHEMA),
        ).collect()
        == []
    )


def test_quality_query_has_exact_signals_and_low_error_rates(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    text_by_id, label_by_id = (
        dict(
            queries.read_table(spark, data_dir, table)
            .select("doc_id", column)
            .collect()
        )
        for table, column in (("documents", "text"), ("labels", "quality"))
    )
    rows = queries.quality_verdicts(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(text_by_id)
    for row in rows[::10]:
        n_words, n_chars, n_symbols, _, n_duplicate_lines, n_repeated = (
            expected_signals(text_by_id[row.doc_id])
        )
        base_failed = n_words < 10 or 100 * n_repeated > 20 * n_words
        assert row[1:7] == (
            n_words,
            n_chars,
            n_symbols,
            n_duplicate_lines,
            n_repeated,
            base_failed,
        )
    assert not any(row.kept and row.base_failed for row in rows)
    confusion_matrix = Counter(
        (label_by_id.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
