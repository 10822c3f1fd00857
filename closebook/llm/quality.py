"""Quality rules with cutoffs certified on labelled holdout sets (Angelopoulos et al., 2021).

Each rule rejects a text when a signal ratio exceeds its cutoff. Cutoffs are calibrated separately
for each *stratum*, such as the language:

1. A quarter of the stratum's good labelled texts are used to build candidate threshold levels,
   from cutoffs that reject nothing down to cutoffs close to the mean ratios.
2. The other three quarters of the labelled texts are the holdout set. From most to least lenient,
   an exact binomial test certifies each level whose combined false rejection rate is low enough,
   stopping at the first failure. Fixed-sequence testing needs no multiple-testing correction
   across levels; a Bonferroni correction is applied across strata.
3. The certified level with the fewest holdout errors is selected. The levels are certified
   simultaneously, so this selection preserves the guarantee.

Texts are pre-aggregated to counts per stratum and level, so a stratum can be of any size. Strata
are processed on the executors, so there can be any number of them. The guarantee holds only while
texts follow the distribution of the labelled data; use ``audit`` to check it against new labels.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from closebook.functions.columns import quote_name
from closebook.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from closebook.llm.columns import pack_columns, select_with_added, unpack_columns
from closebook.llm.signals import SIGNAL_COLUMNS, count_signals
from closebook.llm.tasks import map_batches, with_computed_columns
from closebook.operators.joins import join_lookup
from closebook.storage.scratch import materialize

# Each rule caps a (numerator, denominator) ratio. Words per character measures mean word length.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
}

# Base rules apply to every stratum, regardless of the labels.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Ratios are integer thousandths, so their sums do not depend on row order.
_RATIO_SCALE = 1000

# Each level sets its cutoffs this many spreads above the mean ratios of good texts. The spread is
# the standard deviation plus 0.01, which ensures that the first level rejects nothing.
_THRESHOLD_LEVELS = [100 * 2 ** (-step / 4) for step in range(25)]
_MIN_SPREAD = _RATIO_SCALE // 100


class CalibrationResult(NamedTuple):
    """The selected threshold level (``rung``, None if none was certified) and holdout metrics."""

    rung: int | None
    n_good: int
    n_bad: int
    good_rejected: int = 0
    bad_rejected: int = 0
    risk_bound: float = 0.0


@dataclass(frozen=True)
class RiskBudget:
    """The maximum false rejection rate, guaranteed jointly for all strata at ``confidence``."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "the false rejection and the confidence lie between 0 and 1"
            )

    def choose(
        self, good_counts: Sequence[int], bad_counts: Sequence[int], num_strata: int
    ) -> CalibrationResult:
        """Select the threshold level for one stratum. Ties go to the more lenient level.

        ``good_counts`` and ``bad_counts`` are histograms of the holdout texts by the number of
        levels they pass, from none to all.
        """
        alpha = (1 - self.confidence) / num_strata
        *good_rejected, n_good = np.cumsum(good_counts).tolist()
        *bad_rejected, n_bad = np.cumsum(bad_counts).tolist()
        certified = takewhile(
            lambda level: binomial_cdf(
                good_rejected[level], n_good, self.false_rejection
            )
            <= alpha,
            range(len(good_rejected)),
        )
        level = min(
            certified, key=lambda i: good_rejected[i] - bad_rejected[i], default=None
        )
        if level is None:
            return CalibrationResult(None, n_good, n_bad)
        risk_bound = clopper_pearson_upper_bound(good_rejected[level], n_good, alpha)
        return CalibrationResult(
            level, n_good, n_bad, good_rejected[level], bad_rejected[level], risk_bound
        )


def _signal_ratios() -> Column:
    ratios = (
        expr(f"{_RATIO_SCALE} * ({numerator}) div greatest({denominator}, 1)").alias(
            rule
        )
        for rule, (numerator, denominator) in RULES.items()
    )
    return struct(*ratios)


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)


def _exceeds_cutoffs(cutoffs: Column) -> dict[str, Column]:
    return {rule: col("shares")[rule] > cutoffs[rule] for rule in RULES}


def _stratum_key(by: Sequence[str]) -> Column:
    """Build a null-safe stratum key by serializing the ``by`` columns as a JSON array."""
    values = array(*(col(quote_name(name)).cast("string") for name in by))
    return to_json(values.cast("array<string>")).alias("stratum")


def add_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the ``signals.count_signals`` columns and ``text_hash`` for calibration and filtering."""
    return count_signals(docs).withColumn("text_hash", xxhash64("text"))


def _get_labelled_texts(
    signals_df: DataFrame, labels: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each stratum's distinct labelled texts that pass the base rules, with their ratios."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    doc_labels_df = labels.groupBy(doc_id).agg(
        bool_or(col("quality").cast("boolean")).alias("good")
    )
    texts_df = signals_df.filter(~_fails_base_rules()).select(
        doc_id, _stratum_key(by), "text_hash", _signal_ratios().alias("shares")
    )
    return (
        join_lookup(texts_df, doc_labels_df, "doc_id", "text_hash")
        .filter(col("good").isNotNull())
        .groupBy("stratum", "text_hash", "shares")
        .agg(bool_or("good").alias("good"))
    )


def _build_candidate_cutoffs(good_texts_df: DataFrame) -> DataFrame:
    """Compute each stratum's candidate cutoffs for every rule at every threshold level."""
    ratios = {rule: col("shares")[rule] for rule in RULES}
    moments = (array(avg(r), avg(r * r)).alias(rule) for rule, r in ratios.items())

    def compute_cutoff(rule: str, multiplier: Column) -> Column:
        mean, mean_square = col(rule)[0], col(rule)[1]
        spread = sqrt(F.abs(mean_square - mean * mean)) + _MIN_SPREAD
        return least(floor(mean + multiplier * spread), lit(_RATIO_SCALE)).alias(rule)

    candidates = transform(
        lit(_THRESHOLD_LEVELS),
        lambda n: struct(*(compute_cutoff(rule, n) for rule in RULES)),
    )
    return (
        good_texts_df.groupBy("stratum")
        .agg(*moments)
        .select("stratum", candidates.alias("ladder"))
    )


def calibrate_cutoffs(
    signals_df: DataFrame,
    labels: DataFrame,
    by: Sequence[str] = ("lang",),
    risk: RiskBudget = RiskBudget(),
) -> DataFrame:
    """Return ``cutoffs`` in thousandths and the ``CalibrationResult`` fields per ``stratum``.

    ``labels`` has ``doc_id`` and ``quality``, which is 1 for a good document and 0 for a bad one.
    The guarantee covers good texts that pass the base rules and follow the distribution of the
    labelled data. A stratum with too few such texts to certify a level has null cutoffs or no row.

    Duplicates are not independent samples, so texts are deduplicated per stratum. A text counts as
    good if any of its labels is good. Labels that are null or match no document are ignored.
    """
    texts_df = materialize(_get_labelled_texts(signals_df, labels, by))
    is_holdout = pmod("text_hash", lit(4)) > 0
    candidates_df = materialize(
        _build_candidate_cutoffs(texts_df.filter(~is_holdout & col("good")))
    )
    num_strata = candidates_df.count()

    def select_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            results = []
            for histogram in batch["tallies"].to_pylist():
                counts = np.zeros((2, len(_THRESHOLD_LEVELS) + 1), np.int64)
                for levels_passed, *label_counts in histogram:
                    counts[:, levels_passed] = label_counts
                results.append(risk.choose(*counts, num_strata))
            yield [batch["stratum"], *map(list, zip(*results))]

    levels_passed = size(
        F.filter("ladder", lambda level: ~reduce(or_, _exceeds_cutoffs(level).values()))
    )
    histograms_df = (
        join_lookup(texts_df.filter(is_holdout), candidates_df, "stratum", "text_hash")
        .filter(col("ladder").isNotNull())
        .groupBy("stratum", levels_passed.alias("passed"))
        .agg(count_if("good").alias("n_good"), count_if(~col("good")).alias("n_bad"))
        .groupBy("stratum")
        .agg(collect_list(array("passed", "n_good", "n_bad")).alias("tallies"))
    )
    schema = """stratum string, rung int, n_good long, n_bad long, good_rejected long,
        bad_rejected long, risk_bound double"""
    results_df = map_batches(histograms_df, select_levels, schema).join(
        candidates_df, "stratum"
    )
    cutoffs = get("ladder", "rung").alias("cutoffs")
    return materialize(
        results_df.select("stratum", cutoffs, *CalibrationResult._fields)
    )


def apply_quality_rules(
    signals_df: DataFrame, cutoffs: DataFrame, by: Sequence[str] = ("lang",)
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept``, using the cutoffs of each row's stratum.

    A row is kept if it passes both the base and the calibrated rules; a ratio equal to its cutoff
    passes. Strata without cutoffs use only the base rules. All rows are returned, including
    duplicates and rows with a null id. Null and empty texts fail the minimum word count.
    """
    ratios_df = signals_df.select(
        pack_columns(signals_df.columns).alias("row"),
        xxhash64("doc_id", "text_hash").alias("salt"),
        _stratum_key(by),
        _signal_ratios().alias("shares"),
        _fails_base_rules().alias("base_failed"),
    )
    failed_rules = (
        when(exceeds, rule)
        for rule, exceeds in _exceeds_cutoffs(col("cutoffs")).items()
    )
    evaluated_df = (
        join_lookup(ratios_df, cutoffs.select("stratum", "cutoffs"), "stratum", "salt")
        .withColumn("failed_rules", array_compact(array(*failed_rules)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )
    added_columns = ["base_failed", "failed_rules", "kept"]
    return select_with_added(
        evaluated_df, unpack_columns("row", signals_df.columns), added_columns
    )


def audit(
    signals_df: DataFrame,
    cutoffs: DataFrame,
    labels: DataFrame,
    by: Sequence[str] = ("lang",),
    risk: RiskBudget = RiskBudget(),
) -> DataFrame:
    """Validate cutoffs against labels not used for calibration, such as those from a later crawl.

    For each ``stratum`` with labelled texts, returns the four ``CalibrationResult`` counts and
    exact confidence bounds ``risk_low`` and ``risk_high`` on the false rejection rate, which hold
    jointly across strata. ``guarantee`` is ``confirmed`` if the upper bound is within the limit,
    ``breached`` if the lower bound exceeds it, and ``open`` otherwise. Texts and labels are handled
    as in ``calibrate_cutoffs``; a stratum without cutoffs rejects nothing.
    """
    texts_df = materialize(_get_labelled_texts(signals_df, labels, by))
    is_good = col("good")
    is_rejected = reduce(or_, _exceeds_cutoffs(col("cutoffs")).values())
    counts_df = materialize(
        join_lookup(
            texts_df, cutoffs.select("stratum", "cutoffs"), "stratum", "text_hash"
        )
        .groupBy("stratum")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(~is_good).alias("n_bad"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good & is_rejected).alias("bad_rejected"),
        )
    )
    alpha = (1 - risk.confidence) / (2 * max(counts_df.count(), 1))

    def compute_bounds(counts: pa.Array) -> list:
        pairs = counts.to_pylist()
        lower_bounds = [
            1 - clopper_pearson_upper_bound(total - rejected, total, alpha)
            for rejected, total in pairs
        ]
        return [
            lower_bounds,
            [
                clopper_pearson_upper_bound(rejected, total, alpha)
                for rejected, total in pairs
            ],
        ]

    good_counts = array("good_rejected", "n_good")
    guarantee = (
        when(col("risk_high") <= risk.false_rejection, "confirmed")
        .when(col("risk_low") > risk.false_rejection, "breached")
        .otherwise("open")
    )
    bounds_df = with_computed_columns(
        counts_df, good_counts, compute_bounds, "risk_low double, risk_high double"
    )
    return bounds_df.withColumn("guarantee", guarantee)


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    by: Sequence[str] = ("lang",),
    risk: RiskBudget = RiskBudget(),
) -> DataFrame:
    """Calibrate cutoffs on ``labels`` and return the rows, unchanged, that pass the quality rules.

    Signals are computed twice. Texts are never shuffled, provided the cutoffs can be broadcast.
    """
    signals_df = add_quality_signals(
        docs.select(
            "doc_id", "text", _stratum_key(by), pack_columns(docs.columns).alias("row")
        )
    )
    calibration_df = materialize(
        signals_df.select("doc_id", "stratum", "text_hash", *SIGNAL_COLUMNS)
    )
    evaluated_df = apply_quality_rules(
        signals_df,
        calibrate_cutoffs(calibration_df, labels, ["stratum"], risk),
        ["stratum"],
    )
    return select_with_added(
        evaluated_df.filter("kept"), unpack_columns("row", docs.columns), []
    )
