"""Compute exact text quality signals: counts of symbols, duplicate lines and repeated n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closebook.llm.arrays import Ragged, lengths_to_offsets, is_run_start
from closebook.llm.columns import to_valid_utf8
from closebook.llm.tasks import with_computed_columns
from closebook.llm.words import WordSpans, find_words, factorize_ngrams, factorize

SYMBOLS = b"#*$%&|<>"
PHRASE_WORDS = 5

SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]


def _count_lines(texts: Ragged, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    starts, ends, _ = find_words(texts, texts.values != ord("\n"))
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    lines = WordSpans(
        starts[has_words],
        ends[has_words],
        np.searchsorted(starts[has_words], texts.offsets),
    )
    line_keys = np.sort(
        texts.rows_at(lines.starts) << 32 | factorize_ngrams(texts, lines, 1)
    )
    return np.diff(lines.offsets), np.bincount(
        line_keys[~is_run_start(line_keys)] >> 32, minlength=len(texts)
    )


def _count_repeated_words(texts: Ragged, words: WordSpans) -> np.ndarray:
    """Count each text's words that are covered by an n-gram repeated within that text."""
    ngram_ids = factorize_ngrams(texts, words, PHRASE_WORDS)
    windows = words.windows(PHRASE_WORDS)
    group_ids = factorize(windows.owners << 32 | ngram_ids[windows.values])
    repeat_starts = windows.values[np.bincount(group_ids)[group_ids] > 1]
    covered = lengths_to_offsets(
        np.diff(repeat_starts, append=len(ngram_ids)).clip(max=PHRASE_WORDS)
    )
    return np.diff(covered[np.searchsorted(repeat_starts, words.offsets)])


def _count_batch_signals(portion: pa.Array) -> list:
    texts = Ragged.from_arrow(portion)
    words = find_words(texts)
    word_bytes = np.diff(lengths_to_offsets(words.ends - words.starts)[words.offsets])
    n_spaces = texts.lengths - word_bytes
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))[texts.values]
    return [
        np.diff(words.offsets),
        pc.utf8_length(portion).fill_null(0).to_numpy() - n_spaces,
        np.diff(np.searchsorted(np.flatnonzero(is_symbol), texts.offsets)),
        *_count_lines(texts, words),
        _count_repeated_words(texts, words),
    ]


def count_signals(docs: DataFrame) -> DataFrame:
    """Add the ``SIGNAL_COLUMNS``, computed over each row's full ``text`` without a shuffle.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts the lines that contain a word, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by 5-grams that occur more than once in the text,
    including the first occurrence.

    All counts are 0 for a null or empty text, and duplicate rows are counted independently. A very
    long text is processed whole in its own batch, using memory proportional to its word count.
    """
    schema = ", ".join(f"{name} long" for name in SIGNAL_COLUMNS)
    return with_computed_columns(
        docs, to_valid_utf8(), _count_batch_signals, schema, before_filters=True
    )
