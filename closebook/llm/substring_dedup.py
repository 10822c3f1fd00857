"""Remove duplicate word sequences, using a count-min sketch to filter out the unique ones first.

The first pass sketches the windows of each partition, and the sketches are merged shard by shard.
The merged sketch never underestimates, so the second pass can safely consider only the windows
estimated to repeat. It groups those by their actual words. See ``repeats`` for the full pipeline.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_replace, trim

from closebook.llm import count_min
from closebook.llm.arrays import Ragged, is_run_start
from closebook.llm.blocks import BLOCK_BYTES
from closebook.llm.census import KeyCounter, KeyOccurrences
from closebook.llm.repeats import HOT_KEY_LEVEL, Spans, remove_duplicate_spans
from closebook.llm.words import (
    find_words,
    hash_ngrams,
    hash_words,
    factorize_ngrams,
    factorize,
    iter_word_slices,
)

# Only used to size the sketch. Shorter words make it overestimate slightly more often.
_BYTES_PER_WORD = 6


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


@dataclass(frozen=True)
class _WordDedupStrategy:
    width: int

    added_columns = "text string, n_words long, n_removed long"

    @property
    def census(self) -> KeyCounter:
        shard_bytes = count_min.CAPACITY * _BYTES_PER_WORD
        return KeyCounter(self._hashes, shard_bytes, count_min.merge_and_estimate)

    def slices(self, text: np.ndarray, size: int) -> Iterable[slice]:
        return (part for part, _ in iter_word_slices(text, size, self.width - 1))

    def _hashes(self, texts: Ragged) -> KeyOccurrences:
        words = find_words(texts)
        first_words = words.windows(self.width).values
        hashes = hash_ngrams(hash_words(texts, words), first_words, self.width)
        return KeyOccurrences(
            hashes, words.starts[first_words], words.ends[first_words + self.width - 1]
        )

    def group(self, segments: Ragged, buckets: np.ndarray) -> tuple[Spans, np.ndarray]:
        words = find_words(segments)
        windows = words.windows(self.width)
        first_words = windows.values
        row_ids = windows.owners
        ngram_ids = factorize_ngrams(segments, words, self.width)[first_words]
        group_ids = factorize(
            np.cumsum(is_run_start(buckets))[row_ids] << 32 | ngram_ids
        )
        return (
            Spans(
                words.starts[first_words],
                words.ends[first_words + self.width - 1],
                row_ids,
            ),
            group_ids,
        )

    def canonical(self, window: Column) -> Column:
        return normalize_whitespace(window.cast("string"))

    def cut(self, raw_texts: pa.Array, texts: Ragged, duplicates: Spans) -> list:
        words = find_words(texts)
        first_words, next_words = (
            np.searchsorted(words.starts, bound)
            for bound in (duplicates.starts, duplicates.ends)
        )
        next_starts = np.append(words.starts, len(texts.values))[next_words]
        with_spaces = duplicates._replace(
            ends=np.minimum(next_starts, texts.offsets[duplicates.owners + 1])
        )

        deduplicated = with_spaces.cut_from(texts).to_arrow(pa.string())
        n_removed = np.bincount(
            duplicates.owners, next_words - first_words, len(texts)
        ).astype(np.int64)
        return [
            pc.if_else(raw_texts.is_valid(), deduplicated, None),
            np.diff(words.offsets),
            n_removed,
        ]


def remove_repeated_words(
    docs: DataFrame,
    width: int = 50,
    block_bytes: int = BLOCK_BYTES,
    crowd_level: int = HOT_KEY_LEVEL,
) -> DataFrame:
    """Remove every sequence of ``width`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and matched exactly against the original input. Each word is
    removed from ``text`` along with its trailing whitespace; other formatting is preserved. Adds
    ``n_words``, the original word count, and ``n_removed``.

    Every row is returned, even if its text ends up empty. A null text stays null and has no words.
    Rows with the same id, such as duplicate rows, are not deduplicated against each other, and rows
    with a null id are excluded from matching. A very long text is searched in overlapping slices;
    only the removal step holds it whole, in a few copies. ``block_bytes`` and ``crowd_level`` tune
    the work per task and never affect the result.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    return remove_duplicate_spans(
        docs, _WordDedupStrategy(width), block_bytes, crowd_level
    )
