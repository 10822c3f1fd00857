"""Detect benchmark passages in training text using spaced seeds, tolerating word substitutions.

A mask ignores fixed positions in a window of words and hashes the rest into a seed. Documents and
benchmark items are joined on their seeds, and each candidate pair of windows is then verified word
by word. For any set of substitutions within the tolerance, at least one mask ignores them all, so
there are no false negatives.

Words are lowercased runs of letters and digits, so punctuation and formatting don't affect matching.
In scripts written without spaces, each letter is treated as a word.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_or,
    broadcast,
    call_function,
    col,
    count_distinct,
    explode,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
    zip_with,
)

from closebook.llm.arrays import Ragged, splitmix64, lengths_to_offsets
from closebook.llm.columns import (
    pack_columns,
    select_with_added,
    unpack_columns,
    to_valid_utf8,
)
from closebook.llm.tasks import rebatch_by_size, map_batches
from closebook.llm.words import (
    WordSpans,
    character_table,
    to_code_points,
    find_words,
    hash_words,
    iter_word_slices,
)
from closebook.operators.joins import join_null_safe
from closebook.storage.scratch import materialize

# The bitmap of benchmark seeds has about 2 ** 10 bits per seed and is capped at 16 MB.
_SPARE_BITS, _MOST_BITS = 10, 27

# Broadcast the benchmark windows if they total at most this many words (32 MB).
# Otherwise use a salted join, so that a passage found in very many documents doesn't cause skew.
_BROADCAST_WORDS = 4 << 20
_NUM_SALTS = 16

_PORTION_BYTES = 1 << 18

# Half-open code point ranges of the scripts written without spaces.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x10A0),  # Thai, Lao, Tibetan and Myanmar
        (0x1780, 0x1800),  # Khmer
        (0x3000, 0x3130),  # kana and bopomofo
        (0x31F0, 0x3200),  # katakana extensions
        (0x3400, 0xA000),  # Han
        (0xF900, 0xFB00),  # Han compatibility forms
        (0xFF66, 0xFFA0),  # half-width katakana
        (0x20000, 0x40000),  # rare Han
    ]
)


class OverlapSpec(NamedTuple):
    """Match criteria: ``width`` consecutive words, of which at most ``substitutions`` differ."""

    width: int
    substitutions: int

    @property
    def masks(self) -> list[list[int]]:
        """The word positions included in each mask.

        Positions are assigned round-robin to ``substitutions + 2`` groups. At least two groups
        contain no substitutions, and there is one mask per pair of groups.
        """
        num_groups = self.substitutions + 2
        pairs = combinations(range(num_groups), 2)
        return [
            [pos for pos in range(self.width) if pos % num_groups in pair]
            for pair in pairs
        ]

    def seeds(self, word_hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each mask, the seeds of all full-width sliding windows."""
        num_windows = max(len(word_hashes) - self.width + 1, 0)
        weights = splitmix64(np.arange(self.width) + (self.width << 32)) | 1
        for mask in self.masks:
            yield sum(
                word_hashes[pos : pos + num_windows] * weights[pos] for pos in mask
            )


def _split_words(texts: Ragged) -> WordSpans:
    alphanumeric = character_table(np.strings.isalnum)
    is_word_byte = alphanumeric[texts.values]
    (non_ascii,) = (texts.values >= 0x80).nonzero()
    code_points = to_code_points(texts.cut(non_ascii, non_ascii + 1))
    is_lead_byte = texts.values[non_ascii] >= 0xC0
    is_word_byte[non_ascii] = alphanumeric[code_points][np.cumsum(is_lead_byte) - 1]
    is_unspaced = (
        np.searchsorted(_UNSPACED_SCRIPT_RANGES, code_points, "right") % 2 == 1
    )
    starts = non_ascii[is_lead_byte][is_unspaced]
    return find_words(
        texts,
        is_word_byte,
        np.append(starts, starts + 3 + (code_points[is_unspaced] > 0xFFFF)),
    )


def _pieces(
    batches: Iterator[pa.RecordBatch], key: str, overlap: int
) -> Iterator[tuple]:
    """Yield small batches of (keys, lowercased texts, word offset), slicing very long texts."""
    for batch in rebatch_by_size(batches, "text", _PORTION_BYTES):
        texts = Ragged.from_arrow(pc.utf8_lower(batch["text"]))
        if len(texts) > 1:
            yield batch[key], texts, 0
            continue
        for byte_slice, word_offset in iter_word_slices(
            texts.values, _PORTION_BYTES, overlap, _split_words
        ):
            content = texts.values[byte_slice]
            yield batch[key], Ragged(
                content, lengths_to_offsets([len(content)])
            ), word_offset


def _build_seeded_windows(
    df: DataFrame,
    key: str,
    specs: Sequence[OverlapSpec],
    bitmap: Broadcast | None = None,
) -> DataFrame:
    """Return one row per window and mask, with ``key``, ``start``, ``words`` and ``seed``.

    For documents, ``bitmap`` pre-filters the seeds. A benchmark item uses the first (widest) spec
    if it is long enough, and otherwise the spec that matches its own length.
    """

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for keys, texts, word_offset in _pieces(batches, key, specs[0].width - 1):
            words = _split_words(texts)
            hashes = hash_words(texts, words)
            for spec in specs:
                windows = words.windows(spec.width)
                starts = windows.values
                row_indices = windows.owners
                for seeds in spec.seeds(hashes):
                    seeds = seeds[starts]
                    if bitmap is None:
                        is_selected = (windows.lengths == 1)[row_indices] | (
                            spec == specs[0]
                        )
                    else:
                        is_selected = _bitmap_contains(bitmap.value, seeds)
                    selected_starts = starts[is_selected]
                    selected_rows = row_indices[is_selected]
                    if len(selected_starts):
                        window_hashes = hashes[
                            selected_starts[:, None] + np.arange(spec.width)
                        ].view(np.int64)
                        yield [
                            keys.take(selected_rows),
                            word_offset
                            + selected_starts
                            - words.offsets[selected_rows],
                            pa.FixedSizeListArray.from_arrays(
                                window_hashes.ravel(), spec.width
                            ),
                            seeds[is_selected].view(np.int64),
                        ]

    key_type = df.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, start long, words array<long>, seed long"
    return map_batches(
        df.select(key, to_valid_utf8().alias("text")), generate_windows, schema
    )


def _build_seed_bitmap(windows: DataFrame, num_seeds: int) -> np.ndarray:
    """Build a bitmap indexed by each seed's leading bits. If it saturates, more seeds reach the join."""
    prefix_bits = min(num_seeds.bit_length() + _SPARE_BITS, _MOST_BITS)
    bit_index = shiftrightunsigned("seed", 64 - prefix_bits).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    nonzero_entries = (
        windows.groupBy(shiftright(bit_index, 6)).agg(bit_or(bit_mask)).toArrow()
    )
    bitmap = np.zeros(1 << (prefix_bits - 6), np.int64)
    bitmap[nonzero_entries[0].to_numpy()] = nonzero_entries[1].to_numpy()
    return bitmap


def _bitmap_contains(bitmap: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    prefix_bits = (64 * len(bitmap) - 1).bit_length()
    bit_indices = (seeds >> (64 - prefix_bits)).view(np.int64)
    return (bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)


def _find_verified_matches(
    docs: DataFrame, benchmark: DataFrame, width: int, substitutions: int
) -> DataFrame:
    """Return verified window matches between each ``doc`` (id and text hash) and benchmark items."""
    if not 0 <= substitutions <= width - 2:
        raise ValueError("a window needs two words that match")
    specs = [
        OverlapSpec(length, length * substitutions // width)
        for length in range(width, 0, -1)
    ]
    item_windows = _build_seeded_windows(benchmark, "item_id", specs)
    item_windows = materialize(
        item_windows.select("item_id", col("words").alias("wanted"), "seed").distinct()
    )
    counts_by_width = dict(item_windows.groupBy(size("wanted")).count().collect())
    num_seeds = sum(counts_by_width.values())

    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_seed_bitmap(item_windows, num_seeds)
    )
    required_specs = [spec for spec in specs if spec.width in counts_by_width] or specs[
        :1
    ]
    doc_windows = _build_seeded_windows(docs, "doc", required_specs, bitmap)
    if num_seeds * width <= _BROADCAST_WORDS:
        candidates = doc_windows.join(broadcast(item_windows), "seed")
    else:
        salted = doc_windows.withColumn(
            "salt", pmod(F.hash("doc", "start"), lit(_NUM_SALTS))
        )
        replicated = item_windows.withColumn(
            "salt", explode(lit(list(range(_NUM_SALTS))))
        )
        candidates = salted.join(replicated, ["seed", "salt"])
    num_mismatches = size(
        array_remove(zip_with("words", "wanted", lambda a, b: a == b), True)
    )
    within_tolerance = col("differing") * width <= size("wanted") * substitutions
    return candidates.withColumn("differing", num_mismatches).filter(within_tolerance)


def _with_doc_key(docs: DataFrame) -> DataFrame:
    key = struct(col("doc_id").cast("long").alias("id"), xxhash64("text").alias("hash"))
    return docs.select(
        key.alias("doc"), "text", pack_columns(docs.columns).alias("row")
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, width: int = 13, substitutions: int = 2
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    A pair overlaps if ``width`` consecutive words, or all words of a shorter item, differ in at most
    a fraction ``substitutions / width`` of their positions. The defaults allow two substitutions in
    13 words, one in 7 to 12, and none in fewer. Every item with at least one word is searched for,
    however common it is, so exclude trivial answers such as "yes" from the benchmark.

    Output columns: ``doc_id``, ``item_id``, the number of matching document windows (``n_windows``),
    the zero-based ``first_word`` and ``last_word`` they cover, and the minimum ``substitutions`` in
    any of them.

    Clean documents, null or empty texts and an empty benchmark produce no rows. A null id is
    reported as null, and rows with the same id and text are reported once. A very long text is
    searched in overlapping slices, which doesn't affect the result.
    """
    matches = _find_verified_matches(
        _with_doc_key(docs), benchmark, width, substitutions
    )
    overlaps = matches.groupBy("doc", "item_id").agg(
        count_distinct("start").alias("n_windows"),
        F.min("start").alias("first_word"),
        F.max(col("start") + size("words") - 1).alias("last_word"),
        F.min("differing").alias("substitutions"),
    )
    return overlaps.select(col("doc.id").alias("doc_id"), *overlaps.columns[1:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 13, substitutions: int = 2
) -> DataFrame:
    """Return the rows with no ``find_overlaps`` match, unchanged. Each is checked on its own text."""
    keyed_docs = _with_doc_key(docs)
    matches = _find_verified_matches(keyed_docs, benchmark, width, substitutions)
    contaminated_keys = materialize(matches.select("doc").distinct())
    clean_docs = join_null_safe(keyed_docs, contaminated_keys, ["doc"], "anti")
    return select_with_added(clean_docs, unpack_columns("row", docs.columns), [])
