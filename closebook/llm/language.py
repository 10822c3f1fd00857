"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. An n-gram *binds* its letters by multiplying
their vectors, each *permuted* once per following letter. A text vector *bundles* (sums) its n-gram
vectors, and a language prototype bundles its text vectors. The predicted language is the one whose
prototype has the highest cosine similarity to the text vector.

Training and inference both read full texts without shuffling them. Training pre-aggregates one
vector per task and language.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from closebook.llm.arrays import Ragged, splitmix64
from closebook.llm.columns import (
    pack_columns,
    select_with_added,
    unpack_columns,
    to_valid_utf8,
)
from closebook.llm.tasks import (
    PORTION_BYTES,
    rebatch_by_size,
    map_batches,
    with_computed_columns,
)
from closebook.llm.words import character_table

UNDETERMINED = "und"

_WORD_SEPARATOR = ord(" ")
_CODE_POINT_BITS = 21
_NGRAM_BATCH_SIZE = 512


def _iter_normalized_letters(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield lowercase letter code points, with separators around words, and their text indices.

    Output comes in chunks of bounded size that need not align with text boundaries.
    """
    lowered = pc.utf8_lower(texts.fill_null("")).cast(pa.string())
    padded = Ragged.from_arrow(pc.binary_join_element_wise("", lowered, "", " "))
    has_letter = np.zeros(len(texts), bool)
    for start in range(0, len(padded.values), PORTION_BYTES):
        stop = start + PORTION_BYTES
        char_starts = np.flatnonzero(padded.values[start:stop] & 0xC0 != 0x80)
        bounds = np.searchsorted(char_starts, padded.offsets - start)
        text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))

        # A separator is kept only before a letter, so look ahead one character past the chunk.
        content = (
            padded.values[start : stop + 8].tobytes().decode(errors="ignore") + " "
        )
        code_points = np.frombuffer(content.encode("utf-32-le"), np.uint32)[
            : len(char_starts) + 1
        ]
        is_letter = character_table(np.strings.isalpha)[code_points]
        has_letter[text_ids[is_letter[:-1]]] = True
        keep_mask = is_letter[:-1] | is_letter[1:]
        ends_in_chunk = (padded.offsets[1:] > start) & (padded.offsets[1:] <= stop)
        keep_mask[bounds[1:][ends_in_chunk] - 1] = has_letter[ends_in_chunk]
        yield np.where(is_letter, code_points, _WORD_SEPARATOR)[:-1][
            keep_mask
        ], text_ids[keep_mask]


@dataclass(frozen=True)
class TextVectorizer:
    """Encodes texts as vectors. Letter vectors are derived from ``seed`` rather than stored."""

    dimensions: int = 2048
    gram: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 256 or self.dimensions % 64:
            raise ValueError("dimensions must be a multiple of 64, from 256")
        if not 1 <= self.gram <= 3:
            raise ValueError("an n-gram has from 1 to 3 letters")

    def _grams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bit-packed n-grams and their text indices, including those that span chunks."""
        symbols = np.empty(0, np.int64)
        text_ids = np.empty(0, np.int32)
        for chunk_symbols, chunk_ids in _iter_normalized_letters(texts):
            symbols = np.append(symbols, chunk_symbols)
            text_ids = np.append(text_ids, chunk_ids)
            count = max(len(symbols) - self.gram + 1, 0)
            ngrams = symbols[:count]
            for offset in range(1, self.gram):
                ngrams = ngrams << _CODE_POINT_BITS | symbols[offset : offset + count]
            same_text = text_ids[:count] == text_ids[self.gram - 1 :]
            yield ngrams[same_text], text_ids[:count][same_text]
            symbols = symbols[count:]
            text_ids = text_ids[count:]

    def letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's vector packed into 64-bit words. A set bit represents -1."""
        keys = splitmix64(splitmix64(code_points) + np.uint64(self.seed))
        return splitmix64(
            keys[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        )

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's bit vector, permuting by word rotation and multiplying by XOR."""
        packed = np.zeros((len(ngrams), self.dimensions // 64), np.uint64)
        for shift in range(self.gram):
            code_points = (ngrams >> _CODE_POINT_BITS * shift) & (
                (1 << _CODE_POINT_BITS) - 1
            )
            packed ^= np.roll(self.letter_bits(code_points), shift, axis=1)
        return np.unpackbits(packed.view(np.uint8), axis=1)

    def bundle(self, texts: pa.Array, groups: np.ndarray) -> np.ndarray:
        """Sum the n-gram vectors for each group of texts. Group indices are zero-based.

        Each distinct n-gram in a chunk is encoded once and weighted by its count in each group.
        """
        size = int(groups.max()) + 1
        chunks = self._grams(texts)
        return sum(
            self._summed(ngrams, groups[text_ids], size) for ngrams, text_ids in chunks
        )

    def _summed(self, ngrams: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
        encoded = pc.dictionary_encode(pa.array(ngrams))
        distinct = encoded.dictionary.to_numpy()
        pair_keys = np.sort(encoded.indices.to_numpy().astype(np.int64) * size + groups)

        negative_counts = np.zeros((size, self.dimensions))
        for start in range(0, len(distinct), _NGRAM_BATCH_SIZE):
            bits = self._bind(distinct[start : start + _NGRAM_BATCH_SIZE])
            low, high = np.searchsorted(
                pair_keys, [start * size, (start + len(bits)) * size]
            )
            counts = np.bincount(
                pair_keys[low:high] - start * size, minlength=len(bits) * size
            )
            counts = counts.reshape(len(bits), size).T.astype(np.float32)
            has_ngrams = counts.any(axis=1)
            negative_counts[has_ngrams] += counts[has_ngrams] @ bits.astype(np.float32)
        return np.bincount(groups, minlength=size)[:, None] - 2 * negative_counts


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype classifier with one prototype per language, ordered as in ``languages``."""

    profiler: TextVectorizer
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def nearest(self, texts: pa.Array) -> list:
        """Return each text's predicted language, cosine similarity and whether it has a letter."""
        vectors = self.profiler.bundle(texts, np.arange(len(texts)))
        norms = np.linalg.norm(vectors, axis=1)
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), norms > 0]
        norm_products = np.outer(norms, np.linalg.norm(self.prototypes, axis=1))
        similarities = vectors @ self.prototypes.T / np.maximum(norm_products, 1)
        best_indices = np.where(
            norms > 0, similarities.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return [
            labels.take(best_indices),
            similarities.max(axis=1).clip(0, 1),
            norms > 0,
        ]


def fit_language_model(
    docs: DataFrame,
    vectorizer: TextVectorizer = TextVectorizer(),
    most_languages: int = 2000,
) -> LanguageModel:
    """Fit one prototype per ``lang`` by summing the vectors of its ``text`` values.

    Rows with no label or no letters are ignored. Duplicate rows are counted each time. Prototypes
    are sent to every task, so more than ``most_languages`` distinct labels raise ``ValueError``.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), to_valid_utf8().alias("text")
    ).filter(col("lang").isNotNull())
    if labelled_df.select("lang").distinct().count() > most_languages:
        raise ValueError(f"lang has more than {most_languages} values")

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sums = defaultdict(int)
        for batch in rebatch_by_size(batches, "text"):
            labels = pc.dictionary_encode(batch["lang"])
            vectors = vectorizer.bundle(batch["text"], labels.indices.to_numpy())
            for language, vector in zip(labels.dictionary.to_pylist(), vectors):
                sums[language] += vector.astype(np.int64)
        for language, vector in sums.items():
            indices = np.flatnonzero(vector)
            yield [[language] * len(indices), indices, vector[indices]]

    partial_sums_df = map_batches(
        labelled_df, sum_partition, "lang string, place long, total long"
    )
    totals = (
        partial_sums_df.groupBy("lang", "place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    prototypes = np.zeros((len(languages), vectorizer.dimensions))
    row_indices = pc.index_in(totals["lang"], languages).to_numpy()
    prototypes[row_indices, totals["place"].to_numpy()] = totals["total"].to_numpy()
    return LanguageModel(vectorizer, tuple(languages.to_pylist()), prototypes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score`` (0 to 1) and ``has_letter`` from ``text``.

    Every row is scored, including duplicates. Null texts and texts with no letters get ``und`` with
    score 0, as do all texts if the model is empty. Ties go to the language that sorts first. Very
    long texts are processed in chunks, which limits memory overhead without changing the result.
    """
    schema = "lang_pred string, score double, has_letter boolean"
    return with_computed_columns(docs, to_valid_utf8(), model.nearest, schema)


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.05
) -> DataFrame:
    """Return the rows, unchanged, whose text has a letter and scores at least ``min_score``.

    Unrelated vectors have a cosine similarity of about ``dimensions ** -0.5``, so the default
    mostly rejects unknown scripts. An empty model rejects only texts with no letters.
    """
    scored_df = identify_languages(
        docs.select("text", pack_columns(docs.columns).alias("row")), model
    )
    is_known = col("score") >= (min_score if model.languages else 0)
    return select_with_added(
        scored_df.filter(col("has_letter") & is_known),
        unpack_columns("row", docs.columns),
        [],
    )
