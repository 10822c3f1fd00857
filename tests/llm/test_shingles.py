"""Test that shingle sets are independent of slice size and that long texts use bounded memory."""

import random
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.arrays import Ragged
from closebook.llm.divide_skip import InvertedIndex
from closebook.llm.shingles import hashed_sets, numbered_sets
from tests.llm.corpus import random_text, split_words

PIECES = st.sampled_from(["a ", "A\n", "b ", "é ", "É", " ", "\0", "abcdefghij"])
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=40).map("".join), max_size=5)


def to_ragged(texts: list) -> Ragged:
    return Ragged.from_arrow(pa.array(texts, pa.string()))


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def measure_peak_memory(func, *args) -> tuple:
    """Call `func` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("sets_of", [hashed_sets, numbered_sets])
@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS, st.integers(1, 5), st.sampled_from([1, 3, 8, 30, 1000]))
def test_set_sizes_and_overlaps_are_exact_for_any_slice_size(
    sets_of, texts, width, slice_size
):
    actual = sets_of(to_ragged(texts), width, slice_size)
    expected = [shingles(t, width) for t in texts]
    assert actual.lengths.tolist() == list(map(len, expected))
    for i, j in product(range(len(texts)), repeat=2):
        intersection = np.intersect1d(actual.row(i), actual.row(j))
        assert len(intersection) == len(expected[i] & expected[j])


@pytest.mark.parametrize("sets_of", [hashed_sets, numbered_sets])
@pytest.mark.parametrize(
    "vocabulary", [["refrain"], random_text(random.Random(1), 3000).split()]
)
def test_peak_memory_for_16mb_text_is_under_five_times_input_size(sets_of, vocabulary):
    texts = to_ragged([" ".join(random.Random(2).choices(vocabulary, k=2_100_000))])
    sets, peak_bytes = measure_peak_memory(sets_of, texts, 5)
    assert len(texts.values) > 16_000_000
    assert (
        len(sets.values) == 1 if len(vocabulary) == 1 else len(sets.values) > 2_000_000
    )
    assert peak_bytes < 5 * len(texts.values)


def test_overlap_of_long_near_duplicates_is_exact():
    words = [f"w{n}" for n in range(400_000)]
    edited_words = [word if n % 1000 != 500 else "x" for n, word in enumerate(words)]
    sets = numbered_sets(
        to_ragged([" ".join(words), " ".join(edited_words).upper()]), 5
    )
    assert InvertedIndex(sets, [1]).search(sets.row(0), 390_000) == [
        (1, 399_996 - 5 * 400)
    ]
