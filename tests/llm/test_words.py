"""Property-based tests comparing the array helpers with plain Python on arbitrary text."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.arrays import Ragged
from closebook.llm.tasks import rebatch_by_group
from closebook.llm.words import find_words, hash_ngrams, hash_words, factorize_ngrams
from tests.llm.corpus import split_words

PIECES = st.sampled_from(["a", "b", "é", "\0", " ", "\n", " ", "abcdefgh"])
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=25).map("".join), max_size=6)


def same_grouping(left: list, right: list) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 6))
def test_ngrams_share_hash_and_id_iff_equal(texts, ngram_size):
    content = Ragged.from_arrow(pa.array(["skipped", *texts], pa.string())[1:])
    words = find_words(content)
    word_lists = [split_words(text) for text in texts]
    actual = content.cut(words.starts, words.ends).to_arrow(pa.string()).to_pylist()
    assert actual == [word for doc in word_lists for word in doc]

    ngrams = [
        tuple(doc[i : i + ngram_size]) for doc in word_lists for i in range(len(doc))
    ]
    assert same_grouping(ngrams, factorize_ngrams(content, words, ngram_size).tolist())
    hashes = hash_ngrams(
        hash_words(content, words), words.windows(ngram_size).values, ngram_size
    )
    assert same_grouping(
        [ngram for ngram in ngrams if len(ngram) == ngram_size], hashes.tolist()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7), st.integers(1, 4000)
)
def test_rebatch_by_group_never_splits_a_group(keys, batch_rows, target_size):
    table = pa.table(
        {"key": np.sort(keys).astype(int), "text": pa.repeat("x", len(keys))}
    )
    batches = list(
        rebatch_by_group(table.to_batches(batch_rows), "key", "text", target_size)
    )
    assert [key for batch in batches for key in batch["key"].to_pylist()] == sorted(
        keys
    )
    assert sum(len(batch["key"].unique()) for batch in batches) == len(set(keys))
