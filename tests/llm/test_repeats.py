"""Test word-level and byte-level substring deduplication against brute-force references."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm import count_min, queries
from closebook.llm.arrays import is_run_start
from closebook.llm.substring_dedup import remove_repeated_words
from closebook.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    ODD_TEXTS,
    replace_random_words,
    create_df,
    random_text,
    row_counter,
    with_conflicting_columns,
    split_words,
)

# The defaults, and sizes small enough to force many blocks and treat most repeats as hot keys.
PLANS = {"plain": (50, {}), "crowded": (7, {"block_bytes": 8000, "crowd_level": 1})}


def expected_duplicate_flags(docs: list[tuple], width: int) -> list[list[bool]]:
    """For each (id, tokens) document, flag tokens in a window that also occurs under a smaller ID."""
    min_id_by_window = {}
    for doc_id, tokens in docs:
        for start in range(len(tokens) - width + 1 if doc_id is not None else 0):
            window = tokens[start : start + width]
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    flags = []
    for doc_id, tokens in docs:
        flags.append([False] * len(tokens))
        for start in range(len(tokens) - width + 1 if doc_id is not None else 0):
            if min_id_by_window[tokens[start : start + width]] < doc_id:
                flags[-1][start : start + width] = [True] * width
    return flags


def reference_byte_dedup(rows: list[tuple], width: int) -> list[tuple]:
    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = []
    for (doc_id, content), flags in zip(docs, expected_duplicate_flags(docs, width)):
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(flags)), flags.__getitem__)
            if is_duplicate
        ]
        deduped = bytes(
            value for value, is_duplicate in zip(content, flags) if not is_duplicate
        )
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        expected.append((doc_id, len(content), sum(flags), spans, deduped))
    return expected


def corpus(hot_id: bool) -> list[tuple]:
    rng = random.Random(8)
    base = random_text(rng, 200)
    passage = random_text(rng, 70)
    line = "ééé a line of forty bytes or so, shared"
    texts = [
        base,
        base,
        *(replace_random_words(rng, base, edits) for edits in (1, 1, 2, 3, 9)),
    ]
    texts += [
        f"{random_text(rng, 9)} {passage}\n{line} {random_text(rng, 9)}"
        for _ in range(12)
    ]
    texts += [
        passage.replace(" ", " \t\n"),
        " ".join(passage.split()[:49]),
        base[:50],
        base[:49],
    ]
    texts += [base[:400], base[400:], "a" * 3000, "a" * 70, "ab " * 900, "ab " * 60]
    texts += [f"{random_text(rng, 6000)} {base}", *ODD_TEXTS, *ODD_TEXTS]
    ids = rng.sample(range(-20, 200), len(texts))
    duplicate_text = random_text(rng, 80)
    rows = [
        *zip(ids, texts),
        (300, duplicate_text),
        (300, duplicate_text),
        (None, base),
        (2**63 - 1, duplicate_text),
    ]
    return rows + [
        (301, replace_random_words(rng, base, 2)) for _ in range(20 * hot_id)
    ]


@pytest.mark.parametrize(("width", "sizes"), PLANS.values(), ids=PLANS)
def test_byte_dedup_matches_brute_force(spark, width, sizes):
    rows = corpus(hot_id=bool(sizes))
    input_df = with_conflicting_columns(create_df(spark, rows))
    result = remove_repeated_bytes(input_df, width, **sizes).collect()
    assert {(r.row, r.spans, r["a.b c"][1]) for r in result} == {
        ("row", "spans", "one")
    }
    actual = [
        (r.doc_id, r.n_bytes, r.n_removed, tuple(map(tuple, r.removed)), r.kept)
        for r in result
    ]
    assert row_counter(actual) == row_counter(reference_byte_dedup(rows, width))


@pytest.mark.parametrize(("width", "sizes"), PLANS.values(), ids=PLANS)
def test_word_dedup_matches_brute_force(spark, width, sizes):
    rows = corpus(hot_id=bool(sizes))
    docs = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            sum(flags),
            tuple(w for w, is_duplicate in zip(words, flags) if not is_duplicate),
        )
        for (doc_id, words), flags in zip(docs, expected_duplicate_flags(docs, width))
    ]
    input_df = with_conflicting_columns(create_df(spark, rows))
    result = remove_repeated_words(input_df, width, **sizes).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in result
    ]
    assert row_counter(actual) == row_counter(expected)
    assert not row_counter(
        [(r.doc_id, r.text) for r in result if not r.n_removed]
    ) - row_counter(rows)
    assert {(r.block, r.window, r["a.b c"][1], r.nothing) for r in result} == {
        ("block", "window", "one", None)
    }


def test_word_dedup_preserves_surrounding_whitespace(spark):
    docs = create_df(spark, [(1, "x y z"), (2, " One\ttwo\n\nx  y\nz three\n")])
    deduped_df = remove_repeated_words(docs, width=3).filter("doc_id = 2")
    assert tuple(deduped_df.first()) == (2, " One\ttwo\n\nthree\n", 6, 3)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(create_df(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\x00a\xff"), min_size=12, max_size=90),
    st.integers(1, 12),
)
def test_radix_sort_orders_suffixes_up_to_depth(values, depth):
    content = bytes(values)
    suffixes = np.arange(len(values) - depth + 1)
    sorted_suffixes, is_group_start = sort_suffixes(
        np.uint8(values), suffixes, suffixes == 0, depth
    )
    prefixes = np.array(
        [content[start : start + depth] for start in sorted_suffixes], object
    )
    assert sorted(sorted_suffixes) == list(suffixes)
    assert list(prefixes) == sorted(prefixes)
    assert (is_group_start == is_run_start(prefixes)).all()


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    unique_addresses = np.unique(rng.integers(0, 2**32, count_min.CAPACITY, np.uint32))
    addresses = np.concatenate([unique_addresses, unique_addresses[::100]])
    increments = np.concatenate(
        [
            np.ones(len(unique_addresses), int),
            np.full(len(unique_addresses[::100]), 300),
        ]
    )
    estimates, positions = count_min.merge_and_estimate(
        addresses, increments, np.arange(len(addresses))
    )
    assert (estimates[len(unique_addresses) :] >= 301).all()
    assert (
        positions[len(unique_addresses) :] == positions[: len(unique_addresses) : 100]
    ).all()
    assert (
        np.delete(estimates[: len(unique_addresses)], np.s_[::100]) > 1
    ).mean() < 0.002


def test_repeated_words_query_matches_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        queries.repeated_words(spark, data_dir), queries.repeated_words, data_dir
    )


def test_repeated_bytes_query_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(deduped).hexdigest())
        for doc_id, n_bytes, n_removed, spans, deduped in reference_byte_dedup(
            [(doc["doc_id"], doc["text"]) for doc in docs], 50
        )
    ]
    assert row_counter(
        queries.repeated_bytes(spark, str(data_root / "sf0.001"))
    ) == row_counter(expected)
