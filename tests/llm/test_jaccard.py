"""Test the Jaccard similarity join and its components against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from closebook.llm import jaccard, queries
from closebook.llm.arrays import Ragged, lengths_to_offsets
from closebook.llm.components import connected_components
from closebook.llm.divide_skip import InvertedIndex, merge_skip
from closebook.llm.jaccard import (
    cluster_near_duplicates,
    keep_first_of_similar,
    find_similar_pairs,
)
from closebook.session import map_concurrently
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

# Small enough to force many blocks, with only two or three documents per chunk.
SMALL_SIZE_OPTIONS = {"block_bytes": 8000, "chunk_bytes": 7000}


def shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def expected_similar_pairs(rows: list[tuple]) -> list[tuple]:
    shingle_sets = enumerate(shingles(text) for _, text in rows)
    pairs = (
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
    )
    return [pair for pair in pairs if pair[2] and 100 * pair[2] >= 75 * pair[3]]


def reference_components(num_nodes: int, edges: list[tuple]) -> list[frozenset]:
    components = [frozenset([index]) for index in range(num_nodes)]
    for src, dst, *_ in edges:
        for index in (merged := components[src] | components[dst]):
            components[index] = merged
    return components


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    base = random_text(rng, 100)
    other = random_text(rng, 90)
    sliding_text = random_text(rng, 200)
    threshold_text = random_text(rng, 44)
    texts = [base] * 4 + [
        replace_random_words(rng, base, edits) for edits in [1, 2, 2, 3, 3, 4, 5] * 3
    ]
    texts += [
        other,
        other.upper(),
        other.replace(" ", "\n"),
        replace_random_words(rng, other, 2),
    ]
    texts += [
        " ".join(sliding_text.split()[start : start + 100])
        for start in range(0, 100, 11)
    ]
    texts += [" ".join(threshold_text.split()[:length]) for length in (44, 34, 26)]
    texts += ["one two", "One  TWO", "one two three", "la " * 5, "la " * 300, "la " * 4]
    texts += [random_text(rng, 5000)] * 2 + ODD_TEXTS * 2
    return list(zip(rng.sample(range(-20, 200), len(texts)), texts))


@pytest.fixture(scope="module")
def odd_rows(rows) -> list[tuple]:
    duplicate_id_rows = [(300, "said twice over")] * 2 + [
        (301, "one two"),
        (301, "another text"),
    ]
    return (
        rows + duplicate_id_rows + [(None, rows[0][1]), (None, "alone"), (None, None)]
    )


def make_near_threshold_docs() -> list[tuple]:
    """Generate truncated and edited copies of a few texts, with edits that often coincide."""
    rng, texts = random.Random(6), []
    for base in (random_text(rng, length).split() for length in (30, 60, 90)):
        for _ in range(70):
            words = base[
                rng.choice([0, 0, 3, 7]) : len(base) - rng.choice([0, 0, 4, 9])
            ]
            for position in rng.sample(range(0, len(words), 3), rng.randint(1, 4)):
                words[position] = "x"
            texts.append(" ".join(words))
    return list(enumerate(texts))


def make_templated_docs(num_docs: int, num_slots: int) -> list[tuple]:
    """Generate documents from one template, choosing every seventh word from four options."""
    rng = random.Random(num_slots)
    template = [
        (random_text(rng, 6), random_text(rng, 4).split()) for _ in range(num_slots)
    ]
    texts = (
        " ".join(f"{fixed} {rng.choice(options)}" for fixed, options in template)
        for _ in range(num_docs)
    )
    return list(enumerate(texts))


def test_candidate_pairs_are_unique_and_rare_for_templated_docs(spark):
    def emit_candidate_pairs(search, tile):
        for row in tile:
            candidates = search.partners(row, tile[tile > row])
            yield from (
                sorted([search.labels[row], search.labels[other]])
                for other in candidates
            )

    def count_candidate_pairs(case: tuple[list, int]) -> Counter:
        join = jaccard._SimilarityJoin(
            create_df(spark, case[0]), jaccard.SimilarityConfig(), 8000, case[1]
        )
        tiles = join._against_all(
            join.members.withColumn("label", col("node")), lit(True)
        )
        assert join.members.count() > 2 * join.members.select("node").distinct().count()
        return row_counter(
            join._search(tiles, emit_candidate_pairs, "one binary, other binary")
        )

    cases = [
        (make_near_threshold_docs(), 7000),
        (make_templated_docs(1000, 30), jaccard.CHUNK_BYTES),
    ]
    near_threshold_counts, templated_counts = map_concurrently(
        spark, count_candidate_pairs, cases
    )
    assert set(near_threshold_counts.values()) == {1}
    assert templated_counts.total() < 100


def test_single_probe_doc_matches_much_smaller_candidate(spark):
    words = random_text(random.Random(7), 130).split()
    docs = create_df(spark, [(1, " ".join(words[:100])), (2, " ".join(words))])
    join = jaccard._SimilarityJoin(
        docs, jaccard.SimilarityConfig(), **SMALL_SIZE_OPTIONS
    )
    members = join.members.withColumn("label", col("node"))
    assert (
        join._spanning_links(
            join._against_all(members, col("n_shingles") > 100)
        ).count()
        == 1
    )


def test_clusters_match_brute_force_with_and_without_chunking(spark, odd_rows):
    def assert_clusters_match(case: tuple[list, dict]) -> None:
        (rows, size_options), expected = case, []
        for (doc_id, text), cluster in zip(
            rows, reference_components(len(rows), expected_similar_pairs(rows))
        ):
            ids = {rows[index][0] for index in cluster} - {None}
            expected.append((doc_id, len(shingles(text)), min(ids, default=None)))
        assert row_counter(
            cluster_near_duplicates(create_df(spark, rows), **size_options)
        ) == row_counter(expected)

    cases = [
        (odd_rows, {}),
        (odd_rows, SMALL_SIZE_OPTIONS),
        (make_near_threshold_docs(), SMALL_SIZE_OPTIONS),
        ([], {}),
    ]
    cases.append((make_templated_docs(300, 8), {"chunk_bytes": 20_000}))
    map_concurrently(spark, assert_clusters_match, cases)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark, odd_rows):
    docs = with_conflicting_columns(create_df(spark, odd_rows))
    deduped_df = keep_first_of_similar(docs)
    expected_rows = [
        min(
            (odd_rows[index] for index in cluster),
            key=lambda row: (row[0] is None, row[0]),
        )
        for cluster in set(
            reference_components(len(odd_rows), expected_similar_pairs(odd_rows))
        )
    ]
    assert deduped_df.dtypes == docs.dtypes
    assert row_counter(deduped_df.select("doc_id", "text", "node")) == row_counter(
        [(*r, "node") for r in expected_rows]
    )


def test_similar_pairs_include_every_match_between_distinct_texts(spark, rows):
    min_id_by_text = {
        text: min(i for i, other_text in rows if other_text == text) for _, text in rows
    }
    expected = set()
    for left, right, *sizes in expected_similar_pairs(rows):
        (a, text_a), (b, text_b) = sorted([rows[left], rows[right]])
        if a == min_id_by_text[text_a] and (
            b == min_id_by_text[text_b] or text_a == text_b
        ):
            expected.add((a, b, *sizes))
    assert row_counter(
        find_similar_pairs(create_df(spark, rows), **SMALL_SIZE_OPTIONS)
    ) == row_counter(list(expected))


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    nodes = random.Random(1).sample(range(120), 120)
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *((nodes[40], node) for node in nodes[40:110]),
    ]
    edges += [*zip(nodes[110:], nodes[111:] + nodes[110:111])] * 2
    expected = [
        (n, min(component))
        for n, component in enumerate(reference_components(120, edges))
        if n > min(component)
    ]
    assert row_counter(
        connected_components(create_df(spark, edges, "one int, other int"))
    ) == row_counter(expected)


TOKEN_SETS = st.sets(st.integers(0, 24), min_size=1)


@settings(deadline=None, database=None)
@given(st.lists(TOKEN_SETS, min_size=1, max_size=30), TOKEN_SETS, st.integers(1, 10))
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(
    sets, query, min_overlap
):
    ragged_sets = Ragged(
        np.array([t for tokens in sets for t in tokens]),
        lengths_to_offsets([*map(len, sets)]),
    )
    actual = InvertedIndex(ragged_sets, range(len(sets))).search(
        np.array(list(query)), min_overlap
    )
    overlaps = enumerate(len(tokens & query) for tokens in sets)
    assert actual == [
        (row, overlap) for row, overlap in overlaps if overlap >= min_overlap
    ]


@settings(deadline=None, database=None)
@given(st.lists(TOKEN_SETS, max_size=12), st.integers(1, 6))
def test_merge_skip_returns_all_members_meeting_min_count(posting_lists, min_count):
    members = [m for postings in posting_lists for m in sorted(postings)]
    offsets = lengths_to_offsets([*map(len, posting_lists)])
    expected = [
        (m, members.count(m)) for m in range(25) if members.count(m) >= min_count
    ]
    assert list(merge_skip(members, zip(offsets, offsets[1:]), min_count)) == expected


def test_near_duplicate_query_matches_sql(spark, data_root):
    job = queries.near_duplicate_groups
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(job(spark, data_dir), job, data_dir)
