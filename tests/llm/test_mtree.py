"""Test M-tree search against brute-force scoring of every vector."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from closebook.llm import mtree, queries
from closebook.llm.mtree import MTree, quantise, top_k
from closebook.llm.tasks import map_batches
from tests.compare import assert_matches_sql
from tests.llm.corpus import create_df, row_counter, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, query, k: int, query_id) -> list[tuple]:
    scored = (
        (i, sum(int(a) * int(b) for a, b in zip(v, query)))
        for i, v in rows
        if i != query_id
    )
    return sorted(scored, key=lambda hit: (-hit[1], hit[0]))[:k]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 150),
    st.integers(0, 4),
    st.sampled_from([1, 2, 300, 10**9]),
    st.integers(1, 7),
)
def test_search_returns_top_dot_products_and_breaks_ties_by_id(
    num_vectors, dim, max_abs, k
):
    rng = np.random.default_rng(num_vectors)
    ids = rng.permutation(num_vectors)
    vectors = rng.integers(-max_abs, max_abs, (num_vectors, dim))
    tree = MTree(ids, vectors, leaf_size=4, fanout=3)
    for query_id, query in zip(ids[:5], vectors):
        assert tree.search(query, k, query_id) == brute_force_top_k(
            zip(ids, vectors), query, k, query_id
        )


def test_stored_distances_prune_most_dot_products_on_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.choice([-100, 100], (40, 32))
    vectors = centroids[rng.integers(0, 40, 4000)] + rng.integers(-3, 4, (4000, 32))
    tree = MTree(np.arange(4000), vectors, leaf_size=16)
    assert tree.search(vectors[0], 5, 0) == brute_force_top_k(
        enumerate(vectors), vectors[0], 5, 0
    )
    assert tree.computed < 1000


def test_top_k_handles_edge_case_vectors_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    valid_rows = [
        *enumerate(rng.normal(size=(60, 3)).tolist()),
        (60, []),
        (61, [9.0]),
        (62, [0.0] * 5),
    ]
    valid_rows += [(n, [1.5, 1.5, -0.001]) for n in range(70, 100)]
    invalid_embeddings = [
        None,
        [None, 1.0],
        [math.nan],
        [math.inf, 0.0],
        [-math.inf],
        [1e308],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        *enumerate(invalid_embeddings, 100),
        (None, [50.0, 50.0, 50.0]),
    ]
    vectors = with_conflicting_columns(
        create_df(spark, rows, EMBEDDINGS_SCHEMA)
    ).withColumn("vector", quantise(col("embedding"), 256))
    result_df = top_k(vectors, vectors, 5, shard_rows=30, block_rows=50)

    quantised = [(i, [math.floor(256 * x) for x in vector]) for i, vector in valid_rows]
    ranked = (
        (i, enumerate(brute_force_top_k(quantised, query, 5, i), 1))
        for i, query in quantised
    )
    assert row_counter(result_df) == row_counter(
        [(i, rank, *hit) for i, hits in ranked for rank, hit in hits]
    )
    assert top_k(vectors, vectors.limit(0), 5).collect() == []


def test_top_k_ranks_huge_vectors_and_raises_only_if_returned_score_overflows(spark):
    rows = list(
        enumerate([[1.2e7, 0.0], [-1e300, 1.0], [1.0, 2.0], [0.5, -1.0], [0.0, 3.0]], 1)
    )
    vectors = create_df(spark, rows, EMBEDDINGS_SCHEMA).withColumn(
        "vector", quantise(col("embedding"), 256)
    )
    quantised = {i: [math.floor(256 * x) for x in vector] for i, vector in rows}
    ranked = (
        (i, enumerate(brute_force_top_k(quantised.items(), quantised[i], 3, i), 1))
        for i in (1, 3, 4, 5)
    )
    result_df = top_k(vectors.filter("vec_id != 2"), vectors, 3)
    assert row_counter(result_df) == row_counter(
        [(i, rank, *hit) for i, hits in ranked for rank, hit in hits]
    )
    with pytest.raises(Exception, match="score of 3 and 2 exceeds a long"):
        top_k(vectors.filter("vec_id = 3"), vectors, 4).collect()


def test_indexed_vectors_are_not_replicated_across_query_blocks(
    spark, settings, monkeypatch
):
    def spy_map_batches(df, *args):
        captured_dfs.append(df)
        return map_batches(df, *args)

    captured_dfs = []
    points = np.random.default_rng(2).integers(-9, 9, (90, 4)).tolist()
    monkeypatch.setattr(mtree, "map_batches", spy_map_batches)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    vectors = create_df(
        spark, list(enumerate(points)), "vec_id long, vector array<long>"
    )
    result_df = top_k(vectors, vectors, 2, shard_rows=30, block_rows=5).drop("rank")
    expected = [
        (i, *hit)
        for i, p in enumerate(points)
        for hit in brute_force_top_k(enumerate(points), p, 2, i)
    ]
    assert row_counter(result_df) == row_counter(expected)
    assert (
        captured_dfs[0].filter("NOT asks").count() == 90
        and captured_dfs[0].rdd.getNumPartitions() == 3
    )


def test_nearest_vectors_query_matches_sql(spark, data_root):
    job = queries.nearest_vectors
    data_dir = str(data_root / "sf0.1")
    assert_matches_sql(job(spark, data_dir), job, data_dir)
