"""Exact top-k inner product search using M-trees (Ciaccia, Patella and Zezula, 1997).

Vectors are partitioned into shards of bounded size. Each task builds its shard's tree once and
streams all queries through it in blocks. Spark then merges the per-shard top-k results.

The inner product is not a metric, so vectors are augmented with a coordinate that gives them all
the same norm within a tree. With that coordinate set to 0 in the query, the maximum inner product
is the minimum Euclidean distance. Distances are used only for pruning, with a rounding tolerance;
scoring and tie-breaking use integer arithmetic.
"""

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    explode,
    floor,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
)

from closebook.llm.tasks import map_batches
from closebook.llm.vectors import is_finite, padded

_ROUNDING_TOLERANCE = 1e-6

# Default shard sizing: the maximum number of vector elements, and the minimum rows to justify a task.
_SHARD_ENTRIES, _LEAST_SHARD_ROWS = 1 << 22, 4096

# Inner products fit in a long when both squared norms are below this limit.
_MAX_SQUARED_NORM = 2.0**62
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class Page:
    """An M-tree node. Leaves hold data vectors; internal nodes hold a routing vector per child."""

    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    covering_radii: np.ndarray
    children: tuple["Page", ...]


class MTree:
    """A bulk-loaded M-tree of integer vectors. ``computed`` counts inner products in searches."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        leaf_size: int = 256,
        fanout: int = 8,
    ):
        if leaf_size < 1 or fanout < 2:
            raise ValueError(
                "a leaf needs room for one entry, and any other page for two"
            )
        self._ids = ids
        self._vectors = vectors
        self._leaf_size = leaf_size
        self._fanout = fanout
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        self._square = float(squared_norms.max())
        self._lifted = np.column_stack([vectors, np.sqrt(self._square - squared_norms)])
        self.root = self._routing_page([np.arange(len(ids))], 0)
        self.computed = 0

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self._lifted[rows] - point, axis=1)

    def _halves(self, rows: np.ndarray) -> list[np.ndarray]:
        """Split rows evenly by relative distance to two far-apart pivots, even with duplicates."""
        pivot = rows[self._distances(rows, self._lifted[rows[0]]).argmax()]
        first_distances = self._distances(rows, self._lifted[pivot])
        second_distances = self._distances(
            rows, self._lifted[rows[first_distances.argmax()]]
        )
        return np.array_split(rows[np.argsort(first_distances - second_distances)], 2)

    def _entries(
        self, rows: np.ndarray, parent: int, radii: np.ndarray, children=()
    ) -> Page:
        distances = self._distances(rows, self._lifted[parent])
        return Page(
            self._ids[rows], self._vectors[rows], distances, radii, tuple(children)
        )

    def _routing_page(self, clusters: list[np.ndarray], parent: int) -> Page:
        pivots = [
            c[self._distances(c, self._lifted[c].mean(axis=0)).argmin()]
            for c in clusters
        ]
        radii = [
            self._distances(c, self._lifted[p]).max() for c, p in zip(clusters, pivots)
        ]
        children = map(self._page, clusters, pivots)
        return self._entries(np.array(pivots), parent, np.array(radii), children)

    def _page(self, rows: np.ndarray, parent: int) -> Page:
        if len(rows) <= self._leaf_size:
            return self._entries(rows, parent, np.zeros(len(rows)))
        clusters = [rows]
        while len(clusters) < self._fanout and len(clusters[0]) > self._leaf_size:
            clusters = sorted(
                clusters[1:] + self._halves(clusters[0]), key=len, reverse=True
            )
        return self._routing_page(clusters, parent)

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` (id, score) pairs by descending score, skipping ``exclude_id``.

        Uses best-first search, visiting pages in order of their distance lower bound.
        """
        squared_norm_sum = self._square + float(np.square(query, dtype=float).sum())
        tolerance = _ROUNDING_TOLERANCE * math.sqrt(squared_norm_sum)

        def to_distance(scores):
            return np.sqrt(np.maximum(squared_norm_sum - 2.0 * scores, 0))

        top_hits: list[tuple[int, int]] = []
        radius = math.inf
        min_score = _INT64_INFO.min
        counter = itertools.count()
        heap = [(0.0, next(counter), to_distance(self._vectors[0] @ query), self.root)]
        while heap and heap[0][0] <= radius:
            _, _, parent_distance, page = heapq.heappop(heap)
            # Prune entries by the triangle inequality, using only precomputed distances.
            lower_bounds = (
                np.abs(page.parent_distances - parent_distance) - page.covering_radii
            )
            (entries,) = (lower_bounds <= radius).nonzero()
            scores = page.vectors[entries] @ query
            self.computed += len(entries)
            if page.children:
                for entry, distance in zip(
                    entries.tolist(), to_distance(scores).tolist()
                ):
                    if (bound := distance - page.covering_radii[entry]) <= radius:
                        heapq.heappush(
                            heap, (bound, next(counter), distance, page.children[entry])
                        )
            elif (is_candidate := scores >= min_score).any():
                hits = zip(
                    (-scores[is_candidate]).tolist(),
                    page.ids[entries[is_candidate]].tolist(),
                )
                top_hits = sorted(
                    top_hits + [hit for hit in hits if hit[1] != exclude_id]
                )[:k]
                if len(top_hits) == k:
                    min_score = -top_hits[-1][0]
                    radius = to_distance(min_score) + tolerance
        return [(vec_id, -negated_score) for negated_score, vec_id in top_hits]


def _may_overflow(vectors: np.ndarray) -> np.ndarray:
    return (
        np.square(vectors.astype(float).clip(-(2.0**32), 2.0**32)).sum(axis=-1)
        >= _MAX_SQUARED_NORM
    )


class _ShardIndex:
    """An M-tree with a linear scan in Python integers for vectors that could overflow a long."""

    def __init__(self, table: pa.Table):
        self._ids = table["vec_id"].to_numpy()
        self._vectors = padded(table["vector"])
        self.width = self._vectors.shape[1]
        fits_int64 = ~_may_overflow(self._vectors)
        self._wide = np.flatnonzero(~fits_int64)
        self._tree = None
        if fits_int64.any():
            self._tree = MTree(
                self._ids[fits_int64], self._vectors[fits_int64].astype(np.int64)
            )

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None
    ) -> list[tuple[int, int]]:
        """Like ``MTree.search``, for queries of any magnitude. Scores are clamped to fit a long."""
        hits, scan_rows = [], range(len(self._ids))
        if self._tree and not _may_overflow(query):
            hits = self._tree.search(query.astype(np.int64), k, exclude_id)
            scan_rows = self._wide
        for row in scan_rows:
            if self._ids[row] != exclude_id:
                score = math.sumprod(map(int, self._vectors[row]), map(int, query))
                hits.append(
                    (self._ids[row], min(max(score, _INT64_INFO.min), _INT64_INFO.max))
                )
        return heapq.nsmallest(k, hits, key=lambda hit: (-hit[1], hit[0]))


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, as a double to stay exact at any magnitude.

    The result is null if the vector is null, or if any ``scale * x`` is null or not finite.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    floored = transform(
        scaled, lambda x: when(F.abs(x) < 2.0**52, floor(x)).otherwise(x)
    )
    return when(is_finite(scaled), floored)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int | None = None,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer-valued ``vector`` (see ``quantise``). Ties go to the
    smaller id, and with ``exclude_self`` a query never matches its own id. Rows with a null id or
    vector are ignored, and identical rows are deduplicated. Distinct vectors with the same id are
    separate candidates, but share one ranking as queries. Shorter vectors are zero-padded.
    Vectors may have any magnitude; the job fails only if a score in the result overflows a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, vectors = (
        df.select(col("vec_id").cast("long"), "vector") for df in (queries, vectors)
    )
    count, max_dim = vectors.agg(F.count("*"), F.max(array_size("vector"))).first()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    default_rows = min(
        _SHARD_ENTRIES / (max_dim or 1), max(count / parallelism, _LEAST_SHARD_ROWS)
    )
    num_shards = max(math.ceil(count / (shard_rows or math.ceil(default_rows))), 1)

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        vector_batches, index = [], None
        for batch in map(pa.RecordBatch.drop_null, batches):
            if query_offset := batch["asks"].false_count:
                vector_batches.append(batch[:query_offset])
            for start in (
                range(query_offset, len(batch), block_rows) if vector_batches else ()
            ):
                index = index or _ShardIndex(pa.Table.from_batches(vector_batches))
                block = batch[start : start + block_rows]
                results = []
                query_vectors = padded(block["vector"], index.width)[:, : index.width]
                for query_id, query in zip(block["vec_id"].to_pylist(), query_vectors):
                    hits = index.search(query, k, query_id if exclude_self else None)
                    results += [(query_id, *hit) for hit in hits]
                yield list(np.array(results, np.int64).reshape(-1, 3).T)

    # Deduplicate first: identical rows hash to the same shard and would cause skew.
    hash_shard = pmod(F.hash("vec_id", "vector"), lit(num_shards))
    all_shards = explode(sequence(lit(0), lit(num_shards - 1)))
    index_df, query_df = (
        df.distinct().withColumns({"shard": shard, "asks": lit(is_query)})
        for df, shard, is_query in (
            (vectors, hash_shard, False),
            (queries, all_shards, True),
        )
    )
    sharded_df = (
        index_df.union(query_df)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("asks")
    )
    hits_df = map_batches(
        sharded_df, search_shard, "query_id long, vec_id long, score long"
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    error_message = format_string(
        "the score of %d and %d exceeds a long", "query_id", "vec_id"
    )
    overflow_check = when(
        col("score").isin(_INT64_INFO.min, _INT64_INFO.max), raise_error(error_message)
    )
    top_df = hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
    return top_df.withColumn("score", overflow_check.otherwise(col("score")))
