"""An exact Jaccard self-join on word shingles, using T-occurrence search with DivideSkip.

1. Prefix filtering: a global frequency count orders all shingles, rarest first. Two similar
   documents must share a shingle in their *prefixes*, roughly the first quarter of each in that
   order. Most documents have only unique shingles in their prefix and need no further work.
2. Blocking: the remaining documents are deduplicated by text and assigned to *cells*, one for each
   distinct sort key in their prefix. A pair is compared only in the first cell it shares, so a
   document is pruned from a cell if too few of its shingles remain from there to match any member.
3. Verification: a task maps a cell's actual shingles to integer IDs, builds an inverted index and
   searches it for documents with the required overlap. Oversized cells are split into chunks.
   The search skips documents that ``CandidateFilter`` rules out, and their texts are not shuffled
   for those comparisons.

Clustering needs only enough edges to connect each component. The work for a large cluster of
near-duplicates is therefore linear in its size, and only documents outside a cell's largest
component are compared with all of its chunks. For pages that share a template but match nothing,
this is still quadratic, but only signatures are compared.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from closebook.llm.arrays import Ragged, lengths_to_offsets, is_run_start, concat_ranges
from closebook.llm.blocks import BLOCK_BYTES, TextBlock, BlockPartitioner
from closebook.llm.census import BUCKET_BITS, KeyCounter, KeyOccurrences
from closebook.llm.components import connected_components
from closebook.llm.divide_skip import InvertedIndex
from closebook.llm.screen import FILTER_COLUMNS, CandidateFilter, compute_signatures
from closebook.llm.shingles import hashed_sets, numbered_sets
from closebook.llm.tasks import PORTION_BYTES, rebatch_by_group, map_batches
from closebook.llm.words import factorize
from closebook.operators.joins import join_lookup
from closebook.operators.skew import shuffle_partitions
from closebook.storage.scratch import materialize

CHUNK_BYTES = 1 << 20

_BYTES_PER_SHARD = 3 << 20

# Per-document overhead added to the text size, which also limits the documents per chunk.
_MEMBER_BYTES = 2048

# Signatures are small, so they are compared in panels (groups) of this many chunks.
_CHUNKS_PER_PANEL = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length in ``words`` and the minimum Jaccard similarity in ``percent``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than ``words`` forms
    a single shingle, and a text with no words has no shingles and matches nothing.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage is from 1 to 100"
            )

    def hashed(self, texts: Ragged) -> KeyOccurrences:
        """Return each text's distinct shingles as 64-bit hashes."""
        sets = hashed_sets(texts, self.words)
        offsets = texts.offsets
        return KeyOccurrences(
            sets.values,
            offsets[:-1].repeat(sets.lengths),
            offsets[1:].repeat(sets.lengths),
        )

    def numbered(self, texts: Ragged) -> Ragged:
        """Return each text's distinct shingles as collision-free integer IDs."""
        return numbered_sets(texts, self.words)

    def profile(
        self, block: TextBlock, shingles: KeyOccurrences, sort_keys: np.ndarray
    ) -> list:
        """Compute each row's shingle counts, cells and mean frequency level.

        Rows with at least one cell also include their signature and text. A row's ``reach`` in a
        cell is the shingle count of the largest document it could match there.
        """
        n_docs = len(block.texts)
        sizes = np.diff(np.searchsorted(shingles.starts, block.texts.offsets))
        doc_indices = np.repeat(np.arange(n_docs), sizes)[sort_keys > 0]
        shared_keys = np.sort(doc_indices << 32 | sort_keys[sort_keys > 0])
        n_shared = np.bincount(doc_indices, minlength=n_docs)

        # A match shares at least min_overlap shingles, so the prefix omits the last min_overlap - 1.
        min_overlap = np.maximum(-(-self.percent * sizes // 100), 1)
        offsets = lengths_to_offsets(n_shared)
        prefix_indices = concat_ranges(
            offsets[:-1], np.maximum(n_shared - min_overlap + 1, 0)
        )
        cell_starts = prefix_indices[is_run_start(shared_keys[prefix_indices])]
        cell_docs = shared_keys[cell_starts] >> 32
        n_remaining = offsets[cell_docs + 1] - cell_starts
        max_match_size = (
            n_remaining * (100 + self.percent) // self.percent - sizes[cell_docs]
        )
        cells = pa.StructArray.from_arrays(
            [shared_keys[cell_starts] & 0xFFFFFFFF, max_match_size], ["cell", "reach"]
        )
        n_cells = np.bincount(cell_docs, minlength=n_docs)
        level_sums = np.bincount(
            doc_indices, (shared_keys & 0xFFFFFFFF) >> BUCKET_BITS, n_docs
        )
        has_cell = n_cells[doc_indices] > 0
        hashes = shingles.hashes[sort_keys > 0][has_cell]
        return [
            block.rows["row"],
            block.rows["doc_id"],
            sizes,
            sizes - n_shared,
            compute_signatures(
                hashes, doc_indices[has_cell], sizes * (n_cells > 0)
            ).to_arrow(),
            pa.ListArray.from_arrays(
                lengths_to_offsets(n_cells).astype(np.int32), cells
            ),
            level_sums / np.maximum(sizes, 1),
            block.rows["text"].take(pa.array(np.arange(n_docs), mask=n_cells == 0)),
        ]


def _group_rows_by_tile(rows: pa.Table) -> list[np.ndarray]:
    """Return the row indices of each ``tile``. The rows of a tile must be contiguous."""
    return np.split(
        np.arange(len(rows)), np.flatnonzero(is_run_start(rows["tile"].to_numpy()))[1:]
    )


class _TileSearch:
    """Searches a batch of tiles. Rows need the ``CandidateFilter`` columns, cells and text."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        self._rows, self._similarity = rows, similarity
        self._screen = CandidateFilter(rows, similarity.percent)
        self._cell = rows["cell"].to_numpy()
        self.labels = rows["label"].to_pylist()
        cell_ids = pc.list_flatten(rows["cells"])
        counts = pc.list_value_length(rows["cells"])
        self._cells = Ragged(cell_ids.to_numpy(), lengths_to_offsets(counts.to_numpy()))

    @cached_property
    def _sets(self) -> Ragged:
        return self._similarity.numbered(Ragged.from_arrow(self._rows["text"]))

    def partners(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the filter and share no earlier cell with ``row``."""
        candidates = self._screen.partners(row, candidates)
        cells = self._cells
        earlier_cells = cells.row(row)[cells.row(row) < self._cell[row]]
        if not len(candidates) or not len(earlier_cells):
            return candidates
        candidate_cells = cells.cut(
            cells.offsets[candidates], cells.offsets[candidates + 1]
        )
        is_shared = (
            earlier_cells.take(
                np.searchsorted(earlier_cells, candidate_cells.values), mode="clip"
            )
            == candidate_cells.values
        )
        return candidates[
            ~np.logical_or.reduceat(is_shared, candidate_cells.offsets[:-1])
        ]

    def _linked(
        self, index: InvertedIndex, row: int, candidates: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each candidate that matches ``row``, with the intersection and union sizes."""
        tokens = self._sets.row(row)
        percent = self._similarity.percent
        min_total_size = len(tokens) + int(self._screen.sizes[candidates].min())
        min_overlap = -(-percent * min_total_size // (100 + percent))
        for other, n_common in index.search(tokens, min_overlap, candidates.tolist()):
            n_union = len(tokens) + len(self._sets.row(other)) - n_common
            if 100 * n_common >= percent * n_union:
                yield other, n_common, n_union

    def spanning_links(self, tile: np.ndarray) -> Iterator[tuple]:
        """Yield edges between labels that preserve the connected components of a tile.

        Runs a breadth-first search in which each row is compared only with unvisited rows. Rows
        with the same label are already known to be connected.
        """
        pending_by_label = defaultdict(list)
        unvisited = np.ones(len(self.labels), bool)
        index = None
        for row in tile.tolist():
            pending_by_label[self.labels[row]].append(row)

        def visit(label: bytes) -> list[int]:
            unvisited[rows := pending_by_label.pop(label, [])] = False
            return rows

        while len(pending_by_label) > 1:
            component = visit(next(iter(pending_by_label)))
            for row in component:
                if pending_by_label and len(
                    candidates := self.partners(row, tile[unvisited[tile]])
                ):
                    index = index or InvertedIndex(self._sets, tile[unvisited[tile]])
                    for other, _, _ in self._linked(index, row, candidates):
                        component += visit(self.labels[other])
            min_label, *other_labels = sorted({self.labels[row] for row in component})
            yield from ((label, min_label) for label in other_labels)

    def all_links(self, tile: np.ndarray) -> Iterator[tuple]:
        """Yield every similar pair assigned to a tile, with its intersection and union sizes."""
        index = None
        for row in tile.tolist():
            if len(candidates := self.partners(row, tile[tile > row])):
                index = index or InvertedIndex(self._sets, tile[tile > row])
                for other, *sizes in self._linked(index, row, candidates):
                    yield self.labels[row], self.labels[other], *sizes


def _replicate_to_candidate_chunks(rows: pa.Table, percent: int) -> list:
    """Replicate each row in a batch of panel pairs once per chunk that may contain a match."""
    candidate_filter = CandidateFilter(rows, percent)
    labels = factorize(rows["label"].combine_chunks())
    chunks = rows["chunk"].to_numpy()
    row_indices = []
    target_chunks = []
    for tile in _group_rows_by_tile(rows):
        chunk_ids, chunk_indices = np.unique(chunks[tile], return_inverse=True)
        has_candidate = np.zeros((len(tile), len(chunk_ids)), bool)
        first_panel_size = np.count_nonzero(
            chunks[tile] // _CHUNKS_PER_PANEL == chunk_ids[0] // _CHUNKS_PER_PANEL
        )
        for pos, row in enumerate(tile[:first_panel_size].tolist()):
            others = tile[
                pos + 1 if first_panel_size == len(tile) else first_panel_size :
            ]
            candidates = (
                candidate_filter.partners(row, others[labels[others] != labels[row]])
                - tile[0]
            )
            has_candidate[pos, chunk_indices[candidates]] = has_candidate[
                candidates, chunk_indices[pos]
            ] = True
        row_indices.append(tile[has_candidate.nonzero()[0]])
        target_chunks.append(chunk_ids[has_candidate.nonzero()[1]])
    replicated = rows.select(["cell", "node", "label", "reach", "chunk"]).take(
        np.concatenate(row_indices)
    )
    return [
        *(column.combine_chunks() for column in replicated.columns),
        np.concatenate(target_chunks),
    ]


def _assign_chunk(count_column: str, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "node"), col(count_column))


def _tile_columns(group_id: Column) -> dict[str, Column]:
    """Return the ``tile`` pairing a row's chunk or panel with ``other``, and the row's ``side``."""
    tile = struct(least(group_id, "other"), greatest(group_id, "other"))
    return {
        "tile": tile,
        "side": when(group_id != col("other"), group_id).otherwise(-1),
    }


class _SimilarityJoin:
    """The DataFrames of one join. A ``node`` is a distinct text, and a ``row`` is one document."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        block_bytes: int,
        chunk_bytes: int,
    ):
        self.similarity = similarity
        self.blocks = BlockPartitioner(docs, block_bytes)
        self._chunks = ceil(F.sum("weight") / chunk_bytes)

        profiles_df = KeyCounter(similarity.hashed, _BYTES_PER_SHARD).run(
            self.blocks,
            similarity.profile,
            """row long, doc_id long, n_shingles long, n_unique long, signature binary,
            cells array<struct<cell: long, reach: long>>, level double, text binary""",
        )
        node = substring(unhex(sha2("text", 256)), 1, 16)
        weight = octet_length("text").cast("long") + _MEMBER_BYTES
        self.profiles = materialize(
            profiles_df.withColumns({"node": node, "weight": weight})
        )
        self.candidates = self.profiles.filter(col("node").isNotNull())

        node_columns = ["node", "n_shingles", "weight", "level"]
        exploded_df = self.candidates.select("row", inline("cells"), *node_columns)
        min_sizes_df = exploded_df.groupBy("cell").agg(
            F.min("n_shingles").alias("smallest")
        )
        eligible_df = join_lookup(exploded_df, min_sizes_df, "cell", "row").filter(
            col("reach") >= col("smallest")
        )
        members_df = materialize(
            eligible_df.select("cell", "reach", *node_columns).distinct()
        )
        cell_stats_df = members_df.groupBy("cell").agg(
            count("*").alias("size"),
            self._chunks.alias("chunks"),
            F.max(struct("level", "node", "reach")).alias("hub"),
        )
        enriched_df = join_lookup(members_df, cell_stats_df, "cell", "node")
        self.members = materialize(enriched_df.filter(col("size") > 1))

    def _filled(
        self,
        assignments_df: DataFrame,
        extra_columns: list[str],
        node_columns: list[Column | str],
    ) -> DataFrame:
        """Join node attributes onto rows that assign a ``node`` to a ``tile`` of a ``cell``."""
        tile = xxhash64("cell", "tile").alias("tile")
        tiles_df = assignments_df.select(
            tile, "cell", "node", "label", "reach", "side", *extra_columns
        )
        nodes_df = self.candidates.select(
            "node", *FILTER_COLUMNS, *node_columns
        ).dropDuplicates(["node"])
        return tiles_df.repartition("node").distinct().join(nodes_df, "node")

    def _search(
        self, assignments_df: DataFrame, find_edges: Callable, schema: str
    ) -> DataFrame:
        """Run ``find_edges``, a ``_TileSearch`` method, on each tile and return the edges."""
        similarity = self.similarity

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for rows in rebatch_by_group(batches, "tile", "text", PORTION_BYTES // 4):
                searcher = _TileSearch(rows, similarity)
                if edges := [
                    edge
                    for tile in _group_rows_by_tile(rows)
                    for edge in find_edges(searcher, tile)
                ]:
                    yield list(map(list, zip(*edges)))

        enriched_df = self._filled(
            assignments_df, [], ["level", col("cells.cell").alias("cells"), "text"]
        )
        sorted_df = enriched_df.repartition("tile").sortWithinPartitions(
            "tile", desc("level"), "node"
        )
        return map_batches(sorted_df, search_partition, schema)

    def _spanning_links(self, assignments_df: DataFrame) -> DataFrame:
        return self._search(
            assignments_df, _TileSearch.spanning_links, "one binary, other binary"
        )

    def _against_all(self, members_df: DataFrame, is_query: Column) -> DataFrame:
        """Build tiles that pair each ``is_query`` member once with every candidate in its cell.

        Query members and other members are hashed into separate chunks and panels. Signatures are
        compared for each pair of panels first, and only members that pass are assigned to a tile.
        """
        percent = self.similarity.percent

        def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for rows in rebatch_by_group(batches, "tile", "signature", PORTION_BYTES):
                yield _replicate_to_candidate_chunks(rows, percent)

        n_query_chunks = self._chunks.alias("blocks")
        max_match_size = F.max("reach").alias("most")
        query_stats_df = (
            members_df.filter(is_query)
            .groupBy("cell")
            .agg(n_query_chunks, max_match_size)
        )
        n_query_panels, n_other_panels = (
            ceil(col(name) / _CHUNKS_PER_PANEL) for name in ("blocks", "chunks")
        )
        chunk = when(is_query, _assign_chunk("blocks")).otherwise(
            n_query_panels * _CHUNKS_PER_PANEL + _assign_chunk("chunks")
        )
        last_panel = n_query_panels + when(is_query, n_other_panels).otherwise(0) - 1
        panels_df = (
            join_lookup(members_df, query_stats_df, "cell", "node")
            .filter(is_query | (col("n_shingles") <= col("most")))
            .withColumns(
                {"chunk": chunk, "other": explode(sequence(lit(0), last_panel))}
            )
            .withColumns(_tile_columns(floor(col("chunk") / _CHUNKS_PER_PANEL)))
        )
        # These tasks are CPU-heavy for their input size, so Spark must not coalesce the partitions.
        partitioned_df = self._filled(panels_df, ["chunk"], []).repartition(
            shuffle_partitions(panels_df), "tile"
        )
        schema = (
            "cell long, node binary, label binary, reach long, chunk long, other long"
        )
        filtered_df = map_batches(
            partitioned_df.sortWithinPartitions("tile", "chunk"),
            filter_partition,
            schema,
        )
        return materialize(filtered_df).withColumns(_tile_columns(col("chunk")))

    def roots(self) -> DataFrame:
        """Return the connected components of the similarity graph over nodes.

        In a cell with several chunks, each member is hashed into two chunks, and the hub (the
        member whose shingles are most frequent) is replicated to all of them. This connects most
        similar nodes. Members still outside the cell's largest component are then searched against
        the whole cell, so no connection is missed.
        """
        assignments = (
            struct(
                f"{prefix}node",
                f"{prefix}reach",
                _assign_chunk("chunks", seed).alias("tile"),
            )
            for prefix, seed in (("", 0), ("", 1), ("hub.", 0))
        )
        assignments_df = self.members.select(
            "cell", inline(array(*assignments))
        ).distinct()
        assignments_df = assignments_df.withColumns(
            {"label": col("node"), "side": lit(-1)}
        )
        roots_df = connected_components(self._spanning_links(assignments_df))

        chunked_df = self.members.filter(col("chunks") > 1)
        if chunked_df.isEmpty():
            return roots_df
        labelled_df = join_lookup(chunked_df, roots_df, "node", "cell").withColumn(
            "label", _component_label()
        )
        weights_df = labelled_df.groupBy("cell", "label").agg(
            F.sum("weight").alias("weight")
        )
        largest_components_df = weights_df.groupBy("cell").agg(
            F.max(struct("weight", "label")).alias("main")
        )
        members_df = materialize(
            join_lookup(
                labelled_df, largest_components_df, "cell", "node", source=chunked_df
            )
        )
        is_outside_largest = col("label") != col("main.label")
        if members_df.filter(is_outside_largest).isEmpty():
            return roots_df
        new_edges_df = materialize(
            self._spanning_links(self._against_all(members_df, is_outside_largest))
        )
        return (
            roots_df
            if new_edges_df.isEmpty()
            else connected_components(new_edges_df.union(roots_df))
        )

    def grouped(self) -> DataFrame:
        """Return the rows that have a cell, each with the ``first`` row of its cluster."""
        candidates_df = self.candidates.select("row", "doc_id", "n_shingles", "node")
        labelled_df = join_lookup(
            candidates_df, self.roots(), "node", "row"
        ).withColumn("label", _component_label())
        labelled_df = materialize(labelled_df.drop("node", "root"))
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row")
        representatives_df = labelled_df.groupBy("label").agg(
            F.min(sort_key).alias("first")
        )
        return join_lookup(labelled_df, representatives_df, "label", "row")

    def links(self) -> DataFrame:
        """Return each pair of similar nodes exactly once."""
        tiles_df = self._against_all(
            self.members.withColumn("label", col("node")), lit(True)
        )
        schema = "one binary, other binary, n_common long, n_union long"
        return self._search(tiles_df, _TileSearch.all_links, schema)


def _component_label() -> Column:
    return coalesce("root", "node")


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's minimum ID).

    Each row is treated as a separate document: duplicate rows match like any other copies, and
    sharing an ID does not make different texts match. Rows with a null ID are clustered normally,
    and ``component_id`` is null only if every ID in the cluster is null. Null and empty texts are
    singletons. ``block_bytes`` and ``chunk_bytes`` control task size and never affect the result.

    Very long texts are read in overlapping slices, without truncation. Their shingle sets are
    compared in full, which costs a task about 100 bytes of memory per distinct shingle.
    """
    join = _SimilarityJoin(docs, similarity, block_bytes, chunk_bytes)
    singletons_df = join.profiles.filter(col("node").isNull()).select(
        "doc_id", "n_shingles", "doc_id"
    )
    component_id = col("first.doc_id").alias("component_id")
    return (
        join.grouped().select("doc_id", "n_shingles", component_id).union(singletons_df)
    )


def keep_first_of_similar(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the minimum ID from each cluster.

    All columns are preserved. Clusters are defined as in ``cluster_near_duplicates``.
    """
    join = _SimilarityJoin(docs, similarity, block_bytes, chunk_bytes)
    duplicates_df = materialize(
        join.grouped().filter(col("row") != col("first.row")).select("row")
    )
    return join.blocks.as_given(
        join.blocks.docs.join(duplicates_df, "row", "left_anti"), []
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return similar pairs: ``left_id`` < ``right_id``, with ``n_common`` and ``n_union`` shingles.

    Identical texts form an equivalence class, identified by its minimum ID. The result has one row
    per pair of similar classes, and one row pairing each other member with its class ID. Rows with
    a null ID are excluded. The output can be quadratic in the size of a near-duplicate cluster,
    unlike that of ``cluster_near_duplicates``.
    """
    join = _SimilarityJoin(
        docs.filter(col("doc_id").isNotNull()), similarity, block_bytes, chunk_bytes
    )
    candidates_df = join.candidates.select("node", "doc_id", "n_shingles")
    classes_df = materialize(
        candidates_df.groupBy("node").agg(F.min("doc_id").alias("class_id"))
    )

    edges_df = materialize(join.links())
    class_edges_df = join_lookup(edges_df, classes_df.toDF("one", "a"), "one", "other")
    class_edges_df = join_lookup(
        class_edges_df, classes_df.toDF("other", "b"), "other", "one", source=edges_df
    )
    inter_class_df = class_edges_df.select(
        least("a", "b").alias("left_id"),
        greatest("a", "b").alias("right_id"),
        "n_common",
        "n_union",
    )
    intra_class_df = join_lookup(candidates_df, classes_df, "node", "doc_id")
    pairs_df = inter_class_df.union(
        intra_class_df.select("class_id", "doc_id", "n_shingles", "n_shingles")
    )
    return pairs_df.filter(col("left_id") < col("right_id")).distinct()
