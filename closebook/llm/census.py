"""Find which of each block's hashed keys are duplicated in the corpus, and assign them buckets.

Each block pre-aggregates its keys and sends each distinct key once, to the shard that owns it. The
shard merges the counts and returns a *ticket* for every entry. The numbers of blocks and shards
both scale with the corpus, and nothing is collected or broadcast. An entry takes five bytes, and
all entries from one block to one shard are packed into one row.

With very many shards such a row would hold a single entry, and a hot key in a third of all
documents would send its shard a row from every block. In that case the entries are aggregated in
two stages, through *relays*. A relay serves sqrt(shards) blocks and a group of as many shards (a
``lot``), so it receives about one block's worth of entries. It sums their counts, forwards them,
and routes the tickets back. Rows stay full, an entry takes nine bytes in the first stage and eight
in the second, and the tickets are the same.

A ticket is 0 for a key that occurs once. Otherwise its high bits hold the key's *level*,
ceil(log2(count)), and its low bits hold a *bucket*, the hash of the first small block region in
which the key occurs. Equal keys get equal tickets, as do most adjacent keys of a repeated passage,
so partitioning by bucket co-locates all occurrences of a key and shuffles them in long runs.

Hash collisions can only overestimate counts. Candidates selected by ticket are verified by exact
comparison afterwards.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closebook.llm.arrays import (
    Ragged,
    splitmix64,
    lengths_to_offsets,
    is_run_start,
    iter_batch_slices,
    run_bounds,
)
from closebook.llm.blocks import TextBlock, BlockPartitioner
from closebook.llm.tasks import map_numbered_groups

BUCKET_BITS = 27

# Above this many shards, sparsely filled rows cost more than a second shuffle stage.
MAX_DIRECT_SHARDS = 1 << 15

_NUM_REGIONS = 256
_REQUEST_SCHEMA = "lot int, sender int, keys binary, repeats binary, regions binary"
_RESPONSE_SCHEMA = "sender int, lot int, tickets binary"


class KeyOccurrences(NamedTuple):
    """The hashes and byte ranges of key occurrences, in text order."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def extract_keys_batched(
    texts: Ragged, extract_keys: Callable[[Ragged], KeyOccurrences]
) -> KeyOccurrences:
    """Extract a block's keys in batches small enough to fit in the CPU cache."""
    parts = [
        KeyOccurrences(
            np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        )
    ]
    for batch_slice in iter_batch_slices(texts.offsets, 1 << 18):
        (hashes, starts, ends), offset = (
            extract_keys(texts.rows(batch_slice)),
            texts.offsets[batch_slice.start],
        )
        parts.append(KeyOccurrences(hashes, starts + offset, ends + offset))
    return KeyOccurrences(*map(np.concatenate, zip(*parts)))


class _UniqueIndex:
    """The sorted distinct values of an array, with mappings to and from its original positions."""

    def __init__(self, values: np.ndarray):
        self._order = np.argsort(values)
        sorted_values = values[self._order]
        self._firsts, self.counts = run_bounds(is_run_start(sorted_values))
        self.values = sorted_values[self._firsts]

    def reduce(self, ufunc: np.ufunc, per_position: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(per_position[self._order], self._firsts)

    def spread(self, per_value: np.ndarray) -> np.ndarray:
        per_position = np.empty(len(self._order), per_value.dtype)
        per_position[self._order] = np.repeat(per_value, self.counts)
        return per_position


def merge_exactly(keys: np.ndarray, counts: np.ndarray, places: np.ndarray) -> tuple:
    """Return the total count and first position of the key of each entry in a shard."""
    unique_keys = _UniqueIndex(keys)
    totals = unique_keys.reduce(np.add, counts)
    first_positions = unique_keys.reduce(np.minimum, places)
    return unique_keys.spread(totals), unique_keys.spread(first_positions)


def _encode_tickets(totals: np.ndarray, first_positions: np.ndarray) -> np.ndarray:
    tickets = np.zeros(len(totals), np.uint32)
    (repeated,) = (totals > 1).nonzero()
    levels = np.frexp(totals[repeated] - 1)[1].clip(max=31).astype(np.uint32)
    tickets[repeated] = (
        levels << BUCKET_BITS
        | splitmix64(first_positions[repeated]) >> 64 - BUCKET_BITS
    )
    return tickets


def _expand_tickets(entries: _UniqueIndex, responses: pa.Table) -> np.ndarray:
    tickets = Ragged.from_arrow(responses.sort_by("lot")["tickets"], np.uint32).values
    if len(tickets) != len(entries.values):
        raise RuntimeError("the documents changed between two passes over them")
    return entries.spread(tickets)


class _ShuffleStage(NamedTuple):
    """The row format of a shuffle with ``blocks`` blocks per sender and ``shards`` shards per group."""

    blocks: int
    shards: int

    def _types(self) -> dict[str, np.dtype]:
        limits = {
            "keys": self.shards << 32,
            "repeats": 1 << 32,
            "regions": self.blocks * _NUM_REGIONS,
        }
        return {name: np.min_scalar_type(limit - 1) for name, limit in limits.items()}

    def pack(
        self,
        sender: int,
        entries: np.ndarray,
        counts: np.ndarray,
        first_regions: np.ndarray,
    ) -> list:
        """Pack sorted entries into one row per shard group. Regions are relative to the sender."""
        group_ids = entries // (self.shards << 32)
        starts, sizes = run_bounds(is_run_start(group_ids))
        # Clipping is safe: a count that fills 32 bits is already at the maximum level.
        fields = (
            entries - group_ids * (self.shards << 32),
            counts.clip(max=1 << 32) - 1,
            first_regions,
        )
        typed = (
            field.astype(dtype) for field, dtype in zip(fields, self._types().values())
        )
        packed = (
            Ragged(field, lengths_to_offsets(sizes)).to_arrow() for field in typed
        )
        return [group_ids[starts], np.full(len(starts), sender), *packed]

    def unpack(self, rows: pa.Table) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return each row's keys, relative to its shard group, and flat counts and positions."""
        keys, repeats, regions = (
            Ragged.from_arrow(rows[c], t) for c, t in self._types().items()
        )
        senders = np.repeat(rows["sender"].to_numpy().astype(np.int64), keys.lengths)
        positions = senders * (self.blocks * _NUM_REGIONS) + regions.values
        return keys, repeats.values.astype(np.int64) + 1, positions


class KeyCounter(NamedTuple):
    """A distributed key counter, defined by a key extractor, text bytes per shard and merge function.

    Relays are used above ``direct_shards`` shards. This setting never affects the tickets.
    """

    keys_of: Callable[[Ragged], KeyOccurrences]
    bytes_per_shard: int
    merge: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple] = merge_exactly
    direct_shards: int = MAX_DIRECT_SHARDS

    def _ask_shards(
        self, requests: DataFrame, stage: _ShuffleStage, num_shards: int
    ) -> DataFrame:
        def merge_shard(_: int, rows: pa.Table) -> list:
            keys, counts, positions = stage.unpack(rows)
            tickets = Ragged(
                _encode_tickets(*self.merge(keys.values, counts, positions)),
                keys.offsets,
            )
            return [rows["sender"], rows["lot"], tickets.to_arrow()]

        return map_numbered_groups(
            [requests], "lot", num_shards, merge_shard, _RESPONSE_SCHEMA
        )

    def _ask_relays(
        self,
        requests: DataFrame,
        stage: _ShuffleStage,
        num_shards: int,
        num_blocks: int,
    ) -> DataFrame:
        group_size = stage.shards
        next_stage = _ShuffleStage(stage.shards, 1)
        num_groups = math.ceil(num_shards / group_size)
        num_relays = math.ceil(num_blocks / group_size) * num_groups

        def combine_requests(relay: int, rows: pa.Table) -> list:
            (sender, group_id), (keys, counts, positions) = divmod(
                relay, num_groups
            ), stage.unpack(rows)
            unique_keys = _UniqueIndex(keys.values)
            entries = unique_keys.values + np.uint64(group_id * group_size << 32)
            first_regions = unique_keys.reduce(np.minimum, positions) % (
                group_size * _NUM_REGIONS
            )
            return next_stage.pack(
                sender, entries, unique_keys.reduce(np.add, counts), first_regions
            )

        def route_responses(_: int, rows: pa.Table, responses: pa.Table) -> list:
            keys = stage.unpack(rows)[0]
            tickets = Ragged(
                _expand_tickets(_UniqueIndex(keys.values), responses), keys.offsets
            )
            return [rows["sender"], rows["lot"], tickets.to_arrow()]

        requests = requests.withColumn(
            "relay", expr(f"int(sender div {group_size} * {num_groups} + lot)")
        )
        merged = map_numbered_groups(
            [requests], "relay", num_relays, combine_requests, _REQUEST_SCHEMA
        )
        responses = self._ask_shards(merged, next_stage, num_shards)
        responses = responses.withColumn(
            "relay", expr(f"int(sender * {num_groups} + lot div {group_size})")
        )
        return map_numbered_groups(
            [requests, responses],
            "relay",
            num_relays,
            route_responses,
            _RESPONSE_SCHEMA,
        )

    def run(
        self, blocks: BlockPartitioner, process_block: Callable, schema: str
    ) -> DataFrame:
        """Count keys, then return the output of ``process_block(block, keys, tickets)`` per block."""
        num_shards = max(math.ceil(blocks.text_bytes / self.bytes_per_shard), 1)
        stage = _ShuffleStage(
            1, 1 if num_shards <= self.direct_shards else math.isqrt(num_shards - 1) + 1
        )

        def index_entries(keys: KeyOccurrences) -> _UniqueIndex:
            """Index keys as entries: the shard id in the high bits, the key in the low 32 bits."""
            return _UniqueIndex(
                (keys.hashes >> 32) * num_shards >> 32 << 32 | keys.hashes & 0xFFFFFFFF
            )

        def count_block_keys(block: TextBlock) -> list:
            keys = extract_keys_batched(block.texts, self.keys_of)
            regions = (
                keys.starts * _NUM_REGIONS // max(len(block.texts.values), 1)
            ).astype(np.uint8)
            entries = index_entries(keys)
            del keys
            first_regions = entries.reduce(np.minimum, regions)
            return stage.pack(
                block.number, entries.values, entries.counts, first_regions
            )

        def process_with_tickets(block: TextBlock, responses: pa.Table) -> list:
            keys = extract_keys_batched(block.texts, self.keys_of)
            return process_block(
                block, keys, _expand_tickets(index_entries(keys), responses)
            )

        requests = blocks.map(count_block_keys, _REQUEST_SCHEMA)
        if stage.shards == 1:
            responses = self._ask_shards(requests, stage, num_shards)
        else:
            responses = self._ask_relays(requests, stage, num_shards, blocks.count)
        return blocks.map(
            process_with_tickets, schema, responses.withColumnRenamed("sender", "block")
        )
