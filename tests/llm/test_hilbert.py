"""Test Hilbert sharding: curve indexing, shard balance and shard pruning."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import array

from closebook.llm import queries
from closebook.llm.hilbert import (
    assign_shards,
    read_shards,
    compute_shard_bounds,
    with_curve_index,
    write_shards,
)
from tests.llm.corpus import create_df, row_counter, with_conflicting_columns


def assert_even_and_gapless(rows: list, num_shards: int) -> None:
    sizes = Counter(row.shard for row in rows)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.mark.parametrize(("axes", "bits"), [("x", 3), ("xy", 4), ("xyz", 3)])
def test_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    grid = list(product(range(1 << bits), repeat=len(axes)))
    cells_df = create_df(spark, grid, ", ".join(f"{axis} int" for axis in axes))
    indexed_df = with_curve_index(cells_df.select("*", array(*axes)), axes, bits)
    path = sorted(indexed_df.collect(), key=lambda row: row.curve)
    assert [row.curve for row in path] == list(range(len(grid)))
    assert all(math.dist(a[0], b[0]) == 1 for a, b in pairwise(path))


def reference_hilbert_index(x: int, y: int, half_size: int) -> int:
    """Compute the Hilbert index recursively over four quadrants, mirroring the first and last."""
    if not half_size:
        return 0
    quadrant = [(0, 0), (0, 1), (1, 1), (1, 0)].index((x // half_size, y // half_size))
    x, y = x % half_size, y % half_size
    local_coords = {0: (y, x), 3: (half_size - 1 - y, half_size - 1 - x)}.get(
        quadrant, (x, y)
    )
    return quadrant * half_size * half_size + reference_hilbert_index(
        *local_coords, half_size // 2
    )


def test_cells_curve_and_slots_match_reference(spark):
    def quantile_bucket(value, values: list) -> int:
        """Return the quantile bucket (0-15) that contains the value's midrank, or 0 for null."""
        if value is None:
            return 0
        num_below = sum(other is None or other < value for other in values)
        return int((num_below + values.count(value) / 2) * 16 // len(values))

    rng = random.Random(10)
    xs = [rng.choice([None, 5, 5, *rng.sample(range(99), 6)]) for _ in range(500)]
    ys = [rng.choice([None, "", *"abcdefghijklmnopqrstuvwxyzé"]) for _ in range(500)]
    curve_order = sorted(
        (
            reference_hilbert_index(
                quantile_bucket(xs[n], xs), quantile_bucket(ys[n], ys), 8
            ),
            n,
        )
        for n in range(500)
    )
    shard_ids = [rank * 7 // 500 for rank in range(500)]
    expected = [
        (*curve_order[rank], shard, rank - shard_ids.index(shard))
        for rank, shard in enumerate(shard_ids)
    ]

    input_df = create_df(
        spark, list(zip(range(500), xs, ys)), "doc_id long, x int, y string"
    )
    result_df = assign_shards(input_df, ["x", "y"], 7, bits=4).select(
        "curve", "doc_id", "shard", "slot"
    )
    assert sorted(result_df.collect()) == expected


def test_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(9)
    rows = [
        (n, rng.expovariate(1), f"site{rng.randrange(500):03}") for n in range(3000)
    ]
    sharded_df = assign_shards(
        create_df(spark, rows, "doc_id long, x double, y string"), ["x", "y"], 64
    )
    path = str(tmp_path / "shards")
    write_shards(sharded_df, path, ["x", "y"])
    stored_df = spark.read.parquet(path)

    sorted_rows = sorted(stored_df.collect(), key=lambda row: (row.shard, row.slot))
    assert_even_and_gapless(sorted_rows, 64)
    assert sorted_rows == sorted(sorted_rows, key=lambda row: (row.curve, row.doc_id))
    shard_bounds = compute_shard_bounds(sharded_df, ["x", "y"]).collect()
    assert sum(bounds.low.x <= 1.0 <= bounds.high.x for bounds in shard_bounds) <= 20
    assert (
        sum(bounds.low.y <= "site100" <= bounds.high.y for bounds in shard_bounds) <= 20
    )

    result_df = read_shards(spark, path, {"x": (0.5, 1.0), "y": (None, "site100")})
    expected = [row for row in rows if 0.5 <= row[1] <= 1.0 and row[2] <= "site100"]
    assert row_counter(result_df.select("doc_id", "x", "y")) == row_counter(expected)
    assert 0 < len({file.split("/")[-2] for file in result_df.inputFiles()}) <= 12


def test_range_reads_keep_duplicates_and_exclude_nulls(spark, tmp_path):
    rows = [
        (1, 5.0, 0, 0),
        (1, 5.0, 0, 1),
        (2, None, 0, 2),
        (2, None, 1, 0),
        (3, math.inf, 2, 0),
    ]
    path = str(tmp_path / "shards")
    write_shards(
        create_df(spark, rows, "low long, `a.b` double, shard int, slot long"),
        path,
        ["a.b"],
    )

    def read_rows(ranges: dict) -> Counter:
        return row_counter(
            read_shards(spark, path, ranges).select("low", "`a.b`", "shard", "slot")
        )

    assert read_rows({}) == row_counter(rows)
    assert read_rows({"a.b": (5, 5)}) == row_counter(rows[:2])
    assert read_rows({"a.b": (None, None)}) == row_counter([*rows[:2], rows[4]])
    assert read_rows({"a.b": (6, 7)}) == row_counter([])


@pytest.mark.parametrize("shards", [7, 200])
def test_nulls_ties_and_duplicates_are_distributed_evenly(spark, shards):
    rows = [(1, "hot", 5.0, None)] * 60 + [
        (None, None, None, None),
        (2, "", math.inf, None),
    ] * 9
    input_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, a string, b double, c date")
    )
    sharded_rows = assign_shards(input_df, ["a", "b", "c"], shards).collect()
    assert_even_and_gapless(sharded_rows, shards)
    assert row_counter([(*row[:4], row["row"]) for row in sharded_rows]) == row_counter(
        [(*r, "row") for r in rows]
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharded_df = assign_shards(create_df(spark, []), ["text"], 3)
    path = str(tmp_path / "shards")
    assert sharded_df.collect() == []
    write_shards(sharded_df, path, ["text"])
    stored_df = read_shards(spark, path, {"text": ("a", "b")})
    assert (
        sorted(stored_df.dtypes) == sorted(sharded_df.dtypes)
        and stored_df.collect() == []
    )


def test_hilbert_shards_query_returns_metadata_for_every_document(spark, tmp_path):
    rows = [(n, "é" * n if n else None, None, f"s{n % 3}") for n in range(90)]
    docs = create_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sharded_rows = sorted(queries.hilbert_shards(spark, str(tmp_path)).collect())
    assert_even_and_gapless(sharded_rows, 40)
    assert [(*row[:4], row.grown_shard) for row in sharded_rows] == [
        (n, 2 * n + 16, zlib.crc32("é".encode() * n), "rows", None) for n in range(90)
    ]
