"""Test that skew-safe operators match naive implementations and spread hot keys across partitions."""

import random
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from closebook.operators import chains, ordered
from closebook.operators.joins import join_lookup
from closebook.operators.skew import find_hot_keys
from closebook.operators.spans import merge_spans
from closebook.session import create_local_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: 50% of rows have key 7, 20% a null key, and most values are null."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 7).when(row_id % 5 > 1, row_id % 997)
    return spark.range(20_000).select(
        row_id, key.alias("key"), when(row_id % 4001 < 2, row_id).alias("value")
    )


def largest_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_find_hot_keys_returns_keys_with_row_fractions(lopsided):
    assert dict(find_hot_keys(lopsided, ["key"]).collect()) == pytest.approx(
        {7: 0.5, None: 0.2}, 0.1
    )
    assert find_hot_keys(lopsided, ["id"]) is None


@pytest.mark.parametrize(
    "keys, probed", [(["key"], False), ([], False), (["key"], True), (["id"], True)]
)
def test_scan_groups_matches_window_functions(lopsided, keys, probed):
    scan_fn = (
        partial(ordered.scan_groups, source=lopsided)
        if probed
        else ordered.scan_large_groups
    )
    result_df = scan_fn(
        lopsided,
        keys,
        ["id"],
        a=ordered.sum_before("value"),
        b=ordered.sum_after("value"),
        c=ordered.last_before("value"),
        d=ordered.first_after("value"),
    )
    preceding, following = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("id"), desc("id"))
    )
    expected_df = lopsided.select(
        "*",
        *(
            coalesce(F.sum("value").over(window), lit(0))
            for window in (preceding, following)
        ),
        *(
            F.last("value", ignorenulls=True).over(window)
            for window in (preceding, following)
        ),
    )
    assert sorted(result_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize("probed", [False, True])
def test_scan_groups_splits_hot_key_across_partitions(settings, lopsided, probed):
    settings({"spark.sql.shuffle.partitions": "32"})
    scan_fn = (
        partial(ordered.scan_groups, source=lopsided)
        if probed
        else ordered.scan_large_groups
    )
    result_df = scan_fn(lopsided, ["key"], ["id"], n=ordered.sum_before(lit(1)))
    assert largest_partition_share(result_df.filter("n >= 0")) < 0.2


@pytest.mark.parametrize("scanned", [False, True])
def test_slices_stay_small_when_input_size_is_underestimated(
    spark, settings, monkeypatch, scanned
):
    settings({"spark.sql.shuffle.partitions": "1"})
    materialized_dfs = []
    original_materialize = ordered.materialize
    monkeypatch.setattr(
        ordered,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    input_df = spark.range(1100).selectExpr(
        "explode(sequence(1000 * id + 1, 1000 * id + 1000)) n"
    )
    if scanned:
        running_count_df = ordered.scan_large_groups(
            input_df, [], ["n"], before=ordered.sum_before(lit(1))
        )
        numbered_df = running_count_df.withColumn("row_no", col("before") + 1)
    else:
        numbered_df = ordered.number_rows(input_df, order=["n"])

    assert numbered_df.filter("row_no = n").count() == 1_100_000
    assert (
        max(
            size for _, size in materialized_dfs[-1].groupBy("_slice").count().collect()
        )
        < 550_000
    )


def test_number_rows_matches_row_number_window(lopsided):
    expected_df = lopsided.select(
        "*", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    numbered_df = ordered.number_rows(lopsided, ["key"], ["id"])
    assert sorted(numbered_df.collect()) == sorted(expected_df.collect())


def test_number_rows_preserves_input_order(spark):
    numbered_df = ordered.number_rows(spark.range(1000).orderBy(desc("id")))
    assert sorted(numbered_df.collect()) == [(n, 1000 - n) for n in range(1000)]


def test_join_lookup_matches_left_join_and_spreads_hot_and_null_keys(
    spark, settings, lopsided
):
    settings({"spark.sql.shuffle.partitions": "32"})
    lookup_df = spark.range(500).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    result_df = join_lookup(lopsided, lookup_df, "key", "id")
    expected_df = lopsided.join(lookup_df, "key", "left")
    assert result_df.orderBy("id").collect() == expected_df.orderBy("id").collect()
    assert largest_partition_share(result_df) < 0.1


def traverse_chain(links: dict, start: int) -> tuple:
    path = [start]
    while links[path[-1]] in links:
        target = links[path[-1]]
        if target in path:
            return start, min(path[path.index(target) :]), True, None, None
        path.append(target)
    return start, path[-1], False, len(path), sum(path)


def build_chain_with_cycle(tail: list[int], cycle: list[int]) -> dict:
    return dict(zip(tail + cycle, (tail + cycle + cycle)[1:]))


@pytest.mark.parametrize(
    "links",
    [
        {n: random.Random(n).choice([None, *range(320)]) for n in range(300)},
        build_chain_with_cycle(list(range(70)), list(range(140, 100, -1))),
        build_chain_with_cycle([], random.Random(1).sample(range(64), 64)),
        {1: 1, 2: None, 3: 99},
    ],
    ids=["random", "low tail into a long loop", "one loop", "single rows"],
)
def test_resolve_chain_roots_matches_sequential_traversal(spark, links):
    rows = [(key, link, key) for key, link in links.items()]
    links_df = create_local_df(spark, rows, "key bigint, link bigint, weight bigint")
    roots_df = chains.resolve_chain_roots(links_df, "key", "link", ["weight"])
    assert sorted(roots_df.collect()) == [
        traverse_chain(links, start) for start in sorted(links)
    ]


def test_resolve_chain_roots_converges_in_logarithmic_iterations(spark, monkeypatch):
    iterations = []
    original_materialize = chains.materialize
    monkeypatch.setattr(
        chains,
        "materialize",
        lambda df: iterations.append(1) or original_materialize(df),
    )
    chain_df = spark.range(250).withColumn("link", col("id") - 1)
    roots_df = chains.resolve_chain_roots(chain_df, "id", "link")
    assert roots_df.filter("root = 0 AND length = id + 1").count() == 250
    assert len(iterations) == 8


def test_merge_spans_matches_brute_force_day_coverage(spark):
    rng = random.Random(0)
    base_date = date(2024, 1, 1)
    starts = [(rng.randrange(5), rng.randrange(200)) for _ in range(150)]
    spans = [(key, start, start + rng.randint(1, 9)) for key, start in starts]
    covered_days = {
        (key, day) for key, start, end in spans for day in range(start, end)
    }
    first_days = sorted(
        (key, day) for key, day in covered_days if (key, day - 1) not in covered_days
    )
    last_days = sorted(
        (key, day) for key, day in covered_days if (key, day + 1) not in covered_days
    )

    def to_date_span(key, start, end):
        return key, base_date + timedelta(start), base_date + timedelta(end)

    spans_df = create_local_df(
        spark,
        [to_date_span(*span) for span in spans],
        "key int, since date, until date",
    )
    merged_df = merge_spans(spans_df, ["key"], "since", "until")
    assert sorted(merged_df.collect()) == [
        to_date_span(*first, last[1] + 1) for first, last in zip(first_days, last_days)
    ]
