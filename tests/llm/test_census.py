"""Test that tickets encode key frequency and are identical with or without relay aggregation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from closebook.llm import count_min
from closebook.llm.blocks import BlockPartitioner
from closebook.llm.census import BUCKET_BITS, KeyCounter, merge_exactly
from closebook.llm.jaccard import SimilarityConfig
from tests.llm.corpus import ODD_TEXTS, create_df, random_text, row_counter

BYTES_PER_PART = 2000


@pytest.fixture(scope="module")
def blocks(spark) -> BlockPartitioner:
    """Build about sixty blocks. A third of the documents share a passage, and some are duplicates."""
    rng = random.Random(4)
    passage = random_text(rng, 30)
    texts = [f"{random_text(rng, 40)} {passage * (n % 3 == 0)}" for n in range(200)]
    return BlockPartitioner(
        create_df(spark, list(enumerate(texts + texts[:20] + ODD_TEXTS))),
        BYTES_PER_PART,
    )


def run_census(blocks: BlockPartitioner, **options) -> Counter:
    key_counter = KeyCounter(SimilarityConfig().hashed, BYTES_PER_PART, **options)
    schema = "hash long, ticket long"
    return row_counter(
        key_counter.run(
            blocks, lambda _, keys, tickets: [keys.hashes.view("i8"), tickets], schema
        )
    )


@pytest.mark.parametrize("merge", [merge_exactly, count_min.merge_and_estimate])
def test_relayed_tickets_match_direct_and_encode_log2_counts(blocks, merge):
    relayed = run_census(blocks, merge=merge, direct_shards=1)
    assert relayed == run_census(blocks, merge=merge)
    assert len({key for key, _ in relayed}) == len(relayed)
    assert all(
        ticket >> BUCKET_BITS == (n - 1).bit_length()
        for (_, ticket), n in relayed.items()
    )


def test_relays_bound_shard_fan_in_for_hot_keys(blocks, monkeypatch):
    original_ask_shards = KeyCounter._ask_shards
    max_fan_ins = []

    def spy_ask_shards(key_counter, requests_df, *args):
        max_fan_ins.append(
            requests_df.groupBy("lot").count().agg(F.max("count")).first()[0]
        )
        return original_ask_shards(key_counter, requests_df, *args)

    monkeypatch.setattr(KeyCounter, "_ask_shards", spy_ask_shards)
    for limit in (1000, 1):
        key_counter = KeyCounter(
            SimilarityConfig().hashed, BYTES_PER_PART, direct_shards=limit
        )
        key_counter.run(blocks, lambda *_: [[]], "nothing int")
    direct_fan_in, relayed_fan_in = max_fan_ins
    assert direct_fan_in > blocks.count / 2
    assert relayed_fan_in < 1.5 * blocks.count**0.5
