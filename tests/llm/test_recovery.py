"""The operators give the same rows when stages have to be computed again."""

from collections import Counter

from closebook.llm import queries
from closebook.llm.conversations import repair_conversations
from closebook.session import map_concurrently
from tests.faults import losing_shuffles
from tests.llm.corpus import row_counter


def repairs_in_segments(spark, data_dir: str):
    turns = queries.read_table(spark, data_dir, "conversations")
    return repair_conversations(turns, segment_bytes=4000, fan_in=2).report()


SHUFFLE_QUERIES = [
    queries.near_duplicate_groups,
    queries.repeated_words,
    queries.repeated_bytes,
    queries.hilbert_shards,
    queries.packed_tokens,
    queries.benchmark_overlaps,
    queries.predicted_languages,
    queries.nearest_vectors,
    queries.quality_verdicts,
    repairs_in_segments,
]


def test_lost_shuffle_output_changes_no_result(spark, sample_dir):
    def rows_of(job) -> Counter:
        return row_counter(job(spark, sample_dir))

    expected = map_concurrently(spark, rows_of, SHUFFLE_QUERIES)
    with losing_shuffles(spark):
        found = map_concurrently(spark, rows_of, SHUFFLE_QUERIES)
    assert all(expected)
    assert [
        job.__name__ for job, a, b in zip(SHUFFLE_QUERIES, found, expected) if a != b
    ] == []
