"""Test that storage paths are validated for tasks and that computed columns are evaluated once."""

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, raise_error

from closebook.llm.derivatives import write_derivatives
from closebook.llm.tasks import with_computed_columns
from closebook.llm.token_files import read_token_files
from closebook.llm.warc import read_warc, write_warc
from tests.llm.corpus import create_df


def test_unsupported_storage_is_rejected_before_any_job_runs(spark):
    failing_df = spark.range(1).select(
        raise_error("a job has run").cast("binary").alias("record")
    )
    calls = {read_warc: spark, read_token_files: spark}
    calls |= {write_warc: failing_df, write_derivatives: failing_df}
    for func, first_arg in calls.items():
        with pytest.raises(ValueError, match="tasks cannot open"):
            func(first_arg, "http://example.com/crawl")


def test_filter_on_computed_columns_does_not_recompute_them(spark):
    def compute_lengths(texts) -> list:
        rows_processed.add(len(texts))
        return [pc.utf8_length(texts), pc.binary_length(texts)]

    rows_processed = spark.sparkContext.accumulator(0)
    docs = create_df(spark, [(1, "é"), (2, "three")])
    result_df = with_computed_columns(
        docs, col("text"), compute_lengths, "chars int, bytes int", before_filters=True
    )
    assert result_df.filter("chars < bytes").collect() == [(1, "é", 1, 2)]
    assert rows_processed.value == 2
