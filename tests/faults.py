"""Fault injection helpers that simulate job crashes and lost shuffle output."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from threading import Event
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from closebook.storage.register import CommitLog


@contextmanager
def stop_at_publish(number: int, published: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before the n-th commit, or just after it if ``published``."""
    original_publish = CommitLog.publish
    call_counter = count(1)

    def failing_publish(*args, **kwargs) -> None:
        call_number = next(call_counter)
        if call_number < number or (call_number == number and published):
            original_publish(*args, **kwargs)
        if call_number >= number:
            raise RuntimeError("stopped on purpose")

    with patch.object(CommitLog, "publish", failing_publish), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output.

    The interval grows exponentially, so a stage of any duration eventually completes.
    """
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        interval = 0.1
        while not stop_event.wait(interval):
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
            interval *= 1.1

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
