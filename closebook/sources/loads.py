"""Load a source incrementally, starting each load from the target's high-water mark.

This assumes ``loaded_at`` is the time a row first became visible. Duplicates of a row share the
same value, so they always fall in the same load.
"""

from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from closebook.storage.tables import Table

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class Load(NamedTuple):
    """A numbered ``loaded_at`` range in epoch microseconds. The first load has no lower bound."""

    number: int
    start: int | None
    end: int | None

    @classmethod
    def next_for(
        cls, target: Table, source: DataFrame, cutoff: datetime | None
    ) -> "Load | None":
        """Return the next load, up to ``cutoff`` or through the latest row, or None if empty."""
        if cutoff is None:
            end = source.agg(unix_micros(F.max("loaded_at")) + 1).first()[0]
        else:
            end = (cutoff - _EPOCH) // timedelta(microseconds=1)
        start = target.mark("loaded_before")
        if start is not None and (end is None or end <= start):
            return None
        return cls(target.mark("load_no", 0) + 1, start, end)

    @property
    def marks(self) -> dict:
        """The checkpoint values to commit with this load's rows, from which the next load resumes."""
        return {"load_no": self.number, "loaded_before": self.end}

    def known(self, source: DataFrame) -> DataFrame:
        """Return the rows from this load and all earlier loads."""
        return source.filter(
            col("loaded_at") < timestamp_micros(lit(self.end).cast("bigint"))
        )

    def new(self, source: DataFrame) -> DataFrame:
        """Return only the rows from this load."""
        if self.start is None:
            return self.known(source)
        return self.known(source).filter(
            col("loaded_at") >= timestamp_micros(lit(self.start))
        )
