"""Report run operators: filter by period, assign rows to runs, build calendars and count rows."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    row_number,
    sequence,
    trunc,
    when,
    year,
)

from closebook.functions import periods
from closebook.functions.clock import (
    add_microseconds,
    seconds_between,
    timestamp_ntz_lit,
)

RUN_COLUMNS = ["schedule_type", "run_date"]

# Maximum number of time ranges pushed down to a scan.
_MAX_SPANS = 64


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def filter_period(
    df: DataFrame, time_col: str, schedule: str, run_date: date, closed: bool = False
) -> DataFrame:
    """Filter rows to a run's period. Both bounds are pushed down to the scan as constants.

    With ``closed``, the period ends at its last whole second, like ``BETWEEN`` in a template,
    which drops rows with a fractional timestamp in that second.
    """
    bounds = periods.period(schedule, lit(run_date))
    event_time = col(time_col)
    before_end = (
        event_time <= bounds["end_time"]
        if closed
        else event_time < bounds["end_exclusive"]
    )
    return df.filter((event_time >= bounds["start_time"]) & before_end)


def _due_on_or_after(schedule: str, day: date) -> Column:
    """Return the first due date on or after ``day``."""
    return periods.reporting_run_date(
        schedule, timestamp_ntz_lit(day) - expr("INTERVAL 1 SECOND")
    )


def _due_on_or_before(schedule: str, day: date) -> Column:
    """Return the last due date on or before ``day``."""
    next_run_date = periods.reporting_run_date(
        schedule, timestamp_ntz_lit(day) + expr("INTERVAL 23 HOURS")
    )
    return periods.shift_run_date(schedule, next_run_date, -1)


def in_runs(
    time_col: str, schedules: Sequence[str], first_run: date, last_run: date
) -> Column:
    """Test whether a timestamp is in any schedule's runs from ``first_run`` through ``last_run``.

    A predicate on the stored time column is pushed down; one on a derived run date would not be.
    """
    predicates = (
        (
            col(time_col)
            >= periods.period(schedule, _due_on_or_after(schedule, first_run))[
                "start_time"
            ]
        )
        & (
            col(time_col)
            < periods.closing_time(schedule, _due_on_or_before(schedule, last_run))
        )
        for schedule in schedules
    )
    return reduce(lambda a, b: a | b, predicates)


def covering_spans(runs: DataFrame) -> list[tuple[Column, Column]]:
    """Return sorted wall-clock time ranges, as constants, that cover the periods of all the runs.

    If there are too many periods, they are merged by month, then by year, then into one range.
    """
    epoch = timestamp_ntz_lit(date(1970, 1, 1))
    bounds = periods.period(col("schedule_type"), "run_date")
    start, end = (
        seconds_between(epoch, bounds[name]) for name in ("start_time", "end_exclusive")
    )
    for group_cols in (
        RUN_COLUMNS,
        [trunc("run_date", "month")],
        [year("run_date")],
        [],
    ):
        range_rows = (
            runs.groupBy(*group_cols).agg(F.min(start), F.max(end)).take(_MAX_SPANS + 1)
        )
        if len(range_rows) <= _MAX_SPANS:
            break
    spans: list[list[int]] = []
    for span_start, span_end in sorted(row[-2:] for row in range_rows):
        if spans and span_start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], span_end)
        else:
            spans.append([span_start, span_end])
    return [
        tuple(add_microseconds(epoch, lit(s * 10**6)) for s in span) for span in spans
    ]


def in_spans(time_col: str, spans: Sequence[tuple[Column, Column]]) -> Column:
    """Test whether a timestamp is in any of the time ranges. Supports predicate pushdown."""
    predicates = (
        (col(time_col) >= start) & (col(time_col) < end) for start, end in spans
    )
    return reduce(lambda a, b: a | b, predicates, lit(False))


def filter_to_run_days(df: DataFrame, time_col: str, runs: DataFrame) -> DataFrame:
    """Keep rows on days that overlap the runs' periods. Only the distinct days are broadcast."""
    bounds = periods.period(col("schedule_type"), "run_date")
    first_day, last_day = (
        bounds[name].cast("date") for name in ("start_time", "end_time")
    )
    days = runs.select(explode(sequence(first_day, last_day)).alias("_day")).distinct()
    return df.join(
        broadcast(days), col(time_col).cast("date") == col("_day"), "left_semi"
    )


def assign_runs(
    df: DataFrame,
    time_col: str,
    schedules: Sequence[str] = periods.SCHEDULES,
    between: tuple[date, date] | None = None,
) -> DataFrame:
    """Add ``schedule_type`` and ``run_date``, one row per schedule. Null timestamps are dropped.

    Backfilling any number of runs takes one scan and no join. ``between`` keeps only the runs due
    in an inclusive date range.
    """
    predicate = (
        col(time_col).isNotNull()
        if between is None
        else in_runs(time_col, schedules, *between)
    )
    assigned_df = df.filter(predicate).select(
        periods.explode_reporting_runs(time_col, schedules), "*"
    )
    return (
        assigned_df
        if between is None
        else assigned_df.filter(col("run_date").between(*between))
    )


def run_calendar(
    spark: SparkSession, schedules: Sequence[str], first_run: date, last_run: date
) -> DataFrame:
    """Return ``schedule_type`` and ``run_date`` for each run due in an inclusive date range."""

    def build_calendar(schedule: str) -> DataFrame:
        dates = periods.run_dates(
            schedule, _due_on_or_after(schedule, first_run), lit(last_run)
        )
        return spark.range(1, numPartitions=1).select(
            lit(schedule).alias("schedule_type"), explode(dates).alias("run_date")
        )

    return union_all(*map(build_calendar, schedules))


def count_rows_per_run(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each run's ``record_count`` to ``runs``; 0 for an empty run."""
    counts = df.groupBy(RUN_COLUMNS).agg(count("*").alias("record_count"))
    return runs.join(counts, RUN_COLUMNS, "left").fillna({"record_count": 0})


def fill_missing_runs(
    totals: DataFrame,
    schedule: str,
    keys: Sequence[str] = (),
    since: Column | None = None,
) -> DataFrame:
    """Fill gaps in each key's runs, from its first run (or ``since``) to the last run of any key.

    ``totals`` must be aggregated to one row per key and ``run_date``, so that its size depends on
    the calendar rather than on data volume. The added rows have null in all other columns.
    """
    window = Window.partitionBy(*keys).orderBy("run_date")
    fill_start = run_date = col("run_date")
    if since is not None:
        fill_start = when(row_number().over(window) == 1, since).otherwise(run_date)
    max_run_date = F.max(run_date).over(Window.partitionBy())
    fill_end = coalesce(date_sub(lead(run_date).over(window), 1), max_run_date)
    value_cols = totals.drop("run_date", *keys).columns
    return (
        totals.withColumns({"_start": fill_start, "_until": fill_end})
        .withColumn("_filled", explode(periods.run_dates(schedule, "_start", "_until")))
        .select(
            *keys,
            col("_filled").alias("run_date"),
            *(
                when(col("_filled") == run_date, col(name)).alias(name)
                for name in value_cols
            ),
        )
    )


def cumulative_window(*keys: str) -> WindowSpec:
    """Return a window over each key's runs up to and including the current one.

    Use it only on data aggregated to one row per key and run. Each window partition is then
    bounded by the number of runs, regardless of the number of source rows.
    """
    window = Window.partitionBy(*keys).orderBy("run_date")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
