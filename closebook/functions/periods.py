"""Reporting periods: map run dates to time ranges, and timestamps to the runs that report them.

========  ===========================================================  ==================
Schedule  Period of a run date                                         Closes
========  ===========================================================  ==================
daily     17:00 the day before up to 17:00 on the run date             every day, 17:00
weekly    seven days from the latest Saturday strictly before it       Saturday, 00:00
monthly   the previous calendar month                                  the 1st, 00:00
========  ===========================================================  ==================

Several run dates can map to the same period. The date on which the period closes is its *due date*
and serves as the canonical run date. A weekly run on any day but Saturday therefore reports a week
that is still open.

A ``schedule`` argument is either a schedule name or a column of names evaluated per row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    date_add,
    date_sub,
    datediff,
    expr,
    greatest,
    inline,
    last_day,
    lit,
    month,
    next_day,
    sequence,
    struct,
    transform,
    trunc,
    when,
    year,
)

from closebook.functions.columns import to_column

SCHEDULES = DAILY, WEEKLY, MONTHLY = ("daily", "weekly", "monthly")
DAILY_CLOSE_HOUR = 17

Schedule = str | Column


def _apply_schedule_rule(schedule: Schedule, **rules: Callable[[], Column]) -> Column:
    """Dispatch on the schedule. Given a schedule name, only the matching expression is built."""
    if isinstance(schedule, Column):
        return coalesce(
            *(when(schedule == name, rule()) for name, rule in rules.items())
        )
    if schedule not in rules:
        raise ValueError(
            f"unknown schedule {schedule!r}; choose from {', '.join(SCHEDULES)}"
        )
    return rules[schedule]()


def _hours_interval(hours: int) -> Column:
    return expr(f"INTERVAL {hours} HOURS")


def due_date(schedule: Schedule, run_date: Column | str) -> Column:
    """Return the date on which the period of ``run_date`` closes."""
    return _apply_schedule_rule(
        schedule,
        daily=lambda: to_column(run_date),
        weekly=lambda: next_day(date_sub(run_date, 1), "SAT"),
        monthly=lambda: trunc(run_date, "month"),
    )


def shift_run_date(
    schedule: Schedule, due: Column | str, periods: int | Column
) -> Column:
    """Shift a due date forward by a number of periods, or backward if negative."""
    return _apply_schedule_rule(
        schedule,
        daily=lambda: date_add(due, periods),
        weekly=lambda: date_add(due, periods * 7),
        monthly=lambda: add_months(due, periods),
    )


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def run_dates(schedule: Schedule, start: Column | str, end: Column | str) -> Column:
    """Return an array of due dates from the due date ``start`` through ``end``, or null if none."""
    num_periods = _apply_schedule_rule(
        schedule,
        daily=lambda: datediff(end, start),
        weekly=lambda: (datediff(end, start) / 7).cast("int"),
        monthly=lambda: calendar_months_between(start, end),
    )
    dates = transform(
        sequence(lit(0), num_periods), lambda n: shift_run_date(schedule, start, n)
    )
    return when(to_column(start) <= to_column(end), dates)


def closing_time(schedule: Schedule, due: Column | str) -> Column:
    """Return the wall-clock time at which the period with the given due date closes."""
    midnight = to_column(due).cast("timestamp_ntz")
    return _apply_schedule_rule(
        schedule,
        daily=lambda: midnight + _hours_interval(DAILY_CLOSE_HOUR),
        weekly=lambda: midnight,
        monthly=lambda: midnight,
    )


def period(schedule: Schedule, run_date: Column | str) -> Column:
    """Return a run date's period as a struct of ``start_time``, ``end_time`` and ``end_exclusive``.

    ``end_time`` is the period's last whole second, shown in templates and notifications. Filter on
    ``end_exclusive`` instead, or rows within that last second will be missed by both adjacent runs.
    """
    due = due_date(schedule, run_date)
    close_time = closing_time(schedule, due)
    return struct(
        closing_time(schedule, shift_run_date(schedule, due, -1)).alias("start_time"),
        (close_time - expr("INTERVAL 1 SECOND")).alias("end_time"),
        close_time.alias("end_exclusive"),
    )


def reporting_run_date(schedule: Schedule, time: Column | str) -> Column:
    """Return the due date of the first period that closes strictly after a wall-clock time."""
    day = to_column(time).cast("date")
    return _apply_schedule_rule(
        schedule,
        daily=lambda: (to_column(time) + _hours_interval(24 - DAILY_CLOSE_HOUR)).cast(
            "date"
        ),
        weekly=lambda: next_day(day, "SAT"),
        monthly=lambda: date_add(last_day(day), 1),
    )


def explode_reporting_runs(
    time: Column | str, schedules: Sequence[str] = SCHEDULES
) -> Column:
    """Explode a time into one row per schedule, with its ``schedule_type`` and ``run_date``."""
    runs = (
        struct(
            lit(name).alias("schedule_type"),
            reporting_run_date(name, time).alias("run_date"),
        )
        for name in schedules
    )
    return inline(array(*runs))


def latest_cutoff(time: Column | str) -> Column:
    """Return the latest 00:00 or 17:00 cutoff at or before a time.

    Times with the same cutoff belong to the same run under every schedule, so rows can be
    pre-aggregated by cutoff before they are exploded by schedule.
    """
    day_start = closing_time(DAILY, date_sub(reporting_run_date(DAILY, time), 1))
    return greatest(day_start, to_column(time).cast("date").cast("timestamp_ntz"))
