"""Test the time and reporting period rules against known dates and brute-force calendar checks."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, date_add, lit

from closebook.functions import clock, labels
from closebook.functions.periods import (
    SCHEDULES,
    due_date,
    latest_cutoff,
    period,
    reporting_run_date,
)
from closebook.operators.runs import assign_runs, filter_period, run_calendar
from closebook.session import create_local_df
from closebook.sources.templates import get_run_period
from tests.tables import BAD_RUN_DATES

at = datetime.fromisoformat

IS_DUE = {
    "daily": lambda day: True,
    "weekly": lambda day: day.isoweekday() == 6,
    "monthly": lambda day: day.day == 1,
}


def evaluate_expression(spark, expression, value, data_type):
    return (
        create_local_df(spark, [(value,)], f"v {data_type}")
        .select(expression)
        .first()[0]
    )


@pytest.mark.parametrize(
    "schedule, run_date, start, end",
    [
        ("daily", "2024-01-01", "2023-12-31 17:00", "2024-01-01 16:59:59"),
        ("daily", "2024-03-10", "2024-03-09 17:00", "2024-03-10 16:59:59"),
        ("weekly", "2024-01-12", "2024-01-06", "2024-01-12 23:59:59"),
        ("weekly", "2024-01-13", "2024-01-06", "2024-01-12 23:59:59"),
        ("weekly", "2024-01-14", "2024-01-13", "2024-01-19 23:59:59"),
        ("weekly", "2024-12-31", "2024-12-28", "2025-01-03 23:59:59"),
        ("monthly", "2024-01-17", "2023-12-01", "2023-12-31 23:59:59"),
        ("monthly", "2024-03-01", "2024-02-01", "2024-02-29 23:59:59"),
        ("monthly", "2024-03-31", "2024-02-01", "2024-02-29 23:59:59"),
    ],
)
def test_get_run_period_returns_expected_bounds(spark, schedule, run_date, start, end):
    assert get_run_period(spark, schedule, at(run_date).date()) == (at(start), at(end))


@pytest.mark.parametrize("schedule", SCHEDULES)
def test_periods_have_no_gaps_or_overlaps_over_thirty_years(spark, schedule):
    day = date_add(lit(date(1999, 1, 1)), col("id").cast("int"))
    bounds = period(schedule, day)
    due_on = due_date(schedule, day)
    microsecond = timedelta(microseconds=1)
    start = bounds["start_time"]
    end = bounds["end_exclusive"]
    invariants_hold = (
        (reporting_run_date(schedule, start - microsecond) == start.cast("date"))
        & (reporting_run_date(schedule, start) == due_on)
        & (reporting_run_date(schedule, end - microsecond) == due_on)
        & (reporting_run_date(schedule, latest_cutoff(end - microsecond)) == due_on)
        & (period(schedule, reporting_run_date(schedule, end))["start_time"] == end)
        & (period(lit(schedule), day) == bounds)
    )
    assert spark.range(11_000).filter(invariants_hold).count() == 11_000


def test_unknown_schedule_raises_value_error(spark):
    with pytest.raises(ValueError, match="unknown schedule 'hourly'"):
        period("hourly", "run_date")


@pytest.mark.parametrize(
    "first, last", [("2024-06-01", "2024-08-31"), ("2024-06-02", "2024-06-07")]
)
def test_run_calendar_lists_due_dates(spark, first, last):
    first, last = at(first).date(), at(last).date()
    days = [first + timedelta(n) for n in range((last - first).days + 1)]
    expected = [
        (schedule, day)
        for schedule in SCHEDULES
        for day in days
        if IS_DUE[schedule](day)
    ]
    assert sorted(run_calendar(spark, SCHEDULES, first, last).collect()) == sorted(
        expected
    )


def test_period_filters_handle_cutoff_boundaries(spark):
    times = [
        "14 16:59:59",
        "14 17:00:00",
        "15 16:59:59",
        "15 16:59:59.5",
        "15 17:00:00",
    ]
    rows = [(n, at(f"2024-01-{time}")) for n, time in enumerate(times)] + [(5, None)]
    input_df = create_local_df(spark, rows, "id int, ts timestamp_ntz")
    run_date = date(2024, 1, 15)

    def collect_ids(df):
        return sorted(row.id for row in df.collect())

    assert collect_ids(filter_period(input_df, "ts", "daily", run_date)) == [1, 2, 3]
    assert collect_ids(
        filter_period(input_df, "ts", "daily", run_date, closed=True)
    ) == [1, 2]
    assert collect_ids(
        assign_runs(input_df, "ts", ["daily"], (run_date, run_date))
    ) == [1, 2, 3]
    assert collect_ids(assign_runs(input_df, "ts", ["daily"])) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Australia/Lord_Howe"])
@pytest.mark.parametrize(
    "instant, local",
    [
        ("2024-01-15 05:59:59.999999Z", "2024-01-14 23:59:59.999999"),
        ("2024-03-10 08:00Z", "2024-03-10 03:00"),
        ("2024-11-03 06:30Z", "2024-11-03 01:30"),
        ("2024-11-03 07:30Z", "2024-11-03 01:30"),
    ],
)
def test_business_time_ignores_session_time_zone(spark, settings, zone, instant, local):
    settings({"spark.sql.session.timeZone": zone})
    converted_times = array(clock.to_business_time("v"), clock.to_utc_time("v"))
    assert evaluate_expression(spark, converted_times, at(instant), "timestamp") == [
        at(local),
        at(instant[:-1]),
    ]


@pytest.mark.parametrize(
    "odate, wanted",
    [
        (None, at("2024-01-15 02:30:00.000007")),
        ("", at("2024-01-15 02:30:00.000007")),
        ("2024-3-10", at("2024-03-10 02:30:00.000007")),
        ("0001-1-1", at("0001-01-01 02:30:00.000007")),
        *((odate, None) for odate in BAD_RUN_DATES),
    ],
)
def test_with_run_date_preserves_time_of_day(spark, odate, wanted):
    run_timestamp = clock.with_run_date(
        clock.timestamp_ntz_lit(at("2024-01-15 02:30:00.000007")), col("v")
    )
    assert evaluate_expression(spark, run_timestamp, odate, "string") == wanted


@pytest.mark.parametrize("day, start, end", [(13, 4, 10), (17, 11, 17), (18, 11, 17)])
def test_prior_week_returns_expected_bounds(spark, day, start, end):
    timestamp = datetime(2024, 1, day, 9)
    week_bounds = evaluate_expression(
        spark, clock.prior_week(col("v")), timestamp, "timestamp_ntz"
    )
    assert week_bounds == (datetime(2024, 1, start, 9), datetime(2024, 1, end, 9))


@pytest.mark.parametrize(
    "moment, label",
    [
        ("2024-01-05 17:04", "2024-01-05 @ 17:04 PM"),
        ("2024-01-05 00:00", "2024-01-05 @ 00:00 AM"),
        ("2024-03-10 02:30", "2024-03-10 @ 02:30 AM"),
    ],
)
def test_run_label_formats_timestamp(spark, moment, label):
    assert (
        evaluate_expression(
            spark, labels.run_label(col("v")), at(moment), "timestamp_ntz"
        )
        == label
    )


@pytest.mark.parametrize(
    "name, wanted",
    [
        (
            "A_b_cust_loss_weekly_Report_03092024.xlsx",
            ("cust_loss", "weekly", date(2024, 3, 9), 1),
        ),
        (
            "A_b_payment_daily_Report_01052024_12.xlsx",
            ("payment", "daily", date(2024, 1, 5), 12),
        ),
        ("A_b_payment_daily_Report_02302024.xlsx", None),
        ("B_b_payment_daily_Report_01052024.xlsx", None),
        ("notes.xlsx", None),
    ],
)
def test_parse_file_name_extracts_fields(spark, name, wanted):
    assert (
        evaluate_expression(
            spark, labels.parse_file_name("A_b", col("v")), name, "string"
        )
        == wanted
    )
