"""Business time zone conversions and run date handling.

An *instant* is a ``timestamp``. A *wall-clock time* is a ``timestamp_ntz`` holding local time in
the business time zone. Spark casts between the two using the session time zone, so this module
avoids those casts.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_sub,
    datediff,
    expr,
    extract,
    from_utc_timestamp,
    lit,
    make_dt_interval,
    next_day,
    second,
    struct,
    unix_micros,
    when,
)

BUSINESS_ZONE = "America/Chicago"

# User-supplied run date: year 0001 or later, with optional zero padding for month and day.
RUN_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def add_microseconds(time: Column, micros: Column) -> Column:
    """Add microseconds to a wall-clock time, ignoring DST transitions."""
    return time + expr("INTERVAL 1 MICROSECOND") * micros


def to_utc_time(instant: Column | str) -> Column:
    """Convert an instant to UTC wall-clock time."""
    return add_microseconds(timestamp_ntz_lit(date(1970, 1, 1)), unix_micros(instant))


def utc_to_business(utc_time: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Convert a UTC wall-clock time to the business time zone."""
    return convert_timezone(lit("UTC"), lit(zone), utc_time)


def to_business_time(instant: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """Convert an instant to business wall-clock time, using the DST offset in effect then."""
    return to_utc_time(from_utc_timestamp(instant, zone))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two wall-clock times, ignoring DST and truncating toward zero."""
    return (end - start).cast("bigint")


def truncate_to_seconds(time: Column) -> Column:
    """Drop the fractional seconds from a wall-clock time."""
    return time - make_dt_interval(secs=extract(lit("SECOND"), time) - second(time))


def real_hours(start: Column, end: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Return the whole hours elapsed between two wall-clock times, accounting for DST."""
    start_utc, end_utc = (
        convert_timezone(lit(zone), lit("UTC"), t) for t in (start, end)
    )
    return (seconds_between(start_utc, end_utc) / 3600).cast("int")


def is_blank(odate: Column) -> Column:
    """Return true if the run date is null or empty, in which case it defaults to today."""
    return odate.isNull() | (odate == "")


def parse_run_date(odate: Column) -> Column:
    """Parse a run date string, returning null if it is malformed or not a valid calendar date."""
    return when(odate.rlike(rf"\A{RUN_DATE_PATTERN}\z"), odate.try_cast("date"))


def replace_date(time: Column, new_date: Column) -> Column:
    """Replace the date and keep the time of day, even if the result falls in a DST gap."""
    return time + make_dt_interval(datediff(new_date, time.cast("date")))


def with_run_date(run_time: Column, odate: Column) -> Column:
    """Override the date of ``run_time`` with ``odate`` if given; return null if it is invalid."""
    return when(is_blank(odate), run_time).otherwise(
        replace_date(run_time, parse_run_date(odate))
    )


def prior_week(run_time: Column) -> Column:
    """Return the latest Thursday-to-Wednesday week ending on or before ``run_time``.

    The result is a struct of ``start_time`` and ``end_time``, both at the input's time of day.
    """
    wednesday = date_sub(next_day(run_time.cast("date"), "WED"), 7)
    return struct(
        replace_date(run_time, date_sub(wednesday, 6)).alias("start_time"),
        replace_date(run_time, wednesday).alias("end_time"),
    )
