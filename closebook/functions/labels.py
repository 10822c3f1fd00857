"""Recipient-facing text for a report run: file names, date labels and notifications."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    format_string,
    lit,
    minute,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    when,
)

from closebook.functions.periods import DAILY, MONTHLY, SCHEDULES, WEEKLY

REPORTS = PAYMENT, CUST_LOSS = ("payment", "cust_loss")
DEFAULT_PREFIX = "Acme"

# Subject templates for delivered reports; %1$s is the name prefix and %2$s the date stamp.
SUBJECTS = {
    (PAYMENT, DAILY): "%2$s : %1$s Daily Payment Report",
    (CUST_LOSS, WEEKLY): "%1$s Weekly Customer loss PIT Report - %2$s",
    (CUST_LOSS, MONTHLY): "%1$s Monthly Customer loss PIT Report - %2$s",
}

_DATE_STAMP_FORMAT = "MMddyyyy"


def format_date_stamp(run_date: Column) -> Column:
    """Format a run date for file names and subject lines, e.g. ``01052024``."""
    return date_format(run_date, _DATE_STAMP_FORMAT)


def file_name(
    prefix: str,
    report: Column,
    schedule: Column,
    run_date: Column,
    part: Column | None = None,
) -> Column:
    """A workbook's name, like ``Acme_payment_daily_Report_01052024.xlsx``.

    A run that overflows a sheet continues in files that end in ``_2.xlsx``, ``_3.xlsx`` and so on.
    """
    segments = [
        lit(prefix),
        report,
        schedule,
        lit("Report"),
        format_date_stamp(run_date),
    ]
    if part is not None:
        segments.append(when(part > 1, part.cast("string")))
    return concat(concat_ws("_", *segments), lit(".xlsx"))


def parse_file_name(prefix: str, name: Column) -> Column:
    """Parse a workbook file name, returning null if it is not a valid report file name.

    The result is a struct of ``report_type``, ``schedule_type``, ``run_date`` and ``part``.
    """
    pattern = (
        rf"\A(.+)_({'|'.join(SCHEDULES)})_Report_([0-9]{{8}})(?:_([0-9]+))?\.xlsx\z"
    )
    suffix = substr(name, lit(len(prefix) + 2))
    report, schedule, stamp, part = (
        regexp_extract(suffix, pattern, n) for n in (1, 2, 3, 4)
    )
    run_date = regexp_replace(stamp, "(..)(..)(....)", "$3-$1-$2").try_cast("date")
    return when(
        name.startswith(f"{prefix}_") & run_date.isNotNull(),
        struct(
            report.alias("report_type"),
            schedule.alias("schedule_type"),
            run_date.alias("run_date"),
            coalesce(part.try_cast("int"), lit(1)).alias("part"),
        ),
    )


def run_label(run_time: Column) -> Column:
    """A run's clock like ``2024-01-05 @ 17:04 PM``: 24-hour time, followed by AM or PM.

    Built from the clock's fields, because ``date_format`` moves a wall time that the session's
    time zone skips.
    """
    hour = F.hour(run_time)
    am_pm = when(hour < 12, "AM").otherwise("PM")
    date_str = run_time.cast("date").cast("string")
    return format_string("%s @ %02d:%02d %s", date_str, hour, minute(run_time), am_pm)


def month_label(run_date: Column) -> Column:
    """Format the month of the run date (not the reporting period), e.g. ``January 2024``."""
    return date_format(run_date, "MMMM yyyy")


def subject(prefix: str, report: Column, schedule: Column, run_date: Column) -> Column:
    """Build the notification subject, or null if the report isn't delivered on this schedule."""
    cases = (
        when(
            (report == report_type) & (schedule == schedule_type),
            format_string(template, lit(prefix), format_date_stamp(run_date)),
        )
        for (report_type, schedule_type), template in SUBJECTS.items()
    )
    return coalesce(*cases)


def notification_body() -> Column:
    """Build the notification body from the manifest columns of a completed run."""
    truncation_note = concat(
        lit("Texts too long for a cell are kept whole in "), "long_texts", lit("\n")
    )
    return format_string(
        "The %s %s report of %s is attached.\n\nPeriod: %s to %s\nRun: %s (%s)\nRows: %d\n%s",
        "schedule_type",
        "report_type",
        "month_label",
        col("start_time").cast("string"),
        col("end_time").cast("string"),
        "run_label",
        "time_zone",
        "record_count",
        coalesce(truncation_note, lit("")),
    )


def is_delivered(report: Column, schedule: Column) -> Column:
    """Return true if the report is sent to recipients on this schedule."""
    matches = (when((report == r) & (schedule == s), True) for r, s in SUBJECTS)
    return coalesce(*matches, lit(False))
