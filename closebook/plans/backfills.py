"""Backfill many payment and loss report runs in one job, sharing source scans across periods."""

from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from datetime import date, datetime, timezone
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    least,
    lit,
    when,
)

from closebook.functions import periods
from closebook.functions.labels import CUST_LOSS, PAYMENT
from closebook.functions.money import to_money, total, sum_over_window
from closebook.functions.periods import DAILY, MONTHLY, SCHEDULES, WEEKLY
from closebook.operators.joins import join_lookup
from closebook.operators.runs import (
    RUN_COLUMNS,
    assign_runs,
    count_rows_per_run,
    covering_spans,
    in_runs,
    in_spans,
    filter_to_run_days,
    run_calendar,
    cumulative_window,
    union_all,
)
from closebook.plans.facts import (
    deduplicate_payments,
    deduplicate_transactions,
    payment_run_date,
    sum_by_owner,
)
from closebook.plans.requests import get_valid_requests, quarantine_requests
from closebook.session import with_smaller_partitions, create_local_df, map_concurrently
from closebook.sources.loads import Load
from closebook.sources.tables import load_table, load_tables
from closebook.storage.runs import RUN_SCHEMA, Run, RunStore
from closebook.storage.scratch import materialize, output_folder
from closebook.storage.tables import KeyedTable


def payments_by_run(
    payments: DataFrame,
    schedules: Sequence[str],
    between: tuple[date, date] | None = None,
) -> DataFrame:
    """Deduplicate payments and assign each to its reporting run, once per schedule."""
    deduped_df = deduplicate_payments(
        payments, "paid_at", "customer_id", "amount", "status"
    )
    return assign_runs(deduped_df, "paid_at", schedules, between)


def payment_report_rows(
    payments: DataFrame,
    policyholders: DataFrame,
    schedules: Sequence[str],
    between: tuple[date, date] | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Build the payment report rows for all runs, or for the runs due between two dates.

    With ``gathered``, the result can be written without another shuffle. Rows are rebalanced by
    week before being exploded per schedule, so each payment is shuffled once for all its runs.
    """
    if between:
        payments = payments.filter(in_runs("paid_at", schedules, *between))
    deduped_df = deduplicate_payments(
        payments, "paid_at", "customer_id", "amount", "status"
    )
    customer_names = policyholders.select("customer_id", "customer_name")
    enriched_df = join_lookup(
        deduped_df, customer_names, "customer_id", "payment_id", source=payments
    ).select(
        "payment_id", "paid_at", "customer_id", "customer_name", "amount", "status"
    )
    if gathered:
        rebalanced_df = (
            enriched_df.withColumn("week", payment_run_date(WEEKLY))
            .hint("rebalance", "week")
            .drop("week")
        )
        enriched_df = with_smaller_partitions(rebalanced_df, len(schedules))
    return assign_runs(enriched_df, "paid_at", schedules, between)


def loss_report_rows(
    transactions: DataFrame, claims: DataFrame, schedules: Sequence[str]
) -> DataFrame:
    """Build the loss report rows for all runs, with each customer's running total as of the run."""
    losses = deduplicate_transactions(transactions, "claim_id", "booked_at", "amount")
    run_totals = sum_by_owner(
        assign_runs(losses, "booked_at", schedules),
        claims,
        "customer_id",
        RUN_COLUMNS,
        period_losses=lit(1),
        period_amount="amount",
    )
    to_date_window = cumulative_window("schedule_type", "customer_id")
    return run_totals.select(
        *RUN_COLUMNS,
        "customer_id",
        "period_losses",
        to_money("period_amount").alias("period_amount"),
        sum_over_window("period_amount", to_date_window).alias("to_date_amount"),
    )


def _schedules_of(runs: DataFrame) -> list[str]:
    return sorted(runs.agg(collect_set("schedule_type")).first()[0]) or [DAILY]


def payment_rows_around(
    payments: DataFrame,
    policyholders: DataFrame,
    runs: DataFrame,
    gathered: bool = False,
) -> DataFrame:
    """Build the payment report rows for ``runs``, reading only the time spans that cover them.

    The result may also contain rows from other runs.
    """
    candidates = payments.filter(in_spans("paid_at", covering_spans(runs)))
    if gathered:
        # Spans can be much wider than sparse runs, so filter first to avoid shuffling extra rows.
        candidates = filter_to_run_days(candidates, "paid_at", runs)
    return payment_report_rows(
        candidates, policyholders, _schedules_of(runs), gathered=gathered
    )


def loss_rows_through(
    transactions: DataFrame, claims: DataFrame, runs: DataFrame
) -> DataFrame:
    """Build the loss report rows through the last of ``runs``, skipping later transactions."""
    spans = covering_spans(runs)
    booked_df = transactions.filter(
        col("booked_at") < spans[-1][1] if spans else lit(False)
    )
    return loss_report_rows(booked_df, claims, _schedules_of(runs))


def payment_report_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild every daily payment report and return the stored rows."""
    sources = load_tables(spark, data_dir, "payments", "policyholders")
    store = RunStore(spark, output_folder(spark, out_dir), PAYMENT)
    stored_df = store.replace_schedules(payment_report_rows(*sources, [DAILY]), DAILY)
    return stored_df.drop("schedule_type")


def cust_loss_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild every weekly and monthly loss report and return the stored rows."""
    sources = load_tables(spark, data_dir, "claim_transactions", "claims")
    store = RunStore(spark, output_folder(spark, out_dir), CUST_LOSS)
    return store.replace_schedules(
        loss_report_rows(*sources, [WEEKLY, MONTHLY]), WEEKLY, MONTHLY
    )


def find_nonempty_runs(df: DataFrame, time_col: str, schedule: str) -> list[Run]:
    """Return the runs that contain rows, sorted by date. Dates are capped at ``date.max``."""
    due_date = least(periods.reporting_run_date(schedule, time_col), lit(date.max))
    run_dates = (
        df.filter(col(time_col).isNotNull()).agg(collect_set(due_date)).first()[0]
    )
    return [Run(schedule, run_date) for run_date in sorted(run_dates)]


def filter_to_runs(df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Return the rows that belong to one of the given runs."""
    return df.join(
        create_local_df(df.sparkSession, runs, RUN_SCHEMA), RUN_COLUMNS, "left_semi"
    )


def _pending_date_ranges(
    run_days: Sequence[int], finished_ranges: Sequence[Sequence], months_per_step: int
) -> Iterator[tuple[int, int]]:
    """Yield the unfinished half-open ranges of date ordinals from the first run day to the last.

    Ranges are split at both ends of each ``months_per_step``-month batch that contains a run day.
    """
    boundaries = {
        run_days[0],
        run_days[-1] + 1,
        *(day for first, stop, _ in finished_ranges for day in (first, stop)),
    }
    for day in map(date.fromordinal, run_days):
        start_month = (
            (day.year * 12 + day.month - 1) // months_per_step * months_per_step
        )
        for year, month in (
            divmod(start_month, 12),
            divmod(start_month + months_per_step, 12),
        ):
            if date.min.year <= year <= date.max.year:
                boundaries.add(date(year, month + 1, 1).toordinal())
    for start, stop in pairwise(sorted(boundaries)):
        if run_days[0] <= start <= run_days[-1] and not any(
            lo <= start < hi for lo, hi, _ in finished_ranges
        ):
            yield start, stop


def resume_backfill(
    store: RunStore,
    runs: Sequence[Run],
    build_rows: Callable[[tuple[date, date] | None], DataFrame],
    months_per_step: int = 12,
) -> int:
    """Backfill unfinished runs from the first of ``runs`` to the last; return the attempt number.

    ``runs`` are the sorted, non-empty runs of one schedule. ``build_rows`` returns the rows of the
    runs due in an inclusive date range, or of all runs if given ``None``. Runs are processed oldest
    first in batches of ``months_per_step`` calendar months. Each batch is committed to the store's
    register together with a checkpoint of its date range and the attempt number, so an interruption
    loses at most one batch. Empty runs are recorded only by those ranges: any number of consecutive
    empty runs costs one commit and one range.
    """
    attempt = store.mark("attempt", 0) + 1
    store.register.publish(marks={"attempt": attempt})
    if not runs:
        return attempt

    checkpoint_key = f"finished_{runs[0].schedule_type}"
    stored_runs = store.finished()
    run_days = [run.run_date.toordinal() for run in runs]
    finished_ranges = store.mark(checkpoint_key, [])
    for start, stop in list(
        _pending_date_ranges(run_days, finished_ranges, months_per_step)
    ):
        extends_last_range = finished_ranges and finished_ranges[-1][1:] == [
            start,
            attempt,
        ]
        finished_ranges.append(
            [finished_ranges.pop()[0] if extends_last_range else start, stop, attempt]
        )
        runs_in_range = runs[bisect_left(run_days, start) : bisect_left(run_days, stop)]
        if batch := [run for run in runs_in_range if run not in stored_runs]:
            first_run = batch[0].run_date
            last_run = batch[-1].run_date
            df = build_rows((first_run, last_run) if last_run < date.max else None)
            df = df.withColumn("run_date", least("run_date", lit(date.max)))
            store.replace_runs(
                filter_to_runs(df, batch),
                batch,
                marks={checkpoint_key: finished_ranges},
                attempt=attempt,
            )
        else:
            store.register.publish(marks={checkpoint_key: finished_ranges})
    return attempt


def _finished_runs(store: RunStore, metadata_key: str) -> DataFrame:
    """Return the runs registered in the store, plus the empty runs in its backfilled ranges."""
    entries = [
        (*run, entry.notes.get(metadata_key)) for run, entry in store.finished().items()
    ]
    registered_df = create_local_df(
        store.spark, entries, f"{RUN_SCHEMA}, {metadata_key} int"
    )
    empty_run_dfs = (
        run_calendar(
            store.spark, [schedule], date.fromordinal(start), date.fromordinal(stop - 1)
        )
        .join(registered_df, RUN_COLUMNS, "left_anti")
        .withColumn("attempt", lit(attempt))
        for schedule in SCHEDULES
        for start, stop, attempt in store.mark(f"finished_{schedule}", [])
    )
    return union_all(registered_df, *empty_run_dfs).select(registered_df.columns)


def stored_payment_runs(store: RunStore, metadata_key: str) -> DataFrame:
    """Return each finished payment run's row count, total and integer ``metadata_key`` value."""
    finished_runs = _finished_runs(store, metadata_key)
    empty_df = create_local_df(store.spark, [], f"{RUN_SCHEMA}, amount decimal(12,2)")
    stored_df = store.read() if store.exists() else empty_df
    run_totals = stored_df.groupBy(RUN_COLUMNS).agg(
        count("*").alias("n"), total().alias("amount")
    )
    return finished_runs.join(run_totals, RUN_COLUMNS, "left").select(
        *RUN_COLUMNS,
        coalesce("n", lit(0)).alias("record_count"),
        to_money("amount").alias("total_amount"),
        metadata_key,
    )


def resume_payment_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: str = WEEKLY,
) -> DataFrame:
    """Store the payment runs that earlier attempts didn't finish, and list all finished runs."""
    payments, policyholders = load_tables(spark, data_dir, "payments", "policyholders")
    store = RunStore(spark, output_folder(spark, out_dir), PAYMENT)
    build_rows = partial(payment_report_rows, payments, policyholders, [schedule])
    resume_backfill(
        store, find_nonempty_runs(payments, "paid_at", schedule), build_rows
    )
    return stored_payment_runs(store, "attempt")


def refresh_payment_runs(
    payments: DataFrame,
    policyholders: DataFrame,
    store: RunStore,
    load_cutoff: datetime | None = None,
) -> None:
    """Recompute only the daily runs with payments loaded since the store's last refresh."""
    if load := Load.next_for(store, payments, load_cutoff):
        affected_runs = assign_runs(load.new(payments), "paid_at", [DAILY]).select(
            RUN_COLUMNS
        )
        runs = sorted(Run(*run) for run in affected_runs.distinct().collect())
        runs_df = create_local_df(store.spark, runs, RUN_SCHEMA)
        report_df = payment_rows_around(load.known(payments), policyholders, runs_df)
        store.replace_runs(
            filter_to_runs(report_df, runs), runs, load.marks, refresh_no=load.number
        )


def payment_report_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    splits: Sequence[datetime] = (datetime(2024, 12, 1, tzinfo=timezone.utc),),
) -> DataFrame:
    """Incrementally refresh the stored daily payment reports, skipping unaffected runs.

    Runs one refresh per load timestamp in ``splits`` not yet processed, then one for the remaining
    data. Returns each run's row count and total, and the number of the refresh that last wrote it.
    """
    sources = load_tables(spark, data_dir, "payments", "policyholders")
    store = RunStore(spark, output_folder(spark, out_dir), PAYMENT)
    for load_cutoff in (*splits, None):
        refresh_payment_runs(*sources, store, load_cutoff)
    return stored_payment_runs(store, "refresh_no").filter(
        col("schedule_type") == DAILY
    )


def _is_supported_date(due_date: Column) -> Column:
    """Cap weekly due dates at ``date.max``.

    The last week of 9999 can be requested, but its due date is outside Python's date range.
    """
    is_weekly = col("schedule_type") == WEEKLY
    return when(is_weekly, least(due_date, lit(date.max))).otherwise(due_date)


def process_requests(
    requests: DataFrame,
    report_builders: Mapping[str, Callable[[DataFrame], DataFrame]],
    out_dir: str,
    gathered: Collection[str] = (),
) -> DataFrame:
    """Store every requested period and upsert each valid request into ``request_manifest``.

    ``report_builders`` maps each report type to a function that builds the rows for given runs.
    Requests for the same period share its rows, stored under its due date; the manifest's
    ``rows_folder`` points to them, and is null for an empty report. Only the keys of runs with
    stored rows are collected to the driver, not all requested periods. Reports listed in
    ``gathered`` are written without a shuffle.
    """
    spark = requests.sparkSession
    quarantine_requests(requests, out_dir)
    schedule = col("schedule_type")
    valid_requests = get_valid_requests(requests).select(
        "request_id",
        "report_type",
        *RUN_COLUMNS,
        periods.period(schedule, "run_date")["start_time"].alias("start_time"),
        _is_supported_date(periods.due_date(schedule, "run_date")).alias("due_date"),
    )
    requested_runs = materialize(
        valid_requests.select("report_type", *RUN_COLUMNS, "due_date").distinct()
    )
    period_key = concat_ws(" ", "report_type", "schedule_type", "due_date").alias(
        "period"
    )

    def store_report(report_type: str) -> DataFrame:
        store = RunStore(spark, out_dir, report_type)

        def get_nonempty_runs() -> DataFrame:
            entries = [
                (*run, entry.folder)
                for run, entry in store.finished().items()
                if entry.folder
            ]
            stored_runs = create_local_df(
                spark, entries, f"{RUN_SCHEMA}, rows_folder string"
            )
            return stored_runs.join(due_runs, RUN_COLUMNS, "left_semi")

        def collect_runs(runs: DataFrame) -> list[Run]:
            return [Run(*run) for run in runs.select(RUN_COLUMNS).collect()]

        report_runs = requested_runs.filter(col("report_type") == report_type)
        due_runs = report_runs.select(
            "schedule_type", col("due_date").alias("run_date")
        )
        report_df = report_builders[report_type](report_runs).withColumn(
            "run_date", _is_supported_date(col("run_date"))
        )
        report_df = report_df.join(due_runs, RUN_COLUMNS, "left_semi")
        store.replace_runs(
            report_df,
            collect_runs(get_nonempty_runs()),
            gathered=report_type in gathered,
        )
        nonempty_runs = get_nonempty_runs()
        run_counts = count_rows_per_run(
            store.read_runs(collect_runs(nonempty_runs)), nonempty_runs
        )
        tagged_df = run_counts.withColumns(
            {"report_type": lit(report_type), "due_date": col("run_date")}
        )
        return tagged_df.select(period_key, "record_count", "rows_folder")

    period_counts = materialize(
        union_all(*map_concurrently(spark, store_report, report_builders))
    )
    processed_df = join_lookup(
        valid_requests.select("*", period_key), period_counts, "period", "request_id"
    ).fillna({"record_count": 0})
    manifest = KeyedTable(spark, f"{out_dir}/request_manifest", ["request_id"])
    manifest.upsert(
        processed_df.select(*valid_requests.columns, "record_count", "rows_folder")
    )
    return manifest.read()


def report_request_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the whole request queue in one job and return each valid request's row count."""
    payment_sources = load_tables(spark, data_dir, "payments", "policyholders")
    loss_sources = load_tables(spark, data_dir, "claim_transactions", "claims")
    report_builders = {
        PAYMENT: partial(payment_rows_around, *payment_sources, gathered=True),
        CUST_LOSS: partial(loss_rows_through, *loss_sources),
    }
    requests = load_table(spark, data_dir, "report_requests")
    manifest = process_requests(
        requests, report_builders, output_folder(spark, out_dir), gathered=[PAYMENT]
    )
    return manifest.drop("due_date", "rows_folder")


def count_report_rows(
    payments: DataFrame,
    transactions: DataFrame,
    claims: DataFrame,
    first_run: date,
    last_run: date,
) -> DataFrame:
    """Count the rows of both reports for every run in a range, without building the reports."""
    between = first_run, last_run
    active_customers = (
        transactions.filter(in_runs("booked_at", SCHEDULES, *between))
        .select("claim_id", periods.latest_cutoff("booked_at").alias("booked_at"))
        .distinct()
        .join(claims.filter(col("customer_id").isNotNull()), "claim_id")
        .select("customer_id", "booked_at")
    )
    rows_by_report = {
        PAYMENT: assign_runs(
            deduplicate_payments(payments, "paid_at"), "paid_at", between=between
        ),
        CUST_LOSS: assign_runs(active_customers, "booked_at")
        .drop("booked_at")
        .distinct(),
    }
    calendar = run_calendar(payments.sparkSession, SCHEDULES, *between)
    return union_all(
        *(
            count_rows_per_run(df, calendar).select(
                lit(report_type).alias("report_type"), "*"
            )
            for report_type, df in rows_by_report.items()
        )
    )


def record_count(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2023, 1, 1),
    last_run: date = date(2025, 2, 1),
) -> DataFrame:
    """Return the row count of every run of both reports under all schedules, 0 for empty runs."""
    sources = load_tables(spark, data_dir, "payments", "claim_transactions", "claims")
    return count_report_rows(*sources, first_run, last_run)
