"""Billing system corrections: CDC merge, report restatements and payment version history."""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from closebook.functions.clock import to_utc_time
from closebook.functions.money import to_money, total
from closebook.functions.periods import DAILY, reporting_run_date
from closebook.operators import ordered
from closebook.operators.copies import latest, deduplicate_by_id
from closebook.operators.joins import prefilter_by_keys
from closebook.operators.runs import union_all
from closebook.plans.facts import payment_run_date
from closebook.sources.loads import Load
from closebook.sources.tables import load_tables
from closebook.storage.scratch import materialize, output_folder
from closebook.storage.tables import KeyedTable, Table, save_table

VALUES = ["customer_id", "paid_at", "amount", "status"]


def _has_known_op() -> Column:
    return coalesce(col("op").isin("insert", "update", "delete"), lit(False))


def changed_states(changes: DataFrame) -> DataFrame:
    """Return the payment state after each valid change, with null values for deletes."""
    is_delete = col("op") == "delete"
    return changes.filter(_has_known_op()).select(
        "change_id",
        "changed_at",
        "payment_id",
        is_delete.alias("deleted"),
        *(when(~is_delete, col(name)).alias(name) for name in VALUES),
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest state of each changed payment, with its ``last_change_id``."""
    states = changed_states(changes).drop("changed_at")
    latest_states = latest(states, ["payment_id"], ["change_id"])
    return latest_states.withColumnRenamed("change_id", "last_change_id")


class CorrectedPayments:
    """The ``payments`` output table that corrections are merged into.

    A deleted payment is kept as a tombstone with its change id, so a late-arriving older change
    cannot restore it. Merges are therefore idempotent and can be applied in any order.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.table = KeyedTable(
            spark, f"{out_dir}/payments", ["payment_id"], "payment_id"
        )
        self.quarantine = Table(
            spark, f"{out_dir}/rejected_changes", ranged_by="change_id"
        )

    def take_in(self, payments: DataFrame) -> None:
        """Insert payments missing from the table, leaving updated and deleted ones untouched.

        If a checksum confirms that the ids in earlier loads are unchanged, only payments loaded
        since the last watermark are compared with the table.
        """
        load = Load.next_for(self.table, payments, None)
        is_prior_load = unix_micros("loaded_at") < lit(self.table.mark("loaded_before"))
        id_hash = xxhash64("payment_id").cast("decimal(38,0)")
        checksum, prior_checksum = payments.agg(
            F.sum(id_hash), F.sum(when(is_prior_load, id_hash))
        ).first()
        if str(prior_checksum) == self.table.mark("source_ids"):
            if load is None:
                return
            payments = load.new(payments)
        cdc_defaults = {
            "deleted": lit(False),
            "last_change_id": lit(None).cast("bigint"),
        }
        incoming = deduplicate_by_id(payments, "payment_id", *VALUES).withColumns(
            cdc_defaults
        )
        checkpoint = {"source_ids": str(checksum)} | (load.marks if load else {})
        self.table.upsert(
            self.table.without_stored(incoming, "payment_id"), **checkpoint
        )

    def pending(self, changes: DataFrame) -> DataFrame:
        """Return each payment's latest change if it is newer than the last one applied."""
        existing = self.table.read(self.table.partitions_of(changes))
        applied = existing.filter(col("last_change_id").isNotNull())
        applied_id = col("last_change_id").alias("applied_id")
        return (
            get_latest_changes(changes)
            .join(applied.select("payment_id", applied_id), "payment_id", "left")
            .filter(
                col("applied_id").isNull() | (col("applied_id") < col("last_change_id"))
            )
            .drop("applied_id")
        )

    def set_aside(self, changes: DataFrame) -> None:
        """Quarantine changes with an unknown ``op`` in ``rejected_changes``."""
        self.quarantine.append_new(
            changes.filter(~_has_known_op()).distinct(), "change_id"
        )

    def merge(self, changes: DataFrame) -> None:
        """Quarantine invalid changes and upsert the rest, writing only the changed payments."""
        self.set_aside(changes)
        self.table.upsert(self.pending(changes))

    def read(self) -> DataFrame:
        """Return the corrected payments, excluding deleted ones."""
        active = self.table.read().filter(~col("deleted"))
        return active.select("payment_id", *VALUES, "last_change_id")


def payment_change_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the payments, merge all inserts, updates and deletes, and return the result."""
    payments, changes = load_tables(spark, data_dir, "payments", "payment_changes")
    corrected = CorrectedPayments(spark, output_folder(spark, out_dir))
    corrected.take_in(payments)
    corrected.merge(changes)
    return corrected.read()


def restate_runs(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute row and amount deltas per daily run, comparing only the changed payments."""
    values = struct(*VALUES)
    new_states = materialize(
        get_latest_changes(changes).select("payment_id", values.alias("new"))
    )
    affected = deduplicate_by_id(
        prefilter_by_keys(payments, new_states, "payment_id"), "payment_id", *VALUES
    )
    old_states = affected.select("payment_id", values.alias("old"))
    old_run, new_run = (
        reporting_run_date(DAILY, f"{state}.paid_at") for state in ("old", "new")
    )
    is_same_run = old_run.eqNullSafe(new_run)

    def build_delta(run_date: Column, kind: Column, amount: Column) -> Column:
        return struct(
            run_date.alias("run_date"), kind.alias("kind"), amount.alias("amount")
        )

    deltas = array(
        build_delta(old_run, when(~is_same_run, "removed"), -to_money("old.amount")),
        build_delta(
            new_run,
            when(is_same_run, "altered").otherwise("added"),
            to_money("new.amount"),
        ),
    )
    return (
        new_states.join(old_states, "payment_id", "left")
        .filter(~col("new").eqNullSafe(col("old")))
        .select(inline(deltas))
        .filter(col("run_date").isNotNull())
        .groupBy("run_date")
        .agg(
            *(
                count_if(col("kind") == k).alias(k)
                for k in ("added", "removed", "altered")
            ),
            total().alias("amount_change"),
        )
    )


def payment_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deltas for each daily payment report restated by corrections."""
    return restate_runs(*load_tables(spark, data_dir, "payments", "payment_changes"))


def _all_states(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Union changed and initial states. Initial states have a null ``change_id`` and sort first."""
    initial_states = payments.select(
        "payment_id",
        col("loaded_at").alias("changed_at"),
        lit(False).alias("deleted"),
        *VALUES,
    )
    return union_all(changed_states(changes), initial_states)


def payments_as_of(
    payments: DataFrame, changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a point-in-time snapshot of payments from loads and changes through ``as_of``."""
    visible_states = _all_states(payments, changes).filter(col("changed_at") <= as_of)
    latest_states = latest(visible_states, ["payment_id"], ["change_id"])
    return latest_states.filter(~col("deleted")).select(
        "payment_id", *VALUES, col("change_id").alias("last_change_id")
    )


def payment_report_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Reproduce every daily payment report as if it had been rerun at ``as_of``."""
    snapshot = payments_as_of(
        *load_tables(spark, data_dir, "payments", "payment_changes"), as_of
    )
    return snapshot.filter(col("paid_at").isNotNull()).select(
        payment_run_date(DAILY), "*"
    )


def version_history(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 payment history, with version numbers and UTC validity intervals."""
    keys = ["payment_id"]
    order_by = ["change_id"]
    state = struct("deleted", *VALUES)

    def build_versions(events: DataFrame, scan: Callable[..., DataFrame]) -> DataFrame:
        # A duplicate event matches the previous row, so it is dropped like any other no-op change.
        with_previous = scan(events, keys, order_by, before=ordered.last_before(state))
        return scan(
            with_previous.filter(~state.eqNullSafe(col("before"))).drop("before"),
            keys,
            order_by,
            earlier=ordered.sum_before(lit(1)),
            replaced_at=ordered.first_after("changed_at"),
        )

    events = _all_states(payments, changes)
    small_groups, large_groups = ordered.split_by_group_size(
        events, keys, source=events
    )
    versions = build_versions(small_groups, ordered.scan_small_groups)
    if large_groups is not None:
        versions = versions.unionByName(
            build_versions(large_groups.distinct(), ordered.scan_large_groups)
        )
    return versions.select(
        "payment_id",
        (col("earlier") + 1).cast("int").alias("version_no"),
        "deleted",
        *VALUES,
        to_utc_time("changed_at").alias("valid_from"),
        to_utc_time("replaced_at").alias("valid_to"),
    )


def payment_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ``payment_versions`` history table used for point-in-time reporting."""
    history = version_history(
        *load_tables(spark, data_dir, "payments", "payment_changes")
    )
    return save_table(history, f"{output_folder(spark, out_dir)}/payment_versions")
