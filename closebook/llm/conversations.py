"""Repair conversations to an optional system turn followed by alternating user and assistant turns.

Spark sorts the rows, detects their faults and groups them into *segments* of bounded size. Only
one character per row is passed to the search in ``agenda``; texts and other columns stay in the JVM.

Most conversations fit in one segment and need one shuffle. A longer one is sorted across the
cluster and split into many segments. Each segment is summarized as a few state transitions, the
summaries are tree-aggregated, and the boundary states of the minimum-cost repair are propagated
back down. No task sees all the rows, and the result is identical to a single search over the whole
conversation.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    get,
    greatest,
    inline_outer,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    right,
    row_number,
    rtrim,
    sha2,
    shiftleft,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from closebook.llm import agenda
from closebook.llm.agenda import EditCosts, Transition
from closebook.llm.columns import (
    pack_columns,
    select_with_added,
    unpack_columns,
    to_valid_utf8,
)
from closebook.llm.tasks import rebatch_by_size, map_batches, with_computed_columns
from closebook.operators import ordered
from closebook.operators.joins import join_lookup
from closebook.storage.scratch import materialize

SEGMENT_BYTES = 1 << 20

BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ["gaps", *FAULTS, "illegal", "cost"]

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_PAIRS = ["su", "ua", "au"]

# Added to each row's text size when sizing segments, which also caps the rows per segment.
_ROW_OVERHEAD_BYTES = 1024

_TRANSITIONS_SCHEMA = (
    "moves array<struct<source: int, target: int, cost: long, audit: string>>"
)
_STEPS_SCHEMA = (
    "steps array<struct<edit: string, place: int, role: string, cost: long>>"
)


def _boundary_states() -> dict[str, Column]:
    """Return the start and end states of a whole conversation."""
    return {"entry": lit(agenda.START), "goal": lit(agenda.CLOSED)}


def _neighbor_measures() -> dict[str, ordered.WindowMeasure]:
    previous_row = ordered.last_before(struct("turn", "initial"))
    return {"place": ordered.sum_before(lit(1)), "before": previous_row}


def _group_into_segments(df: DataFrame, *keys: str) -> DataFrame:
    """Group rows into segments by ``keys``. Requires ``place``, ``before``, ``seen`` and ``last``."""
    trimmed_text = rtrim("text", lit(_WHITE_SPACE))
    fault = (
        when(trimmed_text == "", BLANK)
        .when(col("seen"), DUPLICATE)
        .when(~right(trimmed_text, lit(1)).isin(*".!?"), TRUNCATED)
    )
    role_code = when(col("initial").isin(*"sua"), col("initial")).otherwise(
        agenda.OTHER
    )
    code = (
        when(col("fault").isNull(), role_code)
        .when(col("fault") == TRUNCATED, upper(role_code))
        .otherwise(agenda.USELESS)
    )
    row = struct("place", code.alias("code"), "fault", "role", "text", "others")
    skipped_turns = greatest(col("turn") - col("before.turn") - 1, lit(0))
    return (
        df.withColumn("fault", fault)
        .groupBy(*keys)
        .agg(
            array_sort(collect_list(row), lambda a, b: (a.place - b.place).cast("int")),
            bool_or("last"),
            F.sum(skipped_turns),
            *(count_if(col("fault") == name) for name in FAULTS),
            count_if(~concat("before.initial", "initial").isin(_VALID_ROLE_PAIRS)),
        )
        .toDF(*keys, "rows", "last", "gaps", *FAULTS, "illegal")
        .withColumn(
            "shape", concat_ws("", "rows.code", when(col("last"), agenda.CLOSE))
        )
    )


def _build_short_segments(df: DataFrame) -> DataFrame:
    scanned = ordered.scan_small_groups(
        df, ["talk"], ["turn", "role", "text"], **_neighbor_measures()
    )
    occurrence = row_number().over(
        Window.partitionBy("talk", "role", "text").orderBy("place")
    )
    flagged = scanned.withColumns({"seen": occurrence > 1, "last": lit(True)})
    return _group_into_segments(flagged, "talk").withColumns(
        {"index": lit(0).cast("long"), **_boundary_states()}
    )


def _parse_transitions(parts: list[dict]) -> list[list[Transition]]:
    return [
        [Transition(**transition) for transition in part["moves"]] for part in parts
    ]


def _resolve_boundary_states(spans: DataFrame, fan_in: int) -> DataFrame:
    """Compute each span's ``entry`` and ``goal`` states by tree-aggregating all spans' ``moves``."""

    def summarize_groups(groups: pa.Array) -> list:
        return [
            [
                agenda.summarize_transitions(_parse_transitions(parts))
                for parts in groups.to_pylist()
            ]
        ]

    def resolve_child_states(parts: list[dict], entry: int, goal: int) -> list[tuple]:
        path = agenda.find_shortest_path(_parse_transitions(parts), entry, goal)
        return [
            (part["index"], transition.source, transition.target)
            for part, transition in zip(parts, path)
        ]

    parent_index = call_function("div", "index", lit(fan_in)).alias("index")
    parts = sort_array(collect_list(struct("index", "moves")))
    groups = materialize(spans.groupBy("talk", parent_index).agg(parts.alias("parts")))
    if groups.filter(col("index") > 0).isEmpty():
        with_states = groups.withColumns(_boundary_states())
    else:
        parent_states = _resolve_boundary_states(
            with_computed_columns(
                groups, col("parts"), summarize_groups, _TRANSITIONS_SCHEMA
            ),
            fan_in,
        )
        with_states = groups.join(parent_states, ["talk", "index"])
    return with_computed_columns(
        with_states,
        struct("parts", "entry", "goal"),
        lambda batch: [[resolve_child_states(**group) for group in batch.to_pylist()]],
        "states array<struct<index: long, entry: int, goal: int>>",
    ).select("talk", inline_outer("states"))


def _build_long_segments(
    df: DataFrame, costs: EditCosts, segment_bytes: int, fan_in: int
) -> DataFrame:
    def summarize_shapes(shapes: pa.Array) -> list:
        return [
            [
                agenda.summarize_transitions(agenda.build_transitions(s, costs))
                for s in shapes.to_pylist()
            ]
        ]

    # A unique tiebreaker lets the sort spread even identical rows across partitions.
    with_row_id = materialize(df.withColumn("serial", monotonically_increasing_id()))
    sort_cols = ["turn", "role", "text", "serial"]
    offset = ordered.sum_before("weight")
    scanned = ordered.scan_large_groups(
        with_row_id, ["talk"], sort_cols, offset=offset, **_neighbor_measures()
    )
    dedup_key = unhex(sha2(to_json(struct("talk", "role", "text")), 256))
    scanned = materialize(scanned.withColumn("said", dedup_key))
    first_occurrences = scanned.groupBy("said").agg(F.min("place").alias("first"))
    flagged = join_lookup(scanned, first_occurrences, "said", "place").withColumns(
        {
            "seen": col("place") > col("first"),
            "last": col("offset") + col("weight") == col("total"),
            "index": call_function("div", "offset", lit(segment_bytes)),
        }
    )
    segments = materialize(_group_into_segments(flagged, "talk", "index"))
    states = _resolve_boundary_states(
        with_computed_columns(
            segments, col("shape"), summarize_shapes, _TRANSITIONS_SCHEMA
        ),
        fan_in,
    )
    return segments.join(materialize(states), ["talk", "index"])


def _with_edit_steps(segments: DataFrame, costs: EditCosts) -> DataFrame:
    def compute_steps(batch: pa.Array) -> list:
        # Memoize the search, since short conversations have few distinct shapes.
        solve = lru_cache(None)(partial(agenda.cheapest_steps, costs=costs))
        return [[solve(**segment) for segment in batch.to_pylist()]]

    return with_computed_columns(
        segments, struct("shape", "entry", "goal"), compute_steps, _STEPS_SCHEMA
    )


def _summarize_segments(segments: DataFrame) -> DataFrame:
    """Return each segment's counts, audit string and repaired rows as ``role:text`` lines."""

    def format_line(step: Column) -> Column:
        row = get("rows", step.place)
        line = concat_ws("", coalesce(step.role, row.role), lit(":"), row.text)
        return when(step.edit != agenda.DELETE, line)

    cost = aggregate("steps.cost", lit(0).cast("long"), lambda acc, x: acc + x)
    return segments.withColumn("cost", cost).select(
        "talk.conv_id",
        "index",
        *COUNT_COLUMNS,
        array_join("steps.edit", "").alias("audit"),
        array_join(transform("steps", format_line), "\n").alias("lines"),
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Reduce a sorted stream of segment summaries to one report row per conversation."""
    resized_batches = rebatch_by_size(batches, "lines")
    segments = (segment for batch in resized_batches for segment in batch.to_pylist())
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        counts = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = ""
        for segment in conv_segments:
            counts.update({name: segment[name] for name in COUNT_COLUMNS})
            audits.append(segment["audit"])
            if segment["lines"]:
                digest.update((separator + segment["lines"]).encode())
                separator = "\n"
        row = conv_id, *counts.values(), "".join(audits), digest.hexdigest()
        yield [[value] for value in row]


@dataclass(frozen=True)
class RepairResult:
    """The segments and edit steps of the ``short`` conversations and of any ``long`` ones."""

    columns: list[str]
    short: DataFrame
    long: DataFrame | None

    def edits(self) -> DataFrame:
        """Return one row per edit, with the input columns and the repaired ``role`` and ``text``.

        Adds the one-letter ``edit`` code, its ``cost``, the row's ``fault``, and a ``position`` that
        increases within the conversation. An inserted row has empty text and null passthrough columns.
        """
        segments = (
            self.short if self.long is None else self.short.unionByName(self.long)
        )
        steps_with_rows = transform(
            "steps", lambda step: step.withField("row", get("rows", step.place))
        )
        exploded = segments.select(
            "talk", "index", posexplode_outer(steps_with_rows).alias("at", "step")
        )
        position = shiftleft("index", 32) + col("at")
        edits = exploded.select(
            "talk", position.alias("position"), "step.*", "step.row.fault"
        )
        passthrough_cols = unpack_columns(
            "row.others", _exclude_text_column(self.columns)
        )
        overrides = {
            "conv_id": col("talk.conv_id"),
            "role": coalesce("role", "row.role"),
            "text": coalesce("row.text", lit("")),
        }
        output_cols = {
            name: overrides.get(name.lower(), passthrough_cols.get(name))
            for name in self.columns
        }
        return select_with_added(
            edits, output_cols, ["position", "edit", "cost", "fault"]
        )

    def turns(self) -> DataFrame:
        """Return the repaired conversations: all ``edits`` except deletes."""
        return self.edits().filter(col("edit") != agenda.DELETE)

    def report(self) -> DataFrame:
        """Return one row per ``conv_id`` with ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256``.

        ``gaps`` counts skipped turn numbers, and ``illegal`` counts adjacent turns with an invalid
        role order. ``audit`` concatenates the edit codes, and the digest covers the repaired rows
        as ``role:text`` lines. SHA-256 can't be parallelized, so a long conversation's segments
        are streamed through a single task, which accumulates only the audit string in memory.
        """
        digest = sha2("lines", 256).alias("repaired_sha256")
        report = _summarize_segments(self.short).select(
            "conv_id", *COUNT_COLUMNS, "audit", digest
        )
        if self.long is None:
            return report
        partitioned = _summarize_segments(self.long).repartition("conv_id")
        sorted_segments = partitioned.sortWithinPartitions("conv_id", "index")
        return report.union(
            map_batches(
                sorted_segments, _compute_digests, report.schema.toNullable().toDDL()
            )
        )


def _exclude_text_column(names: list[str]) -> list[str]:
    return [name for name in names if name.lower() != "text"]


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_bytes: int = SEGMENT_BYTES,
    fan_in: int = 1024,
) -> RepairResult:
    """Find the minimum-cost edits that repair rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A row gets the first fault that applies: *blank* if it has only ASCII whitespace, *duplicate* if
    an earlier row has the same role and text, *truncated* if it doesn't end in ``.``, ``!`` or
    ``?``. Blank and duplicate rows must be deleted (D). Any other row may also be kept (K) or
    relabeled with another role (R), and an empty turn may be inserted anywhere (I). Roles are
    identified by their first letter. Cost ties are broken by the sort order of the edit codes.

    Rows are ordered by ``turn``, nulls first, then by role and text. A null role or text is treated
    as empty, and rows with a null id form one conversation. A repeated row is a duplicate, a very
    long text ends its segment, and empty input gives empty output. ``segment_bytes`` and ``fan_in``
    only control task size and never affect the result.
    """
    if segment_bytes < 1 or fan_in < 2:
        raise ValueError(
            "a segment needs some room, and a level at least two stretches"
        )
    role, text = (
        coalesce(c, lit("")) for c in (to_valid_utf8("role"), to_valid_utf8())
    )
    # Wrap the id in a struct for a null-safe join key: structs with null fields compare equal.
    df = turns.select(
        struct(col("conv_id").alias("conv_id")).alias("talk"),
        col("turn").cast("long"),
        role.alias("role"),
        left(role, lit(1)).alias("initial"),
        text.alias("text"),
        (octet_length(text).cast("long") + _ROW_OVERHEAD_BYTES).alias("weight"),
        pack_columns(_exclude_text_column(turns.columns)).alias("others"),
    )
    totals = df.groupBy("talk").agg(F.sum("weight").alias("total"))
    totals = materialize(totals.filter(col("total") > segment_bytes))
    if totals.isEmpty():
        return RepairResult(
            turns.columns, _with_edit_steps(_build_short_segments(df), costs), None
        )

    with_totals = join_lookup(
        df.withColumn("salt", xxhash64("turn", "text")), totals, "talk", "salt"
    )
    short_segments = _build_short_segments(with_totals.filter(col("total").isNull()))
    long_segments = _build_long_segments(
        with_totals.filter(col("total").isNotNull()), costs, segment_bytes, fan_in
    )
    return RepairResult(
        turns.columns,
        _with_edit_steps(short_segments, costs),
        _with_edit_steps(long_segments, costs),
    )
