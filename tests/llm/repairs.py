"""Pure-Python reference implementation of conversation repair, used to verify the operator."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

from tests.llm.corpus import split_words

VALID_ROLE_PATTERN = re.compile(r"(s?(ua)+)?")
_VALID_PREFIX_PATTERN = re.compile(r"s?(ua)*u?")


def with_faults(rows: list[tuple]) -> list[tuple]:
    """Label each ordered ``(role, text)`` row with its first matching fault, or None."""
    labeled_rows, seen = [], set()
    for role, text in rows:
        if not split_words(text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = None if split_words(text)[-1][-1] in ".!?" else "truncated"
        seen.add((role, text))
        labeled_rows.append((role, text, fault))
    return labeled_rows


def _candidate_edits(row: tuple) -> Iterator[tuple]:
    role, text, fault = row
    yield 4, "D", []
    if fault in (None, "truncated"):
        penalty = 3 if fault else 0
        yield penalty, "K", [(role, text)]
        yield from (
            (3 + penalty, "R", [(new_role, text)]) for new_role in ("user", "assistant")
        )


def _role_initials(turns: list[tuple]) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def find_min_cost_repair(
    labeled_rows: list[tuple], exhaustive: bool = False
) -> tuple[int, str, list]:
    """Return the minimum ``(cost, audit, repaired turns)``, trying every edit on each partial repair.

    Unless ``exhaustive`` is set, each step keeps only the best partial repair per final role.
    """

    def extend_repairs(repairs: list[tuple], edits: list[tuple]) -> list[tuple]:
        candidates = (
            tuple(a + b for a, b in zip(prefix, edit))
            for prefix in repairs
            for edit in edits
        )
        viable = sorted(
            repair
            for repair in candidates
            if _VALID_PREFIX_PATTERN.fullmatch(_role_initials(repair[2]))
        )
        best_by_last_role = {
            _role_initials(repair[2][-1:]): repair for repair in reversed(viable)
        }
        return viable if exhaustive else list(best_by_last_role.values())

    role_sequences = (
        [],
        ["user"],
        ["assistant"],
        ["user", "assistant"],
        ["assistant", "user"],
    )
    inserts = [
        (3 * len(roles), "I" * len(roles), [(r, "") for r in roles])
        for roles in role_sequences
    ]
    repairs = extend_repairs([(0, "", [])], inserts)
    for row in labeled_rows:
        repairs = extend_repairs(
            extend_repairs(repairs, list(_candidate_edits(row))), inserts
        )
    return min(
        repair
        for repair in repairs
        if VALID_ROLE_PATTERN.fullmatch(_role_initials(repair[2]))
    )


def group_ordered_turns(rows: list[tuple]) -> dict[object, list[tuple]]:
    """Group rows by conversation id into sorted ``(turn, role, text)`` lists, null turns first."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            conv_rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1:])
        )
        for conv_id, conv_rows in conversations.items()
    }


def expected_report(rows: list[tuple]) -> tuple:
    """Return the expected counts, cost, audit and digest for one conversation's ordered rows."""
    labeled_rows = with_faults([row[1:] for row in rows])
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    num_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = map(
        [row[2] for row in labeled_rows].count, ("blank", "duplicate", "truncated")
    )
    num_invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(labeled_rows)
    )
    cost, audit, turns = find_min_cost_repair(labeled_rows)
    digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
    return num_gaps, *fault_counts, num_invalid_transitions, cost, audit, digest
