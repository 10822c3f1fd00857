"""Test conversation repair against a brute-force reference. All chat turns are synthetic."""

import random
from itertools import groupby, product

import pytest

from closebook.llm.agenda import (
    EditCosts,
    cheapest_steps,
    iter_best_derivations,
    build_transitions,
)
from closebook.llm.conversations import repair_conversations
from tests.llm.corpus import ODD_TEXTS, create_df, row_counter, with_conflicting_columns
from tests.llm.repairs import (
    find_min_cost_repair,
    group_ordered_turns,
    expected_report,
    with_faults,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

# Small enough that a segment has about three rows and a long conversation needs four merge levels.
SMALL_SIZE_OPTIONS = {"segment_bytes": 3000, "fan_in": 4}


def test_agenda_search_matches_exhaustive_search():
    faults = {"x": "blank", "U": "truncated", "A": "truncated"}
    for sequence in (
        codes for length in range(4) for codes in product("suaoUAx", repeat=length)
    ):
        labeled_rows = [(code.lower(), "", faults.get(code)) for code in sequence]
        steps = cheapest_steps("".join(sequence) + "$", EditCosts())
        actual = sum(step.cost for step in steps), "".join(step.edit for step in steps)
        assert (
            actual
            == find_min_cost_repair(labeled_rows, exhaustive=True)[:2]
            == find_min_cost_repair(labeled_rows)[:2]
        )


def test_items_are_finalised_once_in_ascending_weight_order():
    derivations = list(
        iter_best_derivations(build_transitions("suuaxAouaua$", EditCosts()), 0)
    )
    assert [d[:2] for d in derivations] == sorted(d[:2] for d in derivations)
    assert len({d.item for d in derivations}) == len(derivations)


def test_custom_costs_change_selected_edits():
    assert [step.edit for step in cheapest_steps("uau$", EditCosts())] == list("KKKI")
    assert [step.edit for step in cheapest_steps("uau$", EditCosts(insert=9))] == list(
        "KKD"
    )
    with pytest.raises(ValueError, match="insert"):
        EditCosts(insert=0)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng, rows = random.Random(13), []
    noise_roles = ["user", "assistant", "system", "tool", "User", "admin", "", None]
    for conv_id, length in [
        *enumerate(rng.choices(range(1, 9), k=150)),
        (None, 9),
        (900, 300),
    ]:
        for turn in range(length):
            role = rng.choice([("user", "assistant")[turn % 2]] * 12 + noise_roles)
            lines = [f"Line {turn}{suffix}" for suffix in (".", "?\n", "! ", "")]
            text = rng.choice(lines * 4 + ODD_TEXTS)
            turn_number = rng.choice([turn] * 12 + [None, turn - 1, turn + 5, -3])
            rows += [(conv_id, turn_number, role, text)] * rng.choice([1] * 9 + [2])
    rows += [(901, 0, "user", "Again.")] * 40 + [
        (902, n, "user", f"Only {n}.") for n in range(41)
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("sizes", [{}, SMALL_SIZE_OPTIONS], ids=["whole", "segments"])
def test_reports_and_turns_match_reference(spark, rows, sizes):
    input_df = with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
    repair = repair_conversations(input_df, **sizes)
    conversations = group_ordered_turns(rows)
    assert row_counter(repair.report()) == row_counter(
        [(n, *expected_report(conv_rows)) for n, conv_rows in conversations.items()]
    )

    turns = repair.turns().orderBy("conv_id", "position").collect()
    actual = {
        n: [(r.role, r.text) for r in conv_rows]
        for n, conv_rows in groupby(turns, lambda r: r.conv_id)
    }
    expected = {
        n: find_min_cost_repair(with_faults([row[1:] for row in conv_rows]))[2]
        for n, conv_rows in conversations.items()
    }
    assert actual == {
        conv_id: conv_rows for conv_id, conv_rows in expected.items() if conv_rows
    }
    assert all((row.edit == "I") == (row.others is None) for row in turns)
    assert repair.edits().filter("edit != 'I'").count() == len(rows)


def test_large_conversation_and_long_text_are_split_into_bounded_segments(
    spark, as_if_large
):
    rows = [
        (1, n, ("user", "assistant")[n % 2], f"Turn {n}.")
        for n in range(6000)
        if n != 4001
    ]
    long_text_rows = [(2, 0, "user", "word " * 1_000_000), (2, 1, "assistant", "Yes.")]
    repair = repair_conversations(create_df(spark, rows + long_text_rows, TURNS_SCHEMA))
    assert repair.long.selectExpr("max(size(rows))").first()[0] <= 1024
    first, second = sorted(repair.report().collect())
    assert first[1:8] == (1, 0, 0, 0, 1, 3, "K" * 4001 + "I" + "K" * 1998)
    assert second[1:] == expected_report(group_ordered_turns(long_text_rows)[2])


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(create_df(spark, [], TURNS_SCHEMA))
    assert repair.report().collect() == repair.turns().collect() == []
