"""Tests for conversation repair. All turns are synthetic, and many are deliberately corrupted."""

import random
from collections import defaultdict
from itertools import product

import pytest

from recordloom.llm.conversations import (
    DEFAULT_COSTS,
    METRIC_COLUMNS,
    repair_conversations,
)
from recordloom.llm.role_grammar import ACCEPTED, END, START, EditCosts, best_parses
from tests.llm.corpus import with_conflicting_columns
from tests.llm.exhaustive import brute_force_min_cost_repair, reference_repair
from tests.tables import (
    collect_dicts,
    create_dataframe,
    get_physical_plan,
    collect_sorted_tuples,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def generate_noisy_turns(conv_id: int | None, count: int) -> list[tuple]:
    rng = random.Random(f"{conv_id}")
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    rows = []
    for turn in range(count):
        utterance = f"line {rng.randrange(2 * count)}" + rng.choice(
            [".", "?", "! \n", ".", ""]
        )
        text = rng.choice([utterance] * 8 + [None, "", " \x0b\t", "\xa0", "Same."])
        turn_number = rng.choice([2 * turn] * 8 + [None, 4])
        rows += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
            [1] * 9 + [2]
        )
    return rows


def expected_repairs(rows: list[tuple]) -> dict:
    by_conversation = defaultdict(list)
    for conv_id, turn, role, text in rows:
        by_conversation[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: reference_repair(turns) for conv_id, turns in by_conversation.items()
    }


def merge_conversation_pages(pages: list[dict]) -> dict:
    merged = defaultdict(
        lambda: dict.fromkeys(METRIC_COLUMNS, 0) | {"audit": "", "messages": []}
    )
    for page in sorted(pages, key=lambda page: page["page_nbr"]):
        page["messages"] = [tuple(message.values()) for message in page["messages"]]
        for name in merged[page["conv_id"]]:
            merged[page["conv_id"]][name] += page[name]
    return merged


def test_parser_matches_brute_force_repair():
    short_sequences = [
        "".join(sequence)
        for size in range(3)
        for sequence in product("suaxSUA-", repeat=size)
    ]
    rng = random.Random(0)
    for symbols in short_sequences + [
        "".join(rng.choices("suaxSUA-", k=3)) for _ in range(30)
    ]:
        parse = best_parses(symbols + END, START, DEFAULT_COSTS)[ACCEPTED]
        assert (parse.cost, parse.audit) == brute_force_min_cost_repair(
            symbols
        ), symbols


def test_repair_applies_each_edit_type(spark):
    rows = [
        *[
            (1, 0, "system", "Be brief."),
            (1, 1, "user", "Hi?"),
            (1, 2, "assistant", "Hello!"),
        ],
        *[(2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 3, "user", "Hello!")],
        *[(3, 0, "user", "Cut of"), (3, 1, "assistant", " ")],
    ]
    repaired_df = repair_conversations(create_dataframe(spark, rows, TURN_SCHEMA))
    assert collect_sorted_tuples(
        repaired_df, "conv_id", *METRIC_COLUMNS, "audit", "messages.role"
    ) == [
        (1, 0, 0, 0, 0, 0, 0, "KKK", ["system", "user", "assistant"]),
        (2, 2, 0, 1, 0, 2, 3, "KDR", ["user", "assistant"]),
        (3, 0, 1, 0, 1, 0, 4, "DD", []),
    ]
    assert get_physical_plan(repaired_df).count("Exchange") == 1

    custom_costs_df = repair_conversations(
        create_dataframe(spark, rows[-2:], TURN_SCHEMA), costs=EditCosts(9, 9, 1, 1)
    )
    assert collect_sorted_tuples(
        custom_costs_df,
        "cost",
        "audit",
        "messages.turn",
        "messages.role",
        "messages.text",
    ) == [(11, "KDI", [0, None], ["user", "assistant"], ["Cut of", ""])]


def test_edge_case_rows_get_min_cost_repair(spark):
    rows = [
        row
        for conv_id in [None, *range(300)]
        for row in generate_noisy_turns(conv_id, 7)
    ]
    long_text = "word " * 400_000
    rows += [
        (-1, turn, "user", long_text + suffix)
        for turn, suffix in enumerate([".", "!", "."])
    ]
    pages = collect_dicts(
        repair_conversations(
            with_conflicting_columns(create_dataframe(spark, rows, TURN_SCHEMA))
        )
    )
    assert all(page["page_nbr"] == 1 and page["last_page"] for page in pages)
    assert merge_conversation_pages(pages) == expected_repairs(rows)


def test_paginated_repair_matches_whole_conversation_repair(unbroadcast):
    turn_counts = {None: 40, 1: 400, 2: 3, 3: 8, 4: 9, 5: 17}
    rows = [
        row
        for conv_id, count in turn_counts.items()
        for row in generate_noisy_turns(conv_id, count)
    ]
    rows += [(6, 1, "user", "Again.")] * 50 + [(6, 2, "user", "Enough.")]
    random.Random(0).shuffle(rows)
    pages = collect_dicts(
        repair_conversations(
            create_dataframe(unbroadcast, rows, TURN_SCHEMA), page_turns=8
        )
    )
    assert max(len(page["audit"].replace("I", "")) for page in pages) == 8
    assert sum(page["last_page"] for page in pages) == len(turn_counts) + 1
    assert merge_conversation_pages(pages) == expected_repairs(rows)


def test_empty_input_returns_no_rows_and_zero_edit_cost_is_rejected(spark):
    assert (
        collect_dicts(repair_conversations(create_dataframe(spark, [], TURN_SCHEMA)))
        == []
    )
    with pytest.raises(ValueError, match="positive"):
        repair_conversations(
            create_dataframe(spark, [], TURN_SCHEMA), costs=EditCosts(insert=0)
        )
