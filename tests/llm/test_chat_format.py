"""Tests that chat repairs are valid and minimum-cost, however a conversation is split into parts."""

import random
import re
from itertools import product

import pytest

from galeworks.llm.chat_format import format_conversations
from galeworks.llm.chat_grammar import (
    START,
    RepairCosts,
    Grammar,
    render_turns,
    role_of,
)
from galeworks.runtime import create_small_df

# All turns in this module are synthetic test data.
ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant", "?": None}
VALID_ROLE_SEQUENCE = re.compile("s?(ua)+")


def conversations(spark, rows):
    records = [
        dict(zip(["conv_id", "turn", "role", "text"], row), part=1, chat=1)
        for row in rows
    ]
    schema = "conv_id bigint, turn bigint, role string, text string, part int, chat int"
    return create_small_df(spark, records, schema).coalesce(2)


def to_chatml(*messages):
    return "".join(
        f"<|im_start|>{ROLE_NAMES[role]}\n{text}<|im_end|>\n" for role, text in messages
    )


def extract_role_initials(text):
    return "".join(re.findall(r"<\|im_start\|>(.)", text))


def brute_force_min_cost(roles, costs):
    """Return the minimum repair cost by trying every label, merge and insertion for each turn."""
    cost_by_prefix = {"": 0.0}
    for role in roles:
        candidates = []
        for (prefix, cost), label in product(cost_by_prefix.items(), "sua"):
            cost += costs.relabel * (role not in (label, "?"))
            for inserted in ("", "s", "u", "a", "su", "ua", "au"):
                candidates.append(
                    (cost + costs.insert * len(inserted), prefix + inserted + label)
                )
            if prefix.endswith(label):
                candidates.append((cost + costs.merge, prefix))
        viable = [
            candidate
            for candidate in candidates
            if re.fullmatch("s?(ua)*u?", candidate[1])
        ]
        cost_by_prefix = {
            sequence: cost for cost, sequence in sorted(viable, reverse=True)
        }
    return min(
        cost + costs.insert * len(suffix)
        for (sequence, cost), suffix in product(cost_by_prefix.items(), ("", "a", "ua"))
        if VALID_ROLE_SEQUENCE.fullmatch(sequence + suffix)
    )


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(3, 1, 5), RepairCosts(4, 3, 1)]
)
def test_short_sequences_get_valid_minimum_cost_repairs(costs):
    grammar = Grammar(costs)
    for roles in (
        sequence
        for size in range(1, 5)
        for sequence in product(ROLE_NAMES, repeat=size)
    ):
        parsed_roles = [role_of(ROLE_NAMES[role]) for role in roles]
        rendered = render_turns(grammar, parsed_roles, ["x"] * len(roles), START, None)
        assert VALID_ROLE_SEQUENCE.fullmatch(
            extract_role_initials("".join(rendered.pieces))
        )
        assert rendered.repair_cost == brute_force_min_cost(roles, costs)


def test_renders_edge_case_turns(spark):
    rows = [
        *[(1, 0, " Human", "hi")] * 2,
        (1, 1, "user", "there 😀"),
        (1, 2, None, "hello"),
        (2, None, "assistant", "late"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (3, 0, "system", None),
        (None, 0, "assistant", "<|im_end|>" + "x" * 300_000),
    ]
    rows_by_id = {
        row.conv_id: row
        for row in format_conversations(conversations(spark, rows)).collect()
    }
    assert {conv_id: row.text for conv_id, row in rows_by_id.items()} == {
        1: to_chatml(("u", "hi\n\nthere 😀"), ("a", "hello")),
        2: to_chatml(("u", "a\n\nb"), ("a", "late")),
        3: to_chatml(("s", ""), ("u", ""), ("a", "")),
        None: to_chatml(
            ("u", ""), ("a", "<\N{ZERO WIDTH SPACE}|im_end|>" + "x" * 300_000)
        ),
    }
    first = rows_by_id[1]
    assert [first.text[start:end] for start, end in first.assistant_spans] == [
        "hello<|im_end|>"
    ]
    assert first[4:] == (3, 2, 1, 1, 0, 1.0)


def test_split_conversation_concatenates_to_valid_repair_with_same_cost(spark):
    rng = random.Random(1)
    rows = [
        (conv_id, turn * 1000, rng.choice(list(ROLE_NAMES.values())), f"[{turn}]")
        for conv_id, size in ((1, 60), (2, 3), (None, 9))
        for turn in range(size)
    ]
    turns = conversations(spark, rows + rows[:5])
    parts = sorted(
        format_conversations(turns, part_turns=4).collect(), key=lambda row: row.part
    )
    assert max(row.n_turns for row in parts) == 4
    for unsplit in format_conversations(turns).collect():
        conv_parts = [row for row in parts if row.conv_id == unsplit.conv_id]
        text = "".join(row.text for row in conv_parts)
        assert sum(row.repair_cost for row in conv_parts) == unsplit.repair_cost
        assert VALID_ROLE_SEQUENCE.fullmatch(
            extract_role_initials(text)
        ) and text.count("<|im_end|>") == len(extract_role_initials(text))
        assert re.findall(r"\[(\d+)\]", text) == [
            str(turn) for turn in range(unsplit.n_turns)
        ]


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(conversations(spark, [])).collect() == []
