"""Check whole and segmented conversation repair against a reference edit-script search. All chat data is synthetic."""

import hashlib
import re
from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from reelcare.llm import conversations, hirschberg
from reelcare.llm.conversations import (
    audit_repairs,
    repair_conversations,
    get_repaired_messages,
)
from reelcare.llm.turn_taking import (
    CLOSING,
    EMPTY,
    FINISHED,
    EditCosts,
    TurnRepairAutomaton,
)
from tests.llm.plain_repair import (
    find_min_cost_repair,
    find_first_faults,
    reference_audit,
)
from tests.support import assert_same_rows, make_df, collect_tuples

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
ENDINGS = [".", "!", "?", ". \n", "😀.", ".", ".", "", ".'", "。"]


def random_messages(rng, count):
    def random_text():
        return rng.choice(
            [
                None,
                "",
                " \t\r\n",
                "Again.",
                "\xa0",
                *(f"Say {rng.random()}{end}" for end in ENDINGS),
            ]
        )

    return [
        (rng.choice([None, turn // 2, *[turn] * 8]), rng.choice(ROLES), random_text())
        for turn in range(count)
    ]


def expected_audits(rows, costs=EditCosts()):
    conv_ids = {row[0] for row in rows}
    return [
        (
            conv_id,
            *reference_audit([row[1:] for row in rows if row[0] == conv_id], costs),
        )
        for conv_id in conv_ids
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(3, 4, 1, 1)]
)
def test_short_conversations_get_lexicographically_first_min_cost_script(costs):
    automaton = TurnRepairAutomaton(costs)
    templates = [
        *product(["system", "user", "assistant", "?"], ["{}.", "{}"]),
        ("user", ""),
    ]
    for sequence in (
        sequence
        for length in range(5)
        for sequence in product(templates, repeat=length)
    ):
        messages = [(role, text.format(i)) for i, (role, text) in enumerate(sequence)]
        kinds = [
            role[0] + (fault or "")
            for (role, _), fault in zip(messages, find_first_faults(messages))
        ]
        script = automaton.repair([*kinds, CLOSING])
        actual = sum(cost for *_, cost in script), "".join(
            edit for _, edit, _, _ in script
        )
        assert actual == find_min_cost_repair(messages, costs)[:2]


def test_path_over_composed_steps_matches_full_path_at_segment_boundaries():
    rng = Random(2)
    automaton = TurnRepairAutomaton(EditCosts(1, 1, 1, 1))
    for _ in range(300):
        steps = automaton.steps(
            [*rng.choices(["s", "u", "a", "?", "utruncated", "ablank"], k=23), CLOSING]
        )
        composed_steps = [
            hirschberg.as_one_step(steps[start : start + 4])
            for start in range(0, 24, 4)
        ]
        full_path = hirschberg.find_min_cost_path(steps, EMPTY, FINISHED)
        assert (
            hirschberg.find_min_cost_path(composed_steps, EMPTY, FINISHED)
            == full_path[::4]
        )


@pytest.mark.parametrize(
    "segment_length, costs",
    [(256, EditCosts()), (3, EditCosts()), (5, EditCosts(3, 4, 1, 1))],
)
def test_audits_match_reference(
    monkeypatch, everything_is_large, segment_length, costs
):
    monkeypatch.setattr(conversations, "SEGMENT_LENGTH", segment_length)
    rng = Random(segment_length)
    lengths = {
        None: 12,
        -(2**63): 27,
        99: 28,
        **{conv_id: conv_id % 11 for conv_id in range(60)},
    }
    rows = [
        (conv_id, *message)
        for conv_id, length in lengths.items()
        for message in random_messages(rng, length)
    ]
    rows += [
        *rows[::9],
        (100, 0, "user", "long " * 200_000 + "?"),
        (100, 7, "assistant", "Yes."),
    ]
    edits_df = repair_conversations(
        make_df(MESSAGES_SCHEMA, rng.sample(rows, len(rows))).repartition(3), costs
    )
    assert_same_rows(audit_repairs(edits_df), expected_audits(rows, costs))


def test_repaired_messages_have_contiguous_turns_in_reference_order(
    everything_is_large,
):
    rng = Random(7)
    lengths = {None: 28, 50: 28, **{conv_id: conv_id for conv_id in range(1, 10)}}
    rows = [
        (conv_id, *message)
        for conv_id, length in lengths.items()
        for message in random_messages(rng, length)
    ]
    rows.append((60, 0, "user", " "))
    messages = get_repaired_messages(
        repair_conversations(make_df(MESSAGES_SCHEMA, rows))
    ).toArrow()
    assert messages.column_names == ["conv_id", "turn", "role", "text", "edit"]
    for conv_id, *_, digest in expected_audits(rows):
        conv_messages = sorted(
            row[1:4] for row in collect_tuples(messages) if row[0] == conv_id
        )
        assert [turn for turn, _, _ in conv_messages] == list(range(len(conv_messages)))
        assert (
            hashlib.sha256(
                "\n".join(f"{role}:{text}" for _, role, text in conv_messages).encode()
            ).hexdigest()
            == digest
        )


def test_repair_produces_expected_edits_and_preserves_extra_columns():
    rows = [
        (1, 0, "system", "Be brief.", {"n": 0}),
        (1, 1, "user", "Hello?", {"n": 1}),
        (1, 1, "user", "Hello?", {"n": 2}),
        (1, 2, "user", "Hi!", {"n": 3}),
        (1, 5, "user", "And then", {"n": 4}),
    ]
    conflicting_columns = dict.fromkeys(
        ["doc", "conversation", "count", "seen", "edit", "segment"], F.lit("extra")
    )
    messages_df = make_df(
        f"{MESSAGES_SCHEMA}, marks map<string, int>", rows
    ).withColumns(conflicting_columns)
    edits_df = repair_conversations(messages_df, EditCosts(delete=9, insert=2)).orderBy(
        "segment", "step"
    )
    # Ending in R, K, I also costs 8, but loses the lexicographic tie-break.
    assert collect_tuples(
        edits_df.selectExpr(
            "edit", "fault", "cost", "turn", "role", "text", "marks.n", "doc"
        )
    ) == [
        ("K", None, 0, 0, "system", "Be brief.", 0, "extra"),
        ("K", None, 0, 1, "user", "Hello?", 1, "extra"),
        ("D", "duplicate", 9, 1, "user", "Hello?", 2, "extra"),
        ("I", None, 2, None, "assistant", "", None, None),
        ("K", None, 0, 2, "user", "Hi!", 3, "extra"),
        ("R", "truncated", 6, 5, "assistant", "And then", 4, "extra"),
    ]


def test_large_conversation_is_repaired_across_partitions(spark, everything_is_large):
    role_expr = "element_at(array('user', 'assistant'), int(pmod(IF(id % 50 = 7, hash(id), id), 2)) + 1) AS role"
    messages_df = spark.range(20_000).selectExpr(
        "1L conv_id", "id turn", role_expr, "IF(id % 3 = 0, 0, id) || '.' AS text"
    )
    edits = repair_conversations(messages_df).select(
        "segment", "step", "edit", "role", F.spark_partition_id()
    )
    edits, input_rows = sorted(collect_tuples(edits)), collect_tuples(
        messages_df, "role", "text"
    )
    kinds = [
        role[0] + (fault or "")
        for (role, _), fault in zip(input_rows, find_first_faults(input_rows))
    ]
    assert [row[2] for row in edits] == [
        edit
        for _, edit, _, _ in TurnRepairAutomaton(EditCosts()).repair([*kinds, CLOSING])
    ]
    assert re.fullmatch(
        "(ua)+", "".join(role[0] for _, _, edit, role, _ in edits if edit != "D")
    )
    assert max(Counter(row[4] for row in edits).values()) < len(edits) / 3


def test_handles_empty_input_and_rejects_invalid_costs():
    assert audit_repairs(repair_conversations(make_df(MESSAGES_SCHEMA, []))).isEmpty()
    assert get_repaired_messages(
        repair_conversations(make_df(MESSAGES_SCHEMA, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        repair_conversations(make_df(MESSAGES_SCHEMA, []), EditCosts(insert=0))
