"""Test run-length repair against an exhaustive edit search. All chat turns are synthetic and deliberately malformed."""

from __future__ import annotations

import random
from itertools import product

import pytest

from quartercast.llm import queries, turn_edits
from quartercast.llm.conversation_repair import (
    plan_repairs,
    repair_report,
    repaired_turns,
)
from tests.building import create_df
from tests.comparing import assert_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import LONG_TEXT, with_passthrough_columns
from tests.llm.plain_repair import (
    group_by_conversation,
    find_min_cost_repair,
    build_report_row,
)

ROLES = ("system", "user", "assistant", "tool")


def create_conversations_df(spark, rows):
    return with_passthrough_columns(
        create_df(spark, rows, "conv_id long, turn long, role string, text string")
    )


def decode_turns(symbols) -> list[tuple[str, str]]:
    return [
        (ROLES[symbol % 4], (f"{i}.", f"{i}", "")[symbol // 4])
        for i, symbol in enumerate(symbols)
    ]


def make_malformed_rows() -> list[tuple]:
    rng, rows = random.Random(1), []
    for conv_id in [None, *range(60)]:
        for _ in range(rng.choice([1, 2, 3, 6, 30])):
            turn, role = rng.choice([None, *range(25)]), rng.choice(
                [*ROLES, "user", "assistant", "", None, "User"]
            )
            text = rng.choice(
                [
                    None,
                    "",
                    " \t\n",
                    "Yes.",
                    "Why?\n",
                    "So ",
                    f"Say {turn}!",
                    f"Say {turn}",
                    "Bär 🐻",
                ]
            )
            rows += [(conv_id, turn, role, text)] * rng.choice([1, 1, 1, 2, 5])
    boundary_rows = [
        (100, -(2**63), "user", LONG_TEXT),
        (100, 2**63 - 1, "assistant", "." + " " * 100_000),
    ]
    return [
        *rows,
        *boundary_rows,
        *[(101, turn, "user", f"{turn}.") for turn in range(77)],
    ]


def test_short_conversations_get_lexicographically_first_min_cost_audit():
    editor = turn_edits.TurnEditor()
    for symbols in (
        symbols for length in range(5) for symbols in product(range(9), repeat=length)
    ):
        assert (
            editor.audit(symbols)[0] == find_min_cost_repair(decode_turns(symbols))[1]
        )


def test_matrix_powers_over_long_runs_match_reference_audit():
    rng = random.Random(2)
    editor = turn_edits.TurnEditor()
    for _ in range(40):
        symbols = [
            symbol
            for _ in range(4)
            for symbol in [rng.randrange(12)] * rng.choice([1, 2, 7, 16, 45])
        ]
        cost, audit, _ = find_min_cost_repair(decode_turns(symbols))
        assert editor.audit(symbols)[0] == audit
        assert (
            turn_edits.min_plus_matvec(
                editor.transition(symbols), turn_edits.FINAL_STATE_COSTS
            )[turn_edits.START]
            == cost
        )


def test_repairs_example_conversation(spark):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hi."),
        (7, 1, "user", "Hi."),
        (7, 4, "user", "Hello"),
    ]
    repairs_df = plan_repairs(create_conversations_df(spark, rows))
    assert_rows(
        repair_report(repairs_df).drop("repaired_sha256"),
        [(7, 2, 0, 1, 1, 2, 6, "KKDR")],
    )
    expected = [
        (0, "system", "Be brief."),
        (1, "user", "Hi."),
        (4, "assistant", "Hello"),
    ]
    assert (
        collect_sorted_rows(repaired_turns(repairs_df), "turn", "role", "text")
        == expected
    )


@pytest.mark.parametrize("block_turns", [2048, 5])
def test_reports_and_turns_match_reference_for_any_block_size(
    spark, no_broadcast, block_turns
):
    rows = make_malformed_rows()
    repairs_df = plan_repairs(
        create_conversations_df(spark, rows).repartition(3), block_turns=block_turns
    ).checkpoint()
    assert_rows(
        repair_report(repairs_df),
        [build_report_row(*entry) for entry in group_by_conversation(rows).items()],
    )
    assert all(
        sum(step.edit != "I" for step in row.edits) <= block_turns
        for row in repairs_df.collect()
    )

    repaired = {conv_id: () for conv_id, *_ in rows}
    for conv_id, _, _, *message in collect_sorted_rows(
        repaired_turns(repairs_df), "conv_id", "block_no", "step", "role", "text"
    ):
        repaired[conv_id] += (tuple(message),)
    assert repaired == {
        key: find_min_cost_repair([row[1:] for row in conv_rows])[2]
        for key, conv_rows in group_by_conversation(rows).items()
    }


def test_empty_input_returns_no_rows(spark):
    repairs_df = plan_repairs(create_conversations_df(spark, []))
    assert (
        repair_report(repairs_df).collect()
        == repaired_turns(repairs_df).collect()
        == []
    )


def test_typical_conversations_require_one_shuffle(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    assert (
        get_physical_plan(queries.repaired_conversations(spark, dataset_dir))
        .split("\n\n")[0]
        .count("Exchange")
        == 1
    )
    rows = collect_sorted_rows(
        spark.read.parquet(f"{dataset_dir}/conversations.parquet")
    )
    expected = [
        build_report_row(*entry) for entry in group_by_conversation(rows).items()
    ]
    assert_rows(queries.conversation_repairs(spark, dataset_dir), expected)
