"""Repair conversations to an optional system turn, then alternating user and assistant turns, ending with an answer.

Spark sorts the turns, detects their faults and splits them into blocks. Only a block's symbols are sent to Python,
where `turn_edits` chooses the edits; Spark then applies them to the texts.

Nearly every conversation fits in one block and needs one shuffle. Longer ones are sorted using range partitioning, and
their blocks are processed in parallel. Each block needs the cost of all later blocks and the state after all earlier
ones, which two scans compute from a few numbers per block. The resulting edits do not depend on the block size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    floor,
    get,
    greatest,
    lag,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from quartercast.llm import turn_edits
from quartercast.llm.columns import text_key
from quartercast.operators.skew import lookup_join, add_large_group_row_number
from quartercast.scratch import materialize_as_table

BLOCK_TURNS = 2048
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_TURN_ORDER = ["turn", "role", "text"]
_BLOCK_KEY = ["conversation", "block_no"]
_SCAN_ROWS = 1000


def _add_turn_context(turns: DataFrame) -> DataFrame:
    """Add each turn's 1-based `position`, the `previous` turn and role, and an `is_repeat` flag for duplicates."""
    turn_window = Window.partitionBy("conversation").orderBy(*_TURN_ORDER)
    previous = lag(struct("turn", "role")).over(turn_window)
    numbered = turns.withColumns(
        {"position": row_number().over(turn_window).cast("long"), "previous": previous}
    )
    first_position = F.min("position").over(
        Window.partitionBy("conversation", "role", "text")
    )
    return numbered.withColumn("is_repeat", col("position") > first_position)


def _add_turn_context_by_joins(turns: DataFrame) -> DataFrame:
    """Like `_add_turn_context`, but use joins to handle conversations that are too long for one task."""
    numbered = materialize_as_table(
        add_large_group_row_number(turns, "conversation", _TURN_ORDER, "position")
    )
    keyed = numbered.withColumn("text_key", text_key())
    dedup_key = ["conversation", "role", "text_key"]
    occurrences = keyed.groupBy(*dedup_key).agg(
        F.min("position").alias("first"), count("*").alias("times")
    )
    with_first = lookup_join(
        keyed, materialize_as_table(occurrences.where("times > 1")), dedup_key, "left"
    )
    lagged = numbered.selectExpr(
        "conversation", "position + 1 AS position", "struct(turn, role) AS previous"
    )
    with_previous = with_first.join(lagged, ["conversation", "position"], "left")
    return with_previous.withColumn(
        "is_repeat", coalesce(col("position") > col("first"), lit(False))
    )


def _blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Return one row per block: its `turns` with `fault` and `symbol`, and its `gaps` and `illegal` counts."""
    text = col("text")
    role_initial = substring("role", 1, 1)
    fault = col("fault")
    last_char = right(rtrim(text, lit(" \t\n\x0b\x0c\r")), lit(1))
    first_fault = (
        when(last_char == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    role = when(role_initial == "s", turn_edits.SYSTEM).when(
        role_initial == "u", turn_edits.USER
    )
    role = role.when(role_initial == "a", turn_edits.ASSISTANT).otherwise(
        turn_edits.OTHER
    )
    severity = when(fault.isNull(), turn_edits.SOUND).when(
        fault == "truncated", turn_edits.TRUNCATED
    )
    symbol = severity.otherwise(turn_edits.UNUSABLE) * len(turn_edits.ROLES) + role

    gap_size = greatest(
        col("turn").cast("decimal(20,0)") - col("previous.turn") - 1, lit(0)
    )
    role_transition = concat(substring("previous.role", 1, 1), role_initial)
    block_no = floor((col("position") - 1) / block_turns).alias("block_no")
    annotated = turns.withColumn("fault", first_fault).withColumn("symbol", symbol)
    return annotated.groupBy("conversation", block_no).agg(
        sort_array(
            collect_list(struct("position", *_TURN_ORDER, "fault", "symbol"))
        ).alias("turns"),
        F.sum(gap_size).alias("gaps"),
        count_if(~role_transition.isin("su", "ua", "au")).alias("illegal"),
    )


def _apply_editor_kernel(
    kernel: Callable, return_type: str, *columns: Column | str
) -> Column:
    """Apply a kernel to the given columns of each row, passing a `TurnEditor` as the first argument."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(*batch: pa.Array) -> pa.Array:
        editor = turn_edits.TurnEditor()
        return pa.array(
            [
                kernel(editor, *row)
                for row in zip(*[column.to_pylist() for column in batch])
            ],
            arrow_type,
        )

    return apply(*columns)


def _scan(
    blocks: DataFrame, value: Column, scan_fn: Callable, result_ddl: str, order: Column
) -> DataFrame:
    """Stream each conversation's (block_no, `value`) pairs through `scan_fn`, which yields (block_no, result) pairs."""
    inputs = blocks.select(*_BLOCK_KEY, value.alias("value"))
    schema = inputs.select(*_BLOCK_KEY).schema.add(DataType.fromDDL(result_ddl)[0])
    arrow_schema = to_arrow_schema(schema)

    def apply(arrow_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in arrow_batches for row in batch.to_pylist())
        results = (
            dict(zip(arrow_schema.names, (conversation, *pair)))
            for conversation, group in groupby(rows, itemgetter("conversation"))
            for pair in scan_fn(map(itemgetter("block_no", "value"), group))
        )
        while chunk := list(islice(results, _SCAN_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        inputs.repartition("conversation")
        .sortWithinPartitions("conversation", order)
        .mapInArrow(apply, schema)
    )


def _add_block_boundary_states(blocks: DataFrame) -> DataFrame:
    """Add each block's `costs_after` (null for the last block) and its entry `state` under the chosen edits."""

    def scan_backward(transitions: Iterator) -> Iterator:
        costs = None
        for block_no, transition in transitions:
            yield block_no, costs
            costs = turn_edits.min_plus_matvec(
                transition, costs or turn_edits.FINAL_STATE_COSTS
            )

    def get_exit_states(
        editor: turn_edits.TurnEditor,
        symbols: list[int],
        costs_after: list[float] | None,
    ) -> list[int]:
        return [
            editor.audit(symbols, state, costs_after)[1] for state in turn_edits.STATES
        ]

    def scan_forward(block_exit_states: Iterator) -> Iterator:
        state = turn_edits.START
        for block_no, exit_by_entry in block_exit_states:
            yield block_no, state
            state = exit_by_entry[state]

    symbols = blocks.select(*_BLOCK_KEY, "turns.symbol")
    transition = _apply_editor_kernel(
        turn_edits.TurnEditor.transition, "array<array<double>>", "symbol"
    )
    costs = materialize_as_table(
        _scan(
            symbols,
            transition,
            scan_backward,
            "costs_after array<double>",
            desc("block_no"),
        )
    )
    exit_by_entry = _apply_editor_kernel(
        get_exit_states, "array<int>", "symbol", "costs_after"
    )
    states = _scan(
        symbols.join(costs, _BLOCK_KEY),
        exit_by_entry,
        scan_forward,
        "state int",
        asc("block_no"),
    )
    return blocks.join(materialize_as_table(costs.join(states, _BLOCK_KEY)), _BLOCK_KEY)


def _compute_block_edits(blocks: DataFrame) -> DataFrame:
    def plan_edits(
        editor: turn_edits.TurnEditor,
        symbols: list[int],
        state: int,
        costs_after: list[float] | None,
    ) -> list:
        return list(
            turn_edits.iter_edits(
                editor.audit(symbols, state, costs_after)[0], symbols, state
            )
        )

    def apply_edit(step: Column) -> Column:
        edit = step["edit"]
        turn = get("turns", step["place"])
        new_role = when(step["answers"], "assistant").otherwise("user")
        penalty = when(
            turn["fault"] == "truncated", turn_edits.TRUNCATED_COST
        ).otherwise(0)
        cost = when(edit == "D", turn_edits.DELETE_COST).when(
            edit == "I", turn_edits.INSERT_COST
        )
        return struct(
            edit.alias("edit"),
            turn["turn"].alias("turn"),
            when(edit.isin("I", "R"), new_role).otherwise(turn["role"]).alias("role"),
            coalesce(turn["text"], lit("")).alias("text"),
            turn["fault"].alias("fault"),
            cost.when(edit == "R", turn_edits.REROLE_COST + penalty)
            .otherwise(penalty)
            .alias("cost"),
        )

    step_type = "array<struct<edit: string, place: int, answers: boolean>>"
    edits = transform(
        _apply_editor_kernel(
            plan_edits, step_type, "turns.symbol", "state", "costs_after"
        ),
        apply_edit,
    )
    return blocks.select(
        "conversation.conv_id",
        "block_no",
        "is_whole",
        "gaps",
        "illegal",
        edits.alias("edits"),
    )


def plan_repairs(
    conversations: DataFrame, *, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Compute minimum-cost edits for (conv_id, turn, role, text) rows, as input to `repaired_turns` or `repair_report`.

    A turn's fault is the first match among `blank` (only ASCII whitespace), `duplicate` (same role and text as an
    earlier turn) and `truncated` (does not end in `.`, `!` or `?`). Roles are matched by their first letter. Keeping a
    turn is free; reassigning it to the user or the assistant costs 2, inserting an empty turn 2, and deleting a turn 3.
    Blank and duplicate turns must be deleted, and retaining a truncated turn costs 1 extra. Ties are broken by the
    lexicographic order of the one-letter edit codes.

    Returns one row per block of `block_turns` turns: `conv_id`, `block_no`, `is_whole` (whether the block is the entire
    conversation), the counts of `gaps` and `illegal` role transitions, and `edits` as structs of
    (edit, turn, role, text, fault, cost).

    Turns are ordered by `turn`, nulls first, and then by role and text; a repeated row counts as a duplicate. A null
    role or text is replaced by a single space, and rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input gives empty output.
    """
    coalesced = [coalesce(name, lit(" ")).alias(name) for name in ("role", "text")]
    turns = conversations.select(
        struct("conv_id").alias("conversation"), col("turn").cast("long"), *coalesced
    )
    oversized = materialize_as_table(
        turns.groupBy("conversation").count().where(col("count") > block_turns)
    )
    null_costs = lit(None).cast("array<double>")
    single_block_columns = {
        "state": lit(turn_edits.START),
        "costs_after": null_costs,
        "is_whole": lit(True),
    }
    if oversized.isEmpty():
        return _compute_block_edits(
            _blocks(_add_turn_context(turns), block_turns).withColumns(
                single_block_columns
            )
        )

    short_df, long_df = (
        lookup_join(turns, oversized, ["conversation"], how)
        for how in ("left_anti", "left_semi")
    )
    whole_df = _blocks(_add_turn_context(short_df), block_turns).withColumns(
        single_block_columns
    )
    split_df = _add_block_boundary_states(
        materialize_as_table(_blocks(_add_turn_context_by_joins(long_df), block_turns))
    )
    return _compute_block_edits(whole_df).union(
        _compute_block_edits(split_df.withColumn("is_whole", lit(False)))
    )


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return one row per repaired turn: conv_id, role, text, its `edit` and `fault`, and its original `turn` number.

    Sort by `block_no` and then `step` to get the turn order within a conversation.
    """
    steps = repairs.select(
        "conv_id", "block_no", posexplode("edits").alias("step", "done")
    )
    return (
        steps.where("done.edit != 'D'")
        .select("conv_id", "block_no", "step", "done.*")
        .drop("cost")
    )


def repair_report(repairs: DataFrame) -> DataFrame:
    """Return one row per `conv_id` with the `COUNT_COLUMNS`, the edit codes as `audit`, and `repaired_sha256`.

    `gaps` counts skipped turn numbers and is null if the count overflows a long. `illegal` counts role transitions
    other than system-user, user-assistant and assistant-user. The digest is computed over the `role:text` lines.
    SHA-256 cannot be computed in parallel, so the blocks of a long conversation are hashed sequentially.
    `audit`, with one letter per edit, is the only value whose size grows with the conversation.
    """

    def hash_lines(block_lines: Iterator) -> Iterator:
        sha256, separator = hashlib.sha256(), ""
        for _, lines in block_lines:
            if lines:
                sha256.update((separator + "\n".join(lines)).encode())
                separator = "\n"
        yield 0, sha256.hexdigest()

    def count_faults(fault: str) -> Column:
        return size(F.filter("edits.fault", lambda x: x == fault)).alias(fault)

    blocks = repairs.withColumn("conversation", struct("conv_id"))
    retained_steps = F.filter("edits", lambda step: step["edit"] != "D")
    lines = transform(
        retained_steps, lambda step: concat_ws(":", step["role"], step["text"])
    )
    summaries = blocks.select(
        *[*_BLOCK_KEY, "gaps", "illegal", *map(count_faults, FAULT_TYPES)],
        aggregate("edits.cost", lit(0), lambda acc, cost: acc + cost).alias("cost"),
        struct("block_no", array_join("edits.edit", "").alias("initials")).alias(
            "audit"
        ),
        when(col("is_whole"), sha2(array_join(lines, "\n"), 256)).alias("digest"),
    )
    streamed_digests = _scan(
        blocks.where("NOT is_whole"),
        lines,
        hash_lines,
        "digest string",
        asc("block_no"),
    )
    return (
        summaries.unionByName(streamed_digests, allowMissingColumns=True)
        .groupBy("conversation.conv_id")
        .agg(
            *[F.sum(name).try_cast("long").alias(name) for name in COUNT_COLUMNS],
            array_join(sort_array(collect_list("audit"))["initials"], "").alias(
                "audit"
            ),
            F.max("digest").alias("repaired_sha256"),
        )
    )
