"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

The search uses only lengths. They are hash-partitioned into shards of bounded size, and each shard is packed by
best-fit decreasing and improved by swaps (`bin_search`). Full sequences are final. Underfull sequences from all shards
are repartitioned so that swaps can continue across former shards, until an iteration no longer reduces the count.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quartercast.llm.bin_search import best_fit_decreasing, improve_by_swaps
from quartercast.llm.tokenizing import SEQUENCE_TOKENS
from quartercast.operators.skew import add_global_row_number, unique_column_name
from quartercast.scratch import materialize_as_table


def _pack_shards(
    items: DataFrame, num_shards: int, iteration: int, capacity: int
) -> DataFrame:
    def pack_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("item", ignore_index=True)
        lengths = shard["length"].tolist()
        bins = (
            shard.groupby("sequence_id").indices.values()
            if iteration
            else best_fit_decreasing(lengths, capacity)
        )
        first_in_bin = np.empty(len(shard), int)
        for members in improve_by_swaps(bins, lengths, capacity):
            first_in_bin[members] = min(members)
        lengths_by_bin = shard["length"].groupby(first_in_bin)
        return shard[["item", "length"]].assign(
            sequence_id=shard["item"].to_numpy()[first_in_bin],
            offset=lengths_by_bin.cumsum() - shard["length"],
            fill=lengths_by_bin.transform("sum"),
        )

    sharded = items.withColumn(
        "shard", pmod(xxhash64("sequence_id", lit(iteration)), lit(num_shards))
    )
    schema = "item long, length long, sequence_id long, offset long, fill long"
    return sharded.groupBy("shard").applyInPandas(pack_shard, schema)


def pack_pieces(
    pieces: DataFrame, *, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 10_000
) -> DataFrame:
    """Add a `sequence_id` and a contiguous `offset` within that sequence to rows that have a `length`.

    Every row is assigned exactly once, including duplicates, and an empty table stays empty. A null length counts as 0,
    and a length above `capacity` raises an error. Ties are broken by a hash of each row's non-map columns, so the
    result does not depend on row order or partitioning.
    """
    row_id_col = unique_column_name("_item", pieces)
    unassigned = pieces.drop("sequence_id", "offset")
    with_row_id = materialize_as_table(
        unassigned.withColumn(row_id_col, monotonically_increasing_id())
    )
    length = coalesce(col("length").cast("long"), lit(0))
    validated_length = when(length.between(0, capacity), length).otherwise(
        raise_error("a piece does not fit a sequence")
    )
    content_hash = xxhash64(
        *[f"`{name}`" for name, dtype in unassigned.dtypes if "map<" not in dtype]
    )
    piece_metadata = with_row_id.select(
        col(row_id_col).alias("row"),
        validated_length.alias("length"),
        content_hash.alias("content"),
    )
    items = add_global_row_number(piece_metadata, ["content", "length"], "item")

    finalized = []
    pending = items.select("item", "length", col("item").alias("sequence_id"))
    num_pending_pieces = num_pending_sequences = pending.count()
    is_underfull = col("fill") < capacity
    is_first_piece = col("item") == col("sequence_id")
    for iteration in count():
        num_shards = max(1, math.ceil(num_pending_pieces / shard_pieces))
        packed = materialize_as_table(
            _pack_shards(pending, num_shards, iteration, capacity)
        )
        finalized.append(packed.where(~is_underfull))
        pending = packed.where(is_underfull)
        num_sequences_before = num_pending_sequences
        counts = packed.agg(
            *map(
                count_if, (is_first_piece, is_first_piece & is_underfull, is_underfull)
            )
        )
        num_sequences_after, num_pending_sequences, num_pending_pieces = counts.first()
        if num_shards == 1 or num_sequences_after == num_sequences_before:
            break
    assignments = reduce(DataFrame.union, finalized, pending).join(
        items.select("item", "row"), "item"
    )
    return with_row_id.join(
        assignments.select(col("row").alias(row_id_col), "sequence_id", "offset"),
        row_id_col,
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its `ids`, `length` and the positions of its `pieces`."""
    fields = struct("offset", "length", "doc_id", "piece", "ids")
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            sort_array(collect_list(fields)).alias("pieces"),
        )
        .withColumn(
            "ids", aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
        )
        .withColumn(
            "pieces", transform("pieces", lambda piece: piece.dropFields("ids"))
        )
    )
