"""Skew-tolerant joins and row numbering that stay parallel when one key holds a large share of the rows.

Each function checks the data size first. Small or evenly distributed data uses Spark's default plan; otherwise
hot keys are split across partitions. Both plans return the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from quartercast.scratch import materialize_as_table
from quartercast.session import get_shuffle_partitions

MAX_HOT_KEYS = 1000  # A key is hot if it holds at least 0.1% of the rows
HOT_KEY_SAMPLE_FRACTION = 0.02
MIN_HOT_KEY_HITS = 10  # Without a minimum, every key in a tiny sample would look hot
MAX_WINDOW_GROUP = 100_000  # Maximum rows per group to sort in a single task


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and tends to be too high after a join."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _is_broadcastable(rows: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def unique_column_name(name: str, *tables: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `tables`."""
    existing_names = {column.lower() for table in tables for column in table.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _sample_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of frequent keys in a sample. Sampling errors affect only load balancing, not results."""
    if _is_broadcastable(rows):
        return []
    top_k_agg = call_function("approx_top_k", xxhash64(*keys), lit(MAX_HOT_KEYS))
    top_keys, sample_size = (
        rows.select(*keys)
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .agg(top_k_agg, F.count("*"))
        .first()
    )
    return [
        key_hash
        for key_hash, count in top_keys
        if count >= max(MIN_HOT_KEY_HITS, sample_size / MAX_HOT_KEYS)
    ]


def preaggregate_hot_keys(
    rows: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate the rows of hot keys with `combine`, ahead of a shuffle that has no map-side aggregation."""
    hot_keys = _sample_hot_key_hashes(rows, keys)
    is_hot = xxhash64(*keys).isin(hot_keys)
    return (
        rows.filter(~is_hot).unionByName(combine(rows.filter(is_hot)))
        if hot_keys
        else rows
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join `facts`, whose keys may be hot or null, to a `lookup` with few rows per key.

    Fact rows with a hot key are salted with their source partition ID, which is stable across task retries
    and also spreads exact duplicates. Only the lookup rows of hot keys are replicated per salt value.

    `key_source` is a cheaper table with the same key distribution as `facts`, sampled to detect hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how!r} join would return the repeated lookup rows")
    if _is_broadcastable(lookup):
        lookup = lookup.hint("shuffle_hash")  # Prevent an automatic broadcast join
    hot_keys = _sample_hot_key_hashes(facts if key_source is None else key_source, keys)
    if not hot_keys:
        return facts.join(lookup, list(keys), how)

    num_salts = get_shuffle_partitions(facts.sparkSession)
    salt_column = unique_column_name("_salt", facts, lookup)
    is_hot = xxhash64(
        *[col(key).cast(facts.schema[key].dataType) for key in keys]
    ).isin(hot_keys)
    salted_facts = facts.withColumn(
        salt_column, when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    replicated_lookup = lookup.withColumn(
        salt_column, explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted_facts.join(replicated_lookup, [*keys, salt_column], how).drop(
        salt_column
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if `lookup` is small enough; otherwise fall back to `salted_join`."""
    if _is_broadcastable(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, key_source=key_source)


def add_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number in `order` without shuffling all rows into one partition.

    Range partitions are sorted in parallel and materialized, which fixes each row's position in its partition.
    Only each partition's first ID and row count are collected to the driver.
    """
    partitioned = materialize_as_table(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = array(*[lit(value).cast("long") for value in offsets])[col("_range")]
    return partitioned.withColumn(name, col("_id") + offset).drop("_range", "_id")


def add_large_group_row_number(
    rows: DataFrame, group_key: str, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    numbered = add_global_row_number(rows, [group_key, *order], name)
    group_starts = numbered.groupBy(group_key).agg(F.min(name).alias("_start"))
    return (
        lookup_join(numbered, group_starts, [group_key])
        .withColumn(name, col(name) - col("_start") + 1)
        .drop("_start")
    )


def add_group_row_number(
    rows: DataFrame, group_key: str, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add `row_number` per non-null group, using a window function if every group fits in a task, else a parallel sort."""
    if (
        rows.groupBy(group_key)
        .count()
        .filter(col("count") > MAX_WINDOW_GROUP)
        .isEmpty()
    ):
        return rows.withColumn(
            name,
            row_number()
            .over(Window.partitionBy(group_key).orderBy(*order))
            .cast("long"),
        )
    return add_large_group_row_number(rows, group_key, order, name)
