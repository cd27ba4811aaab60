"""Filter a large table by a set of keys without shuffling the non-matching rows.

A Bloom filter of the keys is applied before the shuffle. It has no false negatives, so it does not change the
result of a subsequent exact join. Its size is capped; beyond the cap, more keys only raise the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    date_from_unix_date,
    floor,
    get,
    lit,
    log2,
    pmod,
    shiftright,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DateType

from quartercast.operators.skew import lookup_join, salted_join
from quartercast.scratch import materialize_as_table

KEYS_PER_WORD = 4  # Each key sets four bits in one 64-bit word, for a false positive rate of about 0.5%
MAX_WORDS = 1 << 21  # 16 MB


def _place(keys: Sequence[Column], words: int) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bit mask within that word."""
    key_hash = xxhash64(*keys)
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    return pmod(key_hash, lit(words)).cast("int"), reduce(Column.bitwiseOR, bit_masks)


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys are in `lookup`, plus a few false positives. Key matching is null-safe.

    `lookup` is read twice, so it should be materialized.
    """
    return rows.filter(_might_contain(rows, lookup, keys))


def _might_contain(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> Column:
    words = min(1 << (lookup.count() // KEYS_PER_WORD).bit_length(), MAX_WORDS)
    word_index, mask = _place(
        [col(key).cast(rows.schema[key].dataType) for key in keys], words
    )
    zero_words = rows.sparkSession.range(words, numPartitions=1).select(
        col("id").cast("int"), lit(0).cast("long")
    )
    word_masks = lookup.select(word_index.alias("word"), mask.alias("bits")).union(
        zero_words
    )
    filter_words = word_masks.groupBy("word").agg(bit_or("bits").alias("bits"))
    bitmap = filter_words.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    return get(bitmap, word_index).bitwiseAND(mask) == mask


def bloom_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join two materialized tables with `lookup_join`, shuffling only the rows that pass the Bloom filter."""
    may_match = _might_contain(rows, lookup, keys)
    joined = lookup_join(rows.filter(may_match), lookup, keys, "left", key_source=rows)
    return joined.unionByName(rows.filter(~may_match), allowMissingColumns=True)


def bloom_semi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `rows` to `lookup`, shuffling only the rows that pass the Bloom filter. Either table may be large."""
    lookup = materialize_as_table(lookup.select(*keys).dropna().distinct())
    return salted_join(
        bloom_prefilter(rows, lookup, keys), lookup, keys, "left_semi", key_source=rows
    )


def build_range_predicate(lookup: DataFrame, name: str) -> Column:
    """Build a predicate of at most 66 ranges that covers all values of an integer or date column of `lookup`.

    Unlike a Bloom filter, it is pushed down to the scan and enables data skipping in sorted files. Range widths can grow
    exponentially with distance from the maximum value, which suits keys that are mostly recent but occasionally very old.
    """
    column = col(name)
    is_date = isinstance(lookup.schema[name].dataType, DateType)
    numeric_value = unix_date(column) if is_date else column
    distance = (
        lit(lookup.agg(F.max(numeric_value)).first()[0]).cast("double") - numeric_value
    )
    bucket_bounds = (
        lookup.groupBy(floor(log2(distance + 1)))
        .agg(F.min(numeric_value), F.max(numeric_value))
        .collect()
    )

    def to_literal(bound: int) -> Column:
        return date_from_unix_date(lit(bound)) if is_date else lit(bound)

    predicates = [
        (
            column.isNull()
            if low is None
            else column.between(to_literal(low), to_literal(high))
        )
        for _, low, high in bucket_bounds
    ]
    return reduce(or_, predicates, lit(False))
