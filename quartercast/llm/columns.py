"""Shared column expressions for texts and arrays. All of them are evaluated in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
)


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str = "text") -> Column:
    """Split a text into words. Null gives an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(r"\S+"), 0)


def text_key(text: Column | str = "text") -> Column:
    """Return a 16-byte hash of a text for use as a join or grouping key. Null is treated as an empty string."""
    return unhex(substring(sha2(text_or_empty(text), 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would otherwise recompute it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 to `count`, exclusive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def cumulative_sums(values: Column) -> Column:
    """Compute the cumulative sums of an integer array in O(log n) passes."""

    def add_shifted(sums: Column, level: Column) -> Column:
        offset = call_function("shiftleft", lit(1), level)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    return let(
        values,
        lambda array: aggregate(
            indices(length(F.bin(size(array)))), array, add_shifted
        ),
    )


def doubles(values: Iterable[float]) -> Column:
    """Build a constant array of doubles. It is parsed from one string because `lit` makes a JVM call per element."""
    return split(lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )
