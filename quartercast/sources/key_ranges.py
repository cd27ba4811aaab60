"""Plan a parallel scan of a warehouse table as key ranges with roughly equal row counts.

Spark's built-in JDBC partitioning uses equal-width ranges, so one outlier or hot key can put nearly all rows in a
single task. This planner queries the source for a histogram, recursively splits oversized buckets, and merges adjacent
small ones. A hot key is split further on the next key column. Only aggregates are fetched from the source.

The ranges are disjoint and cover every value, including null and values outside the current min and max. Rows inserted
between planning and reading are therefore still read exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

ROWS_PER_RANGE = 5_000_000
BUCKETS_PER_RANGE = 16
MAX_BUCKETS = 100_000  # per histogram query

QueryRunner = Callable[
    [str], Sequence[Sequence]
]  # runs a SQL query against the source and returns its rows


class KeyRange(NamedTuple):
    condition: str  # SQL predicate
    rows: int  # row count at planning time


class _Bucket(NamedTuple):
    low: int
    high: int
    rows: int


def _combine_predicates(*predicates: str) -> str:
    return " AND ".join(predicates) or "1 = 1"


def _build_range_predicates(key: str, start: int | None, end: int | None) -> list[str]:
    """Return the predicates for `start <= key < end`, where None means unbounded."""
    predicates = [
        f"{key} {op} {bound}"
        for op, bound in ((">=", start), ("<", end))
        if bound is not None
    ]
    return predicates or [f"{key} IS NOT NULL"]


@dataclass(frozen=True)
class _KeyRangePlanner:
    ask: QueryRunner
    table: str
    rows_per_range: int

    def _buckets(
        self, filters: Sequence[str], key: str, parent: _Bucket
    ) -> Iterator[_Bucket]:
        """Recursively split `parent` into ascending buckets that each fit in a range or hold a single key value."""
        if parent.rows <= self.rows_per_range or parent.low == parent.high:
            yield parent
            return
        num_buckets = min(
            BUCKETS_PER_RANGE * math.ceil(parent.rows / self.rows_per_range),
            MAX_BUCKETS,
        )
        width = (parent.high - parent.low) // num_buckets + 1
        histogram = self.ask(
            f"SELECT MIN({key}) AS low, MAX({key}) AS high, COUNT(*) AS n FROM {self.table} "
            f"WHERE {_combine_predicates(*filters, *_build_range_predicates(key, parent.low, parent.high + 1))} GROUP BY {key} - MOD({key}, {width})"
        )
        for bucket in sorted(_Bucket(*map(int, row)) for row in histogram):
            yield from self._buckets(filters, key, bucket)

    def divide(
        self, filters: Sequence[str], keys: Sequence[str], row_count: int
    ) -> Iterator[KeyRange]:
        """Yield key ranges that partition the `row_count` rows matching all of `filters`."""
        if row_count <= self.rows_per_range or not keys:
            yield KeyRange(_combine_predicates(*filters), row_count)
            return
        key, *remaining_keys = keys
        aggregates = f"MIN({key}) AS low, MAX({key}) AS high, COUNT({key}) AS n"
        [(low, high, non_null_count)] = self.ask(
            f"SELECT {aggregates} FROM {self.table} WHERE {_combine_predicates(*filters)}"
        )
        yield from self.divide(
            [*filters, f"{key} IS NULL"],
            remaining_keys,
            max(row_count - int(non_null_count), 0),
        )

        start, rows_in_range = None, 0
        for bucket in (
            self._buckets(
                filters, key, _Bucket(int(low), int(high), int(non_null_count))
            )
            if non_null_count
            else ()
        ):
            if (
                rows_in_range + bucket.rows > self.rows_per_range
                and start != bucket.low
            ):
                yield KeyRange(
                    _combine_predicates(
                        *filters, *_build_range_predicates(key, start, bucket.low)
                    ),
                    rows_in_range,
                )
                start, rows_in_range = bucket.low, 0
            if bucket.rows > self.rows_per_range:
                yield from self.divide(
                    [*filters, f"{key} = {bucket.low}"], remaining_keys, bucket.rows
                )
                start = bucket.low + 1
            else:
                rows_in_range += bucket.rows
        yield KeyRange(
            _combine_predicates(*filters, *_build_range_predicates(key, start, None)),
            rows_in_range,
        )


def plan_key_ranges(
    run_query: QueryRunner,
    table: str,
    keys: Sequence[str],
    rows_per_range: int = ROWS_PER_RANGE,
) -> list[KeyRange]:
    """Partition `table` into disjoint, exhaustive key ranges of at most `rows_per_range` rows each.

    `keys` are integer-valued columns or SQL expressions; list the one that the source filters most efficiently first.
    A range exceeds the limit only if its rows are equal on all keys. `table` and `keys` are inserted into SQL unescaped.
    """
    if rows_per_range < 1:
        raise ValueError("rows_per_range must be positive")
    [(row_count,)] = run_query(f"SELECT COUNT(*) AS n FROM {table}")
    key_exprs = [key if key.isidentifier() else f"({key})" for key in keys]
    return list(
        _KeyRangePlanner(run_query, table, rows_per_range).divide(
            [], key_exprs, int(row_count)
        )
    )
