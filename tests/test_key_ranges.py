"""Tests that planned key ranges are disjoint, complete and balanced, using in-process DuckDB as the warehouse."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartercast.errors import SchemaError
from quartercast.queries import sales
from quartercast.sources import schemas
from quartercast.sources.key_ranges import plan_key_ranges
from quartercast.sources.tables import read_source
from tests.comparing import connect_duckdb, collect_sorted_rows

BOUNDARY_KEYS = [None, -(2**63) + 1, -1, 0, 1, 2**53, 2**53 + 1, 2**63 - 1]
KEY_STRATEGY = (
    st.sampled_from(BOUNDARY_KEYS) | st.integers(-20, 20) | st.integers(-(2**62), 2**62)
)
ROWS_STRATEGY = st.lists(
    st.tuples(KEY_STRATEGY, st.sampled_from([None, 1, 2, 3])), max_size=60
)


def make_query_runner(rows: list[tuple]):
    connection = duckdb.connect()
    schema = pa.schema({"a": pa.int64(), "b": pa.int64()})
    connection.register(
        "lines", pa.Table.from_pylist([{"a": a, "b": b} for a, b in rows], schema)
    )
    return lambda statement: connection.sql(statement).fetchall()


def get_match_counts(run_query, table: str, conditions) -> set[int]:
    match_exprs = ", ".join(f"({condition})::INT" for condition in conditions)
    return {
        match_count
        for (match_count,) in run_query(
            f"SELECT DISTINCT list_sum([0, {match_exprs}]) FROM {table}"
        )
    }


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(rows=ROWS_STRATEGY, later_rows=ROWS_STRATEGY, size=st.integers(1, 20))
def test_every_row_matches_exactly_one_range_including_rows_added_after_planning(
    rows, later_rows, size
):
    run_query = make_query_runner(rows)
    ranges = plan_key_ranges(run_query, "lines", ["a", "b + 0"], size)
    for condition, planned_count in ranges:
        [(row_count, distinct_count)] = run_query(
            f"SELECT count(*), count(DISTINCT (a, b)) FROM lines WHERE {condition}"
        )
        assert row_count == planned_count
        assert row_count <= size or distinct_count == 1
    query_all_rows = make_query_runner(
        [*rows, *later_rows, *[(key, 9) for key in BOUNDARY_KEYS]]
    )
    assert get_match_counts(
        query_all_rows, "lines", [condition for condition, _ in ranges]
    ) == {1}


def test_outlier_key_does_not_skew_ranges():
    ranges = plan_key_ranges(
        make_query_runner([*[(key, 0) for key in range(10_000)], (10**18, 0)]),
        "lines",
        ["a"],
        1000,
    )
    assert max(row_count for _, row_count in ranges) <= 1000
    assert len(ranges) <= 13


def test_scan_plan_is_balanced_despite_hot_order_key(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    plan = sales.warehouse_scan_plan(spark, str(dataset_dir))
    connection = connect_duckdb(dataset_dir)
    for table in sales.SCAN_KEYS:
        planned_counts = dict(
            collect_sorted_rows(
                plan.filter(plan.table_name == table), "condition", "planned_rows"
            )
        )
        assert planned_counts == {
            condition: len(connection.table(table).filter(condition))
            for condition in planned_counts
        }
        assert get_match_counts(
            lambda statement: connection.sql(statement).fetchall(),
            table,
            planned_counts,
        ) == {1}
        assert max(planned_counts.values()) <= sum(planned_counts.values()) / 32 + 1


def test_split_by_requires_jdbc_source(spark, awkward):
    with pytest.raises(SchemaError, match="jdbc"):
        read_source(
            spark,
            schemas.SALES_ORDERS,
            "parquet",
            {"path": awkward},
            split_by=["order_key"],
        )
