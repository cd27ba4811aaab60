from __future__ import annotations

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from quartercast.operators import skew
from tests.building import create_df
from tests.comparing import assert_rows, assert_df_equal, get_physical_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 0, a third a null key, and the rest unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 30_000, numPartitions=8).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    """Return a lookup table with a narrower key type than the fact table, a duplicate hot key and a null key."""
    rows = [
        (0, "hot"),
        (0, "again"),
        (None, "none"),
        *[(key, "cold") for key in range(1, 900)],
    ]
    return create_df(spark, rows, "key int, note string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(no_broadcast, facts, lookup, how):
    salted_df = skew.lookup_join(facts, lookup, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_df_equal(salted_df, facts.join(lookup, "key", how))


def test_salting_spreads_duplicate_rows_and_null_keys_across_partitions(
    no_broadcast, set_conf, facts, lookup
):
    set_conf("spark.sql.shuffle.partitions", 32)
    joined_df = skew.lookup_join(facts, lookup, ["key"], "left")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_uniformly_distributed_keys_are_not_salted(spark, no_broadcast, lookup):
    uniform_df = spark.range(200_000).withColumnRenamed("id", "key")
    assert "_salt" not in get_physical_plan(
        skew.lookup_join(uniform_df, lookup, ["key"])
    )


def test_lookup_is_broadcast_only_within_threshold(set_conf, facts, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(
        skew.lookup_join(facts, lookup, ["key"])
    )
    set_conf("spark.sql.autoBroadcastJoinThreshold", 1000)
    assert "Broadcast" not in get_physical_plan(
        skew.lookup_join(facts, lookup, ["key"])
    )


def test_salted_join_rejects_join_types_that_expose_replicated_lookup_rows(
    facts, lookup
):
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(facts, lookup, ["key"], "full")


def test_global_row_numbers_are_consecutive_across_partitions(spark, no_broadcast):
    values = [index * 7919 % 1000 // 3 for index in range(1000)]
    numbered_df = skew.add_global_row_number(
        create_df(spark, zip(values), "value int"), [desc("value")], "row_no"
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert_rows(
        numbered_df,
        [
            (value, row_no)
            for row_no, value in enumerate(sorted(values, reverse=True), 1)
        ],
    )


def test_row_numbers_for_oversized_group_match_window_function(
    spark, no_broadcast, monkeypatch
):
    df = spark.range(600).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 50)) AS name", "id"
    )
    windowed_df = skew.add_group_row_number(df, "name", [desc("id")], "rank")
    monkeypatch.setattr(skew, "MAX_WINDOW_GROUP", 100)
    fallback_df = skew.add_group_row_number(df, "name", [desc("id")], "rank")
    assert "Window" in get_physical_plan(windowed_df)
    assert "Window" not in get_physical_plan(fallback_df)
    assert_df_equal(fallback_df, windowed_df)
