from __future__ import annotations

import pytest

from quartercast.operators import sieve
from tests.building import create_df
from tests.comparing import assert_rows, get_physical_plan, collect_sorted_rows


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 100).selectExpr("int(id) AS id")
    retained_keys = {
        key
        for (key,) in collect_sorted_rows(
            sieve.bloom_prefilter(spark.range(200_000), keys_df, ["id"])
        )
    }
    assert retained_keys >= set(range(0, 200_000, 100))
    assert len(retained_keys) < 2000 + 0.01 * 200_000


def test_null_keys_match_in_bloom_prefilter_but_not_in_semi_join(spark):
    df = create_df(
        spark, [(None, "a"), (1, None), (2, "b")], "number long, name string"
    )
    assert_rows(
        sieve.bloom_prefilter(df, df, ["number", "name"]), collect_sorted_rows(df)
    )
    assert_rows(sieve.bloom_semi_join(df, df, ["number", "name"]), [(2, "b")])
    assert sieve.bloom_prefilter(df, df.limit(0), ["number"]).collect() == []


@pytest.mark.parametrize("max_words", [1, sieve.MAX_WORDS])
def test_bloom_semi_join_is_exact_even_with_saturated_filter(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    keys_df = spark.range(0, 5000, 7).union(spark.range(0, 50, 7))
    assert_rows(
        sieve.bloom_semi_join(spark.range(3000), keys_df, ["id"]),
        [(key,) for key in range(0, 3000, 7)],
    )


def test_bloom_semi_join_filters_rows_before_shuffle(spark, no_broadcast, awkward):
    orders_df = spark.read.parquet(f"{awkward}/sales_orders.parquet")
    joined_df = sieve.bloom_semi_join(
        orders_df, spark.range(5).toDF("order_key"), ["order_key"]
    )
    left_side = [
        node
        for node in get_physical_plan(joined_df).split("\n\n")[0].splitlines()
        if ":" in node
    ]
    assert [node.split("- ")[1].split()[0] for node in left_side[-3:]] == [
        "Exchange",
        "Filter",
        "Scan",
    ]
    assert "Subquery" in get_physical_plan(joined_df)
