"""Tests for samples and forecasts: worked examples, and parity between unsplit series and series split into blocks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id
from quartercast.operators import samples, series
from quartercast.operators.series import build_forecast_series, build_training_series
from quartercast.operators.windows import prior_quarter
from quartercast.plans.forecast import get_deployed_models
from quartercast.queries.inputs import read_stored_windows
from quartercast.sources import schemas
from tests.building import create_df, store, make_weekly_windows, make_window
from tests.comparing import assert_rows, assert_df_equal, collect_sorted_rows


def create_constant_models_df(spark, output: float, look_back: int, *companies: str):
    weights = [[0.0] * look_back] * 12, [0.0] * 12, [0.0] * 4, output
    return create_df(
        spark,
        [("v", company, look_back, 1, 1, *weights) for company in companies],
        schemas.SAVED_MODELS,
    )


def test_samples_do_not_cross_splits_and_last_sample_per_split_is_unused(spark):
    result = samples.build_training_samples(
        build_training_series(store(spark, make_weekly_windows("a", range(11)))), [2]
    )
    expected_train = [
        (
            row_no,
            "train",
            [(row_no - 3) / 10, (row_no - 2) / 10],
            (row_no - 1) / 10,
            row_no < 7,
        )
        for row_no in range(3, 8)
    ]
    expected_test = [
        (10, "test", [0.7, 0.8], 0.9, True),
        (11, "test", [0.8, 0.9], 1.0, False),
    ]
    assert_rows(
        result.select("row_no", "split", "features", "label", "used"),
        expected_train + expected_test,
    )


def test_block_size_is_bounded_even_within_one_window(spark):
    conflicting_rows = [make_window("hot", 0, amount) for amount in range(1000)]
    training_series = build_training_series(
        store(spark, conflicting_rows, make_weekly_windows("a", [1])), block_rows=64
    )
    assert training_series.is_split
    assert_rows(
        training_series.blocks.agg(
            F.count("*"), F.max(size("rows")), F.max(size("scaled"))
        ),
        [(17, 64, 128)],
    )


def test_join_fan_out_is_spread_across_partitions_and_split_into_blocks(spark):
    skewed_df = store(
        spark,
        [
            make_window("hot", week_no, amount)
            for week_no in (0, 13)
            for amount in range(1024)
        ],
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            prior_quarter(skewed_df).groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 1024**2
    assert max(partition_sizes) < 0.6 * 1024**2

    blocks_df = build_forecast_series(skewed_df).blocks
    assert_rows(
        blocks_df.agg(F.sum(size("rows")), F.max(size("rows"))),
        [(1024**2, series.BLOCK_ROWS)],
    )


def test_prior_quarter_pairs_are_independent_of_tile_size(spark, no_broadcast):
    row_counts_by_week = {0: 9, 13: 1, 26: 7, 39: 12, 40: 5}
    conflicting_rows = [
        make_window("hot", week_no, amount)
        for week_no, row_count in row_counts_by_week.items()
        for amount in range(row_count)
    ]
    stored_df = store(spark, conflicting_rows, make_weekly_windows("calm", range(15)))
    assert prior_quarter(stored_df).count() == 9 + 7 + 7 * 12 + 2
    assert_df_equal(prior_quarter(stored_df, tile_amounts=2), prior_quarter(stored_df))


def test_all_series_are_split_when_long_series_count_exceeds_limit(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(series, "FEW_LONG_SERIES", 2)
    unsplit_series, split_series = (
        build_training_series(read_stored_windows(spark, awkward), block_rows)
        for block_rows in (1000, 16)
    )
    assert_df_equal(
        samples.build_training_samples(split_series, [5]),
        samples.build_training_samples(unsplit_series, [5]),
    )
