"""Tests for training jobs outside the grid search, covering accuracy and parity with a brute-force reference."""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np
import pytest
from quartercast.learning.pooled import fit_pooled_model
from quartercast.learning.tuning import walk_forward_validate, warm_start
from quartercast.operators.series import build_training_series
from quartercast.settings import SCORE_COLUMNS, TRIAL_KEY, WEIGHT_COLUMNS
from quartercast.sources import schemas
from tests.brute_force import (
    predictor_from_flat_weights,
    split_holdout,
    build_lagged_samples,
    predictor_from_row,
    series_by_company,
)
from tests.building import create_df, make_seasonal_series, store, make_weekly_windows
from tests.comparing import assert_df_equal, collect_sorted_rows

VERSION = "09_14_2022"
HYPERPARAMETER_SCHEMA = "company string, look_back int, epochs int, batch_size int"


def assert_saved_as_candidate(registry, result):
    assert collect_sorted_rows(
        registry.read_models(VERSION), *TRIAL_KEY, *WEIGHT_COLUMNS
    ) == collect_sorted_rows(result, *TRIAL_KEY, *WEIGHT_COLUMNS)
    assert_df_equal(registry.read_trials(VERSION), registry.read_models())
    assert not registry.has_pointer()


@pytest.mark.parametrize("block_rows", [4096, 6])
def test_warm_start_keeps_weights_when_rmse_does_not_improve(spark, block_rows):
    optimal_weights = [[0.123456789012345] * 5] * 12, [0.0] * 12, [0.1] * 4, 0.0
    models = [
        ("v", company, 5, 50, 10, *optimal_weights)
        for company in ("flat.test", "rising.test")
    ]
    stored_df = store(
        spark,
        make_weekly_windows("flat.test", [3] * 12),
        make_weekly_windows("rising.test", range(30)),
    )
    result = warm_start(
        build_training_series(stored_df, block_rows),
        create_df(spark, models, schemas.SAVED_MODELS),
    )
    flat_row, rising_row = collect_sorted_rows(
        result, "company", "rmse_before", *SCORE_COLUMNS, *WEIGHT_COLUMNS
    )
    assert flat_row == ("flat.test", 0.0, 0.0, None, *optimal_weights)
    assert rising_row[2] < rising_row[1]


@pytest.mark.parametrize("block_rows", [4096, 64])
def test_walk_forward_validation_does_not_leak_future_values(spark, block_rows):
    best_trials_df = create_df(spark, [("a.test", 5, 5, 10)], HYPERPARAMETER_SCHEMA)
    amounts = make_seasonal_series(122)  # Runs through the end of 2012

    def collect_folds(*future_amounts: float):
        series = build_training_series(
            store(spark, make_weekly_windows("a.test", [*amounts, *future_amounts])),
            block_rows,
        )
        return collect_sorted_rows(
            walk_forward_validate(series, best_trials_df, [2012])
        )

    [fold] = collect_folds()
    assert fold[:4] == ("a.test", 2012, 65, 52)
    assert collect_folds(1e9, -1e9) == [pytest.approx(fold)]


def assert_pooled_errors(rows, series) -> list[float]:
    """Check each company's metrics and return test-to-naive RMSE ratios, skipping zero baselines and small test sets."""
    splits = {company: split_holdout(points, 15) for company, points in series.items()}
    evaluated_companies = [
        company for company, split in splits.items() if split.counts[1]
    ]
    assert sorted(row.company for row in rows) == sorted(evaluated_companies)
    for row in rows:
        split = splits[row.company]
        assert row.test_samples == split.counts[1]
        assert row.test_rmse == pytest.approx(
            split.errors(predictor_from_row(row))[1], rel=1e-9
        )
        assert row.naive_rmse == pytest.approx(
            split.errors(lambda inputs: inputs[:, -1])[1], rel=1e-9
        )
    return [
        row.test_rmse / row.naive_rmse
        for row in rows
        if row.naive_rmse > 0 and row.test_samples >= 50
    ]


def test_pooled_model_over_blocks_is_independent_of_row_order(spark):
    rows = [
        row
        for index in range(6)
        for row in make_weekly_windows(
            f"{index}.test", make_seasonal_series(100 + 40 * index, index)
        )
    ]
    stored_dfs = store(spark, rows), store(spark, rows[::-1])
    results = [
        fit_pooled_model(build_training_series(stored_df, block_rows=128))
        for stored_df in stored_dfs
    ]
    assert collect_sorted_rows(results[0][0]) == collect_sorted_rows(results[1][0])
    assert_pooled_errors(results[0][1].collect(), series_by_company(rows))
