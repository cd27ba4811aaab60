"""Tests for grid search scores, model quality, and reproducibility across restarts and data layouts."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from quartercast import SearchGrid
from quartercast.operators.series import build_training_series
from quartercast.operators.trials import trial_grid
from quartercast.sources.window_store import WindowStore
from tests.building import store

RUN_DATE = date(2022, 9, 14)
VERSION = "09_14_2022"
SMALL_GRID = SearchGrid((3, 5), (2, 4), (10, 30))


def open_edge_case_store(spark, data_dir) -> WindowStore:
    return WindowStore(spark, f"{data_dir}/window_store.parquet")


def test_search_grid_requires_distinct_positive_values():
    for look_backs in ((), (0,), (5, 5)):
        with pytest.raises(ValueError, match="distinct positive"):
            SearchGrid(look_backs)
