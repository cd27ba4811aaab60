"""Tests that searches imported from a CSV trial table resume in the file's row order."""

from __future__ import annotations

from datetime import date

import pytest

from quartercast import WindowStore
from quartercast.errors import SchemaError
from quartercast.operators.series import build_training_series
from quartercast.plans.versions import (
    extend_trial_grid,
    import_trial_file,
    publish_version,
)
from quartercast.queries import trials
from quartercast.sources.csv_layouts import TRIAL_LAYOUT, read_trial_file
from tests.building import make_seasonal_series, store, make_weekly_windows
from tests.comparing import collect_sorted_rows

OLD = "09_07_2022"
NEW = "09_14_2022"
RUN_DATE = date(2022, 9, 14)
HEADER = ",".join(TRIAL_LAYOUT)
UNSORTED_TRIAL_LINES = [
    "z.test,3,2,10,1.5,",
    "m.test,3,2,10,,9.5",
    "unstored.test,3,2,10,4.5,5.5",
    "a.test,3,2,10,2.5,3.5",
]


@pytest.fixture
def unsorted(tmp_path) -> str:
    (tmp_path / "trials.csv").write_text("\n".join([HEADER, *UNSORTED_TRIAL_LINES]))
    return str(tmp_path / "trials.csv")


@pytest.fixture
def windows(spark, tmp_path) -> WindowStore:
    window_store = WindowStore(spark, str(tmp_path / "store"))
    window_store.append(
        store(
            spark,
            *[
                make_weekly_windows(f"{name}.test", make_seasonal_series(60, seed))
                for seed, name in enumerate("abmz")
            ],
        )
    )
    return window_store


def test_import_rejects_duplicate_trials(registry, tmp_path):
    (tmp_path / "trials.csv").write_text(
        "\n".join([HEADER, *UNSORTED_TRIAL_LINES, UNSORTED_TRIAL_LINES[0]])
    )
    with pytest.raises(SchemaError, match="z.test.* more than once"):
        import_trial_file(registry, str(tmp_path / "trials.csv"), OLD)


def test_row_numbers_preserve_file_order_across_input_splits(spark, set_conf, tmp_path):
    companies = [f"{index * 37 % 500}.test" for index in range(500)]
    (tmp_path / "08:15:00.csv").write_text(
        "\n".join([HEADER, *[f'"{company}",3,2,10,,' for company in companies]])
    )
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    assert read_trial_file(spark, str(tmp_path)).rdd.getNumPartitions() > 5
    numbered_df = read_trial_file(spark, str(tmp_path), numbered=True)
    assert collect_sorted_rows(numbered_df, "row_no", "company") == list(
        enumerate(companies, 1)
    )
