"""Tests for multi-step jobs: end-to-end runs, compaction, and resuming a search from a CSV file."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest

from quartercast.errors import SchemaError
from quartercast.plans.compaction import compact_window_store
from quartercast.plans.versions import import_trial_file
from quartercast.sources import schemas
from quartercast.sources.tables import Tables
from quartercast.sources.window_files import parse_window_lines
from tests.awkward_tables import HEADER
from tests.building import LOADED_AT, create_df, money, store, week_date, make_window
from tests.comparing import assert_rows, assert_df_equal, collect_sorted_rows

TRIAL_HEADER = "company_list,look_back,epochs,batch_size,train_RMSE,test_RMSE"


def test_compaction_prefers_latest_write_then_last_line_of_last_file(spark, tmp_path):
    def make_csv_line(week_no: int, amount: str) -> str:
        return f"a,{amount},{week_date(week_no - 13)},{week_date(week_no)}"

    newer_rows = [
        (*make_window("a", 0, amount)[:4], LOADED_AT + timedelta(1))
        for amount in (1, 2, None)
    ]
    stored_df = store(
        spark,
        [make_window("a", 0, 9), make_window("a", 1, None), make_window("a", 2, None)],
        newer_rows,
    )
    # Synthetic files; the last line is intentionally truncated.
    files = [
        (
            "2.csv",
            "\n".join(
                [
                    HEADER,
                    make_csv_line(1, "7"),
                    make_csv_line(1, "0.004"),
                    make_csv_line(2, ""),
                ]
            ),
        ),
        (
            "1.csv",
            "\n".join(
                [
                    HEADER,
                    make_csv_line(0, "1.995"),
                    make_csv_line(1, "0"),
                    make_csv_line(1, "8"),
                    "a,5",
                ]
            ),
        ),
    ]
    parsed_df = parse_window_lines(create_df(spark, files, schemas.WINDOW_FILES), "")
    result = compact_window_store(stored_df, parsed_df, str(tmp_path / "new"))
    expected = [
        (week_date(0), money(2), "store", 4, 2),
        (week_date(1), money(0), "file", 4, 2),
    ]
    assert_rows(result.drop("company", "window_start"), expected)
    superseded_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "new" / "overruled")), "window_end", "amount"
    )
    assert superseded_rows == [
        (week_date(0), 1),
        (week_date(0), 9),
        (week_date(1), 7),
        (week_date(1), 8),
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "new" / "rejects")),
        [("1.csv", 5, "field_count", "a,5")],
    )

    compacted_df = Tables(spark, str(tmp_path / "new")).read("window_store")
    recompacted_df = compact_window_store(
        compacted_df, parsed_df, str(tmp_path / "again")
    )
    assert_df_equal(recompacted_df.select("window_end", "amount"), result)


def test_import_reports_missing_trial_file_or_column(registry, tmp_path):
    for path in (tmp_path, tmp_path / "trials.csv"):
        with pytest.raises(SchemaError, match="no trial table"):
            import_trial_file(registry, str(path), "09_07_2022")
    path.write_text(TRIAL_HEADER.replace("epochs,", ""))
    with pytest.raises(SchemaError, match="epochs"):
        import_trial_file(registry, str(path), "09_07_2022")
