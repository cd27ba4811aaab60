from __future__ import annotations

import csv
from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from quartercast.errors import SchemaError
from quartercast.queries import forecasts, sales, windows, windows_sql
from quartercast.sources import schemas, window_files
from quartercast.sources.csv_layouts import export_forecast, read_trial_file
from quartercast.sources.tables import read_source
from quartercast.sources.window_store import WindowStore
from tests.awkward_tables import HEADER
from tests.building import create_df, money, write_parquet, write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    assert_df_equal,
    collect_sorted_rows,
)


def test_read_source_matches_columns_by_name_and_casts_to_schema(spark, tmp_path):
    (tmp_path / "accounts.csv").write_text("INVOICEEMAIL,EXTRA,ID\nap@a.test,x,7\n")
    options = {"path": str(tmp_path), "header": "true"}
    assert_rows(
        read_source(spark, schemas.BILLING_ACCOUNTS, "csv", options), [(7, "ap@a.test")]
    )
    with pytest.raises(SchemaError, match="industry"):
        read_source(spark, schemas.DOMAIN_INDUSTRY, "csv", options)


def test_validation_fails_on_missing_column_or_type_mismatch(spark, tmp_path):
    source_dir = write_tables(tmp_path)
    write_parquet(
        tmp_path / "billing_accounts.parquet",
        [("7",)],
        schemas.build_struct(id=schemas.TEXT),
    )
    with pytest.raises(
        SchemaError,
        match="id should be bigint but is string; invoice_email .* is missing",
    ):
        sales.validate_sources(spark, source_dir)


def test_validation_writes_failing_rows_to_quarantine_path(spark, awkward, tmp_path):
    sales.validate_sources(spark, awkward, str(tmp_path / "failing"))
    malformed_df = spark.read.parquet(str(tmp_path / "failing")).filter(
        "check_name = 'malformed_email'"
    )
    emails = [
        "",
        "@left.test",
        "a@b@Big.Test",
        "ends@",
        "no-at",
        "two words@ÉCOLE.test",
    ]
    assert collect_sorted_rows(malformed_df, "table_name", "invoice_email") == [
        ("billing_accounts", email) for email in emails
    ]


def test_csv_store_reads_nested_files_with_colons_in_names(spark, tmp_path):
    (tmp_path / "lot").mkdir()
    text = f"{HEADER}\na.test,0.30000000000000004,2020-01-01 00:00:00,2020-04-01\n"
    (tmp_path / "lot" / "2022-07-20_08:15:00.csv").write_text(text)
    (tmp_path / "notes.txt").write_text("not a window file")
    stored_df = WindowStore(spark, str(tmp_path), "csv").read()
    assert_rows(stored_df, [("a.test", date(2020, 1, 1), date(2020, 4, 1), money(0.3))])
    assert_df_equal(
        window_files.get_valid_windows(
            window_files.parse_window_files(spark, str(tmp_path))
        ),
        stored_df,
    )


@pytest.mark.parametrize(
    "text",
    # Deliberately corrupted files.
    [
        "company,rolling_quarter,END,START\na.test,1,2020-04-01,2020-01-01",
        f"{HEADER}\na.test,#VALUE!,2020-01-01,2020-04-01",
    ],
    ids=["other_header", "malformed_amount"],
)
def test_csv_store_fails_fast_on_malformed_file(spark, tmp_path, text):
    (tmp_path / "windows.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        WindowStore(spark, str(tmp_path), "csv").read().collect()


@pytest.mark.parametrize("lines_per_chunk", [1, 4])
def test_line_numbers_are_independent_of_chunk_size(
    spark, awkward, monkeypatch, lines_per_chunk
):
    monkeypatch.setattr(window_files, "LINES_PER_CHUNK", lines_per_chunk)
    assert_matches_sql(
        windows.window_file_rejects(spark, awkward),
        windows_sql.WINDOW_FILE_REJECTS,
        awkward,
    )


def test_reading_missing_store_raises_unless_missing_ok(spark, tmp_path):
    store = WindowStore(spark, str(tmp_path / "nowhere"))
    assert store.read(missing_ok=True).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        store.read()


def test_reading_parquet_store_as_csv_raises(spark, tmp_path):
    write_parquet(tmp_path / "part.parquet", [], schemas.WINDOW_STORE)
    with pytest.raises(SchemaError, match="Parquet store"):
        WindowStore(spark, str(tmp_path), "csv").read(missing_ok=True)


def test_read_trial_file_preserves_null_scores(spark, tmp_path):
    path = tmp_path / "grid.csv"
    header = "company_list,look_back,epochs,batch_size,train_RMSE,test_RMSE"
    path.write_text(f"{header}\na.test,5,50,10,1.5,2.5\nb.test,5,50,10,,\n")
    assert_rows(
        read_trial_file(spark, str(path)),
        [("a.test", 5, 50, 10, 1.5, 2.5), ("b.test", 5, 50, 10, None, None)],
    )


def test_export_is_sorted_across_part_files_and_never_overwritten(
    spark, no_broadcast, awkward, tmp_path
):
    forecast_df = forecasts.forecast_next_week(spark, awkward)
    run_at = datetime(2022, 9, 14, 6, 30)
    part_files = sorted(
        Path(export_forecast(forecast_df, str(tmp_path), run_at)).glob("*.csv")
    )
    sort_keys = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            sort_keys += [
                (row["company"], row["START"]) for row in csv.DictReader(csv_file)
            ]
    assert len(part_files) > 1
    assert sort_keys == sorted(sort_keys)
    assert len(sort_keys) == forecast_df.count()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_forecast(forecast_df, str(tmp_path), run_at)


def test_export_uses_default_header_unless_layout_is_given(spark, tmp_path):
    forecast_df = create_df(
        spark, [("a.test", *[None] * 5, 1.5)], schemas.FORECAST
    ).selectExpr("*", "1 AS row_no")

    def export_and_read_header(subdir: str, *layout) -> str:
        [part_file] = Path(
            export_forecast(
                forecast_df, str(tmp_path / subdir), datetime(2022, 9, 14), *layout
            )
        ).glob("*.csv")
        return part_file.read_text().splitlines()[0]

    assert (
        export_and_read_header("usual")
        == "START,END,FINALPRICE,company,FINALPRICE_lag,percent_1,predicted_amount"
    )
    assert (
        export_and_read_header(
            "own", {"account": "company", "outlook": "predicted_amount"}
        )
        == "account,outlook"
    )
