"""End-to-end CLI tests for the weekly workflow, starting from an empty store and registry."""

from __future__ import annotations

import json
from datetime import date

import pytest

from quartercast.cli import main
from quartercast.queries import trials_sql, windows_sql
from quartercast.sources.csv_layouts import read_forecast, read_trial_file
from quartercast.sources.tables import WAREHOUSE_TABLES, Tables
from quartercast.sources.window_store import WindowStore
from tests.awkward_tables import HEADER
from tests.building import make_seasonal_series, store, make_weekly_windows
from tests.comparing import assert_matches_sql, assert_df_equal, collect_sorted_rows

SMALL_GRID_ARGS = ["--look-backs", "5", "--epochs", "3", "--batch-sizes", "30", "100"]


def run(*args) -> None:
    assert main([str(arg) for arg in args]) == 0


def test_refresh_train_forecast_retrain_and_roll_back(
    spark, awkward, registry, tmp_path, capsys
):
    store_args = ["--store", tmp_path / "store", "--store-format", "csv"]
    registry_args = ["--registry", registry.root]
    run("validate", "--warehouse", awkward, "--output", tmp_path / "failing")
    run("refresh", "--warehouse", awkward, *store_args, "--run-date", "2022-09-14")
    run(
        "train",
        *store_args,
        *registry_args,
        *SMALL_GRID_ARGS,
        "--run-date",
        "2022-09-14",
    )
    assert "malformed_email" in capsys.readouterr().out

    run("forecast", *store_args, *registry_args, "--output", tmp_path / "forecasts")
    exported_df = spark.read.csv(capsys.readouterr().out.strip(), header=True)
    assert (
        collect_sorted_rows(exported_df.filter("FINALPRICE IS NULL"), "START", "END")
        == [("2022-06-22", "2022-09-21")] * 3
    )

    run("extend-grid", *store_args, *registry_args, *SMALL_GRID_ARGS, "50")
    run(
        "resume",
        *store_args,
        *registry_args,
        "--only-missing",
        "--run-date",
        "2022-09-21",
    )
    assert registry.read_models(registry.current_version()).count() == 9

    for day, job in enumerate(("refit", "warm-start", "halving"), 1):
        run(job, *store_args, *registry_args, "--run-date", f"2022-10-0{day}")
        assert registry.read_models(f"10_0{day}_2022").count() == 3
    run("publish", *registry_args, "--version", "10_01_2022")
    run("publish", *registry_args, "--version", "09_14_2022")
    expected_history = ["09_14_2022", "09_21_2022", "10_01_2022", "09_14_2022"]
    assert collect_sorted_rows(
        registry.read_pointer(), "revision", "model_version"
    ) == list(enumerate(expected_history, 1))

    run("export-trials", *registry_args, "--output", tmp_path / "trials")
    assert_df_equal(
        read_trial_file(spark, str(tmp_path / "trials")),
        registry.read_trials("09_14_2022"),
    )

    run(
        "import-trials",
        "--files",
        tmp_path / "trials",
        *registry_args,
        "--version",
        "10_04_2022",
    )
    assert_df_equal(
        registry.read_trials("10_04_2022").drop("model_version"),
        registry.read_trials("09_14_2022"),
    )

    run(
        "resume-file",
        "--files",
        tmp_path / "trials",
        *store_args,
        *registry_args,
        "--run-date",
        "2022-10-05",
    )
    assert registry.read_models(registry.current_version()).count() == 9

    run("status", *registry_args)
    assert "10_03_2022" in capsys.readouterr().out


def test_cold_start_then_weekly_run(spark, awkward, registry, tmp_path):
    path_args = [
        "--warehouse",
        awkward,
        "--store",
        tmp_path / "store",
        "--registry",
        registry.root,
    ]
    path_args += ["--ledger", tmp_path / "ledger"]
    run(
        "update-ledger",
        "--warehouse",
        awkward,
        "--ledger",
        tmp_path / "ledger",
        "--cut-off",
        "2022-01-02",
    )
    run(
        "cold-start",
        *path_args,
        *SMALL_GRID_ARGS,
        "--output",
        tmp_path / "first",
        "--run-date",
        "2022-08-17",
    )
    run(
        "weekly", *path_args, "--output", tmp_path / "later", "--run-date", "2022-09-14"
    )
    for output_dir, next_window_end in (
        ("first", date(2022, 8, 24)),
        ("later", date(2022, 9, 21)),
    ):
        future_df = read_forecast(spark, str(tmp_path / output_dir)).filter(
            "amount IS NULL"
        )
        assert collect_sorted_rows(future_df, "window_end") == [(next_window_end,)] * 3


def test_refresh_reads_sources_with_different_format_and_column_names(
    spark, awkward, tmp_path
):
    sources = {}
    for name in WAREHOUSE_TABLES:
        df = Tables(spark, awkward).read(name).drop("loaded_at")
        df.toDF(*[column.replace("_", "").upper() for column in df.columns]).write.orc(
            str(tmp_path / name)
        )
        sources[name] = {"format": "orc", "options": {"path": str(tmp_path / name)}}
    (tmp_path / "sources.json").write_text(json.dumps(sources))

    path_args = [
        "--warehouse",
        tmp_path / "sources.json",
        "--store",
        tmp_path / "store",
    ]
    run(
        "refresh",
        *path_args,
        "--run-date",
        "2022-09-14",
        "--public-domains",
        "mail.test",
    )
    assert_matches_sql(
        WindowStore(spark, str(tmp_path / "store")).read(),
        windows_sql.ROLLING_SALES,
        awkward,
    )


def test_import_windows_loads_valid_rows_and_writes_rejects(spark, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "2022-07-20_08:15:00.csv").write_text(
        f"{HEADER}\na.test,1,2020-01-01,2020-04-01\ncut off"
    )
    run(
        "import-windows",
        "--files",
        tmp_path / "old",
        "--store",
        tmp_path / "store",
        "--output",
        tmp_path / "rejects",
    )
    assert WindowStore(spark, str(tmp_path / "store")).read().count() == 1
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejects")), "line_no", "reason"
    ) == [(3, "field_count")]


def test_queries_read_persisted_job_state_and_fallback_covers_new_companies(
    spark, tmp_path, capsys
):
    window_store = WindowStore(spark, str(tmp_path / "window_store.parquet"))
    path_args = ["--store", window_store.path, "--registry", tmp_path / "registry"]
    window_store.append(
        store(spark, make_weekly_windows("old.test", make_seasonal_series(60)))
    )
    run("train", *path_args, *SMALL_GRID_ARGS)
    window_store.append(
        store(spark, make_weekly_windows("new.test", make_seasonal_series(60, 1)))
    )

    run(
        "query",
        "forecast_coverage",
        "--tables",
        tmp_path,
        "--output",
        tmp_path / "coverage",
    )
    coverage_df = spark.read.parquet(str(tmp_path / "coverage"))
    assert collect_sorted_rows(coverage_df, "company", "status") == [
        ("new.test", "no_trials"),
        ("old.test", "scored"),
    ]

    run("pool", "--store", window_store.path, "--output", tmp_path / "pooled")
    run(
        "forecast",
        *path_args,
        "--fallback",
        tmp_path / "pooled",
        "--output",
        tmp_path / "forecasts",
    )
    exported_df = read_forecast(spark, capsys.readouterr().out.strip())
    assert collect_sorted_rows(exported_df.filter("amount IS NULL"), "company") == [
        ("new.test",),
        ("old.test",),
    ]


def test_query_accepts_run_date_and_persists_state(spark, awkward, tmp_path):
    options = [
        "--run-date",
        "2022-09-28",
        "--state",
        tmp_path / "store",
        "--output",
        tmp_path / "result",
    ]
    run("query", "refresh_windows", "--tables", awkward, *options)
    assert max(
        collect_sorted_rows(
            WindowStore(spark, str(tmp_path / "store")).read(), "window_end"
        )
    ) == (
        date(2022, 9, 28),
    )


def test_runs_query_by_name(spark, awkward, tmp_path):
    run(
        "query", "search_progress", "--tables", awkward, "--output", tmp_path / "result"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        trials_sql.SEARCH_PROGRESS,
        awkward,
    )


@pytest.mark.usefixtures("spark")
def test_jobs_without_trained_version_fail_with_error_message(
    awkward, registry, tmp_path, caplog
):
    registry_args = ["--registry", registry.root]
    assert (
        main(
            [
                "forecast",
                "--store",
                f"{awkward}/window_store.parquet",
                *registry_args,
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert main(["publish", *registry_args, "--version", "01_01_2022"]) == 1
    assert "train one first" in caplog.text
    assert "01_01_2022 has no trials" in caplog.text


@pytest.mark.usefixtures("spark")
def test_rejects_unsupported_or_invalid_options(awkward, tmp_path, caplog):
    assert (
        main(
            [
                "query",
                "daily_sales",
                "--tables",
                awkward,
                "--output",
                str(tmp_path),
                "--run-date",
                "today",
            ]
        )
        == 1
    )
    assert "does not take --run-date" in caplog.text
    with pytest.raises(SystemExit):
        main(["publish", "--registry", str(tmp_path), "--version", "*"])
