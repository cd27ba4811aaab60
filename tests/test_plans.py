"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from quartercast.operators.trials import load_models
from quartercast.plans import forecast
from quartercast.queries import forecasts, sales, trials, windows
from quartercast.queries.inputs import open_catalog
from tests.comparing import get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_sales_lines_are_filtered_pruned_and_aggregated_before_joins(spark, awkward):
    plan = get_physical_plan(sales.daily_sales(spark, awkward))
    assert "GreaterThan(final_price,0.00)" in plan
    assert "ReadSchema: struct<order_key:bigint,final_price:decimal(18,2)>" in plan
    assert "partial_sum(final_price" in plan


def test_current_version_filter_is_pushed_down_to_scans(spark, awkward):
    assert (
        get_physical_plan(trials.load_models(spark, awkward)).count(
            "EqualTo(model_version,01_05_2022)"
        )
        == 2
    )


def test_best_trials_are_joined_before_weights_are_deduplicated(spark, awkward):
    plan_nodes = (
        get_physical_plan(trials.load_models(spark, awkward))
        .split("\n\n")[0]
        .splitlines()
    )
    join_index = next(index for index, node in enumerate(plan_nodes) if "Join" in node)
    models_side = [node for node in plan_nodes[join_index + 1 :] if ":" not in node]
    assert "Scan parquet" in models_side[-1]
    assert not any("Aggregate" in node for node in models_side)


def test_full_grid_is_exploded_once_and_date_range_is_pushed_down(spark, awkward):
    plan = get_physical_plan(windows.quarter_over_quarter(spark, awkward))
    assert len(re.findall(r"Arguments: explode\(.*\[window_no#\d+]", plan)) == 1
    assert "GreaterThan(sale_date,2010-06-02)" in plan
    assert "ReadSchema: struct<company:string>" in plan


def test_registry_read_scans_only_requested_version_partition(spark, awkward, registry):
    trials.write_models(spark, awkward, registry.root)
    paths = registry.read_models("12_01_2021").inputFiles()
    assert paths
    assert all("/model_version=12_01_2021/" in path for path in paths)


@pytest.mark.parametrize(
    "query", [forecasts.training_samples, forecasts.scorable_series]
)
def test_series_queries_use_one_shuffle_and_no_python_udfs(spark, awkward, query):
    plan = get_physical_plan(query(spark, awkward))
    assert count_shuffles(plan) == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [forecasts.forecast_next_week, forecasts.forecast_backtest]
)
def test_forecast_calls_udf_once_per_block_before_explode(spark, awkward, query):
    plan_tree = get_physical_plan(query(spark, awkward)).split("\n\n")[0]
    assert plan_tree.count("ArrowEvalPython") == 1
    assert plan_tree.index("Generate") < plan_tree.index("ArrowEvalPython")


@pytest.mark.parametrize(
    "query",
    [
        sales.daily_sales,
        windows.window_grid,
        windows.rolling_sales,
        windows.lapsed_company_spells,
        trials.trial_grid,
        trials.label_models,
        trials.pending_trials,
        forecasts.forecast_next_week,
        forecasts.forecast_coverage,
        forecasts.evaluate_saved_models,
    ],
)
def test_plan_has_no_single_partition_forced_broadcast_or_cross_join(
    spark, no_broadcast, awkward, query
):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|BatchEvalPython",
        get_physical_plan(query(spark, awkward)),
    )


def test_each_csv_line_is_split_once(spark, awkward):
    plan = get_physical_plan(windows.window_file_rejects(spark, awkward))
    assert plan.count("regexp_extract_all(concat(line_text") == 1
    assert "StringStartsWith(file_key,windows/)" in plan


def test_model_weights_are_prefiltered_before_join_with_best_trials(spark, data_dir):
    catalog = open_catalog(spark, str(data_dir / "sf0.01"))
    join_input_counts = []

    def load_models_spy(best_trials_df, models_df):
        join_input_counts.append(models_df.count())
        return load_models(best_trials_df, models_df)

    with patch.object(forecast, "load_models", load_models_spy):
        deployed_df = forecast.materialize_deployed_models(catalog)
    assert (
        join_input_counts[0]
        < catalog.read_models(catalog.current_version()).count() / 10
    )
    assert (
        deployed_df.orderBy("company").collect()
        == forecast.get_deployed_models(catalog).orderBy("company").collect()
    )
