"""Queries that derive model inputs, predictions and error metrics from stored windows, without training models."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from quartercast.functions import measures
from quartercast.learning.fitting import evaluate_models
from quartercast.operators import forecast, samples, series
from quartercast.plans.forecast import (
    get_current_best_trials,
    get_deployed_models,
    export_weekly_forecast,
    past_forecasts,
    quarter_ahead_forecast,
    weekly_forecast,
)
from quartercast.queries import RUN_DATE
from quartercast.queries.inputs import (
    open_catalog,
    read_current_trials,
    cast_money_to_double,
    read_stored_windows,
)
from quartercast.scratch import new_scratch_path
from quartercast.settings import (
    DEFAULT_GRID,
    SAMPLE_COUNT_COLUMNS,
    SCORE_COLUMNS,
    TRIAL_KEY,
    VERSIONED_TRIAL_KEY,
)
from quartercast.sources.csv_layouts import read_forecast


def _load_training_series(spark: SparkSession, folder: str) -> series.Series:
    return series.build_training_series(read_stored_windows(spark, folder))


def _load_forecast_series(spark: SparkSession, folder: str) -> series.Series:
    return series.build_forecast_series(read_stored_windows(spark, folder))


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Apply min-max scaling to each company's series."""
    series_df = series.explode_blocks(_load_training_series(spark, folder).blocks)
    scaled = series.value_at("scaled", col("row_no"))
    return series_df.select(
        "company",
        "row_no",
        "window_end",
        "amount",
        "lo",
        "span",
        scaled.alias("scaled"),
    )


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each company's series into an earlier training set and a later test set."""
    split_df = samples.chronological_split(
        series.explode_blocks(_load_training_series(spark, folder).blocks)
    )
    return split_df.select("company", "row_no", "window_end", "amount", "split")


def training_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Build each company's lagged train and test samples for every look-back in the grid."""
    return samples.build_training_samples(
        _load_training_series(spark, folder), DEFAULT_GRID.look_backs
    )


def trial_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current trial with the scaler parameters and sample counts of the current series."""
    trial_series_df = samples.trial_series(
        _load_training_series(spark, folder), read_current_trials(spark, folder)
    )
    return trial_series_df.filter(col("first_row") == 1).select(
        *TRIAL_KEY, "lo", "span", *SAMPLE_COUNT_COLUMNS
    )


def scorable_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarter-over-quarter series of companies with enough observations to forecast."""
    series_df = series.explode_blocks(
        series.scorable_series(_load_forecast_series(spark, folder)).blocks
    )
    return series_df.select("company", "row_no", "window_end", "amount", "amount_lag")


def scoring_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Build unlabelled scoring samples using the look-back of each company's best trial."""
    return samples.build_scoring_samples(
        _load_forecast_series(spark, folder),
        get_current_best_trials(open_catalog(spark, folder)),
    )


def _scored_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.score_samples(
        _load_forecast_series(spark, folder),
        get_deployed_models(open_catalog(spark, folder)),
    )


def score_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scaled prediction of each company's deployed model for each scoring sample."""
    scored_df = series.explode_blocks(_scored_blocks(spark, folder)).filter(
        "is_scored AND row_no >= look_back"
    )
    prediction = series.value_at("outputs", col("row_no"))
    return scored_df.select(
        "company",
        "row_no",
        "window_end",
        "look_back",
        "lo",
        "span",
        prediction.alias("prediction"),
    )


def inverse_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted next amount for each scoring sample, converted back to currency units."""
    next_amount = measures.inverse_scale(col("prediction"))
    return score_samples(spark, folder).select(
        "company", "row_no", "window_end", next_amount.alias("next_amount")
    )


def future_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the future window that the forecast appends to each scored company's history."""
    extended_df = series.explode_blocks(
        forecast.append_future_row(_scored_blocks(spark, folder))
    )
    return extended_df.filter(isnull("amount")).select(
        "company", "row_no", "window_start", "window_end"
    )


def fitted_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each actual amount with its one-step-ahead prediction, which defaults to 0 when unavailable."""
    aligned_df = forecast.align_predictions(
        series.explode_blocks(_scored_blocks(spark, folder))
    )
    return aligned_df.select(
        "company", "row_no", "window_end", "amount", "predicted_amount"
    )


def forecast_next_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's history with quarterly change and fitted values, plus next week's forecast."""
    return weekly_forecast(
        read_stored_windows(spark, folder), open_catalog(spark, folder)
    )


def forecast_quarter_ahead(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively forecast the next thirteen weeks for each scored company. Fails if there are no trials."""
    return quarter_ahead_forecast(
        read_stored_windows(spark, folder), open_catalog(spark, folder)
    )


def replay_past_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each past forecast using the store and model version as of its run date, alongside the actual amount."""
    return past_forecasts(
        read_stored_windows(spark, folder), open_catalog(spark, folder)
    )


def export_forecast(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Export the forecast as a CSV snapshot under `output` and read it back."""
    output_path = output or new_scratch_path(spark, "forecasts")
    run_at = datetime.combine(run_date, time())
    snapshot_path = export_weekly_forecast(
        read_stored_windows(spark, folder),
        open_catalog(spark, folder),
        output_path,
        run_at,
    )
    return read_forecast(spark, snapshot_path)


def forecast_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weeks in which a company's trailing-quarter amount was far below or above its forecast."""
    forecast_series = series.build_forecast_series(read_stored_windows(spark, folder))
    return cast_money_to_double(
        forecast.forecast_alarms(
            forecast_series, get_deployed_models(open_catalog(spark, folder))
        )
    )


def forecast_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each company gets a forecast and, if not, why. The export shows only zeros in that case."""
    catalog = open_catalog(spark, folder)
    version = catalog.current_version()
    trials_df = catalog.read_trials(version)
    models_df = catalog.read_models(version)
    return forecast.forecast_coverage(
        read_stored_windows(spark, folder), trials_df, models_df
    )


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each deployed model on its company's history against a naive previous-week baseline."""
    return forecast.forecast_backtest(
        _load_forecast_series(spark, folder),
        get_deployed_models(open_catalog(spark, folder)),
    )


def deployed_model_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the train and test RMSE of each deployed model on the current series."""
    metrics_df = evaluate_models(
        _load_training_series(spark, folder),
        get_deployed_models(open_catalog(spark, folder)),
    )
    return metrics_df.select(*TRIAL_KEY, *SCORE_COLUMNS)


def evaluate_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the train and test RMSE of every saved model, across all versions, on the current series."""
    models_df = (
        open_catalog(spark, folder).read_models().dropDuplicates(VERSIONED_TRIAL_KEY)
    )
    metrics_df = evaluate_models(
        _load_training_series(spark, folder), models_df, VERSIONED_TRIAL_KEY
    )
    all_models_df = models_df.select(*VERSIONED_TRIAL_KEY).join(
        metrics_df, VERSIONED_TRIAL_KEY, "left"
    )
    return all_models_df.select(
        *VERSIONED_TRIAL_KEY, *SAMPLE_COUNT_COLUMNS, *SCORE_COLUMNS
    ).fillna(0, SAMPLE_COUNT_COLUMNS)
