"""Jobs that fit models outside the full grid search. They save a candidate and leave publishing to the caller."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quartercast.errors import VersionExistsError
from quartercast.learning.fitting import fit_models
from quartercast.learning.linear import fit_linear_models
from quartercast.learning.pooled import fit_pooled_model
from quartercast.learning.tuning import HALVING_GRID, successive_halving, warm_start
from quartercast.operators.series import build_training_series
from quartercast.scratch import materialize
from quartercast.settings import (
    SAMPLE_COUNT_COLUMNS,
    SCORE_COLUMNS,
    TRIAL_KEY,
    WEIGHT_COLUMNS,
    SearchGrid,
    format_model_version,
)
from quartercast.sources.registry import Registry


def _create_version_name(registry: Registry, run_date: date, job_name: str) -> str:
    version = format_model_version(run_date)
    if registry.has_trials(version):
        raise VersionExistsError(
            f"model version {version} exists already; choose another run date"
        )
    registry.claim(version, job_name)
    return version


def _save_candidate(registry: Registry, version: str, models_df: DataFrame) -> None:
    """Write the models, then derive the trial table from the saved copy so its scores always match the weights."""
    registry.write_models(models_df, version)
    registry.write_trials(registry.read_models(version))


def refit_winning_models(
    stored_df: DataFrame, best_trials_df: DataFrame, registry: Registry, run_date: date
) -> DataFrame:
    """Retrain each company's model from scratch on the current series, using its best hyperparameters."""
    version = _create_version_name(registry, run_date, "refit")
    models_df = materialize(
        fit_models(build_training_series(stored_df), best_trials_df)
    )
    _save_candidate(registry, version, models_df)
    return models_df.select(
        *TRIAL_KEY, *SAMPLE_COUNT_COLUMNS, *WEIGHT_COLUMNS, *SCORE_COLUMNS
    )


def warm_start_models(
    stored_df: DataFrame, deployed_df: DataFrame, registry: Registry, run_date: date
) -> DataFrame:
    """Continue training each company's deployed model from its saved weights. Training error never increases."""
    version = _create_version_name(registry, run_date, "warm-start")
    models_df = materialize(warm_start(build_training_series(stored_df), deployed_df))
    _save_candidate(registry, version, models_df)
    return models_df.select(
        *TRIAL_KEY,
        "train_samples",
        "rmse_before",
        col("train_rmse").alias("rmse_after"),
        *WEIGHT_COLUMNS,
    )


def successive_halving_search(
    stored_df: DataFrame,
    registry: Registry,
    run_date: date,
    grid: SearchGrid = HALVING_GRID,
) -> DataFrame:
    """Run a successive halving search, save each company's final model and return the results of every round."""
    version = _create_version_name(registry, run_date, "halving")
    trials_df = successive_halving(
        build_training_series(stored_df).materialized(), grid
    )
    _save_candidate(
        registry,
        version,
        trials_df.filter(col("selected") & (col("epochs") == max(grid.epochs))),
    )
    return trials_df.select(
        "company",
        "round_no",
        "look_back",
        "batch_size",
        "epochs",
        *SCORE_COLUMNS,
        "selected",
    )


def pooled_forecast_model(stored_df: DataFrame, path: str) -> DataFrame:
    """Fit the pooled fallback network, save it to a new `path` and return its error per company."""
    model_df, company_errors_df = fit_pooled_model(build_training_series(stored_df))
    model_df.write.parquet(path)
    return company_errors_df


def linear_baseline_models(stored_df: DataFrame, path: str) -> DataFrame:
    """Fit the linear baselines, save them to a new `path` and return the scores read back from it."""
    models_df = fit_linear_models(build_training_series(stored_df))
    models_df.write.parquet(path)
    saved_df = stored_df.sparkSession.read.schema(models_df.schema).parquet(path)
    return saved_df.select(
        "company", "look_back", *SAMPLE_COUNT_COLUMNS, *SCORE_COLUMNS
    )
