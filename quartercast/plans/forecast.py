"""The weekly forecast: apply each company's best model of the current version and export the result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from quartercast.errors import NoTrialsError
from quartercast.operators.forecast import (
    forecast_ahead,
    forecast_next_week,
    with_fallback,
)
from quartercast.operators.replay import replay_forecasts
from quartercast.operators.series import build_forecast_series
from quartercast.operators.sieve import bloom_prefilter
from quartercast.operators.trials import best_trials, load_models
from quartercast.operators.windows import distinct_companies
from quartercast.scratch import materialize, materialize_as_table, materialize_result
from quartercast.settings import SCORE_COLUMNS, TRIAL_KEY, Calendar
from quartercast.sources.csv_layouts import export_forecast
from quartercast.sources.registry import ModelCatalog, with_model_version

QUARTER_WEEKS = Calendar.width_days // Calendar.step_days


def get_current_best_trials(catalog: ModelCatalog) -> DataFrame:
    """Return each company's best completed trial in the current version."""
    return best_trials(catalog.read_trials(catalog.current_version()))


def get_deployed_models(catalog: ModelCatalog, version: str | None = None) -> DataFrame:
    """Return the best trials that have saved weights in `version`, which defaults to the current version."""
    version = version or catalog.current_version()
    return load_models(
        best_trials(catalog.read_trials(version)), catalog.read_models(version)
    )


def materialize_deployed_models(
    catalog: ModelCatalog, version: str | None = None
) -> DataFrame:
    """Materialize `get_deployed_models`. A Bloom filter drops other trials' weights at the scan, before the shuffle."""
    version = version or catalog.current_version()
    models_df = catalog.read_models(version)

    def load_best_models() -> DataFrame:
        best_trials_df = materialize_as_table(best_trials(catalog.read_trials(version)))
        return load_models(
            best_trials_df, bloom_prefilter(models_df, best_trials_df, TRIAL_KEY)
        )

    return materialize_result(models_df.sparkSession, load_best_models)


def require_trained_version(catalog: ModelCatalog) -> str:
    """Return the current version. Raise `NoTrialsError` if it has no trials, rather than silently forecast zeros."""
    version = catalog.current_version()
    if catalog.read_trials(version).isEmpty():
        raise NoTrialsError(
            f"the current model version {version} has no trials; train one or publish another"
        )
    return version


def select_best_models(catalog: ModelCatalog) -> DataFrame:
    """Return each current best trial with its weights. Weights are null if no model is saved; there is no fallback."""
    version = require_trained_version(catalog)
    best_trials_df = with_model_version(
        best_trials(catalog.read_trials(version)), version
    )
    return load_models(
        best_trials_df.select(*TRIAL_KEY, "model_version", *SCORE_COLUMNS),
        catalog.read_models(version),
        "left",
    )


def weekly_forecast(
    stored_df: DataFrame, catalog: ModelCatalog, fallback: DataFrame | None = None
) -> DataFrame:
    """Forecast with the current version's best models, using the optional `fallback` for companies without one."""
    models_df = materialize_deployed_models(catalog, require_trained_version(catalog))
    if fallback is not None:
        models_df = with_fallback(models_df, distinct_companies(stored_df), fallback)
    return forecast_next_week(build_forecast_series(stored_df), models_df)


def quarter_ahead_forecast(
    stored_df: DataFrame, catalog: ModelCatalog, weeks: int = QUARTER_WEEKS
) -> DataFrame:
    """Forecast week by week with the current best models, by default up to the first window entirely in the future."""
    return forecast_ahead(
        build_forecast_series(stored_df),
        materialize_deployed_models(catalog, require_trained_version(catalog)),
        weeks,
    )


def past_forecasts(history_df: DataFrame, catalog: ModelCatalog) -> DataFrame:
    """Replay the point-in-time forecast of each run that wrote to the store, alongside the actual amount."""
    return replay_forecasts(
        history_df, catalog.read_pointer(), catalog.read_trials(), catalog.read_models()
    )


def export_weekly_forecast(
    stored_df: DataFrame,
    catalog: ModelCatalog,
    folder: str,
    run_at: datetime,
    fallback: DataFrame | None = None,
) -> str:
    """Write the forecast as a new CSV snapshot under `folder` and return its path."""
    # Materialize first: a sorted write reads its input twice, once to sample the range partition bounds.
    return export_forecast(
        materialize(weekly_forecast(stored_df, catalog, fallback)), folder, run_at
    )
