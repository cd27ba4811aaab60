"""Queries on trial tables and the model registry: search results, pending trials and model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quartercast.operators import search_reports, trials
from quartercast.operators.skew import add_global_row_number
from quartercast.operators.windows import distinct_companies
from quartercast.plans import forecast, versions
from quartercast.queries import CANDIDATE_VERSION
from quartercast.queries.inputs import (
    open_catalog,
    read_current_trials,
    open_registry,
    read_stored_windows,
    open_working_registry,
)
from quartercast.scratch import new_scratch_path
from quartercast.settings import TRIAL_KEY, VERSIONED_TRIAL_KEY, WEIGHT_COLUMNS
from quartercast.sources.csv_layouts import write_trial_file


def trial_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Build the unscored hyperparameter grid for every company in the window store."""
    return trials.trial_grid(distinct_companies(read_stored_windows(spark, folder)))


def read_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Read the trial table of the current version."""
    return read_current_trials(spark, folder)


def completed_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completed trials of the current version."""
    return trials.completed_trials(read_current_trials(spark, folder))


def pending_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trials a resumed search would run, with their run order and a flag for unscored trials."""
    catalog = open_catalog(spark, folder)
    pending = trials.pending_trials(
        catalog.read_ordered_trials(catalog.current_version())
    )
    numbered = add_global_row_number(pending, trials.search_order(pending), "run_order")
    return numbered.select(
        *TRIAL_KEY, (~trials.is_scored()).alias("unscored"), "run_order"
    )


def best_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's best completed trial in the current version."""
    return forecast.get_current_best_trials(open_catalog(spark, folder))


def load_models(spark: SparkSession, folder: str) -> DataFrame:
    """Load the models used for forecasting: the saved models of the current best trials."""
    return forecast.get_deployed_models(open_catalog(spark, folder))


def select_best_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current best trial with its saved weights, if any. Fails if the current version has no trials."""
    return forecast.select_best_models(open_catalog(spark, folder))


def label_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trial's model file name and the number of trials in its version that would share that name."""
    return trials.label_models(open_catalog(spark, folder).read_trials())


def search_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Report hyperparameter search progress for each version."""
    catalog = open_catalog(spark, folder)
    return search_reports.search_progress(
        catalog.read_trials(), catalog.current_version()
    )


def hyperparameter_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare hyperparameter combinations across companies to show which are worth searching."""
    return search_reports.hyperparameter_leaderboard(read_current_trials(spark, folder))


def winner_changes_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Report changes in each company's best hyperparameters and test RMSE between consecutive versions."""
    return search_reports.winner_changes(open_catalog(spark, folder).read_trials())


def model_registry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile trial tables with saved models and report whether each best trial's model can be loaded."""
    catalog = open_catalog(spark, folder)
    return search_reports.audit_registry(catalog.read_trials(), catalog.read_models())


def write_trials(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all trial tables by version to the registry at `output` and read them back."""
    registry = open_registry(spark, output)
    registry.write_trials(open_catalog(spark, folder).read_trials())
    return registry.read_trials()


def import_trial_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export each version's trials as CSV under `output` and import them into a registry without models."""
    all_trials = open_catalog(spark, folder).read_trials()
    output = output or new_scratch_path(spark, "trial-files")
    registry = open_registry(spark, f"{output}/registry")
    imported = all_trials.limit(0).withColumns(
        {"row_no": lit(0).cast("long"), "is_due": lit(False)}
    )
    for (version,) in all_trials.select("model_version").distinct().collect():
        path = f"{output}/csv/{version}"
        write_trial_file(all_trials.filter(col("model_version") == version), path)
        imported = imported.unionByName(
            versions.import_trial_file(registry, path, version)
        )
    return imported


def write_models(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all models, deduplicated by trial key, to the registry at `output` and read them back."""
    registry = open_registry(spark, output)
    registry.write_models(open_catalog(spark, folder).read_models())
    return registry.read_models().select(*VERSIONED_TRIAL_KEY, *WEIGHT_COLUMNS)


def extend_trial_grid(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Add missing grid trials to the current trial table, save it to the registry at `output` and return it."""
    return versions.extend_trial_grid(
        open_working_registry(spark, folder, output), read_stored_windows(spark, folder)
    )


def merge_trial_scores(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    candidate: str = CANDIDATE_VERSION,
) -> DataFrame:
    """Upsert the candidate version's scores into the current trial table in the registry at `output` and return it."""
    scores = open_catalog(spark, folder).read_trials(candidate)
    return versions.merge_trial_scores(
        open_working_registry(spark, folder, output), scores
    )


def publish_model_version(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    candidate: str = CANDIDATE_VERSION,
) -> DataFrame:
    """Publish the candidate and return the registry history. A new `output` is seeded with all other versions."""
    catalog = open_catalog(spark, folder)
    registry = open_registry(spark, output)
    all_trials = catalog.read_trials()
    all_models = catalog.read_models()
    is_candidate = col("model_version") == candidate
    if not registry.has_pointer():
        other_trials = all_trials.filter(~is_candidate)
        other_models = all_models.filter(~is_candidate)
        versions.import_registry(
            registry, catalog.read_pointer(), other_trials, other_models
        )
    candidate_trials = all_trials.filter(is_candidate)
    candidate_models = all_models.filter(is_candidate)
    return versions.publish_version(
        registry, candidate, candidate_trials, candidate_models
    )
