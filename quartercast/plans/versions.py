"""Jobs that update the model registry without training any models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from quartercast.errors import SchemaError, VersionExistsError
from quartercast.operators.search_reports import revision_history
from quartercast.operators.trials import (
    extend_trials,
    should_run,
    merge_scores,
    trial_grid,
)
from quartercast.operators.windows import distinct_companies
from quartercast.scratch import temporary_tables
from quartercast.settings import (
    DEFAULT_GRID,
    SCORE_COLUMNS,
    TRIAL_KEY,
    WEIGHT_COLUMNS,
    SearchGrid,
)
from quartercast.sources.csv_layouts import read_trial_file
from quartercast.sources.registry import Registry


def import_registry(
    registry: Registry,
    pointer_df: DataFrame,
    trials_df: DataFrame,
    models_df: DataFrame | None = None,
) -> None:
    """Populate a registry from flat tables containing any number of versions. The version pointer is written last."""
    if models_df is not None:
        registry.write_models(models_df)
    registry.write_trials(trials_df)
    registry.write_pointer(pointer_df)


def load_trial_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV trial table with each trial's `row_no`. Raise `SchemaError` if it contains duplicate trial keys."""
    trials_df = read_trial_file(spark, path, numbered=True)
    if (
        duplicate_row := trials_df.groupBy(*TRIAL_KEY)
        .count()
        .filter(col("count") > 1)
        .first()
    ):
        raise SchemaError(
            f"the trial table at {path} lists {duplicate_row[:-1]} more than once"
        )
    return trials_df


def import_trial_file(registry: Registry, path: str, version: str) -> DataFrame:
    """Import a CSV trial table as a new version with no models. Publish it to resume the search in file order.

    Returns the saved trials with their `row_no` in the file and an `is_due` flag for those a resumed search would run.
    """
    with temporary_tables(registry.spark):
        trials_df = load_trial_file(registry.spark, path)
        registry.claim(version, "import-trials")
        registry.write_positions(trials_df, version)
        registry.write_trials(trials_df, version)
    saved_df = registry.read_ordered_trials(version)
    return saved_df.withColumn("is_due", should_run(saved_df))


def publish_version(
    registry: Registry, version: str, trials_df: DataFrame, models_df: DataFrame
) -> DataFrame:
    """Save a candidate's models and trials, make it the current version and return the saved pointer history.

    A failure before the last step leaves the previous version current, and a retry completes the publish.
    """
    saved_weights_df = registry.read_models(version).select(
        *TRIAL_KEY, struct(*WEIGHT_COLUMNS).alias("saved")
    )
    # A version owned by another job rejects external models, even for trials that job has not fitted yet.
    comparison_df = models_df.join(
        saved_weights_df, TRIAL_KEY, "left" if registry.owner(version) else "inner"
    )
    if not comparison_df.filter(
        ~struct(*WEIGHT_COLUMNS).eqNullSafe(col("saved"))
    ).isEmpty():
        raise VersionExistsError(
            f"model version {version} already holds other weights for some of these trials"
        )
    registry.write_models(models_df, version)
    registry.write_trials(trials_df, version)
    registry.make_current(version)
    return describe_registry(registry)


def describe_registry(registry: Registry) -> DataFrame:
    """Return every revision of the version pointer with a summary of that version's trials and models."""
    return revision_history(
        registry.read_pointer(), registry.read_trials(), registry.read_models()
    )


def extend_trial_grid(
    registry: Registry, stored_df: DataFrame, grid: SearchGrid = DEFAULT_GRID
) -> DataFrame:
    """Add missing grid trials for the stored companies to the current version, so the next search covers them."""
    version = registry.current_version()
    extended_df = extend_trials(
        registry.read_trials(version), trial_grid(distinct_companies(stored_df), grid)
    )
    registry.write_trials(extended_df, version)
    return extended_df


def merge_trial_scores(registry: Registry, scores_df: DataFrame) -> DataFrame:
    """Upsert another search's scores into the current version and return the saved trials with an `action` column."""
    version = registry.current_version()
    merged_df = merge_scores(registry.read_trials(version), scores_df)
    registry.write_trials(merged_df, version)
    return (
        registry.read_trials(version)
        .select(*TRIAL_KEY, *SCORE_COLUMNS)
        .join(merged_df.drop(*SCORE_COLUMNS), TRIAL_KEY)
    )
