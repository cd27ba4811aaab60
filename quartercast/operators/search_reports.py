"""Grid search reports: progress, hyperparameter performance and model registry consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from quartercast.functions.measures import rounded_ratio
from quartercast.functions.naming import version_date
from quartercast.operators.skew import add_group_row_number
from quartercast.operators.trials import (
    best_trials,
    completed_trials,
    is_scored,
    trial_rank_key,
)
from quartercast.settings import HYPERPARAMETER_COLUMNS, VERSIONED_TRIAL_KEY

VERSION_AND_COMPANY = ["model_version", "company"]


def summarize_company_trials(trials: DataFrame) -> DataFrame:
    """Return each company's progress and best trial per version. Uses a single aggregation, so it supports streaming."""
    totals = trials.groupBy(*VERSION_AND_COMPANY).agg(
        count("*").alias("trials"),
        count("train_rmse").alias("scored_trials"),
        F.min(trial_rank_key()).alias("best"),
    )
    best_columns = [f"best.{name}" for name in [*HYPERPARAMETER_COLUMNS, "test_rmse"]]
    return totals.select(*VERSION_AND_COMPANY, "trials", "scored_trials", *best_columns)


def search_progress(trials: DataFrame, current_version: str) -> DataFrame:
    """Count total and pending trials, and total and finished companies, per model version."""
    company_counts = trials.groupBy(*VERSION_AND_COMPANY).agg(
        count("*").alias("total"), count_if(~is_scored()).alias("pending")
    )
    return company_counts.groupBy("model_version").agg(
        F.sum("total").alias("trials"),
        F.sum("pending").alias("pending_trials"),
        rounded_ratio(F.sum("pending"), F.sum("total")).alias("pending_fraction"),
        count("*").alias("companies"),
        count_if(col("pending") == 0).alias("finished_companies"),
        (col("model_version") == current_version).alias("is_current"),
    )


def hyperparameter_leaderboard(trials: DataFrame) -> DataFrame:
    """Return wins, mean rank and mean test-to-train RMSE ratio per hyperparameter combination in one version."""
    ranked = add_group_row_number(
        completed_trials(trials),
        "company",
        [asc_nulls_last("test_rmse"), *HYPERPARAMETER_COLUMNS],
        "rank",
    )
    overfit_ratio = when(col("train_rmse") > 0, try_divide("test_rmse", "train_rmse"))
    return ranked.groupBy(*HYPERPARAMETER_COLUMNS).agg(
        count("*").alias("companies"),
        count_if(col("rank") == 1).alias("wins"),
        avg("rank").alias("mean_rank"),
        avg(overfit_ratio).alias("mean_overfit"),
    )


def winner_changes(trials: DataFrame) -> DataFrame:
    """Compare each company's best trial per version with its best trial in the previous version by date."""
    window_spec = Window.partitionBy("company").orderBy(version_date("model_version"))
    hyperparameters = struct(*HYPERPARAMETER_COLUMNS)
    return best_trials(trials, VERSION_AND_COMPANY).select(
        "company",
        "model_version",
        *HYPERPARAMETER_COLUMNS,
        "test_rmse",
        lag("model_version").over(window_spec).alias("previous_version"),
        (hyperparameters != lag(hyperparameters).over(window_spec)).alias(
            "settings_changed"
        ),
        (col("test_rmse") - lag("test_rmse").over(window_spec)).alias("rmse_change"),
    )


def audit_registry(trials: DataFrame, models: DataFrame) -> DataFrame:
    """Report missing models, orphaned models and whether the best trial's model is saved, per version and company."""
    saved_keys = (
        models.select(*VERSIONED_TRIAL_KEY).distinct().withColumn("saved", lit(True))
    )
    is_saved = isnotnull("saved")
    return (
        trials.join(saved_keys, VERSIONED_TRIAL_KEY, "full")
        .groupBy(*VERSION_AND_COMPANY)
        .agg(
            count("train_rmse").alias("scored_trials"),
            count("saved").alias("models"),
            count_if(is_scored() & ~is_saved).alias("missing_models"),
            count_if(is_saved & ~is_scored()).alias("stray_models"),
            F.min(trial_rank_key(is_saved.alias("is_saved")))["is_saved"].alias(
                "winner_saved"
            ),
        )
    )


def revision_history(
    pointer: DataFrame, trials: DataFrame, models: DataFrame
) -> DataFrame:
    """List the version pointer's revisions with their version's current trial and model counts, flagging the latest."""
    trial_counts = trials.groupBy("model_version").agg(
        count("*").alias("trials"), count("train_rmse").alias("scored_trials")
    )
    model_keys = models.select(*VERSIONED_TRIAL_KEY).distinct()
    model_counts = model_keys.groupBy("model_version").agg(count("*").alias("models"))
    is_current = col("revision") == pointer.select(F.max("revision")).scalar()
    return (
        pointer.join(trial_counts, "model_version", "left")
        .join(model_counts, "model_version", "left")
        .select(
            "revision",
            "model_version",
            "trials",
            "scored_trials",
            "models",
            is_current.alias("is_current"),
        )
        .fillna(0, ["trials", "scored_trials", "models"])
    )
