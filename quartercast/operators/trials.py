"""Grid search trial tracking. A trial is one company with one hyperparameter combination."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from quartercast.functions.naming import model_name, version_date
from quartercast.operators.skew import lookup_join
from quartercast.settings import (
    DEFAULT_GRID,
    SCORE_COLUMNS,
    HYPERPARAMETER_COLUMNS,
    TRIAL_KEY,
    VERSIONED_TRIAL_KEY,
    WEIGHT_COLUMNS,
    SearchGrid,
)


def is_scored() -> Column:
    """Return whether a trial is complete, meaning it has a train RMSE. The test RMSE may still be null."""
    return isnotnull("train_rmse")


def completed_trials(trials: DataFrame) -> DataFrame:
    """Return the scored trials, which are eligible for model selection."""
    return trials.filter(is_scored())


def trial_rank_key(*extra_columns: Column | str) -> Column:
    """Return a struct sort key that orders completed trials best first and is null for unscored trials.

    Sorts by test RMSE ascending, nulls last, with ties broken by the smaller hyperparameters. Its `min` selects one
    whole trial and allows partial aggregation before the shuffle. `extra_columns` are appended to the struct.
    """
    is_untested = isnull("test_rmse").alias("untested")
    return when(
        is_scored(),
        struct(
            is_untested,
            "test_rmse",
            *HYPERPARAMETER_COLUMNS,
            "train_rmse",
            *extra_columns,
        ),
    )


def best_trials(trials: DataFrame, by: Sequence[str] = ("company",)) -> DataFrame:
    """Return the best trial of each group that has a completed trial."""
    best_per_group = (
        completed_trials(trials)
        .groupBy(*by)
        .agg(F.min(trial_rank_key()).alias("winner"))
    )
    return best_per_group.select(
        *by, *[f"winner.{name}" for name in HYPERPARAMETER_COLUMNS + SCORE_COLUMNS]
    )


def load_models(trials: DataFrame, models: DataFrame, how: str = "inner") -> DataFrame:
    """Join each trial to its saved weights and deduplicate by trial key. Both tables must be from the same version.

    Deduplication runs after the join so that only the weights of the requested trials are sorted.
    """
    return trials.join(
        models.select(*TRIAL_KEY, *WEIGHT_COLUMNS), TRIAL_KEY, how
    ).dropDuplicates(TRIAL_KEY)


def trial_grid(companies: DataFrame, grid: SearchGrid = DEFAULT_GRID) -> DataFrame:
    """Generate an unscored trial per company and hyperparameter combination, using `explode` to avoid a cross join."""
    trials = companies.select("company")
    for name, values in zip(
        HYPERPARAMETER_COLUMNS, (grid.look_backs, grid.epochs, grid.batch_sizes)
    ):
        trials = trials.withColumn(name, explode(lit(list(values))))
    return trials.withColumns(
        {name: lit(None).cast("double") for name in SCORE_COLUMNS}
    )


def _outer_join_trials(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join on the trial key, with each side's scores in an `old` or `new` struct that is null if unmatched."""
    old_scores = old.select(*TRIAL_KEY, struct(*SCORE_COLUMNS).alias("old"))
    return old_scores.join(
        new.select(*TRIAL_KEY, struct(*SCORE_COLUMNS).alias("new")), TRIAL_KEY, "full"
    )


def extend_trials(trials: DataFrame, grid: DataFrame) -> DataFrame:
    """Add the grid's missing trials, flagged `is_new`. Existing trials keep their scores, even if not in the grid."""
    return _outer_join_trials(trials, grid).select(
        *TRIAL_KEY, "old.*", isnull("old").alias("is_new")
    )


def merge_scores(trials: DataFrame, scores: DataFrame) -> DataFrame:
    """Upsert completed trials. Both scores in a row come from the same side, as recorded in `action`."""
    action = (
        when(isnull("new"), "kept").when(isnull("old"), "inserted").otherwise("updated")
    )
    merged = _outer_join_trials(trials, completed_trials(scores)).withColumn(
        "chosen", coalesce("new", "old")
    )
    return merged.select(*TRIAL_KEY, "chosen.*", action.alias("action"))


def search_order(trials: DataFrame) -> list[Column]:
    """Return the sort columns for trial execution order: `row_no` if the table has it, then the trial key.

    Trials with a null `row_no` were added later and sort last.
    """
    row_no_order = (
        [coalesce("row_no", lit(2**63 - 1))] if "row_no" in trials.columns else []
    )
    return [*row_no_order, *map(col, TRIAL_KEY)]


def should_run(trials: DataFrame) -> Column:
    """Return a predicate for the trials to run on restart: the first unscored trial onward, or all if all are scored."""

    def build_sort_key(columns: Iterable[Column]) -> Column:
        return struct(
            *[column.alias(f"key_{index}") for index, column in enumerate(columns)]
        )

    order = search_order(trials)
    first_unscored = trials.filter(~is_scored()).orderBy(*order).select(*order).first()
    return (
        lit(True)
        if first_unscored is None
        else build_sort_key(order) >= build_sort_key(map(lit, first_unscored))
    )


def pending_trials(trials: DataFrame, *, only_missing: bool = False) -> DataFrame:
    """Return the trials to run; a completed search reruns in full. `only_missing` selects only unscored trials."""
    return trials.filter(~is_scored() if only_missing else should_run(trials))


def label_models(trials: DataFrame) -> DataFrame:
    """Label each trial with `model_name` and `sharing_trials`. A count above 1 means model files collide in that version."""
    name_key = ["model_version", "model_name"]
    named_trials = trials.select(*VERSIONED_TRIAL_KEY, model_name().alias("model_name"))
    duplicate_names = named_trials.groupBy(*name_key).count().filter(col("count") > 1)
    return lookup_join(named_trials, duplicate_names, name_key, "left").select(
        *VERSIONED_TRIAL_KEY,
        "model_name",
        coalesce("count", lit(1)).alias("sharing_trials"),
        version_date("model_version").alias("version_date"),
    )
