"""Cheaper alternatives to a full grid search for selecting, updating and validating a company's network."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    explode,
    lit,
    min_by,
    row_number,
    sqrt,
    struct,
    when,
    year,
)

from quartercast.functions.measures import scaler_range
from quartercast.functions.network import flatten_weights
from quartercast.learning.fitting import RUN_KEY, as_models, from_scratch, train_runs
from quartercast.operators.samples import slice_splits, has_both_splits, trial_series
from quartercast.operators.series import Series, minmax_scale, explode_blocks, value_at
from quartercast.operators.trials import trial_grid
from quartercast.scratch import materialize
from quartercast.settings import SCORE_COLUMNS, SearchGrid

HALVING_GRID = SearchGrid(epochs=(25, 50, 100))
WARM_START_EPOCHS = 10


def successive_halving(series: Series, grid: SearchGrid = HALVING_GRID) -> DataFrame:
    """Train each company's candidates on increasing epoch budgets, promoting the better half after each round.

    Candidates are the grid's (look-back, batch size) pairs (Jamieson and Talwalkar, 2016). Returns one row per epoch
    budget (`round_no`) and candidate, with its model. `selected` marks the promoted candidates or, in the final round,
    the single best one.
    """
    budgets = sorted(grid.epochs)
    candidates = from_scratch(
        trial_grid(series.lengths(), grid)
        .filter(col("epochs") == budgets[0])
        .select(*RUN_KEY)
    )
    company_window = Window.partitionBy("company")
    rank = row_number().over(
        company_window.orderBy("test_rmse", "look_back", "batch_size")
    )
    results = []
    for round_no, epochs in enumerate(budgets, 1):
        runs = (
            trial_series(series, candidates)
            .filter(has_both_splits())
            .withColumn("stops", lit([epochs]))
        )
        top_k = (
            1 if round_no == len(budgets) else ceil(count("*").over(company_window) / 2)
        )
        trained = train_runs(materialize(runs), keep_moments=True)
        results.append(
            materialize(
                trained.withColumns(
                    {"round_no": lit(round_no), "selected": rank <= top_k}
                )
            )
        )
        candidates = (
            results[-1]
            .filter("selected")
            .select(*RUN_KEY, "state", col("epochs").alias("epochs_done"))
        )
    return as_models(reduce(DataFrame.unionByName, results))


def warm_start(
    series: Series, models: DataFrame, epochs: int = WARM_START_EPOCHS
) -> DataFrame:
    """Continue training saved models, keeping the new weights only if the train RMSE drops below `rmse_before`.

    Models whose company has no training samples are dropped.
    """
    run_columns = {
        "state": flatten_weights(),
        "epochs_done": lit(0),
        "stops": lit([0, epochs]),
    }
    runs = models.withColumns(run_columns).select(
        *RUN_KEY, col("epochs").alias("trial_epochs"), *run_columns
    )
    key = [*RUN_KEY, "trial_epochs"]
    before_and_after = train_runs(
        materialize(trial_series(series, runs).filter(col("train_samples") > 0)), key
    )
    compared = before_and_after.groupBy(*key, "lo", "span", "train_samples").agg(
        min_by("train_rmse", "epochs").alias("rmse_before"),
        min_by(struct("state", *SCORE_COLUMNS), struct("train_rmse", "epochs")).alias(
            "better"
        ),
    )
    return as_models(
        compared.select("*", "better.*")
        .drop("better")
        .withColumnRenamed("trial_epochs", "epochs")
    )


def _build_yearly_folds(series: Series, test_years: Sequence[int]) -> DataFrame:
    """Return, per company and test year, the prior history's size and scaler and the year's size and naive RMSE."""
    rows = explode_blocks(series.blocks).select(
        "company",
        year("window_end").alias("year"),
        col("amount").cast("double").alias("value"),
        when(col("row_no") > 1, value_at("amounts", col("row_no") - 1)).alias(
            "previous"
        ),
    )
    train_value = when(col("year") < col("test_year"), col("value"))
    test_value = when(col("year") == col("test_year"), col("value"))
    return (
        rows.withColumn("test_year", explode(lit(list(test_years))))
        .groupBy("company", "test_year")
        .agg(
            count(train_value).alias("history"),
            F.min(train_value).alias("history_lo"),
            scaler_range(F.min(train_value), F.max(train_value)).alias("history_span"),
            count(test_value).alias("weeks"),
            sqrt(avg(F.pow(test_value - col("previous"), 2))).alias("naive_rmse"),
        )
    )


def walk_forward_validate(
    series: Series, best_trials: DataFrame, test_years: Sequence[int]
) -> DataFrame:
    """Refit each best trial's hyperparameters on the years before each test year and evaluate on that year.

    Unlike the grid search's holdout split, no future values leak into the model or the scaler.
    """
    history = col("history")
    folds = (
        _build_yearly_folds(series, test_years)
        .join(best_trials.select(*RUN_KEY, array("epochs").alias("stops")), "company")
        .filter((history > col("look_back")) & (col("weeks") > 0))
    )
    blocks = minmax_scale(
        series.join(folds).withColumns(
            {"lo": col("history_lo"), "span": col("history_span")}
        )
    )
    bounds = {
        "train": (col("look_back") + 1, history),
        "test": (history + 1, history + col("weeks")),
    }
    trained = train_runs(
        from_scratch(materialize(slice_splits(blocks, bounds))),
        [*RUN_KEY, "test_year", "naive_rmse"],
    )
    return trained.select(
        "company",
        "test_year",
        "train_samples",
        "test_samples",
        "test_rmse",
        "naive_rmse",
    )
