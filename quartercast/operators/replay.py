"""Replay past forecasts using the point-in-time state of the store and model version on each run date.

This avoids copying the store for every run. A forecast needs only the min and max of a series, its last few values,
and whether it is long enough. Each quarter pair is therefore tagged with the date it became available (`seen`), each
date is reduced to its min, max and latest few values, and a run combines all dates up to and including its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc,
    bool_or,
    col,
    collect_list,
    date_add,
    desc,
    greatest,
    isnotnull,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    to_date,
    transform,
)

from quartercast.functions.measures import inverse_scale, scale, scaler_range
from quartercast.functions.network import flatten_weights
from quartercast.functions.udfs import predict_outputs
from quartercast.operators.forecast import is_long_enough
from quartercast.operators.skew import lookup_join, salted_join
from quartercast.operators.trials import best_trials
from quartercast.scratch import materialize_as_table
from quartercast.settings import (
    MIN_OBSERVATIONS,
    VERSIONED_TRIAL_KEY,
    WINDOW_KEY,
    Calendar,
)


def get_past_runs(stored_windows: DataFrame, version_pointer: DataFrame) -> DataFrame:
    """Return each date the store was written (`run_date`) with the `model_version` active at the end of that day."""
    run_dates = stored_windows.select(
        to_date("written_at").alias("run_date"), lit(True).alias("is_run")
    ).distinct()
    version_changes = version_pointer.select(
        to_date("set_at").alias("run_date"),
        struct("revision", "model_version").alias("move"),
    )
    events_by_date = run_dates.unionByName(
        version_changes, allowMissingColumns=True
    ).groupBy("run_date")
    # The unpartitioned window is safe because it sorts only one row per day.
    active_version = F.max(F.max("move")).over(Window.orderBy("run_date"))[
        "model_version"
    ]
    return (
        events_by_date.agg(
            bool_or("is_run").alias("is_run"), active_version.alias("model_version")
        )
        .filter("is_run")
        .drop("is_run")
    )


def _top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n).drop("place")


def _pairs_with_first_seen(computed_windows: DataFrame, max_history: int) -> DataFrame:
    """Return each window and amount once per prior-quarter amount, with the date both became available (`seen`).

    The repeated rows share one amount and no forecast uses more than `max_history` values, so only the earliest
    `max_history` prior-quarter rows are needed.
    """
    windows = computed_windows.groupBy(*WINDOW_KEY, "amount").agg(
        to_date(F.min("written_at")).alias("seen")
    )
    earliest_windows = _top_n_per_group(
        windows, ["company", "window_end"], [asc("seen")], max_history
    )
    prior_windows = earliest_windows.selectExpr(
        "company", "window_end AS window_start", "seen AS prior_seen"
    )
    pairs = salted_join(
        windows, prior_windows, ["company", "window_start"], key_source=computed_windows
    )
    return pairs.select(
        "company", "window_end", "amount", greatest("seen", "prior_seen").alias("seen")
    )


def _collect_histories(pairs: DataFrame, max_history: int) -> DataFrame:
    """Collect each company's daily min and max (`extremes`) and daily latest pairs (`newest`, sorted newest first)."""
    amount = col("amount").cast("double")
    daily_key = ["company", "seen"]
    daily_bounds = pairs.groupBy(*daily_key).agg(
        F.min(amount).alias("lo"), F.max(amount).alias("hi")
    )
    extremes = daily_bounds.groupBy("company").agg(
        collect_list(struct("seen", "lo", "hi")).alias("extremes")
    )
    latest_by_company = _top_n_per_group(
        pairs, daily_key, [desc("window_end"), desc("amount")], max_history
    ).groupBy("company")
    sorted_pairs = sort_array(
        collect_list(struct("window_end", amount.alias("amount"), "seen")), asc=False
    )
    return extremes.join(latest_by_company.agg(sorted_pairs.alias("newest")), "company")


def replay_forecasts(
    stored_windows: DataFrame,
    version_pointer: DataFrame,
    trials: DataFrame,
    models: DataFrame,
    step_days: int = Calendar.step_days,
) -> DataFrame:
    """Return the next window's `predicted_amount` and `actual_amount` for each run and scored company.

    `stored_windows` must include `written_at`; the other tables hold all versions. A run uses only data written on or
    before its date. Runs without a model version or trials produce no rows, and there is no fallback if the best
    trial's model is missing. The actual amount is the most recently written one, with ties broken by the largest
    amount, or null if none exists yet.
    """
    best_trial_keys = best_trials(trials, ["model_version", "company"]).select(
        *VERSIONED_TRIAL_KEY
    )
    deployed_models = models.join(
        best_trial_keys, VERSIONED_TRIAL_KEY, "left_semi"
    ).dropDuplicates(VERSIONED_TRIAL_KEY)
    weights = flatten_weights().alias("weights")
    deployed_models = materialize_as_table(
        deployed_models.select("model_version", "company", "look_back", weights)
    )
    max_history = max(
        deployed_models.agg(F.max("look_back")).first()[0] or 0, MIN_OBSERVATIONS + 1
    )

    computed_windows = stored_windows.filter(isnotnull("amount"))
    histories = _collect_histories(
        materialize_as_table(_pairs_with_first_seen(computed_windows, max_history)),
        max_history,
    )
    runs = materialize_as_table(get_past_runs(stored_windows, version_pointer))
    as_of_columns = {
        name: F.filter(name, lambda entry: entry["seen"] <= col("run_date"))
        for name in ("extremes", "newest")
    }
    lo = array_min("extremes.lo")
    hi = array_max("extremes.hi")
    features = transform(reverse(F.slice("newest.amount", 1, col("look_back"))), scale)
    forecasts = (
        lookup_join(
            histories.join(deployed_models, "company"),
            runs,
            ["model_version"],
            key_source=deployed_models,
        )
        .withColumns(as_of_columns)
        .filter(is_long_enough(size("newest")))
        .withColumns({"lo": lo, "span": scaler_range(lo, hi)})
        .select(
            *["run_date", "company", "model_version"],
            date_add(col("newest")[0]["window_end"], step_days).alias("window_end"),
            col("newest")[0]["amount"].alias("last_amount"),
            inverse_scale(predict_outputs("weights", features)[0]).alias(
                "predicted_amount"
            ),
        )
    )
    latest_amount = (
        F.max(struct("written_at", "amount"))["amount"]
        .cast("double")
        .alias("actual_amount")
    )
    actuals = computed_windows.groupBy("company", "window_end").agg(latest_amount)
    return forecasts.join(actuals, ["company", "window_end"], "left").select(
        *forecasts.columns, "actual_amount"
    )
