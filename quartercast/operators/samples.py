"""Sliding-window samples from a series: `look_back` scaled values, oldest first, with the next value as the label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, floor, greatest, least, lit, when

from quartercast.operators.series import (
    Series,
    scaled_slice,
    scorable_series,
    explode_blocks,
    value_at,
)
from quartercast.settings import TRAIN_FRACTION

LabelRanges = dict[
    str, tuple[Column, Column]
]  # split name -> (first label position, last label position)


def train_size() -> Column:
    """Return the number of leading rows in a series that form its train split."""
    return floor(col("length") * TRAIN_FRACTION)


def chronological_split(series_rows: DataFrame) -> DataFrame:
    """Add a `split` column: `train` for the older rows of each series and `test` for the rest."""
    return series_rows.withColumn(
        "split", when(col("row_no") <= train_size(), "train").otherwise("test")
    )


def build_training_samples(series: Series, look_backs: Sequence[int]) -> DataFrame:
    """Build one row per sample and look-back. Samples never cross a split boundary.

    `used` is false for the last sample of each split, which is excluded from fitting and scoring.
    """
    row_no = col("row_no")
    look_back = col("look_back")
    is_train = col("split") == "train"
    split_start = when(is_train, 1).otherwise(train_size() + 1)
    split_end = when(is_train, train_size()).otherwise(col("length"))
    return (
        chronological_split(
            explode_blocks(series.reaching_back(max(look_backs)).blocks)
        )
        .withColumn("look_back", explode(lit(list(look_backs))))
        .filter(row_no - look_back >= split_start)
        .select(
            "company",
            "look_back",
            "row_no",
            "window_end",
            "split",
            scaled_slice(row_no - look_back, look_back).alias("features"),
            value_at("scaled", row_no).alias("label"),
            (row_no < split_end).alias("used"),
        )
    )


def build_scoring_samples(series: Series, best_trials: DataFrame) -> DataFrame:
    """Build every sliding window of the best trial's `look_back` values, including the latest, keyed by its last row."""
    row_no = col("row_no")
    look_back = col("look_back")
    series_rows = explode_blocks(
        scorable_series(series).join(best_trials.select("company", "look_back"))
    )
    features = scaled_slice(row_no - look_back + 1, look_back).alias("features")
    full_windows = series_rows.filter(row_no >= look_back)
    return full_windows.select(
        "company", "row_no", "window_end", "look_back", "lo", "span", features
    )


def holdout_label_ranges() -> LabelRanges:
    """Return the label ranges of the `used` samples in `build_training_samples`, given `look_back` and `length`."""
    first_label = col("look_back").cast("long") + 1
    return {
        "train": (first_label, train_size() - 1),
        "test": (train_size() + first_label, col("length") - 1),
    }


def sample_counts(label_ranges: LabelRanges) -> dict[str, Column]:
    """Return the `train_samples` and `test_samples` count columns."""
    return {
        f"{split}_samples": greatest(last - first + 1, lit(0)).cast("long")
        for split, (first, last) in label_ranges.items()
    }


def slice_splits(blocks: DataFrame, label_ranges: LabelRanges) -> DataFrame:
    """Replace each block's arrays with its slices for the given label ranges, and add series-level sample counts.

    Consecutive samples overlap in all but one value, so each split is stored as one contiguous array, `train_values`
    or `test_values`, in which every value after the first `look_back` is a label.
    """
    columns = sample_counts(label_ranges)
    for split, (first, last) in label_ranges.items():
        first_in_block = greatest(first, "first_row")
        last_in_block = least(last, "last_row")
        first_input = first_in_block - col("look_back")
        values = scaled_slice(first_input, last_in_block - first_input + 1)
        columns[f"{split}_values"] = when(
            first_in_block <= last_in_block, values
        ).otherwise(array())
    return blocks.withColumns(columns).drop("rows", "amounts", "scaled")


def slice_holdout(blocks: DataFrame) -> DataFrame:
    """Apply `slice_splits` with the chronological holdout split used by the hyperparameter search."""
    return slice_splits(blocks, holdout_label_ranges())


def trial_series(series: Series, trials: DataFrame) -> DataFrame:
    """Join each trial to its company's train and test samples, with one row per block."""
    return slice_holdout(series.join_many(trials))


def has_both_splits() -> Column:
    """Check whether a trial has both train and test samples, so it can be fitted and scored."""
    return (col("train_samples") > 0) & (col("test_samples") > 0)
