"""Ridge regression baseline, fitted on the same samples as the neural network."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, explode, lit, size, when

from quartercast.functions import kernels
from quartercast.functions.udfs import apply_row_kernel
from quartercast.learning.fitting import sum_vectors, trial_rmse
from quartercast.operators.samples import slice_holdout, has_both_splits
from quartercast.operators.series import Series
from quartercast.operators.skew import lookup_join
from quartercast.settings import DEFAULT_GRID, SAMPLE_COUNT_COLUMNS, SCORE_COLUMNS

RIDGE_PENALTY = 0.001
NEGLIGIBLE_ERROR = (
    1e-6  # in currency units; anything smaller is rounding error from an exact fit
)

_MODEL_KEY = ["company", "look_back"]


def fit_linear_models(
    series: Series,
    look_backs: Sequence[int] = DEFAULT_GRID.look_backs,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Return `weights`, `intercept`, scaler and scores for each company and look-back with train and test samples."""
    series = series.reaching_back(max(look_backs))
    per_look_back = series.blocks.withColumn(
        "look_back", explode(lit(list(look_backs)))
    )
    blocks = slice_holdout(per_look_back).filter(has_both_splits())
    equations = apply_row_kernel(
        kernels.normal_equations, "array<double>", "train_values", "look_back"
    )
    if series.is_split:
        summed = sum_vectors(
            blocks.filter(size("train_values") > 0), _MODEL_KEY, equations, "equations"
        )
        blocks = lookup_join(blocks, summed, _MODEL_KEY)
        equations = col("equations")

    solution = apply_row_kernel(
        kernels.solve_ridge, "array<double>", equations, "look_back", lit(penalty)
    )
    errors = [
        apply_row_kernel(
            kernels.linear_squared_error, "double", "coefficients", values, "look_back"
        )
        for values in ("train_values", "test_values")
    ]
    return trial_rmse(
        blocks.withColumn("coefficients", solution),
        [*_MODEL_KEY, "coefficients"],
        errors,
    ).select(
        *_MODEL_KEY,
        F.slice("coefficients", 1, col("look_back")).alias("weights"),
        element_at("coefficients", -1).alias("intercept"),
        "lo",
        "span",
        *SAMPLE_COUNT_COLUMNS,
        *[
            when(col(score) < NEGLIGIBLE_ERROR, 0.0).otherwise(col(score)).alias(score)
            for score in SCORE_COLUMNS
        ],
    )
