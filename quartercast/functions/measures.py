"""Ratios, min-max scaling and error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when


def change_ratio(current: Column, prior: Column) -> Column:
    """Return `(current - prior) / (current + prior)`, so growth from zero is 1 and a drop to zero is -1.

    The result is null when the sum is 0. Decimals are added exactly before the cast to double.
    """
    return try_divide(
        (current - prior).cast("double"), (current + prior).cast("double")
    )


def scaler_range(lo: Column, hi: Column) -> Column:
    """Return the range of a min-max scaler, or 1 for a constant series so that it scales to 0."""
    return when(hi > lo, hi - lo).otherwise(1.0)


def scale(value: Column) -> Column:
    """Min-max scale an amount using the row's `lo` and `span` columns."""
    return (value - col("lo")) / col("span")


def inverse_scale(scaled: Column) -> Column:
    """Convert a scaled value back to currency units. The result is not clipped, so a forecast can be negative."""
    return scaled * col("span") + col("lo")


def unscaled_rmse(scaled_squared_error: Column, sample_count: Column | str) -> Column:
    """Return the RMSE in currency units from a sum of scaled squared errors, or null if there are no samples."""
    return sqrt(try_divide(scaled_squared_error, sample_count)) * col("span")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded half up to two decimal places. Decimal division avoids floating-point error on ties."""
    return F.round(
        numerator.cast("decimal(19,0)") / denominator.cast("decimal(19,0)"), 2
    ).cast("double")
