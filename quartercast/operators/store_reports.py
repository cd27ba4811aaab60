"""Reports on the window store. Each report first aggregates it to one row per company and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    isnotnull,
    lead,
    lit,
    row_number,
    unix_date,
)

from quartercast.settings import WINDOW_KEY, Calendar


def audit_store(stored: DataFrame, step_days: int = Calendar.step_days) -> DataFrame:
    """Count duplicate rows, windows with conflicting or only null amounts, and gaps in each company's date range."""
    amount_counts = stored.groupBy(*WINDOW_KEY, "amount").count()
    window_stats = amount_counts.groupBy("company", "window_end").agg(
        F.sum("count").alias("rows"),
        count("*").alias("variants"),
        count("amount").alias("amounts"),
    )
    first_end = F.min("window_end")
    last_end = F.max("window_end")
    return window_stats.groupBy("company").agg(
        F.sum("rows").alias("stored_rows"),
        count("*").alias("window_count"),
        first_end.alias("first_end"),
        last_end.alias("last_end"),
        (F.sum("rows") - F.sum("variants")).alias("repeated_rows"),
        count_if(col("amounts") > 1).alias("conflicting_windows"),
        count_if(col("amounts") == 0).alias("empty_windows"),
        (floor(datediff(last_end, first_end) / step_days) + 1 - count("*")).alias(
            "missing_windows"
        ),
    )


def find_lapse_periods(
    stored: DataFrame, step_days: int = Calendar.step_days
) -> DataFrame:
    """Find runs of consecutive zero-amount windows right after a positive one, and flag if the next window is positive."""
    weekly = (
        stored.filter(isnotnull("amount"))
        .groupBy("company", "window_end")
        .agg(F.max("amount").alias("amount"))
    )
    window_spec = Window.partitionBy("company").orderBy("window_end")
    epoch_day = unix_date("window_end")

    def has_purchase_at(week_offset: int):
        is_adjacent = (
            lead(epoch_day, week_offset).over(window_spec)
            == epoch_day + week_offset * step_days
        )
        return coalesce(
            is_adjacent & (lead("amount", week_offset).over(window_spec) > 0),
            lit(False),
        )

    zero_windows = weekly.withColumns(
        {"bought_before": has_purchase_at(-1), "bought_after": has_purchase_at(1)}
    ).filter(col("amount") == 0)
    # Gaps and islands: date and row number advance together within a run, so their difference identifies the run.
    runs = zero_windows.withColumn(
        "run", epoch_day - row_number().over(window_spec) * step_days
    )
    periods = runs.groupBy("company", "run").agg(
        F.min("window_end").alias("first_end"),
        F.max("window_end").alias("last_end"),
        count("*").alias("week_count"),
        bool_or("bought_after").alias("came_back"),
        bool_or("bought_before").alias("lapsed"),
    )
    return periods.filter("lapsed").drop("run", "lapsed")
