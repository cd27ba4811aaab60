"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per group, not every distinct value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
)

from quartercast.functions.calendar import ascending_sequence, covering_window_range
from quartercast.functions.domains import email_domain
from quartercast.operators.windows import window_calendar
from quartercast.settings import MIN_ACTIVE_DAYS, Calendar

HLL_PRECISION = 14  # Standard error of 0.8%; nearly exact for cardinalities up to 1,500
SCREENING_MARGIN = 0.15
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
QUANTILE_ACCURACY = 1000  # Rank error of at most 0.1%
SHARED_DOMAIN_THRESHOLD = 0.005


def approx_active_days(sales: DataFrame, min_days: int = MIN_ACTIVE_DAYS) -> DataFrame:
    """Estimate distinct sale days per company. The `is_candidate` threshold is lowered to avoid false negatives."""
    epoch_day = coalesce(
        unix_date("sale_date").cast("long"), lit(2**32)
    )  # Null dates count as one extra day
    estimate = hll_sketch_estimate(hll_sketch_agg(epoch_day, HLL_PRECISION))
    companies = sales.groupBy("company").agg(
        estimate.alias("approx_days"), F.max("sale_date").alias("last_sale_date")
    )
    is_candidate = col("approx_days") > round(min_days * (1 - SCREENING_MARGIN))
    return companies.select(
        "company", "approx_days", is_candidate.alias("is_candidate"), "last_sale_date"
    )


def approx_buyers_per_window(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Estimate the number of distinct companies and orders in each calendar window.

    Days covered by the same windows are pre-aggregated into one sketch, so only the sketches, not the sales rows,
    are replicated across overlapping windows.
    """
    sketch_inputs = {
        "approx_companies": xxhash64("company"),
        "approx_orders": col("order_key"),
    }
    first_window, last_window = covering_window_range("sale_date", calendar)
    partial_sketches = sales.groupBy(
        first_window.alias("first"), last_window.alias("last")
    ).agg(
        *[
            hll_sketch_agg(value, HLL_PRECISION).alias(name)
            for name, value in sketch_inputs.items()
        ]
    )
    estimates = (
        partial_sketches.withColumn(
            "window_no", explode(ascending_sequence(col("first"), col("last")))
        )
        .groupBy("window_no")
        .agg(
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ]
        )
    )
    windows = window_calendar(sales.sparkSession, calendar)
    return (
        windows.join(estimates, "window_no", "left")
        .drop("window_no")
        .fillna(0, list(sketch_inputs))
    )


def approx_change_quantiles(changes: DataFrame) -> DataFrame:
    """Return the weekly count and approximate quantiles of change ratios across companies."""
    quantiles = percentile_approx(
        "change_ratio", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    weekly_stats = changes.groupBy("window_end").agg(
        count("change_ratio").alias("ratio_count"), quantiles.alias("quantiles")
    )
    quantile_columns = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return weekly_stats.filter(col("ratio_count") > 0).select(
        "window_end", "ratio_count", *quantile_columns
    )


def approx_shared_domains(
    accounts: DataFrame,
    public_domains: DataFrame,
    share: float = SHARED_DOMAIN_THRESHOLD,
) -> DataFrame:
    """Return every invoice domain used by more than `share` of the accounts, and none used by less than `share / 2`.

    Runs in a single pass with a frequent-items sketch, sized to keep the frequency error below `share / 8`.
    """
    max_candidates = math.ceil(2 / share)
    top_domains = call_function(
        "approx_top_k",
        email_domain("invoice_email"),
        lit(max_candidates),
        lit(16 * max_candidates),
    )
    accounts_with_email = accounts.filter(isnotnull("invoice_email"))
    summary = accounts_with_email.agg(
        top_domains.alias("top"), count("*").alias("total_accounts")
    )
    shared_domains = summary.select(
        inline("top").alias("domain", "approx_accounts"), "total_accounts"
    ).filter(col("approx_accounts") > 0.75 * share * col("total_accounts"))
    listed_domains = public_domains.withColumn("is_listed", lit(True))
    return shared_domains.join(listed_domains, "domain", "left").fillna(
        False, "is_listed"
    )
