"""Trailing-quarter windows: pending window detection, rolling sums and quarter-over-quarter comparison."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    negative,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from quartercast.functions.calendar import (
    ascending_sequence,
    covering_window_range,
    latest_window_number,
    window_bounds,
)
from quartercast.functions.measures import change_ratio
from quartercast.operators.skew import lookup_join
from quartercast.scratch import materialize, materialize_as_table
from quartercast.session import compute_task_count
from quartercast.settings import MIN_BACKLOG, WINDOW_KEY, Calendar

WINDOWS_PER_WORD = 64  # one bit per window in each 64-bit word of a coverage bitmap
AMOUNTS_PER_TILE = 256
PAIRS_PER_TASK = 1_000_000

_PAIR_KEY = ["company", "window_start"]


def window_calendar(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return every window in the calendar with its `window_no`."""
    window_no = col("id").cast("int")
    return spark.range(calendar.window_count).select(
        window_no.alias("window_no"), *window_bounds(window_no, calendar)
    )


def window_grid(companies_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Generate every window for each company, including those before its first sale, without a cross join."""
    window_numbers = explode(ascending_sequence(lit(0), lit(calendar.window_count - 1)))
    numbered_df = companies_df.select("company", window_numbers.alias("window_no"))
    return numbered_df.select("company", *window_bounds(col("window_no"), calendar))


def union_windows(*dfs: DataFrame) -> DataFrame:
    """Union batches of windows by column name, allowing missing columns."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def project_series(stored_df: DataFrame) -> DataFrame:
    """Select the window key and amount, dropping rows with a null in any of those columns."""
    columns = [*WINDOW_KEY, "amount"]
    return stored_df.select(columns).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )


def dedupe_rows(stored_df: DataFrame) -> DataFrame:
    """Deduplicate computed windows on window key and amount. Conflicting amounts for a window are all kept."""
    return project_series(stored_df).distinct()


def distinct_companies(stored_df: DataFrame) -> DataFrame:
    """Return the distinct companies in the store, including those with only null amounts."""
    return stored_df.select("company").distinct()


def build_coverage_bitmaps(stored_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Build bitmaps of stored (`present`) and non-null (`computed`) windows per company and `word`.

    Window number `64 * word + n` maps to bit `n`. Partial aggregation combines the bits before the shuffle, so twelve
    years of a company take ten rows regardless of duplicates. Rows that do not align with the calendar are ignored.
    """
    window_no = latest_window_number("window_end", calendar)
    start, end = window_bounds(window_no, calendar)
    is_on_calendar = (col("window_start") == start) & (col("window_end") == end)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), window_no % WINDOWS_PER_WORD
    )
    computed_mask = when(isnotnull("amount"), bit_mask).otherwise(0)
    return (
        stored_df.filter(
            col("window_end").between(calendar.anchor, calendar.as_of) & is_on_calendar
        )
        .groupBy(
            "company", floor(window_no / WINDOWS_PER_WORD).cast("int").alias("word")
        )
        .agg(bit_or(bit_mask).alias("present"), bit_or(computed_mask).alias("computed"))
    )


def pending_windows(
    companies_df: DataFrame, stored_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return each company's windows with no stored amount. `reason` is `missing`, or `empty` if only nulls are stored.

    Companies are joined to the bitmaps from `build_coverage_bitmaps`, so only the gaps are exploded into rows.
    """
    last_word = (calendar.window_count - 1) // WINDOWS_PER_WORD
    words_df = companies_df.select(
        "company", explode(ascending_sequence(lit(0), lit(last_word))).alias("word")
    )
    coverage_df = words_df.join(
        build_coverage_bitmaps(stored_df, calendar), ["company", "word"], "left"
    ).fillna(0)

    def is_bit_unset(bitmap_col: str, bit_index: Column) -> Column:
        return getbit(bitmap_col, bit_index) == 0

    word_offset = col("word") * WINDOWS_PER_WORD
    bit_index = col("place")
    word_width = least(calendar.window_count - word_offset, lit(WINDOWS_PER_WORD))
    unset_bits = F.filter(
        sequence(lit(0), word_width - 1), lambda i: is_bit_unset("computed", i)
    )
    reason = when(is_bit_unset("present", bit_index), "missing").otherwise("empty")
    pending_df = coverage_df.filter(bit_count("computed") < word_width).withColumn(
        "place", explode(unset_bits)
    )
    return pending_df.select(
        "company",
        *window_bounds(word_offset + bit_index, calendar),
        reason.alias("reason"),
    )


def apply_backlog_threshold(
    pending_df: DataFrame, min_backlog: int = MIN_BACKLOG
) -> DataFrame:
    """Add `will_run`, true on every row if more than `min_backlog` windows are pending across all companies."""
    backlog_df = materialize(pending_df)
    return backlog_df.withColumn("will_run", lit(backlog_df.count() > min_backlog))


def rolling_sales(
    daily_df: DataFrame,
    windows: DataFrame,
    calendar: Calendar,
    *,
    are_picked: bool = False,
) -> DataFrame:
    """Compute each requested calendar window's `amount`: the sum of daily sales strictly inside it, or 0 if none.

    To avoid a range join, each day emits a positive delta at the first window that contains it and a negative delta
    after the last. A cumulative sum of the deltas gives every window's total, and decimals keep it exact. A company
    has at most one aggregated delta per window, so the calendar length bounds the sort size. Days outside a company's
    requested date range are filtered out first, which keeps a weekly refresh small. Set `are_picked` to skip the
    join this requires when the input is prefiltered and few days fall outside the requested windows.
    """
    if are_picked:
        return _running_sums(daily_df, windows, calendar)
    bounds_df = windows.groupBy("company").agg(
        F.min("window_start").alias("after"), F.max("window_end").alias("before")
    )
    filtered_df = daily_df.join(bounds_df, "company").filter(
        "sale_date > after AND sale_date < before"
    )
    return _running_sums(filtered_df, windows, calendar)


def all_rolling_sales(
    daily_df: DataFrame, companies_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute `rolling_sales` for the given companies' full grid. The known date range allows predicate pushdown."""
    lower_bound = calendar.anchor - timedelta(calendar.width_days)
    sale_date = col("sale_date")
    filtered_df = daily_df.filter(
        (sale_date > lower_bound) & (sale_date < calendar.as_of)
    ).join(companies_df, "company", "left_semi")
    return _running_sums(filtered_df, window_grid(companies_df, calendar), calendar)


def _running_sums(
    daily_df: DataFrame, windows: DataFrame, calendar: Calendar
) -> DataFrame:
    first_window, last_window = covering_window_range("sale_date", calendar)
    entry_delta = struct(first_window.alias("window_no"), col("amount").alias("change"))
    exit_delta = struct(
        (last_window + 1).alias("window_no"), negative("amount").alias("change")
    )
    deltas_df = daily_df.select("company", inline(array(entry_delta, exit_delta)))
    window_no = latest_window_number("window_end", calendar)
    requested_df = windows.select(
        "company", window_no.alias("window_no"), lit(True).alias("wanted")
    )

    cumulative_spec = (
        Window.partitionBy("company")
        .orderBy("window_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        deltas_df.unionByName(requested_df, allowMissingColumns=True)
        .groupBy("company", "window_no")
        .agg(F.sum("change").alias("change"), bool_or("wanted").alias("wanted"))
        .withColumn("amount", coalesce(F.sum("change").over(cumulative_spec), lit(0)))
        .filter("wanted")
        .select("company", *window_bounds(col("window_no"), calendar), "amount")
    )


def count_pairs(windows: DataFrame) -> DataFrame:
    """Count the amounts of windows `starting` and `ending` per company and `day`, and the resulting join `pairs`."""
    boundaries_df = windows.unpivot(
        ["company", "amount"], ["window_start", "window_end"], "edge", "day"
    )
    start_count, end_count = (
        count(when(col("edge") == boundary, col("amount")))
        for boundary in WINDOW_KEY[1:]
    )
    count_cols = (
        start_count.alias("starting"),
        end_count.alias("ending"),
        (start_count * end_count).alias("pairs"),
    )
    return boundaries_df.groupBy("company", "day").agg(*count_cols)


def _salt_join_side(
    df: DataFrame,
    skewed_keys_df: DataFrame,
    amount_col: str,
    salt_col: str,
    other_salt_col: str,
) -> DataFrame:
    """Salt one side of the join: hash each row to a salt bucket and replicate it for every salt of the other side."""
    with_salt_counts_df = lookup_join(df, skewed_keys_df, _PAIR_KEY, "left").fillna(
        1, [salt_col, other_salt_col]
    )
    salted_df = with_salt_counts_df.withColumn(
        salt_col, pmod(xxhash64(amount_col), col(salt_col))
    )
    return salted_df.withColumn(
        other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
    )


def prior_quarter(
    windows: DataFrame, tile_amounts: int = AMOUNTS_PER_TILE
) -> DataFrame:
    """Add `amount_lag` from each window that ends where the current one starts, dropping unmatched windows.

    Joining on dates instead of using a row offset stays correct when a series has gaps. The join can fan out heavily,
    so its output rows are counted first to set the number of tasks. If a window has more than `tile_amounts` distinct
    amounts, both sides are salted to spread the skewed key across tasks.
    """
    counts_df = (
        count_pairs(windows)
        .filter(col("pairs") > 0)
        .withColumnRenamed("day", "window_start")
    )
    is_skewed = greatest("starting", "ending") > tile_amounts
    pair_count, skewed_key_count = counts_df.agg(
        F.sum("pairs"), count_if(is_skewed)
    ).first()

    join_key = _PAIR_KEY
    current_df = windows.select(*WINDOW_KEY, "amount")
    prior_df = windows.select(
        "company",
        col("window_end").alias("window_start"),
        col("amount").alias("amount_lag"),
    )
    if skewed_key_count:
        salt_counts = {
            side: ceil(col(side) / tile_amounts) for side in ("starting", "ending")
        }
        join_key = [*join_key, *salt_counts]
        skewed_keys_df = materialize_as_table(
            counts_df.filter(is_skewed).withColumns(salt_counts).select(join_key)
        )
        current_df = _salt_join_side(
            current_df, skewed_keys_df, "amount", "starting", "ending"
        )
        prior_df = _salt_join_side(
            prior_df, skewed_keys_df, "amount_lag", "ending", "starting"
        )

    num_partitions = compute_task_count(
        windows.sparkSession, pair_count or 0, PAIRS_PER_TASK
    )
    # Use a sort-merge join: both sides are the same size, so broadcasting would not help.
    joined_df = current_df.repartition(num_partitions, *join_key).join(
        prior_df.repartition(num_partitions, *join_key).hint("merge"), join_key
    )
    return joined_df.select(*WINDOW_KEY, "amount", "amount_lag")


def prior_quarter_in_place(windows: DataFrame) -> DataFrame:
    """Compute `prior_quarter` without a shuffle, for input partitioned by company with few amounts per window."""
    boundaries_df = windows.select(
        "*", explode(array("window_start", "window_end")).alias("day")
    )
    ending_amounts = collect_list(expr("IF(day = window_end, amount, NULL)"))
    return (
        boundaries_df.withColumn(
            "prior_amounts", ending_amounts.over(Window.partitionBy("company", "day"))
        )
        .filter("day = window_start")
        .select(*WINDOW_KEY, "amount", explode("prior_amounts").alias("amount_lag"))
    )


def symmetric_change(pairs_df: DataFrame) -> DataFrame:
    """Add `change_ratio` to the result of `prior_quarter`."""
    return pairs_df.withColumn(
        "change_ratio", change_ratio(col("amount"), col("amount_lag"))
    )


def outdated_windows(
    stored_df: DataFrame, daily_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return stored amounts that differ from current sales. Refreshes never restate them, so late data causes drift."""
    deduped_df = dedupe_rows(stored_df).withColumnRenamed("amount", "stored_amount")
    current_df = rolling_sales(daily_df, deduped_df, calendar).withColumnRenamed(
        "amount", "current_amount"
    )
    drift = col("current_amount") - col("stored_amount")
    return (
        lookup_join(deduped_df, current_df, WINDOW_KEY)
        .withColumn("drift", drift)
        .filter(col("drift") != 0)
    )
