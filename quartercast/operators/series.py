"""Per-company time series of windows, stored in blocks of bounded size.

A weekly series normally fits in one block, so a single shuffle by company sorts, numbers and packs it. Many
conflicting amounts for one company in the store can make its series arbitrarily long. Such a series is split
into blocks that are processed in parallel. Each block includes a lead-in (an overlap with the preceding values),
so every operator built on `Series` returns the same result whether or not the series is split.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from quartercast.functions.measures import scale, scaler_range
from quartercast.operators.skew import (
    lookup_join,
    add_large_group_row_number,
    salted_join,
)
from quartercast.operators.windows import (
    dedupe_rows,
    count_pairs,
    prior_quarter,
    prior_quarter_in_place,
)
from quartercast.scratch import materialize, materialize_as_table
from quartercast.session import compute_task_count
from quartercast.settings import MIN_OBSERVATIONS

BLOCK_ROWS = 4096  # 78 years of weekly data
ROWS_PER_TASK = 1_000_000
FEW_LONG_SERIES = 1000


@dataclass(frozen=True)
class Series:
    """Ordered time series, stored in `blocks` with one row per block.

    Columns of `blocks`:
        company, length, lo, span: the series key, its row count and its min-max scaler parameters.
        newest_end: the end date of the series' latest window.
        first_row, last_row: the 1-based positions in the series of this block's first and last rows.
        rows: the block's rows, as structs.
        amounts: their amounts as doubles, preceded by up to `lead_in` earlier amounts.
        scaled: `amounts` after min-max scaling.
    """

    blocks: DataFrame
    is_split: bool  # Whether any company may have more than one block
    block_rows: int = BLOCK_ROWS
    lead_in: int = BLOCK_ROWS

    def reaching_back(self, look_back: int) -> Series:
        """Return the series with its lead-in extended by whole blocks to cover `look_back`."""
        if not self.is_split or look_back <= self.lead_in:
            return self
        new_lead_in = math.ceil(look_back / self.block_rows) * self.block_rows
        first_row = col("first_row")
        block_amounts = struct(
            first_row,
            F.slice("amounts", -F.size("rows"), F.size("rows")).alias("amounts"),
        )
        target_starts = sequence(
            first_row,
            least(first_row + new_lead_in, "length"),
            lit(self.block_rows).cast("long"),
        )
        extended_amounts = (
            self.blocks.select(
                "company",
                block_amounts.alias("part"),
                explode(target_starts).alias("first_row"),
            )
            .groupBy("company", "first_row")
            .agg(flatten(sort_array(collect_list("part"))["amounts"]).alias("amounts"))
        )
        blocks = minmax_scale(
            self.blocks.drop("amounts").join(extended_amounts, ["company", "first_row"])
        )
        return replace(self, blocks=blocks, lead_in=new_lead_in)

    def _blocks_for(self, rows: DataFrame) -> DataFrame:
        """Return the blocks with enough lead-in for the largest `look_back` in `rows`."""
        max_look_back = (
            rows.agg(F.max("look_back")).first()[0]
            if "look_back" in rows.columns
            else None
        )
        return self.reaching_back(max_look_back or 0).blocks

    def join(self, per_company: DataFrame, how: str = "inner") -> DataFrame:
        """Join the blocks on `company` to a table with few rows per company."""
        if self.is_split:
            return lookup_join(
                self._blocks_for(per_company), per_company, ["company"], how
            )
        return self.blocks.join(per_company, "company", how)

    def join_many(self, rows: DataFrame) -> DataFrame:
        """Inner-join the blocks to a table that may be skewed on `company`."""
        return (
            self.join(rows)
            if self.is_split
            else salted_join(rows, self.blocks, ["company"])
        )

    def lengths(self) -> DataFrame:
        """Return the series length for each company."""
        return self.blocks.filter(col("first_row") == 1).select("company", "length")

    def materialized(self) -> Series:
        """Materialize the series to avoid recomputation in jobs that read it several times."""
        return self if self.is_split else replace(self, blocks=materialize(self.blocks))


def build_training_series(stored: DataFrame, block_rows: int = BLOCK_ROWS) -> Series:
    """Build the training input: deduplicated, computed windows ordered by end date and then amount."""
    short_windows, long_windows = _split_by_length(
        stored, stored.groupBy("company").count(), block_rows
    )
    return _pack_series(
        short_windows, long_windows, ["window_end", "amount"], block_rows
    )


def build_forecast_series(stored: DataFrame, block_rows: int = BLOCK_ROWS) -> Series:
    """Build the inference input: one row per pair of a window and its prior-quarter window."""
    # Conflicting amounts fan out in the prior-quarter join, so size each series by the larger of its pair and row counts.
    size = greatest(F.sum("pairs"), F.sum("ending")).alias("count")
    short_windows, long_windows = _split_by_length(
        stored, count_pairs(stored).groupBy("company").agg(size), block_rows
    )
    order = ["window_end", "amount", "amount_lag", "window_start"]
    return _pack_series(
        prior_quarter_in_place(short_windows),
        None if long_windows is None else prior_quarter(long_windows),
        order,
        block_rows,
    )


def _split_by_length(
    stored: DataFrame, sizes: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split deduplicated windows into short series (`count` <= `max_rows`, partitioned by company) and the rest, if any."""
    sizes = sizes.filter(isnotnull("company"))
    total_rows, max_length = sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    num_partitions = compute_task_count(stored.sparkSession, total_rows, ROWS_PER_TASK)
    if max_length <= max_rows:
        return dedupe_rows(stored.repartition(num_partitions, "company")), None

    # The multi-block path handles any length but costs more, so restrict it to the long series unless there are many.
    long_companies = [
        row.company
        for row in sizes.filter(col("count") > max_rows).take(FEW_LONG_SERIES + 1)
    ]
    is_long = (
        col("company").isin(long_companies)
        if len(long_companies) <= FEW_LONG_SERIES
        else lit(True)
    )
    return dedupe_rows(
        stored.filter(~is_long).repartition(num_partitions, "company")
    ), dedupe_rows(stored.filter(is_long))


def _pack_series(
    short_windows: DataFrame,
    long_windows: DataFrame | None,
    order: list[str],
    block_rows: int,
) -> Series:
    blocks = _build_single_blocks(short_windows, order)
    if long_windows is None:
        return Series(blocks, is_split=False)
    blocks = materialize_as_table(
        blocks.unionByName(_build_overlapping_blocks(long_windows, order, block_rows))
    )
    return Series(blocks, is_split=True, block_rows=block_rows, lead_in=block_rows)


def _build_single_blocks(rows: DataFrame, order: list[str]) -> DataFrame:
    packed = rows.groupBy("company").agg(
        sort_array(collect_list(struct(*order))).alias("rows"), *_series_stats_aggs()
    )
    return _finalize_blocks(
        packed.withColumns({"amounts": col("rows.amount"), "first_row": lit(1)})
    )


def _build_overlapping_blocks(
    rows: DataFrame, order: list[str], block_rows: int
) -> DataFrame:
    """Assign each row to its block and replicate it to the next block as lead-in."""
    numbered = add_large_group_row_number(rows, "company", order, "row_no")
    block_start = col("row_no") - (col("row_no") - 1) % block_rows
    is_in_block = col("row_no") >= col("first_row")
    packed = (
        numbered.withColumn(
            "first_row", explode(array(block_start, block_start + block_rows))
        )
        .groupBy("company", "first_row")
        .agg(
            sort_array(collect_list(when(is_in_block, struct(*order)))).alias("rows"),
            sort_array(collect_list(struct("row_no", "amount")))["amount"].alias(
                "amounts"
            ),
        )
        .filter(F.size("rows") > 0)
    )
    series_stats = numbered.groupBy("company").agg(*_series_stats_aggs())
    return _finalize_blocks(
        lookup_join(packed, series_stats, ["company"], key_source=numbered)
    )


def _series_stats_aggs() -> list[Column]:
    amount_bounds = F.min("amount").alias("lo"), F.max("amount").alias("hi")
    return [
        count("*").alias("length"),
        F.max("window_end").alias("newest_end"),
        *amount_bounds,
    ]


def _finalize_blocks(packed: DataFrame) -> DataFrame:
    lo = col("lo").cast("double")
    hi = col("hi").cast("double")
    first_row = col("first_row").cast("long")
    blocks = packed.select(
        "company",
        "length",
        "newest_end",
        lo.alias("lo"),
        scaler_range(lo, hi).alias("span"),
        first_row.alias("first_row"),
        (first_row + F.size("rows") - 1).alias("last_row"),
        "rows",
        col("amounts").cast("array<double>"),
    )
    return minmax_scale(blocks)


def minmax_scale(blocks: DataFrame) -> DataFrame:
    """Set `scaled` by min-max scaling `amounts` with each block's `lo` and `span`."""
    return blocks.withColumn("scaled", transform("amounts", scale))


def scorable_series(series: Series, min_observations: int = MIN_OBSERVATIONS) -> Series:
    """Keep only the series that are long enough to forecast."""
    return replace(
        series, blocks=series.blocks.filter(col("length") > min_observations)
    )


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per series element, with its `row_no` and its block's columns."""
    exploded = blocks.select("*", posexplode("rows").alias("_place", "_row"))
    row_no = col("first_row") + col("_place")
    return exploded.select("*", "_row.*", row_no.alias("row_no")).drop(
        "rows", "_place", "_row"
    )


def _array_index(array_column: str, row_no: Column) -> Column:
    """Convert a series position to a 1-based index into an array that ends at the block's last row."""
    return (row_no - col("last_row") + F.size(array_column)).cast("int")


def value_at(array_column: str, row_no: Column) -> Column:
    """Return the element of the block's `array_column` at series position `row_no`."""
    return element_at(array_column, _array_index(array_column, row_no))


def scaled_slice(first_row: Column, length: Column) -> Column:
    """Return `length` scaled values starting at `first_row`. The slice must stay within the block and its lead-in."""
    return F.slice("scaled", _array_index("scaled", first_row), length.cast("int"))
