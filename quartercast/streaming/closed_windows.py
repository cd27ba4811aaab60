"""Streaming aggregation of sales lines into trailing-quarter windows that close weekly, with late data kept separate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    negative,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from quartercast.functions.calendar import (
    ascending_sequence,
    covering_window_range,
    latest_window_number,
    window_bounds,
)
from quartercast.operators.sales import (
    company_key,
    exclude_domains,
    join_billing,
    join_industry,
    positive_sales,
)
from quartercast.operators.skew import salted_join
from quartercast.session import get_shuffle_partitions
from quartercast.settings import WINDOW_KEY, Calendar
from quartercast.sources import files, schemas
from quartercast.sources.commits import (
    COMPACT_PARQUET_OPTIONS,
    commit_if_absent,
    list_completed_commits,
)

_AMOUNT_COLUMNS = ("amount", "late_amount")


def _repartition_by_company(df: DataFrame) -> DataFrame:
    """Repartition by company. The calendar bounds the number of rows per company.

    The partition count is explicit because the rows take far more space in a task than in the shuffle.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), "company")


def _compute_window_sums(sales_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the on-time and late amounts of each window containing a sale, using running totals of deltas.

    A sale counts as late from its first window, then as on time from the first window that was still open through its
    last window. Windows are only exploded into rows after the last shuffle.
    """
    first, last = covering_window_range("sale_date", calendar)
    first, end = greatest(first, lit(0)), last + 1
    first_open = least(greatest(col("last_closed") + 1, first), end)
    ranges_df = sales_df.filter(first < end).withColumns(
        {"first": first, "first_open": first_open, "end": end}
    )
    range_totals_df = ranges_df.groupBy("company", "first", "first_open", "end").agg(
        F.sum("amount").alias("amount")
    )

    def build_range_deltas(
        amount_col: str, start_col: str, stop_col: str
    ) -> list[Column]:
        def build_delta(position_col: str, delta: Column) -> Column:
            delta_fields = [
                when(lit(name == amount_col), delta).alias(name)
                for name in _AMOUNT_COLUMNS
            ]
            return when(
                col(start_col) < col(stop_col),
                struct(col(position_col).alias("place"), *delta_fields),
            )

        return [
            build_delta(start_col, col("amount")),
            build_delta(stop_col, negative("amount")),
        ]

    deltas = array(
        *build_range_deltas("late_amount", "first", "first_open"),
        *build_range_deltas("amount", "first_open", "end"),
    )
    deltas_df = (
        _repartition_by_company(range_totals_df)
        .select("company", inline(deltas))
        .filter(isnotnull("place"))
    )
    ordered_spec = Window.partitionBy("company").orderBy("place")
    cumulative_spec = ordered_spec.rowsBetween(Window.unboundedPreceding, 0)
    totals = [
        coalesce(F.sum(name).over(cumulative_spec), lit(0)).alias(name)
        for name in _AMOUNT_COLUMNS
    ]
    running_totals_df = deltas_df.select(
        "company", "place", lead("place").over(ordered_spec).alias("next"), *totals
    )
    window_numbers = explode(ascending_sequence(col("place"), col("next") - 1))
    windows_df = running_totals_df.filter("amount > 0 OR late_amount > 0").withColumn(
        "window_no", window_numbers
    )
    return windows_df.select(
        "company", *window_bounds(col("window_no"), calendar), *_AMOUNT_COLUMNS
    )


@dataclass(frozen=True)
class ClosedWindowStream:
    """Streaming job that stores window totals and its checkpoint under `folder`. All inputs but sales lines are static.

    A window closes after its end date. Lateness depends only on each line's `loaded_at`, not on a watermark or on
    micro-batch boundaries, and late lines are never dropped.

    Each micro-batch commits its partial window sums under its batch ID. A batch replayed after a restart writes
    nothing if its commit completed, and `read` ignores incomplete commits.
    """

    orders: DataFrame
    accounts: DataFrame
    industries: DataFrame
    public_domains: DataFrame
    folder: str
    calendar: Calendar

    def follow(self, lines_df: DataFrame) -> DataStreamWriter:
        """Return a writer that aggregates streaming sales lines into windows. The caller sets a trigger and starts it."""
        return lines_df.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )

    def process(self, lines_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's partial sums for every window, including those ending after the calendar's `as_of`."""
        partials_df = _compute_window_sums(
            self._sales(lines_df), self.calendar
        ).withColumn("batch_id", lit(batch_id))
        commit_if_absent(
            partials_df.to(schemas.WINDOW_PARTS),
            f"{self.folder}/windows/batch={batch_id}",
            **COMPACT_PARQUET_OPTIONS,
        )

    def read(self) -> DataFrame:
        """Return each window through `as_of` that contains a sale, with its on-time `amount` and its `late_amount`."""
        spark = self.orders.sparkSession
        schema = schemas.WINDOW_PARTS
        batch_paths = list_completed_commits(spark, f"{self.folder}/windows/batch=*")
        # Earlier releases appended plain Parquet files, in which a replayed batch appears twice.
        legacy_paths = files.glob_paths(spark, f"{self.folder}/windows/*.parquet")
        paths = [*batch_paths, *legacy_paths]
        saved_df = (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else files.create_empty_df(spark, schema)
        )
        partials_df = saved_df.filter(col("window_end") <= self.calendar.as_of)
        if len(batch_paths) <= 1 and not legacy_paths:
            return partials_df.drop("batch_id")
        partials_df = (
            _repartition_by_company(partials_df).distinct()
            if legacy_paths
            else _repartition_by_company(partials_df)
        )
        return partials_df.groupBy(*WINDOW_KEY).agg(
            *[F.sum(name).alias(name) for name in _AMOUNT_COLUMNS]
        )

    def _sales(self, lines_df: DataFrame) -> DataFrame:
        """Sum line amounts per order row and `last_closed`, the latest window already closed when the line was loaded.

        This yields at most one sum per order and week, regardless of how many lines the order has.
        """
        last_closed = latest_window_number(
            date_sub(to_date("loaded_at"), 1), self.calendar
        ).alias("last_closed")
        totals_df = (
            positive_sales(lines_df)
            .groupBy("order_key", last_closed)
            .agg(F.sum("final_price").alias("amount"))
        )
        orders_df = self.orders.withColumn("sale_date", to_date("delivered_on"))
        with_billing_df = join_billing(
            salted_join(orders_df, totals_df, ["order_key"]),
            self.accounts,
            key_source=self.orders,
        )
        sales_df = join_industry(
            with_billing_df.withColumn("company", company_key()),
            self.industries,
            key_source=self.orders,
        )
        return exclude_domains(sales_df, self.public_domains).withColumn(
            "amount", col("amount") * col("copies")
        )
