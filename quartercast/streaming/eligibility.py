"""Streaming job that emits one notice per company once it has enough active days to train a model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from quartercast.operators.sales import active_companies, get_company_sale_days
from quartercast.settings import MIN_ACTIVE_DAYS
from quartercast.sources import files, schemas
from quartercast.sources.tables import Warehouse


@dataclass(frozen=True)
class EligibilityStream:
    """Streaming job that stores active days, eligibility notices and its checkpoint under `folder`.

    Lines must arrive in `loaded_at` order; orders, accounts and public domains are static. Active days are stored in a
    table rather than in keyed state, because a stateful operator would send all lines of the largest company to one
    task, whereas a micro-batch can be deduplicated to distinct days first. Only new rows are appended to either table,
    so replaying a micro-batch after a restart is idempotent.
    """

    orders: DataFrame
    accounts: DataFrame
    public_domains: DataFrame
    folder: str
    min_days: int = MIN_ACTIVE_DAYS

    def follow(self, lines_df: DataFrame) -> DataStreamWriter:
        """Return a writer that emits notices from streaming sales lines. The caller sets a trigger and starts it."""
        return lines_df.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )

    def process(self, lines_df: DataFrame, _batch_id: int) -> None:
        """Save a micro-batch's new active days and emit notices for companies whose qualifying load is complete.

        A load can span micro-batches and keep adding days, so a notice stays pending until a later load has started.
        """
        self._remember(
            get_company_sale_days(
                Warehouse(lines_df, self.orders, self.accounts), self.public_domains
            )
        )
        self._announce(
            col("eligible_at") < lines_df.select(F.max("loaded_at")).scalar()
        )

    def finish_load(self) -> None:
        """Flush the notices pending on the latest load. Only call this when that load is known to be complete."""
        self._announce(lit(True))

    def notices(self) -> DataFrame:
        """Return one row per notified company, with the time it became eligible and its active day count at that time."""
        spark = self.orders.sparkSession
        return files.read_parquet_or_empty(
            spark, f"{self.folder}/notices", schemas.ELIGIBILITY_NOTICES
        )

    def waiting(self) -> DataFrame:
        """Return the notices pending on the latest load. They are not saved, since that load may still add days."""
        days_df = self._unannounced(self._days())
        # The default frame of an ordered window includes ties, so this counts all days known at or before `known_at`.
        cumulative_days = count("*").over(
            Window.partitionBy("company").orderBy("known_at")
        )
        return (
            days_df.join(
                active_companies(days_df, self.min_days), "company", "left_semi"
            )
            .withColumn("active_days", cumulative_days)
            .filter(col("active_days") > self.min_days)
            .groupBy("company")
            .agg(
                F.min("known_at").alias("eligible_at"),
                F.min("active_days").alias("active_days"),
            )
        )

    def _days(self) -> DataFrame:
        return files.read_parquet_or_empty(
            self.orders.sparkSession, f"{self.folder}/days", schemas.COMPANY_DAYS
        )

    def _unannounced(self, days_df: DataFrame) -> DataFrame:
        return days_df.join(self.notices(), "company", "left_anti")

    def _remember(self, incoming_df: DataFrame) -> None:
        existing_df = self._days()
        join_condition = (
            incoming_df.company == existing_df.company
        ) & incoming_df.sale_date.eqNullSafe(existing_df.sale_date)
        self._unannounced(
            incoming_df.join(existing_df, join_condition, "left_anti")
        ).write.parquet(f"{self.folder}/days", "append")

    def _announce(self, is_final: Column) -> None:
        self.waiting().filter(is_final).write.parquet(
            f"{self.folder}/notices", "append"
        )
