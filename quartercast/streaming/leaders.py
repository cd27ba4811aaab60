"""Streaming leaderboard for a running grid search, tracking each company's progress and best trial so far."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from quartercast.operators.search_reports import (
    VERSION_AND_COMPANY,
    summarize_company_trials,
)
from quartercast.sources import files, schemas


@dataclass(frozen=True)
class LeaderboardStream:
    """Streaming job that stores the leaderboard and its checkpoint under `folder`.

    Spark's state store keeps one small row per version and company. Each micro-batch appends the changed rows as
    totals rather than increments, so replaying a batch after a restart does not double count.
    """

    spark: SparkSession
    folder: str

    def follow(self, trials_df: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the leaderboard from streaming trials. The caller sets a trigger and starts it."""
        writer = (
            summarize_company_trials(trials_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.save_changes)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint")

    def save_changes(self, updates_df: DataFrame, _batch_id: int) -> None:
        updates_df.write.parquet(f"{self.folder}/leaders", "append")

    def read(self) -> DataFrame:
        """Return the current leaderboard: the saved row with the highest trial count per version and company."""
        saved_df = files.read_parquet_or_empty(
            self.spark, f"{self.folder}/leaders", schemas.SEARCH_LEADERS
        )
        value_struct = struct(
            *[name for name in saved_df.columns if name not in VERSION_AND_COMPANY]
        )
        latest_df = saved_df.groupBy(*VERSION_AND_COMPANY).agg(
            max_by(value_struct, "trials").alias("latest")
        )
        return latest_df.select(*VERSION_AND_COMPANY, "latest.*")
