"""Compaction of the append-only store and raw CSV window files into a new store with one amount per window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from quartercast.operators.skew import lookup_join
from quartercast.operators.windows import union_windows
from quartercast.scratch import materialize_as_table
from quartercast.settings import WINDOW_KEY
from quartercast.sources.schemas import PRICE
from quartercast.sources.window_files import get_rejected_lines
from quartercast.sources.window_store import WindowStore


def _rank_candidate_amounts(stored_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return the row count (`rows`) and highest precedence (`claim`) for each window and distinct amount."""
    valid_df = parsed_df.filter(isnull("reason")).select(
        *WINDOW_KEY, "amount", "file_key", "line_no"
    )
    combined_df = union_windows(
        stored_df.select(*WINDOW_KEY, "amount", "written_at"), valid_df
    ).filter(isnotnull("amount"))
    precedence = struct(
        isnull("file_key").alias("is_stored"),
        "written_at",
        "file_key",
        "line_no",
        "amount",
    )
    return combined_df.groupBy(*WINDOW_KEY, "amount").agg(
        count("*").alias("rows"), F.max(precedence).alias("claim")
    )


def compact_window_store(
    stored_df: DataFrame, parsed_df: DataFrame, folder: str
) -> DataFrame:
    """Write `window_store.parquet`, `overruled` and `rejects` to a new `folder`, and return how each window came about.

    The store's amounts beat those of the files. Among them the latest write wins, and then the greatest amount; among
    files the greatest `file_key`, and then the last line. A window without any amount is left out. An amount from a
    file that is too large for the store is reported but stored as null, so that the next refresh computes it anew.
    """
    parsed_df = materialize_as_table(parsed_df)
    get_rejected_lines(parsed_df).write.parquet(f"{folder}/rejects")

    candidates_df = materialize_as_table(_rank_candidate_amounts(stored_df, parsed_df))
    top_candidate = F.max("claim")
    resolved_df = materialize_as_table(
        candidates_df.groupBy(*WINDOW_KEY).agg(
            top_candidate["amount"].alias("amount"),
            when(top_candidate["is_stored"], "store").otherwise("file").alias("origin"),
            F.sum("rows").alias("merged_rows"),
            (count("*") - 1).alias("overruled_amounts"),
        )
    )
    conflicts_df = resolved_df.filter("overruled_amounts > 0").select(
        *WINDOW_KEY, col("amount").alias("chosen_amount")
    )
    superseded_df = lookup_join(
        candidates_df.drop("claim"), conflicts_df, WINDOW_KEY
    ).filter("amount != chosen_amount")
    superseded_df.write.parquet(f"{folder}/overruled")
    output_df = resolved_df.withColumn("amount", col("amount").try_cast(PRICE))
    WindowStore(stored_df.sparkSession, f"{folder}/window_store.parquet").create(
        output_df
    )
    return resolved_df
