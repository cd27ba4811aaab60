"""Read text files in parallel by byte range, attaching the line number and file header to each line.

Spark splits a large file into byte ranges that separate tasks read, so a task has neither the header nor the number of
preceding lines. This module aggregates each range's line count and first non-empty line, then uses window functions
over that small summary to derive the line offset and header for every range.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    struct,
    url_decode,
    when,
)

from quartercast.operators.skew import lookup_join
from quartercast.scratch import materialize_as_table

_RANGE_KEY = ["file_key", "range_start"]
_BYTE_ORDER_MARK_BYTES = 3  # the text reader skips the UTF-8 BOM


def scan_ranges(spark: SparkSession, path: str, options: Mapping) -> DataFrame:
    """Read each LF-delimited line as `raw`, with its file, byte range and an `id` that increments within the range."""
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return (
        spark.read.options(**options)
        .text(path, lineSep="\n")
        .select(
            file_path.alias("file_key"),
            "_metadata.file_size",
            col("_metadata.file_block_start").alias("range_start"),
            monotonically_increasing_id().alias("id"),
            col("value").alias("raw"),
        )
    )


def _compute_range_metadata(lines_df: DataFrame) -> DataFrame:
    """Compute each byte range's id-to-line-number offset (`shift`), plus its file's header and line feed count."""
    has_text = ~col("raw").isin("", "\r")
    range_stats_df = lines_df.groupBy(*_RANGE_KEY, "file_size").agg(
        count("*").alias("lines"),
        F.min("id").alias("first_id"),
        F.sum(octet_length("raw") + 1).alias("bytes"),
        F.min(when(has_text, struct("id", "raw"))).alias("opening"),
    )
    file_window = Window.partitionBy("file_key")
    line_offset = (
        F.sum("lines").over(file_window.orderBy("range_start"))
        - col("lines")
        - col("first_id")
        + 1
    )
    first_line = col("opening").withField("id", col("opening.id") + col("shift"))
    ends_with_newline = (col("file_size") - F.sum("bytes").over(file_window)).isin(
        0, _BYTE_ORDER_MARK_BYTES
    )
    line_feed_count = F.sum("lines").over(file_window) - (~ends_with_newline).cast(
        "int"
    )
    file_columns = F.min(first_line).over(file_window).alias(
        "opening"
    ), line_feed_count.alias("line_feeds")
    return range_stats_df.withColumn("shift", line_offset).select(
        *_RANGE_KEY, "shift", *file_columns
    )


def read_lines_with_header(
    spark: SparkSession, path: str, options: Mapping
) -> DataFrame:
    """Return the non-empty lines after each file's header as `file_key`, 1-based `line_no`, `line_text` and `header`.

    The header is the first non-empty line, and lines end in LF or CRLF. `options` select the files under `path`.
    `spark.sql.files.maxPartitionBytes` sets the byte range size and does not affect the result.
    """
    lines_df = materialize_as_table(scan_ranges(spark, path, options))
    joined_df = lookup_join(
        lines_df, materialize_as_table(_compute_range_metadata(lines_df)), _RANGE_KEY
    )
    line_no = col("id") + col("shift")
    header_line_no = col("opening.id")
    line_text, header = (
        when(number <= col("line_feeds"), regexp_replace(raw, r"\r\z", "")).otherwise(
            raw
        )
        for number, raw in ((line_no, col("raw")), (header_line_no, col("opening.raw")))
    )
    data_df = joined_df.filter((line_no > header_line_no) & (line_text != ""))
    return data_df.select(
        "file_key",
        line_no.alias("line_no"),
        line_text.alias("line_text"),
        header.alias("header"),
    )
