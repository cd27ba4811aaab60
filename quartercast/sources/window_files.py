"""Line-level ingestion of CSV window files with inconsistent layouts.

Spark's CSV reader applies one schema to all files and does not report line numbers for malformed rows. Here each file
is parsed using its own header, and every line is either loaded or rejected with its file, line number and reason.
The input is either a folder, where large files are split across tasks, or a table with one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from quartercast.functions.text import (
    count_leading_empty_lines,
    parse_amount,
    parse_date,
    split_fields,
    split_lines,
    unquote,
)
from quartercast.session import get_shuffle_partitions
from quartercast.settings import WINDOW_KEY
from quartercast.sources.csv_layouts import RECURSIVE_CSV_OPTIONS, WINDOW_LAYOUT
from quartercast.sources.line_files import read_lines_with_header

WINDOW_PREFIX = "windows/"
LINES_PER_CHUNK = 5000


def _parse_header(header: Column) -> Column:
    return transform(split_fields(header), unquote)


def _extract_data_lines(files_df: DataFrame) -> DataFrame:
    """Return each non-empty line after its file's header, with `line_no` and `header` as an array of column names.

    Lines are repartitioned in chunks, which keeps the shuffle cheap and lets a very large file be parsed in parallel.
    """
    header_no = count_leading_empty_lines("body") + 1
    header = _parse_header(get("lines", col("header_no") - 1))
    chunk_starts = sequence("header_no", size("lines"), lit(LINES_PER_CHUNK))
    chunk = F.slice("lines", col("lines_before") + 1, LINES_PER_CHUNK)
    return (
        files_df.select(
            "file_key", split_lines("body").alias("lines"), header_no.alias("header_no")
        )
        .withColumn("header", header)
        .withColumn("lines_before", explode(chunk_starts))
        .select("file_key", "header", "lines_before", chunk.alias("chunk"))
        .repartition(
            get_shuffle_partitions(files_df.sparkSession), "file_key", "lines_before"
        )
        .select("*", posexplode_outer("chunk").alias("place", "line_text"))
        .filter("line_text != ''")
        .selectExpr(
            "file_key",
            "bigint(lines_before) + place + 1 AS line_no",
            "line_text",
            "header",
        )
    )


def parse_window_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the data lines of all `*.csv` files under `folder`. `reason` is the first failed check, or null if valid."""
    return _parse_lines(
        read_lines_with_header(spark, folder, RECURSIVE_CSV_OPTIONS).withColumn(
            "header", _parse_header(col("header"))
        )
    )


def parse_window_lines(files_df: DataFrame, prefix: str = WINDOW_PREFIX) -> DataFrame:
    """Like `parse_window_files`, but parse the CSV files under `prefix` in a table of (`file_key`, `body`) rows."""
    return _parse_lines(
        _extract_data_lines(
            files_df.filter(
                col("file_key").startswith(prefix) & col("file_key").endswith(".csv")
            )
        )
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    raw_columns = {
        f"{column}_text": unquote(
            get("fields", array_position("header", name).cast("int") - 1)
        )
        for name, column in WINDOW_LAYOUT.items()
    }
    typed_columns = {
        "company": col("company_text"),
        "window_start": parse_date(col("window_start_text")),
        "window_end": parse_date(col("window_end_text")),
        "amount": parse_amount(col("amount_text")),
    }
    reason = (
        when(
            least(*[array_position("header", name) for name in WINDOW_LAYOUT]) == 0,
            "header",
        )
        .when(size("fields") != size("header"), "field_count")
        .when(col("company") == "", "company")
        .when(isnull("window_start") | isnull("window_end"), "date")
        .when(isnull("amount") & (col("amount_text") != ""), "amount")
    )
    return (
        lines_df.withColumn("fields", split_fields(col("line_text")))
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        # The generator blocks predicate pushdown, which would duplicate the parsing expressions in downstream filters.
        .select(
            "file_key",
            "line_no",
            "line_text",
            inline(array(struct(reason.alias("reason"), *typed_columns))),
        )
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their original text."""
    return parsed_df.filter(isnotnull("reason")).select(
        "file_key", "line_no", "reason", "line_text"
    )


def get_valid_windows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as window store rows. An empty amount becomes null, meaning not yet computed."""
    return parsed_df.filter(isnull("reason")).select(*WINDOW_KEY, "amount")
