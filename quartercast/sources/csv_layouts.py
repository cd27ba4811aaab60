"""Read and write the CSV files exchanged with other systems: window stores, trial tables and forecast exports."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
)
from pyspark.sql.types import StructField, StructType

from quartercast.errors import SchemaError
from quartercast.operators.skew import add_global_row_number
from quartercast.operators.trials import search_order
from quartercast.sources import files, schemas

# Each layout maps CSV headers, in file order, to internal column names.
WINDOW_LAYOUT = {
    "company": "company",
    "rolling_quarter": "amount",
    "START": "window_start",
    "END": "window_end",
}
TRIAL_LAYOUT = {
    "company_list": "company",
    "look_back": "look_back",
    "epochs": "epochs",
    "batch_size": "batch_size",
    "train_RMSE": "train_rmse",
    "test_RMSE": "test_rmse",
}
FORECAST_LAYOUT = {
    "START": "window_start",
    "END": "window_end",
    "FINALPRICE": "amount",
    "company": "company",
    "FINALPRICE_lag": "amount_lag",
    "percent_1": "change_ratio",
    "predicted_amount": "predicted_amount",
}

# Escape quotes by doubling them (RFC 4180). Preserve surrounding whitespace, which is significant in company names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST"}

TRIALS_PER_FILE = 20_000_000
RECURSIVE_CSV_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.csv",
    **files.ALLOW_COLONS_OPTIONS,
}


def write_csv(
    df: DataFrame, layout: Mapping[str, str], path: str, mode: str = "error"
) -> None:
    """Write `df` as CSV with the columns and headers in `layout`. By default, fail if the path exists."""
    columns = [col(column).alias(header) for header, column in layout.items()]
    df.select(columns).write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def _create_csv_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Create a strict reader for all `*.csv` files under `path`.

    A file is splittable only if no field contains a line break, so `multiLine` is enabled only when needed. A parallel
    text scan detects multiline fields by looking for lines with an odd number of quotes.
    """
    quoted_lines_df = (
        spark.read.options(**RECURSIVE_CSV_OPTIONS)
        .text(path)
        .filter(col("value").contains('"'))
    )
    is_multiline = not quoted_lines_df.filter(
        regexp_count("value", lit('"')) % 2 == 1
    ).isEmpty()
    return spark.read.options(
        **_CSV_OPTIONS,
        **RECURSIVE_CSV_OPTIONS,
        **_STRICT_READ_OPTIONS,
        multiLine=is_multiline,
    )


def read_csv(
    spark: SparkSession, layout: Mapping[str, str], schema: StructType, path: str
) -> DataFrame:
    """Read all `*.csv` files under `path`. A header mismatch or a malformed field fails the job."""
    file_schema = StructType(
        [
            StructField(header, schema[column].dataType)
            for header, column in layout.items()
        ]
    )
    df = (
        _create_csv_reader(spark, path)
        .schema(file_schema)
        .csv(path)
        .toDF(*layout.values())
    )
    # An email address ending in "@" yields an empty company name, which the CSV reader parses as null.
    return df.select([name for name in schema.names if name in layout.values()]).fillna(
        "", "company"
    )


def read_trial_file(
    spark: SparkSession, path: str, *, numbered: bool = False
) -> DataFrame:
    """Read one version's trial table from a CSV file, or from a directory of CSV files in file name order.

    Columns are matched by name. Raises `SchemaError` if a column is missing or no file is found. If `numbered` is set,
    adds each trial's 1-based position as `row_no`.
    """
    if not (
        files.exists(spark, path)
        and spark.read.options(**RECURSIVE_CSV_OPTIONS).text(path).inputFiles()
    ):
        raise SchemaError(f"there is no trial table at {path}")
    raw_df = _create_csv_reader(spark, path).csv(path)
    if missing := [header for header in TRIAL_LAYOUT if header not in raw_df.columns]:
        raise SchemaError(f"the trial table at {path} lacks the columns {missing}")

    schema = schemas.SEARCH_TRIALS
    typed_columns = [
        raw_df[header].cast(schema[name].dataType).alias(name)
        for header, name in TRIAL_LAYOUT.items()
    ]
    line_id = monotonically_increasing_id().alias("line")
    position = struct(
        "_metadata.file_path", "_metadata.file_block_start", line_id
    ).alias("position")
    trials_df = raw_df.select(*typed_columns, position).fillna("", "company")
    return (
        add_global_row_number(trials_df, ["position"], "row_no")
        if numbered
        else trials_df
    ).drop("position")


def write_trial_file(trials_df: DataFrame, path: str) -> None:
    """Write one version's trial table to a new directory as CSV, sorted in search order.

    Writes a single file unless the table is too large for one task, in which case file name order preserves the sort.
    """
    num_files = max(1, math.ceil(trials_df.count() / TRIALS_PER_FILE))
    sort_keys = search_order(trials_df)
    write_csv(
        trials_df.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
            *sort_keys
        ),
        TRIAL_LAYOUT,
        path,
    )


def export_forecast(
    forecast_df: DataFrame,
    output_dir: str,
    run_at: datetime,
    layout: Mapping[str, str] = FORECAST_LAYOUT,
) -> str:
    """Write a forecast as a new snapshot and return its path. Rows are globally sorted across part files in name order.

    Pass a custom `layout` to use the headers that a downstream system expects.
    """
    path = posixpath.join(output_dir, f"{run_at:%Y-%m-%d_%H-%M-%S}")
    write_csv(forecast_df.orderBy("company", "row_no"), layout, path)
    return path


def read_forecast(
    spark: SparkSession, path: str, layout: Mapping[str, str] = FORECAST_LAYOUT
) -> DataFrame:
    """Read an exported forecast snapshot, mapping its headers back to internal column names."""
    return read_csv(spark, layout, schemas.FORECAST, path)
