"""Append-only storage in numbered `commit=<n>` directories.

Each write uses a commit number that no earlier attempt has used, so partial output from a failed attempt is never
overwritten or read. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession

from quartercast.sources import files

_SUCCESS_MARKER = "_SUCCESS"

# Writer options for large sorted tables: Parquet v2 delta-encodes consecutive values.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def commit_number(path: str) -> int:
    """Return the innermost commit number in a path."""
    return int(re.findall(r"commit=(\d+)", path)[-1])


def next_commit_number(spark: SparkSession, parent_glob: str) -> int:
    """Return a number higher than every commit, complete or not, in the directories matching `parent_glob`."""
    return (
        max(
            map(commit_number, files.glob_paths(spark, f"{parent_glob}/commit=*")),
            default=0,
        )
        + 1
    )


def list_completed_commits(spark: SparkSession, parent_dir: str) -> list[str]:
    """List the commit directories that have a success marker, oldest first."""
    return sorted(
        map(
            dirname, files.glob_paths(spark, f"{parent_dir}/commit=*/{_SUCCESS_MARKER}")
        ),
        key=commit_number,
    )


def write_commit(
    rows: DataFrame, commit_dir: str, *partition_by: str, **options: str
) -> None:
    """Write Parquet to a new directory. Spark adds the success marker once all tasks have succeeded."""
    writer = rows.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.parquet(commit_dir, partitionBy=list(partition_by))


def commit_if_absent(rows: DataFrame, parent_dir: str, **options: str) -> str:
    """Return the path of the completed commit in `parent_dir`, computing and writing `rows` only if there is none."""
    spark = rows.sparkSession
    if not list_completed_commits(spark, parent_dir):
        write_commit(
            rows,
            f"{parent_dir}/commit={next_commit_number(spark, parent_dir)}",
            **options,
        )
    return list_completed_commits(spark, parent_dir)[0]
