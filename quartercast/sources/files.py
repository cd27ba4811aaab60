"""File utilities built on the Hadoop FileSystem API, for both local paths and object stores."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Reader options for file names that contain a time of day. Hadoop's checksumming local file system cannot open a name
# with a colon; other file systems ignore these options.
ALLOW_COLONS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

PARALLEL_RENAMES = (
    32  # renames are slow on object stores, which implement them as copies
)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by renaming a temporary file. The path must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise OSError(f"cannot create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def change_file_extensions(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename Spark's output files in `directory` so that their extension matches their actual format."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)

    def rename(path) -> None:
        target = spark._jvm.org.apache.hadoop.fs.Path(
            hadoop_path, path.getName().removesuffix(old_suffix) + new_suffix
        )
        if not fs.rename(path, target):
            raise OSError(f"cannot rename {path.getName()} in {directory}")

    paths = (status.getPath() for status in fs.listStatus(hadoop_path))
    with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
        list(
            pool.map(
                rename, (path for path in paths if path.getName().endswith(old_suffix))
            )
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so that it can eliminate joins with it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist. Other read errors propagate."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )
