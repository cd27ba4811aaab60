"""Append-only store of computed windows. Stored amounts are never updated.

    <path>/commit=<n>/end_year=<year>/
    <path>/_manifest/commit=<n>.json

An append writes a new commit, partitioned by window end year, and then publishes a new manifest. The latest manifest
lists every partition with its min and max `window_end`. Readers only open listed partitions, pruned by date range, so
an interrupted append is never visible. Manifests are numbered at publish time and each builds on the previous one,
so a slow write does not lose its rows when a later write finishes first.

Every weekly append adds a small partition. `consolidate` merges them into one per year using the same commit protocol.

A flat folder of Parquet files, or a CSV store for tools that expect one, is read and appended to directly, without
these guarantees. Compaction converts either into a partitioned store.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, localtimestamp, raise_error

from quartercast.errors import JobError, ConcurrentModificationError, SchemaError
from quartercast.sources import files, schemas
from quartercast.sources.commits import commit_number, next_commit_number, write_commit
from quartercast.sources.csv_layouts import WINDOW_LAYOUT, read_csv, write_csv

STORE_FORMATS = ("parquet", "csv")


class Partition(NamedTuple):
    """A manifest entry describing one partition."""

    folder: str  # relative to the store root
    first_end: date
    last_end: date
    rows: int


@dataclass(frozen=True)
class WindowStore:
    """A folder of windows stored as Parquet or CSV."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in STORE_FORMATS:
            raise ValueError(
                f"a window store is one of {STORE_FORMATS}, not {self.file_format!r}"
            )

    def exists(self) -> bool:
        """Return whether the store has at least one completed write."""
        if self._is_partitioned():
            return bool(self._manifests())
        is_file = files.exists(self.spark, self.path) and not files.is_folder(
            self.spark, self.path
        )
        return is_file or bool(files.glob_paths(self.spark, f"{self.path}/*"))

    def partitions(self) -> list[Partition]:
        """Return the partitions in the latest manifest, or an empty list for an unpartitioned store."""
        return self._latest_manifest()[1]

    def read(
        self,
        *,
        missing_ok: bool = False,
        since: date | None = None,
        until: date | None = None,
    ) -> DataFrame:
        """Read the stored rows, including duplicates. `since` and `until` are inclusive bounds on `window_end`.

        With `missing_ok`, return an empty DataFrame if the store does not exist yet.
        """
        if missing_ok and not files.exists(self.spark, self.path):
            return files.create_empty_df(self.spark, schemas.WINDOWS)
        df = (
            self._read_csv()
            if self.file_format == "csv"
            else self._read_parquet(since, until).drop("written_at")
        )
        df = df if since is None else df.filter(col("window_end") >= since)
        return df if until is None else df.filter(col("window_end") <= until)

    def history(self) -> DataFrame:
        """All rows of a Parquet store, with the time at which each was `written_at`."""
        return self._read_parquet(None, None)

    def append(self, windows_df: DataFrame) -> None:
        """Append rows as new files, creating the store if needed. A missing `written_at` column defaults to now."""
        if self.file_format == "csv":
            write_csv(windows_df, WINDOW_LAYOUT, self.path, "append")
            return
        if "written_at" not in windows_df.columns:
            windows_df = windows_df.withColumn("written_at", localtimestamp())
        if self.exists() and not self._is_partitioned():
            windows_df.to(schemas.WINDOW_STORE).write.parquet(self.path, "append")
        else:
            self._commit(windows_df.to(schemas.WINDOW_STORE))

    def create(self, windows_df: DataFrame) -> None:
        """Write a new store, raising `JobError` if one already exists."""
        if self.exists():
            raise JobError(f"there is a window store at {self.path} already")
        self.append(windows_df)

    def consolidate(self) -> list[Partition]:
        """Merge each year with multiple partitions into a single partition, and return the replaced partitions.

        All rows are preserved, including duplicates and `written_at`, and other years are not read. Replaced folders
        are left in place for in-flight readers; the store's owner can delete them afterwards.
        """
        if not self._is_partitioned():
            raise JobError(f"{self.path} is not a partitioned window store")
        partitions = self.partitions()
        count_by_year = Counter(part.first_end.year for part in partitions)
        to_merge = [
            part for part in partitions if count_by_year[part.first_end.year] > 1
        ]
        if to_merge:
            self._commit(self._read_partitions(to_merge), replacing=to_merge)
        return to_merge

    def _is_partitioned(self) -> bool:
        return bool(files.glob_paths(self.spark, f"{self.path}/commit=*"))

    def _manifests(self) -> list[str]:
        return files.glob_paths(self.spark, f"{self.path}/_manifest/commit=*.json")

    def _latest_manifest(self) -> tuple[int, list[Partition]]:
        latest_path = max(self._manifests(), key=commit_number, default=None)
        entries = (
            json.loads(files.read_text(self.spark, latest_path)) if latest_path else []
        )
        partitions = [
            Partition(folder, *map(date.fromisoformat, bounds), row_count)
            for folder, *bounds, row_count in entries
        ]
        return commit_number(latest_path) if latest_path else 0, partitions

    def _read_csv(self) -> DataFrame:
        if self._is_partitioned() or files.glob_paths(
            self.spark, f"{self.path}/*.parquet"
        ):
            raise SchemaError(
                f"{self.path} is a Parquet store; as CSV it would look empty"
            )
        return read_csv(self.spark, WINDOW_LAYOUT, schemas.WINDOWS, self.path)

    def _read_parquet(self, since: date | None, until: date | None) -> DataFrame:
        if not self._is_partitioned():
            return self.spark.read.schema(schemas.WINDOW_STORE).parquet(self.path)
        min_date = since or date.min
        max_date = until or date.max
        overlapping = [
            part
            for part in self.partitions()
            if part.last_end >= min_date and part.first_end <= max_date
        ]
        return self._read_partitions(overlapping)

    def _read_partitions(self, partitions: Sequence[Partition]) -> DataFrame:
        folders = [f"{self.path}/{part.folder}" for part in partitions]
        if not folders:
            return files.create_empty_df(self.spark, schemas.WINDOW_STORE)
        return self.spark.read.schema(schemas.WINDOW_STORE).parquet(*folders)

    def _commit(self, df: DataFrame, replacing: Sequence[Partition] = ()) -> None:
        commit_dir = f"commit={next_commit_number(self.spark, self.path)}"
        year = coalesce(
            F.year("window_end"), raise_error("a stored window needs a window_end")
        )
        with_year_df = df.withColumn("end_year", year)
        # Rebalancing coalesces a small year into one file while still splitting a large year across tasks.
        rebalanced_df = with_year_df.hint("rebalance", "end_year").sortWithinPartitions(
            "end_year", "company", "window_end"
        )
        write_commit(rebalanced_df, f"{self.path}/{commit_dir}", "end_year")

        written_df = self.spark.read.schema(with_year_df.schema).parquet(
            f"{self.path}/{commit_dir}"
        )
        year_stats = (
            written_df.groupBy("end_year")
            .agg(F.min("window_end"), F.max("window_end"), count("*"))
            .collect()
        )
        added = [
            Partition(f"{commit_dir}/end_year={year}", *stats)
            for year, *stats in sorted(year_stats)
        ]
        self._publish(added, replacing)

    def _publish(
        self, added: Sequence[Partition], replacing: Sequence[Partition]
    ) -> None:
        version, current = self._latest_manifest()
        if not set(replacing) <= set(current):
            raise ConcurrentModificationError(
                f"another job has consolidated {self.path} meanwhile"
            )
        retained = [part for part in current if part not in replacing]
        manifest = json.dumps([*retained, *added], default=date.isoformat)
        files.write_text_atomically(
            self.spark, f"{self.path}/_manifest/commit={version + 1}.json", manifest
        )
