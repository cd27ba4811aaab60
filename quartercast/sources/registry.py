"""Model registry: versioned trial tables and models, plus a pointer to the current version.

    <root>/pointer/commit=<n>/
    <root>/owners/model_version=<version>/<job>
    <root>/progress/model_version=<version>/
    <root>/<trials, scores, positions or models>/commit=<n>/model_version=<version>/

Every write goes to a new commit directory that becomes visible once Spark marks it complete. Nothing is overwritten or
deleted, so if a job fails at any point, readers see the state either before or after its last write.

A version's trial table is its latest `trials` commit, upserted with any later `scores` commits, so a search writes only
the trials it has just fitted. `positions` preserves the row order of an imported trial file. A version's models are the
union of all its `models` commits. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, lit, localtimestamp, max_by

from quartercast.errors import NoTrialsError, VersionExistsError
from quartercast.settings import SCORE_COLUMNS, VERSIONED_TRIAL_KEY
from quartercast.sources import files, schemas
from quartercast.sources.commits import (
    commit_number,
    list_completed_commits,
    next_commit_number,
    write_commit,
)
from quartercast.sources.tables import Tables

log = logging.getLogger(__name__)

_SCHEMAS = {
    "pointer": schemas.VERSION_POINTER,
    "trials": schemas.SEARCH_TRIALS,
    "scores": schemas.SEARCH_TRIALS,
    "positions": schemas.TRIAL_POSITIONS,
    "models": schemas.REGISTERED_MODELS,
}


def with_model_version(df: DataFrame, version: str) -> DataFrame:
    return df.withColumn("model_version", lit(version))


class ModelCatalog(ABC):
    """Storage-independent, read-only interface to model versions."""

    @abstractmethod
    def read_pointer(self) -> DataFrame:
        """Read all revisions of the current-version pointer."""

    @abstractmethod
    def read_trials(self, version: str | None = None) -> DataFrame:
        """Read the trials of `version`, or of all versions if it is None."""

    @abstractmethod
    def read_models(self, version: str | None = None) -> DataFrame:
        """Read the models of `version`, or of all versions if it is None."""

    def read_ordered_trials(self, version: str) -> DataFrame:
        """Read a version's trials with their saved position as `row_no`, which is null if none was saved."""
        return self.read_trials(version).withColumn("row_no", lit(None).cast("long"))

    def current_version(self) -> str:
        """Return the version in the latest pointer revision. Filtering on this literal lets scans prune the others."""
        latest_revision = self._newest_revision()
        if latest_revision is None:
            raise NoTrialsError("no model version has been published; train one first")
        return latest_revision.model_version

    def _newest_revision(self) -> Row | None:
        return (
            self.read_pointer()
            .select("revision", "model_version")
            .orderBy(desc("revision"))
            .first()
        )


@dataclass(frozen=True)
class TableCatalog(ModelCatalog):
    """Catalog backed by three flat, read-only tables. The models table may contain duplicates."""

    tables: Tables

    def read_pointer(self) -> DataFrame:
        return self.tables.read("version_pointer")

    def read_trials(self, version: str | None = None) -> DataFrame:
        return self._read("search_trials", version)

    def read_models(self, version: str | None = None) -> DataFrame:
        return self._read("saved_models", version)

    def _read(self, table: str, version: str | None) -> DataFrame:
        df = self.tables.read(table)
        return df if version is None else df.filter(col("model_version") == version)


@dataclass(frozen=True)
class Registry(ModelCatalog):
    """Writable catalog stored under `root`, which need not exist before the first write."""

    spark: SparkSession
    root: str

    def has_pointer(self) -> bool:
        return bool(self._committed("pointer"))

    def has_trials(self, version: str) -> bool:
        return bool(self._version_folders("trials", version))

    def owner(self, version: str) -> str | None:
        """Return the job that claimed the version, or None if it is unclaimed."""
        marker_paths = files.glob_paths(
            self.spark, f"{self.root}/owners/model_version={version}/*"
        )
        return basename(marker_paths[0]) if marker_paths else None

    def claim(self, version: str, job: str) -> None:
        """Claim an unused version for `job`, or let its owner resume. Otherwise raise `VersionExistsError`."""
        owner = self.owner(version)
        if owner != job and (
            owner
            or self.has_trials(version)
            or self._version_folders("models", version)
        ):
            raise VersionExistsError(
                f"model version {version} is from {owner or 'an import'}; choose another run date"
            )
        files.touch(self.spark, f"{self.root}/owners/model_version={version}/{job}")

    def progress_folder(self, version: str) -> str:
        """Return the directory for training checkpoints of long series. It is unused once their models are saved."""
        return f"{self.root}/progress/model_version={version}"

    def read_pointer(self) -> DataFrame:
        return self._read("pointer", self._committed("pointer"))

    def read_trials(self, version: str | None = None) -> DataFrame:
        latest_trial_paths = {
            basename(path): path for path in self._version_folders("trials", version)
        }
        newer_score_paths = [
            path
            for path in self._version_folders("scores", version)
            if commit_number(path)
            > commit_number(latest_trial_paths.get(basename(path), path))
        ]
        if not newer_score_paths:
            return self._read("trials", list(latest_trial_paths.values()))
        df = self._scan("trials", list(latest_trial_paths.values())).unionByName(
            self._scan("scores", newer_score_paths)
        )
        return df.groupBy(*VERSIONED_TRIAL_KEY).agg(
            *[max_by(name, "commit").alias(name) for name in SCORE_COLUMNS]
        )

    def read_ordered_trials(self, version: str) -> DataFrame:
        positions_df = self._read(
            "positions", self._version_folders("positions", version)[-1:]
        )
        return self.read_trials(version).join(positions_df, VERSIONED_TRIAL_KEY, "left")

    def read_models(self, version: str | None = None) -> DataFrame:
        return self._read("models", self._version_folders("models", version))

    def write_trials(self, trials_df: DataFrame, version: str | None = None) -> None:
        """Replace the trial table of `version`, or of every version in `trials_df` if it is None."""
        self._commit(
            "trials",
            trials_df if version is None else with_model_version(trials_df, version),
            "model_version",
        )

    def write_scores(self, scores_df: DataFrame, version: str) -> None:
        """Upsert train and test scores into a version's existing trial table without rewriting the other trials."""
        self._commit("scores", with_model_version(scores_df, version), "model_version")

    def fold_scores(self, version: str) -> None:
        """Compact a version's score commits into its trial table so that later reads avoid the merge shuffle."""
        self.write_trials(self.read_trials(version))

    def write_positions(self, trials_df: DataFrame, version: str) -> None:
        """Save the `row_no` of a version's trials. Positions persist across changes to the trial table."""
        self._commit(
            "positions",
            with_model_version(trials_df.filter(isnotnull("row_no")), version),
            "model_version",
        )

    def write_models(
        self, models_df: DataFrame, version: str | None = None, *, are_new: bool = False
    ) -> DataFrame:
        """Append models under `version`, or their own `model_version` if it is None, and read back the added rows.

        Each trial key has one immutable model, so writes are idempotent. Set `are_new` if the keys are known to be
        unique and not yet saved; this skips deduplication and avoids shuffling all the weights.
        """
        models_df = (
            models_df if version is None else with_model_version(models_df, version)
        )
        if not are_new:
            existing_df = self.read_models(version)
            models_df = models_df.dropDuplicates(VERSIONED_TRIAL_KEY).join(
                existing_df, VERSIONED_TRIAL_KEY, "left_anti"
            )
        commit_dir = self._commit("models", models_df, "model_version")
        return self._read(
            "models", files.glob_paths(self.spark, f"{commit_dir}/model_version=*")
        )

    def write_pointer(self, revisions_df: DataFrame) -> None:
        """Append the pointer rows whose revision does not exist yet."""
        self._commit(
            "pointer", revisions_df.join(self.read_pointer(), "revision", "left_anti")
        )

    def make_current(self, version: str) -> None:
        """Publish or roll back to `version`, unless it is already current or has no trials."""
        revision, current_version = self._newest_revision() or (0, None)
        if not self.has_trials(version):
            log.warning(
                "model version %s has no trials and is not made current", version
            )
        elif version != current_version:
            columns = {
                "revision": lit(revision + 1),
                "model_version": lit(version),
                "set_at": localtimestamp(),
            }
            self._commit(
                "pointer", self.spark.range(1, numPartitions=1).withColumns(columns)
            )
            log.info("model version %s is now current", version)

    def _committed(self, table: str) -> list[str]:
        return list_completed_commits(self.spark, f"{self.root}/{table}")

    def _version_folders(self, table: str, version: str | None) -> list[str]:
        """List the committed partition directories of `version`, or of all versions if it is None, oldest first."""
        completed_commits = set(map(commit_number, self._committed(table)))
        paths = files.glob_paths(
            self.spark, f"{self.root}/{table}/commit=*/model_version={version or '*'}"
        )
        return sorted(
            (path for path in paths if commit_number(path) in completed_commits),
            key=commit_number,
        )

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        """Read the given directories, including the `commit` partition column."""
        return (
            self.spark.read.schema(_SCHEMAS[table])
            .option("basePath", f"{self.root}/{table}")
            .parquet(*paths)
        )

    def _read(self, table: str, paths: list[str]) -> DataFrame:
        schema = _SCHEMAS[table]
        return (
            self._scan(table, paths).select(schema.names)
            if paths
            else files.create_empty_df(self.spark, schema)
        )

    def _commit(self, table: str, df: DataFrame, *partition_by: str) -> str:
        table_glob = "{trials,scores}" if table in ("trials", "scores") else table
        commit_dir = f"{self.root}/{table}/commit={next_commit_number(self.spark, f'{self.root}/{table_glob}')}"
        write_commit(df.to(_SCHEMAS[table]), commit_dir, *partition_by)
        return commit_dir
