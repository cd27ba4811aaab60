"""Input and output helpers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartercast.plans.versions import import_registry
from quartercast.scratch import new_scratch_path
from quartercast.sources import files
from quartercast.sources.registry import ModelCatalog, Registry, TableCatalog
from quartercast.sources.tables import Tables
from quartercast.sources.window_store import WindowStore


def read_stored_windows(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("window_store")


def open_working_store(
    spark: SparkSession, folder: str, output: str | None
) -> WindowStore:
    """Open the window store at `output`, initializing it from the store in `folder` if it does not exist."""
    store = WindowStore(spark, output or new_scratch_path(spark, "windows"))
    if not store.exists():
        store.create(read_stored_windows(spark, folder))
    return store


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Intended only for reporting, where exact amounts are not required."""
    return df.withColumns(
        {
            name: df[name].cast("double")
            for name, dtype in df.dtypes
            if "decimal" in dtype
        }
    )


def open_catalog(spark: SparkSession, folder: str) -> ModelCatalog:
    """Open the `registry` under `folder` if it exists, or fall back to the flat trial, model and pointer tables."""
    registry = Registry(spark, f"{folder}/registry")
    return (
        registry
        if files.exists(spark, registry.root)
        else TableCatalog(Tables(spark, folder))
    )


def read_current_trials(spark: SparkSession, folder: str) -> DataFrame:
    catalog = open_catalog(spark, folder)
    return catalog.read_trials(catalog.current_version())


def open_registry(spark: SparkSession, output: str | None) -> Registry:
    return Registry(spark, output or new_scratch_path(spark, "registry"))


def open_working_registry(
    spark: SparkSession, folder: str, output: str | None, *, with_models: bool = False
) -> Registry:
    """Open the registry at `output`, initializing a new one with the pointer and current version from `folder`."""
    catalog = open_catalog(spark, folder)
    registry = open_registry(spark, output)
    if not registry.has_pointer():
        version = catalog.current_version()
        models_df = catalog.read_models(version) if with_models else None
        registry.write_positions(catalog.read_ordered_trials(version), version)
        import_registry(
            registry, catalog.read_pointer(), catalog.read_trials(version), models_df
        )
    return registry
