"""Data quality validation of the warehouse tables before a run."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from quartercast.operators.validation import build_warehouse_checks
from quartercast.sources.tables import Warehouse

_CHECK_KEY = ["table_name", "check_name"]


def validate_sources(warehouse: Warehouse, rejects_path: str) -> DataFrame:
    """Write each failing row and the check it failed to a new `rejects_path`, and return the counts per check."""
    checks = build_warehouse_checks(warehouse)
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    rejects_df = reduce(union, [table_checks.failing_rows() for table_checks in checks])
    rejects_df.write.parquet(rejects_path, partitionBy="table_name")

    saved_df = rejects_df.sparkSession.read.schema(rejects_df.schema).parquet(
        rejects_path
    )
    failure_counts_df = saved_df.groupBy(*_CHECK_KEY).agg(
        count("*").alias("failed_rows")
    )
    totals_df = reduce(union, [table_checks.totals() for table_checks in checks])
    return (
        totals_df.join(failure_counts_df, _CHECK_KEY, "left")
        .select(*_CHECK_KEY, "failed_rows", "total_rows")
        .fillna(0)
    )
