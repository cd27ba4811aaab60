"""Read input tables from a Parquet directory or any other Spark data source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructType

from quartercast.errors import SchemaError
from quartercast.settings import PUBLIC_DOMAINS
from quartercast.sources import files, schemas
from quartercast.sources.key_ranges import ROWS_PER_RANGE, plan_key_ranges
from quartercast.sources.window_store import WindowStore

WAREHOUSE_TABLES = (
    "product_sales",
    "sales_orders",
    "billing_accounts",
    "domain_industry",
)
FILE_FORMATS = ("parquet", "orc", "csv", "json")


@dataclass(frozen=True)
class Warehouse:
    """The seller's input tables, independent of their data source.

    Set `whole_files` only if `lines` and `orders` are unfiltered file scans. It lets a ledger skip the files that it
    has already ingested.
    """

    lines: DataFrame
    orders: DataFrame
    accounts: DataFrame
    industries: DataFrame | None = None
    whole_files: bool = False


def check_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise `SchemaError` listing every expected column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")


def normalize_types(
    df: DataFrame, schema: StructType, optional: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in `schema` and cast them to their types. Missing `optional` columns are filled with null.

    Name matching ignores case and underscores, so a warehouse's `ORDERKEY` maps to `order_key`.
    """

    def normalize_name(name: str) -> str:
        return name.replace("_", "").lower()

    columns = {normalize_name(name): lit(None) for name in optional} | {
        normalize_name(name): df[name] for name in df.columns
    }
    missing = [
        field.name for field in schema if normalize_name(field.name) not in columns
    ]
    if missing:
        raise SchemaError(f"missing columns {missing} among {df.columns}")
    return df.select(
        [
            columns[normalize_name(field.name)].cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def _read_key_ranges(
    spark: SparkSession,
    options: Mapping[str, str],
    keys: Sequence[str],
    rows_per_range: int,
) -> DataFrame:
    url, table = options["url"], options["dbtable"]
    properties = {
        name: value for name, value in options.items() if name not in ("url", "dbtable")
    }

    def run_query(query: str) -> list[Row]:
        return spark.read.jdbc(
            url, f"({query}) counts", properties=properties
        ).collect()

    predicates = [
        predicate
        for predicate, _ in plan_key_ranges(run_query, table, keys, rows_per_range)
    ]
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)


def read_source(
    spark: SparkSession,
    schema: StructType,
    source_format: str,
    options: Mapping[str, str],
    *,
    split_by: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Load a table from any Spark source, such as `jdbc`, `csv` or `orc`, and cast it to `schema`.

    A `jdbc` table is read by one task unless `split_by` lists keys for balanced range partitioning (see `key_ranges`).
    `loaded_at` is optional, since only the ledger and the streaming jobs need it.
    """
    if not split_by:
        df = spark.read.format(source_format).options(**options).load()
    elif source_format == "jdbc" and {"url", "dbtable"} <= set(options):
        df = _read_key_ranges(spark, options, split_by, rows_per_task)
    else:
        raise SchemaError(
            "split_by needs a jdbc source with a url and a dbtable; Spark splits files by itself"
        )
    return normalize_types(df, schema, optional=["loaded_at"])


def read_warehouse(spark: SparkSession, sources: Mapping[str, Mapping]) -> Warehouse:
    """Load a warehouse from a mapping of table name to `format`, `options` and other `read_source` arguments.

    The `domain_industry` table is optional.
    """

    def read_table(name: str) -> DataFrame:
        kwargs = dict(sources[name])
        return read_source(spark, schemas.TABLES[name], kwargs.pop("format"), **kwargs)

    *required, optional = WAREHOUSE_TABLES
    tables = *map(read_table, required), (
        read_table(optional) if optional in sources else None
    )
    return Warehouse(
        *tables,
        whole_files=all(
            sources[name]["format"] in FILE_FORMATS for name in required[:2]
        ),
    )


def create_public_domains_df(
    spark: SparkSession, domains: Sequence[str] = PUBLIC_DOMAINS
) -> DataFrame:
    """Create a `public_domains` DataFrame from a list of domains, converted to lowercase."""
    domain_array = lit([domain.lower() for domain in domains]).cast("array<string>")
    return spark.range(1).select(explode(domain_array).alias("domain"))


@dataclass(frozen=True)
class Tables:
    """A directory with one `<name>.parquet` file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def window_store(self) -> WindowStore:
        return WindowStore(self.spark, self.path("window_store"))

    def read(self, name: str) -> DataFrame:
        if name == "window_store":
            return self.window_store().history()
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest files first."""
        reader = self.spark.readStream.schema(schemas.TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if files.is_folder(self.spark, self.path(name)):
            return reader.parquet(self.path(name))
        # The streaming file source accepts a directory or a glob pattern, but not a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def check(self, *names: str) -> None:
        """Fail on a missing or mistyped column, which reading with an explicit schema alone would return as nulls."""
        for name in names:
            check_schema(
                name,
                self.spark.read.parquet(self.path(name)).schema,
                schemas.TABLES[name],
            )

    def warehouse(self, *, with_industries: bool = True) -> Warehouse:
        *required, optional = WAREHOUSE_TABLES
        return Warehouse(
            *map(self.read, required),
            self.read(optional) if with_industries else None,
            whole_files=True,
        )
