"""Builders for small test inputs. All companies, addresses and amounts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quartercast.settings import Calendar
from quartercast.sources import schemas
from quartercast.sources.tables import Warehouse

LOADED_AT = datetime(2022, 1, 1)


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[Sequence], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every table to `folder` and return its path. Tables not provided are written empty."""
    for name, schema in schemas.TABLES.items():
        write_parquet(folder / f"{name}.parquet", rows_by_table.get(name, []), schema)
    return str(folder)


def money(value: float | None) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.2f}")


def week_date(week_no: int) -> date:
    return Calendar.anchor + timedelta(weeks=week_no)


def make_sales_line(
    order_key: int | None, price: float | None, loaded_at: datetime = LOADED_AT
) -> tuple:
    return order_key, money(price), loaded_at


def make_order(
    order_key: int,
    day: date | None,
    domain: str | None,
    account: int | None = None,
    contract: int | None = None,
) -> tuple:
    return (
        order_key,
        day and datetime(day.year, day.month, day.day, 23, 59, 59, 999999),
        domain,
        account,
        contract,
        LOADED_AT,
    )


def warehouse(
    spark: SparkSession, lines, orders, accounts=(), industries=None
) -> Warehouse:
    return Warehouse(
        create_df(spark, lines, schemas.PRODUCT_SALES),
        create_df(spark, orders, schemas.SALES_ORDERS),
        create_df(spark, accounts, schemas.BILLING_ACCOUNTS),
        (
            None
            if industries is None
            else create_df(spark, industries, schemas.DOMAIN_INDUSTRY)
        ),
    )


def make_window(company: str, week_no: int, amount: float | None) -> tuple:
    return (
        company,
        week_date(week_no - 13),
        week_date(week_no),
        money(amount),
        LOADED_AT,
    )


def make_weekly_windows(
    company: str, amounts: Iterable[float | None], first_week: int = 0
) -> list[tuple]:
    return [
        make_window(company, week_no, amount)
        for week_no, amount in enumerate(amounts, first_week)
    ]


def store(spark: SparkSession, *series: list[tuple]) -> DataFrame:
    return create_df(
        spark, [row for rows in series for row in rows], schemas.WINDOW_STORE
    )


def make_seasonal_series(length: int, seed: int = 0) -> list[float]:
    """Generate a noisy sine wave that a forecasting model can learn."""
    noise = np.random.default_rng(seed).normal(0, 15, length)
    return list((1000 + 400 * np.sin(np.arange(length) / 6 + seed) + noise).round(2))


def random_weights(look_back: int, seed: int = 0) -> tuple:
    """Return random model weights as `(kernel, bias, dense_w, dense_b)`."""
    rng = np.random.default_rng(seed)
    return tuple(
        rng.normal(0, 0.5, shape).tolist() for shape in ((12, look_back), 12, 4, ())
    )
