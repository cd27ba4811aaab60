"""Warehouse queries for company attribution, sales aggregation and data quality validation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from quartercast.operators import families, sales, sketches
from quartercast.operators.skew import add_global_row_number
from quartercast.plans import ledger, validate
from quartercast.queries import LEDGER_CUT_OFFS, MEDIA_INDUSTRIES, RUN_DATE
from quartercast.queries.inputs import cast_money_to_double
from quartercast.scratch import new_scratch_path
from quartercast.settings import Calendar
from quartercast.sources import schemas
from quartercast.sources.key_ranges import KeyRange, plan_key_ranges
from quartercast.sources.ledger import SalesLedger
from quartercast.sources.tables import (
    WAREHOUSE_TABLES,
    Tables,
    normalize_types,
    read_source,
)

SCAN_KEYS = {
    "product_sales": ("order_key", "FLOOR(final_price * 100)"),
    "sales_orders": ("order_key", "billing_account_id"),
}


def source_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the orders with the format-agnostic source reader."""
    return read_source(
        spark,
        schemas.SALES_ORDERS,
        "parquet",
        {"path": Tables(spark, folder).path("sales_orders")},
    )


def typed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales lines with the price cast to double and the load timestamp cast to date."""
    target_schema = schemas.build_struct(
        order_key=schemas.LONG, final_price=schemas.DOUBLE, loaded_at=schemas.DAY
    )
    return normalize_types(Tables(spark, folder).read("product_sales"), target_schema)


def positive_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales lines with a positive price."""
    return sales.positive_sales(Tables(spark, folder).read("product_sales"))


def join_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order row that has sales, with its total amount."""
    tables = Tables(spark, folder)
    order_totals = sales.join_orders(
        tables.read("product_sales"), tables.read("sales_orders")
    )
    return order_totals.select(
        "order_key", "delivered_on", "customer_email_domain", "amount"
    )


def join_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order row with its fan-out from the left join to the industry mapping."""
    tables = Tables(spark, folder)
    joined = sales.join_industry(
        tables.read("sales_orders"), tables.read("domain_industry")
    )
    return joined.select("order_key", "customer_email_domain", "copies")


def _billed_orders(tables: Tables) -> DataFrame:
    return sales.join_billing(
        tables.read("sales_orders"), tables.read("billing_accounts")
    )


def join_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order row with its invoice email domain, if any."""
    return _billed_orders(Tables(spark, folder)).select(
        "order_key", "billing_account_id", "invoice_domain"
    )


def attribute_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order row with its sale date, company and attribution basis."""
    attributed = sales.attribute_company(_billed_orders(Tables(spark, folder)))
    return attributed.select("order_key", "sale_date", "company", "basis")


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by company and delivery date."""
    return sales.daily_sales(Tables(spark, folder).warehouse())


def daily_sales_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales split into contract and non-contract sales."""
    return sales.daily_sales(Tables(spark, folder).warehouse(), by_contract=True)


def daily_media_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales to buyers in the media industries."""
    return sales.daily_sales(
        Tables(spark, folder).warehouse(), industries=MEDIA_INDUSTRIES
    )


def exclude_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily company sales, excluding public email and billing domains."""
    return sales.exclude_domains(
        daily_sales(spark, folder), Tables(spark, folder).read("public_domains")
    )


def active_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the companies with enough active days to train a model."""
    tables = Tables(spark, folder)
    sale_days = sales.get_company_sale_days(
        tables.warehouse(with_industries=False), tables.read("public_domains")
    )
    return sales.active_companies(sale_days)


def companies_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all domains with sales by active days, in descending order."""
    companies = sales.active_companies(daily_sales(spark, folder), min_days=0)
    return add_global_row_number(companies, [desc("active_days"), "company"], "row_no")


def _company_sales(tables: Tables) -> DataFrame:
    orders_with_sales = sales.get_orders_with_sales(
        tables.warehouse(with_industries=False)
    )
    return sales.exclude_domains(orders_with_sales, tables.read("public_domains"))


def approx_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active days per company as a cheap eligibility pre-filter."""
    return sketches.approx_active_days(_company_sales(Tables(spark, folder)))


def approx_buyers_per_window(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the number of distinct companies and orders in each trailing quarter."""
    return sketches.approx_buyers_per_window(
        _company_sales(Tables(spark, folder)), Calendar(run_date)
    )


def approx_shared_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoice domains shared by many accounts, as candidates for the public domain list."""
    tables = Tables(spark, folder)
    return sketches.approx_shared_domains(
        tables.read("billing_accounts"), tables.read("public_domains")
    )


def company_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group domains linked by invoice payments into connected components, each representing one customer."""
    tables = Tables(spark, folder)
    orders = tables.read("sales_orders")
    accounts = tables.read("billing_accounts")
    return families.company_families(
        families.build_payment_links(orders, accounts, tables.read("public_domains"))
    )


def validate_sources(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count the rows that fail each warehouse data quality check, and write those rows to `output`."""
    tables = Tables(spark, folder)
    tables.check(*WAREHOUSE_TABLES)
    return validate.validate_sources(
        tables.warehouse(), output or new_scratch_path(spark, "failing-rows")
    )


def update_sales_ledger(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut_offs: Sequence[datetime | None] = LEDGER_CUT_OFFS,
) -> DataFrame:
    """Update the daily sales ledger at `output` once per cut-off and return the changes made by each run."""
    warehouse = Tables(spark, folder).warehouse()
    store = SalesLedger(spark, output or new_scratch_path(spark, "ledger"))
    for cut_off in cut_offs:
        ledger.update_sales_ledger(warehouse, store, cut_off)
    return cast_money_to_double(store.changes())


def compact_sales_ledger(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut_offs: Sequence[datetime | None] = LEDGER_CUT_OFFS,
) -> DataFrame:
    """Update the ledger at `output` once per cut-off, compact it and return its daily sales."""
    output = output or new_scratch_path(spark, "ledger")
    update_sales_ledger(spark, folder, output, cut_offs)
    store = SalesLedger(spark, output)
    ledger.compact_sales_ledger(store)
    return store.daily_sales()


def warehouse_scan_plan(spark: SparkSession, folder: str, tasks: int = 32) -> DataFrame:
    """Return predicates that split each of the two large tables into key ranges of about 1/`tasks` of its rows."""

    def plan_ranges(df: DataFrame, keys: Sequence[str]) -> list[KeyRange]:
        rows_per_task = max(1, math.ceil(df.count() / tasks))
        return plan_key_ranges(
            lambda query: spark.sql(query, table=df).collect(),
            "{table}",
            keys,
            rows_per_task,
        )

    plans = {
        name: plan_ranges(Tables(spark, folder).read(name), keys)
        for name, keys in SCAN_KEYS.items()
    }
    rows = [
        (name, number, *key_range)
        for name, ranges in plans.items()
        for number, key_range in enumerate(ranges, 1)
    ]
    return spark.createDataFrame(
        rows, "table_name string, range_no int, condition string, planned_rows long"
    )
