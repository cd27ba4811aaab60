"""Aggregate warehouse rows into daily sales per company. A company is identified by its email domain.

Order lines are pre-aggregated to one row per order, and the industry map to one row per domain. Every join is then a
lookup from the orders, which avoids many-to-many fan-out on duplicate join keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    to_date,
    when,
)

from quartercast.functions.domains import email_domain
from quartercast.operators.skew import estimate_size_bytes, lookup_join, salted_join
from quartercast.settings import MIN_ACTIVE_DAYS
from quartercast.sources.tables import Warehouse

SMALL_LINES_RATIO = 0.1  # below this lines-to-orders size ratio (e.g. a micro-batch), line totals may be broadcast


def positive_sales(lines: DataFrame) -> DataFrame:
    """Keep order lines with a positive price. Refunds are dropped, not netted."""
    return lines.filter(col("final_price") > 0)


def order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate positive lines per order into a total `amount` and the earliest load time, `known_at`."""
    return (
        positive_sales(lines)
        .groupBy("order_key")
        .agg(F.sum("final_price").alias("amount"), F.min("loaded_at").alias("known_at"))
    )


def join_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join orders to their totals, keeping those with a positive line. Duplicate order rows are preserved."""
    totals = order_totals(lines)
    if estimate_size_bytes(lines) < SMALL_LINES_RATIO * estimate_size_bytes(orders):
        return lookup_join(orders, totals, ["order_key"])
    # Totals have about as many rows as orders and are already partitioned by order key, so a broadcast would not help.
    return salted_join(orders, totals, ["order_key"])


def join_billing(
    orders: DataFrame, accounts: DataFrame, *, key_source: DataFrame | None = None
) -> DataFrame:
    """Add `invoice_domain`, which is null if the order has no matching account or the account has no email."""
    invoice_domains = accounts.select(
        col("id").alias("billing_account_id"),
        email_domain("invoice_email").alias("invoice_domain"),
    )
    return lookup_join(
        orders, invoice_domains, ["billing_account_id"], "left", key_source=key_source
    )


def join_industry(
    orders: DataFrame,
    industry_map: DataFrame,
    industries: Sequence[str] | None = None,
    *,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add `copies`, the per-order row count of a left join to the industry map on the lowercased domain.

    The map is maintained manually, and a domain listed twice has its sales doubled. If `industries` is given, only map
    rows for those industries are counted, and unmatched orders are dropped.
    """
    if industries is not None:
        industry_map = industry_map.filter(col("industry").isin(list(industries)))
    domain_counts = industry_map.groupBy(lower("domain").alias("_domain")).agg(
        count("*").alias("copies")
    )
    if industries is None:
        domain_counts = domain_counts.filter(col("copies") > 1)

    domain = lower("customer_email_domain")
    joined = lookup_join(
        orders.withColumn("_domain", domain),
        domain_counts,
        ["_domain"],
        "left" if industries is None else "inner",
        key_source=(
            None if key_source is None else key_source.withColumn("_domain", domain)
        ),
    )
    return joined.withColumn("copies", coalesce("copies", lit(1))).drop("_domain")


def company_key() -> Column:
    """Return the invoice domain, falling back to the customer domain if the invoice email is null (but not if empty)."""
    return coalesce("invoice_domain", lower("customer_email_domain"))


def attribute_company(billed_orders: DataFrame) -> DataFrame:
    """Add `sale_date`, `company` and its attribution source (`basis`) to the result of `join_billing`."""
    return billed_orders.withColumns(
        {
            "sale_date": to_date("delivered_on"),
            "company": company_key(),
            "basis": when(isnotnull("invoice_domain"), "invoice")
            .when(isnotnull("customer_email_domain"), "customer")
            .otherwise("none"),
        }
    )


def get_orders_with_sales(warehouse: Warehouse) -> DataFrame:
    """Return each order row that has a positive line, with its company, sale date and total."""
    sales = join_orders(warehouse.lines, warehouse.orders)
    return attribute_company(
        join_billing(sales, warehouse.accounts, key_source=warehouse.orders)
    )


def daily_sales(
    warehouse: Warehouse,
    *,
    by_contract: bool = False,
    industries: Sequence[str] | None = None,
) -> DataFrame:
    """Return the exact total `amount` per company and delivery date. Null companies and dates form their own groups.

    `by_contract` also groups by `is_contract`, and `industries` keeps only buyers in those industries.
    If the warehouse has no industry map, every order is counted once.
    """
    sales = get_orders_with_sales(warehouse)
    if warehouse.industries is not None:
        sales = join_industry(
            sales, warehouse.industries, industries, key_source=warehouse.orders
        )
    elif industries is None:
        sales = sales.withColumn("copies", lit(1))
    else:
        raise ValueError("filtering by industry needs a warehouse with an industry map")

    contract_columns = (
        [isnotnull("contract_id").alias("is_contract")] if by_contract else []
    )
    amount = F.sum(col("amount") * col("copies"))
    return sales.groupBy("company", "sale_date", *contract_columns).agg(
        amount.alias("amount")
    )


def exclude_domains(df: DataFrame, public_domains: DataFrame) -> DataFrame:
    """Drop rows whose company is null or in the small set of shared email and billing domains."""
    excluded_companies = public_domains.select(col("domain").alias("company"))
    return lookup_join(
        df.filter(isnotnull("company")), excluded_companies, ["company"], "left_anti"
    )


def get_company_sale_days(warehouse: Warehouse, public_domains: DataFrame) -> DataFrame:
    """Return each company's sale dates and their earliest load time (`known_at`), excluding null and public domains."""
    sales = exclude_domains(get_orders_with_sales(warehouse), public_domains)
    return sales.groupBy("company", "sale_date").agg(
        F.min("known_at").alias("known_at")
    )


def active_companies(
    sale_days: DataFrame, min_days: int = MIN_ACTIVE_DAYS
) -> DataFrame:
    """Return companies with more than `min_days` active days. Expects one row per company and day."""
    counts = (
        sale_days.filter(isnotnull("company"))
        .groupBy("company")
        .agg(count("*").alias("active_days"))
    )
    return counts.filter(col("active_days") > min_days)
