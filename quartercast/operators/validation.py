"""Row-level data quality checks for the warehouse tables: null values, referential integrity and duplicate keys.

Matches are resolved on distinct keys, and only the invalid keys are joined back to the large tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from quartercast.functions.domains import is_malformed_email
from quartercast.operators.skew import lookup_join
from quartercast.scratch import materialize
from quartercast.sources.tables import Warehouse


@dataclass(frozen=True)
class TableChecks:
    """Data quality checks for one table. `failures` maps each check name to its failure condition on `annotated`."""

    name: str
    rows: DataFrame
    annotated: DataFrame
    failures: dict[str, Column]

    def failing_rows(self) -> DataFrame:
        """Return each failing row once per failed check."""
        failed_checks = array(
            *[
                when(condition, check_name)
                for check_name, condition in self.failures.items()
            ]
        )
        return self.annotated.select(
            lit(self.name).alias("table_name"),
            explode(failed_checks).alias("check_name"),
            *self.rows.columns,
        ).filter(isnotnull("check_name"))

    def totals(self) -> DataFrame:
        """Return one row per check with the table's row count, so that checks with no failures are also reported."""
        return self.rows.agg(count("*").alias("total_rows")).select(
            lit(self.name).alias("table_name"),
            explode(lit(list(self.failures))).alias("check_name"),
            "total_rows",
        )


def _find_invalid_order_keys(warehouse: Warehouse) -> DataFrame:
    """Return the order keys that have no line items or do not have exactly one order row."""
    order_keys = warehouse.orders.select("order_key", lit(True).alias("is_order"))
    line_keys = warehouse.lines.select("order_key", lit(False).alias("is_order"))
    counts = (
        order_keys.union(line_keys)
        .groupBy("order_key")
        .agg(
            count_if("is_order").alias("order_rows"),
            count_if(~col("is_order")).alias("line_rows"),
        )
    )
    return materialize(counts.filter("order_rows != 1 OR line_rows = 0"))


def build_warehouse_checks(warehouse: Warehouse) -> list[TableChecks]:
    """Build the checks for each table present in the warehouse."""
    lines = warehouse.lines
    orders = warehouse.orders
    accounts = warehouse.accounts
    invalid_order_keys = _find_invalid_order_keys(warehouse)
    account_ids = accounts.select(
        col("id").alias("billing_account_id"), lit(True).alias("has_account")
    )
    checks = [
        TableChecks(
            "product_sales",
            lines,
            lookup_join(lines, invalid_order_keys, ["order_key"], "left"),
            {
                "null_order": isnull("order_key"),
                "unknown_order": col("order_rows") == 0,
                "null_price": isnull("final_price"),
                "price_not_positive": col("final_price") <= 0,
            },
        ),
        TableChecks(
            "sales_orders",
            orders,
            lookup_join(
                lookup_join(orders, invalid_order_keys, ["order_key"], "left"),
                account_ids,
                ["billing_account_id"],
                "left",
                key_source=orders,
            ),
            {
                "repeated_key": col("order_rows") > 1,
                "null_delivery": isnull("delivered_on"),
                "unknown_account": isnotnull("billing_account_id")
                & isnull("has_account"),
                "no_lines": col("line_rows") == 0,
            },
        ),
        TableChecks(
            "billing_accounts",
            accounts,
            accounts,
            {
                "null_email": isnull("invoice_email"),
                "malformed_email": is_malformed_email(col("invoice_email")),
            },
        ),
    ]
    if warehouse.industries is not None:
        checks.append(_build_industry_checks(warehouse.industries))
    return checks


def _build_industry_checks(industries: DataFrame) -> TableChecks:
    normalized = industries.withColumn("lower_domain", lower("domain"))
    duplicate_domains = (
        normalized.groupBy("lower_domain").count().filter(col("count") > 1)
    )
    return TableChecks(
        "domain_industry",
        industries,
        lookup_join(normalized, duplicate_domains, ["lower_domain"], "left"),
        {"null_domain": isnull("domain"), "repeated_domain": isnotnull("count")},
    )
