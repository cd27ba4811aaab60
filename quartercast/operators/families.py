"""Group domains that pay each other's invoices into families, the connected components of the payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, least, lower

from quartercast.operators.components import connected_components
from quartercast.operators.sales import join_billing
from quartercast.operators.skew import lookup_join


def build_payment_links(
    orders: DataFrame, accounts: DataFrame, public_domains: DataFrame
) -> DataFrame:
    """Return distinct pairs of differing buyer and invoice domains. Both must contain a dot and be non-public."""
    domain_accounts = (
        orders.select("customer_email_domain", "billing_account_id").dropna().distinct()
    )
    buyer = lower("customer_email_domain")
    payer = col("invoice_domain")
    links = (
        join_billing(domain_accounts, accounts, key_source=orders)
        .filter((buyer != payer) & buyer.contains(".") & payer.contains("."))
        .select(
            greatest(buyer, payer).alias("company"), least(buyer, payer).alias("family")
        )
    )
    for join_key in ("company", "family"):
        links = lookup_join(
            links,
            public_domains.select(col("domain").alias(join_key)),
            [join_key],
            "left_anti",
        )
    return links.select("company", "family").distinct()


def company_families(links: DataFrame) -> DataFrame:
    """Return each linked domain with its `family` (the minimum domain in its component) and `family_size`."""
    members = connected_components(
        links.select("company", "family").toDF("node", "root")
    ).toDF("company", "family")
    sizes = members.groupBy("family").agg((count("*") + 1).alias("family_size"))
    roots = sizes.select(col("family").alias("company"), "family", "family_size")
    return roots.unionByName(lookup_join(members, sizes, ["family"]))
