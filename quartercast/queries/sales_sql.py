"""DuckDB SQL equivalents of the warehouse queries, joined at sales-line grain without pre-aggregation."""

_INVOICE_DOMAIN = "lower(split_part(b.invoice_email, '@', -1))"
_COMPANY = f"CASE WHEN b.invoice_email IS NULL THEN lower(o.customer_email_domain) ELSE {_INVOICE_DOMAIN} END"

SALES_LINES = f"""
SELECT {_COMPANY} AS company, o.delivered_on::DATE AS sale_date,
       s.order_key, s.final_price, s.loaded_at, o.contract_id, i.industry
FROM product_sales s
JOIN sales_orders o USING (order_key)
LEFT JOIN domain_industry i ON lower(o.customer_email_domain) = lower(i.domain)
LEFT JOIN billing_accounts b ON o.billing_account_id = b.id
WHERE s.final_price > 0
"""

COMPANY_LINES = f"""
SELECT * FROM ({SALES_LINES}) WHERE company IS NOT NULL AND company NOT IN (SELECT domain FROM public_domains)
"""

SOURCE_ORDERS = "SELECT * FROM sales_orders"

TYPED_LINES = "SELECT order_key, final_price::DOUBLE AS final_price, loaded_at::DATE AS loaded_at FROM product_sales"

POSITIVE_SALES = "SELECT * FROM product_sales WHERE final_price > 0"

JOIN_ORDERS = """
SELECT o.order_key, o.delivered_on, o.customer_email_domain, sum(s.final_price) AS amount
FROM (SELECT *, row_number() OVER () AS order_row FROM sales_orders) o
JOIN product_sales s USING (order_key)
WHERE s.final_price > 0
GROUP BY o.order_row, o.order_key, o.delivered_on, o.customer_email_domain
"""

JOIN_INDUSTRY = """
SELECT o.order_key, o.customer_email_domain, count(*) AS copies
FROM (SELECT *, row_number() OVER () AS order_row FROM sales_orders) o
LEFT JOIN domain_industry i ON lower(o.customer_email_domain) = lower(i.domain)
GROUP BY o.order_row, o.order_key, o.customer_email_domain
"""

JOIN_BILLING = f"""
SELECT o.order_key, o.billing_account_id,
       CASE WHEN b.invoice_email IS NOT NULL THEN {_INVOICE_DOMAIN} END AS invoice_domain
FROM sales_orders o LEFT JOIN billing_accounts b ON o.billing_account_id = b.id
"""

ATTRIBUTE_ORDERS = f"""
SELECT o.order_key, o.delivered_on::DATE AS sale_date, {_COMPANY} AS company,
       CASE WHEN b.invoice_email IS NOT NULL THEN 'invoice'
            WHEN o.customer_email_domain IS NOT NULL THEN 'customer'
            ELSE 'none' END AS basis
FROM sales_orders o LEFT JOIN billing_accounts b ON o.billing_account_id = b.id
"""

DAILY_SALES = f"SELECT company, sale_date, sum(final_price) AS amount FROM ({SALES_LINES}) GROUP BY ALL"

DAILY_SALES_BY_CONTRACT = f"""
SELECT company, sale_date, contract_id IS NOT NULL AS is_contract, sum(final_price) AS amount
FROM ({SALES_LINES}) GROUP BY ALL
"""

DAILY_MEDIA_SALES = f"""
SELECT company, sale_date, sum(final_price) AS amount
FROM ({SALES_LINES}) WHERE industry IN ('Broadcasting', 'Media & Internet') GROUP BY ALL
"""

EXCLUDE_DOMAINS = f"SELECT company, sale_date, sum(final_price) AS amount FROM ({COMPANY_LINES}) GROUP BY ALL"

ACTIVE_COMPANIES = f"""
SELECT company, count(*) AS active_days FROM ({EXCLUDE_DOMAINS}) GROUP BY company HAVING count(*) > 700
"""

COMPANIES_BY_ACTIVITY = f"""
SELECT company, count(*) AS active_days, row_number() OVER (ORDER BY count(*) DESC, company) AS row_no
FROM ({DAILY_SALES}) WHERE company IS NOT NULL GROUP BY company
"""

COMPANY_FAMILIES = f"""
WITH RECURSIVE payments AS (
    SELECT lower(o.customer_email_domain) AS buyer, {_INVOICE_DOMAIN} AS payer
    FROM sales_orders o JOIN billing_accounts b ON o.billing_account_id = b.id
    WHERE b.invoice_email IS NOT NULL
), links AS (
    SELECT DISTINCT unnest([buyer, payer]) AS company, unnest([payer, buyer]) AS relative
    FROM payments
    WHERE buyer <> payer AND contains(buyer, '.') AND contains(payer, '.')
      AND buyer NOT IN (SELECT domain FROM public_domains) AND payer NOT IN (SELECT domain FROM public_domains)
), reached AS (
    SELECT company AS origin, company FROM links GROUP BY company HAVING company < min(relative)
    UNION
    SELECT origin, relative FROM reached JOIN links USING (company) WHERE relative > origin
)
SELECT company, min(origin) AS family, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY company
"""

VALIDATE_SOURCES = """
WITH checks(table_name, check_name, failed_rows) AS (VALUES
    ('product_sales', 'null_order', (SELECT count(*) FROM product_sales WHERE order_key IS NULL)),
    ('product_sales', 'unknown_order',
     (SELECT count(order_key) FROM product_sales ANTI JOIN sales_orders USING (order_key))),
    ('product_sales', 'null_price', (SELECT count(*) FROM product_sales WHERE final_price IS NULL)),
    ('product_sales', 'price_not_positive', (SELECT count(*) FROM product_sales WHERE final_price <= 0)),
    ('sales_orders', 'repeated_key',
     (SELECT count(*) FROM (FROM sales_orders QUALIFY count(*) OVER (PARTITION BY order_key) > 1))),
    ('sales_orders', 'null_delivery', (SELECT count(*) FROM sales_orders WHERE delivered_on IS NULL)),
    ('sales_orders', 'unknown_account',
     (SELECT count(billing_account_id) FROM sales_orders ANTI JOIN billing_accounts ON billing_account_id = id)),
    ('sales_orders', 'no_lines', (SELECT count(*) FROM sales_orders ANTI JOIN product_sales USING (order_key))),
    ('billing_accounts', 'null_email', (SELECT count(*) FROM billing_accounts WHERE invoice_email IS NULL)),
    ('billing_accounts', 'malformed_email',
     (SELECT count(*) FROM billing_accounts
      WHERE contains(invoice_email, ' ') OR starts_with(invoice_email, '@') OR ends_with(invoice_email, '@')
         OR len(string_split(invoice_email, '@')) <> 2)),
    ('domain_industry', 'null_domain', (SELECT count(*) FROM domain_industry WHERE domain IS NULL)),
    ('domain_industry', 'repeated_domain',
     (SELECT count(*) FROM (FROM domain_industry QUALIFY count(domain) OVER (PARTITION BY lower(domain)) > 1)))
), sizes(table_name, total_rows) AS (VALUES
    ('product_sales', (SELECT count(*) FROM product_sales)),
    ('sales_orders', (SELECT count(*) FROM sales_orders)),
    ('billing_accounts', (SELECT count(*) FROM billing_accounts)),
    ('domain_industry', (SELECT count(*) FROM domain_industry))
)
SELECT * FROM checks JOIN sizes USING (table_name)
"""

UPDATE_SALES_LEDGER = f"""
WITH runs(run_no, since, cut_off) AS (
    VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2022-07-20'),
           (2, TIMESTAMP '2022-07-20', TIMESTAMP '2022-09-14'),
           (3, TIMESTAMP '2022-09-14', TIMESTAMP 'infinity')
)
SELECT run_no, {_COMPANY} AS company, o.delivered_on::DATE AS sale_date,
       (sum(final_price) FILTER (s.loaded_at < since AND o.loaded_at < since))::DOUBLE AS amount_before,
       sum(final_price)::DOUBLE AS amount,
       coalesce(sum(final_price) FILTER (s.loaded_at < since AND o.loaded_at >= since), 0)::DOUBLE AS late_order_amount
FROM product_sales s
JOIN sales_orders o USING (order_key)
LEFT JOIN domain_industry i ON lower(o.customer_email_domain) = lower(i.domain)
LEFT JOIN billing_accounts b ON o.billing_account_id = b.id
JOIN runs ON greatest(s.loaded_at, o.loaded_at) < cut_off
WHERE s.final_price > 0
GROUP BY 1, 2, 3
HAVING bool_or(greatest(s.loaded_at, o.loaded_at) >= since)
"""

COMPACT_SALES_LEDGER = DAILY_SALES
