from __future__ import annotations

from datetime import date, timedelta

import pytest

from quartercast.operators import sales
from quartercast.sources.tables import create_public_domains_df
from tests.building import create_df, make_sales_line, money, make_order, warehouse
from tests.comparing import assert_rows

DAY = date(2020, 1, 1)


def test_company_uses_invoice_domain_and_falls_back_to_customer_domain(spark):
    accounts = list(enumerate(["a@b@C.test", "nobody", "a@", "", None, "x@ÜBER.test "]))
    orders = [make_order(key, DAY, "X.test", key) for key in range(7)] + [
        make_order(7, None, None)
    ]
    source = warehouse(spark, [], orders, accounts)
    attributed_df = sales.attribute_company(
        sales.join_billing(source.orders, source.accounts)
    )
    assert_rows(
        attributed_df.select("order_key", "company", "basis"),
        [
            (0, "c.test", "invoice"),
            (1, "nobody", "invoice"),
            (2, "", "invoice"),
            (3, "", "invoice"),
            (4, "x.test", "customer"),
            (5, "über.test ", "invoice"),
            (6, "x.test", "customer"),
            (7, None, "none"),
        ],
    )


def test_refunds_are_dropped_not_netted(spark):
    source = warehouse(
        spark,
        [make_sales_line(1, price) for price in (100, -40, 0, None)],
        [make_order(1, DAY, "a.test")],
    )
    assert_rows(sales.daily_sales(source), [("a.test", DAY, money(100))])


def test_duplicate_order_and_industry_keys_fan_out_sales(spark):
    industries = [("A.test", "Legal"), ("a.test", "Retail"), ("a.test ", "Legal")]
    source = warehouse(
        spark,
        [make_sales_line(1, 100)] * 5,
        [make_order(1, DAY, "a.TEST")] * 3,
        industries=industries,
    )
    assert_rows(sales.daily_sales(source), [("a.test", DAY, money(3000))])
    assert_rows(
        sales.daily_sales(source, industries=["Legal"]), [("a.test", DAY, money(1500))]
    )
    assert_rows(sales.daily_sales(source, industries=["Finance"]), [])


def test_industry_filter_requires_industry_map(spark):
    with pytest.raises(ValueError, match="industry map"):
        sales.daily_sales(warehouse(spark, [], []), industries=["Legal"])


def test_sale_date_is_independent_of_session_time_zone(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Pacific/Kiritimati")
    source = warehouse(spark, [make_sales_line(1, 1)], [make_order(1, DAY, "a.test")])
    assert_rows(sales.daily_sales(source), [("a.test", DAY, money(1))])


def test_active_company_requires_more_than_700_sale_dates_counting_null(spark):
    companies = "short.test", "enough.test", None
    rows = [
        (company, DAY + timedelta(offset))
        for company in companies
        for offset in range(700)
    ]
    daily_df = create_df(
        spark,
        [*rows, ("enough.test", None), (None, None)],
        "company string, sale_date date",
    )
    assert_rows(sales.active_companies(daily_df), [("enough.test", 701)])


def test_public_domains_are_excluded_by_exact_match(spark):
    companies_df = create_df(
        spark,
        zip(["gmail.com", "gmail.com ", "mail.gmail.com", "", None]),
        "company string",
    )
    assert_rows(
        sales.exclude_domains(companies_df, create_public_domains_df(spark)),
        [("gmail.com ",), ("mail.gmail.com",), ("",)],
    )
    assert (
        sales.exclude_domains(companies_df, create_public_domains_df(spark, [])).count()
        == 4
    )
