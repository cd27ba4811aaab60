"""A full set of small tables covering edge cases. All data is synthetic, and malformed records are intentional."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.building import (
    LOADED_AT,
    make_sales_line,
    make_order,
    random_weights,
    make_seasonal_series,
    make_weekly_windows,
    make_window,
)

CURRENT = "01_05_2022"
CANDIDATE = "08_31_2022"
OLDER = "12_01_2021"
VERSION_POINTER_ROWS = [
    (2, OLDER, LOADED_AT),
    (10, CURRENT, datetime(2020, 1, 1)),
    (1, CURRENT, LOADED_AT),
    (3, "02_02_2020", LOADED_AT),
]

QUOTED_COMPANY = ' "odd", name\n.test '
# U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
WIDE, EMOJI = "～.test", "\U0001f600.test"

HEADER = "company,rolling_quarter,START,END"
WINDOW_FILES = [
    ("windows/empty.csv", ""),
    ("windows/blank.csv", "\n\r\n"),
    ("windows/header only.csv", HEADER),
    ("windows/no end.csv", "company,rolling_quarter,START\na.test,1,2020-01-01\n"),
    ("windows/padded header.csv", f" {HEADER}\na.test,1,2020-01-01,2020-04-01"),
    (
        "windows/twice.csv",
        '\r\n"END",company,START,company,rolling_quarter\r\n2020-04-01,a.test,2020-01-01,,5\r\n',
    ),
    ("Windows/other folder.csv", f"{HEADER}\nbroken"),
    ("windows/other suffix.CSV", f"{HEADER}\nbroken"),
    (
        "windows/2020-01-01_10:00:00.csv",
        "\n".join(
            [
                HEADER,
                '"a, ""b"".test","1.005",2020-01-01 00:00:00,"2020-02-29"',
                '"""",,2020-01-01,2020-04-01',
                " ,-9999999999999999.999,2020-01-01,2020-04-01",
                f'"{"x," * 20_000}",0.30000000000000004,2020-01-01,2020-04-01',
                "",
                " ",
                HEADER,
                '"",1,2020-01-01,2020-04-01',
                ",,,",
                ",,,,",
                *[
                    f"a.test,1,{day},2020-04-01"
                    for day in ("2021-02-29", "2020-1-1", " 2020-01-01", "0000-01-01")
                ],
                "a.test,1,2020-01-01,2020-04-01 00:00:01",
                *[
                    f"a.test,{text},2020-01-01,2020-04-01"
                    for text in ("1.", ".5", "+1", "1e3", "1 ", "1" * 17, "١")
                ],
                "a.test,1,2020-01-01,2020-04-01\r\r",
                "a.test,1,2020-01-01,2020-04-01\r",
            ]
        ),
    ),
]


def _sales() -> dict[str, list]:
    emails = ["a@b@Big.Test", "ends@", "", None, "no-at", "x@mail.test"]
    emails += ["@left.test", "two words@ÉCOLE.test", "p@chain1.test"]
    small_buyers = ("École.TEST", "", " big.test", "chain2.test")
    accounts = list(enumerate(emails, 1))
    # (buyer domain, account, number of distinct sale dates, whether it also has a sale with a null date)
    buyers = [
        ("Big.test", 1, 900, False),
        ("just-short.test", 4, 700, False),
        ("UNDATED.test", 99, 700, True),
        ("empty-company.test", 2, 720, False),
        ("someone.test", 6, 750, False),
        (None, None, 750, True),
        *[
            (domain, account, 3, True)
            for domain in small_buyers
            for account, _ in accounts
        ],
    ]
    rng = random.Random(1)
    orders = []
    lines = [
        make_sales_line(None, 5),
        make_sales_line(None, None),
        make_sales_line(-1, 5),
    ]
    for domain, account, num_days, has_null_date in buyers:
        dates = [
            date(2010, 5, 1) + timedelta(days=offset)
            for offset in rng.sample(range(4600), num_days)
        ]
        for day in dates + [None] * has_null_date:
            order_key = len(orders)
            orders.append(
                make_order(order_key, day, domain, account, rng.choice([None, 7]))
            )
            for price in (rng.uniform(0.01, 500), rng.choice([None, 0, -20, 3])):
                lines.append(
                    make_sales_line(
                        order_key, price, LOADED_AT + timedelta(hours=rng.randrange(60))
                    )
                )
    orders += [orders[0], make_order(1, date(1970, 1, 1), "big.test")]
    orders += [
        make_order(-2, None, "no-lines.test"),
        make_order(-3, None, "refund.test"),
    ]
    return {
        "product_sales": [
            *lines,
            make_sales_line(-3, -1),
            *[make_sales_line(0, 9)] * 3000,
        ],
        "sales_orders": orders,
        "billing_accounts": accounts,
        "domain_industry": [
            ("big.test", "Broadcasting"),
            ("BIG.TEST", "Media & Internet"),
            ("big.test", None),
            ("école.test", "Broadcasting "),
            (None, "Broadcasting"),
            (None, "Broadcasting"),
        ],
        "public_domains": [("mail.test",)],
    }


def _build_window_store_rows() -> list[tuple]:
    return [
        *make_weekly_windows("big.test", make_seasonal_series(130), 495),
        *[
            make_window("big.test", *row)
            for row in ((3, None), (4, 0), (520, 1), (533, 2), (624, None))
        ],
        *make_weekly_windows("big.example", make_seasonal_series(95, 1), 500) * 2,
        *make_weekly_windows(
            "", [5, 0, 0, 5, 0, None, 0, 5, 0, -5, 0, 0, 5, -5, 0] * 3
        ),
        *make_weekly_windows(QUOTED_COMPANY, [7] * 60),
        *make_weekly_windows(WIDE, make_seasonal_series(23)),
        *make_weekly_windows(EMOJI, make_seasonal_series(24)),
        *make_weekly_windows("exact.test", make_seasonal_series(28)),
        *make_weekly_windows("under.test", make_seasonal_series(27)),
        *make_weekly_windows("gaps.test", make_seasonal_series(90))[::2],
        *make_weekly_windows("nulls.test", [None, None]),
        *make_weekly_windows("one.test", [1]),
        *make_weekly_windows("unsearched.test", make_seasonal_series(30)),
    ]


def _build_search_tables() -> dict[str, list]:
    # (version, company, look_back, epochs, batch_size, train error, test error, number of saved models)
    trials = [
        (CURRENT, "", 1, 3, 1, 0.0, 2.0, 1),
        (CURRENT, QUOTED_COMPANY, 5, 50, 10, 1.0, None, 2),
        (CURRENT, "big.example", 5, 50, 10, 1.0, 2.0, 0),
        (CURRENT, "big.example", 5, 50, 30, 1.0, 3.0, 1),
        (CURRENT, "big.test", 5, 50, 10, 1.0, None, 1),
        (CURRENT, "big.test", 5, 100, 10, None, 0.1, 1),
        (CURRENT, "big.test", 7, 20, 100_000, 4.0, 2.0, 3),
        (CURRENT, "big.test", 30, 2, 10, 3.0, 2.0, 1),
        (CURRENT, "exact.test", 15, 50, 10, 1.0, 1.0, 1),
        (CURRENT, "under.test", 15, 50, 10, 1.0, 1.0, 1),
        (CURRENT, "gaps.test", 5, 50, 10, None, None, 0),
        (CURRENT, "nulls.test", 5, 50, 10, 1.0, 1.0, 1),
        (CURRENT, "unstored", 5, 50, 10, 1.0, 1.0, 1),
        (CURRENT, WIDE, 5, 50, 10, 1.0, 1.0, 1),
        (CURRENT, EMOJI, 5, 50, 10, 1.0, 1.0, 1),
        (CURRENT, EMOJI, 2_000_000_000, 50, 10, 1.0, 9.0, 0),
        (OLDER, "big.test", 7, 20, 100_000, 4.0, 5.0, 1),
        (OLDER, "big.example", 5, 50, 10, None, None, 1),
        (CANDIDATE, "big.test", 30, 2, 10, 9.0, None, 2),
        (CANDIDATE, "big.test", 5, 50, 10, None, 0.5, 0),
        (CANDIDATE, "Big.test", 5, 50, 10, 2.0, 2.0, 1),
    ]
    model_specs = [(*trial[:5], trial[7]) for trial in trials] + [
        ("03_03_2021", "big.test", 5, 50, 10, 1)
    ]
    return {
        "search_trials": [trial[:7] for trial in trials],
        "saved_models": [
            (*key, *random_weights(key[2], seed))
            for seed, (*key, num_copies) in enumerate(model_specs)
            for _ in range(num_copies)
        ],
        "version_pointer": VERSION_POINTER_ROWS,
    }


def build_edge_case_tables() -> dict[str, list]:
    return {
        **_sales(),
        **_build_search_tables(),
        "window_store": _build_window_store_rows(),
        "window_files": WINDOW_FILES,
    }
