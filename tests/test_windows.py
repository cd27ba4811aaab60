from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartercast import Calendar
from quartercast.operators import windows
from tests.building import (
    create_df,
    money,
    store,
    week_date,
    make_weekly_windows,
    make_window,
)
from tests.comparing import assert_rows, collect_sorted_rows

DAILY_SALES_SCHEMA = "company string, sale_date date, amount decimal(18,2)"
REQUESTED_WINDOWS_SCHEMA = "company string, window_start date, window_end date"


def test_window_bounds_are_exclusive(spark):
    start, end = date(2020, 1, 1), date(2020, 4, 1)
    amounts_by_date = {
        start: 1,
        date(2020, 1, 2): 10,
        date(2020, 3, 31): 100,
        end: 1000,
        None: 10_000,
    }
    daily_df = create_df(
        spark,
        [("a", day, money(amount)) for day, amount in amounts_by_date.items()],
        DAILY_SALES_SCHEMA,
    )
    rolling_df = windows.rolling_sales(
        daily_df,
        create_df(
            spark, [("a", start, end), ("idle", start, end)], REQUESTED_WINDOWS_SCHEMA
        ),
        Calendar(end),
    )
    assert_rows(
        rolling_df, [("a", start, end, money(110)), ("idle", start, end, money(0))]
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    step=st.integers(1, 9),
    width=st.integers(1, 30),
    sold=st.lists(
        st.tuples(st.sampled_from("ab"), st.integers(-35, 70), st.integers(1, 999)),
        min_size=10,
    ),
    numbers=st.sets(st.tuples(st.sampled_from("ab"), st.integers(0, 8)), min_size=4),
)
def test_rolling_sales_match_brute_force_for_any_calendar(
    spark, step, width, sold, numbers
):
    anchor = Calendar.anchor
    daily_rows = [
        (company, anchor + timedelta(offset), money(amount))
        for company, offset, amount in sold
    ]
    window_ends = [
        (company, anchor + timedelta(step * window_no))
        for company, window_no in numbers
    ]
    requested_windows = [
        (company, end - timedelta(width), end) for company, end in window_ends
    ]

    def sum_window_sales(company, start, end):
        return sum(
            (
                amount
                for row_company, day, amount in daily_rows
                if row_company == company and start < day < end
            ),
            money(0),
        )

    expected = [(*key, sum_window_sales(*key)) for key in requested_windows]
    calendar = Calendar(week_date(20), anchor, step, width)
    assert_rows(
        windows.rolling_sales(
            create_df(spark, daily_rows, DAILY_SALES_SCHEMA),
            create_df(spark, requested_windows, REQUESTED_WINDOWS_SCHEMA),
            calendar,
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("days_after_anchor", "count"), [(-8, 0), (-1, 0), (0, 1), (6, 1), (7, 2)]
)
def test_calendar_end_date_is_inclusive(spark, days_after_anchor, count):
    calendar = Calendar(Calendar.anchor + timedelta(days_after_anchor))
    grid_df = windows.window_grid(
        create_df(spark, [("a",)], "company string"), calendar
    )
    assert_rows(
        grid_df,
        [
            ("a", week_date(week_no - 13), week_date(week_no))
            for week_no in range(count)
        ],
    )
    assert windows.window_calendar(spark, calendar).count() == count


def test_calendar_requires_positive_step():
    with pytest.raises(ValueError, match="positive"):
        Calendar(week_date(1), step_days=0)


def test_zero_amount_is_complete_and_null_amount_is_pending(spark):
    stored_df = store(
        spark, make_weekly_windows("a", [0, None, None]), [make_window("a", 2, 5)]
    )
    pending_df = windows.pending_windows(
        create_df(spark, [("a",)], "company string"), stored_df, Calendar(week_date(3))
    )
    assert_rows(
        pending_df.select("window_end", "reason"),
        [(week_date(1), "empty"), (week_date(3), "missing")],
    )


@pytest.mark.parametrize("weeks", [0, 63, 64, 65, 200])
def test_coverage_bitmaps_find_same_gaps_as_full_grid(spark, weeks):
    rng = random.Random(weeks)
    calendar = Calendar(week_date(weeks - 1))
    random_rows = [
        make_window("holes", rng.randrange(-70, 270), rng.choice([None, 0, 5]))
        for _ in range(400)
    ]
    bounds = [
        (week_date(-12), week_date(0)),
        (week_date(-13), week_date(0) + timedelta(1)),
    ]
    off_calendar_rows = [("new", start, end, money(1), None) for start, end in bounds]
    rows = [
        *random_rows,
        *make_weekly_windows("full", [1] * 200),
        *make_weekly_windows("edges", [None, *[1] * 62, None] * 4),
        *off_calendar_rows,
    ]
    companies_df = create_df(
        spark, [("holes",), ("full",), ("edges",), ("new",)], "company string"
    )

    stored_keys = {row[:3] for row in rows}
    computed_keys = {row[:3] for row in rows if row[3] is not None}
    gaps = [
        key
        for key in collect_sorted_rows(windows.window_grid(companies_df, calendar))
        if key not in computed_keys
    ]
    pending_df = windows.pending_windows(
        companies_df, store(spark, rows, make_weekly_windows("other", [None])), calendar
    )
    assert_rows(
        pending_df,
        [(*key, "empty" if key in stored_keys else "missing") for key in gaps],
    )


@pytest.mark.parametrize(("pending", "will_run"), [(10, False), (11, True)])
def test_backlog_runs_only_above_ten_pending_windows(spark, pending, will_run):
    assert_rows(
        windows.apply_backlog_threshold(spark.range(pending)).select("will_run"),
        [(will_run,)] * pending,
    )


def test_dedupe_drops_exact_duplicates_and_nulls_but_keeps_conflicting_amounts(spark):
    stored_df = store(
        spark, [make_window("a", 0, amount) for amount in (5, 5, 6, None)]
    )
    assert_rows(
        windows.dedupe_rows(stored_df).select("amount"), [(money(5),), (money(6),)]
    )


@pytest.mark.parametrize(
    "prior_quarter", [windows.prior_quarter, windows.prior_quarter_in_place]
)
def test_prior_quarter_is_matched_by_date_across_gaps(spark, prior_quarter):
    stored_df = store(
        spark,
        [make_window("a", week_no, week_no) for week_no in range(16) if week_no != 1],
    )
    pairs_df = prior_quarter(stored_df)
    assert_rows(
        pairs_df.select("amount", "amount_lag"),
        [(money(13), money(0)), (money(15), money(2))],
    )


def test_symmetric_change_is_difference_divided_by_sum(spark):
    expected_ratios = {(150, 50): 0.5, (5, 0): 1.0, (0, 5): -1.0, (0, 0): None}
    cases = [
        (money(current), money(prior), ratio)
        for (current, prior), ratio in expected_ratios.items()
    ]
    pairs_df = create_df(
        spark,
        [case[:2] for case in cases],
        "amount decimal(18,2), amount_lag decimal(18,2)",
    )
    assert_rows(windows.symmetric_change(pairs_df), cases)
