"""Test report queries against hand-computed results on small tables that cover nulls, ties and gaps."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest

from quartercast.queries import forecasts, sales, trials, windows
from tests.awkward_tables import HEADER
from tests.building import (
    LOADED_AT,
    make_sales_line,
    money,
    make_order,
    week_date,
    make_weekly_windows,
    make_window,
    write_tables,
)
from tests.comparing import assert_rows

OLD, MIDDLE, NEW = (
    "12_01_2021",
    "01_05_2022",
    "02_02_2022",
)  # chronological order, which differs from lexicographic order


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables, with `NEW` as the current version."""
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, version_pointer=[(1, NEW, LOADED_AT)], **tables)
    )


def make_trial(
    company: str,
    look_back: int,
    train_error: float | None,
    test_error: float | None,
    version: str = NEW,
) -> tuple:
    return version, company, look_back, 1, 1, train_error, test_error


def make_constant_model(
    company: str, look_back: int, output: float = 0.5, version: str = NEW
) -> tuple:
    return (
        version,
        company,
        look_back,
        1,
        1,
        [[0.0] * look_back] * 12,
        [0.0] * 12,
        [0.0] * 4,
        output,
    )


def make_windows_for_series(company: str, amounts: list[float]) -> list[tuple]:
    """Build window rows whose forecast series is exactly `amounts`, starting at week 13."""
    return make_weekly_windows(company, [1] * 13 + amounts)


def test_hyperparameter_leaderboard(run):
    trial_rows = [
        *[
            make_trial("tie", 1, 2.0, 4.0),
            make_trial("tie", 2, 1.0, 4.0),
            make_trial("tie", 3, None, 0.5),
        ],
        *[
            make_trial("untested", 1, 1.0, None),
            make_trial("untested", 2, 0.0, 9.0),
            make_trial("untested", 4, 1.0, None),
        ],
        make_trial("tie", 5, 1.0, 1.0, OLD),
    ]
    expected = [
        (1, 1, 1, 2, 1, 1.5, 2.0),
        (2, 1, 1, 2, 1, 1.5, 4.0),
        (4, 1, 1, 1, 0, 3.0, None),
    ]
    assert_rows(
        run(trials.hyperparameter_leaderboard, search_trials=trial_rows), expected
    )


def test_winner_changes_by_version(run):
    trial_rows = [
        *[
            make_trial("a", 2, 1.0, 5.0, OLD),
            make_trial("a", 1, 1.0, 5.0, OLD),
            make_trial("a", 1, None, 1.0, MIDDLE),
        ],
        *[
            make_trial("a", 1, 1.0, 3.5),
            make_trial("b", 1, 1.0, None, MIDDLE),
            make_trial("b", 2, 1.0, 2.0),
        ],
    ]
    expected = [
        ("a", OLD, 1, 1, 1, 5.0, None, None, None),
        ("a", NEW, 1, 1, 1, 3.5, OLD, False, -1.5),
        ("b", MIDDLE, 1, 1, 1, None, None, None, None),
        ("b", NEW, 2, 1, 1, 2.0, MIDDLE, True, None),
    ]
    assert_rows(
        run(trials.winner_changes_by_version, search_trials=trial_rows), expected
    )


def test_model_registry_audit(run):
    trial_rows = [
        make_trial("a", 1, 1.0, 2.0),
        make_trial("a", 2, 1.0, 2.0),
        make_trial("a", 3, None, 1.0),
        make_trial("b", 1, 1.0, None),
    ]
    model_rows = [
        make_constant_model(*key)
        for key in [("a", 2), ("a", 2), ("a", 3), ("a", 4), ("b", 1), ("A", 1)]
    ]
    expected = [
        (NEW, "a", 2, 3, 1, 2, False),
        (NEW, "b", 1, 1, 0, 0, True),
        (NEW, "A", 0, 1, 0, 1, None),
    ]
    assert_rows(
        run(
            trials.model_registry_audit,
            search_trials=trial_rows,
            saved_models=model_rows,
        ),
        expected,
    )


def test_window_store_audit(run):
    week_amounts = [(0, 1), (0, 1), (0, 2), (1, None), (1, None), (4, None), (4, 3)]
    window_rows = [
        *(make_window("a", *entry) for entry in week_amounts),
        make_window("A", 7, 0),
    ]
    expected = [
        ("a", 7, 3, week_date(0), week_date(4), 2, 1, 1, 2),
        ("A", 1, 1, week_date(7), week_date(7), 0, 0, 0, 0),
    ]
    assert_rows(run(windows.window_store_audit, window_store=window_rows), expected)


def test_lapsed_company_spells(run):
    window_rows = [
        *make_weekly_windows("back", [0, 5, 0, 0, 7, 0]),
        *make_weekly_windows("gap", [5, 0, None, 0, 5]),
        *make_weekly_windows("negative", [-1, 0, 5]),
        *[*make_weekly_windows("conflict", [5, 0, 0]), make_window("conflict", 1, 3)],
    ]
    expected = [
        ("back", week_date(2), week_date(3), 2, True),
        ("back", week_date(5), week_date(5), 1, False),
        ("gap", week_date(1), week_date(1), 1, False),
        ("conflict", week_date(2), week_date(2), 1, False),
    ]
    assert_rows(run(windows.lapsed_company_spells, window_store=window_rows), expected)


def test_forecast_backtest(run):
    window_rows = [
        *make_windows_for_series("a", [0] * 9 + [8, 2]),
        *make_windows_for_series("flat", [3] * 11),
        *make_windows_for_series("short", [0] * 9 + [8]),
    ]
    companies = ("a", "flat", "short")
    result = run(
        forecasts.forecast_backtest,
        window_store=window_rows,
        search_trials=[make_trial(company, 9, 1.0, 1.0) for company in companies],
        saved_models=[make_constant_model(company, 9) for company in companies],
    )
    # For "a" the model always predicts 4, giving errors of -4 and 2; the naive previous-week baseline gives -8 and 6.
    expected_a = "a", 2, math.sqrt(10), 3.0, -1.0, math.sqrt(50), 1 - math.sqrt(0.2)
    assert_rows(result, [expected_a, ("flat", 2, 0.5, 0.5, 0.5, 0.0, None)])


def test_forecast_alarms(run):
    test_errors = {"a": 1.0, "exact": 0.0, "untested": None}
    result = run(
        forecasts.forecast_alarms,
        window_store=[
            row
            for company in test_errors
            for row in make_windows_for_series(company, [0] * 9 + [7, 8])
        ],
        search_trials=[
            make_trial(company, 8, 1.0, error) for company, error in test_errors.items()
        ],
        saved_models=[make_constant_model(company, 8) for company in test_errors],
    )
    expected = [
        ("a", 9, week_date(21), 0.0, 4.0, 1.0, -4.0, "drop", False),
        ("a", 11, week_date(23), 8.0, 4.0, 1.0, 4.0, "surge", True),
    ]
    assert_rows(result, expected)


def test_scoring_samples(run):
    # Week 13 has no prior-quarter amount and week 23 has two, so the series has eleven values in total.
    prior_quarter_rows = [
        *make_weekly_windows("a", [1] * 10, first_week=1),
        make_window("a", 10, 2),
        make_window("a", 0, None),
    ]
    window_rows = [
        *prior_quarter_rows,
        *make_weekly_windows("a", [99, *[10] * 8, 15, 30], first_week=13),
        *make_windows_for_series("ten", [1] * 10),
    ]
    trial_rows = [
        make_trial("a", 10, 1.0, 2.0),
        make_trial("a", 11, 1.0, 2.0),
        make_trial("a", 1, 1.0, None),
        make_trial("ten", 1, 1.0, 1.0),
    ]
    expected = [
        ("a", 10, week_date(23), 10, 10.0, 20.0, [*[0.0] * 8, 0.25, 1.0]),
        ("a", 11, week_date(23), 10, 10.0, 20.0, [*[0.0] * 7, 0.25, 1.0, 1.0]),
    ]
    assert_rows(
        run(
            forecasts.scoring_samples,
            window_store=window_rows,
            search_trials=trial_rows,
        ),
        expected,
    )


def test_evaluate_saved_models(run):
    # Six of the nine values are in the training split, and each split drops its last sample. The models always predict 5.
    window_rows = [
        *make_weekly_windows("a", [0, 5, 5, 8, None, 1, 10, 0, 7, 10]),
        make_window("a", 0, 0),
    ]
    model_rows = [
        *[make_constant_model("a", 1)] * 2,
        make_constant_model("a", 4, version=OLD),
        make_constant_model("gone", 1),
    ]
    expected = [
        (NEW, "a", 1, 1, 1, 4, 1, 2.5, 2.0),
        (OLD, "a", 4, 1, 1, 1, 0, 4.0, None),
        (NEW, "gone", 1, 1, 1, 0, 0, None, None),
    ]
    assert_rows(
        run(
            forecasts.evaluate_saved_models,
            window_store=window_rows,
            saved_models=model_rows,
        ),
        expected,
    )


def test_outdated_windows(run):
    order_dates = [
        week_date(0),
        week_date(0) + timedelta(1),
        week_date(13),
    ]  # only the middle date is inside the window that ends in week 13
    result = run(
        windows.outdated_windows,
        sales_orders=[
            make_order(order_id, order_date, "a")
            for order_id, order_date in enumerate(order_dates)
        ],
        product_sales=[
            make_sales_line(0, 100),
            make_sales_line(1, 5),
            make_sales_line(1, -2),
            make_sales_line(2, 100),
        ],
        window_store=[
            *(make_window("a", 13, amount) for amount in (5, 3, 3, None)),
            make_window("a", 40, 0),
            make_window("b", 1, 2),
        ],
    )
    expected = [
        ("a", week_date(0), week_date(13), *map(money, (3, 5, 2))),
        ("b", week_date(-12), week_date(1), *map(money, (2, 0, -2))),
    ]
    assert_rows(result, expected)


def test_union_windows(run):
    # Synthetic CSV file; the last line is intentionally truncated.
    csv_content = "\n".join(
        [
            HEADER,
            f"a,1,{week_date(-13)},{week_date(0)}",
            f"a,,{week_date(-12)},{week_date(1)}",
            "a,2",
        ]
    )
    result = run(
        windows.union_windows,
        window_store=[make_window("a", 0, 1)] * 2,
        window_files=[("windows/1.csv", csv_content)],
    )
    expected_file_rows = [
        (*make_window("a", 0, 1)[:4], None),
        (*make_window("a", 1, None)[:4], None),
    ]
    assert_rows(result, [make_window("a", 0, 1)] * 2 + expected_file_rows)


def test_daily_sales_by_contract(run):
    duplicate_orders = [make_order(1, week_date(0), "A", contract=0)] * 2
    orders = [
        *duplicate_orders,
        make_order(2, week_date(0), "a"),
        make_order(3, None, None),
        make_order(4, None, "a"),
    ]
    sales_lines = [
        make_sales_line(1, 1.5),
        make_sales_line(2, 4),
        make_sales_line(2, 4),
        make_sales_line(3, 7),
        make_sales_line(4, 0),
        make_sales_line(4, None),
        make_sales_line(None, 9),
        make_sales_line(5, 9),
    ]
    expected = [
        ("a", week_date(0), True, money(3)),
        ("a", week_date(0), False, money(8)),
        (None, None, False, money(7)),
    ]
    assert_rows(
        run(
            sales.daily_sales_by_contract,
            sales_orders=orders,
            product_sales=sales_lines,
        ),
        expected,
    )
