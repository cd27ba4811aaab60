"""Conversions between dates and calendar window numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_sub,
    datediff,
    floor,
    lit,
    sequence,
    when,
)

from quartercast.settings import Calendar


def ascending_sequence(first: Column, last: Column) -> Column:
    """Return the integers from `first` to `last` inclusive, or null where `sequence` would be descending."""
    return when(first <= last, sequence(first, last))


def window_bounds(window_number: Column, calendar: Calendar) -> list[Column]:
    """Return the `window_start` and `window_end` columns for a window number."""
    end = date_add(
        lit(calendar.anchor), (window_number * calendar.step_days).cast("int")
    )
    return [
        date_sub(end, calendar.width_days).alias("window_start"),
        end.alias("window_end"),
    ]


def latest_window_number(day: Column | str, calendar: Calendar) -> Column:
    """Return the number of the last window that ends on or before `day`."""
    return floor(datediff(day, lit(calendar.anchor)) / calendar.step_days).cast("int")


def covering_window_range(
    day: Column | str, calendar: Calendar
) -> tuple[Column, Column]:
    """Return the numbers of the first and last windows containing `day`. If there are none, first exceeds last."""
    first = latest_window_number(day, calendar) + 1
    last = latest_window_number(date_add(day, calendar.width_days - 1), calendar)
    return first, last
