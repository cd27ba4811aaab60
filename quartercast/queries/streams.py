"""Streaming queries over all available data. Rerunning with the same `output` resumes from the previous run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quartercast.queries import RUN_DATE
from quartercast.queries.inputs import cast_money_to_double
from quartercast.scratch import new_scratch_path
from quartercast.settings import Calendar
from quartercast.sources.tables import Tables
from quartercast.streaming.closed_windows import ClosedWindowStream
from quartercast.streaming.eligibility import EligibilityStream
from quartercast.streaming.leaders import LeaderboardStream


def stream_best_trials(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream trials and maintain each company's progress and best trial per version at `output`."""
    stream = LeaderboardStream(spark, output or new_scratch_path(spark, "leaders"))
    stream.follow(Tables(spark, folder).stream("search_trials")).trigger(
        availableNow=True
    ).start().awaitTermination()
    return stream.read()


def stream_newly_eligible_companies(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream sales lines and write one notification per newly eligible company to `output`.

    A run may end partway through a load, so the latest load's notifications are returned but only saved by a later run.
    """
    tables = Tables(spark, folder)
    stream = EligibilityStream(
        tables.read("sales_orders"),
        tables.read("billing_accounts"),
        tables.read("public_domains"),
        output or new_scratch_path(spark, "eligibility"),
    )
    stream.follow(tables.stream("product_sales")).trigger(
        availableNow=True
    ).start().awaitTermination()
    return stream.notices().union(stream.waiting())


def stream_closed_windows(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Stream each company's trailing-quarter amounts at window close, and late-arriving amounts, to `output`."""
    tables = Tables(spark, folder)
    static_dfs = map(
        tables.read,
        ("sales_orders", "billing_accounts", "domain_industry", "public_domains"),
    )
    stream = ClosedWindowStream(
        *static_dfs,
        output or new_scratch_path(spark, "closed-windows"),
        Calendar(run_date),
    )
    stream.follow(tables.stream("product_sales")).trigger(
        availableNow=True
    ).start().awaitTermination()
    return cast_money_to_double(stream.read())
