"""Queries that compute, store, compare and audit trailing-quarter windows."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from quartercast.operators import sketches, store_reports, windows
from quartercast.plans import compaction, refresh
from quartercast.plans.ledger import update_sales_ledger
from quartercast.queries import RUN_DATE
from quartercast.queries.inputs import (
    cast_money_to_double,
    read_stored_windows,
    open_working_store,
)
from quartercast.queries.sales import active_companies, daily_sales
from quartercast.scratch import new_scratch_path
from quartercast.settings import Calendar
from quartercast.sources import files, window_files
from quartercast.sources.ledger import SalesLedger
from quartercast.sources.tables import Tables
from quartercast.sources.window_store import WindowStore


def window_calendar(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return every window up to the run date, with the number of companies that have a stored amount for it."""
    computed = windows.project_series(read_stored_windows(spark, folder))
    company_counts = computed.groupBy("window_end").agg(
        count_distinct("company").alias("companies")
    )
    calendar = windows.window_calendar(spark, Calendar(run_date)).join(
        company_counts, "window_end", "left"
    )
    return calendar.select("window_start", "window_end", "companies").fillna(0)


def window_grid(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the expected windows for every eligible company."""
    return windows.window_grid(active_companies(spark, folder), Calendar(run_date))


def pending_windows(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the windows with no stored amount, and whether there are enough to trigger a refresh."""
    tables = Tables(spark, folder)
    stored = tables.read("window_store")
    return refresh.plan_refresh(
        tables.warehouse(), tables.read("public_domains"), stored, Calendar(run_date)
    )


def released_backlog(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the count and earliest end date of the windows the next refresh will compute, per company."""
    scheduled = pending_windows(spark, folder, run_date).filter("will_run")
    return scheduled.groupBy("company").agg(
        count("*").alias("windows"), F.min("window_end").alias("first_end")
    )


def rolling_sales(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each eligible company's weekly trailing-quarter amounts from current sales data."""
    tables = Tables(spark, folder)
    return refresh.trailing_quarters(
        tables.warehouse(), tables.read("public_domains"), Calendar(run_date)
    )


def quarter_over_quarter(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each eligible company's weekly trailing quarters and quarter-over-quarter change from sales lines."""
    return windows.symmetric_change(
        windows.prior_quarter_in_place(rolling_sales(spark, folder, run_date))
    )


def refresh_windows(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the weekly refresh and return the store's windows. A new `output` is seeded from the store in `folder`."""
    tables = Tables(spark, folder)
    store = open_working_store(spark, folder, output)
    return refresh.refresh_windows(
        tables.warehouse(), tables.read("public_domains"), store, Calendar(run_date)
    )


def refresh_from_ledger(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh the store incrementally, reading only data loaded since the last run of the ledger under `output`.

    A new `output` is seeded with a copy of the store in `folder` and a ledger as of one week before the run date.
    """
    tables = Tables(spark, folder)
    output = output or new_scratch_path(spark, "refresh")
    calendar = Calendar(run_date)
    store = open_working_store(spark, folder, f"{output}/window_store.parquet")
    ledger = SalesLedger(spark, f"{output}/ledger")
    if not ledger.cut_offs():
        initial_cut_off = datetime.combine(
            run_date - timedelta(calendar.step_days), time()
        )
        update_sales_ledger(tables.warehouse(), ledger, initial_cut_off)
    return refresh.refresh_windows(
        tables.warehouse(),
        tables.read("public_domains"),
        store,
        calendar,
        ledger=ledger,
    )


def latest_quarter_changes(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute `symmetric_change` for the latest quarter's windows. A partitioned store is pruned to two quarters."""
    since = run_date - timedelta(2 * Calendar.width_days - 1)
    recent = Tables(spark, folder).window_store().read(since=since, until=run_date)
    return windows.symmetric_change(windows.prior_quarter(windows.dedupe_rows(recent)))


def partition_window_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the manifest of the partitioned store at `output`, which is seeded from the store in `folder`."""
    partitions = open_working_store(spark, folder, output).partitions()
    return spark.createDataFrame(
        partitions, "folder string, first_end date, last_end date, stored_rows long"
    )


def consolidate_window_store(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh the store at `output`, compact it to one partition per year and return their date ranges and row counts."""
    output = output or new_scratch_path(spark, "windows")
    refresh_windows(spark, folder, output, run_date)
    WindowStore(spark, output).consolidate()
    return partition_window_store(spark, folder, output).drop("folder")


def outdated_windows(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the windows whose stored amount no longer matches current sales data, with the drift."""
    return windows.outdated_windows(
        read_stored_windows(spark, folder),
        daily_sales(spark, folder),
        Calendar(run_date),
    )


def append_windows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append the stored rows to a CSV store at `output` and read them back."""
    store = WindowStore(spark, output or new_scratch_path(spark, "windows"), "csv")
    store.append(read_stored_windows(spark, folder))
    return store.read()


def _read_window_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CSV lines in `window_files/` under `folder`, falling back to the `window_files` table."""
    if files.exists(spark, f"{folder}/window_files"):
        return window_files.parse_window_files(spark, f"{folder}/window_files")
    return window_files.parse_window_lines(Tables(spark, folder).read("window_files"))


def read_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid windows from the raw CSV files."""
    return window_files.get_valid_windows(_read_window_file_lines(spark, folder))


def window_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected lines of the raw CSV files, with file key, line number and reason."""
    return window_files.get_rejected_lines(_read_window_file_lines(spark, folder))


def union_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Union the stored rows with the raw CSV rows, which have a null `written_at`."""
    return windows.union_windows(
        read_stored_windows(spark, folder), read_windows(spark, folder)
    )


def compact_window_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the store and the raw CSV files into a new store under `output`, and return each amount with its origin."""
    parsed = _read_window_file_lines(spark, folder)
    target = output or new_scratch_path(spark, "compacted")
    return cast_money_to_double(
        compaction.compact_window_store(
            read_stored_windows(spark, folder), parsed, target
        )
    )


def project_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored rows with a non-null amount, projected to the columns needed for modelling."""
    return windows.project_series(read_stored_windows(spark, folder))


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store's computed windows with duplicate rows removed."""
    return windows.dedupe_rows(read_stored_windows(spark, folder))


def distinct_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct companies in the store."""
    return windows.distinct_companies(read_stored_windows(spark, folder))


def prior_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Join each stored window to the prior quarter's amount."""
    return windows.prior_quarter(dedupe_rows(spark, folder))


def symmetric_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored window's symmetric change from the prior quarter."""
    return windows.symmetric_change(prior_quarter(spark, folder))


def approx_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly quantiles of quarterly change across companies, as a baseline for detecting outliers."""
    return sketches.approx_change_quantiles(symmetric_change(spark, folder))


def window_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicates, conflicts, empty windows and gaps in each company's stored series."""
    return store_reports.audit_store(read_stored_windows(spark, folder))


def lapsed_company_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a former buyer had no trailing-quarter sales, and whether it resumed buying."""
    return store_reports.find_lapse_periods(read_stored_windows(spark, folder))
