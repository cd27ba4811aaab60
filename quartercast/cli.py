"""Command-line interface with one subcommand per job, each taking its paths and run date."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quartercast.errors import JobError, NoTrialsError
from quartercast.operators.search_reports import search_progress
from quartercast.plans import (
    compaction,
    forecast,
    ledger,
    refresh,
    retraining,
    search,
    validate,
    versions,
    weekly,
)
from quartercast.queries import (
    CANDIDATE_VERSION,
    RUN_DATE,
    forecasts,
    runs,
    sales,
    streams,
    training,
    trials,
    windows,
)
from quartercast.scratch import temporary_tables
from quartercast.session import create_session
from quartercast.settings import (
    DEFAULT_GRID,
    MIN_ACTIVE_DAYS,
    VERSION_FORMAT,
    Calendar,
    SearchGrid,
    format_model_version,
)
from quartercast.sources import files, schemas
from quartercast.sources.csv_layouts import write_trial_file
from quartercast.sources.ledger import SalesLedger
from quartercast.sources.registry import Registry
from quartercast.sources.tables import (
    WAREHOUSE_TABLES,
    Tables,
    Warehouse,
    create_public_domains_df,
    read_warehouse,
)
from quartercast.sources.window_files import parse_window_files
from quartercast.sources.window_store import STORE_FORMATS, WindowStore

log = logging.getLogger("quartercast")

REPORT_ROWS = 1000

QUERIES = {
    name: query
    for module in (sales, windows, trials, forecasts, training, runs, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _version(text: str) -> str:
    return format_model_version(datetime.strptime(text, VERSION_FORMAT))


OPTIONS = {
    "warehouse": {
        "--warehouse": {
            "required": True,
            "help": "a folder of Parquet tables, or a .json file of sources by table",
        },
    },
    "store": {
        "--store": {"required": True, "help": "the folder of the window store"},
        "--store-format": {"choices": STORE_FORMATS, "default": "parquet"},
    },
    "incremental": {
        "--ledger": {
            "help": "the folder of a sales ledger, so that only newly loaded rows are read"
        }
    },
    "ledger": {
        "--ledger": {"required": True, "help": "the folder of the sales ledger"}
    },
    "cut_off": {
        "--cut-off": {
            "type": datetime.fromisoformat,
            "help": "book the rows loaded before this time; all by default",
        },
    },
    "registry": {
        "--registry": {"required": True, "help": "the folder of the model registry"}
    },
    "run_date": {
        "--run-date": {
            "type": _day,
            "default": "today",
            "help": "YYYY-MM-DD; today by default",
        }
    },
    "eligibility": {
        "--anchor": {
            "type": _day,
            "default": Calendar.anchor,
            "help": "the end of the first window",
        },
        "--min-days": {
            "type": int,
            "default": MIN_ACTIVE_DAYS,
            "help": "a company needs more active days than this",
        },
        "--public-domains": {
            "nargs": "*",
            "help": "domains to exclude instead of the table's or the built-in ones",
        },
    },
    "grid": {
        "--look-backs": {"type": int, "nargs": "+", "default": DEFAULT_GRID.look_backs},
        "--epochs": {"type": int, "nargs": "+", "default": DEFAULT_GRID.epochs},
        "--batch-sizes": {
            "type": int,
            "nargs": "+",
            "default": DEFAULT_GRID.batch_sizes,
        },
    },
    "fallback": {
        "--fallback": {
            "help": "a model saved by the pool command, for companies without their own"
        }
    },
    "only_missing": {
        "--only-missing": {
            "action": "store_true",
            "help": "fit just the unscored trials",
        }
    },
    "version": {
        "--version": {
            "type": _version,
            "required": True,
            "help": "a model version, MM_DD_YYYY",
        }
    },
    "files": {
        "--files": {"required": True, "help": "the folder of the files to import"}
    },
    "tables": {"--tables": {"required": True, "help": "a folder of Parquet tables"}},
    "output": {"--output": {"required": True, "help": "the folder to write to"}},
    "query": {
        "name": {
            "choices": sorted(QUERIES),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "--state": {
            "help": "where a query that saves something keeps it, so that a later run can go on from there"
        },
        "--run-date": {
            "type": _day,
            "help": f"for queries that depend on a date; {RUN_DATE} by default",
        },
        "--candidate": {
            "type": _version,
            "help": f"the version to merge or publish; {CANDIDATE_VERSION} by default",
        },
    },
}

Handler = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(name: str, *option_groups: str) -> Callable[[Handler], Handler]:
    """Register a handler as a subcommand with the given `OPTIONS` groups. Its docstring is used as the help text."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, option_groups
        return handler

    return register


def _load_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.warehouse.endswith(".json"):
        return read_warehouse(spark, json.loads(Path(args.warehouse).read_text()))
    tables = Tables(spark, args.warehouse)
    tables.check(*WAREHOUSE_TABLES)
    return tables.warehouse()


def _load_public_domains(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.public_domains is not None:
        return create_public_domains_df(spark, args.public_domains)
    tables = Tables(spark, args.warehouse)
    has_table = files.exists(spark, tables.path("public_domains"))
    return (
        tables.read("public_domains") if has_table else create_public_domains_df(spark)
    )


def _open_window_store(spark: SparkSession, args: Namespace) -> WindowStore:
    return WindowStore(spark, args.store, args.store_format)


def _open_ledger(spark: SparkSession, args: Namespace) -> SalesLedger | None:
    return SalesLedger(spark, args.ledger) if args.ledger else None


def _build_search_grid(args: Namespace) -> SearchGrid:
    return SearchGrid(
        tuple(args.look_backs), tuple(args.epochs), tuple(args.batch_sizes)
    )


def _build_run_arguments(spark: SparkSession, args: Namespace) -> tuple:
    inputs = _load_warehouse(spark, args), _load_public_domains(spark, args)
    state = _open_window_store(spark, args), Registry(spark, args.registry), args.output
    return *inputs, *state, Calendar(args.run_date, args.anchor), args.min_days


@command("validate", "warehouse", "output")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the warehouse tables and quarantine the failing rows."""
    report = validate.validate_sources(_load_warehouse(spark, args), args.output)
    report.orderBy("table_name", "check_name").show(REPORT_ROWS, truncate=False)


@command("update-ledger", "warehouse", "ledger", "cut_off")
def _update_ledger(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the ledger of daily amounts with newly loaded line items and orders."""
    changes = ledger.update_sales_ledger(
        _load_warehouse(spark, args), _open_ledger(spark, args), args.cut_off
    )
    log.info("%d daily amounts are new or changed", changes.count())


@command("compact-ledger", "ledger")
def _compact_ledger(spark: SparkSession, args: Namespace) -> None:
    """Compact the ledger's runs and print the directories that are no longer referenced."""
    sales_ledger = _open_ledger(spark, args)
    ledger.compact_sales_ledger(sales_ledger)
    for folder in sales_ledger.unused_folders():
        print(folder)


@command("reconcile-ledger", "warehouse", "ledger", "output")
def _reconcile_ledger(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the ledger against a full recomputation, write the mismatched days, and fail if there are any."""
    ledger.reconcile_sales_ledger(
        _load_warehouse(spark, args), _open_ledger(spark, args)
    ).write.parquet(args.output)
    if mismatch_count := spark.read.parquet(args.output).count():
        raise JobError(
            f"{mismatch_count} daily amounts of the ledger differ from a recount; see {args.output}"
        )


@command("refresh", "warehouse", "store", "incremental", "run_date", "eligibility")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Append the missing trailing quarters to the window store."""
    calendar = Calendar(args.run_date, args.anchor)
    inputs = _load_warehouse(spark, args), _load_public_domains(spark, args)
    refresh.refresh_windows(
        *inputs,
        _open_window_store(spark, args),
        calendar,
        args.min_days,
        ledger=_open_ledger(spark, args),
    )


@command("train", "store", "registry", "run_date", "grid")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Run a full grid search for every company in the store and publish a new version."""
    search.train_company_models(
        _open_window_store(spark, args),
        Registry(spark, args.registry),
        args.run_date,
        _build_search_grid(args),
    )


@command("forecast", "store", "registry", "output", "fallback")
def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Export every company's history and next week's forecast as a new CSV snapshot."""
    stored_windows = _open_window_store(spark, args).read()
    registry = Registry(spark, args.registry)
    fallback = (
        spark.read.schema(schemas.POOLED_MODEL).parquet(args.fallback)
        if args.fallback
        else None
    )
    print(
        forecast.export_weekly_forecast(
            stored_windows, registry, args.output, datetime.now(), fallback
        )
    )


@command(
    "weekly",
    "warehouse",
    "store",
    "incremental",
    "registry",
    "output",
    "run_date",
    "eligibility",
)
def _weekly(spark: SparkSession, args: Namespace) -> None:
    """Refresh the window store, then forecast from it and export a new CSV snapshot."""
    weekly.weekly_run(
        *_build_run_arguments(spark, args), ledger=_open_ledger(spark, args)
    )


@command(
    "cold-start",
    "warehouse",
    "store",
    "incremental",
    "registry",
    "output",
    "run_date",
    "eligibility",
    "grid",
)
def _cold_start(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap from the warehouse: build the store, train and publish models, and export the first forecast."""
    weekly.cold_start(
        *_build_run_arguments(spark, args),
        _build_search_grid(args),
        ledger=_open_ledger(spark, args),
    )


@command("extend-grid", "store", "registry", "grid")
def _extend_grid(spark: SparkSession, args: Namespace) -> None:
    """Add the missing trials for new companies to the current version."""
    versions.extend_trial_grid(
        Registry(spark, args.registry),
        _open_window_store(spark, args).read(),
        _build_search_grid(args),
    )


@command("resume", "store", "registry", "run_date", "only_missing")
def _resume(spark: SparkSession, args: Namespace) -> None:
    """Resume the current version's search from its first unscored trial and publish a new version."""
    registry = Registry(spark, args.registry)
    search.resume_model_search(
        _open_window_store(spark, args),
        registry,
        args.run_date,
        only_missing=args.only_missing,
    )


@command("resume-file", "files", "store", "registry", "run_date")
def _resume_file(spark: SparkSession, args: Namespace) -> None:
    """Resume an interrupted search from its CSV trial table, in file order, and publish the result."""
    search.resume_from_trial_file(
        _open_window_store(spark, args),
        Registry(spark, args.registry),
        args.files,
        args.run_date,
    )


@command("refit", "store", "registry", "run_date")
def _refit(spark: SparkSession, args: Namespace) -> None:
    """Retrain only the current best trials from scratch and save a candidate version."""
    registry = Registry(spark, args.registry)
    best_trials = forecast.get_current_best_trials(registry)
    retraining.refit_winning_models(
        _open_window_store(spark, args).read(), best_trials, registry, args.run_date
    )


@command("warm-start", "store", "registry", "run_date")
def _warm_start(spark: SparkSession, args: Namespace) -> None:
    """Continue training the deployed models from their current weights and save a candidate version."""
    registry = Registry(spark, args.registry)
    deployed_models = forecast.get_deployed_models(registry)
    retraining.warm_start_models(
        _open_window_store(spark, args).read(), deployed_models, registry, args.run_date
    )


@command("halving", "store", "registry", "run_date")
def _halving(spark: SparkSession, args: Namespace) -> None:
    """Run a successive halving search and save a candidate version."""
    retraining.successive_halving_search(
        _open_window_store(spark, args).read(),
        Registry(spark, args.registry),
        args.run_date,
    )


@command("pool", "store", "output")
def _pool(spark: SparkSession, args: Namespace) -> None:
    """Train one pooled network on all companies as a fallback forecast model."""
    retraining.pooled_forecast_model(
        _open_window_store(spark, args).read(), args.output
    )


@command("publish", "registry", "version")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Make a saved version current, to promote a candidate or roll back to an earlier version."""
    registry = Registry(spark, args.registry)
    if not registry.has_trials(args.version):
        raise NoTrialsError(f"model version {args.version} has no trials")
    registry.make_current(args.version)


@command("status", "registry")
def _status(spark: SparkSession, args: Namespace) -> None:
    """Show the history of the version pointer and the progress of every search."""
    registry = Registry(spark, args.registry)
    versions.describe_registry(registry).orderBy("revision", ascending=False).show(
        REPORT_ROWS
    )
    current_version = registry.current_version() if registry.has_pointer() else ""
    search_progress(registry.read_trials(), current_version).show(REPORT_ROWS)


@command("import-windows", "files", "store", "output")
def _import_windows(spark: SparkSession, args: Namespace) -> None:
    """Load raw CSV window files into the store and quarantine the rejected lines."""
    refresh.import_window_files(
        parse_window_files(spark, args.files),
        _open_window_store(spark, args),
        args.output,
    )


@command("compact", "tables", "files", "output")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the window store table and raw CSV window files into a new store with one amount per window."""
    stored_windows = Tables(spark, args.tables).read("window_store")
    compaction.compact_window_store(
        stored_windows, parse_window_files(spark, args.files), args.output
    )


@command("consolidate", "store")
def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Merge the window store's weekly partitions by year and print the superseded directories."""
    for partition in _open_window_store(spark, args).consolidate():
        print(f"{args.store}/{partition.folder}")


@command("import-trials", "files", "registry", "version")
def _import_trials(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV trial table as a new version. Once it is published, the resume command continues from it."""
    versions.import_trial_file(Registry(spark, args.registry), args.files, args.version)


@command("export-trials", "registry", "output")
def _export_trials(spark: SparkSession, args: Namespace) -> None:
    """Write the current version's trial table as CSV."""
    registry = Registry(spark, args.registry)
    write_trial_file(
        registry.read_ordered_trials(forecast.require_trained_version(registry)),
        args.output,
    )


@command("query", "query", "tables", "output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result as Parquet."""
    query = QUERIES[args.name]
    query_kwargs = {}
    for option, parameter in {
        "state": "output",
        "run_date": "run_date",
        "candidate": "candidate",
    }.items():
        if value := getattr(args, option):
            if parameter not in inspect.signature(query).parameters:
                raise JobError(
                    f"{args.name} does not take --{option.replace('_', '-')}"
                )
            query_kwargs[parameter] = value
    query(spark, args.tables, **query_kwargs).write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quartercast", description="Per-company sales analytics and forecasting."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, option_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for group in option_groups:
            for flag, settings in OPTIONS[group].items():
                subparser.add_argument(flag, **settings)
        subparser.set_defaults(handler=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = create_session(f"quartercast {args.command}")
    try:
        with temporary_tables(spark):
            args.handler(spark, args)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
