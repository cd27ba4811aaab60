"""Run a predefined corpus query and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from quartercast.llm import queries
from quartercast.session import create_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quartercast.llm", description=__doc__)
    parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument("--tables", required=True, help="a folder of Parquet tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.name](
        create_session(f"quartercast {args.name}"), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
