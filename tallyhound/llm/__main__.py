"""Run a corpus query on a table directory and save the result under the query's name."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhound.llm import queries
from tallyhound.session import build_session
from tallyhound.tables import save_table

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if not name.startswith("_")
    and function.__module__ == queries.__name__
    and inspect.signature(function).return_annotation == "DataFrame"
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = ArgumentParser("tallyhound.llm", description=__doc__)
    parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--tables", required=True, help="a folder of NAME.parquet tables"
    )
    parser.add_argument(
        "--output", required=True, help="the folder in whose subfolder the result goes"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    save_table(QUERIES[args.name](spark, args.tables), args.output, args.name)


if __name__ == "__main__":
    main()
