"""Command-line interface: list the built-in queries, or run one on a data directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from aquifold.functions.parsing import INTEGER_PARSERS
from aquifold.queries import (
    allocation,
    classification,
    clustering,
    evaluation,
    ingest,
    networks,
    preparation,
    rules,
    streams,
)
from aquifold.session import build_session
from aquifold.sources.outputs import Outputs

_AREAS = (
    ingest,
    preparation,
    rules,
    clustering,
    classification,
    evaluation,
    allocation,
    networks,
    streams,
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in _AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aquifold", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name each query and say what it is for")
    run_parser = subparsers.add_parser(
        "run", help="run one query and show its first rows"
    )
    run_parser.add_argument("query", choices=get_query_registry(), metavar="QUERY")
    run_parser.add_argument("data_dir", help="the folder with the input tables")
    run_parser.add_argument(
        "--output",
        help="the folder for the result and for whatever else the query stores",
    )
    run_parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; by default the one that spark-submit names",
    )
    run_parser.add_argument(
        "--reading",
        choices=INTEGER_PARSERS,
        help="how water_analysis_run reads the per-capita text",
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    queries = get_query_registry()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in queries.items():
            print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")
        return

    query, query_kwargs = queries[args.query], {}
    query_params = inspect.signature(query).parameters
    if "output_dir" in query_params:
        query_kwargs["output_dir"] = args.output
    if args.reading:
        if "reading" not in query_params:
            parser.error(f"{args.query} has no choice of reading")
        query_kwargs["reading"] = args.reading

    spark = build_session(args.master)
    result_df = query(spark, args.data_dir, **query_kwargs)
    if args.output:
        result_df = (
            Outputs.at(spark, args.output)
            .folder("results")
            .write(args.query, result_df)
        )
    result_df.show(args.rows, truncate=40)
