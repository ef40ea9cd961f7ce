"""Run a job or a named query from the command line."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallypoint.errors import BadInput, InvalidArgument, MissingInput
from tallypoint.jobs.clustering import (
    run_per_file_kcenter,
    run_two_round_kcenter,
    run_global_kcenter,
)
from tallypoint.jobs.ingest import load_points, load_transactions
from tallypoint.jobs.popularity import run_popularity
from tallypoint.plans.catalog import QUERIES
from tallypoint.runtime.session import build_session
from tallypoint.runtime.workspace import new_scratch_path
from tallypoint.sources.tables import write_table
from tallypoint.sources.text import read_lines

ARGUMENTS = {
    "K": {"help": "partitions to parse the log in, at least"},
    "H": {"help": "length of the top list, or 0 for every product in id order"},
    "S": {"help": "a country, or 'all'"},
    "input": {
        "help": "a text file, a folder or pattern of text files, or a Parquet table of lines"
    },
    "k": {"help": "centers"},
    "z": {"help": "outliers"},
    "L": {"help": "shards"},
    "name": {"choices": QUERIES, "metavar": "name", "help": ", ".join(QUERIES)},
    "folder": {"help": "the folder that holds the Parquet tables"},
    "--dimension": {
        "type": int,
        "help": "coordinates per point (default: the most common number)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of quarantining it",
    },
    "--output": {
        "help": "the folder for the results (default: a new one under spark.checkpoint.dir)"
    },
    "--show": {
        "type": int,
        "default": 20,
        "metavar": "ROWS",
        "help": "result rows to print (default: 20)",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, show the first rows of its result and return the exit status."""
    args = _parser().parse_args(argv)
    spark = spark or build_session()
    try:
        args.output = args.output or new_scratch_path(spark, args.command)
        args.run(spark, args).show(args.show, truncate=False)
    except (InvalidArgument, MissingInput, BadInput) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    print(f"Full results: {args.output}")
    return 0


def _run_popularity_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report = run_popularity(
        spark, args.K, args.H, args.S, args.input, args.output, args.strict
    )
    return report.orderBy("position")


def _run_kcenter_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_per_file_kcenter(
        spark, args.input, args.k, args.z, args.output
    ).summary.orderBy("file_name")


def _run_direct_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_global_kcenter(
        spark, args.input, args.k, args.z, args.output, args.dimension, args.strict
    ).summary


def _run_two_round_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_args = (
        args.input,
        args.k,
        args.z,
        args.L,
        args.output,
        args.dimension,
        args.strict,
    )
    return run_two_round_kcenter(spark, *job_args).summary


def _load_transactions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_transactions(
        read_lines(spark, args.input), args.output, args.strict
    ).read("transactions")


def _load_points(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_points(
        read_lines(spark, args.input), args.output, args.dimension, args.strict
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return write_table(QUERIES[args.name](spark, args.folder), args.output)


COMMANDS = {
    "popularity": (
        _run_popularity_command,
        "K H S input --strict",
        "rank products by their distinct buyers",
    ),
    "kcenter": (
        _run_kcenter_command,
        "input k z",
        "solve k-center with outliers for each point file",
    ),
    "direct": (
        _run_direct_command,
        "input k z --dimension --strict",
        "cluster all points together, without coresets",
    ),
    "two-round": (
        _run_two_round_command,
        "input k z L --dimension --strict",
        "cluster all points through coresets",
    ),
    "load-transactions": (
        _load_transactions,
        "input --strict",
        "append new log files to a typed table",
    ),
    "load-points": (
        _load_points,
        "input --dimension --strict",
        "turn point files into a vector table",
    ),
    "query": (_query, "name folder", "run a named query on a folder of tables"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallypoint", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arg_names, description) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        for arg_name in [*arg_names.split(), "--output", "--show"]:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser
