"""Command-line interface. Run ``python -m roadmetrics``, or pass ``__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from roadmetrics.commands import FEED_JOBS, STEPS
from roadmetrics.registry import discover_queries
from roadmetrics.session import build_session
from roadmetrics.warehouse.catalog import Warehouse
from roadmetrics.warehouse.marts import ALL_MARTS

MAX_DISPLAY_CHARS = 60

# argparse options for each step parameter, keyed by parameter name.
ARGUMENTS = {
    "responses": {"help": "Parquet files of landed service responses"},
    "readings": {"help": "Parquet files of raw readings"},
    "refetched": {"help": "Parquet files of refetched readings"},
    "feed": {"help": "Parquet files of feed messages"},
    "landing": {"help": "folder of raw CSV files"},
    "output": {"help": "folder under which each result gets a folder of its own"},
    "table": {"help": "name of a stored table, such as mart_index_daily"},
    "day": {"help": "local day as yyyy-MM-dd"},
    "first_day": {"help": "first local day that a reading may lie on, as yyyy-MM-dd"},
    "last_day": {"help": "last local day that a reading may lie on, as yyyy-MM-dd"},
    "zone": {
        "help": "time zone such as Europe/Paris, kept for later loads; by default the warehouse's, or UTC+8"
    },
    "statement": {
        "help": "Spark SQL, such as 'SELECT dt, count(*) FROM detail GROUP BY dt'"
    },
    "mart": {"choices": list(ALL_MARTS)},
    "job": {"choices": list(FEED_JOBS)},
    "every": {
        "help": "keep running at this interval, such as '5 minutes'; by default stop once input runs out"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roadmetrics").setLevel(logging.INFO)
    results = _run_query(args) if args.command == "query" else _run_step(args)
    for title, df in results.items():
        print(title)
        df.show(args.rows, truncate=MAX_DISPLAY_CHARS)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with ``list``, ``query`` and one subcommand per warehouse step."""
    parser = argparse.ArgumentParser(
        prog="roadmetrics", description="Warehouse and analyse road-sensor readings."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or this machine",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=200,
        help="rows to show of each result (%(default)s)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready queries.")

    query_parser = subparsers.add_parser(
        "query", help="Run a ready query over a data folder."
    )
    query_parser.add_argument(
        "name",
        choices=list(discover_queries()),
        metavar="name",
        help="a name that `list` shows",
    )
    query_parser.add_argument(
        "data_dir", help="folder that holds the input tables as <table>.parquet"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; by default show its first rows",
    )

    for step in STEPS:
        step_parser = subparsers.add_parser(
            step.__name__.replace("_", "-"),
            help=_summary(step),
            description=_summary(step),
        )
        step_parser.set_defaults(step=step)
        step_parser.add_argument(
            "--warehouse",
            required=True,
            help="folder that holds the warehouse's tables",
        )
        step_parser.add_argument(
            "--database",
            default="traffic",
            help="database to register them in (%(default)s)",
        )
        for parameter in _parameters(step):
            prefix = "" if parameter.default is parameter.empty else "--"
            step_parser.add_argument(
                prefix + parameter.name, **ARGUMENTS[parameter.name]
            )
    return parser


def _run_query(args: argparse.Namespace) -> dict[str, DataFrame]:
    # A query's scratch tables last only as long as the application, so keep them out of the metastore.
    spark = build_session(args.master, {"spark.sql.catalogImplementation": "in-memory"})
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if not args.output:
        return {args.name: result_df}
    result_df.write.parquet(args.output)
    return {}


def _run_step(args: argparse.Namespace) -> dict[str, DataFrame]:
    warehouse = Warehouse(build_session(args.master), args.database, args.warehouse)
    result = args.step(
        warehouse,
        *(getattr(args, parameter.name) for parameter in _parameters(args.step)),
    )
    return {args.command: result} if isinstance(result, DataFrame) else result or {}


def _parameters(step: Callable) -> list[inspect.Parameter]:
    """Return a step's parameters, excluding the leading ``warehouse``."""
    return list(inspect.signature(step).parameters.values())[1:]


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
