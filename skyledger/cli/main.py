"""Command-line argument parsing and command dispatch.

A command's options are derived from its function signature and defined once in ``OPTIONS``. Parameters without a
default are required. ``spark`` and ``target`` are injected with the session and the target selected by the options.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.cli.commands import COMMANDS, MOUNTABLE_TABLES
from skyledger.cli.reports import REPORTS
from skyledger.operators.reuse import releasing_intermediates
from skyledger.plans.models import MODELS
from skyledger.session import build_session
from skyledger.sources.database import LOAD_MODES
from skyledger.warehouse.layout import PERIODS_PER_DECADE, PartitionLayout
from skyledger.warehouse.target import TableNotFoundError, Target


def _parse_timestamp(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.timezone.utc)


OPTIONS: dict[str, dict] = {
    "bounds": {
        "type": float,
        "nargs": 2,
        "metavar": ("MIN", "MAX"),
        "help": "plausible temperatures in °C",
    },
    "connections": {"type": int, "help": "requests to send at a time"},
    "data": {"help": "folder of input tables, each as <name>.parquet"},
    "day": {"type": dt.date.fromisoformat, "help": "UTC day to report on"},
    "end": {"type": dt.date.fromisoformat, "help": "last UTC day, inclusive"},
    "extras_landing": {"help": "folder in which cloud, wind and pressure files land"},
    "files": {"help": "file, folder or pattern to read"},
    "grain": {
        "choices": list(PERIODS_PER_DECADE),
        "help": "period that a partition holds",
    },
    "incremental": {
        "action": "store_true",
        "help": "update the models instead of rebuilding them",
    },
    "ingested_at": {
        "type": _parse_timestamp,
        "help": "when the values were fetched; by default they lose to any other load",
    },
    "lag_days": {"type": int, "help": "days from the day to load to the run date"},
    "landing": {"help": "folder in which Parquet files land"},
    "location_id": {"type": int, "help": "location that the rows describe"},
    "look_back_days": {
        "type": int,
        "help": "days up to the due one to request if they never were",
    },
    "mode": {
        "choices": list(LOAD_MODES),
        "help": "what happens to the rows that the table has",
    },
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "out": {"help": "folder to write to"},
    "prod": {"help": "name of the target to compare with"},
    "run_date": {
        "type": dt.date.fromisoformat,
        "help": "day of the run; today in UTC by default",
    },
    "select": {
        "nargs": "+",
        "choices": MODELS,
        "help": "models to build; all by default",
    },
    "since": {
        "type": _parse_timestamp,
        "help": "also take rows ingested from this instant on",
    },
    "start": {"type": dt.date.fromisoformat, "help": "first UTC day"},
    "table": {"help": "table name"},
    "tables": {
        "nargs": "+",
        "choices": list(MOUNTABLE_TABLES),
        "metavar": "TABLE",
        "help": "any of %(choices)s",
    },
    "timezone": {"help": "IANA name of the answers' time zone"},
    "url": {"help": "address of the archive service, or JDBC address of the database"},
    "variables": {
        "nargs": "+",
        "help": "hourly variables to request; the seven measures by default",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Hourly weather observations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for key, parameter in inspect.signature(handler).parameters.items():
            if key == "target":
                subparser.add_argument(
                    "--root", required=True, help="folder that holds the targets"
                )
                subparser.add_argument(
                    "--target", default="dev", help="name of the target; dev by default"
                )
                subparser.add_argument(
                    "--size-gb",
                    type=float,
                    help="expected size of the raw table, for its layout",
                )
            elif key in OPTIONS:
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    "--" + key.replace("_", "-"), **OPTIONS[key], **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Job failures raise an exception, so the process exits with a non-zero status."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    args["spark"] = spark = SparkSession.getActiveSession() or build_session()
    if "target" in args:
        layout = (
            PartitionLayout.for_size(int(args["size_gb"] * 2**30))
            if args["size_gb"]
            else None
        )
        args["target"] = Target(spark, args["root"], args["target"], layout)
    handler = COMMANDS[args["command"]]
    try:
        with releasing_intermediates():
            _print_result(
                handler(
                    **{key: args[key] for key in inspect.signature(handler).parameters}
                )
            )
    except TableNotFoundError as exc:
        raise SystemExit(f"{exc}; load, build or mount it first") from exc


def _print_result(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(result)
