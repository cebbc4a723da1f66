"""Command-line interface. Each subcommand is a function in ``commands`` whose parameters become its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from linkledger import commands
from linkledger.functions.times import utc_now
from linkledger.operators.tenants import InvalidTenantListError
from linkledger.plans.daily import WriteMode
from linkledger.plans.loading import LoadedDataset
from linkledger.queries.catalogue import QUERIES
from linkledger.session import build_session
from linkledger.sources.dataset import Dataset
from linkledger.sources.warehouse import Warehouse

COMMANDS = (
    commands.daily,
    commands.report,
    commands.trailing,
    commands.backfill,
    commands.refresh,
    commands.export,
    commands.database,
    commands.serve,
    commands.stream,
    commands.load_dumps,
    commands.capture_changes,
    commands.merge_changes,
    commands.erase,
    commands.import_reports,
    commands.compact_reports,
    commands.migrate_reports,
    commands.compact,
    commands.unused,
    commands.train,
    commands.query,
    commands.show,
)

# Commands that can read views and participants from the warehouse instead of the dataset.
_LOADED_TABLE_COMMANDS = (
    commands.daily,
    commands.report,
    commands.trailing,
    commands.backfill,
    commands.train,
)


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed if parsed.tzinfo is None else parsed.astimezone(UTC).replace(tzinfo=None)
    )


_OPTIONS = {
    "data": {"help": "folder of the source tables"},
    "warehouse": {"help": "folder of the tables that jobs write"},
    "day": {"type": date.fromisoformat, "help": "report day, as YYYY-MM-DD"},
    "trailing": {
        "action": "store_true",
        "help": "report on the 24 hours before the run instead of a day",
    },
    "unchecked": {
        "action": "store_true",
        "help": "serve all online tenants, whatever tables and columns they have",
    },
    "previous": {"help": "dataset folder with the earlier copy of the participants"},
    "run_time": {
        "type": _utc_time,
        "help": "time of the run in UTC; by default the present",
    },
    "tenant_list": {
        "help": "JSON file with an array of tenant names; an empty one finds them by name"
    },
    "mode": {
        "type": WriteMode,
        "choices": list(WriteMode),
        "help": "what becomes of stored rows",
    },
    "first": {"type": date.fromisoformat, "help": "first day to build"},
    "last": {"type": date.fromisoformat, "help": "last day to build"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "models learn from before this day and score the rest",
    },
    "output": {"help": "new folder to write the result to"},
    "dumps": {"help": "folder with view/tenant=NAME/ and participant/tenant=NAME/"},
    "crlf": {"action": "store_true", "help": "records end in CR LF"},
    "views": {"help": "folder in which Parquet files of page views arrive"},
    "messages": {"help": "folder in which Parquet files of raw view messages arrive"},
    "changes": {"help": "folder in which Parquet files of participant changes arrive"},
    "drain": {
        "action": "store_true",
        "help": "stop when the input is used up, instead of running every minute",
    },
    "job": {"choices": list(commands.STREAM_JOBS), "help": "the streaming job"},
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": f"one of {', '.join(QUERIES)}",
    },
    "connections": {
        "type": int,
        "help": "parallel connections for each table that is read or written",
    },
    "tenants_at_once": {
        "type": int,
        "help": "how many tenants' databases are worked on at the same time",
    },
    "keep_versions": {
        "type": int,
        "help": "how many of the latest versions must stay readable",
    },
    "table": {"help": "name of a table in the warehouse"},
}


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    for name, parameter in inspect.signature(command).parameters.items():
        if name != "spark":
            default = utc_now() if name == "run_time" else parameter.default
            required_or_default = (
                {"required": True}
                if default is parameter.empty
                else {"default": default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", **required_or_default, **_OPTIONS[name]
            )
    if command in _LOADED_TABLE_COMMANDS:
        parser.add_argument(
            "--loaded",
            action="store_true",
            help="use the warehouse's views and participants",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="linkledger", description="Campaign and link reporting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 if any tenant could not be processed."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("linkledger").setLevel(logging.INFO)

    spark = build_session(f"linkledger {command.__name__}")
    for name, source_cls in (("data", Dataset), ("warehouse", Warehouse)):
        if name in arguments:
            arguments[name] = source_cls(spark, arguments[name])
    if arguments.pop("loaded", False):
        arguments["data"] = LoadedDataset(
            spark, arguments["data"].folder, arguments["warehouse"]
        )
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = spark
    try:
        return command(**arguments) or 0
    except (commands.UsageError, InvalidTenantListError, FileNotFoundError) as error:
        parser.error(str(error))
