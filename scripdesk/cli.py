"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scripdesk.plans import (
    calls,
    dashboard,
    learning,
    ledgers,
    mail,
    reconciliation,
    registers,
    schedule,
    scorecards,
    transfers,
    visits,
    workbooks,
)
from scripdesk.scratch import materialize, scratch_scope
from scripdesk.session import build_session
from scripdesk.sources.database import Database
from scripdesk.sources.file_drops import read_workbook_files
from scripdesk.sources.schemas import SCHEMAS
from scripdesk.sources.store import Store
from scripdesk.sources.tables import Inputs, read_csv_table
from scripdesk.streaming import calls as call_streams
from scripdesk.streaming import intake as intake_streams
from scripdesk.streaming import payments as payment_streams
from scripdesk.streaming import visits as visit_streams

JOB_MODULES = (
    schedule,
    reconciliation,
    registers,
    ledgers,
    workbooks,
    scorecards,
    dashboard,
    visits,
    calls,
    mail,
    learning,
    transfers,
    payment_streams,
    intake_streams,
    visit_streams,
    call_streams,
)

TABLE_HELP = (
    "take one input table from elsewhere: parquet:PATH, csv:PATH, json:PATH, catalog:TABLE, xlsx:FOLDER, "
    "published:OUTPUT of an earlier job, or database:TABLE[:SPLIT_COLUMN] together with --database"
)


def discover_jobs() -> dict[str, Callable]:
    """Return all runnable jobs (the public functions of the job modules), keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Unless the job publishes its own result, publish it to ``--output`` if set, or display it."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scripdesk").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    spark = build_session()
    with scratch_scope(spark):
        _run_job(spark, discover_jobs()[options["job"]], options)


def _run_job(spark: SparkSession, job: Callable, options: dict) -> None:
    parameters = inspect.signature(job).parameters
    if "source" in parameters:
        tables = dict(
            _read_input_table(spark, input_spec, options["database"])
            for input_spec in options["input"]
        )
        options["source"] = Inputs(options["source"], tables)
    result = job(
        spark, **{name: value for name, value in options.items() if name in parameters}
    )

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and options["output"] is None:
        result.show()
    elif result is not None and "output" not in parameters:
        with Store(spark, options["output"]).release() as release:
            release.replace(options["job"], result)


def _build_parser() -> argparse.ArgumentParser:
    epilog = "@FILE reads further arguments from a file, one per line, which keeps logins off the command line."
    parser = argparse.ArgumentParser(
        prog="scripdesk", fromfile_prefix_chars="@", epilog=epilog
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        hints = typing.get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "source"):
                _add_option(subparser, parameter, hints[parameter.name])
        if "source" in hints:
            subparser.add_argument(
                "--source",
                help="the folder that holds each input table as NAME.parquet",
            )
            subparser.add_argument(
                "--input",
                action="append",
                default=[],
                metavar="NAME=KIND:WHERE",
                help=TABLE_HELP,
            )
            if "database" not in hints:
                subparser.add_argument(
                    "--database",
                    type=_get_type_converter(Database),
                    help=_get_option_help(Database),
                )
        if "output" not in hints and hints["return"] is DataFrame:
            subparser.add_argument(
                "--output", help="the folder to publish the result in"
            )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, kind: type
) -> None:
    if isinstance(kind, UnionType):
        kind = typing.get_args(kind)[0]
    is_list = typing.get_origin(kind) is Sequence
    required = parameter.default is parameter.empty
    default = None if required else parameter.default
    if parameter.name == "as_of" and not required:
        default = datetime.now().replace(microsecond=0)
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=str if is_list else _get_type_converter(kind, default),
        nargs="+" if is_list else None,
        required=required,
        default=default,
        help=_get_option_help(kind)
        or (None if default is None else "default: %(default)s"),
    )


def _get_type_converter(kind: type, default: object = None) -> Callable[[str], object]:
    def parse_config(text: str) -> object:
        try:
            return (
                dataclasses.replace(default, **json.loads(text))
                if default
                else kind(**json.loads(text))
            )
        except (TypeError, ValueError) as error:
            # The default argparse error echoes the argument, which may contain credentials.
            raise argparse.ArgumentTypeError(str(error)) from None

    if dataclasses.is_dataclass(kind):
        return parse_config
    return kind.fromisoformat if kind in (date, datetime) else kind


def _get_option_help(kind: type) -> str | None:
    if dataclasses.is_dataclass(kind):
        return "a JSON object that sets " + ", ".join(
            field.name for field in dataclasses.fields(kind)
        )
    return None


def _read_input_table(
    spark: SparkSession, text: str, database: Database | None
) -> tuple[str, DataFrame]:
    name, _, source_spec = text.partition("=")
    kind, _, location = source_spec.partition(":")
    readers = {
        "parquet": lambda: spark.read.parquet(location),
        "csv": lambda: read_csv_table(spark, location),
        "json": lambda: spark.read.json(location, SCHEMAS[name]),
        "catalog": lambda: spark.table(location),
        "published": lambda: Store(spark, location).read(name),
        "xlsx": lambda: read_workbook_files(spark, location),
    }
    if database:
        readers["database"] = lambda: materialize(
            database.read_table(spark, *location.split(":")), name
        )
    if name not in SCHEMAS or kind not in readers:
        raise SystemExit(
            f"Cannot read --input {text}. Tables: {', '.join(SCHEMAS)}. Kinds: {', '.join(readers)}."
        )
    return name, readers[kind]()
