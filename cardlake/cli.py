"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame

from cardlake.session import build_session
from cardlake.sources.scratch import temporary_steps
from cardlake.sources.tables import store

AREAS = (
    "plans",
    "analytics",
    "integration",
    "rules",
    "quality",
    "deliveries",
    "warehouse",
    "streaming",
    "models",
)
PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
CLOCK_DEFAULTS = {"as_of": date.today, "loaded_at": datetime.now}

Job = Callable[..., DataFrame]


def discover_jobs(area: str) -> dict[str, Job]:
    """Return the public functions defined in an area's ``jobs`` module, keyed by name."""
    module = import_module(f"cardlake.{area}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(areas: Sequence[str] = AREAS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job in the given areas."""
    parser = argparse.ArgumentParser(
        prog="cardlake", description="Payment-card analytics and data quality on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for area in areas:
        for name, job in discover_jobs(area).items():
            description = inspect.getdoc(job)
            subparser = subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            )
            subparser.set_defaults(job=job)
            for parameter in list(inspect.signature(job).parameters.values())[1:]:
                _add_option(subparser, parameter)
            subparser.add_argument(
                "--save", metavar="PATH", help="store the whole result as a table"
            )
            subparser.add_argument(
                "--show",
                metavar="ROWS",
                type=int,
                default=20,
                help="rows to print (default: 20)",
            )
    return parser


def main(argv: Sequence[str] | None = None, areas: Sequence[str] = AREAS) -> None:
    """Run the selected job and print the first rows of its result."""
    options = vars(build_parser(areas).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardlake").setLevel(logging.INFO)
    spark = build_session(f"cardlake {job.__name__}")
    with temporary_steps(spark, final=True):
        result = job(spark, **options)
        if save_path:
            result = store(result, save_path)
        result.show(num_rows, truncate=60)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": PARSERS.get(arg_type, arg_type)}
    )
    if parameter.default is parameter.empty:
        subparser.add_argument(flag, required=True, **kwargs)
    else:
        default = (
            CLOCK_DEFAULTS[parameter.name]()
            if parameter.name in CLOCK_DEFAULTS
            else parameter.default
        )
        subparser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )
