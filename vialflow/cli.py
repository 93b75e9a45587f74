"""Command-line interface. Each job's arguments and options come from its function signature."""

import argparse
import inspect
import json
import logging
import textwrap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date
from pathlib import Path

from vialflow.catalogue import JOB_GROUPS
from vialflow.runtime import build_session
from vialflow.sources.database import Database

JobGroups = Mapping[str, Sequence[Callable]]


def iso_date(text: str) -> date:
    """Parse an ISO date such as ``2021-05-10``. This function's name appears in argparse errors."""
    return date.fromisoformat(text)


def database_file(path: str) -> Database:
    """Load connection details from a JSON file, to keep passwords out of the process list."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


_DATABASE_ARG_OPTIONS = {
    "type": database_file,
    "help": "a JSON file with url, options and connections",
}

# argparse options by type annotation. Unlisted types are parsed as strings.
_ARG_OPTIONS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": iso_date, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, object] | None: {"type": json.loads, "metavar": "JSON"},
    Database: _DATABASE_ARG_OPTIONS,
    Database | None: _DATABASE_ARG_OPTIONS,
}


def main(argv: Sequence[str] | None = None, subjects: JobGroups = JOB_GROUPS) -> None:
    """Run the job named on the command line, then show its result or save it as Parquet."""
    args = build_parser(subjects).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    job = _index_jobs_by_name(subjects)[args.job]
    result_df = job(build_session(), **_build_kwargs(job, args))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)


def build_parser(subjects: JobGroups = JOB_GROUPS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job catalogue by default."""
    formatter = argparse.RawDescriptionHelpFormatter
    lines = (
        f"{group_name}: {', '.join(job.__name__ for job in jobs)}"
        for group_name, jobs in subjects.items()
    )
    epilog = "\n".join(textwrap.fill(line, subsequent_indent="  ") for line in lines)
    parser = argparse.ArgumentParser(
        "vialflow", epilog=epilog, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in _index_jobs_by_name(subjects).items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), formatter_class=formatter
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
    return parser


def _index_jobs_by_name(subjects: JobGroups) -> dict[str, Callable]:
    return {job.__name__: job for jobs in subjects.values() for job in jobs}


def _get_cli_parameters(func: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(func).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "spark"]


def _add_parameters(parser: argparse.ArgumentParser, func: Callable) -> None:
    for parameter in _get_cli_parameters(func):
        type_options = _ARG_OPTIONS_BY_TYPE.get(parameter.annotation, {})
        if is_dataclass(parameter.default):
            _add_parameters(parser, type(parameter.default))
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **type_options)
        else:
            arg_options = {
                "default": parameter.default,
                "help": "default: %(default)s",
                **type_options,
            }
            parser.add_argument(f"--{parameter.name.replace('_', '-')}", **arg_options)


def _build_kwargs(func: Callable, args: argparse.Namespace) -> dict[str, object]:
    kwargs = {}
    for parameter in _get_cli_parameters(func):
        if is_dataclass(parameter.default):
            options_cls = type(parameter.default)
            kwargs[parameter.name] = options_cls(**_build_kwargs(options_cls, args))
        else:
            kwargs[parameter.name] = getattr(args, parameter.name)
    return kwargs
