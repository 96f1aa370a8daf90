"""Run any job from the command line: `python -m certloom <job> <data_dir> [options]`.

Options are generated from each job's signature, and help text from its docstring. A dataclass
parameter expands to one option per field.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import datetime
from types import NoneType
from typing import get_args, get_origin

from certloom.catalog import JOBS
from certloom.session import build_session

PREVIEW_ROWS = 10


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = ()) -> None:
    """Run a job, then write its result to Parquet or preview the first rows."""
    args = build_parser(jobs).parse_args(argv)
    spark = build_session(f"certloom {args.job.__name__}", dict(args.conf))
    result_df = _call_with_args(args.job, {**vars(args), "spark": spark})
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(PREVIEW_ROWS, truncate=40)


def build_parser(jobs: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the jobs in the catalog."""
    parser = argparse.ArgumentParser("certloom", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs or JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if is_dataclass(parameter.annotation):
                subparser.epilog = inspect.getdoc(parameter.annotation)
                for field in inspect.signature(
                    parameter.annotation
                ).parameters.values():
                    _add_option(subparser, field)
            else:
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--result", help="write the returned rows to this new Parquet folder"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            help="a Spark setting, as key=value",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option_type = next(
        (arg for arg in get_args(parameter.annotation) if arg is not NoneType),
        parameter.annotation,
    )
    if parameter.name == "output_dir":
        kwargs = {
            "required": True,
            "help": "the folder for the files and tables that the job keeps",
        }
    elif parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if option_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = (
            datetime.fromisoformat if option_type is datetime else option_type
        )
    if get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _call_with_args(function: Callable, values: Mapping[str, object]):
    """Call `function` with arguments looked up by name in `values`, building dataclass parameters recursively."""
    kwargs = {
        name: (
            _call_with_args(parameter.annotation, values)
            if is_dataclass(parameter.annotation)
            else values[name]
        )
        for name, parameter in inspect.signature(function).parameters.items()
    }
    return function(**kwargs)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not key=value")
    return key, value
