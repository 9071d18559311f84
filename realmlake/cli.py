"""Run a job from the command line: ``realmlake JOB TABLES [--output FOLDER] [options]``."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import datetime
from types import UnionType
from typing import get_args

from realmlake.registry import get_all_jobs
from realmlake.session import build_session


def _get_arg_converter(annotation: object) -> Callable[[str], object]:
    """Return the converter for a type: strings pass through, datetimes parse as ISO 8601 and all others as JSON."""
    accepted_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else (annotation,)
    )
    if str in accepted_types:
        return str
    if datetime in accepted_types:
        return datetime.fromisoformat
    if is_dataclass(annotation):
        return lambda text: annotation(**json.loads(text))
    return json.loads


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="realmlake", description="Run a Spark job over a folder of tables."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default, the one that spark-submit sets"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="a new Parquet folder for the whole result"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("tables", help="the folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=_get_arg_converter(parameter.annotation),
                default=argparse.SUPPRESS,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, rows_to_show, save_path = (
        options.pop(name) for name in ("job", "master", "show", "save")
    )
    spark = build_session(master)
    result = job(spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    if rows_to_show:
        result.show(rows_to_show, truncate=40)
