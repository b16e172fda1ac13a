"""Command-line interface: ``python -m chartroom <job> --input FOLDER --output FOLDER [options]``."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from chartroom.jobs import JOBS
from chartroom.scaling.scratch import temporary_scratch
from chartroom.session import build_session
from chartroom.sources.workspace import Workspace


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job, optionally export or show its report, and clean up its scratch data."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chartroom").setLevel(logging.INFO)
    spark = build_session(f"chartroom {args.job}", args.master, dict(args.conf))
    with temporary_scratch(spark):
        report_df = _run(spark, jobs[args.job], args)
        if args.json:
            report_df.write.json(args.json)
        if args.parquet:
            report_df.write.parquet(args.parquet)
        if args.show:
            report_df.show(args.show, truncate=False)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only job parameter."""
    parser = argparse.ArgumentParser(
        prog="chartroom", description="Spark jobs for chart catalogs and releases."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    common = _build_common_parser()
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        for param in _get_keyword_only_params(job):
            subparser.add_argument(
                "--" + param.name.replace("_", "-"), **_get_argparse_kwargs(param)
            )
    return parser


def _run(spark: SparkSession, job: Callable, given: argparse.Namespace) -> DataFrame:
    """Run a job and return its report. If the job writes no tables itself, publish the report under the job name."""
    options = {
        param.name: getattr(given, param.name)
        for param in _get_keyword_only_params(job)
    }
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, given.input, given.output, **options)
    with Workspace(spark, given.input, given.output) as workspace:
        workspace.write(**{given.job: job(spark, given.input, **options)})
    return workspace.read(given.job)


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="where the tables to read are"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where to publish tables"
    )
    parser.add_argument(
        "--json",
        metavar="FOLDER",
        help="also write the report to this new folder as JSON lines",
    )
    parser.add_argument(
        "--parquet",
        metavar="FOLDER",
        help="also write the report to this new folder as Parquet",
    )
    parser.add_argument(
        "--show", type=int, metavar="ROWS", help="print this many rows of the report"
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _get_keyword_only_params(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _get_argparse_kwargs(param: inspect.Parameter) -> dict:
    """Derive ``add_argument`` keyword arguments from a parameter's annotation and default."""
    if param.default is param.empty:
        return {"required": True}
    origin = typing.get_origin(param.annotation)
    type_args = typing.get_args(param.annotation)
    if param.annotation is bool:
        kwargs = {"action": "store_true"}
    elif origin is Sequence:
        kwargs = {"nargs": "*", "help": "any number of texts (default: %(default)s)"}
    elif origin is Mapping:
        kwargs = {"type": json.loads, "help": "a JSON object"}
    else:
        kwargs = {
            "type": type_args[0] if type_args else param.annotation,
            "help": "default: %(default)r",
        }
    return {"default": param.default, **kwargs}
