"""Build a subcommand from each job's signature and run the selected one.

Required parameters become positional arguments and parameters with defaults become options. A
DataFrame is passed as a path, a ``StreamRun`` as output and progress directories, and a config
dataclass as JSON.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from types import NoneType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from ratingyard.cli import arguments
from ratingyard.cli.jobs import JOBS, get_standard_queries
from ratingyard.session import build_session
from ratingyard.sources.stored import write_table
from ratingyard.sources.tables import SCHEMAS, stream_parquet
from ratingyard.sources.text_files import read_lines
from ratingyard.streaming.run import StreamRun

# Maps each parameter that a streaming job reads as a stream to the table that defines its schema.
STREAM_INPUT_TABLES = {
    "reviews": "reviews",
    "votes": "review_votes",
    "events": "events",
    "changes": "cell_changes",
}
_INPUT_HELP = {
    "lines": "folder of text files",
    "messages": "Parquet path, or a topic NAME@PLACE",
}


def build_parser() -> ArgumentParser:
    """Build the argument parser for all review commands."""
    return build_jobs_parser(
        "ratingyard", "Spark jobs for product reviews.", JOBS, lists_queries=True
    )


def build_jobs_parser(
    program: str, summary: str, jobs: Sequence[Callable], lists_queries: bool = False
) -> ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = ArgumentParser(program, description=summary)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    if lists_queries:
        subparsers.add_parser("list", help="List the queries.").set_defaults(job=None)
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.split("\n")[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_parameter(subparser, parameter)
        if _get_streaming_inputs(job):
            subparser.add_argument(
                "--batch-bytes", type=int, help="most input bytes in one batch"
            )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result as new Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def _get_parameter_type(parameter: inspect.Parameter) -> Any:
    """Return the parameter's annotated type, unwrapping ``Optional``."""
    type_args = get_args(parameter.annotation)
    return type_args[0] if NoneType in type_args else parameter.annotation


def _add_parameter(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = _get_parameter_type(parameter)
    option = f"--{parameter.name.replace('_', '-')}"
    if param_type is StreamRun:
        parser.add_argument("output_dir", help="folder for the job's tables")
        parser.add_argument("progress_dir", help="folder from which the job resumes")
        parser.add_argument(
            "--every", help="keep running, with a batch every '1 minute' or so"
        )
    elif param_type is DataFrame:
        name = parameter.name if parameter.default is parameter.empty else option
        parser.add_argument(name, help=_INPUT_HELP.get(parameter.name, "Parquet path"))
    elif param_type is bool:
        parser.add_argument(option, action="store_true")
    elif param_type is not SparkSession:
        converter = arguments.ARGUMENT_PARSERS.get(
            param_type,
            arguments.fields(param_type) if is_dataclass(param_type) else param_type,
        )
        help_text = (
            param_type.__name__ if converter is param_type else converter.__doc__
        )
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=converter, help=help_text)
        else:
            help_text += " (default: %(default)s)"
            parser.add_argument(
                option, type=converter, default=parameter.default, help=help_text
            )


def _get_streaming_inputs(job: Callable) -> set[str]:
    parameters = inspect.signature(job).parameters
    return (
        parameters.keys() & STREAM_INPUT_TABLES.keys() if "run" in parameters else set()
    )


def _resolve_argument(
    spark: SparkSession, args: Namespace, parameter: inspect.Parameter
) -> Any:
    name = parameter.name
    param_type = _get_parameter_type(parameter)
    if param_type is SparkSession:
        return spark
    if param_type is StreamRun:
        return StreamRun(spark, args.output_dir, args.progress_dir, args.every)
    value = getattr(args, name)
    if param_type is not DataFrame or value is None:
        return value
    if name in _get_streaming_inputs(args.job):
        return stream_parquet(
            spark, value, SCHEMAS[STREAM_INPUT_TABLES[name]], args.batch_bytes
        )
    if name == "lines":
        return read_lines(spark, value)
    if name == "messages" and arguments.TOPIC_PATTERN.fullmatch(value):
        return arguments.topic(value).read(spark)
    return spark.read.parquet(value)


def run_command(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command and save or print its result (the first element, for a tuple)."""
    parameters = inspect.signature(args.job).parameters.values()
    result = args.job(
        *(_resolve_argument(spark, args, parameter) for parameter in parameters)
    )
    if isinstance(result, tuple):
        result = result[0]
    if result is not None and args.save:
        result = write_table(result, args.save)
    if result is not None and args.show:
        result.show(args.show, truncate=60)


def run_in_new_session(args: Namespace) -> None:
    """Run a parsed command in a session that spark-submit may have configured."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ratingyard").setLevel(logging.INFO)
    with build_session() as spark:
        run_command(spark, args)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.job is None:
        for name, job in get_standard_queries().items():
            print(f"{name:33} {inspect.getdoc(job).splitlines()[0].replace('``', '')}")
        return
    run_in_new_session(args)
