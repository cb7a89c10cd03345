"""Command-line interface that exposes each job as a subcommand and its parameters as arguments."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight import own_files
from wardlight.catalog import Job, discover_jobs
from wardlight.functions.text import quote
from wardlight.session import build_session
from wardlight.sources.csv_files import write_csv, write_csv_file

_FILE_COMMANDS = (
    own_files.ingest,
    own_files.profile,
    own_files.report,
    own_files.trace,
    own_files.load_typed,
    own_files.building_age,
)

# argparse options by type annotation. Parameters of other types can only be passed from Python.
_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="wardlight",
        description="Profile, clean, link and analyse service requests.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in (*_FILE_COMMANDS, *discover_jobs().values()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        _add_job_arguments(subparser, job)
        result_group = subparser.add_argument_group("the result")
        result_group.add_argument(
            "--sort",
            nargs="+",
            default=[],
            metavar="COLUMN[:desc]",
            help="nulls come last",
        )
        result_group.add_argument(
            "--save",
            metavar="PATH",
            help="as a CSV folder, or one file if it ends in .csv",
        )
        result_group.add_argument(
            "--show", type=int, default=60, metavar="ROWS", help="how much to print"
        )
        subparser.set_defaults(job=job)
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the selected job and save or print its result."""
    job_kwargs = dict(vars(options))
    job, sort_keys, save_path, num_rows = (
        job_kwargs.pop(name) for name in ("job", "sort", "save", "show")
    )
    result_df = job(spark, **job_kwargs)
    sort_columns = [_parse_sort_key(sort_key) for sort_key in sort_keys]
    if sort_columns:
        result_df = result_df.orderBy(sort_columns)
    if not save_path:
        result_df.show(num_rows, truncate=60)
    elif save_path.endswith(".csv"):
        write_csv_file(result_df, save_path, sort_columns)
    else:
        write_csv(result_df, save_path)
    return result_df


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments before starting Spark, then run the selected job."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardlight").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, options)


def _parse_sort_key(sort_key: str) -> Column:
    name = sort_key.removesuffix(":desc")
    return (F.asc_nulls_last if name == sort_key else F.desc_nulls_last)(quote(name))


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        arg_options = _ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation)
        if arg_options is None:
            continue
        if name == "output":
            # Required because scratch space is deleted on exit. profile is exempt: with no columns it writes nothing.
            parser.add_argument(
                "--output", required=job is not own_files.profile, metavar="FOLDER"
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **arg_options,
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(name, **arg_options)
        else:
            parser.add_argument(name, **{**arg_options, "nargs": "*"})
