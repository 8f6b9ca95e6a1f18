"""Command-line interface: ``python -m reelcare JOB DATA_DIR [options]``. Options are derived from job parameters."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date, datetime
from types import NoneType
from typing import get_args

from pyspark.errors import AnalysisException

from reelcare.catalog import JOB_MODULES, Job, jobs
from reelcare.plans.scratch import scratch_scope
from reelcare.session import build_session
from reelcare.sources import files
from reelcare.sources.formats import TABLE_FORMATS, write_files
from reelcare.sources.store import Store

_ARG_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
PREVIEW_ROWS = 20


def build_parser(modules: Sequence[str] = JOB_MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job in ``modules``."""
    parser = argparse.ArgumentParser(
        prog="reelcare",
        description="Run a job on the tables or files in a data folder.",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder with the input, or the output of another job"
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--save-to",
            help="a new folder for the job's result; without it the first rows are shown",
        )
        subparser.add_argument(
            "--format",
            choices=TABLE_FORMATS,
            default="parquet",
            help="the format for --save-to",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = JOB_MODULES
) -> int:
    """Run the job specified by the arguments and return the exit status."""
    options = vars(build_parser(modules).parse_args(argv))
    job, save_to, file_format = (
        options.pop(name) for name in ("job", "save_to", "format")
    )
    list_superseded = options.pop("list_superseded", False)
    spark = build_session()
    try:
        files.require_folder(spark, options["data_dir"].partition("#")[0])
        with scratch_scope(spark):
            result = job(spark, **options)
            if save_to is None:
                result.show(PREVIEW_ROWS, truncate=False)
            else:
                write_files(result, save_to, file_format)
        for folder in (
            Store(spark, options["output"]).superseded() if list_superseded else ()
        ):
            print(f"superseded: {folder}")
    except (OSError, ValueError, AnalysisException) as error:
        print(f"reelcare: {error}", file=sys.stderr)
        return 2
    return 0


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    _, _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        (arg_type,) = set(get_args(parameter.annotation) or [parameter.annotation]) - {
            NoneType
        }
        if parameter.name == "output":
            subparser.add_argument(
                flag,
                required=True,
                help="the store in which the job publishes its tables",
            )
            subparser.add_argument(
                "--list-superseded",
                action="store_true",
                help="name the folders no longer in use",
            )
        elif arg_type is bool:
            subparser.add_argument(flag, action="store_true")
        else:
            converter = _ARG_PARSERS.get(arg_type, arg_type)
            subparser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
