"""Command-line interface: one subcommand per job, with options derived from its parameters."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from crosstally.catalog import Job, get_all_jobs
from crosstally.plans.quality.suite import QualityError
from crosstally.plans.running import log
from crosstally.scratch import temporary_snapshots
from crosstally.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_HELP = {
    "data_dir": "folder with the input tables",
    "warehouse_dir": "folder for the tables that the job stores",
    "exports_dir": "folder with CSV exports, read instead of the landed table of lines",
    "files_per_batch": "most files to take in one batch",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job. Return exit code 1 if a strict run fails its data quality checks."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"crosstally {job.__name__}")
    with temporary_snapshots(spark):
        try:
            result = job(spark, **options)
        except QualityError as error:
            log.error("%s", error)
            return 1
        if output:
            result.write.parquet(output)
        else:
            result.show(rows_to_show, truncate=44)
    return 0


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs``, defaulting to all jobs in the catalog."""
    parser = argparse.ArgumentParser(
        "crosstally", description="Cross-chain transfer analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if param_type is DataFrame:
            continue
        if param_type is bool:
            subparser.add_argument(flag, action="store_true")
            continue
        subparser.add_argument(
            flag,
            type=_PARSERS.get(param_type, param_type),
            nargs="+" if get_origin(parameter.annotation) is tuple else None,
            required=parameter.default is parameter.empty,
            default=parameter.default,
            help=_HELP.get(parameter.name, "default: %(default)s"),
        )
    subparser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    subparser.set_defaults(job=job)
