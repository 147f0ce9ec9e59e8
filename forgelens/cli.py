"""Command-line interface: one subcommand per job, plus the ``sql`` and ``unused`` commands."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from forgelens.jobs import JOBS
from forgelens.plans.catalog import find_unreferenced_folders
from forgelens.plans.refresh import open_warehouse, run_sql
from forgelens.quality.rules import format_failed_rules
from forgelens.session import build_session, tune_shuffle_partitions
from forgelens.sources.folders import Folder
from forgelens.sources.tables import Warehouse
from forgelens.streaming.runner import TriggerConfig

# Keyword arguments for ``add_argument``, keyed by the job parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {"metavar": "NAME"},
    str | None: {"metavar": "FOLDER"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    timedelta: {"type": lambda days: timedelta(days=float(days)), "metavar": "DAYS"},
    Sequence[datetime]: {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "nargs": "*",
    },
}


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters after ``spark`` and ``source``, which become CLI options."""
    return list(inspect.signature(job).parameters.values())[2:]


def _format_flag(option: inspect.Parameter) -> str:
    return "--" + option.name.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    cluster_parser = argparse.ArgumentParser(add_help=False)
    cluster_parser.add_argument(
        "--master", help="Spark master, if not given by spark-submit"
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[cluster_parser])
    common_parser.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )
    common_parser.add_argument(
        "--save", metavar="FOLDER", help="new folder for the result, as Parquet"
    )

    parser = argparse.ArgumentParser(
        prog="forgelens", description="Contribution analytics jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("%", "%%")
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.partition("\n")[0],
            description=description,
        )
        job_parser.add_argument(
            "source", help="folder of input tables, or a loaded warehouse"
        )
        for option in _get_job_options(job):
            if option.annotation is TriggerConfig:
                job_parser.add_argument("--files-per-batch", type=int)
                job_parser.add_argument(
                    "--poll-interval", help='keep running, e.g. "1 minute"'
                )
            else:
                kwargs = _ARGPARSE_KWARGS_BY_TYPE[option.annotation] | {
                    "default": option.default
                }
                job_parser.add_argument(_format_flag(option), **kwargs)

    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="Query a built warehouse, read-only."
    )
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--source", help="where the raw tables are, if not in the warehouse"
    )

    description = "List the data folders that a warehouse's tables no longer read. Deletes nothing."
    subparsers.add_parser(
        "unused", parents=[cluster_parser], help=description
    ).add_argument("warehouse")
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job, arg_values = JOBS[args.command], vars(args)
    if "poll_interval" in arg_values:
        arg_values["pace"] = TriggerConfig(args.files_per_batch, args.poll_interval)
    for option in _get_job_options(job):
        if (
            isinstance(option.default, date)
            and arg_values[option.name] is option.default
        ):
            print(
                f"{_format_flag(option)} was not given; using {option.default}",
                file=sys.stderr,
            )
    tune_shuffle_partitions(spark, args.source)
    return job(
        spark,
        args.source,
        **{o.name: arg_values[o.name] for o in _get_job_options(job)},
    )


def _run_command(spark: SparkSession, args: argparse.Namespace) -> int:
    location = args.source if args.command in JOBS else args.warehouse
    if not Folder(spark, location).has(""):
        print(f"no such folder: {location}", file=sys.stderr)
        return 2
    if args.command == "unused":
        for folder in find_unreferenced_folders(Warehouse(spark, location)):
            print(folder)
        return 0
    if args.command == "sql":
        open_warehouse(spark, location, args.source)
        return _output_result(run_sql(spark, args.query), args)
    return _output_result(_run_job(spark, args), args)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, which is 1 if a ``quality_report`` rule fails."""
    args = _build_parser().parse_args(argv)
    if spark:
        return _run_command(spark, args)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("forgelens").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        return _run_command(spark, args)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> int:
    if args.save:
        result_df.write.parquet(args.save)
        result_df = result_df.sparkSession.read.parquet(args.save)
    result_df.show(args.show, truncate=40)
    failed_rules = (
        format_failed_rules(result_df) if args.command == "quality_report" else []
    )
    for rule in failed_rules:
        print(f"failed: {rule}", file=sys.stderr)
    return 1 if failed_rules else 0
