"""Command-line interface: ``python -m playhead JOB DATA_DIR [options]``."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from playhead.catalog import JOBS, Job, get_job_summary
from playhead.runtime import session_builder


def _make_now_aware_parser(parse: Callable[[str], object]) -> Callable[[str], object]:
    return lambda text: None if text == "now" else parse(text)


# Maps each supported job parameter type to its argparse settings.
_OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    date
    | None: {"type": _make_now_aware_parser(date.fromisoformat), "metavar": "DATE|now"},
    datetime
    | None: {
        "type": _make_now_aware_parser(datetime.fromisoformat),
        "metavar": "TIME|now",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option per parameter or supported dataclass field."""
    parser = argparse.ArgumentParser(
        prog="playhead", description="Run a playback analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=get_job_summary(job), description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="the folder of landed tables")
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        for option, option_type, default in _get_job_options(job):
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                **_OPTION_TYPES[option_type],
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and write or print its result."""
    job, arg_values = JOBS[args.job], vars(args)
    job_kwargs = {}
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            overrides = {
                name: arg_values[name]
                for name in vars(parameter.default)
                if name in arg_values
            }
            job_kwargs[parameter.name] = dataclasses.replace(
                parameter.default, **overrides
            )
        else:
            job_kwargs[parameter.name] = arg_values[parameter.name]
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the job in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playhead").setLevel(logging.INFO)
    with session_builder(f"playhead {args.job}").getOrCreate() as spark:
        run(spark, args)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _get_job_options(job: Job) -> list[tuple[str, object, object]]:
    options = []
    for parameter in _get_job_parameters(job):
        default = parameter.default
        if dataclasses.is_dataclass(default):
            supported_fields = [
                field
                for field in dataclasses.fields(default)
                if field.type in _OPTION_TYPES
            ]
            options += [
                (field.name, field.type, getattr(default, field.name))
                for field in supported_fields
            ]
        else:
            options.append((parameter.name, parameter.annotation, parameter.default))
    return options
