"""Command-line interface: ``python -m pitchside JOB --data DIR [--out DIR]``. Also runs under ``spark-submit``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitchside.jobs import JOBS
from pitchside.session import create_local_session

# argparse settings for a job's keyword-only parameters, keyed by type annotation.
_OPTIONS = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[int]: {"type": int, "nargs": "*"},
    datetime: {"type": datetime.fromisoformat},
}


def _add_job_parser(
    subparsers: argparse._SubParsersAction, name: str, job: Callable[..., DataFrame]
) -> None:
    docstring = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=docstring.splitlines()[0].replace("%", "%%"), description=docstring
    )
    parser.add_argument(
        "--data",
        dest="data_dir",
        required=True,
        help="folder that holds the input tables",
    )
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name == "out_dir":
            parser.add_argument(
                "--out",
                dest="out_dir",
                required=True,
                help="folder for what the job writes",
            )
        elif (
            parameter.kind is parameter.KEYWORD_ONLY
            and parameter.annotation in _OPTIONS
        ):
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **_OPTIONS[parameter.annotation],
            )


def _get_or_create_session(job_name: str) -> SparkSession:
    """Return the session configured by ``spark-submit`` or the active session, falling back to a local one."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return (
            SparkSession.builder.appName(f"pitchside {job_name}")
            .config("spark.ui.enabled", "false")
            .getOrCreate()
        )
    return SparkSession.getActiveSession() or create_local_session(os.cpu_count())


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    parser = argparse.ArgumentParser(
        prog="pitchside", description="Run one data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_parser(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    save_path = options.pop("save")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("pitchside").setLevel(logging.INFO)
    result_df = jobs[name](_get_or_create_session(name), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=False)
