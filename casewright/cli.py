"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from casewright.jobs import JOBS
from casewright.operators.judging import ChatJudge
from casewright.schema import DataError
from casewright.session import build_session
from casewright.sources.endpoints import ChatEndpoint
from casewright.sources.folders import Folder, escape_glob
from casewright.sources.releases import ReleaseManager
from casewright.streaming.runner import TriggerConfig

_ARG_TYPE_CONVERTERS = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    datetime | None: datetime.fromisoformat,
}


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if name not in ("spark", "data_dir")
    }


def _add_endpoint_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--endpoint", required=required, help="URL of a chat-completions endpoint"
    )
    parser.add_argument(
        "--key-variable", help="environment variable that holds its bearer token"
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="folder that holds the input tables")
    parser.add_argument(
        "--out-dir", help="where to publish; without it, nothing is kept"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="result rows to print (default 20)"
    )
    for name, parameter in _get_job_parameters(job).items():
        flag = "--" + name.replace("_", "-")
        if name == "files":
            parser.add_argument(
                flag,
                nargs=2,
                action="append",
                metavar=("COLLECTION", "PATH"),
                help="read a collection from its landed files instead of its table",
            )
        elif name == "pace":
            parser.add_argument(
                "--every", help="keep running, with a batch per interval"
            )
            parser.add_argument(
                "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
            )
        elif name == "client":
            _add_endpoint_options(parser, required=True)
        elif name == "judge":
            shares_endpoint = "client" in _get_job_parameters(job)
            if not shares_endpoint:
                _add_endpoint_options(parser, required=False)
            parser.add_argument(
                "--judge-model",
                required=shares_endpoint,
                help="the judge to ask at the endpoint",
            )
        elif parameter.annotation in (Sequence[str], Sequence[str] | None):
            parser.add_argument(flag, nargs="+", default=parameter.default)
        elif parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif name != "out_dir" and parameter.annotation in _ARG_TYPE_CONVERTERS:
            converter = _ARG_TYPE_CONVERTERS[parameter.annotation]
            parser.add_argument(flag, type=converter, default=parameter.default)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "casewright", description="Prepare and score language-model safety evaluations."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_options(subparser, job)
    return parser


def _build_endpoint(options: argparse.Namespace) -> ChatEndpoint:
    if options.key_variable is None:
        return ChatEndpoint(options.endpoint)
    token = os.environ[options.key_variable]
    return ChatEndpoint(options.endpoint, {"Authorization": f"Bearer {token}"})


def _build_job_arguments(job: Callable, options: argparse.Namespace) -> dict[str, Any]:
    parameters = _get_job_parameters(job)
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    if "files" in parameters:
        job_kwargs["files"] = {}
        for collection, path in options.files or ():
            job_kwargs["files"].setdefault(collection, []).append(path)
    if "pace" in parameters:
        job_kwargs["pace"] = TriggerConfig(options.every, options.files_per_batch)
    if "client" in parameters:
        job_kwargs["client"] = _build_endpoint(options)
    if "judge" in parameters and options.endpoint:
        job_kwargs["judge"] = ChatJudge(options.judge_model, _build_endpoint(options))
    return job_kwargs


def _print_reports(spark: SparkSession, out_dir: str) -> None:
    if release := ReleaseManager(spark, out_dir).current():
        print(f"published {release.path}")
        for name in Folder(spark, release.path).glob("reports/*"):
            print(name)
            spark.read.json(escape_glob(release.part(name))).show(100, truncate=False)


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the selected job, publishing its result to ``--out-dir`` if the job doesn't do so."""
    job = JOBS[options.job]
    job_kwargs = _build_job_arguments(job, options)
    result_df = job(spark, options.data_dir, **job_kwargs)
    if options.out_dir and "out_dir" not in job_kwargs:
        with ReleaseManager(spark, options.out_dir).publish() as release:
            result_df = release.write_table("result", result_df)
    return result_df


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    options = parser.parse_args(argv)
    if "judge_model" in options and bool(options.judge_model) != bool(options.endpoint):
        parser.error("--endpoint and --judge-model go together")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("casewright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"casewright {options.job}"
    )
    try:
        result_df = run(spark, options)
    except DataError as error:
        print(f"casewright {options.job}: {error}", file=sys.stderr)
        return 1
    if options.out_dir:
        _print_reports(spark, options.out_dir)
    if options.show:
        result_df.show(options.show, truncate=40)
    return 0
