"""Run a job from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortkit import plans, streaming
from cohortkit.sources.workspace import Workspace

JobRegistry = dict[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> JobRegistry:
    """Return a module's jobs by name: public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_jobs() -> JobRegistry:
    """Return all batch and streaming jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if not module_info.name.endswith(".entities"):
                jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def _setting(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortkit", description="Clean, cluster and match people and companies."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job and show its first rows")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", required=True, metavar="DIR", help="folder of the input tables"
    )
    run_parser.add_argument(
        "--output", metavar="DIR", help="folder for the job's tables and its result"
    )
    run_parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="job parameter, as JSON or text",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="number of rows to print"
    )
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry | None = None) -> None:
    """List the available jobs or run one. ``jobs`` defaults to the result of :func:`discover_jobs`."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = jobs or discover_jobs()
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return

    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; see 'cohortkit list'")
    job, settings = jobs[args.job], dict(args.set)
    parameters = list(inspect.signature(job).parameters)[2:]
    if unknown_settings := [name for name in settings if name not in parameters]:
        parser.error(
            f"{args.job} has no parameter {unknown_settings[0]!r}; it takes {parameters or 'none'}"
        )
    if args.output and "output_dir" in parameters:
        settings["output_dir"] = args.output

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortkit").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"cohortkit {args.job}").getOrCreate()
    result_df = job(spark, args.data, **settings)
    if args.output:
        result_df = Workspace.open(spark, args.output).publish("result", result_df)
    result_df.show(args.show)
