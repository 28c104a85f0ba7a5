"""Command-line interface: ``list`` the jobs, ``run`` one, or query stored tables with ``sql``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame

from gaugeline import plans
from gaugeline.catalog import register_views
from gaugeline.days import Days
from gaugeline.session import build_session
from gaugeline.settings import DEFAULTS, Settings

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the modules in :mod:`gaugeline.plans`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module_info.ispkg:
            for name, job in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if job.__module__ == module_info.name and not name.startswith("_"):
                    jobs[name] = job
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if args.command == "sql":
        spark = build_session(args.master, dict(args.conf))
        register_views(spark, args.data)
        result = spark.sql(args.statement)
    else:
        job = discover_jobs()[args.job]
        try:
            options = _parse_job_options(job, args)
        except (OSError, TypeError, ValueError) as error:
            parser.error(f"{args.job}: {error}")
        result = job(build_session(args.master, dict(args.conf)), args.data, **options)

    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _parse_job_options(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments and validate them before Spark starts."""
    signature = inspect.signature(job)
    options = {name: _parse_option_value(text) for name, text in args.set}
    if args.days:
        options["days"] = Days.parse(args.days)
    settings = Settings.from_toml(args.config) if args.config else DEFAULTS
    if "database" in signature.parameters:
        options["database"] = settings.database
    if "settings" in signature.parameters:
        options["settings"] = replace(
            settings,
            output_dir=args.output or settings.output_dir,
            live=args.live or settings.live,
        )
    elif args.output or args.live:
        raise ValueError("this job keeps no table; use --save to store its result")
    signature.bind(None, args.data, **options)
    return options


def _parse_option_value(text: str) -> Any:
    """Parse a TOML number, time or ``[start, stop, step]`` range, or return the raw string."""
    try:
        value = tomllib.loads(f"value = {text}")["value"]
    except tomllib.TOMLDecodeError:
        return text
    return range(*value) if isinstance(value, list) else value


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    assignment_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", default=".", help="folder that holds the input tables"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument("--conf", help="a Spark setting", **assignment_kwargs)
    common.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    common.add_argument(
        "--save", help="write the whole result to this new Parquet folder instead"
    )

    parser = argparse.ArgumentParser(
        prog="gaugeline", description="Device telemetry on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", parents=[common], help="run a job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("--config", help="settings as a TOML file")
    run_parser.add_argument("--output", help="folder for the tables that the job keeps")
    run_parser.add_argument(
        "--live", action="store_true", help="keep streams running until stopped"
    )
    run_parser.add_argument(
        "--days", metavar="FIRST[..LAST]", help="limit a batch job to these UTC days"
    )
    run_parser.add_argument("--set", help="a parameter of the job", **assignment_kwargs)
    sql_parser = subparsers.add_parser(
        "sql", parents=[common], help="query the serving tables and views"
    )
    sql_parser.add_argument("statement")
    return parser
