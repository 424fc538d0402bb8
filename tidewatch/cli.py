"""Command-line interface for running jobs and batch queries."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tidewatch.plans.feeds import jobs as feed_jobs
from tidewatch.plans.feeds import queries as feed_queries
from tidewatch.plans.logins import jobs as login_jobs
from tidewatch.plans.logins import queries as login_queries
from tidewatch.plans.orders import jobs as order_jobs
from tidewatch.plans.orders import queries as order_queries
from tidewatch.plans.shop import jobs as shop_jobs
from tidewatch.plans.shop import queries as shop_queries
from tidewatch.plans.web import jobs as web_jobs
from tidewatch.plans.web import queries as web_queries
from tidewatch.session import build_session
from tidewatch.streaming.job import StreamSettings, Until


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
    }


# Every job takes (spark, source, output, settings), and every query takes (spark, data_dir).
JOBS = get_public_functions(shop_jobs, web_jobs, login_jobs, order_jobs, feed_jobs)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = get_public_functions(
    shop_queries, web_queries, login_queries, order_queries, feed_queries
)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.action(build_session(f"tidewatch {arguments.name}"), arguments)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = StreamSettings(
        checkpoint=arguments.checkpoint,
        lateness=arguments.lateness,
        until=Until(arguments.until),
        release_every=arguments.release_every,
        bytes_per_batch=arguments.bytes_per_batch,
        trigger_seconds=arguments.trigger_seconds,
        show_rows=arguments.show_rows,
        remember_days=arguments.remember_days,
    )
    job = JOBS[arguments.name]
    options = {name: getattr(arguments, name) for name in _get_job_options(job)}
    job(spark, arguments.source, arguments.output, settings, **options)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = QUERIES[arguments.name](spark, arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    job_parser = subparsers.add_parser("job", help="run a streaming or loading job")
    job_parser.set_defaults(action=_run_job)
    for job, subparser in _add_subcommands(job_parser, JOBS):
        add = subparser.add_argument
        add("--source", required=True, help="where the input arrives")
        add("--output", required=True, help="where the results go")
        add(
            "--checkpoint",
            required=True,
            help="shared folder from which the job resumes",
        )
        add(
            "--until",
            choices=[mode.value for mode in Until],
            default=Until.STOPPED.value,
            help="how long to run",
        )
        add(
            "--lateness",
            type=int,
            default=0,
            metavar="SECONDS",
            help="how long to wait for late events",
        )
        add(
            "--release-every",
            type=int,
            metavar="SECONDS",
            help="event time whose results are released together",
        )
        add(
            "--bytes-per-batch",
            type=int,
            metavar="BYTES",
            help="most input to take into one micro-batch",
        )
        add(
            "--trigger-seconds",
            type=int,
            default=5,
            metavar="SECONDS",
            help="pause between looks at the input",
        )
        add(
            "--show-rows",
            type=int,
            default=0,
            metavar="N",
            help="also print N results of every micro-batch",
        )
        add(
            "--remember-days",
            type=int,
            metavar="DAYS",
            help="forget and ignore files this much older than the newest",
        )
        for name, default in _get_job_options(job).items():
            add(
                f"--{name}",
                **(
                    {"action": "store_true"}
                    if default is False
                    else {"default": default}
                ),
            )

    query_parser = subparsers.add_parser(
        "query", help="answer one question over stored tables"
    )
    query_parser.set_defaults(action=_run_query)
    for _, subparser in _add_subcommands(query_parser, QUERIES):
        subparser.add_argument(
            "--data", required=True, help="folder that holds <feed>.parquet"
        )
        subparser.add_argument(
            "--output", help="new folder for the result as Parquet; without it, print"
        )
        subparser.add_argument(
            "--show-rows", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def _add_subcommands(
    parser: argparse.ArgumentParser, functions: dict[str, Callable]
) -> list[tuple[Callable, argparse.ArgumentParser]]:
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    commands = (
        (name, function, inspect.getdoc(function))
        for name, function in functions.items()
    )
    return [
        (
            function,
            subparsers.add_parser(
                name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
            ),
        )
        for name, function, doc in commands
    ]


def _get_job_options(job: Callable) -> dict[str, str | bool]:
    """Return a job's keyword-only string and boolean parameters with their defaults."""
    return {
        name: default
        for name, default in (job.__kwdefaults__ or {}).items()
        if isinstance(default, str | bool)
    }
