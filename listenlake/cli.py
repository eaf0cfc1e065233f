"""Command-line interface for listing jobs, running a batch job or starting a streaming job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from listenlake import plans
from listenlake.schemas import CHANGE_LOG, LISTENING_HISTORY
from listenlake.session import build_session
from listenlake.sources.lake import Lake, read_table
from listenlake.streaming import charts, listening, rates, replication
from listenlake.streaming.feeds import read_feed

Job = Callable[..., DataFrame]

# Stream name -> (start function, feed schema, required static tables).
_STREAMING_JOBS = {
    "daily_mart": (listening.maintain_daily_mart, LISTENING_HISTORY, ["tracks"]),
    "sessions": (listening.maintain_sessions, LISTENING_HISTORY, []),
    "chart_scores": (charts.maintain_chart_scores, CHANGE_LOG, []),
    "write_rates": (rates.maintain_write_rates, CHANGE_LOG, []),
    "user_replica": (replication.replicate_users, CHANGE_LOG, ["users"]),
}


def find_jobs() -> dict[str, Job]:
    """Return the public functions in `listenlake.plans` that take `(spark, data_dir, ...)`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    arguments = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("listenlake").setLevel(logging.INFO)
    spark = build_session()
    command = arguments.pop("command")
    if command == "follow":
        _start_stream(spark, **arguments).awaitTermination()
        return
    num_rows = arguments.pop("show")
    output_path = arguments.pop("save")
    result_df = jobs[command](spark, **arguments)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)


def _start_stream(
    spark: SparkSession,
    stream: str,
    feed_dir: str,
    data_dir: str | None,
    out_dir: str,
    every: str | None,
) -> StreamingQuery:
    start_query, schema, required_tables = _STREAMING_JOBS[stream]
    tables = {
        name: read_table(spark, data_dir or out_dir, name) for name in required_tables
    }
    return start_query(
        Lake(spark, out_dir), read_feed(spark, feed_dir, schema), every=every, **tables
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="listenlake", description="Run a job, or follow a feed."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        job_parser.add_argument("data_dir", help="the folder of input tables")
        job_parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
        job_parser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder instead",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(job_parser, parameter.name, parameter.default)

    follow_parser = subparsers.add_parser(
        "follow", help="Keep a table current from a folder of arriving Parquet files."
    )
    follow_parser.add_argument("stream", choices=_STREAMING_JOBS)
    follow_parser.add_argument("feed_dir")
    follow_parser.add_argument(
        "--out-dir",
        required=True,
        help="where the tables and the stream's progress are kept",
    )
    follow_parser.add_argument(
        "--data-dir",
        help="the folder with tracks or users, if it isn't the output folder",
    )
    follow_parser.add_argument(
        "--every", help='keep running, with a batch this often, such as "1 minute"'
    )
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Expose a job's keyword parameter as a CLI option if it can be parsed from a scalar or JSON."""
    flag = f"--{name.replace('_', '-')}"
    if default is None:
        parser.add_argument(flag)
    elif isinstance(default, (Mapping, tuple)):
        parser.add_argument(flag, type=json.loads, default=default, metavar="JSON")
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, (int, float, str, date)):
        parse = (
            type(default).fromisoformat if isinstance(default, date) else type(default)
        )
        parser.add_argument(
            flag, type=parse, default=default, help="default: %(default)s"
        )
