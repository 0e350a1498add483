"""Ingest, store and analyse room sensor telemetry on Spark."""

import argparse
import inspect
import logging
import re
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from types import UnionType

from pyspark.sql import DataFrame

from roomtide import plans, schemas
from roomtide.functions.times import DAY, HOUR, MINUTE, SECOND, to_utc
from roomtide.jobs.store import merge_files
from roomtide.jobs.transfer import export_database
from roomtide.model import Limits
from roomtide.session import get_session
from roomtide.sources.broker import read_kafka_messages
from roomtide.sources.database import Database
from roomtide.sources.dataset import Dataset
from roomtide.sources.lake import Lake
from roomtide.streaming import live
from roomtide.streaming.feed import read_feed

FILE_FORMATS = ("parquet", "orc", "json", "csv")
_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``5m``, ``1.5h`` or ``7d``."""
    if not (match := re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)):
        raise ValueError(text)
    return float(match[1]) * _UNITS[match[2]]


def moment(text: str) -> datetime:
    """Parse an ISO date or datetime (UTC by default), ``now``, or a relative time such as ``now-1h``."""
    if text == "now":
        return datetime.now(UTC)
    if text.startswith("now-"):
        return datetime.now(UTC) - duration(text.removeprefix("now-"))
    return to_utc(datetime.fromisoformat(text))


def limits(text: str) -> Limits:
    """Parse comma-separated lower and upper limits such as ``18,28``."""
    low, high = text.split(",")
    return float(low), float(high)


_OPTION_TYPES = {
    timedelta: duration,
    datetime: moment,
    Limits: limits,
    Database: Database,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roomtide").setLevel(logging.INFO)
    options.pop("command")(**options)


def _run(
    plan: Callable,
    data_dir: str,
    output: str | None,
    file_format: str,
    show: int,
    **options,
) -> None:
    _deliver(
        plan(get_session(plan.__name__), data_dir, **options), output, file_format, show
    )


def _sql(data_dir: str, query: str, **destination) -> None:
    _deliver(Dataset(get_session(), data_dir).sql(query), **destination)


def _deliver(
    result_df: DataFrame, output: str | None, file_format: str, show: int
) -> None:
    if output:
        result_df.write.format(file_format).option("header", True).save(output)
    else:
        result_df.show(show, truncate=False)


def _stream(
    jobs: list[str],
    lake_dir: str,
    feed: str | None,
    kafka: str | None,
    table: str,
    file_format: str,
    every: timedelta,
    once: bool,
    batch_bytes: int | None,
    batch_messages: int | None,
) -> None:
    spark = get_session("+".join(jobs))
    if kafka:
        table = "broker_messages"
        stream_df = read_kafka_messages(spark, kafka, batch_messages)
    else:
        stream_df = read_feed(
            spark, feed, schemas.TABLE_SCHEMAS[table], file_format, batch_bytes
        )
    job = live.build_combined_job(jobs, table, stream_df, Lake(spark, lake_dir))
    if once:
        job.drain()
        return
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    job.run_until(stop_event, every)


def _export(database: Database, export_dir: str) -> None:
    export_database(database, Dataset(get_session(), export_dir))


def _unused(lake_dir: str, table: str) -> None:
    lake_table = Lake(get_session(), lake_dir)[table]
    for folder in lake_table.unused_folders():
        print(lake_table.folder / folder)


def _merge(lake_dir: str, table: str) -> None:
    merge_files(Lake(get_session(), lake_dir)[table])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roomtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    plan_parsers = subparsers.add_parser("run", help="run a plan once").add_subparsers(
        metavar="PLAN", required=True
    )
    for name, plan in plans.catalog().items():
        _add_plan_options(
            plan_parsers.add_parser(
                name, help=plan.__doc__.splitlines()[0], description=plan.__doc__
            ),
            plan,
        )

    _add_stream_options(
        subparsers.add_parser("stream", help="run streaming jobs until interrupted")
    )

    sql_parser = subparsers.add_parser("sql", help="query the tables in Spark SQL")
    sql_parser.set_defaults(command=_sql)
    _add_io_options(sql_parser)
    sql_parser.add_argument("query")

    export_parser = subparsers.add_parser(
        "export", help="copy the registry and the readings out of a relational database"
    )
    export_parser.set_defaults(command=_export)
    export_parser.add_argument("database", type=Database, help="its JDBC URL")
    export_parser.add_argument("export_dir")

    for name, command, help_text in (
        ("unused", _unused, "list the folders that a table has replaced or expired"),
        ("merge", _merge, "rewrite a table that streams have appended to in few files"),
    ):
        maintenance_parser = subparsers.add_parser(name, help=help_text)
        maintenance_parser.set_defaults(command=command)
        maintenance_parser.add_argument("lake_dir")
        maintenance_parser.add_argument("table")
    return parser


def _add_plan_options(parser: argparse.ArgumentParser, plan: Callable) -> None:
    """Add a CLI option for each keyword-only parameter of ``plan``, plus the common I/O options."""
    parser.set_defaults(command=_run, plan=plan)
    for name, parameter in inspect.signature(plan).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            annotation = parameter.annotation
            value_type = (
                annotation.__args__[0]
                if isinstance(annotation, UnionType)
                else annotation
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_OPTION_TYPES.get(value_type, value_type),
                default=parameter.default,
                help="default: %(default)s",
            )
    _add_io_options(parser)


def _add_io_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("data_dir", help="a folder of exported tables, or a lake")
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="write the result to this new folder instead of showing it",
    )
    parser.add_argument(
        "--format", dest="file_format", choices=FILE_FORMATS, default="parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="default: %(default)s"
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_stream)
    parser.add_argument(
        "jobs",
        nargs="+",
        choices=live.JOB_NAMES,
        metavar="JOB",
        help=", ".join(live.JOB_NAMES),
    )
    parser.add_argument(
        "--lake-dir",
        required=True,
        help="holds the registry, the output and the checkpoints",
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--feed", metavar="DIR", help="a folder in which files keep arriving"
    )
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="the brokers that have the sensor topics"
    )
    parser.add_argument(
        "--table",
        choices=live.FEED_JOBS,
        default="raw_readings",
        help="what the feed's files hold",
    )
    parser.add_argument(
        "--format", dest="file_format", choices=FILE_FORMATS, default="parquet"
    )
    parser.add_argument(
        "--every",
        type=duration,
        default=SECOND,
        help="how often to look for input (default: 1s)",
    )
    parser.add_argument(
        "--once", action="store_true", help="take what has arrived so far, then stop"
    )
    parser.add_argument(
        "--batch-bytes", type=int, help="the most to take from a feed in one batch"
    )
    parser.add_argument(
        "--batch-messages",
        type=int,
        help="the most to take from the brokers in one batch",
    )
