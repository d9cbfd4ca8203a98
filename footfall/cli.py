"""The ``footfall`` command: run the streaming jobs, maintain the count table and print reports."""

import argparse
import inspect
import pkgutil
import re
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from footfall import plans
from footfall.functions.time import DAY, HOUR, MINUTE, SECOND, month_key_from_datetime
from footfall.operators.catalogue import build_catalogue
from footfall.operators.counts import LATENESS, clicks_per_page, get_latest_window
from footfall.operators.validation import filter_clicks
from footfall.plans.inputs import get_site_url
from footfall.session import build_session
from footfall.sources.count_table import CountTable, CurrentCountTable
from footfall.sources.database import URL_VARIABLE, DatabaseTable, configured_url
from footfall.sources.datasets import SCHEMAS, stream_parquet
from footfall.sources.quarantine import QuarantineTable
from footfall.sources.table import TableMismatchError
from footfall.sources.topics import FolderTopic, KafkaTopic, Topic
from footfall.streaming.alerts import CriticalPageAlerts
from footfall.streaming.counting import EventArchive, start_pipeline, start_publishing
from footfall.streaming.health import HealthLog
from footfall.streaming.jobs import LiveView, StreamJob, await_queries
from footfall.streaming.journeys import AbandonedCarts, PageFlow
from footfall.streaming.retries import UniqueClickCounts
from footfall.streaming.rollups import HourlyTotals
from footfall.streaming.sinks import TableSink, console_sink, database_sink, upsert_sink
from footfall.streaming.windows import (
    ActiveUsers,
    AddressRateAlerts,
    LiveSessions,
    PageTypeCounts,
    TopPages,
)

VIEWS = {
    "active-users": ActiveUsers,
    "address-alerts": AddressRateAlerts,
    "archive": EventArchive,
    "page-flow": PageFlow,
    "sessions": LiveSessions,
    "top-pages": TopPages,
    "unique-counts": UniqueClickCounts,
}
CATALOGUE_VIEWS = {
    "abandoned-carts": AbandonedCarts,
    "page-alerts": CriticalPageAlerts,
    "type-counts": PageTypeCounts,
}

_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR}


class UsageError(Exception):
    """Raised for an invalid combination of otherwise valid arguments."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, plan in get_available_plans().items():
            print(f"{name:32} {inspect.getdoc(plan).splitlines()[0]}")
        return
    if spark is None:
        spark = build_session(f"footfall {options.command}")
        spark.sparkContext.setLogLevel(options.log_level)
    try:
        options.run(spark, options)
    except (UsageError, TableMismatchError, FileNotFoundError) as error:
        parser.error(str(error))


def get_available_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the plan functions in :mod:`footfall.plans`, keyed by name."""
    modules = [
        import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: member
        for module in modules
        if module is not plans.inputs
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def duration(text: str) -> timedelta:
    """Parse a duration in whole seconds, minutes or hours, such as ``90s`` or ``2m``."""
    match = re.fullmatch(r"(\d+)([smh])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as 30s, 2m or 1h"
        )
    return int(match[1]) * _UNITS[match[2]]


def window_length(text: str) -> timedelta:
    length = duration(text)
    if not length:
        raise argparse.ArgumentTypeError("a window must be longer than zero")
    return length


def setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


_ARGUMENT_PARSERS = {
    bool: lambda text: text.lower() == "true",
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: duration,
}


def _count(spark: SparkSession, options: argparse.Namespace) -> None:
    count_sinks, reject_sinks = [], []
    if options.table:
        count_sinks.append(TableSink(CountTable(spark, options.table, options.window)))
    if options.current_table:
        count_sinks.append(
            upsert_sink(CurrentCountTable(spark, options.current_table, options.window))
        )
    if options.database_table:
        count_sinks.append(database_sink(_build_database_table(spark, options)))
    if options.quarantine:
        reject_sinks.append(TableSink(QuarantineTable(spark, options.quarantine)))
    if options.print:
        count_sinks.append(console_sink("Counts, batch"))
        reject_sinks.append(console_sink("Quarantine, batch"))
    if not count_sinks:
        raise UsageError(
            "give at least one of --table, --current-table, --database-table and --print"
        )
    if options.health:
        count_sinks.append(HealthLog(spark, options.health))
    messages = _messages(spark, options)
    await_queries(
        *start_pipeline(
            messages,
            _build_job(options),
            count_sinks,
            reject_sinks,
            options.window,
            options.final,
        )
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    view = _build_view(spark, options)
    await_queries(view.start(_messages(spark, options), _build_job(options)))
    view.read().show(truncate=False)


def _roll_up(spark: SparkSession, options: argparse.Namespace) -> None:
    totals = stream_parquet(
        spark, options.table, f"{SCHEMAS['page_count_log']}, month int"
    )
    await_queries(
        HourlyTotals(spark, options.output).start(totals, _build_job(options))
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    topic = _build_topic(options)
    schema = SCHEMAS["click_events"]
    if options.checkpoint:
        await_queries(
            start_publishing(
                stream_parquet(spark, options.events, schema),
                _build_job(options),
                topic,
            )
        )
    else:
        topic.publish(spark.read.schema(schema).parquet(options.events))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    # The latest month partition may come from clock skew, so use the current date to determine the open month.
    months = _create_count_table(spark, options).compact(
        options.before or month_key_from_datetime(datetime.now(UTC)), options.since
    )
    print("Compacted months:", ", ".join(map(str, months)) or "none")


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    table = _create_count_table(spark, options)
    table.backfill(options.day, filter_clicks(spark.read.parquet(options.events)))
    if options.hourly:
        start = datetime.combine(options.day, time(), UTC)
        HourlyTotals(spark, options.hourly).restate(
            start, start + DAY, table.between(start, start + DAY)
        )


def _declare(spark: SparkSession, options: argparse.Namespace) -> None:
    _build_database_table(spark, options).declare().describe().show(truncate=False)


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    time_range = options.start, options.end or datetime.now(UTC)
    if options.table:
        count_log = _create_count_table(spark, options).between(*time_range)
    else:
        count_log = _build_database_table(spark, options).counts(
            *time_range, options.window
        )
    clicks_per_page(count_log).orderBy("total_clicks", ascending=False).show(
        options.rows, truncate=False
    )
    get_latest_window(count_log, length=options.window).orderBy(
        "click_count", ascending=False
    ).show(options.rows, truncate=False)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    plan = get_available_plans()[options.plan]
    result = plan(
        spark,
        options.data,
        **{name: _parse_plan_argument(plan, name, text) for name, text in options.set},
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _parse_plan_argument(plan: Callable, name: str, text: str) -> object:
    """Parse the value of an optional plan parameter according to its type annotation."""
    parameters = inspect.signature(plan).parameters.values()
    param_types = {
        param.name: param.annotation
        for param in parameters
        if param.default is not param.empty
    }
    if name not in param_types:
        raise UsageError(
            f"{plan.__name__} has no setting {name}; it has {', '.join(param_types) or 'none'}"
        )
    param_type, *other_types = get_args(param_types[name]) or [param_types[name]]
    try:
        return (
            None
            if other_types and text == "none"
            else _ARGUMENT_PARSERS[param_type](text)
        )
    except (ValueError, argparse.ArgumentTypeError) as error:
        raise UsageError(f"{name}: {error}") from error


def _build_job(options: argparse.Namespace) -> StreamJob:
    interval = None if options.once else options.interval
    return StreamJob(
        options.name, options.checkpoint, interval, options.lateness, options.max_ahead
    )


def _build_topic(options: argparse.Namespace) -> Topic:
    if options.folder:
        return FolderTopic(options.folder)
    if not options.topic:
        raise UsageError("--brokers needs --topic")
    return KafkaTopic(
        options.brokers,
        options.topic,
        max_batch=options.max_batch,
        options=dict(options.kafka_option),
    )


def _messages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.log:
        return stream_parquet(spark, options.log, SCHEMAS["click_messages"])
    return _build_topic(options).stream(spark)


def _build_view(spark: SparkSession, options: argparse.Namespace) -> LiveView:
    if options.view in VIEWS:
        return VIEWS[options.view](spark, options.output)
    if not options.catalogue:
        raise UsageError(f"{options.view} needs --catalogue")
    catalogue = build_catalogue(
        spark.read.parquet(options.catalogue), get_site_url(spark)
    )
    return CATALOGUE_VIEWS[options.view](spark, options.output, catalogue)


def _create_count_table(spark: SparkSession, options: argparse.Namespace) -> CountTable:
    table = CountTable(spark, options.table, options.window)
    if not table.exists():
        raise UsageError(f"there is no table in {options.table}")
    return table.create()


def _build_database_table(
    spark: SparkSession, options: argparse.Namespace
) -> DatabaseTable:
    url = configured_url()
    if not url:
        raise UsageError(
            f"--database-table needs the environment variable {URL_VARIABLE}"
        )
    return DatabaseTable(spark, url, options.database_table, dict(options.jdbc_option))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Clickstream analytics on PySpark."
    )
    parser.add_argument(
        "--log-level", default="WARN", help="level of Spark's log (default: WARN)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable[[SparkSession, argparse.Namespace], None],
        help_text: str,
    ):
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(
            run=handler,
            name=f"footfall-{name}",
            lateness=LATENESS,
            max_ahead=None,
            max_batch=None,
        )
        return subparser

    count = add_command(
        "count", _count, "count clicks per page and window from a stream of messages"
    )
    _add_message_source_args(count)
    _add_job_args(count)
    _add_window_arg(count)
    count.add_argument(
        "--table", help="folder of the monthly table to append totals to"
    )
    count.add_argument(
        "--current-table",
        help="folder of a table to keep one row per window and page in",
    )
    count.add_argument(
        "--database-table",
        help=f"table to append totals to, in the database at ${URL_VARIABLE}",
    )
    _add_key_value_arg(count, "--jdbc-option", "option of Spark's JDBC source")
    count.add_argument(
        "--final", action="store_true", help="write each window once, when it closes"
    )
    count.add_argument("--quarantine", help="folder to keep rejected messages in")
    count.add_argument("--health", help="folder to keep one health record per batch in")
    count.add_argument(
        "--print", action="store_true", help="print the first rows of every batch"
    )

    follow = add_command(
        "follow", _follow, "keep a live view up to date from a stream of messages"
    )
    follow.add_argument("view", choices=sorted(VIEWS | CATALOGUE_VIEWS))
    _add_message_source_args(follow)
    _add_job_args(follow)
    follow.add_argument("--output", required=True, help="folder of the view")
    follow.add_argument("--catalogue", help="Parquet table of the site's pages")

    roll_up = add_command(
        "roll-up", _roll_up, "keep hourly totals up to date from a growing count table"
    )
    roll_up.add_argument("--table", required=True, help="folder of the count table")
    roll_up.add_argument("--output", required=True, help="folder of the hourly table")
    _add_job_args(roll_up)

    publish = add_command(
        "publish",
        _publish,
        "send events to a topic; with --checkpoint, follow them as a stream",
    )
    publish.add_argument(
        "--events", required=True, help="Parquet table of click events"
    )
    _add_topic_args(publish, publish.add_mutually_exclusive_group(required=True))
    _add_job_args(publish, required=False)

    compact = add_command(
        "compact", _compact, "rewrite closed months to one row per window and page"
    )
    compact.add_argument("--table", required=True, help="folder of the count table")
    compact.add_argument(
        "--before",
        type=int,
        metavar="YYYYMM",
        help="first open month (default: the current one)",
    )
    compact.add_argument(
        "--since", type=int, default=0, metavar="YYYYMM", help="first month to compact"
    )
    _add_window_arg(compact)

    backfill = add_command(
        "backfill", _backfill, "replace one day of the count table by a recount"
    )
    backfill.add_argument("--table", required=True, help="folder of the count table")
    backfill.add_argument(
        "--events", required=True, help="Parquet table of archived events"
    )
    backfill.add_argument(
        "--day", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    backfill.add_argument(
        "--hourly", help="folder of an hourly table to correct as well"
    )
    _add_window_arg(backfill)

    declare = add_command(
        "declare",
        _declare,
        "create a database's count table with its sort key, and describe it",
    )
    declare.add_argument(
        "--database-table",
        required=True,
        help=f"table in the database at ${URL_VARIABLE}",
    )
    _add_key_value_arg(declare, "--jdbc-option", "option of Spark's JDBC source")

    dashboard = add_command(
        "dashboard",
        _dashboard,
        "print clicks per page and the newest window of stored counts",
    )
    source_group = dashboard.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--table", help="folder of the count table")
    source_group.add_argument(
        "--database-table", help=f"table in the database at ${URL_VARIABLE}"
    )
    _add_key_value_arg(dashboard, "--jdbc-option", "option of Spark's JDBC source")
    dashboard.add_argument(
        "--start",
        type=datetime.fromisoformat,
        help="first time to include, in UTC unless zoned",
    )
    dashboard.add_argument(
        "--end",
        type=datetime.fromisoformat,
        help="first time to leave out (default: now)",
    )
    dashboard.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: 20)"
    )
    _add_window_arg(dashboard)

    report = add_command("report", _report, "run one of the plans on a data folder")
    report.add_argument(
        "plan",
        choices=get_available_plans(),
        metavar="PLAN",
        help="a name that 'footfall list' prints",
    )
    report.add_argument("--data", required=True, help="folder with the input tables")
    _add_key_value_arg(
        report, "--set", "optional parameter of the plan, such as day=2025-02-01"
    )
    report.add_argument(
        "--output", help="new folder to write the result to, instead of printing it"
    )
    report.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: 20)"
    )

    subparsers.add_parser("list", help="list the plans")
    return parser


def _add_message_source_args(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--log", help="Parquet table of retained messages")
    _add_topic_args(parser, source_group)
    parser.add_argument(
        "--max-batch", type=int, help="most Kafka messages in one batch"
    )
    parser.add_argument(
        "--lateness", type=duration, help="how long windows stay open (default: 2m)"
    )
    parser.add_argument(
        "--max-ahead",
        type=duration,
        help="reject clicks stamped this far ahead of their arrival",
    )


def _add_topic_args(parser: argparse.ArgumentParser, exclusive_group) -> None:
    exclusive_group.add_argument(
        "--folder", help="folder of text files with one message per line"
    )
    exclusive_group.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument("--topic", help="Kafka topic")
    _add_key_value_arg(parser, "--kafka-option", "option of Spark's Kafka connector")


def _add_job_args(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--checkpoint",
        required=required,
        help="folder for the job's position and state",
    )
    parser.add_argument("--name", help="name of the streaming query")
    parser.add_argument(
        "--interval",
        type=duration,
        default=SECOND,
        help="time between batches (default: 1s)",
    )
    parser.add_argument(
        "--once", action="store_true", help="work off what is waiting, then stop"
    )


def _add_window_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--window",
        type=window_length,
        default=MINUTE,
        help="length of a window (default: 1m)",
    )


def _add_key_value_arg(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )
