"""Change-data analytics for an online shop, as Spark batch and streaming jobs."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from shopwake.catalog import discover_entry_points, discover_stream_jobs, summary
from shopwake.functions.wire import AmountEncoding
from shopwake.plans.capture import snapshot_all_tables
from shopwake.plans.dashboards import (
    sum_revenue_by_category,
    count_documents,
    filter_orders_by_tier,
    get_top_spenders,
)
from shopwake.session import build_session
from shopwake.sinks.commits import find_obsolete_paths
from shopwake.sinks.kafka import publish_messages
from shopwake.sinks.partitions import save_partitions
from shopwake.sinks.search import SearchIndex
from shopwake.sinks.tables import save_table
from shopwake.sources.database import Database
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.sources.kafka import MAX_PARTITIONS, KafkaTopics
from shopwake.sources.routed import RoutedTopics
from shopwake.sources.snapshot import ReplayedLogs, SnapshotThenLiveTopics
from shopwake.sources.stored import StoredTopics
from shopwake.sources.topics import TopicSource
from shopwake.streaming.deployment import (
    DOCUMENT_JOBS,
    create_document_jobs,
    run_concurrently,
)
from shopwake.streaming.freshness import TARGET_SECONDS, FreshnessMonitor
from shopwake.streaming.job import (
    DEFAULT_TRIGGER_INTERVAL,
    MicroBatchJob,
    StreamJob,
    UpsertJob,
)
from shopwake.streaming.landing import LandedLogs
from shopwake.streaming.publishing import BrokerCapture

# How a parameter of an entry point is read from the command line, by its annotation.
_ARGPARSE_OPTIONS_BY_TYPE = {
    int: {"type": int},
    str | None: {"type": str},
    datetime: {"type": datetime.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shopwake").setLevel(logging.INFO)
    arguments.command(arguments)


def run(arguments: Namespace) -> None:
    """Run one job over a data folder, and show or save its result."""
    chosen = {
        parameter.name: getattr(arguments, parameter.name)
        for parameter in _get_job_parameters(arguments.job)
    }
    rows = arguments.job(build_session(arguments.master), arguments.data, **chosen)
    (save_table(rows, arguments.save) if arguments.save else rows).show(arguments.rows)


def stream(arguments: Namespace) -> None:
    """Run streaming jobs side by side, each with its own folder below the output and the checkpoint."""
    spark = build_session(arguments.master)
    source = _build_stream_source(spark, arguments)
    if arguments.snapshot:
        source = SnapshotThenLiveTopics(spark, arguments.snapshot, source)
    kinds = [
        discover_stream_jobs()[name]
        for name in dict.fromkeys(arguments.jobs + [LandedLogs.name] * arguments.watch)
    ]
    if unfit := [
        kind.name for kind in kinds if not isinstance(source, _get_source_type(kind))
    ]:
        raise SystemExit(
            f"These jobs read more than topics, so they need --data: {', '.join(unfit)}"
        )
    if BrokerCapture in kinds and not arguments.publish:
        raise SystemExit(f"{BrokerCapture.name} needs --publish")
    if arguments.clean is not None and not arguments.drain:
        raise SystemExit("--clean needs --drain")

    jobs = [
        kind(
            spark,
            f"{arguments.output}/{kind.name}",
            f"{arguments.checkpoint}/{kind.name}",
        )
        for kind in kinds
    ]
    for job in jobs:
        if arguments.search and isinstance(job, UpsertJob):
            job.forward = SearchIndex(
                arguments.search,
                job.name,
                job.keys,
                arguments.options.get("search", {}),
            ).write
        if isinstance(job, BrokerCapture):
            job.send = partial(
                publish_messages,
                servers=arguments.publish,
                options=arguments.options.get("kafka"),
            )
    if arguments.watch:
        FreshnessMonitor(spark, arguments.output).watch(
            [job for job in jobs if type(job) in DOCUMENT_JOBS]
        )
    run_concurrently(jobs, source, None if arguments.drain else arguments.interval)
    for job in jobs:
        if arguments.clean is not None and isinstance(job, MicroBatchJob):
            print(f"{job.name}: {job.clean(arguments.clean)} bytes freed")


def snapshot(arguments: Namespace) -> None:
    """Publish every row of the source tables as a message, so that consumers start from the full state."""
    spark = build_session(arguments.master)
    if arguments.jdbc:
        messages = snapshot_all_tables(
            Database(
                spark, arguments.jdbc, options=arguments.options.get("jdbc", {})
            ).dump
        )
    else:
        messages = snapshot_all_tables(Folder(spark, arguments.data).dump)
    if arguments.kafka:
        publish_messages(messages, arguments.kafka, arguments.options.get("kafka"))
    else:
        save_partitions(messages, arguments.output, "topic")


def dashboard(arguments: Namespace) -> None:
    """Show what the three document jobs have written so far."""
    outputs = {
        job.name: job.result()
        for job in create_document_jobs(
            build_session(arguments.master), arguments.output
        )
    }
    orders, windows, profiles = outputs.values()
    count_documents(outputs).show()
    sum_revenue_by_category(windows).orderBy("total_revenue", ascending=False).show()
    get_top_spenders(profiles, 10).show()
    filter_orders_by_tier(orders, arguments.tier).orderBy(
        "event_time", ascending=False
    ).show(10)


def freshness(arguments: Namespace) -> None:
    """Show how long changes took from their commit to a document, for jobs that were started with --watch."""
    spark = build_session(arguments.master)
    landed = ReplayedLogs(Folder(spark, f"{arguments.output}/{LandedLogs.name}"))
    report = FreshnessMonitor(spark, arguments.output).report(landed, arguments.target)
    report.orderBy("hour_start", ascending=False).show(arguments.rows)


def obsolete(arguments: Namespace) -> None:
    """List the folders that no table below a path needs any more. Nothing is deleted."""
    for path in find_obsolete_paths(build_session(arguments.master), arguments.path):
        print(path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shopwake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--options",
        type=lambda path: json.loads(Path(path).read_text(encoding="utf-8")),
        default={},
        metavar="FILE",
        help='JSON file with further "kafka" and "jdbc" options and "search" headers, such as credentials',
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function: Callable[[Namespace], None]) -> ArgumentParser:
        added = commands.add_parser(
            function.__name__, help=summary(function), description=summary(function)
        )
        added.set_defaults(command=function)
        return added

    _add_run_arguments(command(run))
    _add_stream_arguments(command(stream))
    _add_snapshot_arguments(command(snapshot))
    _add_dashboard_arguments(command(dashboard))
    _add_freshness_arguments(command(freshness))
    command(obsolete).add_argument("path", help="an output or checkpoint folder")
    return parser


def _add_run_arguments(parser: ArgumentParser) -> None:
    jobs = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_entry_points().items()):
        one = jobs.add_parser(name, help=summary(job), description=inspect.getdoc(job))
        one.set_defaults(job=job)
        one.add_argument("--data", required=True, help="the data folder")
        one.add_argument(
            "--save", metavar="TABLE", help="make the result the content of this table"
        )
        one.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to show (default: %(default)s)",
        )
        for parameter in _get_job_parameters(job):
            flag = f"--{parameter.name.replace('_', '-')}"
            form = _ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation]
            one.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **form
            )


def _add_stream_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--jobs",
        nargs="+",
        choices=sorted(discover_stream_jobs()),
        default=[job.name for job in DOCUMENT_JOBS],
        metavar="JOB",
        help="any of %(choices)s (default: the three document jobs)",
    )
    _add_topic_arguments(parser)
    parser.add_argument(
        "--snapshot",
        metavar="FOLDER",
        help="start from this output of the snapshot command",
    )
    parser.add_argument("--output", required=True, help="where the tables go")
    parser.add_argument(
        "--checkpoint", required=True, help="where progress and state go"
    )
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument(
        "--interval",
        default=DEFAULT_TRIGGER_INTERVAL,
        help="time between batches (default: %(default)s)",
    )
    pace.add_argument(
        "--drain", action="store_true", help="stop when the input is used up"
    )
    parser.add_argument(
        "--clean",
        type=float,
        metavar="SECONDS",
        help="after --drain, merge each table and remove what this run wrote and has not needed for so long",
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="most files of a data set, or Kafka messages, per batch",
    )
    parser.add_argument(
        "--amounts",
        type=AmountEncoding,
        choices=list(AmountEncoding),
        help="how messages write decimals (default: base64 with --routed, otherwise number)",
    )
    parser.add_argument(
        "--search",
        metavar="URL",
        help="also keep an index per keyed output in this search store",
    )
    parser.add_argument(
        "--publish",
        metavar="SERVERS",
        help=f"the Kafka cluster to which {BrokerCapture.name} sends",
    )
    parser.add_argument(
        "--watch",
        action="store_true",
        help="keep the receipts and logs that freshness reads",
    )


def _add_freshness_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="the output folder of the stream command"
    )
    parser.add_argument(
        "--target",
        type=float,
        default=TARGET_SECONDS,
        help="in seconds (default: %(default)s)",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show (default: %(default)s)",
    )


def _add_topic_arguments(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="read a data folder")
    source.add_argument("--kafka", metavar="SERVERS", help="read Kafka topics")
    source.add_argument(
        "--routed", metavar="FOLDER", help="read the output of the change-capture job"
    )
    source.add_argument(
        "--stored",
        metavar="FOLDER",
        help="read the output of stored-capture or snapshot-topics",
    )
    parser.add_argument(
        "--max-partitions",
        type=int,
        default=MAX_PARTITIONS,
        help="a power of two that no Kafka topic's number of partitions exceeds (default: %(default)s)",
    )


def _add_snapshot_arguments(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="read the exports in a data folder")
    source.add_argument("--jdbc", metavar="URL", help="read the database")
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--output", help="write one folder per topic")
    target.add_argument("--kafka", metavar="SERVERS", help="write to the Kafka topics")


def _add_dashboard_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="the output folder of the stream command"
    )
    parser.add_argument(
        "--tier",
        default="GOLD",
        help="whose latest orders to list (default: %(default)s)",
    )


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """The parameters of an entry point after ``spark`` and ``data_dir``."""
    return list(inspect.signature(job).parameters.values())[2:]


def _build_stream_source(spark: SparkSession, arguments: Namespace) -> TopicSource:
    encoding = {"amounts": arguments.amounts} if arguments.amounts else {}
    if arguments.routed:
        return RoutedTopics(spark, arguments.routed, **encoding)
    if arguments.stored:
        if not arguments.amounts:
            raise SystemExit(
                "--stored needs --amounts: base64 after stored-capture, number after snapshot-topics"
            )
        return StoredTopics(
            spark, arguments.stored, arguments.amounts, arguments.batch_limit
        )
    if arguments.data:
        return DataFolderStream(
            spark,
            arguments.data,
            max_files_per_trigger=arguments.batch_limit,
            **encoding,
        )
    limits = {
        "max_messages_per_trigger": arguments.batch_limit,
        "max_partitions": arguments.max_partitions,
    }
    return KafkaTopics(
        spark,
        arguments.kafka,
        options=arguments.options.get("kafka", {}),
        **limits,
        **encoding,
    )


def _get_source_type(job: type[StreamJob]) -> type[TopicSource]:
    """The kind of source that a job is declared to read."""
    return get_type_hints(job.stream)["source"]
