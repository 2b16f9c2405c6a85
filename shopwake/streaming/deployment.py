"""Concurrent execution and recovery testing of the three document jobs."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shopwake.functions.times import timestamp_literal
from shopwake.operators.changelog import union_all
from shopwake.plans.dashboards import count_documents, aggregate_orders
from shopwake.schema import CUSTOMERS, ORDERS
from shopwake.sinks.search import build_document_id
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.sources.routed import RoutedTopics
from shopwake.sources.topics import TopicSource
from shopwake.streaming.capture import ChangeCapture
from shopwake.streaming.customer_360 import Customer360
from shopwake.streaming.enriched_orders import EnrichedOrders
from shopwake.streaming.job import DEFAULT_TRIGGER_INTERVAL, StreamJob, UpsertJob
from shopwake.streaming.publishing import SnapshotTopics
from shopwake.streaming.revenue import Revenue5m
from shopwake.workspace import new_folder_path

DOCUMENT_JOBS = (EnrichedOrders, Revenue5m, Customer360)

_log = logging.getLogger(__name__)


class JobsFailedError(RuntimeError):
    """Raised when one or more jobs fail. ``failures`` maps each failed job's name to its exception."""

    def __init__(self, failures: Mapping[str, Exception]):
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in failures.items())
        )
        self.failures = dict(failures)


def create_document_jobs(
    spark: SparkSession, output: str | None = None, checkpoint: str | None = None
) -> list[UpsertJob]:
    """Create the three document jobs, each with a subdirectory named after it under ``output`` and ``checkpoint``."""
    output, checkpoint = output or new_folder_path(
        spark, "documents"
    ), checkpoint or new_folder_path(spark, "checkpoints")
    return [
        job_cls(spark, f"{output}/{job_cls.name}", f"{checkpoint}/{job_cls.name}")
        for job_cls in DOCUMENT_JOBS
    ]


def run_concurrently(
    jobs: Sequence[StreamJob],
    source: TopicSource,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> None:
    """Run jobs until all terminate. Failures are logged immediately and raised at the end; other jobs keep running."""
    active_queries: dict[str, StreamingQuery] = {}
    failures: dict[str, Exception] = {}

    @contextmanager
    def isolate_failure(name: str) -> Iterator[None]:
        try:
            yield
        except (PySparkException, FileNotFoundError) as error:
            _log.error("Job %s failed: %s", name, error)
            failures[name] = error
            active_queries.pop(name, None)

    try:
        for job in jobs:
            with isolate_failure(job.name):
                active_queries[job.name] = job.start(source, interval)
        while active_queries:
            for name, query in list(active_queries.items()):
                with isolate_failure(name):
                    if query.awaitTermination(1):
                        del active_queries[name]
    finally:
        for query in active_queries.values():
            query.stop()
    if failures:
        raise JobsFailedError(failures)


def union_documents(jobs: Sequence[UpsertJob]) -> DataFrame:
    """Union the jobs' output tables, keyed by ``output_name`` and ``doc_id``. Missing columns are filled with nulls."""

    def read_keyed_output(job: UpsertJob) -> DataFrame:
        documents = job.result()
        return documents.select(
            lit(job.name).alias("output_name"),
            build_document_id(documents, job.keys).alias("doc_id"),
            "*",
        )

    return union_all(map(read_keyed_output, jobs))


def is_before_arrival_cutoff(messages: DataFrame, cutoff_time: datetime) -> Column:
    """Build a filter for messages preceding the first arrival at or after ``cutoff_time``; always true if none exists."""
    cutoff_seq = (
        messages.filter(col("arrived_at") >= timestamp_literal(cutoff_time))
        .agg(F.min("seq"))
        .first()[0]
    )
    return lit(True) if cutoff_seq is None else col("seq") < cutoff_seq


def run_all_jobs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Run the three document jobs over the topics and return the document count for each output."""
    jobs = create_document_jobs(spark, output, checkpoint)
    run_concurrently(jobs, DataFolderStream(spark, data_dir), interval=None)
    return count_documents({job.name: job.result() for job in jobs})


def capture_to_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end: route CDC envelopes to topics, build the three outputs, and count documents."""
    output = output or new_folder_path(spark, "documents")
    checkpoint = checkpoint or new_folder_path(spark, "checkpoints")
    capture_job = ChangeCapture(
        spark, f"{output}/{ChangeCapture.name}", f"{checkpoint}/{ChangeCapture.name}"
    )
    capture_job.drain(DataFolderStream(spark, data_dir))
    jobs = create_document_jobs(spark, output, checkpoint)
    run_concurrently(jobs, RoutedTopics(spark, capture_job.output), interval=None)
    return count_documents({job.name: job.result() for job in jobs})


def snapshot_then_live_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Bootstrap the three outputs from a snapshot of the exports, then apply the changes committed since.

    The topics and the publisher's checkpoint are stored under ``output``, so later runs append only new changes and
    jobs that have lost their ``checkpoint`` replay the same snapshot. Returns all documents.
    """
    output = output or new_folder_path(spark, "documents")
    publisher = SnapshotTopics(spark, f"{output}/{SnapshotTopics.name}")
    publisher.drain(DataFolderStream(spark, data_dir))
    jobs = create_document_jobs(spark, output, checkpoint)
    run_concurrently(jobs, publisher.topics, interval=None)
    return union_documents(jobs)


def restart_and_replay(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2025, 5, 5, 12, tzinfo=UTC),
) -> DataFrame:
    """Test recovery of the enriched orders job, reporting aggregates by order status after each of three stages.

    ``stopped``: the job has processed the messages preceding the first one that arrived at or after ``stop_at``.
    ``resumed``: the job has resumed from its checkpoint and processed the remaining messages.
    ``replayed``: the job has lost its checkpoint and reprocessed all messages into the same table.
    The last two stages must produce the same results. The test uses a copy of the topics in the shared folder.
    """
    work_dir = new_folder_path(spark, "drill")
    messages_by_table = {
        table: Folder(spark, data_dir).messages(table) for table in (ORDERS, CUSTOMERS)
    }
    is_before_cutoff = is_before_arrival_cutoff(
        union_all(messages_by_table.values()), stop_at
    )

    def publish_messages(condition: Column) -> None:
        for table, messages in messages_by_table.items():
            Folder(spark, f"{work_dir}/inbox").append_messages(
                table, messages.filter(condition)
            )

    def run_stage(stage: str, checkpoint_name: str) -> DataFrame:
        job = EnrichedOrders(
            spark, f"{work_dir}/output", f"{work_dir}/{checkpoint_name}"
        )
        return aggregate_orders(
            job.drain(DataFolderStream(spark, f"{work_dir}/inbox")),
            lit(stage).alias("stage"),
            "status",
        )

    publish_messages(is_before_cutoff)
    stopped_report = run_stage("stopped", "checkpoint")
    publish_messages(~is_before_cutoff)
    return union_all(
        [
            stopped_report,
            run_stage("resumed", "checkpoint"),
            run_stage("replayed", "fresh-checkpoint"),
        ]
    )
