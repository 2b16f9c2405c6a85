"""Reconciliation of the document jobs' incremental outputs against a full batch recomputation from the topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct

from shopwake.files import Location
from shopwake.operators.changelog import union_all
from shopwake.plans.capture import initial_snapshot_job
from shopwake.plans.dashboards import BATCH_EQUIVALENTS
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.sources.snapshot import ReplayedLogs, SnapshotThenLiveTopics
from shopwake.sources.topics import TopicSource
from shopwake.streaming.deployment import create_document_jobs, run_concurrently
from shopwake.streaming.job import UpsertJob
from shopwake.workspace import new_folder_path


def compare_documents(
    output_name: str, actual: DataFrame, expected: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare documents by key and return one row with the equal, different, missing and surplus counts."""
    content = struct(*(name for name in expected.columns if name not in keys))
    actual_content = col("found")
    expected_content = col("wanted")
    return (
        actual.select(*keys, content.alias("found"))
        .join(expected.select(*keys, content.alias("wanted")), list(keys), "full")
        .agg(
            lit(output_name).alias("output_name"),
            count_if(actual_content == expected_content).alias("equal_count"),
            count_if(actual_content != expected_content).alias("different_count"),
            count_if(actual_content.isNull()).alias("missing_count"),
            count_if(expected_content.isNull()).alias("surplus_count"),
        )
    )


def audit_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Update the three outputs and count the documents that differ from a batch recomputation.

    The jobs must not be running elsewhere, and no messages should arrive during the audit.
    """
    jobs = create_document_jobs(spark, output, checkpoint)
    run_concurrently(jobs, DataFolderStream(spark, data_dir), interval=None)
    return _audit_outputs(jobs, Folder(spark, data_dir))


def documents_from_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Build the three outputs from a snapshot of the exports and the changes logged since, and audit them.

    The snapshot is published under ``output`` before the first run. Later runs process only new changes.
    """
    output = output or new_folder_path(spark, "documents")
    jobs = create_document_jobs(spark, output, checkpoint)
    snapshot_path = f"{output}/snapshot"
    if not any(Location(spark, job.progress).exists() for job in jobs):
        initial_snapshot_job(spark, data_dir, snapshot_path)
    run_concurrently(
        jobs,
        SnapshotThenLiveTopics(
            spark, snapshot_path, ReplayedLogs(DataFolderStream(spark, data_dir))
        ),
        interval=None,
    )
    return _audit_outputs(
        jobs,
        SnapshotThenLiveTopics(
            spark, snapshot_path, ReplayedLogs(Folder(spark, data_dir))
        ),
    )


def _audit_outputs(jobs: Sequence[UpsertJob], topics: TopicSource) -> DataFrame:
    return union_all(
        compare_documents(
            job.name, job.result(), BATCH_EQUIVALENTS[type(job)](topics), job.keys
        )
        for job in jobs
    )
