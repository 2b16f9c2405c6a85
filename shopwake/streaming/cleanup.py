"""Cleanup of storage that the document jobs no longer need."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopwake.operators.changelog import union_all
from shopwake.schema import TABLES
from shopwake.sources.folder import Folder
from shopwake.sources.stored import StoredTopics
from shopwake.streaming.deployment import (
    is_before_arrival_cutoff,
    create_document_jobs,
    run_concurrently,
)
from shopwake.workspace import new_folder_path

_REPORT_SCHEMA = "stage string, output_name string, document_count bigint, stored_rows bigint, freed_bytes bigint"


def output_cleanup_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    grace_seconds: int = 0,
    stop_at: datetime = datetime(2025, 5, 5, 12, tzinfo=UTC),
) -> DataFrame:
    """Run the three document jobs in two stages, clean up their storage after each, and report what is retained.

    ``stopped``: the jobs have processed the messages preceding the first one that arrived at or after ``stop_at``.
    ``resumed``: the jobs have resumed from their cleaned checkpoints and processed the remaining messages.
    ``stored_rows`` counts the rows in all of an output's files, including obsolete ones. Any excess over
    ``document_count`` comes from files within the grace period or written by an earlier run. The jobs read a copy of
    the topics stored under ``checkpoint``.
    """
    checkpoint = checkpoint or new_folder_path(spark, "checkpoints")
    jobs = create_document_jobs(spark, output, checkpoint)
    input_topics = StoredTopics(spark, f"{checkpoint}/inbox")
    folder = Folder(spark, data_dir)
    messages = union_all(
        folder.messages(table).withColumn("topic", lit(table.topic)) for table in TABLES
    )
    is_before_cutoff = is_before_arrival_cutoff(messages, stop_at)

    report_rows = []
    for stage, condition in (
        ("stopped", is_before_cutoff),
        ("resumed", ~is_before_cutoff),
    ):
        input_topics.append(stage, messages.filter(condition))
        run_concurrently(jobs, input_topics, interval=None)
        for job in jobs:
            freed_bytes = job.clean(grace_seconds)
            report_rows.append(
                (
                    stage,
                    job.name,
                    job.result().count(),
                    job.table.stored_rows().count(),
                    freed_bytes,
                )
            )
    return spark.createDataFrame(report_rows, _REPORT_SCHEMA)
