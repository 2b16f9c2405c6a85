"""Partitioned output for external readers: plain ``column=value`` directories that store each row once.

Each run writes its partitions to a staging directory and then swaps them in, so a failed write leaves the old ones in
place. Replaced partitions are not deleted but moved under ``_superseded``, which Parquet and text readers ignore.
"""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shopwake.files import Location, ManagedDirectory, escape_glob
from shopwake.session import PLAN_SETTINGS, apply_default_settings

SUPERSEDED_DIR = "_superseded"


def replace_partitions(
    spark: SparkSession,
    path: str,
    column: str,
    write_fn: Callable[[str], None],
    partition_value: str | None = None,
) -> None:
    """Replace all partitions at ``path`` with the output of ``write_fn``, or only ``partition_value`` if given."""
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    apply_default_settings(spark, PLAN_SETTINGS)
    output_dir = Location(spark, path)
    staging_dir = ManagedDirectory(spark, f"{path}/_staged-{run_id}", write_fn)

    def is_target_partition(name: str) -> bool:
        return (
            name.startswith(f"{column}=")
            if partition_value is None
            else name == f"{column}={partition_value}"
        )

    for name in filter(is_target_partition, output_dir.children()):
        output_dir.rename_child(name, f"{SUPERSEDED_DIR}/{run_id}/{name}")
    for name in filter(is_target_partition, staging_dir.children()):
        output_dir.rename_child(f"_staged-{run_id}/{name}", name)
    staging_dir.remove()


def save_partitions(
    df: DataFrame, path: str, column: str, partition_value: str | None = None
) -> DataFrame:
    """Replace partitions of the Parquet dataset at ``path`` with ``df`` and return the full updated dataset."""
    replace_partitions(
        df.sparkSession,
        path,
        column,
        df.write.partitionBy(column).parquet,
        partition_value,
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(escape_glob(path))
        .select(df.columns)
    )
