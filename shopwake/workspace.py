"""Materialize intermediate results in the cluster's shared folder so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shopwake.files import ManagedDirectory
from shopwake.session import PLAN_SETTINGS, apply_default_settings

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")

_intermediate_folders: ContextVar[list[ManagedDirectory]] = ContextVar("steps")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shopwake-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so plans that reuse them avoid recomputation.

    The table lasts until the application exits. Reads benefit from column pruning, and joins are planned using its
    actual size.
    """
    apply_default_settings(rows.sparkSession, PLAN_SETTINGS)
    path = new_folder_path(rows.sparkSession, "step")
    folder = ManagedDirectory(
        rows.sparkSession, path, rows.write.options(**options or {}).parquet
    )
    folder.remove_at_exit()
    _intermediate_folders.get([]).append(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def collecting_steps() -> Iterator[list[ManagedDirectory]]:
    """Yield a list that tracks every intermediate table this thread materializes within the block."""
    folders: list[ManagedDirectory] = []
    token = _intermediate_folders.set(folders)
    try:
        yield folders
    finally:
        _intermediate_folders.reset(token)


def materialize_only_result(compute: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it created."""
    with collecting_steps() as folders:
        df = compute(*args)
    result_df = materialize(df)
    for folder in folders:
        folder.remove()
    return result_df


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` in the shared folder to truncate lineage and keep an iterative job's query plan small."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
