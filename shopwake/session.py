"""Spark session configuration tuned for these jobs. None of these settings affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"

# Keep streaming state on disk rather than on the heap, and checkpoint only its changelog with each batch.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings the query plans rely on at scale. Jobs apply these to whichever session they are given.
PLAN_SETTINGS = {
    # Optimize skewed joins even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the legacy default, this encoding has statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # IN filters up to this size also skip Parquet pages between the keys, not just those outside their min/max range.
    IN_FILTER_THRESHOLD_SETTING: "256",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Share cores between concurrent streams so that one stream's backlog does not block the others.
    "spark.scheduler.mode": "FAIR",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch overflows the default codegen cache. These let all batches and streams reuse generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    conf = (
        SparkConf()
        .setAppName("shopwake")
        .setAll(list({**_STARTUP_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    apply_default_settings(
        spark, {"spark.sql.session.timeZone": "UTC", **PLAN_SETTINGS}
    )
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless the cluster or the user has already set it."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Run streams started in this block in the named scheduler pool, unless the caller has already set one."""
    sc = spark.sparkContext
    key = "spark.scheduler.pool"
    previous_pool = sc.getLocalProperty(key)
    sc.setLocalProperty(key, previous_pool or name)
    try:
        yield
    finally:
        sc.setLocalProperty(key, previous_pool)
