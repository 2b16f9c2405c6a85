"""Recovery from upstream failures: detect CDC pauses, identify stale rows and repair them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from shopwake.files import Location
from shopwake.functions.times import MINUTE, ceil_millis, period_start
from shopwake.operators.asof import asof_join
from shopwake.operators.changelog import (
    filter_not_null,
    union_all,
    union_tables,
    deduplicate_by_seq,
)
from shopwake.operators.joins import join_dimension
from shopwake.operators.messages import parse_messages, reject_reason
from shopwake.operators.timeline import Timeline, previous
from shopwake.plans.replicas import dumped_at, find_mismatched_rows
from shopwake.schema import DELETE, ORDERS, SNAPSHOT, Table
from shopwake.sinks.tables import save_table
from shopwake.sources.folder import Folder
from shopwake.workspace import materialize, new_folder_path


def pauses(logs: DataFrame, min_seconds: int) -> DataFrame:
    """Find arrival gaps in the unioned change logs during which the database kept committing.

    A gap is the interval between two consecutive arrivals. It is a pause rather than idle time if it delayed changes:
    they were committed after it began and at least ``min_seconds`` before it ended, and did not arrive before its end.
    Such a gap cannot fit in a ``min_seconds`` time bucket, so only each bucket's first and last arrival are sorted.
    """
    arrivals = logs.withColumns(
        {"capture": lit(0), "arrived_ms": unix_millis("arrived_at")}
    )
    buckets = materialize(
        arrivals.groupBy(
            "capture", period_start("arrived_at", min_seconds).alias("period")
        ).agg(
            F.min("arrived_ms").alias("resumed_ms"),
            F.max("arrived_ms").alias("last_ms"),
        )
    )
    gaps = Timeline.fit(buckets, ["capture"], ["period"]).scan(
        buckets, paused_ms=previous("last_ms")
    )
    gap_intervals = gaps.select(
        "capture",
        (col("paused_ms") + 1).alias("source_ts_ms"),
        col("resumed_ms").alias("seq"),
        struct("paused_ms", "resumed_ms").alias("silence"),
    )

    deadline_ms = col("source_ts_ms") + min_seconds * 1000
    delayed = arrivals.filter(col("arrived_ms") >= deadline_ms)
    delayed = delayed.select(
        "capture", "source_table", "seq", "source_ts_ms", "arrived_ms"
    )
    return (
        asof_join(
            delayed.distinct(),
            gap_intervals,
            "capture",
            "source_ts_ms",
            "silence",
            shaped_like=delayed,
        )
        .filter(col("silence.resumed_ms").between(deadline_ms, col("arrived_ms")))
        .groupBy(
            timestamp_millis("silence.paused_ms").alias("paused_at"),
            timestamp_millis("silence.resumed_ms").alias("resumed_at"),
        )
        .agg(
            count("*").alias("held_changes"),
            F.max(col("arrived_ms") - col("source_ts_ms")).alias("max_lag_ms"),
            timestamp_millis(F.max("arrived_ms")).alias("caught_up_at"),
        )
    )


def triage_dead_letters(messages: DataFrame) -> DataFrame:
    """Return each undecodable message in the unioned topics with a ``verdict`` on the affected row.

    Every change carries a full row image, so a lost message is ``superseded`` by a later valid message or tombstone
    with the same key. Otherwise the row is ``stale`` and must be re-read from the database. ``no_key`` means the row
    cannot be identified.
    """
    key_columns = ["source_table", "msg_key"]
    validated = materialize(
        parse_messages(messages).select(
            *key_columns, "seq", reject_reason().alias("reason")
        )
    )
    last_valid = (
        validated.filter(col("reason").isNull())
        .groupBy(key_columns)
        .agg(F.max("seq").alias("last_sound_seq"))
    )
    verdict = (
        when(col("msg_key").isNull(), "no_key")
        .when(col("last_sound_seq") > col("seq"), "superseded")
        .otherwise("stale")
    )
    return join_dimension(
        filter_not_null(validated, "reason"), last_valid, key_columns
    ).select(
        "source_table",
        "seq",
        "msg_key",
        "reason",
        "last_sound_seq",
        verdict.alias("verdict"),
    )


def build_repair_changes(log: DataFrame, dump: DataFrame, table: Table) -> DataFrame:
    """Build the changes that reconcile a log with a dump, with a commit time one millisecond before the dump.

    Rows that are missing or wrong in the log are re-read from the dump, and rows found only in the log are deleted.
    Rows changed since the dump need no repair and must be skipped, as a repair would overwrite the newer change.
    """
    cutoff_ms = ceil_millis(dumped_at(dump))
    changed_ids = log.filter(col("source_ts_ms") >= cutoff_ms).select("id").distinct()
    return (
        find_mismatched_rows(log, dump, table)
        .join(changed_ids, "id", "left_anti")
        .withColumn("row", coalesce("dumped", "logged"))
        .select(
            when(col("dumped").isNull(), DELETE).otherwise(SNAPSHOT).alias("op"),
            (cutoff_ms - 1).alias("source_ts_ms"),
            "id",
            "row.*",
        )
    )


def rebase_log(
    log: DataFrame, dump: DataFrame, table: Table, before_seq: int
) -> DataFrame:
    """Build a log of the dump's rows, with ``seq`` below ``before_seq``, followed by the changes since the dump.

    Snapshot sequence numbers are a fixed offset from the auto-increment ids, so assigning them needs no sort.
    Changes without a commit time fall back to arrival time. An empty dump has no timestamp, so all changes are kept.
    """
    dump_time = dumped_at(dump)
    snapshot = dump.select(
        (before_seq - 1 - (dump.select(F.max("id")).scalar() - col("id"))).alias("seq"),
        dump_time.alias("arrived_at"),
        lit(SNAPSHOT).alias("op"),
        (ceil_millis(dump_time) - 1).alias("source_ts_ms"),
        *table.columns,
    )
    is_after_dump = coalesce(
        col("source_ts_ms") >= ceil_millis(dump_time),
        col("arrived_at") >= dump_time,
        lit(True),
    )
    return snapshot.unionByName(deduplicate_by_seq(log.filter(is_after_dump)))


def capture_pauses(
    spark: SparkSession, data_dir: str, min_seconds: int = MINUTE
) -> DataFrame:
    """Report each CDC pause, how many changes it delayed and when the capture caught up."""
    return pauses(union_tables(Folder(spark, data_dir).logs()), min_seconds)


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify undecodable messages by whether a later message superseded them or their row is stale."""
    return triage_dead_letters(Folder(spark, data_dir).all_messages())


def repair_orders_from_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write repair changes for the orders that are wrong in the log, avoiding a full re-snapshot."""
    folder = Folder(spark, data_dir)
    return save_table(
        build_repair_changes(folder.log(ORDERS), folder.dump(ORDERS), ORDERS), output
    )


def rebase_logs_on_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a new data folder whose logs start from the dumps, so jobs can skip the earlier history."""
    source = Folder(spark, data_dir)
    target = Folder(spark, output or new_folder_path(spark, "rebased"))
    if Location(spark, target.path).children():
        raise FileExistsError(f"{target.path} is not empty.")

    first_seq = union_all(source.logs().values()).agg(F.min("seq")).first()[0] or 0
    order_seq_span = (
        source.dump(ORDERS).agg(F.max("id") - F.min("id") + 1).first()[0] or 0
    )
    for table, log in source.logs().items():
        # Sequence the customer and product snapshot rows before the order rows that reference them.
        before_seq = first_seq if table == ORDERS else first_seq - order_seq_span
        target.append_log(table, rebase_log(log, source.dump(table), table, before_seq))
    return target.log_index()
