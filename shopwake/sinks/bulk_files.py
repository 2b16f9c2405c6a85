"""Size-limited bulk request files for a search engine, with an action line and a document line per document."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    from_json,
    lit,
    octet_length,
    pmod,
    split,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from shopwake.files import escape_glob
from shopwake.functions.times import floor_div
from shopwake.sinks.partitions import replace_partitions

MAX_REQUEST_BYTES = 2 * 1024 * 1024

# Enough for about ten requests per shard, of which only the last is partially filled.
_DOCUMENTS_PER_SHARD = 50_000

# Prefix of every action line. It cannot occur in a flat document, because quotes inside strings are escaped.
_ACTION_PREFIX = '{"index":{'


def build_action_line(action: str, index_name: Column, doc_id: Column) -> Column:
    """Build the bulk API action line to ``index`` or ``delete`` a document."""
    return to_json(
        struct(struct(index_name.alias("_index"), doc_id.alias("_id")).alias(action))
    )


def write_bulk_files(
    documents: DataFrame, path: str, max_bytes: int = MAX_REQUEST_BYTES
) -> None:
    """Replace the export at ``path`` with ``documents (index_name, doc_id, document)``, which are flat JSON objects.

    Documents are sharded by id, then bucketed into requests by their starting byte offset within the shard. Each
    request reserves headroom for its last document to cross the bucket boundary. A document larger than the headroom
    gets its own request.
    """
    spark = documents.sparkSession
    headroom = max_bytes // 16
    action = build_action_line("index", col("index_name"), col("doc_id"))
    entries = documents.select(
        "doc_id",
        pmod(
            xxhash64("doc_id"), lit(documents.count() // _DOCUMENTS_PER_SHARD + 1)
        ).alias("shard"),
        concat(action, lit("\n"), "document").alias("entry"),
    )

    size = octet_length("entry") + 1
    preceding_window = (
        Window.partitionBy("shard")
        .orderBy("doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zeroifnull(F.sum(when(size <= headroom, size)).over(preceding_window))
    bucket_id = floor_div(offset, max_bytes - headroom).cast("string")
    oversized_id = concat(lit("large-"), count("*").over(preceding_window))
    requests = entries.select(
        "entry",
        concat_ws(
            "-", "shard", when(size <= headroom, bucket_id).otherwise(oversized_id)
        ).alias("request"),
    )
    writer = requests.write.partitionBy("request").options(
        compression="none", lineSep="\n"
    )
    replace_partitions(spark, path, "request", writer.text)


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export as ``doc_id, index_name, document, bulk_file``."""
    entries = spark.read.text(
        escape_glob(path), lineSep=_ACTION_PREFIX, recursiveFileLookup=True
    ).filter("value <> ''")
    lines = split("value", "\n")
    action = from_json(
        concat(lit(_ACTION_PREFIX), lines[0]), "index struct<_index:string,_id:string>"
    )["index"]
    return entries.select(
        action["_id"].alias("doc_id"),
        action["_index"].alias("index_name"),
        lines[1].alias("document"),
        col("_metadata.file_path").alias("bulk_file"),
    )
