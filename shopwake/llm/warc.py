"""Read and write Zstandard-compressed WARC archives of web pages."""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    nullif,
    sha2,
    struct,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shopwake.files import Location, escape_glob
from shopwake.llm.arrays import batch_by_size
from shopwake.llm.frames import broadcast_if_small, limit_arrow_batch_size
from shopwake.llm.warc_format import (
    EMPTY_SKIPPABLE_FRAME,
    WarcRecord,
    format_archive,
    format_record,
    parse_archive,
)
from shopwake.operators.joins import join_dimension
from shopwake.workspace import materialize

SUFFIX = ".warc.zst"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 2 * 1024 * 1024

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 * 1024 * 1024,
) -> None:
    """Write one WARC record per row of ``pages (page_id, url, html)`` to archives in the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the lowest id become response records and
    the rest become revisit records. Each archive holds at most ``archive_bytes`` of records, or one oversized record.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. A page with a null id is written as a
    revisit of a page with an id where possible. Duplicate rows each produce a record. Other columns are ignored.
    """
    limit_arrow_batch_size(pages)
    df = pages.select(
        "page_id",
        "url",
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    df = df.withColumns(
        {"size": length("payload"), "digest": unhex(sha2("payload", 256))}
    )
    originals = df.where(col("size") >= min_revisit_bytes).groupBy("digest")
    originals = originals.agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    df = df.join(broadcast_if_small(originals.drop("copies")), "digest", "left")
    df = df.withColumn("original", nullif("original", "page_id"))
    df = df.withColumn(
        "payload", when(col("original").isNull(), col("payload")).otherwise(lit(b""))
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(warc_date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for archive_records in batch_by_size(records, len, archive_bytes):
            yield pa.record_batch(
                {"archive": pa.array([format_archive(archive_records)], pa.binary())}
            )

    # Spark's text writer writes bytes unchanged, supports any file system, and commits only one attempt per task. It
    # always appends a line separator to each row, so use an empty skippable frame, which Zstandard readers ignore.
    archives = df.mapInArrow(build_archives, "archive binary").select(
        col("archive").cast("string")
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        path, compression="none", lineSep=EMPTY_SKIPPABLE_FRAME.decode()
    )
    output_dir = Location(pages.sparkSession, path)
    for name in output_dir.children():
        if name.endswith(".txt"):
            output_dir.rename_child(name, name.removesuffix(".txt") + SUFFIX)


def read_archives(
    spark: SparkSession,
    path: str,
    stream_above_bytes: int = 64 * 1024 * 1024,
    max_record_bytes: int = 1024**3,
) -> DataFrame:
    """Read archives at or under ``path``, one row per record: ``archive, offset, length, headers, payload, error``.

    Validates the WARC version, mandatory headers, content length, digests and frame checksum. A record that is invalid
    or exceeds ``max_record_bytes`` has an ``error`` instead of headers and payload. The result is empty if there are
    no archives.

    Spark loads each archive fully into a task's memory. Archives larger than ``stream_above_bytes`` are streamed
    through Arrow's file systems instead, so memory usage does not depend on their size.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    files = reader.load(escape_glob(path))
    is_small = col("length") <= stream_above_bytes
    small_files = files.where(is_small).select("path", "content")
    large_files = files.where(~is_small).select(
        "path", lit(None).cast("binary").alias("content")
    )

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, content in zip(batch["path"].to_pylist(), batch["content"]):
                with (
                    pa.BufferReader(content.as_buffer())
                    if content.is_valid
                    else _open(uri)
                ) as stream:
                    yield from _to_record_batches(
                        uri, parse_archive(stream, max_record_bytes)
                    )

    return small_files.unionByName(large_files).mapInArrow(
        extract_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Build a page inventory from the output of ``read_archives``, resolving revisit records to their responses.

    The result has ``page_id, url, record_type``, the ``payload_bytes`` and ``payload_digest`` of the stored payload,
    ``refers_to`` (the page id of a revisit's response) and ``error``. Only ``error`` is set for corrupt records.
    """

    def get_header(name: str) -> Column:
        return try_element_at("headers", lit(name))

    inventory = records.select(
        get_header("warc-page-id").try_cast("long").alias("page_id"),
        get_header("warc-target-uri").alias("url"),
        get_header("warc-type").alias("record_type"),
        coalesce(get_header("warc-refers-to"), get_header("warc-record-id")).alias(
            "stored_in"
        ),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "error",
    )
    inventory = materialize(
        inventory.where(
            col("record_type").isin("response", "revisit") | col("error").isNotNull()
        )
    )
    responses = inventory.where(col("record_type") == "response").groupBy("stored_in")
    responses = responses.agg(
        F.min(struct("page_id", "payload_bytes", "payload_digest")).alias("response")
    )
    missing_response_error = when(
        col("response").isNull(), lit("the response that it revisits is missing")
    )
    return join_dimension(inventory, responses, ["stored_in"]).select(
        *(
            "page_id",
            "url",
            "record_type",
            "response.payload_bytes",
            "response.payload_digest",
        ),
        when(col("record_type") == "revisit", col("response.page_id")).alias(
            "refers_to"
        ),
        coalesce("error", missing_response_error).alias("error"),
    )


def _format_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    size: int,
    digest: bytes,
    original: int | None,
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is not None:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Truncated": "length",
        }
    return format_record(headers, _HTTP_HEADER_TEMPLATE.format(size).encode() + payload)


def _make_record_id(page_id: int | None, digest: bytes) -> str:
    """Return a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest.hex()}').urn}>"


def _open(uri: str) -> BinaryIO:
    file_system, path = pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe="/:@")
    )
    return io.BufferedReader(file_system.open_input_file(path), _BATCH_BYTES)


def _to_record_batches(
    uri: str, records: Iterable[WarcRecord]
) -> Iterator[pa.RecordBatch]:
    for batch in batch_by_size(
        records, lambda record: record.length + len(record.payload or b""), _BATCH_BYTES
    ):
        yield pa.RecordBatch.from_pylist(
            [{"archive": uri, **vars(record)} for record in batch], _RECORD_SCHEMA
        )
