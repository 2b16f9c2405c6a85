"""Sink that sends a job's upserts and deletes to a search engine's ``_bulk`` HTTP endpoint.

Spark builds the request lines; each task only batches its partition into requests and posts them. Document ids are
derived from the keys, so retrying a task or batch is idempotent.
"""

import json
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, concat, concat_ws, lit, struct, unix_millis, when
from pyspark.sql.types import TimestampType

from shopwake.functions.json_text import to_json_line
from shopwake.sinks.bulk_files import MAX_REQUEST_BYTES, build_action_line
from shopwake.sinks.tables import DELETED_COLUMN

_RETRYABLE_STATUSES = (HTTPStatus.TOO_MANY_REQUESTS, HTTPStatus.SERVICE_UNAVAILABLE)
_TIMEOUT_SECONDS = 60


class BulkRequestError(RuntimeError):
    """Raised when the search engine rejects documents or retries are exhausted."""


@dataclass(frozen=True)
class SearchIndex:
    """A search index at ``url``. Use :meth:`write` as the ``forward`` callback of a job with the same ``keys``."""

    url: str
    name: str
    keys: Sequence[str]
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_bytes: int = MAX_REQUEST_BYTES
    # Backoff delay in seconds before each request attempt.
    pauses: Sequence[float] = (0, 1, 4, 16, 64)

    def write(self, changes: DataFrame) -> None:
        """Apply changes with unique keys, as returned by :meth:`~shopwake.sinks.tables.KeyedTable.upsert`."""
        self.entries(changes).foreachPartition(self._send_all)

    def entries(self, changes: DataFrame) -> DataFrame:
        """Build the bulk request lines for each row."""
        doc_id = build_document_id(changes, self.keys)
        document = to_json_line(
            struct(*changes.drop(DELETED_COLUMN).columns), keep_nulls=False
        )
        delete_entry = build_action_line("delete", lit(self.name), doc_id)
        upsert_entry = concat(
            build_action_line("index", lit(self.name), doc_id), lit("\n"), document
        )
        return changes.select(
            when(col(DELETED_COLUMN), delete_entry)
            .otherwise(upsert_entry)
            .alias("entry")
        )

    def post(self, body: bytes) -> dict:
        """Post a single bulk request and return the parsed response."""
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        with urlopen(
            Request(f"{self.url.rstrip('/')}/_bulk", body, headers),
            timeout=_TIMEOUT_SECONDS,
        ) as response:
            return json.load(response)

    def send(self, body: bytes) -> None:
        """Post a bulk request, retrying the whole request with backoff on transient failures."""
        for delay in self.pauses:
            time.sleep(delay)
            try:
                response = self.post(body)
            except HTTPError as error:
                if error.code in _RETRYABLE_STATUSES:
                    continue
                raise
            failed = [
                result
                for item in response["items"]
                for result in item.values()
                if "error" in result
            ]
            if not failed:
                return
            if rejected := [
                result
                for result in failed
                if result["status"] not in _RETRYABLE_STATUSES
            ]:
                raise BulkRequestError(
                    f"{self.name} refused {len(rejected)} documents, the first with {rejected[0]}"
                )
        raise BulkRequestError(
            f"{self.name} was still busy after {len(self.pauses)} attempts."
        )

    def _send_all(self, rows: Iterable[Row]) -> None:
        for body in chunk_by_size(
            (f"{row.entry}\n".encode() for row in rows), self.max_bytes
        ):
            self.send(body)


def build_document_id(documents: DataFrame, keys: Sequence[str]) -> Column:
    """Build a document id by concatenating the key columns with ``_``, using epoch milliseconds for timestamps."""
    timestamp_columns = {
        column.name
        for column in documents.schema
        if isinstance(column.dataType, TimestampType)
    }
    return concat_ws(
        "_", *(unix_millis(key) if key in timestamp_columns else key for key in keys)
    )


def chunk_by_size(entries: Iterable[bytes], max_bytes: int) -> Iterator[bytes]:
    """Batch entries into request bodies of at most ``max_bytes``. An oversized entry gets its own body."""
    body = bytearray()
    for entry in entries:
        if body and len(body) + len(entry) > max_bytes:
            yield bytes(body)
            body.clear()
        body += entry
    if body:
        yield bytes(body)
