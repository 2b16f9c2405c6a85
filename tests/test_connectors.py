"""Tests for the Kafka, JDBC and search index connectors. No connections are opened, and all hostnames are fake."""

import io
import json
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from shopwake.operators.messages import decode
from shopwake.plans.capture import build_snapshot_messages
from shopwake.schema import MESSAGE_SCHEMA, ORDERS, PRODUCTS
from shopwake.sinks import search
from shopwake.sinks.kafka import to_kafka_records
from shopwake.sinks.search import BulkRequestError, SearchIndex, chunk_by_size
from shopwake.sources.database import Database
from shopwake.sources.folder import Folder, DataFolderStream
from shopwake.sources.kafka import KafkaTopics, from_kafka_records
from shopwake.streaming.publishing import BrokerCapture
from shopwake.streaming.revenue import NetRevenue
from tests.comparison import to_sorted_tuples
from tests.shop import at, to_envelope_json, to_epoch_millis, order, product


@dataclass(frozen=True)
class RecordingIndex(SearchIndex):
    """A fake search index that writes each request body to a file in the directory given by ``url``."""

    def post(self, body: bytes) -> dict:
        Path(self.url, uuid.uuid4().hex).write_bytes(body)
        return {"items": []}


def make_bulk_response(*statuses: int) -> io.BytesIO:
    results = (
        {"status": status} | ({} if status in (200, 404) else {"error": {}})
        for status in statuses
    )
    return io.BytesIO(
        json.dumps({"items": [{"index": result} for result in results]}).encode()
    )


def test_kafka_source_starts_from_earliest_offset(spark):
    source = KafkaTopics(
        spark,
        "broker.example:9092",
        max_messages_per_trigger=500,
        options={"minPartitions": "64"},
    )
    assert source.reader_options(ORDERS) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "cdc.ecommerce.orders",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "64",
    }


def test_kafka_batches_are_bounded_by_default(spark):
    assert (
        int(
            KafkaTopics(spark, "broker.example:9092").reader_options(ORDERS)[
                "maxOffsetsPerTrigger"
            ]
        )
        > 0
    )


def test_seq_is_unique_across_kafka_partitions(spark):
    columns = (
        "null AS key",
        "null AS value",
        "id % 4 AS partition",
        "id DIV 4 AS offset",
    )
    records_df = spark.range(12).selectExpr(
        *columns, "timestamp_millis(5) AS timestamp"
    )
    assert len(set(to_sorted_tuples(from_kafka_records(records_df), "seq"))) == 12
    with pytest.raises(PySparkException, match="raise max_partitions"):
        from_kafka_records(records_df, max_partitions=2).collect()


def test_routed_messages_are_published_in_order_per_key(spark, shop, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    changes = [
        order(seq, seq % 5, "d" if seq >= 15 else "u", quantity=seq)
        for seq in range(20)
    ]
    shop.deliver(
        {
            "capture_envelopes": [
                {**change, "payload": to_envelope_json(change, ORDERS)}
                for change in changes[::-1]
            ]
        }
    )
    sent_records = []
    job = BrokerCapture(spark)
    job.send = lambda messages: sent_records.extend(
        to_kafka_records(messages).withColumn("task", spark_partition_id()).collect()
    )
    assert to_sorted_tuples(job.drain(DataFolderStream(spark, shop.path))) == [
        (0, ORDERS.topic, 25)
    ]

    for row_id in range(5):
        key_records = [
            record
            for record in sent_records
            if (record.topic, record.key) == (ORDERS.topic, f'{{"id":{row_id}}}')
        ]
        quantities = [
            record.value and json.loads(record.value)["quantity"]
            for record in key_records
        ]
        assert quantities == [*range(row_id, 20, 5), None]
        assert len({record.task for record in key_records}) == 1


def test_replay_forwards_deletes_for_stale_keys(spark, shop, tmp_path):
    source = DataFolderStream(
        spark, shop.log(ORDERS, order(1, 1), order(2, 2, created_at=at(hours=1))).path
    )
    forwarded = []
    NetRevenue(spark, str(tmp_path / "output")).drain(source)
    shop.log(ORDERS, order(3, 1, "d"))
    replay_job = NetRevenue(spark, str(tmp_path / "output"), forward=forwarded.append)
    assert to_sorted_tuples(replay_job.drain(source), "window_start") == [
        (at(hours=1),)
    ]
    assert to_sorted_tuples(*forwarded, "window_start", "__deleted") == [
        (at(), True),
        (at(hours=1), False),
    ]


def test_kafka_record_order_is_preserved(spark):
    now, later = (at(seconds=seconds).replace(tzinfo=UTC) for seconds in (0, 1))
    positions = [(0, 2**21 - 1, now), (0, 2**21, now), (1, 5, later)]
    records_df = spark.createDataFrame(
        [
            (b"key", f'{{"id":{row_id}}}'.encode(), *position)
            for row_id, position in enumerate(positions)
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == spark.createDataFrame([], MESSAGE_SCHEMA).dtypes
    assert [
        row_id
        for _, row_id in to_sorted_tuples(decode(messages_df, ORDERS), "seq", "id")
    ] == [0, 1, 2]


def test_jdbc_read_is_partitioned_by_id_and_converts_to_keyed_records(
    spark, shop, monkeypatch
):
    source_df = Folder(
        spark, shop.dump(PRODUCTS, at(), product(1, 3), product(2, 90)).path
    ).dump(PRODUCTS)
    mock_load = Mock(
        side_effect=[
            source_df.selectExpr("min(id)", "max(id)"),
            source_df.drop("dumped_at"),
        ]
    )
    monkeypatch.setattr(Database, "load", mock_load)

    dump_df = Database(spark, "jdbc:example://db.example/shop", ranges=4).dump(PRODUCTS)
    expected_options = {
        "dbtable": "products",
        "partitionColumn": "id",
        "lowerBound": 3,
        "upperBound": 90,
        "numPartitions": 4,
    }
    assert expected_options.items() <= mock_load.call_args.kwargs.items()
    assert dump_df.dtypes == source_df.dtypes
    assert all(
        dumped_at.replace(tzinfo=UTC) <= datetime.now(UTC)
        for (dumped_at,) in to_sorted_tuples(dump_df, "dumped_at")
    )
    records_df = to_kafka_records(build_snapshot_messages(dump_df, PRODUCTS))
    assert to_sorted_tuples(records_df, "topic", "key") == [
        (PRODUCTS.topic, '{"id":3}'),
        (PRODUCTS.topic, '{"id":90}'),
    ]


def test_job_forwards_upserts_and_deletes(spark, shop, tmp_path_factory):
    job = NetRevenue(spark)
    requests_dir = tmp_path_factory.mktemp("requests")
    job.drain(DataFolderStream(spark, shop.log(ORDERS, order(1, 1)).path))
    job.forward = RecordingIndex(
        str(requests_dir), "revenue", job.keys, max_bytes=1
    ).write
    job.drain(DataFolderStream(spark, shop.log(PRODUCTS, product(2, 1)).path))

    delete_lines, upsert_lines = sorted(
        path.read_text().splitlines() for path in requests_dir.iterdir()
    )
    assert delete_lines == [
        f'{{"delete":{{"_index":"revenue","_id":"{to_epoch_millis(at())}_UNKNOWN"}}}}'
    ]
    assert (
        upsert_lines[0]
        == f'{{"index":{{"_index":"revenue","_id":"{to_epoch_millis(at())}_HOME"}}}}'
    )
    assert list(json.loads(upsert_lines[1])) == job.result().columns


def test_requests_are_chunked_by_size_limit():
    assert list(chunk_by_size([b"ab", b"cd", b"e", b"too large", b"f"], 4)) == [
        b"abcd",
        b"e",
        b"too large",
        b"f",
    ]
    assert list(chunk_by_size([], 4)) == []


def test_bulk_request_is_retried_on_transient_errors(monkeypatch):
    mock_urlopen = Mock(
        side_effect=[
            HTTPError("", 503, "busy", None, None),
            make_bulk_response(200, 429),
            make_bulk_response(200, 404),
        ]
    )
    monkeypatch.setattr(search, "urlopen", mock_urlopen)
    SearchIndex("https://search.example/", "orders", ["id"], pauses=[0] * 5).send(
        b"lines"
    )
    request = mock_urlopen.call_args.args[0]
    assert (mock_urlopen.call_count, request.full_url, request.data) == (
        3,
        "https://search.example/_bulk",
        b"lines",
    )


@pytest.mark.parametrize(
    ("status", "complaint"), [(400, "refused 1 documents"), (429, "still busy")]
)
def test_indexing_failures_raise_bulk_request_error(monkeypatch, status, complaint):
    monkeypatch.setattr(
        search, "urlopen", lambda *_, **__: make_bulk_response(200, status)
    )
    with pytest.raises(BulkRequestError, match=complaint):
        SearchIndex("https://search.example", "orders", ["id"], pauses=[0, 0]).send(
            b"lines"
        )
