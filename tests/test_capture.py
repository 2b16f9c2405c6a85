"""Tests for the jobs that write JSON, using a pure Python reference implementation or reading their output back."""

import json
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, now

from shopwake.operators.messages import decode
from shopwake.plans.capture import (
    envelope_chain_breaks,
    envelope_column_changes,
    initial_snapshot_job,
)
from shopwake.plans.dashboards import export_search_bulk_files
from shopwake.plans.enrichment import enriched_orders
from shopwake.plans.topics import topic_schema_drift
from shopwake.schema import CUSTOMERS, ORDERS, PRODUCTS, TABLES
from shopwake.sinks.bulk_files import read_bulk_files, write_bulk_files
from shopwake.sources.folder import Folder
from shopwake.sources.snapshot import ReplayedLogs
from shopwake.streaming.audit import documents_from_snapshot
from shopwake.streaming.capture import change_capture_job
from shopwake.streaming.deployment import capture_to_documents, create_document_jobs
from tests.comparison import assert_same_rows, records, to_sorted_tuples
from tests.messy import generate_messy_data
from tests.shop import at, customer, to_envelope_json, to_epoch_millis, order, product


def try_parse_json(text: str | None):
    try:
        return json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return None


def expected_routed_messages(
    envelopes: list[dict], tables: tuple[str, ...]
) -> list[tuple]:
    messages = []
    for record in envelopes:
        match try_parse_json(record["payload"]):
            case {
                "op": "c" | "u" | "d" | "r" as op,
                "source": {"db": "ecommerce", **source},
                **images,
            }:
                row = images.get("before" if op == "d" else "after")
                table = source.get("table")
            case _:
                continue
        if table in tables and isinstance(row, dict):
            topic_and_id = (
                f"cdc.ecommerce.{table}",
                row["id"] if type(row.get("id")) is int else None,
            )
            source_ts_ms = source.get("ts_ms")
            deleted = str(op == "d").lower()
            payload = {
                **row,
                "__op": op,
                "__table": table,
                "__source_ts_ms": source_ts_ms,
                "__deleted": deleted,
            }
            messages.append(
                (
                    record["seq"],
                    False,
                    *topic_and_id,
                    op,
                    source_ts_ms,
                    deleted,
                    payload,
                )
            )
            messages += [
                (record["seq"], True, *topic_and_id, None, None, None, None)
            ] * (op == "d")
    return messages


def with_parsed_payloads(messages_df) -> list[tuple]:
    return [
        (*row[:-1], try_parse_json(row[-1])) for row in to_sorted_tuples(messages_df)
    ]


def test_routing_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    envelopes = records(Folder(spark, data_dir).envelopes().orderBy("seq"))
    expected = expected_routed_messages(envelopes, ("orders", "customers", "products"))
    assert with_parsed_payloads(change_capture_job(spark, data_dir)) == expected


def test_routing_resumes_from_checkpoint_and_respects_table_allowlist(
    spark, shop, tmp_path
):
    envelopes = generate_messy_data()["capture_envelopes"]
    tables = ("orders", "products")
    for batch in (envelopes[:200], envelopes[200:]):
        shop.deliver({"capture_envelopes": batch})
        routed_df = change_capture_job(
            spark,
            shop.path,
            str(tmp_path / "topics"),
            str(tmp_path / "checkpoint"),
            tables,
        )
    assert with_parsed_payloads(routed_df) == expected_routed_messages(
        envelopes, tables
    )
    assert {path.name for path in tmp_path.glob("topics/topic=*")} == {
        f"topic=cdc.ecommerce.{name}" for name in tables
    }


def make_order_envelope(before: str, after: str, op: str) -> str:
    return f'{{"before":{before},"after":{after},"op":"{op}","source":{{"db":"ecommerce","table":"orders"}}}}'


def test_routing_preserves_edge_case_json_values(spark, shop):
    rows = [
        '{"id":"x","big":12345678901234567890.123456789,"text":"1","nested":{"a":[null,true]},"__op":"stale"}',
        '{"id":1,"twice":1,"twice":2}',
        f'{{"id":2,\n"huge":1e400,"long":{"7" * 42},"text":"}}\\n{{","empty":{{}}}}',
        "{ }",
    ]
    payloads = [make_order_envelope("5", row, "c") for row in rows]
    routed_df = change_capture_job(
        spark, shop.payloads("capture_envelopes", *payloads).path
    )
    envelopes = [
        {"seq": seq, "payload": payload} for seq, payload in enumerate(payloads, 1)
    ]
    assert with_parsed_payloads(routed_df) == expected_routed_messages(
        envelopes, ("orders",)
    )


def test_audits_compare_numbers_without_precision_loss(spark, shop):
    first, second, third = (
        f'{{"id":1,"rate":12345678.9000000000{digit}0}}' for digit in "123"
    )
    payloads = [
        make_order_envelope("null", first, "c"),
        make_order_envelope(second, third, "u"),
    ]
    shop.payloads("capture_envelopes", *payloads)
    changes = to_sorted_tuples(
        envelope_column_changes(spark, shop.path), "old_value", "new_value"
    )
    assert changes == [("12345678.900000000020", "12345678.900000000030")]
    assert to_sorted_tuples(
        envelope_chain_breaks(spark, shop.path), "seq", "reason"
    ) == [(2, "image_mismatch")]


def test_schema_drift_counts_every_decodable_message(spark, shop):
    values = [
        '1, "a": "last"',
        '"1"',
        "1e400",
        "9" * 42,
        '{"b": 1, "b": 2}',
        '["x"]',
        "false",
        "null",
    ]
    shop.payloads(
        "order_topic",
        *(f'{{"a": {value}}}' for value in values),
        '{"after": {"a": "{"}}',
    )
    type_counts = dict(
        to_sorted_tuples(
            topic_schema_drift(spark, shop.path), "json_type", "message_count"
        )
    )
    assert type_counts == {
        "string": 3,
        "number": 2,
        "object": 1,
        "array": 1,
        "boolean": 1,
        "null": 1,
    }


def test_snapshot_is_idempotent_and_decodes_to_dump_rows(
    spark, messy_dir, tmp_path, as_if_large
):
    initial_snapshot_job(spark, messy_dir, str(tmp_path))
    messages_df = initial_snapshot_job(spark, messy_dir, str(tmp_path))
    assert all(
        key == f'{{"id":{row_id}}}'
        for row_id, key in to_sorted_tuples(messages_df, "row_id", "msg_key")
    )
    assert (
        pq.read_table(tmp_path).num_rows
        == spark.read.parquet(str(tmp_path)).count()
        == messages_df.count()
    )
    for table in TABLES:
        topic_df = messages_df.filter(col("topic") == table.topic)
        decoded_df = decode(
            topic_df.select(lit(0).alias("seq"), now().alias("arrived_at"), "payload"),
            table,
        )
        dump_df = Folder(spark, messy_dir).dump(table)
        assert_same_rows(
            decoded_df.select(table.columns), dump_df.select(table.columns)
        )
        assert set(to_sorted_tuples(decoded_df, "op", "source_ts_ms")) == {
            ("r", to_epoch_millis(records(dump_df)[0]["dumped_at"]))
        }


def test_envelopes_propagate_to_documents(spark, shop, tmp_path):
    changes = [
        (customer(1, 1, tier="GOLD"), CUSTOMERS),
        (product(2, 1), PRODUCTS),
        (order(3, 7, amount="12.34"), ORDERS),
        (order(4, 7, "d"), ORDERS),
        (order(5, 8, amount="0.66", created_at=at(hours=1)), ORDERS),
    ]
    output_dir = str(tmp_path / "output")
    for batch in (changes[:3], changes[3:]):
        shop.deliver(
            {
                "capture_envelopes": [
                    {**change, "payload": to_envelope_json(change, table)}
                    for change, table in batch
                ]
            }
        )
        counts_df = capture_to_documents(
            spark, shop.path, output_dir, str(tmp_path / "checkpoint")
        )

    assert to_sorted_tuples(counts_df) == [
        ("customer-360", 1),
        ("enriched-orders", 2),
        ("revenue-5m", 1),
    ]
    orders_df, windows_df, profiles_df = (
        job.result() for job in create_document_jobs(spark, output_dir)
    )
    assert to_sorted_tuples(orders_df, "order_id", "total_amount", "customer_tier") == [
        (7, 12.34, "GOLD"),
        (8, 0.66, "GOLD"),
    ]
    assert to_sorted_tuples(
        windows_df, "window_start", "category", "total_revenue"
    ) == [(at(), "HOME", 12.34)]
    assert to_sorted_tuples(profiles_df, "customer_id", "total_spend") == [(1, 13.0)]


def test_documents_bootstrap_from_snapshot_and_apply_later_changes(
    spark, shop, tmp_path
):
    dumped_at = at(seconds=100)
    job_dirs = (str(tmp_path / "output"), str(tmp_path / "checkpoint"))
    shop.dump(CUSTOMERS, dumped_at, customer(0, 9, tier="GOLD")).dump(
        PRODUCTS, dumped_at, product(0, 9)
    )
    shop.dump(ORDERS, dumped_at, order(0, 1, customer_id=9, product_id=9))
    shop.log(
        ORDERS, order(100, 1, customer_id=9), order(101, 2, customer_id=9, product_id=9)
    )
    documents_from_snapshot(spark, shop.path, *job_dirs)
    shop.log(CUSTOMERS, customer(102, 9, "u")).log(
        ORDERS, order(103, 3, customer_id=9, created_at=at(hours=1))
    )
    audit_df = documents_from_snapshot(spark, shop.path, *job_dirs)

    assert to_sorted_tuples(audit_df) == [
        ("customer-360", 1, 0, 0, 0),
        ("enriched-orders", 3, 0, 0, 0),
        ("revenue-5m", 1, 0, 0, 0),
    ]
    orders_df, windows_df, profiles_df = (
        job.result() for job in create_document_jobs(spark, job_dirs[0])
    )
    assert to_sorted_tuples(orders_df, "order_id", "customer_tier") == [
        (1, "GOLD"),
        (2, "GOLD"),
        (3, "STANDARD"),
    ]
    assert to_sorted_tuples(windows_df, "category", "order_count") == [("HOME", 2)]
    assert to_sorted_tuples(profiles_df, "order_count") == [(3,)]


def test_documents_from_sample_snapshot_match_recomputation(spark, data_root):
    audit_rows = records(documents_from_snapshot(spark, str(data_root / "sf0.01")))
    assert all(
        row["equal_count"] > 100 and not any(list(row.values())[2:])
        for row in audit_rows
    )


def test_replayed_logs_round_trip_through_decode(spark, messy_dir):
    source = ReplayedLogs(Folder(spark, messy_dir))
    assert_same_rows(decode(source.messages(ORDERS), ORDERS), source.changes(ORDERS))


def test_export_contains_each_document_once(spark, messy_dir, tmp_path):
    export_search_bulk_files(spark, messy_dir, str(tmp_path))
    exported = records(export_search_bulk_files(spark, messy_dir, str(tmp_path)))

    expected = {}
    for row in records(
        enriched_orders(*map(Folder(spark, messy_dir).changes, (ORDERS, CUSTOMERS)))
    ):
        row["event_time"] = f"{row['event_time'].isoformat(timespec='microseconds')}Z"
        expected[str(row["order_id"])] = {
            name: value for name, value in row.items() if value is not None
        }
    assert len(exported) == len(expected)
    assert sum(
        file.read_bytes().count(b"\n") for file in tmp_path.glob("*/*.txt")
    ) == 2 * len(expected)
    assert {row["doc_id"]: json.loads(row["document"]) for row in exported} == expected
    assert all(row["field_count"] == len(expected[row["doc_id"]]) for row in exported)


def test_bulk_files_respect_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shopwake.sinks.bulk_files._DOCUMENTS_PER_SHARD", 700)
    max_bytes = 4096
    lengths = [number % 70 for number in range(3000)] + [300, 5000]
    documents = {
        str(key): json.dumps({"text": "é" * length}, ensure_ascii=False)
        for key, length in enumerate(lengths)
    }
    documents["quoting"] = json.dumps({"text": '{"index":{'})
    documents_df = spark.createDataFrame(
        list(documents.items()), "doc_id string, document string"
    )
    write_bulk_files(
        documents_df.withColumn("index_name", lit("notes")), str(tmp_path), max_bytes
    )

    actual_df = read_bulk_files(spark, str(tmp_path))
    assert to_sorted_tuples(actual_df, "doc_id", "document") == sorted(
        documents.items()
    )
    for (file_uri,) in set(to_sorted_tuples(actual_df, "bulk_file")):
        content = Path(urlparse(file_uri).path).read_bytes()
        lines = content.decode().splitlines()
        assert content.endswith(b"\n") and (
            len(content) <= max_bytes or len(lines) == 2
        )
        assert [
            documents[json.loads(action)["index"]["_id"]] for action in lines[::2]
        ] == lines[1::2]
