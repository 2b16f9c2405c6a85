"""Tests for the CLI, run in the shared test Spark session."""

from pathlib import Path

import pytest

from shopwake.catalog import discover_entry_points
from shopwake.cli import main
from shopwake.plans.dashboards import gold_tier_orders
from shopwake.schema import CUSTOMERS, ORDERS
from shopwake.sinks.tables import load_table
from tests.comparison import to_sorted_tuples
from tests.shop import at, customer, to_envelope_json, order


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_entry_points())


def test_documentation_lists_every_job():
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in discover_entry_points() if f"| `{name}` |" not in docs_text
    ] == []


def test_run_passes_parameters_and_saves_the_result(spark, shop, tmp_path):
    shop.log(ORDERS, order(1, 1), order(100, 2))
    output_dir = str(tmp_path / "saved")
    main(
        [
            "run",
            "orders_as_of",
            "--data",
            shop.path,
            "--moment",
            "2025-05-05T14:01+04:00",
            "--save",
            output_dir,
        ]
    )
    assert to_sorted_tuples(load_table(spark, output_dir), "id") == [(1,)]


def test_dashboard_shows_streaming_output(spark, shop, tmp_path, capsys):
    shop.topic(CUSTOMERS, customer(1, 1, tier="GOLD")).topic(
        ORDERS, order(2, 1), order(3, 2, created_at=at(hours=1))
    )
    output_dir = str(tmp_path / "output")
    main(
        [
            "stream",
            "--data",
            shop.path,
            "--output",
            output_dir,
            "--checkpoint",
            str(tmp_path / "checkpoint"),
            "--drain",
        ]
    )
    main(["dashboard", "--output", output_dir])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert all(
        text in stdout
        for text in (
            "|enriched-orders|2|",
            "|UNKNOWN|1|1|10.0|",
            "|GOLD|20.0|2|",
            "|2|ref-2|",
        )
    )


def test_change_log_job_is_rejected_with_kafka_source(spark, tmp_path):
    dir_args = ["--output", str(tmp_path), "--checkpoint", str(tmp_path)]
    with pytest.raises(SystemExit, match="--data: stuck-orders$"):
        main(
            [
                "stream",
                "--jobs",
                "dead-letters",
                "stuck-orders",
                "--kafka",
                "broker.example:9092",
                *dir_args,
            ]
        )


def test_second_snapshot_makes_the_first_obsolete(spark, shop, tmp_path, capsys):
    shop.dump(ORDERS, at(), order(1, 7))
    for _ in range(2):
        main(
            [
                "snapshot",
                "--data",
                shop.path,
                "--output",
                str(tmp_path / "out" / "snapshot"),
            ]
        )
    main(["obsolete", str(tmp_path / "out")])
    (obsolete_path,) = capsys.readouterr().out.splitlines()
    assert obsolete_path.startswith(f"{tmp_path}/out/snapshot/_superseded/")
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/snapshot"), "topic", "row_id"
    ) == [(ORDERS.topic, 7)]


def test_streams_bootstrap_from_snapshot(spark, shop, tmp_path):
    shop.dump(CUSTOMERS, at(), customer(0, 1, tier="GOLD")).topic(
        ORDERS, order(0, 6), order(5, 7)
    )
    main(["snapshot", "--data", shop.path, "--output", f"{tmp_path}/snapshot"])
    dir_args = [
        "--data",
        shop.path,
        "--output",
        f"{tmp_path}/output",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    main(
        [
            "stream",
            *dir_args,
            "--jobs",
            "enriched-orders",
            "--snapshot",
            f"{tmp_path}/snapshot",
            "--drain",
        ]
    )
    assert to_sorted_tuples(
        gold_tier_orders(spark, shop.path, f"{tmp_path}/output"), "order_id"
    ) == [(7,)]


def test_streams_read_stored_topics_and_delete_obsolete_files(spark, shop, tmp_path):
    for change in (order(1, 7), order(2, 7, "u", status="SHIPPED")):
        shop.deliver(
            {
                "capture_envelopes": [
                    {**change, "payload": to_envelope_json(change, ORDERS)}
                ]
            }
        )
    drain_args = [
        "stream",
        "--output",
        str(tmp_path),
        "--checkpoint",
        f"{tmp_path}/saved",
        "--batch-limit",
        "1",
        "--drain",
    ]
    main([*drain_args, "--jobs", "stored-capture", "--data", shop.path])
    source_args = ["--stored", f"{tmp_path}/stored-capture", "--amounts", "base64"]
    main([*drain_args, "--jobs", "enriched-orders", *source_args, "--clean", "0"])
    on_disk_df = spark.read.parquet(f"{tmp_path}/enriched-orders/*")
    assert to_sorted_tuples(on_disk_df, "order_id", "status", "total_amount") == [
        (7, "SHIPPED", 10.0)
    ]


def test_monitored_streams_produce_freshness_report(spark, shop, tmp_path, capsys):
    dir_args = [
        "--data",
        shop.topic(ORDERS, order(1, 7)).path,
        "--output",
        f"{tmp_path}/output",
    ]
    main(
        [
            "stream",
            *dir_args,
            "--checkpoint",
            f"{tmp_path}/saved",
            "--jobs",
            "enriched-orders",
            "--watch",
            "--drain",
        ]
    )
    main(["freshness", "--output", f"{tmp_path}/output"])
    assert (
        "|enriched-orders|orders|2025-05-0510:00:00|1|1|0|0|0|0|"
        in capsys.readouterr().out.replace(" ", "")
    )
