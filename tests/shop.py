"""Helpers for building small test data folders. All people and addresses in the tests are fictional."""

import base64
import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq

from shopwake.schema import DATABASE, TABLES, Table

START = datetime(2025, 5, 5, 10)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": _TIMESTAMP_TYPE,
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}
_ARRIVAL_FIELDS = {"seq": pa.int64(), "arrived_at": _TIMESTAMP_TYPE}
_MESSAGE_FIELDS = {
    "partition_id": pa.int64(),
    "msg_offset": pa.int64(),
    "msg_key": pa.string(),
    "payload": pa.string(),
}


def _build_schemas() -> dict[str, pa.Schema]:
    dataset_fields = {"capture_envelopes": {**_ARRIVAL_FIELDS, "payload": pa.string()}}
    for table in TABLES:
        row_fields = {field.name: _ARROW_TYPES[field.type] for field in table.fields}
        dataset_fields[f"{table.entity}_topic"] = {**_ARRIVAL_FIELDS, **_MESSAGE_FIELDS}
        dataset_fields[f"{table.entity}_changes"] = {
            **_ARRIVAL_FIELDS,
            **row_fields,
            "__op": pa.string(),
            "__source_ts_ms": pa.int64(),
        }
        dataset_fields[f"{table.entity}_dump"] = {
            **row_fields,
            "dumped_at": _TIMESTAMP_TYPE,
        }
    return {name: pa.schema(fields) for name, fields in dataset_fields.items()}


class ShopDataFolder:
    """A test data folder whose datasets start empty. Each write appends a Parquet file to the given datasets."""

    def __init__(self, path: Path):
        self.path = str(path)
        self._file_numbers = count()
        self.deliver({name: [] for name in _build_schemas()})

    def deliver(self, data: Mapping[str, Sequence[dict]]) -> Self:
        for name, rows in data.items():
            folder = Path(self.path, f"{name}.parquet")
            folder.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(list(rows), _build_schemas()[name])
            # Spark ignores files that start with an underscore, so a running stream never reads a partial file.
            pq.write_table(arrow_table, folder / "_landing")
            (folder / "_landing").rename(
                folder / f"{next(self._file_numbers):04d}.parquet"
            )
        return self

    def log(self, table: Table, *changes: dict) -> Self:
        return self.deliver({f"{table.entity}_changes": changes})

    def topic(self, table: Table, *changes: dict) -> Self:
        """Publish changes as flat messages."""
        return self.deliver(
            {
                f"{table.entity}_topic": [
                    message(change, to_flat_json(change, table)) for change in changes
                ]
            }
        )

    def payloads(self, dataset: str, *payloads: str | None) -> Self:
        """Append raw payloads to a topic or the envelope dataset, with seq numbered from 1."""
        return self.deliver(
            {
                dataset: [
                    message(_make_change(seq, seq, "c"), payload)
                    for seq, payload in enumerate(payloads, 1)
                ]
            }
        )

    def dump(self, table: Table, dumped_at: datetime, *rows: dict) -> Self:
        return self.deliver(
            {f"{table.entity}_dump": [{**row, "dumped_at": dumped_at} for row in rows]}
        )


def at(**offset: float) -> datetime:
    """Return the UTC timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def to_epoch_millis(timestamp: datetime) -> int:
    return (
        timestamp.replace(tzinfo=UTC) - datetime.fromtimestamp(0, UTC)
    ) // timedelta(milliseconds=1)


def order(
    seq: int,
    row_id: int | None,
    op: str | None = "c",
    amount: str | None = "10",
    **fields,
) -> dict:
    price = amount and Decimal(amount)
    row = {
        "order_ref": f"ref-{row_id}",
        "customer_id": 1,
        "product_id": 1,
        "quantity": 1,
        "unit_price": price,
    }
    order_details = {
        "total_amount": price,
        "currency": "AED",
        "status": "PLACED",
        "channel": "WEB",
    }
    return {**_make_change(seq, row_id, op), **row, **order_details, **fields}


def customer(seq: int, row_id: int | None, op: str | None = "c", **fields) -> dict:
    row = {
        "email": f"c{row_id}@example.com",
        "first_name": "Ada",
        "last_name": "Moss",
        "city": "Oslo",
        "country": "NO",
    }
    return {**_make_change(seq, row_id, op), **row, "tier": "STANDARD", **fields}


def product(seq: int, row_id: int | None, op: str | None = "c", **fields) -> dict:
    row = {
        "sku": f"sku-{row_id}",
        "name": "Kettle",
        "category": "HOME",
        "price": Decimal(10),
        "stock": 5,
    }
    return {**_make_change(seq, row_id, op), **row, **fields}


def message(change: dict, payload: str | None) -> dict:
    key = None if change["id"] is None else f'{{"id":{change["id"]}}}'
    position = {"partition_id": (change["id"] or 0) % 2, "msg_offset": change["seq"]}
    return {
        "seq": change["seq"],
        "arrived_at": change["arrived_at"],
        **position,
        "msg_key": key,
        "payload": payload,
    }


def image(
    change: dict | None, table: Table, binary_amounts: bool = False
) -> dict | None:
    """Return the row image of a change, with JSON-serializable values."""

    def to_json_value(value):
        if isinstance(value, Decimal):
            return base64_amount(value) if binary_amounts else float(value)
        return f"{value.isoformat()}Z" if isinstance(value, datetime) else value

    return change and {name: to_json_value(change[name]) for name in table.columns}


def to_flat_json(change: dict, table: Table, **added) -> str:
    metadata = {
        "__op": change["__op"],
        "__table": table.name,
        "__source_ts_ms": change["__source_ts_ms"],
    }
    return json.dumps({**image(change, table), **added, **metadata})


def to_envelope_json(
    change: dict, table: Table, before: dict | None = None, binary_amounts: bool = True
) -> str:
    before, after = (change, None) if change["__op"] == "d" else (before, change)
    return json.dumps(
        {
            "before": image(before, table, binary_amounts),
            "after": image(after, table, binary_amounts),
            "op": change["__op"],
            "source": {
                "db": DATABASE,
                "table": table.name,
                "ts_ms": change["__source_ts_ms"],
            },
        }
    )


def base64_amount(amount: Decimal) -> str:
    unscaled = int(amount * 100)
    return base64.b64encode(
        unscaled.to_bytes(unscaled.bit_length() // 8 + 1, signed=True)
    ).decode()


def _make_change(seq: int, row_id: int | None, op: str | None) -> dict:
    arrived_at = at(seconds=seq)
    timestamps = {
        "arrived_at": arrived_at,
        "created_at": START,
        "updated_at": START,
        "__source_ts_ms": to_epoch_millis(arrived_at) - 1000,
    }
    return {"seq": seq, "id": row_id, "__op": op, **timestamps}
