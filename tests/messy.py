"""Generate a small dataset with frequent data quality issues. All data, including malformed payloads, is synthetic.

Ids and timestamps have low cardinality, so ties and boundary cases are common. Keys are skewed: id 1 accounts for a
third of each table's changes, and customer 1 and product 1 for a third of the orders.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from shopwake.schema import (
    CATEGORIES,
    CHANNELS,
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    STATUSES,
    TABLES,
    TIERS,
    Table,
)
from tests.shop import (
    customer,
    to_envelope_json,
    to_flat_json,
    message,
    to_epoch_millis,
    order,
    product,
)

_SEQ_RANGE = 1200
_TABLE_SIZES = {ORDERS: (420, 130), CUSTOMERS: (90, 20), PRODUCTS: (70, 9)}
_DUMPED_AT = datetime(2025, 3, 26)
_MALFORMED_PAYLOADS = (
    None,
    None,
    "",
    "  ",
    "oops",
    "[]",
    "null",
    "12",
    "{}",
    '{"id":3,"sta',
    '{"before":null,"after":null}',
)

_COLUMN_VALUES = {
    "customer_id": [1] * 11 + list(range(2, 24)),
    "product_id": [1] * 5 + list(range(2, 12)),
    "quantity": [1, 1, 1, 2, 0, -1],
    "total_amount": [
        Decimal(text)
        for text in ("10", "10", "20", "0", "-10", "0.01", "9999999999.99")
    ],
    "currency": ["AED", "AED", "EURO"],
    "status": [*STATUSES, "PLACED", "cancelled", ""],
    "channel": [*CHANNELS, "", "UNKNOWN"],
    "email": [
        *(f"m{number}@example.com" for number in range(30)),
        "M1@example.com",
        "m2@example.com ",
        "",
        "É@x",
    ],
    "first_name": ["Ada", "Zoë", "Zoë", '"Al"', "明", "🙂" * 101],
    "city": ["Oslo", "Lima", "ALL", ""],
    "tier": [*TIERS, "GOLD", "GOLD "],
    "sku": ["sku-a", "SKU-A", "sku-b", "sku-c"],
    "category": [*CATEGORIES[:3], "UNKNOWN", "ALL", ""],
    "price": [Decimal(10), Decimal("12.50")],
    "stock": [5, 3, 0, 0, -2],
}

_EXTREME_TIMESTAMPS = [
    datetime(1901, 1, 1, 0, 2),
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(2200, 1, 1, 0, 0, 0, 1),
]
_BOUNDARY_VALUES = {
    **dict.fromkeys(["id", "customer_id", "product_id"], [0, -7, 2**63 - 1, -(2**63)]),
    **dict.fromkeys(["quantity", "stock"], [2**31 - 1, -(2**31)]),
    **dict.fromkeys(
        ["unit_price", "price"], [Decimal("99999999.99"), Decimal("-99999999.99")]
    ),
    "arrived_at": _EXTREME_TIMESTAMPS,
    "created_at": [*_EXTREME_TIMESTAMPS, datetime(1, 1, 9), datetime(9999, 12, 30)],
    "__source_ts_ms": [0, -1500, 253_402_300_799_000],
}


def generate_messy_data(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every dataset, in arrival order."""
    rng = Random(seed)
    data = {"capture_envelopes": []}
    for table_index, table in enumerate(TABLES):
        change_log = _changes(
            rng, table, datetime(2025, 3, 17), timedelta(days=16), timedelta(hours=12)
        )
        topic_changes = _changes(
            rng,
            table,
            datetime(2025, 5, 5, 11, 20),
            timedelta(minutes=80),
            timedelta(minutes=5),
        )
        data[f"{table.entity}_changes"] = _inject_duplicates(rng, change_log)
        data[f"{table.entity}_dump"] = _build_snapshot(rng, table, change_log)
        data[f"{table.entity}_topic"] = [
            message(change, _build_payload(rng, table, change))
            for change in topic_changes
        ]
        data["capture_envelopes"] += _build_envelopes(
            rng, table, topic_changes, table_index
        )
    data["capture_envelopes"].sort(key=lambda record: record["seq"])
    return data


def generate_boundary_change_logs() -> dict[str, list[dict]]:
    """Generate the three change logs with an eighth of their numbers and timestamps set to type boundary values."""

    def inject_boundary_values(change: dict) -> dict:
        rng = Random(change["seq"])
        overrides = {
            name: rng.choice(values)
            for name, values in _BOUNDARY_VALUES.items()
            if rng.random() < 1 / 8
        }
        return {**change, **overrides, "seq": (change["seq"] - 300) * 10**15}

    return {
        name: list(map(inject_boundary_values, rows))
        for name, rows in generate_messy_data().items()
        if name.endswith("_changes")
    }


def _changes(
    rng: Random, table: Table, start: datetime, duration: timedelta, interval: timedelta
) -> list[dict]:
    num_changes, max_id = _TABLE_SIZES[table]
    row_factory = {ORDERS: order, CUSTOMERS: customer, PRODUCTS: product}[table]
    offsets = [
        offset
        for offset in (0, 0, 4.999, 5, 100, 299.5, 1800, 1801, 3600, 3601)
        if offset < interval.seconds
    ]
    rows_by_id, changes = {}, []
    for seq in sorted(rng.sample(range(_SEQ_RANGE), num_changes)):
        now = start + duration * seq / _SEQ_RANGE
        arrival = {
            "seq": seq,
            "arrived_at": now + rng.choice([timedelta(0)] * 9 + [duration / 10]),
        }
        if changes and rng.random() < 0.06:
            changes.append({**rng.choice(changes), **arrival})
            continue

        row_id = 1 if rng.random() < 1 / 3 else rng.randint(2, max_id)
        op = (
            rng.choice(["u"] * 7 + ["d", "c", "x"])
            if row_id in rows_by_id
            else rng.choice("cccr")
        )
        row = rows_by_id.setdefault(row_id, row_factory(seq, row_id))
        for name in table.columns:
            if name in _COLUMN_VALUES and (op in "cr" or rng.random() < 0.25):
                row[name] = rng.choice(_COLUMN_VALUES[name])
        if op in "cr":
            row["created_at"] = (
                start
                + (now - start) // interval * interval
                + timedelta(seconds=rng.choice(offsets))
            )
        commit_time = rng.choice(
            [now - timedelta(seconds=1), now - timedelta(minutes=2), row["created_at"]]
        )
        change = {
            **row,
            **arrival,
            "updated_at": commit_time,
            "__op": op,
            "__source_ts_ms": to_epoch_millis(commit_time),
        }
        changes.append(
            {
                **{
                    name: None if rng.random() < 0.03 else change[name]
                    for name in change
                },
                **arrival,
            }
        )
    return changes


def _inject_duplicates(rng: Random, change_log: list[dict]) -> list[dict]:
    """Duplicate some changes once and one change many times, at random positions after their first occurrence."""
    with_duplicates = list(change_log)
    for change in rng.sample(change_log, len(change_log) // 10) + [
        rng.choice(change_log)
    ] * (len(change_log) // 4):
        with_duplicates.insert(
            rng.randint(with_duplicates.index(change), len(with_duplicates)), change
        )
    return with_duplicates


def _build_snapshot(rng: Random, table: Table, change_log: list[dict]) -> list[dict]:
    required_columns = [
        field.name for field in table.fields if field.type != "timestamp"
    ]
    prior_changes = (
        change
        for change in change_log
        if change["arrived_at"] < _DUMPED_AT and rng.random() < 0.9
    )
    rows_by_id = {
        change["id"]: change
        for change in prior_changes
        if all(change[name] is not None for name in required_columns)
    }
    return [{**row, "dumped_at": _DUMPED_AT} for row in rows_by_id.values()]


def _build_payload(rng: Random, table: Table, change: dict) -> str | None:
    random_value = rng.random()
    if random_value < 0.08:
        return rng.choice(_MALFORMED_PAYLOADS)
    if random_value < 0.2:
        return to_envelope_json(change, table, binary_amounts=False)

    extra_fields = {
        "coupon_code": rng.choice(["SPRING", 7, None]),
        "gift_note": rng.choice(["é\n" * 900, {"to": [1]}]),
    }
    fields = json.loads(
        to_flat_json(
            change,
            table,
            **(
                extra_fields
                if change["seq"] > _SEQ_RANGE / 2 and random_value < 0.6
                else {}
            ),
        )
    )
    for name, value in change.items():
        random_value = rng.random()
        if name in fields and random_value < 0.02:
            del fields[name]
        elif name in fields and random_value < 0.04:
            fields[name] = rng.choice(["n/a", True, [1], "99999999999999999999"])
        elif name in fields and random_value < 0.3 and value is not None:
            fields[name] = (
                rng.choice([to_epoch_millis(value), str(value)])
                if isinstance(value, datetime)
                else str(value)
            )
    return json.dumps(
        dict(rng.sample(list(fields.items()), len(fields))),
        ensure_ascii=rng.random() < 0.5,
    )


def _build_envelopes(
    rng: Random, table: Table, changes: list[dict], table_index: int
) -> list[dict]:
    records, latest_by_id = [], {}
    for change in changes:
        payload = to_envelope_json(
            change,
            table,
            latest_by_id.get(change["id"]) if change["__op"] == "u" else None,
        )
        latest_by_id[change["id"]] = change
        duplicate = records[-1]["payload"] if records else payload
        payload = rng.choice(
            [payload] * 17
            + [
                duplicate,
                payload.replace("ecommerce", "billing"),
                rng.choice(_MALFORMED_PAYLOADS),
            ]
        )
        records.append(
            {
                **change,
                "seq": change["seq"] * len(TABLES) + table_index,
                "payload": payload,
            }
        )
    return records
