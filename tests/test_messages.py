"""Tests for decoding individual messages. The malformed payloads are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from shopwake.functions.wire import AmountEncoding
from shopwake.operators.messages import get_rejected_messages
from shopwake.schema import ORDERS
from shopwake.sources.folder import Folder
from tests.comparison import to_sorted_tuples
from tests.shop import base64_amount, to_envelope_json, to_flat_json, order

BASE_TIME = datetime(2025, 5, 5, 10)

# For each field, maps raw JSON values to the expected decoded values.
PARSING_CASES = {
    "quantity": {
        "3": 3,
        '"-3"': -3,
        '"007"': 7,
        "2.0": None,
        '" 3"': None,
        '"+3"': None,
        "2147483648": None,
    },
    "id": {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "true": None,
        "[1]": None,
        '"1\\n"': None,
    },
    "total_amount": {
        "12.345": Decimal("12.35"),
        '"-0.005"': Decimal("-0.01"),
        "7": Decimal(7),
        "0.0001": Decimal(0),
        "1.00499999999999999999": Decimal(1),
        '"1.00499999999999999999"': Decimal(1),
        "12345678.90": Decimal("12345678.90"),
        "1e2": Decimal(100),
        "1234.5e-2": Decimal("12.35"),
        "1e400": None,
        "9999999999.99": Decimal("9999999999.99"),
        "9999999999.995": None,
        '"1,5"': None,
        '"NaN"': None,
        '"BNI="': None,
    },
    "created_at": {
        '"2025-05-05T10:00:00Z"': BASE_TIME,
        '"2025-05-05T14:00:00+04:00"': BASE_TIME,
        '"2025-05-05T10:00Z"': BASE_TIME,
        '"2025-05-05 10:00:00.25"': BASE_TIME.replace(microsecond=250_000),
        "1746439200000": BASE_TIME,
        '"1746439200000"': BASE_TIME,
        '"2025-05-05T10:00:00"': None,
        '"2025-02-30 10:00:00"': None,
        '"2025-05-05"': None,
        "9000000000000000000": None,
    },
    "status": {
        '" \\u00e9\\" "': ' é" ',
        "5": "5",
        "false": "false",
        '{"a": [1]}': '{"a":[1]}',
        "null": None,
    },
    "order_ref": {
        **{
            text: text
            for text in (
                "12345678.90",
                "-0.10",
                "1e400",
                "2E+3",
                "9" * 42,
                '{"a":[1.50,"2.50"]}',
            )
        },
        '"1.50 \\" 2.50"': '1.50 " 2.50',
        '7.10, "order_ref": 7.20': "7.20",
        '1.50, "note": "' + "a\\n" * 15_000 + '"': "1.50",
    },
}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("field", PARSING_CASES)
def test_field_is_parsed_or_null_without_affecting_other_fields(spark, shop, field):
    shop.payloads(
        "order_topic",
        *(
            f'{{"{field}": {value}, "channel": "WEB"}}'
            for value in PARSING_CASES[field]
        ),
    )
    decoded = to_sorted_tuples(
        Folder(spark, shop.path).changes(ORDERS), "seq", field, "channel"
    )
    assert decoded == [
        (seq, value, "WEB")
        for seq, value in enumerate(PARSING_CASES[field].values(), 1)
    ]


def test_base64_amounts(spark, shop):
    amounts = [
        Decimal(text)
        for text in (
            "0",
            "12.34",
            "-0.01",
            "1.28",
            "-1.29",
            "9999999999.99",
            "-9999999999.99",
        )
    ]
    invalid_amounts = [
        "",
        "BNI",
        "B NI=",
        "AAAAAAAAAAAB",
        base64_amount(Decimal(10**10)),
    ]
    encoded_amounts = [*map(base64_amount, amounts), *invalid_amounts]
    shop.payloads(
        "order_topic", *(f'{{"total_amount": "{text}"}}' for text in encoded_amounts)
    )
    decoded = to_sorted_tuples(
        Folder(spark, shop.path, AmountEncoding.BASE64).changes(ORDERS),
        "seq",
        "total_amount",
    )
    assert [amount for _, amount in decoded] == amounts + [None] * len(invalid_amounts)


@pytest.mark.parametrize("op", ["c", "d"])
def test_flat_and_envelope_formats_decode_identically(spark, shop, op):
    change = order(1, 7, op)
    shop.payloads(
        "order_topic",
        to_flat_json(change, ORDERS),
        to_envelope_json(change, ORDERS, binary_amounts=False),
    )
    decoded = to_sorted_tuples(
        Folder(spark, shop.path).changes(ORDERS), "op", "source_ts_ms", *ORDERS.columns
    )
    assert (
        decoded
        == [tuple(change[name] for name in ("__op", "__source_ts_ms", *ORDERS.columns))]
        * 2
    )


def test_messages_are_classified_as_valid_rejected_or_tombstone(spark, shop):
    valid_payloads = {
        "{}": None,
        ' {"id": 1}\n': 1,
        '{"ID": 1}': None,
        '{"id": 1, "status": "after", "source": 5}': 1,
        '{"id": 1, "before": {"id": 2}}': 1,
        '{"id": 1, "after": [], "before": {"id": 2}}': 2,
    }
    malformed = [
        "",
        " ",
        "oops",
        "null",
        "7",
        "[]",
        '[{"id":1}]',
        '{"id":1',
        "{'id':1}",
        '{"id":1} x',
        '{"id":1},{}',
    ]
    malformed += [
        '{"id":4}],"closed":true} junk',
        '{"id":4}],"x":[1',
        '{"id":4}],"items":[{"id":5}',
    ]
    missing_row_image = [
        '{"after": null, "id": 1}',
        '{"after": "x", "before": 1}',
        '{"\\u0061fter": null}',
    ]
    folder = Folder(
        spark,
        shop.payloads(
            "order_topic", *valid_payloads, *malformed, *missing_row_image, None
        ).path,
    )

    assert to_sorted_tuples(folder.changes(ORDERS), "seq", "id") == list(
        enumerate(valid_payloads.values(), 1)
    )
    reasons = dict(
        to_sorted_tuples(
            get_rejected_messages(folder.messages(ORDERS)), "payload", "reason"
        )
    )
    assert reasons == dict.fromkeys(malformed, "not_an_object") | dict.fromkeys(
        missing_row_image, "no_row_image"
    )
