"""All names, numbers and credentials in this module are synthetic test data."""

import ipaddress
import re

import pyarrow as pa
import pytest

from shopwake.llm.pii import KEY_SETTING, replace_personal_data, resolve_surrogate_key
from shopwake.llm.pii_detection import (
    GIVEN_NAMES,
    PiiDetector,
    iban_remainder,
    passes_luhn,
)
from shopwake.llm.queries import documents_with_surrogates
from shopwake.llm.surrogates import SurrogateGenerator
from shopwake.llm.tables import read_table
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import create_df, generate_text, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
KEY = b"made-up key"


def find_pii_mentions(text: str) -> list[tuple[str, str]]:
    detections = PiiDetector(GIVEN_NAMES).scan(pa.array([text]))
    return [
        (kind, text[start:end])
        for _, _, spans in detections
        for start, end, kind in spans
    ]


def make_surrogate(kind: str, original: str, key: bytes = KEY) -> str:
    return SurrogateGenerator(key, GIVEN_NAMES).replacement(kind, original, {})


def pseudonymize_texts(spark, texts: list[str | None]) -> list[str | None]:
    pseudonymized_df = replace_personal_data(
        create_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))), KEY
    )
    return [text for _, text in to_sorted_tuples(pseudonymized_df, "doc_id", "text")]


@pytest.mark.parametrize(
    ("before", "written", "kind", "form"),
    [
        (
            "to ",
            "Jo.Doe7@mail.example.com",
            "email",
            r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.com",
        ),
        (
            "",
            "éçà.12@MAIL.EXAMPLE.ORG",
            "email",
            r"[^\x00-\x7f]{3}\.\d\d@[A-Z]{4}\.[A-Z]{7}\.ORG",
        ),
        ("call ", "+1 (017) 555-7713", "phone", r"\+1 \(0\d\d\) \d{3}-\d{4}"),
        ("", "+49 30 1234567", "phone", r"\+49 \d\d \d{7}"),
        ("from ", "10.200.3.44", "ip_address", r"\d\d\.[12]\d\d\.\d\.\d\d"),
        (
            "",
            "2001:db8::8a2e:370:7334",
            "ip_address",
            r"[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]{4}",
        ),
        ("", "4111 1111 1111 1111", "card", r"4\d{3}( \d{4}){3}"),
        ("", "378282246310005", "card", r"3\d{14}"),
        ("", "DE89 3704 0044 0532 0130 00", "iban", r"DE\d\d( \d{4}){4} \d\d"),
        ("", "078-05-1120", "national_id", r"\d{3}-\d\d-\d{4}"),
        ("AKIA", "ABCDEFGH23456789", "secret", r"[A-Z]{8}\d{8}"),
        ('TOKEN = "', "04DBEBAB91AB8568", "secret", r"[0-9A-F]{16}"),
        ("password: ", "Hunter-22", "secret", r"[A-Z][a-z]{5}-\d\d"),
        ("Dr. ", "O'Neill", "family_name", r"[A-Z]'[A-Z][a-z]{4}"),
        ("Frau ", "Петрова", "family_name", r"[А-Я][а-я]{3}ова"),
    ],
)
def test_detects_each_pii_kind_and_preserves_format(before, written, kind, form):
    assert find_pii_mentions(f"{before}{written}### and so on.") == [(kind, written)]
    assert re.fullmatch(form, make_surrogate(kind, written))
    assert (
        len(
            {
                written,
                make_surrogate(kind, written),
                make_surrogate(kind, written, b"another key"),
            }
        )
        == 3
    )


def test_no_false_positives_in_ordinary_text():
    text = (
        "Licensed under the GNU General Public License, version 3.10.2. On 2025-01-31 at 10:30:15 we sold 1,234,567 "
        "items for 3.1415926535897932 each; build 1.2.3.4.5, range 999.1.1.1. The secret: nobody knows @home. "
        "Maria left."
    )
    assert find_pii_mentions(text) == []


def test_detects_adjacent_numbers_as_separate_mentions():
    kinds = [
        kind
        for kind, _ in find_pii_mentions(
            "+1 (017) 555-7713 97.51.17.173 9807915762804490 +1 (017) 555-7714."
        )
    ]
    assert kinds == ["phone", "ip_address", "card", "phone"]


def test_detects_nested_credential_as_single_mention():
    assert find_pii_mentions(f"password=ghp_{'a1' * 12}.x") == [("secret", "a1" * 12)]


def test_surrogates_preserve_checksum_validity():
    assert passes_luhn(make_surrogate("card", "4111-1111-1111-1111"))
    assert not passes_luhn(make_surrogate("card", "4111111111111112"))
    assert iban_remainder(make_surrogate("iban", "GB82 WEST 1234 5698 7654 32")) == 1


def test_given_names_are_swapped_within_their_gender_and_script():
    for names in GIVEN_NAMES.values():
        surrogates = [make_surrogate("given_name", name) for name in names]
        assert sorted(surrogates) == sorted(names) and all(
            map(str.__ne__, names, surrogates)
        )


def test_entity_variants_map_to_same_surrogate(spark):
    first, second = pseudonymize_texts(
        spark,
        [
            "Maria Lopez|Lopez|LOPEZ|Maria|a.b@example.com|+1 (202) 555-0143|4111 1111 1111 1111",
            "Mr. Lopez|A.B@EXAMPLE.COM|202.555.0143|4111111111111111",
        ],
    )
    full_name, family_name, family_name_upper, given_name, email, phone, card = (
        first.split("|")
    )
    assert (
        full_name == f"{given_name} {family_name}"
        and family_name_upper == family_name.upper()
        and family_name != "Lopez"
        and given_name != "Maria"
    )
    dotted_phone = ".".join(re.findall(r"\d+", phone)[1:])
    assert (
        second
        == f"Mr. {family_name}|{email.upper()}|{dotted_phone}|{card.replace(' ', '')}"
    )


def test_surrogates_in_dense_value_space_are_unique_and_avoid_real_values(spark):
    addresses = [
        ".".join(str(number)) for number in range(1111, 7000) if "0" not in str(number)
    ]
    texts = [" ".join(addresses[offset::7]) for offset in range(7)]
    pseudonymized = pseudonymize_texts(spark, [*texts, texts[0] + " again"])
    surrogates = " ".join(pseudonymized[:7]).split()
    assert len(set(map(ipaddress.ip_address, surrogates))) == len(
        addresses
    ) and not set(surrogates) & set(addresses)
    assert pseudonymized[7] == pseudonymized[0] + " again"


def test_handles_edge_case_rows_and_reports_spans(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (None, "😀 a@example.com"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} 10.0.0.1"),
    ]
    documents_df = with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    pseudonymized_df = replace_personal_data(documents_df, KEY)
    assert pseudonymized_df.columns == [*documents_df.columns, "surrogates"]
    null_id_row, *unchanged_rows, last_row = to_sorted_tuples(
        pseudonymized_df, "doc_id", "text", "surrogates", "result"
    )
    assert unchanged_rows == [(*row, [], "extra") for row in rows[1:5]]
    assert (
        null_id_row[2] == [{"start": 2, "end": 15, "kind": "email"}]
        and "example" not in null_id_row[1]
    )
    assert last_row[1].startswith(long_text) and not last_row[1].endswith("10.0.0.1")
    assert pseudonymize_texts(spark, []) == []


def test_key_is_read_from_config_or_derived_from_corpus(spark, configure):
    variants = (("b", 1), ("b", 2), ("c", 1))
    base_df, repartitioned_df, modified_df = (
        create_df(spark, DOCUMENTS_SCHEMA, [(1, "a"), (2, text)], num_partitions)
        for text, num_partitions in variants
    )
    assert (
        resolve_surrogate_key(base_df)
        == resolve_surrogate_key(repartitioned_df)
        != resolve_surrogate_key(modified_df)
    )
    configure({KEY_SETTING: "made up"})
    assert resolve_surrogate_key(base_df) == resolve_surrogate_key(modified_df)


def test_replaces_only_pii_in_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pii_pattern = re.compile(
        r"(?i)\S+@[\w.]+|\d{3}\) 555-\d{4}|(?:\d+\.){3}\d+|AKIA\w+|\b(?=[a-f]*\d)[0-9a-f]{16,}"
    )
    before = dict(
        to_sorted_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    after = dict(
        to_sorted_tuples(documents_with_surrogates(spark, data_dir), "doc_id", "text")
    )
    assert before.keys() == after.keys()
    for doc_id, text in before.items():
        pii_values = pii_pattern.findall(text) if re.search(r"\d|AKIA", text) else []
        assert (
            not any(value in after[doc_id] for value in pii_values)
            if pii_values
            else after[doc_id] == text
        )
