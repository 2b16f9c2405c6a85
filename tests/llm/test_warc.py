"""The invalid archives in this module are intentionally corrupted."""

import io
import math
import struct

import pytest
import zstandard

from shopwake.llm.definitions import load_sql_definition
from shopwake.llm.queries import archive_round_trip
from shopwake.llm.tables import SCHEMAS
from shopwake.llm.warc import build_page_inventory, read_archives, write_archives
from shopwake.llm.warc_format import format_archive, format_record, parse_archive
from tests.comparison import assert_same_rows, run_duckdb_query, to_sorted_tuples
from tests.llm.corpus import (
    create_df,
    generate_text,
    with_clashing_columns,
    write_tables,
)

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-01-01T00:00:00Z",
}
VALID_RECORD = format_record(HEADERS, b"hello")
PAGES = [
    (page_id, f"https://example.com/{page_id}", f"<p>{generate_text(page_id, 200)}</p>")
    for page_id in range(300)
]


def parse_payloads_or_errors(
    archive: bytes, max_record_bytes: int = 10**7
) -> list[bytes | str]:
    return [
        record.error or record.payload
        for record in parse_archive(io.BytesIO(archive), max_record_bytes)
    ]


def test_round_trip_matches_sql_definition(spark, data_root, tmp_path):
    boundary_text = "é" * 50
    delimiter_text = "\r\n\r\nWARC/1.1\r\n\r\n" * 10
    texts = [
        None,
        "",
        boundary_text[1:] + "x",
        boundary_text[1:] + "x",
        boundary_text,
        boundary_text,
        boundary_text,
        delimiter_text,
        delimiter_text,
    ]
    texts += [generate_text(0, 300_000), "z" * 300_000]
    rows = [(20 - i, None, text) for i, text in enumerate(texts)]
    rows += [
        rows[6],
        rows[4],
        (None, "http://example.com/a b\r\nWARC-Type: revisit", boundary_text),
        (None, "", "alone"),
    ]
    for data_dir in (str(data_root / "sf0.01"), write_tables(tmp_path, pages=rows)):
        assert_same_rows(
            archive_round_trip(spark, data_dir),
            run_duckdb_query(load_sql_definition("archive_round_trip"), data_dir),
        )


def test_archives_decompress_as_plain_zstandard_with_embedded_dictionary(
    spark, tmp_path
):
    pages_df = with_clashing_columns(create_df(spark, SCHEMAS["pages"], PAGES, 1))
    write_archives(pages_df, str(tmp_path / "out dir"), archive_bytes=300_000)
    files = sorted((tmp_path / "out dir").glob("*.warc.zst"))
    content = b""
    for data in (file.read_bytes() for file in files):
        magic, size = struct.unpack("<II", data[:8])
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        content += (
            zstandard.ZstdDecompressor(dictionary)
            .stream_reader(data, read_across_frames=True)
            .read()
        )
    assert len(files) == math.ceil(len(content) / 300_000) > 1
    assert content.count(b"WARC/1.1\r\n") == len(PAGES)

    whole_file_df, streamed_df = (
        read_archives(spark, str(tmp_path / "out dir"), size) for size in (10**9, 0)
    )
    assert to_sorted_tuples(whole_file_df, "payload") == sorted(
        (page[2].encode(),) for page in PAGES
    )
    assert to_sorted_tuples(
        streamed_df, "archive", "offset", "payload"
    ) == to_sorted_tuples(whole_file_df, "archive", "offset", "payload")


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (VALID_RECORD.replace(b"WARC-Date", b"Date"), "warc-date"),
        (VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type"), "no name"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: 4"), "Content-Length"),
        (VALID_RECORD + VALID_RECORD, "Content-Length"),
        (VALID_RECORD[:-2], "blank line"),
        (
            format_record({**HEADERS, "WARC-Block-Digest": "sha1:AAAA"}, b"hello"),
            "digest",
        ),
        (format_record(HEADERS, bytes(5000)), "limit"),
    ],
    ids=lambda value: value if isinstance(value, str) else "record",
)
def test_reports_invalid_record_and_continues_parsing(record, complaint):
    first, error, last = parse_payloads_or_errors(
        b"".join(map(zstandard.compress, [VALID_RECORD, record, VALID_RECORD])),
        max_record_bytes=1000,
    )
    assert first == last == b"hello" and complaint in error


def test_reports_corrupted_frames():
    records = [format_record(HEADERS, page[2].encode()) for page in PAGES]
    archive = format_archive(records)
    target_record = list(parse_archive(io.BytesIO(archive), 10**6))[5]
    corrupted_archive = bytearray(archive)
    corrupted_archive[target_record.offset + target_record.length // 2] ^= 1

    assert [
        isinstance(result, str)
        for result in parse_payloads_or_errors(corrupted_archive)
    ] == [i == 5 for i in range(len(PAGES))]
    assert parse_payloads_or_errors(archive[: target_record.offset + 30])[5:] == [
        "the archive ends inside a frame"
    ]
    assert (
        "cannot be decoded"
        in parse_payloads_or_errors(archive[target_record.offset :])[0]
    )
    assert (
        parse_payloads_or_errors(b"not an archive")
        == ["no Zstandard frame starts here"]
        and parse_payloads_or_errors(b"") == []
    )


def test_reads_uncompressed_dictionaries_unsized_frames_and_base32_digests():
    dictionary = zstandard.train_dictionary(4096, [page[2].encode() for page in PAGES])
    record = format_record(
        {**HEADERS, "WARC-Block-Digest": "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N"},
        b"hello",
    )
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    assert parse_payloads_or_errors(dictionary_frame + compressor.compress(record)) == [
        b"hello"
    ]


def test_inventory_reports_corruption_and_dangling_revisits(spark, tmp_path):
    revisit_headers = {
        **HEADERS,
        "WARC-Type": "revisit",
        "WARC-Page-ID": 7,
        "WARC-Refers-To": "<urn:x:gone>",
    }
    (tmp_path / "a.warc.zst").write_bytes(
        format_archive([format_record(revisit_headers, b"")]) + b"junk"
    )
    assert to_sorted_tuples(
        build_page_inventory(read_archives(spark, str(tmp_path))), "page_id", "error"
    ) == [
        (None, "no Zstandard frame starts here"),
        (7, "the response that it revisits is missing"),
    ]


def test_handles_empty_input(spark, tmp_path):
    assert (
        to_sorted_tuples(archive_round_trip(spark, write_tables(tmp_path, pages=[])))
        == []
    )
