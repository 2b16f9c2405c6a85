"""Serialize and parse WARC 1.1 records and archives, following the IIPC's "Zstandard Compression for WARC Files".

An archive may start with a skippable frame containing its dictionary, optionally compressed. Each subsequent Zstandard
frame holds one record. Other skippable frames are ignored.
"""

import hashlib
import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

# Magic numbers and constants from the Zstandard and WARC specifications.
_ZSTD_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
EMPTY_SKIPPABLE_FRAME = b"\x50\x2a\x4d\x18\x00\x00\x00\x00"

_DICTIONARY_BYTES = 32 * 1024
_DICTIONARY_SAMPLES, _SAMPLE_BYTES = 512, 4096
_MAX_DICTIONARY_BYTES = 64 * 1024 * 1024


class CorruptArchiveError(ValueError):
    """Raised when data does not conform to the WARC or Zstandard format."""


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record with the offset and length of its frame.

    Header names are lowercase. A corrupt record has an ``error`` instead of headers and payload.
    """

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def format_archive(records: Sequence[bytes]) -> bytes:
    """Compress records into an archive, using a dictionary trained on them if there are enough samples."""
    samples = [
        record[:_SAMPLE_BYTES]
        for record in records[:: len(records) // _DICTIONARY_SAMPLES + 1]
    ]
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    else:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        dict_frame = (
            _DICTIONARY_FRAME_MAGIC
            + struct.pack("<I", len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([dict_frame, *map(compressor.compress, records)])


def parse_archive(stream: BinaryIO, max_record_bytes: int) -> Iterator[WarcRecord]:
    """Yield the records of an archive, holding one frame in memory at a time.

    A frame with corrupt content yields an error record, and parsing continues. Corrupt framing yields an error record
    and stops parsing, because subsequent frames cannot be located.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            if magic == _ZSTD_FRAME_MAGIC:
                frame = _read_frame(stream)
                try:
                    yield WarcRecord(
                        offset,
                        len(frame),
                        *_parse_record(
                            _decompress_frame(decompressor, frame, max_record_bytes)
                        ),
                    )
                except CorruptArchiveError as error:
                    yield WarcRecord(offset, len(frame), error=str(error))
            elif magic[0] >> 4 == 5 and magic[1:] == _DICTIONARY_FRAME_MAGIC[1:]:
                size = int.from_bytes(_read_exact(stream, 4), "little")
                if size > _MAX_DICTIONARY_BYTES:
                    raise CorruptArchiveError(f"a skippable frame claims {size} bytes")
                content = _read_exact(stream, size)
                if magic == _DICTIONARY_FRAME_MAGIC:
                    decompressor = _create_decompressor(content)
            else:
                raise CorruptArchiveError("no Zstandard frame starts here")
            offset = stream.tell()
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield WarcRecord(offset, stream.tell() - offset, error=str(error))


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(_ZSTD_FRAME_MAGIC):
        dictionary = _decompress_frame(
            zstandard.ZstdDecompressor(), dictionary, _MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    if len(data := stream.read(size)) < size:
        raise CorruptArchiveError("the archive ends inside a frame")
    return data


def _read_frame(stream: BinaryIO) -> bytes:
    """Read the frame whose magic number was just consumed, using the block headers (RFC 8878) to find its end."""
    prefix = _ZSTD_FRAME_MAGIC + _read_exact(stream, 1)
    parts = [
        prefix,
        _read_exact(stream, zstandard.frame_header_size(prefix) - len(prefix)),
    ]
    is_last_block = False
    while not is_last_block:
        block_header = _read_exact(stream, 3)
        bits = int.from_bytes(block_header, "little")
        is_last_block = bits & 1
        is_rle_block = bits >> 1 & 3 == 1
        parts += [block_header, _read_exact(stream, 1 if is_rle_block else bits >> 3)]
    has_checksum = prefix[-1] & 4
    return b"".join([*parts, _read_exact(stream, 4 if has_checksum else 0)])


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    try:
        if (size := zstandard.frame_content_size(frame)) > max_bytes:
            raise CorruptArchiveError(
                f"the frame claims {size} bytes, above the limit of {max_bytes}"
            )
        return decompressor.decompress(frame, max_output_size=max_bytes)
    except zstandard.ZstdError as error:
        raise CorruptArchiveError(f"the frame cannot be decoded: {error}") from error


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    version, *lines = (
        raw_headers.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").split(b"\r\n")
    )
    if version not in _VERSIONS:
        raise CorruptArchiveError("the record does not start with a WARC version")
    fields = [line.decode(errors="replace").partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise CorruptArchiveError("a header line has no name")
    headers = {name.strip().lower(): value.strip(" \t") for name, _, value in fields}
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(
            f"mandatory headers are missing: {', '.join(missing)}"
        )

    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body):
        raise CorruptArchiveError("the record does not end with a blank line")
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise CorruptArchiveError(
            f"Content-Length is {headers['content-length']}, but the block has {len(block)} bytes"
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _check_digest(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    """Verify ``content`` against a base16 or base32 digest header. Unknown algorithms are not verified."""
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content, usedforsecurity=False).digest()
        if expected != digest.hex() and expected.rstrip("=") != b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptArchiveError(f"{header_name} does not match")
