"""Vectorized word tokenization over UTF-8 bytes.

Text is normalized with a ``bytes.translate`` table that lowercases A-Z and maps every separator to a space. All
separators are ASCII, so multi-byte characters are never split.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shopwake.llm.arrays import slice_by_size, counts_to_offsets

SPACE = 0x20

# Process text in chunks of this size to bound task memory regardless of batch size.
CHUNK_BYTES = 512 * 1024


def _build_translation_table(separators: Iterable[int]) -> bytes:
    separator_bytes = bytes(separators)
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separator_bytes, b" " * len(separator_bytes)))
    )


NON_SPACE = _build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC = _build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


class TokenizedTexts(NamedTuple):
    """Space-joined texts in raw (``original``) and normalized (``data``) form, with word offsets.

    Word ``k`` is ``data[starts[k]:ends[k]]``. Text ``i`` starts at byte offset ``origins[i]`` and contains the words
    from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    original: bytes
    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def encoded(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        offsets = np.concatenate(
            ([0], np.stack([self.starts, self.ends], axis=1).ravel())
        ).astype(np.int32)
        gaps_and_words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        encoded_words = gaps_and_words.take(
            np.arange(1, len(gaps_and_words), 2)
        ).dictionary_encode()
        return encoded_words.dictionary, encoded_words.indices.to_numpy()


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize ``texts`` into words. Null texts are treated as empty."""
    original = b" ".join([b"", *texts.fill_null("").cast(pa.binary()).to_pylist(), b""])
    normalized = original.translate(translation_table)
    is_word_byte = np.frombuffer(normalized, np.uint8) != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    text_offsets = counts_to_offsets(_byte_lengths(texts) + 1) + 1
    return TokenizedTexts(
        original,
        normalized,
        text_offsets,
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )


def chunk_by_bytes(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of ``texts`` of at most ``max_bytes`` each, unless a single text exceeds the limit."""
    return slice_by_size(_byte_lengths(texts), max_bytes)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    split_words(texts[chunk], NON_SPACE).counts
                    for chunk in chunk_by_bytes(texts)
                ]
            )
        )

    return arrow_udf(count, "bigint")(text)


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()
