"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document into segments of a few megabytes of text, so posting lists stay short even for the
most frequent terms, and building it needs no shuffle. It is a Parquet table with one row per segment and term:

===========  =====================================================================================================
``segment``  the segment ID
``term``     a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased
``count``    the term frequency in the segment
``gaps``     the term's delta-encoded positions, numbered across all documents in the segment
``doc_ids``  the segment's documents, only in the directory row (reserved empty term), whose ``gaps`` are their lengths
===========  =====================================================================================================

A search routes each phrase only to the segments that contain its rarest term. That term's positions minus its offset in
the phrase give the candidate starts, which are then filtered against the other terms' posting lists, rarest first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from shopwake.llm.arrays import (
    to_list_array,
    batch_by_size,
    slice_by_size,
    expand_run_lengths,
    flatten_list_array,
    counts_to_offsets,
)
from shopwake.llm.frames import store, limit_arrow_batch_size
from shopwake.llm.words import ALPHANUMERIC, chunk_by_bytes, split_words
from shopwake.operators.joins import join_dimension
from shopwake.workspace import materialize

SEGMENT_BYTES = 5 * 1024 * 1024

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIRECTORY_TERM = ""
_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}
_MAX_STARTS_PER_BATCH = 500_000
_MATCH_COLUMNS = ("phrase_id", "segment", "ordinal", "start", "end")


def tokenize_for_index(text: Column | str) -> Column:
    """Tokenize text into index terms. Null text yields an empty array."""
    lowered = translate(coalesce(text, lit("")), _UPPER_CASE, _UPPER_CASE.lower())
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index that can be reused across searches."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PhraseIndex":
        """Index ``documents (doc_id, text)`` in the new directory ``path``, or in application-scoped storage if omitted.

        Each row is a separate document, even if its ``doc_id`` (of any type) is null or duplicated. Null text has no
        terms, and a text longer than ``segment_bytes`` gets its own segment. Other columns are ignored.
        """
        schema = (
            StructType()
            .add("segment", "long")
            .add("term", "string")
            .add("count", "long")
        )
        schema.add("gaps", ArrayType(IntegerType())).add(
            "doc_ids", ArrayType(documents.schema["doc_id"].dataType)
        )
        limit_arrow_batch_size(documents)
        texts = documents.select("doc_id", "text")
        postings = texts.mapInArrow(
            lambda batches: _build_segments(batches, segment_bytes), schema
        )
        if path is None:
            return cls(materialize(postings, _WRITE_OPTIONS))
        postings.write.options(**_WRITE_OPTIONS).parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed row, keyed by ``segment`` and ``ordinal``."""
        directories = self.postings.filter(col("term") == _DIRECTORY_TERM)
        exploded = directories.select(
            "segment", posexplode(arrays_zip("doc_ids", "gaps")).alias("ordinal", "row")
        )
        return exploded.select(
            "segment",
            "ordinal",
            col("row.doc_ids").alias("doc_id"),
            col("row.gaps").cast("long").alias("n_words"),
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return matches of ``phrases (phrase_id, text)`` as ``phrase_id, doc_id, start, end``; see ``occurrences``."""
        matches = self.occurrences(
            phrases.select("phrase_id", tokenize_for_index("text").alias("terms")), slop
        )
        return matches.join(self.documents(), ["segment", "ordinal"]).select(
            "phrase_id", "doc_id", "start", "end"
        )

    def occurrences(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return matches of ``phrases (phrase_id, terms)`` as ``phrase_id, segment, ordinal, start, end``.

        A match contains the terms in order, with at most ``slop`` intervening words in total, and spans word offsets
        ``start`` (inclusive) to ``end`` (exclusive) of a document. Only the shortest match per start is returned.
        ``phrase_id`` must be a unique integer. A phrase with no terms matches nothing.
        """
        query_terms = phrases.select(
            "phrase_id", posexplode("terms").alias("offset", "term")
        )
        vocabulary = store(
            query_terms.select(
                explode(array("term", lit(_DIRECTORY_TERM))).alias("term")
            ).distinct()
        )
        postings = self.postings.join(vocabulary, "term", "left_semi")
        term_segments = materialize(postings.select("term", "segment", "count"))

        with_counts = join_dimension(
            query_terms,
            term_segments.groupBy("term").agg(F.sum("count").alias("count")),
            ["term"],
        )
        # A term missing from the corpus has a null count and sorts first, so its phrase is not routed to any segment.
        plans = with_counts.groupBy("phrase_id").agg(
            sort_array(collect_list(struct("count", "term", "offset"))).alias(
                "rarest_first"
            )
        )
        plans = plans.select(
            col("phrase_id").cast("long"),
            col("rarest_first")[0]["term"].alias("term"),
            col("rarest_first.term").alias("terms"),
            col("rarest_first.offset").alias("offsets"),
        )
        probes = term_segments.join(store(plans), "term").select(
            "segment", "phrase_id", "terms", "offsets"
        )
        by_segment = probes.groupBy("segment").cogroup(
            postings.select("segment", "term", "gaps").groupBy("segment")
        )
        schema = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
        return by_segment.applyInArrow(
            lambda probe_rows, posting_rows: _search_segment(
                probe_rows, posting_rows, slop
            ),
            schema,
        )


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for batch in map(
        pa.concat_batches,
        batch_by_size(batches, lambda batch: batch.nbytes, segment_bytes),
    ):
        for chunk in chunk_by_bytes(batch["text"], segment_bytes):
            yield _build_inverted_index(batch[chunk], next(segment_ids))


def _build_inverted_index(documents: pa.RecordBatch, segment_id: int) -> pa.RecordBatch:
    """Build the rows of one segment: the directory row, followed by one posting list per term."""
    words = split_words(documents["text"], ALPHANUMERIC)
    terms, term_ids = words.encoded()
    postings = term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
    postings.sort()
    positions = postings.astype(np.int32)
    counts = np.bincount(term_ids, minlength=len(terms))
    gaps = np.diff(positions, prepend=np.int32(0))
    list_starts = counts_to_offsets(counts)[:-1]
    gaps[list_starts] = positions[list_starts]

    lengths = np.concatenate(([len(documents)], counts))
    columns = {
        "segment": np.full(len(lengths), segment_id),
        "term": pa.concat_arrays([pa.array([_DIRECTORY_TERM]), terms]),
        "count": lengths,
        "gaps": to_list_array(
            np.concatenate([words.counts.astype(np.int32), gaps]), lengths
        ),
        "doc_ids": to_list_array(
            documents["doc_id"], np.where(np.arange(len(lengths)) == 0, lengths, 0)
        ),
    }
    return pa.record_batch(columns)


class _PostingLists:
    """The posting lists of one segment, packed into a single sorted array of ``term_id << 32 | position``."""

    def __init__(self, rows: pa.Table):
        is_directory = pc.equal(rows["term"], _DIRECTORY_TERM)
        self.document_starts = counts_to_offsets(
            flatten_list_array(rows.filter(is_directory)["gaps"])[0]
        )
        rows = rows.filter(pc.invert(is_directory))
        self._terms = rows["term"].combine_chunks()
        gaps, self.counts = flatten_list_array(rows["gaps"])
        self._firsts = counts_to_offsets(self.counts)[:-1]
        cumulative_gaps = counts_to_offsets(gaps)
        shifts = (np.arange(len(rows)) << 32) - cumulative_gaps[self._firsts]
        self._postings = np.append(
            cumulative_gaps[1:] + np.repeat(shifts, self.counts), (len(rows) + 1) << 32
        )

    def numbers(self, terms: pa.ChunkedArray) -> np.ndarray:
        """Map terms to IDs. Terms missing from the segment share a sentinel ID that has no positions."""
        return (
            pc.index_in(terms, self._terms)
            .fill_null(len(self._terms))
            .to_numpy()
            .astype(np.int64)
        )

    def positions(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every occurrence of the terms as parallel arrays: index into ``term_ids``, and position."""
        term_idx, posting_idx = expand_run_lengths(self.counts[term_ids])
        return (
            term_idx,
            self._postings[self._firsts[term_ids][term_idx] + posting_idx] & 0xFFFFFFFF,
        )

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value far past the segment if none."""
        return self._postings[
            np.searchsorted(self._postings, (term_ids << 32) + min_positions)
        ] - (term_ids << 32)


def _search_segment(probes: pa.Table, rows: pa.Table, slop: int) -> pa.Table:
    results = [np.empty((len(_MATCH_COLUMNS), 0), np.int64)]
    if len(probes):
        postings = _PostingLists(rows)
        rarest_term_ids = postings.numbers(pc.list_element(probes["terms"], 0))
        for chunk in slice_by_size(
            postings.counts[rarest_term_ids].astype(np.int64) * (slop + 1),
            _MAX_STARTS_PER_BATCH,
        ):
            phrase_idx, start, end = _intersect_postings(postings, probes[chunk], slop)
            ordinal = np.searchsorted(postings.document_starts, start, side="right") - 1
            doc_start = postings.document_starts[ordinal]
            probe_keys = [
                probes[chunk][name].to_numpy()[phrase_idx]
                for name in ("phrase_id", "segment")
            ]
            matches = np.stack(
                [*probe_keys, ordinal, start - doc_start, end - doc_start]
            )
            results.append(matches[:, end <= postings.document_starts[ordinal + 1]])
    return pa.table(dict(zip(_MATCH_COLUMNS, np.concatenate(results, axis=1))))


def _intersect_postings(
    postings: _PostingLists, probes: pa.Table, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match a batch of phrases against a segment. Return each match's row index in ``probes``, start and end."""
    term_ids = postings.numbers(pc.list_flatten(probes["terms"]))
    offsets, lengths = flatten_list_array(probes["offsets"])
    list_starts = counts_to_offsets(lengths)[:-1]

    phrase_idx, anchors = postings.positions(term_ids[list_starts])
    starts = (anchors - offsets[list_starts][phrase_idx])[:, None] - np.arange(slop + 1)
    candidates = np.unique((phrase_idx[:, None] << 32 | starts)[starts >= 0])
    phrase_idx = candidates >> 32
    start = candidates & 0xFFFFFFFF
    for rank in range(1, lengths.max()):
        term_idx = list_starts[phrase_idx] + np.minimum(rank, lengths[phrase_idx] - 1)
        expected_position = start + offsets[term_idx]
        within_slop = (
            postings.next_position(term_ids[term_idx], expected_position)
            <= expected_position + slop
        )
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]

    # Every term is now within slop of its expected position. Scan the terms in phrase order to find the match end.
    ordered_term_ids = np.empty_like(term_ids)
    ordered_term_ids[np.repeat(list_starts, lengths) + offsets] = term_ids
    end = start
    for offset in range(lengths.max()):
        is_active = offset < lengths[phrase_idx]
        term_idx = list_starts[phrase_idx] + np.where(is_active, offset, 0)
        end = np.where(
            is_active, postings.next_position(ordered_term_ids[term_idx], end) + 1, end
        )
        within_slop = end <= start + offset + 1 + (slop if offset else 0)
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
        end = end[within_slop]
    return phrase_idx, start, end
