"""Near-duplicate text detection using SimHash and covering locality-sensitive hashing (LSH).

Fingerprints follow Charikar (2002). Hash tables follow Pagh, "Locality-sensitive Hashing without False Negatives"
(2016): each bit gets a non-zero label in GF(2)^(r+1), and table ``v`` is keyed on the bits whose label has an odd dot
product with ``v``. The labels of any ``r`` bits span a proper subspace, so some table masks out all of them, and two
fingerprints that differ only in those bits share a bucket. There are no false negatives, and each table still uses
half of the bits as its key.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, explode, lit, size

from shopwake.llm.arrays import (
    slice_by_size,
    expand_run_lengths,
    flatten_list_array,
    counts_to_offsets,
)
from shopwake.llm.frames import store, limit_arrow_batch_size
from shopwake.llm.groups import UnionFind, with_component_ids
from shopwake.llm.words import NON_SPACE, SPACE, chunk_by_bytes, split_words
from shopwake.operators.changelog import union_all
from shopwake.operators.joins import join_dimension
from shopwake.workspace import materialize

HASH_SEED = 42
_MAX_COMPARISONS_PER_BATCH = 200_000


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents (doc_id, text)``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    minimum ``doc_id`` in the connected component. Fingerprints are deduplicated before the search. A bucket with more
    than ``max_bucket`` distinct fingerprints is split by applying covering LSH to the bits outside its mask, so that
    parameter limits task size without affecting the result.

    Null and empty texts have fingerprint zero and are matched normally; long texts are not truncated. Duplicate rows
    are preserved. A row with a null ``doc_id`` can connect other rows but is never the minimum, so ``component_id`` is
    null only if all ids in the component are null. ``doc_id`` may be of any orderable type. Other columns are ignored.
    """
    if max_bucket < 2**max_distance:
        raise ValueError(
            "max_bucket must be at least 2 ** max_distance, as no mask can divide a smaller cube."
        )
    limit_arrow_batch_size(documents)
    hashed = materialize(
        documents.select("doc_id", fingerprint("text", shingle_words).alias("node"))
    )
    nodes = store(hashed.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    buckets = _build_candidate_buckets(nodes.select("node"), max_distance, max_bucket)
    edges = buckets.mapInArrow(
        lambda batches: _find_spanning_edges(batches, max_distance),
        "a bigint, b bigint",
    )
    groups = with_component_ids(nodes, edges).select("node", "component_id")
    return join_dimension(hashed, groups, ["node"]).select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash, the bitwise majority of its XXH64 shingle hashes, as a signed 64-bit integer.

    Tied bits are zero. Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than
    ``shingle_words`` forms a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        results = [
            _bitwise_majority(*_hash_shingles(texts[chunk], shingle_words))
            for chunk in chunk_by_bytes(texts)
        ]
        return pa.array(np.concatenate(results))

    return arrow_udf(compute_fingerprints, "bigint")(text)


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed 64-bit masks extending ``base_mask``, such that any ``radius`` other bits lie outside some mask."""
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    # Assign unit vectors first, then the other odd-weight labels, to keep the masks balanced when few bits are free.
    labels = sorted(
        range(1, 2 ** (radius + 1)),
        key=lambda label: (label.bit_count() % 2 == 0, label.bit_count()),
    )
    masks = set()
    for table in labels:
        key_bits = (
            bit
            for i, bit in enumerate(free_bits)
            if (labels[i % len(labels)] & table).bit_count() % 2
        )
        masks.add(
            base_mask | sum(-(1 << 63) if bit == 63 else 1 << bit for bit in key_bits)
        )
    return sorted(masks)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes in text order, and the shingle count per text."""
    words = split_words(texts, NON_SPACE)
    data = np.frombuffer(words.data, np.uint8)
    keep_mask = data != SPACE
    keep_mask[words.ends] = True
    single_spaced = data[keep_mask].tobytes()
    offsets = counts_to_offsets(words.ends - words.starts + 1)

    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_idx, shingle_idx = expand_run_lengths(counts)
    first_word_idx = words.bounds[text_idx] + shingle_idx
    spans = map(
        slice,
        offsets[first_word_idx].tolist(),
        (offsets[first_word_idx + widths[text_idx]] - 1).tolist(),
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(single_spaced.__getitem__, spans), repeat(HASH_SEED)
    )
    return np.fromiter(hashes, "<u8", len(first_word_idx)), counts


def _bitwise_majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each run of hashes, using byte histograms to count eight bits at a time."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    majority = np.empty((len(counts), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(bin_offsets + values, minlength=len(counts) * 256).reshape(
                -1, 256
            )
            @ byte_to_bits
        )
        majority[:, byte_idx] = np.packbits(2 * bit_counts > counts[:, None])
    return majority.view("<i8").ravel()


def _build_candidate_buckets(
    nodes: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return the ``members`` of each LSH bucket with 2 to ``max_bucket`` fingerprints, splitting oversized buckets."""
    spark = nodes.sparkSession
    # Repartition because the fingerprints are so small that the scan yields too few tasks for the exploded hash tables.
    entries = nodes.repartition(spark.sparkContext.defaultParallelism).withColumn(
        "masks", lit(np.array(build_covering_masks(radius)))
    )
    buckets_by_level = []
    while True:
        keyed = entries.select("node", explode("masks").alias("mask"))
        keyed = keyed.withColumn("key", col("node").bitwiseAND(col("mask")))
        oversized = materialize(
            keyed.groupBy("mask", "key").count().filter(col("count") > max_bucket)
        )
        grouped = keyed.join(oversized, ["mask", "key"], "left_anti").groupBy(
            "mask", "key"
        )
        buckets_by_level.append(
            grouped.agg(collect_list("node").alias("members")).filter(
                size("members") > 1
            )
        )
        if oversized.isEmpty():
            return union_all(buckets_by_level).select("members")

        # Safe to collect: the masks at each level depend only on the radius, so their count is bounded.
        refined_masks = [
            (m, build_covering_masks(radius, m))
            for (m,) in oversized.select("mask").distinct().collect()
        ]
        refined_masks = spark.createDataFrame(
            refined_masks, "mask bigint, masks array<bigint>"
        )
        entries = store(keyed.join(oversized, ["mask", "key"], "left_semi")).join(
            refined_masks, "mask"
        )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints pairwise within each bucket and emit an edge from each non-root to its union-find root."""
    for batch in batches:
        buckets = batch["members"]
        for chunk in slice_by_size(
            buckets.value_lengths().to_numpy(), _MAX_COMPARISONS_PER_BATCH
        ):
            members, sizes = flatten_list_array(buckets[chunk])
            nodes, node_idx = np.unique(members, return_inverse=True)
            bits = members.view(np.uint64)
            bucket_end = np.repeat(np.cumsum(sizes), sizes)
            union_find = UnionFind(len(nodes))
            left = np.arange(len(members))
            for offset in range(1, sizes.max()):
                left = left[left + offset < bucket_end[left]]
                matches = left[
                    np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius
                ]
                union_find.link(node_idx[matches], node_idx[matches + offset])
            is_non_root = nodes != nodes[union_find.roots]
            yield pa.record_batch(
                {"a": nodes[is_non_root], "b": nodes[union_find.roots][is_non_root]}
            )
