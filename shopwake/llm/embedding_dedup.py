"""Near-duplicate vector detection using a pivot-permutation index.

The index follows Tellez, Chavez and Navarro, "Succinct Nearest Neighbor Search" (2011). Each vector is represented by
its ranked nearest pivots and added to each pivot's inverted list. Two vectors in a list form a candidate pair if they
share enough pivots, and are linked if their exact cosine similarity meets the threshold. Each pair is evaluated only
in the list of its lowest shared pivot ID.

Long lists are partitioned by a second pivot, which candidates must share anyway. Lists are also split into blocks that
are compared pairwise, so a whole list never has to fit in one task. Neither step changes the result. Identical vectors
are deduplicated first, and links within a pivot's core (see ``Pivots``) are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from shopwake.llm.arrays import to_list_array, flatten_list_array
from shopwake.llm.frames import broadcast_if_small, store
from shopwake.llm.groups import UnionFind, with_component_ids
from shopwake.llm.pivots import Pivots, rescale_vectors, split_row_blocks
from shopwake.operators.joins import join_dimension
from shopwake.session import get_shuffle_partitions
from shopwake.workspace import materialize

# Maximum number of scalar values in the sample. This also bounds the pivots, which are sent to every task.
_MAX_SAMPLE_VALUES = 16_000_000
# Approximate maximum number of scalar values per block.
_MAX_BLOCK_VALUES = 1_000_000
_MIN_BLOCK_SIZE = 128
_INVERTED_LIST_KEYS = ["dimensions", "pivot", "second"]
_LINK_RESULT_SCHEMA = "node bigint, n_links bigint, root bigint"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    prefix_length: int = 12,
    min_shared: int = 2,
    max_pivots: int = 32_768,
    long_list: int = 20_000,
    block_size: int | None = None,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` for each row of ``embeddings (vec_id, embedding)``.

    Pairs with a double-precision cosine similarity below ``min_cosine`` are never linked. A pair above the threshold is
    missed only if its vectors share fewer than ``min_shared`` of their ``prefix_length`` nearest pivots. Pivots are
    chosen from a sample of at most ``max_pivots`` vectors, but every row is indexed. ``component_id`` is the minimum
    ``vec_id`` in the connected component. Inverted lists are partitioned if they average more than ``long_list``
    entries. By default, a block pair is about the size of a shuffle partition.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Only vectors of the same
    dimension are compared. Every row counts as a vector, so duplicate rows link to each other. A row with a null
    ``vec_id`` can connect other rows but never supplies the component ID. Other columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must lie above 0 and not above 1.")
    digest = when(_is_valid_vector("embedding"), _hash_vector("embedding"))
    hashed = embeddings.select("vec_id", "embedding", digest.alias("digest"))
    grouped = hashed.filter(col("digest").isNotNull()).groupBy("digest", "embedding")
    grouped = grouped.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("weight")
    )
    deduped = store(grouped.withColumn("node", monotonically_increasing_id()))

    link_results = embeddings.sparkSession.createDataFrame([], _LINK_RESULT_SCHEMA)
    if pivots := _fit_pivots(deduped, min_cosine, prefix_length, max_pivots):
        indexed = materialize(
            _assign_pivots(
                deduped.select("node", "weight", "embedding"), pivots, prefix_length
            )
        )
        required_shared = min(min_shared, prefix_length, len(pivots.points))
        n_entries = indexed.count() * prefix_length
        split_lists = required_shared > 1 and n_entries > long_list * len(pivots.points)
        target_block_size = max(
            n_entries // (2 * get_shuffle_partitions(embeddings.sparkSession)),
            _MIN_BLOCK_SIZE,
        )
        block_size = block_size or min(
            target_block_size, math.ceil(_MAX_BLOCK_VALUES / pivots.points.shape[1])
        )
        compared = _build_block_pairs(indexed, split_lists, block_size).groupBy(
            *_INVERTED_LIST_KEYS, "low", "high"
        )
        compared = compared.applyInArrow(
            lambda table: _compare_block_pair(table, min_cosine, required_shared),
            _LINK_RESULT_SCHEMA,
        )
        link_results = store(compared).unionByName(store(_link_core_members(indexed)))

    edges = link_results.select(col("node").alias("a"), col("root").alias("b"))
    degrees = link_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_component_ids(
        deduped.drop("embedding").join(degrees, "node", "left"), edges
    )
    return join_dimension(
        hashed.select("vec_id", "digest"), components, ["digest"]
    ).select(
        "vec_id",
        (coalesce("n_links", lit(0)) + coalesce("weight", lit(1)) - 1).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )


def _is_valid_vector(vector_col: str) -> Column:
    all_finite = forall(
        vector_col, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return all_finite & exists(vector_col, lambda value: value != 0)


def _hash_vector(vector_col: str) -> Column:
    """Return a 128-bit hash to use as a join key in place of the full vector."""
    return array(xxhash64(lit(0), vector_col), xxhash64(lit(1), vector_col))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_list_array(vectors)[0].reshape(len(vectors), -1)


def _fit_pivots(
    vectors: DataFrame, min_cosine: float, prefix_length: int, max_pivots: int
) -> Pivots | None:
    """Fit pivots for the most common dimension. The pivot count balances ranking cost against list scan cost."""
    dimension_counts = vectors.groupBy(F.size("embedding").alias("dimensions")).count()
    most_common = dimension_counts.orderBy(desc("count"), "dimensions").first()
    if most_common is None:
        return None
    dimensions, count = most_common
    sample_size = min(
        prefix_length * math.isqrt(count),
        max_pivots,
        max(1, _MAX_SAMPLE_VALUES // dimensions),
    )
    sample = (
        vectors.filter(F.size("embedding") == dimensions)
        .orderBy("digest")
        .limit(sample_size)
        .select("embedding")
    )
    return Pivots.choose(_to_matrix(sample.toArrow()["embedding"]), min_cosine)


def _assign_pivots(vectors: DataFrame, pivots: Pivots, prefix_length: int) -> DataFrame:
    """Add each vector's nearest ``pivots`` and an ``in_core`` flag."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["embedding"].value_lengths().to_numpy()
            for sub_batch in (
                batch.filter(dimensions == size) for size in np.unique(dimensions)
            ):
                nearest, in_core = pivots.describe(
                    _to_matrix(sub_batch["embedding"]), prefix_length
                )
                prefixes = to_list_array(
                    nearest.ravel(), np.full(len(sub_batch), nearest.shape[1])
                )
                yield sub_batch.append_column("pivots", prefixes).append_column(
                    "in_core", pa.array(in_core)
                )

    schema = (
        StructType(list(vectors.schema))
        .add("pivots", ArrayType(IntegerType()))
        .add("in_core", "boolean")
    )
    return vectors.mapInArrow(assign_batches, schema)


def _build_block_pairs(
    indexed: DataFrame, split_lists: bool, block_size: int
) -> DataFrame:
    """Replicate each inverted list entry for every block pair ``(low, high)`` that includes its ``block``.

    Lists are keyed by ``pivot`` and a higher ``second`` pivot, or by the same pivot twice if they are not split.
    Non-core vectors go in the first blocks and core vectors in the rest. Core blocks need not be compared to each other.
    """
    second_pivots = (
        F.filter("pivots", lambda other: other > col("pivot"))
        if split_lists
        else array("pivot")
    )
    entries = indexed.withColumn("dimensions", F.size("embedding")).withColumn(
        "pivot", explode("pivots")
    )
    entries = entries.withColumn("second", explode(second_pivots))
    list_stats = entries.groupBy(_INVERTED_LIST_KEYS).agg(
        F.count("*").alias("members"),
        ceil(count_if(~col("in_core")) / block_size).alias("loose_blocks"),
        ceil(count_if("in_core") / block_size).alias("core_blocks"),
    )
    n_noncore = col("loose_blocks")
    n_core = col("core_blocks")
    in_core = col("in_core")
    entries = entries.join(
        broadcast_if_small(list_stats.filter((col("members") > 1) & (n_noncore > 0))),
        _INVERTED_LIST_KEYS,
    )
    entry_hash = xxhash64("node", *_INVERTED_LIST_KEYS)
    entries = entries.withColumn(
        "block",
        when(in_core, n_noncore + pmod(entry_hash, n_core)).otherwise(
            pmod(entry_hash, n_noncore)
        ),
    )
    paired_blocks = sequence(
        lit(0).cast("long"), when(in_core, n_noncore).otherwise(n_noncore + n_core) - 1
    )
    return entries.withColumn("partner", explode(paired_blocks)).select(
        *(*_INVERTED_LIST_KEYS, "block", "node", "weight", "embedding", "pivots"),
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    )


def _compare_block_pair(
    table: pa.Table, min_cosine: float, min_shared: int
) -> pa.Table:
    """Return the link count and union-find root of each vector that has links within a block pair."""
    pivot, second_pivot, low, high = (
        table[name][0].as_py() for name in ("pivot", "second", "low", "high")
    )
    block_ids, nodes, weights = (
        table[name].to_numpy() for name in ("block", "node", "weight")
    )
    prefixes = _to_matrix(table["pivots"])
    vectors = rescale_vectors(_to_matrix(table["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    is_earlier = (prefixes < second_pivot) & (prefixes != pivot)

    union_find = UnionFind(len(table))
    n_links = np.zeros(len(table), np.int64)
    all_left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    for left in (
        all_left[rows]
        for rows in split_row_blocks(len(all_left), max(len(right), prefixes.max() + 1))
    ):
        rows, columns = np.nonzero(
            _find_candidate_pairs(prefixes, is_earlier, left, right, min_shared)
        )
        src, dst = left[rows], right[columns]
        cosines = (vectors[left] @ vectors[right].T)[rows, columns] / (
            norms[src] * norms[dst]
        )
        is_linked = (cosines >= min_cosine) & ((src < dst) | (low != high))
        union_find.link(src[is_linked], dst[is_linked])
        np.add.at(n_links, src[is_linked], weights[dst[is_linked]])
        np.add.at(n_links, dst[is_linked], weights[src[is_linked]])
    return pa.table(
        {"node": nodes, "n_links": n_links, "root": nodes[union_find.roots]}
    ).filter(n_links > 0)


def _find_candidate_pairs(
    prefixes: np.ndarray,
    is_earlier: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_shared: int,
) -> np.ndarray:
    """Return a mask of the pairs that share at least ``min_shared`` pivots and no pivot from an earlier list."""
    unique_pivots, pivot_idx = np.unique(prefixes, return_inverse=True)
    pivot_idx, prefix_length = pivot_idx.reshape(prefixes.shape), prefixes.shape[1]
    # An earlier pivot outweighs all other pivots combined, so a single sum checks both conditions.
    pivot_weights = np.zeros(
        (len(unique_pivots), len(left)),
        np.min_scalar_type(prefix_length * (prefix_length + 1)),
    )
    pivot_weights[pivot_idx[left], np.arange(len(left))[:, None]] = np.where(
        is_earlier[left], prefix_length + 1, 1
    )
    overlap_scores = sum(pivot_weights[column] for column in pivot_idx[right].T).T
    return (overlap_scores >= min_shared) & (overlap_scores <= prefix_length)


def _link_core_members(indexed: DataFrame) -> DataFrame:
    members = indexed.filter("in_core").select(
        "node", "weight", col("pivots")[0].alias("pivot")
    )
    cores = members.groupBy("pivot").agg(
        F.sum("weight").alias("total"), F.min("node").alias("root")
    )
    n_links = col("total") - col("weight")
    return join_dimension(members, cores, ["pivot"], "inner").select(
        "node", n_links.alias("n_links"), "root"
    )
