"""Mix the sources of a corpus according to target weights and produce shuffled shards.

1. Each source's documents are concatenated in a seeded order, and the resulting stream is split into fixed-size blocks.
2. Blocks are sampled without replacement, using a new permutation for each epoch, until the source's target word count
   is met exactly. No word repeats until every word has been sampled once. Each sampled block is called a *draw*.
3. A multivariate hypergeometric splitting tree allocates each source's draw count across the shards, and each shard
   gets a disjoint range of draws.
4. Blocks are shuffled within each shard.

The shards have the same distribution as a global block shuffle, but need no global sort and no task holds a whole source.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from shopwake.llm.arrays import to_list_array, expand_run_lengths
from shopwake.llm.frames import broadcast_if_small, limit_arrow_batch_size
from shopwake.llm.mix_plan import (
    allocate_capped_targets,
    permute,
    splitmix64_hash,
    split_quotas,
)
from shopwake.llm.words import NON_SPACE, chunk_by_bytes, split_words, word_count
from shopwake.operators.joins import join_null_safe
from shopwake.workspace import materialize

# Limit the size of the plan sent to every task: it has one row per source and one cell per (source, shard) pair.
MAX_SOURCES = 100_000
MAX_PLAN_CELLS = 16_000_000

# Documents are hashed into buckets of about _BUCKET_ROWS rows; buckets grow if there would be more than _MAX_BUCKETS.
_BUCKET_ROWS, _MAX_BUCKETS = 64, 500_000
_POSITION_COLUMNS = ("number", "start", "size")
_PIECE_SCHEMA = "struct<shard: int, position: bigint, block_offset: int, epoch: int, first_word: bigint, n_words: int>"
_PIECE_ARRAY_SCHEMA = f"array<{_PIECE_SCHEMA}>"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight (omitted sources get 0) or a sequence that is cycled over the
    sources in code point order, nulls last. The total budget, ``scale`` times the corpus word count, is allocated by
    weight. Each source is capped at ``max_repeats`` times its own word count, and any excess goes to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_repeats: float = 3
    block_words: int = 1024
    shard_words: int = 500_000
    seed: int = 0


def compute_mix_usage(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how much of each row of ``documents (doc_id, source, text)`` is sampled, without shuffling any text.

    Returns ``doc_id, source``, ``size`` (word count), ``source_size``, the source's ``target``, ``taken`` (sampled
    words, including repeats) and the ``pieces`` that ``mix_sources`` splits the row into. Per source, ``taken`` sums to
    the rounded target. The result depends only on the rows and the config, not on row order or partitioning.

    Null and empty texts have size 0 and are never sampled. A null source is treated as its own source. Duplicate rows
    are treated as separate documents. Other columns are ignored.
    """
    doc_sizes = materialize(
        _with_size_and_key(documents.select("doc_id", "source", "text")).drop("text")
    )
    sampled_words = aggregate(
        "pieces.n_words", lit(0).cast("long"), lambda acc, n_words: acc + n_words
    )
    with_offsets, plan = _plan_mix(doc_sizes, doc_sizes, config)
    pieces_udf = arrow_udf(
        lambda *columns: plan.pieces(*(column.to_numpy() for column in columns)),
        _PIECE_ARRAY_SCHEMA,
    )
    with_offsets = with_offsets.withColumn("pieces", pieces_udf(*_POSITION_COLUMNS))
    return with_offsets.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "pieces",
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix of ``documents (doc_id, source, text)``, partitioned by ``shard`` and sorted in training order.

    Each row is a *piece*, the part of a document within one sampled block: ``shard, position, block_offset, epoch,
    first_word, n_words, doc_id, source, text``. Concatenating the pieces of a fully sampled document reproduces its
    text. Nulls, empty texts and duplicate rows are handled as in ``compute_mix_usage``.
    """
    with_sizes = _with_size_and_key(documents.select("doc_id", "source", "text"))
    with_offsets, plan = _plan_mix(
        with_sizes, materialize(with_sizes.drop("text")), config
    )
    with_offsets = with_offsets.select("doc_id", "source", "text", *_POSITION_COLUMNS)
    schema = StructType(
        [
            *StructType.fromDDL(_PIECE_SCHEMA),
            *with_offsets.drop(*_POSITION_COLUMNS).schema,
        ]
    )
    pieces = with_offsets.mapInArrow(
        lambda batches: _split_texts(batches, plan), schema
    )
    return pieces.repartition("shard").sortWithinPartitions(
        "shard", "position", "block_offset"
    )


@dataclass(frozen=True)
class _Plan:
    """Sampling plan indexed by source number: available words, target words and the end of each shard's draw range."""

    sizes: np.ndarray
    wanted: np.ndarray
    shard_ends: np.ndarray
    block_words: int
    seed: int

    @classmethod
    def make(cls, sizes: np.ndarray, targets: np.ndarray, config: MixConfig) -> "_Plan":
        target_words = np.minimum(
            np.rint(targets), np.floor(sizes * config.max_repeats)
        ).astype(np.int64)
        epochs, remainder = np.divmod(target_words, np.maximum(sizes, 1))
        quotas = epochs * -(-sizes // config.block_words) - (
            -remainder // config.block_words
        )
        n_shards = min(
            math.ceil(target_words.sum() / config.shard_words),
            MAX_PLAN_CELLS // max(len(sizes), 1),
        )
        shard_quotas = split_quotas(quotas, max(n_shards, 1), config.seed)
        return cls(
            sizes,
            target_words,
            np.cumsum(shard_quotas.T).reshape(shard_quotas.T.shape),
            config.block_words,
            config.seed,
        )

    def pieces(
        self, sources: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> pa.ListArray:
        """Return the sampled pieces of each document, given its source number, start offset and word count."""
        block_words = self.block_words
        n_blocks = np.where(
            sizes > 0,
            (starts + sizes - 1) // block_words - starts // block_words + 1,
            0,
        )
        doc_idx, piece_idx = expand_run_lengths(
            n_blocks * -(-self.wanted[sources] // np.maximum(self.sizes[sources], 1))
        )
        source = sources[doc_idx]
        doc_start = starts[doc_idx]
        epoch = piece_idx // n_blocks[doc_idx]
        block = doc_start // block_words + piece_idx % n_blocks[doc_idx]
        piece_start = np.maximum(doc_start, block * block_words)
        piece_end = np.minimum(doc_start + sizes[doc_idx], (block + 1) * block_words)

        # A trailing partial block stays last in every epoch, so a block's rank determines how many words precede it.
        source_key = splitmix64_hash(np.full(len(source), self.seed), source)
        n_full_blocks = self.sizes[source] // block_words
        rank = block.copy()
        is_full = block < n_full_blocks
        rank[is_full] = permute(
            block[is_full],
            n_full_blocks[is_full],
            splitmix64_hash(source_key, epoch)[is_full],
        )
        preceding_words = (
            epoch * self.sizes[source] + rank * block_words + piece_start % block_words
        )
        n_words = np.minimum(
            piece_end - piece_start, self.wanted[source] - preceding_words
        )

        draw_offsets = np.concatenate(([0], self.shard_ends[:-1, -1]))
        draw_idx = (
            draw_offsets[source] + epoch * -(-self.sizes[source] // block_words) + rank
        )
        shard = (
            np.searchsorted(self.shard_ends.ravel(), draw_idx, side="right")
            % self.shard_ends.shape[1]
        )
        columns = {
            "shard": shard.astype(np.int32),
            "position": (splitmix64_hash(source_key, ~draw_idx) >> 1).astype(np.int64),
            "block_offset": (piece_start % block_words).astype(np.int32),
            "epoch": epoch.astype(np.int32),
            "first_word": piece_start - doc_start,
            "n_words": n_words.astype(np.int32),
        }
        sampled_pieces = pa.record_batch(columns).filter(n_words > 0).to_struct_array()
        return to_list_array(
            sampled_pieces, np.bincount(doc_idx[n_words > 0], minlength=len(sizes))
        )


def _with_size_and_key(documents: DataFrame) -> DataFrame:
    limit_arrow_batch_size(documents)
    return documents.withColumns(
        {"size": word_count("text"), "key": xxhash64("doc_id", "source", "text")}
    )


def _plan_mix(
    documents: DataFrame, doc_sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, _Plan]:
    """Return ``documents`` with offsets and source statistics, plus the plan. ``doc_sizes`` is a copy without text."""
    spark = documents.sparkSession
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("words"), count("*").alias("rows")
    )
    totals = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have {MAX_SOURCES} sources at most; group them first."
        )
    sizes = np.array([total.words for total in totals], np.int64)
    weights = _resolve_weights([total.source for total in totals], config)
    targets = allocate_capped_targets(
        sizes, weights, config.scale * int(sizes.sum()), config.max_repeats
    )
    plan = _Plan.make(sizes, targets, config)

    bucket_rows = max(
        _BUCKET_ROWS, math.ceil(sum(total.rows for total in totals) / _MAX_BUCKETS)
    )
    sources = pa.table(
        {
            "source": pa.array([total.source for total in totals], pa.string()),
            "number": np.arange(len(totals)),
            "source_size": sizes,
            "target": targets,
            "buckets": pa.array(
                [math.ceil(total.rows / bucket_rows) for total in totals], pa.int64()
            ),
        }
    )
    return (
        _assign_start_offsets(
            documents,
            doc_sizes,
            broadcast(spark.createDataFrame(sources)),
            bucket_rows,
            config.seed,
        ),
        plan,
    )


def _resolve_weights(sources: list[str | None], config: MixConfig) -> np.ndarray:
    if isinstance(config.weights, Mapping):
        weights = [config.weights.get(source, 0) for source in sources]
    else:
        weights = list(islice(cycle(config.weights), len(sources)))
    if len(weights) < len(sources) or not all(
        0 <= weight < math.inf for weight in weights
    ):
        raise ValueError("Every source needs a finite weight that is not negative.")
    return np.array(weights, np.float64)


def _assign_start_offsets(
    documents: DataFrame,
    doc_sizes: DataFrame,
    sources: DataFrame,
    bucket_rows: int,
    seed: int,
) -> DataFrame:
    """Add ``start``, each row's word offset in its source's stream: the bucket offset plus its offset in the bucket."""
    hot_keys = materialize(
        doc_sizes.groupBy("key")
        .count()
        .filter(col("count") > bucket_rows)
        .select("key")
    )
    has_hot_keys = not hot_keys.isEmpty()

    def assign_buckets(df: DataFrame) -> DataFrame:
        df = join_null_safe(
            _salt_duplicate_keys(df, hot_keys) if has_hot_keys else df,
            sources,
            ["source"],
            "left",
        )
        df = df.withColumn("order", xxhash64("key", lit(seed)))
        return df.withColumn("bucket", pmod("order", "buckets"))

    buckets = (
        assign_buckets(doc_sizes)
        .groupBy("number", "bucket")
        .agg(F.sum("size").alias("size"))
    )
    buckets = buckets.select(
        "number",
        "bucket",
        _count_preceding_words(["number"], "bucket").alias("bucket_start"),
    )
    bucketed = assign_buckets(documents).join(
        broadcast_if_small(buckets), ["number", "bucket"]
    )
    return bucketed.withColumn(
        "start",
        col("bucket_start") + _count_preceding_words(["number", "bucket"], "order"),
    )


def _count_preceding_words(partition_cols: list[str], order: str) -> Column:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(running_window) - col("size")


def _salt_duplicate_keys(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Give each row with a hot key a unique key to avoid bucket skew. Rows are counted, then regenerated in chunks."""
    chunk_size = 10_000
    duplicate_counts = (
        df.join(hot_keys, "key", "left_semi").groupBy(*df.columns).count()
    )
    chunks = duplicate_counts.withColumn(
        "run", explode(sequence(lit(0), col("count") - 1, lit(chunk_size)))
    )
    salts = sequence("run", least(col("run") + chunk_size, "count") - 1)
    salted = chunks.repartition("key", "run").withColumn("copy", explode(salts))
    salted = salted.withColumn("key", xxhash64("key", "copy")).select(*df.columns)
    return df.join(hot_keys, "key", "left_anti").unionByName(salted)


def _split_texts(
    batches: Iterator[pa.RecordBatch], plan: _Plan
) -> Iterator[pa.RecordBatch]:
    """Emit one row per piece. Text extends up to the next word; first and last pieces extend to the document bounds."""
    for batch in batches:
        for documents in (batch[chunk] for chunk in chunk_by_bytes(batch["text"])):
            pieces_by_doc = plan.pieces(
                *(documents[name].to_numpy() for name in _POSITION_COLUMNS)
            )
            words, pieces = (
                split_words(documents["text"], NON_SPACE),
                pieces_by_doc.flatten(),
            )
            doc_idx, _ = expand_run_lengths(pieces_by_doc.value_lengths().to_numpy())
            start_word = words.bounds[doc_idx] + pieces.field("first_word").to_numpy()
            end_word = start_word + pieces.field("n_words").to_numpy()
            starts = np.where(
                start_word == words.bounds[doc_idx],
                words.origins[doc_idx],
                words.starts[start_word],
            )
            is_last = end_word == words.bounds[doc_idx + 1]
            ends = np.where(
                is_last,
                words.origins[doc_idx + 1] - 1,
                words.starts[end_word - is_last],
            )
            texts = [
                words.original[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            output = pa.RecordBatch.from_struct_array(pieces)
            for name in ("doc_id", "source"):
                output = output.append_column(name, documents[name].take(doc_idx))
            yield output.append_column(
                "text", pa.array(texts, pa.binary()).view(pa.string())
            )
