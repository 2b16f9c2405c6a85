"""Document-level toxicity scoring with a convolutional network, and filtering with per-language thresholds.

Feature counting, scoring and threshold calibration run in Spark without sampling. Only gradient descent runs in a
single process, on a sample with configurable size limits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    explode,
    floor,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    max_by,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from shopwake.llm.arrays import to_list_array, flatten_list_array
from shopwake.llm.convnet import ConvNet, Texts, TrainingConfig
from shopwake.llm.frames import broadcast_if_small, limit_arrow_batch_size
from shopwake.llm.words import ALPHANUMERIC, chunk_by_bytes, split_words
from shopwake.operators.joins import join_null_safe
from shopwake.workspace import materialize

DEFAULT_THRESHOLD = 0.5

# Each word yields two features: the full word, and a prefix of this length that its inflected forms share.
_STEM_LETTERS = 5
_FEATURES_PER_WORD = 2
# Unicode ranges for Latin-1, general and CJK punctuation.
_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_THRESHOLD_STEPS = 200
# Per-feature priors: a smoothing pseudocount at the base rate, and the log odds that the feature is uninformative.
_PRIOR_TEXTS, _PRIOR_LOG_ODDS_AGAINST = 3, 11


@dataclass(frozen=True)
class ToxicityModel:
    """Convolutional toxicity classifier with an explicit vocabulary.

    ``features`` holds the sorted 64-bit hashes that have an embedding, so a rare word cannot collide with a toxic one
    in the embedding table.
    """

    features: np.ndarray
    net: ConvNet

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_features: int = 16_000,
        sample_documents: int = 10_000,
        sample_chars: int = 24_000_000,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the ``documents (doc_id, text)`` that have a label in ``labels (doc_id, toxic)``.

        The ``max_features`` most informative features across all labelled texts get an embedding. The network is then
        trained on whole texts, sampled in order of hashed id, up to ``sample_documents`` texts or ``sample_chars``
        characters. Null labels are ignored, and a document with conflicting labels is treated as toxic. If there are
        no toxic examples, every score is below 0.5.
        """
        if max_features >= 2**15:
            raise ValueError(
                "max_features must be below 32,768, as the sample holds them in 16 bits."
            )
        limit_arrow_batch_size(documents)
        labelled = documents.select("doc_id", "text").join(
            broadcast_if_small(_aggregate_labels(labels)), "doc_id"
        )
        labelled = labelled.withColumn("draw", xxhash64("doc_id", lit(config.seed)))
        sizes = materialize(
            labelled.select(
                "draw", "toxic", coalesce(length("text"), lit(0)).alias("size")
            )
        )
        class_counts = sizes.agg(
            count_if(col("toxic") == 1), count_if(col("toxic") == 0)
        ).first()
        features, log_odds_ratios = _select_features(
            labelled, *class_counts, max_features
        )

        eligible = (
            sizes.filter(col("size") <= sample_chars)
            .groupBy("draw")
            .agg(F.max("size").alias("size"))
        )
        candidates = eligible.orderBy("draw").limit(sample_documents)
        running_totals = candidates.withColumn(
            "so_far", F.sum("size").over(Window.orderBy("draw"))
        )
        sample_keys = broadcast_if_small(
            running_totals.filter(col("so_far") <= sample_chars).select("draw")
        )
        sample = labelled.join(sample_keys, "draw").filter(
            coalesce(length("text"), lit(0)) <= sample_chars
        )
        indices = arrow_udf(
            lambda texts: _to_embedding_indices(texts, features), "array<smallint>"
        )("text")
        sample = sample.select("draw", "toxic", indices.alias("rows"))
        sample = sample.groupBy("draw").agg(
            F.max("toxic").alias("toxic"), F.max("rows").alias("rows")
        )
        sample = sample.toArrow().sort_by("draw")

        indices, lengths = flatten_list_array(sample["rows"])
        texts = Texts(
            indices.reshape(-1, _FEATURES_PER_WORD), lengths // _FEATURES_PER_WORD
        )
        return cls(
            features,
            ConvNet(log_odds_ratios, config).fit(texts, sample["toxic"].to_numpy()),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null is treated as an empty string."""
        features, net = self.features, self.net

        def score_batch(texts: pa.Array) -> pa.Array:
            encoded_chunks = (
                _encode_texts(texts[chunk], features) for chunk in chunk_by_bytes(texts)
            )
            return pa.array(
                np.concatenate([net.predict(chunk) for chunk in encoded_chunks])
            )

        return arrow_udf(score_batch, "double")(text)


def rate_toxicity(
    documents: DataFrame, labels: DataFrame, model: ToxicityModel | None = None
) -> DataFrame:
    """Return ``doc_id, lang, score, threshold, rejected`` for each row of ``documents (doc_id, text, lang)``.

    ``labels (doc_id, toxic)`` are used to calibrate the thresholds and, if no model is given, to train one. The score
    depends only on the text; null and empty texts get the same score. A null ``lang`` is treated as a separate
    language. Duplicate rows and rows with a null id are scored normally. Other columns are ignored.
    """
    limit_arrow_batch_size(documents)
    model = model or ToxicityModel.fit(documents, labels)
    scores = materialize(
        documents.select("doc_id", "lang", model.score("text").alias("score"))
    )
    joined = _with_thresholds(scores, calibrate_language_thresholds(scores, labels))
    return joined.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic(
    documents: DataFrame, labels: DataFrame, model: ToxicityModel | None = None
) -> DataFrame:
    """Filter out the ``documents`` that ``rate_toxicity`` would reject, preserving all columns."""
    limit_arrow_batch_size(documents)
    model = model or ToxicityModel.fit(documents, labels)
    labelled = documents.join(
        broadcast_if_small(_aggregate_labels(labels)), "doc_id", "left_semi"
    )
    thresholds = calibrate_language_thresholds(
        labelled.select("doc_id", "lang", model.score("text").alias("score")), labels
    )
    joined = _with_thresholds(
        documents.select("lang", struct("*").alias("row")), thresholds
    )
    return joined.filter(model.score("row.text") < col("threshold")).select("row.*")


def calibrate_language_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Find the ``threshold`` that maximizes F1 on labelled rows for each ``lang`` in ``scores (doc_id, lang, score)``.

    Thresholds are multiples of 0.005, and ties go to the one closest to the default. Languages with fewer than
    ``min_examples`` examples in either class are omitted.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    examples = scores.select("doc_id", "lang", score_bin.alias("step")).join(
        _aggregate_labels(labels), "doc_id"
    )
    count_struct = struct(F.sum("toxic").alias("toxic"), count("*").alias("all"))
    counts = examples.groupBy("lang", "step").agg(count_struct.alias("n"))
    histograms = counts.groupBy("lang").agg(
        map_from_entries(collect_list(struct("step", "n"))).alias("histogram"),
        F.sum("n.toxic").alias("toxic"),
        F.sum(col("n.all") - col("n.toxic")).alias("clean"),
    )
    bins = histograms.filter(
        least("toxic", "clean") >= max(min_examples, 1)
    ).withColumn(
        "step", explode(sequence(lit(1).cast("long"), lit(_THRESHOLD_STEPS - 1)))
    )
    bins = bins.select(
        "lang", "toxic", "step", try_element_at("histogram", "step").alias("n")
    )
    cumulative_window = Window.partitionBy("lang").orderBy(desc("step"))
    f1 = (
        2
        * F.sum("n.toxic").over(cumulative_window)
        / (F.sum("n.all").over(cumulative_window) + col("toxic"))
    )
    candidates = bins.select(
        "lang", f1.alias("f1"), (col("step") / _THRESHOLD_STEPS).alias("threshold")
    )
    rank_key = struct("f1", -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold")
    return candidates.groupBy("lang").agg(
        max_by("threshold", rank_key).alias("threshold")
    )


def _with_thresholds(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each row's language threshold. The join key is hashed so that the row count bounds the broadcast size."""
    lang_hash = xxhash64("lang").alias("language")
    threshold_lookup = broadcast_if_small(thresholds.select(lang_hash, "threshold"))
    joined = join_null_safe(
        df.select("*", lang_hash), threshold_lookup, ["language"], "left"
    ).drop("language")
    return joined.withColumn("threshold", coalesce("threshold", lit(DEFAULT_THRESHOLD)))


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    return binary_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _select_features(
    labelled: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by log-likelihood ratio and their log odds ratios, shrunk where evidence is weak."""
    if not (n_toxic and n_clean):
        return np.empty(0, np.int64), np.empty(0)
    counts = labelled.select("text", "toxic").mapInArrow(
        _count_features, "feature long, toxic long, clean long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic = col("toxic")
    clean = col("clean")
    base_rate = n_toxic / (n_toxic + n_clean)
    log_likelihood_ratio = sum(
        when(
            observed > 0, observed * log(observed / (toxic + clean) / expected_rate)
        ).otherwise(0)
        for observed, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    log_odds_ratio = log1p(toxic / (_PRIOR_TEXTS * base_rate)) - log1p(
        clean / (_PRIOR_TEXTS * (1 - base_rate))
    )
    shrinkage = 1 / (1 + exp(_PRIOR_LOG_ODDS_AGAINST - log_likelihood_ratio))
    selected = (
        counts.filter(toxic + clean > 1)
        .orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(limit)
    )
    table = (
        selected.select("feature", (log_odds_ratio * shrinkage).alias("evidence"))
        .toArrow()
        .sort_by("feature")
    )
    return table["feature"].to_numpy(), table["evidence"].to_numpy()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency in the toxic and clean texts of each chunk."""
    for batch in batches:
        for chunk in chunk_by_bytes(batch["text"]):
            hashes, codes, lengths = _hash_words(batch["text"][chunk])
            features, inverse = np.unique(hashes, return_inverse=True)
            text_idx = np.repeat(np.arange(len(lengths)), lengths)
            packed_pairs = np.sort(
                text_idx[:, None] << 32 | inverse.reshape(hashes.shape)[codes],
                axis=None,
            )
            packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
            is_toxic, feature_idx = (
                batch["toxic"][chunk].to_numpy()[packed_pairs >> 32] == 1,
                packed_pairs & 0xFFFFFFFF,
            )
            toxic, clean = (
                np.bincount(feature_idx[mask], minlength=len(features))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch({"feature": features, "toxic": toxic, "clean": clean})


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature hashes per distinct word, the dictionary code per occurrence, and the word count per text."""
    words = split_words(
        pc.replace_substring_regex(texts, _PUNCTUATION_PATTERN, " "), ALPHANUMERIC
    )
    vocabulary, codes = words.encoded()
    lowercased = [
        word.decode(errors="replace").lower()
        for word in vocabulary.cast(pa.binary()).to_pylist()
    ]
    hashes = np.empty((len(lowercased), _FEATURES_PER_WORD), np.uint64)
    hashes[:, 0] = [xxhash.xxh3_64_intdigest(word.encode()) for word in lowercased]
    hashes[:, 1] = [
        xxhash.xxh3_64_intdigest(word[:_STEM_LETTERS].encode(), 1)
        for word in lowercased
    ]
    return hashes.view(np.int64), codes, words.counts


def _encode_texts(texts: pa.Array, features: np.ndarray) -> Texts:
    hashes, codes, lengths = _hash_words(texts)
    indices = (
        pc.index_in(hashes.ravel(), pa.array(features)).fill_null(-1).to_numpy() + 1
    )
    return Texts(indices.reshape(hashes.shape)[codes], lengths)


def _to_embedding_indices(texts: pa.Array, features: np.ndarray) -> pa.Array:
    encoded_chunks = (
        _encode_texts(texts[chunk], features) for chunk in chunk_by_bytes(texts)
    )
    list_arrays = [
        to_list_array(chunk.rows.ravel(), chunk.lengths * _FEATURES_PER_WORD)
        for chunk in encoded_chunks
    ]
    return pa.concat_arrays(list_arrays).cast(pa.list_(pa.int16()))
