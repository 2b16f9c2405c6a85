"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, pseudonymize and mix sources.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder with the labels and the benchmark. All
stages but the last preserve the columns of ``docs``, including extra ones. Documents are keyed by id and text hash,
so rows with null or duplicate ids are still evaluated independently. Null text is treated as empty, long text is not
truncated, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when, xxhash64

from shopwake.llm.decontamination import measure_contamination
from shopwake.llm.frames import broadcast_if_small, unique_column_name
from shopwake.llm.mixing import mix_sources
from shopwake.llm.phrase_index import PhraseIndex
from shopwake.llm.pii import replace_personal_data, resolve_surrogate_key
from shopwake.llm.queries import STANDARD_MIX, training_labels
from shopwake.llm.simhash import find_near_duplicate_groups
from shopwake.llm.tables import read_table
from shopwake.llm.toxicity import drop_toxic
from shopwake.workspace import materialize, materialize_only_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group: the one with the lowest id, with nulls ordered first."""
    groups = find_near_duplicate_groups(
        _with_doc_key(docs), shingle_words=4, max_distance=4
    )
    key_counts = groups.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("stays")
    ).count()
    duplicate_keys = materialize(key_counts.filter(~col("stays") | (col("count") > 1)))
    key_col = unique_column_name(docs, "identity")
    canonical_docs = _join_on_doc_key(
        docs, duplicate_keys.filter("stays"), "left_semi"
    ).withColumn(key_col, _doc_key())
    return _join_on_doc_key(docs, duplicate_keys, "left_anti").union(
        canonical_docs.dropDuplicates([key_col]).drop(key_col)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark."""

    def find_contaminated() -> DataFrame:
        index = PhraseIndex.build(_with_doc_key(docs))
        return measure_contamination(
            index, read_table(spark, sf_dir, "benchmark")
        ).filter("contaminated")

    return _join_on_doc_key(
        docs, materialize_only_result(find_contaminated), "left_anti"
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with surrogates, and recompute ``n_chars`` for modified documents."""
    pseudonymized = replace_personal_data(
        docs.select("text", struct("*").alias("row")), resolve_surrogate_key(docs)
    )
    n_chars = when(size("surrogates") > 0, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return pseudonymized.select(row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text chunks that make up the standard mix, in shuffled shards."""
    return mix_sources(docs, STANDARD_MIX)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("pii_surrogates", pseudonymize),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_only_result(stage, spark, docs, sf_dir)
    return docs


def _doc_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _with_doc_key(docs: DataFrame) -> DataFrame:
    return docs.select(_doc_key().alias("doc_id"), "text")


def _join_on_doc_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``docs`` with ``keys_df``, whose ``doc_id`` column holds the composite document key."""
    key_col = unique_column_name(docs, "judged")
    distinct_keys = broadcast_if_small(
        keys_df.select(col("doc_id").alias(key_col)).distinct()
    )
    return docs.join(distinct_keys, _doc_key() == col(key_col), how)
