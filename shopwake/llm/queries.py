"""Report queries that each run one operator, with default parameters, on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    crc32,
    flatten,
    format_string,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from shopwake.llm.chat import format_conversations, extract_loss_text, parse_turns
from shopwake.llm.decontamination import measure_contamination
from shopwake.llm.embedding_dedup import find_near_duplicate_vectors
from shopwake.llm.html_text import extract_main_text
from shopwake.llm.mixing import MixConfig, compute_mix_usage
from shopwake.llm.phrase_index import PhraseIndex
from shopwake.llm.pii import replace_personal_data, resolve_surrogate_key
from shopwake.llm.simhash import find_near_duplicate_groups
from shopwake.llm.tables import read_table
from shopwake.llm.toxicity import DEFAULT_THRESHOLD, rate_toxicity
from shopwake.llm.warc import build_page_inventory, read_archives, write_archives
from shopwake.workspace import new_folder_path

STANDARD_MIX = MixConfig(weights=(1, 2, 3), scale=1.0, max_repeats=3)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by a benchmark 13-gram, and which items match."""
    index = PhraseIndex.build(read_table(spark, data_dir, "documents"))
    report = measure_contamination(index, read_table(spark, data_dir, "benchmark"))
    ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(ids_csv, 256).alias("items_sha256")
    return report.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.9, its component, and whether deduplication keeps it."""
    components = find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return components.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the labels of the 20% holdout set.

    ``predicted`` applies the default threshold of 0.5; ``rejected`` applies the threshold for the document's language.
    """
    scored = rate_toxicity(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    held_out = _is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", predicted, "lang", "threshold", "rejected"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in the new directory ``output_dir``, then read back a per-page inventory."""
    output_dir = output_dir or new_folder_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    inventory = build_page_inventory(read_archives(spark, output_dir))
    return inventory.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix uses from each document, with the size and target of its source."""
    usage = compute_mix_usage(read_table(spark, data_dir, "documents"), STANDARD_MIX)
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format each conversation and return digests of the turns and loss text parsed back from the output.

    A digest must cover the whole conversation, so split conversations are reassembled before hashing.
    """
    lines = transform(
        parse_turns("formatted"),
        lambda turn: format_string("%s\n%s\n", turn["role"], turn["text"]),
    )
    parts = format_conversations(turns).select(
        *("conv_id", "part", "is_whole"),
        lines.alias("turns"),
        extract_loss_text("formatted", "loss_spans").alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    sorted_parts = sort_array(collect_list(struct("part", "turns", "loss")))
    reassembled = (
        parts.filter(~col("is_whole"))
        .groupBy("conv_id")
        .agg(
            flatten(sorted_parts["turns"]).alias("turns"),
            array_join(sorted_parts["loss"], "").alias("loss"),
            F.sum("formatted_chars").alias("formatted_chars"),
        )
    )
    return (
        parts.filter("is_whole")
        .select(reassembled.columns)
        .union(reassembled)
        .select(
            "conv_id",
            size("turns").cast("long").alias("n_turns"),
            sha2(array_join("turns", ""), 256).alias("turns_sha256"),
            length("loss").cast("long").alias("loss_chars"),
            sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus the count and positions of replacements."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rewritten = replace_personal_data(documents, resolve_surrogate_key(documents))
    return rewritten.select(
        "doc_id",
        "text",
        size("surrogates").cast("long").alias("n_replaced"),
        "surrogates",
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 4-word shingles and its component at Hamming distance <= 4."""
    components = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels available for training, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
