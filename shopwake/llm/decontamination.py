"""Detect training documents that contain passages from a benchmark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
)

from shopwake.llm.frames import store
from shopwake.llm.phrase_index import PhraseIndex, tokenize_for_index

_DOCUMENT_KEYS = ["segment", "ordinal"]


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = 13,
    slop: int = 0,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Measure the n-gram overlap between each indexed document and ``benchmark (item_id, text)``.

    Items are split into n-grams of ``window_words`` words; shorter items are used whole. The result has ``doc_id``,
    ``n_words``, ``n_hit`` (words covered by any match), the sorted ``item_ids`` of the matching n-grams, and
    ``contaminated`` (true if ``n_hit`` is positive and at least ``min_hit_percent`` percent of ``n_words``). A match
    may contain up to ``slop`` extra words, which count towards ``n_hit``.

    Null and empty texts match nothing. Duplicate documents each get a row, while duplicate items count once. An item
    with a null ID counts towards ``n_hit`` but is omitted from ``item_ids``. Other columns are ignored.
    """
    ngrams = store(_windows(benchmark, window_words))
    # Deduplicate n-grams so that a passage shared by many items is searched for only once.
    phrases = store(
        ngrams.select("terms")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    matches = store(index.occurrences(phrases, slop))

    items = matches.join(
        store(ngrams.join(phrases, "terms").select("phrase_id", "item_id")), "phrase_id"
    )
    items = items.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    report = (
        index.documents()
        .join(_count_matched_words(matches), _DOCUMENT_KEYS, "left")
        .join(items, _DOCUMENT_KEYS, "left")
    )
    n_hit = coalesce("n_hit", lit(0))
    return report.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (n_hit * 100 >= col("n_words") * min_hit_percent)).alias(
            "contaminated"
        ),
    )


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        "item_id", tokenize_for_index("text").alias("words")
    ).filter(size("words") > 0)
    start_positions = sequence(
        lit(1), greatest(size("words") - window_words + 1, lit(1))
    )
    ngrams = transform(
        start_positions, lambda start: F.slice("words", start, window_words)
    )
    return items.select("item_id", explode(ngrams).alias("terms")).distinct()


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Count the matched words in each document, counting overlaps once.

    A document has at most one match per start position and n-gram length.
    """
    preceding = (
        Window.partitionBy(*_DOCUMENT_KEYS)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(
        col("end") - greatest("start", F.max("end").over(preceding)), lit(0)
    )
    return (
        matches.withColumn("new_words", new_words)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.sum("new_words").alias("n_hit"))
    )
