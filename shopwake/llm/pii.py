"""Replace PII with surrogates that preserve type, gender, script and format.

An entity maps to the same surrogate across the corpus, regardless of formatting. Distinct entities get distinct
surrogates, and no surrogate equals a real value in the corpus: Spark compares the candidates of all entities and
retries those that collide. The exception is given names, which are not identifying alone and are swapped for each other.
"""

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shopwake.llm.frames import store, unique_column_name, limit_arrow_batch_size
from shopwake.llm.pii_detection import GIVEN_NAMES, PiiDetector, Mention, replace_spans
from shopwake.llm.surrogates import SurrogateGenerator, infer_shape
from shopwake.operators.changelog import union_all
from shopwake.operators.joins import fits_broadcast
from shopwake.workspace import materialize

KEY_SETTING = "spark.shopwake.surrogates.secret"

_ENTITY_SCHEMA = pa.schema(
    {
        "text_hash": pa.int64(),
        "entity": pa.binary(),
        "kind": pa.string(),
        "shape": pa.string(),
    }
)
_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)
_REWRITTEN_SCHEMA = pa.schema({"text": pa.string(), "spans": _SPANS_TYPE})


def replace_personal_data(
    documents: DataFrame,
    key: bytes,
    given_names: Mapping[tuple[str, str], Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in the ``text`` of ``documents (text, ...)`` and add a ``surrogates`` column of replacement spans.

    Each span has a ``start`` and ``end`` in code points of the new text, and a ``kind``: given_name, family_name, email,
    phone, ip_address, card, iban, national_id or secret. A format with too few values for its entities is lengthened.

    Texts are scanned in full. Texts with no mentions, including null and empty ones, are unchanged and get an empty list.
    Duplicate rows are rewritten identically. Other columns pass through, but an existing ``surrogates`` is overwritten.
    """
    limit_arrow_batch_size(documents)
    detector = PiiDetector(given_names)
    surrogates = SurrogateGenerator(key, given_names)
    texts = documents.select("text", xxhash64("text").alias("text_hash"))
    extract = partial(_extract_entities, detector=detector, surrogates=surrogates)
    entities = materialize(
        texts.mapInArrow(
            lambda batches: map(extract, batches), from_arrow_schema(_ENTITY_SCHEMA)
        )
    )

    # Tasks can derive first-attempt surrogates from the key, so only retried entities need to be joined to each text.
    retried = materialize(
        entities.join(_resolve_collisions(entities, surrogates), "entity").drop(
            "kind", "shape"
        )
    )
    hash_col, attempts_col, result_col = (
        unique_column_name(documents, name)
        for name in ("text_hash", "attempts", "result")
    )
    retries_by_text = retried.groupBy(col("text_hash").alias(hash_col))
    retries_by_text = retries_by_text.agg(
        collect_set(struct("entity", "attempt")).alias(attempts_col)
    )
    retries_by_text = (
        broadcast(retries_by_text)
        if fits_broadcast(retried.count())
        else retries_by_text.hint("rebalance")
    )
    df = documents.join(retries_by_text, xxhash64("text") == col(hash_col), "left")

    def rewrite(texts: pa.Array, attempts: pa.Array) -> pa.Array:
        rewritten = [{"text": None, "spans": []}] * len(texts)
        for index, text, mentions in detector.scan(texts):
            attempt_by_entity = {
                row["entity"]: row["attempt"] for row in attempts[index].as_py() or ()
            }
            rewritten[index] = _replace_mentions(
                text, mentions, surrogates, attempt_by_entity
            )
        return pa.array(rewritten, pa.struct(_REWRITTEN_SCHEMA))

    df = df.withColumn(
        result_col,
        arrow_udf(rewrite, from_arrow_schema(_REWRITTEN_SCHEMA))("text", attempts_col),
    )
    df = df.withColumns(
        {
            "text": coalesce(f"{result_col}.text", "text"),
            "surrogates": col(f"{result_col}.spans"),
        }
    )
    return df.drop(hash_col, attempts_col, result_col)


def resolve_surrogate_key(documents: DataFrame) -> bytes:
    """Return the key configured by ``spark.shopwake.surrogates.secret``, or derive one from all texts if it is unset.

    A derived key makes reruns deterministic and can only be computed from the complete original corpus. Set a key
    explicitly if surrogates must remain stable as the corpus changes.
    """
    secret = documents.sparkSession.conf.get(KEY_SETTING, None)
    if not secret:
        checksums = (
            F.sum(xxhash64(lit(salt), "text").cast("decimal(38, 0)"))
            for salt in range(2)
        )
        secret = ":".join(map(str, documents.agg(*checksums).first()))
    return hashlib.sha256(secret.encode()).digest()


def _extract_entities(
    batch: pa.RecordBatch, detector: PiiDetector, surrogates: SurrogateGenerator
) -> pa.RecordBatch:
    hashes, rows = batch["text_hash"].to_pylist(), []
    for index, text, mentions in detector.scan(batch["text"]):
        for kind, raw_value in {
            (kind, text[start:end])
            for start, end, kind in mentions
            if kind != "given_name"
        }:
            entity = surrogates.entity(kind, raw_value)
            shape = infer_shape(kind, raw_value)
            rows.append(
                {
                    "text_hash": hashes[index],
                    "entity": entity,
                    "kind": kind,
                    "shape": shape,
                }
            )
    return pa.RecordBatch.from_pylist(rows, _ENTITY_SCHEMA)


def _replace_mentions(
    text: str,
    mentions: list[Mention],
    surrogates: SurrogateGenerator,
    attempts: Mapping[bytes, int],
) -> dict:
    replacements = [
        surrogates.replacement(kind, text[start:end], attempts)
        for start, end, kind in mentions
    ]
    spans, shift = [], 0
    for (start, end, kind), replacement in zip(mentions, replacements):
        spans.append(
            {
                "start": start + shift,
                "end": start + shift + len(replacement),
                "kind": kind,
            }
        )
        shift += len(replacement) - (end - start)
    return {"text": replace_spans(text, mentions, replacements), "spans": spans}


def _resolve_collisions(
    entities: DataFrame, surrogates: SurrogateGenerator
) -> DataFrame:
    """Return the accepted ``attempt`` for each ``entity`` whose first candidate was a real value or assigned to another."""

    def generate_candidates(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(surrogates.claim, *(column.to_pylist() for column in columns))),
            pa.binary(),
        )

    pending = store(entities.select("entity", "kind", "shape").distinct())
    reserved = [pending.select(col("entity").alias("claim"))]
    accepted_retries = []
    for attempt in count():
        candidates = pending.withColumn("attempt", lit(attempt))
        candidates = candidates.withColumn(
            "claim",
            arrow_udf(generate_candidates, "binary")(
                "entity", "kind", "shape", "attempt"
            ),
        )
        candidates = candidates.join(
            union_all(reserved).withColumn("taken", lit(True)), "claim", "left"
        )
        is_first = col("entity") == F.min("entity").over(Window.partitionBy("claim"))
        outcomes = store(candidates.withColumn("won", isnull("taken") & is_first))
        accepted_retries.append(
            outcomes.where(col("won") & (col("attempt") > 0)).select(
                "entity", "attempt"
            )
        )
        reserved.append(outcomes.where("won").select("claim"))
        pending = outcomes.where(~col("won")).select("entity", "kind", "shape")
        if pending.isEmpty():
            return union_all(accepted_retries)
