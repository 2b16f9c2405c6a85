"""The insults and email address in this module are synthetic test data."""

import pytest

from corpus_pipeline import STAGES, run
from shopwake.llm.tables import SCHEMAS, read_table
from shopwake.workspace import materialize
from tests.comparison import records, to_sorted_tuples
from tests.llm.corpus import (
    create_df,
    generate_text,
    with_clashing_columns,
    write_tables,
)

ITEM = generate_text(5000, 20)
ORIGINAL = generate_text(5001, 3000)
LABELLED_DOCS = [
    (doc_id, generate_text(doc_id, 40) + " grubworm" * (doc_id % 4 == 0))
    for doc_id in range(160)
]
CLEAN_DOCS = [
    (200, ORIGINAL),
    (201, None),
    (202, f"{generate_text(5002, 30_000)} {ITEM}"),
    (203, "a.b@example.com"),
    (None, "anon"),
]
TOXIC_DOCS = [(210, f"{generate_text(5003, 80)} grubworm"), (None, "grubworm")]
DUPLICATE_DOCS = [
    (220, ORIGINAL.upper()),
    (221, f"{ORIGINAL} more"),
    (222, ""),
    CLEAN_DOCS[0],
    CLEAN_DOCS[4],
]
CONTAMINATED_DOCS = [(230, f"{generate_text(5004, 50)} {ITEM}"), (203, ITEM)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rows = LABELLED_DOCS + CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    sources = ["a", "b", None]
    documents = [
        (doc_id, text, "en" if text else None, sources[(doc_id or 0) % 3], None)
        for doc_id, text in rows
    ]
    labels = [(doc_id, 1, int("grubworm" in text)) for doc_id, text in LABELLED_DOCS]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        labels=labels,
        benchmark=[(1, ITEM)],
    )


def test_each_stage_removes_only_targeted_documents(spark, folder):
    documents_df = with_clashing_columns(read_table(spark, folder, "documents"))
    schema = documents_df.dtypes
    clean_rows = [row for row in LABELLED_DOCS if "grubworm" not in row[1]] + CLEAN_DOCS
    for (_, stage), remaining_rows in zip(
        STAGES, (DUPLICATE_DOCS + CONTAMINATED_DOCS, CONTAMINATED_DOCS, [])
    ):
        documents_df = materialize(stage(spark, documents_df, folder))
        assert documents_df.dtypes == schema
        assert sorted(
            to_sorted_tuples(documents_df, "doc_id", "text"), key=repr
        ) == sorted(clean_rows + remaining_rows, key=repr)

    pseudonymized_df = materialize(STAGES[3][1](spark, documents_df, folder))
    assert pseudonymized_df.dtypes == schema and pseudonymized_df.count() == len(
        clean_rows
    )
    (changed_row,) = records(pseudonymized_df.exceptAll(documents_df))
    assert (
        changed_row["doc_id"] == 203
        and "example" not in changed_row["text"]
        and changed_row["n_chars"] == len(changed_row["text"])
    )
    assert not STAGES[4][1](spark, pseudonymized_df, folder).isEmpty()


def test_mix_uses_only_retained_documents_and_matches_their_word_count(spark, folder):
    retained_docs = dict(
        row for row in LABELLED_DOCS + CLEAN_DOCS if "grubworm" not in (row[1] or "")
    )
    chunks = records(run(spark, folder))
    assert {chunk["doc_id"] for chunk in chunks} <= set(retained_docs)
    assert not any(
        "grubworm" in chunk["text"] or "a.b@example.com" in chunk["text"]
        for chunk in chunks
    )
    expected_word_count = sum(
        len((text or "").split()) for text in retained_docs.values()
    )
    assert sum(len(chunk["text"].split()) for chunk in chunks) == pytest.approx(
        expected_word_count, abs=2
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert dict(STAGES)[name](
        spark, create_df(spark, SCHEMAS["documents"], []), folder
    ).isEmpty()
