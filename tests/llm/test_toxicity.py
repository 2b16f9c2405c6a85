import zlib

import numpy as np
import pytest

from shopwake.llm.convnet import ConvNet, Texts, TrainingConfig
from shopwake.llm.queries import toxicity_scores
from shopwake.llm.tables import read_table
from shopwake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    rate_toxicity,
    calibrate_language_thresholds,
)
from tests.comparison import records, to_sorted_tuples
from tests.llm.corpus import (
    create_df,
    generate_text,
    with_clashing_columns,
    write_tables,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic test data: every fourth document contains the made-up insult "grubworm".
DOCUMENT_ROWS = [
    (doc_id, generate_text(doc_id, 40) + " grubworm" * (doc_id % 4 == 0), "en")
    for doc_id in range(240)
]
LABEL_ROWS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    edge_case_labels = [(0, 0), (1, None), (None, 1), (2, 0), (999, 1)]
    tables = create_df(
        spark, DOCUMENTS_SCHEMA, [*DOCUMENT_ROWS, DOCUMENT_ROWS[0], (3, None, None)]
    ), create_df(spark, LABELS_SCHEMA, LABEL_ROWS + edge_case_labels)
    return ToxicityModel.fit(*map(with_clashing_columns, tables), sample_documents=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = ConvNet(rng.normal(size=9), TrainingConfig(dimensions=3, filters_per_width=2))
    texts = Texts(rng.integers(1, 10, (23, 2)), np.array([10, 1, 12]))
    labels = np.array([1, 0, 0])
    param_names = ("embeddings", "filters", "filter_biases", "weights", "bias")
    for name in param_names:
        setattr(net, name, getattr(net, name).astype(np.float64))
    net.filter_biases += 0.1

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - net.predict(texts))).mean()

    for name, gradient in zip(param_names, net.gradients(texts, labels)):
        direction = rng.normal(size=gradient.shape) * (gradient != 0)
        loss_before = compute_loss()
        getattr(net, name)[...] += 1e-7 * direction
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_wide_filters_learn_word_order():
    rng = np.random.default_rng(1)
    word_ids = rng.integers(3, 9, (400, 8))
    labels = np.arange(400) % 2
    word_ids[:, 3:5] = np.where(labels[:, None], [1, 2], [2, 1])
    texts = Texts(word_ids.reshape(-1, 1), np.full(400, 8))
    net = ConvNet(np.zeros(8), TrainingConfig(embedding_learning_rate=0.02)).fit(
        texts.take(np.arange(300)), labels[:300]
    )
    assert ((net.predict(texts.take(np.arange(300, 400))) >= 0.5) == labels[300:]).all()


def test_held_out_precision_and_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = scored_df.selectExpr(
        "sum(toxic * predicted)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.88 * actual_positives
        and true_positives >= 0.88 * predicted_positives
    )


def test_held_out_labels_languages_and_sources_do_not_affect_scores(
    spark, tmp_path_factory
):
    def compute_scores(altered: bool) -> list[tuple]:
        held_out_ids = {
            doc_id
            for doc_id, _ in LABEL_ROWS
            if zlib.crc32(str(doc_id).encode()) % 5 == 0
        }
        labels = [
            (doc_id, 1, 1 - toxic if altered and doc_id in held_out_ids else toxic)
            for doc_id, toxic in LABEL_ROWS
        ]
        documents = [
            (doc_id, text, *[f"{doc_id % 4 * altered}"] * 2)
            for doc_id, text, _ in DOCUMENT_ROWS
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("data"), documents=documents, labels=labels
        )
        report_df = toxicity_scores(spark, data_dir)
        rows = to_sorted_tuples(report_df, "doc_id", "held_out", "score")
        assert {
            doc_id for doc_id, is_held_out, _ in rows if is_held_out
        } == held_out_ids
        return rows

    assert compute_scores(altered=False) == compute_scores(altered=True)


def test_scores_full_text_and_handles_edge_case_rows(spark, model):
    long_text = generate_text(7, 400_000)
    rows = [
        (1000, None, None),
        (1001, "", "en"),
        (1002, long_text, "en"),
        (1003, f"{long_text} «GRUBWORM»", "xx"),
    ]
    rows += [(None, "grubworm", None)]
    documents_df = with_clashing_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows + rows[:1])
    )
    labels_df = create_df(spark, LABELS_SCHEMA, LABEL_ROWS)
    scored_rows = to_sorted_tuples(
        rate_toxicity(documents_df, labels_df, model), "doc_id", "rejected", "score"
    )
    assert len(scored_rows) == 6 and [
        doc_id for doc_id, rejected, _ in scored_rows if rejected
    ] == [None, 1003]
    assert scored_rows[1][2] == pytest.approx(scored_rows[3][2]) and all(
        0 <= row[2] <= 1 for row in scored_rows
    )

    filtered_df = drop_toxic(documents_df, labels_df, model)
    assert filtered_df.columns == documents_df.columns
    assert to_sorted_tuples(filtered_df, "doc_id", "threshold") == [
        (doc_id, "extra") for doc_id in (1000, 1000, 1001, 1002)
    ]


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {
        "low": (0.1, 0.302),
        "high": (0.702, 1.0),
        None: (0.602, 0.9),
        "wide": (0.0, 0.9),
    }
    rows = [
        (lang, score, toxic)
        for lang, scores in scores_by_lang.items()
        for toxic, score in enumerate(scores)
    ] * 10
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*rows, ("rare", 0.1, 0), ("rare", 0.2, 1)])
    ]
    scored_df = create_df(
        spark, "doc_id bigint, lang string, score double, toxic int", rows
    )
    assert to_sorted_tuples(calibrate_language_thresholds(scored_df, scored_df)) == [
        (None, 0.605),
        ("high", 0.705),
        ("low", 0.3),
        ("wide", 0.5),
    ]


def test_handles_empty_documents_or_labels_table(spark):
    assert (
        to_sorted_tuples(
            rate_toxicity(
                create_df(spark, DOCUMENTS_SCHEMA, []),
                create_df(spark, LABELS_SCHEMA, LABEL_ROWS),
            )
        )
        == []
    )
    unlabelled_rows = records(
        rate_toxicity(
            create_df(spark, DOCUMENTS_SCHEMA, DOCUMENT_ROWS[:5]),
            create_df(spark, LABELS_SCHEMA, []),
        )
    )
    assert len(unlabelled_rows) == 5 and not any(
        row["rejected"] for row in unlabelled_rows
    )
