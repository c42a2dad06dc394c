"""Test the quality and toxicity classifiers on held-out documents. The low-quality text and insults are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from liftlake.llm import queries
from liftlake.llm.quality import CompressionClassifier
from liftlake.llm.toxicity import ToxicityClassifier, minimise_risk
from liftlake.llm.training import sigmoid
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.samples import collect_sorted

LABELS_SCHEMA = "doc_id long, quality int"
SCORING_QUERIES = {
    "quality": (queries.quality_scores, 0.3),
    "toxic": (queries.toxicity_scores, 0.5),
}


def add_caps_and_exclamations(text: str) -> str:
    return text.upper().replace(" ", "!!! ")


def test_quality_classifier_scores_full_text(spark, chance):
    rows = [
        (
            n,
            (
                generate_text(chance, 150)
                if n % 3
                else add_caps_and_exclamations(generate_text(chance, 150))
            ),
        )
        for n in range(100, 400)
    ]
    labels = spark.createDataFrame(
        [*((n, int(n % 3 > 0)) for n, _ in rows * 2), (None, 1), (3, None), (0, 1)],
        LABELS_SCHEMA,
    )
    model = CompressionClassifier.fit(
        make_documents(spark, [*EDGE_CASE_ROWS, *rows]), labels
    )
    mostly_noisy_text = f"{generate_text(chance, 1000)} {add_caps_and_exclamations(generate_text(chance, 50_000))}"
    held_out_rows = [
        (50, generate_text(chance, 50_000)),
        (51, add_caps_and_exclamations(generate_text(chance, 100))),
        (52, mostly_noisy_text),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, *held_out_rows]),
        "score",
        "sizes",
        "row",
    )
    scored = model.score(docs).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 3 and all(
        0 <= row.score <= 1 and row.sizes == "mine" for row in scored
    )
    predictions = {row.doc_id: row.predicted for row in scored}
    assert [predictions[doc_id] for doc_id in (0, 1, 50, 51, 52)] == [1, 1, 1, 0, 0]
    assert collect_sorted(
        model.keep_good(docs).filter("doc_id >= 50")
    ) == collect_sorted(docs.filter("doc_id = 50"))


@pytest.mark.parametrize(
    "labelled", [[], [(3, 1)], [(doc_id, 1) for doc_id in range(7)]]
)
def test_keeps_all_documents_without_low_quality_examples(spark, labelled):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    model = CompressionClassifier.fit(
        docs, spark.createDataFrame(labelled, LABELS_SCHEMA)
    )
    assert collect_sorted(model.keep_good(docs)) == collect_sorted(docs)
    assert model.score(make_documents(spark, [])).collect() == []


def test_detects_unlabelled_toxic_documents_and_unseen_word_forms(spark, chance):
    def generate_insult() -> str:
        return chance.choice(["Grubnik", "snarvel"]) + chance.choice(
            ["", "s", "ish!", "ing"]
        )

    rows = [
        (
            n,
            f"{generate_text(chance, 40)} {f'{generate_insult()} {generate_insult()}' if n % 5 == 0 else ''}",
        )
        for n in range(100, 1100)
    ]
    positive_docs = make_documents(spark, [row for row in rows if row[0] % 20 == 0])
    model = ToxicityClassifier.fit(
        make_documents(spark, [*EDGE_CASE_ROWS, *rows]), positive_docs, prior=0.2
    )
    long_text = generate_text(chance, 100_000)
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *rows,
            (2000, f"{long_text} GRUBNIKERY, snarvelous"),
            (2001, long_text),
        ],
    )
    scored = model.score(with_conflicting_columns(docs, "score", "predicted")).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert sorted(row.doc_id for row in scored if row.predicted) == [
        *range(100, 1100, 5),
        2000,
    ]


def test_toxic_word_prefix_has_less_weight_in_long_documents(spark, chance):
    def make_text(num_words: int, num_toxic_words: int) -> str:
        return " ".join(
            [
                generate_text(chance, num_words),
                *(
                    f"grubnikov{chance.randrange(10**6)}"
                    for _ in range(num_toxic_words)
                ),
            ]
        )

    toxic_specs = [(20, 1), (900, 8)]
    clean_specs = [(900, 1), (900, 0), (20, 0)] * 2
    rows = [(n, make_text(*(toxic_specs + clean_specs)[n % 8])) for n in range(800)]
    positive_docs = make_documents(spark, [row for row in rows if row[0] % 16 < 2])
    model = ToxicityClassifier.fit(
        make_documents(spark, rows), positive_docs, prior=0.25
    )
    repeated_word_text = f"{generate_text(chance, 900)} {'grubnikov7 ' * 8}"
    held_out_docs = make_documents(
        spark,
        list(
            enumerate(
                [
                    *(make_text(*spec) for spec in toxic_specs + clean_specs),
                    repeated_word_text,
                    None,
                ]
            )
        ),
    )
    assert collect_sorted(
        model.score(held_out_docs).filter("predicted = 1"), "doc_id"
    ) == [(0,), (1,)]


@pytest.mark.parametrize("dropout", [0, 0.3])
def test_negative_class_risk_stays_non_negative_when_positives_can_be_memorised(
    dropout,
):
    indices = np.arange(200)
    is_positive = np.arange(200) < 50
    weights, bias, _ = minimise_risk(
        indices, indices, is_positive, 200, prior=0.3, dropout=dropout
    )
    probabilities = (1 - dropout) * sigmoid(weights + bias) + dropout * sigmoid(bias)
    assert (
        probabilities[~is_positive].mean() - 0.3 * probabilities[is_positive].mean()
        > -0.05
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_predicts_non_toxic_without_positive_examples(spark, rows):
    docs = make_documents(spark, rows)
    model = ToxicityClassifier.fit(docs, make_documents(spark, []), prior=0.0)
    assert collect_sorted(model.score(docs), "score", "predicted") == [(0, 0)] * len(
        rows
    )


@pytest.mark.parametrize("label", SCORING_QUERIES)
def test_held_out_accuracy_on_sample_data(spark, data_root, label):
    query, threshold = SCORING_QUERIES[label]
    true_labels = dict(read_stored_rows(data_root / "sf0.1", "labels", "doc_id", label))
    scored = query(spark, str(data_root / "sf0.1")).collect()
    assert all(row.predicted == (row.score >= threshold) for row in scored)
    for value in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert predictions.count(value) > 0.8 * len(predictions)


@pytest.mark.parametrize("label", SCORING_QUERIES)
def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, sample_dir, tmp_path, label
):
    labels = read_stored_rows(sample_dir, "labels", "doc_id", label)
    flipped_labels = [
        {"doc_id": doc_id, label: value ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0)}
        for doc_id, value in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts.sort_by("text"), tmp_path / "documents.parquet")
    query, _ = SCORING_QUERIES[label]
    assert collect_sorted(query(spark, str(tmp_path))) == collect_sorted(
        query(spark, sample_dir)
    )
