"""Test the class bigram language model against reference counts computed in plain Python."""

import math
import string
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from liftlake.llm import exchange as clustering
from liftlake.llm import language_model, queries
from liftlake.llm.exchange import (
    EDGES_SCHEMA,
    BlockLayout,
    _gains,
    run_exchange_clustering,
    log_likelihood,
)
from liftlake.llm.language_model import END_TOKEN, ClassBigramModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.samples import collect_sorted

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None) -> list[str]:
    return [*split_words((text or "").translate(ASCII_LOWERCASE_MAP)), END_TOKEN]


def expected_unigram_stats(text: str | None, counts: Counter, total: int) -> list:
    tokens = tokenize(text)
    score = sum(
        math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for token in tokens
    )
    return [
        len(tokens),
        sum(token in counts for token in tokens),
        total,
        pytest.approx(score),
    ]


def class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    membership = np.eye(num_classes)[assignments]
    return membership.T @ bigrams @ membership


@pytest.mark.parametrize("blocks", [BlockLayout(1, 14), BlockLayout(5, 3)])
def test_exchange_clustering_converges_to_local_optimum(spark, blocks):
    bigrams = (
        np.random.default_rng(0)
        .poisson(np.random.default_rng(1).exponential(2, (14, 14)))
        .astype(float)
    )
    edges = blocks.links(
        *np.divmod(np.repeat(np.arange(14 * 14), bigrams.ravel().astype(int)), 14)
    )
    units, transitions = run_exchange_clustering(
        spark.createDataFrame(pa.table(edges), EDGES_SCHEMA),
        blocks,
        classes=4,
        sweeps=50,
    )
    assignments = np.array([class_id for _, class_id in sorted(units.collect())])
    assert np.array_equal(transitions, class_bigrams(bigrams, assignments, 4))
    best_log_likelihood = log_likelihood(class_bigrams(bigrams, assignments, 4))
    for unit in range(1, 14):
        for target_class in range(1, 4):
            new_assignments = np.where(np.arange(14) == unit, target_class, assignments)
            assert (
                log_likelihood(class_bigrams(bigrams, new_assignments, 4))
                <= best_log_likelihood + 1e-5
            )


def test_clusters_words_by_role_and_penalizes_wrong_word_order(spark, chance):
    roles = [
        ["the", "a", "some"],
        ["cat", "dog", "owl", "fox"],
        ["runs", "naps", "eats"],
    ]
    texts = [" ".join(chance.choice(role) for role in roles * 3) for _ in range(200)]
    model = ClassBigramModel.fit(make_documents(spark, enumerate(texts)), classes=4)
    classes = dict(collect_sorted(model.word_classes(), "token", "class"))
    assert sorted(sorted({classes[word] for word in role}) for role in roles) == [
        [1],
        [2],
        [3],
    ]
    scores = model.score(
        make_documents(spark, enumerate(["the owl naps", "naps the owl"]))
    )
    grammatical, reordered = collect_sorted(scores, "doc_id", "perplexity")
    assert 10 * grammatical[1] < reordered[1]


def test_clusters_frequent_words_by_context_despite_shared_suffix(spark):
    # Synthetic words: nouns and verbs can only be distinguished by their context.
    nouns, verbs = ([f"{stem}{n}ing" for n in range(1_500)] for stem in "nv")
    texts = [
        *(f"the {noun}" for noun in nouns),
        *(f"{verb} away" for verb in verbs),
    ] * 30
    model = ClassBigramModel.fit(make_documents(spark, enumerate(texts)))
    classes = dict(collect_sorted(model.word_classes(), "token", "class"))
    assert {classes[noun] for noun in nouns}.isdisjoint(classes[verb] for verb in verbs)


def test_clusters_rare_words_by_suffix_with_many_distinct_suffixes(spark):
    # Synthetic words that occur once each, with 1,000 suffixes that determine their grammatical role.
    templates = ["the {}", "{} away"]
    roles = [
        [
            f"w{stem}-{suffix:03}"
            for stem in range(30)
            for suffix in range(parity, 1_000, 2)
        ]
        for parity in (0, 1)
    ]
    texts = [
        template.format(word)
        for template, role in zip(templates, roles)
        for word in role
    ]
    model = ClassBigramModel.fit(make_documents(spark, enumerate(texts)))
    classes = dict(collect_sorted(model.word_classes(), "token", "class"))
    assert {classes[word] for word in roles[0]}.isdisjoint(
        classes[word] for word in roles[1]
    )
    unseen = model.classify(
        spark.createDataFrame(
            [(f"new{suffix:03}",) for suffix in range(1_000)], "token string"
        )
    )
    assert dict(collect_sorted(unseen, "token", "class")) == {
        f"new{n:03}": classes[f"w0-{n:03}"] for n in range(1_000)
    }


@pytest.mark.parametrize(
    "spread", [{}, {"sent_words": 0}, {"sent_words": 20, "block_tokens": 1_000}]
)
def test_scores_match_brute_force_for_any_broadcast_vocabulary_size(
    spark, awkward_session, chance, spread
):
    spark = awkward_session if "block_tokens" in spread else spark
    training_rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, generate_text(chance, 60)) for n in range(50)),
    ]
    rows = [
        *training_rows,
        (900, "UNSEEN words"),
        (901, generate_text(chance, 100_000)),
    ]
    model = ClassBigramModel.fit(
        make_documents(spark, training_rows), classes=6, **spread
    )
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    vocabulary = sorted({token for _, text in rows for token in tokenize(text)})
    classes = dict(
        collect_sorted(
            model.classify(spark.createDataFrame(pa.table({"token": vocabulary}))),
            "token",
            "class",
        )
    )
    transitions = Counter(
        (classes[a], classes[b])
        for _, text in training_rows
        for a, b in pairwise([END_TOKEN, *tokenize(text)])
    )
    class_totals = Counter(map(classes.get, counts.elements()))
    class_vocab_sizes = Counter(map(classes.get, counts))

    def bigram_probability(a: str, b: str) -> float:
        emission_prob = (
            1
            if b == END_TOKEN
            else (counts[b] + 0.5)
            / (class_totals[classes[b]] + 0.5 * (class_vocab_sizes[classes[b]] + 1))
        )
        return (
            (transitions[classes[a], classes[b]] + 0.5)
            / (class_totals[classes[a]] + 0.5 * 6)
            * emission_prob
        )

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        score = sum(
            math.log10(bigram_probability(a, b))
            for a, b in pairwise([END_TOKEN, *tokenize(text)])
        )
        return (
            doc_id,
            *expected_unigram_stats(text, counts, counts.total()),
            pytest.approx(score),
        )

    expected = sorted(
        (build_expected_row(*row) for row in rows),
        key=lambda row: (row[0] is not None, row[:3]),
    )
    docs = with_conflicting_columns(
        make_documents(spark, rows), "row", "score", "doc", "sums"
    )
    for broadcast_vocab_size in (0, 20, 10**6):
        assert (
            collect_sorted(model.score(docs, broadcast_vocab_size).drop("perplexity"))
            == expected
        )


def test_fit_reads_each_document_once(spark, chance):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_documents(spark, [(n, generate_text(chance, 30)) for n in range(20)])
    ClassBigramModel.fit(
        docs.mapInArrow(count_rows, docs.schema), classes=4, sweeps=1, sent_words=5
    )
    assert rows_read.value == 20


def test_gains_match_full_recomputation_with_few_log_evaluations(monkeypatch):
    num_units, num_classes = 96, 8
    bigrams = (
        np.random.default_rng(0).poisson(0.1, (num_units, num_units)).astype(float)
    )
    assignments = np.arange(num_units) % num_classes
    self_loops = bigrams.diagonal()
    off_diagonal = bigrams - np.diag(self_loops)
    membership = np.eye(num_classes)[assignments]
    log_input_sizes = []
    original_log = np.log
    transitions = class_bigrams(bigrams, assignments, num_classes)
    with monkeypatch.context() as patch:
        patch.setattr(
            np,
            "log",
            lambda values, **kwargs: log_input_sizes.append(values.size)
            or original_log(values, **kwargs),
        )
        gains = _gains(
            transitions,
            assignments,
            off_diagonal @ membership,
            off_diagonal.T @ membership,
            self_loops[:, None],
        )
    for unit, target_class in np.ndindex(num_units, num_classes):
        new_transitions = class_bigrams(
            bigrams,
            np.where(np.arange(num_units) == unit, target_class, assignments),
            num_classes,
        )
        gain = gains[unit, target_class] - gains[unit, assignments[unit]]
        assert gain == pytest.approx(
            log_likelihood(new_transitions) - log_likelihood(transitions), abs=1e-8
        )
    assert sum(log_input_sizes) < 12 * num_units * num_classes


@pytest.mark.parametrize(
    ("density", "filled"), [(0.01, 8), (0.1, 5), (0.5, 8), (20, 8)]
)
def test_class_selection_maximizes_exact_gain_even_with_empty_classes(density, filled):
    for seed in range(20):
        num_units = 90
        num_classes = 8
        rng = np.random.default_rng(seed)
        unit_weights = rng.pareto(1.5, num_units)
        bigrams = rng.poisson(density * np.outer(unit_weights, unit_weights)).astype(
            float
        )
        assignments = rng.integers(1, filled, num_units)
        self_loops = bigrams.diagonal()
        off_diagonal = bigrams - np.diag(self_loops)
        membership = np.eye(num_classes)[assignments]
        state = (
            class_bigrams(bigrams, assignments, num_classes),
            assignments,
            off_diagonal @ membership,
            off_diagonal.T @ membership,
            self_loops[:, None],
        )
        gains = _gains(*state)
        best_classes = clustering._choose_best_classes(*state)
        unit_ids = np.arange(num_units)
        assert best_classes.min() > 0 and gains[
            unit_ids, best_classes
        ] == pytest.approx(gains[:, 1:].max(1), abs=1e-6, rel=0)
        assert np.array_equal(
            best_classes != assignments,
            gains[:, 1:].max(1) > gains[unit_ids, assignments] + 1e-6,
        )


def test_sweep_computes_full_gains_for_few_units(monkeypatch):
    blocks = BlockLayout(1, 2_000)
    num_classes = 8
    rng = np.random.default_rng(0)
    evaluated_unit_counts = []
    graph = clustering._build_block_graph(
        blocks, pa.table(blocks.links(*rng.integers(0, blocks.units, (2, 50_000))))
    )
    routes = graph.select(["block", "peer", "places"]).drop_null().to_batches()
    block = clustering._Block(
        graph,
        pa.Table.from_batches(
            clustering._assign_initial_classes(blocks, num_classes, routes)
        ),
        num_classes,
    )
    pairs, counts = (column.to_numpy() for column in block.count().columns)
    monkeypatch.setattr(
        clustering,
        "_gains",
        lambda *state: evaluated_unit_counts.append(len(state[1])) or _gains(*state),
    )
    sweep_result = block.sweep(
        np.bincount(pairs, counts, num_classes**2).reshape(num_classes, num_classes)
    )
    assert (
        sweep_result["moves"][0].as_py() > blocks.units / 2
        and sum(evaluated_unit_counts) < blocks.units / 10
    )


@pytest.mark.parametrize("clashing", [False, True])
def test_broadcast_vocabulary_lookup_handles_hash_collisions(monkeypatch, clashing):
    if clashing:
        monkeypatch.setattr(
            language_model, "_hashes", lambda tokens: np.zeros(len(tokens), np.uint64)
        )
    vocabulary = language_model._sort_by_hash(
        pa.table({"token": ["the", END_TOKEN, "owl"]})
    )
    indices = language_model._find_token_indices(
        pa.array(["owl", "fox", END_TOKEN, "the"]), vocabulary
    )
    assert [[*vocabulary["token"].to_pylist(), None][index] for index in indices] == [
        "owl",
        None,
        END_TOKEN,
        "the",
    ]


def test_empty_tables(spark):
    model = ClassBigramModel.fit(make_documents(spark, []))
    assert model.score(make_documents(spark, [])).collect() == []
    row = model.score(make_documents(spark, [(1, "two words")])).first()
    assert row[:5] == (1, 3, 0, 0, pytest.approx(0)) and -math.inf < row.score < 0


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark, sample_dir):
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    scores = sorted(queries.language_model_scores(spark, sample_dir).collect())
    total = counts.total()
    expected = [
        (
            doc_id,
            doc_id in held_out_ids,
            *expected_unigram_stats(texts[doc_id], counts, total),
        )
        for doc_id in sorted(texts)
    ]
    assert [row[:6] for row in scores] == expected
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.9
