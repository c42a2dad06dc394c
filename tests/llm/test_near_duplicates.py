"""Test near-duplicate clustering against brute-force pairwise comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from liftlake.llm import darts, queries
from liftlake.llm.near_duplicates import NearDuplicateDetector
from liftlake.llm.words import mix64
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    mutate_text,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.samples import collect_sorted


def shingles(text: str | None) -> Counter:
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard_similarity(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total()


def reference_classes(rows: list[tuple]) -> Counter:
    shingle_counts = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, doc_shingles in enumerate(shingle_counts):
        for shingle in doc_shingles:
            inverted_index[shingle].append(i)
    clusters = {i: {i} for i in range(len(rows))}
    for a, b in {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }:
        if (
            clusters[a] is not clusters[b]
            and jaccard_similarity(shingle_counts[a], shingle_counts[b]) >= 0.8
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    min_doc_ids = {
        i: min({rows[member][0] for member in members} - {None}, default=None)
        for i, members in clusters.items()
    }
    return Counter(
        (rows[i][0], min_doc_ids[i], len(members)) for i, members in clusters.items()
    )


@pytest.mark.parametrize(
    "a, b",
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([5, 0.5, 0.25, 2], [4, 0.1, 1, 2]),
        ([0.01], [0.04]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(a, b):
    elements = mix64(np.arange(len(a), dtype=np.uint64))
    sets = darts.WeightedSets(
        2, np.repeat([0, 1], len(a)), np.tile(elements, 2), np.array(a + b, float)
    )
    signature_a, signature_b = darts.compute_signatures(sets, 2000)
    assert np.isfinite(signature_a).all()
    assert np.mean(signature_a == signature_b) == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04
    )


def test_band_keys_are_independent_of_batching(chance):
    texts = [
        "",
        "two words",
        generate_text(chance, 3000),
        "a a a a a a a a",
        generate_text(chance, 5),
    ]
    batch_keys = darts.band_keys(5, 25, 5, pa.array(texts)).to_pylist()
    assert batch_keys == [
        darts.band_keys(5, 25, 5, pa.array([text]))[0].as_py() for text in texts
    ]


def test_weighted_jaccard_is_exact(chance):
    left, right = (
        [" ".join(chance.choices("aAb", k=chance.randrange(60))) for _ in range(200)]
        for _ in range(2)
    )
    expected = [
        jaccard_similarity(shingles(a), shingles(b)) for a, b in zip(left, right)
    ]
    assert (
        darts.compute_weighted_jaccard(5, pa.array(left), pa.array(right)).to_pylist()
        == expected
    )


def test_clusters_match_brute_force_near_similarity_threshold(awkward_session, chance):
    original, excluded_original, passage, long_text = (
        generate_text(chance, num_words) for num_words in (120, 150, 60, 30_000)
    )
    duplicates = [
        original,
        *[original] * 100,
        *(mutate_text(chance, original, chance.randint(1, 4)) for _ in range(100)),
    ]
    variants_without_original = [
        mutate_text(chance, excluded_original, chance.randint(1, 3)) for _ in range(40)
    ]
    boilerplate = [
        f"{passage} {generate_text(chance, chance.randint(5, 30))}" for _ in range(60)
    ]
    sliding_windows = [
        " ".join(long_text.split()[start : start + 94]) for start in range(0, 400, 10)
    ]
    texts = [
        *duplicates,
        *variants_without_original,
        *boilerplate,
        *sliding_windows,
        long_text,
        mutate_text(chance, long_text, 50),
        long_text[:50_000],
    ]
    chance.shuffle(texts)
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]
    actual = NearDuplicateDetector().classes(
        with_conflicting_columns(
            make_documents(awkward_session, rows), "class_id", "key", "doc"
        )
    )
    assert Counter(map(tuple, actual.collect())) == reference_classes(rows)


def test_deduplicate_keeps_one_unmodified_row_per_cluster(spark, chance):
    text = generate_text(chance, 200)
    rows = [
        *EDGE_CASE_ROWS,
        (21, text),
        (20, text.upper()),
        (20, text.upper()),
        (None, text),
        (22, mutate_text(chance, text, 1)),
    ]
    deduplicated = NearDuplicateDetector().deduplicate(
        with_conflicting_columns(make_documents(spark, rows), "key", "keeper")
    )
    assert deduplicated.columns == ["doc_id", "text", "key", "keeper", "odd.name"]
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (1, 2)} | {
        (20, text.upper())
    }
    assert Counter(map(tuple, deduplicated.collect())) == Counter(
        (*row, "mine", "mine", "mine") for row in expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert NearDuplicateDetector().classes(make_documents(spark, [])).collect() == []


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    actual = queries.near_duplicate_classes(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == reference_classes(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
