"""Test decontamination and greedy string tiling against a brute-force search over all position pairs."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from liftlake.llm import decontamination, queries
from liftlake.llm.decontamination import Decontaminator
from liftlake.llm.tiling import greedy_string_tiling
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    mutate_text,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.samples import collect_sorted


def reference_tiles(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []

    def get_match_length(item_pos: int, text_pos: int) -> int:
        length = 0
        while item_pos + length < len(item) and text[
            text_pos + length : text_pos + length + 1
        ] == [item[item_pos + length]]:
            length += 1
        return length

    while True:
        matches = [
            (item_pos, text_pos, get_match_length(item_pos, text_pos))
            for text_pos in range(len(text))
            for item_pos in range(len(item))
        ]
        item_pos, text_pos, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_match:
            return tiles
        item[item_pos : item_pos + length], text[text_pos : text_pos + length] = [
            object()
        ] * length, [object()] * length
        tiles.append((item_pos, text_pos, length))


def normalize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_benchmark(spark, items):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


@given(
    st.lists(st.integers(0, 2), max_size=20),
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(1, 4),
)
@settings(deadline=None, database=None, max_examples=400)
def test_tiling_matches_brute_force(item, text, min_match):
    assert greedy_string_tiling(item, text, min_match) == reference_tiles(
        item, text, min_match
    )


def test_join_finds_all_pairs_with_shared_instruction_and_saturated_filter(
    awkward_session, chance, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 8)
    instruction = generate_text(chance, 9)
    questions = [
        f"{instruction} {generate_text(chance, chance.randrange(25))}"
        for _ in range(12)
    ]
    items = [*enumerate(questions), (20, None), (21, "a")]

    def sample_fragment() -> str:
        words = chance.choice(items[:4])[1].split()
        start = chance.randrange(len(words))
        return " ".join(words[start : start + chance.randrange(14)])

    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, " ".join(sample_fragment() for _ in range(7))) for n in range(80)),
    ]
    pairs = [
        (doc_id, item_id, normalize_words(item), normalize_words(text))
        for doc_id, text in rows
        for item_id, item in items
    ]
    tilings = [
        (doc_id, item_id, len(item), reference_tiles(item, text, 4))
        for doc_id, item_id, item, text in pairs
    ]
    all_overlaps = [
        (doc_id, item_id, sum(tile[2] for tile in tiles) / size, tiles)
        for doc_id, item_id, size, tiles in tilings
        if tiles
    ]
    expected = sorted(pair for pair in all_overlaps if pair[2] >= 0.5)
    actual = Decontaminator().overlaps(
        make_documents(awkward_session, rows),
        make_benchmark(awkward_session, items * 2),
    )
    assert collect_sorted(actual) == expected and 20 < len(expected) < len(all_overlaps)


def test_flags_reordered_reformatted_and_embedded_items(spark, chance):
    sentences = [generate_text(chance, 6) for _ in range(6)]
    item = ". ".join(sentences)
    contaminated_texts = [
        " and ".join(reversed(sentences)),
        item.upper().replace(" ", " — "),
        f"{generate_text(chance, 100_000)} {item}",
    ]
    contaminated_texts += [mutate_text(chance, item, 2), f"{item} " * 2000]
    clean_rows = [*EDGE_CASE_ROWS, (50, f"{generate_text(chance, 50)} {sentences[0]}")]
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [*clean_rows, *enumerate(contaminated_texts, start=100), (None, item)],
        ),
        "key",
        "best",
        "read",
    )
    items = make_benchmark(spark, [(8, item), (7, item)])
    flagged = Decontaminator().flag(
        with_conflicting_columns(docs.drop("odd.name"), "coverage"), items
    )
    assert collect_sorted(flagged.filter("contaminated"), "doc_id", "item_id") == [
        (doc_id, 7) for doc_id in (None, *range(100, 105))
    ]
    expected = with_conflicting_columns(
        make_documents(spark, clean_rows), "key", "best", "read"
    )
    assert collect_sorted(Decontaminator().keep_clean(docs, items)) == collect_sorted(
        expected
    )


def test_empty_tables(spark):
    docs = make_documents(spark, [(1, "one two three four")])
    empty_docs = make_documents(spark, [])
    assert collect_sorted(
        Decontaminator().flag(docs, make_benchmark(spark, [])),
        "contaminated",
        "coverage",
    ) == [(False, 0)]
    assert (
        Decontaminator()
        .flag(empty_docs, make_benchmark(spark, docs.collect()))
        .collect()
        == []
    )


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(normalize_words(text))
        for (text,) in read_stored_rows(sample_dir, "benchmark", "text")
    ]
    texts = [
        (doc_id, " ".join(normalize_words(text)))
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts
    )
    assert (
        collect_sorted(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
