"""Test repetition metrics against brute-force n-gram counts."""

from collections import Counter

from liftlake.llm import queries
from liftlake.llm.repetition import NGRAM_LIMITS, RepetitionRules, measure_repetition
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.samples import collect_sorted


def reference_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    word_chars = sum(map(len, words))

    def get_ngrams(n: int) -> list[tuple]:
        return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]

    def compute_ngram_coverage(n: int) -> float:
        first_positions = {}
        duplicate_positions = [
            i
            for i, ngram in enumerate(get_ngrams(n))
            if first_positions.setdefault(ngram, i) != i
        ]
        return sum(
            len(words[i])
            for i in {
                start + offset for start in duplicate_positions for offset in range(n)
            }
        ) / max(word_chars, 1)

    trigram_counts = Counter(get_ngrams(3))
    num_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(get_ngrams(3))
            if trigram_counts[ngram] > 1
            for offset in range(3)
        }
    )
    duplicate_line_chars = sum(
        (count - 1) * len("".join(split_words(line)))
        for line, count in Counter(lines).items()
    )
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": num_repeated_words,
        "base_failed": len(words) < 50 or 100 * num_repeated_words > 50 * len(words),
        "line_coverage": duplicate_line_chars / max(word_chars, 1),
        **{f"ngram_coverage_{n}": compute_ngram_coverage(n) for n in NGRAM_LIMITS},
    }


def test_metrics_match_brute_force_on_edge_cases(spark, chance):
    texts = [
        "".join(
            chance.choices(["a ", "a ", "é# ", "\n", "\r\n"], k=chance.randrange(150))
        )
        for _ in range(200)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [*texts, generate_text(chance, 100_000), "x" * 500_000, "y " * 100_000],
            start=100,
        ),
    ]
    result = measure_repetition(
        with_conflicting_columns(
            make_documents(spark, rows), "fields", "kept", "n_words"
        )
    ).collect()
    assert Counter((row.doc_id, row.text, row.fields) for row in result) == Counter(
        (*row, "mine") for row in rows
    )
    for row in result:
        assert reference_metrics(row.text).items() <= row.asDict().items()


def test_rejects_documents_with_repeated_passage_or_line_even_if_base_rules_pass(
    spark, chance
):
    passage = generate_text(chance, 20)
    line = f"\n{'long' * 100}\n"
    texts = [
        generate_text(chance, 100),
        f"{passage} {generate_text(chance, 60)} {passage}",
        line + generate_text(chance, 60) + line,
        "short",
    ]
    docs = make_documents(spark, enumerate(texts))
    actual = collect_sorted(measure_repetition(docs), "doc_id", "base_failed", "kept")
    assert actual == [
        (0, False, True),
        (1, False, False),
        (2, False, False),
        (3, True, False),
    ]
    lenient_rules = RepetitionRules(
        min_words=1, max_line_coverage=1, max_ngram_coverage={}
    )
    assert measure_repetition(docs, lenient_rules).filter("kept").count() == 4


def test_invalid_utf8_byte_counts_as_one_character(spark):
    docs = spark.sql("SELECT CAST(X'61FF20E2' AS STRING) AS text")
    assert collect_sorted(measure_repetition(docs), "n_words", "word_chars") == [(2, 3)]


def test_empty_input_returns_no_rows(spark):
    assert measure_repetition(make_documents(spark, [])).collect() == []


def test_metrics_match_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    for row in queries.repetition_rules(spark, sample_dir).collect():
        assert reference_metrics(texts.pop(row.doc_id)).items() <= row.asDict().items()
        assert not (row.base_failed and row.kept)
    assert not texts
