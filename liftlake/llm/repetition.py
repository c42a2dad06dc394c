"""Quality filters based on the fraction of a text covered by duplicate n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.functions.keys import all_of
from liftlake.llm.columns import apply_text_udf, with_struct_fields
from liftlake.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    lengths_to_offsets,
    coverage_mask,
    hash_spans,
    salt_hashes,
    to_struct_array,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Maximum fraction of word characters in duplicate n-grams, by n-gram length (Rae et al. 2021, table A1).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must meet to pass the repetition filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def measure_repetition(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag to each row, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. The counts are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (``SYMBOLS``), ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in any trigram that occurs more
    than once). ``base_failed`` is true if there are too few words or too many repeated words.

    ``line_coverage`` and each ``ngram_coverage_<n>`` are the fractions of word characters inside
    lines or n-grams that occurred earlier in the text, counting each character once. ``kept`` is true
    if ``base_failed`` is false and no coverage exceeds its limit.

    Null text is treated as empty, with all metrics 0. Rows are processed independently, even if long,
    duplicated or missing an id. Existing columns with these names are overwritten and the rest are
    preserved. Empty input gives empty output.
    """
    limits = {
        f"ngram_coverage_{n}": limit
        for n, limit in sorted(rules.max_ngram_coverage.items())
    }
    limits = {"line_coverage": rules.max_line_coverage, **limits}
    schema = ", ".join(
        [f"{name} long" for name in _COUNT_COLUMNS]
        + [f"{name} double" for name in limits]
    )
    metrics_df = with_struct_fields(
        docs,
        apply_text_udf(
            partial(_compute_metrics, sorted(rules.max_ngram_coverage)),
            schema,
            text_column,
        ),
    )
    word_count = F.col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    within_limits = all_of(F.col(name) <= limit for name, limit in limits.items())
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _compute_metrics(lengths: list[int], texts: pa.Array) -> pa.Array:
    words = Words(texts)
    char_counts = (
        words.ends
        - words.starts
        - _count_masked_bytes(words, (words.data & 0xC0) == 0x80)
    )
    symbol_counts = _count_masked_bytes(
        words, np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    )
    word_chars = words.total(char_counts)
    divisor = np.maximum(word_chars, 1)
    duplicate_lines, duplicate_line_chars = _count_duplicate_lines(words, char_counts)
    repeats = dict(
        enumerate(_find_repeated_ngrams(words, max([REPEAT_WINDOW, *lengths])), start=1)
    )
    repeated_chars = {
        n: words.total(char_counts * coverage_mask(repeats[n][1], n, len(words)))
        for n in lengths
    }
    return to_struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=words.total(symbol_counts),
        n_dup_lines=duplicate_lines,
        n_repeat_words=words.total(
            coverage_mask(repeats[REPEAT_WINDOW][0], REPEAT_WINDOW, len(words))
        ),
        line_coverage=duplicate_line_chars / divisor,
        **{f"ngram_coverage_{n}": repeated_chars[n] / divisor for n in lengths},
    )


def _count_masked_bytes(words: Words, mask: np.ndarray) -> np.ndarray:
    """Count the bytes selected by ``mask`` in each word. The mask must not select whitespace."""
    return np.bincount(
        np.searchsorted(words.ends, np.flatnonzero(mask), "right"), minlength=len(words)
    )


def _find_repeated_ngrams(
    words: Words, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, ..., yield the start indices of n-grams repeated within a text: all occurrences, and all but the first.

    Each rolling hash is extended by one word to get the next length. An n-gram can only repeat if its
    prefix does, so in ordinary prose very few candidates remain after three words.
    """
    hashes = words.hashes()
    remaining_words = words.room()
    starts = np.arange(len(words))
    rolling_hashes = salt_hashes(hashes, words.text)
    for length in range(1, max_length + 1):
        is_repeated, seen_before = _flag_duplicates(rolling_hashes)
        yield starts[is_repeated], starts[seen_before]
        can_extend = is_repeated & (remaining_words[starts] > length)
        starts = starts[can_extend]
        rolling_hashes = (
            rolling_hashes[can_extend] * GOLDEN_RATIO_64 + hashes[starts + length]
        )


def _count_duplicate_lines(
    words: Words, char_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each text, count the non-blank lines that duplicate an earlier line, and their word characters."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends + 1])[:-1]
    start_word, end_word = np.searchsorted(words.starts, starts), np.searchsorted(
        words.starts, ends
    )
    starts, ends, start_word, end_word = (
        values[end_word > start_word] for values in (starts, ends, start_word, end_word)
    )
    _, seen_before = _flag_duplicates(
        salt_hashes(hash_spans(words.data, starts, ends), words.text[start_word])
    )
    text_indices = words.text[start_word[seen_before]]
    char_offsets = lengths_to_offsets(char_counts)
    num_texts = len(words.counts)
    line_chars = (
        char_offsets[end_word[seen_before]] - char_offsets[start_word[seen_before]]
    )
    return np.bincount(text_indices, minlength=num_texts), np.bincount(
        text_indices, line_chars, num_texts
    )


def _flag_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: values that occur more than once, and occurrences after the first."""
    _, group_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    indices = np.arange(len(hashes))
    first_indices = np.full(len(counts), len(hashes))
    np.minimum.at(first_indices, group_ids, indices)
    return counts[group_ids] > 1, indices > first_indices[group_ids]
