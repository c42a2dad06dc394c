"""Test the operators' shared array routines against pure-Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftlake.llm.offsets import with_offsets
from liftlake.llm.training import Calibration, sigmoid
from liftlake.llm.words import Words, iter_text_slices, count_occurrences
from tests.llm.corpus import split_words
from tests.samples import collect_sorted

TEXTS = st.lists(
    st.text(" \n\t\x00aab\N{NO-BREAK SPACE}é\N{FIRE}", max_size=40), max_size=8
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_match_iff_words_are_equal(texts):
    words = Words(pa.array(["cut away", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_long_word_hashes_depend_on_every_byte_and_on_chunk_order():
    variants = ["x" * n + "y" + "x" * (99 - n) for n in range(100)]
    variants += ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8]
    assert len(set(Words(pa.array(variants)).hashes())) == len(variants)


def test_bare_mode_splits_on_unicode_punctuation():
    words = Words(pa.array(["“Wörter”—it’s «fine», 2x。漢字"]), bare=True)
    assert words.strings().to_pylist() == ["Wörter", "it", "s", "fine", "2x", "漢字"]


@given(TEXTS, st.integers(1, 50))
@settings(deadline=None, database=None)
def test_slices_contain_each_text_exactly_once(texts, size):
    assert [
        text
        for text_slice in iter_text_slices(pa.array(texts, pa.string()), size)
        for text in text_slice.to_pylist()
    ] == texts


@given(st.lists(st.integers(0, 5)))
@settings(deadline=None, database=None)
def test_count_occurrences_matches_counter(values):
    indices, counts = count_occurrences(np.array(values))
    assert {values[index]: count for index, count in zip(indices, counts)} == Counter(
        values
    )


def test_offsets_accumulate_across_partitions(spark):
    df = spark.range(0, 100, 1, 7).selectExpr("99 - id AS place", "99 - id AS size")
    offsets_df, total = with_offsets(df, "size", "offset", order=["place"])
    assert (collect_sorted(offsets_df), total) == (
        [(n, n, n * (n - 1) // 2) for n in range(100)],
        4950,
    )


def test_calibration_recovers_true_sigmoid_and_handles_degenerate_samples():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    fitted = Calibration.fit(
        margins, rng.random(len(margins)) < sigmoid(3 * margins - 1)
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((3, -1), abs=0.1)
    assert Calibration.fit(np.zeros(8), np.ones(8, bool)).of(
        np.zeros(1)
    ) == pytest.approx(0.9)
    assert Calibration.fit(np.zeros(0), np.zeros(0, bool)).of(np.ones(1)) == 0.5
