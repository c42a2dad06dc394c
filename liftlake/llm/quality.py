"""Classify text quality by comparing compressed sizes under two Zstandard dictionaries."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlake.llm.columns import apply_text_udf, unique_column_name
from liftlake.llm.training import Calibration, sample_texts
from liftlake.llm.words import to_struct_array, unpack_binary
from liftlake.session import run_concurrently
from liftlake.sources.scratch import materialize

# Beyond this many bytes, the compressor relies on the text's own history and the dictionary stops mattering.
WINDOW_BYTES = 512
COMPRESSION_LEVEL = 3
# Smooth each margin with this many bytes of average text, so a very short text is not rejected on a few bytes.
PRIOR_BYTES = 64
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries trained on good and bad text, with a calibration that maps byte savings to a quality score."""

    good: bytes
    bad: bytes
    usual_saving: float = 0.0
    calibration: Calibration = Calibration()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_documents: int = 20_000,
        max_windows: int = 20_000,
        dictionary_bytes: int = 2**16,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> CompressionClassifier:
        """Train on at most ``max_documents`` documents that ``labels`` marks good (1) or bad (0).

        Two thirds of the sample supply at most ``max_windows`` training windows per dictionary.
        The remaining third is held out to calibrate the score. Null labels are ignored; if there
        are no labels, every text scores 0.5.
        """
        sample = materialize(
            sample_texts(
                docs, labels, F.col(label_column), max_documents, id_column, text_column
            )
        )
        held_out = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
        train_dfs = [
            sample.filter(~held_out & (F.col("label") == label)) for label in (1, 0)
        ]
        train_jobs = [
            partial(_train_dictionary, train_df, max_windows, dictionary_bytes)
            for train_df in train_dfs
        ]
        model = cls(*run_concurrently(docs.sparkSession, *train_jobs))
        calibration_df = (
            sample.filter(held_out)
            .select(model._sizes("text").alias("sizes"), "label")
            .select("sizes.*", "label")
        )
        bytes_saved, size, label = (
            np.array(sorted(calibration_df.collect()), float).reshape(-1, 3).T
        )
        model = replace(
            model, usual_saving=float(bytes_saved.sum() / max(size.sum(), 1))
        )
        return replace(
            model,
            calibration=Calibration.fit(model._margin(bytes_saved, size), label == 1),
        )

    def score(
        self, docs: DataFrame, threshold: float = 0.3, text_column: str = "text"
    ) -> DataFrame:
        """Add ``margin``, ``score`` (the probability that the text is good) and ``predicted`` (1 if score >= ``threshold``).

        The margin is the fraction of the text's bytes that the good dictionary saves over the bad one,
        summed over all windows. Null or empty text scores as average text. Rows are processed independently,
        without a shuffle. Existing columns with these names are overwritten and the rest are preserved.
        """
        sizes_column = unique_column_name(docs, "sizes")
        margin = self._margin(F.col(sizes_column)["saved"], F.col(sizes_column)["size"])
        score = self.calibration.probability(margin)
        output_columns = {
            "margin": margin,
            "score": score,
            "predicted": (score >= threshold).cast("int"),
        }
        return (
            docs.withColumn(sizes_column, self._sizes(text_column))
            .withColumns(output_columns)
            .drop(sizes_column)
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = 0.3, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        wrapped_df = docs.select(
            F.struct("*").alias("row"), F.col(text_column).alias("text")
        )
        return (
            self.score(wrapped_df, threshold)
            .filter(F.col("predicted") == 1)
            .select("row.*")
        )

    def _sizes(self, text_column: str) -> Column:
        return apply_text_udf(
            partial(_compare_compression, self.good, self.bad),
            "saved long, size long",
            text_column,
        )

    def _margin(
        self, bytes_saved: Column | np.ndarray, size: Column | np.ndarray
    ) -> Column | np.ndarray:
        return (bytes_saved + self.usual_saving * PRIOR_BYTES) / (size + PRIOR_BYTES)


def _train_dictionary(texts: DataFrame, max_windows: int, size: int) -> bytes:
    """Train a dictionary on windows sampled across the texts. Fall back to the raw windows if there are too few."""
    text_window = F.explode(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{WINDOW_BYTES}}}"), 0)
    ).alias("window")
    sampled_df = (
        texts.select(text_window)
        .orderBy(F.xxhash64("window"), "window")
        .limit(max_windows)
    )
    windows = [row.window.encode() for row in sampled_df.collect()]
    try:
        return zstandard.train_dictionary(
            size, windows, k=100, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(windows)[:size]


def _compare_compression(good: bytes, bad: bytes, texts: pa.Array) -> pa.Array:
    compress_good, compress_bad = (
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in (good, bad)
    )

    def count_bytes_saved(text: bytes) -> int:
        windows = (
            text[start : start + WINDOW_BYTES]
            for start in range(0, len(text), WINDOW_BYTES)
        )
        return sum(
            len(compress_bad(window)) - len(compress_good(window)) for window in windows
        )

    savings = np.fromiter(
        map(count_bytes_saved, texts.cast(pa.large_binary()).to_pylist()), np.int64
    )
    return to_struct_array(saved=savings, size=np.diff(unpack_binary(texts)[1]))
