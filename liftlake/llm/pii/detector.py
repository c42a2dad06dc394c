"""Classify candidate PII spans with boosted trees and redact the detected spans."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlake.llm.columns import unique_column_name, text_or_empty
from liftlake.llm.pii.arrays import between, blocks, let, running
from liftlake.llm.pii.boosting import BoostedTrees
from liftlake.llm.pii.candidates import (
    PII_TYPES,
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    features,
    is_valid,
    generate_candidates,
)
from liftlake.llm.training import Calibration

CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class PiiDetector:
    """Detects every valid strict match, plus each loose candidate whose score meets its PII type's threshold."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, miss_cost: float = 2.0, max_candidates: int = 50_000
    ) -> PiiDetector:
        """Train on at most ``max_candidates`` candidates from rows of ``text`` and labelled ``spans`` (kind, start, end).

        The trees are fitted on three quarters of the texts. The rest are held out to calibrate the margins and
        select each PII type's lowest-cost threshold, where a false negative costs ``miss_cost`` false positives.
        """
        span = F.col("span")
        candidates_df = examples.select(
            "text",
            "spans",
            F.explode(
                generate_candidates(text_or_empty("text"), LOOSE_GENERATORS)
            ).alias("span"),
        )
        named_span = F.struct(
            _pii_type_name(span["kind"]).alias("kind"), span["start"], span["end"]
        )
        is_pii = F.coalesce(
            F.exists("spans", lambda true_span: true_span == named_span), F.lit(False)
        )
        features_df = candidates_df.select(
            F.xxhash64("text"), features(span), is_pii, named_span["kind"]
        )
        features_df = features_df.toDF("draw", "values", "label", "kind")
        sample = (
            features_df.orderBy(features_df.columns).limit(max_candidates).collect()
        )
        text_hashes, feature_matrix, labels, kinds = (
            np.array([row[name] for row in sample]) for name in features_df.columns
        )
        held_out = text_hashes % CALIBRATION_FOLDS == 0
        if held_out.all() or not held_out.any():
            raise ValueError("the examples hold too few proposals to learn from")
        trees = BoostedTrees.fit(feature_matrix[~held_out], labels[~held_out])
        margins, labels, kinds = (
            trees.margins(feature_matrix[held_out]),
            labels[held_out],
            kinds[held_out],
        )
        calibration = Calibration.fit(margins, labels)
        probabilities = calibration.of(margins)
        thresholds = {
            kind: _select_threshold(
                probabilities[kinds == kind], labels[kinds == kind], miss_cost
            )
            for kind in PII_TYPES
        }
        return cls(trees, calibration, thresholds)

    def find(
        self, docs: DataFrame, text_column: str = "text", spans_column: str = "spans"
    ) -> DataFrame:
        """Add a column of PII spans: ``kind``, ``start`` and exclusive ``end`` in code points, ``strict`` and ``score``.

        Spans are sorted by start, then in ``PII_TYPES`` order. Strict spans score 1 and may overlap. An accepted
        loose candidate is dropped if another span contains it; for identical ranges the highest score is kept.

        Null or empty text has no spans. Rows are processed independently, even if long, duplicated or missing an id.
        An existing ``spans_column`` is overwritten and other columns are preserved. Empty input gives empty output.
        """

        def score_span(span: Column, strict: bool) -> Column:
            score = (
                F.lit(1.0)
                if strict
                else self.calibration.probability(self.trees.margin(features(span)))
            )
            score_fields = F.lit(strict).alias("strict"), score.alias("score")
            return F.struct(span["start"], span["kind"], span["end"], *score_fields)

        def detect_spans(text: Column) -> Column:
            thresholds = F.lit([self.thresholds[kind] for kind in PII_TYPES])
            strict_spans = F.transform(
                F.filter(generate_candidates(text, STRICT_GENERATORS), is_valid),
                lambda span: score_span(span, True),
            )
            loose_spans = F.transform(
                generate_candidates(text, LOOSE_GENERATORS),
                lambda span: score_span(span, False),
            )
            return F.concat(
                strict_spans,
                F.filter(
                    loose_spans, lambda span: span["score"] >= thresholds[span["kind"]]
                ),
            )

        def with_type_name(span: Column) -> Column:
            other_fields = [span[name] for name in ("start", "end", "strict", "score")]
            return F.struct(_pii_type_name(span["kind"]).alias("kind"), *other_fields)

        detected_df = docs.withColumn(
            spans_column, let(text_or_empty(text_column), detect_spans)
        )
        sorted_spans = _with_max_prior_end(F.col(spans_column))
        retained_spans = F.filter(
            sorted_spans, lambda span: span["strict"] | (span["end"] > span["reach"])
        )
        return detected_df.withColumn(
            spans_column, F.transform(F.sort_array(retained_spans), with_type_name)
        )

    def redact(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace each span with a tag such as ``<EMAIL>``. Overlapping spans are merged under the first span's tag.

        Text without spans (including null text) and all other columns are unchanged.
        """
        spans_column = unique_column_name(docs, "spans")
        text = F.col(text_column)

        def replace_spans(text_blocks: Column) -> Column:
            def redact_segment(span: Column) -> Column:
                preceding_text = between(text_blocks, span["reach"], span["start"])
                return F.when(
                    span["start"] >= span["reach"],
                    F.format_string("%s<%s>", preceding_text, F.upper(span["kind"])),
                )

            trailing_text = between(
                text_blocks, F.array_max(F.col(spans_column)["end"]), F.length(text)
            )
            return F.concat(
                F.array_join(
                    F.transform(
                        _with_max_prior_end(F.col(spans_column)), redact_segment
                    ),
                    "",
                ),
                trailing_text,
            )

        redacted = F.when(
            F.size(spans_column) > 0, let(blocks(text), replace_spans)
        ).otherwise(text)
        return (
            self.find(docs, text_column, spans_column)
            .withColumn(text_column, redacted)
            .drop(spans_column)
        )


def _pii_type_name(kind: Column) -> Column:
    return F.lit(list(PII_TYPES))[kind]


def _with_max_prior_end(spans: Column) -> Column:
    """Sort spans by start (ties: longest, strict, highest score) and add ``reach``, the maximum end of preceding spans."""

    def with_sort_key(span: Column) -> Column:
        sort_key = F.struct(
            span["start"], -span["end"], ~span["strict"], -span["score"]
        )
        return F.struct(sort_key.alias("order"), span.alias("span"))

    def add_prior_ends(sorted_spans: Column, max_ends: Column) -> Column:
        return F.transform(
            sorted_spans,
            lambda span, i: span.withField(
                "reach", F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            ),
        )

    return let(
        F.sort_array(F.transform(spans, with_sort_key))["span"],
        lambda sorted_spans: let(
            running(sorted_spans["end"], F.greatest),
            lambda max_ends: add_prior_ends(sorted_spans, max_ends),
        ),
    )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance from the optimum under perfect calibration."""

    def evaluate_threshold(threshold: float) -> tuple[float, float]:
        cost = miss_cost * np.sum(labels & (probabilities < threshold)) + np.sum(
            ~labels & (probabilities >= threshold)
        )
        return cost, abs(threshold - 1 / (1 + miss_cost))

    return min((step / 20 for step in range(1, 20)), key=evaluate_threshold)
