"""A toxicity classifier trained with positive-unlabelled (PU) learning, which needs no labelled clean texts.

See Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk
estimator" (NeurIPS 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.llm.columns import apply_text_udf
from liftlake.llm.training import sample_texts, sigmoid
from liftlake.llm.words import (
    Words,
    lengths_to_offsets,
    hash_spans,
    to_list_array,
    salt_hashes,
    to_struct_array,
    count_occurrences,
)
from liftlake.sources.scratch import materialize_with_metrics

# Byte lengths of the word prefixes used as features alongside whole words, so inflected forms share features.
STEM_BYTES = (4, 5, 6, 7, 8)
# A candidate feature must raise the odds of toxicity by a factor of LEAST_LIFT after subtracting DOUBT standard errors.
LEAST_LIFT, DOUBT = 1.6, 1.5
TOXIC, UNLABELLED = 1, 0
# Passage length in words. Passages overlap by 50%, and a text gets its maximum passage score.
PASSAGE_WORDS = 1024

_PREFILTER_BITS = 18


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model over the number of distinct words in a passage that match each feature exactly or by prefix.

    ``features`` holds sorted hashes. Harmless words sometimes share a prefix with insults, and longer passages
    contain more of these false matches, so the logit is reduced by ``length_cost`` times the square root of the length.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    length_cost: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        toxic_ids: DataFrame,
        prior: float,
        max_toxic: int = 5_000,
        max_unlabelled: int = 20_000,
        max_features: int = 4_096,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> ToxicityClassifier:
        """Train on the confirmed documents in ``toxic_ids``, given the ``prior`` fraction of ``docs`` that is toxic.

        Samples at most ``max_toxic`` confirmed documents and ``max_unlabelled`` from the full corpus. Spark
        selects the top ``max_features`` features, and only the featurized rows are collected to the driver.
        If there are no confirmed documents, the model scores every text as 0.
        """
        if not 0 <= prior <= 1:
            raise ValueError("prior must lie between 0 and 1")
        toxic = sample_texts(
            docs, toxic_ids, F.lit(TOXIC), max_toxic, id_column, text_column
        )
        unlabelled = sample_texts(
            docs, docs, F.lit(UNLABELLED), max_unlabelled, id_column, text_column
        )
        sample, total_count, toxic_count = materialize_with_metrics(
            toxic.union(unlabelled), F.count("*"), F.sum("label")
        )
        if not toxic_count:
            return cls(np.empty(0, np.uint64), np.empty(0), -np.inf)
        features = _select_features(
            sample,
            prior,
            prior * (total_count - toxic_count) / toxic_count,
            max_features,
        )
        features_col = apply_text_udf(
            partial(_featurize, features), "found array<long>, words long", "text"
        ).alias("read")
        featurized = sample.select(
            F.xxhash64("text", "label").alias("order"), "label", features_col
        )
        featurized = featurized.select(
            "order", "label", "read.words", F.sort_array("read.found").alias("found")
        )
        table = featurized.toArrow().sort_by("order")
        matches = table["found"].combine_chunks()
        is_positive = table["label"].to_numpy() == TOXIC
        rows = pc.list_parent_indices(matches).to_numpy()
        columns = matches.flatten().to_numpy()
        lengths = _normalize_passage_lengths(table["words"].to_numpy())
        return cls(
            features,
            *minimise_risk(rows, columns, is_positive, len(features), prior, lengths),
        )

    def score(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Add ``score`` (the toxicity probability) and ``predicted`` (1 if the score is at least ``threshold``).

        A long text gets its maximum passage score, so surrounding clean text neither dilutes an insult
        nor accumulates into a false positive. Null texts and texts with no words score 0. Rows are scored
        independently, with no shuffle. Existing columns with these names are replaced; all others are preserved.
        """
        scores = apply_text_udf(partial(_score_texts, self), "double", text_column)
        return docs.withColumn("score", scores).withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def minimise_risk(
    rows: np.ndarray,
    columns: np.ndarray,
    is_positive: np.ndarray,
    num_features: int,
    prior: float,
    lengths: np.ndarray | float = 0.0,
    num_steps: int = 400,
    learning_rate: float = 0.1,
    l1_penalty: float = 1e-5,
    dropout: float = 0.3,
) -> tuple[np.ndarray, float, float]:
    """Fit the weights, bias and length penalty from a sparse feature matrix given as ``rows`` and ``columns`` indices.

    The sigmoid loss on negatives is estimated as the loss on unlabelled rows minus ``prior`` times the loss
    on positives. The true risk is never negative, so a negative estimate means the model is overfitting
    the positives, and that step performs gradient ascent on the estimate instead. Uses the Adam optimizer.
    Weights are clipped at zero so that no word can cancel out an insult. Each step masks a ``dropout``
    fraction of the entries, so that an insult is predictive without the ones it usually co-occurs with.
    """
    pos_risk_weights = is_positive * prior / is_positive.sum()
    neg_risk_weights = ~is_positive / max((~is_positive).sum(), 1) - pos_risk_weights
    params, moment1, moment2 = np.zeros((3, num_features + 2))
    length_feature = np.mean(lengths) - lengths
    params[-1] = np.log((prior + 1e-6) / (1 - prior + 1e-6))
    rng = np.random.default_rng(0)
    for step in range(1, num_steps + 1):
        keep_mask = rng.random(len(rows)) >= dropout
        probs = sigmoid(
            params[-1]
            + params[-2] * length_feature
            + np.bincount(rows, params[columns] * keep_mask, len(is_positive))
        )
        prob_grad = (
            neg_risk_weights - pos_risk_weights
            if neg_risk_weights @ probs >= 0
            else -neg_risk_weights
        )
        logit_grad = prob_grad * probs * (1 - probs)
        grad = np.append(
            np.bincount(columns, logit_grad[rows] * keep_mask, num_features),
            np.sum(logit_grad * length_feature),
        )
        grad = np.append(grad + l1_penalty, logit_grad.sum())
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.999 * moment2 + 0.001 * grad**2
        params -= (
            learning_rate
            * (moment1 / (1 - 0.9**step))
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-4)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return (
        params[:-2],
        float(params[-1] + params[-2] * np.mean(lengths)),
        float(params[-2]),
    )


def _select_features(
    sample: DataFrame, prior: float, scale: float, limit: int
) -> np.ndarray:
    """Select the most frequent features with enough lift. ``scale`` makes toxic and unlabelled counts comparable."""
    features = sample.select(
        "label",
        F.explode(apply_text_udf(_extract_feature_hashes, "array<long>", "text")).alias(
            "feature"
        ),
    )
    counts = features.groupBy("feature").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts")
    )
    toxic_lower_bound = F.col("toxic") - DOUBT * F.sqrt("toxic")
    min_toxic_rate = LEAST_LIFT * prior / (LEAST_LIFT * prior + 1 - prior)
    surplus = (
        scale * toxic_lower_bound - min_toxic_rate * (F.col("texts") - F.col("toxic"))
    ).alias("surplus")
    selected = (
        counts.select("feature", surplus)
        .filter("surplus > 0")
        .orderBy(F.desc("surplus"), "feature")
        .limit(limit)
    )
    return np.sort(
        np.array([row.feature for row in selected.collect()], np.int64).view(np.uint64)
    )


def _hashes(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the tokenized words, plus the word index and hash of every whole word and prefix."""
    words = Words(pc.utf8_lower(texts), bare=True)
    word_indices = [np.arange(len(words))]
    hashes = [words.hashes()]
    for prefix_length in STEM_BYTES:
        word_indices.append(np.flatnonzero(words.ends - words.starts > prefix_length))
        starts = words.starts[word_indices[-1]]
        hashes.append(hash_spans(words.data, starts, starts + prefix_length))
    return words, np.concatenate(word_indices), np.concatenate(hashes)


def _match_features(
    features: np.ndarray, texts: pa.Array
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokenized words, plus the word index, feature index and (word, feature) hash of each match."""
    words, word_indices, hashes = _hashes(texts)
    # Prefilter on the high bits of the hash to skip most binary searches.
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[features >> (64 - _PREFILTER_BITS)] = True
    candidates = np.flatnonzero(prefilter[hashes >> (64 - _PREFILTER_BITS)])
    feature_indices = np.searchsorted(features, hashes[candidates], "right") - 1
    is_match = features[feature_indices] == hashes[candidates]
    word_indices = word_indices[candidates[is_match]]
    feature_indices = feature_indices[is_match]
    return (
        words,
        word_indices,
        feature_indices,
        salt_hashes(hashes[: len(words)][word_indices], feature_indices),
    )


def _deduplicate_per_text(
    words: Words, word_indices: np.ndarray, values: np.ndarray, keys: np.ndarray
) -> pa.Array:
    """Return a list of values for each text, deduplicated by key."""
    text_indices = words.text[word_indices]
    unique_indices, _ = count_occurrences(salt_hashes(keys, text_indices))
    unique_indices = unique_indices[np.argsort(text_indices[unique_indices])]
    return to_list_array(
        np.bincount(text_indices[unique_indices], minlength=len(words.counts)),
        values[unique_indices].view(np.int64),
    )


def _extract_feature_hashes(texts: pa.Array) -> pa.Array:
    words, word_indices, hashes = _hashes(texts)
    return _deduplicate_per_text(words, word_indices, hashes, hashes)


def _featurize(features: np.ndarray, texts: pa.Array) -> pa.Array:
    words, *matches = _match_features(features, texts)
    return to_struct_array(
        found=_deduplicate_per_text(words, *matches), words=words.counts
    )


def _normalize_passage_lengths(word_counts: np.ndarray) -> np.ndarray:
    """Return the square root of each text's length as a fraction of a full passage, capped at 1."""
    return np.sqrt(np.minimum(word_counts / PASSAGE_WORDS, 1))


def _score_texts(model: ToxicityClassifier, texts: pa.Array) -> pa.Array:
    words, word_indices, feature_indices, keys = _match_features(model.features, texts)
    stride = PASSAGE_WORDS // 2
    text_indices = words.text[word_indices]
    passage_offsets = lengths_to_offsets(words.counts // stride + 2)
    first_passages = (
        passage_offsets[text_indices]
        + (word_indices - words.edges[text_indices]) // stride
    )
    passages = np.concatenate([first_passages, first_passages + 1])
    unique_indices, _ = count_occurrences(salt_hashes(np.tile(keys, 2), passages))
    scores = np.bincount(
        passages[unique_indices],
        model.weights[np.tile(feature_indices, 2)[unique_indices]],
        passage_offsets[-1],
    )
    max_scores = np.maximum.reduceat(
        scores, passage_offsets[:-1]
    ) - model.length_cost * _normalize_passage_lengths(words.counts)
    return pa.array(sigmoid(model.bias + max_scores) * (words.counts > 0))
