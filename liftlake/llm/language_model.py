"""Text scoring with a class-based bigram language model (Brown et al. 1992)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlake.llm.columns import apply_arrow_udf, apply_text_udf, to_valid_utf8
from liftlake.llm.exchange import (
    EDGES_SCHEMA,
    BlockLayout,
    run_exchange_clustering,
    pack_integers,
    unpacked,
)
from liftlake.llm.words import (
    SLICE_BYTES,
    Words,
    lengths_to_offsets,
    hash_spans,
    to_list_array,
    pack_binary,
    iter_text_slices,
    to_struct_array,
    unpack_binary,
)
from liftlake.operators.joins import Lookup
from liftlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

# Additive smoothing constant for word and transition counts.
SMOOTHING = 0.5
SUFFIX_LENGTH = 3
# Words are never empty, so the empty string is a safe end-of-document marker.
END_TOKEN = ""
# Words never contain spaces, so suffix unit names are prefixed with one. A lone space names the unit for all rare suffixes.
OTHER_TOKEN = " "

# Larger slices reduce how often the same word is looked up or shuffled for counting.
_READ_BYTES = 8 * 2**20
_BATCHES_PER_EDGE_CHUNK = 32
_MAX_BROADCAST_TOKEN_LENGTH = 64
_NOT_BROADCAST = -1
# One dictionary-encoded slice of texts: its space-separated distinct tokens, and its token stream as indices into them.
_ENCODED_SCHEMA = "tokens string, stream binary"
# The tokens of one encoded row that hash to the same bucket, with their counts.
_BUCKETED_SCHEMA = "bucket long, tokens string, counts binary"
# Number of vocabulary tokens that fit comfortably in one task's hash table.
_HASHED_TOKENS = 2**19


@dataclass(frozen=True)
class ClassBigramModel:
    """Bigram model with P(token | previous token) = P(class | previous class) * P(token | class).

    Texts are split on ASCII whitespace, with A to Z lowercased, and terminated by an end token that also
    serves as the first word's context. Both factors are smoothed by ``SMOOTHING``, and every class except
    the end token's reserves probability mass for one unseen word.

    ``vocabulary`` holds every training token with its count and class. ``endings`` maps suffixes to
    classes for unseen words, with ``other_class`` as the fallback. Both tables grow with the corpus and
    stay distributed; the size of the remaining state is bounded by the number of classes.
    """

    vocabulary: DataFrame
    train_tokens: int
    train_types: int
    endings: Lookup
    other_class: int
    log_transitions: np.ndarray
    log_class_totals: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classes: int = 64,
        min_count: int = 10,
        sweeps: int = 10,
        sent_words: int = 2**18,
        block_tokens: int = 2**21,
        text_column: str = "text",
    ) -> ClassBigramModel:
        """Count all tokens and bigrams in one scan of the texts, then run exchange clustering.

        Every word that occurs at least ``min_count`` times is its own clustering unit, with no cap on their
        number. Rarer words have too little context to cluster individually, so they are grouped by suffix;
        suffixes that are also below ``min_count`` share one unit. Each task clusters the units of about
        ``block_tokens`` tokens at a time. See ``score`` for ``sent_words``.

        Null texts are treated as empty, duplicate rows are counted each time, and empty input produces
        an empty vocabulary.
        """
        if classes < 2:
            raise ValueError("the end needs a class of its own, and the words another")
        texts = docs.select(to_valid_utf8(text_column).alias("text"))
        materialize_in_outer_scope = partial(copy_context().run, materialize)
        with scratch_scope(docs.sparkSession):
            encoded, num_slices = materialize_with_metrics(
                texts.mapInArrow(_encode, _ENCODED_SCHEMA), F.count("*")
            )
            counts = _count_tokens(encoded, max(num_slices, 1))
            counts, num_tokens, num_types = materialize_with_metrics(
                counts, F.zeroifnull(F.sum("n")), F.count("*")
            )
            units = _UnitVocabulary.of(
                counts, min_count, 1 + num_tokens // block_tokens
            )
            assignments, transitions = run_exchange_clustering(
                _build_bigram_edges(encoded, units, sent_words),
                units.blocks,
                classes,
                sweeps,
            )
            class_lookup = Lookup.of(
                units.table.join(assignments, "unit").select("name", "class"), ["name"]
            )
            suffix_classes = materialize_in_outer_scope(
                class_lookup.table.filter(F.col("name").startswith(OTHER_TOKEN))
            )
            other_row = suffix_classes.filter(F.col("name") == OTHER_TOKEN).first()
            token_class = F.coalesce(
                "class", F.lit(other_row and other_row["class"])
            ).alias("class")
            vocabulary = materialize_in_outer_scope(
                class_lookup.join(_with_unit_names(counts, min_count), "left").select(
                    "token", "n", token_class
                )
            )

        class_sizes = vocabulary.groupBy("class").count().toArrow()
        class_types = np.bincount(
            class_sizes["class"].to_numpy(), class_sizes["count"].to_numpy(), classes
        )
        other_class = (
            other_row["class"] if other_row else 1 + int(class_types[1:].argmax())
        )
        is_used = (class_types > 0) | np.isin(np.arange(classes), [0, other_class])
        class_totals = transitions.sum(0) + SMOOTHING * np.append(
            1, class_types[1:] + 1
        )
        smoothed = transitions + SMOOTHING
        log_transitions = np.log10(
            smoothed / smoothed[:, is_used].sum(1, keepdims=True)
        )
        suffix_lookup = Lookup.stored(
            suffix_classes.withColumnRenamed("class", "ending_class"), ["name"]
        )
        return cls(
            vocabulary,
            num_tokens,
            num_types,
            suffix_lookup,
            other_class,
            log_transitions,
            np.log10(class_totals),
        )

    def word_classes(self) -> DataFrame:
        """Return every training ``token`` with its count ``n`` and its ``class``."""
        return self.vocabulary

    def classify(self, tokens: DataFrame) -> DataFrame:
        """Add the training count ``n`` (null if unseen) and the ``class`` of each ``token``."""
        fits_hash_join = self.train_types <= _HASHED_TOKENS * int(
            tokens.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        vocabulary = (
            self.vocabulary.hint("shuffle_hash") if fits_hash_join else self.vocabulary
        )
        joined = tokens.join(vocabulary, "token", "left").withColumn(
            "name", _token_suffix()
        )
        end_token_class = F.when(F.col("token") == END_TOKEN, 0)
        token_class = F.coalesce(
            "class", end_token_class, "ending_class", F.lit(self.other_class)
        )
        return self.endings.join(joined, "left").select(
            *tokens.columns, "n", token_class.alias("class")
        )

    def score(
        self,
        docs: DataFrame,
        sent_words: int = 2**18,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Score each document, returning one row per input row.

        The columns are the id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and
        ``perplexity``. ``score`` is the text's log10 probability, and ``base_score`` is the same measure
        under a smoothed unigram baseline.

        Up to ``sent_words`` frequent tokens are broadcast with their counts and classes. The remaining
        tokens are joined to the vocabulary, so the join has no hot keys. Both paths give the same result.

        A null or empty text consists of the end token only. Rows are scored independently, even with null
        or duplicate ids. Other columns are ignored, and empty input produces empty output.
        """
        common = _sort_by_hash(
            self.vocabulary.filter(_is_top_token(self.vocabulary, sent_words)).toArrow()
        )
        transition_scores = self.log_transitions - self.log_class_totals
        return_schema = (
            "n_tokens long, known long, log_counts double, log_steps double, "
        )
        return_schema += "rare array<string>, around binary"
        partial_sums = apply_text_udf(
            partial(_score_texts, transition_scores, common),
            return_schema,
            text_column,
            _READ_BYTES,
        )
        partial_scores = docs.select(
            F.col(id_column).alias("doc"), partial_sums.alias("sums")
        ).select("doc", "sums.*")
        partial_scores = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        rare_tokens = self.classify(
            partial_scores.select("row", F.posexplode("rare").alias("place", "token"))
        )
        # The join spreads each row's tokens across partitions, so partial aggregation would not help. Repartition first.
        rare_by_row = (
            rare_tokens.select("row", "place", "n", "class")
            .repartition("row")
            .groupBy("row")
        )
        rare_by_row = rare_by_row.agg(
            F.count("n").alias("rare_known"),
            F.sum(F.log10(1 + F.col("n") / SMOOTHING)).alias("rare_gain"),
            F.sort_array(
                F.collect_list(
                    F.col("place").cast("long") * len(transition_scores)
                    + F.col("class")
                )
            ).alias("placed"),
        )

        log_counts = F.col("log_counts") + F.zeroifnull("rare_gain")
        log_total = math.log10(self.train_tokens + SMOOTHING * (self.train_types + 1))
        rare_transition_score = apply_arrow_udf(
            partial(_score_rare_transitions, transition_scores),
            "double",
            "placed",
            "around",
        )
        score = log_counts + F.col("log_steps") + F.col("rare_steps")
        combined = (
            partial_scores.drop("rare")
            .join(rare_by_row, "row", "left")
            .withColumn("rare_steps", rare_transition_score)
        )
        return combined.select(
            F.col("doc").alias(id_column),
            "n_tokens",
            (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
            F.lit(self.train_tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )


def _token_suffix() -> Column:
    return F.concat(F.lit(OTHER_TOKEN), F.right("token", F.lit(SUFFIX_LENGTH)))


def _with_unit_names(counts: DataFrame, min_count: int) -> DataFrame:
    """Add the unit ``name``: the token itself if it is its own unit, otherwise its suffix."""
    is_own_unit = (F.col("n") >= min_count) | (F.col("token") == END_TOKEN)
    return counts.withColumn(
        "name", F.when(is_own_unit, F.col("token")).otherwise(_token_suffix())
    )


@dataclass(frozen=True)
class _UnitVocabulary:
    """Clustering units with their ``name``, count ``n`` and ``unit`` id.

    The end token is unit 0, and ``other`` is the id of the unit shared by all rare suffixes.
    """

    table: DataFrame
    blocks: BlockLayout
    other: int | None

    @classmethod
    def of(cls, counts: DataFrame, min_count: int, block_count: int) -> _UnitVocabulary:
        is_frequent = (F.col("n") >= min_count) | (F.col("name") == END_TOKEN)
        total = F.sum("n").alias("n")
        unit_counts = _with_unit_names(counts, min_count).groupBy("name").agg(total)
        unit_counts = unit_counts.groupBy(
            F.when(is_frequent, F.col("name")).otherwise(OTHER_TOKEN).alias("name")
        ).agg(total)
        block = F.when(F.col("name") == END_TOKEN, 0).otherwise(
            F.pmod(F.xxhash64("name"), F.lit(block_count))
        )
        position = (
            F.row_number().over(
                Window.partitionBy("block").orderBy(
                    F.col("name") != END_TOKEN, F.desc("n"), "name"
                )
            )
            - 1
        )
        indexed = unit_counts.withColumn("block", block).withColumn("place", position)
        other_location = F.max(
            F.when(F.col("name") == OTHER_TOKEN, F.struct("block", "place"))
        )
        indexed, max_position, other = materialize_with_metrics(
            indexed, F.max("place"), other_location
        )
        blocks = BlockLayout(block_count, (max_position or 0) + 1)
        table = indexed.select(
            "name", "n", (F.col("block") * blocks.span + F.col("place")).alias("unit")
        )
        return cls(table, blocks, other and other.block * blocks.span + other.place)


def _build_bigram_edges(
    encoded: DataFrame, units: _UnitVocabulary, sent_words: int
) -> DataFrame:
    """Build the edges for all unit bigrams, resolving the most frequent tokens with a map-side lookup.

    The remaining tokens are joined by word and then by suffix to the units, which are far fewer than the tokens.
    """
    is_suffix = F.col("name").startswith(OTHER_TOKEN)
    blocks = units.blocks
    words = units.table.filter(~is_suffix).withColumnRenamed("name", "token")
    is_broadcast = _is_top_token(words, sent_words)
    common = _sort_by_hash(words.filter(is_broadcast).drop("n").toArrow())
    word_lookup = Lookup.stored(
        words.filter(~is_broadcast).select("token", F.col("unit").alias("own_unit")),
        ["token"],
    )
    suffix_lookup = Lookup.stored(units.table.filter(is_suffix).drop("n"), ["name"])

    def resolve_units(tokens: DataFrame) -> DataFrame:
        joined = suffix_lookup.join(
            word_lookup.join(tokens, "left").withColumn("name", _token_suffix()), "left"
        )
        unit = F.coalesce("own_unit", "unit", F.lit(units.other))
        return joined.withColumn("unit", unit).drop("token", "name", "own_unit")

    rare_tokens = encoded.mapInArrow(
        partial(_extract_rare_tokens, common),
        "token string, before long, after long, next string",
    )
    rare_tokens = materialize(resolve_units(rare_tokens))
    rare_pairs = resolve_units(
        rare_tokens.select(
            F.col("unit").alias("before"), F.col("next").alias("token")
        ).dropna()
    )
    rare_contexts = rare_tokens.drop("next").unionByName(
        rare_pairs.select("before", "unit", F.lit(_NOT_BROADCAST).alias("after"))
    )
    common_edges = encoded.mapInArrow(
        partial(_build_common_edges, common, blocks), EDGES_SCHEMA
    )
    return common_edges.union(
        rare_contexts.mapInArrow(partial(_build_rare_edges, blocks), EDGES_SCHEMA)
    )


def _is_top_token(vocabulary: DataFrame, limit: int) -> Column:
    """Return a predicate matching at most ``limit`` of the most frequent short tokens.

    The unpartitioned window stays small because N tokens have fewer than sqrt(2N) distinct counts.
    """
    is_short = F.length("token") <= _MAX_BROADCAST_TOKEN_LENGTH
    histogram = vocabulary.filter(is_short).groupBy("n").count()
    ranked = histogram.withColumn(
        "rank", F.sum("count").over(Window.orderBy(F.desc("n")))
    )
    min_count = ranked.filter(F.col("rank") <= limit).agg(F.min("n")).first()[0]
    return F.lit(False) if min_count is None else is_short & (F.col("n") >= min_count)


def _hashes(tokens: pa.Array) -> np.ndarray:
    data, offsets = unpack_binary(tokens)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _sort_by_hash(words: pa.Table) -> pa.Table:
    """Add a token ``hash`` column and sort by it, so tasks can binary search without building an index."""
    return (
        words.append_column("hash", [_hashes(words["token"].combine_chunks())])
        .sort_by("hash")
        .combine_chunks()
    )


def _find_token_indices(tokens: pa.Array, common: pa.Table) -> np.ndarray:
    """Return each token's row index in a table from ``_sort_by_hash``, or -1 if it is missing.

    Falls back to a string lookup on hash collisions.
    """
    hashes = _hashes(tokens)
    common_hashes = common["hash"].to_numpy()
    indices = np.full(len(tokens), -1)
    if not len(common_hashes):
        return indices
    order = np.argsort(hashes)
    indices[order] = np.searchsorted(common_hashes[:-1], hashes[order])
    is_match = common_hashes[indices] == hashes
    common_tokens = common["token"].chunk(0).cast(tokens.type)
    if common_tokens.take(indices[is_match]).equals(tokens.filter(is_match)):
        return np.where(is_match, indices, -1)
    return pc.index_in(tokens, common_tokens).fill_null(-1).to_numpy().astype(np.int64)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the token stream as indices into them, and each text's offsets in the stream."""
    word_slices = (
        Words(pc.ascii_lower(text_slice))
        for text_slice in iter_text_slices(texts, SLICE_BYTES)
    )
    strings, counts = zip(*[(words.strings(), words.counts) for words in word_slices])
    encoded = pa.concat_arrays(strings).dictionary_encode()
    counts = np.concatenate(counts)
    stream = np.insert(
        encoded.indices.to_numpy(),
        lengths_to_offsets(counts)[1:],
        len(encoded.dictionary),
    )
    return (
        pa.concat_arrays(
            [encoded.dictionary, pa.array([END_TOKEN], pa.large_string())]
        ),
        stream,
        lengths_to_offsets(counts + 1),
    )


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode texts as ``_ENCODED_SCHEMA`` rows. Rereading these is much cheaper than tokenizing again."""
    for batch in batches:
        for texts in iter_text_slices(batch["text"], _READ_BYTES):
            tokens, stream, _ = _tokenize(texts)
            joined_tokens = pc.binary_join(
                to_list_array([len(tokens)], tokens.cast(pa.string())), " "
            )
            yield pa.record_batch(
                {"tokens": joined_tokens, "stream": pack_integers([stream])}
            )


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for joined_tokens, stream in zip(batch["tokens"], batch["stream"]):
            yield pc.split_pattern(joined_tokens, " ").values, unpacked(stream)


def _count_tokens(encoded: DataFrame, buckets: int) -> DataFrame:
    """Return each ``token`` with its count ``n``.

    Tokens are packed by bucket for the shuffle, since one row per token costs several times as much. With
    one bucket per encoded row, each bucket receives about as many tokens as one row's dictionary holds.
    """
    bucketed = encoded.mapInArrow(partial(_count_by_bucket, buckets), _BUCKETED_SCHEMA)
    return bucketed.groupBy("bucket").applyInArrow(
        lambda group: _sum_counts(group), "token string, n long"
    )


def _count_by_bucket(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tokens, stream in _decode(batches):
        bucket_ids = (_hashes(tokens) % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        sizes = np.bincount(bucket_ids)
        joined_tokens = pc.binary_join(to_list_array(sizes, tokens.take(order)), " ")
        counts = _pack_int32(sizes, np.bincount(stream)[order])
        yield pa.record_batch(
            {"bucket": np.arange(len(sizes)), "tokens": joined_tokens, "counts": counts}
        ).filter(sizes > 0)


def _sum_counts(group: pa.Table) -> pa.Table:
    encoded = (
        pc.split_pattern(group["tokens"].combine_chunks(), " ")
        .flatten()
        .dictionary_encode()
    )
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(
        totals,
        encoded.indices.to_numpy(),
        _unpack_int32(group["counts"].combine_chunks())[1].astype(np.int64),
    )
    return pa.table({"token": encoded.dictionary, "n": totals})


def _pack_int32(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack runs of int32 values as binaries, which Spark copies in bulk instead of converting element by element."""
    return pack_binary(values.astype("<i4"), 4 * lengths_to_offsets(lengths)).cast(
        pa.binary()
    )


def _unpack_int32(binaries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the run lengths and values packed by ``_pack_int32``."""
    data, offsets = unpack_binary(binaries)
    return np.diff(offsets) // 4, data.view("<i4")


def _take_or_default(
    values: pa.ChunkedArray, places: np.ndarray, default: int = _NOT_BROADCAST
) -> np.ndarray:
    return np.append(values.to_numpy(), default)[places]


def _decode_unit_streams(
    common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the output of ``_decode`` along with the stream's unit ids.

    Every text finishes with the end token, so rolling the stream by one puts an end token before each first word.
    """
    for tokens, stream in _decode(batches):
        yield tokens, stream, _take_or_default(
            common["unit"], _find_token_indices(tokens, common)
        )[stream]


def _build_common_edges(
    common: pa.Table, blocks: BlockLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, _, units in _decode_unit_streams(common, batches):
        prev_units = np.roll(units, 1)
        both_broadcast = (prev_units != _NOT_BROADCAST) & (units != _NOT_BROADCAST)
        yield blocks.links(prev_units[both_broadcast], units[both_broadcast])


def _extract_rare_tokens(
    common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each token missing from ``common``, its adjacent units, and the ``next`` token if that is also missing."""
    for tokens, stream, units in _decode_unit_streams(common, batches):
        tokens = tokens.cast(pa.string())
        rare_positions = np.flatnonzero(units == _NOT_BROADCAST)
        next_positions = (rare_positions + 1) % len(units)
        context = {"before": units[rare_positions - 1], "after": units[next_positions]}
        next_rare_indices = pa.array(
            stream[next_positions], mask=units[next_positions] != _NOT_BROADCAST
        )
        yield pa.record_batch(
            {
                "token": tokens.take(stream[rare_positions]),
                **context,
                "next": tokens.take(next_rare_indices),
            }
        )


def _build_rare_edges(
    blocks: BlockLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_EDGE_CHUNK)):
        table = pa.Table.from_batches(chunk)
        prev_units, units, next_units = (
            table[name].to_numpy() for name in ("before", "unit", "after")
        )
        sources = np.concatenate([prev_units, units])
        targets = np.concatenate([units, next_units])
        both_resolved = (sources != _NOT_BROADCAST) & (targets != _NOT_BROADCAST)
        yield blocks.links(sources[both_resolved], targets[both_resolved])


def _score_texts(steps: np.ndarray, common: pa.Table, texts: pa.Array) -> pa.Array:
    """Compute partial scores for each text, treating ``rare`` tokens (those not in ``common``) as unseen.

    Transitions to and from rare tokens are deferred to ``_score_rare_transitions``, which reads
    each one's previous and next class from ``around``.
    """
    tokens, stream, offsets = _tokenize(texts)
    indices = _find_token_indices(tokens, common)
    counts = _take_or_default(common["n"], indices, 0)
    classes = _take_or_default(common["class"], indices).astype(np.int32)[stream]
    prev_classes = np.roll(classes, 1)
    next_classes = np.roll(classes, -1)
    prev_classes[offsets[:-1]], next_classes[offsets[1:] - 1] = 0, _NOT_BROADCAST
    rare_positions = np.flatnonzero(classes == _NOT_BROADCAST)
    rare_counts = np.diff(np.searchsorted(rare_positions, offsets))
    # Pad with a leading row and column of zeros so that transitions involving rare tokens contribute nothing.
    bigram_scores = np.pad(steps, (1, 0)).take(
        (prev_classes + 1) * (len(steps) + 1) + classes + 1
    )
    return to_struct_array(
        n_tokens=np.diff(offsets),
        known=np.diff(offsets) - rare_counts,
        log_counts=np.add.reduceat(np.log10(counts + SMOOTHING)[stream], offsets[:-1]),
        log_steps=np.add.reduceat(bigram_scores, offsets[:-1]),
        rare=to_list_array(
            rare_counts, tokens.take(stream[rare_positions]).cast(pa.string())
        ),
        around=_pack_int32(
            2 * rare_counts,
            np.column_stack(
                [prev_classes[rare_positions], next_classes[rare_positions]]
            ).ravel(),
        ),
    )


def _score_rare_transitions(
    steps: np.ndarray, placed: pa.Array, around: pa.Array
) -> pa.Array:
    """Sum each text's scores for transitions into rare tokens and from rare tokens to common ones."""
    lengths, context_classes = _unpack_int32(around)
    row_indices = np.repeat(np.arange(len(around)), lengths // 2)
    classes = placed.flatten().to_numpy() % len(steps)
    prev_classes = context_classes[::2]
    next_classes = context_classes[1::2]
    incoming = steps[
        np.where(prev_classes == _NOT_BROADCAST, np.roll(classes, 1), prev_classes),
        classes,
    ]
    outgoing = np.where(next_classes == _NOT_BROADCAST, 0, steps[classes, next_classes])
    return pa.array(
        np.bincount(row_indices, incoming + outgoing, len(placed)), pa.float64()
    )
