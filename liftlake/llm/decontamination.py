"""Detect documents that contain benchmark items, even when an item's sentences are reordered."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlake.llm.columns import (
    apply_arrow_udf,
    apply_text_udf,
    unique_column_name,
    text_hash,
)
from liftlake.llm.tiling import Tile, greedy_string_tiling
from liftlake.llm.words import (
    Words,
    coverage_mask,
    to_list_array,
    mix64,
    to_struct_array,
    hash_windows,
)
from liftlake.operators.joins import Lookup
from liftlake.sources.scratch import materialize, materialize_with_metrics

# The Bloom filter uses a 64-bit word per seed, up to this cap. Overfilling it only adds false positives to the join.
MAX_FILTER_WORDS = 2**22
# Offsets into a seed hash: the six-bit fields select bits within a filter word, and the higher bits select the word.
_BIT_FIELDS, _WORD_FIELD = (0, 6, 12, 18), 24

_TILES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))


@dataclass(frozen=True)
class Decontaminator:
    """Match documents to benchmark items when greedy string tiling covers at least ``min_coverage`` of an item's words.

    Tiles are shared sequences of at least ``min_match`` words, in any order, that do not overlap in
    either text. Words are lowercased alphanumeric tokens. A single scan keeps the spans of each
    document whose seeds (n-grams of ``min_match`` words) pass a Bloom filter built from the benchmark.
    A join on the seeds finds candidate pairs that could reach the coverage threshold, and only those
    are tiled. Neither step produces false negatives, and duplicate texts are tiled once.

    Null text is treated as empty, and items or documents shorter than ``min_match`` words never match.
    Matching depends only on the text, so IDs may be null or duplicated. An empty benchmark yields no
    matches, and an empty document set yields no rows.
    """

    min_coverage: float = 0.5
    min_match: int = 4
    text_column: str = "text"
    item_id_column: str = "item_id"
    item_text_column: str = "text"

    def overlaps(
        self, docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id"
    ) -> DataFrame:
        """Return the document ID, ``item_id``, ``coverage`` and ``tiles`` (measured in words) of each match."""
        doc_keys = docs.select(
            F.col(id_column).alias("doc"), text_hash(self.text_column).alias("key")
        )
        matches = doc_keys.join(materialize(self._overlaps(docs, benchmark)), "key")
        return matches.select(
            F.col("doc").alias(id_column), "item_id", "coverage", "tiles"
        )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add a ``contaminated`` flag, plus the ``item_id`` and ``coverage`` of the highest-coverage match.

        Ties go to the lowest item ID. Clean documents get a null ``item_id`` and a coverage of 0.
        Existing columns with these names are overwritten; all others are preserved.
        """
        key_col = unique_column_name(docs, "key")
        best_col = unique_column_name(docs, "best")
        ranked_match = F.struct(
            (-F.col("coverage")).alias("order"), "item_id", "coverage"
        )
        best_matches = Lookup.of(
            self._overlaps(docs, benchmark)
            .groupBy("key")
            .agg(F.min(ranked_match))
            .toDF(key_col, best_col),
            [key_col],
        )
        flag_cols = {
            "contaminated": F.col(best_col).isNotNull(),
            "item_id": F.col(best_col)["item_id"],
            "coverage": F.coalesce(F.col(best_col)["coverage"], F.lit(0.0)),
        }
        return (
            best_matches.join(
                docs.withColumn(key_col, text_hash(self.text_column)), "left"
            )
            .withColumns(flag_cols)
            .drop(key_col, best_col)
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that match no benchmark item, unchanged."""
        key_col = unique_column_name(docs, "key")
        contaminated_keys = Lookup.of(
            self._overlaps(docs, benchmark)
            .select(F.col("key").alias(key_col))
            .distinct(),
            [key_col],
        )
        return contaminated_keys.exclude(
            docs.withColumn(key_col, text_hash(self.text_column))
        ).drop(key_col)

    def _overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        items, seed_count = self._items(benchmark)
        seeds = items.select(
            "item", "needed", F.posexplode("seeds").alias("place", "seed")
        )
        excerpts = self._excerpts(docs, _build_bloom_filter(seeds, seed_count))
        doc_seeds = excerpts.select(
            "key", F.explode(F.array_distinct("seeds")).alias("seed")
        )
        match_counts = (
            Lookup.of(self._rare(seeds), ["seed"])
            .join(doc_seeds)
            .groupBy("key", "item", "missing")
            .count()
        )
        candidates = match_counts.filter(
            F.col("count") * self.min_match >= F.col("missing")
        )
        pairs = candidates.join(excerpts, "key").join(
            items.withColumnRenamed("words", "item_words"), "item"
        )
        return_type = "array<struct<item_start:long,text_start:long,length:long>>"
        tiles = apply_arrow_udf(
            partial(_compute_tiles, self.min_match),
            return_type,
            "item_words",
            "words",
            "places",
        )
        tiled = pairs.withColumn("tiles", tiles)
        covered_words = F.aggregate(
            "tiles.length", F.lit(0).cast("long"), lambda acc, length: acc + length
        )
        coverage = (covered_words / F.size("item_words")).alias("coverage")
        return tiled.filter(covered_words >= F.col("needed")).select(
            "key", "item_id", coverage, "tiles"
        )

    def _items(self, benchmark: DataFrame) -> tuple[DataFrame, int]:
        """Return distinct items with a surrogate key, words, seeds and ``needed`` word count, plus the seed count."""
        distinct_items = (
            benchmark.select(self.item_id_column, self.item_text_column)
            .toDF("item_id", "text")
            .distinct()
        )
        tokenized = distinct_items.select(
            "item_id", self._read("text", None).alias("read")
        ).select("item_id", "read.*")
        min_words = F.greatest(
            F.ceil(F.size("words") * self.min_coverage - 1e-9), F.lit(1)
        ).cast("int")
        items = tokenized.filter(F.size("seeds") > 0).withColumns(
            {"item": F.monotonically_increasing_id(), "needed": min_words}
        )
        items, seed_count = materialize_with_metrics(
            items.drop("places"), F.sum(F.size("seeds"))
        )
        return items, seed_count or 0

    def _excerpts(self, docs: DataFrame, bloom: np.ndarray) -> DataFrame:
        """Return the matching seeds, covered words and word positions of each distinct text with a Bloom filter hit."""
        texts = docs.select(F.col(self.text_column).alias("text"))
        candidates = texts.withColumn("read", self._read("text", bloom)).filter(
            F.size("read.seeds") > 0
        )
        return materialize(
            candidates.select(text_hash("text").alias("key"), "read.*").dropDuplicates(
                ["key"]
            )
        )

    def _read(self, column: str, bloom: np.ndarray | None) -> Column:
        return_type = "seeds array<long>, words array<long>, places array<long>"
        return apply_text_udf(
            partial(_read, self.min_match, bloom), return_type, column
        )

    def _rare(self, seeds: DataFrame) -> DataFrame:
        """Prune each item's most frequent seeds, as long as they cannot reach the coverage threshold on their own.

        This prevents an instruction prefix shared by every item from joining a document to all items.
        ``missing`` is the number of words that the remaining seeds must cover.
        """
        seeds_with_freq = Lookup.of(
            seeds.groupBy("seed").agg(F.count("*").alias("uses")), ["seed"]
        ).join(seeds)
        sorted_seeds = F.sort_array(
            F.collect_list(F.struct("place", "seed", "uses"))
        ).alias("seeds")
        items = seeds_with_freq.groupBy("item", "needed").agg(sorted_seeds)
        max_freq_per_word = F.transform(
            F.sequence(F.lit(0), F.size("seeds") + self.min_match - 2),
            lambda pos: F.array_max(
                F.array(
                    *[
                        F.get("seeds", pos - offset)["uses"]
                        for offset in range(self.min_match)
                    ]
                )
            ),
        )
        items = items.withColumn(
            "word_uses", F.sort_array(max_freq_per_word, asc=False)
        )
        items = items.withColumn("limit", F.element_at("word_uses", F.col("needed")))
        missing_words = (
            F.col("needed") + 1 - F.array_position("word_uses", F.col("limit"))
        )
        exploded_seeds = items.select(
            "item", "limit", missing_words.alias("missing"), F.inline("seeds")
        )
        return exploded_seeds.filter(F.col("uses") <= F.col("limit")).select(
            "seed", "item", "missing"
        )


def _build_bloom_filter(seeds: DataFrame, count: int) -> np.ndarray:
    num_words = min(2 ** count.bit_length(), MAX_FILTER_WORDS)
    word_idx = (
        F.shiftrightunsigned("seed", _WORD_FIELD)
        .bitwiseAND(num_words - 1)
        .alias("word")
    )
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {field}) & 63))"
            for field in _BIT_FIELDS
        )
    )
    nonzero_words = seeds.groupBy(word_idx).agg(F.bit_or(bits).alias("bits")).toArrow()
    bloom = np.zeros(num_words, np.uint64)
    bloom[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return bloom


def _read(min_match: int, bloom: np.ndarray | None, texts: pa.Array) -> pa.Array:
    words = Words(pc.utf8_lower(texts), bare=True)
    hashes = words.hashes()
    seeds = mix64(hash_windows(hashes, min_match))
    seed_mask = words.room() >= min_match
    if bloom is not None:
        bits = reduce(
            np.bitwise_or,
            [np.uint64(1) << ((seeds >> field) & 63) for field in _BIT_FIELDS],
        )
        seed_mask &= (
            bloom[((seeds >> _WORD_FIELD) & (len(bloom) - 1)).view(np.int64)] & bits
            == bits
        )
    is_covered = coverage_mask(np.flatnonzero(seed_mask), min_match, len(words))
    covered_idx = np.flatnonzero(is_covered)
    counts = words.total(is_covered)
    return to_struct_array(
        seeds=to_list_array(words.total(seed_mask), seeds[seed_mask].view(np.int64)),
        words=to_list_array(counts, hashes[covered_idx].view(np.int64)),
        places=to_list_array(
            counts, covered_idx - words.edges[words.text[covered_idx]]
        ),
    )


def _compute_tiles(
    min_match: int, items: pa.Array, excerpts: pa.Array, excerpt_places: pa.Array
) -> pa.Array:
    def tile_pair(
        item: pa.ListScalar, excerpt: pa.ListScalar, word_positions: pa.ListScalar
    ) -> list[Tile]:
        positions = word_positions.values.to_numpy()
        spans = list(
            pairwise(
                [
                    0,
                    *(np.flatnonzero(np.diff(positions) > 1) + 1).tolist(),
                    len(positions),
                ]
            )
        )
        tiles = greedy_string_tiling(
            item.values.to_numpy().tolist(),
            excerpt.values.to_numpy().tolist(),
            min_match,
            spans,
        )
        return [
            tile._replace(text_start=int(positions[tile.text_start])) for tile in tiles
        ]

    return pa.array(list(map(tile_pair, items, excerpts, excerpt_places)), _TILES_TYPE)
