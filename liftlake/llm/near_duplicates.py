"""Near-duplicate document clustering using LSH banding of DartMinHash signatures."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlake.llm import darts
from liftlake.llm.columns import (
    apply_arrow_udf,
    apply_text_udf,
    unique_column_name,
    text_hash,
    to_valid_utf8,
)
from liftlake.llm.words import SLICE_BYTES, split_row_ranges
from liftlake.operators.components import connected_components
from liftlake.operators.joins import Lookup
from liftlake.sources.scratch import materialize, materialize_with_metrics

# Relax bounds by this much so that rounding never drops a pair that lies exactly on the threshold.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches texts whose count-weighted shingles have a Jaccard similarity of at least ``threshold``.

    A cluster is a connected component of matching pairs. Every match is verified on the full texts,
    and buckets are never capped, sampled or expanded into all pairs:

    1. Exact duplicates are collapsed first.
    2. Texts that share a signature band share a bucket, and each is compared only with the bucket's
       most central text, the pivot. This resolves every bucket that holds a single group of near-duplicates.
    3. Texts that could still connect two clusters within a bucket go through an exact prefix filter,
       which only pairs texts from different clusters that share enough rare shingles.

    A match is therefore missed only if its texts share no band. With the defaults, the false negative
    rate is 5 in 100,000 at a similarity of 0.8, and 2 in ten billion at 0.9.

    Texts are split on whitespace and lowercased. A text shorter than a shingle becomes a single
    shingle, so null, empty and blank texts form one cluster. Empty input produces empty output.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    id_column: str = "doc_id"
    text_column: str = "text"

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``class_id`` (its cluster's smallest id) and ``class_size`` (its cluster's row count).

        Identical rows count like any other duplicates. A cluster whose ids are all null has a null id.
        """
        sketches = self._sketches(docs)
        return (
            self._keepers(docs, sketches)
            .join(sketches, "left")
            .select(
                F.col("doc").alias(self.id_column),
                F.coalesce("keeper.doc", "doc").alias("class_id"),
                F.coalesce("class_size", F.lit(1)).alias("class_size"),
            )
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return exactly one unchanged row per cluster, choosing the one with the smallest id."""
        key_column = unique_column_name(docs, "key")
        canonical_column = unique_column_name(docs, "keeper")
        canonical_lookup = self._keepers(docs, self._sketches(docs))
        table = canonical_lookup.table.select(
            F.col("key").alias(key_column), F.col("keeper").alias(canonical_column)
        )
        joined = Lookup(table, [key_column], canonical_lookup.size_bytes).join(
            docs.withColumn(key_column, text_hash(self.text_column)), "left"
        )
        is_canonical = (F.col(key_column) == F.col(canonical_column)["key"]) & F.col(
            self.id_column
        ).eqNullSafe(F.col(canonical_column)["doc"])
        singletons = joined.filter(F.col(canonical_column).isNull())
        canonical_docs = joined.filter(is_canonical).dropDuplicates([key_column])
        return singletons.union(canonical_docs).drop(key_column, canonical_column)

    def _sketches(self, docs: DataFrame) -> DataFrame:
        compute_band_keys = partial(
            darts.band_keys, self.shingle_words, self.bands, self.band_size
        )
        sketches = docs.select(
            F.col(self.id_column).alias("doc"),
            text_hash(self.text_column).alias("key"),
            apply_text_udf(
                compute_band_keys, "array<long>", self.text_column, SLICE_BYTES // 4
            ).alias("buckets"),
        )
        return materialize(sketches)

    def _keepers(self, docs: DataFrame, sketches: DataFrame) -> Lookup:
        """Map each text key in a multi-row cluster to its ``class_size`` and ``keeper`` (the canonical id and key)."""
        canonical = F.min(
            F.struct(F.isnull("doc").alias("unnamed"), "doc", "key")
        ).alias("keeper")
        texts = sketches.groupBy("key").agg(
            F.min("doc").alias("doc"), F.count("*").alias("copies")
        )
        with_roots = texts.join(self._linked_texts(docs, sketches), "key", "left")
        duplicates = with_roots.filter("copies > 1 OR root IS NOT NULL").withColumn(
            "root", F.coalesce("root", "key")
        )
        duplicates = materialize(duplicates)
        clusters = Lookup.of(
            duplicates.groupBy("root").agg(
                canonical, F.sum("copies").alias("class_size")
            ),
            ["root"],
        )
        return Lookup.of(
            clusters.join(duplicates).select("key", "keeper", "class_size"), ["key"]
        )

    def _linked_texts(self, docs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return the ``key`` of each text that matches another, with the ``root`` key that identifies its cluster."""
        candidates = _find_candidates(sketches)
        keyed_texts = docs.select(
            text_hash(self.text_column).alias("key"),
            to_valid_utf8(self.text_column).alias("text"),
        )
        texts = materialize(
            Lookup.stored(candidates.select("node.key"), ["key"])
            .keep(keyed_texts)
            .dropDuplicates(["key"])
        )

        members = candidates.select(
            F.col("node").alias("b"), F.explode("buckets").alias("bucket")
        )
        pivots = Lookup.of(
            members.groupBy("bucket").agg(F.min("b").alias("a")), ["bucket"]
        )
        pivot_pairs = pivots.join(members).filter("a != b")
        scored_pairs = materialize(
            self._compared(
                pivot_pairs.select("a", "b").distinct(),
                texts,
                F.col("a.key"),
                F.col("b.key"),
            )
        )
        roots = materialize(
            self._components(scored_pairs).select(
                "node.key", F.col("component.key").alias("root")
            )
        )

        unresolved = self._unsettled(pivot_pairs.join(scored_pairs, ["a", "b"]), roots)
        pairs, num_pairs = materialize_with_metrics(
            self._prefix_pairs(unresolved, texts), F.count("*")
        )
        if not num_pairs:
            return roots
        merged_roots = self._components(
            self._compared(pairs, texts, F.col("key_a"), F.col("key_b"))
        ).toDF("root", "merged")
        updated_roots = roots.join(merged_roots, "root", "left").select(
            "key", F.coalesce("merged", "root").alias("root")
        )
        return updated_roots.union(merged_roots).distinct()

    def _compared(
        self, pairs: DataFrame, texts: DataFrame, left: Column, right: Column
    ) -> DataFrame:
        """Return each pair (``a``, ``b``) with the exact ``similarity`` of the texts keyed by ``left`` and ``right``."""
        similarity = apply_arrow_udf(
            partial(_compute_similarities, self.shingle_words),
            "double",
            "left",
            "right",
        )
        pairs = pairs.join(texts.toDF("left_key", "left"), left == F.col("left_key"))
        pairs = pairs.join(
            texts.toDF("right_key", "right"), right == F.col("right_key")
        )
        return pairs.select("a", "b", similarity.alias("similarity"))

    def _components(self, scored_pairs: DataFrame) -> DataFrame:
        return connected_components(
            scored_pairs.filter(F.col("similarity") >= self.threshold).select("a", "b")
        )

    def _unsettled(self, pivot_pairs: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the ``key`` and ``root`` of texts that could still match another cluster in one of their buckets.

        Jaccard distance obeys the triangle inequality, so similar texts are about equally far from the pivot.
        Each text is assigned to two overlapping distance bins, and only bins with multiple clusters are kept.
        """
        distance_bin = F.floor(
            (1 - F.col("similarity")) / (1 - self.threshold + _TOLERANCE)
        )
        bin_keys = F.explode(
            F.array(
                F.xxhash64("bucket", distance_bin),
                F.xxhash64("bucket", distance_bin + 1),
            )
        ).alias("ring")
        with_roots = pivot_pairs.withColumn("key", F.col("b.key")).join(
            roots, "key", "left"
        )
        members = materialize(
            with_roots.select("key", F.coalesce("root", "key").alias("root"), bin_keys)
        )
        multi_cluster_bins = (
            members.select("ring", "root")
            .distinct()
            .groupBy("ring")
            .count()
            .filter("count > 1")
        )
        return (
            Lookup.of(multi_cluster_bins.select("ring"), ["ring"])
            .keep(members)
            .select("key", "root")
            .distinct()
        )

    def _prefix_pairs(self, unresolved: DataFrame, texts: DataFrame) -> DataFrame:
        """Find all candidate pairs (``key_a``, ``key_b``) across clusters (``a``, ``b``) by prefix filtering.

        Only shingles that occur in multiple clusters can connect two of them. With shingles ordered rarest
        first, the overlap of two texts is bounded by the number remaining from their first common shingle
        onward. This gives ``reach``, the maximum size of a matching text at that position (Xiao et al. 2008).
        Clusters are joined before their texts, so duplicates within a cluster are never paired.
        """
        hashes = apply_text_udf(
            partial(darts.occurrences, self.shingle_words), "array<long>", "text"
        ).alias("shingles")
        shingle_sets = materialize(
            unresolved.join(texts, "key").select("key", "root", hashes)
        )
        postings = shingle_sets.select(
            "key",
            "root",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        spans_clusters = F.min(F.xxhash64("root")) != F.max(F.xxhash64("root"))
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("texts"), spans_clusters.alias("shared")
        )
        shared_postings = postings.join(
            materialize(shingle_stats.filter("shared").drop("shared")), "shingle"
        )
        max_overlap = F.row_number().over(
            Window.partitionBy("key").orderBy(F.desc("texts"), "shingle")
        )
        max_match_size = (
            max_overlap * (1 + self.threshold) / self.threshold
            - F.col("size")
            + _TOLERANCE
        )
        in_prefix = F.col("reach") >= self.threshold * F.col("size")
        prefixes = materialize(
            shared_postings.withColumn("reach", max_match_size).filter(in_prefix)
        )

        def within_size_bounds(left: str, right: str) -> Column:
            return F.expr(
                f"{left}.size <= {right}.reach AND {right}.size <= {left}.reach"
            )

        def select_join_side(df: DataFrame, alias: str, *fields: str) -> DataFrame:
            return df.select(
                "shingle",
                F.col("root").alias(alias[-1]),
                F.struct("size", "reach", *fields).alias(alias),
            )

        clusters = prefixes.groupBy("shingle", "root").agg(
            F.min("size").alias("size"), F.max("reach").alias("reach")
        )
        can_be_smaller_side = F.col("reach") >= F.col("size")
        pairs = select_join_side(clusters.filter(can_be_smaller_side), "class_a").join(
            select_join_side(clusters, "class_b"), "shingle"
        )
        pairs = pairs.filter(
            (F.col("a") != F.col("b")) & within_size_bounds("class_a", "class_b")
        )
        pairs = pairs.join(
            select_join_side(prefixes.filter(can_be_smaller_side), "text_a", "key"),
            ["shingle", "a"],
        )
        pairs = pairs.filter(within_size_bounds("text_a", "class_b")).join(
            select_join_side(prefixes, "text_b", "key"), ["shingle", "b"]
        )
        pairs = pairs.filter(
            within_size_bounds("text_a", "text_b")
            & F.expr("(text_a.size, a) < (text_b.size, b)")
        )
        return pairs.selectExpr(
            "a", "b", "text_a.key AS key_a", "text_b.key AS key_b"
        ).distinct()


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return the distinct texts that share a bucket with another text, along with those ``buckets``.

    Texts whose buckets have the largest total size sort first by ``node``. This makes the original of a
    group of near-duplicates the pivot of their buckets, rather than an unrelated text that collides in one.
    """
    members = sketches.dropDuplicates(["key"]).select(
        "key", F.explode("buckets").alias("bucket")
    )
    collisions = Lookup.of(
        members.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    ).join(members)
    candidates = collisions.groupBy("key").agg(
        (-F.sum("count")).alias("order"), F.collect_list("bucket").alias("buckets")
    )
    return materialize(
        candidates.select(F.struct("order", "key").alias("node"), "buckets")
    )


def _compute_similarities(width: int, left: pa.Array, right: pa.Array) -> pa.Array:
    row_ranges = split_row_ranges(SLICE_BYTES, left, right)
    return pa.concat_arrays(
        [
            darts.compute_weighted_jaccard(width, left[row_range], right[row_range])
            for row_range in row_ranges
        ]
    )
