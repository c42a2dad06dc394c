"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Each query returns a
compact report, with checksums in place of texts and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlake.llm import warc
from liftlake.llm.columns import assign_fold, text_or_empty
from liftlake.llm.decontamination import Decontaminator
from liftlake.llm.language_model import ClassBigramModel
from liftlake.llm.near_duplicates import NearDuplicateDetector
from liftlake.llm.packing import pack_documents
from liftlake.llm.pii.candidates import STRICT_GENERATORS
from liftlake.llm.pii.detector import PiiDetector
from liftlake.llm.pii.examples import generate_synthetic_examples
from liftlake.llm.quality import CompressionClassifier
from liftlake.llm.repetition import measure_repetition
from liftlake.llm.sharding import assign_shards
from liftlake.llm.toxicity import ToxicityClassifier
from liftlake.session import apply_defaults
from liftlake.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
# Folds held out from training to evaluate the classifiers and the language model.
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(
        assign_fold("doc_id") != CLASSIFIER_TEST_FOLD
    )


def resolve_tokenizer_file(tokenizer_folder: str | None = None) -> str:
    """Return the path of the production vocabulary in ``tokenizer_folder``, falling back to ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 1,024 tokens and return the position of each chunk."""
    chunks_df = pack_documents(
        read_table(spark, folder, "documents"), resolve_tokenizer_file(tokenizer_folder)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_strict_spans(kind: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detected_df = PiiDetector.fit(generate_synthetic_examples(spark)).find(
        read_table(spark, folder, "documents")
    )
    strict_spans = F.filter("spans", lambda span: span.strict)
    return detected_df.select(
        "doc_id",
        *[count_strict_spans(generator.kind) for generator in STRICT_GENERATORS],
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item with the highest coverage."""
    flagged_df = Decontaminator().flag(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "coverage", "item_id")


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, clustered by language, source and length."""
    text = text_or_empty("text").cast("binary")
    return assign_shards(
        read_table(spark, folder, "documents"), SHARD_DIMENSIONS
    ).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the rules."""
    metrics_df = measure_repetition(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).drop("text")
    return metrics_df.select(
        sorted(metrics_df.columns, key=lambda name: "coverage" in name)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic. Negative labels are only used to estimate the class prior."""
    docs = read_table(spark, folder, "documents")
    labels = read_training_labels(spark, folder)
    held_out = assign_fold("doc_id") == CLASSIFIER_TEST_FOLD
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = ToxicityClassifier.fit(
        docs.filter(~held_out), labels.filter(F.col("toxic") == 1), prior
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high-quality text."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold("doc_id") == CLASSIFIER_TEST_FOLD
    model = CompressionClassifier.fit(docs, read_training_labels(spark, folder))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "margin"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the pages through WARC archives in scratch space and return the page index."""
    archive_folder = create_scratch_folder(spark, "archives")
    archives = warc.write_archives(read_table(spark, folder, "pages"), archive_folder)
    return warc.build_page_index(warc.read_archives(archives, archive_folder))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates."""
    return NearDuplicateDetector().classes(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability and perplexity under a model trained on four fifths of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold("doc_id") == LANGUAGE_MODEL_TEST_FOLD
    scores = ClassBigramModel.fit(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
