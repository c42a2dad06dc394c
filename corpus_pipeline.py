"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns, and
handle null, empty and duplicate rows as documented by their operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlake.llm.decontamination import Decontaminator
from liftlake.llm.near_duplicates import NearDuplicateDetector
from liftlake.llm.packing import pack_documents
from liftlake.llm.pii.detector import PiiDetector
from liftlake.llm.pii.examples import generate_synthetic_examples
from liftlake.llm.quality import CompressionClassifier
from liftlake.llm.queries import (
    read_table,
    resolve_tokenizer_file,
    read_training_labels,
)
from liftlake.sources.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, keep all documents."""
    return CompressionClassifier.fit(
        docs, read_training_labels(spark, sf_dir)
    ).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Null and blank texts form one cluster."""
    return NearDuplicateDetector().deduplicate(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return Decontaminator().keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Null text stays null."""
    return (
        PiiDetector.fit(generate_synthetic_examples(spark))
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into 1,024-token sequences and return their segments, each with a checksum."""
    return pack_documents(docs, resolve_tokenizer_file()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
