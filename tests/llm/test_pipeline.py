"""Test the output of each corpus pipeline stage. The low-quality text and PII are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from liftlake.llm.queries import resolve_tokenizer_file
from liftlake.sources.scratch import materialize
from tests.llm.corpus import (
    make_documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import collect_sorted

JUNK, COPY, LEAK, PRIVATE, EMPTY, NULL = range(1000, 1006)
GOOD_DOC_IDS = [n for n in range(300) if n % 3]


@pytest.fixture
def folder(spark, chance, tmp_path) -> str:
    texts = {
        n: generate_text(chance, 150).replace(" ", " " if n in GOOD_DOC_IDS else "### ")
        for n in [*range(300), JUNK]
    }
    benchmark_item = generate_text(chance, 30)
    texts |= {
        COPY: mutate_text(chance, texts[1], 1),
        LEAK: f"{generate_text(chance, 150)} {benchmark_item}",
        EMPTY: "",
        NULL: None,
    }
    texts[PRIVATE] = f"{generate_text(chance, 150)} jo@example.org"
    docs = make_documents(spark, [*texts.items(), (2, texts[2])])
    docs_with_metadata = docs.selectExpr(
        "*",
        "string(null) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    tables = {
        "documents": with_conflicting_columns(
            docs_with_metadata, "key", "score", "spans"
        ),
        "labels": spark.createDataFrame(
            [(n, int(n in GOOD_DOC_IDS)) for n in range(300)],
            "doc_id long, quality int",
        ),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_item), (1, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_stages_filter_redact_and_pack_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    expected_dtypes = docs.dtypes
    extra_ids_by_stage = {
        "quality": [2, COPY, LEAK, PRIVATE, EMPTY, NULL],
        "near_duplicates": [LEAK, PRIVATE, EMPTY],
        "decontamination": [PRIVATE, EMPTY],
        "pii": [PRIVATE, EMPTY],
    }
    for name, extra_ids in extra_ids_by_stage.items():
        docs = materialize(stages[name](spark, docs, folder))
        assert docs.dtypes == expected_dtypes
        assert [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")] == sorted(
            GOOD_DOC_IDS + extra_ids
        )
    redacted = docs.filter(docs.doc_id == PRIVATE).first()
    assert redacted.text.endswith(" <EMAIL>") and redacted.n_chars == len(redacted.text)

    segments = stages["packing"](spark, docs, folder)
    ids = b"".join(
        ids
        for _, ids in collect_sorted(
            segments.filter(segments.doc_id == PRIVATE), "start", "ids"
        )
    )
    assert (
        Tokenizer.from_file(resolve_tokenizer_file()).decode(
            np.frombuffer(ids, "<u4")[:-1].tolist()
        )
        == redacted.text
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    schemas = {
        "documents": "doc_id long, text string",
        "labels": "doc_id long, quality int",
    }
    for name, schema in (schemas | {"benchmark": "item_id long, text string"}).items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
