"""Test that sequence packing preserves every document's token IDs."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from liftlake.llm import queries
from liftlake.llm.packing import assemble_sequences, pack_documents
from liftlake.llm.tokenizing import ID_TYPE, Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r.,'1aé\x00\x1c\x85\xa0 　\N{FIRE}…",
    " ",
    "the",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(chance, name):
    tokenizer_json = Path(queries.resolve_tokenizer_file()).with_name(name).read_text()
    texts = [
        "".join(chance.choices(FRAGMENTS, k=chance.randrange(25))) for _ in range(3000)
    ]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    encoded = pa.chunked_array(
        Encoder(tokenizer_json).encode(pa.array(texts))
    ).to_pylist()
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == expected


def test_sequences_are_full_and_unpack_to_original_documents(spark, chance, ids_of):
    rows = [
        *EDGE_CASE_ROWS,
        (50, generate_text(chance, 20_000)),
        *((100 + n, generate_text(chance, n)) for n in range(40)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows, partitions=5), "ids", "part", "doc", "offset"
    )
    sequences = sorted(
        assemble_sequences(
            pack_documents(docs, queries.resolve_tokenizer_file(), 50), 50
        ).collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {50}
    unpacked = []
    for row in sequences:
        for segment in row.boundaries:
            if segment.start == 0:
                unpacked.append((segment.doc_id, []))
            assert (segment.doc_id, segment.start) == (
                unpacked[-1][0],
                len(unpacked[-1][1]),
            )
            unpacked[-1][1].extend(
                row.input_ids[segment.offset : segment.offset + segment.length]
            )
    assert Counter((doc_id, *ids) for doc_id, ids in unpacked) == Counter(
        (doc_id, *ids_of(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("tokens, padded", [(3, 16), (4, 4)])
def test_pads_short_sequence_unless_length_is_power_of_two(spark, tokens, padded):
    segments = pack_documents(
        make_documents(spark, enumerate([None] * tokens)),
        queries.resolve_tokenizer_file(),
        16,
        separator_id=7,
    )
    assert assemble_sequences(segments, 16).first().input_ids == [7] * tokens + [0] * (
        padded - tokens
    )


def test_empty_input_returns_no_segments(spark):
    assert (
        pack_documents(
            make_documents(spark, []), queries.resolve_tokenizer_file()
        ).collect()
        == []
    )


def test_sample_segments_cover_documents_and_sequences_contiguously(
    spark, sample_dir, ids_of
):
    remaining_ids = {
        doc_id: ids_of(text)
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    }
    position = 0
    for segment in (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert (segment.sequence_id, segment.offset) == divmod(
            position, 1024
        ) and segment.offset + segment.length <= 1024
        assert segment.doc_tokens - segment.start == len(remaining_ids[segment.doc_id])
        ids, remaining_ids[segment.doc_id] = (
            remaining_ids[segment.doc_id][: segment.length],
            remaining_ids[segment.doc_id][segment.length :],
        )
        assert segment.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        position += segment.length
    assert not any(remaining_ids.values())
