"""Sequence packing: concatenate all documents' token ids and split them into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.llm.columns import to_valid_utf8
from liftlake.llm.offsets import with_partition_offsets
from liftlake.llm.tokenizing import ID_TYPE, Encoder
from liftlake.llm.words import (
    lengths_to_offsets,
    expand_runs,
    to_list_array,
    pack_binary,
    iter_text_slices,
    unpack_binary,
)
from liftlake.sources.scratch import materialize

# Encoding larger slices at once increases the proportion of repeated words in each.
ENCODED_BYTES = 20 * 2**20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    separator_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece (the part of a document within one sequence).

    Columns: the id; ``start``, the piece's token offset in the document; ``length``; ``doc_tokens``;
    ``sequence_id``; ``offset`` in the sequence; and ``ids``, as little-endian unsigned 32-bit values.
    Every sequence except the last is full.

    The first pass tokenizes each document, appends ``separator_id`` and materializes it with its offset
    within its partition. The second adds the totals of the preceding partitions and splits at
    multiples of ``sequence_length``. Tokens are never shuffled, and documents stay in the order in which
    Spark reads them.

    A null or empty text produces only the separator, and a long text spans multiple sequences. Every row is
    packed, including duplicates and rows with null ids. Other columns are ignored, and empty input
    produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    doc_field = f"doc {docs.schema[id_column].dataType.simpleString()}"
    texts = docs.select(
        F.col(id_column).alias("doc"), to_valid_utf8(text_column).alias("text")
    )
    tokenize = partial(_tokenize, Path(tokenizer_file).read_text("utf-8"), separator_id)
    tokenized = materialize(
        texts.mapInArrow(
            tokenize, f"{doc_field}, ids binary, tokens long, part int, within long"
        )
    )
    with_base_offsets = with_partition_offsets(tokenized, "part", "tokens", "base")
    pieces = with_base_offsets.select(
        "doc", "ids", (F.col("base") + F.col("within")).alias("first")
    ).mapInArrow(
        partial(_split_into_pieces, sequence_length),
        f"{doc_field}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
    return pieces.withColumnRenamed("doc", id_column)


def assemble_sequences(
    pieces: DataFrame,
    sequence_length: int = 1024,
    padding_id: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``input_ids`` and document ``boundaries`` for attention masking.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """

    @F.arrow_udf("array<int>")
    def unpack_token_ids(ids: pa.Array) -> pa.Array:
        data, offsets = unpack_binary(ids)
        return to_list_array(np.diff(offsets) // ID_TYPE.itemsize, data.view("<i4"))

    boundary_fields = ("offset", "length", id_column, "start")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").cast("int").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*boundary_fields, "ids"))).alias("pieces"),
    )
    packed_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(
            unpack_token_ids(packed_ids),
            F.array_repeat(F.lit(padding_id), padding_length),
        ).alias("input_ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize(
    definition: str, separator_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    next_offset = 0
    partition_id = TaskContext.get().partitionId()
    separator = np.array([separator_id], ID_TYPE).tobytes()
    for batch in batches:
        encoder = encoder or Encoder(definition)
        doc_ids = batch["doc"]
        for encoded in chain.from_iterable(
            map(encoder.encode, iter_text_slices(batch["text"], ENCODED_BYTES))
        ):
            ids = pc.binary_join_element_wise(encoded.cast(pa.binary()), separator, b"")
            offsets = next_offset + unpack_binary(ids)[1] // ID_TYPE.itemsize
            partition_ids = np.full(len(ids), partition_id, np.int32)
            yield pa.record_batch(
                {
                    "doc": doc_ids[: len(ids)],
                    "ids": ids,
                    "tokens": np.diff(offsets),
                    "part": partition_ids,
                    "within": offsets[:-1],
                }
            )
            next_offset = offsets[-1]
            doc_ids = doc_ids[len(ids) :]
        pa.default_memory_pool().release_unused()


def _split_into_pieces(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries. Pieces are contiguous in the buffer, so only the offsets change."""
    for batch in batches:
        data, offsets = unpack_binary(batch["ids"])
        doc_starts = batch["first"].to_numpy()
        doc_lengths = np.diff(offsets) // ID_TYPE.itemsize
        doc_ends = doc_starts + doc_lengths
        doc_indices, piece_indices = expand_runs(
            (doc_ends - 1) // window - doc_starts // window + 1
        )
        sequence_ids = doc_starts[doc_indices] // window + piece_indices
        piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * window)
        piece_lengths = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * window)
            - piece_starts
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(doc_indices),
                "start": piece_starts - doc_starts[doc_indices],
                "length": piece_lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": piece_starts % window,
                "ids": pack_binary(
                    data, lengths_to_offsets(piece_lengths) * ID_TYPE.itemsize
                ).cast(pa.binary()),
            }
        )
