"""Batch tokenization of texts into token ids. Runs on the executors."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from liftlake.llm.words import (
    lengths_to_offsets,
    is_ascii_letter,
    is_space,
    pack_binary,
    iter_text_slices,
    unpack_binary,
)

ID_TYPE = np.dtype("<u4")

_BYTES_PER_CALL, _BYTES_PER_RESULT = 2**13, 2**20
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Encoder:
    """A ``tokenizers`` wrapper that encodes each distinct word in a batch only once.

    Byte-level BPE pre-tokenizes with a regex and never merges across the resulting boundaries. A text
    can therefore be split at any guaranteed boundary and encoded by concatenating the ids of its parts,
    most of which are duplicates. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        if isinstance(self._tokenizer.model, BPE):
            # The BPE word cache outlives the model, so a reused worker would leak memory with every task.
            self._tokenizer.model._resize_cache(0)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _is_plain_byte_level(self._tokenizer)
            else None
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield batches of token ids, with one binary of ``ID_TYPE`` values per text and no special tokens added."""
        batches = list(iter_text_slices(texts, _BYTES_PER_RESULT))
        if self._token_bytes is None:
            yield from (
                pack_binary(ids, offsets * ID_TYPE.itemsize)
                for ids, offsets in map(self._ids, batches)
            )
            return
        words, text_offsets = zip(*map(_split_words, batches))
        words = pa.chunked_array(words).dictionary_encode().chunks
        dictionary_chunks = iter_text_slices(words[-1].dictionary, _BYTES_PER_CALL)
        encoded_dictionary = pa.concat_arrays(
            [self._encode_words(chunk) for chunk in dictionary_chunks]
        )
        for chunk, offsets in zip(words, text_offsets, strict=True):
            ids, id_offsets = unpack_binary(encoded_dictionary.take(chunk.indices))
            yield pack_binary(ids, id_offsets[offsets])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Adjacent words with a safe split between them share one input, which is twice as fast."""
        data, offsets = unpack_binary(words)
        ids, _ = self._ids(
            pack_binary(data, offsets[~_find_safe_splits(data)[offsets]])
        )
        return pack_binary(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            * ID_TYPE.itemsize,
        )

    def _ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        tokenizer.normalizer
        or not isinstance(model, BPE)
        or not isinstance(pre_tokenizer, ByteLevel)
    ):
        return False
    adds_bytes = (
        pre_tokenizer.add_prefix_space
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    )
    drops_bytes = None in map(tokenizer.token_to_id, ByteLevel.alphabet())
    spans_words = not pre_tokenizer.use_regex or any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content) & set(" \t\n\v\f\r.,")
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return not (adds_bytes or drops_bytes or spans_words)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token's text, indexed by token id."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words and each text's offset into them. Appends an empty word because Arrow drops empty chunks."""
    data, text_offsets = unpack_binary(texts)
    split_mask = _find_safe_splits(data)
    split_mask[text_offsets] = True
    word_offsets = np.flatnonzero(split_mask)
    return pack_binary(data, np.append(word_offsets, len(data))).cast(
        pa.binary()
    ), np.searchsorted(word_offsets, text_offsets)


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe splits: whitespace after non-whitespace, or a period or comma after an ASCII letter."""
    split_mask = np.zeros(len(data) + 1, bool)
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    maybe_unicode_space = (prev >= 0x80) & np.logical_or.reduce(
        [prev2 == byte for byte in _UNICODE_SPACE_BYTES]
    )
    ends_word = is_space(current) & (prev > 0x20) & ~maybe_unicode_space
    split_mask[2:-1] = ends_word | (
        ((current == ord(".")) | (current == ord(","))) & is_ascii_letter(prev)
    )
    return split_mask
