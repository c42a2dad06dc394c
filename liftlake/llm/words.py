"""Vectorized word splitting and hashing over UTF-8 bytes. Runs on the executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 20x the size of the input text and are fastest when they fit in the CPU cache.
SLICE_BYTES = 2**18

# SplitMix64 constants: the increment, followed by the two finalizer multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def split_row_ranges(target_bytes: int, *columns: pa.Array) -> list[slice]:
    """Split rows into contiguous ranges, each holding at most ``target_bytes`` of text plus one extra row."""
    lengths = sum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 1 for texts in columns
    )
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // target_bytes)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(lengths)])
    ]


def iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of about ``target_bytes`` each, without splitting individual texts."""
    return (texts[row_range] for row_range in split_row_ranges(target_bytes, texts))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive run lengths into each element's run index and position within its run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and byte ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Combine each hash with a small integer salt to produce a new hash."""
    return mix64(hashes + (salts.astype(np.uint64) + 1) * GOLDEN_RATIO_64)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = salt_hashes(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
    )
    long_spans = np.flatnonzero(lengths > 8)
    run_indices, positions = expand_runs((lengths[long_spans] - 1) // 8)
    spans = long_spans[run_indices]
    offsets = starts[spans] + 8 * (positions + 1)
    np.add.at(
        hashes,
        spans,
        salt_hashes(
            mix64(
                blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(ends[spans] - offsets, 8)]
            ),
            positions,
        ),
    )
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the polynomial hash of the sliding window at each position. Windows near the end are truncated."""
    window_hashes = hashes.copy()
    for offset in range(1, window_size):
        window_hashes[:-offset] = (
            window_hashes[:-offset] * GOLDEN_RATIO_64 + hashes[offset:]
        )
    return window_hashes


def count_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index for each distinct value, in ascending index order, along with that value's count."""
    order = np.argsort(values)
    sorted_values = values[order]
    run_starts = np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])[: len(values)]
    )
    counts = np.zeros(len(values), np.int64)
    counts[order[run_starts]] = np.diff(run_starts, append=len(values))
    unique_indices = np.flatnonzero(counts)
    return unique_indices, counts[unique_indices]


def coverage_mask(starts: np.ndarray, window_size: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by windows beginning at ``starts``."""
    mask = np.zeros(size, bool)
    for offset in range(window_size):
        mask[starts + offset] = True
    return mask


class Words:
    """A batch of texts split into words on ASCII whitespace and, if ``bare`` is set, on punctuation too.

    ``data`` holds the concatenated bytes, with a newline after each text. ``starts``, ``ends`` and ``text``
    (the index of the source text) have one entry per word, and ``counts`` has one per text.
    """

    def __init__(self, texts: pa.Array, bare: bool = False):
        terminated_texts = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
        self.data, text_offsets = unpack_binary(terminated_texts)
        self._inside = _is_alphanumeric(self.data) if bare else ~is_space(self.data)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self._inside, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.edges = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.edges)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        return pack_binary(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        ).view(pa.large_string())

    def room(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.edges[1:][self.text] - np.arange(len(self))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        sums = np.zeros(len(self.counts), np.result_type(values, np.int64))
        has_words = self.counts > 0
        sums[has_words] = np.add.reduceat(
            values, self.edges[:-1][has_words], dtype=sums.dtype
        )
        return sums


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    lower = data | 0x20
    return (lower >= ord("a")) & (lower <= ord("z"))


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Flag alphanumeric bytes. Non-ASCII counts as alphanumeric, except U+0080-00BF, U+2000-207F and U+3000-303F."""
    mask = (
        is_ascii_letter(data)
        | ((data >= ord("0")) & (data <= ord("9")))
        | (data >= 0x80)
    )
    for lead_byte, max_second_byte, num_bytes in (
        (0xC2, 0xBF, 2),
        (0xE2, 0x81, 3),
        (0xE3, 0x80, 3),
    ):
        lead_offsets = np.flatnonzero(data == lead_byte)
        mask[
            lead_offsets[data[lead_offsets + 1] <= max_second_byte, None]
            + np.arange(num_bytes)
        ] = False
    return mask
