"""Greedy string tiling with Karp-Rabin hashes (Wise 1993). Runs on executors, one candidate pair at a time."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

_MODULUS, _BASE = 2**61 - 1, 1_000_003


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


class _TokenSequence:
    """Tokens with their prefix hashes and the free spans not yet covered by a tile."""

    def __init__(self, tokens: Sequence[int], free_spans: Sequence[tuple[int, int]]):
        self.tokens, self.free = tokens, list(free_spans)
        self._prefixes = list(
            accumulate(
                tokens, lambda acc, token: (acc * _BASE + token) % _MODULUS, initial=0
            )
        )

    def windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the offset and hash of each window that lies within a free span."""
        prefix_hashes = self._prefixes
        base_power = pow(_BASE, length, _MODULUS)
        for start, end in self.free:
            for offset in range(start, end - length + 1):
                yield offset, (
                    prefix_hashes[offset + length] - prefix_hashes[offset] * base_power
                ) % _MODULUS

    def is_free(self, offset: int, length: int) -> bool:
        return any(
            start <= offset and offset + length <= end for start, end in self.free
        )

    def take(self, offset: int, length: int) -> None:
        remaining_spans = (
            span
            for start, end in self.free
            for span in ((start, min(end, offset)), (max(start, offset + length), end))
        )
        self.free = [(start, end) for start, end in remaining_spans if start < end]


def greedy_string_tiling(
    item: Sequence[int],
    text: Sequence[int],
    min_match: int,
    text_spans: Sequence[tuple[int, int]] | None = None,
) -> list[Tile]:
    """Repeatedly tile the longest run of unmatched tokens common to ``item`` and ``text``, down to ``min_match`` tokens.

    Ties are broken by earliest position in the text, then in the item. If ``text_spans`` is given,
    tiles are restricted to those spans of the text.
    """
    item_seq = _TokenSequence(item, [(0, len(item))])
    text_seq = _TokenSequence(text, text_spans or [(0, len(text))])
    tiles, length = [], len(item) + 1
    while (
        length := _longest_match_length(item_seq, text_seq, min_match, length - 1)
    ) >= min_match:
        for tile in _find_matches(item_seq, text_seq, length):
            if item_seq.is_free(tile.item_start, length) and text_seq.is_free(
                tile.text_start, length
            ):
                item_seq.take(tile.item_start, length)
                text_seq.take(tile.text_start, length)
                tiles.append(tile)
                if _max_free_span_length(item_seq) < length:
                    break
    return tiles


def _find_matches(
    item_seq: _TokenSequence, text_seq: _TokenSequence, length: int
) -> Iterator[Tile]:
    starts_by_hash = defaultdict(list)
    for offset, window_hash in item_seq.windows(length):
        starts_by_hash[window_hash].append(offset)
    for text_start, window_hash in text_seq.windows(length):
        for item_start in starts_by_hash.get(window_hash, ()):
            if (
                item_seq.tokens[item_start : item_start + length]
                == text_seq.tokens[text_start : text_start + length]
            ):
                yield Tile(item_start, text_start, length)


def _longest_match_length(
    item_seq: _TokenSequence, text_seq: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the longest match length, trying the maximum first because most candidates are full copies."""
    best_length = min_length - 1
    max_length = min(
        max_length, _max_free_span_length(item_seq), _max_free_span_length(text_seq)
    )
    probe_length = max_length
    while best_length < max_length:
        if next(_find_matches(item_seq, text_seq, probe_length), None):
            best_length = probe_length
        else:
            max_length = probe_length - 1
        probe_length = (best_length + max_length + 1) // 2
    return best_length


def _max_free_span_length(sequence: _TokenSequence) -> int:
    return max((end - start for start, end in sequence.free), default=0)
