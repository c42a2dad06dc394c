"""Distributed exchange clustering of bigram counts (Martin, Liermann and Ney 1998).

Units are partitioned into blocks. Each block's bigrams stay in their partition, and blocks exchange
class assignments between sweeps. Only the class bigram count matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.llm.words import lengths_to_offsets
from liftlake.sources.scratch import materialize, materialize_with_metrics

EDGES_SCHEMA = "block long, links binary, counts binary"
# Each block has two edge rows, one per direction, plus routing rows with the local indices of the units a peer links to.
_GRAPH_SCHEMA = f"{EDGES_SCHEMA}, side long, degrees binary, peer long, places binary"
_AFTER, _BEFORE = 0, 1
_MESSAGES_SCHEMA = "block long, sender long, classes binary, moves long"

# Units are moved in batches, each limited to a small fraction of a class.
_BATCH_UNITS, _BATCHES_PER_CLASS = 256, 8
_PARTS_PER_MERGE = 12
# A smaller gain may be a rounding error.
_MIN_GAIN = 1e-6
# Above this many candidate moves, it is cheaper to evaluate all classes for their units at once.
_SINGLE_MOVES = 512
# Starting a task costs about as much as a pass over one block.
_BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class BlockLayout:
    """Unit IDs are ``block * span + local_index``, ideally ordered by descending frequency within each block."""

    count: int
    span: int

    @property
    def units(self) -> int:
        return self.count * self.span

    def links(self, first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
        """Aggregate bigram counts into ``EDGES_SCHEMA`` rows, storing each bigram as an edge of both its units."""
        edge_keys = np.concatenate(
            [2 * first * self.units + second, (2 * second + 1) * self.units + first]
        )
        links, counts = np.unique(edge_keys, return_counts=True)
        offsets = np.searchsorted(
            links, 2 * self.span * self.units * np.arange(self.count + 1)
        )
        nonempty_blocks = np.flatnonzero(np.diff(offsets))
        segments = [
            slice(offsets[block], offsets[block + 1]) for block in nonempty_blocks
        ]
        deltas = pack_integers(
            np.diff(links[segment], prepend=0) for segment in segments
        )
        return pa.record_batch(
            {
                "block": nonempty_blocks,
                "links": deltas,
                "counts": pack_integers(counts[segment] for segment in segments),
            }
        )


def log_likelihood(transitions: np.ndarray) -> float:
    """Compute the class-dependent part of a class bigram model's training log-likelihood."""
    return (
        _x_log_x(transitions).sum()
        - _x_log_x(transitions.sum(0)).sum()
        - _x_log_x(transitions.sum(1)).sum()
    )


def run_exchange_clustering(
    links: DataFrame, blocks: BlockLayout, classes: int, sweeps: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a DataFrame mapping each ``unit`` to its ``class``, and the matrix of class transition counts.

    Class 0 is reserved for unit 0. Other units are initialized round-robin, and each sweep moves them to the
    class with the highest likelihood gain, until convergence. Blocks are updated in parallel, so transitions
    are recounted after each sweep. If the moves cancel out, updates are accepted from fewer blocks.
    """
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        blocks.count, max(parallelism, blocks.count // _BLOCKS_PER_TASK)
    )
    graph = links.repartition(blocks.count, "block").groupBy("block")
    graph = graph.applyInArrow(
        lambda rows: _build_block_graph(blocks, rows), _GRAPH_SCHEMA
    )
    graph = (
        graph.repartition(num_partitions, "block")
        .sortWithinPartitions("block")
        .persist(StorageLevel.DISK_ONLY)
    )

    def apply_per_block(
        subgraph: DataFrame,
        messages: DataFrame,
        func: Callable[[_Block], pa.Table],
        schema: str,
    ) -> DataFrame:
        cogrouped = subgraph.groupBy("block").cogroup(
            messages.repartition(num_partitions, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda rows, block_messages: func(_Block(rows, block_messages, classes)),
            schema,
        )

    def count_transitions(messages: DataFrame) -> np.ndarray:
        pairs = apply_per_block(
            graph.filter(F.col("side") == _AFTER),
            messages,
            _Block.count,
            "pair long, n long",
        )
        pairs = pairs.groupBy("pair").sum("n").coalesce(1).toArrow()
        return np.bincount(
            pairs[0].to_numpy(), pairs[1].to_numpy(), classes**2
        ).reshape(classes, classes)

    try:
        routes = graph.select("block", "peer", "places").dropna()
        current = materialize(
            routes.mapInArrow(
                partial(_assign_initial_classes, blocks, classes), _MESSAGES_SCHEMA
            )
        )
        transitions = count_transitions(current)
        for _ in range(sweeps):
            updated = apply_per_block(
                graph,
                current,
                partial(_Block.sweep, transitions=transitions),
                _MESSAGES_SCHEMA,
            )
            updated, most_active = materialize_with_metrics(
                updated, F.max(F.struct("moves", "sender"))
            )
            if not (most_active and most_active.moves):
                break
            # The last attempt accepts a single block, whose moves are guaranteed to improve the likelihood.
            for halvings in range(blocks.count.bit_length() + 1):
                is_accepted = (F.col("sender") - most_active.sender) % 2**halvings == 0
                candidate = (
                    updated.filter(is_accepted).union(current.filter(~is_accepted))
                    if halvings
                    else updated
                )
                candidate_transitions = count_transitions(candidate)
                if log_likelihood(candidate_transitions) > log_likelihood(transitions):
                    break
            current, transitions = candidate, candidate_transitions
    finally:
        graph.unpersist()
    local_messages = current.filter(F.col("block") == F.col("sender"))
    return (
        local_messages.mapInArrow(
            partial(_decode_unit_classes, blocks), "unit long, class long"
        ),
        transitions,
    )


def _build_block_graph(blocks: BlockLayout, rows: pa.Table) -> pa.Table:
    """Aggregate a block's edges and index its units and their neighbours in the order that messages list them."""
    block = rows["block"][0].as_py()
    links, counts = _aggregate_edges(rows, 2 * block * blocks.span * blocks.units)
    unit_sides, neighbours = _fast_divmod(links, blocks.units)
    local_units = block * blocks.span + np.arange(unit_sides[-1] // 2 + 1)
    known_units, codes = _factorize(np.concatenate([neighbours, local_units]))
    degrees = np.diff(np.searchsorted(unit_sides, np.arange(2 * len(local_units) + 1)))
    idx_by_side = [np.flatnonzero(unit_sides & 1 == side) for side in (_AFTER, _BEFORE)]
    adjacency = {
        "block": [block, block],
        "links": pack_integers(
            np.diff(codes[idx], prepend=0) & _bit_mask(len(known_units))
            for idx in idx_by_side
        ),
        "counts": pack_integers(counts[idx] for idx in idx_by_side),
        "side": [_AFTER, _BEFORE],
        "degrees": pack_integers(degrees.reshape(-1, 2).T),
    }
    owner_blocks, local_idx = _fast_divmod(known_units, blocks.span)
    last_idx = _last_indices(owner_blocks)
    local_idx = pack_integers(np.split(local_idx, last_idx[:-1] + 1))
    routes = {
        "block": owner_blocks[last_idx],
        "peer": np.full(len(last_idx), block),
        "places": local_idx,
    }
    return pa.concat_tables(
        [pa.table(adjacency), pa.table(routes)], promote_options="default"
    )


def _aggregate_edges(rows: pa.Table, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct edge keys minus ``base``, with counts. Merge recursively to limit duplicates in memory."""
    if len(rows) == 1:
        return unpacked(rows["links"][0]).cumsum() - base, unpacked(rows["counts"][0])
    chunk_size = ceil(len(rows) / _PARTS_PER_MERGE)
    partial_aggregates = (
        _aggregate_edges(rows[i : i + chunk_size], base)
        for i in range(0, len(rows), chunk_size)
    )
    links, counts = _sort_pairs(*map(np.concatenate, zip(*partial_aggregates)))
    last_idx = _last_indices(links)
    return links[last_idx], np.diff(np.cumsum(counts, out=counts)[last_idx], prepend=0)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    if values.max() >= 4 * len(values):
        return np.unique(values, return_inverse=True)
    present = np.zeros(values.max() + 1, bool)
    present[values] = True
    return np.flatnonzero(present), (present.cumsum() - 1)[values]


def _sort_pairs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integer pairs by key. Pairs that fit in one int64 are packed first, which is much faster."""
    value_bits = int(values.max()).bit_length()
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    pairs = keys << value_bits
    pairs |= values
    pairs.sort()
    return pairs >> value_bits, np.bitwise_and(pairs, 2**value_bits - 1, out=pairs)


def _bit_mask(size: int) -> int:
    """Return a bit mask covering integers below ``size``. Deltas between them wrap around within this mask."""
    return 2 ** size.bit_length() - 1


def _last_indices(sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of the last occurrence of each distinct value."""
    return np.flatnonzero(np.append(sorted_values[1:] != sorted_values[:-1], True))


def _fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Equivalent to ``np.divmod``, but uses the fast path that ``//`` has for a scalar divisor."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


def _assign_initial_classes(
    blocks: BlockLayout, classes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for routes in batches:
        owner_blocks = routes["block"].to_numpy()
        ranks = (
            unpacked(local_idx) * blocks.count + block
            for block, local_idx in zip(owner_blocks, routes["places"])
        )
        assignments = (
            np.where(rank > 0, 1 + (rank - 1) % (classes - 1), 0) for rank in ranks
        )
        yield from _build_messages(routes, assignments, 0).to_batches()


def _build_messages(
    routes: pa.Table | pa.RecordBatch, classes: Iterable[np.ndarray], moves: int
) -> pa.Table:
    endpoints = {"block": routes["peer"], "sender": routes["block"]}
    return pa.table(
        {
            **endpoints,
            "classes": pack_integers(classes),
            "moves": np.full(len(routes), moves),
        }
    )


def _decode_unit_classes(
    blocks: BlockLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, classes in zip(
            batch["block"].to_numpy(), map(unpacked, batch["classes"])
        ):
            yield pa.record_batch(
                {
                    "unit": block * blocks.span + np.arange(len(classes)),
                    "class": classes,
                }
            )


class _Adjacency:
    """A block's CSR adjacency lists for one direction, with neighbours stored as indices into the ``known`` units."""

    def __init__(self, row: pa.Table, known: int):
        self.degrees = unpacked(row["degrees"][0])
        self.counts = _unpack_downcast(row["counts"][0])
        self.edges = lengths_to_offsets(self.degrees)
        self.neighbours = _unpack_downcast(row["links"][0], _bit_mask(known))
        np.cumsum(self.neighbours, dtype=self.neighbours.dtype, out=self.neighbours)
        self.neighbours &= _bit_mask(known)

    def totals(self) -> np.ndarray:
        sums = np.zeros(len(self.degrees), np.int64)
        has_edges = self.degrees > 0
        sums[has_edges] = np.add.reduceat(
            self.counts, self.edges[:-1][has_edges], dtype=np.int64
        )
        return sums

    def by_class(
        self, start: int, end: int, assignments: np.ndarray, classes: int
    ) -> np.ndarray:
        """Sum bigram counts by neighbour class for each unit in ``[start, end)``."""
        segment = slice(self.edges[start], self.edges[end])
        size = (end - start) * classes
        flat_idx = np.repeat(np.arange(0, size, classes), self.degrees[start:end])
        flat_idx += assignments.take(self.neighbours[segment])
        return (
            np.bincount(flat_idx, self.counts[segment], size)
            .reshape(-1, classes)
            .astype(float, copy=False)
        )

    def among(self, start: int, end: int, offset: int) -> np.ndarray:
        """Return the matrix of bigram counts between the units in ``[start, end)``."""
        segment = slice(self.edges[start], self.edges[end])
        size = end - start
        neighbours = self.neighbours[segment]
        internal_edges = segment.start + np.flatnonzero(
            (neighbours >= offset + start) & (neighbours < offset + end)
        )
        units = np.searchsorted(self.edges[start:end], internal_edges, "right") - 1
        counts = np.zeros((size, size), self.counts.dtype)
        counts[
            units, self.neighbours[internal_edges].astype(np.int64) - (offset + start)
        ] = self.counts[internal_edges]
        return counts


class _Block:
    """Task-local state of a block. ``sides`` holds the adjacency lists for each direction present in the rows.

    ``assigned`` holds the classes of all local and neighbouring units. Local units start at ``offset``.
    """

    def __init__(self, rows: pa.Table, messages: pa.Table, classes: int):
        self.number = rows["block"][0].as_py()
        self.classes = classes
        self.routes = rows.select(["block", "peer", "places"]).drop_null()
        messages = messages.sort_by("sender")
        classes_by_sender = [
            _unpack_downcast(payload, classes) for payload in messages["classes"]
        ]
        self_idx = messages["sender"].to_pylist().index(self.number)
        self.assigned = np.concatenate(classes_by_sender)
        self.offset = sum(map(len, classes_by_sender[:self_idx]))
        self.own = self.assigned[
            self.offset : self.offset + len(classes_by_sender[self_idx])
        ]
        sides = enumerate(rows["side"].to_pylist())
        self.sides = {
            side: _Adjacency(rows[i : i + 1], len(self.assigned))
            for i, side in sides
            if side is not None
        }

    def count(self) -> pa.Table:
        """Count the class bigrams whose first unit belongs to this block."""
        counts = np.zeros(self.classes**2)
        one_hot = np.eye(self.classes)
        for start, end in pairwise(
            [*range(0, len(self.own), _BATCH_UNITS), len(self.own)]
        ):
            after = self.sides[_AFTER].by_class(start, end, self.assigned, self.classes)
            counts += (one_hot[self.own[start:end]].T @ after).ravel()
        return pa.table(
            {"pair": np.flatnonzero(counts), "n": counts[counts > 0].astype(np.int64)}
        )

    def sweep(self, transitions: np.ndarray) -> pa.Table:
        """Move each unit to its best class, holding other blocks fixed, and return update messages for peers."""
        old = self.own.copy()
        transitions = transitions.copy()
        first_movable = int(self.number == 0)
        cumulative_freq = lengths_to_offsets(
            sum(side.totals() for side in self.sides.values())
        )[first_movable:-1] / (2 * transitions.sum())
        batch_ids = (
            cumulative_freq * self.classes * _BATCHES_PER_CLASS
            + np.arange(len(cumulative_freq)) / _BATCH_UNITS
        ).astype(int)
        for start, end in pairwise(
            [
                *(
                    first_movable + np.flatnonzero(np.diff(batch_ids, prepend=-1))
                ).tolist(),
                len(old),
            ]
        ):
            self._move(start, end, transitions)
        classes_by_peer = (
            self.own.take(_unpack_downcast(local_idx))
            for local_idx in self.routes["places"]
        )
        return _build_messages(
            self.routes, classes_by_peer, np.count_nonzero(self.own != old)
        )

    def _move(self, start: int, end: int, transitions: np.ndarray) -> None:
        """Move a batch of units and update ``transitions`` in place, or recurse on each half if there is no gain."""
        size = end - start
        old = self.own[start:end].astype(np.int64)
        after = self.sides[_AFTER].by_class(start, end, self.assigned, self.classes)
        before = self.sides[_BEFORE].by_class(start, end, self.assigned, self.classes)
        internal_counts = self.sides[_AFTER].among(start, end, self.offset)
        one_hot = np.eye(self.classes)
        self_loops = internal_counts.diagonal()[:, None].astype(float)
        loops_by_class = one_hot[old] * self_loops
        best = _choose_best_classes(
            transitions,
            old,
            after - loops_by_class,
            before - loops_by_class,
            self_loops,
        )
        moved_idx = np.flatnonzero(best != old)
        if not len(moved_idx):
            return
        membership_delta = one_hot[best[moved_idx]] - one_hot[old[moved_idx]]
        # Update bigrams by their second unit, then by their first, using the new classes of any moved successors.
        successor_counts = (
            after[moved_idx]
            + internal_counts[moved_idx][:, moved_idx].astype(float) @ membership_delta
        )
        new_transitions = (
            transitions
            + before[moved_idx].T @ membership_delta
            + membership_delta.T @ successor_counts
        )
        if (
            len(moved_idx) == 1
            or log_likelihood(new_transitions) > log_likelihood(transitions) + _MIN_GAIN
        ):
            transitions[:], self.own[start + moved_idx] = (
                new_transitions,
                best[moved_idx],
            )
        else:
            self._move(start, start + size // 2, transitions)
            self._move(start + size // 2, end, transitions)


def _choose_best_classes(
    transitions: np.ndarray,
    old: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return each unit's best class according to ``_gains``, or its ``old`` class if no other is better.

    Bounds resolve most units, and exact gains for the few remaining candidate moves resolve all but ties.
    """
    is_candidate = _find_candidate_classes(transitions, old, after, before, self_loops)
    units, new = np.nonzero(is_candidate & (is_candidate.sum(1, keepdims=True) > 1))
    if 0 < len(units) <= _SINGLE_MOVES:
        gains = _compute_move_gains(
            transitions, old[units], new, after[units], before[units], self_loops[units]
        )
        max_gains = np.zeros(len(old))
        np.maximum.at(max_gains, units, gains)
        is_candidate[units, new] = gains >= max_gains[units] - 2 * _MIN_GAIN
    best = is_candidate.argmax(1)
    unresolved = np.flatnonzero(is_candidate.sum(1) != 1)
    if len(unresolved):
        gains = _gains(
            transitions,
            old[unresolved],
            after[unresolved],
            before[unresolved],
            self_loops[unresolved],
        )
        improves = (
            gains[:, 1:].max(1)
            > gains[np.arange(len(unresolved)), old[unresolved]] + _MIN_GAIN
        )
        best[unresolved] = np.where(
            improves, 1 + gains[:, 1:].argmax(1), old[unresolved]
        )
    return best


def _find_candidate_classes(
    transitions: np.ndarray,
    old: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return a mask of the classes that could be optimal for each unit.

    A linear approximation of the likelihood estimates all gains with matrix products, and curvature bounds the error.
    When a count x changes by d, x log x exceeds its tangent by at most d * d / x or, if x grows, d * log(1 + d / 2x).
    """
    unit_idx = np.arange(len(old))
    row_sums = transitions.sum(1)
    col_sums = transitions.sum(0)
    gradient = (
        _x_log_x_derivative(transitions)
        - _x_log_x_derivative(row_sums)[:, None]
        - _x_log_x_derivative(col_sums)
    )
    linear_gains = (
        after @ gradient.T + before @ gradient + self_loops * gradient.diagonal()
    )
    linear_gains -= linear_gains[unit_idx, old][:, None]
    linear_gains[:, 0] = -np.inf
    best = linear_gains.argmax(1)
    outgoing = after.sum(1) + self_loops[:, 0]
    incoming = before.sum(1) + self_loops[:, 0]
    lower_bound = linear_gains[unit_idx, best]
    for totals, counts in (
        (np.maximum(row_sums, 1), outgoing),
        (np.maximum(col_sums, 1), incoming),
    ):
        lower_bound -= counts**2 * (0.5 / totals[best] + 1 / totals[old])
    curvature = 1 / np.maximum(transitions, 0.5)
    error_bound = (after + before + self_loops) ** 2 * curvature.diagonal()
    np.fill_diagonal(curvature, 0)
    error_bound += after**2 @ curvature.T + before**2 @ curvature
    # By Jensen's inequality, a single logarithm bounds the log terms of all increasing counts.
    added = np.maximum(outgoing + incoming, 1)[:, None]
    upper_bound = (
        linear_gains
        + added * np.log(1 + error_bound * (0.5 / added))
        + error_bound[unit_idx, old][:, None]
    )
    upper_bound[unit_idx, old] = 0
    return upper_bound >= np.maximum(lower_bound, 0)[:, None] - 2 * _MIN_GAIN


def _x_log_x_derivative(counts: np.ndarray) -> np.ndarray:
    """Return the derivative of x log x, using 0 at 0 so ``_find_candidate_classes`` bounds hold for integer counts."""
    return np.log(np.maximum(counts, 1.0)) + (counts > 0)


def _compute_move_gains(
    transitions: np.ndarray,
    old: np.ndarray,
    new: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the likelihood gain of each move in isolation, from the two rows and two columns it changes."""
    gains, is_move = np.zeros(len(old)), old != new
    old, new, after, before, self_loops = (
        values[is_move] for values in (old, new, after, before, self_loops)
    )
    move_idx = np.arange(len(old))
    one_hot = np.eye(len(transitions))
    terms = _x_log_x(transitions)
    membership_delta = one_hot[new] - one_hot[old]
    class_ids = np.stack([new, old])
    signs = np.array([1, -1])[:, None, None]
    rows = (
        transitions[class_ids]
        + signs * (after + self_loops * one_hot[class_ids])
        + before[move_idx, class_ids][..., None] * membership_delta
    )
    columns = transitions.T[class_ids] + signs * (before * (membership_delta == 0))
    term_deltas = (
        _x_log_x(rows) - terms[class_ids] + (_x_log_x(columns) - terms.T[class_ids])
    ).sum(2)
    for totals, counts in (
        (transitions.sum(1)[class_ids], after),
        (transitions.sum(0)[class_ids], before),
    ):
        term_deltas -= _x_log_x(
            totals + signs[:, 0] * (counts.sum(1) + self_loops[:, 0])
        ) - _x_log_x(totals)
    gains[is_move] = term_deltas.sum(0)
    return gains


def _gains(
    transitions: np.ndarray,
    old: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the likelihood gain of adding each unit alone to each class, after removing it from its ``old`` class.

    ``after`` and ``before`` count the unit's successors and predecessors by class, excluding ``self_loops``.
    """
    old_idx = (np.arange(len(old)), old)
    diagonal = transitions.diagonal()
    terms = _x_log_x(transitions)
    gains = _compute_class_total_gains(diagonal, old, after + before + self_loops)
    # Logarithms dominate the cost, so compute them once for the matrix and for the counts left after removing a unit.
    row_residual = _x_log_x(transitions[old] - after)
    col_residual = _x_log_x(transitions.T[old] - before)
    for (
        matrix,
        matrix_terms,
        forward,
        backward,
        forward_residual,
        backward_residual,
    ) in (
        (transitions, terms, after, before, row_residual, col_residual),
        (transitions.T, terms.T, before, after, col_residual, row_residual),
    ):
        columns = matrix.T.copy()
        col_terms = matrix_terms.T.copy()
        row_gains = _compute_row_gains(columns, col_terms, forward)
        new_counts = columns[old] + forward[old_idx][:, None]
        row_gains += (_x_log_x(new_counts - backward) - backward_residual) - (
            _x_log_x(new_counts) - col_terms[old]
        )
        reinsertion_gains = matrix_terms[old] - forward_residual
        reinsertion_gains[old_idx] = 0
        row_gains[old_idx] = reinsertion_gains.sum(1)
        gains += row_gains - _compute_class_total_gains(
            matrix.sum(1), old, forward.sum(1, keepdims=True) + self_loops
        )
    return gains


def _compute_row_gains(
    columns: np.ndarray, terms: np.ndarray, added: np.ndarray
) -> np.ndarray:
    """Compute the gain in each matrix row's off-diagonal ``terms`` when a unit's counts are ``added`` to that row."""
    num_classes = len(columns)
    nonzero_idx = np.flatnonzero(added > 0)
    units, class_ids = _fast_divmod(nonzero_idx, num_classes)
    # Deduplicate (count, class) pairs: most counts are small, so many units share the same pair.
    encoded = pa.array(
        added.ravel()[nonzero_idx].astype(np.int64) * num_classes + class_ids
    ).dictionary_encode()
    (counts, col_idx), pair_idx = (
        _fast_divmod(encoded.dictionary.to_numpy(), num_classes),
        encoded.indices.to_numpy(),
    )
    new_counts = columns[col_idx]
    new_counts += counts.astype(float)[:, None]
    pair_gains = np.log(new_counts)
    pair_gains *= new_counts
    pair_gains -= terms[col_idx]
    pair_gains[np.arange(len(col_idx)), col_idx] = 0
    indicator = np.zeros((len(added), len(col_idx)))
    indicator[units, pair_idx] = 1
    return indicator @ pair_gains


def _compute_class_total_gains(
    totals: np.ndarray, old: np.ndarray, added: np.ndarray
) -> np.ndarray:
    """Compute each class total's x log x gain from a unit's ``added`` counts, already included in its ``old`` class."""
    old_idx = (np.arange(len(old)), old)
    terms = _x_log_x(totals)
    gains = _x_log_x(totals + added) - terms
    gains[old_idx] = terms[old] - _x_log_x(
        totals[old] - np.broadcast_to(added, gains.shape)[old_idx]
    )
    return gains


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    terms = np.maximum(counts, 1.0)
    np.log(terms, out=terms)
    terms *= counts
    return terms


def pack_integers(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Serialize each non-negative integer array as a byte-width header plus zstd-compressed byte planes, low to high."""
    compressor = zstandard.ZstdCompressor(1)

    def pack(values: np.ndarray) -> bytes:
        width = int(values.max(initial=0)).bit_length() // 8 + 1
        planes = (
            np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T[:width]
        )
        return bytes([width]) + compressor.compress(
            b"".join(plane.copy() for plane in planes)
        )

    return pa.array([pack(values) for values in arrays], pa.binary())


def unpacked(binary: pa.Scalar) -> np.ndarray:
    return _unpack_downcast(binary).astype(np.int64, copy=False)


def _unpack_downcast(binary: pa.Scalar, max_value: int = 0) -> np.ndarray:
    """Unpack integers into the smallest dtype that fits both them and ``max_value``."""
    data = memoryview(binary.as_buffer())
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    width = max(len(planes), ceil(max_value.bit_length() / 8))
    values = planes[-1].astype(
        np.min_scalar_type(256**width - 1) if width <= 4 else np.int64
    )
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values
