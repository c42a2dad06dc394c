"""Array expressions that scale almost linearly, even for texts with many matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it inside each lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers in log n doubling steps (Hillis and Steele 1986)."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(initial))) - 1),
            initial,
            apply_step,
        )

    return let(values, scan)


def blocks(text: Column) -> Column:
    """Split text into fixed-size blocks for ``between``, since Spark needs a linear scan to index into a string."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0)


def between(text_blocks: Column, start: Column, end: Column) -> Column:
    """Return the substring from the zero-based ``start`` (inclusive) to ``end`` (exclusive)."""
    first_block, last_block = (
        (offset / BLOCK_CHARS).cast("int") for offset in (start, end)
    )
    joined_blocks = F.array_join(
        F.slice(text_blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return joined_blocks.substr(start % BLOCK_CHARS + 1, end - start)
