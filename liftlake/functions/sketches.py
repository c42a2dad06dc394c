"""Fixed-size, mergeable sketches for approximate counts without retaining every value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: 8 kB per sketch and a standard error of 0.8 percent.
SKETCH_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )
