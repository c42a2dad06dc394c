"""Bitmaps of small integers, used to track which loads contain a row.

Each integer maps to a page and to one bit of that page's word. Unlike a collected list or a
distinct count, a word has a fixed size and is merged by a plain hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two bits fewer than a bigint, so that both word and word + 1 stay positive.
PAGE_SIZE = 62


def page_index(value: Column) -> Column:
    """Return the bitmap ``page`` of a value, for use as a grouping key."""
    return F.floor(value / PAGE_SIZE).alias("page")


def bitmap_word_agg(value: Column) -> Column:
    """Aggregate a group's values into a bitmap ``word``."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), value % PAGE_SIZE)
    ).alias("word")


def is_bit_set(word: Column, value: Column) -> Column:
    """Return whether the value's bit is set in its page's word. False for a null word."""
    return F.getbit(word, (value % PAGE_SIZE).cast("int")).eqNullSafe(1)


def find_consecutive_ranges(df: DataFrame) -> DataFrame:
    """Decode ``page`` and ``word`` into one row per range of consecutive values, from ``first`` to ``last``."""
    word, bit = F.col("word"), F.col("_bit")
    range_starts = word.bitwiseAND(F.bitwise_not(F.shiftleft(word, 1)))
    min_start = _count_trailing_ones(F.bitwise_not(word))
    max_start = F.length(F.bin(range_starts)) - 1
    first = (F.col("page") * PAGE_SIZE + bit).cast("int")
    return (
        df.withColumn(
            "_bit", F.explode(F.when(word != 0, F.sequence(min_start, max_start)))
        )
        .filter(F.getbit(range_starts, bit) == 1)
        .withColumns(
            {
                "first": first,
                "last": first
                + _count_trailing_ones(F.call_function("shiftright", word, bit))
                - 1,
            }
        )
        .drop("page", "word", "_bit")
    )


def _count_trailing_ones(word: Column) -> Column:
    """Count the trailing one bits. Adding one flips exactly those bits and the next."""
    return F.bit_count(word.bitwiseXOR(word + 1)) - 1
