"""Match strings within an edit distance of one, without pairwise comparison.

An edit inserts, deletes or replaces a code point. Each string is expanded into all its patterns
with a single wildcard, where the wildcard stands for either one code point or none. Two strings
are within one edit exactly when they share a pattern, so the cost is linear in the number of
strings, however many are similar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A pattern stores only the block containing its wildcard. The rest of a longer string is hashed, once per block.
BLOCK_SIZE = 256


def find_min_within_one_edit(
    df: DataFrame, text_col: str, id_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each string's id and, as ``least``, the minimum id among strings within one edit of it.

    Strings and ids must be unique. This bounds the strings per pattern by the number of possible code points.
    """
    width, start, position, block_text = (
        F.col(name) for name in ("_width", "_start", "_place", "_inside")
    )
    surrounding_text = F.concat(
        F.left(text_col, start), F.substr(text_col, start + block_size + width)
    )
    blocks = (
        df.withColumn("_width", F.explode(F.lit([0, 1])))
        .withColumn(
            "_start",
            F.explode(F.sequence(F.lit(0), F.length(text_col), F.lit(block_size))),
        )
        .withColumns(
            {
                "_outside": F.sha2(surrounding_text, 256),
                "_inside": F.substr(text_col, start + 1, block_size - 1 + width),
            }
        )
    )
    patterns = (
        blocks.withColumn(
            "_place", F.explode(F.sequence(F.lit(0), F.length(block_text)))
        )
        .filter(position + width <= F.length(block_text))
        .withColumn(
            "_rest",
            F.concat(
                F.left(block_text, position), F.substr(block_text, position + width + 1)
            ),
        )
    )
    pattern_window = Window.partitionBy("_rest", "_place", "_start", "_outside")
    candidates = patterns.select(
        id_col, F.min(id_col).over(pattern_window).alias("least")
    )
    return candidates.groupBy(id_col).agg(F.min("least").alias("least"))
