"""Pack short string columns into a single value to reduce shuffle size.

Each string in a shuffled row has its own offset, length and padding, which take more space than a
short value and compress poorly. Concatenating the strings incurs this overhead only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.functions.keys import any_of

PACKED_COLUMNS = _JOINED, _LISTED = "_joined", "_listed"

_SEPARATOR, _NULL = "\x1f", "\x1e"


def pack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace string columns with ``PACKED_COLUMNS``. Packed values are equal if and only if all inputs are.

    Falls back to an array if a value contains the separator, equals the null sentinel or is invalid
    UTF-8, since the concatenated string could not be split back losslessly.
    """
    null_filled = {name: F.coalesce(name, F.lit(_NULL)) for name in columns}
    concatenated = F.concat_ws(_SEPARATOR, *null_filled.values())
    has_collision = any_of(
        value.contains(_SEPARATOR) | F.col(name).eqNullSafe(_NULL)
        for name, value in null_filled.items()
    )
    needs_array = has_collision | ~F.is_valid_utf8(concatenated)
    return df.withColumns(
        {
            _JOINED: F.when(~needs_array, concatenated),
            _LISTED: F.when(needs_array, F.array(*columns)),
        }
    ).drop(*columns)


def unpack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the columns packed by ``pack_columns``, byte for byte."""
    split_df = df.withColumn(_LISTED, F.coalesce(_LISTED, F.split(_JOINED, _SEPARATOR)))
    values = {name: F.col(_LISTED)[index] for index, name in enumerate(columns)}
    restored = {
        name: F.when(F.isnull(_JOINED) | (value != _NULL), value)
        for name, value in values.items()
    }
    return split_df.withColumns(restored).drop(*PACKED_COLUMNS)
