"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlake.llm.words import SLICE_BYTES, iter_text_slices

NUM_FOLDS = 5


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def to_valid_utf8(column: str) -> Column:
    """Apply ``text_or_empty`` and replace invalid UTF-8 bytes with U+FFFD so Python can decode the text."""
    return F.make_valid_utf8(text_or_empty(column))


def text_hash(column: str) -> Column:
    """Return a 16-byte content hash. Unlike an ID, it is never null and is effectively unique per distinct text."""
    return F.unhex(F.substring(F.sha2(text_or_empty(column), 256), 1, 32))


def assign_fold(column: str) -> Column:
    """Assign each row a fold using the CRC-32 of its ID cast to string. Null IDs go to fold 0."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % NUM_FOLDS


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten the struct's fields into top-level columns, replacing any columns with the same names."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    return df.withColumns(
        {
            name: F.col(temp_column)[name]
            for name in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to Arrow batches of ``columns``. All other columns stay in the JVM.

    The UDF is marked non-deterministic only so that Spark evaluates it once, however often the plan references it.
    """

    def apply(*batches: pa.Array) -> pa.Array:
        return func(*batches)

    return F.arrow_udf(apply, return_type).asNondeterministic()(*columns)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column in slices of about ``slice_bytes``, without splitting individual texts."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, slice_bytes)]
        )

    return apply_arrow_udf(apply_to_slices, return_type, to_valid_utf8(column))
