"""Two-pass global prefix sums that avoid moving the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlake.llm.columns import unique_column_name
from liftlake.sources.scratch import materialize_with_metrics

# monotonically_increasing_id stores the row index in this many low bits and the partition id above them.
_ROW_INDEX_BITS = 33


def with_offsets(
    df: DataFrame, size_column: str, offset_column: str, order: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Add ``offset_column``, the sum of ``size_column`` over all preceding rows, and also return the grand total.

    Rows are sorted by ``order`` if given, and otherwise keep their current order. The first pass
    materializes them with their partition id and row index, so both stay stable even if executors are lost.
    The second adds the totals of the preceding partitions to a running sum within each partition.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    row_id_column, partition_column, base_column = (
        unique_column_name(df, name) for name in ("place", "part", "base")
    )
    indexed = df.withColumn(row_id_column, F.monotonically_increasing_id())
    materialized, total = materialize_with_metrics(
        indexed.withColumn(
            partition_column, F.shiftright(row_id_column, _ROW_INDEX_BITS)
        ),
        F.sum(size_column),
    )
    local_offset = F.sum(size_column).over(
        Window.partitionBy(partition_column).orderBy(row_id_column)
    ) - F.col(size_column)
    with_base_offsets = with_partition_offsets(
        materialized, partition_column, size_column, base_column
    )
    return (
        with_base_offsets.withColumn(
            offset_column, F.col(base_column) + local_offset
        ).drop(row_id_column, partition_column, base_column),
        total or 0,
    )


def with_partition_offsets(
    materialized: DataFrame, partition_column: str, size_column: str, offset_column: str
) -> DataFrame:
    """Add ``offset_column``, the sum of ``size_column`` over all preceding partitions.

    ``partition_column`` identifies the task that wrote each row. The running sum is computed over one
    row per partition and broadcast, so the materialized rows are not shuffled.
    """
    totals = materialized.groupBy(partition_column).agg(
        F.sum(size_column).alias(size_column)
    )
    offsets = totals.select(
        partition_column,
        (
            F.sum(size_column).over(Window.orderBy(partition_column))
            - F.col(size_column)
        ).alias(offset_column),
    )
    return materialized.join(F.broadcast(offsets), partition_column)
