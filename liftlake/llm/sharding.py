"""Shard a table along a Hilbert curve, so that filters on any of the clustering columns can skip most files."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from liftlake.llm.columns import unique_column_name
from liftlake.llm.offsets import with_offsets
from liftlake.operators.joins import Lookup
from liftlake.session import run_concurrently, get_parallelism

# Number of bits of the id hash used to order rows within a cell and to split skewed cells.
_DRAW_BITS = 24
_RUNS_PER_BLOCK = 4


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int = 16,
    bits: int = 6,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` to each row. Shard row counts differ by at most one.

    Each dimension, of any orderable type, is quantised into ``2**bits`` bins with roughly equal row
    counts. Rows are ranked by the Hilbert index of their cell, then by a hash of the id, and split
    into ``shards`` contiguous ranges. The result does not depend on the input partitioning.

    The row offset of each curve segment is computed from the dimensions and ids alone, with skewed
    cells split by salting. A single shuffle then moves the full rows into balanced partitions in curve order.

    Nulls sort first in every dimension, and duplicate rows get consecutive positions. Existing columns with these
    three names are overwritten and the rest are preserved. With fewer rows than shards, some shards are empty.
    """
    if shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "there must be a shard, and between 1 and 63 bits in all dimensions together"
        )
    spark = rows.sparkSession
    dimension_bins = run_concurrently(
        spark, *[partial(_steps, rows, name, 2**bits) for name in dimensions]
    )
    cell = [
        _quantise(F.col(name), bins) for name, bins in zip(dimensions, dimension_bins)
    ]
    curve_col, hash_col, salt_col, offset_col, partition_col = (
        unique_column_name(rows, name)
        for name in ("curve", "draw", "run", "first", "block")
    )
    indexed_df = rows.withColumn(curve_col, F.zeroifnull(hilbert_index(cell, bits)))
    indexed_df = indexed_df.withColumn(
        hash_col, F.shiftrightunsigned(F.xxhash64(id_column), 64 - _DRAW_BITS)
    )

    total_rows = max(rows.count(), 1)
    num_partitions = get_parallelism(spark)
    rows_per_partition = math.ceil(total_rows / num_partitions)
    splits_df = indexed_df.groupBy(curve_col).agg(
        F.ceil(F.count("*") * _RUNS_PER_BLOCK / rows_per_partition).alias(salt_col)
    )
    indexed_df = Lookup.of(splits_df.filter(F.col(salt_col) > 1), [curve_col]).join(
        indexed_df, "left"
    )
    indexed_df = indexed_df.withColumn(
        salt_col, F.shiftright(F.col(hash_col) * F.zeroifnull(salt_col), _DRAW_BITS)
    )
    counts_df = indexed_df.groupBy(curve_col, salt_col).count()
    offsets_df = with_offsets(
        counts_df, "count", offset_col, order=[curve_col, salt_col]
    )[0].drop("count")
    indexed_df = (
        Lookup.of(offsets_df, [curve_col, salt_col])
        .join(indexed_df)
        .withColumn(
            partition_col, _div(F.col(offset_col), rows_per_partition).cast("int")
        )
    )

    atomic_columns = [
        f"`{field.name.replace('`', '``')}`"
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    ]
    window = Window.partitionBy(partition_col).orderBy(
        curve_col, hash_col, F.xxhash64(*atomic_columns)
    )
    rank = F.first(offset_col).over(window) + F.row_number().over(window) - 1
    ranked_df = indexed_df.repartitionById(num_partitions, partition_col).withColumn(
        offset_col, rank
    )
    shard = _div(F.col(offset_col) * shards, total_rows)
    slot = F.col(offset_col) - _div(shard * total_rows + shards - 1, shards)
    output_columns = {
        "curve_index": F.col(curve_col),
        "shard": shard.cast("int"),
        "slot": slot,
    }
    return ranked_df.withColumns(output_columns).drop(
        curve_col, hash_col, salt_col, offset_col, partition_col
    )


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write Parquet to a new ``folder``, partitioned by shard with each file sorted by slot, and read it back."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and the min and max of each dimension, which readers use for pruning."""
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def hilbert_index(cell: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert curve index of a cell whose coordinates have ``bits`` bits each.

    See Skilling, "Programming the Hilbert curve" (2004): undo the reflections and swaps of each
    level, then decode the axes' interleaved bits as a Gray code. Both phases use ``F.aggregate``, because
    a chain of projections would grow exponentially when Spark pushes a filter down through it.
    """

    def get_bit_and_axis(step: Column) -> tuple[Column, Column]:
        level = bits - 1 - (step / len(cell)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), level), step % len(
            cell
        )

    def reflect_or_swap(axes: Column, step: Column) -> Column:
        bit, axis = get_bit_and_axis(step)
        should_reflect = axes[axis].bitwiseAND(bit) != 0
        swap_mask = axes[0].bitwiseXOR(axes[axis]).bitwiseAND(bit - 1)
        other_masks = [
            F.when((axis == i) & ~should_reflect, swap_mask).otherwise(0)
            for i in range(1, len(cell))
        ]
        xor_masks = [F.when(should_reflect, bit - 1).otherwise(swap_mask), *other_masks]
        return F.array(*[axes[i].bitwiseXOR(mask) for i, mask in enumerate(xor_masks)])

    def decode_gray_code(axes: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            bit, axis = get_bit_and_axis(step)
            return 2 * index + (axes[axis].bitwiseAND(bit) != 0).cast(
                "long"
            ).bitwiseXOR(index % 2)

        return F.aggregate(steps, F.lit(0).cast("long"), append_bit)

    steps = F.sequence(F.lit(0), F.lit(bits * len(cell) - 1))
    return F.aggregate(
        steps, F.array(*cell).cast("array<long>"), reflect_or_swap, decode_gray_code
    )


def _steps(rows: DataFrame, dimension: str, count: int) -> list[tuple[int, Any]]:
    """Return the index and minimum value of each non-empty bin. Each value is binned by the rank of its middle row."""
    value_counts_df = (
        rows.select(F.col(dimension).alias("value")).groupBy("value").count()
    )
    ranked_df, total_rows = with_offsets(
        value_counts_df, "count", "before", order=["value"]
    )
    bin_index = _div(
        (2 * F.col("before") + F.col("count")) * count, 2 * max(total_rows, 1)
    ).alias("step")
    return sorted(
        map(
            tuple,
            ranked_df.filter("value IS NOT NULL")
            .groupBy(bin_index)
            .agg(F.min("value"))
            .collect(),
        )
    )


def _quantise(value: Column, bins: Sequence[tuple[int, Any]]) -> Column:
    """Find the value's bin index by binary search. Null maps to bin 0."""

    def search(bins: Sequence[tuple[int, Any]]) -> Column:
        if len(bins) == 1:
            return F.lit(bins[0][0])
        middle = len(bins) // 2
        return F.when(value >= F.lit(bins[middle][1]), search(bins[middle:])).otherwise(
            search(bins[:middle])
        )

    return search([(0, None), *bins])


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
