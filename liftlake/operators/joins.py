"""Skew-tolerant and null-safe joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from liftlake.functions.keys import all_of
from liftlake.sources.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.liftlake.lookup.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
SALT_BUCKETS = 32

# Upper bound on the memory overhead per row and per value, excluding string data.
_ROW_BYTES = _VALUE_BYTES = 24


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a size estimate, for joining to data with skewed keys.

    Up to ``BROADCAST_BYTES_SETTING`` the table is broadcast, which avoids a shuffle. Above that,
    both sides are shuffled and adaptive query execution (AQE) splits the skewed partitions. It does
    so only if neither side is already partitioned by the join key, as the result of a ``groupBy``
    is, which is why the table must be materialized. Without AQE the join is salted.
    """

    table: DataFrame
    key: Sequence[str]
    size_bytes: int
    null_safe: bool = False

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], null_safe: bool = False) -> Lookup:
        """Materialize ``df`` to scratch storage, estimating its size in the same pass."""
        table, size_bytes = materialize_with_metrics(df, F.sum(estimate_row_bytes(df)))
        return cls(table, key, size_bytes or 0, null_safe)

    @classmethod
    def stored(cls, table: DataFrame, key: Sequence[str]) -> Lookup:
        """Create a lookup from an already materialized table, estimating its size."""
        return cls(
            table, key, table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0
        )

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    @property
    def is_broadcast(self) -> bool:
        threshold = self.table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.size_bytes <= int(threshold)

    def by(self, key: Sequence[str], *value_cols: str) -> Lookup:
        """Project the lookup to a new join key and ``value_cols``. The size estimate remains an upper bound."""
        return replace(self, table=self.table.select(*key, *value_cols), key=key)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` on the left to the lookup table on the right."""
        conf = self.table.sparkSession.conf
        key = list(self.key)
        join = join_null_safe if self.null_safe else DataFrame.join
        if self.is_broadcast:
            return join(df, F.broadcast(self.table), key, how)
        if not df.isStreaming and conf.get("spark.sql.adaptive.enabled") == "true":
            return join(df, self.table.hint("merge"), key, how)
        salted = df.withColumn("_salt", F.spark_partition_id() % SALT_BUCKETS)
        replicated = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
        )
        return join(salted, replicated.hint("merge"), [*key, "_salt"], how).drop(
            "_salt"
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the lookup table (semi join)."""
        return self.join(df, "left_semi")

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup table (anti join)."""
        return self.join(df, "left_anti")


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper bound on each row's in-memory size when broadcast."""

    def estimate_bytes(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            return sum(
                (
                    estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                F.lit(_ROW_BYTES),
            )
        if isinstance(data_type, MapType):
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return estimate_bytes(F.map_entries(value), ArrayType(entry_type))
        if isinstance(data_type, ArrayType):
            sizes = F.transform(
                value, lambda element: estimate_bytes(element, data_type.elementType)
            )
            return _VALUE_BYTES + F.zeroifnull(
                F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)
            )
        if isinstance(data_type, (StringType, BinaryType)):
            return _VALUE_BYTES + F.zeroifnull(F.octet_length(value))
        return F.lit(_VALUE_BYTES)

    return estimate_bytes(F.struct(*df.columns), df.schema)


def filter_to_scope(scope: Lookup | None, df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``scope``, or all rows if ``scope`` is None."""
    return df if scope is None else scope.keep(df)


def summarise_in_scope(
    scope: Lookup | None, df: DataFrame, summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate the rows in ``scope``. ``summarise`` must preserve the scope's key and process keys independently.

    A broadcast scope filters the input without a shuffle. A larger scope would shuffle the whole
    input, so it filters the much smaller aggregate instead. The aggregate is materialized first to
    stop Spark from pushing the semi join back down.
    """
    if scope is None or scope.is_broadcast:
        return summarise(filter_to_scope(scope, df))
    return scope.keep(materialize(summarise(df)))


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join with null-safe equality, keeping the key columns of ``left``."""
    aliases = {name: f"_right_{name}" for name in key}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
