"""Declarative data quality checks, evaluated for all feeds of a table at once."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.functions.keys import all_of

UNIQUE = "unique"
NOT_NULL = "not_null"


@dataclass(frozen=True)
class Check:
    """A data quality check on one column.

    ``UNIQUE`` counts one failure per duplicated non-null value, and ``NOT_NULL`` counts one per
    row with a null value.
    """

    table: str
    column: str
    kind: str

    def __post_init__(self) -> None:
        if self.kind not in (UNIQUE, NOT_NULL):
            raise ValueError(f"unknown kind of data test: {self.kind!r}")


def run_checks(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one result row, pass or fail, per check and ``group_cols`` value found in any table.

    ``passed`` is true on all rows of a group exactly when none of the group's checks fails.
    """
    failure_cols = {check: f"_failing_{i}" for i, check in enumerate(checks)}
    count_cols = {name: f"_rows_{i}" for i, name in enumerate(tables)}
    partial_counts = [
        counts_df
        for name, df in tables.items()
        for counts_df in _compute_partial_counts(
            df,
            group_cols,
            count_cols[name],
            {c: failure_cols[c] for c in checks if c.table == name},
        )
    ]
    totals = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            partial_counts,
        )
        .groupBy(*group_cols)
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in (*failure_cols.values(), *count_cols.values())
            ]
        )
    )
    results = [
        F.struct(
            F.lit(check.table).alias("table_name"),
            F.lit(check.kind).alias("check_name"),
            F.lit(check.column).alias("column_name"),
            F.col(count_cols[check.table]).alias("row_count"),
            F.col(name).alias("failing_rows"),
        )
        for check, name in failure_cols.items()
    ]
    passed = all_of(F.col(name) == 0 for name in failure_cols.values())
    return totals.select(
        *group_cols, F.inline(F.array(*results)), passed.alias("passed")
    )


def _compute_partial_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    failure_cols: Mapping[Check, str],
) -> Iterator[DataFrame]:
    """Yield partial counts that sum to one table's results.

    Each uniqueness check takes one scan. The first scan also counts rows and nulls.
    """
    counts = {count_col: F.count("*")}
    counts |= {
        name: F.count_if(F.isnull(c.column))
        for c, name in failure_cols.items()
        if c.kind == NOT_NULL
    }
    for check, name in failure_cols.items():
        if check.kind == UNIQUE:
            counts[name] = (F.count(check.column) > 1).cast("bigint")
            grouped = df.groupBy(*group_cols, F.col(check.column).alias("_value"))
            yield grouped.agg(
                *[count.alias(alias) for alias, count in counts.items()]
            ).drop("_value")
            counts = {}
    if counts:
        yield df.groupBy(*group_cols).agg(
            *[count.alias(alias) for alias, count in counts.items()]
        )
