"""Keys, hashes and predicates over multiple columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(first: str | Column, *others: str | Column) -> Column:
    """Return the MD5 hex digest of the pipe-delimited values, or null if any value is null."""
    delimited = [expr for column in others for expr in (F.lit("|"), column)]
    return F.md5(F.concat(first, *delimited))


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash for comparing versions of a set or workout without shuffling their strings.

    It is never used as a table-wide key, where 64 bits would risk collisions. Spark's hash
    skips nulls, so each value is prefixed with a null indicator.
    """
    return F.xxhash64(
        *[expr for name in columns for expr in (F.isnull(name), F.col(name))]
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all of the given columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in columns)
