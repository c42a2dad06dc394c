"""Change detection: label each key with the action that merging a batch into a table would take."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.functions.keys import fingerprint, all_not_null

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "unchanged"


def label_upserts(
    batch: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add ``action`` to the batch: update if the key exists in the target, otherwise insert."""
    existing_keys = (
        target.select(*key_cols).distinct().withColumn("action", F.lit(UPDATE))
    )
    return batch.join(existing_keys, list(key_cols), "left").fillna({"action": INSERT})


def label_changes(
    batch: DataFrame,
    target: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    deletes: bool = False,
) -> DataFrame:
    """Add ``action`` to the batch by comparing its keys and ``value_cols`` with the target.

    The batch must have one row per key. A key is unchanged only if the target contains it exactly
    once and with the same values. With ``deletes``, keys found only in the target are also
    returned, with null values. Target rows with a null key are ignored. The target is aggregated
    to a count and a fingerprint per key first, to avoid shuffling long strings and duplicates.
    """
    target_fingerprints = (
        target.filter(all_not_null(key_cols))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("_copies"),
            F.min(fingerprint(value_cols)).alias("_stored"),
        )
    )
    action = (
        F.when(F.isnull("_stored"), INSERT)
        .when(F.isnull("_incoming"), DELETE)
        .when(
            (F.col("_copies") == 1) & (F.col("_stored") == F.col("_incoming")),
            UNCHANGED,
        )
        .otherwise(UPDATE)
    )
    return (
        batch.withColumn("_incoming", fingerprint(value_cols))
        .join(target_fingerprints, list(key_cols), "full" if deletes else "left")
        .withColumn("action", action)
        .drop("_incoming", "_stored", "_copies")
    )
