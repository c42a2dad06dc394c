"""Generic watermark-based incremental upsert job for typed datasets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.functions.keys import all_not_null
from liftlake.functions.times import time_literal
from liftlake.operators.changes import label_upserts
from liftlake.operators.ranking import first_per_group
from liftlake.sources.warehouse import Warehouse
from liftlake.tables import FEED_CONTROL, Table


@dataclass(frozen=True)
class Feed:
    """Configuration for a dataset that is deduplicated to the latest row per key.

    ``table`` defines the columns and the key. Rows are ranked by ``mark_column``, a wall-clock
    timestamp, and then by ``tie_breakers``, all descending with nulls last.
    """

    table: Table
    mark_column: str
    tie_breakers: Sequence[str] = ()


def run_feed(
    warehouse: Warehouse,
    feed: Feed,
    df: DataFrame,
    run_time: datetime,
    until: datetime | None = None,
) -> DataFrame:
    """Upsert rows after the feed's watermark and up to ``until``, then advance the watermark.

    The first run has no lower bound. Rows with a null key or timestamp are dropped. The table and
    watermark are committed atomically. Returns the written rows with an ``action`` of insert or update.
    """
    table = feed.table
    event_time = F.col(feed.mark_column)
    df = df.select(*table.columns).filter(all_not_null([*table.key, feed.mark_column]))
    if until:
        df = df.filter(event_time <= time_literal(until))
    with warehouse.transaction() as tx:
        control = tx.read(FEED_CONTROL)
        is_current_feed = F.col("feed") == table.label
        if state := control.filter(is_current_feed).first():
            df = df.filter(event_time > time_literal(state["last_watermark_ts"]))
        latest_first = [
            F.desc_nulls_last(name) for name in (feed.mark_column, *feed.tie_breakers)
        ]
        written, replaced = tx.upsert(
            table, first_per_group(df, table.key, latest_first)
        )
        watermark, row_count = written.agg(F.max(event_time), F.count("*")).first()
        if row_count:
            values = [
                F.lit(table.label),
                time_literal(watermark),
                time_literal(run_time),
                F.lit(row_count),
            ]
            tx.replace(
                FEED_CONTROL,
                control.filter(~is_current_feed).union(
                    tx.spark.range(0, 1, 1, 1).select(*values)
                ),
            )
    return label_upserts(written, replaced, table.key)
