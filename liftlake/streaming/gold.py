"""Streaming jobs that incrementally update the gold tables.

Workouts can arrive weeks late, so these streams have no watermark. They are also stateless: each
micro-batch is merged into the target tables exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from liftlake.functions.slices import by_athlete, collect_partitions
from liftlake.functions.times import now
from liftlake.jobs import bronze, load
from liftlake.jobs.gold import (
    build,
    refresh_sessions,
    replace_weeks,
    get_affected_weeks,
)
from liftlake.operators.joins import Lookup, join_null_safe
from liftlake.plans import gold
from liftlake.schemas import ATHLETE_KEY
from liftlake.session import run_concurrently
from liftlake.sources.scratch import materialize
from liftlake.sources.warehouse import Transaction, Warehouse
from liftlake.streaming.bronze import upsert_batch
from liftlake.streaming.runner import start
from liftlake.tables import (
    BRONZE_RESULTS,
    GOLD_RESULTS,
    PERSONAL_RECORDS,
    SESSION_VOLUME,
    Table,
)


def total_sessions(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update bronze and the session table from raw rows.

    A running sum could not retract a set that is corrected or moved to another session. Instead,
    each micro-batch is upserted into bronze, and the affected sessions are re-aggregated from there.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        refresh_sessions(tx, upsert_batch(tx, batch_df).moved())

    return start(warehouse, "total_sessions", raw, process_batch, every)


def total_weeks(
    warehouse: Warehouse, sets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Add typed rows to the existing session and weekly totals, without deduplication.

    Weeks are rolled up from the stored sessions, so a session that spans micro-batches is counted once.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        partials_df = _union_with_stored(
            tx, SESSION_VOLUME, gold.session_volume(batch_df)
        )
        weeks = get_affected_weeks(
            tx.upsert(SESSION_VOLUME, gold.merge_session_totals(partials_df)).written,
            "session_start_time",
        )
        sessions_df = tx.read(
            SESSION_VOLUME, collect_partitions(weeks.table, by_athlete())
        )
        replace_weeks(
            tx,
            weeks.keep(gold.with_week_start(sessions_df, "session_start_time")),
            weeks,
        )

    return start(warehouse, "total_weeks", sets, process_batch, every)


def track_records(
    warehouse: Warehouse, sets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update personal records from typed rows by comparing each micro-batch's best sets with the existing records."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        candidates_df = _union_with_stored(
            tx, PERSONAL_RECORDS, gold.personal_records(batch_df)
        )
        tx.upsert(PERSONAL_RECORDS, gold.get_best_records(candidates_df))

    return start(warehouse, "track_records", sets, process_batch, every)


def follow_uploads(
    warehouse: Warehouse, uploads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Process each upload through raw, bronze and gold, and run all data quality checks (non-blocking).

    Each micro-batch commits all layers atomically, so an interruption cannot lose or duplicate data.
    Gold is rebuilt for the micro-batch's athletes, after an initial full build if none exists.
    """

    def build_and_validate(tx: Transaction, athletes: Lookup | None) -> None:
        run_concurrently(
            tx.spark, lambda: bronze.check(tx, athletes), lambda: build(tx, athletes)
        )

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        merge_result = upsert_batch(tx, load.load_streamed(tx, batch_df, now()).rows)
        build_and_validate(
            tx,
            Lookup.of(
                merge_result.written.select(*ATHLETE_KEY).distinct(), ATHLETE_KEY
            ),
        )

    with warehouse.transaction() as tx:
        if not (tx.exists(BRONZE_RESULTS) and tx.exists(GOLD_RESULTS)):
            build_and_validate(tx, None)
    return start(warehouse, "follow_uploads", uploads, process_batch, every)


def _union_with_stored(tx: Transaction, table: Table, df: DataFrame) -> DataFrame:
    """Union a micro-batch's rows with the gold table's existing rows for the same keys."""
    if not tx.exists(table):
        return df
    df = materialize(df)
    existing_df = tx.read(table, collect_partitions(df, by_athlete()))
    return df.unionByName(
        join_null_safe(existing_df, df.select(*table.key), table.key, "left_semi")
    )
