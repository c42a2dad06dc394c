"""Rebuild bronze and the watermarks by replaying the retained loads in run order."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.functions.times import time_literal
from liftlake.plans import replay as plan
from liftlake.plans.bronze import deduplicate_by_key, get_decimal_scale, cast_sets
from liftlake.plans.loads import build_load_lookup
from liftlake.plans.marks import ends_after, exclude_withdrawn
from liftlake.session import run_concurrently
from liftlake.sources.scratch import materialize
from liftlake.sources.warehouse import Transaction, Warehouse
from liftlake.tables import BRONZE_SETS, LOAD_CONTROL, RAW_SETS, REPLAY_LOG


def replay(warehouse: Warehouse, commit_at: Iterable[datetime] = ()) -> DataFrame:
    """Replay every load not yet in the replay log, and return the log.

    A long replay can be split into batches at the load times in ``commit_at``. Each batch commits bronze,
    the watermarks and the log atomically, so an interrupted replay resumes after the last committed load.
    """
    for until in [*sorted(commit_at), None]:
        with warehouse.transaction() as tx:
            replay_until(tx, until)
    return warehouse.read(REPLAY_LOG)


def replay_until(tx: Transaction, until: datetime | None) -> None:
    """Replay pending loads up to the load time ``until``. Data tests do not block a replay.

    Athletes not yet in the log are reset: their bronze rows are deleted and they start from the initial watermark.
    """
    raw = exclude_withdrawn(tx.read(RAW_SETS))
    if until:
        raw = raw.filter(F.col("_loaded_at") <= time_literal(until))
    loads = build_load_lookup(plan.get_pending_loads(raw, tx.read(REPLAY_LOG)))
    if loads.is_empty:
        return
    tx.delete(
        BRONZE_SETS,
        loads.table.filter(F.isnull("rows_before") & (F.col("step") == 1)).select(
            "athlete_id"
        ),
    )
    existing_sets = tx.read(BRONZE_SETS)
    after_watermark = (
        loads.join(raw)
        .filter(ends_after(F.col("mark_before")))
        .select(*raw.columns, "step")
    )
    incoming_sets = materialize(
        cast_sets(after_watermark, get_decimal_scale(existing_sets))
    )

    def write_log_and_watermarks() -> None:
        tx.append(
            REPLAY_LOG,
            plan.build_log_entries(loads.table, incoming_sets, existing_sets),
        )
        tx.upsert(LOAD_CONTROL, plan.build_control_rows(tx.read(REPLAY_LOG)))

    deduplicated = deduplicate_by_key(incoming_sets.filter(F.col("set_pk").isNotNull()))
    run_concurrently(
        tx.spark, lambda: tx.upsert(BRONZE_SETS, deduplicated), write_log_and_watermarks
    )
