"""Jobs that write and validate the bronze table. They read the control table but never write to it."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.functions.slices import month_partition
from liftlake.functions.times import time_literal
from liftlake.operators.changes import (
    DELETE,
    INSERT,
    UNCHANGED,
    label_changes,
    label_upserts,
)
from liftlake.operators.checks import run_checks
from liftlake.operators.joins import Lookup, summarise_in_scope
from liftlake.plans.bronze import (
    current_sets,
    current_sets_from_exports,
    get_decimal_scale,
    has_key,
)
from liftlake.plans.loads import get_latest_loads
from liftlake.plans.marks import (
    Watermarks,
    ends_after,
    exclude_withdrawn,
    filter_past_watermark_at_load,
)
from liftlake.schemas import ATHLETE_KEY, FIELDS, LOAD_KEY, SET_KEY
from liftlake.session import run_concurrently
from liftlake.sources.scratch import materialize, materialize_with_metrics
from liftlake.sources.warehouse import Transaction
from liftlake.tables import (
    BRONZE_CHECKS,
    BRONZE_RESULTS,
    BRONZE_SETS,
    KEYLESS_SETS,
    LOAD_CONTROL,
    RAW_SETS,
)


@dataclass(frozen=True)
class MergeResult:
    """The rows a job wrote, the rows they replaced, and the raw rows quarantined for a missing key."""

    written: DataFrame
    replaced: DataFrame
    keyless: DataFrame

    def actions(self) -> DataFrame:
        """Return the written rows with ``action`` set to insert or update."""
        return label_upserts(self.written, self.replaced, SET_KEY)

    def moved(self) -> DataFrame:
        """Return the written and replaced rows, which determine which gold rows are stale."""
        return self.written.unionByName(self.replaced)

    def failing(self, results: DataFrame) -> DataFrame:
        """Return the ``athlete_id`` of each quarantined row and each failed test in ``results``."""
        return (
            results.filter(~F.col("passed"))
            .select(*ATHLETE_KEY)
            .union(self.keyless.select(*ATHLETE_KEY))
        )


def refresh(tx: Transaction, decimals: int = 0) -> MergeResult:
    """Fully refresh the table from all non-withdrawn raw rows, deduplicated by key. Watermarks are ignored."""
    existing = tx.read(BRONZE_SETS)
    raw = exclude_withdrawn(tx.read(RAW_SETS))
    written, keyless = run_concurrently(
        tx.spark,
        lambda: tx.replace(BRONZE_SETS, current_sets_from_exports(raw, decimals)),
        lambda: tx.replace(KEYLESS_SETS, raw.filter(~has_key())),
    )
    return MergeResult(written, existing, keyless)


def merge(
    tx: Transaction, athletes: Lookup | None = None, lookback: timedelta = timedelta(0)
) -> MergeResult:
    """Upsert raw rows past the watermark for the given ``athletes`` (default: all athletes).

    A full history is appended to raw every week, so without a ``lookback`` the scan is pruned to the
    partitions of rows that were past the watermark at load time. Only the matching month partitions
    of bronze are read.

    If the table does not exist, it is fully built for all athletes. If it were created for a subset,
    the other athletes' first merge would run incrementally and miss their sets before the watermark.
    """
    if not tx.exists(BRONZE_SETS):
        return refresh(tx)
    raw = tx.read(RAW_SETS)
    decimals = get_decimal_scale(tx.read(BRONZE_SETS))
    candidates = (
        exclude_withdrawn(raw) if lookback else filter_past_watermark_at_load(raw)
    )
    incoming = Watermarks(tx.read(LOAD_CONTROL), athletes).admit(candidates, lookback)
    (written, replaced), keyless = run_concurrently(
        tx.spark,
        lambda: tx.upsert(BRONZE_SETS, current_sets(incoming, decimals)),
        lambda: tx.replace(KEYLESS_SETS, incoming.filter(~has_key()), athletes),
    )
    return MergeResult(written, replaced, keyless)


def merge_changes(tx: Transaction, lookback: timedelta) -> DataFrame:
    """Merge starting ``lookback`` before the watermark, to capture recent late-arriving rows and updates.

    Most of that window is already stored, so only new or changed rows are written. They are returned
    with their ``action`` and a ``from_lookback`` flag, true if the watermark would have excluded them.
    """
    existing = tx.read(BRONZE_SETS)
    watermarks = Watermarks(tx.read(LOAD_CONTROL))
    if tx.exists(BRONZE_SETS):
        incoming = current_sets(
            watermarks.admit(exclude_withdrawn(tx.read(RAW_SETS)), lookback),
            get_decimal_scale(existing),
        )
        batch, months = materialize_with_metrics(
            incoming, F.collect_set(month_partition())
        )
        changes = _compute_changes(batch, tx.read(BRONZE_SETS, months))
        _apply_changes(tx, changes, months)
    else:
        changes = refresh(tx).actions()
    return (
        watermarks.attach(changes)
        .withColumn("from_lookback", F.col("end_time") <= F.col("mark"))
        .drop("mark")
    )


def sync(tx: Transaction) -> DataFrame:
    """Sync each athlete's sets with their latest load, including historical updates and deletes.

    Athletes without a load and existing rows without a key are left unchanged. Returns the changed
    keys with their ``action`` and, unless deleted, their new values.
    """
    existing = tx.read(BRONZE_SETS)
    raw = tx.read(RAW_SETS)
    latest_loads = get_latest_loads(raw)
    latest_sets = current_sets(
        latest_loads.keep(raw), get_decimal_scale(existing), repeats=False
    )
    changes = _compute_changes(
        latest_sets, latest_loads.by(ATHLETE_KEY).keep(existing), deletes=True
    )
    _apply_changes(tx, changes)
    return changes


def roll_back(tx: Transaction, athletes: Lookup) -> None:
    """Roll back uncommitted rows from the athletes' older loads, so that only their latest load applies.

    A set that failed a run stays past the watermark and would fail every later run, even after the
    export is corrected. In raw, rows from older loads move to the partitions that merges skip, and
    uncommitted ones are flagged as withdrawn. In bronze, each set past the watermark is deleted or
    restored from the latest load.
    """
    raw = athletes.keep(tx.read(RAW_SETS))
    existing = tx.read(BRONZE_SETS)
    latest_loads = get_latest_loads(raw)
    watermarks = Watermarks(tx.read(LOAD_CONTROL), athletes)
    older_loads = materialize(
        latest_loads.exclude(filter_past_watermark_at_load(raw))
        .select(*LOAD_KEY, "past_mark")
        .distinct()
    )
    flag_updates = {"past_mark": F.lit(False), "withdrawn": ends_after(F.col("mark"))}
    tx.append(
        RAW_SETS,
        watermarks.attach(tx.delete(RAW_SETS, older_loads)).withColumns(flag_updates),
    )
    if tx.exists(BRONZE_SETS):
        with_watermark = watermarks.attach(existing)
        uncommitted_keys = Lookup.of(
            with_watermark.filter(F.col("end_time") > F.col("mark"))
            .select(*SET_KEY)
            .distinct(),
            SET_KEY,
        )
        latest_sets = current_sets(
            latest_loads.keep(exclude_withdrawn(raw)),
            get_decimal_scale(existing),
            repeats=False,
        )
        tx.replace(BRONZE_SETS, uncommitted_keys.keep(latest_sets), uncommitted_keys)


def retract_future_sets(tx: Transaction, athletes: Lookup, cutoff: datetime) -> None:
    """Retract the athletes' sets that end after ``cutoff``, and make rows past their reset watermarks mergeable.

    Raw retains every row: misdated rows are flagged as withdrawn, and previously excluded rows move out
    of the partitions that merges skip. In bronze, a misdated set is deleted or restored from an earlier load.
    """
    # Materialize first, or the end time filters would be pushed below the join and parse every athlete's rows.
    raw = materialize(
        Watermarks(tx.read(LOAD_CONTROL), athletes).attach(
            exclude_withdrawn(tx.read(RAW_SETS))
        )
    )
    existing = tx.read(BRONZE_SETS)
    within_cutoff = ~ends_after(time_literal(cutoff))

    def update_raw_flags() -> None:
        misclassified = raw.filter(
            ends_after(F.col("mark")) & (~within_cutoff | ~F.col("past_mark"))
        )
        deleted = tx.delete(
            RAW_SETS,
            materialize(misclassified.select(*LOAD_KEY, "end_time").distinct()),
        )
        tx.append(
            RAW_SETS,
            deleted.withColumns(
                {"past_mark": within_cutoff, "withdrawn": ~within_cutoff}
            ),
        )

    def restore_bronze() -> None:
        future_sets = athletes.keep(
            existing.filter(F.col("end_time") > time_literal(cutoff))
        )
        misdated_keys = Lookup.of(
            future_sets.select(*SET_KEY).dropna().distinct(), SET_KEY
        )
        tx.replace(
            BRONZE_SETS,
            misdated_keys.keep(
                current_sets(raw.filter(within_cutoff), get_decimal_scale(existing))
            ),
            misdated_keys,
        )

    run_concurrently(tx.spark, update_raw_flags, restore_bronze)


def check(tx: Transaction, athletes: Lookup | None = None) -> DataFrame:
    """Run the table's data tests per athlete, then store and return the results."""

    def run_bronze_checks(sets: DataFrame) -> DataFrame:
        return run_checks({BRONZE_SETS.label: sets}, BRONZE_CHECKS, ATHLETE_KEY)

    return tx.replace(
        BRONZE_RESULTS,
        summarise_in_scope(athletes, tx.read(BRONZE_SETS), run_bronze_checks),
        athletes,
    )


def _compute_changes(
    batch: DataFrame, existing: DataFrame, deletes: bool = False
) -> DataFrame:
    labelled = label_changes(batch, existing, SET_KEY, FIELDS, deletes)
    return materialize(labelled.filter(F.col("action") != UNCHANGED))


def _apply_changes(
    tx: Transaction, changes: DataFrame, months: Collection[int] | None = None
) -> None:
    tx.delete(
        BRONZE_SETS, changes.filter(F.col("action") != INSERT).select(*SET_KEY), months
    )
    tx.append(BRONZE_SETS, changes.filter(F.col("action") != DELETE))
