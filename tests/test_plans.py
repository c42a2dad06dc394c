"""Tests for the physical plan properties needed to scale to large and skewed tables."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from liftlake.jobs import load
from liftlake.operators.joins import BROADCAST_BYTES_SETTING, Lookup
from liftlake.plans import bronze, exports, gold, marks, runs
from liftlake.queries.snapshot import Snapshot
from liftlake.reports import audits, history, population, quality, records, trends
from liftlake.session import apply_defaults
from liftlake.tables import RAW_SETS
from tests.samples import (
    append_rows,
    make_set_record,
    make_raw_rows,
    make_upload,
    uploads,
)

PLANS = {
    "raw_sets": [
        bronze.current_sets,
        audits.load_audit,
        history.change_feed,
        history.set_versions,
    ],
    "stored_sets": [
        gold.session_volume,
        gold.personal_records,
        quality.overlapping_sessions,
        records.progression,
        records.by_reps,
        trends.weekly_series,
        trends.period_totals,
        population.active_athletes,
    ],
    "landing_files": [
        exports.validate,
        exports.read_by_position,
        exports.read_by_header,
    ],
    "task_runs": [runs.run_status],
}


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def read(awkward_session, messy_dir):
    return Snapshot(awkward_session, messy_dir).read


@pytest.mark.parametrize(
    "table, build", [(table, build) for table in PLANS for build in PLANS[table]]
)
def test_plan_has_no_single_partition_cross_join_broadcast_or_python_udf(
    explain, read, table, build
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Broadcast|Python",
        explain(build(read(table))),
    )


@pytest.mark.parametrize(
    "table, build",
    [("raw_sets", bronze.current_sets), ("stored_sets", gold.personal_records)],
)
def test_window_group_limit_is_applied_before_shuffle(explain, read, table, build):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial",
        explain(build(read(table))),
    )


def test_personal_records_uses_column_pruning_and_predicate_pushdown(explain, read):
    plan = explain(gold.personal_records(read("stored_sets")), "formatted")
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == ["athlete_id", "end_time", "exercise_title", "weight_lbs", "reps"]
    assert "PushedFilters: [IsNotNull(weight_lbs)]" in plan


def test_merge_watermark_filter_prunes_old_partitions(explain, warehouse):
    append_rows(
        warehouse,
        RAW_SETS,
        make_raw_rows(
            1, date(2026, 7, 5), [make_set_record(date(2026, 7, 1), past_mark=False)]
        ),
    )
    assert re.search(
        r"PartitionFilters: \[.*past_mark",
        explain(marks.filter_past_watermark_at_load(warehouse.read(RAW_SETS))),
    )


def test_as_of_query_pushes_down_load_time_filter_and_shuffles_once(
    explain, spark, messy_dir
):
    plan = explain(
        history.get_exported_sets_as_of(
            Snapshot(spark, messy_dir).read("raw_sets"), datetime(2026, 7, 20)
        ),
        "formatted",
    )
    assert "LessThanOrEqual(_loaded_at" in plan and plan.count("hashpartitioning") == 1


def test_salvaged_records_are_not_reparsed(explain, spark, warehouse):
    with warehouse.transaction() as tx:
        salvaged_df = load.salvage_records(
            tx, uploads(spark, make_upload(1, date(2026, 7, 5), []))
        )
    assert not re.search("regexp|Exchange", explain(salvaged_df))


def test_lookup_uses_broadcast_up_to_threshold_and_skew_join_above(spark, explain):
    session = apply_defaults(spark.newSession())
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 > 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    lookup = Lookup.of(
        session.range(1000).selectExpr("id AS key", "-id AS found"), ["key"]
    )
    for threshold, expected_join in [
        (lookup.size_bytes, "BroadcastHashJoin"),
        (lookup.size_bytes - 1, "Join(skew=true)"),
    ]:
        session.conf.set(BROADCAST_BYTES_SETTING, threshold)
        totals_df = (
            lookup.join(skewed_df).groupBy("key").agg(F.max("value"), F.sum("found"))
        )
        assert len(totals_df.collect()) == 1000
        assert expected_join in explain(totals_df)
