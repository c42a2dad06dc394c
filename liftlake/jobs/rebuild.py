"""Ad hoc builds. They never write to the control table, so they cannot accidentally move a watermark."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.jobs import bronze, gold
from liftlake.operators.checks import NOT_NULL
from liftlake.operators.joins import Lookup
from liftlake.schemas import ATHLETE_KEY
from liftlake.session import run_concurrently
from liftlake.sources.warehouse import Warehouse
from liftlake.tables import (
    BRONZE_CHECKS,
    BRONZE_RESULTS,
    BRONZE_SETS,
    GOLD_CHECKS,
    GOLD_RESULTS,
    KEYLESS_SETS,
    RAW_SETS,
)

BUILDABLE_LAYERS = ("bronze", "gold")


def rebuild(
    warehouse: Warehouse, layers: Collection[str] = BUILDABLE_LAYERS, decimals: int = 0
) -> DataFrame:
    """Rebuild the selected layers, bronze before gold, and return all their data test results.

    The layers are committed atomically. Raw rows with a null key go to ``bronze.keyless_sets``.
    """
    if not layers or not set(layers) <= set(BUILDABLE_LAYERS):
        raise ValueError(f"choose layers among {BUILDABLE_LAYERS}, not {layers!r}")
    with warehouse.transaction() as tx:
        steps = []
        if "bronze" in layers:
            bronze.refresh(tx, decimals)
            steps.append(lambda: bronze.check(tx))
        if "gold" in layers:
            steps.append(lambda: gold.build(tx))
        return reduce(DataFrame.unionByName, run_concurrently(tx.spark, *steps))


def build(warehouse: Warehouse, with_gold: bool = True) -> DataFrame:
    """Merge raw rows after the watermark and test bronze, then rebuild and test gold for passing athletes.

    Returns one row per test for every athlete in raw or bronze, with an ``outcome`` of pass, fail or
    skipped. Raw rows that the merge rejects for a null key fail the not-null test on ``set_pk``.
    """
    test_key = ["table_name", "check_name", "column_name"]
    with warehouse.transaction() as tx:
        null_key_rows = bronze.merge(tx).keyless.select(
            "athlete_id", F.lit(1).alias("keyless")
        )
        results, checks = bronze.check(tx), BRONZE_CHECKS
        sources = [
            results.select("athlete_id", "passed"),
            null_key_rows,
            tx.read(RAW_SETS).select("athlete_id"),
        ]
        bronze_passed = F.coalesce(F.bool_and("passed"), F.lit(True)) & (
            F.count("keyless") == 0
        )
        by_athlete = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
        ).groupBy("athlete_id")
        athletes = Lookup.of(
            by_athlete.agg(
                F.count("keyless").alias("keyless"), bronze_passed.alias("sound")
            ),
            ATHLETE_KEY,
        )
        if with_gold:
            passing = replace(athletes, table=athletes.table.filter("sound"))
            results, checks = (
                results.union(gold.build(tx, passing)),
                checks + GOLD_CHECKS,
            )

    declared_tests = F.array(
        *[
            F.struct(*map(F.lit, (check.table, check.kind, check.column)))
            for check in checks
        ]
    )
    tests = athletes.table.select("*", F.inline(declared_tests).alias(*test_key)).join(
        results, [*ATHLETE_KEY, *test_key], "left"
    )
    is_tested = F.col("sound") | (F.col("table_name") == BRONZE_SETS.label)
    is_null_key_test = (F.col("column_name") == "set_pk") & (
        F.col("check_name") == NOT_NULL
    )
    failure_count = F.when(
        is_tested,
        F.zeroifnull("failing_rows")
        + F.when(is_null_key_test, F.col("keyless")).otherwise(0),
    )
    return tests.select(
        "athlete_id",
        *test_key,
        F.when(is_tested, F.zeroifnull("row_count")).alias("row_count"),
        failure_count.alias("failing_rows"),
        F.when(failure_count == 0, "pass")
        .when(failure_count > 0, "fail")
        .otherwise("skipped")
        .alias("outcome"),
    )


def summarize_test_results(warehouse: Warehouse) -> DataFrame:
    """Return ``tests_passed`` per athlete: true if all recorded data tests passed and no row had a null key."""
    view = warehouse.view()
    results = (
        view.read(BRONZE_RESULTS)
        .union(view.read(GOLD_RESULTS))
        .select("athlete_id", "passed")
    )
    null_key_rows = view.read(KEYLESS_SETS).select("athlete_id", F.lit(False))
    return (
        results.union(null_key_rows)
        .groupBy("athlete_id")
        .agg(F.bool_and("passed").alias("tests_passed"))
    )
