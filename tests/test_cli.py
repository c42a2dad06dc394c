"""End-to-end tests that run CLI commands against a warehouse as an operator would."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from liftlake import Warehouse, tables
from liftlake.cli import EXIT_PARTIAL_FAILURE, main
from tests.samples import make_export_csv, make_set_record, collect_sorted

SETS = [
    make_set_record(date(2026, 7, 1), 0),
    make_set_record(date(2026, 7, 1), 1, weight_lbs="92.5"),
]
MAINTENANCE_COMMANDS = [
    "restart",
    "recover",
    "build",
    "rebuild",
    "replay",
    "sync",
    "repair-marks",
    "recluster",
    "unused-files",
]


def liftlake(*args) -> int:
    return main(list(map(str, args)))


def land_export(root: Path, athlete_id: int, content: str) -> None:
    export_path = root.parent / f"download-{athlete_id}.csv"
    export_path.write_text(content)
    assert (
        liftlake("land", root, athlete_id, export_path, "--run-date", "2026-07-05") == 0
    )


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> Path:
    """Return the root of a shared warehouse after its first run. Tests must treat it as read-only."""
    warehouse_dir = tmp_path_factory.mktemp("cli") / "lake"
    assert liftlake("setup", warehouse_dir) == 0
    land_export(warehouse_dir, 7, make_export_csv(SETS))
    assert liftlake("run", warehouse_dir) == 0
    return warehouse_dir


@pytest.fixture
def adopted(root, tmp_path) -> Path:
    assert liftlake("setup", tmp_path / "lake", "--adopt", root) == 0
    return tmp_path / "lake"


def test_sql_resolves_tables_by_layer_and_name(root, capsys):
    assert liftlake("sql", root, "SELECT total_volume_lbs FROM gold_weekly_totals") == 0
    assert "965|" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name, column, values",
    [
        ("mark_health", "state", ["current"]),
        ("landing_listing", "status", ["loaded"]),
        ("run_status_report", "status", ["succeeded"]),
        ("weekly_run", "status", ["skipped"]),
        ("bronze_with_fractions", "weight_lbs", [92.5, 100]),
    ],
)
def test_queries_run_on_live_warehouse_without_modifying_it(
    root, tmp_path, name, column, values
):
    paths_before = sorted(root.rglob("*"))
    assert liftlake("query", name, root, "--output", tmp_path / "result") == 0
    assert sorted(pq.read_table(tmp_path / "result")[column].to_pylist()) == values
    assert sorted(root.rglob("*")) == paths_before


def test_live_query_uses_current_time_unless_overridden(root, tmp_path):
    def query_watermark_health(output_name: str, *settings: str) -> dict:
        assert (
            liftlake(
                "query",
                "mark_health",
                root,
                *settings,
                "--output",
                tmp_path / output_name,
            )
            == 0
        )
        return pq.read_table(tmp_path / output_name).to_pylist()[0]

    assert query_watermark_health("now")["days_since_run"] in (0, 1)
    assert (
        query_watermark_health("earlier", "checked_at=2026-06-01T12:00")["state"]
        == "future"
    )
    with pytest.raises(SystemExit, match="it has: checked_at"):
        query_watermark_health("never", "colour=red")


def test_run_discovers_external_files_and_reports_failures_in_exit_code(
    adopted, capsys
):
    export_path = adopted / "landing/athlete_id=8/dt=2026-07-05/export.csv"
    export_path.parent.mkdir(parents=True)
    # Simulate a truncated download.
    export_path.write_text(make_export_csv(SETS)[:-12])
    assert liftlake("run", adopted, "--discover") == EXIT_PARTIAL_FAILURE
    assert "0 succeeded, 0 skipped, 1 failed" in capsys.readouterr().out


@pytest.mark.parametrize("command", MAINTENANCE_COMMANDS)
def test_maintenance_leaves_healthy_warehouse_unchanged(spark, root, adopted, command):
    assert liftlake(command, adopted) == 0
    before = Warehouse(spark, str(root))
    after = Warehouse(spark, str(adopted))
    for table in (tables.BRONZE_SETS, tables.LOAD_CONTROL):
        assert collect_sorted(after.read(table)) == collect_sorted(before.read(table))


def test_stream_ingests_raw_directory_of_another_warehouse(spark, root, tmp_path):
    assert (
        liftlake("stream", tmp_path / "lake", "total-sessions", root / "raw/sets") == 0
    )
    target_warehouse = Warehouse(spark, str(tmp_path / "lake"))
    for table in (tables.BRONZE_SETS, tables.SESSION_VOLUME):
        assert collect_sorted(target_warehouse.read(table)) == collect_sorted(
            Warehouse(spark, str(root)).read(table)
        )
