"""Tests for atomic warehouse transactions and scratch directory configuration."""

import shutil
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from liftlake import Warehouse
from liftlake.operators.joins import Lookup
from liftlake.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from liftlake.sources.warehouse import ConcurrentWriteError
from liftlake.tables import Table
from tests.samples import append_rows, create_df, collect_sorted

NOTES = Table("bronze", "notes", {"id": "bigint", "text": "string"}, key=["id"])
DRAFTS = Table("raw", "drafts", NOTES.columns, key=["id"], partition_by=["text"])


def make_note_rows(*notes: tuple) -> list[dict]:
    return [dict(zip(NOTES.columns, note)) for note in notes]


def create_notes_df(warehouse: Warehouse, *notes: tuple):
    return create_df(warehouse.spark, NOTES.columns, make_note_rows(*notes)).coalesce(1)


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.read(NOTES).dtypes == list(NOTES.columns.items())
    assert warehouse.read(NOTES).isEmpty()
    with pytest.raises(KeyError):
        warehouse.find("bronze", "notes")


def test_new_warehouse_instance_finds_tables_by_layer_and_name(spark, warehouse):
    for note_id in range(5):
        append_rows(warehouse, NOTES, make_note_rows((note_id, "a")))
    other_warehouse = Warehouse(spark, str(warehouse.root))
    assert other_warehouse.find("bronze", "notes").count() == 5
    other_warehouse.create_views()
    assert spark.sql("SELECT sum(id) FROM bronze_notes").first()[0] == 10


def test_failed_write_rolls_back_transaction(spark, warehouse):
    append_rows(warehouse, NOTES, make_note_rows((1, "kept")))
    failing_col = F.when(F.col("id") < 90, "fine").otherwise(F.raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"), warehouse.transaction() as tx:
        tx.append(DRAFTS, create_notes_df(warehouse, (1, "lost")))
        tx.replace(NOTES, spark.range(100).withColumn("text", failing_col))
    assert collect_sorted(warehouse.read(NOTES)) == [(1, "kept")]
    assert warehouse.read(DRAFTS).isEmpty()


@pytest.mark.parametrize("table", [NOTES, DRAFTS], ids=["flat", "partitioned"])
def test_upsert_replaces_all_matching_rows_and_rewrites_only_affected_files(
    spark, tmp_path, table
):
    warehouse = Warehouse(spark, str(tmp_path / "a lake, 100%"))
    append_rows(warehouse, table, make_note_rows((9, "apart")))
    unaffected_files = set(warehouse.read(table).inputFiles())
    append_rows(
        warehouse,
        table,
        make_note_rows((1, "a: b"), (1, "copy"), (2, "a: b"), (None, "no id")),
    )
    with warehouse.transaction() as tx:
        upsert_result = tx.upsert(
            table, create_notes_df(warehouse, (1, None), (3, "new"))
        )
    assert collect_sorted(warehouse.read(table)) == [
        (None, "no id"),
        (1, None),
        (2, "a: b"),
        (3, "new"),
        (9, "apart"),
    ]
    assert collect_sorted(upsert_result.replaced) == [(1, "a: b"), (1, "copy")]
    assert unaffected_files < set(warehouse.read(table).inputFiles())


def test_upsert_of_new_keys_does_not_rewrite_files(warehouse):
    append_rows(warehouse, NOTES, make_note_rows((1, "a")))
    files_before = set(warehouse.read(NOTES).inputFiles())
    with warehouse.transaction() as tx:
        assert tx.upsert(NOTES, create_notes_df(warehouse, (2, "b"))).replaced.isEmpty()
    assert files_before < set(warehouse.read(NOTES).inputFiles())


def test_scoped_replace_preserves_rows_outside_scope(warehouse):
    append_rows(warehouse, NOTES, make_note_rows((1, "a"), (2, "b"), (3, "c")))
    scope = Lookup.of(create_notes_df(warehouse, (1, ""), (2, "")), ["id"])
    with warehouse.transaction() as tx:
        tx.replace(NOTES, create_notes_df(warehouse, (1, "new")), scope)
    assert collect_sorted(warehouse.read(NOTES)) == [(1, "new"), (3, "c")]


def test_reads_use_snapshot_isolation(warehouse):
    append_rows(warehouse, NOTES, make_note_rows((1, "old")))
    snapshot_df = warehouse.read(NOTES)
    with warehouse.transaction() as tx:
        tx.replace(NOTES, snapshot_df.withColumn("text", F.lit("new")))
        assert collect_sorted(warehouse.read(NOTES)) == [(1, "old")]
    assert (collect_sorted(snapshot_df), collect_sorted(warehouse.read(NOTES))) == (
        [(1, "old")],
        [(1, "new")],
    )


def test_concurrent_write_to_same_table_is_rejected(warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as tx:
        tx.append(NOTES, create_notes_df(warehouse, (1, "slow")))
        append_rows(warehouse, NOTES, make_note_rows((2, "quick")))
    with warehouse.transaction() as tx:
        tx.append(DRAFTS, create_notes_df(warehouse, (1, "slow")))
        append_rows(warehouse, NOTES, make_note_rows((3, "quick")))
    assert collect_sorted(warehouse.read(NOTES), "id") == [(2,), (3,)]
    assert collect_sorted(warehouse.read(DRAFTS)) == [(1, "slow")]


def test_append_rejects_mismatched_column_types(warehouse):
    with pytest.raises(TypeError, match="bronze.notes"), warehouse.transaction() as tx:
        tx.append(
            NOTES, create_notes_df(warehouse, (1, "a")).withColumn("id", F.lit("one"))
        )


def test_upsert_does_not_modify_attached_source_files(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "theirs")
    create_notes_df(warehouse, (1, "a"), (2, "b")).write.partitionBy("text").parquet(
        source_path
    )
    with warehouse.transaction() as tx:
        tx.attach(NOTES, source_path)
        tx.upsert(NOTES, create_notes_df(warehouse, (1, "changed")))
    assert collect_sorted(warehouse.read(NOTES)) == [(1, "changed"), (2, "b")]
    assert collect_sorted(spark.read.parquet(source_path)) == [(1, "a"), (2, "b")]


def test_copied_warehouse_is_readable_without_early_versions(
    spark, warehouse, tmp_path
):
    for note_id in range(3):
        append_rows(warehouse, NOTES, make_note_rows((note_id, "old")))
    with warehouse.transaction() as tx:
        tx.upsert(NOTES, create_notes_df(warehouse, (1, "new")))
    shutil.copytree(
        tmp_path / "lake",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("*000[12].json*"),
    )
    notes_df = Warehouse(spark, str(tmp_path / "copy")).read(NOTES)
    assert collect_sorted(notes_df) == [(0, "old"), (1, "new"), (2, "old")]
    assert all(
        local(uri).is_relative_to(tmp_path / "copy") for uri in notes_df.inputFiles()
    )


def test_unused_files_lists_exactly_the_unreferenced_files(spark, warehouse, tmp_path):
    append_rows(warehouse, NOTES, make_note_rows((1, "old")))
    superseded_files = list(map(local, warehouse.read(NOTES).inputFiles()))
    append_rows(warehouse, DRAFTS, make_note_rows((1, "a: 100%")))
    with warehouse.transaction() as tx:
        tx.upsert(NOTES, create_notes_df(warehouse, (1, "new")))
    assert [
        local(file.path) for file in warehouse.unused_files(timedelta(0)).collect()
    ] == superseded_files
    assert warehouse.unused_files(timedelta(hours=1)).isEmpty()
    assert superseded_files[0].exists()
    (tmp_path / "link").symlink_to(tmp_path / "lake")
    assert (
        Warehouse(spark, str(tmp_path / "link")).unused_files(timedelta(0)).count() == 1
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = local(materialize(spark.range(3)).inputFiles()[0])
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get(SHARED_FOLDER_SETTING)
        )
    assert not scratch_file.exists()


def test_cluster_requires_shared_folder_setting():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )
