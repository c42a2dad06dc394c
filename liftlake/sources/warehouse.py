"""Parquet tables under one root directory, with atomic multi-table transactions.

Overwriting a Parquet directory destroys the table if the job fails halfway, and a load must append
its rows and its history atomically. So every write goes to a new directory,
``<layer>/<table>/write=<id>``, and a small JSON manifest in ``_versions`` lists the directories that
make up each table. Files are immutable and never deleted, which also keeps previously read
DataFrames valid after later commits to their table.
"""

from __future__ import annotations

import copy
import json
import re
import threading
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import lru_cache, partial, reduce
from itertools import groupby
from operator import methodcaller
from pathlib import PurePosixPath
from typing import Any, NamedTuple, TypedDict
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlake.functions.slices import DEFAULT_PARTITION, by_athlete, collect_partitions
from liftlake.operators.bitmaps import (
    PAGE_SIZE,
    is_bit_set,
    page_index,
    bitmap_word_agg,
)
from liftlake.operators.joins import Lookup, join_null_safe, estimate_row_bytes
from liftlake.schemas import to_ddl
from liftlake.session import run_concurrently
from liftlake.sources.landing import LandingArea
from liftlake.sources.location import Location
from liftlake.sources.scratch import NO_SUCCESS_FILE, materialize_with_metrics
from liftlake.tables import LAYERS, Table

_PUBLISH_LOCK = threading.Lock()
_STREAM_PREFIX = "stream:"
_WRITE_PREFIX = "write=w"
_SLICE_COLUMN = "slice"
_SCAN_CACHE_SIZE = 32
# Rows per deletion bitmap chunk. Chunking avoids repeating the file path for every bitmap word.
_ROWS_PER_CHUNK = 64 * PAGE_SIZE


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the same table first. Nothing was committed; retry the job."""


class UpsertResult(NamedTuple):
    """The rows written by an upsert and the existing rows they replaced."""

    written: DataFrame
    replaced: DataFrame


class _ManifestEntry(TypedDict):
    """A table's schema and, for each base path, its data directories or a single attached file.

    Attached base paths are URIs. The table's own base path is relative, so the root can be relocated.
    """

    columns: dict[str, str]
    paths: dict[str, list[str]]


class Warehouse:
    """The raw, bronze and gold tables under ``root``, and the landing area that feeds them.

    Supports any number of concurrent readers, but only one writing application at a time.
    """

    def __init__(self, spark: SparkSession, root: str, landing_root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root)
        self.landing = LandingArea(spark, landing_root or f"{self.root}/landing")
        self._known_version = 0
        # Committed files and directories are immutable, so reads and listings are safe to cache.
        self._state_text = lru_cache(1)(
            lambda version: self._version_file(version).read_text()
        )
        self._scan = lru_cache(_SCAN_CACHE_SIZE)(partial(_scan, spark))

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of a table, which is empty if it was never written."""
        return self.view().read(table)

    def view(self) -> View:
        """Return the latest snapshot, for consistent reads across tables. Later writes are not visible."""
        return View(self, self._latest()[1])

    def find(self, layer: str, name: str) -> DataFrame:
        """Read a committed table by layer and name."""
        view = self.view()
        for table in view.tables():
            if (table.layer, table.name) == (layer, name):
                return view.read(table)
        raise KeyError(f"no table {layer}.{name} under {self.root}")

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temporary view named ``<layer>_<name>``."""
        view = self.view()
        for table in view.tables():
            view.read(table).createOrReplaceTempView(table.label)

    def unused_files(self, older_than: timedelta) -> DataFrame:
        """Return the ``path`` and ``size_bytes`` of data files that the latest snapshot does not reference.

        The storage owner can delete them once no reader has them open and no other warehouse has
        them attached. ``older_than`` must exceed the longest job duration, because a running job's
        files are not committed yet.
        """
        view = self.view()
        # Compare paths from the write directory onward, so the format of the root URI does not matter.
        uris = [uri for table in view.tables() for uri in view.read(table).inputFiles()]
        referenced_files = [
            (_normalize_uri(uri).rpartition(f"/{_WRITE_PREFIX}")[2],) for uri in uris
        ]
        return (
            self.spark.read.format("binaryFile")
            .options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
            .load(
                [
                    str(self.root / layer)
                    for layer in LAYERS
                    if (self.root / layer).exists()
                ]
            )
            .filter(
                F.col("path").contains(f"/{_WRITE_PREFIX}")
                & (F.col("modificationTime") < F.now() - F.lit(older_than))
            )
            .withColumn("file", F.substring_index("path", f"/{_WRITE_PREFIX}", -1))
            .join(
                self.spark.createDataFrame(referenced_files, "file string"),
                "file",
                "left_anti",
            )
            .select("path", F.col("length").alias("size_bytes"))
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically on exit. Nothing is committed if it raises."""
        initial_state = self._latest()[1]
        pending_state = copy.deepcopy(initial_state)
        yield Transaction(self, pending_state)
        changes = {
            name: entry
            for name, entry in pending_state.items()
            if entry != initial_state.get(name)
        }
        if not changes:
            return
        with _PUBLISH_LOCK:
            version, current_state = self._latest()
            conflict_free = all(
                current_state.get(name) == initial_state.get(name) for name in changes
            )
            manifest_json = json.dumps(current_state | changes, indent=1)
            if not (
                conflict_free
                and self._version_file(version + 1).publish_text(manifest_json)
            ):
                raise ConcurrentWriteError(
                    f"could not publish {', '.join(changes)} under {self.root}"
                )

    def _version_file(self, version: int) -> Location:
        return self.root / f"_versions/{version:010d}.json"

    def _latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its state. Earlier manifests may be deleted, oldest first."""
        version = self._known_version
        if not self._version_file(version).exists():
            latest_manifest = (self.root / "_versions").last("*.json")
            version = (
                int(latest_manifest.name.removesuffix(".json"))
                if latest_manifest
                else 0
            )
        while self._version_file(version + 1).exists():
            version += 1
        self._known_version = version
        return version, json.loads(self._state_text(version)) if version else {}


class View:
    """A snapshot of the warehouse's tables."""

    def __init__(self, warehouse: Warehouse, state: dict[str, Any]):
        self.spark = warehouse.spark
        self.landing = warehouse.landing
        self._root = warehouse.root
        self._scan = warehouse._scan
        self._state = state

    def tables(self) -> list[Table]:
        """List the existing tables with the schemas they were written with."""
        names = sorted(
            name for name in self._state if not name.startswith(_STREAM_PREFIX)
        )
        return [
            Table(*name.split(".", 1), columns=self._state[name]["columns"])
            for name in names
        ]

    def exists(self, table: Table) -> bool:
        return table.full_name in self._state

    def read(self, table: Table, slices: Collection[int] | None = None) -> DataFrame:
        """Read a table (empty if never written). With ``slices``, other partitions are pruned before file listing."""
        entry = self._entry(table)
        return self._union(
            entry, self._scans(entry, _filter_folders_by_slice(entry["paths"], slices))
        )

    def _entry(self, table: Table) -> _ManifestEntry:
        return self._state.get(
            table.full_name, _ManifestEntry(columns=dict(table.columns), paths={})
        )

    def _absolute(self, base: str) -> str:
        return base if ":/" in base else str(self._root / base)

    def _scans(
        self, entry: _ManifestEntry, folders: dict[str, list[str]]
    ) -> list[DataFrame]:
        """Build one scan per base path and depth, since Spark requires a uniform partition layout within a scan."""
        path_depth = methodcaller("count", "/")
        return [
            self._scan(
                tuple(entry["columns"].items()),
                self._absolute(base),
                *sorted(same_depth_paths),
            )
            for base, paths in folders.items()
            for _, same_depth_paths in groupby(
                sorted(paths, key=path_depth), path_depth
            )
        ]

    def _union(self, entry: _ManifestEntry, dfs: list[DataFrame]) -> DataFrame:
        if dfs:
            return reduce(DataFrame.union, dfs)
        null_exprs = [
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in entry["columns"].items()
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)


class Transaction(View):
    """A committed snapshot of the warehouse plus this transaction's pending writes.

    Each write returns a DataFrame backed by the written files, so downstream steps do not recompute
    it. Different tables may be written from different threads.
    """

    def create(self, table: Table) -> None:
        """Create an empty table with its declared schema if it does not exist."""
        (self._root / table.folder).make_folder()
        self._state[table.full_name] = self._entry(table)

    def attach(self, table: Table, source: str | View) -> None:
        """Initialize the table from a Parquet path or another warehouse's view, without copying or modifying it."""
        if any(self._entry(table)["paths"].values()):
            raise ValueError(f"{table.full_name} already holds data")
        if isinstance(source, View):
            columns = source._entry(table)["columns"]
            paths = {
                source._absolute(base): list(names)
                for base, names in source._entry(table)["paths"].items()
            }
        else:
            columns = table.columns
            path = Location(self.spark, source)
            paths = (
                {str(path.parent): [path.name]}
                if path.is_file()
                else {str(path): _list_partition_folders(path)}
            )
        self._state[table.full_name] = _ManifestEntry(
            columns=dict(columns), paths=paths
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, which must match the table's schema."""
        folders, written_df = self._write(table, df)
        self._add(table, folders)
        return written_df

    def replace(
        self, table: Table, df: DataFrame, scope: Lookup | None = None
    ) -> DataFrame:
        """Overwrite the whole table, including its column types, or only the rows in ``scope``."""
        if scope is None or not any(self._entry(table)["paths"].values()):
            self._state[table.full_name] = _ManifestEntry(
                columns=dict(df.select(*table.columns).dtypes), paths={}
            )
            return self.append(table, df)

        def delete_in_scope() -> None:
            keys_df = scope.table.select(*scope.key)
            self.delete(
                table,
                keys_df,
                (
                    collect_partitions(keys_df, by_athlete())
                    if table.slice_by is by_athlete
                    else None
                ),
            )

        (folders, written_df), _ = run_concurrently(
            self.spark, lambda: self._write(table, df), delete_in_scope
        )
        self._add(table, folders)
        return written_df

    def upsert(self, table: Table, df: DataFrame) -> UpsertResult:
        """Insert rows, replacing all existing rows with the same key. Only the affected partitions are scanned."""
        folders, written_df = self._write(table, df)
        replaced_df = self.delete(
            table, written_df.select(*table.key), set(map(_parse_slice_id, folders))
        )
        self._add(table, folders)
        return UpsertResult(written_df, replaced_df)

    def delete(
        self, table: Table, keys_df: DataFrame, slices: Collection[int] | None = None
    ) -> DataFrame:
        """Delete and return the rows that match ``keys_df`` on all of its columns, using null-safe equality.

        A scan of just those columns, pruned to ``slices``, finds the file and row index of each
        match. Only the directories containing these files are rewritten. Row indexes are stored as
        bitmaps, which can be broadcast even if most of a table is replaced, to avoid shuffling its rows.
        """
        entry = self._entry(table)
        join_keys = keys_df.columns
        candidate_paths = _filter_folders_by_slice(entry["paths"], slices)
        if not any(candidate_paths.values()):
            return self._union(entry, [])
        row_index = F.col("_position")
        chunk_keys = ["_file", "_stretch"]
        bitmaps_df = (
            _with_chunk_index(
                join_null_safe(
                    self._located(entry, candidate_paths),
                    keys_df,
                    join_keys,
                    "left_semi",
                )
            )
            .repartition(*chunk_keys)
            .groupBy(*chunk_keys, page_index(row_index))
            .agg(bitmap_word_agg(row_index))
            .groupBy(*chunk_keys)
            .agg(
                F.map_from_entries(F.collect_list(F.struct("page", "word"))).alias(
                    "_words"
                )
            )
        )
        deletes_df, size_bytes, folder_uris = materialize_with_metrics(
            bitmaps_df,
            F.sum(estimate_row_bytes(bitmaps_df)),
            F.collect_set(F.regexp_replace("_file", "/[^/]*+$", "")),
        )
        if not folder_uris:
            return self._union(entry, [])
        matched_dirs = {PurePosixPath(_normalize_uri(uri)) for uri in folder_uris}
        affected_dirs = matched_dirs.union(*[folder.parents for folder in matched_dirs])
        stale = {}
        for base, paths in candidate_paths.items():
            base_dir = PurePosixPath(self._absolute(base))
            stale[base] = [
                p
                for p in paths
                if base_dir / p in affected_dirs
                or (base_dir / p).parent in matched_dirs
            ]
            entry["paths"][base] = sorted(set(entry["paths"][base]) - set(stale[base]))
        joined_df = Lookup(deletes_df, chunk_keys, size_bytes).join(
            _with_chunk_index(self._located(entry, stale)), "left"
        )
        is_deleted = is_bit_set(
            F.try_element_at("_words", page_index(row_index)), row_index
        )
        self.append(table, joined_df.filter(~is_deleted))
        return joined_df.filter(is_deleted).select(*entry["columns"])

    def claim_batch(self, stream_id: str, batch_id: int) -> bool:
        """Record a micro-batch as processed by this transaction. Return False if it was already processed."""
        state_key = _STREAM_PREFIX + stream_id
        if self._state.get(state_key, -1) >= batch_id:
            return False
        self._state[state_key] = batch_id
        return True

    def _located(
        self, entry: _ManifestEntry, folders: dict[str, list[str]]
    ) -> DataFrame:
        """Read the directories, adding each row's file path (``_file``) and row index (``_position``)."""
        metadata_cols = {
            "_file": F.col("_metadata.file_path"),
            "_position": F.col("_metadata.row_index"),
        }
        return reduce(
            DataFrame.union,
            [scan.withColumns(metadata_cols) for scan in self._scans(entry, folders)],
        )

    def _write(self, table: Table, df: DataFrame) -> tuple[list[str], DataFrame]:
        entry = self._entry(table)
        df = df.select(*entry["columns"])
        if dict(df.dtypes) != entry["columns"]:
            raise TypeError(
                f"{table.full_name} holds {entry['columns']}, not {dict(df.dtypes)}"
            )
        name = _WRITE_PREFIX + uuid4().hex
        partition_by = list(table.partition_by)
        if table.slice_by:
            # Rebalancing limits the files per partition while still splitting a large partition across tasks.
            rebalanced_df = df.withColumn(_SLICE_COLUMN, table.slice_by()).hint(
                "rebalance", _SLICE_COLUMN
            )
            df = rebalanced_df.sortWithinPartitions(_SLICE_COLUMN, *table.sort_by)
            partition_by = [_SLICE_COLUMN]
        target = self._root / f"{table.folder}/{name}"
        df.write.options(**NO_SUCCESS_FILE).partitionBy(partition_by).parquet(
            str(target)
        )
        folders = (
            [f"{name}/{subdir}" for subdir in _list_partition_folders(target) if subdir]
            if partition_by
            else [name]
        )
        return folders, self._union(entry, self._scans(entry, {table.folder: folders}))

    def _add(self, table: Table, folders: list[str]) -> None:
        entry = self._state.setdefault(table.full_name, self._entry(table))
        entry["paths"].setdefault(table.folder, []).extend(folders)


def _scan(
    spark: SparkSession, columns: tuple[tuple[str, str], ...], base: str, *paths: str
) -> DataFrame:
    reader = spark.read.schema(to_ddl(dict(columns))).option("basePath", base)
    return reader.parquet(*[f"{base}/{path}" for path in paths]).selectExpr(
        *[f"`{name}`" for name, _ in columns]
    )


def _with_chunk_index(df: DataFrame) -> DataFrame:
    return df.withColumn("_stretch", F.floor(F.col("_position") / _ROWS_PER_CHUNK))


def _list_partition_folders(folder: Location) -> list[str]:
    """List the leaf ``name=value`` directories relative to ``folder``, or ``[""]`` if it is unpartitioned."""
    leaf_dirs, pattern = [""], "*=*"
    while subdirs := folder.glob(pattern):
        leaf_dirs, pattern = subdirs, f"{pattern}/*=*"
    return leaf_dirs


def _parse_slice_id(folder: str) -> int:
    match = re.search(rf"{_WRITE_PREFIX}\w+/{_SLICE_COLUMN}=(-?[0-9]+)$", folder)
    return int(match[1]) if match else DEFAULT_PARTITION


def _filter_folders_by_slice(
    folders: dict[str, list[str]], slices: Collection[int] | None
) -> dict[str, list[str]]:
    if slices is None:
        return folders
    slice_ids = {DEFAULT_PARTITION, *slices}
    return {
        base: [path for path in paths if _parse_slice_id(path) in slice_ids]
        for base, paths in folders.items()
    }


def _normalize_uri(uri: str) -> str:
    """Convert a file URI to the canonical form that readers accept."""
    return unquote(uri).replace(":///", ":/", 1)
