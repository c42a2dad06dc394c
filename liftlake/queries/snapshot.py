"""Read a snapshot folder and initialise a scratch warehouse from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlake import schemas, tables
from liftlake.functions.times import now
from liftlake.plans.marks import Watermarks, exclude_withdrawn
from liftlake.session import apply_defaults
from liftlake.sources.location import Location
from liftlake.sources.scratch import create_scratch_folder
from liftlake.sources.warehouse import Warehouse
from liftlake.streaming.runner import read_parquet_stream

# Default as-of time for snapshot queries, fixed so that results are reproducible.
RUN_TIME = datetime(2026, 8, 23, 3, 0)

TABLE_SCHEMAS = {
    "raw_sets": schemas.RAW_SETS,
    "stored_sets": schemas.TYPED_SETS,
    "load_control": schemas.LOAD_CONTROL,
    "load_history": schemas.LOAD_HISTORY,
    "landing_files": schemas.UPLOADS,
    "task_runs": schemas.TASK_RUNS,
    "events": schemas.EVENTS,
}
WAREHOUSE_TABLES = {
    "raw_sets": tables.RAW_SETS,
    "stored_sets": tables.BRONZE_SETS,
    "load_control": tables.LOAD_CONTROL,
    "load_history": tables.LOAD_HISTORY,
    "task_runs": tables.TASK_RUNS,
}
# Tables that hold pipeline state. The run log is excluded because it does not affect a run.
STATE_TABLES = ("raw_sets", "stored_sets", "load_control", "load_history")


class Snapshot:
    """Reader for a folder with one Parquet dataset per ``TABLE_SCHEMAS`` entry, or a live warehouse root.

    For a live warehouse, tables are read at their latest published version and landed files serve as uploads.
    Events are not stored in the warehouse, so they are always read from Parquet in the folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = folder
        view = Warehouse(spark, folder).view()
        self._live = view if view.tables() else None

    def time(self, override: datetime | None = None) -> datetime:
        """Return ``override`` if set, else the current time for a live warehouse or ``RUN_TIME`` for a snapshot."""
        return override or (now() if self._live else RUN_TIME)

    def has(self, name: str) -> bool:
        """Return whether the named table from ``WAREHOUSE_TABLES`` exists."""
        if self._live:
            return self._live.exists(WAREHOUSE_TABLES[name])
        return Location(self.spark, self._path(name)).exists()

    def read(self, name: str) -> DataFrame:
        if self._live and name in WAREHOUSE_TABLES:
            return self._live.read(WAREHOUSE_TABLES[name]).select(*TABLE_SCHEMAS[name])
        if self._live and name == "landing_files":
            landed_files = self._live.landing.read(self._live.read(tables.LANDED_FILES))
            return landed_files.filter(F.col("content").isNotNull()).select(
                *TABLE_SCHEMAS[name]
            )
        return self.spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(
            self._path(name)
        )

    def mergeable_raw(self) -> DataFrame:
        """Return the raw rows eligible for a merge, excluding any withdrawn in a live warehouse."""
        if self._live:
            return exclude_withdrawn(self._live.read(tables.RAW_SETS)).select(
                *schemas.RAW_SETS
            )
        return self.read("raw_sets")

    def stream(self, name: str) -> DataFrame:
        return read_parquet_stream(self.spark, self._path(name), TABLE_SCHEMAS[name])

    def marks(self) -> Watermarks:
        return Watermarks(self.read("load_control"))

    def warehouse(self, *names: str, root: str | None = None) -> Warehouse:
        """Create a warehouse seeded with the named tables, at ``root`` if given or else in a scratch folder."""
        warehouse = Warehouse(
            self.spark, root or create_scratch_folder(self.spark, "warehouse")
        )
        with warehouse.transaction() as tx:
            for name in names:
                if not self._live or self.has(name):
                    tx.attach(WAREHOUSE_TABLES[name], self._live or self._path(name))
        return warehouse

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
