"""The landing area: ``<root>/athlete_id=<id>/dt=YYYY-MM-DD/export.csv``.

A full-history export arrives for each athlete every week, but a run needs only the latest few files.
Executor tasks therefore list, write and read files based on input rows instead of loading the whole area.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftlake.functions.times import EPOCH, time_literal
from liftlake.plans import exports
from liftlake.plans.files import filter_exports, with_run_date
from liftlake.schemas import FIELDS, FILE_KEY, RUN_KEY
from liftlake.session import set_if_unset, get_parallelism
from liftlake.sources import file_tasks
from liftlake.sources.location import Location

_LISTING_SCHEMA = "athlete_id bigint, path string, location string, size_bytes bigint, written_ms bigint"
# Cap the Arrow batch size: each row holds a whole file, and Spark would otherwise send thousands to Python at once.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


class ScanResult(NamedTuple):
    """Rows parsed from valid exports, and the rejected exports with their ``reason``."""

    rows: DataFrame
    left_out: DataFrame


class LandingArea:
    """The directory that exports are delivered to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def write(self, files: DataFrame) -> DataFrame:
        """Write each row's ``content`` to its athlete's ``path``, overwriting any existing file.

        Writes are lazy and happen when the result is evaluated. The result drops ``content`` and adds
        ``location`` (relative to the root), ``size_bytes``, ``content_md5`` and ``written_ms``.
        Also sets an Arrow batch byte limit on the session if none is configured.
        """
        set_if_unset(files.sparkSession, _SMALL_BATCH_SETTINGS)
        schema = StructType(
            [field for field in files.schema if field.name != "content"]
        ).add("location", "string")
        schema.add("size_bytes", "long").add("content_md5", "string").add(
            "written_ms", "long"
        )
        return files.mapInArrow(partial(file_tasks.write_files, self.root.uri), schema)

    def read_bytes(self, files: DataFrame) -> DataFrame:
        """Read each file into a binary ``content`` column; null if the file is missing or has changed."""
        # Repartition explicitly: each small metadata row represents a whole file, so Spark cannot size the tasks.
        return files.repartition(get_parallelism(self.spark), "location").mapInArrow(
            partial(file_tasks.read_files, self.root.uri),
            StructType(list(files.schema)).add("content", "binary"),
        )

    def read(self, files: DataFrame) -> DataFrame:
        """Read each file into a string ``content`` column; null if the file is missing, changed or invalid UTF-8."""
        return self.read_bytes(files).withColumn(
            "content", F.try_validate_utf8(F.col("content").cast("string"))
        )

    def list(self, athlete_ids: Sequence[int] | None = None) -> DataFrame:
        """List the athletes' files without reading their content, including empty and externally written files."""
        single_row = self.spark.range(1, numPartitions=1)
        if athlete_ids is None:
            athletes = single_row.mapInArrow(
                partial(file_tasks.list_athletes, self.root.uri), "athlete_id bigint"
            )
        else:
            athletes = single_row.select(
                F.explode(F.lit(sorted(set(athlete_ids))).cast("array<bigint>")).alias(
                    "athlete_id"
                )
            )
        repartitioned = athletes.repartition(get_parallelism(self.spark), "athlete_id")
        return repartitioned.mapInArrow(
            partial(file_tasks.list_files, self.root.uri), _LISTING_SCHEMA
        ).withColumns(
            {
                "modified_at": time_literal(EPOCH)
                + F.col("written_ms") * F.expr("INTERVAL '0.001' SECOND"),
                "upload_id": F.lit(None).cast("bigint"),
                "content_md5": F.lit(None).cast("string"),
            }
        )

    def scan(
        self,
        athlete_ids: Sequence[int] | None = None,
        run_dates: Sequence[date] | None = None,
        check_header: bool = True,
    ) -> ScanResult:
        """Expose all loadable exports as one external table, so they can be queried without ingesting them.

        Only files for the given athletes and run dates are opened, using the same parser as a load.
        Malformed files are rejected. With ``check_header``, files are also rejected if their header
        does not list the expected fields in order.
        """
        listing = with_run_date(filter_exports(self.list(athlete_ids)))
        files = self.read(
            listing
            if run_dates is None
            else listing.filter(F.col("dt").isin(list(run_dates)))
        )
        status = exports.validation_status()
        if check_header:
            status = F.when(exports.has_unexpected_header(), "other_header").otherwise(
                status
            )
        files_with_status = files.withColumn("reason", status)
        is_valid = F.col("reason") == exports.OK
        rows = exports.read_by_position(files_with_status.filter(is_valid)).select(
            *RUN_KEY, *FIELDS
        )
        return ScanResult(
            rows, files_with_status.filter(~is_valid).select(*FILE_KEY, "reason")
        )
