"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from liftlake.session import is_local
from liftlake.sources.location import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Keep row groups small: the Parquet reader decodes thousands of rows at once, and a row may hold a whole file.
ROW_GROUP_BYTES = 16 * 2**20
# Skip the _SUCCESS marker for directories that are only read after the write has returned.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory shared by all executors, deleted when the scope or application exits."""
    if scope := _scope.get():
        return f"{scope}/{purpose}-{uuid4().hex}"
    return str(_shared_folder(spark).folder_until_exit(f"liftlake-{purpose}"))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in this context on exit, so long-running jobs do not accumulate it."""
    with _shared_folder(spark).temporary_folder("liftlake-scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch space as Parquet and read it back, so it is computed only once.

    Unlike a cache, the result survives executor loss, and downstream steps can prune its columns and
    plan joins using its actual size.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.options(**NO_SUCCESS_FILE).option(
        "parquet.block.size", ROW_GROUP_BYTES
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Materialize the DataFrame and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    named_metrics = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    result = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in named_metrics.items()]
        )
    )
    values = observation.get
    return result, *[values[name] for name in named_metrics]


def _shared_folder(spark: SparkSession) -> Location:
    if (
        shared_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return Location(spark, shared_dir)
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Location(spark, f"file:{tempfile.gettempdir()}")
