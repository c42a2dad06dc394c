"""Run streaming queries with exactly-once writes to the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from liftlake.schemas import ColumnTypes, to_ddl
from liftlake.sources.location import Location
from liftlake.sources.scratch import scratch_scope
from liftlake.sources.warehouse import Transaction, Warehouse

# Limits the work lost when a query is interrupted. Remaining input is deferred to the next micro-batch.
BYTES_PER_BATCH = 256 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    columns: ColumnTypes,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream with an explicit schema."""
    source = Location(spark, path)
    if source.is_file():
        # The file source accepts only directories and globs, so express the file name as a glob.
        path = f"{source.parent}/{{{source.name}}}"
    return (
        spark.readStream.schema(to_ddl(columns))
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that processes each micro-batch in its own transaction.

    With a ``trigger_interval``, such as ``"5 minutes"``, the query keeps running; otherwise it stops after
    processing the available data. It resumes from a checkpoint stored in the warehouse under ``name``.
    The batch ID is committed with the tables, so micro-batches that Spark replays are skipped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(warehouse.spark), warehouse.transaction() as tx:
            if tx.claim_batch(f"{name} {query_id}", batch_id):
                process_batch(tx, batch_df)
            else:
                # A stateful aggregation commits its state only when the micro-batch is evaluated.
                batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
