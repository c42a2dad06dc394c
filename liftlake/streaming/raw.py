"""Streaming ingestion and monitoring for the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liftlake.functions.casts import safe_timestamp
from liftlake.functions.times import now
from liftlake.jobs import load
from liftlake.plans.bronze import has_key
from liftlake.plans.marks import Watermarks
from liftlake.sources.warehouse import Warehouse
from liftlake.streaming.runner import start
from liftlake.tables import LOAD_CONTROL, LOAD_MONITOR


def load_uploads(
    warehouse: Warehouse, uploads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each uploaded export to the raw table on arrival, unless a weekly load already ingested it.

    Uploads are independent: a malformed one goes to ``raw.rejected_files`` without blocking the others.
    """
    return start(
        warehouse,
        "load_uploads",
        uploads,
        lambda tx, batch_df: load.load_streamed(tx, batch_df, now()),
        every,
    )


def monitor_loading(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count loaded rows, rows past the high-water mark and invalid rows per 15-minute window.

    High-water marks are read once at query start. There is no streaming watermark: late rows are
    always counted, and the state holds just one row per window.
    """
    typed_df = raw.select(
        "athlete_id",
        "_loaded_at",
        has_key().alias("has_key"),
        safe_timestamp(F.col("start_time")).alias("start_time"),
        safe_timestamp(F.col("end_time")).alias("end_time"),
    )
    counts_df = (
        Watermarks(warehouse.read(LOAD_CONTROL))
        .attach(typed_df)
        .groupBy(F.window("_loaded_at", "15 minutes"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("end_time") > F.col("mark")).alias("past_mark"),
            F.count_if(~F.col("has_key")).alias("no_key"),
            F.count_if(F.isnull("start_time") | F.isnull("end_time")).alias("bad_time"),
            F.max("end_time").alias("max_end_time"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    return start(
        warehouse,
        "monitor_loading",
        counts_df,
        lambda tx, batch_df: tx.upsert(LOAD_MONITOR, batch_df),
        every,
    )
