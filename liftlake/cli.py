"""Command-line interface: ``liftlake <command>`` or ``spark-submit liftlake/__main__.py <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from liftlake import schemas
from liftlake.functions.times import now
from liftlake.jobs import (
    bronze,
    control,
    land,
    models,
    rebuild,
    recovery,
    replay,
    upkeep,
    weekly,
)
from liftlake.jobs.run_log import FAILED, SKIPPED, SUCCEEDED
from liftlake.queries.catalog import all_queries
from liftlake.queries.snapshot import STATE_TABLES, Snapshot
from liftlake.session import build_session
from liftlake.sources.warehouse import Warehouse
from liftlake.streaming import bronze as bronze_streams
from liftlake.streaming import gold as gold_streams
from liftlake.streaming import raw as raw_streams
from liftlake.streaming.runner import read_parquet_stream
from liftlake.tables import MODEL_ERRORS

EXIT_PARTIAL_FAILURE = 3

# Maps each streaming job name to its entry point and input schema.
STREAMS = {
    "load-uploads": (raw_streams.load_uploads, schemas.UPLOADS),
    "monitor-loading": (raw_streams.monitor_loading, schemas.RAW_SETS),
    "upsert-sets": (bronze_streams.upsert_sets, schemas.RAW_SETS),
    "announce-new-sets": (bronze_streams.announce_new_sets, schemas.RAW_SETS),
    "total-sessions": (gold_streams.total_sessions, schemas.RAW_SETS),
    "total-weeks": (gold_streams.total_weeks, schemas.TYPED_SETS),
    "track-records": (gold_streams.track_records, schemas.TYPED_SETS),
    "follow-uploads": (gold_streams.follow_uploads, schemas.UPLOADS),
}
# Parsers for query parameters passed on the command line, keyed by type annotation.
PARAMETER_TYPES = {
    "datetime": datetime.fromisoformat,
    "timedelta": lambda days: timedelta(days=float(days)),
    "int": int,
    "float": float,
    "Sequence[int]": lambda numbers: [int(number) for number in numbers.split(",")],
}

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.command(build_session(), args) or 0


def _setup(spark: SparkSession, args: Namespace) -> None:
    """Create any missing layers and tables, and register every known athlete."""
    if args.adopt:
        snapshot = Snapshot(spark, args.adopt)
        snapshot.warehouse(
            *STATE_TABLES, *filter(snapshot.has, ["task_runs"]), root=args.root
        )
    print(
        f"{control.initialize_warehouse(_open_warehouse(spark, args)).count()} athletes registered"
    )


def _land(spark: SparkSession, args: Namespace) -> None:
    """Write an export file to the athlete's landing directory for a run date."""
    with _open_warehouse(spark, args).transaction() as tx:
        landed_files = land.land_file(tx, args.athlete, args.file, args.run_date)
    landed_files.select("uri", "size_bytes", "content_md5").show(truncate=False)


def _run(spark: SparkSession, args: Namespace) -> int:
    """Run the weekly pipeline (gate, load, bronze, gold, commit) for every athlete with an export."""
    uploads = (
        spark.read.schema(schemas.to_ddl(schemas.UPLOADS)).parquet(args.uploads)
        if args.uploads
        else None
    )
    warehouse = _open_warehouse(spark, args)
    if args.discover:
        with warehouse.transaction() as tx:
            land.register_external_files(tx)
    return _report_run(
        weekly.run(warehouse, uploads, lookback=timedelta(days=args.lookback_days)),
        args,
    )


def _backfill(spark: SparkSession, args: Namespace) -> int:
    """Run the pipeline from the gate stage for athletes whose export was manually placed in its date partition."""
    return _report_run(
        weekly.backfill(_open_warehouse(spark, args), args.athletes), args
    )


def _restart(spark: SparkSession, args: Namespace) -> int:
    """Resume runs that stopped after the raw load, without rereading export files."""
    return _report_run(weekly.restart(_open_warehouse(spark, args)), args)


def _rollback_and_rerun(spark: SparkSession, args: Namespace) -> int:
    """Roll back athletes whose runs keep failing on an earlier export, and rerun from their latest load only."""
    return _report_run(
        weekly.rollback_and_rerun(_open_warehouse(spark, args), args.athletes), args
    )


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Quarantine malformed exports that abort loads, and load the exports they blocked."""
    _write_or_show(
        recovery.recover_loads(_open_warehouse(spark, args), now()).filter(
            "action IN ('quarantined', 'recovered')"
        ),
        args,
    )


def _build(spark: SparkSession, args: Namespace) -> int:
    """Merge rows past the watermark, rebuild gold and report failing data tests. Watermarks are unchanged."""
    return _report_tests(
        rebuild.build(_open_warehouse(spark, args), with_gold=not args.bronze_only),
        args,
    )


def _rebuild(spark: SparkSession, args: Namespace) -> int:
    """Fully rebuild bronze and gold and report failing data tests. Watermarks are unchanged."""
    return _report_tests(
        rebuild.rebuild(_open_warehouse(spark, args), args.layers, args.decimals), args
    )


def _evaluate_models(spark: SparkSession, args: Namespace) -> None:
    """Train both models on sets before a cutoff time, and record their errors on the later, held-out sets."""
    with _open_warehouse(spark, args).transaction() as tx:
        models.estimate_effort(tx, args.held_out_from)
        models.forecast_volume(tx, args.held_out_from)
    _write_or_show(tx.read(MODEL_ERRORS), args)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bronze and the watermarks by replaying the retained loads in order."""
    _write_or_show(replay.replay(_open_warehouse(spark, args)), args)


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Sync bronze with each athlete's latest load, including historical updates and deletes."""
    with _open_warehouse(spark, args).transaction() as tx:
        changes = bronze.sync(tx)
    _write_or_show(changes, args)


def _repair_watermarks(spark: SparkSession, args: Namespace) -> None:
    """Reset watermarks that a misdated workout advanced into the future."""
    with _open_warehouse(spark, args).transaction() as tx:
        repairs = control.repair_future_watermarks(tx, now())
    _write_or_show(repairs, args)


def _recluster(spark: SparkSession, args: Namespace) -> None:
    """Rewrite bronze as one directory per month, compacting the small files left by incremental runs."""
    with _open_warehouse(spark, args).transaction() as tx:
        upkeep.recluster_bronze(tx)


def _list_unused_files(spark: SparkSession, args: Namespace) -> None:
    """List data files that are no longer referenced by any table. Nothing is deleted."""
    _write_or_show(
        _open_warehouse(spark, args).unused_files(timedelta(days=args.older_than_days)),
        args,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    start_stream, schema = STREAMS[args.job]
    start_stream(
        _open_warehouse(spark, args),
        read_parquet_stream(spark, args.source, schema),
        args.every,
    ).awaitTermination()


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the tables, which are named like gold_weekly_totals."""
    _open_warehouse(spark, args).create_views()
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a report or dry-run a job against a warehouse or snapshot directory, without modifying it."""
    query, kwargs = all_queries()[args.name], {}
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    for name, _, raw_value in (setting.partition("=") for setting in args.settings):
        if name not in parameters:
            raise SystemExit(
                f"{args.name} has no parameter {name!r}; it has: {', '.join(parameters) or 'none'}"
            )
        kwargs[name] = PARAMETER_TYPES[
            parameters[name].annotation.removesuffix(" | None")
        ](raw_value)
    _write_or_show(query(spark, args.snapshot, **kwargs), args)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.root, args.landing)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=200)


def _report_run(run: weekly.Run, args: Namespace) -> int:
    """Print athlete counts by status, and output the failures for a scheduler to alert on."""
    counts = dict(run.outcomes.groupBy("status").count().collect())
    statuses = (SUCCEEDED, SKIPPED, FAILED)
    print(", ".join(f"{counts.get(status, 0)} {status}" for status in statuses))
    if FAILED not in counts:
        return 0
    _write_or_show(run.outcomes.filter(run.outcomes["status"] == FAILED), args)
    return EXIT_PARTIAL_FAILURE


def _report_tests(results: DataFrame, args: Namespace) -> int:
    failed_tests = results.filter("failing_rows > 0")
    _write_or_show(failed_tests, args)
    return 0 if failed_tests.isEmpty() else EXIT_PARTIAL_FAILURE


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="liftlake", description="Raw, bronze and gold tables for workout exports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        command: Command,
        uses_warehouse: bool = True,
        has_output: bool = True,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if uses_warehouse:
            subparser.add_argument("root", help="the warehouse folder")
            subparser.add_argument(
                "--landing",
                metavar="FOLDER",
                help="the landing area (default: ROOT/landing)",
            )
        if has_output:
            subparser.add_argument(
                "--output",
                metavar="FOLDER",
                help="write all rows as Parquet instead of showing some",
            )
        return subparser

    subparser = add_command("setup", _setup, has_output=False)
    subparser.add_argument(
        "--adopt",
        metavar="SNAPSHOT",
        help="start from a snapshot's tables, without copying them",
    )

    subparser = add_command("land", _land, has_output=False)
    subparser.add_argument("athlete", type=int, help="the athlete's id")
    subparser.add_argument("file", help="the CSV export")
    subparser.add_argument(
        "--run-date", type=date.fromisoformat, metavar="DATE", help="default: today"
    )

    subparser = add_command("run", _run)
    subparser.add_argument(
        "--uploads", metavar="PARQUET", help="a table of uploads to land first"
    )
    subparser.add_argument(
        "--discover",
        action="store_true",
        help="first look for files that others have landed",
    )
    subparser.add_argument(
        "--lookback-days",
        type=int,
        default=0,
        metavar="N",
        help="merge from before the mark on",
    )

    add_command("backfill", _backfill).add_argument(
        "athletes", type=int, nargs="+", help="the athletes' ids"
    )
    add_command("restart", _restart)
    add_command("redo", _rollback_and_rerun).add_argument(
        "athletes", type=int, nargs="+", help="the athletes' ids"
    )
    add_command("recover", _recover)
    add_command("build", _build).add_argument(
        "--bronze-only", action="store_true", help="stop after bronze and its tests"
    )

    subparser = add_command("rebuild", _rebuild)
    subparser.add_argument(
        "--layers",
        nargs="+",
        choices=rebuild.BUILDABLE_LAYERS,
        default=rebuild.BUILDABLE_LAYERS,
    )
    subparser.add_argument(
        "--decimals",
        type=int,
        default=0,
        metavar="N",
        help="decimals kept in weight and effort",
    )

    add_command("replay", _replay)
    add_command("sync", _sync)
    add_command("repair-marks", _repair_watermarks)
    add_command("recluster", _recluster, has_output=False)
    add_command("judge-models", _evaluate_models).add_argument(
        "held_out_from", type=datetime.fromisoformat, metavar="time"
    )

    subparser = add_command("unused-files", _list_unused_files)
    subparser.add_argument(
        "--older-than-days",
        type=int,
        default=7,
        metavar="N",
        help="default: %(default)s",
    )

    subparser = add_command("stream", _stream, has_output=False)
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument("source", help="the folder to watch")
    subparser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='such as "5 minutes" (default: stop when caught up)',
    )

    add_command("sql", _sql).add_argument("statement")

    subparser = add_command("query", _query, uses_warehouse=False)
    subparser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    subparser.add_argument(
        "snapshot", help="a warehouse folder, or a folder of <table>.parquet"
    )
    subparser.add_argument(
        "settings",
        nargs="*",
        metavar="name=value",
        help="parameters: ISO times, days or numbers",
    )
    return parser
