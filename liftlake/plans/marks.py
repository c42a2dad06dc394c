"""The high-water mark: the greatest workout end that an athlete's last successful run committed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlake.functions import csv_text
from liftlake.functions.casts import safe_timestamp
from liftlake.functions.times import time_literal
from liftlake.operators.joins import Lookup
from liftlake.operators.ranking import first_per_group
from liftlake.plans import exports
from liftlake.plans.loads import count_by_end_time, latest_load_order
from liftlake.schemas import ATHLETE_KEY, LOAD_KEY, WATERMARK_STATE

# The mark of an athlete who has never had a successful run: early enough to admit everything.
INITIAL_WATERMARK = datetime(1900, 1, 1)

RUN, SKIPPED, ERROR = "run", "skipped", "error"


def _watermark_or_initial(mark: str) -> Column:
    return F.coalesce(mark, time_literal(INITIAL_WATERMARK))


def _select_watermarks(control: DataFrame) -> DataFrame:
    return control.select("athlete_id", F.col("last_watermark_ts").alias("mark"))


def ends_after(mark: Column) -> Column:
    """Whether a raw row ends strictly after the mark. One with an unreadable end never does."""
    # Left bare, the comparison would be paired with a null test that parses the time again.
    return F.coalesce(safe_timestamp(F.col("end_time")) > mark, F.lit(False))


def exclude_withdrawn(raw: DataFrame) -> DataFrame:
    """The raw table without the rows that were rolled back or found misdated. Adopted rows have no such flag."""
    return raw.filter(~F.col("withdrawn").eqNullSafe(True))


def filter_past_watermark_at_load(raw: DataFrame) -> DataFrame:
    """The raw table without the folders of rows that were not past the mark even when loaded.

    A run only raises marks, so those rows never will be. Withdrawn rows lie there too.
    Of adopted rows nothing is known, and they stay.
    """
    return raw.filter(F.isnull("past_mark") | F.col("past_mark"))


def with_watermark(files: DataFrame, control: DataFrame) -> DataFrame:
    """Add the athlete's ``mark`` to a table with a row per file or athlete. For sets there is ``Marks``."""
    return files.join(_select_watermarks(control), ATHLETE_KEY, "left").withColumn(
        "mark", _watermark_or_initial("mark")
    )


class Watermarks:
    """The marks in a control table, ready to be joined onto any number of rows.

    With ``athletes``, the same join also drops everyone else's rows.
    """

    def __init__(self, control: DataFrame, athletes: Lookup | None = None):
        if athletes is None:
            self._lookup = Lookup.stored(_select_watermarks(control), ATHLETE_KEY)
            self._how = "left"
        else:
            chosen = with_watermark(
                athletes.table.select("athlete_id").distinct(), control
            )
            self._lookup = Lookup.of(chosen, ATHLETE_KEY)
            self._how = "inner"

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add the ``mark`` of each row's athlete."""
        return self._lookup.join(rows, self._how).withColumn(
            "mark", _watermark_or_initial("mark")
        )

    def admit(self, raw: DataFrame, lookback: timedelta = timedelta(0)) -> DataFrame:
        """The raw rows that end strictly after the mark less ``lookback``."""
        return (
            self.attach(raw)
            .filter(ends_after(F.col("mark") - F.lit(lookback)))
            .drop("mark")
        )


def with_control_state(athletes: DataFrame, control: DataFrame) -> DataFrame:
    """Add each athlete's control values, or the initial ones where there is no row."""
    return athletes.join(control, ATHLETE_KEY, "left").withColumns(
        {
            "last_watermark_ts": _watermark_or_initial("last_watermark_ts"),
            "rows_loaded_last_run": F.coalesce("rows_loaded_last_run", F.lit(0)),
        }
    )


def advance_watermarks(
    control: DataFrame, runs: DataFrame, run_time: datetime
) -> DataFrame:
    """The control table after committing runs that have a ``max_end_time`` and a count of ``new_rows``.

    A row's three values change together, and only if that moves the mark forward.
    """
    forward = F.col("max_end_time") > _watermark_or_initial("last_watermark_ts")
    committed = dict(
        zip(
            WATERMARK_STATE,
            [F.col("max_end_time"), time_literal(run_time), F.col("new_rows")],
        )
    )
    return (
        control.join(
            runs.select("athlete_id", "max_end_time", "new_rows"), ATHLETE_KEY, "full"
        )
        .filter(forward | F.col("last_watermark_ts").isNotNull())
        .withColumns(
            {
                name: F.when(forward, value).otherwise(F.col(name))
                for name, value in committed.items()
            }
        )
        .select(*control.columns)
    )


def check_for_new_rows(newest: DataFrame) -> DataFrame:
    """Decide from the files of each athlete's newest export and their ``mark`` whether the run has anything to do.

    The end time is found by header name. A malformed file, or a record without a readable end,
    is an error: a mark taken from such a file could pass over rows that were never loaded.
    """
    content = F.col("content")
    end = F.col("end_time")
    sound = F.col("sound")
    files = newest.withColumn("names", csv_text.parse_header(content)).withColumns(
        {
            "loadable": exports.is_loadable(),
            "place": csv_text.find_column_index(F.col("names"), "end_time"),
        }
    )
    probed = (
        files.withColumn(
            "record",
            F.explode_outer(
                F.when(F.col("loadable"), csv_text.extract_data_records(content))
            ),
        )
        .withColumn(
            "field", csv_text.extract_raw_field(F.col("record"), F.col("place"))
        )
        .withColumn("text", csv_text.field_value(F.col("field")))
        .withColumn("end_time", safe_timestamp(F.col("text")))
        .groupBy("athlete_id", "path", "mark")
        .agg(
            F.max(end).alias("max_end_time"),
            F.count_if(end > F.col("mark")).alias("new_rows"),
            (F.bool_and("loadable") & (F.count(end) == F.count("record"))).alias(
                "sound"
            ),
        )
    )
    return probed.select(
        "athlete_id",
        "path",
        "mark",
        F.when(sound, F.col("max_end_time")).alias("max_end_time"),
        F.when(sound, F.col("new_rows")).alias("new_rows"),
        F.when(~sound, ERROR)
        .when(F.col("new_rows") > 0, RUN)
        .otherwise(SKIPPED)
        .alias("decision"),
    )


def check_loads_for_new_rows(raw: DataFrame, marks: Watermarks) -> DataFrame:
    """What the gate finds in a file, for each load that is already in the raw table."""
    loads = marks.attach(count_by_end_time(raw)).groupBy(*LOAD_KEY)
    end = F.col("end_time")
    new_rows = F.sum(F.when(end > F.col("mark"), F.col("count")).otherwise(0))
    return loads.agg(F.max(end).alias("max_end_time"), new_rows.alias("new_rows"))


def get_uncommitted_runs(raw: DataFrame, marks: Watermarks) -> DataFrame:
    """The gate's decision for each athlete in the raw table, without reading a file.

    The next mark is the greatest end in any load; ``dt`` and ``new_rows`` are those of the newest
    load with any. Of the rows that were never past the mark, only the athlete is read.
    """
    settled = raw.filter(~F.col("past_mark")).select("athlete_id")
    newest = F.max(
        F.when(F.col("new_rows") > 0, F.struct("_loaded_at", "dt", "new_rows"))
    )
    return (
        check_loads_for_new_rows(filter_past_watermark_at_load(raw), marks)
        .unionByName(settled.distinct(), allowMissingColumns=True)
        .groupBy("athlete_id")
        .agg(
            F.max("max_end_time").alias("max_end_time"),
            *[newest[name].alias(name) for name in ("dt", "new_rows")],
        )
        .withColumn("decision", F.when(F.col("new_rows") > 0, RUN).otherwise(SKIPPED))
    )


def get_runs_to_commit(
    raw: DataFrame, marks: Watermarks, passed: DataFrame
) -> DataFrame:
    """Each athlete's newest load among the ``passed`` runs, if it would move their mark forward."""
    loads = check_loads_for_new_rows(raw, marks).join(
        passed, ["athlete_id", "dt"], "left_semi"
    )
    return first_per_group(loads, ATHLETE_KEY, latest_load_order()).filter(
        F.col("new_rows") > 0
    )
