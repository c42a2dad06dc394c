"""Personal record reports: leaderboards, progression, rep maxes, estimated 1RM and cardio records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from liftlake.functions.keys import all_not_null
from liftlake.operators.components import connected_components
from liftlake.operators.joins import Lookup
from liftlake.operators.ranking import first_per_group, top_n_per_group
from liftlake.plans import gold
from liftlake.plans.bronze import current_sets, get_decimal_scale
from liftlake.plans.marks import Watermarks
from liftlake.schemas import EXERCISE_KEY
from liftlake.sources.scratch import materialize

# Higher-rep sets measure endurance and are poor predictors of a one-rep max.
MAX_ESTIMATE_REPS = 12


def find_new_records(
    raw_sets: DataFrame, stored_sets: DataFrame, watermarks: Watermarks
) -> DataFrame:
    """Return personal records in raw rows after the watermark that beat the athlete's best up to the watermark."""
    candidates = gold.personal_records(
        current_sets(watermarks.admit(raw_sets), get_decimal_scale(stored_sets))
    ).drop("pr_reps")
    previous_records = (
        watermarks.attach(stored_sets.select(*EXERCISE_KEY, "weight_lbs", "end_time"))
        .filter(F.isnull("end_time") | (F.col("end_time") <= F.col("mark")))
        .groupBy(*EXERCISE_KEY)
        .agg(F.max("weight_lbs").alias("previous_weight_lbs"))
    )
    previous_weight = F.col("previous_weight_lbs")
    return candidates.join(previous_records, EXERCISE_KEY, "left").filter(
        previous_weight.isNull() | (F.col("pr_weight_lbs") > previous_weight)
    )


def build_leaderboard(sets: DataFrame, top_n: int) -> DataFrame:
    """Return the top N athletes per exercise by record weight, with the count of athletes who have a record."""
    records = gold.personal_records(sets.filter(F.col("exercise_title").isNotNull()))
    order = [
        F.desc("pr_weight_lbs"),
        F.asc_nulls_last("achieved_at"),
        F.asc("athlete_id"),
    ]
    athlete_counts = records.groupBy("exercise_title").agg(
        F.count("*").alias("athletes")
    )
    return (
        top_n_per_group(records, ["exercise_title"], order, top_n)
        .join(athlete_counts, "exercise_title")
        .select(
            "exercise_title",
            "place",
            "athlete_id",
            "pr_weight_lbs",
            "achieved_at",
            "athletes",
        )
    )


def progression(sets: DataFrame) -> DataFrame:
    """Return the history of personal records for each athlete and exercise.

    The first lift at a given weight is a record unless a heavier lift occurred at or before that time.
    Deduplicating by weight first limits the window to distinct weights instead of the full set history.
    """
    lifts = sets.filter(
        all_not_null(["exercise_title", "weight_lbs", "end_time"])
    ).select(
        *EXERCISE_KEY, F.col("end_time").alias("achieved_at"), "weight_lbs", "reps"
    )
    first_lifts = first_per_group(
        lifts,
        [*EXERCISE_KEY, "weight_lbs"],
        [F.asc("achieved_at"), F.desc_nulls_last("reps")],
    )
    weight_desc_window = Window.partitionBy(*EXERCISE_KEY).orderBy(F.desc("weight_lbs"))
    return (
        first_lifts.withColumn(
            "beaten_at",
            F.min("achieved_at").over(_preceding_rows_window(weight_desc_window)),
        )
        .filter(F.isnull("beaten_at") | (F.col("achieved_at") < F.col("beaten_at")))
        .withColumn(
            "gain_lbs",
            F.try_subtract("weight_lbs", F.lead("weight_lbs").over(weight_desc_window)),
        )
        .select(*lifts.columns, "gain_lbs", "beaten_at")
    )


def by_reps(sets: DataFrame) -> DataFrame:
    """Return the heaviest weight per rep count, excluding any matched or exceeded at a higher rep count."""
    lifts = sets.filter(
        all_not_null(["exercise_title", "weight_lbs"]) & (F.col("reps") >= 1)
    ).select(
        *EXERCISE_KEY, "reps", "weight_lbs", F.col("end_time").alias("achieved_at")
    )
    rep_maxes = first_per_group(
        lifts,
        [*EXERCISE_KEY, "reps"],
        [F.desc("weight_lbs"), F.asc_nulls_last("achieved_at")],
    )
    higher_reps_window = _preceding_rows_window(
        Window.partitionBy(*EXERCISE_KEY).orderBy(F.desc("reps"))
    )
    return (
        rep_maxes.withColumn("rival", F.max("weight_lbs").over(higher_reps_window))
        .filter(F.isnull("rival") | (F.col("weight_lbs") > F.col("rival")))
        .drop("rival")
    )


def estimate_one_rep_max(sets: DataFrame) -> DataFrame:
    """Return the highest estimated one-rep max per athlete and exercise, with the set it is based on.

    Uses the Epley formula, ``weight * (1 + reps / 30)``; single-rep sets use the actual weight.
    Ties are broken by earliest set, then by heaviest weight.
    """
    weight, reps = F.col("weight_lbs"), F.col("reps")
    estimate = (
        weight.cast("double")
        * F.when(reps == 1, 30).otherwise(30 + reps.cast("int"))
        / 30
    )
    lifts = sets.filter(
        F.col("exercise_title").isNotNull()
        & (weight > 0)
        & reps.between(1, MAX_ESTIMATE_REPS)
    ).select(
        *EXERCISE_KEY,
        estimate.alias("estimated_max_lbs"),
        weight,
        reps,
        F.col("end_time").alias("achieved_at"),
    )
    order = [
        F.desc("estimated_max_lbs"),
        F.asc_nulls_last("achieved_at"),
        weight.desc(),
    ]
    return first_per_group(lifts, EXERCISE_KEY, order)


def merge_title_variants(records: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Merge personal records across spelling variants of an exercise title.

    Suggestions form a graph; each connected component's canonical title is the one that maps to itself.
    The overall record is the best of the per-variant records, so the sets do not need to be rescanned.
    """
    edges = materialize(
        suggestions.select(
            F.col("exercise_title").alias("a"), F.col("suggested_title").alias("b")
        )
    )
    components = materialize(connected_components(edges))
    canonical_titles = components.join(
        edges.filter("a = b"), F.col("node") == F.col("a")
    ).select("component", F.col("a").alias("end"))
    title_mapping = components.join(canonical_titles, "component").select(
        F.col("node").alias("exercise_title"), "end"
    )
    mapped_records = Lookup.of(title_mapping, ["exercise_title"]).join(records, "left")
    mapped_records = mapped_records.withColumn(
        "exercise_title", F.coalesce("end", "exercise_title")
    )
    return gold.get_best_records(mapped_records.select(*records.columns))


def get_cardio_records(sets: DataFrame) -> DataFrame:
    """Return the longest distance, longest duration and best pace per athlete and cardio exercise."""
    distance = F.col("distance_miles")
    seconds = F.when(F.col("duration_seconds") > 0, F.col("duration_seconds"))
    return (
        sets.filter(
            F.col("exercise_title").isNotNull()
            & (distance > 0)
            & (distance < float("inf"))
        )
        .groupBy(*EXERCISE_KEY)
        .agg(
            F.max(distance).alias("farthest_miles"),
            F.min_by(
                "end_time", F.struct(-distance, F.isnull("end_time"), "end_time")
            ).alias("farthest_at"),
            F.max(seconds).alias("longest_seconds"),
            F.min(seconds / distance).alias("best_seconds_per_mile"),
        )
    )


def _preceding_rows_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)
