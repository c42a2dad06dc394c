"""Entity resolution for renamed exercises, spelling variants and duplicate accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlake.functions.keys import all_not_null
from liftlake.functions.titles import plain_form
from liftlake.operators.components import connected_components, build_star_edges
from liftlake.operators.joins import Lookup
from liftlake.operators.spelling import find_min_within_one_edit
from liftlake.plans import gold
from liftlake.plans.loads import number_loads
from liftlake.schemas import ATHLETE_KEY, EXERCISE_KEY, LOAD_KEY
from liftlake.sources.scratch import materialize

# Columns that identify the same set under different exercise titles.
_SET_MATCH_KEY = ["start_time", "set_index", "weight_lbs", "reps"]
# Columns that identify the same workout across accounts.
_WORKOUT_MATCH_KEY = [
    "session_start_time",
    "session_end_time",
    "title",
    "total_sets",
    "total_volume_lbs",
]


def resolve_rename_chains(raw: DataFrame) -> DataFrame:
    """Map each athlete's renamed exercise titles to the final title in their rename chain.

    A rename is detected when one title is removed and another added between consecutive loads, and
    the two share a set.
    """
    titled_sets = raw.filter(F.col("exercise_title").isNotNull()).select(
        *LOAD_KEY, "exercise_title", *_SET_MATCH_KEY
    )
    presence = materialize(_title_presence(titled_sets))
    changed_titles = Lookup.of(
        presence.filter(F.col("leaves") | F.col("arrives")),
        [*LOAD_KEY, "exercise_title"],
        null_safe=True,
    )
    # A transition between two loads (``turn``) is identified by the later load number.
    transitions = F.array(
        F.when(
            F.col("leaves"),
            F.struct(
                (F.col("load_number") + 1).alias("turn"), F.lit(False).alias("is_new")
            ),
        ),
        F.when(
            F.col("arrives"),
            F.struct(F.col("load_number").alias("turn"), F.lit(True).alias("is_new")),
        ),
    )
    sets = materialize(
        changed_titles.join(titled_sets.filter(F.col("start_time").isNotNull()))
    )
    candidates = sets.select(
        "athlete_id",
        *_SET_MATCH_KEY,
        F.struct(*EXERCISE_KEY).alias("node"),
        F.inline(F.array_compact(transitions)),
    )
    has_old_and_new_title = F.min("is_new") != F.max("is_new")
    edges = build_star_edges(
        candidates,
        ["athlete_id", "turn", *_SET_MATCH_KEY],
        "node",
        has_old_and_new_title,
    )

    last_seen = presence.groupBy(*EXERCISE_KEY).agg(
        F.max("load_number").alias("last_load")
    )
    components = materialize(
        connected_components(edges)
        .select("node.*", "component")
        .join(last_seen, EXERCISE_KEY)
    )
    chains = components.groupBy("component").agg(
        F.min_by(
            "exercise_title", F.struct(-F.col("last_load"), "exercise_title")
        ).alias("current_title"),
        F.count("*").alias("titles"),
    )
    return (
        Lookup.of(chains, ["component"])
        .join(components)
        .select(*EXERCISE_KEY, "current_title", "titles")
    )


def _title_presence(titled_sets: DataFrame) -> DataFrame:
    """Flag whether each title in each load was added by that load (``arrives``) or removed by the next (``leaves``)."""
    load_number = F.col("load_number")
    window = Window.partitionBy(*EXERCISE_KEY).orderBy("load_number")
    return (
        number_loads(titled_sets)
        .join(titled_sets.select(*LOAD_KEY, "exercise_title").distinct())
        .withColumns(
            {
                "arrives": F.lag(load_number, default=0).over(window)
                != load_number - 1,
                "leaves": (
                    F.lead(load_number, default=0).over(window) != load_number + 1
                )
                & ~F.col("is_newest"),
            }
        )
        .drop("is_newest")
    )


def find_linked_accounts(sets: DataFrame) -> DataFrame:
    """Assign every athlete to a group of accounts connected by duplicate workouts."""
    is_comparable = all_not_null(
        ["session_start_time", "session_end_time", "total_volume_lbs"]
    )
    sessions = materialize(
        gold.session_volume(sets)
        .filter(is_comparable)
        .select("athlete_id", *_WORKOUT_MATCH_KEY)
    )
    components = materialize(
        connected_components(
            build_star_edges(sessions, _WORKOUT_MATCH_KEY, "athlete_id")
        )
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members = (
        Lookup.of(groups, ["component"])
        .join(components)
        .withColumnRenamed("node", "athlete_id")
    )
    return (
        sets.select("athlete_id")
        .distinct()
        .join(members, ATHLETE_KEY, "left")
        .select(
            "athlete_id",
            F.coalesce("group_id", "athlete_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def suggest_titles(sets: DataFrame) -> DataFrame:
    """Map each exercise title to the most frequent title within edit distance 1 after normalisation."""
    # Ranks need not be consecutive: they serve only as sort keys and surrogate IDs for the titles.
    titles = materialize(
        sets.filter(F.col("exercise_title").isNotNull())
        .groupBy("exercise_title")
        .agg(F.count("*").alias("set_count"))
        .orderBy(F.desc("set_count"), "exercise_title")
        .withColumn("rank", F.monotonically_increasing_id())
        .withColumn("plain", plain_form(F.col("exercise_title")))
    )
    normalised_titles = titles.groupBy("plain").agg(F.min("rank").alias("rank"))
    best_matches = normalised_titles.join(
        find_min_within_one_edit(normalised_titles, "plain", "rank"), "rank"
    ).select("plain", "least")
    suggestions = titles.selectExpr(
        "rank AS least", "exercise_title AS suggested_title", "plain AS suggested_plain"
    )
    edit_distance = (F.col("suggested_plain") != F.col("plain")).cast("int")
    return (
        titles.join(best_matches.join(suggestions, "least"), "plain")
        .withColumn("edits", edit_distance)
        .select("exercise_title", "set_count", "suggested_title", "edits")
    )
