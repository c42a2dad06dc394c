"""Tests for the generic operators against brute-force implementations or hand-computed results."""

import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from liftlake import schemas
from liftlake.operators.bitmaps import (
    PAGE_SIZE,
    page_index,
    find_consecutive_ranges,
    bitmap_word_agg,
)
from liftlake.operators.changes import label_changes, label_upserts
from liftlake.operators.checks import NOT_NULL, UNIQUE, Check, run_checks
from liftlake.operators.components import connected_components, build_star_edges
from liftlake.operators.intervals import merge_overlaps
from liftlake.operators.joins import BROADCAST_BYTES_SETTING, Lookup
from liftlake.operators.ranking import top_n_per_group
from liftlake.operators.spelling import BLOCK_SIZE, find_min_within_one_edit
from tests.samples import create_df, collect_sorted


def create_pairs_df(spark, rows: list[tuple], first: str = "k", second: str = "v"):
    return create_df(
        spark,
        {first: "bigint", second: "bigint"},
        [{first: a, second: b} for a, b in rows],
    )


def create_numbered_text_df(spark, texts: list[str]):
    rows = [{"number": number, "text": text} for number, text in enumerate(texts)]
    return create_df(spark, {"number": "bigint", "text": "string"}, rows)


@pytest.fixture(params=["broadcast", "shuffled", "salted"])
def join_session(request, spark):
    session = spark.newSession()
    session.conf.set(
        BROADCAST_BYTES_SETTING, "1000000" if request.param == "broadcast" else "0"
    )
    session.conf.set("spark.sql.adaptive.enabled", request.param != "salted")
    return session


def test_lookup_returns_same_rows_for_all_join_strategies(join_session):
    df = create_pairs_df(join_session, [(1, 10), (1, 10), (2, 20), (None, 30)])
    lookup_df = create_pairs_df(
        join_session, [(1, 7), (3, 8), (None, 9)], second="found"
    )
    lookup = Lookup.of(lookup_df, ["k"])
    null_safe_lookup = Lookup.of(lookup_df, ["k"], null_safe=True)
    assert collect_sorted(lookup.join(df, "left")) == [
        (None, 30, None),
        (1, 10, 7),
        (1, 10, 7),
        (2, 20, None),
    ]
    assert collect_sorted(lookup.exclude(df)) == [(None, 30), (2, 20)]
    assert collect_sorted(null_safe_lookup.keep(df)) == [(None, 30), (1, 10), (1, 10)]


def test_lookup_size_includes_string_values(spark):
    df = create_df(spark, {"k": "string"}, [{"k": "x" * 100_000}, {"k": None}])
    assert 100_000 < Lookup.of(df, ["k"]).size_bytes < 101_000
    assert Lookup.of(df.limit(0), ["k"]).is_empty


@pytest.mark.parametrize(
    "value", ["binary(k)", "array(k)", "map(1, k)", "array(struct(array(k)))"]
)
def test_lookup_size_includes_binary_and_nested_values(spark, value):
    df = create_df(spark, {"k": "string"}, [{"k": "x" * 100_000}, {"k": None}])
    assert (
        100_000
        < Lookup.of(
            df.selectExpr(f"if(k IS NULL, NULL, {value}) AS k"), ["k"]
        ).size_bytes
        < 101_000
    )


def test_returns_top_n_rows_per_group(spark):
    df = create_pairs_df(
        spark, [(1, 5), (1, 9), (1, 7), (None, 2), (None, 3), (2, None)]
    )
    assert collect_sorted(
        top_n_per_group(df, ["k"], [F.desc("v")], 2), "k", "place", "v"
    ) == [
        (None, 1, 3),
        (None, 2, 2),
        (1, 1, 9),
        (1, 2, 7),
        (2, 1, None),
    ]


def test_bitmaps_decode_to_consecutive_ranges(spark):
    rng = random.Random(1)
    value_col = F.col("v").cast("int")
    pairs = [
        (key, n) for key in range(1, 11) for n in range(200) if rng.random() < key / 10
    ]
    expected = []
    for key, n in pairs:
        extends_range = expected and expected[-1][::2] == (key, n - 1) and n % PAGE_SIZE
        expected.append((key, expected.pop()[1] if extends_range else n, n))
    bitmaps_df = (
        create_pairs_df(spark, pairs * 2)
        .groupBy("k", page_index(value_col))
        .agg(bitmap_word_agg(value_col))
    )
    assert collect_sorted(find_consecutive_ranges(bitmaps_df)) == expected
    assert find_consecutive_ranges(
        bitmaps_df.withColumn("word", F.col("word") * 0)
    ).isEmpty()


def test_changes_are_labelled_by_key_and_value(spark):
    target_df = create_pairs_df(
        spark, [(1, 1), (2, 2), (3, 3), (3, 3), (4, None), (5, 5), (None, 0)]
    )
    batch_df = create_pairs_df(spark, [(1, 1), (2, None), (3, 3), (4, None), (6, 6)])
    labels = dict(
        collect_sorted(
            label_changes(batch_df, target_df, ["k"], ["v"], deletes=True),
            "k",
            "action",
        )
    )
    assert labels == {
        1: "unchanged",
        2: "update",
        3: "update",
        4: "unchanged",
        5: "delete",
        6: "insert",
    }
    labels = dict(
        collect_sorted(label_upserts(batch_df, target_df, ["k"]), "k", "action")
    )
    assert labels == {1: "update", 2: "update", 3: "update", 4: "update", 6: "insert"}


def test_checks_count_duplicates_and_nulls(spark):
    df = create_pairs_df(
        spark, [(1, 7), (1, 7), (1, 7), (1, None), (1, None), (2, 7), (2, 8)]
    )
    checks = [Check("t", "v", UNIQUE), Check("t", "v", NOT_NULL)]
    columns = ["check_name", "row_count", "failing_rows", "passed"]
    assert collect_sorted(run_checks({"t": df}, checks, ["k"]), "k", *columns) == [
        (1, "not_null", 5, 2, False),
        (1, "unique", 5, 1, False),
        (2, "not_null", 2, 0, True),
        (2, "unique", 2, 0, True),
    ]
    assert collect_sorted(run_checks({"t": df}, checks), *columns) == [
        ("not_null", 7, 2, False),
        ("unique", 7, 1, False),
    ]


def test_checks_report_results_for_group_missing_from_one_table(spark):
    tables = {
        "full": create_pairs_df(spark, [(1, 1)]),
        "empty": create_pairs_df(spark, []),
    }
    results_df = run_checks(
        tables, [Check("full", "v", UNIQUE), Check("empty", "v", NOT_NULL)], ["k"]
    )
    assert collect_sorted(results_df, "k", "table_name", "row_count", "passed") == [
        (1, "empty", 0, True),
        (1, "full", 1, True),
    ]


def test_unknown_check_type_raises_value_error():
    with pytest.raises(ValueError, match="unknown kind"):
        Check("t", "v", "positive")


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 2000), 200)
    edges = [
        *itertools.pairwise(chain),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(150)),
        (-5, -5),
    ]
    expected: list[set] = []
    for a, b in edges:
        if a != b:
            merged = {a, b}.union(
                *(component for component in expected if component & {a, b})
            )
            expected = [
                component for component in expected if not component & merged
            ] + [merged]
    components_df = connected_components(create_pairs_df(spark, edges * 2, "a", "b"))
    actual = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))
    assert all(label in nodes for label, nodes in actual)


def test_build_star_edges_creates_one_edge_per_member(spark):
    members_df = create_pairs_df(
        spark, [(None, node) for node in range(500)] + [(1, 900)]
    )
    assert collect_sorted(build_star_edges(members_df, ["k"], "v")) == [
        (0, node) for node in range(500)
    ]


def test_merge_overlaps_matches_sweep_line(spark):
    rng = random.Random(4)
    base_time = datetime(2026, 1, 1)
    hour = timedelta(hours=1)
    starts = [
        (rng.randrange(3), base_time + rng.randrange(600) * hour) for _ in range(200)
    ]
    intervals = sorted(
        (key, start, start + rng.choice([1, 1, 2, 5, 60]) * hour)
        for key, start in starts
    )
    expected = []
    for key, start, end in intervals:
        if expected and expected[-1][0] == key and start < expected[-1][2]:
            _, prev_start, prev_end, count = expected.pop()
            expected.append((key, prev_start, max(prev_end, end), count + 1))
        else:
            expected.append((key, start, end, 1))
    schema = {
        "k": "bigint",
        "start": schemas.TIMESTAMP,
        "end": schemas.TIMESTAMP,
        "spans": "bigint",
    }
    df = create_df(
        spark, schema, [dict(zip(schema, (*interval, 1))) for interval in intervals]
    )
    assert (
        collect_sorted(merge_overlaps(df, ["k"], "start", "end", ["spans"])) == expected
    )


@pytest.mark.parametrize("block", [1, 2, 3, BLOCK_SIZE])
def test_find_min_within_one_edit_matches_brute_force(spark, block):
    def get_deletion_variants(text: str) -> set[str]:
        return {text[:i] + text[i + 1 :] for i in range(len(text))}

    def is_within_one_edit(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return a in get_deletion_variants(b) or b in get_deletion_variants(a)

    rng = random.Random(2)
    texts = list(
        dict.fromkeys(
            "".join(rng.choices("ab\N{FIRE}", k=rng.randrange(8))) for _ in range(300)
        )
    )
    expected = [
        next(
            i
            for i, candidate in enumerate(texts)
            if is_within_one_edit(text, candidate)
        )
        for text in texts
    ]
    assert collect_sorted(
        find_min_within_one_edit(
            create_numbered_text_df(spark, texts), "text", "number", block
        )
    ) == list(enumerate(expected))


def test_long_strings_are_compared_without_truncation(spark):
    text = "".join(random.Random(8).choices("abc", k=60_000))
    texts = [
        text,
        text[:-1] + "x",
        text[:30_000] + text[30_001:],
        "y" + text[1:-1] + "y",
    ]
    assert collect_sorted(
        find_min_within_one_edit(
            create_numbered_text_df(spark, texts), "text", "number"
        )
    ) == [(0, 0), (1, 0), (2, 0), (3, 3)]
