"""Test Hilbert curve indexing and that shards are balanced, contiguous ranges of the curve."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from liftlake.llm import queries
from liftlake.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_bounds,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.samples import collect_sorted


def assert_balanced_contiguous_shards(rows: list, num_shards: int) -> None:
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    slots_by_shard = defaultdict(list)
    for row in sorted_rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(sorted_rows))


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    coordinates = [
        F.shiftright("id", axis * bits) % 2**bits for axis in range(dimensions)
    ]
    path = collect_sorted(
        spark.range(2 ** (dimensions * bits)).select(
            hilbert_index(coordinates, bits), *coordinates
        )
    )
    assert [point[0] for point in path] == list(range(len(path)))
    assert all(
        sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in pairwise(path)
    )
    assert {max(point[1:]) for point in path[: 2**dimensions]} == {0, 1}


def test_sharding_of_edge_cases_and_skewed_data_is_independent_of_partitioning(spark):
    rows = [*EDGE_CASE_ROWS, *((100 + n, "crowded") for n in range(300))]
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "23")
    results = []
    for session, num_partitions in ((spark, 1), (other_session, 5)):
        docs = with_conflicting_columns(
            make_documents(session, rows, num_partitions),
            "shard",
            "curve",
            "run",
            "first",
            "count",
        )
        sharded = assign_shards(
            docs.withColumn("size", F.length("text")), ["text", "size"], shards=7
        )
        results.append(sharded.withColumn("task", F.spark_partition_id()).collect())
    assert_balanced_contiguous_shards(results[0], 7)
    assert Counter((row.doc_id, row.text, row.curve) for row in results[0]) == Counter(
        (*row, "mine") for row in rows
    )
    assert Counter(row[:-1] for row in results[0]) == Counter(
        row[:-1] for row in results[1]
    )
    assert max(Counter(row.task for row in results[1]).values()) < 30


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "pow(id % 64, 3) AS x", "format_string('%02d', id div 64) AS y"
    )
    written_df = write_shards(
        assign_shards(grid_df, ["x", "y"]), str(tmp_path / "shards")
    )
    assert collect_sorted(written_df, "doc_id", "x", "y") == collect_sorted(grid_df)
    bounds = compute_shard_bounds(written_df, ["x", "y"]).collect()
    assert sum(row.min_x <= 27 <= row.max_x for row in bounds) == 4
    assert sum(row.min_y <= "40" <= row.max_y for row in bounds) == 4


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sharded = assign_shards(
        make_documents(spark, enumerate([None] * count)), ["text"]
    ).collect()
    assert len(sharded) == count
    assert_balanced_contiguous_shards(sharded, 16)


def test_assigns_every_sample_document_to_a_shard(spark, sample_dir):
    sharded = queries.hilbert_shards(spark, sample_dir).collect()
    assert_balanced_contiguous_shards(sharded, 16)
    expected_sizes = [
        (doc_id, len(text.encode()) + 1)
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert sorted(row[:2] for row in sharded) == sorted(expected_sizes)
