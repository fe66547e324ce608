"""Tests for the per-group operators, focusing on skewed groups too large for a single task."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, physical_plan, rows
from voltscout.operators import groups
from voltscout.operators.graph import connected_components


@pytest.mark.parametrize("by", [["team"], []])
@pytest.mark.parametrize("task_rows", [10, 10_000])
def test_running_window_is_correct_with_and_without_group_splitting(
    spark, uncoalesced, by, task_rows
):
    rng = random.Random(1)
    teams = ["hot"] * 5 + [None, "a", "b"] if by else ["all"]
    data = [
        (rng.choice(teams), rng.choice([7, 7, rng.randrange(100)])) for _ in range(900)
    ]
    actual_df = groups.with_running_window(
        create_df(spark, "team string, points bigint", data),
        [F.desc("points")],
        by,
        running={"so_far": "points"},
        previous={"before": "points"},
        task_rows=task_rows,
    )
    expected = []
    for team, team_rows in groupby(
        sorted(data, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        points = [value for _, value in team_rows]
        window_values = zip(points, accumulate(points), [None, *points])
        expected += [
            (team, value, rank, total, previous)
            for rank, (value, total, previous) in enumerate(window_values, 1)
        ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, without_auto_broadcast, how):
    left_df = spark.range(3000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END AS k"
    )
    right_df = spark.range(0, 3000, 2).selectExpr(
        "int(id) AS k", "explode(array('a', 'b')) AS name"
    )
    assert_same_rows(
        groups.skew_safe_join(left_df, right_df, ["k"], how, max_rows=10),
        rows(left_df.join(right_df, "k", how)),
    )


def test_skew_safe_join_spreads_duplicate_rows_across_partitions(
    spark, without_auto_broadcast, uncoalesced
):
    skewed_df = spark.range(8000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 7) AS id"
    )
    joined_df = groups.skew_safe_join(skewed_df, spark.range(8000), ["id"], max_rows=10)
    assert (
        max(n for _, n in rows(joined_df.groupBy(F.spark_partition_id()).count()))
        < 4000
    )


def test_group_aggregates_include_rows_with_null_keys(spark):
    df = create_df(spark, "team string, points int", [("a", 1), (None, 2), (None, 3)])
    team_totals_df = groups.with_group_aggregates(df, ["team"], total="sum(points)")
    assert_same_rows(team_totals_df, [("a", 1, 1), (None, 2, 5), (None, 3, 5)])
    assert_same_rows(
        groups.with_group_aggregates(df, total="sum(points)").select("total"),
        [(6,)] * 3,
    )


def test_outer_join_aggregates_keeps_unmatched_groups(spark):
    left_df = create_df(spark, "k int, a int", [(1, 10)])
    right_df = create_df(spark, "k int, b int", [(1, 20), (2, 30)])
    assert_same_rows(
        groups.outer_join_aggregates([left_df, right_df], ["k"]),
        [(1, 10, 20), (2, None, 30)],
    )
    assert rows(
        groups.outer_join_aggregates(
            [left_df.select("a").limit(0), right_df.select("b").limit(0)]
        )
    ) == [(None, None)]


def test_top_k_applies_partial_limit_before_shuffle(spark):
    assert "Partial" in physical_plan(
        groups.top_k(spark.range(99).selectExpr("id", "id % 3 AS k"), 2, ["id"], ["k"])
    )


def test_top_k_is_correct_for_large_k(spark):
    top_df = groups.top_k(
        spark.range(3000).selectExpr("id", "id % 2 AS k"), 1200, ["id"], ["k"]
    )
    assert_same_rows(top_df, [(i, i % 2, i // 2 + 1) for i in range(2400)])


def test_broadcast_if_small_respects_row_limit(spark, without_auto_broadcast):
    def get_join_plan(max_rows):
        return physical_plan(
            spark.range(50).join(
                groups.broadcast_if_small(spark.range(20), max_rows), "id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(20)
    assert "Broadcast" not in get_join_plan(19)


@pytest.mark.parametrize(
    "value",
    [
        "repeat(string(id), 1000000)",
        "binary(repeat(string(id), 1000000))",
        "struct(array_repeat(id, 300000))",
    ],
)
def test_broadcast_if_small_skips_tables_with_large_values(
    spark, without_auto_broadcast, value
):
    large_values_df = spark.range(20).selectExpr("id", f"{value} AS value")
    assert "Broadcast" not in physical_plan(
        spark.range(50).join(groups.broadcast_if_small(large_values_df), "id")
    )


@pytest.mark.parametrize("task_edges", [150, 100_000])
def test_connected_components_on_long_path_and_star_graphs(spark, task_edges):
    nodes = random.Random(2).sample(range(-5000, 5000), 1200)
    long_path = nodes[:700]
    short_path = nodes[700:900]
    star = nodes[900:]
    edges = [
        *zip(long_path, long_path[1:]),
        *zip(short_path, short_path[1:]),
        *((max(star), leaf) for leaf in star),
    ]
    actual_df = connected_components(
        create_df(spark, "src bigint, dst bigint", edges + edges[:50]), task_edges
    )
    assert_same_rows(
        actual_df,
        [
            (node, min(component))
            for component in (long_path, short_path, star)
            for node in component
        ],
    )
