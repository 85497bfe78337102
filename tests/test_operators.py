"""Test the generic operators against brute-force results, using tiles and range partitions far smaller than the input."""

import math
import random
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc_nulls_last

from roadmetrics.operators import sizes
from roadmetrics.operators.correlation import (
    CorrelationRule,
    collect_series,
    assign_tiles,
    summarize_correlation_edges,
    find_candidate_tile_pairs,
)
from roadmetrics.operators.graphs import find_component_roots
from roadmetrics.operators.joins import look_up, cross_join_single_rows
from roadmetrics.operators.neighbours import find_nearest_neighbours
from roadmetrics.operators.ordering import with_rank, with_running_total
from roadmetrics.operators.percentiles import with_percentiles
from roadmetrics.operators.runs import merge_spans, find_slot_runs
from tests.comparing import get_physical_plan, rows_of


@pytest.fixture
def table(spark):
    def create_df(columns: str, rows: list[tuple]):
        return spark.createDataFrame(pa.table(list(zip(*rows)), names=columns.split()))

    return create_df


@pytest.fixture(params=["in one task", "in ranges"])
def either_plan(request, configure):
    if request.param == "in ranges":
        request.getfixturevalue("as_if_huge")
        configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_running_totals(table, either_plan):
    rng = random.Random(1)
    weights = {
        group: [rng.randrange(5) for _ in range(size)]
        for group, size in [("a", 1), ("hot", 400), ("z", 30)]
    }
    expected = [
        (group, position, weight, total)
        for group, group_weights in weights.items()
        for position, (weight, total) in enumerate(
            zip(group_weights, accumulate(group_weights))
        )
    ]
    unordered_df = table(
        "key at weight", [row[:3] for row in rng.sample(expected, len(expected))]
    )
    assert (
        rows_of(
            with_running_total(unordered_df, "total", col("weight"), ["at"], by=["key"])
        )
        == expected
    )


def test_ranks_have_no_gaps_despite_ties_and_nulls(table, either_plan):
    rows = [(i, [None, 1.0, 2.0][i % 3]) for i in range(200)]
    ranked_df = with_rank(
        table("id score", rows), "place", [desc_nulls_last("score"), "id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-(row[1] or 0), row[0]))
    assert rows_of(ranked_df.select("place", "id")) == [
        (rank, row[0]) for rank, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize("by", [[], ["key"]])
def test_percentiles_are_exact(table, either_plan, by):
    rng = random.Random(2)
    rows = [("hot", rng.random(), rng.randrange(1, 9)) for _ in range(300)]
    rows += [("one", 3.0, 1), ("even", 1.0, 17), ("even", 2.0, 3)]
    counts_df = table("key value readings", rows)
    percentiles = {"p5": 5, "p50": 50, "p85": 85, "p100": 100}
    result = with_percentiles(
        counts_df,
        "value",
        percentiles,
        by,
        split=sizes.has_high_cardinality(counts_df, "value"),
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        values = sorted(
            value
            for key, value, count in rows
            if not by or key == row.key
            for _ in range(count)
        )
        assert [row[name] for name in percentiles] == [
            values[-(-len(values) * p // 100) - 1] for p in percentiles.values()
        ]


def test_runs_end_at_a_missing_slot_and_not_at_midnight(table):
    slots_df = table(
        "key slot_no",
        [("a", slot) for slot in (-1, 0, 1, 3, 4, 286, 287, 288, 289)]
        + [("b", 2), ("b", 5)],
    )
    runs_df = find_slot_runs(slots_df, ["key"], 3).selectExpr(
        "string(start_time)", "string(end_time)", "slots"
    )
    assert rows_of(runs_df) == [
        ("1969-12-31 23:55:00", "1970-01-01 00:10:00", 3),
        ("1970-01-01 23:50:00", "1970-01-02 00:10:00", 4),
    ]


def test_spans_merge_across_gaps_up_to_the_limit(table):
    spans_df = table(
        "key first_second last_second",
        [("a", 0, 5), ("a", 15, 20), ("a", 31, 31), ("b", 25, 26)],
    )
    assert rows_of(merge_spans(spans_df, ["key"], 10)) == [
        ("a", 0, 20),
        ("a", 31, 31),
        ("b", 25, 26),
    ]


def test_connected_components_of_path_star_and_cycle_graphs(table):
    nodes = random.Random(3).sample(range(1000), 150)
    path = nodes[:70]
    star = nodes[70:140]
    cycle = nodes[140:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    roots_df = find_component_roots(
        table("node root", [(max(edge), min(edge)) for edge in edges])
    )
    assert rows_of(roots_df) == sorted(
        (node, min(component))
        for component in (path, star, cycle)
        for node in sorted(component)[1:]
    )


@pytest.mark.parametrize("tile_size", [4, 100])
def test_edge_counts_match_pairwise_correlation(table, tile_size):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(3, 60))[rng.integers(3, size=20)] + rng.normal(
        0, 0.4, (20, 60)
    )
    values[rng.random(values.shape) < 0.35] = np.nan
    values[0], values[1], values[2, 5:] = 0.1, 0.1, np.nan
    wide = pd.DataFrame(values.T, columns=[f"s{i:02}" for i in range(20)])
    correlations = wide.corr(min_periods=24)
    expected = {
        (a, b): correlations[a][b]
        for a, b in combinations(wide.columns[2:], 2)
        if correlations[a][b] >= 0.85
    }

    points_df = table(
        "key time value",
        [(key, time, value) for (time, key), value in wide.stack().items()],
    )
    series = collect_series(points_df, "key", "time", "value")
    rule = CorrelationRule(min_correlation=0.85, min_shared=24)
    assert len(expected) > 5
    degrees_df = (
        summarize_correlation_edges(series, rule, tile_size).groupBy("id").sum("links")
    )
    assert (
        dict(degrees_df.collect())
        == pd.Series(np.ravel(list(expected))).value_counts().to_dict()
    )


def test_prunes_dissimilar_or_low_overlap_tile_pairs_without_losing_edges(table):
    rng = np.random.default_rng(7)
    values = np.repeat(rng.uniform(-1, 1, (4, 400)), 30, axis=0) + rng.normal(
        0, 0.02, (120, 400)
    )
    values[:30] += rng.normal(0, 0.18, (30, 400))
    values[rng.random(values.shape) < 0.03] = np.nan
    values[:90, 300:] = values[90:, :280] = np.nan
    wide = pd.DataFrame(values.T, columns=[f"s{i:03}" for i in range(120)])
    expected = (wide.corr(min_periods=24) >= 0.9).sum() - 1

    points_df = table(
        "key time value",
        [(key, time, value) for (time, key), value in wide.stack().items()],
    )
    series = collect_series(points_df, "key", "time", "value")
    rule = CorrelationRule(min_correlation=0.9, min_shared=24)
    tiled_df = assign_tiles(series, rule)
    assert (
        tiled_df.select("tile").distinct().count()
        == find_candidate_tile_pairs(tiled_df, rule).count()
        == 4
    )
    assert (
        dict(
            summarize_correlation_edges(series, rule)
            .groupBy("id")
            .sum("links")
            .collect()
        )
        == expected[expected > 0].to_dict()
    )


def test_large_clique_summary_has_far_fewer_rows_than_edges(table):
    size = 700
    points_df = table(
        "key time value",
        [(f"{key:03}", time, float(time)) for key in range(size) for time in range(5)],
    )
    summaries = (
        summarize_correlation_edges(
            collect_series(points_df, "key", "time", "value"), CorrelationRule(0.9, 5)
        )
        .toArrow()
        .to_pandas()
    )
    assert len(summaries) < 10 * size
    assert summaries.groupby("id")["links"].sum().tolist() == [size - 1] * size


@pytest.mark.parametrize(
    ("size", "cell_size", "slack"),
    [(3, 99, 1), (150, 999, 1), (150, 12, 1), (2300, 200, 1.1)],
)
def test_nearest_neighbours_with_duplicate_vectors(table, size, cell_size, slack):
    vectors = np.random.default_rng(5).normal(size=(size, 4))
    vectors[: size // 3] = 0.5
    rows = [(f"{i:04}", vector.tolist()) for i, vector in enumerate(vectors)]
    actual = rows_of(
        find_nearest_neighbours(table("id vector", rows), 5, slack, cell_size)
    )
    expected = []
    for query_id, query_vector in rows:
        distances = np.linalg.norm(vectors - query_vector, axis=1)
        neighbours = [
            (distances[i], rows[i][0])
            for i in np.argsort(distances, kind="stable")[:6]
            if i != int(query_id)
        ]
        expected += [
            (query_id, rank, peer_id, distance)
            for rank, (distance, peer_id) in enumerate(neighbours[:5], 1)
        ]

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for (query_id, _, peer_id, distance), (
        _,
        _,
        expected_peer_id,
        expected_distance,
    ) in zip(actual, expected):
        assert distance == pytest.approx(
            math.dist(vectors[int(query_id)], vectors[int(peer_id)])
        )
        assert (
            peer_id == expected_peer_id
            if slack == 1
            else distance <= slack * expected_distance + 1e-12
        )


def test_lookup_broadcast_threshold_accounts_for_string_size(table, monkeypatch):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 1000)
    df = table("key", [("a",), ("b",)])
    assert "BroadcastHashJoin" in get_physical_plan(
        look_up(df, table("key value", [("a", 1)]), ["key"])
    )
    assert "SortMergeJoin" in get_physical_plan(
        look_up(df, table("key value", [("a" * 2000, 1)]), ["key"])
    )


def test_lookup_supports_self_join_without_adaptive_execution(table, configure):
    configure("spark.sql.adaptive.enabled", False)
    df = table("key at", [("a", 1), ("a", 2), ("a", 5)])
    lookup_df = df.distinct().selectExpr("key", "explode(array(at + 1)) AS at")
    assert rows_of(look_up(df, lookup_df, ["key", "at"], "left_semi")) == [("a", 2)]


def test_combines_single_row_dataframes_without_physical_join(table):
    combined_df = cross_join_single_rows(
        table("a", [(1,)]), table("b c", [(2, "x")]), table("d", [(4.0,)])
    )
    assert combined_df.first().asDict() == {"a": 1, "b": 2, "c": "x", "d": 4.0}
    assert "Join" not in get_physical_plan(combined_df)
