"""Test that pivot index search matches brute force and prunes most vectors on clustered data."""

import math

import numpy as np
import pytest

from roadmetrics.llm.pivot_search import Shard, build_index, quantize, search
from tests.comparing import rows_of
from tests.llm.corpora import make_dataframe, add_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def top_k_by_brute_force(
    rows: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in sorted(queries):
        neg_scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return hits


def clustered(num_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.integers(-200, 200, (12, 8))[
        rng.integers(12, size=num_vectors)
    ] + rng.integers(-9, 9, (num_vectors, 8))


@pytest.mark.parametrize("shape", ["clustered", "tied", "hot"])
def test_search_matches_brute_force(spark, shape):
    vectors = (
        np.random.default_rng(2).integers(-1, 2, (900, 3))
        if shape == "tied"
        else clustered(900)
    )
    if shape == "hot":
        vectors[::3] = 2 * vectors[0]
    rows = list(enumerate(vectors.tolist(), -100))
    index = build_index(
        make_dataframe(spark, rows, VECTORS_SCHEMA),
        pivots=16,
        sample_size=300,
        shards=10,
    )
    assert (
        max(count for _, count in index.rows.groupBy("shard").count().collect()) < 150
    )
    result_df = search(
        index,
        make_dataframe(spark, rows[::10], VECTORS_SCHEMA),
        k=7,
        queries_per_task=8,
    )
    assert rows_of(result_df) == top_k_by_brute_force(rows, rows[::10], 7)


def test_score_bounds_prune_most_candidates(spark):
    vectors = clustered(6000)
    index = build_index(
        make_dataframe(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA),
        shards=1,
    )
    shard = Shard(index.rows.toArrow(), index.pivots)
    _, scores = shard.top(vectors[:100], np.full(100, -(2**62)), 5, None)
    assert (scores == -np.sort(-vectors[:100] @ vectors.T)[:, :5]).all()
    assert shard.scored < 0.15 * 100 * len(vectors)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [(1, [1.0, -0.001]), (2, [0.5]), (2, [0.5]), (3, [])]
    valid_rows += [(4, [2.0**22, 1 / 256]), (5, [2.0**22, 3 / 256, 9.0])]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = add_conflicting_columns(
        make_dataframe(
            spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
        ),
        "vector",
    )
    vectors_df = add_conflicting_columns(
        quantize(embeddings_df), "pivot", "shard", "score", "floor"
    )
    rows = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in valid_rows
    ]
    assert rows_of(
        search(build_index(vectors_df), vectors_df, k=9)
    ) == top_k_by_brute_force(rows, list(dict(rows).items()), 9)


def test_scores_saturate_on_int64_overflow(spark):
    vectors_df = quantize(
        make_dataframe(
            spark,
            [(1, [3e38]), (2, [-3e38]), (3, [0.0])],
            "vec_id bigint, embedding array<float>",
        )
    )
    assert rows_of(
        search(build_index(vectors_df), vectors_df.filter("vec_id = 1"))
    ) == [(1, 1, 3, 0), (1, 2, 2, 1 - 2**63)]


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = make_dataframe(spark, [], VECTORS_SCHEMA)
    single_row_df = make_dataframe(spark, [(1, [2])], VECTORS_SCHEMA)
    assert (
        search(build_index(empty_df), single_row_df).collect()
        == search(build_index(single_row_df), empty_df).collect()
        == []
    )
    assert search(
        build_index(single_row_df), single_row_df, skip_own=False
    ).collect() == [(1, 1, 1, 4)]
