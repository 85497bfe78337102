"""k-nearest-neighbour self-join using a tree of Voronoi cells (based on Lu et al., 2012).

Cells are recursively partitioned around pivots sampled from their own vectors until every leaf is
small, so one code path handles all input sizes. Each vector first searches its own leaf. It then
traverses the tree again, visiting only cells whose boundary is closer than its current k-th
neighbour, which guarantees that no neighbour is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    row_number,
    sort_array,
    xxhash64,
)

from roadmetrics.storage import checkpoint

VECTORS_PER_CELL = 1024
PIVOTS_PER_CELL = 12

_FLOAT_TOLERANCE = 1e-9
_ROUTED_VECTOR_SCHEMA = "id string, vector array<double>, cell bigint, radius double, bound double, part bigint"


@dataclass(frozen=True)
class _PivotTree:
    """The ``pivots`` of each split ``cell`` by tree level, and the vectors in the leaves."""

    levels: list[DataFrame]
    members: DataFrame


def find_nearest_neighbours(
    vectors: DataFrame,
    k: int,
    approx_factor: float = 1.0,
    cell_size: int = VECTORS_PER_CELL,
) -> DataFrame:
    """Return up to ``k`` neighbours per ``id`` and ``vector``, with rank (``place``), ``peer_id`` and Euclidean ``distance``.

    With an ``approx_factor`` of 1 the neighbours are exact. A larger value visits fewer cells, and every
    distance is then at most ``approx_factor`` times that of the true neighbour at the same rank.
    """
    root_df = checkpoint(
        vectors.selectExpr("id", "vector", "0L AS cell", "double('inf') AS bound")
    )
    # Among duplicate vectors, only the k + 1 smallest ids can be returned as neighbours.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    tree = _build_tree(
        root_df.withColumn("copy_no", duplicate_rank).filter(f"copy_no <= {k + 1}"),
        k,
        max(cell_size, k + 1),
    )

    leaf_assignments = checkpoint(
        _route_to_leaves(
            tree, root_df.withColumn("radius", lit(None).cast("double")), k
        )
    )
    kth_in_leaf = _select_k_nearest(
        _search_leaves(leaf_assignments, tree.members, k, cell_size), k
    ).filter(col("place") == k)
    bounded_queries = leaf_assignments.join(kth_in_leaf, "id", "left").selectExpr(
        "id",
        "vector",
        "0L AS cell",
        "bound",
        f"least(distance / {approx_factor}, bound) AS radius",
    )
    return _select_k_nearest(
        _search_leaves(
            checkpoint(_route_to_leaves(tree, bounded_queries, k)),
            tree.members,
            k,
            cell_size,
        ),
        k,
    )


def _build_tree(df: DataFrame, k: int, cell_size: int) -> _PivotTree:
    levels, leaves = [], []
    sample_rank = row_number().over(
        Window.partitionBy("cell").orderBy(xxhash64("cell", "vector"), "vector")
    )
    while not levels or not df.isEmpty():
        sampled_df = (
            df.select("cell", "vector").distinct().withColumn("drawn", sample_rank)
        )
        sampled_df = sampled_df.filter(col("drawn") <= max(PIVOTS_PER_CELL, k + 1))
        pivots = flatten(sort_array(collect_list("vector"))).alias("pivots")
        levels.append(checkpoint(sampled_df.groupBy("cell").agg(pivots)))
        routed_df = checkpoint(
            _step(df.withColumn("radius", lit(None).cast("double")), levels[-1], k)
        )
        with_cell_size = routed_df.join(routed_df.groupBy("cell").count(), "cell")
        leaves.append(
            with_cell_size.filter(col("count") <= cell_size).select(
                "cell", "id", "vector"
            )
        )
        df = with_cell_size.filter(col("count") > cell_size)
    return _PivotTree(levels, checkpoint(reduce(DataFrame.union, leaves)))


def _route_to_leaves(tree: _PivotTree, queries: DataFrame, k: int) -> DataFrame:
    return reduce(lambda df, level: _step(df, level, k), tree.levels, queries)


def _step(df: DataFrame, level: DataFrame, k: int) -> DataFrame:
    """Route rows in split cells to the nearest child cell and, if they have a ``radius``, to all children within it.

    Pivots are data vectors too, so they also tighten a row's ``bound`` on the distance to its k-th neighbour.
    """

    def route_to_children(batch: pa.RecordBatch, num_pivots: int) -> pa.RecordBatch:
        vectors = _to_matrix(batch["vector"])
        pivots = _to_matrix(batch["pivots"]).reshape(len(batch), num_pivots, -1)
        sq_distances = ((pivots - vectors[:, None]) ** 2).sum(axis=2)
        nearest = sq_distances.argmin(axis=1)
        # Every other child cell lies beyond the hyperplane halfway between its pivot and the nearest pivot.
        pivot_distances = np.linalg.norm(
            pivots - pivots[np.arange(len(batch)), nearest, None], axis=2
        )
        radius = (
            batch["radius"].to_numpy(zero_copy_only=False)[:, None] + _FLOAT_TOLERANCE
        )
        within_radius = (
            sq_distances - sq_distances.min(axis=1, keepdims=True)
        ) / np.maximum(2 * pivot_distances, 1e-300) <= radius
        row_idx, child_idx = np.nonzero(
            within_radius | (np.arange(num_pivots) == nearest[:, None])
        )
        bound = np.minimum(
            batch["bound"],
            np.sqrt(np.sort(sq_distances)[:, k]) if num_pivots > k else np.inf,
        )
        routed_batch = batch.drop_columns(["pivots", "bound"]).take(row_idx)
        return routed_batch.append_column("bound", bound[row_idx]).append_column(
            "part", child_idx
        )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot_counts = (
                pc.divide(
                    batch["pivots"].value_lengths(), batch["vector"].value_lengths()
                )
                .fill_null(0)
                .to_numpy()
            )
            for num_pivots in np.unique(pivot_counts):
                sub_batch = batch.filter(pivot_counts == num_pivots)
                passthrough = sub_batch.drop_columns("pivots").append_column(
                    "part", pa.nulls(len(sub_batch), pa.int64())
                )
                yield (
                    route_to_children(sub_batch, num_pivots)
                    if num_pivots
                    else passthrough
                )

    joined_df = df.join(level, "cell", "left").select(
        "id", "vector", "cell", "radius", "bound", "pivots"
    )
    routed_df = joined_df.mapInArrow(route_batches, _ROUTED_VECTOR_SCHEMA)
    return routed_df.withColumn(
        "cell", expr("nvl2(part, xxhash64(cell, part), cell)")
    ).drop("part")


def _select_k_nearest(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "peer_id"))
    return candidates.select("id", rank.alias("place"), "peer_id", "distance").filter(
        col("place") <= k
    )


def _search_leaves(
    queries: DataFrame, members: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Find each query vector's nearest members in its ``cell``. Each leaf is replicated once per tile of queries."""
    schema = pa.schema(
        {"id": pa.string(), "peer_id": pa.string(), "distance": pa.float64()}
    )

    def search_leaf(query_tile: pa.Table, leaf: pa.Table) -> pa.Table:
        if not len(query_tile) or not len(leaf):
            return schema.empty_table()
        leaf = leaf.sort_by("id")
        query_vectors = _to_matrix(query_tile["vector"])
        leaf_vectors = _to_matrix(leaf["vector"])
        distance_scores = (leaf_vectors * leaf_vectors).sum(
            axis=1
        ) - 2 * query_vectors @ leaf_vectors.T
        # Take k + 1 candidates because a query may match itself.
        nearest = np.argsort(distance_scores.round(11), axis=1, kind="stable")[
            :, : k + 1
        ]
        query_idx = np.repeat(np.arange(len(query_vectors)), nearest.shape[1])
        peer_idx = nearest.ravel()
        distance = np.linalg.norm(
            query_vectors[query_idx] - leaf_vectors[peer_idx], axis=1
        )
        return pa.table(
            [query_tile["id"].take(query_idx), leaf["id"].take(peer_idx), distance],
            schema=schema,
        )

    tile_counts = queries.groupBy("cell").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )

    def with_tile(df: DataFrame, tile_expr: str) -> DataFrame:
        return (
            df.join(tile_counts, "cell")
            .selectExpr("cell", tile_expr, "id", "vector")
            .toDF("cell", "tile", "id", "vector")
        )

    tiled_queries = with_tile(queries, "pmod(xxhash64(id), tiles)")
    replicated_members = with_tile(members, "explode(sequence(0L, tiles - 1))")
    cogrouped = tiled_queries.groupBy("cell", "tile").cogroup(
        replicated_members.groupBy("cell", "tile")
    )
    return cogrouped.applyInArrow(
        search_leaf, "id string, peer_id string, distance double"
    ).filter("id != peer_id")


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
