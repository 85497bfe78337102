"""Exact top-k inner-product search over a pivot-distance index, based on iDistance (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. Vectors are
range-partitioned on this key into equal-sized shards, and each shard is divided into annuli around
the pivots. The triangle inequality gives an upper bound on the scores in an annulus, so a query
scans annuli in descending bound order and stops once none can reach its k-th best score.

A query first searches its home shard, the one containing its own key. The k-th best score there is
used to prune other shards, and only the remaining ones are searched. How well the vectors cluster
affects how much is pruned, but never the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    expr,
    floor,
    forall,
    greatest,
    lit,
    row_number,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from roadmetrics.llm.batches import arrow_schema
from roadmetrics.storage import checkpoint

SHARD_COMPONENTS = 4_000_000
QUERIES_PER_TASK = 2048
ANNULUS_ROWS = 256

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_CELLS_PER_BATCH = 2**20
_ROUNDING_TOLERANCE = 1e-6
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class Annuli:
    """Rings around pivots, each with its inner and outer radius and the maximum norm of its vectors."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norm: np.ndarray

    def score_bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus, with a margin for rounding error."""
        pivot_ids, inverse = np.unique(self.pivot, return_inverse=True)
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        pivot_distances = _distances(queries, pivots[pivot_ids])[:, inverse]
        # The gap is a lower bound on |q - x| for x in the annulus, and dot(q, x) = (|q|^2 + |x|^2 - |q - x|^2) / 2.
        gap = np.maximum(
            np.maximum(pivot_distances - self.outer, self.inner - pivot_distances), 0
        )
        gap_bound = (norms**2 + self.norm**2 - gap**2) / 2
        radius_bound = (queries @ pivots[pivot_ids].T)[:, inverse] + norms * self.outer
        margin = _ROUNDING_TOLERANCE * (norms + self.norm + self.outer) ** 2
        return np.maximum(
            np.minimum(np.minimum(gap_bound, radius_bound), norms * self.norm) + margin,
            _LOWEST,
        )


@dataclass(frozen=True)
class PivotIndex:
    """The indexed ``rows`` with their key and shard, plus pruning metadata: one ring per shard and pivot."""

    rows: DataFrame
    pivots: np.ndarray
    rings: Annuli
    ring_shards: np.ndarray


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` floor(scale * x), so that scores can be computed exactly.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def build_index(
    vectors: DataFrame,
    pivots: int = 64,
    sample_size: int = 8192,
    shards: int | None = None,
) -> PivotIndex:
    """Index every ``vec_id`` and integer ``vector``. A sample of ``sample_size`` rows is used only to fit pivots.

    Rows with a null id, vector or component are dropped, and other columns are ignored. Shorter
    vectors are treated as zero-padded. Duplicate vectors are distributed across shards by id.
    """
    valid_df = checkpoint(_filter_valid_vectors(vectors))
    count, dim = valid_df.agg(
        F.count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    sample = valid_df.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
    centroids = _fit_pivots(_to_matrix(sample["vector"], dim).astype(float), pivots)

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, max(dim, len(centroids))):
            points = _to_matrix(batch["vector"], dim).astype(float)
            distances = _distances(points, centroids)
            columns = [
                distances.argmin(axis=1),
                distances.min(axis=1),
                np.linalg.norm(points, axis=1),
            ]
            yield pa.record_batch(
                [*batch.columns, *columns],
                [*batch.schema.names, "pivot", "distance", "norm"],
            )

    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    shards = shards or max(math.ceil(count * dim / SHARD_COMPONENTS), parallelism)
    keyed = valid_df.mapInArrow(
        add_keys,
        "vec_id bigint, vector array<bigint>, pivot bigint, distance double, norm double",
    )
    # Checkpoint to fix the sampled partition boundaries, so rows and ring statistics agree even after task retries.
    partitioned = keyed.repartitionByRange(shards, "pivot", "distance", "vec_id")
    rows = checkpoint(partitioned.withColumn("shard", spark_partition_id()))
    ring_stats = (
        rows.groupBy("shard", "pivot")
        .agg(F.min("distance"), F.max("distance"), F.max("norm"))
        .toArrow()
    )
    ring_shards, *rings = (
        column.to_numpy()
        for column in ring_stats.sort_by([("shard", "ascending")]).columns
    )
    return PivotIndex(rows, centroids, Annuli(*rings), ring_shards)


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int = 5,
    skip_own: bool = True,
    queries_per_task: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the same columns as the indexed vectors, and invalid rows are dropped the same
    way. Ties go to the smaller ``vec_id``. With ``skip_own``, rows with the query's id are excluded.
    Duplicate indexed rows are returned separately; a duplicate query id is searched once, using its
    smallest vector. Scores that overflow 64 bits saturate.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    deduped = (
        _filter_valid_vectors(queries)
        .groupBy(col("vec_id").alias("query_id"))
        .agg(F.min("vector").alias("vector"))
    )
    home_routes = checkpoint(
        _route_queries(index, deduped.withColumn("floor", lit(_LOWEST)))
    )
    home_hits = checkpoint(
        _search_shards(index, home_routes, k, skip_own, queries_per_task)
    )
    kth_scores = home_hits.groupBy("query_id").agg(
        when(F.count("*") == k, F.min("score")).alias("reached")
    )
    bounded = home_routes.join(kth_scores, "query_id", "left").selectExpr(
        "query_id", "vector", "coalesce(reached, floor) AS floor", "shard AS home"
    )
    other_hits = _search_shards(
        index, checkpoint(_route_queries(index, bounded)), k, skip_own, queries_per_task
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = home_hits.union(other_hits).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class Shard:
    """One shard's vectors, sorted by key and split into annuli. ``scored`` counts the inner products computed."""

    def __init__(self, rows: pa.Table, pivots: np.ndarray):
        rows = rows.sort_by([("pivot", "ascending"), ("distance", "ascending")])
        self.ids, pivot, distance, norm = (
            rows[name].to_numpy() for name in ("vec_id", "pivot", "distance", "norm")
        )
        self.vectors = _to_matrix(rows["vector"], pivots.shape[1])
        self.pivots = pivots
        self.scored = 0
        pivot_ranges = pairwise(
            [*np.flatnonzero(np.diff(pivot, prepend=-1)), len(rows)]
        )
        self.starts = np.concatenate(
            [np.arange(start, end, ANNULUS_ROWS) for start, end in pivot_ranges]
        )
        self.ends = np.append(self.starts[1:], len(rows))
        max_norms = np.maximum.reduceat(norm, self.starts)
        self.annuli = Annuli(
            pivot[self.starts],
            distance[self.starts],
            distance[self.ends - 1],
            max_norms,
        )

    def top(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        exclude_ids: np.ndarray | None,
    ) -> tuple:
        """Return the top ``k`` ids and scores for each query. Unfilled slots have the minimum int64 score."""
        bounds = self.annuli.score_bounds(queries.astype(float), self.pivots)
        ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)
        ids = np.full((len(queries), k), _HIGHEST)
        scores = np.full((len(queries), k), _LOWEST)
        rank_limit = 0
        while (
            pending := (ranks >= rank_limit)
            & (bounds >= np.maximum(min_scores, scores[:, -1])[:, None])
        ).any():
            rank_limit = 4 * rank_limit + 1
            scan_mask = pending & (ranks < rank_limit)
            for annulus in np.flatnonzero(scan_mask.any(axis=0)):
                active = np.flatnonzero(scan_mask[:, annulus])
                rows = slice(self.starts[annulus], self.ends[annulus])
                new_scores = _inner_products(queries[active], self.vectors[rows])
                self.scored += new_scores.size
                if exclude_ids is not None:
                    new_scores[exclude_ids[active, None] == self.ids[rows]] = _LOWEST
                can_improve = new_scores.max(axis=1) >= np.maximum(
                    min_scores[active], scores[active, -1]
                )
                active = active[can_improve]
                new_scores = new_scores[can_improve]
                all_ids = np.hstack(
                    [ids[active], np.broadcast_to(self.ids[rows], new_scores.shape)]
                )
                all_scores = np.hstack([scores[active], new_scores])
                top_k = np.lexsort((all_ids, ~all_scores))[:, :k]
                ids[active], scores[active] = (
                    np.take_along_axis(values, top_k, 1)
                    for values in (all_ids, all_scores)
                )
        return ids, scores


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return rows.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _route_queries(index: PivotIndex, queries: DataFrame) -> DataFrame:
    """Return one row per query and target shard: the home shard or, if ``home`` is given, all unpruned others."""
    broadcast = queries.sparkSession.sparkContext.broadcast(
        (index.pivots, index.ring_shards, vars(index.rings))
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, ring_shards, rings = *broadcast.value[:2], Annuli(**broadcast.value[2])
        shards, ring_offsets = np.unique(ring_shards, return_index=True)
        for batch in _split_batches(batches, max(len(ring_shards), pivots.shape[1])):
            points = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
            if "home" in batch.schema.names:
                candidates = (
                    rings.score_bounds(points, pivots)
                    >= batch["floor"].to_numpy()[:, None]
                )
                not_home = batch["home"].to_numpy()[:, None] != shards
                batch = batch.drop_columns("home")
                mask = not_home & np.logical_or.reduceat(candidates, ring_offsets, 1)
            else:
                pivot_distances = _distances(points, pivots)[:, rings.pivot]
                gaps = np.maximum(
                    pivot_distances - rings.outer, rings.inner - pivot_distances
                )
                gaps[pivot_distances > pivot_distances.min(axis=1, keepdims=True)] = (
                    np.inf
                )
                mask = ring_shards[gaps.argmin(axis=1), None] == shards
            query_indices, shard_indices = np.nonzero(mask)
            for start in range(0, len(query_indices), QUERIES_PER_TASK):
                chunk = slice(start, start + QUERIES_PER_TASK)
                yield batch.take(query_indices[chunk]).append_column(
                    "shard", shards[shard_indices[chunk]]
                )

    routable_queries = queries.filter(lit(len(index.ring_shards) > 0))
    return routable_queries.mapInArrow(
        route_batches, "query_id bigint, vector array<bigint>, floor bigint, shard int"
    )


def _search_shards(
    index: PivotIndex, routes: DataFrame, k: int, skip_own: bool, queries_per_task: int
) -> DataFrame:
    """Return the top ``k`` hits per query and shard. A hot shard is replicated once per block of queries."""
    broadcast = routes.sparkSession.sparkContext.broadcast(index.pivots)
    schema = arrow_schema(_HIT_SCHEMA)

    def search_block(rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        if not len(query_rows):
            return schema.empty_table()
        query_ids = query_rows["query_id"].to_numpy()
        min_scores = query_rows["floor"].to_numpy()
        queries = _to_matrix(query_rows["vector"], broadcast.value.shape[1])
        ids, scores = Shard(rows, broadcast.value).top(
            queries, min_scores, k, query_ids if skip_own else None
        )
        is_hit = (scores > _LOWEST) & (scores >= min_scores[:, None])
        return pa.table(
            [query_ids[np.nonzero(is_hit)[0]], ids[is_hit], scores[is_hit]],
            schema=schema,
        )

    blocks = routes.groupBy("shard").agg(
        ceil(F.count("*") / queries_per_task).alias("blocks")
    )
    replicas = index.rows.join(blocks, "shard").withColumn(
        "block", expr("explode(sequence(0L, blocks - 1))")
    )
    salted = routes.join(blocks, "shard").withColumn(
        "block", expr("pmod(xxhash64(query_id), blocks)")
    )
    # Re-alias the columns to avoid ambiguous references, since both sides of the cogroup share lineage.
    salted = salted.toDF(*salted.columns)
    return (
        replicas.groupBy("shard", "block")
        .cogroup(salted.groupBy("shard", "block"))
        .applyInArrow(search_block, _HIT_SCHEMA)
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], cells_per_row: int
) -> Iterator[pa.RecordBatch]:
    batch_size = max(1, _CELLS_PER_BATCH // cells_per_row)
    return (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``dim``. Extra query components would only multiply zeros."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=dim)) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles if no sum can exceed 2^53 and Python integers otherwise."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < 2**53:
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ vectors.astype(object).T, _LOWEST + 1, _HIGHEST
    ).astype(np.int64)


def _fit_pivots(sample: np.ndarray, num_pivots: int, iterations: int = 8) -> np.ndarray:
    """Fit pivots with a few k-means iterations. Any pivots give correct results; centroids tighten the bounds."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = np.unique(sample[:num_pivots], axis=0)
    for _ in range(iterations):
        nearest = _distances(sample, pivots).argmin(axis=1)
        pivots = np.stack(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots
