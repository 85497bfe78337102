"""Exact correlation search over sparse time series, without materializing a row per pair.

Correlation over only the shared timestamps of two series does not satisfy the triangle inequality,
but the angle between the zero-filled series does, and its cosine bounds the correlation. Series are
therefore grouped into tiles of similar coverage and shape. Tile pairs that share too few timestamps,
or that fail the cosine bound, are pruned before their series are fetched. Each remaining pair is
correlated in one task with a few matrix products. The cost is still quadratic if nearly all series
are similar or very sparse.

``series`` has one row per ``id`` with the arrays ``times`` (integers) and ``values``.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    lit,
    pandas_udf,
    size,
    struct,
    xxhash64,
)

from roadmetrics.operators.joins import look_up
from roadmetrics.operators.ordering import with_running_total
from roadmetrics.storage import checkpoint

SERIES_PER_TILE = 2048
POINTS_PER_TILE = 4_000_000

# Series are clustered by shape around sampled representatives. The cluster count affects only pruning efficiency.
MIN_SHAPES, MAX_SHAPES, SHAPE_SAMPLE = 4, 32, 128

# Batch dimensions for one matrix product.
SERIES_PER_STRIP = 256
TIMES_PER_PRODUCT = 1024

# A variance this small relative to the mean square is treated as rounding error in a constant series.
ZERO_VARIANCE_THRESHOLD = 1e-12

_FLOAT_TOLERANCE = 1e-6
_TILE_SUMMARY_SCHEMA = (
    "tile bigint, times array<bigint>, centre array<double>, radius double, "
    "shortest bigint, top_energy array<double>"
)


@dataclass(frozen=True)
class CorrelationRule:
    """Minimum Pearson correlation and number of shared timestamps for an edge between two series."""

    min_correlation: float
    min_shared: int

    def __post_init__(self) -> None:
        if self.min_correlation <= 0 or self.min_shared < 2:
            raise ValueError(
                "a link needs a positive correlation over at least two times"
            )


def collect_series(
    points: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Collect rows that are unique per key and time into one series per key and ``group_cols``.

    Series length is bounded by the time range: a year of hourly data takes 140 kB.
    """
    return (
        points.groupBy(col(key_col).alias("id"), *group_cols)
        .agg(collect_list(struct(time_col, value_col)).alias("points"))
        .selectExpr(
            "id",
            *group_cols,
            f"points.{time_col} AS times",
            f"points.{value_col} AS values",
        )
    )


def assign_tiles(
    series: DataFrame, rule: CorrelationRule, tile_size: int = SERIES_PER_TILE
) -> DataFrame:
    """Drop series that are constant or too short to have an edge, and assign a ``tile`` to the rest.

    Each series is assigned to its most similar representative. Each resulting cluster is sorted by
    bucketed median timestamp, then by series length, and split into tiles.
    """
    eligible_df = series.where(
        f"size(times) >= {rule.min_shared} AND array_max(values) - array_min(values) > 1e-12"
    )
    sample = (
        eligible_df.orderBy(xxhash64("id")).limit(SHAPE_SAMPLE).toArrow().to_pandas()
    )
    representatives = _select_representative_series(
        sample, min(max(2 * eligible_df.count() // tile_size, MIN_SHAPES), MAX_SHAPES)
    )

    @pandas_udf("int")
    def assign_cluster(times: pd.Series, values: pd.Series) -> pd.Series:
        pdf = pd.DataFrame({"times": times, "values": values})
        return pd.Series(
            np.concatenate(
                [
                    _Points(strip).cosines(representatives).argmax(axis=1)
                    for strip in _iter_strips(pdf)
                ]
            )
        )

    weight = greatest(size("times"), lit(POINTS_PER_TILE // tile_size))
    order_by = [
        expr(f"sort_array(times)[int(size(times) / 2)] DIV {TIMES_PER_PRODUCT}"),
        size("times"),
        "id",
    ]
    cumulative_df = with_running_total(
        eligible_df.withColumn("shape", assign_cluster("times", "values")),
        "filled",
        weight,
        order_by,
        ["shape"],
    )
    return checkpoint(
        cumulative_df.selectExpr(
            "id",
            "times",
            "values",
            f"xxhash64(shape, filled DIV {POINTS_PER_TILE}) tile",
        )
    )


def find_candidate_tile_pairs(tiled_df: DataFrame, rule: CorrelationRule) -> DataFrame:
    """Return each ``left_tile`` and ``right_tile`` that may share an edge, with the minimum cosine similarity required."""

    @pandas_udf("double")
    def compute_min_cosine(left: pd.DataFrame, right: pd.DataFrame) -> pd.Series:
        pairs = zip(left.to_dict("records"), right.to_dict("records"))
        return pd.Series(
            [
                _min_required_cosine(left_tile, right_tile, rule)
                for left_tile, right_tile in pairs
            ],
            dtype=float,
        )

    tile_summaries = checkpoint(
        tiled_df.groupBy("tile").applyInPandas(_summarize_tile, _TILE_SUMMARY_SCHEMA)
    ).select(struct("*"))
    overlap_condition = "one.times[0] <= element_at(other.times, -1) AND other.times[0] <= element_at(one.times, -1)"
    return (
        tile_summaries.toDF("one")
        .hint("shuffle_replicate_nl")
        .join(
            tile_summaries.toDF("other"),
            expr(f"one.tile <= other.tile AND {overlap_condition}"),
        )
        .select(
            "one.tile",
            "other.tile",
            compute_min_cosine.asNondeterministic()("one", "other"),
        )
        .toDF("left_tile", "right_tile", "needed")
        .where("needed IS NOT NULL")
    )


def summarize_correlation_edges(
    series: DataFrame, rule: CorrelationRule, tile_size: int = SERIES_PER_TILE
) -> DataFrame:
    """Summarize the correlation edges per series, as edges may far outnumber series.

    Each batch of edges that a task finds produces one row per connected ``id``: ``links`` is its
    degree within the batch, and ``root`` is the smallest id in its component within the batch.
    """

    def summarize_tile_pair(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id", ignore_index=True)
        left, right = (pdf[pdf["tile"] == tile] for tile in key[:2])
        ids = pdf["id"].to_numpy()
        summaries = [pd.DataFrame()]
        for src, dst in _iter_edges(left, right, rule, needed=key[2]):
            degree = np.bincount(np.concatenate([src, dst]), minlength=len(ids))
            roots = ids[_label_connected_components(len(ids), src, dst)]
            summaries.append(
                pd.DataFrame({"id": ids, "root": roots, "links": degree})[degree > 0]
            )
        return pd.concat(summaries)

    tiled_df = assign_tiles(series, rule, tile_size)
    pairs_by_tile = find_candidate_tile_pairs(tiled_df, rule).withColumn(
        "tile", expr("explode(array_distinct(array(left_tile, right_tile)))")
    )
    grouped_by_pair = look_up(tiled_df, pairs_by_tile, ["tile"]).groupBy(
        "left_tile", "right_tile", "needed"
    )
    return grouped_by_pair.applyInPandas(
        summarize_tile_pair, "id string, root string, links bigint"
    )


class _Points:
    """Mean-centred, L2-normalized series, stored in sparse coordinate format and sorted by time."""

    def __init__(self, series: pd.DataFrame):
        lengths = series["times"].map(len).to_numpy()
        times = np.concatenate(series["times"].tolist())
        rows = np.repeat(np.arange(len(series)), lengths)
        values = np.concatenate(series["values"].tolist())
        values = values - (np.bincount(rows, values) / lengths)[rows]
        values /= np.sqrt(np.bincount(rows, values**2))[rows]
        order = np.argsort(times)
        self.count = len(series)
        self.rows = rows[order]
        self.times = times[order]
        self.values = values[order]
        self.distinct_times = self.times[
            np.flatnonzero(np.diff(self.times, prepend=self.times[0] - 1))
        ]

    def beside(self, other: "_Points") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield zero-filled values and a presence mask for both sides, aligned on each chunk of shared timestamps."""
        common_times = np.intersect1d(
            self.distinct_times, other.distinct_times, assume_unique=True
        )
        for start in range(0, len(common_times), TIMES_PER_PRODUCT):
            chunk_times = common_times[start : start + TIMES_PER_PRODUCT]
            yield self._dense(chunk_times), other._dense(chunk_times)

    def cosines(self, other: "_Points") -> np.ndarray:
        return sum(
            (x @ y.T for (x, _), (y, _) in self.beside(other)),
            np.zeros((self.count, other.count)),
        )

    def _dense(self, chunk_times: np.ndarray) -> np.ndarray:
        starts, ends = (
            np.searchsorted(self.times, chunk_times, side) for side in ("left", "right")
        )
        columns = np.repeat(np.arange(len(chunk_times)), ends - starts)
        point_idx = np.arange(len(columns)) + (ends - np.cumsum(ends - starts))[columns]
        dense = np.zeros((2, len(chunk_times), self.count))
        (
            dense[0, columns, self.rows[point_idx]],
            dense[1, columns, self.rows[point_idx]],
        ) = (self.values[point_idx], 1)
        return dense.transpose(0, 2, 1)


def _iter_strips(series: pd.DataFrame) -> Iterator[pd.DataFrame]:
    return (
        series.iloc[start : start + SERIES_PER_STRIP]
        for start in range(0, len(series), SERIES_PER_STRIP)
    )


def _select_representative_series(sample: pd.DataFrame, count: int) -> _Points | None:
    """Select up to ``count`` dissimilar series by farthest-first traversal."""
    if sample.empty:
        return None
    cosines = _Points(sample).cosines(_Points(sample))
    selected = [0]
    while len(selected) < min(count, len(sample)):
        selected.append(cosines[selected].max(axis=0).argmin())
    return _Points(sample.iloc[selected])


def _summarize_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Return a tile's timestamps, bounding cone and maximum energy (sum of squares) in any n points of one series."""
    points = _Points(tile)
    time_idx = np.searchsorted(points.distinct_times, points.times)
    centre = np.bincount(time_idx, points.values)
    centre /= max(np.linalg.norm(centre), ZERO_VARIANCE_THRESHOLD)
    min_cosine = np.bincount(points.rows, points.values * centre[time_idx]).min()
    lengths = np.bincount(points.rows)
    top_energy = np.zeros(lengths.max() + 1)
    for energy in np.split(
        points.values[np.argsort(points.rows)] ** 2, np.cumsum(lengths)[:-1]
    ):
        top_energy[1 : len(energy) + 1] = np.maximum(
            top_energy[1 : len(energy) + 1], np.cumsum(np.sort(energy)[::-1])
        )
    radius = math.acos(min(min_cosine, 1)) if min_cosine > _FLOAT_TOLERANCE else math.pi
    top_energy = np.maximum.accumulate(top_energy)
    return pd.DataFrame(
        [
            (
                tile["tile"].iloc[0],
                points.distinct_times,
                centre,
                radius,
                lengths.min(),
                top_energy,
            )
        ]
    )


def _min_required_cosine(
    left: Mapping, right: Mapping, rule: CorrelationRule
) -> float | None:
    """Return the minimum cosine similarity for an edge between two tiles, or None if no edge is possible.

    Dropping the timestamps missing from the other series removes at most ``top_energy`` of a
    series' energy and, by the Cauchy-Schwarz inequality, shifts its mean by a bounded amount. This
    limits how much the correlation over the shared timestamps can exceed the cosine similarity.
    """
    common_times, left_idx, right_idx = np.intersect1d(
        left["times"], right["times"], assume_unique=True, return_indices=True
    )
    if len(common_times) < rule.min_shared:
        return None
    union_size = len(left["times"]) + len(right["times"]) - len(common_times)
    min_overlap = max(
        left["shortest"] + right["shortest"] - union_size, rule.min_shared
    )
    variance_product = offset_product = 1.0
    for tile, other_tile in ((left, right), (right, left)):
        max_dropped = max(
            min(
                union_size - other_tile["shortest"],
                len(tile["top_energy"]) - 1 - min_overlap,
            ),
            0,
        )
        variance_product *= max(
            1 - tile["top_energy"][max_dropped] * (1 + max_dropped / min_overlap), 0
        )
        offset_product *= tile["top_energy"][max_dropped] * max_dropped / min_overlap
    min_cosine = (
        rule.min_correlation * math.sqrt(variance_product)
        - math.sqrt(offset_product)
        - _FLOAT_TOLERANCE
    )
    centre_angle = math.acos(
        np.clip(left["centre"][left_idx] @ right["centre"][right_idx], -1, 1)
    )
    return (
        min_cosine
        if math.cos(max(centre_angle - left["radius"] - right["radius"], 0))
        >= min_cosine
        else None
    )


def _iter_edges(
    left: pd.DataFrame, right: pd.DataFrame, rule: CorrelationRule, needed: float
) -> Iterator[np.ndarray]:
    """Yield the edges between two tiles as pairs of index labels, one strip of the left tile at a time."""
    right_points = _Points(right)
    is_same_tile = left.index.equals(right.index)
    for strip in _iter_strips(left):
        is_candidate = _Points(strip).cosines(right_points) >= needed
        if is_same_tile:
            is_candidate &= strip.index.to_numpy()[:, None] < right.index.to_numpy()
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        if row_mask.any():
            right_candidates = (
                right_points if col_mask.all() else _Points(right[col_mask])
            )
            left_idx, right_idx = np.nonzero(
                _compute_adjacency_matrix(
                    _Points(strip[row_mask]), right_candidates, rule
                )
                & is_candidate[row_mask][:, col_mask]
            )
            yield np.stack(
                [strip.index[row_mask][left_idx], right.index[col_mask][right_idx]]
            )


def _compute_adjacency_matrix(
    left: _Points, right: _Points, rule: CorrelationRule
) -> np.ndarray:
    """Return a boolean matrix of the series pairs that satisfy ``rule``. Undefined correlations produce no edge."""
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums = np.zeros(
        (6, left.count, right.count)
    )
    for (x, has_x), (y, has_y) in left.beside(right):
        for total, a, b in zip(
            sums, [has_x, x, has_x, x * x, has_x, x], [has_y, has_y, y, has_y, y * y, y]
        ):
            total += a @ b.T
    scaled_var_x = n * sum_xx - sum_x**2
    scaled_var_y = n * sum_yy - sum_y**2
    has_variance = (scaled_var_x > ZERO_VARIANCE_THRESHOLD * n * sum_xx) & (
        scaled_var_y > ZERO_VARIANCE_THRESHOLD * n * sum_yy
    )
    correlation = (n * sum_xy - sum_x * sum_y) / np.sqrt(
        np.where(has_variance, scaled_var_x * scaled_var_y, np.nan)
    )
    return (n >= rule.min_shared) & (correlation >= rule.min_correlation)


def _label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
        labels = labels[labels]
    return labels
