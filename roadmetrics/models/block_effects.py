"""Congestion index adjusted for differences in when blocks report.

A cell is a block's mean index for one calendar hour. Cells are modeled as the overall mean plus a
block effect plus an hour effect, fitted by ridge regression.

Given the hour effects, each block effect depends only on that block's cells. Eliminating the block
effects leaves a linear system in the hour effects, solved by conjugate gradient with one pass over
the blocks per iteration. Only vectors with one entry per calendar hour are collected to the driver:
70 kB per year of data, regardless of the number of blocks and readings.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, expr

from roadmetrics.operators.correlation import collect_series
from roadmetrics.storage import checkpoint
from roadmetrics.timeseries.series import index_series


def adjusted_block_index(raw: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Return each block's mean hourly index, both unadjusted and adjusted for hour effects."""
    blocks = checkpoint(
        collect_series(
            index_series(raw, "hour_no"), "block_id", "hour_no", "exponent"
        ).selectExpr(
            "*",
            "bigint(size(times)) AS cell_count",
            "aggregate(values, 0D, (sum, cell) -> sum + cell) AS total",
        )
    )
    hour_totals = _hour_totals(blocks)
    hour_numbers = hour_totals["hour_no"].to_numpy()
    cell_counts = hour_totals["cells"].to_numpy()
    overall_mean = hour_totals["total"].sum() / max(cell_counts.sum(), 1)
    hour_effects = _conjugate_gradients(
        lambda effects: (cell_counts + 1) * effects
        - _absorbed_by_blocks(blocks, hour_numbers, effects),
        target=(
            hour_totals["total"]
            - hour_totals["absorbed"]
            - overall_mean * hour_totals["weight"]
        ).to_numpy(),
        diagonal=cell_counts + 1 - hour_totals["weight"].to_numpy(),
        tolerance=tolerance,
    )

    @arrow_udf("double")
    def expected_total(times: pa.Array) -> pa.Array:
        expected = (
            overall_mean
            + hour_effects[np.searchsorted(hour_numbers, times.flatten().to_numpy())]
        )
        return pa.array(
            np.bincount(times.value_parent_indices().to_numpy(), expected, len(times))
        )

    block_effects = blocks.withColumn(
        "effect", (col("total") - expected_total("times")) / (col("cell_count") + 1)
    )
    return block_effects.select(
        col("id").alias("block_id"),
        "cell_count",
        expr("total / cell_count").alias("raw_index"),
        (
            col("effect")
            - block_effects.agg(avg("effect")).scalar()
            + float(overall_mean)
        ).alias("adjusted_index"),
    )


def _hour_totals(blocks: DataFrame) -> pd.DataFrame:
    """Collect the constant terms of the linear system, one row per hour, sorted by hour."""
    totals = (
        blocks.withColumn("weight", 1 / (col("cell_count") + 1))
        .selectExpr(
            "inline(arrays_zip(times, values)) AS (hour_no, cell)", "total", "weight"
        )
        .groupBy("hour_no")
        .agg(
            count("*").alias("cells"),
            F.sum("cell").alias("total"),
            F.sum("weight").alias("weight"),
            expr("sum(weight * total)").alias("absorbed"),
        )
    )
    return totals.toArrow().to_pandas().sort_values("hour_no")


def _absorbed_by_blocks(
    blocks: DataFrame, hour_numbers: np.ndarray, hour_effects: np.ndarray
) -> np.ndarray:
    """Compute each block's regularized mean hour effect, then sum over the blocks reporting in each hour."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        absorbed = np.zeros(len(hour_numbers))
        for batch in batches:
            hour_idx = np.searchsorted(
                hour_numbers, batch["times"].flatten().to_numpy()
            )
            block_idx = batch["times"].value_parent_indices().to_numpy()
            block_means = np.bincount(block_idx, hour_effects[hour_idx]) / (
                np.bincount(block_idx) + 1
            )
            absorbed += np.bincount(hour_idx, block_means[block_idx], len(hour_numbers))
        nonzero_idx = np.flatnonzero(absorbed)
        yield pa.record_batch(
            {"position": nonzero_idx, "absorbed": absorbed[nonzero_idx]}
        )

    partial_sums = blocks.select("times").mapInArrow(
        aggregate_partition, "position bigint, absorbed double"
    )
    sums = (
        partial_sums.groupBy("position")
        .agg(F.sum("absorbed").alias("absorbed"))
        .toArrow()
    )
    return np.bincount(
        sums["position"].to_numpy(), sums["absorbed"].to_numpy(), len(hour_numbers)
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve ``matvec(x) = target`` by Jacobi-preconditioned conjugate gradient.

    The ridge penalty keeps all eigenvalues above 1, so the residual norm bounds the error.
    """
    solution, residual = np.zeros(len(target)), target
    direction = residual / diagonal
    rho = residual @ direction
    while np.linalg.norm(residual) > tolerance:
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        rho, rho_prev = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / rho_prev * direction
    return solution
