"""Log-linear model of a block's speed as a function of its congestion index.

Each index point reduces speed by roughly the same percentage on every road type, so

    ln(speed) = free_log_speed(block) + slope * index

with a single network-wide slope. Imputation, level prediction and fault detection all use this model.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
)

from roadmetrics.cleaning import DEFAULT_SPEED
from roadmetrics.operators.sizes import broadcast_if_small
from roadmetrics.storage import checkpoint
from roadmetrics.warehouse.catalog import Warehouse

# Speeds outside this range (km/h) indicate a faulty sensor or the wrong unit and are excluded from the fit.
VALID_SPEED_RANGE = (1, 180)

# Per-block parameters. Blocks unseen in training fall back to the network-wide values.
BLOCK_PARAM_COLUMNS = ["free_log_speed", "typical_log_speed", "typical_index"]


def with_log_speeds(readings: DataFrame) -> DataFrame:
    """Add the log of measured and implied speed (length / travel time) to enriched readings, or null if invalid."""

    def log_if_valid(speed_sql: str) -> Column:
        return expr(
            "IF({0} BETWEEN {1} AND {2}, ln({0}), NULL)".format(
                speed_sql, *VALID_SPEED_RANGE
            )
        )

    implied_speed = "IF(go_time > 0, 3.6D * golen / go_time, NULL)"
    return readings.withColumns(
        {
            "log_speed": log_if_valid("measured_speed"),
            "log_implied": log_if_valid(implied_speed),
        }
    )


@dataclass(frozen=True)
class SpeedCurves:
    """Fitted speed curves: a table of per-block parameters and a single-row table of network-wide parameters."""

    blocks: DataFrame
    network: DataFrame

    @classmethod
    def fit(cls, readings: DataFrame) -> "SpeedCurves":
        """Fit the curves to enriched readings in one pass."""
        # Cap the residual so that occasional stuck speeds do not inflate the implied speed's error.
        implied_residual = expr(
            "IF(abs(log_speed - log_implied) > 0.1, 0.1D, log_speed - log_implied)"
        )
        moments = checkpoint(
            with_log_speeds(readings)
            .groupBy("block_id")
            .agg(
                avg("log_speed").alias("typical_log_speed"),
                avg("exponent").alias("typical_index"),
                regr_count("log_speed", "exponent").alias("pairs"),
                regr_avgx("log_speed", "exponent").alias("mean_x"),
                regr_avgy("log_speed", "exponent").alias("mean_y"),
                regr_sxx("log_speed", "exponent").alias("xx"),
                regr_sxy("log_speed", "exponent").alias("xy"),
                regr_syy("log_speed", "exponent").alias("yy"),
                avg(implied_residual**2).alias("implied_error"),
            )
        )
        slope = "IF(sum(xx) > 1e-9, sum(xy) / sum(xx), 0)"
        curve_mse = (
            f"greatest(try_divide(sum(yy) - {slope} * sum(xy), sum(pairs)), 1e-6)"
        )
        typical_log_speed = (
            f"coalesce(avg(typical_log_speed), {math.log(DEFAULT_SPEED)})"
        )
        network_params = checkpoint(
            moments.selectExpr(
                f"{slope} AS slope",
                f"coalesce(avg(mean_y) - {slope} * avg(mean_x), {typical_log_speed}) AS free_log_speed",
                f"{typical_log_speed} AS typical_log_speed",
                "coalesce(avg(typical_index), 0) AS typical_index",
                f"coalesce({curve_mse} / ({curve_mse} + avg(implied_error)), 1) AS implied_weight",
            )
        )
        free_log_speed = col("mean_y") - col("mean_x") * network_params.first().slope
        return cls(
            moments.withColumn("free_log_speed", free_log_speed).select(
                "block_id", *BLOCK_PARAM_COLUMNS
            ),
            network_params,
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> "SpeedCurves":
        """Load the curves saved under ``name``."""
        return cls(warehouse.read(f"{name}_blocks"), warehouse.read(f"{name}_network"))

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Overwrite the block and network parameter tables for ``name``."""
        warehouse.replace(f"{name}_blocks", self.blocks)
        warehouse.replace(f"{name}_network", self.network)

    def attach(self, readings: DataFrame) -> DataFrame:
        """Add log speeds and curve parameters to enriched readings; ``has_curve`` flags blocks with their own fit."""
        network_params = self.network.first()
        return (
            with_log_speeds(readings)
            .join(broadcast_if_small(self.blocks), "block_id", "left")
            .withColumns(
                {
                    "has_curve": isnotnull("free_log_speed"),
                    "slope": lit(network_params.slope),
                    "implied_weight": lit(network_params.implied_weight),
                    **{
                        name: coalesce(name, lit(network_params[name]))
                        for name in BLOCK_PARAM_COLUMNS
                    },
                }
            )
        )
