"""Week-ahead hourly speed forecasts from each block's recent seasonal profile."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, greatest, lit

from roadmetrics.cleaning import readings_with_measured_speed
from roadmetrics.functions import clock
from roadmetrics.models.speed_curve import VALID_SPEED_RANGE
from roadmetrics.storage import checkpoint

HOURS_PER_WEEK = 168
TIME_OF_WEEK = ["is_weekend", "hour"]

# Weights decay exponentially so forecasts adapt to changes such as road works. The floor keeps them positive.
HALF_LIFE_HOURS = 2 * HOURS_PER_WEEK
MIN_WEIGHT = 1e-6

# Weight of the network-wide seasonal prior, relative to one undecayed hour of the block's own data.
PRIOR_WEIGHT = 0.2


def forecast_hourly_speed(
    raw: DataFrame, first_day: str, horizon_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Forecast hourly speeds from midnight of ``first_day`` using only earlier rows, and join the actuals.

    Each prediction is the block's recency-weighted mean for that hour and day type. With sparse
    history, it shrinks toward the block's overall level times the network-wide seasonal factor.
    ``baseline_speed`` is a naive benchmark: the block's unweighted mean speed.
    """
    first_hour = clock.day_number(first_day) * (clock.DAY_SECONDS // clock.HOUR_SECONDS)
    end_ms = (
        clock.midnight_epoch_ms(first_day) + horizon_hours * clock.HOUR_SECONDS * 1000
    )
    hourly = checkpoint(
        readings_with_measured_speed(raw.filter(col("time_stamp") < end_ms))
        .groupBy("block_id", "hour_no")
        .agg(avg("speed").alias("speed"), count("*").alias("readings"))
    )
    profiles = _seasonal_profiles(
        _with_calendar(hourly.filter(col("hour_no") < first_hour)), first_hour
    )
    seasonal_factors = profiles.groupBy(TIME_OF_WEEK).agg(
        expr("sum(total / level) / sum(weight) AS rhythm")
    )
    forecast_grid = (
        profiles.groupBy("block_id")
        .agg(
            F.min("level").alias("level"),
            expr("sum(speed_sum) / sum(readings) AS baseline_speed"),
        )
        .withColumn(
            "hour_no",
            expr(
                f"explode(sequence({first_hour}L, {first_hour + horizon_hours - 1}L))"
            ),
        )
    )
    prior = f"{PRIOR_WEIGHT} * level * coalesce(rhythm, 1)"
    return (
        _with_calendar(forecast_grid)
        .join(profiles.drop("level"), ["block_id", *TIME_OF_WEEK], "left")
        # Safe to broadcast: at most 48 rows (24 hours x 2 day types).
        .join(broadcast(seasonal_factors), TIME_OF_WEEK, "left")
        .join(
            hourly.filter(col("hour_no") >= first_hour), ["block_id", "hour_no"], "left"
        )
        .selectExpr(
            "block_id",
            "event_time AS hour_start",
            f"(coalesce(total, 0) + {prior}) / (coalesce(weight, 0) + {PRIOR_WEIGHT}) AS predicted_speed",
            "speed AS actual_speed",
            "baseline_speed",
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and its baseline over hours with a measured speed."""
    return forecast.selectExpr(
        "count(actual_speed) AS measured_hours",
        "avg(abs(predicted_speed - actual_speed)) AS model_error",
        "avg(abs(baseline_speed - actual_speed)) AS baseline_error",
    )


def _seasonal_profiles(history: DataFrame, first_hour: int) -> DataFrame:
    """Compute weighted and unweighted sums per block and time of week, and the block's weighted mean (``level``)."""
    block_window = Window.partitionBy("block_id")
    weight = greatest(
        expr(f"pow(0.5, ({first_hour} - hour_no) / {HALF_LIFE_HOURS})"), lit(MIN_WEIGHT)
    )
    clipped_speed = expr("least(greatest(speed, {}), {})".format(*VALID_SPEED_RANGE))
    return (
        history.groupBy("block_id", *TIME_OF_WEEK)
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * clipped_speed).alias("total"),
            F.sum("readings").alias("readings"),
            expr("sum(readings * speed) AS speed_sum"),
        )
        .withColumn(
            "level",
            F.sum("total").over(block_window) / F.sum("weight").over(block_window),
        )
    )


def _with_calendar(hourly: DataFrame) -> DataFrame:
    return clock.with_calendar(hourly, col("hour_no") * clock.HOUR_SECONDS)
