"""Entry points for the time-series queries.

Each takes a SparkSession and a data directory, and returns a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from roadmetrics.sources.tables import load_readings
from roadmetrics.timeseries import habits, jams


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return congestion episodes with their start time, end time and severity."""
    return jams.congestion_episodes(load_readings(spark, data_dir))


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute transition probabilities between congestion levels."""
    return jams.level_transitions(load_readings(spark, data_dir))


def block_peak_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most congested hour for each block and day."""
    return jams.block_peak_window(load_readings(spark, data_dir))


def recurring_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times of day when a block is congested on most days."""
    return habits.recurring_bottlenecks(load_readings(spark, data_dir))


def daily_network_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's deviation from the block baselines and the share of blocks affected."""
    return habits.daily_network_shift(load_readings(spark, data_dir))
