"""Query entry points for the analyses.

Each takes a SparkSession and a data directory, and returns a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from roadmetrics.analyses import blocks, distributions, overview, patterns, speeds
from roadmetrics.analyses.tallies import aggregate_hourly
from roadmetrics.cleaning import enrich
from roadmetrics.functions.labels import ULTRA_SLOW_SPEED
from roadmetrics.sources.tables import load_detail, load_readings


def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall statistics, including speed percentiles and travel totals."""
    return overview.basic_stats(load_detail(spark, data_dir))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncongested percentage, the worst and best weekday, and weekend vs. workday speed."""
    return overview.key_findings(load_detail(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations between speed, congestion index, travel time and distance."""
    return overview.measure_correlations(load_detail(spark, data_dir))


def anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and rates of ultra-slow, ultra-fast and extremely congested readings."""
    return overview.anomaly_rates(load_detail(spark, data_dir))


def congestion_dist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of readings by congestion level."""
    return distributions.congestion_dist(load_detail(spark, data_dir))


def index_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and mean speed per congestion index bin."""
    return distributions.index_histogram(load_detail(spark, data_dir))


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a nine-bin speed histogram."""
    return distributions.speed_histogram(load_detail(spark, data_dir))


def speed_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of readings across the five speed grades."""
    return distributions.speed_grades(load_detail(spark, data_dir))


def time_slot_dist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of readings across morning peak, evening peak and off-peak."""
    return distributions.time_slot_dist(load_detail(spark, data_dir))


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic metrics per hour of day, including median, maximum and minimum speed."""
    return patterns.hourly_pattern(load_detail(spark, data_dir))


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hours of day with the most readings."""
    return patterns.busiest_hours(load_detail(spark, data_dir))


def slowest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hours of day with the lowest mean speed."""
    return patterns.slowest_hours(load_detail(spark, data_dir))


def quarter_hour_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic metrics per 15-minute interval of the day."""
    return patterns.quarter_hour_pattern(load_detail(spark, data_dir))


def hourly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-to-day variation in volume for each hour of day."""
    return patterns.hourly_volatility(aggregate_hourly(load_readings(spark, data_dir)))


def peak_period_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare peak and off-peak periods by hourly volume, speed and congestion index."""
    return patterns.peak_period_table(aggregate_hourly(load_readings(spark, data_dir)))


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic metrics and the heavy congestion rate per day of week."""
    return patterns.weekday_pattern(aggregate_hourly(load_readings(spark, data_dir)))


def weekend_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic metrics for weekends and workdays."""
    return patterns.weekend_compare(aggregate_hourly(load_readings(spark, data_dir)))


def weekend_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between weekend and workday metrics."""
    return patterns.weekend_diff(aggregate_hourly(load_readings(spark, data_dir)))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, speed, congestion index and peak-hour speeds."""
    return patterns.daily_trend(aggregate_hourly(load_readings(spark, data_dir)))


def most_congested_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most congested blocks among those with more than 10,000 readings."""
    return blocks.most_congested_blocks(load_detail(spark, data_dir))


def busiest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten blocks with the most readings."""
    return blocks.busiest_blocks(load_detail(spark, data_dir))


def ultra_slow_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five blocks with the most readings below 10 km/h."""
    # Filter on the raw speed: a predicate on the cleaned speed is not pushed down to the Parquet reader.
    slow_df = load_readings(spark, data_dir).filter(f"speed < {ULTRA_SLOW_SPEED}")
    return blocks.ultra_slow_blocks(enrich(slow_df))


def daily_worst_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most congested blocks for each day and time slot."""
    return blocks.daily_worst_blocks(load_readings(spark, data_dir))


def weekly_rank_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's weekly congestion rank and its week-over-week change."""
    return blocks.weekly_rank_shifts(load_readings(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drill-down cube over block, month, day type and time slot."""
    return blocks.traffic_cube(load_readings(spark, data_dir))


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's travel time and planning time indices, relative to its free-flow speed."""
    return speeds.travel_time_reliability(load_readings(spark, data_dir))


def congestion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle kilometres, vehicle hours and delay hours per block and month."""
    return speeds.congestion_delay(load_readings(spark, data_dir))


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose speed is an outlier for their block, day type and hour."""
    return speeds.speed_outliers(load_readings(spark, data_dir))


def approx_block_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate speed percentiles per block, weekday and hour."""
    return speeds.approx_block_speed_percentiles(load_detail(spark, data_dir))
