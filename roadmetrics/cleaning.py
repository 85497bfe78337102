"""Clean raw readings into detail rows. All transformations are row-level, so batch and streaming jobs share them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from roadmetrics.functions import clock, labels
from roadmetrics.functions.numbers import finite_or_null
from roadmetrics.schemas import DETAIL_COLUMNS, MEASURES

DEFAULT_SPEED = 30.0
MIN_INDEX, MAX_INDEX = 0, 10

# Range of timestamps that fall in the local years 1900 to 9999 after truncation toward zero to seconds.
MIN_TIMESTAMP_MS = clock.midnight_epoch_ms("1900-01-01") - 999
MAX_TIMESTAMP_MS = clock.midnight_epoch_ms("9999-12-31") + clock.DAY_SECONDS * 1000 - 1


def has_key(zone: str | None = None) -> Column:
    """Check that a raw row has a block ID and an in-range timestamp. The result is never null."""
    if zone:
        min_second = clock.day_number("1900-01-01") * clock.DAY_SECONDS
        max_second = (clock.day_number("9999-12-31") + 1) * clock.DAY_SECONDS - 1
        in_range = clock.local_second("time_stamp", zone).between(
            min_second, max_second
        )
        return expr("block_id IS NOT NULL AND time_stamp IS NOT NULL") & in_range
    return expr(
        f"block_id IS NOT NULL AND time_stamp IS NOT NULL AND time_stamp BETWEEN {MIN_TIMESTAMP_MS} AND {MAX_TIMESTAMP_MS}"
    )


def filter_valid_readings(raw_df: DataFrame, zone: str | None = None) -> DataFrame:
    """Drop rows without a valid key and replace non-finite measures with null."""
    return raw_df.filter(has_key(zone)).withColumns(
        {name: finite_or_null(name) for name in MEASURES}
    )


def enrich(
    raw_df: DataFrame, default_speed: float = DEFAULT_SPEED, zone: str | None = None
) -> DataFrame:
    """Clean readings and add the congestion level and all calendar columns, keeping other input columns.

    Where ``speed`` is missing or not positive, it is filled with ``default_speed`` and
    ``measured_speed`` is null. Missing lengths and travel times become 0. The congestion index is clamped
    to its valid range; a null index stays null. Calendar columns use ``zone``, which defaults to UTC+8.
    """
    cleaned_df = filter_valid_readings(raw_df, zone).withColumns(
        {
            "measured_speed": expr("IF(speed > 0, speed, NULL)"),
            "speed": expr(f"IF(speed > 0, speed, double({default_speed}))"),
            "golen": expr("coalesce(golen, 0)"),
            "go_time": expr("coalesce(go_time, 0)"),
            "exponent": expr(
                f"CASE WHEN exponent < {MIN_INDEX} THEN {MIN_INDEX} "
                f"WHEN exponent > {MAX_INDEX} THEN {MAX_INDEX} ELSE exponent END"
            ),
            "congestion_level": labels.congestion_level("exponent"),
        }
    )
    return clock.with_calendar(cleaned_df, clock.local_second("time_stamp", zone))


def to_detail(
    raw_df: DataFrame, default_speed: float = DEFAULT_SPEED, zone: str | None = None
) -> DataFrame:
    """Transform raw readings into detail table rows."""
    return enrich(raw_df, default_speed, zone).select(DETAIL_COLUMNS)


def readings_with_measured_speed(
    raw_df: DataFrame, zone: str | None = None
) -> DataFrame:
    """Return enriched readings whose speed came from the sensor rather than from the default."""
    return enrich(raw_df.filter("speed > 0 AND speed < double('Infinity')"), zone=zone)


def readings_with_index(raw_df: DataFrame) -> DataFrame:
    """Return enriched readings that have a finite congestion index."""
    return enrich(
        raw_df.filter(
            "exponent > double('-Infinity') AND exponent < double('Infinity')"
        )
    )
