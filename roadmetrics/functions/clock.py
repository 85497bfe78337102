"""Local time helpers that use integer arithmetic, so that results are independent of the session time zone.

``local_second`` counts seconds since 1970-01-01 00:00 in local wall-clock time. Slots, quarter hours,
hours and days are numbered from the same epoch. Jobs group by these numbers and convert them to
timestamps and strings only after aggregating, which is far cheaper than formatting every reading.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_utc_timestamp, unix_seconds

from roadmetrics.functions import labels

# Interval lengths in seconds.
SLOT_SECONDS = 300
QUARTER_HOUR_SECONDS = 900
HOUR_SECONDS = 3600
DAY_SECONDS = 86400

SLOTS_PER_DAY = DAY_SECONDS // SLOT_SECONDS
UTC_OFFSET = 8 * HOUR_SECONDS
EPOCH_DATE = date(1970, 1, 1)

# Computed from the timestamp's fields, because timestampdiff would depend on the session time zone.
ARRIVAL_MICROS = (
    f"(1000000 * (unix_date(date(arrived_at)) * {DAY_SECONDS}L + hour(arrived_at) * {HOUR_SECONDS} + minute(arrived_at) * 60)"
    " + bigint(1000000 * extract(SECOND FROM arrived_at)))"
)


def day_number(day: str) -> int:
    """Convert a yyyy-MM-dd date to days since the epoch."""
    return (date.fromisoformat(day) - EPOCH_DATE).days


def day_of_hour(hour_no: int) -> str:
    """Convert hours since the epoch to a yyyy-MM-dd date."""
    return (EPOCH_DATE + timedelta(days=hour_no // 24)).isoformat()


def midnight_epoch_ms(day: str) -> int:
    """Return the start of a local (UTC+8) day in epoch milliseconds."""
    return (day_number(day) * DAY_SECONDS - UTC_OFFSET) * 1000


def local_second(epoch_millis: str, zone: str | None = None) -> Column:
    """Truncate epoch milliseconds toward zero to seconds and convert them to local time in ``zone`` (default UTC+8)."""
    if zone is None:
        return expr(f"({epoch_millis}) DIV 1000 + {UTC_OFFSET}")
    # Clamp to about 30,000 years either side of the epoch, so that corrupt values cannot overflow a timestamp.
    utc_timestamp = expr(
        f"timestamp_seconds(least(greatest(({epoch_millis}) DIV 1000, {-(10**12)}), {10**12}))"
    )
    return unix_seconds(from_utc_timestamp(utc_timestamp, zone))


def arrival_hour_number() -> Column:
    """Return ``arrived_at`` as whole UTC hours since the epoch."""
    return interval_number(ARRIVAL_MICROS, HOUR_SECONDS * 10**6)


def interval_number(seconds_expr: str, interval_seconds: int) -> Column:
    """Return the index of the fixed-length interval that contains a local second."""
    return expr(f"floor(({seconds_expr}) / {interval_seconds})")


def start_time(interval_no: str, interval_seconds: int = 1) -> Column:
    """Return the wall-clock start time of the fixed-length interval with the given index."""
    return expr(start_time_sql(interval_no, interval_seconds))


def start_time_sql(interval_no: str, interval_seconds: int = 1) -> str:
    """Return ``start_time`` as a SQL string, for use in view definitions."""
    return f"timestampadd(SECOND, ({interval_no}) * {interval_seconds}L, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def day_number_to_date(day_no: str) -> Column:
    """Convert days since the epoch to a date."""
    return expr(f"date_from_unix_date(CAST({day_no} AS INT))")


def format_day(day_no: str) -> Column:
    """Format days since the epoch as yyyy-MM-dd."""
    return day_number_to_date(day_no).cast("string")


def format_month(day: str) -> Column:
    """Format a date or a yyyy-MM-dd string as yyyy-MM."""
    return expr(f"substring(CAST({day} AS STRING), 1, 7)")


def with_calendar(df: DataFrame, seconds_col: Column) -> DataFrame:
    """Add or overwrite all calendar columns derived from local epoch seconds.

    Spark prunes any that are not used downstream.
    """
    return (
        df.withColumn("local_second", seconds_col)
        .withColumns(
            {
                "slot_no": interval_number("local_second", SLOT_SECONDS),
                "quarter_no": interval_number("local_second", QUARTER_HOUR_SECONDS),
                "hour_no": interval_number("local_second", HOUR_SECONDS),
                "day_no": interval_number("local_second", DAY_SECONDS),
                "hour": expr(
                    f"CAST(pmod(local_second, {DAY_SECONDS}) DIV {HOUR_SECONDS} AS INT)"
                ),
                "quarter_hour": expr(
                    f"CAST(pmod(local_second, {HOUR_SECONDS}) DIV {QUARTER_HOUR_SECONDS} AS INT)"
                ),
                # Sunday is 1, and day 0 was a Thursday.
                "weekday": expr(
                    f"CAST(pmod(floor(local_second / {DAY_SECONDS}) + 4, 7) + 1 AS INT)"
                ),
            }
        )
        .withColumns(
            {
                "event_time": start_time("local_second"),
                "dt": format_day("day_no"),
                "weekday_name": labels.label_at("weekday", labels.WEEKDAYS),
                "is_weekend": expr("weekday IN (1, 7)"),
                "time_slot": labels.time_slot(),
            }
        )
    )
