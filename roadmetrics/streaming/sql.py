"""DuckDB reference queries for the expected output of each streaming job after all input is processed."""

from roadmetrics.sources.sql import PARSED_LINES
from roadmetrics.sql import cleaned_detail_sql, mean
from roadmetrics.warehouse.sql import DETAIL_COLUMNS

_DELAY = "(epoch_us(arrived_at) - 1000 * time_stamp::HUGEINT) / 1e6 AS delay"
_WITH_FEED = (
    f"WITH feed AS (SELECT *, {_DELAY} FROM ({cleaned_detail_sql('reading_feed')}))"
)
_QUARTER = "time_bucket(INTERVAL 15 MINUTE, event_time)"

STREAM_CSV_LANDING = f"""
WITH raw AS ({PARSED_LINES}), detail AS ({cleaned_detail_sql("raw")})
SELECT file_id, raw_rows, count(dt) AS loaded_rows, raw_rows - loaded_rows AS dropped_rows,
    min(dt) AS first_dt, max(dt) AS last_dt, avg(speed) AS avg_speed
FROM (SELECT file_id, count(*) AS raw_rows FROM raw GROUP BY 1) LEFT JOIN detail USING (file_id) GROUP BY 1, 2"""

STREAM_DETAIL_INGEST = (
    f"{_WITH_FEED} SELECT DISTINCT delivery_id, {DETAIL_COLUMNS} FROM feed"
)

STREAM_DAILY_MART = f"""{_WITH_FEED},
latest AS (
    FROM feed
    QUALIFY row_number() OVER (
        PARTITION BY block_id, time_stamp, period ORDER BY arrived_at DESC, delivery_id DESC) = 1)
SELECT dt AS stat_date, count(*) AS reading_count,
    {mean("exponent")} AS avg_exponent, max(exponent) AS max_exponent, min(exponent) AS min_exponent
FROM latest GROUP BY 1"""

STREAM_QUARTER_HOUR_WINDOWS = f"""{_WITH_FEED}
SELECT block_id, {_QUARTER} AS window_start,
    count(*) AS traffic_volume, avg(speed) AS avg_speed, avg(exponent) AS avg_exponent
FROM feed WHERE delay BETWEEN 0 AND 7200 GROUP BY 1, 2"""

STREAM_NETWORK_HOUR = f"""{_WITH_FEED}
SELECT {_QUARTER} - to_minutes(back) AS window_start, count(*) AS traffic_volume,
    count(DISTINCT block_id) AS active_blocks, avg(speed) AS avg_speed,
    count(*) FILTER (speed < 10) AS ultra_slow_count,
    count(*) FILTER (speed > 90) AS ultra_fast_count, count(*) FILTER (exponent > 9) AS extreme_congestion_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM feed) GROUP BY 1"""

STREAM_FEED_HEALTH = f"""
WITH messages AS (
    SELECT delivery_id, date_trunc('hour', arrived_at) AS arrival_hour, {_DELAY},
        block_id IS NOT NULL AND time_stamp IS NOT NULL AS has_key, count(*) AS copies
    FROM reading_feed GROUP BY ALL)
SELECT arrival_hour, sum(copies)::BIGINT AS received, count(*) AS messages,
    count(*) FILTER (NOT has_key) AS missing_key,
    count(*) FILTER (has_key AND delay < 0) AS from_future,
    count(*) FILTER (has_key AND delay BETWEEN 0 AND 7200) AS timely,
    count(*) FILTER (has_key AND delay > 7200) AS late,
    avg(delay) FILTER (has_key AND delay BETWEEN 0 AND 7200) AS avg_delay_seconds
FROM messages GROUP BY 1"""

STREAM_BLOCK_STATUS = f"""{_WITH_FEED}
SELECT block_id, delivery_id, event_time, speed, exponent, congestion_level FROM feed WHERE delay >= 0
QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY time_stamp DESC, arrived_at DESC, delivery_id DESC) = 1"""

STREAM_CONGESTION_ALERTS = f"""{_WITH_FEED},
heavy AS (
    SELECT block_id, event_time, max(exponent) AS exponent,
        date_diff('second', lag(event_time) OVER (PARTITION BY block_id ORDER BY event_time), event_time) AS gap
    FROM feed WHERE exponent > 8 AND delay BETWEEN 0 AND 7200 GROUP BY 1, 2)
SELECT block_id, min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) AS heavy_times, max(exponent) AS max_exponent
FROM (SELECT *, sum(if(gap <= 600, 0, 1)) OVER (PARTITION BY block_id ORDER BY event_time) AS stretch FROM heavy)
GROUP BY block_id, stretch HAVING count(*) >= 3"""

STREAM_BASELINE_DEVIATION = f"""{_WITH_FEED},
usual AS (
    SELECT block_id, is_weekend, hour, sum(measured_speed) AS total, count(measured_speed) AS n
    FROM ({cleaned_detail_sql("readings")}) GROUP BY 1, 2, 3 HAVING n >= 10)
SELECT DISTINCT delivery_id, block_id, event_time, speed, total / n AS usual_speed
FROM feed JOIN usual USING (block_id, is_weekend, hour) WHERE 10 * n * measured_speed < 7 * total"""
