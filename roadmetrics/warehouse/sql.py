"""DuckDB reference SQL that computes the expected results of the warehouse jobs from the input tables."""

from roadmetrics.sql import WITH_DETAIL, cleaned_detail_sql, mean, percent

_MEANS = f"{mean('speed')} AS avg_speed, {mean('exponent')} AS avg_exponent"

DETAIL_COLUMNS = """block_id, speed, golen, period, exponent, go_time, event_time, hour, weekday, weekday_name,
    is_weekend, time_slot, congestion_level, dt, quarter_hour"""

# The detail table after all reloads: each day comes from the latest batch with rows for that day.
_WITH_RELOADED_DETAIL = f"""
WITH loads AS (SELECT NULL::INT AS batch_no, * FROM readings UNION ALL BY NAME FROM refetched_readings),
detail AS (FROM ({cleaned_detail_sql("loads")}) QUALIFY batch_no IS NOT DISTINCT FROM max(batch_no) OVER (PARTITION BY dt))"""

_BLOCK_MART = f"""
SELECT block_id, count(*) AS total_records, {_MEANS},
    row_number() OVER (ORDER BY avg(exponent) DESC NULLS LAST, block_id)::INT AS rank_by_congestion
FROM detail GROUP BY 1"""

BUILD_DETAIL_TABLE = f"{WITH_DETAIL} SELECT {DETAIL_COLUMNS} FROM detail"

RELOAD_DETAIL_DAYS = f"""{_WITH_RELOADED_DETAIL}
SELECT dt, block_id, batch_no AS source_batch,
    count(*) AS record_count, avg(speed) AS avg_speed, avg(exponent) AS avg_exponent
FROM detail GROUP BY ALL"""

DATE_RANGE_REPORT = f"""{WITH_DETAIL}
SELECT block_id, count(DISTINCT dt) AS days_seen, count(*) AS record_count, {_MEANS},
    {percent("exponent > 8")} AS heavy_congestion_rate
FROM detail WHERE dt BETWEEN '2024-02-26' AND '2024-03-10' GROUP BY 1"""

INDEX_PER_DAY = f"""
SELECT dt AS stat_date, {mean("exponent")} AS avg_exponent, max(exponent) AS max_exponent, min(exponent) AS min_exponent
FROM detail GROUP BY 1"""

MART_INDEX_DAILY = WITH_DETAIL + INDEX_PER_DAY

MART_BLOCK_COMPREHENSIVE = WITH_DETAIL + _BLOCK_MART

# The TSV round trip is lossless.
EXPORT_MART_TSV = MART_BLOCK_COMPREHENSIVE

REFRESH_MARTS_AFTER_RELOAD = _WITH_RELOADED_DETAIL + _BLOCK_MART

MART_HOURLY_DETAILED = f"""{WITH_DETAIL}
SELECT hour, count(*) AS total_records, {_MEANS} FROM detail GROUP BY 1 ORDER BY 1"""

MART_WEEKDAY_WEEKEND = f"{WITH_DETAIL} SELECT day_type, count(*) AS total_records, {_MEANS} FROM detail GROUP BY 1"

MART_MONTHLY_TREND = f"{WITH_DETAIL} SELECT month, count(*) AS total_records, {_MEANS} FROM detail GROUP BY 1"

MART_PEAK_HOUR = f"""{WITH_DETAIL}
SELECT '早高峰' AS peak_type, '7:00-9:00' AS hour_range, {_MEANS} FROM detail WHERE time_slot = '早高峰'"""


def build_marts_sql(detail_cte: str, monthly: bool = False) -> str:
    """Build SQL that unions the marts into a common schema, using the given ``detail`` CTE."""
    marts = {
        "mart_index_daily": ("stat_date", MART_INDEX_DAILY),
        "mart_block_comprehensive": ("block_id", MART_BLOCK_COMPREHENSIVE),
        "mart_hourly_detailed": ("hour", MART_HOURLY_DETAILED),
        "mart_weekday_weekend": ("day_type", MART_WEEKDAY_WEEKEND),
        "mart_peak_hour": ("peak_type", MART_PEAK_HOUR),
    } | ({"mart_monthly_trend": ("month", MART_MONTHLY_TREND)} if monthly else {})
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT '{mart}' AS mart, {key}::VARCHAR AS row_key, * FROM ({statement.removeprefix(WITH_DETAIL)})"
        for mart, (key, statement) in marts.items()
    )
    return f"{detail_cte} SELECT mart, row_key, total_records, avg_speed, avg_exponent FROM ({union_sql})"


def build_corrected_detail_sql(target_relation: str) -> str:
    """Build SQL that returns the detail rows of ``target_relation`` with the feed upserted into them."""
    return f"""
    WITH winners AS (
        FROM ({cleaned_detail_sql("reading_feed")})
        QUALIFY row_number() OVER (
            PARTITION BY block_id, time_stamp, period ORDER BY arrived_at DESC, delivery_id DESC) = 1)
    FROM {target_relation} d ANTI JOIN winners w
    ON d.block_id = w.block_id AND d.time_stamp = w.time_stamp AND d.period IS NOT DISTINCT FROM w.period
    UNION ALL BY NAME FROM winners"""


BUILD_MARTS = build_marts_sql(WITH_DETAIL)

UPSERT_CORRECTIONS = f"""{WITH_DETAIL}
SELECT block_id, speed, golen, time_stamp, period, exponent, go_time, dt, delivery_id FROM ({build_corrected_detail_sql("detail")})"""

WAREHOUSE_IN_TIME_ZONE = f"""
SELECT dt, hour, weekday, time_slot, count(*) AS record_count, avg(speed) AS avg_speed, avg(exponent) AS avg_exponent
FROM ({cleaned_detail_sql("readings", "Australia/Adelaide")}) GROUP BY ALL"""

EXPIRE_OLD_DAYS = f"""{WITH_DETAIL}
SELECT block_id, month, count(*) FILTER (dt < '2024-03-11') AS expired_records,
    count(DISTINCT (dt, hour)) FILTER (dt < '2024-03-11') AS archive_rows, count(*) - expired_records AS kept_records,
    avg(speed) AS avg_speed, avg(exponent) AS avg_exponent, max(exponent) AS max_exponent
FROM detail GROUP BY 1, 2"""
