"""DuckDB SQL equivalents of the multi-step jobs, written against the input tables."""

from roadmetrics.analyses import sql as analyses
from roadmetrics.sources.sql import INGEST_API_PAGES, LOAD_RAW_CSV, VALIDATE_RAW_CSV
from roadmetrics.sql import WITH_DETAIL, cleaned_detail_sql, mean
from roadmetrics.streaming.sql import STREAM_BLOCK_STATUS, STREAM_CONGESTION_ALERTS
from roadmetrics.warehouse.sql import (
    INDEX_PER_DAY,
    MART_BLOCK_COMPREHENSIVE,
    MART_MONTHLY_TREND,
    build_corrected_detail_sql,
    build_marts_sql,
)

WAREHOUSE_END_TO_END = f"""
WITH raw AS ({INGEST_API_PAGES}), detail AS ({cleaned_detail_sql("raw")}),
days AS (
    SELECT dt AS stat_date, count(*) AS total_records, count(DISTINCT block_id) AS total_blocks,
        {mean("speed")} AS avg_speed
    FROM detail GROUP BY 1)
FROM days JOIN ({INDEX_PER_DAY}) USING (stat_date)"""

RUN_ANALYSIS_REPORT = " UNION ALL ".join(
    f"""SELECT '{name}' AS output_name, unnest({formats}) AS file_format, row_count, records_covered
        FROM (SELECT count(*) AS row_count, coalesce(sum({count_col}), 0)::BIGINT AS records_covered FROM ({query}))"""
    for name, formats, count_col, query in [
        (
            "hourly_pattern",
            ["parquet", "csv"],
            "traffic_volume",
            analyses.HOURLY_PATTERN,
        ),
        (
            "congestion_dist",
            ["parquet", "csv"],
            "record_count",
            analyses.CONGESTION_DIST,
        ),
        ("weekday_pattern", ["parquet"], "traffic_volume", analyses.WEEKDAY_PATTERN),
        (
            "most_congested_blocks",
            ["parquet", "csv"],
            "record_count",
            analyses.MOST_CONGESTED_BLOCKS,
        ),
        ("busiest_blocks", ["parquet"], "record_count", analyses.BUSIEST_BLOCKS),
        ("time_slot_dist", ["parquet"], "record_count", analyses.TIME_SLOT_DIST),
        ("speed_histogram", ["parquet"], "count", analyses.SPEED_HISTOGRAM),
        ("weekend_compare", ["csv"], "total_records", analyses.WEEKEND_COMPARE),
        ("summary_report", ["json"], "total_records", analyses.BASIC_STATS),
    ]
)

SUMMARY_REPORT = f"""
SELECT total_records, total_blocks, {{'start': start_date, 'end': end_date}} AS date_range,
    avg_speed, avg_exponent, p50_speed, p95_speed,
    (SELECT coalesce(
        list({{'level': congestion_level, 'percentage': percentage}} ORDER BY record_count DESC, congestion_level), [])
     FROM ({analyses.CONGESTION_DIST})) AS congestion_distribution,
    (SELECT coalesce(list({{'hour': hour, 'volume': traffic_volume}} ORDER BY traffic_volume DESC, hour), [])
     FROM ({analyses.BUSIEST_HOURS})) AS peak_hours
FROM ({analyses.BASIC_STATS})"""

_MOST_CONGESTED_BLOCKS = (
    f"{MART_BLOCK_COMPREHENSIVE} ORDER BY avg_exponent DESC NULLS LAST, 1 LIMIT 10"
)

RUN_QUERY_PACK = " UNION ALL ".join(
    f"SELECT {query_no} AS query_no, ({label})::VARCHAR AS label, ({value})::DOUBLE AS value FROM ({query})"
    for query_no, label, value, query in [
        (1, "'total_records'", "total_records", analyses.BASIC_STATS),
        (1, "'avg_speed'", "avg_speed", analyses.BASIC_STATS),
        (2, "congestion_level", "record_count", analyses.CONGESTION_DIST),
        (3, "hour", "traffic_volume", analyses.HOURLY_PATTERN),
        (4, "hour", "avg_speed", analyses.SLOWEST_HOURS),
        (5, "hour", "traffic_volume", analyses.BUSIEST_HOURS),
        (6, "weekday_name", "traffic_volume", analyses.WEEKDAY_PATTERN),
        (7, "block_id", "avg_exponent", _MOST_CONGESTED_BLOCKS),
        (8, "block_id", "record_count", analyses.BUSIEST_BLOCKS),
        (9, "day_type", "avg_speed", analyses.WEEKEND_COMPARE),
        (10, "time_slot", "record_count", analyses.TIME_SLOT_DIST),
        (
            11,
            "['<20', '20-35', '35-50', '>50'][band]",
            "n",
            f"""{WITH_DETAIL}
            SELECT 1 + (speed >= 20)::INT + (speed >= 35)::INT + (speed >= 50)::INT AS band, count(*) AS n
            FROM detail GROUP BY 1""",
        ),
        (12, "'corr'", "speed_exponent_corr", analyses.MEASURE_CORRELATIONS),
    ]
)

PUBLISH_RESULT_FILES = f"""
SELECT unnest(['total_records', 'total_blocks', 'avg_speed', 'avg_exponent',
               'max_speed', 'min_speed', 'median_speed', 'p95_speed']) AS metric,
    unnest([total_records, total_blocks, avg_speed, avg_exponent, max_speed, min_speed, p50_speed, p95_speed]) AS value
FROM ({analyses.BASIC_STATS})"""

_KPI_COLUMNS = "total_records, total_blocks, avg_speed, avg_exponent, max_speed"

DASHBOARD_FEED = " UNION ALL ".join(
    f"""SELECT '{panel}' AS panel, {label}::VARCHAR AS label,
            unnest({series.split(", ")}) AS series, unnest([{series}]::DOUBLE[]) AS value FROM ({query})"""
    for panel, label, series, query in [
        ("basic_stats", "'all'", _KPI_COLUMNS, analyses.BASIC_STATS),
        ("congestion_dist", "congestion_level", "percentage", analyses.CONGESTION_DIST),
        ("speed_grades", "speed_grade", "percentage", analyses.SPEED_GRADES),
        (
            "hourly_pattern",
            "hour",
            "traffic_volume, avg_speed",
            analyses.HOURLY_PATTERN,
        ),
        ("slowest_hours", "hour", "avg_speed", analyses.SLOWEST_HOURS),
        ("busiest_hours", "hour", "traffic_volume", analyses.BUSIEST_HOURS),
        (
            "weekday_pattern",
            "weekday",
            "avg_speed, avg_exponent",
            analyses.WEEKDAY_PATTERN,
        ),
        ("mart_monthly_trend", "month", "avg_speed, avg_exponent", MART_MONTHLY_TREND),
        (
            "most_congested_blocks",
            "block_id",
            "avg_exponent",
            analyses.MOST_CONGESTED_BLOCKS,
        ),
        ("busiest_blocks", "block_id", "record_count", analyses.BUSIEST_BLOCKS),
        (
            "weekend_compare",
            "day_type",
            "total_records, avg_speed, avg_exponent",
            analyses.WEEKEND_COMPARE,
        ),
        (
            "time_slot_dist",
            "time_slot",
            "record_count, avg_speed",
            analyses.TIME_SLOT_DIST,
        ),
        (
            "measure_correlations",
            "'all'",
            "speed_exponent_corr, speed_gotime_corr, exponent_gotime_corr",
            analyses.MEASURE_CORRELATIONS,
        ),
    ]
)

_WITH_ALL_SOURCES = f"""
WITH loads AS (
    SELECT NULL::INT AS batch_no, * FROM (FROM readings UNION ALL BY NAME FROM ({INGEST_API_PAGES}))
    UNION ALL BY NAME FROM refetched_readings),
landed AS ({LOAD_RAW_CSV}),
loaded AS (
    FROM ({cleaned_detail_sql("loads")}) QUALIFY batch_no IS NOT DISTINCT FROM max(batch_no) OVER (PARTITION BY dt)
    UNION ALL BY NAME FROM ({cleaned_detail_sql("landed")})),
detail AS ({build_corrected_detail_sql("loaded")})"""

LOAD_ALL_SOURCES = build_marts_sql(_WITH_ALL_SOURCES, monthly=True)

_WITH_LANDED_DETAIL = (
    f"WITH raw AS ({LOAD_RAW_CSV}), detail AS ({cleaned_detail_sql('raw')})"
)

AUDIT_STORED_TABLES = f"""{_WITH_LANDED_DETAIL},
stored AS (
    SELECT mart AS table_name, row_key AS block_id FROM ({build_marts_sql("", monthly=True)})
    UNION ALL SELECT 'raw', block_id FROM raw
    UNION ALL SELECT 'detail', block_id FROM detail
    UNION ALL SELECT 'quarantine', NULL FROM ({VALIDATE_RAW_CSV})
    UNION ALL SELECT 'stream_block_status', block_id FROM ({STREAM_BLOCK_STATUS})
    UNION ALL SELECT 'stream_congestion_alerts', block_id FROM ({STREAM_CONGESTION_ALERTS})),
tables AS (
    SELECT unnest(['raw', 'detail', 'mart_block_comprehensive', 'stream_block_status', 'stream_congestion_alerts'])
        AS table_name, 1 AS has_blocks
    UNION ALL SELECT unnest(['quarantine', 'mart_index_daily', 'mart_hourly_detailed', 'mart_weekday_weekend',
        'mart_peak_hour', 'mart_monthly_trend']), NULL),
known AS (SELECT DISTINCT block_id AS known_id FROM detail)
SELECT table_name, count(stored.table_name) AS row_count, has_blocks * count(DISTINCT block_id) AS block_count,
    block_count - count(DISTINCT known_id) AS unknown_blocks,
    has_blocks * (SELECT count(*) FROM known) - count(DISTINCT known_id) AS absent_blocks
FROM tables LEFT JOIN stored USING (table_name) LEFT JOIN known ON block_id = known_id
GROUP BY table_name, has_blocks"""
