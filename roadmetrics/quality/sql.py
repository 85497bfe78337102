"""DuckDB SQL reference queries for the data quality checks, run against the input tables."""

from roadmetrics.sql import WITH_DETAIL, kept

RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
            count(DISTINCT v) AS distinct_count, count(*) FILTER ({implausible_predicate}) AS implausible_count,
            min({numeric_expr})::DOUBLE AS min_value, max({numeric_expr})::DOUBLE AS max_value
        FROM (SELECT {value_expr} AS v FROM readings)"""
    for name, value_expr, numeric_expr, implausible_predicate in [
        ("block_id", "block_id", "NULL::INT", "trim(v, ' ') = ''"),
        ("speed", "if(isfinite(speed), speed, NULL)", "v", "v <= 0"),
        ("golen", "if(isfinite(golen), golen, NULL)", "v", "v < 0"),
        ("time_stamp", "time_stamp", "v", "v <= 0"),
        ("period", "period", "v", "v < 1 OR v > 288"),
        ("exponent", "if(isfinite(exponent), exponent, NULL)", "v", "v < 0 OR v > 10"),
        ("go_time", "if(isfinite(go_time), go_time, NULL)", "v", "v < 0"),
    ]
)

CLEANING_BIAS = f"""
SELECT block_id, count(*) AS record_count, count(*) FILTER (speed IS NULL OR speed <= 0) AS imputed_speeds,
    count(*) FILTER (exponent < 0 OR exponent > 10) AS clamped_exponents, count(*) - count(exponent) AS null_exponents,
    avg(if(speed > 0, speed, 30)) AS avg_speed_cleaned, avg(speed) FILTER (speed > 0) AS avg_speed_measured,
    avg(if(exponent <= 8, 0, 100)) AS jam_rate_cleaned, avg(100 * (exponent > 8)::INT) AS jam_rate_measured
FROM ({kept("readings")}) GROUP BY 1"""

SPEED_CONSISTENCY = f"""{WITH_DETAIL}
SELECT block_id, dt, count(*) AS checked_count,
    count(*) FILTER (18 * golen NOT BETWEEN 4 * speed * go_time AND 6 * speed * go_time) AS mismatch_count,
    avg(speed) AS avg_speed, 3.6 * sum(golen) / sum(go_time) AS implied_speed
FROM detail WHERE measured_speed > 0 AND golen > 0 AND go_time > 0 GROUP BY 1, 2 HAVING mismatch_count > 0"""

BLOCK_DAY_COVERAGE = f"""{WITH_DETAIL},
expected AS (
    SELECT block_id, unnest((SELECT list(DISTINCT dt) FROM detail)) AS dt FROM (SELECT DISTINCT block_id FROM detail))
SELECT block_id, dt, count(slot_start) AS record_count, count(DISTINCT slot_start)::INT AS slots_filled,
    slots_filled / 288 * 100 AS coverage_pct
FROM expected LEFT JOIN detail USING (block_id, dt) GROUP BY 1, 2"""

SENSOR_OUTAGES = f"""{WITH_DETAIL}
SELECT block_id, event_time AS last_seen,
    lead(event_time) OVER (PARTITION BY block_id ORDER BY event_time) AS next_seen,
    date_diff('second', last_seen, next_seen) AS gap_seconds
FROM detail QUALIFY gap_seconds > 1800"""

STUCK_SENSORS = f"""{WITH_DETAIL},
steady AS (
    SELECT block_id, slot_start, min(measured_speed) AS speed, count(measured_speed) AS n
    FROM detail GROUP BY 1, 2 HAVING count(DISTINCT measured_speed) = 1),
marked AS (
    SELECT *, if(lag(slot_start) OVER w = slot_start - INTERVAL 5 MINUTE AND lag(speed) OVER w = speed, 0, 1) AS opens
    FROM steady WINDOW w AS (PARTITION BY block_id ORDER BY slot_start))
SELECT block_id, min(slot_start) AS start_time, max(slot_start) + INTERVAL 5 MINUTE AS end_time,
    min(speed) AS speed, sum(n)::BIGINT AS record_count
FROM (SELECT *, sum(opens) OVER (PARTITION BY block_id ORDER BY slot_start) AS run FROM marked)
GROUP BY block_id, run HAVING count(*) >= 12"""

DEDUPE_READINGS = f"""
SELECT block_id, speed, golen, time_stamp, period, exponent, go_time,
    count(*) OVER reading AS copies, count(DISTINCT [speed, exponent, golen, go_time]) OVER reading AS versions
FROM ({kept("readings")})
WINDOW reading AS (PARTITION BY block_id, time_stamp, period)
QUALIFY row_number() OVER (
    reading ORDER BY list_count([speed, exponent, golen, go_time]) DESC,
        speed DESC NULLS LAST, exponent DESC NULLS LAST, golen DESC NULLS LAST, go_time DESC NULLS LAST) = 1"""

BLOCK_ID_VARIANTS = f"""{WITH_DETAIL},
spellings AS (
    SELECT block_id, count(*) AS record_count,
        lower(trim(translate(block_id, '０１２３４５６７８９', '0123456789'), ' ')) AS tidy,
        if(regexp_full_match(tidy, '[0-9]+'), coalesce(nullif(ltrim(tidy, '0'), ''), '0'), tidy) AS plain
    FROM detail GROUP BY 1)
SELECT block_id, record_count, first(block_id) OVER w AS usual_id, first(record_count) OVER w AS usual_record_count
FROM spellings WINDOW w AS (PARTITION BY plain ORDER BY record_count DESC, block_id) QUALIFY block_id != usual_id"""

_READING_CONTENT_COLUMNS = """strftime(event_time, '%Y-%m-%d') AS dt, (block_id, time_stamp, period) AS reading,
    list_sort(list(DISTINCT [speed, golen, exponent, go_time])) AS content"""

REFETCH_CHANGES = f"""
WITH fetched AS (SELECT batch_no, {_READING_CONTENT_COLUMNS} FROM ({kept("refetched_readings")}) GROUP BY ALL),
loaded AS (
    FROM (SELECT {_READING_CONTENT_COLUMNS} FROM ({kept("readings")}) GROUP BY ALL)
    JOIN (SELECT DISTINCT batch_no, dt FROM fetched) USING (dt))
SELECT batch_no, dt, count(*) FILTER (l.content IS NULL) AS added, count(*) FILTER (f.content IS NULL) AS removed,
    count(*) FILTER (f.content IS DISTINCT FROM l.content) - added - removed AS changed,
    count(*) FILTER (f.content IS NOT DISTINCT FROM l.content) AS unchanged
FROM fetched f FULL JOIN loaded l USING (batch_no, dt, reading) GROUP BY 1, 2"""

REPAIR_DATE_ONLY_TIMES = f"""{WITH_DETAIL},
marked AS (
    SELECT *, coalesce((time_stamp + 28800000) % 86400000 = 0 AND period BETWEEN 2 AND 288, false) AS date_only
    FROM detail),
earlier AS (SELECT hour, count(*) AS n, avg(speed) AS speed FROM marked GROUP BY 1),
later AS (
    SELECT if(date_only, (period - 1) // 12, marked.hour) AS hour, count(*) AS n,
        count(*) FILTER (date_only) AS repaired, avg(speed) AS speed
    FROM marked GROUP BY 1)
SELECT hour::INT AS hour, coalesce(earlier.n, 0) AS volume_before, coalesce(later.n, 0) AS volume_after,
    coalesce(repaired, 0) AS repaired_count, earlier.speed AS avg_speed_before, later.speed AS avg_speed_after
FROM range(24) hours(hour) LEFT JOIN earlier USING (hour) LEFT JOIN later USING (hour) ORDER BY 1"""

BUILD_REPAIRED_READINGS = f"""
WITH in_millis AS (
    SELECT *, if(length(time_stamp::VARCHAR) = 10 AND time_stamp > 0, 1000, 1) * time_stamp::HUGEINT AS millis
    FROM readings LEFT JOIN (SELECT block_id, usual_id FROM ({BLOCK_ID_VARIANTS})) USING (block_id)),
moved AS (
    SELECT *, millis + if((millis + 28800000) % 86400000 = 0 AND period BETWEEN 2 AND 288, period - 1, 0) * 300000 AS at
    FROM in_millis),
mended AS (
    SELECT * REPLACE (coalesce(usual_id, block_id) AS block_id, moved.at::BIGINT AS time_stamp),
        usual_id IS NOT NULL OR moved.at != moved.time_stamp AS changed
    FROM moved)
SELECT block_id, speed, golen, time_stamp, period, exponent, go_time,
    count(*) OVER reading AS copies, count(*) FILTER (changed) OVER reading AS repaired_copies
FROM ({kept("mended")}) WHERE trim(block_id, ' ') != '' AND year(event_time) = 2024
WINDOW reading AS (PARTITION BY block_id, time_stamp, period)
QUALIFY row_number() OVER (
    reading ORDER BY list_count([speed, exponent, golen, go_time]) DESC,
        speed DESC NULLS LAST, exponent DESC NULLS LAST, golen DESC NULLS LAST, go_time DESC NULLS LAST) = 1"""
