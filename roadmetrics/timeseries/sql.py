"""DuckDB SQL reference implementations of the time-series queries, over the ``readings`` table."""

from roadmetrics.sql import WITH_DETAIL, level

FIVE_MINUTE_SERIES = f"""{WITH_DETAIL},
slots AS (
    SELECT block_id, slot_start, count(*) AS record_count, avg(speed) AS speed
    FROM detail WHERE measured_speed IS NOT NULL GROUP BY 1, 2),
gaps AS (
    SELECT *, date_diff('minute', slot_start, lead(slot_start) OVER w) // 5 AS steps, lead(speed) OVER w AS next_speed
    FROM slots WINDOW w AS (PARTITION BY block_id ORDER BY slot_start) QUALIFY steps BETWEEN 2 AND 7)
FROM slots
UNION ALL
SELECT block_id, slot_start + to_minutes(5 * step), 0, (speed * (steps - step) + next_speed * step) / steps
FROM (SELECT *, unnest(range(1, steps)) AS step FROM gaps)"""

ROLLING_HOUR_SPEED = f"""{WITH_DETAIL}
SELECT DISTINCT ON (block_id, event_time) block_id, event_time,
    count(*) OVER w AS record_count, avg(speed) OVER w AS avg_speed, max(exponent) OVER w AS max_exponent
FROM detail
WINDOW w AS (PARTITION BY block_id ORDER BY event_time RANGE BETWEEN INTERVAL 3599 SECOND PRECEDING AND CURRENT ROW)"""

CONGESTION_EPISODES = f"""{WITH_DETAIL},
congested AS (
    SELECT block_id, slot_start, avg(exponent) AS slot_exponent,
        slot_start - to_minutes(5 * row_number() OVER (PARTITION BY block_id ORDER BY slot_start)) AS run
    FROM detail GROUP BY 1, 2 HAVING avg(exponent) > 6)
SELECT block_id, min(slot_start) AS start_time, max(slot_start) + INTERVAL 5 MINUTE AS end_time,
    date_diff('minute', start_time, end_time) AS duration_minutes,
    max(slot_exponent) AS peak_exponent, avg(speed) AS avg_speed
FROM detail JOIN congested USING (block_id, slot_start) GROUP BY block_id, run HAVING count(DISTINCT slot_start) >= 3"""

LEVEL_TRANSITIONS = f"""{WITH_DETAIL},
slots AS (
    SELECT block_id, slot_start, time_slot, {level("avg(exponent)")} AS slot_level
    FROM detail WHERE exponent IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.time_slot, a.slot_level AS from_level, b.slot_level AS to_level, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.time_slot, a.slot_level) AS probability
FROM slots a JOIN slots b ON a.block_id = b.block_id AND b.slot_start = a.slot_start + INTERVAL 5 MINUTE
GROUP BY 1, 2, 3"""

BLOCK_PEAK_WINDOW = f"""{WITH_DETAIL},
placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(15 * back) AS window_start
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM detail))
SELECT block_id, dt, window_start, count(*) AS record_count, avg(exponent) AS avg_exponent, avg(speed) AS avg_speed
FROM placed GROUP BY 1, 2, 3 HAVING count(DISTINCT back) FILTER (exponent IS NOT NULL) = 4
QUALIFY row_number() OVER (PARTITION BY block_id, dt ORDER BY avg(exponent) DESC, window_start) = 1"""

RECURRING_BOTTLENECKS = f"""{WITH_DETAIL},
quarters AS (
    SELECT block_id, day_type, dt, 4 * hour + quarter_hour AS quarter, avg(exponent) AS mean,
        strftime(time_bucket(INTERVAL 15 MINUTE, min(event_time)), '%H:%M') AS clock
    FROM detail WHERE exponent IS NOT NULL GROUP BY 1, 2, 3, 4),
jam_prone AS (
    FROM quarters WINDOW w AS (PARTITION BY block_id, day_type, quarter)
    QUALIFY count(*) OVER w >= 5 AND avg((mean > 6)::INT) OVER w >= 0.5)
SELECT block_id, day_type, min(clock) AS starts_at, 15 * count(DISTINCT quarter) AS duration_minutes,
    avg(100 * (mean > 6)::INT) AS jam_pct, avg(mean) AS avg_exponent
FROM (SELECT *, quarter - dense_rank() OVER (PARTITION BY block_id, day_type ORDER BY quarter) AS run FROM jam_prone)
GROUP BY block_id, day_type, run"""

DAILY_NETWORK_SHIFT = f"""{WITH_DETAIL},
hours AS (SELECT block_id, dt, is_weekend, hour, avg(exponent) AS mean FROM detail GROUP BY ALL),
habits AS (SELECT block_id, is_weekend, hour, avg(mean) AS habit FROM hours GROUP BY ALL),
block_days AS (
    SELECT block_id, dt, avg(mean - habit) AS excess
    FROM hours JOIN habits USING (block_id, is_weekend, hour) WHERE mean IS NOT NULL GROUP BY 1, 2)
SELECT dt, count(*) AS blocks, avg(excess) AS avg_excess,
    avg(100 * (round(excess, 9) > 0.25)::INT) AS worse_pct,
    avg(100 * (round(excess, 9) < -0.25)::INT) AS better_pct
FROM block_days GROUP BY 1"""
