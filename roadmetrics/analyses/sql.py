"""DuckDB reference queries for the analyses, run against the ``readings`` table."""

from roadmetrics.sql import WITH_DETAIL, round_half_up, mean, percent, percentile

_MEANS = f"{mean('speed')} AS avg_speed, {mean('exponent')} AS avg_exponent"
_GO_TIME = f"{mean('go_time')} AS avg_go_time"
_PERCENTAGE = (
    f"{round_half_up('100 * count(*) / (SELECT count(*) FROM detail)')} AS percentage"
)
_SEVERE_CONGESTION_RATE = percent("exponent > 8")
_PEAK_SPEEDS = f"""
    {mean("if(time_slot = '早高峰', speed, NULL)")} AS morning_peak_speed,
    {mean("if(time_slot = '晚高峰', speed, NULL)")} AS evening_peak_speed"""


def _correlation(x: str, y: str) -> str:
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"(SELECT {round_half_up(f'if({has_variance}, corr({x}, {y}), NULL)', 4)} FROM detail WHERE {x} + {y} IS NOT NULL)"


BASIC_STATS = f"""{WITH_DETAIL}
SELECT count(*) AS total_records, count(DISTINCT block_id) AS total_blocks,
    min(dt) AS start_date, max(dt) AS end_date, (max(dt)::DATE - min(dt)::DATE)::INT AS date_range_days,
    {mean("speed")} AS avg_speed, {round_half_up("stddev_samp(speed)")} AS speed_stddev,
    min(speed) AS min_speed, max(speed) AS max_speed,
    {", ".join(f"{percentile('speed', p)} AS p{p}_speed" for p in (25, 50, 75, 90, 95, 99))},
    {mean("exponent")} AS avg_exponent, min(exponent) AS min_exponent, max(exponent) AS max_exponent, {_GO_TIME},
    {round_half_up("sum(go_time) / 3600")} AS total_go_time_hours, {round_half_up("sum(golen) / 1000")} AS total_distance_km
FROM detail"""

KEY_FINDINGS = f"""{WITH_DETAIL},
weekdays AS (SELECT weekday, weekday_name, avg(exponent) AS mean FROM detail WHERE exponent IS NOT NULL GROUP BY ALL)
SELECT {percent("exponent <= 4")} AS good_share, {percent("exponent > 8 OR exponent IS NULL")} AS jam_share,
    (SELECT weekday_name FROM weekdays ORDER BY mean DESC, weekday LIMIT 1) AS worst_weekday,
    (SELECT weekday_name FROM weekdays ORDER BY mean, weekday LIMIT 1) AS best_weekday,
    coalesce({mean("if(is_weekend, speed, NULL)")}, 0) AS weekend_avg_speed,
    coalesce({mean("if(is_weekend, NULL, speed)")}, 0) AS workday_avg_speed
FROM detail"""

MEASURE_CORRELATIONS = f"""{WITH_DETAIL}
SELECT {_correlation("speed", "exponent")} AS speed_exponent_corr,
    {_correlation("speed", "go_time")} AS speed_gotime_corr,
    {_correlation("exponent", "go_time")} AS exponent_gotime_corr,
    {_correlation("speed", "golen")} AS speed_golen_corr"""

ANOMALY_RATES = f"""{WITH_DETAIL}
SELECT count(*) FILTER (speed < 10) AS ultra_slow_count, {percent("speed < 10", 4)} AS ultra_slow_rate,
    count(*) FILTER (speed > 90) AS ultra_fast_count, {percent("speed > 90", 4)} AS ultra_fast_rate,
    count(*) FILTER (exponent > 9) AS extreme_congestion_count, {percent("exponent > 9", 4)} AS extreme_congestion_rate
FROM detail"""

CONGESTION_DIST = f"""{WITH_DETAIL}
SELECT congestion_level, count(*) AS record_count, {_PERCENTAGE}, {_MEANS}, {_GO_TIME}
FROM detail GROUP BY 1 ORDER BY 2 DESC, 1"""

INDEX_HISTOGRAM = f"""{WITH_DETAIL}
SELECT format('{{}}({{}}-{{}})', congestion_level, top - 2, top) AS exponent_range,
    count(*) AS count, {_PERCENTAGE}, {mean("speed")} AS avg_speed
FROM (SELECT *, greatest(2 * ceil(coalesce(exponent, 10) / 2), 2)::INT AS top FROM detail)
GROUP BY congestion_level, top ORDER BY top"""

SPEED_HISTOGRAM = f"""{WITH_DETAIL}
SELECT if(low = 80, '>80', low || '-' || (low + 10)) || ' km/h' AS speed_range, count(*) AS count, {_PERCENTAGE}
FROM (SELECT least(10 * floor(speed / 10), 80)::INT AS low FROM detail) GROUP BY low ORDER BY low"""

SPEED_GRADES = f"""{WITH_DETAIL},
grades(speed_grade, low) AS (VALUES ('严重拥堵', 0), ('中度拥堵', 20), ('轻度拥堵', 35), ('畅通', 50), ('非常畅通', 70))
SELECT speed_grade, count(*) AS record_count, {_PERCENTAGE}
FROM detail ASOF JOIN grades ON speed >= low GROUP BY speed_grade, low ORDER BY low"""

TIME_SLOT_DIST = f"""{WITH_DETAIL}
SELECT time_slot, count(*) AS record_count, {_PERCENTAGE}, {_MEANS}
FROM detail GROUP BY 1 ORDER BY list_position(['早高峰', '晚高峰', '平峰'], time_slot)"""

HOURLY_PATTERN = f"""{WITH_DETAIL}
SELECT hour, count(*) AS traffic_volume, {_MEANS}, {_GO_TIME},
    {round_half_up(percentile("speed", 50))} AS median_speed, max(speed) AS max_speed, min(speed) AS min_speed
FROM detail GROUP BY 1 ORDER BY 1"""

BUSIEST_HOURS = f"""{WITH_DETAIL}
SELECT hour, count(*) AS traffic_volume, {_MEANS} FROM detail GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"""

SLOWEST_HOURS = f"""{WITH_DETAIL}
SELECT hour, count(*) AS traffic_volume, {_MEANS} FROM detail GROUP BY 1 ORDER BY avg_speed, 1 LIMIT 5"""

QUARTER_HOUR_PATTERN = f"""{WITH_DETAIL}
SELECT hour, quarter_hour, printf('%d:%02d', hour, quarter_hour * 15) AS time_point,
    count(*) AS traffic_volume, {_MEANS}
FROM detail GROUP BY 1, 2 ORDER BY 1, 2"""

HOURLY_VOLATILITY = f"""{WITH_DETAIL}
SELECT hour, {round_half_up("stddev_samp(n) / avg(n)", 4)} AS cv_coefficient,
    {round_half_up("avg(n)", 0)} AS avg_volume, {round_half_up("stddev_samp(n)", 0)} AS stddev_volume
FROM (SELECT dt, hour, count(*) AS n FROM detail GROUP BY ALL) GROUP BY 1 ORDER BY 1"""

PEAK_PERIOD_TABLE = f"""{WITH_DETAIL}
SELECT time_slot, count(DISTINCT (dt, hour)) AS hours_observed,
    {round_half_up("count(*) / count(DISTINCT (dt, hour))")} AS volume_per_hour, {_MEANS}
FROM detail GROUP BY 1"""

WEEKDAY_PATTERN = f"""{WITH_DETAIL}
SELECT weekday, weekday_name, count(*) AS traffic_volume, {_MEANS}, {_GO_TIME}, {_SEVERE_CONGESTION_RATE} AS heavy_congestion_rate
FROM detail GROUP BY 1, 2 ORDER BY 1"""

WEEKEND_COMPARE = f"""{WITH_DETAIL}
SELECT day_type, count(*) AS total_records, {_MEANS}, {_GO_TIME}, {_PEAK_SPEEDS}, {_SEVERE_CONGESTION_RATE} AS heavy_congestion_rate
FROM detail GROUP BY 1 ORDER BY day_type = '工作日'"""

WEEKEND_DIFF = f"""WITH sides AS ({WEEKEND_COMPARE})
SELECT abs(e.total_records - d.total_records) AS volume_diff,
    100 * e.total_records / d.total_records AS volume_ratio_pct,
    100 * (e.avg_speed - d.avg_speed) / nullif(d.avg_speed, 0) AS speed_diff_pct,
    e.heavy_congestion_rate - d.heavy_congestion_rate AS heavy_rate_diff
FROM sides e JOIN sides d ON e.day_type = '周末' AND d.day_type = '工作日'"""

DAILY_TREND = f"""{WITH_DETAIL}
SELECT dt, weekday_name, count(*) AS daily_volume,
    {mean("speed")} AS daily_avg_speed, {mean("exponent")} AS daily_avg_exponent, {_PEAK_SPEEDS}
FROM detail GROUP BY 1, 2 ORDER BY 1"""

MOST_CONGESTED_BLOCKS = f"""{WITH_DETAIL}
SELECT block_id, count(*) AS record_count, {_MEANS}, {_GO_TIME}, {_SEVERE_CONGESTION_RATE} AS severe_congestion_rate
FROM detail GROUP BY 1 HAVING record_count > 10000 ORDER BY avg_exponent DESC NULLS LAST, 1 LIMIT 10"""

BUSIEST_BLOCKS = f"""{WITH_DETAIL}
SELECT block_id, count(*) AS record_count, {_MEANS} FROM detail GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""

ULTRA_SLOW_BLOCKS = f"""{WITH_DETAIL}
SELECT block_id, count(*) AS slow_count, {_MEANS} FROM detail WHERE speed < 10 GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"""

DAILY_WORST_BLOCKS = f"""{WITH_DETAIL}
SELECT dt, time_slot,
    row_number() OVER (PARTITION BY dt, time_slot ORDER BY avg(exponent) DESC, block_id)::INT AS place,
    block_id, count(*) AS record_count, avg(exponent) AS avg_exponent, avg(speed) AS avg_speed
FROM detail GROUP BY dt, time_slot, block_id HAVING count(exponent) >= 6 QUALIFY place <= 10"""

WEEKLY_RANK_SHIFTS = f"""{WITH_DETAIL},
weeks AS (
    SELECT *, row_number() OVER (PARTITION BY monday ORDER BY avg_exponent DESC, block_id)::INT AS week_rank
    FROM (SELECT date_trunc('week', event_time)::DATE AS monday, block_id, avg(exponent) AS avg_exponent
          FROM detail WHERE exponent IS NOT NULL GROUP BY ALL))
SELECT w.monday::VARCHAR AS week_start, w.block_id, w.avg_exponent, w.week_rank,
    p.avg_exponent AS previous_exponent, p.week_rank AS previous_rank, p.week_rank - w.week_rank AS rank_rise
FROM weeks w LEFT JOIN weeks p ON p.block_id = w.block_id AND p.monday = w.monday - 7"""

TRAFFIC_CUBE = f"""{WITH_DETAIL}
SELECT block_id, month, day_type, time_slot, count(*) AS record_count, avg(speed) AS avg_speed,
    avg(exponent) AS avg_exponent, 100 * count(*) FILTER (exponent > 8) / nullif(count(*), 0) AS heavy_congestion_rate
FROM detail GROUP BY CUBE (block_id, month, day_type, time_slot) HAVING count(*) > 0"""

TRAVEL_TIME_RELIABILITY = f"""{WITH_DETAIL},
measured AS (FROM detail WHERE measured_speed IS NOT NULL),
free AS (SELECT block_id, {percentile("speed", 85)} AS free_speed FROM measured GROUP BY 1),
slots AS (
    SELECT block_id, time_slot, count(*) AS record_count,
        {percentile("speed", 50)} AS median_speed, {percentile("speed", 5)} AS p05_speed
    FROM measured GROUP BY 1, 2)
SELECT block_id, time_slot, record_count, free_speed, median_speed, p05_speed,
    free_speed / median_speed AS travel_time_index, free_speed / p05_speed AS planning_time_index
FROM slots JOIN free USING (block_id)"""

CONGESTION_DELAY = f"""{WITH_DETAIL},
moving AS (FROM detail WHERE measured_speed > 0 AND golen > 0 AND go_time > 0),
free AS (SELECT block_id, {percentile("speed", 85)} AS free_speed FROM moving GROUP BY 1)
SELECT block_id, month, sum(golen) / 1000 AS vehicle_km, sum(go_time) / 3600 AS vehicle_hours,
    sum(speed * go_time) / sum(go_time) AS weighted_speed,
    sum(if(speed < free_speed, go_time / 3600 * (1 - speed / free_speed), 0)) AS delay_hours
FROM moving JOIN free USING (block_id) GROUP BY 1, 2"""

SPEED_OUTLIERS = f"""{WITH_DETAIL},
measured AS (FROM detail WHERE measured_speed IS NOT NULL),
medians AS (
    SELECT block_id, is_weekend, hour, {percentile("speed", 50)} AS median_speed
    FROM measured GROUP BY 1, 2, 3 HAVING count(*) >= 30),
gaps AS (SELECT *, abs(speed - median_speed) AS gap FROM measured JOIN medians USING (block_id, is_weekend, hour)),
spreads AS (SELECT block_id, is_weekend, hour, {percentile("gap", 50)} AS spread FROM gaps GROUP BY 1, 2, 3)
SELECT block_id, event_time, speed, median_speed, spread
FROM gaps JOIN spreads USING (block_id, is_weekend, hour) WHERE spread > 0 AND gap > 5 * spread"""
