"""DuckDB reference queries for the closed-form models, run against the ``readings`` table."""

from roadmetrics.sql import WITH_DETAIL

INDEX_SPEED_FIT = f"""{WITH_DETAIL}
SELECT block_id, count(*) AS record_count,
    if(count(DISTINCT speed) > 1, regr_slope(exponent, speed), NULL) AS slope,
    if(count(DISTINCT speed) > 1, regr_intercept(exponent, speed), NULL) AS intercept,
    if(count(DISTINCT speed) > 1 AND count(DISTINCT exponent) > 1, corr(exponent, speed) ** 2, NULL) AS r_squared
FROM detail WHERE measured_speed IS NOT NULL AND exponent IS NOT NULL GROUP BY 1"""

BLOCK_SPEED_SHIFT = f"""{WITH_DETAIL},
days AS (SELECT block_id, dt, avg(speed) AS speed FROM detail WHERE measured_speed IS NOT NULL GROUP BY 1, 2),
splits AS (
    SELECT block_id, dt AS shift_date,
        count(*) OVER earlier::INT AS days_before, count(*) OVER later::INT AS days_after,
        avg(speed) OVER earlier AS speed_before, avg(speed) OVER later AS speed_after,
        days_before * var_pop(speed) OVER earlier + days_after * var_pop(speed) OVER later AS squared_error
    FROM days
    WINDOW earlier AS (PARTITION BY block_id ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY block_id ORDER BY dt ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT * EXCLUDE (squared_error) FROM splits WHERE days_before >= 7 AND days_after >= 7
QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY round(squared_error, 9), shift_date) = 1"""

CO_CONGESTION_GROUPS = f"""
WITH RECURSIVE cells AS ({WITH_DETAIL}
    SELECT block_id, dt, hour, avg(exponent) AS mean FROM detail WHERE exponent IS NOT NULL GROUP BY 1, 2, 3),
links AS (
    SELECT a.block_id, b.block_id AS other_id
    FROM cells a JOIN cells b USING (dt, hour) WHERE a.block_id != b.block_id GROUP BY 1, 2
    HAVING count(*) >= 24 AND min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean) AND corr(a.mean, b.mean) >= 0.9),
reach AS (
    SELECT block_id, block_id AS origin FROM cells
    UNION
    SELECT other_id, origin FROM reach JOIN links USING (block_id))
SELECT block_id, min(origin) AS group_id, count(DISTINCT origin) AS group_size,
    (SELECT count(*) FROM links WHERE links.block_id = reach.block_id) AS link_count
FROM reach GROUP BY 1"""
