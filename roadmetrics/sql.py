"""Shared SQL fragments for the DuckDB reference queries in each package's ``sql`` module.

The queries define each job's expected output, and the tests compare the jobs against them. They
share no code or constants with the Spark implementation, so a bug in either shows up as a mismatch.
"""


def round_half_up(expr: str, digits: int = 2) -> str:
    """Return SQL that rounds a double half up using its decimal rather than binary representation."""
    return f"round(({expr})::DECIMAL(38, 11), {digits})::DOUBLE"


def mean(expr: str) -> str:
    """Return SQL for the mean, rounded to two decimal places."""
    return round_half_up(f"avg({expr})")


def percent(condition: str, digits: int = 2) -> str:
    """Return SQL for the rounded percentage of rows in a group that match ``condition``."""
    return round_half_up(
        f"100 * count(*) FILTER ({condition}) / nullif(count(*), 0)", digits
    )


def percentile(expr: str, pct: int) -> str:
    """Return SQL for the nearest-rank percentile: the smallest value with at least ``pct``% of values at or below it."""
    return f"list_sort(list({expr}))[(count({expr}) * {pct} + 99) // 100]"


def level(exponent: str) -> str:
    """Return SQL that maps a congestion index to its congestion level."""
    return f"""coalesce(['畅通', '畅通', '基本畅通', '缓行', '较拥堵', '拥堵'][ceil({exponent} / 2)::INT + 1], '拥堵')"""


def kept(source: str, zone: str | None = None) -> str:
    """Return SQL for rows with a block ID and valid timestamp, adding local time and nulling non-finite measures."""
    utc_time = "make_timestamp(if(time_stamp BETWEEN -1e15 AND 1e15, time_stamp, NULL) // 1000 * 1000000)"
    local_time = (
        f"timezone('{zone}', timezone('UTC', {utc_time}))"
        if zone
        else f"{utc_time} + INTERVAL 8 HOUR"
    )
    return f"""
    SELECT * FROM (
        SELECT * REPLACE (
                if(isfinite(speed), speed, NULL) AS speed, if(isfinite(golen), golen, NULL) AS golen,
                if(isfinite(exponent), exponent, NULL) AS exponent, if(isfinite(go_time), go_time, NULL) AS go_time),
            {local_time} AS event_time
        FROM {source})
    WHERE block_id IS NOT NULL AND year(event_time) BETWEEN 1900 AND 9999"""


def cleaned_detail_sql(source: str, zone: str | None = None) -> str:
    """Return SQL for cleaned detail rows, with the other source columns, measured speed and five-minute slot."""
    return f"""
    SELECT *, {level("exponent")} AS congestion_level,
        '周' || substr('日一二三四五六', weekday, 1) AS weekday_name,
        weekday IN (1, 7) AS is_weekend,
        if(weekday IN (1, 7), '周末', '工作日') AS day_type,
        CASE WHEN hour IN (7, 8, 9) THEN '早高峰' WHEN hour IN (17, 18, 19) THEN '晚高峰' ELSE '平峰' END AS time_slot
    FROM (
        SELECT * REPLACE (
                if(k.speed > 0, k.speed, 30) AS speed, coalesce(golen, 0) AS golen, coalesce(go_time, 0) AS go_time,
                if(exponent IS NULL, NULL, least(greatest(exponent, 0), 10)) AS exponent),
            if(k.speed > 0, k.speed, NULL) AS measured_speed,
            strftime(event_time, '%Y-%m-%d') AS dt,
            strftime(event_time, '%Y-%m') AS month,
            hour(event_time)::INT AS hour,
            (minute(event_time) // 15)::INT AS quarter_hour,
            (dayofweek(event_time) + 1)::INT AS weekday,
            time_bucket(INTERVAL 5 MINUTE, event_time) AS slot_start
        FROM ({kept(source, zone)}) k)"""


WITH_DETAIL = f"WITH detail AS ({cleaned_detail_sql('readings')})"
