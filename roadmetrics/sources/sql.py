"""DuckDB SQL reference queries for the ingestion jobs, run against the ``api_pages`` and ``csv_lines`` tables."""

_RAW_TYPES = {
    "block_id": "VARCHAR",
    "speed": "DOUBLE",
    "golen": "DOUBLE",
    "time_stamp": "BIGINT",
    "period": "INT",
    "exponent": "DOUBLE",
    "go_time": "DOUBLE",
}
_HEADER = ",".join(_RAW_TYPES)


def _parse_field_sql(text_expr: str, data_type: str) -> str:
    if data_type == "VARCHAR":
        return f"nullif({text_expr}, '')"
    pattern = (
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if data_type == "DOUBLE"
        else "[+-]?[0-9]+"
    )
    cast_expr = f"try_cast({text_expr} AS {data_type})"
    return f"if(regexp_full_match({text_expr}, ' *{pattern} *') AND isfinite({cast_expr}::DOUBLE), {cast_expr}, NULL)"


def _raw_columns_sql(text_exprs: list[str]) -> str:
    return ", ".join(
        f"{_parse_field_sql(text_expr, data_type)} AS {name}"
        for text_expr, (name, data_type) in zip(text_exprs, _RAW_TYPES.items())
    )


_ITEM_COLUMNS = _raw_columns_sql(
    [
        f"(item ->> '$.{key}')"
        for key in (
            "BLOCKID",
            "SPEED",
            "GOLEN",
            "TIME1",
            "PERIOD",
            "EXPONENT",
            "GOTIME",
        )
    ]
)
_LINE_COLUMNS = _raw_columns_sql([f"fields[{position}]" for position in range(1, 8)])

_WITH_PAGES = """
WITH responses AS (
    SELECT *, coalesce(json_type(page, '$.data') = 'ARRAY', false) AS usable
    FROM (SELECT *, if(status_code = 200 AND json_valid(body), body, NULL) AS page FROM api_pages)),
counted AS (
    SELECT run_id, page_no, page,
        if(json_type(page, '$.total') IN ('BIGINT', 'UBIGINT'), try_cast(page ->> '$.total' AS BIGINT), NULL) AS total
    FROM responses WHERE usable QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, page_no))"""

INGEST_API_PAGES = f"""{_WITH_PAGES}
SELECT {_ITEM_COLUMNS} FROM (SELECT unnest(json_extract(page, '$.data[*]')) AS item FROM counted)"""

INGEST_COMPLETENESS = f"""{_WITH_PAGES},
asked AS (
    SELECT run_id, count(*) AS requests, count(*) FILTER (NOT usable) AS failed_requests FROM responses GROUP BY 1)
SELECT run_id, requests, failed_requests, count(page) AS pages_received, max(total) AS expected_rows,
    coalesce(sum(json_array_length(page, '$.data')), 0)::BIGINT AS received_rows,
    expected_rows - received_rows AS missing_rows, coalesce(missing_rows <= 0, false) AS is_complete
FROM asked LEFT JOIN counted USING (run_id) GROUP BY 1, 2, 3"""

INGEST_RESUME_RANGES = f"""{_WITH_PAGES},
runs AS (
    SELECT run_id, max(page_size) AS size, (SELECT max(total) FROM counted c WHERE c.run_id = r.run_id) AS total
    FROM responses r GROUP BY 1),
needed AS (
    SELECT run_id, unnest(generate_series(1, if(total IS NULL OR size <= 0, 1, ceil(total / size)::BIGINT))) AS page_no
    FROM runs),
missing AS (
    SELECT *, page_no - row_number() OVER (PARTITION BY run_id ORDER BY page_no) AS gap
    FROM needed ANTI JOIN counted USING (run_id, page_no))
SELECT run_id, min(page_no) AS first_page, max(page_no) AS last_page, count(response_id) AS failed_requests
FROM missing LEFT JOIN responses USING (run_id, page_no) GROUP BY run_id, gap"""

_SPLIT_LINES = f"SELECT *, {_LINE_COLUMNS} FROM (SELECT *, string_split(line_text, ',') AS fields FROM csv_lines)"

PARSED_LINES = f"""
SELECT file_id, {_HEADER} FROM ({_SPLIT_LINES}) WHERE line_no != 1 AND trim(line_text, ' ') != ''"""

LOAD_RAW_CSV = f"SELECT {_HEADER} FROM ({PARSED_LINES})"

_HAS_PARSE_ERROR = " OR ".join(
    f"(fields[{position}] != '' AND {name} IS NULL)"
    for position, name in enumerate(_RAW_TYPES, 1)
)

VALIDATE_RAW_CSV = f"""
SELECT file_id, line_no,
    CASE WHEN line_no = 1 AND is_header THEN NULL
         WHEN line_no = 1 THEN 'missing_header'
         WHEN trim(line_text, ' ') = '' THEN 'blank_line'
         WHEN is_header THEN 'repeated_header'
         WHEN len(fields) != 7 THEN 'field_count'
         WHEN {_HAS_PARSE_ERROR} THEN 'bad_number'
         WHEN fields[1] = '' OR fields[4] = '' THEN 'missing_key' END AS reason,
    line_text
FROM (SELECT *, line_text IN ('{_HEADER}', chr(65279) || '{_HEADER}') AS is_header FROM ({_SPLIT_LINES}))
WHERE reason IS NOT NULL"""
