"""Builders for small test inputs. All ids, values and malformed strings are synthetic."""

import json
import math
import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadmetrics.schemas import INPUT_SCHEMAS, MEASURES, RAW_COLUMNS
from roadmetrics.sources.api_pages import ITEM_KEYS
from roadmetrics.warehouse.catalog import Warehouse

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}
EPOCH = datetime(1970, 1, 1)
MINUTE = 60_000
SLOT = 300_000
HOUR = 3_600_000
DAY = 86_400_000

HEADER = ",".join(RAW_COLUMNS)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
EDGE_CASE_IDS = [
    "",
    " ",
    " 7",
    "07",
    "７",
    "N/A",
    "n/a",
    "\\N",
    "未知",
    'ramp "C", north\tside',
    "two\nlines",
    "9" * 3000,
]


class Stopped(Exception):
    """Simulates a job being killed."""


def to_epoch_millis(local_time: str) -> int:
    """Convert a UTC+8 local time to epoch milliseconds."""
    return (datetime.fromisoformat(local_time) - EPOCH) // timedelta(
        milliseconds=1
    ) - 8 * HOUR


def make_reading(at: str | int | None = "2024-03-04 12:00", **overrides) -> dict:
    """Build a default raw row at a local time or epoch timestamp; ``overrides`` replaces or adds columns."""
    millis = to_epoch_millis(at) if isinstance(at, str) else at
    period = None if millis is None else (millis + 8 * HOUR) % DAY // SLOT + 1
    defaults = {
        "block_id": "1",
        "speed": 36.0,
        "golen": 1000.0,
        "exponent": 3.0,
        "go_time": 100.0,
    }
    return {**defaults, "time_stamp": millis, "period": period, **overrides}


def make_message(
    delivery_id: int, at: str | int, delay: int = MINUTE, **overrides
) -> dict:
    """Build a feed row that arrives ``delay`` milliseconds after its event time."""
    row = make_reading(at)
    arrived_at = EPOCH + timedelta(milliseconds=row["time_stamp"] + delay)
    return {**row, "delivery_id": delivery_id, "arrived_at": arrived_at, **overrides}


def response(
    response_id: int, page_no: int, body: str | dict | None, **overrides
) -> dict:
    """Build a raw API response row, in run 1 by default."""
    text = json.dumps(body, ensure_ascii=False) if isinstance(body, dict) else body
    defaults = {
        "run_id": 1,
        "page_size": 10,
        "fetched_at": datetime(2024, 4, 1),
        "status_code": 200,
    }
    return {
        **defaults,
        "response_id": response_id,
        "page_no": page_no,
        "body": text,
        **overrides,
    }


def item(row: dict) -> dict:
    """Convert a raw row to an API payload item."""
    return {
        key: None if row[name] is None else str(row[name])
        for name, key in ITEM_KEYS.items()
    }


def make_file_lines(file_id: int, lines: list[str], first_line: int = 1) -> list[dict]:
    """Build one row per line of a raw input file."""
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, first_line)
    ]


def make_arrow_table(rows: list[dict], table: str) -> pa.Table:
    """Build an Arrow table with the schema of the given input table."""
    columns = (column.split() for column in INPUT_SCHEMAS[table].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_dataframe(
    spark: SparkSession, rows: list[dict], table: str = "readings"
) -> DataFrame:
    """Build a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(make_arrow_table(rows, table), INPUT_SCHEMAS[table])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data directory as Parquet and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(rows, table), data_dir / f"{table}.parquet")
    return str(data_dir)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse directory, simulating a new application without a metastore."""
    return Warehouse(warehouse.spark, f"test_{uuid.uuid4().hex}", warehouse.root)


def baseline_congestion_index(millis: int, rush_hour: float = 8) -> float:
    """Return the congestion index on a daily cosine curve that peaks at ``rush_hour``."""
    hour = (millis + 8 * HOUR) % DAY / HOUR
    return 4 + 3 * math.cos((hour - rush_hour) * math.pi / 12)


def make_consistent_reading(
    rng: random.Random,
    block_id: str,
    millis: int,
    index: float,
    free_flow_speed: float = 70,
) -> dict:
    """Build a reading with mutually consistent measures; speed and index use the sensors' 0.25 resolution."""
    speed = (
        round(4 * free_flow_speed * math.exp(-0.12 * index + rng.gauss(0, 0.02))) / 4
    )
    go_time = float(rng.randrange(200, 2000))
    golen = float(round(speed * go_time / 3.6 * rng.uniform(0.98, 1.02)))
    return make_reading(
        millis,
        block_id=block_id,
        speed=speed,
        exponent=round(4 * index) / 4,
        golen=golen,
        go_time=go_time,
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build small versions of all input tables, covering the edge cases their schemas allow."""
    rng = random.Random(seed)
    readings = _make_edge_case_readings(rng)
    return {
        "readings": readings,
        "refetched_readings": _make_edge_case_refetches(rng, readings),
        "reading_feed": _make_edge_case_feed(rng, readings),
        "api_pages": _make_edge_case_responses(rng, readings),
        "csv_lines": _make_edge_case_lines(rng, readings),
    }


def _inject_dirty_data(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows shuffled, with nulls, non-finite values, exact duplicates and conflicting versions."""
    bad_values = [None, None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0, 255.0]
    dirty_rows = []
    for row in rows:
        row = row | {
            name: rng.choice(bad_values) for name in MEASURES if rng.random() < 0.03
        }
        row = row | {
            name: None
            for name in ("block_id", "time_stamp", "period")
            if rng.random() < 0.02
        }
        dirty_rows += [row] * rng.choice([1] * 18 + [2, 3])
        if rng.random() < 0.04:
            dirty_rows.append(row | {rng.choice(MEASURES): rng.choice([None, 5.0])})
    rng.shuffle(dirty_rows)
    return dirty_rows


def _make_edge_case_readings(rng: random.Random) -> list[dict]:
    rows = []
    # Two dense days spanning a month boundary, skewed so that one block has a third of all rows.
    dense_start = to_epoch_millis("2024-03-31")
    for block_id, rush_hour in [("1", 23), ("2", 23), ("10", 8)]:
        for millis in range(dense_start, dense_start + 2 * DAY, SLOT):
            if rng.random() < 0.9:
                index = (
                    baseline_congestion_index(millis, rush_hour)
                    + 1.5
                    + rng.gauss(0, 0.5)
                )
                rows.append(
                    make_consistent_reading(
                        rng, block_id, millis + rng.choice([0, 0, 999, SLOT - 1]), index
                    )
                )
    for _ in range(1200):
        millis = dense_start + 22 * HOUR + rng.randrange(4 * HOUR)
        rows.append(make_consistent_reading(rng, "hot", millis, rng.gauss(6, 1.5)))
    # Three sparse weeks, with a drop in speed halfway.
    for day in range(21):
        for block_id in ["1", "10", *EDGE_CASE_IDS]:
            for _ in range(rng.randrange(4)):
                millis = to_epoch_millis("2024-02-22") + day * DAY + rng.randrange(DAY)
                rows.append(
                    make_consistent_reading(
                        rng,
                        block_id,
                        millis,
                        rng.uniform(-1, 11),
                        100 if day < 10 else 30,
                    )
                )
    rows = _inject_dirty_data(rng, rows)

    rows += [
        make_reading(dense_start - HOUR + slot * SLOT, block_id="stuck", speed=33.3)
        for slot in range(30)
        if slot != 18
    ]
    rows += [
        make_reading("2024-03-05", block_id="dated", period=period)
        for period in (None, 0, 1, 2, 13, 100, 288, 289)
    ]
    rows += [
        make_reading(to_epoch_millis("2024-03-05") + 1, block_id="dated", period=100)
    ]
    rows += [make_reading(block_id="no index", exponent=None)]
    rows += [
        make_reading(block_id="edges", speed=float(v), exponent=v / 10)
        for v in (10, 20, 35, 40, 50, 60, 70, 80, 90)
    ]
    rows += [
        make_reading(block_id="limit", golen=golen)
        for golen in (799.0, 800.0, 1200.0, 1201.0)
    ]
    rows += [
        make_reading(dense_start + offset_seconds * 1000, block_id="gaps")
        for offset_seconds in (0, 1800, 3600, 5401, 7500, 9900)
    ]
    min_millis = to_epoch_millis("1900-01-01")
    max_millis = to_epoch_millis("9999-12-31 20:00")
    edge_timestamps = [
        0,
        -1,
        -1500,
        -8 * HOUR,
        -8 * HOUR - 1000,
        1_709_000_000,
        min_millis,
        min_millis - 1000,
        max_millis,
        max_millis + 4 * HOUR,
    ]
    return rows + [
        make_reading(millis, period=7)
        for millis in [*edge_timestamps, 2**63 - 1, -(2**63)]
    ]


def _make_edge_case_refetches(rng: random.Random, readings: list[dict]) -> list[dict]:
    def sample_day(day: str) -> list[dict]:
        return [
            row
            for row in readings
            if 0 <= (row["time_stamp"] or 0) - to_epoch_millis(day) < DAY
            and rng.random() < 0.9
        ]

    batches = {
        2: _inject_dirty_data(rng, sample_day("2024-03-31") + sample_day("2024-02-29")),
        -1: [
            make_reading("2024-03-04 01:00"),
            make_reading("2024-04-08 09:00", block_id="new"),
        ],
        10: _inject_dirty_data(rng, sample_day("2024-03-31")) + [make_reading(0)],
        11: [make_reading(None), make_reading("2024-04-01 10:00", block_id=None)],
    }
    return [
        row | {"batch_no": batch_no}
        for batch_no, rows in batches.items()
        for row in rows
    ]


def _make_edge_case_feed(rng: random.Random, readings: list[dict]) -> list[dict]:
    recent_readings = [
        row
        for row in readings
        if 0
        <= (row["time_stamp"] or 0) - to_epoch_millis("2024-03-31 20:00")
        < 8 * HOUR
    ]
    delays = [
        0,
        MINUTE,
        MINUTE,
        MINUTE,
        7 * MINUTE,
        2 * HOUR,
        2 * HOUR + 1,
        2 * DAY,
        -1,
        -HOUR,
    ]
    rows = _inject_dirty_data(
        rng, rng.sample(recent_readings, 700) + rng.sample(recent_readings, 200)
    )
    feed = []
    for delivery_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows):
        message = make_message(
            delivery_id,
            row["time_stamp"] or to_epoch_millis("2024-04-01"),
            rng.choice(delays),
        )
        feed += [message | row] * rng.choice([1] * 9 + [3])
    # The second arrival time falls in the America/New_York DST gap.
    arrival_times = [datetime(2024, 4, 1), datetime(2024, 3, 10, 2, 30)] * 2
    for delivery_id, (millis, arrived_at) in enumerate(
        zip([0, -1500, 2**63 - 1, -(2**63)], arrival_times), 6000
    ):
        feed.append(
            make_reading(millis, delivery_id=delivery_id, arrived_at=arrived_at)
        )
    rng.shuffle(feed)
    return feed


def _make_edge_case_responses(rng: random.Random, readings: list[dict]) -> list[dict]:
    def make_page(total: object, size: int = 10) -> dict:
        return {
            "total": total,
            "data": [item(row) for row in rng.sample(readings, size)],
        }

    malformed_items = [
        None,
        5,
        [],
        {},
        {"blockid": "1", "SPEED": " 41.5 "},
        {"BLOCKID": 7, "TIME1": 1.5, "PERIOD": 2**31},
    ]
    valid_json = json.dumps(make_page(95))
    return [
        response(1, 1, make_page(90)),
        response(2, 1, make_page(95)),
        response(3, 1, make_page(500), status_code=500),
        response(4, 3, None, status_code=None),
        response(5, 3, valid_json[:-1]),
        response(6, 4, valid_json + " trailing"),
        response(7, 5, {"total": "999", "data": malformed_items}),
        response(
            8,
            6,
            {
                "data": [
                    item(make_reading(block_id=block_id)) for block_id in EDGE_CASE_IDS
                ]
            },
        ),
        response(9, 8, {"total": 400, "data": None}),
        response(10, 9, f"[{valid_json}]"),
        response(11, 12, make_page(95)),
        response(12, 0, make_page(95)),
        response(13, 1, "<html>down</html>", run_id=2),
        response(14, 2, "", run_id=2),
        response(15, 1, make_page(0, 0), run_id=3),
        response(16, 2, make_page(40), run_id=4, page_size=0),
        response(17, 1, json.dumps(make_page(15), indent=1), run_id=5),
        response(18, 2, make_page(15), run_id=5),
        response(19, 1, "{'total': 1, 'data': []}", run_id=6),
        response(20, 2**31 - 1, make_page(12.5), run_id=7),
    ]


def _make_edge_case_lines(rng: random.Random, readings: list[dict]) -> list[dict]:
    def make_valid_lines(count: int) -> list[str]:
        rows = rng.sample(
            [row for row in readings if "\n" not in (row["block_id"] or "")], count
        )
        return [
            ",".join(
                "" if row[name] is None else str(row[name]) for name in RAW_COLUMNS
            )
            for row in rows
        ]

    numbers = ["34.", ".5", "+7", " 8 ", "1.25E4", "1e999", "NaN"]
    numbers += ["12d", "0x1F", "４２", "1_0", "\t5", " ", "-", "2147483648"]
    malformed_lines = ["", "   ", "\t", HEADER, BYTE_ORDER_MARK + HEADER, "1," * 30_000]
    malformed_lines += [
        "1;2;3",
        '"a,b",1,2',
        "#1,2",
        ",,,,,,",
        "1,2,3,4,5,6,7,8",
        "1,2\r3",
    ]
    malformed_lines += [f"1,{number},1,1709000000000,1,1,1" for number in numbers]
    malformed_lines += [
        f"1,1,1,{number},{number},1,1" for number in [*numbers, "9223372036854775808"]
    ]
    lines = [
        *make_file_lines(1, [HEADER, *make_valid_lines(60), *malformed_lines]),
        *make_file_lines(2, [BYTE_ORDER_MARK + HEADER, *make_valid_lines(20)]),
        *make_file_lines(3, make_valid_lines(5)),
        *make_file_lines(4, [HEADER]),
        *make_file_lines(5, ["", *make_valid_lines(3)]),
        *make_file_lines(-6, make_valid_lines(3), first_line=4),
        *make_file_lines(7, [HEADER, "no key"]),
    ]
    rng.shuffle(lines)
    return lines
