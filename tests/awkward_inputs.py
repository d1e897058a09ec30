"""Small input tables that cover edge cases.

All data is synthetic, including the deliberately malformed response bodies.
"""

import json
import math
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from itertools import count, product
from pathlib import Path
from random import Random
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from airstrata.functions.clock import DAY, HOUR, LOCAL_ZONE, MICROSECOND, MINUTE, SECOND
from airstrata.sources import inputs
from tests.rows import (
    RULES,
    create_arrow_table,
    attempt,
    make_station_snapshot,
    page,
    make_reading,
    record,
)

SEED = 7
STATIONS = (1, 2, 3, 4, -5, 2**63 - 1)
UNLISTED_STATION = 99
# Covers a leap day, two year boundaries, both DST transitions, and the jobs' batch cutoff dates.
PERIOD_STARTS = [
    datetime(2024, 2, 29),
    datetime(2024, 12, 31),
    datetime(2025, 3, 29),
    datetime(2025, 6, 30),
    datetime(2025, 10, 26),
    datetime(2025, 11, 30, 12),
    datetime(2025, 12, 30, 2),
]
HOURS_PER_PERIOD = 48

EDGE_CASE_VALUES = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -999.0,
    600.0,
    1000.0,
    99999.0,
)
EDGE_CASE_SPELLINGS = (
    None,
    "",
    "pm10 ",
    "PM10",
    "PM₁₀",
    "NO₂",
    "co",
    "unknown",
    "ＰＭ１０",
)
EDGE_CASE_DELAYS = (
    -DAY,
    HOUR,
    2 * HOUR - MICROSECOND,
    2 * HOUR,
    6 * HOUR,
    6 * HOUR + SECOND,
    40 * DAY,
)
EDGE_CASE_PAYLOADS = (
    None,
    "",
    "null",
    "[]",
    "<html>502</html>",
    '{"results": [{"value": 1',
    '{"results": {}}',
    '{"results": "[]"}',
    '{"results": null}',
    '{"Results": []}',
    '{"results": []} trailing',
    '{"results": []} {"results": []}',
    '{"results":[]},"x":1',
    '{"results":[]}}] <html>',
    '{"results":[]}] <html>',
    '{"results":[]},"x"',
    '{"meta": {"page": 1, "page": [2]}, "results": [{"value": 1}, {"value": 2}]}',
    '{"results": [{"value": 1, "notes": ' + "7" * 1200 + "}]}",
    '[{"results": []}]',
    ' \n{"meta": {"found": ">100"}, "results": []}\t',
    '{"meta": {"found": 3.0}, "results": [null, 7, "text", [], {}, [{"value": 1}]]}',
    '{"meta": 5, "results": [{"value": 1e2, "notes": "é😀\\n", "a.b": 1, "": {}}]}',
)
EDGE_CASE_FIELDS = (
    *(
        {"value": v}
        for v in (None, True, "12.5", "-3", "1e2", " 4", "5.", "٣", "7\n", [1], {})
    ),
    *({"value": v} for v in (0, 10**25, 0.1234567890123456, 1e-300)),
    *(
        {"utc": v}
        for v in (None, 5, "2026-02-30T00:00:00Z", "2026-01-01T24:00:00Z", "")
    ),
    *(
        {"utc": v}
        for v in ("2026-01-01T00:00:60Z", "2026-01-01 00:00:00", "2026-1-1T0:0:0Z")
    ),
    *(
        {"coverage": v}
        for v in ({"observed": 60}, {"observed": 6.0}, {"observed": "6"}, [], 1)
    ),
    {"unit": None},
    {"parameter": 25},
    {"Value": 3, "quality": "ok"},
    {"quality": False},
)
EDGE_CASE_LISTINGS = (
    {"station_name": None},
    {"station_name": ""},
    {"city": " ŁÓDŹ "},
    {"city": "łódź"},
    {"region": None},
    {"region": "unknown"},
    {"country": " pl "},
    {"country": None},
    {"status": " Closed"},
    {"status": None},
    {"lat": None},
    {"lat": math.nan},
    {"lat": 91.0},
    {"lat": 50.00005},
    {"lon": -0.00001},
    {"lon": 0.00001},
    {"sensors": None},
    {"sensors": []},
    {"sensors": [None, {"sensor_id": None, "parameter": "o3"}]},
    {
        "sensors": [
            {"sensor_id": s, "parameter": p}
            for s, p in ((11, "é"), (10, None), (11, "z"))
        ]
    },
)
LIMITS = [
    ("pm10", 30.0, 25.0, None, 2),
    ("no2", None, 40.0, None, 0),
    ("o3", 45.0, None, 60.0, 0),
]
FIELDS = [
    ("parameter", "string", True),
    ("unit", "string", True),
    ("value", "number", True),
    ("utc", "string", True),
    ("coverage", "object", False),
]


def write_tables(output_dir: Path, seed: int = SEED) -> str:
    """Write all input tables to ``output_dir``, adding duplicate rows to the larger ones."""
    random = Random(seed)

    def with_duplicates(rows: Iterator[dict]) -> list[dict]:
        records = list(rows)
        return records + random.choices(records, k=len(records) // 15)

    def to_dicts(column_names: list[str], rows: list[tuple]) -> list[dict]:
        return [dict(zip(column_names, row, strict=True)) for row in rows]

    tables = {
        "raw_readings": with_duplicates(_readings(random)),
        "api_pages": with_duplicates(_generate_pages(random)),
        "station_snapshots": with_duplicates(_generate_listings(random)),
        "task_attempts": with_duplicates(_generate_attempts(random)),
        "rerun_requests": _generate_tickets(random),
        "unit_rules": RULES,
        "pollutant_limits": to_dicts(inputs.POLLUTANT_LIMITS.names, LIMITS),
        "payload_fields": to_dicts(inputs.PAYLOAD_FIELDS.names, FIELDS),
    }
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(getattr(inputs, name.upper()), rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _readings(random: Random) -> Iterator[dict]:
    ids = iter(random.sample(range(-50_000, 50_000), 20_000))
    for station, parameter, period_start in product(
        STATIONS, ("pm10", "no2", "o3"), PERIOD_STARTS
    ):
        baseline = random.choice((10, 30, 30, 45, 90))
        is_stuck = random.random() < 0.15
        for offset in range(HOURS_PER_PERIOD):
            for _ in range(random.choices((0, 1, 2, 4), (6, 80, 12, 2))[0]):
                spike = random.choices((1, 4, 9), (97, 2, 1))[0]
                value = (
                    baseline
                    if is_stuck
                    else round(baseline * random.uniform(0.8, 1.2) * spike, 1)
                )
                ts_utc = (
                    period_start
                    + offset * HOUR
                    + random.choice((0, 0, 0, 3599)) * SECOND
                )
                row = make_reading(
                    next(ids), ts_utc, value, location_id=station, parameter=parameter
                )
                yield row | {"ts_local": _to_local_time(ts_utc)} | _random_dirty_fields(
                    random, ts_utc
                )
    for ts_utc in (datetime(1969, 12, 31, 23, 30), datetime(2031, 5, 5), None):
        yield make_reading(
            next(ids),
            ts_utc,
            5.0,
            location_id=UNLISTED_STATION,
            load_ts=PERIOD_STARTS[3],
        )


def _to_local_time(ts_utc: datetime) -> datetime:
    return (
        ts_utc.replace(tzinfo=UTC).astimezone(ZoneInfo(LOCAL_ZONE)).replace(tzinfo=None)
    )


def _random_dirty_fields(random: Random, ts_utc: datetime) -> dict:
    choices = {
        "raw_value": EDGE_CASE_VALUES,
        "parameter": EDGE_CASE_SPELLINGS,
        "unit": (None, "ppb", "mg/m³", "μg/m³"),
        "sensor_id": (11, 12),
        "ts_utc": (None,),
        "ts_local": (
            None,
            ts_utc + HOUR,
            datetime(2025, 3, 30, 2, 30),
            datetime(2025, 10, 26, 3),
        ),
        "load_ts": [ts_utc + delay for delay in EDGE_CASE_DELAYS],
    }
    probabilities = dict.fromkeys(choices, 0.02) | {"load_ts": 0.2, "sensor_id": 0.2}
    return {
        name: random.choice(choices[name])
        for name in choices
        if random.random() < probabilities[name]
    }


def _generate_pages(random: Random) -> Iterator[dict]:
    ids = count(1)
    for run_id in range(1, 41):
        start = datetime(2025, 12, 31, 20) + random.randrange(8) * HOUR
        run_fields = {
            "client_id": run_id % 2,
            "window_end": start + (2 if run_id % 9 == 0 else 1) * HOUR,
            "load_ts": datetime(2026, 1, 1) + run_id // 2 * 50 * MINUTE + MICROSECOND,
            "page_limit": 2,
        }
        scenario = random.choices(
            ("normal", "drifting", "empty", "down"), (6, 2, 2, 1)
        )[0]
        for station, sensor in product(random.sample(STATIONS, 3), (10, 11)):
            for page_number in random.choice(
                ((1,), (1,), (1, 2), (1, 3), (2,), (1, 1), (1, 2, 1))
            ):
                size = 0 if scenario == "empty" else random.randrange(3)
                results = [
                    _generate_record(random, start, scenario == "drifting")
                    for _ in range(size)
                ]
                row = page(
                    next(ids), run_id, start, results, location_id=station, **run_fields
                )
                if random.random() < 0.1:
                    row["payload"] = random.choice(EDGE_CASE_PAYLOADS)
                if scenario == "down" or random.random() < 0.03:
                    row["http_status"] = random.choice((None, 401, 429, 503))
                yield row | {"sensor_id": sensor, "page": page_number}
    all_fields_payload = json.dumps(
        {"results": [record(start, 1) | overrides for overrides in EDGE_CASE_FIELDS]}
    )
    for station, body in enumerate(
        (*EDGE_CASE_PAYLOADS, all_fields_payload) * 4, start=100
    ):
        yield page(next(ids), 41, start, [], location_id=station, payload=body)


def _generate_record(random: Random, start: datetime, has_schema_drift: bool) -> dict:
    base_record = record(
        start + random.choice((0, 30)) * MINUTE, random.choice((10, 10.0, 25.5))
    )
    is_edge_case = random.random() < (0.6 if has_schema_drift else 0.1)
    return (
        base_record | random.choice(EDGE_CASE_FIELDS) if is_edge_case else base_record
    )


def _generate_listings(random: Random) -> Iterator[dict]:
    ids = iter(random.sample(range(10_000), 5_000))
    days = [
        start.date() + offset * DAY
        for start in PERIOD_STARTS[1:]
        for offset in (0, 1, 3)
    ]
    for index, station in enumerate((*STATIONS, *range(20, 40))):
        defaults = {
            "region": "North" if index < 5 else "South",
            "city": f"Town {index % 3}",
        }
        overrides = {}
        for snapshot_day in sorted({*days, date(2026, 1, 1)}):
            if random.random() < 0.25:
                overrides = random.choice(EDGE_CASE_LISTINGS) if index > 2 else {}
            lat = (
                50 + index // 2 * 0.007 + index // 8 * 0.1 + random.uniform(-1e-7, 1e-7)
            )
            for copy_index in range(random.choices((0, 1, 2), (15, 75, 10))[0]):
                row = (
                    make_station_snapshot(
                        next(ids), snapshot_day, station, lat=lat, **defaults
                    )
                    | overrides
                )
                yield row | {"status": "maintenance"} if copy_index else row


def _generate_attempts(random: Random) -> Iterator[dict]:
    ids = iter(random.sample(range(10_000), 5_000))
    for run_id in range(80):
        run_fields = {
            "run_id": run_id,
            "client_id": run_id % 2,
            "job": random.choice(("ingest", "other")),
        }
        run_start = datetime(2026, 1, 31, 18) + random.randrange(70) * 10 * MINUTE
        for station in random.sample((None, *STATIONS), random.choice((1, 1, 3, 7))):
            for try_number in random.choice(
                ((1,), (1, 2, 3), (1, 2, 3), (3, 3), (1, 2, 3, 4))
            ):
                started_ts = run_start + (try_number - 1) * 10 * MINUTE
                duration = random.choice(
                    (timedelta(0), 10 * MINUTE, 10 * MINUTE + MICROSECOND)
                )
                yield attempt(
                    next(ids),
                    started_ts,
                    location_id=station,
                    try_number=try_number,
                    **run_fields,
                ) | {
                    "started_ts": started_ts,
                    "ended_ts": random.choices(
                        (started_ts + duration, None, started_ts - HOUR), (30, 1, 1)
                    )[0],
                    "outcome": random.choice(
                        ("failed", "failed", "success", "FAILED", None)
                    ),
                    "error_kind": random.choice(("timeout", "no_data", None)),
                }


def _generate_tickets(random: Random) -> Iterator[dict]:
    durations = (-HOUR, timedelta(0), 20 * MINUTE, HOUR, 30 * HOUR, 100 * DAY)
    for ticket_id in range(30):
        start = random.choice(PERIOD_STARTS) + random.randrange(96) * 30 * MINUTE
        yield {
            "ticket_id": ticket_id,
            "location_id": random.choice((*STATIONS, UNLISTED_STATION)),
            "window_start": start,
            "window_end": start + random.choice(durations),
        }
