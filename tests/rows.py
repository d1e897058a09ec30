"""Builders for small test inputs. All stations, values and messages are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airstrata.functions.clock import HOUR, MINUTE
from airstrata.sources.inputs import (
    API_PAGES,
    RAW_READINGS,
    STATION_SNAPSHOTS,
    UNIT_RULES,
)

START = datetime(2025, 3, 1)

RULES = [
    dict(zip(UNIT_RULES.names, rule, strict=True))
    for rule in [
        ("pm10", "µg/m³", "pm10", 1.0, 1000.0),
        ("PM10", "mg/m³", "pm10", 1000.0, 1000.0),
        ("no2", "µg/m³", "no2", 1.0, 800.0),
        ("no2", "ppb", "no2", 1.9125, 800.0),
        ("o3", "µg/m³", "o3", 1.0, 600.0),
    ]
]


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after ``START``."""
    return START + offset * HOUR


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``START``."""
    return START.date() + timedelta(days=offset)


def make_reading(
    reading_id: int, ts_utc: datetime | None, raw_value: float | None, **overrides
) -> dict:
    """Build a PM10 reading for station 1, loaded ten minutes after its hour ends."""
    return {
        "reading_id": reading_id,
        "location_id": 1,
        "sensor_id": 10,
        "parameter": "pm10",
        "unit": "µg/m³",
        "raw_value": raw_value,
        "ts_utc": ts_utc,
        "load_ts": (ts_utc or START) + 70 * MINUTE,
    } | overrides


def record(ts_utc: datetime, value: object, **overrides) -> dict:
    """Build one record for an API page's ``results`` array."""
    utc = f"{ts_utc:%Y-%m-%dT%H:%M:%S}Z"
    return {
        "parameter": "pm10",
        "unit": "µg/m³",
        "value": value,
        "utc": utc,
    } | overrides


def page(
    request_id: int, run_id: int, start: datetime, results: list, **overrides
) -> dict:
    """Build a single-page API response for station 1 covering the hour from ``start``."""
    return {
        "request_id": request_id,
        "run_id": run_id,
        "client_id": 1,
        "location_id": 1,
        "sensor_id": 10,
        "window_start": start,
        "window_end": start + HOUR,
        "page": 1,
        "page_limit": 100,
        "http_status": 200,
        "load_ts": start + HOUR + run_id * MINUTE,
        "payload": json.dumps({"meta": {"found": len(results)}, "results": results}),
    } | overrides


def make_station_snapshot(
    listing_id: int, snapshot_day: date, location_id: int = 1, **overrides
) -> dict:
    """Build a snapshot row for an active station with one sensor."""
    return {
        "listing_id": listing_id,
        "snapshot_day": snapshot_day,
        "location_id": location_id,
        "station_name": "Mill Road",
        "city": "Alton",
        "region": "North",
        "country": "PL",
        "lat": 50.0,
        "lon": 20.0,
        "status": "active",
        "sensors": [{"sensor_id": 10, "parameter": "pm10"}],
        "load_ts": START,
    } | overrides


def attempt(attempt_id: int, ended_ts: datetime, **overrides) -> dict:
    """Build a task's failed third attempt, lasting one minute."""
    return {
        "attempt_id": attempt_id,
        "run_id": 1,
        "client_id": 1,
        "job": "ingest",
        "task": "fetch_location",
        "location_id": attempt_id,
        "try_number": 3,
        "started_ts": ended_ts - MINUTE,
        "ended_ts": ended_ts,
        "outcome": "failed",
        "error_kind": "timeout",
    } | overrides


def create_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table from ``rows``, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def readings(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_dataframe(spark, RAW_READINGS, rows)


def pages(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_dataframe(spark, API_PAGES, rows)


def create_station_snapshots(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_dataframe(spark, STATION_SNAPSHOTS, rows)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls last."""
    rows = sorted(
        df.select(*columns).collect(), key=lambda row: [(v is None, v) for v in row]
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def write_input_file(
    input_dir: Path, table_name: str, file_stem: str, *rows: dict
) -> Path:
    """Add a Parquet file to the ``raw_readings`` or ``api_pages`` table under ``input_dir``."""
    path = input_dir / f"{table_name}.parquet" / f"{file_stem}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(
            RAW_READINGS if table_name == "raw_readings" else API_PAGES, rows
        ),
        path,
    )
    return path


def corrupt_files(*paths: Path) -> None:
    """Overwrite files with invalid content so a test can verify that a job does not read them."""
    for path in paths:
        path.write_text("ruined")
