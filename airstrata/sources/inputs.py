"""Input table schemas and a reader for the Parquet input directory."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import ArrayType, StructType

from airstrata.functions.clock import at, to_day, within
from airstrata.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    columns,
)
from airstrata.sources.small_files import repartition_if_small_file
from airstrata.storage import files

MAX_BROADCAST_BYTES = 1024 * 1024

RAW_READINGS = columns(
    reading_id=BIGINT,
    location_id=BIGINT,
    sensor_id=BIGINT,
    parameter=STRING,
    unit=STRING,
    raw_value=DOUBLE,
    ts_utc=TIMESTAMP,
    ts_local=TIMESTAMP,
    load_ts=TIMESTAMP,
    remark=STRING,
)
API_PAGES = columns(
    request_id=BIGINT,
    run_id=BIGINT,
    client_id=BIGINT,
    location_id=BIGINT,
    sensor_id=BIGINT,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    page=INT,
    page_limit=INT,
    http_status=INT,
    load_ts=TIMESTAMP,
    payload=STRING,
)
STATION_SNAPSHOTS = columns(
    listing_id=BIGINT,
    snapshot_day=DATE,
    location_id=BIGINT,
    station_name=STRING,
    city=STRING,
    region=STRING,
    country=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    status=STRING,
    sensors=ArrayType(columns(sensor_id=BIGINT, parameter=STRING)),
    load_ts=TIMESTAMP,
)
TASK_ATTEMPTS = columns(
    attempt_id=BIGINT,
    run_id=BIGINT,
    client_id=BIGINT,
    job=STRING,
    task=STRING,
    location_id=BIGINT,
    try_number=INT,
    started_ts=TIMESTAMP,
    ended_ts=TIMESTAMP,
    outcome=STRING,
    error_kind=STRING,
    error_text=STRING,
)
RERUN_REQUESTS = columns(
    ticket_id=BIGINT,
    location_id=BIGINT,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    remark=STRING,
)
UNIT_RULES = columns(
    parameter=STRING, unit=STRING, pollutant=STRING, factor=DOUBLE, max_plausible=DOUBLE
)
POLLUTANT_LIMITS = columns(
    pollutant=STRING,
    daily_limit=DOUBLE,
    annual_limit=DOUBLE,
    limit_8h=DOUBLE,
    allowed_days=INT,
)
PAYLOAD_FIELDS = columns(field_name=STRING, json_type=STRING, is_required=BOOLEAN)


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory with one ``<table>.parquet`` file or dataset per input table.

    Spark cannot push TIMESTAMP_NTZ predicates down to Parquet. Partition ``api_pages`` by
    ``window_day`` to avoid a full scan in the hourly ingest. Other jobs prune files using a
    ``FileIndex``.
    """

    spark: SparkSession
    folder: str

    @property
    def raw_readings(self) -> DataFrame:
        """All loaded measurements, including duplicates and invalid values."""
        return self._read("raw_readings", RAW_READINGS)

    @property
    def api_pages(self) -> DataFrame:
        """The API request log: one row per HTTP request, with the response body."""
        return self._read("api_pages", API_PAGES)

    @property
    def pages_to_parse(self) -> DataFrame:
        """``api_pages``, repartitioned if needed to parse payloads in parallel."""
        return repartition_if_small_file(
            self.api_pages, self.path("api_pages"), "request_id"
        )

    @property
    def station_snapshots(self) -> DataFrame:
        """Daily snapshots of the source's station list."""
        return self._read("station_snapshots", STATION_SNAPSHOTS)

    @property
    def task_attempts(self) -> DataFrame:
        """The scheduler log: one row per task attempt."""
        return self._read("task_attempts", TASK_ATTEMPTS)

    @property
    def rerun_requests(self) -> DataFrame:
        """Operator requests to reprocess a time window for a station."""
        return self._read("rerun_requests", RERUN_REQUESTS)

    @property
    def unit_rules(self) -> DataFrame:
        """Accepted parameter names and units, with ug/m3 conversion factors and plausible maximums."""
        return self._lookup("unit_rules", UNIT_RULES)

    @property
    def pollutant_limits(self) -> DataFrame:
        """Daily, annual and 8-hour concentration limits in ug/m3."""
        return self._lookup("pollutant_limits", POLLUTANT_LIMITS)

    @property
    def payload_fields(self) -> DataFrame:
        """The data contract: expected fields of each record in a response payload."""
        return self._read("payload_fields", PAYLOAD_FIELDS)

    def readings_loaded(self, start: datetime, end: datetime) -> DataFrame:
        """Return the raw readings loaded in ``[start, end)``."""
        return self._read_window(
            "raw_readings", RAW_READINGS, "load_ts", "load_day", start, end
        )

    def pages_of_windows(self, start: datetime, end: datetime) -> DataFrame:
        """Return the API pages whose request window starts in ``[start, end)``."""
        return self._read_window(
            "api_pages", API_PAGES, "window_start", "window_day", start, end
        )

    def path(self, table: str) -> str:
        """Return the path of a table's file or directory."""
        return f"{self.folder}/{table}.parquet"

    def with_files(self, table: str, schema: StructType) -> DataFrame:
        """Read a table and add each row's source path as the ``file`` column."""
        df = self.spark.read.schema(schema).parquet(self.path(table))
        return df.select(*schema.names, col("_metadata.file_path").alias("file"))

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table)).to(schema)

    def _read_window(
        self,
        table: str,
        schema: StructType,
        ts_col: str,
        day: str,
        start: datetime,
        end: datetime,
    ) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self.path(table))
        if day in df.columns:
            df = df.where(col(day).between(to_day(at(start)), to_day(at(end))))
        return df.where(within(ts_col, start, end)).to(schema)

    def _lookup(self, table: str, schema: StructType) -> DataFrame:
        """Read a lookup table, with a broadcast hint if small on disk; larger ones use a shuffle join."""
        df = self._read(table, schema)
        is_broadcastable = (
            files.size_in_bytes(self.spark, self.path(table)) <= MAX_BROADCAST_BYTES
        )
        return broadcast(df) if is_broadcastable else df
