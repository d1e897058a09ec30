"""Reprocessing job: recompute silver for the requested stations and hours only.

A ticket has ``location_id``, ``window_start`` and ``window_end``. Hours in overlapping tickets are
processed once. Gold is refreshed after the next passing audit.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airstrata.functions.clock import EPOCH, at, to_day, with_hour
from airstrata.operators.joins import materialize_lookup
from airstrata.plans.bronze import Bronze
from airstrata.plans.from_bronze import parse_readings
from airstrata.silver.cover import covered_days, filter_covered, build_ticket_coverage
from airstrata.silver.layer import SilverLayer
from airstrata.sources.file_index import FileIndex


def reprocess(
    layer: SilverLayer, file_index: FileIndex, tickets: DataFrame
) -> DataFrame:
    """Reprocess the tickets' hours from raw readings and return the ticket coverage.

    Late-arriving readings are included. Only files with readings on the tickets' days are read.
    """
    coverage = _build_coverage(layer, tickets, file_index.days())
    layer.redo(
        coverage, filter_covered(file_index.on_days(covered_days(coverage)), coverage)
    )
    return coverage


def reprocess_from_bronze(
    layer: SilverLayer, bronze: Bronze, tickets: DataFrame
) -> DataFrame:
    """Reprocess the tickets' hours from overlapping bronze pages and return the ticket coverage.

    This picks up late, restated and withdrawn records. Only pages for the tickets' stations and
    days are parsed, and bronze is not modified.
    """
    end_days = [end_day for _, end_day in bronze.long_windows()]
    coverage = _build_coverage(
        layer, tickets, [*bronze.version().partitions(), *end_days]
    )
    station_days = coverage.select(col("location_id").alias("station"), "covered_day")
    day_in_window = col("covered_day").between(
        to_day("window_start"), to_day("window_end")
    )
    pages = bronze.reaching(covered_days(coverage)).join(
        station_days,
        (col("location_id") == col("station")) & day_in_window,
        "left_semi",
    )
    records = parse_readings(pages, "window_start", "window_end")
    hour = col("hour_utc")
    hour_in_window = (hour >= col("window_start")) & (hour < col("window_end"))
    in_scope = (
        with_hour(filter_covered(records, coverage), "ts_utc")
        .where(hour_in_window)
        .drop("hour_utc")
    )
    layer.redo(coverage, in_scope.unionByName(records.where(col("ts_utc").isNull())))
    return coverage


def create_station_tickets(
    stations: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Create a ticket covering ``[start, end)`` for each ``location_id`` in ``stations``."""
    window = {"window_start": at(start), "window_end": at(end)}
    return stations.select("location_id").distinct().withColumns(window)


def _build_coverage(
    layer: SilverLayer, tickets: DataFrame, source_days: Collection[date]
) -> DataFrame:
    known_days = [*layer.silver.version().partitions(), *source_days] or [EPOCH.date()]
    return materialize_lookup(
        build_ticket_coverage(tickets, min(known_days), max(known_days)), "cover"
    )
