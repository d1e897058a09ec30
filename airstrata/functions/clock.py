"""Time arithmetic on ``TIMESTAMP_NTZ`` values in UTC.

``date_trunc``, ``timestampdiff`` and casts to ``TIMESTAMP`` use the session time zone and give
incorrect results around DST transitions. These helpers are independent of the session time zone.
"""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    expr,
    floor,
    from_utc_timestamp,
    get,
    hour,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_utc_timestamp,
    trunc,
    unix_micros,
    weekday,
    when,
    window,
)

LOCAL_ZONE = "Europe/Warsaw"
SEASONS = ("winter", "spring", "summer", "autumn")

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_PER_DAY = 24


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return call_function("div", _to_column(end) - _to_column(start), lit(MICROSECOND))


def at(moment: date) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal, treating a plain date as midnight."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def within(ts: Column | str, start: date, end: date) -> Column:
    """Check whether ``ts`` is in the half-open interval ``[start, end)``."""
    return (_to_column(ts) >= at(start)) & (_to_column(ts) < at(end))


def on_days(column: str, days: Iterable[date]) -> Column:
    """Check whether a date column is in ``days``, avoiding the per-value JVM calls of ``isin``."""
    date_literals = ", ".join(f"DATE'{day.isoformat()}'" for day in days)
    return expr(f"`{column}` IN ({date_literals})") if date_literals else lit(False)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return whole units from ``start`` to ``end``, rounded down; negative if ``end`` is earlier."""
    micros = _micros_between(start, end)
    unit_micros = lit(unit // MICROSECOND)
    return call_function("div", micros - pmod(micros, unit_micros), unit_micros)


def hour_number(ts: Column | str) -> Column:
    """Return hours since the Unix epoch, so that consecutive hours are consecutive integers."""
    return elapsed(at(EPOCH), ts, HOUR)


def to_day(ts: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(ts).cast("date")


def month_of(ts: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(to_day(ts), "month")


def with_hour(df: DataFrame, ts_col: str, output_col: str = "hour_utc") -> DataFrame:
    """Add a column with ``ts_col`` truncated to the hour, preserving nulls."""
    return with_period_start(df, ts_col, "1 hour", output_col)


def with_period_start(
    df: DataFrame, ts_col: str, period: str, output_col: str
) -> DataFrame:
    """Add a column with ``ts_col`` truncated to ``period`` (e.g. ``1 day``), preserving nulls.

    A tumbling window compiles to integer arithmetic and is several times faster than calendar
    functions. It drops rows with null timestamps, so the epoch is used as a placeholder.
    """
    period_start = window(coalesce(ts_col, at(EPOCH)), period).start
    return df.withColumn(output_col, when(col(ts_col).isNotNull(), period_start))


def distinct_hours_of_day(ts: Column | str) -> Column:
    """Count the distinct hours of the day per group, using a bitmask to avoid ``COUNT(DISTINCT)``."""
    hour_bit = call_function("shiftleft", lit(1), hour(ts))
    return bit_count(bit_or(hour_bit)).cast("bigint")


def to_instant(ts: Column | str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to ``TIMESTAMP``, as required for watermarks."""
    return timestamp_micros(_micros_between(at(EPOCH), ts))


def from_instant(instant: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``."""
    return at(EPOCH) + lit(MICROSECOND) * unix_micros(instant)


def to_local(ts_utc: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert UTC to local time. Unlike ``convert_timezone``, this resolves ``zone`` only once."""
    return from_instant(from_utc_timestamp(to_instant(ts_utc), zone))


def to_utc(ts_local: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert local time to UTC, using the pre-transition offset for DST gaps and overlaps."""
    return from_instant(to_utc_timestamp(to_instant(ts_local), zone))


def classify_local_time(ts_local: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Classify a local time as ``gap`` (skipped by DST), ``ambiguous`` (repeated) or ``regular``."""

    def get_utc_offset(micros: Column) -> Column:
        return unix_micros(from_utc_timestamp(timestamp_micros(micros), zone)) - micros

    local_as_instant = to_instant(ts_local)
    local_micros = unix_micros(local_as_instant)
    utc_micros = unix_micros(to_utc_timestamp(local_as_instant, zone))
    assumed_offset = local_micros - utc_micros
    next_day_offset = get_utc_offset(utc_micros + DAY // MICROSECOND)
    return (
        when(next_day_offset == assumed_offset, "regular")
        .when(get_utc_offset(utc_micros) != assumed_offset, "gap")
        .when(
            get_utc_offset(local_micros - next_day_offset) == next_day_offset,
            "ambiguous",
        )
        .when(local_micros.isNotNull(), "regular")
    )


def local_hour(ts_utc: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the local hour of the day, from 0 to 23."""
    return hour(to_local(ts_utc, zone))


def is_weekend(ts_utc: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday in ``zone``."""
    return weekday(to_day(to_local(ts_utc, zone))) >= 5


def season_number(ts_utc: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the ``SEASONS`` index for the local month; winter is December to February."""
    month = F.month(to_day(to_local(ts_utc, zone)))
    return floor(month % 12 / 3).cast("int")


def season(ts_utc: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the name of the meteorological season in ``zone``."""
    return get(lit(list(SEASONS)), season_number(ts_utc, zone))


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)


def days_in(start: date, end: date) -> list[date]:
    """List the dates in ``[start, end)``."""
    return [start + DAY * offset for offset in range((end - start).days)]


def month_chunks(start: date, end: date) -> list[tuple[date, date]]:
    """Split ``[start, end)`` at month boundaries; the first and last chunks may be partial."""
    if start >= end:
        return []
    boundaries = [
        start,
        *(day for day in days_in(start + DAY, end) if day.day == 1),
        end,
    ]
    return list(pairwise(boundaries))


def explode_month_chunks(start: date, end: date) -> Column:
    """Explode each row into one per month of ``[start, end)``, with the chunk's number, start and end."""
    indexed_chunks = enumerate(month_chunks(start, end))
    chunks = array(
        *(struct(*map(lit, (chunk_no, *chunk))) for chunk_no, chunk in indexed_chunks)
    )
    return inline(
        chunks.cast("array<struct<chunk_no: int, chunk_start: date, chunk_end: date>>")
    )
