"""Time statistics for a batch of readings, used to plan a merge before shuffling any data."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airstrata.functions.clock import EPOCH, hour_number, with_hour, with_period_start


class TimeExtent:
    """A batch's row count per hour (``hours``) and its load timestamp range (``loaded``).

    Only timestamp columns are read, so profiling raw readings is much faster than validated ones.
    """

    def __init__(self, readings: DataFrame) -> None:
        stats = (
            with_hour(readings, "ts_utc")
            .groupBy("hour_utc")
            .agg(F.count("*"), F.min("load_ts"), F.max("load_ts"))
            .withColumn("hour_utc", hour_number("hour_utc"))
            .collect()
        )
        load_times = [ts for _, _, *load_range in stats for ts in load_range if ts]
        self.hours = Counter(
            {hour: count for hour, count, *_ in stats if hour is not None}
        )
        self.loaded = min(load_times, default=EPOCH), max(load_times, default=EPOCH)
        self._readings = readings

    def busy_stations(self, max_rows: int) -> list[int]:
        """Return the stations with more than ``max_rows`` readings on any single day."""
        grouped = with_period_start(self._readings, "ts_utc", "1 day", "_day").groupBy(
            "location_id", "_day"
        )
        skewed = (
            grouped.count()
            .where(col("count") > max_rows)
            .dropna()
            .select("location_id")
        )
        return [station for (station,) in skewed.distinct().collect()]
