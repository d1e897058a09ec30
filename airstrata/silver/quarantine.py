"""Quarantine for readings excluded from silver, stored with all their rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, greatest, isnan, lit, when

from airstrata.operators.day_ranges import collect_day_stats
from airstrata.operators.dedup import deduplicate_and_sum, deduplicate_new_rows
from airstrata.schemas import BIGINT, STRING, columns
from airstrata.silver.cleaning import (
    READINGS,
    Feed,
    convert_units,
    is_valid,
    mark_known_parameters,
)
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.tables import Table, TableSpec
from airstrata.storage.versions import Version

DUPLICATE = "duplicate"
# Rejection reason for a stored reading missing from the source when its hour was reprocessed.
WITHDRAWN = "withdrawn"


def quarantine_spec(feed: Feed = READINGS) -> TableSpec:
    """Return a feed's quarantine table spec. Rewrites are rare, so monthly partitions suffice."""
    schema = columns(feed.schema, copies=BIGINT, reasons=STRING)
    return TableSpec(f"quarantined_{feed.name}", schema, monthly_by="load_ts")


class Quarantine(Table):
    """The quarantine table of a feed."""

    def __init__(self, lake: Lakehouse, feed: Feed = READINGS) -> None:
        super().__init__(lake, quarantine_spec(feed))
        self.feed = feed

    def admit(
        self, rejected: DataFrame, rules: DataFrame, load_times: DataFrame | None = None
    ) -> None:
        """Insert readings not yet quarantined, with rejection reasons and summed ``copies``.

        If ``rejected`` is expensive to compute, pass the ``load_times`` of a superset of its rows.
        The write is then planned from those, and ``rejected`` is evaluated only once.
        """
        incoming_counts, load_range = collect_day_stats(
            rejected if load_times is None else load_times, "load_ts"
        )

        def write(snapshot: Version) -> list[str]:
            existing = self.read_span(load_range, snapshot)
            day_counts = (
                incoming_counts + collect_day_stats(existing, "load_ts")[0]
                if snapshot.folders
                else incoming_counts
            )
            new_rows = deduplicate_new_rows(
                rejected,
                existing,
                self.feed.identity,
                "load_ts",
                "copies",
                sizes=day_counts,
            )
            return self._write(with_reasons(new_rows, rules, self.feed.schema.names))

        self._update(write, [], {})


def rejected_readings(
    readings: DataFrame,
    silver: DataFrame,
    rules: DataFrame,
    feed: Feed = READINGS,
    silver_before: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct readings that are not in ``silver``, as quarantine rows.

    ``copies`` counts the reading's identical rows in ``readings``. Rows of ``silver_before`` that
    are no longer in ``silver`` are also rejected, as one copy.

    Readings are deduplicated and then anti-joined on their identity columns, so neither a
    high-volume hour nor a heavily duplicated row causes task skew.
    """
    source_cols = readings.columns
    id_cols = list(feed.identity)
    candidates = readings.withColumn("copies", lit(1))
    if silver_before is not None:
        candidates = candidates.unionByName(
            silver_before.select(*source_cols, lit(0).alias("copies"))
        )
    rejected = deduplicate_and_sum(candidates, id_cols, "copies").join(
        silver, id_cols, "left_anti"
    )
    return with_reasons(rejected, rules, source_cols)


def with_reasons(
    rejected: DataFrame, rules: DataFrame, source_cols: list[str]
) -> DataFrame:
    """Build quarantine rows by adding ``reasons`` to rejected readings with a ``copies`` count."""
    converted = mark_known_parameters(convert_units(rejected, rules), rules)
    copies = greatest("copies", lit(1))
    return converted.select(
        *source_cols,
        copies.alias("copies"),
        _rejection_reasons(source_cols).alias("reasons"),
    )


def with_current_reasons(quarantined: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``current``: the rejection reasons under ``rules``. Withdrawn rows remain withdrawn."""
    converted = mark_known_parameters(convert_units(quarantined, rules), rules)
    current = when(col("reasons") == WITHDRAWN, WITHDRAWN).otherwise(
        _rejection_reasons(quarantined.columns)
    )
    return converted.select(*quarantined.columns, current.alias("current"))


def _rejection_reasons(source_cols: list[str]) -> Column:
    value = col("value")
    checks = {
        # Only feeds parsed from text can contain values or timestamps that fail to cast.
        "uncastable": col("uncastable") if "uncastable" in source_cols else lit(False),
        "no_time": col("ts_utc").isNull(),
        "unknown_parameter": ~col("is_known"),
        "unknown_unit": col("is_known") & col("pollutant").isNull(),
        "null_value": col("raw_value").isNull() | isnan("raw_value"),
        "negative": col("raw_value") < 0,
        "implausible": ~isnan(value) & (value > col("max_plausible")),
        DUPLICATE: is_valid(),
    }
    return concat_ws(
        ",", *(when(condition, reason) for reason, condition in checks.items())
    )
