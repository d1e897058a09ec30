"""Data quality marts that reconcile the silver and quarantine tables with the input.

A single pass traces each reading to where it is stored, and all four marts aggregate that result.
``balanced`` is false if a reading is missing or stored more than once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    lit,
    try_divide,
    when,
)

from airstrata.functions.clock import HOUR, HOURS_PER_DAY, to_day, elapsed
from airstrata.marts.aggregates import STATION_DAY_KEY
from airstrata.operators.day_ranges import RANGE, repartition_by_day_range
from airstrata.plans.publishing import audit_and_publish
from airstrata.quality.gate import Audit, Run
from airstrata.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, columns
from airstrata.silver.cleaning import SERIES, convert_units
from airstrata.silver.layer import SilverLayer
from airstrata.silver.timing import is_late
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.scratch import materialize
from airstrata.storage.tables import TableSpec

# Rejection category -> regex over quarantine reasons. A reading counts under its first match.
REJECTION_PATTERNS = {
    "no_time": "no_time",
    "no_rule": "unknown_parameter|unknown_unit",
    "null": "null_value",
    "range": "negative|implausible",
}
OUTCOMES = ("clean", *REJECTION_PATTERNS, "duplicate")
_COUNT_COLUMNS = [f"{outcome}_count" for outcome in OUTCOMES]


def _bigint_columns(*names: str) -> dict:
    return dict.fromkeys(names, BIGINT)


QUALITY_DAYS = TableSpec(
    "gold_quality_days",
    columns(
        location_id=BIGINT,
        pollutant=STRING,
        day_utc=DATE,
        **_bigint_columns("input_count", *_COUNT_COLUMNS),
        completeness=DOUBLE,
        balanced=BOOLEAN,
    ),
)
DAILY_OUTCOMES = TableSpec(
    "gold_quality_outcomes",
    columns(
        day_utc=DATE,
        pollutant=STRING,
        outcome=STRING,
        reading_count=BIGINT,
        share=DOUBLE,
    ),
)
SCORECARD = TableSpec(
    "gold_quality_scorecard",
    columns(
        location_id=BIGINT,
        **_bigint_columns(
            "clean_count", "duplicate_count", "invalid_count", "late_count"
        ),
        valid_share=DOUBLE,
        completeness=DOUBLE,
    ),
)
RECONCILIATION = TableSpec(
    "gold_quality_reconciliation",
    columns(
        load_day=DATE,
        **_bigint_columns(
            "input_rows",
            "input_count",
            "clean_count",
            "duplicate_count",
            "invalid_count",
        ),
        balanced=BOOLEAN,
    ),
)
QUALITY_MARTS = (QUALITY_DAYS, DAILY_OUTCOMES, SCORECARD, RECONCILIATION)


def publish_quality_marts(
    lake: Lakehouse, raw_readings: DataFrame, rules: DataFrame, run: Run
) -> dict[str, Audit]:
    """Publish the four marts. ``raw_readings`` is all the input that should be stored by now."""
    counts = materialize(
        _aggregate_counts(SilverLayer(lake, rules), raw_readings), "tally"
    )
    marts = [
        (QUALITY_DAYS, STATION_DAY_KEY, _build_quality_days(counts)),
        (
            DAILY_OUTCOMES,
            ["day_utc", "pollutant", "outcome"],
            _build_daily_outcomes(counts),
        ),
        (SCORECARD, ["location_id"], _build_scorecard(counts)),
        (RECONCILIATION, ["load_day"], _build_reconciliation(counts)),
    ]
    return {
        spec.name: audit_and_publish(lake, spec, key, df, run)
        for spec, key, df in marts
    }


def _aggregate_counts(layer: SilverLayer, raw_readings: DataFrame) -> DataFrame:
    """Count readings by station, pollutant, day and load day.

    A large day may produce several rows of partial counts.
    """

    def tag_readings(df: DataFrame, label: Column) -> DataFrame:
        return df.select(
            "reading_id",
            "location_id",
            coalesce("pollutant", lit("unknown")).alias("pollutant"),
            coalesce("day_utc", to_day("load_ts")).alias("day_utc"),
            to_day("load_ts").alias("load_day"),
            "hour_utc",
            is_late().alias("is_late"),
            label.alias("place"),
        )

    categories = (
        when(col("reasons").rlike(regex), name)
        for name, regex in REJECTION_PATTERNS.items()
    )
    rejected = convert_units(layer.quarantine.read(), layer.rules)
    tagged = (
        tag_readings(convert_units(raw_readings, layer.rules), lit("input"))
        .union(tag_readings(layer.silver.read(), lit("clean")))
        .union(tag_readings(rejected, coalesce(*categories, lit("duplicate"))))
    )
    tagged = repartition_by_day_range(tagged, "day_utc", ["reading_id"])
    per_reading = tagged.groupBy(*tagged.drop("place").columns).agg(
        count_if(col("place") == "input").alias("input_rows"),
        *(count_if(col("place") == name).alias(f"{name}_count") for name in OUTCOMES),
    )
    stored_count = sum(map(col, _COUNT_COLUMNS))
    is_input = col("input_rows") > 0
    clean_hour = when(col("clean_count") > 0, col("hour_utc"))
    return per_reading.groupBy(*STATION_DAY_KEY, "load_day", RANGE).agg(
        *_sum_columns("input_rows", *_COUNT_COLUMNS),
        count_if(is_input).alias("input_count"),
        F.sum(sum(col(f"{name}_count") for name in REJECTION_PATTERNS)).alias(
            "invalid_count"
        ),
        F.sum(when(col("is_late"), stored_count).otherwise(0)).alias("late_count"),
        F.min(clean_hour).alias("first_hour"),
        F.max(clean_hour).alias("last_hour"),
        bool_and(is_input & (stored_count == 1)).alias("balanced"),
    )


def _build_quality_days(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*STATION_DAY_KEY).agg(
        *_sum_columns("input_count", *_COUNT_COLUMNS),
        (F.sum("clean_count") / HOURS_PER_DAY).alias("completeness"),
        bool_and("balanced").alias("balanced"),
    )


def _build_daily_outcomes(counts: DataFrame) -> DataFrame:
    keys = ["day_utc", "pollutant"]
    count = col("reading_count")
    wide = counts.groupBy(*keys).agg(
        *(F.sum(f"{name}_count").alias(name) for name in OUTCOMES)
    )
    unpivoted = wide.unpivot(keys, list(OUTCOMES), "outcome", "reading_count").where(
        count > 0
    )
    return unpivoted.withColumn(
        "share", count / F.sum(count).over(Window.partitionBy(*keys))
    )


def _build_scorecard(counts: DataFrame) -> DataFrame:
    """Summarize quality per station, measuring completeness over each series' active period."""
    count_columns = ["clean_count", "duplicate_count", "invalid_count", "late_count"]
    span_hours = elapsed(F.min("first_hour"), F.max("last_hour"), HOUR) + 1
    valid_count = F.sum("clean_count") + F.sum("duplicate_count")
    series = counts.groupBy(*SERIES).agg(
        *_sum_columns(*count_columns), span_hours.alias("expected_hours")
    )
    return series.groupBy("location_id").agg(
        *_sum_columns(*count_columns),
        try_divide(valid_count, valid_count + F.sum("invalid_count")).alias(
            "valid_share"
        ),
        try_divide(F.sum("clean_count"), F.sum("expected_hours")).alias("completeness"),
    )


def _build_reconciliation(counts: DataFrame) -> DataFrame:
    totals = _sum_columns(*RECONCILIATION.schema.names[1:-1])
    return counts.groupBy("load_day").agg(
        *totals, bool_and("balanced").alias("balanced")
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
