"""Restate stored readings under a new version of the unit rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, expr, struct, when

from airstrata.operators.compare import find_matching_groups
from airstrata.operators.day_ranges import RANGE, repartition_by_day_range
from airstrata.operators.joins import broadcast_if_small, materialize_lookup
from airstrata.plans.transform import Transform
from airstrata.quality.gate import Audit, Run
from airstrata.silver.cleaning import (
    READINGS,
    SERIES,
    SILVER_KEY,
    Feed,
    convert_units,
    is_valid,
)
from airstrata.silver.quarantine import WITHDRAWN
from airstrata.sources.inputs import UNIT_RULES
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.scratch import materialize
from airstrata.storage.tables import Table, TableSpec


def edition_spec(feed: Feed = READINGS) -> TableSpec:
    """Return the spec of the table that stores the rules last rolled out for a feed."""
    return TableSpec(f"unit_rules_of_{feed.name}", UNIT_RULES)


def get_active_rules(
    lake: Lakehouse, initial_rules: DataFrame, feed: Feed = READINGS
) -> DataFrame:
    """Return the rules last rolled out, or ``initial_rules`` if there has been no rollout."""
    rules_table = Table(lake, edition_spec(feed))
    if not rules_table.version().folders:
        return initial_rules
    return broadcast_if_small(rules_table.read(), "parameter", "unit", "pollutant")


def roll_out_rules(
    lake: Lakehouse,
    initial_rules: DataFrame,
    rules: DataFrame,
    run: Run,
    feed: Feed = READINGS,
) -> Audit:
    """Restate silver and quarantine to match a full rebuild with ``rules``, then audit and publish.

    The two tables retain every raw reading, so the source is not read. Only the series and days
    where an added, changed or removed rule alters a reading are reprocessed. The rules are saved
    afterwards, so a rerun completes an interrupted rollout and repeating a finished one is a no-op.
    """
    old_rules, new_rules = get_active_rules(lake, initial_rules, feed).to(
        UNIT_RULES
    ), rules.to(UNIT_RULES)
    new_rules = materialize_lookup(
        new_rules, "edition", "parameter", "unit", "pollutant"
    )
    transform = Transform(lake, new_rules, feed)
    raw_columns = feed.schema.names

    def diff_rules(*names: str) -> DataFrame:
        before = old_rules.select(*names)
        after = new_rules.select(*names)
        return before.subtract(after).union(after.subtract(before))

    changed_rules = materialize(diff_rules(*UNIT_RULES.names), "changed_rules")
    if not changed_rules.isEmpty():
        rejected = transform.quarantine.read().where(col("reasons") != WITHDRAWN)
        readings = (
            transform.silver.read()
            .select(*raw_columns)
            .union(rejected.select(*raw_columns))
        )
        changed_rules = broadcast_if_small(
            changed_rules, "parameter", "unit", "pollutant"
        )
        affected = readings.join(changed_rules, ["parameter", "unit"], "left_semi")
        restated = materialize(
            _restated_days(affected, old_rules, new_rules), "restated"
        )
        series = materialize_lookup(
            restated.select(*SERIES).distinct(), "series", "pollutant"
        )
        days = [day for (day,) in restated.select("day_utc").distinct().collect()]
        transform.rejudge(series, days)
        Table(lake, edition_spec(feed)).overwrite(new_rules)
    return transform.release(run)


def diff_silver(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the old and new reading ID and value, and the ``action``, per key in either input.

    Series that are identical in both inputs skip row-level matching, so only the rest are shuffled.
    """
    before, after = (
        df.select(*SILVER_KEY, "reading_id", "value") for df in (before, after)
    )
    same_series = materialize_lookup(
        find_matching_groups(before, after, SERIES), "same_series", "pollutant"
    )
    unchanged = after.join(same_series, SERIES, "left_semi").select(
        *after.columns, "reading_id", "value"
    )

    def select_changed(df: DataFrame, prefix: str) -> DataFrame:
        changed = df.join(same_series, SERIES, "left_anti").select(*df.columns)
        return changed.toDF(*SILVER_KEY, f"{prefix}_reading_id", f"{prefix}_value")

    action = (
        when(col("old_reading_id").isNull(), "added")
        .when(col("new_reading_id").isNull(), "removed")
        .when(
            expr("old_reading_id = new_reading_id AND old_value = new_value"),
            "unchanged",
        )
        .otherwise("changed")
    )
    combined = select_changed(before, "old").unionByName(
        select_changed(after, "new"), allowMissingColumns=True
    )
    aggs = [F.max(name).alias(name) for name in combined.drop(*SILVER_KEY).columns]
    paired = (
        repartition_by_day_range(combined, "hour_utc", SILVER_KEY)
        .groupBy(*SILVER_KEY, RANGE)
        .agg(*aggs)
    )
    return paired.drop(RANGE).union(unchanged).withColumn("action", action)


def _restated_days(
    readings: DataFrame, old_rules: DataFrame, new_rules: DataFrame
) -> DataFrame:
    """Return the station days where the new rules add, remove or change a valid reading."""
    outcome = when(is_valid(), struct("pollutant", "value"))
    before = convert_units(readings, old_rules).select(
        *readings.columns, outcome.alias("before")
    )
    changed = (
        convert_units(before, new_rules)
        .withColumn("after", outcome)
        .where("NOT before <=> after")
    )
    pollutants = array_compact(array("before.pollutant", "after.pollutant"))
    station_days = changed.select(
        "location_id", explode(pollutants).alias("pollutant"), "day_utc"
    )
    return station_days.distinct()
