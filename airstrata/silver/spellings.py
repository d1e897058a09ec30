"""Profiling of the source's parameter spellings and units, to keep the unit rules up to date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    exp,
    get,
    log,
    size,
    sort_array,
    when,
)

from airstrata.functions.numeric import comparable, nan_as_null
from airstrata.functions.text import POLLUTANTS, pollutant_code
from airstrata.operators.dedup import deduplicate
from airstrata.silver.cleaning import convert_units, is_valid, mark_known_parameters

# Different units come from different stations, whose levels vary by less than this factor.
MAX_LEVEL_RATIO = 4.0


def parameter_spellings(
    readings: DataFrame, rules: DataFrame, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Map each spelling to its pollutant code. In-scope spellings with no rule cause data loss."""
    non_null = readings.where(col("parameter").isNotNull())
    usage = (
        deduplicate(non_null, "reading_id", "parameter", "location_id")
        .groupBy("parameter")
        .agg(
            count("*").alias("reading_count"),
            count_distinct("location_id").alias("station_count"),
        )
    )
    code = pollutant_code("parameter")
    return mark_known_parameters(usage, rules).select(
        "parameter",
        code.alias("code"),
        code.isin(*pollutants).alias("in_scope"),
        col("is_known").alias("in_rules"),
        "reading_count",
        "station_count",
    )


def unit_usage(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarise the conversion results for each unit of a known parameter.

    A unit without a rule has a null ``pollutant`` and all its readings are rejected. A unit's level
    is the geometric mean of its positive values, including implausible ones. ``level_ratio``
    compares it with the median level of the pollutant's other units, so a wrong factor cannot bias
    its own baseline. The ``verdict`` is ``no_rule``, ``too_high``, ``too_low``, ``plausible``, or
    ``unjudged`` if there is nothing to compare.
    """
    known_readings = readings.join(rules, "parameter", "left_semi")
    deduped = deduplicate(
        known_readings, "reading_id", "parameter", "unit", "raw_value", "ts_utc"
    )
    unit_stats = (
        convert_units(deduped, rules)
        .groupBy("parameter", "unit", "pollutant")
        .agg(
            count("*").alias("reading_count"),
            count_if(is_valid()).alias("valid_count"),
            count_if(nan_as_null("value") > col("max_plausible")).alias(
                "implausible_count"
            ),
            avg(when(is_valid(), col("value"))).alias("mean_value"),
            avg(when(col("value") < float("inf"), log("value"))).alias("level"),
        )
    )
    # The collected list is bounded by the number of rules for the pollutant.
    levels = sort_array(collect_list("level").over(Window.partitionBy("pollutant")))
    own_index = array_position("levels", col("level")) - 1
    other_levels = F.filter("levels", lambda _, index: index != own_index)
    middle_levels = (
        get(other_levels, ((size(other_levels) - offset) / 2).cast("int"))
        for offset in (0, 1)
    )
    ratio = comparable("level_ratio")
    verdict = (
        when(col("pollutant").isNull(), "no_rule")
        .when(ratio.isNull(), "unjudged")
        .when(ratio > MAX_LEVEL_RATIO, "too_high")
        .when(ratio < 1 / MAX_LEVEL_RATIO, "too_low")
        .otherwise("plausible")
    )
    return (
        unit_stats.withColumn("levels", levels)
        .withColumn("level_ratio", exp(col("level") - sum(middle_levels) / 2))
        .withColumn("verdict", verdict)
        .drop("level", "levels")
    )
