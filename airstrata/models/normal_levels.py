"""Anomaly scoring of new readings against seasonal station baselines and peer stations.

Concentrations vary multiplicatively, so the model works on ``log(1 + value)``::

    level = baseline[season, local hour] + peer_weight * peer deviation + noise

Peers are the other stations in the same region and hour, supplemented by the network mean where
the region has few stations. Region-wide smog is therefore expected, while an isolated spike is not.
Peer means exclude the highest and lowest deviations, so one faulty station cannot skew the others.
The model is a table with one row per series; fitting and scoring are aggregations and joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    expm1,
    floor,
    get,
    greatest,
    lit,
    log1p,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    var_pop,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from airstrata.functions.clock import HOURS_PER_DAY, SEASONS, local_hour, season_number
from airstrata.quality.checks import WARN, Check, run_checks
from airstrata.schemas import BIGINT, DOUBLE, STRING, columns
from airstrata.silver.cleaning import SERIES, SILVER_KEY
from airstrata.stations.listings import UNKNOWN_PLACE, with_station
from airstrata.storage.scratch import materialize
from airstrata.storage.tables import TableSpec

# Prior weight, in observations, that shrinks sparse season-hour slots towards the seasonal mean.
PRIOR_HOURS = 2.0
# Short series overfit their baselines, so their variance is likewise shrunk to the pollutant's.
PRIOR_NOISE_HOURS = 12.0
# Noise floor of about 10%, which applies even to a constant series.
MIN_NOISE = 0.1

BASELINES = TableSpec(
    "model_normal_levels",
    columns(
        location_id=BIGINT,
        pollutant=STRING,
        region=STRING,
        normals=ArrayType(DOUBLE),
        peer_weight=DOUBLE,
        noise=DOUBLE,
    ),
)


def fit_baselines(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Fit the model for every series in the silver rows ``history``, regardless of length."""
    enriched = with_station(_compute_baselines(history), snapshots, "region").fillna(
        {"region": UNKNOWN_PLACE}
    )
    baselines = materialize(enriched, "normals")
    own_dev = col("departure")
    peer_dev = col("peer_departure")
    # Ridge-regularized least-squares slope, which shrinks towards 0 when peer deviations are small.
    weight = F.sum(own_dev * peer_dev) / (F.sum(peer_dev * peer_dev) + 1)
    residual_var = (
        avg(own_dev * own_dev)
        - 2 * weight * avg(own_dev * peer_dev)
        + weight**2 * avg(peer_dev**2)
    )
    peer_fit = (
        _with_deviations(history, baselines)
        .groupBy(*SERIES)
        .agg(
            weight.alias("peer_weight"),
            residual_var.alias("variance"),
            F.count("*").alias("hours"),
        )
    )
    peer_fit = materialize(peer_fit, "coupling")
    sum_squares = col("variance") * col("hours")
    pooled_variances = peer_fit.groupBy("pollutant").agg(
        (F.sum(sum_squares) / F.sum("hours")).alias("usual")
    )
    variance = (sum_squares + PRIOR_NOISE_HOURS * col("usual")) / (
        col("hours") + PRIOR_NOISE_HOURS
    )
    noise = sqrt(greatest(variance, lit(MIN_NOISE**2)))
    fitted = baselines.join(
        peer_fit.join(pooled_variances, "pollutant"), SERIES
    ).withColumn("noise", noise)
    return fitted.select(*BASELINES.schema.names)


def score_readings(
    model: DataFrame, silver: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Compute each silver row's ``expected_value``, z-score (``score``) and anomaly flag.

    A series missing from the model is scored against the average baseline for its pollutant. If
    the pollutant is also missing, the score and the flag are null.
    """
    residual = col("departure") - col("peer_weight") * col("peer_departure")
    score = residual / col("noise")
    expected = expm1(log1p("value") - residual)
    return _with_deviations(
        silver, model.unionByName(_fallback_baselines(model, silver))
    ).select(
        *SILVER_KEY,
        "value",
        when(expected < 0, 0.0).otherwise(expected).alias("expected_value"),
        "peer_count",
        score.alias("score"),
        (F.abs(score) > threshold).alias("is_anomaly"),
    )


def check_anomalies(model: DataFrame, silver: DataFrame) -> DataFrame:
    """Return an audit result with the anomaly count. Only warns, as the readings may be valid."""
    check = Check("seasonal_anomaly", "value", WARN, count_if("is_anomaly"))
    return run_checks(score_readings(model, silver), [check])


def _fallback_baselines(model: DataFrame, silver: DataFrame) -> DataFrame:
    """Build model rows for unseen series. Their noise includes the between-station variance."""
    slot_stats = (
        model.select("*", posexplode("normals").alias("slot", "normal"))
        .groupBy("pollutant", "slot")
        .agg(
            avg("normal").alias("normal"),
            avg("peer_weight").alias("peer_weight"),
            (var_pop("normal") + avg(col("noise") ** 2)).alias("variance"),
        )
    )
    pollutant_baselines = slot_stats.groupBy("pollutant").agg(
        lit(UNKNOWN_PLACE).alias("region"),
        sort_array(collect_list(struct("slot", "normal")))["normal"].alias("normals"),
        avg("peer_weight").alias("peer_weight"),
        sqrt(avg("variance")).alias("noise"),
    )
    return (
        silver.select(*SERIES)
        .distinct()
        .join(model, SERIES, "anti")
        .join(pollutant_baselines, "pollutant")
    )


def _season_hour_index() -> Column:
    """Return the index into ``normals`` for a row's season and local hour."""
    return season_number("hour_utc") * HOURS_PER_DAY + local_hour("hour_utc")


def _compute_baselines(history: DataFrame) -> DataFrame:
    """Compute all 96 season-hour baselines per series, filling empty slots with the series mean."""
    slot_stats = history.groupBy(*SERIES, _season_hour_index().alias("slot")).agg(
        F.count("*").alias("hours"), F.sum(log1p("value")).alias("total")
    )
    season_window = Window.partitionBy(*SERIES, floor(col("slot") / HOURS_PER_DAY))
    season_mean = F.sum("total").over(season_window) / F.sum("hours").over(
        season_window
    )
    baseline = (col("total") + PRIOR_HOURS * season_mean) / (col("hours") + PRIOR_HOURS)
    filled_baselines = transform(
        sequence(lit(0), lit(len(SEASONS) * HOURS_PER_DAY - 1)),
        lambda slot: coalesce(try_element_at("measured", slot), "mean"),
    )
    return (
        slot_stats.withColumn("normal", baseline)
        .groupBy(*SERIES)
        .agg(
            map_from_entries(collect_list(struct("slot", "normal"))).alias("measured"),
            (F.sum("total") / F.sum("hours")).alias("mean"),
        )
        .select(*SERIES, filled_baselines.alias("normals"))
    )


def _with_deviations(silver: DataFrame, model: DataFrame) -> DataFrame:
    """Add each row's deviation from its baseline (``departure``) and its peers' mean deviation.

    Peer totals subtract the row from its region-hour aggregates, which avoids a pairwise self-join.
    """
    deviation = log1p("value") - get("normals", _season_hour_index())
    deviations = (
        silver.select(*SILVER_KEY, "value")
        .join(model, SERIES, "left")
        .fillna({"region": UNKNOWN_PLACE})
        .withColumn("departure", deviation)
        .drop("normals")
    )
    region_hour_key = ["pollutant", "hour_utc", "region"]
    network_window = Window.partitionBy("pollutant", "hour_utc")
    region_aggs = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
    network_aggs = region_aggs | {"count": F.sum}
    totals = (
        deviations.groupBy(*region_hour_key)
        .agg(
            *(
                agg_fn("departure").alias(f"region_{name}")
                for name, agg_fn in region_aggs.items()
            )
        )
        .withColumns(
            {
                f"all_{name}": agg_fn(f"region_{name}").over(network_window)
                for name, agg_fn in network_aggs.items()
            }
        )
    )
    region_sum, region_count = _peer_totals("region")
    # Weight the network mean as one additional station in the region.
    network_mean = zeroifnull(try_divide(*_peer_totals("all")))
    peer_mean = (region_sum + network_mean) / (region_count + 1)
    joined = deviations.join(totals, region_hour_key)
    return joined.withColumns({"peer_count": region_count, "peer_departure": peer_mean})


def _peer_totals(scope: str) -> tuple[Column, Column]:
    """Return the sum and count of a scope's deviations, excluding the min, max and current row."""
    own_dev = col("departure")
    min_dev = col(f"{scope}_min")
    max_dev = col(f"{scope}_max")
    own_if_not_extreme = when((own_dev > min_dev) & (own_dev < max_dev), own_dev)
    count = col(f"{scope}_count") - 2 - own_if_not_extreme.isNotNull().cast("int")
    total = col(f"{scope}_sum") - min_dev - max_dev - zeroifnull(own_if_not_extreme)
    return when(count > 0, total).otherwise(0.0), greatest(count, lit(0))
