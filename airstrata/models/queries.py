"""Model training and scoring queries. Each takes a SparkSession and the input data directory."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, lit

from airstrata.functions.clock import at, to_day
from airstrata.marts.ozone import hourly_pairs
from airstrata.models.normal_levels import BASELINES, fit_baselines, score_readings
from airstrata.models.ozone_forecast import fit_ozone_model, predict_ozone
from airstrata.models.station_types import cluster_profiles, daily_profiles
from airstrata.silver.cleaning import SILVER_KEY, silver_from_inputs
from airstrata.sources.inputs import Inputs
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.scratch import materialize, scratch_folder
from airstrata.storage.tables import Table


def o3_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ozone for every third day of the month using a saved model trained on the rest."""
    pairs = materialize(
        hourly_pairs(silver_from_inputs(Inputs(spark, data_dir))), "pairs"
    )
    is_held_out = dayofmonth(to_day("hour_utc")) % 3 == 0
    training = pairs.where(~is_held_out)
    if training.isEmpty():
        return training.drop("local_hour").withColumn(
            "predicted_o3", lit(None).cast("double")
        )
    model_path = scratch_folder(spark, "ozone_model").path
    fit_ozone_model(training).save(model_path)
    return predict_ozone(PipelineModel.load(model_path), pairs.where(is_held_out)).drop(
        "local_hour"
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into three clusters by their diurnal nitrogen dioxide profile."""
    profiles = daily_profiles(silver_from_inputs(Inputs(spark, data_dir)), "no2")
    return cluster_profiles(profiles).drop("profile")


def anomaly_seasonal_model(
    spark: SparkSession, data_dir: str, cutoff_ts: datetime = datetime(2025, 12, 2)
) -> DataFrame:
    """Score every hour from ``cutoff_ts`` onwards using a stored model fitted on earlier hours."""
    inputs = Inputs(spark, data_dir)
    silver = materialize(
        silver_from_inputs(inputs).select(*SILVER_KEY, "value"), "silver"
    )
    is_new = col("hour_utc") >= at(cutoff_ts)
    model_table = Table(Lakehouse.scratch(spark, "normal_levels"), BASELINES)
    model_table.overwrite(
        fit_baselines(silver.where(~is_new), inputs.station_snapshots)
    )
    return score_readings(model_table.read(), silver.where(is_new))
