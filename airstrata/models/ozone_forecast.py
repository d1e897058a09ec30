"""Ozone prediction from nitrogen dioxide, time of day and season.

Sunlight produces ozone and traffic emissions deplete it, so it follows a diurnal cycle whose
amplitude depends on the season. A linear model over Fourier terms and their interactions is fitted
in one pass over the data, and its size does not grow with the number of stations.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, dayofyear, greatest, lit, sin, sqrt

from airstrata.functions.clock import to_day

DAYS_PER_YEAR = 365.25
# Keeps the fit stable when few days were measured and the seasonal terms are nearly collinear.
RIDGE_PENALTY = 0.05


def fit_ozone_model(pairs: DataFrame) -> PipelineModel:
    """Fit the model on all given hourly O3/NO2 pairs. Requires at least one row."""
    features = _build_features()
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LinearRegression(labelCol="o3_value", solver="normal", regParam=RIDGE_PENALTY),
    ]
    return Pipeline(stages=stages).fit(pairs.withColumns(features))


def predict_ozone(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_o3`` to rows with ``hour_utc``, ``local_hour`` and ``no2_value``."""
    predicted = greatest("prediction", lit(0.0)).alias("predicted_o3")
    return model.transform(df.withColumns(_build_features())).select(
        *df.columns, predicted
    )


def _build_features() -> dict[str, Column]:
    no2 = {"no2": col("no2_value")}
    daily = _fourier_terms("day", col("local_hour") / 24, harmonics=2)
    yearly = _fourier_terms(
        "year", dayofyear(to_day("hour_utc")) / DAYS_PER_YEAR, harmonics=1
    )
    return (
        no2
        | {"root_no2": sqrt("no2_value")}
        | daily
        | yearly
        | _interaction_terms(daily, yearly)
        | _interaction_terms(no2, daily | yearly)
    )


def _fourier_terms(
    prefix: str, cycle_fraction: Column, harmonics: int
) -> dict[str, Column]:
    return {
        f"{prefix}_{trig_fn.__name__}{harmonic}": trig_fn(
            math.tau * harmonic * cycle_fraction
        )
        for harmonic in range(1, harmonics + 1)
        for trig_fn in (sin, cos)
    }


def _interaction_terms(
    left: dict[str, Column], right: dict[str, Column]
) -> dict[str, Column]:
    return {f"{a}_by_{b}": left[a] * right[b] for a in left for b in right}
