"""Schema drift detection for source records.

A record's schema (the ``shape`` column) is its top-level fields and their JSON types. Response
bodies are reduced to schemas before any shuffle. Only the few distinct schemas are joined to the
expected fields table (``field_name``, ``json_type``, ``is_required``), which can be any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    inline_outer,
    lit,
    map_entries,
    posexplode_outer,
    struct,
    transform_values,
    try_divide,
    when,
    zeroifnull,
)

from airstrata.functions import json_values as js
from airstrata.functions.clock import to_day
from airstrata.ingest.pages import JSON_OBJECT_SCHEMA, results
from airstrata.storage.scratch import materialize


def profile_fields(pages_df: DataFrame, expected_fields_df: DataFrame) -> DataFrame:
    """Count records per load day, field and JSON type, and classify drift from the expected schema."""
    schema_counts_df = (
        _explode_records(pages_df)
        .groupBy(to_day("load_ts").alias("load_day"), "shape")
        .count()
    )
    schemas_df = materialize(schema_counts_df, "shapes").where(col("shape").isNotNull())
    present_df = schemas_df.select(
        "load_day", inline("shape"), col("count").alias("records")
    )

    # A field's absent count is the daily record total minus the records that contain it.
    daily_totals_df = schemas_df.groupBy("load_day").agg(
        F.sum("count").alias("records")
    )
    daily_totals = daily_totals_df.agg(
        collect_list(struct("load_day", "records"))
    ).scalar()
    absent_df = expected_fields_df.select("field_name", daily_totals.alias("calendar"))
    absent_df = absent_df.select("field_name", inline("calendar")).unionByName(
        present_df.select("field_name", "load_day", (-col("records")).alias("records"))
    )
    counts_df = (
        present_df.unionByName(absent_df.withColumn("json_type", lit("absent")))
        .groupBy("load_day", "field_name", "json_type")
        .agg(F.sum("records").alias("records"))
        .where("records > 0")
    )
    json_type = col("json_type")
    status = (
        when(col("agreed_type").isNull(), "added")
        .when((json_type == "absent") & col("is_required"), "removed")
        .when(~json_type.isin("absent", "null", col("agreed_type")), "retyped")
        .otherwise("expected")
    )
    expected_types_df = expected_fields_df.withColumnRenamed("json_type", "agreed_type")
    return counts_df.join(expected_types_df, "field_name", "left").select(
        *counts_df.columns, status.alias("status")
    )


def check_schema_drift(
    pages_df: DataFrame, expected_fields_df: DataFrame, max_invalid_ratio: float = 0.2
) -> DataFrame:
    """Count valid pages, total records and invalid records per run.

    A record is invalid if it is not an object, or a required field is missing or has the wrong type.
    The circuit breaker is ``tripped`` if a run's fraction of invalid records exceeds ``max_invalid_ratio``.
    """
    is_valid_page_start = col("is_good") & (zeroifnull("element_no") == 0)
    schemas_df = (
        _explode_records(pages_df)
        .groupBy("run_id", "shape")
        .agg(
            F.max("load_ts").alias("last_load_ts"),
            count_if(is_valid_page_start).alias("good_pages"),
            count("element_no").alias("records"),
        )
    )
    required_df = expected_fields_df.where("is_required").withColumnRenamed(
        "json_type", "agreed_type"
    )
    matches_required_type = col("is_required") & col("json_type").isin(
        "null", col("agreed_type")
    )
    is_invalid = col("shape").isNull() | (col("fitting") < required_df.count())
    counts_df = (
        schemas_df.select("*", inline_outer("shape"))
        .join(required_df, "field_name", "left")
        .groupBy(*schemas_df.columns)
        .agg(count_if(matches_required_type).alias("fitting"))
        .groupBy("run_id")
        .agg(
            F.max("last_load_ts").alias("last_load_ts"),
            F.sum("good_pages").alias("good_pages"),
            F.sum("records").alias("records"),
            F.sum(when(is_invalid, col("records")).otherwise(0)).alias(
                "broken_records"
            ),
        )
    )
    invalid_ratio = try_divide("broken_records", "records")
    return counts_df.withColumn(
        "tripped", coalesce(invalid_ratio > max_invalid_ratio, lit(False))
    )


def _explode_records(pages_df: DataFrame) -> DataFrame:
    """Return one row per record of each distinct request, or one with null ``element_no`` if it has none."""
    field_types = transform_values("members", lambda _, value: js.json_type(value))
    record_schema = map_entries(field_types).cast(
        "array<struct<field_name: string, json_type: string>>"
    )
    request_cols = ["request_id", "run_id", "load_ts"]
    return (
        pages_df.select(*request_cols, results(JSON_OBJECT_SCHEMA).alias("results"))
        .withColumn("is_good", col("results").isNotNull())
        .select(
            *request_cols,
            "is_good",
            posexplode_outer("results").alias("element_no", "members")
        )
        .select(*request_cols, "is_good", "element_no", record_schema.alias("shape"))
        .distinct()
    )
