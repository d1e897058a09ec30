"""Helpers for defining, comparing and validating schemas."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


class SchemaMismatch(ValueError):
    """Raised when data does not match its table's declared schema."""


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the named columns."""
    new_fields = [StructField(name, data_type) for name, data_type in types.items()]
    return StructType(
        [*(field for schema in base_schemas for field in schema), *new_fields]
    )


def differing_columns(actual: StructType, expected: StructType) -> list[str]:
    """Return missing, unexpected or wrongly typed columns, ignoring order and nullability."""

    def get_field_types(schema: StructType) -> set[tuple[str, str]]:
        return {(field.name, field.dataType.simpleString()) for field in schema}

    return sorted(
        {name for name, _ in get_field_types(actual) ^ get_field_types(expected)}
    )


def require_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` unless the two schemas have the same column names and types."""
    if mismatches := differing_columns(actual, expected):
        raise SchemaMismatch(
            f"{table}: columns differ from the declaration: {mismatches}"
        )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def from_values(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
