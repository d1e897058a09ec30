"""Response body parsing. A *valid page* has status 200 and a JSON object with a results array."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode,
    try_parse_json,
    try_variant_get,
    when,
)

from airstrata.functions import json_values as js

# The known fields of a record, read as variants to preserve their source JSON types.
RECORD_SCHEMA = (
    "struct<parameter: variant, unit: variant, quality: variant, value: variant, utc: variant,"
    " coverage: struct<observed: variant>>"
)
# All top-level fields of a record, known or not.
JSON_OBJECT_SCHEMA = "map<string, variant>"

# Random, so no payload contains it. Parsing it right after a body proves the body was one value.
_END_SENTINEL = uuid4().hex


def parse_page() -> Column:
    """Parse a status 200 response into the first element of an array; otherwise return null.

    The parser stops after the first value, so a sentinel is appended to detect trailing text. If
    parsing fails, it is retried after sanitizing valid JSON that the parser does not support.
    """

    def parse(body: Column) -> Column:
        return try_parse_json(concat(lit("["), body, lit(f',"{_END_SENTINEL}"]')))

    body = when(col("http_status") == 200, col("payload"))
    parsed = array(coalesce(parse(body), parse(js.sanitize_json(body))))
    valid = F.filter(
        parsed, lambda page: try_variant_get(page, "$[1]", "string") == _END_SENTINEL
    )
    return get(valid, 0)


def results(element_type: str, parsed: Column | None = None) -> Column:
    """Return a valid page's results array, else null. Elements that fail to cast become null."""
    parsed = parse_page() if parsed is None else parsed
    return try_variant_get(parsed, "$[0].results", f"array<{element_type}>")


def reported_total(parsed: Column) -> Column:
    """Return the source's reported record count across all pages, if it is numeric."""
    return js.as_integer(try_variant_get(parsed, "$[0].meta.found", "variant"))


def record_count() -> Column:
    """Return the number of records on a valid page, or null for any other page."""
    # Records are never booleans, so this cast avoids copying them just to count them.
    return array_size(results("boolean")).cast("bigint")


def with_record_count(pages: DataFrame) -> DataFrame:
    """Add the ``records`` count via a generator, so filtering on it does not reparse the body."""
    return pages.withColumn("records", explode(array(record_count())))


def extract_page_records(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode valid pages into one typed row per record, keeping ``page_columns``.

    A field with the wrong type or format becomes null. ``uncastable`` flags rows whose value or
    timestamp failed to cast, as opposed to being absent from the source.
    """
    record = col("record")

    def cast_failed(source_field: str, typed_column: str) -> Column:
        return js.is_present(record[source_field]) & col(typed_column).isNull()

    typed_columns = {
        "parameter": js.as_string(record["parameter"]),
        "unit": js.as_string(record["unit"]),
        "quality": js.as_string(record["quality"]),
        "raw_value": js.as_measurement(record["value"]),
        "ts_utc": js.parse_utc_timestamp(record["utc"]),
        "observed": js.as_integer(record["coverage"]["observed"]),
    }
    return (
        pages.select(
            *page_columns,
            posexplode(results(RECORD_SCHEMA)).alias("record_no", "record"),
        )
        .withColumns(typed_columns)
        .withColumn(
            "uncastable",
            cast_failed("value", "raw_value") | cast_failed("utc", "ts_utc"),
        )
        .drop("record")
    )
