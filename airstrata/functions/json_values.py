"""Strictly typed accessors for JSON stored as ``VARIANT``.

Spark's variant casts are lenient: ``true`` becomes 1.0 and ``5`` becomes ``"5"``. That would hide
schema drift in measurements, so each accessor returns null for an unexpected JSON type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    is_variant_null,
    lit,
    map_from_arrays,
    regexp_replace,
    schema_of_variant,
    substring,
    try_element_at,
    when,
)

# Accepted source string formats: a plain decimal, and a UTC timestamp with second precision.
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SCALAR_PATTERN = rf"{_STRING_PATTERN}|[-+.0-9eE]++|true|false|null|\s++"
# Duplicate keys are only detected if the values between them are nested at most this deep.
_MAX_NESTING_DEPTH = 32


def sanitize_json(text: Column) -> Column:
    """Remove duplicate keys and shorten very long numbers, which are valid JSON that Spark rejects.

    The last occurrence of a duplicate key is kept. Numbers with over 900 digits are truncated to
    400 digits, which yields the same double.
    """
    nested_content = rf"(?:{_SCALAR_PATTERN}|[,:])*+"
    for _ in range(_MAX_NESTING_DEPTH - 1):
        nested_content = rf"(?:{_SCALAR_PATTERN}|[,:]|[\[{{]{nested_content}[\]}}])*+"
    member_value = rf"\s*+:(?:{_SCALAR_PATTERN}|[\[{{]{nested_content}[\]}}])++,\s*+"
    duplicate_member = rf"({_STRING_PATTERN}){member_value}(?=(?:(?!\1){_STRING_PATTERN}{member_value})*+\1\s*+:)"
    long_number = r"([0-9][0-9.]{398,399}[0-9])[0-9.]{500,}"
    # Match and preserve all other strings so that their contents are not mistaken for JSON syntax.
    return regexp_replace(
        text, rf"{duplicate_member}|({_STRING_PATTERN})|{long_number}", "$2$3"
    )


def json_type(value: Column) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``array``, ``object``, ``null`` or ``absent``."""
    # Map Spark type name prefixes to the non-numeric JSON types.
    types_by_prefix = {
        "STR": "string",
        "BOO": "boolean",
        "ARR": "array",
        "OBJ": "object",
        "VOI": "null",
    }
    lookup = map_from_arrays(
        lit(list(types_by_prefix)), lit(list(types_by_prefix.values()))
    )
    type_name = try_element_at(lookup, substring(schema_of_variant(value), 1, 3))
    return when(value.isNull(), "absent").otherwise(coalesce(type_name, lit("number")))


def is_present(value: Column) -> Column:
    """Check whether a value is present and is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_string(value: Column) -> Column:
    """Extract the text of a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Extract a JSON number with no fraction or exponent as a bigint."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Extract any JSON number as a double."""
    return when(json_type(value) == "number", value.try_cast("double"))


def as_measurement(value: Column) -> Column:
    """Extract a JSON number or a plain decimal string as a double."""
    quoted_number = when(
        as_string(value).rlike(DECIMAL_PATTERN), value.try_cast("double")
    )
    return coalesce(as_number(value), quoted_number)


def parse_utc_timestamp(value: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ssZ`` string as ``TIMESTAMP_NTZ``, returning null if invalid."""
    without_zone = substring(value.try_cast("string"), 1, len("yyyy-MM-ddTHH:mm:ss"))
    return when(
        as_string(value).rlike(UTC_TIMESTAMP_PATTERN),
        without_zone.try_cast("timestamp_ntz"),
    )
