"""String normalization for readings and station snapshots."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, translate, trim

# The pollutants that the network reports on.
POLLUTANTS = ("pm25", "pm10", "no2", "o3", "so2")


def pollutant_code(parameter: Column | str) -> Column:
    """Normalize a name such as ``PM2.5`` or ``NO₂`` to lowercase ASCII letters and digits."""
    with_ascii_digits = translate(parameter, "₀₁₂₃₄₅₆₇₈₉", "0123456789")
    return normalize_code(regexp_replace(with_ascii_digits, "[^A-Za-z0-9]", ""))


def normalize_code(text: Column | str) -> Column:
    """Trim a code, such as a country or status, and lowercase its ASCII letters."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def normalize_place_name(text: Column | str) -> Column:
    """Trim and lowercase a city or region name, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))
