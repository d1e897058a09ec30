"""Declarative data quality checks. A failed ``error`` check blocks publication; ``warn`` does not."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, stack, when, zeroifnull
from pyspark.sql.types import StructType

from airstrata.functions.clock import at, distinct_hours_of_day
from airstrata.schemas import BIGINT, STRING, columns, differing_columns

ERROR = "error"
WARN = "warn"

_CHECK_COUNTS_SCHEMA = columns(
    check_name=STRING, column_name=STRING, severity=STRING, failed_rows=BIGINT
)
CHECK_RESULT = columns(_CHECK_COUNTS_SCHEMA, status=STRING)


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check. ``count`` is aggregated by the ``per`` expressions, then summed.

    It counts failing rows. With ``wants_any``, it counts matching rows and requires at least one.
    """

    name: str
    column: str
    severity: str
    count: Column
    per: tuple[str, ...] = ()
    wants_any: bool = False


def not_null(column: str, severity: str = ERROR) -> Check:
    """Build a check that counts rows where the column is null."""
    return Check("not_null", column, severity, count_if(col(column).isNull()))


def accepted_values(column: str, is_accepted: Column, severity: str = ERROR) -> Check:
    """Build a check that counts non-null values outside the accepted set."""
    is_unexpected = col(column).isNotNull() & ~is_accepted
    return Check("accepted_values", column, severity, count_if(is_unexpected))


def accepted_range(column: str, is_in_range: Column, severity: str = ERROR) -> Check:
    """Build a check that counts rows where ``is_in_range`` is false. Nulls pass."""
    return Check("accepted_range", column, severity, count_if(~is_in_range))


def unique(key: Sequence[str], severity: str = ERROR) -> Check:
    """Build a check that counts duplicates after each key's first row, skipping keys with nulls."""
    duplicate_count = when(_is_complete(key), F.count("*") - 1)
    return Check("unique", "key", severity, duplicate_count, tuple(key))


def unique_hours(
    series_key: Sequence[str], hour_col: str, severity: str = ERROR
) -> Check:
    """Build a ``unique`` check for an hourly key, shuffling one row per day instead of per hour."""
    duplicate_count = when(
        _is_complete(series_key), F.count(hour_col) - distinct_hours_of_day(hour_col)
    )
    return Check(
        "unique",
        "key",
        severity,
        duplicate_count,
        (*series_key, f"CAST({hour_col} AS DATE)"),
    )


def freshness(column: str, not_before: datetime, severity: str = ERROR) -> Check:
    """Build a check that reports one failure if no timestamp is at or after ``not_before``."""
    recent_count = count_if(col(column) >= at(not_before))
    return Check("freshness", column, severity, recent_count, wants_any=True)


def not_empty(severity: str = WARN) -> Check:
    """Build a check that reports one failure if there are no rows."""
    return Check("not_empty", "*", severity, F.count("*"), wants_any=True)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check, scanning ``df`` once for each distinct ``per`` grouping."""
    default_grouping = next((check.per for check in checks if check.per), ())
    by_grouping = defaultdict(list)
    for check in checks:
        by_grouping[check.per or default_grouping].append(check)
    counts = [
        _run_pass(df, grouping, group_checks)
        for grouping, group_checks in by_grouping.items()
    ]
    return _with_status(reduce(DataFrame.union, counts))


def check_schema(
    df: DataFrame, expected_schema: StructType, severity: str = ERROR
) -> DataFrame:
    """Return one result row that counts and lists missing, unexpected and wrongly typed columns."""
    mismatches = differing_columns(df.schema, expected_schema)
    labels = map(lit, ("schema", ",".join(mismatches) or "*", severity))
    one_row = df.sparkSession.range(0, 1, numPartitions=1)
    return _with_status(one_row.select(*labels, lit(len(mismatches)).cast("bigint")))


def _is_complete(key: Sequence[str]) -> Column:
    return reduce(and_, (col(name).isNotNull() for name in key))


def _run_pass(
    df: DataFrame, grouping: Sequence[str], checks: Sequence[Check]
) -> DataFrame:
    checks_by_alias = {f"check_{index}": check for index, check in enumerate(checks)}
    totals = (
        df.groupBy(*map(expr, grouping))
        .agg(*(check.count.alias(name) for name, check in checks_by_alias.items()))
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in checks_by_alias))
    )
    stack_args = []
    for name, check in checks_by_alias.items():
        failed_rows = (col(name) == 0).cast("bigint") if check.wants_any else col(name)
        stack_args += [
            lit(check.name),
            lit(check.column),
            lit(check.severity),
            failed_rows,
        ]
    return totals.select(stack(lit(len(checks)), *stack_args))


def _with_status(counts: DataFrame) -> DataFrame:
    status = (
        when(col("failed_rows") == 0, "pass")
        .when(col("severity") == ERROR, "fail")
        .otherwise("warn")
    )
    return counts.toDF(*_CHECK_COUNTS_SCHEMA.names).withColumn("status", status)
