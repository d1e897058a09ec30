"""Floating-point helpers whose results do not depend on the order of summation."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnan, lit, rint, when

COMPARISON_DECIMALS = 6


def nan_as_null(column: str) -> Column:
    """Replace NaN with null in a double column."""
    return when(~isnan(column), col(column))


def comparable(value: Column | str) -> Column:
    """Round a computed value to remove floating-point noise that varies with partitioning.

    Use this for ranking and comparison so that ties and threshold checks are deterministic.
    """
    return F.round(value, COMPARISON_DECIMALS)


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Check whether ``comparable(value)`` exceeds the threshold.

    Decimal rounding is slow, so the check short-circuits for values well below the threshold.
    """
    return (value > threshold - 10.0**-COMPARISON_DECIMALS) & (
        comparable(value) > threshold
    )


def sliding_count(window: WindowSpec, start: int, end: int) -> Column:
    """Count the rows in the range frame ``[start, end]`` in constant time per row."""
    through_end, before_start = _prefix_windows(window, start, end)
    return count("*").over(through_end) - count("*").over(before_start)


def sliding_sum(value: Column, window: WindowSpec, start: int, end: int) -> Column:
    """Sum ``value`` over the range frame ``[start, end]`` in constant time per row.

    Spark recomputes a sliding frame for every row; subtracting two prefix sums avoids that.
    Integer and fractional parts are summed separately to preserve precision in long series.
    """
    through_end, before_start = _prefix_windows(window, start, end)

    def sum_over_frame(part: Column) -> Column:
        return F.sum(part).over(through_end) - coalesce(
            F.sum(part).over(before_start), lit(0.0)
        )

    return sum_over_frame(rint(value)) + sum_over_frame(value - rint(value))


def _prefix_windows(
    window: WindowSpec, start: int, end: int
) -> tuple[WindowSpec, WindowSpec]:
    return (
        window.rangeBetween(Window.unboundedPreceding, end),
        window.rangeBetween(Window.unboundedPreceding, start - 1),
    )
