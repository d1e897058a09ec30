"""Split historical data into consecutive batches for replay through an incremental job."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx

from airstrata.functions.clock import at


def split_deliveries(
    df: DataFrame, arrival: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` disjoint batches of similar size, ordered by ``arrival``.

    ``arrival`` must be a non-null number or timestamp. Rows with equal values share a batch.
    """
    percentiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        percentiles
        and df.select(
            percentile_approx(arrival, percentiles, 20 * num_batches)
        ).first()[0]
    )
    if not cutoffs:
        return [df] * num_batches
    bounds = [
        at(cutoff) if isinstance(cutoff, datetime) else lit(cutoff)
        for cutoff in cutoffs
    ]
    inner_ranges = [
        (arrival > low) & (arrival <= high) for low, high in pairwise(bounds)
    ]
    return [
        df.where(predicate)
        for predicate in (arrival <= bounds[0], *inner_ranges, arrival > bounds[-1])
    ]
