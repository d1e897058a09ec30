"""Sample a corpus to target token proportions using iterative proportional fitting (raking).

Documents are aggregated into cells, one per combination of source, language and topic. Raking
rescales the cells' sampling rates one dimension at a time until the expected token counts match all
target marginals. Documents are then sampled at their cell's rate using a hash of their id.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from airstrata.llm.tasks import map_slices
from airstrata.llm.texts import ALPHANUMERIC, TextBatch, mix64
from airstrata.operators.joins import broadcast_if_small, join_null_safe
from airstrata.storage.scratch import materialize

MAX_LOCAL_CELLS = 200_000
TOPICS = 8

# Rates above 1 only indicate how far a cell is from being downsampled; this cap keeps them finite.
_MAX_RATE = 1e12


@dataclass(frozen=True)
class TargetMarginal:
    """Target distribution of one column's values, proportional to ``weight * tokens ** exponent``.

    An exponent of 0 uses ``weights`` as the proportions, 1 with no weights preserves the corpus
    distribution, and values in between flatten it. Nulls and unlisted values use ``default_weight``.
    """

    column: str
    weights: Mapping[object, float] = field(default_factory=dict)
    default_weight: float = 1.0
    exponent: float = 0.0

    def __post_init__(self) -> None:
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def mass(self, tokens: Column) -> Column:
        """Return the unnormalized target proportion for each value."""
        cases = [when(col(self.column) == v, float(w)) for v, w in self.weights.items()]
        return coalesce(*cases, lit(float(self.default_weight))) * tokens**self.exponent


@dataclass(frozen=True)
class MixtureConfig:
    """Target marginals, in priority order, for sampling a fraction ``token_share`` of all tokens.

    Raking stops when no rate changes by more than ``tolerance * max(rate, token_share)`` in an
    iteration, or after ``max_sweeps`` iterations. Increases to rates already at or above 1 are
    ignored, because those cells are fully sampled and their marginal may be unreachable.
    """

    targets: Sequence[TargetMarginal]
    token_share: float
    seed: int = 0
    tolerance: float = 1e-6
    max_sweeps: int = 200


# Sample half of the tokens, downweighting large sources, languages and topics.
BALANCED = MixtureConfig(
    [
        TargetMarginal("source", exponent=0.5),
        TargetMarginal("lang", exponent=0.7),
        TargetMarginal("topic", exponent=0.7),
    ],
    token_share=0.5,
)


def with_tokens_and_topic(docs: DataFrame, num_topics: int = TOPICS) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` to a corpus that has no tokenizer counts or topic labels.

    ``n_tokens`` is the word count. ``topic`` is a MinHash bucket over words of at least five bytes,
    so texts that share more of these words are more likely to share a topic. Null and empty texts
    have zero tokens, and texts with no such words get a null topic.
    """

    def profile_texts(strings: pa.Array) -> pa.StructArray:
        texts = TextBatch.of(strings)
        starts, ends = texts.spans(ALPHANUMERIC)
        is_long = ends - starts >= 5
        hashes = TextBatch(texts.data.lower(), texts.bounds).hashes(
            starts[is_long], ends[is_long]
        )
        min_hashes = np.full(len(strings), np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(min_hashes, hashes.owners, hashes.values)
        topic = pa.array(
            (mix64(min_hashes) % num_topics).astype(np.int32), mask=hashes.sizes == 0
        )
        n_tokens = np.diff(np.searchsorted(starts, texts.bounds))
        return pa.record_batch({"n_tokens": n_tokens, "topic": topic}).to_struct_array()

    profiled = docs.withColumn(
        "topic", map_slices(profile_texts, "n_tokens long, topic int", "text")
    )
    return profiled.withColumns(
        {name: col("topic")[name] for name in ("n_tokens", "topic")}
    )


def sample_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the sampled rows of ``docs`` with all their columns and the sampling ``probability``.

    ``docs`` must contain ``doc_id``, ``n_tokens`` and the target columns, where null is treated as
    its own category. An existing ``probability`` column is replaced. Rows without tokens are never
    sampled. The random value depends only on the seed and the id, so it is stable across retries
    and identical for rows with the same id, including null.
    """
    join_keys = [target.column for target in config.targets]
    rates = calibrate_sampling_rates(docs, config).select(*join_keys, "probability")
    rates = broadcast_if_small(rates, *(col(name).cast("string") for name in join_keys))
    random_value = (
        shiftrightunsigned(xxhash64("doc_id", lit(config.seed)), 11) / 2.0**53
    )
    joined = join_null_safe(
        docs.drop("probability").where("n_tokens > 0"), rates, join_keys
    )
    return joined.where(random_value < col("probability"))


def calibrate_sampling_rates(
    docs: DataFrame, config: MixtureConfig, max_local_cells: int = MAX_LOCAL_CELLS
) -> DataFrame:
    """Return one row per cell with the target columns, ``tokens`` and sampling ``probability``.

    Sampling is without replacement, so a value with fewer tokens than its target is fully sampled
    and the shortfall is not redistributed. If marginals conflict, the first takes precedence.
    Raking runs on the driver for up to ``max_local_cells`` cells and is distributed otherwise, with
    the same result.
    """
    group_cols = [target.column for target in config.targets]
    cells = (
        docs.where("n_tokens > 0")
        .groupBy(*group_cols)
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    cells = materialize(cells, "cells")
    cells_with_targets = cells
    for i, target in enumerate(config.targets):
        target_tokens = _target_token_counts(cells, target, config.token_share).toDF(
            target.column, f"goal_{i}"
        )
        cells_with_targets = join_null_safe(
            cells_with_targets, target_tokens, [target.column]
        )
    rake_fn = (
        _rake_in_memory if 0 < cells.count() <= max_local_cells else _rake_by_joins
    )
    fitted = rake_fn(cells_with_targets, config)
    return fitted.select(
        *group_cols, "tokens", least("rate", lit(1.0)).alias("probability")
    )


def _target_token_counts(
    cells: DataFrame, target: TargetMarginal, token_share: float
) -> DataFrame:
    """Compute the number of tokens to sample for each value of the target column."""
    marginal = cells.groupBy(target.column).agg(F.sum("tokens").alias("tokens"))
    mass = target.mass(col("tokens"))
    total_tokens, total_mass = marginal.agg(F.sum("tokens"), F.sum(mass)).first()
    tokens_per_mass = token_share * total_tokens / total_mass if total_mass else 0
    return marginal.select(target.column, mass * tokens_per_mass)


def _rake_in_memory(cells: DataFrame, config: MixtureConfig) -> DataFrame:
    table = cells.toArrow().sort_by(
        [(target.column, "ascending") for target in config.targets]
    )
    tokens = table["tokens"].to_numpy()
    rates = np.full(len(table), float(config.token_share))
    marginals = [
        (
            table[target.column]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy(),
            table[f"goal_{i}"].to_numpy(),
        )
        for i, target in enumerate(config.targets)
    ]
    for _ in range(config.max_sweeps):
        prev_rates = rates
        for codes, target_tokens in reversed(marginals):
            expected = np.bincount(codes, tokens * np.minimum(rates, 1))[codes]
            factors = np.divide(
                target_tokens, expected, out=np.ones(len(table)), where=expected > 0
            )
            rates = np.minimum(rates * factors, _MAX_RATE)
        abs_tolerance = config.tolerance * np.maximum(prev_rates, config.token_share)
        is_saturated = (prev_rates >= 1) & (rates >= prev_rates)
        if (is_saturated | (np.abs(rates - prev_rates) <= abs_tolerance)).all():
            break
    return cells.sparkSession.createDataFrame(
        table.append_column("rate", pa.array(rates))
    )


def _rake_by_joins(cells: DataFrame, config: MixtureConfig) -> DataFrame:
    cells = cells.withColumn("rate", lit(float(config.token_share)))
    expected = F.sum(col("tokens") * least("rate", lit(1.0))).alias("drawn")
    rate = col("rate")
    prev_rate = col("rate_before")
    abs_tolerance = config.tolerance * greatest(prev_rate, lit(config.token_share))
    is_saturated = (prev_rate >= 1) & (rate >= prev_rate)
    is_unconverged = ~is_saturated & (F.abs(rate - prev_rate) > abs_tolerance)
    for _ in range(config.max_sweeps):
        cells = cells.withColumn("rate_before", rate)
        for i, target in reversed(list(enumerate(config.targets))):
            marginal = materialize(
                cells.groupBy(target.column).agg(expected), "marginal"
            )
            factor = coalesce(try_divide(f"goal_{i}", "drawn"), lit(1.0))
            new_rate = least(rate * factor, lit(_MAX_RATE))
            cells = join_null_safe(cells, marginal, [target.column]).withColumn(
                "rate", new_rate
            )
            cells = materialize(cells.drop("drawn"), "cells")
        if cells.where(is_unconverged).isEmpty():
            break
    return cells
