"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each dimension is treated as a term whose postings are the rows' components. Rows are partitioned
into shards and queries into blocks. Each task searches one shard for one block, and the per-shard
results are merged.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from airstrata.llm.tasks import ship_library

SHARD_ROWS = 32_768
QUERY_BLOCK_SIZE = 16_384

_SEGMENT_ROWS = 1024
_QUERY_BATCH_SIZE = 256
_NO_SCORE = -(1 << 62)


def quantize_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Returns ``vec_id`` and ``vector``. Drops rows with a null id or embedding, or with a null, NaN
    or infinite component.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    vector = transform(components, lambda x: floor(x * scale))
    valid_vectors = vectors.where(col("vec_id").isNotNull() & is_finite)
    return valid_vectors.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    shard_size: int = SHARD_ROWS,
    query_block_size: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` rows as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``, as returned by ``quantize_vectors``;
    other columns are ignored. A query never matches the row with its own id, and matches all other
    rows if there are fewer than ``k``. Ranks start at 1 and ties are broken by the smaller id. Rows
    are deduplicated, and shorter vectors are zero-padded. Empty input returns no rows. Raises an
    error if scores could exceed 2 ** 62.
    """
    spark = rows.sparkSession
    ship_library(spark)
    n_blocks = max(ceil(queries.count() / query_block_size), 1)
    n_rows = rows.count()
    min_shards = min(
        spark.sparkContext.defaultParallelism // n_blocks, n_rows // _SEGMENT_ROWS
    )
    n_shards = max(ceil(n_rows / shard_size), min_shards, 1)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k)

    candidates = (
        _assign_tiles(rows, "shard", n_shards, "block", n_blocks)
        .groupBy("shard", "block")
        .cogroup(
            _assign_tiles(queries, "block", n_blocks, "shard", n_shards).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def competitive_scores(
    queries: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(query, row, score)`` arrays for scores that exceed their query's threshold.

    ``postings`` has shape ``(n_terms, n_rows)``. A query's terms with the smallest upper bounds are
    non-essential as long as their combined bound does not exceed the threshold. Essential terms'
    postings are traversed in full. Non-essential terms are probed, largest bound first, only for
    rows that can still exceed the threshold.
    """
    abs_bounds = np.abs(queries.astype(float)) @ np.abs(postings.astype(float)).max(
        axis=1
    )
    if abs_bounds.max() >= -_NO_SCORE:
        raise OverflowError("inner products of these vectors may not fit into 64 bits")
    bounds = np.maximum(
        queries * postings.max(axis=1), queries * postings.min(axis=1)
    ).clip(min=0)
    terms = np.argsort(bounds, axis=1)
    weights = np.take_along_axis(queries, terms, axis=1)
    # ``max_gain[q, n]`` bounds the score contribution of the query's ``n`` lowest-bound terms.
    max_gain = np.pad(
        np.take_along_axis(bounds, terms, axis=1).cumsum(axis=1), [(0, 0), (1, 0)]
    )
    is_essential = max_gain[:, 1:] > thresholds[:, None]
    essential_weights = np.zeros_like(queries)
    np.put_along_axis(essential_weights, terms, weights * is_essential, axis=1)
    dtype = float if abs_bounds.max() < 2**52 else np.int64
    partial_scores = (essential_weights.astype(dtype) @ postings.astype(dtype)).astype(
        np.int64
    )

    # For dense vectors, the Cauchy-Schwarz bound (the product of the norms) is often tighter.
    max_sq_norm = np.square(postings, dtype=float).sum(axis=0).max()
    norm_bounds = np.sqrt(
        np.square(weights, dtype=float).cumsum(axis=1) * max_sq_norm
    ) * (1 + 1e-9)
    max_gain[:, 1:] = np.minimum(
        max_gain[:, 1:], norm_bounds.clip(max=-_NO_SCORE).astype(np.int64)
    )

    n_nonessential = (~is_essential).sum(axis=1)
    partial_thresholds = thresholds - max_gain[np.arange(len(queries)), n_nonessential]
    query, row = np.nonzero(partial_scores > partial_thresholds[:, None])
    score = partial_scores[query, row]
    n_remaining = n_nonessential[query]
    active = np.flatnonzero(n_remaining)
    while active.size:
        n_remaining[active] -= 1
        q, n = query[active], n_remaining[active]
        score[active] += weights[q, n] * postings[terms[q, n], row[active]]
        active = active[(n > 0) & (score[active] + max_gain[q, n] > thresholds[q])]
    is_competitive = (n_remaining == 0) & (score > thresholds[query])
    return query[is_competitive], row[is_competitive], score[is_competitive]


def _assign_tiles(
    vectors: DataFrame,
    bucket_column: str,
    n_buckets: int,
    replica_column: str,
    n_replicas: int,
) -> DataFrame:
    """Hash vector ids into ``bucket_column`` and replicate each row across ``replica_column``."""
    return vectors.select(
        col("vec_id").cast("bigint").alias("id"),
        col("vector").cast("array<bigint>").alias("components"),
        pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int").alias(bucket_column),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_column),
    )


def _to_matrix(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and their vectors as zero-padded matrix rows."""
    components = vectors["components"].combine_chunks()
    lengths = components.value_lengths().to_numpy()
    matrix = np.zeros((len(components), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        components.flatten().to_numpy()
    )
    ids, first_indices = np.unique(vectors["id"].to_numpy(), return_index=True)
    return ids, matrix[first_indices]


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    (row_ids, rows), (query_ids, queries) = _to_matrix(shard), _to_matrix(block)
    n_terms = min(rows.shape[1], queries.shape[1])
    scores = np.full((len(queries), k), _NO_SCORE)
    ids = np.zeros_like(scores)
    start = 0
    # Rows are sorted by ascending id, so a later row must strictly exceed the k-th score.
    # Segments start small to establish pruning thresholds early.
    while start < len(rows):
        end = start + min(max(start, 2 * k), _SEGMENT_ROWS)
        postings = np.ascontiguousarray(rows[start:end, :n_terms].T)
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            thresholds = scores[batch, -1]
            query, row, score = competitive_scores(
                queries[batch, :n_terms], postings, thresholds
            )
            hit_ids = row_ids[start + row]
            not_self = hit_ids != query_ids[batch][query]
            _merge_top_k(
                scores[batch],
                ids[batch],
                query[not_self],
                hit_ids[not_self],
                score[not_self],
            )
        start = end
    filled = scores > _NO_SCORE
    query_id_grid = np.broadcast_to(query_ids[:, None], filled.shape)
    return pa.table(
        {
            "query_id": query_id_grid[filled],
            "vec_id": ids[filled],
            "score": scores[filled],
        }
    )


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query: np.ndarray,
    hit_ids: np.ndarray,
    hit_scores: np.ndarray,
) -> None:
    """Merge new hits into each query's top-k scores and ids, in place."""
    n, k = scores.shape
    query = np.concatenate([np.repeat(np.arange(n), k), query])
    hit_ids = np.concatenate([ids.ravel(), hit_ids])
    hit_scores = np.concatenate([scores.ravel(), hit_scores])
    order = np.lexsort((hit_ids, -hit_scores, query))
    top_indices = order[
        np.searchsorted(query[order], np.arange(n))[:, None] + np.arange(k)
    ]
    scores[:], ids[:] = hit_scores[top_indices], hit_ids[top_indices]
