"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

1. Compute a digest and band keys for each document in one pass, and collapse exact duplicates.
2. Use the smallest id in each LSH bucket as its leader. Buckets with the same leader form a
   candidate group, so each text is shuffled once per leader rather than once per band or pair.
3. Split candidate groups into blocks of bounded size, replicating the leader to each. A task
   verifies one block and emits one edge per document instead of all pairs. This clusters any number
   of true near-duplicates in linear work.
4. Resolve multi-block groups that still contain several clusters exactly. Prune documents that
   overlap too little with all other clusters combined, which eliminates large groups caused by
   boilerplate. Compare the remaining documents outside the largest cluster against all other blocks
   in tiles of bounded size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from airstrata.llm.linked_groups import smallest_linked
from airstrata.llm.prob_minhash import Shingles, band_keys
from airstrata.llm.tasks import map_slices, list_array, iter_slices
from airstrata.llm.texts import sizes_to_offsets
from airstrata.operators.joins import broadcast_if_small, aggregate_for_skew_join
from airstrata.storage.scratch import materialize

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    LSH misses a pair with similarity ``s`` with probability ``(1 - s ** band_rows) ** bands``:
    5 in 100,000 at the default threshold, and 2 in 10 billion at 0.9. A block holds about
    ``block_docs`` documents, or fewer if their total size exceeds ``block_bytes``. ``task_links``
    is the approximate maximum number of edges per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    block_docs: int = 256
    block_bytes: int = 4 * 1024 * 1024
    task_links: int = 1_000_000


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster ``docs`` and return ``class_id``, ``kept`` and ``n_rows`` for each ``doc_id``.

    Two documents are linked if their texts are equal or their probability Jaccard similarity meets
    the threshold. Each cluster is a connected component identified by its smallest id, and that
    document is marked ``kept``. Null text is treated as empty, and texts without words only match
    exactly. Rows that share an id are treated as one document and counted in ``n_rows``. Rows with
    a null id are excluded, and other columns are ignored.
    """
    text = make_valid_utf8(coalesce("text", lit("")))
    docs = docs.where(col("doc_id").isNotNull()).select("doc_id", text.alias("text"))
    digest = unhex(sha2("text", 256))
    sketches = docs.select(
        "doc_id", digest.alias("digest"), _lsh_band_keys(config).alias("bands")
    )
    sketches = materialize(sketches, "sketches")

    unique_docs = sketches.groupBy("digest", "bands").agg(
        F.min("doc_id").alias("doc_id")
    )
    members = materialize(_candidate_groups(unique_docs), "neighbourhoods")
    candidates = docs.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    texts = materialize(
        candidates.withColumn("load", _effective_doc_bytes(config)), "candidates"
    )
    clusters = broadcast_if_small(
        _cluster_candidates(members, texts, config).toDF("original", "class_id")
    )
    return (
        sketches.select("doc_id", "digest")
        .join(
            _min_id_per_duplicate_key(sketches, "digest", "original"), "digest", "left"
        )
        .withColumn("original", coalesce("original", "doc_id"))
        .join(clusters, "original", "left")
        .groupBy("doc_id")
        .agg(
            F.min(coalesce("class_id", "original")).alias("class_id"),
            count("*").alias("n"),
        )
        .select(
            "doc_id",
            "class_id",
            (col("doc_id") == col("class_id")).alias("kept"),
            col("n").alias("n_rows"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per cluster, preserving all columns and all rows with a null id."""
    clusters = cluster_near_duplicates(docs, config)
    duplicates = materialize(
        clusters.where(~col("kept") | (col("n_rows") > 1)), "surplus"
    )
    deduped = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.where("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_docs = docs.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        deduped = deduped.unionByName(repeated_docs.dropDuplicates(["doc_id"]))
    return deduped.to(docs.schema)


def _lsh_band_keys(config: SimilarityConfig) -> Column:
    def compute_band_keys(strings: pa.Array) -> pa.ListArray:
        shingles = Shingles.of(strings, config.shingle_words)
        has_words = shingles.hashes.sizes > 0
        signatures = shingles.signatures(config.bands * config.band_rows)[has_words]
        keys = band_keys(signatures, config.bands)
        return list_array(sizes_to_offsets(has_words * config.bands), keys.ravel())

    return map_slices(compute_band_keys, "array<long>", "text")


def _effective_doc_bytes(config: SimilarityConfig) -> Column:
    """Return the document size in bytes, with a floor that limits blocks to ``block_docs``."""
    return greatest(octet_length("text"), lit(config.block_bytes // config.block_docs))


def _min_id_per_duplicate_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return the smallest ``doc_id`` for each key shared by multiple documents."""
    id_ranges = aggregate_for_skew_join(
        df, key, F.min("doc_id").alias(output_col), F.max("doc_id").alias("last")
    )
    return id_ranges.where(col(output_col) < col("last")).drop("last")


def _candidate_groups(unique_docs: DataFrame) -> DataFrame:
    """Return ``(leader, doc_id)`` for documents that share an LSH bucket, including leaders."""
    doc_buckets = unique_docs.select("doc_id", explode("bands").alias("bucket"))
    bucket_leaders = _min_id_per_duplicate_key(doc_buckets, "bucket", "leader")
    return (
        doc_buckets.join(bucket_leaders, "bucket").select("leader", "doc_id").distinct()
    )


def _cluster_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(doc_id, class_id)`` for documents with at least one verified match."""
    members = members.join(broadcast_if_small(texts.select("doc_id", "load")), "doc_id")
    num_blocks = ceil(F.sum("load") / config.block_bytes).alias("blocks")
    large_groups = materialize(
        members.groupBy("leader").agg(num_blocks).where("blocks > 1"), "crowded"
    )
    members = members.join(broadcast_if_small(large_groups), "leader", "left").fillna(
        {"blocks": 1}
    )
    assigned_block = array(pmod(xxhash64("leader", "doc_id"), col("blocks")))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    tile_ids = when(col("doc_id") == col("leader"), all_blocks).otherwise(
        assigned_block
    )
    tile_members = members.withColumn("node", col("doc_id")).withColumn(
        "tile", explode(tile_ids)
    )
    clusters = _verify_and_link(tile_members, texts, config).toDF("doc_id", "node")
    if large_groups.isEmpty():
        return clusters

    pending = members.where("blocks > 1").join(
        broadcast_if_small(clusters), "doc_id", "left"
    )
    pending = pending.withColumn("node", coalesce("node", "doc_id"))
    merged = _verify_and_link(
        _cross_group_tiles(_unresolved_members(pending, texts, config), config),
        texts,
        config,
    )
    relabeled = clusters.join(broadcast_if_small(merged), "node", "left")
    relabeled = relabeled.select("doc_id", coalesce("root", "node").alias("class_id"))
    return materialize(relabeled.union(merged).distinct(), "classes")


def _unresolved_members(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members that could still match a document in another cluster.

    Such a pair can only share shingles that occur in multiple clusters. If ``p`` is the fraction of
    the document's weight on those shingles and ``q`` is the sum of their maximum weights across all
    documents, the similarity is at most ``1 / (1/p + 1/q - 1)``.
    """
    spans_clusters = (F.min("node") < F.max("node")).alias("is_mixed")
    mixed_groups = aggregate_for_skew_join(members, "leader", spans_clusters).where(
        "is_mixed"
    )
    members = materialize(members.join(mixed_groups, "leader", "left_semi"), "crowds")

    def explode_shingles(batches):
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            shingles = Shingles.of(chunk["text"], config.shingle_words)
            exploded = chunk.drop_columns("text").take(shingles.hashes.owners)
            exploded = exploded.append_column(
                "shingle", pa.array(shingles.hashes.values.view(np.int64))
            )
            yield exploded.append_column("share", pa.array(shingles.shares))

    docs = (
        members.select("doc_id", "node").distinct().join(texts.drop("load"), "doc_id")
    )
    shingles = docs.mapInArrow(
        explode_shingles, "doc_id long, node long, shingle long, share double"
    )
    shingles = materialize(shingles, "shingles")
    shingle_stats = aggregate_for_skew_join(
        shingles, "shingle", spans_clusters, F.max("share").alias("greatest")
    )
    doc_weight = F.sum("share")
    max_other_weight = least(F.sum("greatest"), lit(1.0))
    candidates = (
        shingles.join(shingle_stats.where("is_mixed"), "shingle")
        .groupBy("doc_id")
        .agg((1 / (1 / doc_weight + 1 / max_other_weight - 1)).alias("bound"))
        .where(col("bound") >= config.threshold - _ROUNDING_TOLERANCE)
    )
    return materialize(members.join(candidates, "doc_id", "left_semi"), "unsettled")


def _cross_group_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign members to tiles (block pairs) for cross-cluster comparison.

    Within a candidate group, each member outside the largest cluster is paired with all others.
    """
    cluster_sizes = members.groupBy("leader", "node").agg(F.sum("load").alias("load"))
    block_counts = aggregate_for_skew_join(
        cluster_sizes,
        "leader",
        F.max(struct("load", "node"))["node"].alias("core"),
        ceil((F.sum("load") - F.max("load")) / config.block_bytes).alias(
            "stray_blocks"
        ),
        ceil(F.max("load") / config.block_bytes).alias("core_blocks"),
    )
    n_other = col("stray_blocks")
    n_core = col("core_blocks")
    is_core = col("node") == col("core")
    doc_hash = xxhash64("doc_id")
    block = when(is_core, n_other + pmod(doc_hash, n_core)).otherwise(
        pmod(doc_hash, n_other)
    )
    paired_blocks = sequence(
        lit(0), when(is_core, n_other).otherwise(n_other + n_core) - 1
    )
    return (
        members.join(block_counts.where(n_other > 0), "leader")
        .withColumn("partner", explode(paired_blocks))
        .withColumn(
            "tile", greatest(block, "partner") * n_other + least(block, "partner")
        )
    )


def _verify_and_link(
    tile_members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs in each tile and map every linked ``node`` to its ``root``.

    The root is the smallest node in the connected component.
    """
    threshold = config.threshold - _ROUNDING_TOLERANCE

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles = Shingles.of(tile["text"].combine_chunks(), config.shingle_words)
        nodes = tile["node"].to_numpy()
        roots = nodes.copy()
        for a, is_candidate in enumerate(
            np.triu(shingles.similarity_bounds() >= threshold, 1)
        ):
            for b in np.flatnonzero(is_candidate & (roots != roots[a])):
                if roots[a] != roots[b] and shingles.similarity(a, b) >= threshold:
                    roots[roots == max(roots[a], roots[b])] = min(roots[a], roots[b])
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    node = col("node").cast("bigint")
    tiles = tile_members.join(texts.drop("load"), "doc_id").select(
        "leader", "tile", node, "text"
    )
    edges = tiles.groupBy("leader", "tile").applyInArrow(
        find_tile_edges, "a long, b long"
    )
    return smallest_linked(edges, config.task_links)
