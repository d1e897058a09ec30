"""A globally sorted index of archived captures, built with an external merge sort.

Each capture becomes a CDXJ line, ``<url key> <timestamp> <json>``, and the index sorts these lines
bytewise. Each task sorts its partition into a run and splits it at shared range boundaries. The
resulting chunks are shuffled whole, and one task merges each key range with a loser tree.
Boundaries are full lines, so even a skewed URL with a third of all captures is spread over ranges
of bounded size.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    from_json,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    rpad,
    sort_array,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from airstrata.llm.tasks import ship_library
from airstrata.operators.joins import broadcast_if_small
from airstrata.storage.scratch import materialize

CAPTURES_PER_RANGE = 100_000
MAX_SAMPLED_LINES = 1_000_000

_SAMPLES_PER_RANGE = 32
_MIN_CAPTURES_PER_RANGE = 1000


def url_key(url: Column | str) -> Column:
    """A URL's sort key: ``com,example)/a?b=2&z=1`` for ``http://www.Example.com/a?z=1&b=2#top``.

    Scheme, user, ``www``, default port, fragment, case and the order of parameters do not matter.
    A URL without ``://`` is its own key in lower case, and a null or empty one has the key ``-``.
    """
    text = regexp_replace(lower(url), r"[\x00-\x20]", "%20")
    url_pattern = (
        r"^[^:/?#]*://(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
    )
    host, port, path, query = (
        regexp_extract(text, url_pattern, n) for n in (1, 2, 3, 4)
    )
    key = concat_ws(
        "",
        array_join(reverse(split(host, r"\.")), ","),
        when(~port.isin(":80", ":443"), port),
        lit(")"),
        coalesce(nullif(path, lit("")), lit("/")),
        when(query != "", "?"),
        array_join(sort_array(split(query, "&")), "&"),
    )
    return when(text.rlike("^[^:/?#]*://"), key).when(text != "", text).otherwise("-")


def build_capture_index(
    records: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Index ``records``, which must have ``url`` and an ISO ``date``, by URL key and timestamp.

    Returns one row per input row. Drops ``payload`` and adds ``url_key``, ``timestamp`` (14 digits)
    and ``position`` (zero-based, in index order), replacing any columns with those names. Captures
    of the same URL have consecutive positions. Ties are broken by the other columns, and null
    dates sort first. Each task merges about ``range_captures`` rows.
    """
    metadata = records.drop("payload", "url_key", "timestamp", "position")
    timestamp = rpad(regexp_replace(coalesce("date", lit("")), "[^0-9]", ""), 14, "0")
    line = concat_ws(" ", url_key("url"), timestamp, to_json(struct("*")))
    lines = materialize(metadata.select(line.alias("line")), "captures")

    chunks = materialize(
        _split_sorted_runs(lines, _sample_range_boundaries(lines, range_captures)),
        "runs",
    )
    range_sizes = chunks.groupBy("range").agg(F.sum("size").alias("size"))
    # The unpartitioned window is safe because it holds only one row per range.
    offset = F.sum("size").over(Window.orderBy("range")) - col("size")
    range_offsets = broadcast_if_small(
        range_sizes.select("range", offset.alias("first"))
    )

    def merge_range(key_range: pa.Table) -> pa.Table:
        merged = list(loser_tree_merge(key_range["lines"].to_pylist()))
        start = key_range["first"][0].as_py()
        return pa.table({"line": merged, "position": range(start, start + len(merged))})

    ranges = chunks.join(range_offsets, "range").groupBy("range")
    index = ranges.applyInArrow(merge_range, "line string, position long")
    fields = split("line", " ", 3)
    return index.select(
        from_json(fields[2], metadata.schema).alias("details"),
        fields[0].alias("url_key"),
        fields[1].alias("timestamp"),
        "position",
    ).select("details.*", "url_key", "timestamp", "position")


def capture_histories(index: DataFrame) -> DataFrame:
    """Return the index offset, time range, and capture and version counts per ``url_key``."""
    return index.groupBy("url_key").agg(
        F.min("position").alias("first_position"),
        count("*").alias("captures"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        count_distinct("payload_digest").alias("versions"),
    )


def loser_tree_merge(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each line.

    Each internal node stores the run that lost its comparison, so after the winning run advances,
    only the comparisons on the path from its leaf to the root are repeated.
    """
    k = len(runs)
    readers = [iter(run) for run in runs]
    heads = [next(reader, None) for reader in readers]

    def compare_runs(a: int, b: int) -> tuple[int, int]:
        """Return the ``(winner, loser)`` run indices. An exhausted run loses."""
        a_wins = heads[b] is None or (heads[a] is not None and heads[a] <= heads[b])
        return (a, b) if a_wins else (b, a)

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = compare_runs(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(readers[winner], None)
        node = k + winner
        while node := node // 2:
            winner, losers[node] = compare_runs(winner, losers[node])


def _sample_range_boundaries(lines: DataFrame, range_captures: int) -> list[str]:
    """Sample boundaries for evenly sized ranges. Sampling affects only balance, not correctness."""
    n_lines = lines.count()
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(
        ceil(n_lines / range_captures),
        min(parallelism, n_lines // _MIN_CAPTURES_PER_RANGE),
        1,
    )
    stride = max(
        ceil(n_lines / min(n_ranges * _SAMPLES_PER_RANGE, MAX_SAMPLED_LINES)), 1
    )
    sample = sorted(
        row.line for row in lines.where(xxhash64("line") % stride == 0).collect()
    )
    return [sample[len(sample) * n // n_ranges] for n in range(1, n_ranges) if sample]


def _split_sorted_runs(lines: DataFrame, boundaries: list[str]) -> DataFrame:
    def split_batches(batches):
        for batch in batches:
            groups = groupby(
                batch["line"].to_pylist(), lambda line: bisect_right(boundaries, line)
            )
            range_ids, chunks = zip(
                *((range_id, list(chunk)) for range_id, chunk in groups), strict=True
            )
            yield pa.record_batch(
                {"range": range_ids, "size": list(map(len, chunks)), "lines": chunks}
            )

    ship_library(lines.sparkSession)
    runs = lines.sortWithinPartitions("line")
    return runs.mapInArrow(split_batches, "range long, size long, lines array<string>")
