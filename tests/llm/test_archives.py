import base64
import gzip
import hashlib
from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from airstrata.llm.capture_index import (
    build_capture_index,
    capture_histories,
    loser_tree_merge,
    url_key,
)
from airstrata.llm.warc import read_archives, write_archives
from tests.llm.samples import create_dataframe, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string, fetched timestamp_ntz"
RECORDS_SCHEMA = "url string, date string, payload_digest string"
# A synthetic payload that mimics WARC record framing.
EDGE_CASE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"


def test_edge_case_pages_round_trip_with_correct_record_offsets(spark, tmp_path):
    large_html = Random(11).randbytes(200_000).hex()
    htmls = [
        (1, EDGE_CASE_PAYLOAD),
        (1, EDGE_CASE_PAYLOAD),
        (9, EDGE_CASE_PAYLOAD),
        (2, None),
        (3, ""),
        (4, large_html),
        (None, EDGE_CASE_PAYLOAD),
    ]
    rows = [
        (n, "http://a.test/b c\r\n", html, datetime(2025, 3, 9, 2, 30))
        for n, html in htmls
    ]
    pages = with_conflicting_columns(
        create_dataframe(spark, PAGES_SCHEMA, rows)
    ).coalesce(1)
    manifest = write_archives(
        pages, f"{tmp_path}/a crawl", col("fetched"), archive_bytes=1000
    )
    records = read_archives(manifest).collect()
    assert manifest.count() > 1 and len(records) == len(rows)

    for record in records:
        payload = (dict(htmls)[record.page_id] or "").encode()
        original_id = {1: 9, 2: 3}.get(record.page_id)
        assert record.refers_to == original_id
        assert record.record_type == ("revisit" if original_id else "response")
        assert record.payload == (None if original_id else payload)
        assert record.payload_bytes == len(payload)
        assert base64.b32decode(record.payload_digest) == hashlib.sha1(payload).digest()
        assert (record.url, record.date) == (
            "http://a.test/b%20c%0D%0A",
            "2025-03-09T02:30:00Z",
        )
        archive_data = Path(record.archive.removeprefix("file:")).read_bytes()
        member = gzip.decompress(
            archive_data[record.offset : record.offset + record.length]
        )
        assert member.startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n".encode()
        )


def test_small_payloads_are_not_deduplicated_and_truncated_archive_raises(
    spark, tmp_path
):
    pages = create_dataframe(
        spark,
        PAGES_SCHEMA,
        [(n, None, html) for n, html in enumerate(["ab", "ab", "abc", "abc"])],
    )
    manifest = write_archives(pages, str(tmp_path), lit(None), min_revisit_bytes=3)
    actual = read_archives(manifest).select("page_id", "refers_to", "url").collect()
    assert sorted(actual) == [(n, {2: 3}.get(n), "about:blank") for n in range(4)]

    # Deliberately truncate the archive.
    archive = next(tmp_path.glob("*.warc.gz"))
    archive.write_bytes(archive.read_bytes()[:-5])
    with pytest.raises(PythonException, match="ends inside"):
        read_archives(manifest).collect()


def test_empty_input_returns_empty_index(spark, tmp_path):
    manifest = write_archives(
        create_dataframe(spark, PAGES_SCHEMA, []), str(tmp_path), lit(None)
    )
    assert build_capture_index(read_archives(manifest)).isEmpty()


@pytest.mark.parametrize("runs", [0, 1, 2, 5, 16])
def test_loser_tree_merge_matches_full_sort(runs):
    random = Random(runs)
    sorted_runs = [
        sorted(random.choices(["", *"abcdefg"], k=random.randint(0, 9)))
        for _ in range(runs)
    ]
    assert list(loser_tree_merge(sorted_runs)) == sorted(
        line for run in sorted_runs for line in run
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@www.Example.com:443/a?z=1&b=2#top": "com,example)/a?b=2&z=1",
        "http://m.example.com:8080": "com,example,m:8080)/",
        "Not a URL": "not%20a%20url",
        None: "-",
    }
    urls = create_dataframe(spark, "url string", [(url,) for url in expected_keys])
    assert dict(urls.select("url", url_key("url")).collect()) == expected_keys


def test_index_is_globally_sorted_when_hot_url_spans_multiple_ranges(spark):
    random = Random(12)
    urls = ["http://hot.test/"] * 400 + [f"http://é{n % 70}.test/" for n in range(600)]
    rows = [
        (url, f"2025-01-{random.randint(10, 28)}T00:00:00Z", random.choice("AB"))
        for url in urls
    ]
    records = with_conflicting_columns(
        create_dataframe(spark, RECORDS_SCHEMA, [*rows, (None, None, None)])
    ).repartition(7)
    index = build_capture_index(records, range_captures=100)
    actual = sorted(
        index.select("position", "url_key", "timestamp", "url", "date").collect()
    )
    assert [row.position for row in actual] == list(range(1001))
    assert [row[1:3] for row in actual] == sorted(row[1:3] for row in actual)
    assert sorted(row[3:] for row in actual[1:]) == sorted(row[:2] for row in rows)
    hot_url_history = capture_histories(index).where("captures = 400").first()
    assert hot_url_history == (
        "test,hot)/",
        1,
        400,
        "20250110000000",
        "20250128000000",
        2,
    )
