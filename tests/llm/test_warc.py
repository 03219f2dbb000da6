"""Pages round-trip through WARC archives unchanged, and the index lists every capture in order."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinfold.llm import jobs, warc
from kinfold.llm.capture_index import build_capture_index, merge_sorted_runs, url_key
from kinfold.llm.warc import read_warc, write_warc
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import to_multiset

SCHEMA = f"{jobs.PAGES_SCHEMA}, captured_at timestamp"
CAPTURED_AT = datetime(2024, 5, 1, 12, tzinfo=UTC)

# Synthetic pages. One payload mimics a record boundary, and one URL attempts header injection.
EDGE_CASE_TEXT = "Żółć 😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
LONG_TEXT = generate_text(200_000)
PAGES = [
    (1, "http://a.example/", EDGE_CASE_TEXT, CAPTURED_AT),
    (9, "http://b.example/x y\r\nWARC-Type: fake", EDGE_CASE_TEXT, CAPTURED_AT),
    (None, "http://c.example/", EDGE_CASE_TEXT, CAPTURED_AT),
    (2, None, None, None),
    (-3, "http://a.example/", "", CAPTURED_AT),
    (4, "http://d.example/", LONG_TEXT, CAPTURED_AT),
    (4, "http://d.example/", LONG_TEXT, CAPTURED_AT),
]


def compute_payload_digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip_warc(spark, warc_dir, pages):
    write_warc(
        with_conflicting_columns(
            spark.createDataFrame(pages, SCHEMA), "payload", "sha1"
        ),
        str(warc_dir),
    )
    return read_warc(spark, str(warc_dir))


def test_deduplicates_payloads_keeping_largest_page_id(spark, tmp_path):
    records = (
        round_trip_warc(spark, tmp_path, PAGES)
        .withColumn("second", F.unix_seconds("captured_at"))
        .collect()
    )
    payload_size = len(EDGE_CASE_TEXT.encode())
    capture_ts = CAPTURED_AT.timestamp()
    assert to_multiset(
        (r.page_id, r.record_type, r.refers_to, r.url, r.second, r.payload_bytes)
        for r in records
    ) == to_multiset(
        [
            (1, "revisit", 9, "http://a.example/", capture_ts, payload_size),
            (
                9,
                "response",
                None,
                "http://b.example/x%20y%0D%0AWARC-Type:%20fake",
                capture_ts,
                payload_size,
            ),
            (None, "revisit", 9, "http://c.example/", capture_ts, payload_size),
            (2, "response", None, None, 0, 0),
            (-3, "revisit", 2, "http://a.example/", capture_ts, 0),
            *[(4, "response", None, "http://d.example/", capture_ts, len(LONG_TEXT))]
            * 2,
        ]
    )
    html_by_id = {page_id: text or "" for page_id, _, text, _ in PAGES}
    for record in records:
        assert record.payload_digest == compute_payload_digest(
            html_by_id[record.page_id]
        )
        assert record.payload == (
            None if record.refers_to else html_by_id[record.page_id].encode()
        )
        gzip_member = Path(record.archive.removeprefix("file:")).read_bytes()[
            record.offset :
        ][: record.length]
        header, _, block = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n".encode()
        )
        assert f"Content-Length: {len(block) - 4}".encode() in header.split(b"\r\n")


def test_rejects_overwrite_and_detects_corruption(spark, tmp_path):
    round_trip_warc(spark, tmp_path, PAGES[:1])
    with pytest.raises(FileExistsError):
        round_trip_warc(spark, tmp_path, PAGES[:1])
    (warc_path,) = tmp_path.rglob("*.warc.gz")
    original = warc_path.read_bytes()
    # Deliberately corrupt the archive in two ways: truncate it and alter its payload.
    altered = gzip.compress(gzip.decompress(original).replace("Ż".encode(), b"Zz"))
    for corrupted, expected_error in (
        (original[:-9], "breaks off"),
        (altered, "contradicts its digest"),
    ):
        warc_path.write_bytes(corrupted)
        with pytest.raises(Exception, match=expected_error):
            read_warc(spark, str(tmp_path)).collect()


def test_capture_index_is_sorted_when_url_spans_range_partitions(spark, tmp_path):
    urls = [f"https://www.site{i % 7 if i % 2 else 3}.example/#{i}" for i in range(300)]
    pages = [
        (n, url, f"<p>{n % 50}", CAPTURED_AT + timedelta(minutes=n * 77 % 300))
        for n, url in enumerate(urls)
    ]
    records = round_trip_warc(spark, tmp_path, pages).repartition(5)
    index = (
        build_capture_index(records, captures_per_range=20)
        .orderBy("position")
        .collect()
    )
    expected = sorted(pages, key=lambda page: (page[1].partition("#")[0], page[3]))
    assert [(row.position, row.page_id) for row in index] == list(
        enumerate(page[0] for page in expected)
    )
    keys = [row.url_key for row in index]
    assert [row.visit for row in index] == [
        position - keys.index(key) + 1 for position, key in enumerate(keys)
    ]


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert build_capture_index(round_trip_warc(spark, tmp_path, [])).isEmpty()


def test_url_keys(spark):
    expected_keys = {
        "https://www.Example.com/a/?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://guest@blog.example.org:80": "org,example,blog)/",
        "example.net:8080/A/b.html?": "net,example:8080)/a/b.html",
        None: "",
    }
    urls = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls.select("url", url_key("url")).collect()) == expected_keys


@given(st.lists(st.lists(st.integers(0, 30)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    keys = [key for run in runs for key in run]
    order = list(merge_sorted_runs(keys))
    assert sorted(order) == list(range(len(keys)))
    assert [keys[index] for index in order] == sorted(keys)


def test_failed_write_commits_nothing_and_can_be_retried(spark, tmp_path):
    with mock.patch.object(warc, "rename", side_effect=OSError), pytest.raises(OSError):
        round_trip_warc(spark, tmp_path, PAGES[:2])
    assert read_warc(spark, str(tmp_path)).isEmpty()
    assert round_trip_warc(spark, tmp_path, PAGES[:2]).count() == 2


def test_archived_pages_job_reports_every_response_and_revisit(
    spark, small_data, tmp_path
):
    pages = pq.read_table(f"{small_data}/pages.parquet").to_pylist()
    pages += [{**pages[i % 4], "page_id": (-1) ** i * (10**6 + i)} for i in range(30)]
    pages += [
        {"page_id": -1, "url": None, "html": None},
        {"page_id": -2, "url": "", "html": ""},
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    payloads = {page["page_id"]: page["html"] or "" for page in pages}
    response_ids = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    type_and_ref_by_id = {
        page_id: ("revisit", response_ids[html]) for page_id, html in payloads.items()
    }
    type_and_ref_by_id |= dict.fromkeys(response_ids.values(), ("response", None))
    expected = [
        (
            page_id,
            len(html.encode()),
            compute_payload_digest(html),
            *type_and_ref_by_id[page_id],
        )
        for page_id, html in payloads.items()
    ]
    assert to_multiset(
        row[:5] for row in jobs.archived_pages(spark, str(tmp_path)).collect()
    ) == to_multiset(expected)
