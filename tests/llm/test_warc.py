"""Tests for WARC round trips. All pages and archives, including corrupt ones, are synthetic."""

import gzip
import hashlib
import json
import zlib
from datetime import UTC, datetime

import pytest

from snapfold.llm import warc
from snapfold.llm.queries import warc_round_trip
from tests.helpers import assert_matches_sql, bag, table
from tests.llm.corpus import make_prose, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
FAKE_WARC_HEADERS = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 4


def record(block: bytes, *fields: bytes) -> bytes:
    header = b"\r\n".join([b"WARC/1.0", *fields, b"content-length: %d" % len(block)])
    return header + b"\r\n\r\n" + block + b"\r\n\r\n"


def members(archive: bytes) -> list[bytes]:
    decompressed = []
    while archive:
        decompressor = zlib.decompressobj(31)
        decompressed.append(decompressor.decompress(archive))
        archive = decompressor.unused_data
    return decompressed


def round_trip(spark, folder, rows):
    with_clashing_columns(table(spark, PAGE_SCHEMA, rows)).write.parquet(
        f"{folder}/pages.parquet"
    )
    return warc_round_trip(spark, str(folder))


def test_edge_case_pages_round_trip_with_digests_and_revisit_records(spark, tmp_path):
    pages_by_html = {
        None: [(1, None), (2, None)],
        "": [(3, None)],
        "x" * 99: [(4, None), (5, None)],
        "é" * 50: [(8, 6), (6, None), (6, None), (7, 6), (7, 6), (None, None)],
        FAKE_WARC_HEADERS: [
            (-9, None),
            *((page_id, -9) for page_id in range(100, 400)),
        ],
        make_prose(1, 400_000): [(10, None), (11, 10)],
    }
    urls = [None, "http://example.org/a\r\nContent-Length: 1", "http://example.org/ü"]
    rows, expected = [], []
    for html, pages in pages_by_html.items():
        payload = (html or "").encode()
        digest = hashlib.sha256(payload).hexdigest()
        for page_id, original_id in pages:
            rows.append((page_id, urls[len(rows) % 3], html))
            record_type = "response" if original_id is None else "revisit"
            expected.append((page_id, len(payload), digest, record_type, original_id))
    assert bag(round_trip(spark, tmp_path, rows)) == bag(expected)


def test_handles_empty_input(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, warc_round_trip, sample_dir)


def test_writes_single_gzip_member_and_omits_revisit_payloads(spark, tmp_path):
    pages_df = table(
        spark, PAGE_SCHEMA, [(1, "u", make_prose(1)), (2, "v", make_prose(1))]
    ).coalesce(1)
    warc.write_pages(pages_df, str(tmp_path / "out"), datetime(2025, 5, 1, tzinfo=UTC))
    [stream] = members(next((tmp_path / "out").glob("*.gz")).read_bytes())
    assert stream.count(b"WARC-Date: 2025-05-01T00:00:00Z\r\n") == 2
    assert stream.count(make_prose(1).encode()) == 1


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    records = [
        record(b"software: test", b"WARC-Type: warcinfo"),
        record(
            bytes(range(256)) * 9000,
            b"WARC-Type: resource",
            b"WARC-Target-URI: a\r\n\tb",
        ),
        record(b"", b"warc-type: metadata"),
    ]
    source = tmp_path / "raw 100%"
    target = tmp_path / "seekable ü"
    source.mkdir()
    (source / "a b.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    for _ in range(2):
        reports_df = warc.normalise_archives(spark, str(source), str(target))

    archive = (target / "a b.warc.gz").read_bytes()
    assert members(archive) == records
    assert bag(reports_df) == bag([("a b.warc.gz", 3, len(archive), None)])
    entries = map(json.loads, (target / "a b.warc.gz.idx").read_text().splitlines())
    assert [
        gzip.decompress(archive[e["offset"] :][: e["length"]]) for e in entries
    ] == records

    resource_index_df = warc.read_index(spark, str(target)).filter(
        "record_type = 'resource'"
    )
    [fetched] = warc.fetch_records(resource_index_df, str(target)).collect()
    assert (fetched.fields["warc-target-uri"], fetched.payload) == (
        "a b",
        bytes(range(256)) * 9000,
    )


def test_reports_corrupt_archives_and_preserves_valid_records(spark, tmp_path):
    valid_record = record(b"sound")
    large_record = record(make_prose(2, 90_000).encode())
    archives = {
        "cut": gzip.compress(valid_record + large_record)[:-5000],
        "short": gzip.compress(valid_record + large_record[:-9]),
        "junk": gzip.compress(valid_record + b"<html>"),
        "unsized": gzip.compress(
            valid_record + b"WARC/1.0\r\nContent-Length: -1\r\n\r\n"
        ),
        "plain": valid_record,
    }
    for name, content in archives.items():
        (tmp_path / f"{name}.gz").write_bytes(content)
    reports = warc.normalise_archives(
        spark, str(tmp_path), str(tmp_path / "_out")
    ).collect()
    assert {row.file: row.records for row in reports if row.damage} == {
        f"{name}.gz": int(name != "plain") for name in archives
    }
    with pytest.raises(ValueError, match="in place"):
        warc.normalise_archives(spark, str(tmp_path), str(tmp_path))
