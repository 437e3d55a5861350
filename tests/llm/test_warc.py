"""Tests that WARC archives round-trip and filtered-out payloads are never decoded."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql.types import StructType

from crosstally.llm.corpus import PAGES
from crosstally.llm.page_archive import archive_pages, index_archive
from crosstally.llm.warc_records import encode_record
from crosstally.llm.warc_source import WarcReader, read_warc, write_warc
from tests.builders import make_df
from tests.comparing import assert_same_rows


def make_third_party_record(warc_type, uri, block):
    """Build a synthetic WARC record in the style of a third-party crawler."""
    uri_header = f"WARC-Target-URI: {uri}\r\n" if uri else ""
    header = (
        f"WARC/1.0\r\nwarc-type: {warc_type}\r\n{uri_header}Note: two\r\n lines\r\n"
    )
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    warc_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_text = random.Random(5).randbytes(1_000_000).hex()
    cases = [
        (7, "http://a/", warc_like_text, "revisit", 3),
        (3, "http://b/\r\nWARC-Type: revisit", warc_like_text, "response", None),
        (None, "http://c/", warc_like_text, "revisit", 3),
        (4, None, None, "response", None),
        (5, "", "", "revisit", 4),
        *[(-6, "http://d/", long_text, "response", None)] * 2,
        (8, "http://d/", long_text, "revisit", -6),
        (None, None, "only here", "response", None),
    ]
    pages = make_df(
        spark, f"{PAGES.schema}, digest string", [case[:4] for case in cases]
    )
    archive_pages(pages, str(tmp_path), "2026-01-01T00:00:00Z")

    payloads = [(case[2] or "").encode() for case in cases]
    digests = [
        base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for payload in payloads
    ]
    expected = [
        (case[0], len(payload), digest, *case[3:])
        for case, payload, digest in zip(cases, payloads, digests)
    ]
    assert_same_rows(index_archive(spark, tmp_path.as_uri()).drop("url"), expected)
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert warc_bytes.count(warc_like_text.encode()) == 1
    assert warc_bytes.count(b"WARC-Record-ID: <urn") == len(cases)


def test_filter_pushdown_matches_spark_filter_for_plain_and_gzip_files(spark, tmp_path):
    rows = [("warcinfo", None, b"x"), ("request", "http://a/", b"")]
    rows += [("response", "ftp://b", b"page")]
    records = [make_third_party_record(*row) for row in rows]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "_unfinished.warc").write_bytes(records[0])
    schema = """warc_type string, warc_target_uri string, payload binary, note string,
                content_length bigint"""
    archive = read_warc(spark, str(tmp_path), schema)
    conditions = {
        "warc_type IN ('request', 'response') AND content_length > 0": [2],
        "warc_target_uri NOT LIKE 'ftp%'": [1],
        "true": [0, 1, 2],
        "warc_target_uri IS NULL OR payload = 'page'": [0, 2],
    }
    for condition, matching_indices in conditions.items():
        expected = [(*rows[i], "two lines", len(rows[i][2])) for i in matching_indices]
        assert_same_rows(
            read_warc(spark, str(tmp_path), schema, condition), expected * 3
        )
        assert_same_rows(archive.filter(condition), expected * 3)


def test_corrupt_payload_raises_unless_filtered_out(spark, tmp_path):
    # Simulate corruption by overwriting the second half of the gzip member.
    member = encode_record(
        {"warc_type": "resource"}, random.Random(6).randbytes(400_000)
    )
    corrupt_member = member[:200_000].ljust(len(member), b"\xff")
    valid_member = encode_record({"warc_type": "response"}, b"fine")
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + valid_member)
    responses = read_warc(spark, str(tmp_path), where="warc_type = 'response'")
    assert_same_rows(responses.select("payload"), [(b"fine",)])
    with pytest.raises(Exception, match="a.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_files_roll_over_and_are_packed_into_partitions(spark, tmp_path):
    records = spark.range(100, 140, numPartitions=1).selectExpr(
        "id", "binary('text') AS payload"
    )
    write_warc(records, str(tmp_path), file_bytes=300)
    file_sizes = {str(file): file.stat().st_size for file in tmp_path.iterdir()}
    partitions = [
        part.value
        for part in WarcReader(str(tmp_path), StructType(), 1000, 1).partitions()
    ]
    assert 1 < len(partitions) < len(file_sizes) and sorted(
        sum(partitions, [])
    ) == sorted(file_sizes)
    assert all(sum(map(file_sizes.get, paths)) <= 1000 for paths in partitions)
