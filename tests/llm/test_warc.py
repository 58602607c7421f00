import base64
import gzip
import hashlib
import re

import pyarrow.parquet as pq
import pytest

from parcelmood.llm import queries, warc, warc_records
from parcelmood.operators.frames import create_local_frame
from tests.comparison import assert_same_rows
from tests.llm.made_up import LONG_TEXT, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including a URL and a payload that deliberately mimic WARC headers.
PAGES = [
    (5, "https://a.example/", "<p>same é</p>"),
    (3, "https://b.example/ä b", "<p>same é</p>"),
    *[(9, None, "<p>same é</p>")] * 2,
    (None, "https://c.example/", "<p>same é</p>"),
    (
        1,
        "https://d.example/\r\nContent-Length: 0",
        "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n",
    ),
    (2, "", None),
    (4, "https://e.example/", ""),
    (6, "https://f.example/", LONG_TEXT),
]
REFERS_TO = {5: 3, 9: 3, 4: 2}


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture
def pages(spark):
    return with_conflicting_columns(create_local_frame(spark, PAGES, SCHEMA)).coalesce(
        2
    )


def test_edge_case_pages_round_trip_with_full_payloads(pages, tmp_path, either_plan):
    index_df = warc.write_archives(pages, str(tmp_path))
    assert_same_rows(
        index_df.select("page_id", "url").collect(), [page[:2] for page in PAGES]
    )
    records_df = warc.resolve_revisits(
        warc.read_records(index_df, str(tmp_path), max_gap=0, max_read=900)
    )
    expected = []
    for page_id, _, html in PAGES:
        record_type = "revisit" if page_id in REFERS_TO else "response"
        payload = (html or "").encode()
        expected.append(
            (
                page_id,
                record_type,
                REFERS_TO.get(page_id),
                len(payload),
                digest(payload),
                payload,
            )
        )
    assert_same_rows(records_df.drop("target_uri").collect(), expected)


def test_archives_parse_sequentially_per_warc_spec(pages, tmp_path):
    index_df = warc.write_archives(pages, str(tmp_path), min_revisit_bytes=1)
    headers = []
    for (filename,) in index_df.select("file").distinct().collect():
        remaining = gzip.decompress((tmp_path / filename).read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            assert header.startswith(b"WARC/1.1\r\n")
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            )
            remaining = remaining[int(headers[-1]["Content-Length"]) :]
            assert remaining.startswith(b"\r\n\r\n")
            remaining = remaining[4:]
    page_id_by_record_id = {
        header["WARC-Record-ID"]: header.get("Page-ID") for header in headers
    }
    assert len(headers) == len(PAGES)
    assert [
        page_id_by_record_id[header["WARC-Refers-To"]]
        for header in headers
        if header["WARC-Type"] == "revisit"
    ] == ["3"] * 3
    assert "https://b.example/%C3%A4%20b" in {
        header["WARC-Target-URI"] for header in headers
    }


def test_reads_only_selected_byte_ranges(pages, tmp_path):
    index_df = warc.write_archives(pages, str(tmp_path))
    for entry in index_df.filter("NOT page_id <=> 3").collect():
        with open(tmp_path / entry.file, "r+b") as file:
            file.seek(entry.offset)
            file.write(bytes(entry.length))
    (record,) = warc.read_records(
        index_df.filter("url LIKE '%//b.example/%'"), str(tmp_path)
    ).collect()
    assert record.payload == "<p>same é</p>".encode()


def test_coalesces_nearby_byte_ranges():
    ranges = [(0, 10), (10, 5), (18, 2), (30, 5), (35, 100), (135, 1)]
    assert [
        len(group) for group in warc.coalesce_ranges(ranges, max_gap=3, max_read=50)
    ] == [3, 1, 1, 1]


def test_detects_corrupted_payload():
    gzip_member = warc_records.serialize(
        warc_records.make_record(1, None, b"intact", None), "2025-01-01T00:00:00Z"
    )
    with pytest.raises(ValueError, match="damaged"):
        warc_records.parse(
            gzip.compress(gzip.decompress(gzip_member).replace(b"intact", b"broken"))
        )


def test_archived_pages_round_trip_with_duplicates_as_revisits(
    spark, tiny_tables, tmp_path
):
    pages_df = spark.read.parquet(f"{tiny_tables}/pages.parquet")
    pages_df.union(pages_df.selectExpr("page_id + 1000", "url", "html")).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for page in pq.read_table(f"{tiny_tables}/pages.parquet").to_pylist():
        length_and_digest = len(page["html"].encode()), digest(page["html"].encode())
        expected.append((page["page_id"], *length_and_digest, "response", None))
        expected.append(
            (page["page_id"] + 1000, *length_and_digest, "revisit", page["page_id"])
        )
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)).drop("target_uri").collect(),
        expected,
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    index_df = warc.write_archives(create_local_frame(spark, [], SCHEMA), str(tmp_path))
    assert (
        warc.resolve_revisits(warc.read_records(index_df, str(tmp_path))).collect()
        == []
    )
