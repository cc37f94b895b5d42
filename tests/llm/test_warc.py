"""Round-trip tests for WARC archives. All pages and URLs are synthetic."""

import gzip
import hashlib

import pytest

from gaugeworks.llm import jobs
from gaugeworks.llm.warc import (
    RecordLocation,
    coalesce_reads,
    read_index,
    read_records,
    write_archives,
)
from tests.llm.corpus import generate_text, read_stored_rows

PAGE_SCHEMA = "page_id long, url string, html string"
SHARED, SHORT = "é" * 50, "x" * 99
ROWS = [
    (5, "http://example.com/copy", SHARED),
    (-2, "http://example.com/ü b\r\nWARC-Type: fake", SHARED),
    (-2, "http://example.com/ü b\r\nWARC-Type: fake", SHARED),
    (None, None, SHARED),
    (6, None, SHORT),
    (7, "", SHORT),
    (8, "http://example.com/null", None),
    (
        9,
        "http://example.com/framing",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0",
    ),
    (10, "http://example.com/long", generate_text(0, 300_000)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives") / "with space"
    pages_df = spark.createDataFrame(
        [(*row, 1, 2) for row in ROWS], f"{PAGE_SCHEMA}, payload int, file int"
    )
    write_archives(pages_df.coalesce(1), str(path), file_bytes=1500)
    return path


def scan_record_headers(path):
    """Yield each record's headers by scanning the file sequentially, without using the index."""
    remaining = gzip.decompress(path.read_bytes())
    while remaining:
        header_block, _, remaining = remaining.partition(b"\r\n\r\n")
        version, *lines = header_block.decode("ascii").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        content_length = int(headers["Content-Length"])
        assert (
            version == "WARC/1.1"
            and remaining[content_length : content_length + 4] == b"\r\n\r\n"
        )
        remaining = remaining[content_length + 4 :]
        yield headers


@pytest.mark.parametrize("limits", [{}, {"max_gap": 0, "max_read": 1}])
def test_all_pages_round_trip(spark, folder, limits):
    records = read_records(
        read_index(spark, str(folder)), str(folder), **limits
    ).collect()
    actual = [
        (r.page_id, r.url, r.payload.decode(), r.record_type, r.refers_to)
        for r in records
    ]
    types_and_refs = [("revisit", -2)] + [("response", None)] * 8
    expected = [
        (page_id, url, html or "", *type_and_ref)
        for (page_id, url, html), type_and_ref in zip(ROWS, types_and_refs)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_files_are_valid_warc_and_revisits_reference_original_response(folder):
    archives = [
        list(scan_record_headers(path))
        for path in (folder / "records").glob("*.warc.gz")
    ]
    assert len(archives) > 1 and all(
        records[0]["WARC-Type"] == "warcinfo" for records in archives
    )
    headers_by_page = {
        record.get("Page-ID"): record for records in archives for record in records[1:]
    }
    assert sum(len(records) - 1 for records in archives) == len(ROWS)
    assert (
        headers_by_page["5"]["WARC-Refers-To"]
        == headers_by_page["-2"]["WARC-Record-ID"]
    )
    assert (
        headers_by_page["5"]["WARC-Refers-To-Target-URI"]
        == headers_by_page["-2"]["WARC-Target-URI"]
    )


def test_selected_revisit_resolves_original_payload(spark, folder):
    selected_df = read_index(spark, str(folder)).filter("url LIKE '%/copy'")
    (record,) = read_records(selected_df, str(folder)).collect()
    assert (record.page_id, record.refers_to, record.payload) == (
        5,
        -2,
        SHARED.encode(),
    )


def test_coalesces_nearby_byte_ranges():
    locations = [
        RecordLocation("a", offset, 10) for offset in (0, 10, 25, 41, 51, 61, 71, 81)
    ]
    groups = [
        [location.offset for location in group]
        for group in coalesce_reads(locations, 5, 40)
    ]
    assert groups == [[0, 10, 25], [41, 51, 61, 71], [81]]


def test_detects_corruption_only_in_selected_records(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "a", "one"), (2, "b", "two")], PAGE_SCHEMA
    ).coalesce(1)
    index_df = write_archives(pages_df, str(tmp_path))
    entry = index_df.filter("page_id = 2").first()
    # The record is deliberately corrupted for the test.
    with open(tmp_path / "records" / entry.file, "r+b") as archive:
        archive.seek(entry.offset + 30)
        archive.write(b"damage")
    assert (
        read_records(index_df.filter("page_id = 1"), str(tmp_path)).first().payload
        == b"one"
    )
    with pytest.raises(Exception, match="is damaged"):
        read_records(index_df, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


def test_empty_input_produces_empty_index(spark, tmp_path):
    index_df = write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert read_records(index_df, str(tmp_path)).collect() == []


def test_job_matches_brute_force(spark, corpus_dir, tmp_path):
    rows = [tuple(page.values()) for page in read_stored_rows(corpus_dir, "pages")]
    rows += [(1000 + i, "copy", rows[i % 3][2]) for i in range(120)]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    first_id_by_html, expected = {}, []
    for page_id, _, html in sorted(rows):
        payload = html.encode()
        original_id = first_id_by_html.setdefault(html, page_id)
        type_and_ref = (
            ("revisit", original_id) if original_id < page_id else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert (
        sorted(map(tuple, jobs.archived_pages(spark, str(tmp_path)).collect()))
        == expected
    )
