"""Tests for WARC package round trips and in-place reads of third-party packages."""

import gzip
import io
import json
import zipfile

import pyarrow as pa
import pytest

from salesloom.llm import warc, zip_directory
from salesloom.llm.warc_records import format_record, split_payload
from tests.llm.support import row_multiset, generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def make_zip_archive(members, method=zipfile.ZIP_STORED, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        archive.comment = comment
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def resource(page_id):
    return format_record(
        {"WARC-Type": "resource", "WARC-Page-ID": page_id}, b"%d" % page_id * 50
    )


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
@pytest.mark.parametrize("zip64_from", [10, 400, 2**31])
def test_locates_members_in_standard_and_zip64_directories(
    monkeypatch, method, zip64_from
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    members = {
        "a": generate_text(0, 90_000).encode(),
        "empty": b"",
        "dir/é.warc": b"PK\x05\x06" * 9,
    }
    file = pa.BufferReader(
        make_zip_archive(members, method, comment=b"PK\x05\x06" + b"x" * 30)
    )
    entries = zip_directory.members(file)
    assert {
        name: zip_directory.open_range(file, *location).read()
        for name, *location in entries
    } == members


def test_reads_member_beyond_4gb_offset_by_range(tmp_path):
    with open(tmp_path / "sparse.wacz", "wb") as sparse_file:
        sparse_file.seek(5 << 30)
        with zipfile.ZipFile(sparse_file, "w") as archive:
            archive.writestr("archive/far.warc", resource(1))
    with pa.OSFile(str(tmp_path / "sparse.wacz")) as file:
        ((_, *location),) = zip_directory.members(file)
        assert location[1] > 5 << 30
        assert zip_directory.open_range(file, *location).read() == resource(1)


def test_decodes_chunked_transfer_encoding():
    warc_headers = {"content-type": "application/http"}
    http_header = b"HTTP/1.1 200\r\nTransfer-Encoding: chunked"
    assert (
        split_payload(
            warc_headers, http_header + b"\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
        )[1]
        == b"abc"
    )
    assert (
        split_payload(warc_headers, http_header + b"\r\n\r\n<p>\r\njoined")[1]
        == b"<p>\r\njoined"
    )


def test_pages_round_trip_with_revisits_across_packages_and_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "RANGE_BYTES", 2000)
    duplicate_html, short_html = "é" * 50, "x" * 99
    pages = [
        (n, f"http://example.org/{n}", generate_text(n, 100)) for n in range(100, 200)
    ] + [
        (5, "http://example.org/a b\r\nWARC-Type: x", duplicate_html),
        (3, None, duplicate_html),
        (3, None, duplicate_html),
        (None, "", duplicate_html),
        (8, "http://example.org/é", duplicate_html),
        (10, "u", short_html),
        (11, "u", short_html),
        (12, "u", None),
        (13, "u", "\r\n\r\nWARC/1.1\r\n\x00"),
        (14, "u", generate_text("long", 400_000)),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(2)
    )
    packages_df = warc.write_packages(
        pages_df, f"file://{tmp_path}/with space", package_bytes=20_000
    )
    assert packages_df.count() > 2
    for path in (tmp_path / "with space").iterdir():
        assert zipfile.ZipFile(path).testzip() is None
    records_df = warc.read_records(warc.list_packages(spark, str(tmp_path)))
    resolved_rows = warc.resolve_revisits(records_df, "page_id", "payload").collect()
    assert {row.error for row in resolved_rows} == {None}
    assert {
        row.page_id: row.original.page_id for row in resolved_rows if row.original
    } == {"5": "3", "8": "3"}
    assert all(
        row.payload == b"" for row in resolved_rows if row.record_type == "revisit"
    )
    payloads = (
        (row.page_id and int(row.page_id), bytes((row.original or row).payload))
        for row in resolved_rows
    )
    assert row_multiset(payloads) == row_multiset(
        (page_id, (html or "").encode()) for page_id, _, html in pages
    )


def test_reads_third_party_packages_and_reports_corruption(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "RANGE_BYTES", 1)
    compressed = [gzip.compress(resource(page_id)) for page_id in (1, 2, 3, 4)]
    offsets = [0, len(compressed[0]), len(compressed[0] + compressed[1])]
    index = "".join(
        f"key 2024 {json.dumps({'filename': 'a.warc.gz', 'offset': str(offset)})}\n"
        for offset in offsets
    )
    indexes = {"indexes/index.cdx.gz": gzip.compress(f"!meta\n{index}".encode())}
    # Simulate corruption by overwriting one record and truncating one package.
    corrupted = (
        compressed[0] + bytes(len(compressed[1])) + compressed[2] + compressed[3]
    )
    packages = {
        "indexed": make_zip_archive(
            {"archive/a.warc.gz": b"".join(compressed), **indexes}
        ),
        "unindexed": make_zip_archive(
            {"b.warc": resource(5) + resource(6)}, zipfile.ZIP_DEFLATED
        ),
        "bad-record": make_zip_archive({"archive/a.warc.gz": corrupted, **indexes}),
        "truncated": make_zip_archive({"c.warc": resource(7)})[:-9],
        "empty": make_zip_archive({}),
    }
    for name, content in packages.items():
        (tmp_path / name).write_bytes(content)
    paths = [(str(tmp_path / name),) for name in [*packages, "indexed"]] + [(None,)]
    records = warc.read_records(
        spark.createDataFrame(paths, "package string")
    ).collect()
    actual = row_multiset(
        (row.package.rpartition("/")[2], "error" if row.error else row.page_id)
        for row in records
    )
    expected = {
        "indexed": "1234",
        "unindexed": "56",
        "bad-record": [*"134", "error"],
        "truncated": ["error"],
    }
    assert actual == row_multiset(
        (name, outcome) for name, outcomes in expected.items() for outcome in outcomes
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    packages_df = warc.write_packages(
        spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path)
    )
    assert warc.read_records(packages_df).count() == 0
