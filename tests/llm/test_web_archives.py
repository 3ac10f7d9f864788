"""All pages and URLs in these tests are synthetic."""

import gzip
import io
import json
import zipfile
from datetime import UTC, datetime
from hashlib import sha256

import pytest
from pyspark.errors import PythonException

from tallyhouse.llm.queries import archived_pages, read_corpus_table
from tallyhouse.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from tallyhouse.llm.zip_directory import ArchiveError, list_members
from tallyhouse.sources.tables import literal_table
from tests.llm.support import with_clashing_columns
from tests.support import rows, write_table

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_range_reader(content):
    return lambda offset, length: content[offset : offset + length]


def write_third_party_package(path, warc_compression=zipfile.ZIP_STORED):
    """Write a package as a third-party tool might: two plain WARC members and a multi-member gzip index."""
    index_lines = [b'!meta 0 {"format": "cdxj-gzip-1.0"}\n']
    with zipfile.ZipFile(path, "w") as package:
        for name in ("one", "two"):
            header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:{name}\r\nContent-Length: 3"
            record = f"{header}\r\n\r\n{name}\r\n\r\n"
            package.writestr(f"archive/{name}.warc", "ahead" + record, warc_compression)
            entry = {
                "url": f"urn:{name}",
                "filename": f"{name}.warc",
                "offset": 5,
                "length": len(record),
            }
            index_lines.append(
                f"urn:{name} 20250101000000 {json.dumps(entry)}\n".encode()
            )
        package.writestr(
            "indexes/index.cdx.gz", b"".join(map(gzip.compress, index_lines))
        )


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 500, 0])
def test_zip_directory_matches_standard_library(monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {
        "empty": b"",
        "großer/ordner": bytes(range(256)) * 2000,
        "packed": b"abc" * 999,
        "last": b"x",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = (
            b"a comment with PK\x05\x06 and enough after it to pass for a record"
        )
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "packed" else zipfile.ZIP_STORED,
            )
    read_range = make_range_reader(buffer.getvalue())
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_limit <= 500)
    members = list_members(read_range, len(buffer.getvalue()))
    assert {
        member.name: b"".join(member.chunks(read_range)) for member in members
    } == contents
    assert [member.size for member in members] == list(map(len, contents.values()))


def test_detects_truncated_and_corrupt_archives():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.writestr("name", "content")
    for truncated in (b"", buffer.getvalue()[:-1]):
        with pytest.raises(ArchiveError, match="no ZIP directory"):
            list_members(make_range_reader(truncated), len(truncated))
    corrupted = buffer.getvalue().replace(b"content", b"CONTENT")
    with pytest.raises(ArchiveError, match="checksum"):
        list(
            list_members(make_range_reader(corrupted), len(corrupted))[0].chunks(
                make_range_reader(corrupted)
            )
        )


def test_third_party_packages(spark, tmp_path):
    write_third_party_package(tmp_path / "good.zip")
    records = read_records(read_index(spark, tmp_path / "good.zip"))
    assert rows(records, "url", "record_type", "page_id", "payload") == [
        ("urn:one", "resource", None, b"one"),
        ("urn:two", "resource", None, b"two"),
    ]
    write_third_party_package(tmp_path / "deflated.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(
        PythonException, match="deflated.wacz: one.warc is missing, compressed"
    ):
        read_index(spark, tmp_path / "deflated.wacz").collect()


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits(
    spark, tmp_path, as_if_large
):
    html_by_id = {9: "é" * 50, 4: "é" * 50, 5: "x" * 99, 6: "x" * 99, 7: None, 8: ""}
    html_by_id |= dict.fromkeys(range(20, 320), "y" * 999)
    write_table(
        tmp_path / "pages.parquet",
        [(n, f"http://example.com/{n}", html) for n, html in html_by_id.items()],
        PAGE_SCHEMA,
    )
    original_ids = {9: 4, **dict.fromkeys(range(21, 320), 20)}
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(html_by_id.items())
    }
    assert rows(archived_pages(spark, str(tmp_path))) == [
        (
            n,
            len(payload),
            sha256(payload).hexdigest(),
            "revisit" if n in original_ids else "response",
            original_ids.get(n),
        )
        for n, payload in payloads.items()
    ]


def test_sample_corpus(spark, data_dir):
    expected = rows(
        read_corpus_table(spark, data_dir, "pages"),
        "page_id",
        "octet_length(html)",
        "sha2(html, 256)",
    )
    assert (
        rows(
            archived_pages(spark, data_dir),
            "page_id",
            "payload_bytes",
            "payload_digest",
        )
        == expected
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    adversarial_html = (
        "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06\x00 ü" * 5
    )
    long_html = "<p>long</p>" * 500_000
    input_rows = [
        (None, None, adversarial_html),
        (1, "http://a.example/ä b\r\nX: 1", adversarial_html),
        (2, "", adversarial_html),
        (2, "", adversarial_html),
    ]
    pages = literal_table(
        spark, [*input_rows, (3, "http://www.b.example/", long_html)], PAGE_SCHEMA
    )
    output_dir = tmp_path / "web archives 100%"
    captured_at = datetime(2025, 3, 15, 12, tzinfo=UTC)
    assert (
        write_archives(
            with_clashing_columns(pages, "payload"),
            output_dir,
            records_per_archive=2,
            captured_at=captured_at,
        )
        == 5
    )

    records = read_records(read_index(spark, output_dir)).cache()
    assert rows(records, "page_id", "url", "record_type", "length(payload) > 0") == [
        (None, "about:blank", "response", True),
        (1, "http://a.example/%C3%A4%20b%0D%0AX:%201", "response", True),
        (2, "about:blank", "revisit", False),
        (2, "about:blank", "revisit", False),
        (3, "http://www.b.example/", "response", True),
    ]
    assert rows(records.select("captured_at").distinct()) == [
        (captured_at.replace(tzinfo=None),)
    ]
    assert rows(
        resolve_revisits(records, "payload"), "page_id", "string(payload)"
    ) == rows(pages, "page_id", "html")
    assert rows(
        read_records(read_index(spark, output_dir).filter("url LIKE '%b.example/'")),
        "page_id",
    ) == [(3,)]

    assert len(paths := list(output_dir.glob("*.wacz"))) >= 3
    for path in paths:
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == "sha256:" + sha256(package.read(resource["path"])).hexdigest()
                )


def test_empty_input(spark, tmp_path):
    assert write_archives(literal_table(spark, [], PAGE_SCHEMA), tmp_path) == 0
    assert rows(read_records(read_index(spark, tmp_path))) == []
