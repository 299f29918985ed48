"""Tests for unindexed WARC archives. All records, including the corrupt ones, are synthetic."""

import gzip
import io
import json
import random
import zipfile

import pytest

from mailquarry.llm.tables import SCHEMAS
from mailquarry.llm.warc_reader import find_packages, read_index, read_records
from mailquarry.llm.warc_records import iter_records
from mailquarry.llm.warc_writer import write_packages
from mailquarry.plans.checkpoints import materialize
from tests.support import make_df, rows

PAYLOADS = [
    b"",
    b"WARC/1.1\r\n\r\n",
    random.Random(1).randbytes(200_000),
    b"x" * 3_000_000,
    b"end",
]


def make_warc_record(url: str, payload: bytes) -> bytes:
    header = (
        f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: <{url}>\r\n"
        f"WARC-Date: 2020-01-02T03:04:05.678Z\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_iter_records_yields_every_record_with_its_length(pack):
    encoded_records = [
        pack(make_warc_record(f"urn:{i}", payload))
        for i, payload in enumerate(PAYLOADS)
    ]
    records = iter_records(io.BytesIO(b"".join(encoded_records)))
    actual = [(record.headers["warc-target-uri"], record.length) for record in records]
    assert actual == [
        (f"urn:{i}", len(encoded)) for i, encoded in enumerate(encoded_records)
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_rejects_truncated_record(pack):
    with pytest.raises(ValueError, match="cut off"):
        list(
            iter_records(io.BytesIO(pack(make_warc_record("urn:0", PAYLOADS[2]))[:-20]))
        )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_parses_arbitrarily_long_headers(pack):
    url = "urn:" + random.Random(2).randbytes(200_000).hex()
    (record,) = iter_records(
        io.BytesIO(pack(make_warc_record(url, b"block"))), with_blocks=True
    )
    assert (record.headers["warc-target-uri"], record.block, record.ordinal) == (
        url,
        b"block",
        None,
    )


def test_rejects_negative_content_length():
    with pytest.raises(ValueError, match="length"):
        list(iter_records(io.BytesIO(b"WARC/1.1\r\nContent-Length: -37\r\n\r\n")))


def test_reads_indexed_and_unindexed_packages_together(spark, tmp_path):
    (tmp_path / "bare").mkdir()
    expected = [("urn:indexed", b"page")]
    with zipfile.ZipFile(tmp_path / "bare" / "crawl.zip", "w") as package:
        for name, pack in (("a.warc", bytes), ("archive/b.warc.gz", gzip.compress)):
            pages = [(f"urn:{name}:{i}", payload) for i, payload in enumerate(PAYLOADS)]
            package.writestr(
                name, b"".join(pack(make_warc_record(*page)) for page in pages)
            )
            expected += pages
        package.writestr("empty.warc", b"")
        package.writestr("notes.txt", b"no archive")
    pages_df = make_df(spark, SCHEMAS["pages"], [(1, "urn:indexed", "page")])
    indexed_df = write_packages(pages_df, str(tmp_path / "indexed"))
    entries_df = materialize(
        read_index(indexed_df.union(find_packages(spark, str(tmp_path / "bare"))))
    )
    actual = read_records(entries_df).select("url", "payload").collect()
    assert sorted((url, bytes(payload)) for url, payload in actual) == sorted(expected)
    timestamps_df = entries_df.filter("mime IS NULL").select("timestamp").distinct()
    assert rows(timestamps_df) == [("20200102030405",)]


def write_mixed_package(path, indexed_warc: bytes) -> list[tuple]:
    """Package a WARC covered by one index entry with an unindexed WARC.

    All but the last unindexed record share a gzip member. Return the unindexed pages.
    """
    pages = [(f"urn:whole:{i}", payload) for i, payload in enumerate(PAYLOADS)]
    entry = {
        "url": "urn:listed",
        "filename": "a.warc.gz",
        "offset": 0,
        "length": len(indexed_warc),
    }
    shared_member = gzip.compress(b"".join(make_warc_record(*page) for page in pages))
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/a.warc.gz", indexed_warc)
        package.writestr("indexes/index.cdxj", f"key 2020 {json.dumps(entry)}")
        package.writestr(
            "archive/b.warc.gz",
            shared_member + gzip.compress(make_warc_record("urn:last", b"z")),
        )
    return [*pages, ("urn:last", b"z")]


def test_reads_all_records_with_partial_index_and_shared_gzip_member(spark, tmp_path):
    pages = write_mixed_package(
        tmp_path / "mixed.zip", gzip.compress(make_warc_record("urn:listed", b"a"))
    )
    entries_df = materialize(read_index(find_packages(spark, str(tmp_path))))
    records_df = read_records(entries_df).select("url", "payload")
    assert rows(records_df) == sorted([*pages, ("urn:listed", b"a")])
    subset_df = entries_df.filter("ordinal IN (1, 4)")
    assert rows(
        read_records(subset_df.union(subset_df)).select("url", "payload")
    ) == sorted(pages[1:5:3] * 2)


def test_multi_record_entry_and_corrupt_header_errors_include_package_name(
    spark, tmp_path
):
    path = tmp_path / "bad.zip"
    write_mixed_package(path, gzip.compress(make_warc_record("urn:listed", b"a") * 2))
    with pytest.raises(
        Exception, match="bad.zip has a bad record: its index entry spans 2"
    ):
        read_records(read_index(find_packages(spark, str(tmp_path)))).collect()
    path.write_bytes(b"XX" + path.read_bytes()[2:])
    with pytest.raises(Exception, match="bad.zip is no whole ZIP file"):
        read_index(find_packages(spark, str(tmp_path)))
