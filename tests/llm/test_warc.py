import gzip
import hashlib
import json
import random
import zipfile
from pathlib import Path

import pytest

from mailquarry.llm import jobs, queries
from mailquarry.llm.tables import SCHEMAS
from mailquarry.llm.warc_reader import (
    find_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from mailquarry.llm.warc_records import extract_http_payload
from mailquarry.llm.warc_writer import write_packages
from mailquarry.llm.zip_directory import list_members
from mailquarry.plans.checkpoints import materialize
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, make_df, rows, write_parquet

# Synthetic pages. One payload mimics a WARC record boundary.
SHARED, SMALL = "é" * 500, "x" * 999
PAGES = [
    (9, "http://a.example/1", SHARED),
    (10, "http://a.example/2", SHARED),
    (-3, None, SHARED),
    (4, "http://b.example/a b\r\nWARC-Type: é", SMALL),
    (5, "", SMALL),
    (6, "http://c.example/", None),
    (7, "http://c.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (8, "http://long.example/", "<p>😀</p>" * 500_000),
    (9, "http://a.example/1", SHARED),
    (None, "http://d.example/", SHARED),
]


def write_third_party_package(
    path: Path, compression: int = zipfile.ZIP_STORED
) -> None:
    """Write a package that mimics third-party output, with invalid bytes between its records."""
    archive = b""
    index = ['!meta 0 {"format": "cdxj"}']
    for name in ("first", "second"):
        header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: <urn:{name}>\r\n"
        record = f"{header}Content-Length: {len(name)}\r\n\r\n{name}\r\n\r\n".encode()
        fields = {
            "url": name,
            "filename": "é.warc",
            "offset": len(archive),
            "length": len(record),
        }
        index.append(f"{name} 20200101000000 {json.dumps(fields)}")
        archive += record + b"\xff" * 200_000
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"PK\x05\x06" + b" is how an end record begins"
        blocks = b"".join(gzip.compress(f"{line}\n".encode()) for line in index)
        package.writestr("indexes/index.cdx.gz", blocks, zipfile.ZIP_DEFLATED)
        package.writestr("archive/é.warc", archive, compression)


def test_pages_round_trip_through_valid_zip_packages(spark, tmp_path, as_on_a_cluster):
    location = str(tmp_path / "my crawl")
    pages_df = add_conflicting_columns(
        make_df(spark, SCHEMAS["pages"], PAGES), "payload", "digest"
    )
    write_packages(pages_df.filter("page_id = 4"), location)
    assert write_packages(pages_df, location, package_bytes=1).count() == len(PAGES)

    records_df = materialize(read_records(read_index(find_packages(spark, location))))
    resolved_df = resolve_revisits(records_df).selectExpr(
        "record_id", "string(payload)"
    )
    assert rows(resolved_df) == sorted(
        (f"urn:page:{i or ''}", html or "") for i, _, html in PAGES
    )
    assert (
        rows(records_df.filter("record_type = 'revisit'").select("payload"))
        == [(b"",)] * 3
    )
    urls = dict(rows(records_df.select("record_id", "url")))
    assert urls["urn:page:4"] == "http://b.example/a%20b%0D%0AWARC-Type:%20%C3%A9"
    assert urls["urn:page:5"] == urls["urn:page:-3"] == "about:blank"

    for path in Path(location).glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for member in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    member["hash"][7:]
                    == hashlib.sha256(package.read(member["path"])).hexdigest()
                )


def random_pages() -> list[tuple]:
    rng = random.Random(3)
    bodies = [
        letter * size for letter in "aé" for size in (0, 499, 500, 999, 1000, 1001)
    ]
    page_ids = rng.sample(range(11, 999), 60)
    return [(page_id, None, rng.choice([*bodies, None])) for page_id in page_ids]


@pytest.mark.parametrize("pages", [PAGES + random_pages(), []], ids=["odd", "empty"])
def test_deduplicates_large_payloads_keeping_max_page_id_as_response(
    spark, tmp_path, pages
):
    write_parquet(tmp_path / "pages.parquet", SCHEMAS["pages"], pages)
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        response_id = max(
            key for key, _, body in pages if body == html and key is not None
        )
        is_revisit = len(payload) >= 1000 and page_id not in (response_id, None)
        type_and_ref = ("revisit", response_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_same_rows(rows(queries.warc_round_trip(spark, str(tmp_path))), expected)


def test_resolves_revisit_payload_when_response_is_filtered_out(spark, tmp_path):
    write_packages(make_df(spark, SCHEMAS["pages"], PAGES[:4]), str(tmp_path))
    records_df = jobs.read_archive(spark, str(tmp_path), "http://a.example/1")
    assert rows(records_df.selectExpr("record_type", "string(payload)")) == [
        ("revisit", SHARED)
    ]


@pytest.mark.parametrize(
    ("body", "joined"),
    [
        (
            b"3\r\nabc\r\nA;x=1\r\n\r\n0\r\n56789\r\n0\r\nExpires: 0\r\n\r\n",
            b"abc\r\n0\r\n56789",
        ),
        (b"0\r\n\r\n", b""),
        (b"<p>joined already</p>", None),
        (b"face\r\nvalue", None),
        (b"3\r\nabc\r\n", None),
    ],
)
def test_decodes_only_complete_chunked_transfers(body, joined):
    status_line = b"HTTP/1.1 200 OK\r\n"
    expected = body if joined is None else joined
    assert (
        extract_http_payload(status_line + b"Transfer-Encoding: Chunked\r\n\r\n" + body)
        == expected
    )
    assert extract_http_payload(status_line + b"\r\n" + body) == body


def test_zip64_and_standard_zip_return_same_records(spark, tmp_path, monkeypatch):
    write_third_party_package(tmp_path / "plain one.zip")
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    write_third_party_package(tmp_path / "wide.wacz")
    zip64_bytes = bytearray((tmp_path / "wide.wacz").read_bytes())
    # Simulate a file over 4 GB, whose standard EOCD record cannot locate the central directory.
    eocd_offset = zip64_bytes.index(b"PK\x06\x07") + 20
    zip64_bytes[eocd_offset + 12 : eocd_offset + 20] = b"\xff" * 8
    (tmp_path / "wide.wacz").write_bytes(zip64_bytes)

    index_df = read_index(find_packages(spark, str(tmp_path)))
    assert index_df.count() == 4
    records_df = read_records(index_df.filter("url = 'second'")).select(
        "record_type", "url", "payload"
    )
    assert rows(records_df) == [("resource", "urn:second", b"second")] * 2


def test_range_read_errors_include_package_name(spark, tmp_path):
    path = tmp_path / "bad.wacz"
    write_third_party_package(path, zipfile.ZIP_DEFLATED)
    with pytest.raises(Exception, match="bad.wacz indexes what no stored member"):
        read_index(find_packages(spark, str(tmp_path))).collect()
    path.write_bytes(path.read_bytes()[:-40])
    with pytest.raises(Exception, match="bad.wacz is no whole ZIP file"):
        list_members(find_packages(spark, str(tmp_path))).collect()
