"""Write pages as WARC 1.1 records inside ZIP packages that follow the WACZ layout.

A package contains one uncompressed ZIP member of individually gzipped records, and a CDXJ index of
their byte ranges. Payloads shared by several pages are deduplicated.
"""

import hashlib
import itertools
import json
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha1, when

from mailquarry.llm.warc_records import GZIP_WBITS
from mailquarry.llm.zip_directory import locate
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.evaluation import with_computed_column
from mailquarry.plans.sieve import sparse_left_join
from mailquarry.sources import files, store

MANIFEST = "manifest"
RECORD_PREFIX = "urn:page:"
REVISIT_MIME = "warc/revisit"

_ARCHIVE, _INDEX = "data.warc.gz", "index.cdxj"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# A task buffers the index in memory, so it rolls over to a new package at this index size.
_INDEX_BYTES = 32 << 20


def write_packages(
    pages: DataFrame,
    location: str,
    *,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``pages`` ``(page_id, url, html)`` and return a table of the new ``package`` paths.

    Each row produces one record, whose ID is ``urn:page:`` followed by the page ID, if any. Among
    duplicate payloads of at least ``min_revisit_bytes``, the largest page ID is written as the
    response and smaller ones as revisits of it. Null html becomes an empty payload, a null or empty
    URL becomes ``about:blank``, and URL characters that are invalid in a header are
    percent-encoded. Empty input produces no packages.

    Each task attempt writes to unique file names, and only files from attempts that Spark commits
    are added to the location's manifest, so readers never see files from a lost executor or an
    earlier run. The writer rolls over to a new package after reaching ``package_bytes``.
    """
    payload = coalesce("html", lit("")).cast("binary")
    rows = pages.select("page_id", col("url").cast("binary"), payload.alias("payload"))
    rows = with_computed_column(
        rows.withColumn("size", F.length("payload")), "digest", sha1("payload")
    )
    original_id = F.max(when(col("size") >= min_revisit_bytes, col("page_id")))
    duplicate_digests = materialize(
        rows.groupBy("digest")
        .agg(count("*").alias("pages"), original_id.alias("original"))
        .filter("pages > 1")
    )
    records = sparse_left_join(
        rows, duplicate_digests, "digest", duplicate_digests.drop("original")
    ).selectExpr(
        "coalesce(string(page_id), '') AS page",
        "url",
        "digest",
        "size",
        "if(page_id < original, string(original), NULL) AS original",
        "if(page_id < original, X'', payload) AS payload",
    )
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    output_dir = files.qualify_path(pages.sparkSession, location)
    packages = records.mapInArrow(
        partial(_write, output_dir, capture_time, package_bytes), "package STRING"
    )
    manifest_path = store.publish(packages, files.child(location, MANIFEST))
    return pages.sparkSession.read.schema(packages.schema).parquet(manifest_path)


def _write(
    folder: str, moment: datetime, package_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for first_row in rows:
        package = f"{folder}/{uuid.uuid4().hex}.wacz"
        filesystem, path = locate(package)
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path, buffer_size=1 << 20) as stream:
            with zipfile.ZipFile(stream, "w") as zip_file:
                _write_package_contents(
                    zip_file, itertools.chain([first_row], rows), moment, package_bytes
                )
        yield pa.record_batch({"package": [package]})


def _write_package_contents(
    zip_file: zipfile.ZipFile, rows: Iterable[dict], moment: datetime, max_bytes: int
) -> None:
    warc_date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    index_lines = []

    def iter_compressed_records() -> Iterator[bytes]:
        offset = index_size = 0
        for row in rows:
            url = quote(row["url"] or "about:blank", safe=string.punctuation)
            record = zlib.compress(
                _serialize_record(row, url, warc_date), 1, GZIP_WBITS
            )
            index_lines.append(
                _format_index_line(row, url, timestamp, offset, len(record))
            )
            yield record
            offset = offset + len(record)
            index_size = index_size + len(index_lines[-1])
            if offset >= max_bytes or index_size >= _INDEX_BYTES:
                return

    resources = [_add_member(zip_file, "archive", _ARCHIVE, iter_compressed_records())]
    resources.append(_add_member(zip_file, "indexes", _INDEX, sorted(index_lines)))
    metadata = {"profile": "data-package", "created": warc_date, "resources": resources}
    zip_file.writestr("datapackage.json", json.dumps(metadata, indent=2))


def _add_member(
    zip_file: zipfile.ZipFile, folder: str, name: str, chunks: Iterable[bytes]
) -> dict:
    path = f"{folder}/{name}"
    checksum = hashlib.sha256()
    with zip_file.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            checksum.update(chunk)
    size = zip_file.getinfo(path).file_size
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{checksum.hexdigest()}",
        "bytes": size,
    }


def _serialize_record(row: dict, url: str, warc_date: str) -> bytes:
    block = _HTTP_HEADER_TEMPLATE.format(row["size"]).encode() + row["payload"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{RECORD_PREFIX}{quote(row['page'])}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if row["original"] is not None:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Refers-To": f"<{RECORD_PREFIX}{quote(row['original'])}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def _format_index_line(
    row: dict, url: str, timestamp: str, offset: int, length: int
) -> bytes:
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    fields = {
        "url": url,
        "mime": "text/html" if row["original"] is None else REVISIT_MIME,
        "status": "200",
        "digest": f"sha1:{row['digest']}",
        "filename": _ARCHIVE,
        "offset": str(offset),
        "length": str(length),
    }
    return f"{','.join(reversed(host.split('.')))})/{path} {timestamp} {json.dumps(fields)}\n".encode()
