"""Read WARC records directly from ZIP packages such as WACZ files, without extracting them.

Reading goes through three tables, and each can be filtered before the next is read: the package
members, their index entries, and the records that those entries point to.
"""

import contextlib
import io
import itertools
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    from_json,
    inline,
    lit,
    raise_error,
    split,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mailquarry.llm.warc_records import (
    GZIP_WBITS,
    Record,
    extract_http_payload,
    iter_records,
)
from mailquarry.llm.warc_writer import MANIFEST, REVISIT_MIME
from mailquarry.llm.zip_directory import (
    DEFLATED,
    STORED,
    DamagedPackageError,
    inflate,
    list_members,
    open_package,
)
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.sieve import apply_bloom_filter
from mailquarry.plans.sizing import shuffle_partitions
from mailquarry.sources import files, store

# Maps each output column to the WARC header it is read from.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _COLUMN_TO_HEADER), ("payload", pa.binary())]
)
_CDXJ_SCHEMA = ", ".join(
    f"{name} STRING"
    for name in ("url", "mime", "status", "digest", "filename", "offset", "length")
)
_INDEX_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(
        ("url", "timestamp", "mime", "status", "digest", "package"), pa.string()
    )
    | dict.fromkeys(("start", "length", "ordinal"), pa.int64())
)
# A package is distributed across tasks in splits of _STRETCH_BYTES. Within a split, records at
# most _GAP_BYTES apart are coalesced into one read.
_STRETCH_BYTES, _GAP_BYTES = 4 << 20, 64 << 10


def find_packages(spark: SparkSession, location: str) -> DataFrame:
    """List the ``package`` paths in a directory's manifest, or else its .wacz and .zip files."""
    manifest_path = files.child(location, MANIFEST)
    if files.exists(spark, manifest_path):
        return store.load(spark, manifest_path, "package STRING")
    listing = spark.read.load(
        location, format="binaryFile", pathGlobFilter="*.{wacz,zip}"
    )
    return listing.select(col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return ``(url, timestamp, mime, status, digest, package, start, length, ordinal)`` per record.

    Indexes are the CDXJ members under ``indexes/``, which may be gzipped or deflated. An entry
    fails the job unless it lies within a member under ``archive/`` that is stored uncompressed.

    Each stored .warc or .warc.gz member that no index references is scanned by a single task
    instead. Its entries have no ``status``, and only revisits have a ``mime``. Records that were
    gzipped together share their ``start``, and only they have an ``ordinal``.
    """
    members = materialize(list_members(packages))
    indexes = members.where(col("member").rlike(r"^indexes/.*\.cdxj?(\.gz)?$"))
    archives = members.where(col("member").rlike(r"\.warc(\.gz)?$"))
    cdxj_entries = materialize(_read_cdxj_entries(members, indexes))
    indexed = cdxj_entries.select("package", "member").distinct()
    entries = cdxj_entries.drop("member")
    unindexed = archives.join(indexed, indexed.columns, "anti")
    if unindexed.isEmpty():
        return entries
    repartitioned = _repartition_reads(unindexed, "package", "member")
    return entries.union(
        repartitioned.mapInArrow(
            _index_warc_members, from_arrow_schema(_INDEX_ENTRY_SCHEMA)
        )
    )


def read_records(entries: DataFrame) -> DataFrame:
    """Fetch the records for the given index entries, reading only the byte ranges around them.

    The columns are ``record_id``, ``record_type``, ``url``, ``date``, ``digest``, ``refers_to`` and
    ``payload``, which excludes any HTTP headers. Missing headers are null, and duplicate entries
    produce duplicate records. A large package is split across tasks, but records that were gzipped
    together are read by one task. An index entry whose range spans multiple records fails the job.
    """
    ranges = entries.selectExpr(
        "package",
        "start",
        "length",
        "ordinal",
        f"start div {_STRETCH_BYTES} AS stretch",
    )
    repartitioned = _repartition_reads(ranges, "package", "stretch")
    sorted_ranges = repartitioned.sortWithinPartitions("package", "start", "ordinal")
    return sorted_ranges.mapInArrow(_read_ranges, from_arrow_schema(_RECORD_SCHEMA))


def read_with_payloads(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Read records like ``read_records``, resolving revisit payloads against the full ``index``.

    This reads one extra record per digest, regardless of how many revisits share it.
    """
    records = materialize(read_records(entries))
    revisit_digests = materialize(
        records.where("record_type = 'revisit'").select("digest").distinct()
    )
    candidates = apply_bloom_filter(
        index.where(~col("mime").eqNullSafe(REVISIT_MIME)), revisit_digests
    )
    return resolve_revisits(
        records, among=read_records(candidates.dropDuplicates(["digest"]))
    )


def resolve_revisits(
    records: DataFrame,
    columns: Sequence[str] = ("payload",),
    among: DataFrame | None = None,
) -> DataFrame:
    """Fill in each revisit's ``columns`` from its original record, in a persisted table of records.

    The original is looked up by payload ``digest`` in ``among``, which defaults to ``records``.
    If there is no match, the columns are null.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*columns)
    non_revisits = records.where(~is_revisit)
    digest_counts = materialize(revisits.groupBy("digest").count())
    candidates = non_revisits if among is None else among.where(~is_revisit)
    prefiltered = apply_bloom_filter(
        candidates.select("digest", *columns), digest_counts.select("digest")
    )
    originals = materialize(prefiltered.dropDuplicates(["digest"]))
    return non_revisits.unionByName(
        lookup_join(revisits, originals, ["digest"], "left", census=digest_counts)
    )


def _read_cdxj_entries(members: DataFrame, indexes: DataFrame) -> DataFrame:
    """Parse the lines of ``indexes``, converting member-relative offsets to package offsets."""
    lines = _repartition_reads(indexes, "package", "member").mapInArrow(
        _read_lines, "package STRING, line STRING"
    )
    parts = split("line", " ", 3)
    entries = (
        lines.where(col("line").rlike(r"^[^!\s]"))
        .select(
            "package",
            parts[1].alias("timestamp"),
            inline(array(from_json(parts[2], _CDXJ_SCHEMA))),
        )
        .withColumn("member", concat(lit("archive/"), "filename"))
    )
    offset = col("offset").cast("long")
    length = col("length").cast("long")
    is_valid = (col("method") == STORED) & (offset + length <= col("stored_size"))
    error_message = format_string(
        "%s indexes what no stored member %s holds", "package", "member"
    )
    start = when(is_valid, col("start") + offset).otherwise(raise_error(error_message))
    member_sizes = members.select("package", "member", "stored_size")
    joined = lookup_join(
        entries,
        members,
        ["package", "member"],
        "left",
        census=member_sizes,
        row_id="offset",
    )
    null_ordinal = lit(None).cast("long")
    ranges = joined.withColumns(
        {"start": start, "length": length, "ordinal": null_ordinal}
    )
    return ranges.select(*_INDEX_ENTRY_SCHEMA.names, "member")


def _repartition_reads(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small rows that trigger large reads, which Spark would otherwise coalesce."""
    return df.repartition(shuffle_partitions(df), *keys)


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for index in (row for batch in batches for row in batch.to_pylist()):
        partial_line = b""
        for chunk in _iter_member_chunks(index):
            *lines, partial_line = (partial_line + chunk).split(b"\n")
            package = pa.repeat(index["package"], len(lines))
            yield pa.record_batch(
                {"package": package, "line": pa.array(lines, pa.string())}
            )


def _iter_member_chunks(member: dict) -> Iterator[bytes]:
    """Yield a text member's decompressed content in chunks, followed by a newline."""
    with open_package(member["package"]) as file:
        stream = file.get_stream(member["start"], member["stored_size"])
        chunks = iter(lambda: stream.read(_STRETCH_BYTES), b"")
        if member["method"] == DEFLATED:
            chunks = inflate(chunks, -zlib.MAX_WBITS)
        yield from (
            inflate(chunks, GZIP_WBITS) if member["member"].endswith(".gz") else chunks
        )
    yield b"\n"


def _index_warc_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in _iter_member_entries(row)
    )
    while entry_batch := list(itertools.islice(entries, 4096)):
        yield pa.RecordBatch.from_pylist(entry_batch, _INDEX_ENTRY_SCHEMA)


def _iter_member_entries(member: dict) -> Iterator[dict]:
    package = member["package"]
    if member["method"] != STORED:
        raise DamagedPackageError(
            f"{package} does not store {member['member']} uncompressed"
        )
    with open_package(package) as file, _wrap_record_errors(package):
        stream = file.get_stream(member["start"], member["stored_size"])
        for record in iter_records(pa.BufferedInputStream(stream, _STRETCH_BYTES)):
            headers = record.headers
            yield {
                "url": headers.get("warc-target-uri"),
                "timestamp": re.sub(r"\D", "", headers.get("warc-date", ""))[:14]
                or None,
                "mime": REVISIT_MIME if headers.get("warc-type") == "revisit" else None,
                "digest": headers.get("warc-payload-digest"),
                "package": package,
                "start": member["start"] + record.start,
                "length": record.length,
                "ordinal": record.ordinal,
            }


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for headers, block, *_ in _fetch_records(
        row for batch in batches for row in batch.to_pylist()
    ):
        is_http = headers.get("content-type", "").startswith("application/http")
        columns = {
            column: headers.get(name) for column, name in _COLUMN_TO_HEADER.items()
        }
        rows.append(
            columns | {"payload": extract_http_payload(block) if is_http else block}
        )
        buffered_bytes += len(block)
        if buffered_bytes >= _STRETCH_BYTES or len(rows) == 256:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _fetch_records(entries: Iterable[dict]) -> Iterator[Record]:
    def get_group_key(entry: dict) -> tuple:
        shared_start = None if entry["ordinal"] is None else entry["start"]
        return entry["package"], entry["stretch"], shared_start

    for (package, _, shared_start), group in itertools.groupby(entries, get_group_key):
        with open_package(package) as file, _wrap_record_errors(package):
            if shared_start is None:
                yield from _fetch_ranges(file, group)
            else:
                yield from _fetch_from_shared_member(file, shared_start, group)


def _fetch_ranges(file: pa.NativeFile, entries: Iterable[dict]) -> Iterator[Record]:
    """Read records that each have their own byte range, coalescing nearby ranges into one read."""
    range_groups = []
    for start, end in (
        (entry["start"], entry["start"] + entry["length"]) for entry in entries
    ):
        if not range_groups or start > range_groups[-1][-1][1] + _GAP_BYTES:
            range_groups.append([])
        range_groups[-1].append((start, end))
    for ranges in range_groups:
        base = ranges[0][0]
        data = file.read_at(max(end for _, end in ranges) - base, base)
        for start, end in ranges:
            records = list(
                iter_records(
                    io.BytesIO(data[start - base : end - base]), with_blocks=True
                )
            )
            if len(records) != 1:
                raise ValueError(f"its index entry spans {len(records)} records")
            yield from records


def _fetch_from_shared_member(
    file: pa.NativeFile, start: int, entries: Iterable[dict]
) -> Iterator[Record]:
    """Decompress a shared gzip member once, stopping at the last requested record."""
    stream = pa.BufferedInputStream(
        file.get_stream(start, file.size() - start), _STRETCH_BYTES
    )
    records = iter_records(stream, with_blocks=True)
    record = None
    for entry in entries:
        while record is None or record.ordinal != entry["ordinal"]:
            if (record := next(records, None)) is None or record.start > 0:
                raise ValueError("its gzip member ends before it")
        yield record


@contextlib.contextmanager
def _wrap_record_errors(package: str) -> Iterator[None]:
    try:
        yield
    except (zlib.error, ValueError) as error:
        raise DamagedPackageError(f"{package} has a bad record: {error}") from error
