"""Store a corpus as a single stream of token ids in binary files that support random access.

A file is a sequence of self-contained *segments*, each holding the token ids of whole documents. A
segment starts with little-endian 64-bit fields: a magic number, the document count, the number of
non-null keys, each document's key, and each document's end offset. The token ids follow, encoded
with ``direct_codes``.

A segment table ``(file, offset, n_documents, n_tokens, start)`` defines the order of the segments.
It can be filtered before any token data is read.
"""

import itertools
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    try_add,
    xxhash64,
)

from mailquarry.llm import direct_codes
from mailquarry.llm.batches import SLICE_BYTES, chunk_by_size, small_batches
from mailquarry.llm.rows import sanitize_text
from mailquarry.llm.token_ids import Encoding
from mailquarry.llm.words import to_list_array, sizes_to_offsets
from mailquarry.llm.zip_directory import locate
from mailquarry.plans.checkpoints import (
    materialize,
    materialize_with_cleanup,
    release_checkpoints,
)
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.ordering import running_sum
from mailquarry.plans.sizing import shuffle_partitions, estimate_table_bytes
from mailquarry.sources import files, store

Batches = Iterator[pa.RecordBatch]

SEGMENTS = "segments"

_MAGIC, _HEADER = b"TOKDAC01", "<8sQQ"
_SEGMENT_LOCATION_SCHEMA = (
    "file STRING, offset BIGINT, n_documents BIGINT, n_tokens BIGINT"
)
_TASK_BYTES, _MAX_TASKS = 64 << 20, 1 << 18
_TOKEN_BATCH_SIZE = 1 << 20


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or has no segment at the expected offset."""


class Segment:
    """Reader for one segment of an open file. ``tokens`` provides random access by position."""

    def __init__(self, file: pa.NativeFile, name: str, offset: int) -> None:
        self._file, self._name = file, name
        header = self._read(struct.calcsize(_HEADER), offset)
        magic, self._documents, self._keyed = struct.unpack(_HEADER, header)
        if magic != _MAGIC:
            raise CorruptTokenFileError(f"{name} has no segment at byte {offset}")
        self._table = offset + len(header)
        self.tokens = direct_codes.DirectAccessCode(
            self._read, self._table + 16 * self._documents
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document keys and token offsets. The last offset is the total token count."""
        table = np.frombuffer(self._read(16 * self._documents, self._table), "<i8")
        keys, end_offsets = table.reshape(2, -1)
        return pa.array(keys, mask=np.arange(len(keys)) >= self._keyed), np.append(
            0, end_offsets
        )

    def _read(self, size: int, offset: int) -> bytes:
        if len(data := self._file.read_at(size, offset)) < size:
            raise CorruptTokenFileError(f"{self._name} is cut off")
        return data


def write_token_files(
    docs: DataFrame,
    encoding: Encoding,
    location: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    segment_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenise documents, write their ids in integer key order, and return the segment table.

    Each row is one document, including duplicates. Null keys sort last, and rows with the same key
    are ordered by a hash of their text. A null or empty text produces only the end-of-text id. A
    segment is closed after the document that brings it to ``segment_tokens``, so documents are
    never split, however long. Empty input produces no token files.

    The texts are shuffled once, and each task tokenises and writes its own key range. Each task
    attempt writes to a unique file name, and only attempts that Spark accepts are recorded in the
    segment table.
    """
    spark = docs.sparkSession
    input_df = docs.select(
        col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    sort_keys = [asc_nulls_last("id"), xxhash64("text")]
    parallelism = spark.sparkContext.defaultParallelism
    n_partitions = parallelism * max(
        estimate_table_bytes(docs) // (parallelism * _TASK_BYTES), 1
    )
    sorted_df = (
        # Break remaining ties by source partition so that heavily duplicated rows are spread out.
        input_df.withColumn("origin", spark_partition_id())
        .repartitionByRange(min(n_partitions, _MAX_TASKS), *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    write_partition = partial(
        _write_file, files.qualify_path(spark, location), encoding, segment_tokens
    )

    def write_and_index_segments() -> DataFrame:
        written_df = sorted_df.mapInArrow(
            write_partition, _SEGMENT_LOCATION_SCHEMA
        ).withColumn("part", spark_partition_id())
        with small_batches(spark):
            written_df = materialize(written_df)
        offsets_df = running_sum(
            written_df, [], ["part", "offset"], col("n_tokens"), "end"
        )
        return offsets_df.withColumn("start", col("end") - col("n_tokens")).drop(
            "part", "end"
        )

    segments = materialize_with_cleanup(write_and_index_segments)
    store.publish(segments, files.child(location, SEGMENTS))
    release_checkpoints(segments)
    return find_segments(spark, location)


def find_segments(spark: SparkSession, location: str) -> DataFrame:
    """Load the segment table from the latest completed write to ``location``."""
    return store.load(
        spark,
        files.child(location, SEGMENTS),
        f"{_SEGMENT_LOCATION_SCHEMA}, start BIGINT",
    )


def read_documents(segments: DataFrame, *, as_bytes: bool = False) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for each document in the given segments.

    ``start`` is the document's offset in the token stream. ``ids`` ends with the end-of-text id. It
    is an array, or packed little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """
    ids_type = "BINARY" if as_bytes else "ARRAY<INT>"
    schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {ids_type}"
    partitioned_df = segments.repartition(shuffle_partitions(segments), "start")
    return partitioned_df.mapInArrow(partial(_read_document_batches, as_bytes), schema)


def read_spans(spans: DataFrame, segments: DataFrame) -> DataFrame:
    """Return ``(start, length, ids)`` for each distinct token span, such as a training sequence.

    Only the bytes of the requested ids are read, even across document, segment and file boundaries.
    Spans are clipped to the stream, and those that are then empty or have a null start or length
    are dropped. Spans are matched to segments by an equi-join on fixed-size buckets of the stream.
    """

    def explode_buckets(start_col: str, end_col: str):
        first_bucket, last_bucket = (
            expr(f"({pos}) div {_TOKEN_BATCH_SIZE}")
            for pos in (start_col, f"{end_col} - 1")
        )
        return explode(sequence(first_bucket, last_bucket)).alias("stretch")

    segment_ranges = segments.selectExpr(
        "file", "offset", "start AS base", "start + n_tokens AS limit"
    )
    stream_end = segment_ranges.agg(F.max("limit")).first()[0] or 0
    clipped_end = least(try_add("start", "length"), lit(stream_end))
    valid_spans = (
        spans.select(col("start").cast("long"), col("length").cast("long"))
        .filter("start IS NOT NULL AND length > 0")
        .distinct()
        .withColumns({"first": greatest("start", lit(0)), "end": clipped_end})
        .filter("first < end")
    )
    fragments = (
        lookup_join(
            materialize(valid_spans.select("*", explode_buckets("first", "end"))),
            materialize(segment_ranges.select("*", explode_buckets("base", "limit"))),
            ["stretch"],
            row_id="start",
        )
        .selectExpr(
            *("start", "length", "file", "offset", "base"),
            f"greatest(first, base, stretch * {_TOKEN_BATCH_SIZE}) AS low",
            f"least(end, limit, (stretch + 1) * {_TOKEN_BATCH_SIZE}) AS high",
        )
        .filter("low < high")
    )
    partitioned_df = fragments.repartitionByRange(
        shuffle_partitions(fragments), "low", "start", "length"
    )
    tokens_df = partitioned_df.sortWithinPartitions("low").mapInArrow(
        _read_span_fragments, "start BIGINT, length BIGINT, low BIGINT, ids ARRAY<INT>"
    )
    ordered_ids = sort_array(collect_list(F.struct("low", "ids")))["ids"]
    return tokens_df.groupBy("start", "length").agg(flatten(ordered_ids).alias("ids"))


def _write_file(
    folder: str, encoding: Encoding, segment_tokens: int, batches: Batches
) -> Batches:
    segments = _split_into_segments(_encode_batches(encoding, batches), segment_tokens)
    for first_segment in segments:
        uri = f"{folder}/{uuid.uuid4().hex}.tokens"
        segment_rows = []
        filesystem, path = locate(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path) as file:
            for documents in itertools.chain([first_segment], segments):
                segment_rows.append(
                    {"file": uri, "offset": file.tell(), **_write(file, documents)}
                )
        yield pa.RecordBatch.from_pylist(segment_rows)


def _encode_batches(encoding: Encoding, batches: Batches) -> Batches:
    """Tokenise the input in chunks and yield ``(id, ids)`` batches, preserving row order."""
    encode = None
    for batch in batches:
        encode = encode or encoding.encoder()
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), 4 * SLICE_BYTES
        ):
            docs = batch[chunk]
            yield pa.record_batch(
                {"id": docs["id"], "ids": to_list_array(*encode(docs["text"]))}
            )


def _split_into_segments(
    encoded_batches: Iterable[pa.RecordBatch], segment_tokens: int
) -> Batches:
    buffer, remaining_tokens = [], segment_tokens
    for docs in encoded_batches:
        while docs.num_rows:
            end_offsets = np.cumsum(docs["ids"].value_lengths())
            n_docs = min(
                int(end_offsets.searchsorted(remaining_tokens)) + 1, docs.num_rows
            )
            buffer.append(docs[:n_docs])
            docs = docs[n_docs:]
            remaining_tokens = remaining_tokens - end_offsets[n_docs - 1]
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_tokens = [], segment_tokens
    if buffer:
        yield pa.concat_batches(buffer)


def _write(file: pa.NativeFile, documents: pa.RecordBatch) -> dict:
    """Write one segment and return its document and token counts."""
    keys = documents["id"]
    ids = documents["ids"].flatten().to_numpy()
    file.write(struct.pack(_HEADER, _MAGIC, len(keys), len(keys) - keys.null_count))
    for values in (keys.fill_null(0), np.cumsum(documents["ids"].value_lengths())):
        file.write(np.asarray(values, "<i8").tobytes())
    file.writelines(direct_codes.encode(ids))
    return {"n_documents": len(keys), "n_tokens": len(ids)}


def _read_document_batches(as_bytes: bool, batches: Batches) -> Batches:
    for segment, rows in _open_segments(batches):
        for row in rows:
            keys, doc_offsets = segment.documents()
            for chunk in chunk_by_size(np.diff(doc_offsets), _TOKEN_BATCH_SIZE):
                chunk_offsets = doc_offsets[chunk.start : chunk.stop + 1]
                ids = segment.tokens.numbers(chunk_offsets[0], chunk_offsets[-1])
                relative_offsets = chunk_offsets - chunk_offsets[0]
                ids_array = (
                    _to_binary_array(ids, relative_offsets)
                    if as_bytes
                    else to_list_array(ids.view("i4"), relative_offsets)
                )
                columns = [
                    keys[chunk],
                    row["start"] + chunk_offsets[:-1],
                    np.diff(chunk_offsets),
                    ids_array,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _read_span_fragments(batches: Batches) -> Batches:
    for segment, rows in _open_segments(batches):
        fragments = pa.RecordBatch.from_pylist(rows)
        low, high = (
            fragments[bound].to_numpy() - fragments["base"].to_numpy()
            for bound in ("low", "high")
        )
        for chunk in chunk_by_size(high - low, _TOKEN_BATCH_SIZE):
            ids = np.concatenate(
                list(map(segment.tokens.numbers, low[chunk], high[chunk]))
            )
            ids_array = to_list_array(
                ids.view("i4"), sizes_to_offsets((high - low)[chunk])
            )
            yield fragments[chunk].select(["start", "length", "low"]).append_column(
                "ids", ids_array
            )


def _open_segments(batches: Batches) -> Iterator[tuple[Segment, list[dict]]]:
    """Group consecutive rows by segment and yield ``(segment, rows)`` pairs.

    Each segment's file stays open only until the iterator advances.
    """
    for batch in batches:
        groups = itertools.groupby(batch.to_pylist(), itemgetter("file", "offset"))
        for (uri, offset), rows in groups:
            filesystem, path = locate(uri)
            with filesystem.open_input_file(path) as file:
                yield Segment(file, uri, offset), list(rows)


def _to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = (4 * offsets).astype(np.int32), ids.astype("<u4", copy=False)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
