"""List the members of ZIP files from their central directories, using a few range reads per file.

Tasks access the files through Arrow filesystems: local or mounted paths, HDFS, S3 and GCS.
"""

import re
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

STORED, DEFLATED = 0, 8

_MEMBER_SCHEMA = (
    "package STRING, member STRING, method BIGINT, start BIGINT, stored_size BIGINT"
)


class _ZipStruct(NamedTuple):
    """A fixed-size ZIP record, defined by its signature and the ``struct`` layout of its fields."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.layout)

    def unpack(self, data: bytes) -> tuple:
        if not data.startswith(self.signature):
            raise DamagedPackageError(f"a record {self.signature!r} is missing")
        return struct.unpack_from(self.layout, data, len(self.signature))


# The layouts skip fields that are not needed to locate a member.
_END_RECORD = _ZipStruct(b"PK\x05\x06", "<8xIIH")
_ZIP64_LOCATOR = _ZipStruct(b"PK\x06\x07", "<4xQ4x")
_ZIP64_END_RECORD = _ZipStruct(b"PK\x06\x06", "<36xQQ")
_DIRECTORY_ENTRY = _ZipStruct(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_HEADER = _ZipStruct(b"PK\x03\x04", "<22xHH")
_MAX_COMMENT = 0xFFFF
_ZIP64_FIELD = 1
_SEE_ZIP64 = 0xFFFFFFFF
_UTF8_NAME = 0x800


class DamagedPackageError(ValueError):
    """Raised when a package is truncated or does not match its central directory or index."""


def list_members(packages: DataFrame) -> DataFrame:
    """Return one row per ``member`` of each ``package`` in the input.

    ``method`` is the compression method. The data is the ``stored_size`` bytes at offset ``start``.
    """
    return packages.select("package").mapInArrow(_list_members, _MEMBER_SCHEMA)


def locate(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(
        re.sub("^s3a:", "s3:", re.sub("^file:/+", "/", location))
    )


def open_package(location: str) -> pa.NativeFile:
    """Open a package for random-access reads."""
    filesystem, path = locate(location)
    return filesystem.open_input_file(path)


def inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress chunks containing any number of concatenated streams, 1 MiB at a time."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, 1 << 20)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for package in batch["package"].to_pylist():
            with open_package(package) as file:
                try:
                    members = [
                        {"package": package, **member} for member in _iter_members(file)
                    ]
                except (struct.error, OverflowError, ValueError) as error:
                    raise DamagedPackageError(
                        f"{package} is no whole ZIP file: {error}"
                    ) from error
            if members:
                yield pa.RecordBatch.from_pylist(members)


def _iter_members(file: pa.NativeFile) -> Iterator[dict]:
    directory = pa.BufferReader(file.read_at(*_find_central_directory(file)))
    while header := directory.read(_DIRECTORY_ENTRY.size):
        flags, method, stored_size, size, *lengths, offset = _DIRECTORY_ENTRY.unpack(
            header
        )
        name, extra, _ = map(directory.read, lengths)
        _, stored_size, offset = _apply_zip64_extra([size, stored_size, offset], extra)
        local_header_size = _LOCAL_HEADER.size
        name_and_extra_size = sum(
            _LOCAL_HEADER.unpack(file.read_at(local_header_size, offset))
        )
        yield {
            "member": name.decode("utf-8" if flags & _UTF8_NAME else "cp437"),
            "method": method,
            "start": offset + local_header_size + name_and_extra_size,
            "stored_size": stored_size,
        }


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset.

    The trailing archive comment may itself contain the end record's signature.
    """
    end_size = _END_RECORD.size
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + end_size + _MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    for match in re.finditer(_END_RECORD[0], tail[: 4 - end_size]):
        size, offset, comment_size = _END_RECORD.unpack(tail[match.start() :])
        if match.start() + end_size + comment_size == len(tail):
            locator = tail[: match.start()][-locator_size:]
            if not locator.startswith(_ZIP64_LOCATOR[0]):
                return size, offset
            (zip64_end_offset,) = _ZIP64_LOCATOR.unpack(locator)
            return _ZIP64_END_RECORD.unpack(
                file.read_at(_ZIP64_END_RECORD.size, zip64_end_offset)
            )
    raise DamagedPackageError("it has no end record")


def _apply_zip64_extra(fields: list[int], extra: bytes) -> list[int]:
    """Replace fields that overflowed 32 bits with their values from the ZIP64 extra field."""
    while _SEE_ZIP64 in fields:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{fields.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if field == _SEE_ZIP64 else field for field in fields
            ]
        extra = extra[4 + length :]
    return fields
