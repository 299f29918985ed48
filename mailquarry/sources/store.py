"""Versioned tables with atomic overwrites.

Every write goes to a new version directory (``v00000001``, ``v00000002``, ...) under the table's
location, and readers use the latest one with a success marker. As a result, a rerun replaces the
table, a job can read the table it is overwriting, an interrupted job leaves the previous version
current, and nothing at a caller's location is ever deleted.
"""

import contextlib
import secrets
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from mailquarry.sources import files

_VERSION_DIGITS = 8
_SUCCESS_MARKER = "_SUCCESS"


def publish(
    df: DataFrame,
    location: str,
    *,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``df`` as the latest version at ``location`` and return that version's path."""
    version_path = _next_version_path(df.sparkSession, location)
    write_folder(df, version_path, file_format=file_format, partition_by=partition_by)
    return version_path


def publish_tables(tables: Mapping[str, DataFrame], location: str) -> str:
    """Write tables as named subdirectories of one version, committed once all are written."""
    spark = next(iter(tables.values())).sparkSession
    with new_version(spark, location) as version_path:
        for name, df in tables.items():
            write_folder(df, files.child(version_path, name))
    return version_path


@contextlib.contextmanager
def new_version(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the path for a new version, and commit it if the block succeeds."""
    version_path = _next_version_path(spark, location)
    yield version_path
    if not is_complete(spark, version_path):
        files.create_marker_file(spark, files.child(version_path, _SUCCESS_MARKER))


def write_folder(
    df: DataFrame,
    path: str,
    *,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to a new directory with a success marker."""
    writer_with_success_marker(df).format(file_format).partitionBy(*partition_by).save(
        path
    )


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a success marker regardless of the cluster's default."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a success marker."""
    return files.exists(spark, files.child(path, _SUCCESS_MARKER))


def append(df: DataFrame, path: str, *, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet directory.

    Each write is staged under its own attempt id. With the default id, it would also commit files
    left staged by a crashed write.
    """
    (
        df.write.mode("append")
        .option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
        .partitionBy(*partition_by)
        .parquet(path)
    )


def load(
    spark: SparkSession, location: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the current version of a table, or plain Parquet files at ``location``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(resolve(spark, location))


def resolve(spark: SparkSession, location: str) -> str:
    """Return the current version's path, or ``location`` itself if it is unversioned."""
    if not _list_versions(spark, location):
        return location
    version_path = current_version(spark, location)
    if version_path is None:
        raise FileNotFoundError(f"No write to {location} has finished")
    return version_path


def current_version(spark: SparkSession, location: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none yet."""
    for path in reversed(_list_versions(spark, location)):
        if is_complete(spark, path):
            return path
    return None


def superseded_versions(spark: SparkSession, location: str) -> list[str]:
    """List the version paths that new readers no longer use, for a retention job to expire."""
    current = current_version(spark, location)
    return [
        path for path in _list_versions(spark, location) if current and path < current
    ]


def _next_version_path(spark: SparkSession, location: str) -> str:
    version_paths = _list_versions(spark, location)
    next_version = int(version_paths[-1][-_VERSION_DIGITS:]) + 1 if version_paths else 1
    return files.child(location, f"v{next_version:0{_VERSION_DIGITS}d}")


def _list_versions(spark: SparkSession, location: str) -> list[str]:
    pattern = "v" + "[0-9]" * _VERSION_DIGITS
    return [
        files.child(location, name) for name in files.names(spark, location, pattern)
    ]
