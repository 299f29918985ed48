"""Hadoop FileSystem helpers that work with any storage Spark can read."""

import contextlib

from pyspark.sql import SparkSession

_run_folders: set[str] = set()


def child(location: str, name: str) -> str:
    """Append ``name`` to a directory path."""
    return f"{location.rstrip('/')}/{name}"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, which resolves the same way on every node."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted names of the directory entries that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, child(directory, pattern))
    return sorted(status.getPath().getName() for status in fs.globStatus(path) or ())


def has_file_with_suffix(spark: SparkSession, location: str, suffix: str) -> bool:
    """Return whether the name of the location or any direct child ends with ``suffix``."""
    fs, path = _get_fs_and_path(spark, child(location, f"*{suffix}"))
    return location.rstrip("/").endswith(suffix) or bool(fs.globStatus(path))


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file, such as a vocabulary, into driver memory."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.isFile(path):
        raise FileNotFoundError(f"There is no file at {location}")
    with contextlib.closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def make_run_folder(spark: SparkSession, location: str) -> None:
    """Create a new directory that is deleted on exit. No-op if this run already created it."""
    if location in _run_folders:
        return
    fs, path = _get_fs_and_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _run_folders.add(location)


def remove_run_subfolder(spark: SparkSession, location: str) -> None:
    """Delete a subdirectory of this run's directory. Raise PermissionError for any other path."""
    parent, _, name = location.rpartition("/")
    if parent not in _run_folders or not name.isalnum():
        raise PermissionError(f"{location} was not made by this run")
    fs, path = _get_fs_and_path(spark, location)
    fs.delete(path, True)


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    fs.create(path, False).close()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
