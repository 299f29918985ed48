"""Read mail in any supported format, and write it sorted by sent time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailquarry.functions.fields import sent_at
from mailquarry.sources import files, store
from mailquarry.sources.avro import read_avro_mail
from mailquarry.sources.json_lines import read_json_files, read_numbered_json_files
from mailquarry.sources.message_store import MessageStore
from mailquarry.sources.sorted_table import FILE_BYTES, SortedTable, write_sorted
from mailquarry.sources.tables import MAIL_SCHEMA, SCHEMAS, read_validated

_TIME_ORDER = ("date_utc_epoch", "uuid")


def read_mail(spark: SparkSession, location: str) -> DataFrame:
    """Read mail from Avro files, Parquet files, a versioned table or a message store."""
    if files.has_file_with_suffix(spark, location, ".avro"):
        return read_avro_mail(spark, location)
    message_store = MessageStore(spark, location, MAIL_SCHEMA)
    if message_store.exists():
        return message_store.latest().select(StructType.fromDDL(MAIL_SCHEMA).names)
    return read_validated(spark, location, MAIL_SCHEMA)


def publish_by_time(
    mail: DataFrame,
    location: str,
    file_bytes: int = FILE_BYTES,
    size: int | None = None,
) -> str:
    """Write mail range-partitioned by sent time, and return the new version's path.

    Messages with missing or implausible timestamps are kept, in the first and last files. ``size``
    is passed to ``write_sorted``.
    """
    with store.new_version(mail.sparkSession, location) as version_path:
        write_sorted(mail, version_path, _TIME_ORDER, file_bytes, size)
    return version_path


def read_mail_between(
    spark: SparkSession, location: str, start_millis: int | None, end_millis: int | None
) -> DataFrame:
    """Read mail sent in an inclusive time range, pruning files if the table is sorted by time."""
    if (table := _open_time_sorted_table(spark, location)).has_ranges():
        return table.between(start_millis, end_millis)
    return read_mail(spark, location).filter(
        sent_at().between(start_millis, end_millis)
    )


def read_mail_overlapping(
    spark: SparkSession, location: str, time_ranges: DataFrame
) -> DataFrame:
    """Read a superset of the mail sent in ``(first, last)`` ranges, pruning files if possible."""
    table = _open_time_sorted_table(spark, location)
    return (
        table.touching(time_ranges)
        if table.has_ranges()
        else read_mail(spark, location)
    )


def read_json_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read raw JSON mail as ``(line_id, json_text)`` from JSON-lines files or a Parquet table."""
    if _is_parquet_table(spark, location):
        return read_validated(spark, location, SCHEMAS["mail_json"])
    return read_numbered_json_files(spark, location)


def read_json_text(spark: SparkSession, location: str) -> DataFrame:
    """Like ``read_json_lines``, but omit ``line_id``, which avoids a sort for JSON-lines files."""
    if _is_parquet_table(spark, location):
        return read_validated(spark, location, "json_text STRING")
    return read_json_files(spark, location)


def _is_parquet_table(spark: SparkSession, location: str) -> bool:
    return files.has_file_with_suffix(spark, store.resolve(spark, location), ".parquet")


def _open_time_sorted_table(spark: SparkSession, location: str) -> SortedTable:
    return SortedTable(
        spark, store.resolve(spark, location), MAIL_SCHEMA, _TIME_ORDER[0]
    )
