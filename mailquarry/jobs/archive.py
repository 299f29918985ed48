"""Jobs that load, update, export and report on the mail archive."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, map_filter, struct, to_json, when

from mailquarry.functions.fields import folder_name
from mailquarry.operators import folders, headers, timeline, versions
from mailquarry.operators.records import merge_exports
from mailquarry.plans.checkpoints import materialize, release_checkpoints
from mailquarry.plans.sizing import decoded_bytes, repartition_if_small
from mailquarry.sources import files, store
from mailquarry.sources.avro import read_avro_mail
from mailquarry.sources.json_lines import (
    parse_json_envelopes,
    parse_json_headers,
    parse_json_records,
    read_json_files,
)
from mailquarry.sources.mail import (
    publish_by_time,
    read_json_lines,
    read_json_text,
    read_mail,
    read_mail_between,
)
from mailquarry.sources.message_store import MessageStore
from mailquarry.sources.sorted_table import FILE_BYTES
from mailquarry.sources.tables import MAIL_SCHEMA, SCHEMAS, read_validated
from mailquarry.sources.text_export import write_mail_text

log = logging.getLogger(__name__)

_JSON_LOAD_SCHEMA = "sender STRING, body STRING, headers MAP<STRING, STRING>, bad_line STRING, kind STRING"
_REPORT_SCHEMA = (
    "min_folders BIGINT, max_folders BIGINT, total_folders BIGINT, total_users BIGINT, "
    "avg_folders DOUBLE"
)


class LoadCounts(NamedTuple):
    """Counts of loaded records and quarantined lines."""

    records: int
    quarantined: int


def load_avro(
    spark: SparkSession,
    input_folder: str,
    output_location: str,
    file_bytes: int = FILE_BYTES,
) -> int:
    """Overwrite the mail table from a directory of Avro files and return the record count.

    The table is sorted by send time so that time-range queries can skip files.
    """
    publish_by_time(read_avro_mail(spark, input_folder), output_location, file_bytes)
    record_count = store.load(spark, output_location, MAIL_SCHEMA).count()
    log.info("Stored %d mail records at %s", record_count, output_location)
    return record_count


def load_json(
    spark: SparkSession, input_folder: str, output_location: str
) -> LoadCounts:
    """Load plain or gzipped JSON Lines mail with all headers, quarantining malformed lines.

    The ``kind=records`` and ``kind=quarantine`` partitions are written in a single pass and
    atomically replace those of the previous load.
    """
    lines = parse_json_headers(read_json_files(spark, input_folder)).select(
        "sender",
        "body",
        "headers",
        when(~col("ok"), col("json_text")).alias("bad_line"),
        when(col("ok"), "records").otherwise("quarantine").alias("kind"),
    )
    store.publish(lines, output_location, partition_by=["kind"])
    output_df = _read_json_load_output(spark, output_location)
    counts = LoadCounts(
        *output_df.selectExpr(
            "count_if(kind = 'records')", "count_if(kind = 'quarantine')"
        ).first()
    )
    log.info(
        "Stored %d mail records and %d unreadable lines at %s", *counts, output_location
    )
    return counts


def read_json_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``(sender, body)`` records written by ``load_json``."""
    return read_json_messages(spark, location).drop("headers")


def read_json_messages(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``load_json`` records with their ``headers`` map, accessed as in ``headers.To``."""
    return (
        _read_json_load_output(spark, location)
        .filter("kind = 'records'")
        .drop("bad_line", "kind")
    )


def count_headers(
    spark: SparkSession, location: str, names: Sequence[str] = ()
) -> DataFrame:
    """Count loaded JSON messages by header value, optionally for the named headers only."""
    mail = read_json_messages(spark, location)
    if names:
        mail = mail.withColumn(
            "headers", map_filter("headers", lambda key, _: key.isin(*names))
        )
    return headers.header_counts(mail)


def find_correspondents(spark: SparkSession, json_location: str) -> DataFrame:
    """Find sender-recipient pairs in JSON mail, with message counts, time spans and reciprocity."""
    lines = repartition_if_small(read_json_text(spark, json_location))
    return headers.correspondent_pairs(parse_json_envelopes(lines))


def read_json_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``bad_line`` rows quarantined by ``load_json``."""
    return (
        _read_json_load_output(spark, location)
        .filter("kind = 'quarantine'")
        .select("bad_line")
    )


def store_by_time(
    spark: SparkSession,
    mail_location: str,
    output_location: str,
    file_bytes: int = FILE_BYTES,
) -> str:
    """Write mail sorted by send time so that time-range queries can skip files."""
    return publish_by_time(read_mail(spark, mail_location), output_location, file_bytes)


def mail_of_days(
    spark: SparkSession,
    mail_location: str,
    first_day: str,
    days: int = 1,
    zone: str = "UTC",
) -> DataFrame:
    """List the mail sent in a range of days, starting at an ISO date such as 2019-03-05."""
    start = datetime.combine(date.fromisoformat(first_day), time(), ZoneInfo(zone))
    start_ms, end_ms = (
        1000 * int(dt.timestamp()) for dt in (start, start + timedelta(days))
    )
    return read_mail_between(spark, mail_location, start_ms, end_ms - 1)


def export_text(spark: SparkSession, mail_location: str, output_location: str) -> str:
    """Export mail as text with one line per record and return the output directory."""
    return write_mail_text(read_mail(spark, mail_location), output_location)


def unify_mail(
    spark: SparkSession,
    mail_location: str,
    json_location: str,
    output_location: str,
    file_bytes: int = FILE_BYTES,
) -> str:
    """Merge mail records and JSON mail into one deduplicated table with one row per message.

    Non-blank JSON lines without a valid Message-ID are written to the ``quarantine`` table under
    the output location.
    """
    parsed = parse_json_records(
        repartition_if_small(read_json_lines(spark, json_location))
    )
    lines = materialize(
        parsed.withColumn("json_text", expr("if(uuid IS NULL, json_text, NULL)"))
    )
    invalid_df = lines.filter("uuid IS NULL").select("line_id", "json_text")
    store.publish(invalid_df, files.child(output_location, "quarantine"))
    exports = read_mail(spark, mail_location), lines.filter("uuid IS NOT NULL")
    # The total input size is an upper bound on the merged size and needs no shuffle to measure.
    input_bytes = sum(map(decoded_bytes, exports))
    output_dir = publish_by_time(
        merge_exports(*exports), output_location, file_bytes, input_bytes
    )
    release_checkpoints(lines)
    return output_dir


def open_archive(spark: SparkSession, archive_location: str) -> MessageStore:
    """Open an archive created by ``store_archive``."""
    return MessageStore(spark, archive_location, MAIL_SCHEMA)


def store_archive(
    spark: SparkSession, mail_location: str, archive_location: str
) -> str:
    """Create an archive table with one row per message that supports incremental merges."""
    return open_archive(spark, archive_location).create(read_mail(spark, mail_location))


def merge_arrivals(
    spark: SparkSession, arrivals_location: str, archive_location: str
) -> str:
    """Merge deliveries into an archive. Idempotent and independent of batching and order.

    Only the deliveries are written, and every version of a message is retained.
    """
    deliveries = read_validated(spark, arrivals_location, SCHEMAS["mail_arrivals"])
    return open_archive(spark, archive_location).add(deliveries)


def fetch_history(
    spark: SparkSession, archive_location: str, requests_location: str
) -> DataFrame:
    """Look up all archived versions of each message ID in a request table."""
    requests = read_validated(spark, requests_location, SCHEMAS["message_requests"])
    return _history(open_archive(spark, archive_location), requests)


def fetch_ids(
    spark: SparkSession, archive_location: str, uuids: Sequence[str]
) -> DataFrame:
    """Fetch all archived versions of a few messages by ID, reading only their buckets."""
    id_array = lit(list(uuids)).cast("ARRAY<STRING>")
    requests = spark.tvf.posexplode(id_array).selectExpr(
        "bigint(pos) AS lookup_id", "col AS uuid"
    )
    return _history(open_archive(spark, archive_location), requests)


def drill_down(
    spark: SparkSession,
    mail_location: str,
    report_location: str,
    weekday: str = "Monday",
    user: str | None = None,
    folder_count: int | None = None,
) -> DataFrame:
    """Profile the folders of one user, users with a given folder count, or all users.

    Also writes two tables for those users under the report location: ``hours`` (mail volume by
    hour of the week) and ``series`` (the time series for the given weekday).
    """
    mail = materialize(
        folders.filter_mail_by_users(
            read_mail(spark, mail_location), user, folder_count
        )
    )
    store.publish(
        timeline.weekday_series(mail, weekday), files.child(report_location, "series")
    )
    store.publish(timeline.busiest_hours(mail), files.child(report_location, "hours"))
    return folders.folder_profiles(mail, weekday)


def superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List the superseded directories of a table or archive that a retention job may expire."""
    archive = open_archive(spark, location)
    if archive.exists():
        return archive.superseded()
    return store.superseded_versions(spark, location)


def report_folder_totals(
    spark: SparkSession, mail_location: str, report_location: str
) -> str:
    """Write the five folder summary statistics to a text file as a single JSON line."""
    counts = folders.count_folders_per_user(
        folders.user_folders(read_mail(spark, mail_location))
    )
    json_line = to_json(struct("*"), {"ignoreNullFields": "false"})
    report = folders.summarize_folder_counts(counts).select(json_line)
    return store.publish(report, report_location, file_format="text")


def read_folder_totals(spark: SparkSession, report_location: str) -> DataFrame:
    """Read a ``report_folder_totals`` report as a single-row DataFrame."""
    return spark.read.schema(_REPORT_SCHEMA).json(store.resolve(spark, report_location))


def _history(archive: MessageStore, requests: DataFrame) -> DataFrame:
    columns = ("arrival_id", "sender", "date_utc_epoch", folder_name(), "body")
    return versions.lookup_version_history(
        requests, archive.versions_of(requests), *columns
    )


def _read_json_load_output(spark: SparkSession, location: str) -> DataFrame:
    return store.load(spark, location, _JSON_LOAD_SCHEMA)
