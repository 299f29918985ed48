"""Structured Streaming jobs that monitor a directory for new files.

With a trigger ``interval`` such as "1 minute", a job runs until stopped. Without one, it processes
all available files and returns. In both cases it resumes from the state in ``output_location``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mailquarry.sources.mail import read_mail
from mailquarry.sources.tables import SCHEMAS
from mailquarry.streaming import deliveries, totals
from mailquarry.streaming.files import stream_json_lines, stream_parquet


def follow_mail(
    spark: SparkSession,
    arrivals_location: str,
    output_location: str,
    interval: str | None = None,
) -> DataFrame:
    """Ingest incoming mail into daily partitions, writing each delivery exactly once."""
    arrivals = _read_arrivals_stream(spark, arrivals_location)
    deliveries.start_ingest(arrivals, output_location, interval).awaitTermination()
    return deliveries.read_ingested(spark, output_location)


def follow_keywords(
    spark: SparkSession,
    arrivals_location: str,
    mail_location: str,
    terms: Sequence[str],
    output_location: str,
    interval: str | None = None,
) -> DataFrame:
    """Emit alerts for incoming mail that matches the terms, using the archive's term weights."""
    arrivals = _read_arrivals_stream(spark, arrivals_location)
    archive = read_mail(spark, mail_location)
    query = deliveries.start_keyword_alerts(
        arrivals, archive, terms, output_location, interval
    )
    query.awaitTermination()
    return deliveries.read_keyword_alerts(spark, output_location)


def follow_senders(
    spark: SparkSession,
    arrivals_location: str,
    output_location: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a running count of messages per sender."""
    arrivals = _read_arrivals_stream(spark, arrivals_location)
    totals.start_sender_counts(arrivals, output_location, interval).awaitTermination()
    return totals.SENDER_COUNTS.read(spark, output_location)


def follow_daily_volume(
    spark: SparkSession,
    arrivals_location: str,
    output_location: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily mail volume, counting late-arriving mail on the day it was sent."""
    arrivals = _read_arrivals_stream(spark, arrivals_location)
    totals.start_daily_volume(arrivals, output_location, interval).awaitTermination()
    return totals.DAILY_VOLUME.read(spark, output_location)


def follow_folders(
    spark: SparkSession,
    arrivals_location: str,
    mail_location: str,
    output_location: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a running folder count per user, seeded from the archive."""
    arrivals = _read_arrivals_stream(spark, arrivals_location)
    archive = read_mail(spark, mail_location)
    totals.start_folder_counts(
        arrivals, archive, output_location, interval
    ).awaitTermination()
    return totals.FOLDER_COUNTS.read(spark, output_location)


def follow_author(
    spark: SparkSession,
    lines_location: str,
    sender_prefix: str,
    signature: str,
    output_location: str,
    interval: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Incrementally train an author's trigram model on a stream of JSON mail lines.

    The format is "parquet" for tables of lines, or "json" for plain or gzipped JSON Lines files.
    """
    if file_format == "json":
        lines = stream_json_lines(spark, lines_location)
    elif file_format == "parquet":
        lines = stream_parquet(spark, lines_location, SCHEMAS["mail_json"])
    else:
        raise ValueError(f"Unknown file format {file_format!r}")
    query = totals.start_trigram_counts(
        lines, sender_prefix, signature, output_location, interval
    )
    query.awaitTermination()
    return totals.TRIGRAM_COUNTS.read(spark, output_location)


def _read_arrivals_stream(spark: SparkSession, location: str) -> DataFrame:
    return stream_parquet(spark, location, SCHEMAS["mail_arrivals"])
