"""Streaming queries that maintain running totals in a table.

Late rows are always counted, so there are no watermarks. Queries that deduplicate keep only the
deduplication keys in the state store; the totals themselves are stored in the table. Each query
keeps its table and checkpoint under one ``location``, and resumes from there.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from mailquarry.functions.calendar import (
    DAY_MILLIS,
    millis_to_date,
    day_name,
    epoch_micros,
    floor_divide,
)
from mailquarry.functions.fields import sent_at
from mailquarry.operators import corpus, folders, trigrams
from mailquarry.operators.senders import sent_time_aggregates
from mailquarry.plans.evaluation import cached
from mailquarry.plans.joins import prefilter_lookup
from mailquarry.sources import store
from mailquarry.sources.files import child
from mailquarry.sources.json_lines import parse_json_mail
from mailquarry.streaming.files import start
from mailquarry.streaming.sinks import RunningTotals

SENDER_COUNTS = RunningTotals(
    "sender STRING, messages BIGINT, first_sent BIGINT, last_sent BIGINT",
    {"messages": F.sum, "first_sent": F.min, "last_sent": F.max},
)
DAILY_VOLUME = RunningTotals(
    "sent_on DATE, day_name STRING, deliveries BIGINT, late_deliveries BIGINT",
    {"deliveries": F.sum, "late_deliveries": F.sum},
)
FOLDER_COUNTS = RunningTotals(
    "user_name STRING, folder_count BIGINT, new_folders BIGINT",
    {"folder_count": F.sum, "new_folders": F.sum},
)
TRIGRAM_COUNTS = RunningTotals(trigrams.MODEL_SCHEMA, {"n": F.sum})


def start_sender_counts(
    deliveries: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``SENDER_COUNTS``: distinct messages and first and last sent time per sender."""
    # A new version of a message is not counted again, but may have a different sent time.
    stream = _aggregate_with_new_flag(
        deliveries, ["sender", "uuid"], *sent_time_aggregates()
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("sender").agg(
            count_if("is_new").alias("messages"),
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
        )

    return _start_running_totals(
        SENDER_COUNTS, stream, aggregate_batch, location, interval
    )


def start_daily_volume(
    deliveries: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_VOLUME``: total and late (by over a day) deliveries per UTC sent date."""
    dated = deliveries.withColumn("sent_on", millis_to_date(sent_at())).dropna(
        subset="sent_on"
    )
    # Compare in milliseconds, because extreme sent times overflow 64 bits in microseconds.
    is_late = (
        floor_divide(epoch_micros(col("arrived_at")) - 1, 1000) - DAY_MILLIS
        >= sent_at()
    )
    stream = _deduplicate_stream(
        dated.select("arrival_id", "sent_on", is_late.alias("late"))
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("sent_on", day_name("sent_on").alias("day_name")).agg(
            count("*").alias("deliveries"), count_if("late").alias("late_deliveries")
        )

    return _start_running_totals(
        DAILY_VOLUME, stream, aggregate_batch, location, interval
    )


def start_folder_counts(
    deliveries: DataFrame,
    archive: DataFrame,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``FOLDER_COUNTS``: distinct folders per user, and how many the archive lacks."""
    spark = archive.sparkSession
    archived_path = child(location, "archived_folders")
    schema = "user_name STRING, folder_name STRING"
    if store.current_version(spark, archived_path) is None:
        store.publish(folders.user_folders(archive), archived_path)
    initial_counts = folders.count_folders_per_user(
        store.load(spark, archived_path, schema)
    )
    FOLDER_COUNTS.initialize(location, initial_counts.withColumn("new_folders", lit(0)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as batch_folders:
            archived_folders = prefilter_lookup(
                store.load(batch.sparkSession, archived_path, schema), batch_folders
            )
            new_counts = folders.count_folders_per_user(
                batch_folders.join(archived_folders, folders.FOLDER_KEYS, "anti")
            )
            FOLDER_COUNTS.add(
                location,
                new_counts.withColumn("new_folders", new_counts.folder_count),
                batch_id,
            )

    return start(
        _deduplicate_stream(folders.select_mail_with_folder(deliveries)),
        location,
        write_batch,
        interval,
    )


def start_trigram_counts(
    lines: DataFrame,
    sender_prefix: str,
    signature: str,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``TRIGRAM_COUNTS``, an author's model, with a stateless query over JSON lines."""
    author_mail = corpus.filter_by_sender_prefix(parse_json_mail(lines), sender_prefix)
    sentences = corpus.extract_authored_sentences(author_mail, signature).select(
        "sentence"
    )
    return _start_running_totals(
        TRIGRAM_COUNTS, sentences, trigrams.count_trigrams, location, interval
    )


def _aggregate_with_new_flag(
    stream: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Emit each batch's distinct keys with running aggregates, flagging first-seen keys ``is_new``.

    Unlike ``dropDuplicates``, an aggregation combines a hot key's rows before the shuffle.
    """
    timestamped = stream.withColumn("batch_time", current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    return timestamped.groupBy(*keys).agg(is_new.alias("is_new"), *aggregates)


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    return (
        _aggregate_with_new_flag(stream, stream.columns).filter("is_new").drop("is_new")
    )


def _start_running_totals(
    table: RunningTotals,
    stream: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    location: str,
    interval: str | None,
) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(location, aggregate_batch(batch), batch_id)

    return start(stream, location, write_batch, interval)
