"""Streaming queries for exactly-once mail ingestion and keyword alerts.

A delivery is a mail record with an ``arrival_id`` and an ``arrived_at`` time, and may arrive more
than once. Each query keeps its table and checkpoint under one ``location``, and resumes from there.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from mailquarry.operators import keywords, search, tfidf
from mailquarry.plans.joins import prefilter_lookup
from mailquarry.sources import store
from mailquarry.sources.files import child, exists
from mailquarry.sources.tables import SCHEMAS
from mailquarry.streaming.files import start
from mailquarry.streaming.sinks import append_deliveries

_ALERT_SCHEMA = "arrival_id BIGINT, uuid STRING, sender STRING, summary STRING"


def start_ingest(
    deliveries: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest deliveries, with all their columns, into a table partitioned by arrival date."""

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        append_deliveries(batch, child(location, "mail"))

    return start(_with_arrival_date(deliveries), location, write_batch, interval)


def read_ingested(spark: SparkSession, location: str) -> DataFrame:
    """Read the deliveries written by ``start_ingest``, with their ``arrived_on`` date."""
    return _read_daily_partitions(
        spark, child(location, "mail"), SCHEMAS["mail_arrivals"]
    )


def start_keyword_alerts(
    deliveries: DataFrame,
    archive: DataFrame,
    terms: Collection[str],
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write an alert for each delivery whose summary contains all the terms.

    The archive's term weights are persisted on the first run and reused across restarts.
    """
    weights_path = child(location, "weights")
    if store.current_version(archive.sparkSession, weights_path) is None:
        store.publish(tfidf.fit_weights(archive), weights_path)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        weights = store.load(batch.sparkSession, weights_path, tfidf.WEIGHTS_SCHEMA)
        batch_tokens = search.filter_by_body_terms(batch, terms).select(
            tfidf.explode_distinct_tokens()
        )
        columns = ("arrived_on", "uuid", "sender")
        hits = search.find_hits(
            batch,
            prefilter_lookup(weights, batch_tokens),
            terms,
            *columns,
            id_column="arrival_id",
        )
        append_deliveries(keywords.join_summary_terms(hits), child(location, "alerts"))

    return start(_with_arrival_date(deliveries), location, write_batch, interval)


def read_keyword_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Read the alerts written so far as ``(arrival_id, uuid, sender, summary, arrived_on)``."""
    return _read_daily_partitions(spark, child(location, "alerts"), _ALERT_SCHEMA)


def _with_arrival_date(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("arrived_on", col("arrived_at").cast("date"))


def _read_daily_partitions(
    spark: SparkSession, location: str, schema: str
) -> DataFrame:
    reader = spark.read.schema(f"{schema}, arrived_on DATE")
    return reader.parquet(location) if exists(spark, location) else reader.parquet()
