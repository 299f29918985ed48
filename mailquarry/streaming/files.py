"""Streaming file sources and a helper for starting ``foreachBatch`` queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from mailquarry.sources import files

# Cap the files per micro-batch so that a failure while processing a backlog loses little work.
FILES_PER_BATCH = 1000


def stream_parquet(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, or a single file."""
    return (
        _create_stream_reader(spark)
        .schema(schema)
        .parquet(_to_stream_path(spark, location))
    )


def stream_json_lines(spark: SparkSession, location: str) -> DataFrame:
    """Stream plain or gzipped JSON-lines files as ``json_text``."""
    return (
        _create_stream_reader(spark)
        .text(_to_stream_path(spark, location), lineSep="\n")
        .toDF("json_text")
    )


def start(
    stream: DataFrame,
    location: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed under ``location``.

    With a trigger ``interval`` such as "1 minute" it runs until stopped; otherwise it stops after
    processing all available data. A batch may be replayed to ``write_batch`` after a failure.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.option(
            "checkpointLocation", files.child(location, "progress")
        )
        .outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)


def _to_stream_path(spark: SparkSession, location: str) -> str:
    """Convert a file path to a glob, since the file source only accepts directories and globs."""
    if not files.is_file(spark, location):
        return location
    parent, separator, name = location.rpartition("/")
    return f"{parent}{separator}{{{name}}}"
