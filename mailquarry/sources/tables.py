"""Schemas and readers for the tables in an archive directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailquarry.sources import files, store

MAIL_SCHEMA = (
    "uuid STRING, sender STRING, date_utc_epoch BIGINT, mail_fields MAP<STRING, STRING>, "
    "attachment_count INT, body STRING"
)

SCHEMAS = {
    "mail_records": MAIL_SCHEMA,
    "mail_arrivals": f"arrival_id BIGINT, arrived_at TIMESTAMP_NTZ, {MAIL_SCHEMA}",
    "mail_json": "line_id BIGINT, json_text STRING",
    "mailbox_owners": "user_name STRING, address STRING, signature STRING, time_zone STRING",
    "search_requests": "request_id BIGINT, terms ARRAY<STRING>",
    "message_requests": "lookup_id BIGINT, uuid STRING",
    "term_probes": "probe_id BIGINT, probe STRING",
    "sentence_prompts": "prompt_id BIGINT, w1 STRING, w2 STRING",
    "candidate_sentences": "sentence_id BIGINT, sentence STRING",
    "weighted_items": "item_id BIGINT, list_id BIGINT, item STRING, weight BIGINT",
    "draw_requests": "draw_id BIGINT, list_id BIGINT, draw DOUBLE",
}


class MissingFieldsError(ValueError):
    """Raised when input files are missing required fields."""


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a table in an archive directory."""
    return files.child(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in ``SCHEMAS`` from an archive directory, whether plain or versioned."""
    return store.load(spark, table_location(data_dir, name), SCHEMAS[name])


def read_validated(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a versioned or plain Parquet table with ``schema``, raising if a column is missing."""
    path = store.resolve(spark, location)
    require_fields(spark.read.parquet(path), StructType.fromDDL(schema).names, location)
    return spark.read.schema(schema).parquet(path)


def require_fields(df: DataFrame, fields: list[str], location: str) -> None:
    """Raise ``MissingFieldsError`` if ``df`` is missing any of ``fields``."""
    missing = [field for field in fields if field not in df.columns]
    if missing:
        raise MissingFieldsError(
            f"The files at {location} lack the fields: {', '.join(missing)}"
        )
