"""Record-level operations: deduplication, lookup by id, field flattening and export merging."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    min_by,
    struct,
)

from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.positions import deduplicate_by_position, has_positions
from mailquarry.plans.sieve import apply_bloom_filter
from mailquarry.plans.sizing import broadcast_threshold, estimate_table_bytes


def deduplicate_messages(
    mail: DataFrame, *columns: str, id_column: str = "uuid"
) -> DataFrame:
    """Return one row per id with the given columns and its number of ``copies``.

    Rows that share an id must be identical. They are combined map-side before the shuffle.
    """
    return mail.groupBy(id_column).agg(
        count("*").alias("copies"), *(any_value(name).alias(name) for name in columns)
    )


def deduplicate_in_batches(mail: DataFrame, *columns: str) -> list[DataFrame]:
    """Deduplicate a whole archive like ``deduplicate_messages``, in batches to run sequentially.

    Parquet input is deduplicated by row position, so only ids are shuffled. Other input is grouped
    by id, as is input small enough to broadcast, where the shuffle spreads the work across cores.
    """
    if estimate_table_bytes(mail) > broadcast_threshold(mail) and has_positions(mail):
        return deduplicate_by_position(mail.select("uuid", *columns), "uuid")
    return [deduplicate_messages(mail, *columns)]


def fetch_messages(requests: DataFrame, mail: DataFrame, *columns: str) -> DataFrame:
    """Look up ``copies`` (0 if not found) and the given columns for each ``(lookup_id, uuid)``."""
    requested_ids = requests.select("uuid")
    candidates = deduplicate_messages(apply_bloom_filter(mail, requested_ids), *columns)
    matches = materialize(candidates.join(requested_ids.distinct(), "uuid", "semi"))
    return lookup_join(requests, matches, ["uuid"], "left", row_id="lookup_id").select(
        *requests.columns, coalesce("copies", lit(0)).alias("copies"), *columns
    )


def explode_field_entries(mail: DataFrame) -> DataFrame:
    """Explode each record's field map into one row per entry, with the length of its value."""
    entries = mail.select(
        "uuid", explode("mail_fields").alias("field_name", "field_value")
    )
    return entries.withColumn("value_length", length("field_value"))


def merge_exports(records: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Return one row per ``uuid`` with all mail columns and its ``source``, "records" or "json".

    ``json_lines`` holds parsed JSON lines with an id. Records take precedence over JSON lines, and
    among JSON lines the lowest ``line_id`` is kept.
    """
    combined = records.withColumn("source", lit("records")).unionByName(
        json_lines.withColumn("source", lit("json")), allowMissingColumns=True
    )
    payload = struct(*(name for name in records.columns if name != "uuid"), "source")
    preferred_row = min_by(payload, struct(col("source") == "json", "line_id"))
    return (
        combined.groupBy("uuid")
        .agg(preferred_row.alias("winner"))
        .select("uuid", "winner.*")
    )
