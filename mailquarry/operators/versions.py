"""Upserts of later deliveries into archived mail, keeping the latest version of each message.

A versioned table has one row per ``uuid``. Its metadata columns record which delivery the row came
from (``arrived_at``, ``arrival_id``; null for an archived record) and whether the message was
``in_archive``. This makes merges idempotent and order-independent.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, max_by, struct, when

from mailquarry.operators.records import deduplicate_in_batches
from mailquarry.plans.checkpoints import union_sequentially, materialize
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.ordering import running_sum


class MergeResult(NamedTuple):
    """A merged table split into unchanged stored rows (``kept``) and upserted rows (``winners``)."""

    kept: DataFrame
    winners: DataFrame


def from_archive(mail: DataFrame) -> DataFrame:
    """Build a versioned table from archived records, treating rows that share an id as duplicates."""
    content_cols = (name for name in mail.columns if name != "uuid")
    return as_archived_versions(
        union_sequentially(deduplicate_in_batches(mail, *content_cols)).select(
            *mail.columns
        )
    )


def as_archived_versions(messages: DataFrame) -> DataFrame:
    """Add version metadata that marks deduplicated messages as archived, with no delivery."""
    return messages.select(
        "*",
        lit(None).cast("long").alias("arrival_id"),
        lit(None).cast("timestamp_ntz").alias("arrived_at"),
        lit(True).alias("in_archive"),
    )


def merge_deliveries(
    stored: DataFrame, deliveries: DataFrame, num_buckets: int
) -> MergeResult:
    """Upsert deliveries into a versioned table, replacing whole rows with their latest version.

    Ties go to the higher ``arrival_id``. ``stored`` must be bucketed by ``uuid`` into
    ``num_buckets`` buckets. Only its ids and version metadata decide which rows are replaced, so
    its other columns are never shuffled, regardless of delivery volume.
    """
    stored_versions = stored.select(
        "uuid", "in_archive", _version_order().alias("held")
    )
    candidates = (
        get_latest_versions(deliveries)
        .drop("in_archive")
        .join(stored_versions, "uuid", "left")
    )
    upserts = candidates.filter(isnull("held") | (_version_order() > col("held")))

    delivered_versions = deliveries.groupBy("uuid").agg(
        F.max(_version_order()).alias("delivered")
    )
    superseded = delivered_versions.join(stored_versions, "uuid").filter(
        "delivered > held"
    )
    return MergeResult(
        _bucketed_join(stored, superseded, num_buckets, "anti"),
        upserts.fillna({"in_archive": False}).select(*stored.columns),
    )


def find_redelivered_rows(
    stored: DataFrame, deliveries: DataFrame, num_buckets: int
) -> DataFrame:
    """Return the rows of a bucketed table that have a delivery, without shuffling those rows."""
    ids = stored.select("uuid").join(
        deliveries.select("uuid").distinct(), "uuid", "semi"
    )
    return _bucketed_join(stored, ids, num_buckets, "semi")


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each message and whether any version was ``in_archive``."""
    content_cols = [
        name for name in versions.columns if name not in ("uuid", "in_archive")
    ]
    return (
        versions.groupBy("uuid")
        .agg(
            max_by(struct(*content_cols), _version_order()).alias("winner"),
            bool_or("in_archive").alias("in_archive"),
        )
        .select("uuid", "winner.*", "in_archive")
    )


def lookup_version_history(
    requests: DataFrame, versions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join each request ``(lookup_id, uuid)`` to the given columns of all its ``versions``.

    ``version`` is numbered from 1, starting with the archived record, and ``is_latest`` marks the
    last one. An unmatched request yields one row with version 0.
    """
    order_by = ["arrived_at", "arrival_id"]
    projected = materialize(
        versions.select("uuid", *order_by, struct(*columns).alias("content"))
    )
    counts = materialize(projected.groupBy("uuid").count())
    numbered = running_sum(projected, ["uuid"], order_by, lit(1), "version")
    history = materialize(
        lookup_join(numbered, counts, ["uuid"], census=counts).drop(*order_by)
    )
    return lookup_join(
        requests, history, ["uuid"], "left", row_id="lookup_id"
    ).selectExpr(
        *requests.columns,
        "coalesce(version, 0) AS version",
        "coalesce(version = count, false) AS is_latest",
        "content.*",
    )


def outcome() -> Column:
    """Return the merge outcome of a row in a versioned table: "kept", "updated" or "inserted"."""
    return (
        when(col("arrival_id").isNull(), "kept")
        .when(col("in_archive"), "updated")
        .otherwise("inserted")
        .alias("outcome")
    )


def _version_order() -> Column:
    """Return the sort key for versions. Archived records have null fields and sort first."""
    return struct("arrived_at", "arrival_id")


def _bucketed_join(
    stored: DataFrame, ids: DataFrame, num_buckets: int, how: str
) -> DataFrame:
    """Join a bucketed table to a subset of its own ids, repartitioned to match its buckets.

    Because the ids are a subset, no task receives more ids than its bucket has rows.
    """
    copartitioned_ids = (
        ids.select("uuid").repartition(num_buckets, "uuid").hint("shuffle_hash")
    )
    return stored.join(copartitioned_ids, "uuid", how).select(*stored.columns)
