"""Deduplicate a table of wide rows without shuffling them.

Key-only scans find the rows with duplicate keys and record their positions in the Parquet files.
These duplicate markers are broadcast to the full scan and applied as positional deletes. A marker
applies to a single file, so when there are too many for one broadcast, the table is read in batches
of whole files and each batch receives only its own markers.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from mailquarry.plans.checkpoints import materialize, materialize_with_cleanup
from mailquarry.plans.joins import lookup_join

# Memory budget for one batch's markers. A batch may exceed it by up to one file's markers.
PORTION_BYTES = 64 << 20

# Markers for a page of consecutive rows are packed into one broadcast row. The byte sizes are
# approximate memory costs per page and per marker.
_PAGE_ROWS = 4096
_PAGE_BYTES = 128
_MARK_BYTES = 10
_PAGE = ["_file", "_page"]


def has_positions(table: DataFrame) -> bool:
    """Return whether each row maps deterministically to a single row of a Parquet file."""
    plan = table._jdf.queryExecution().analyzed()
    is_deterministic = plan.deterministic()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    is_scan = plan.nodeName() == "LogicalRelation" and not plan.isStreaming()
    return is_deterministic and is_scan and plan.relation().toString() == "parquet"


def deduplicate_by_position(table: DataFrame, key: str) -> list[DataFrame]:
    """Return batches that together contain one row per ``key``, with its row count in ``copies``.

    The table must satisfy ``has_positions``, keys must be non-null, and rows with the same key must
    be identical. Evaluate the batches sequentially to keep only one batch's markers in memory.
    """
    metadata = table.metadataColumn("_metadata")
    with_positions = table.select(
        "*",
        xxhash64(metadata["file_path"]).alias("_file"),
        call_function("div", metadata["row_index"], lit(_PAGE_ROWS)).alias("_page"),
        (metadata["row_index"] % _PAGE_ROWS).cast("short").alias("_slot"),
    )
    markers = materialize_with_cleanup(
        lambda: _mark_duplicates(with_positions.select(key, *_PAGE, "_slot"), key)
    )
    copies = coalesce(try_element_at("_marks", "_slot"), lit(1)).alias("copies")
    return [
        with_positions.filter(batch_filter)
        .join(broadcast(markers.filter(batch_filter)), _PAGE, "left")
        .select(*table.columns, copies)
        .filter("copies > 0")
        for batch_filter in _batch_file_filters(markers)
    ]


def _mark_duplicates(key_positions: DataFrame, key: str) -> DataFrame:
    """Build a map per page from row offset to copy count, where 0 marks a row for deletion."""
    # Any one duplicate can be kept. Picking it by hash avoids the sort needed to compare positions.
    position_hash = xxhash64(*_PAGE, "_slot")
    duplicate_keys = materialize(
        key_positions.groupBy(key)
        .agg(count("*").alias("_n"), F.min(position_hash).alias("_stays"))
        .filter("_n > 1")
    )
    marker = struct(
        "_slot", when(position_hash == col("_stays"), col("_n")).otherwise(0)
    )
    return (
        lookup_join(
            key_positions, duplicate_keys, [key], census=duplicate_keys.drop("_stays")
        )
        .groupBy(*_PAGE)
        .agg(map_from_entries(collect_list(marker)).alias("_marks"))
    )


def _batch_file_filters(markers: DataFrame) -> list[Column]:
    """Return one ``_file`` range predicate per batch.

    Every file matches exactly one predicate, and a scan prunes the files that do not match.
    """
    marker_bytes = F.sum(_PAGE_BYTES + _MARK_BYTES * size("_marks"))
    preceding_bytes = F.sum(marker_bytes).over(Window.orderBy("_file")) - marker_bytes
    file_batches = markers.groupBy("_file").agg(
        floor(preceding_bytes / PORTION_BYTES).alias("portion")
    )
    batch_starts = (
        file_batches.filter("portion > 0")
        .groupBy("portion")
        .agg(F.min("_file"))
        .collect()
    )
    boundaries = [-(2**63), *sorted(start for _, start in batch_starts), 2**63]
    return [
        col("_file").between(low, high - 1)
        for low, high in itertools.pairwise(boundaries)
    ]
