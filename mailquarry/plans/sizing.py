"""Size estimates for materialized tables, used for broadcast and partitioning decisions."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, octet_length, zeroifnull

# Below this many on-disk bytes per task, shuffle overhead outweighs the extra parallelism.
_MIN_BYTES_PER_TASK = 128 * 1024
# The broadcast threshold applies to file sizes, and decoded data is typically a few times larger.
_EXPANSION_FACTOR = 4
# In-memory row overhead per column and per array or map entry, excluding string data.
_COLUMN_BYTES, _ENTRY_BYTES = 12, 8
# To use idle cores, a full-size partition is split into at most this many smaller ones.
_MAX_PARTS = 32


def estimate_table_bytes(table: DataFrame) -> int:
    """Return the larger of the table's input file size and the optimizer's size estimate.

    Does not trigger a Spark job. Savings from filters and column pruning are ignored because
    those estimates are unreliable.
    """
    estimate = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return max(input_file_bytes(table), estimate)


def input_file_bytes(table: DataFrame) -> int:
    """Return the total input file size, which, unlike plan estimates, is not inflated by joins."""
    scans = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))


def decoded_bytes(table: DataFrame) -> int:
    """Estimate the table's in-memory size during a sort, using one pass over the data.

    File size is a poor proxy: repeated values compress very well, and rows may be exploded.
    """
    return table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0


def estimate_row_bytes(table: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size during a sort."""

    def estimate_column_bytes(name: str, dtype: str) -> Column:
        value = col(name)
        total = lit(_COLUMN_BYTES).cast("long")
        if dtype.startswith(("array", "map")):
            total += _ENTRY_BYTES * greatest(F.size(value), lit(0)).cast("long")
        if re.search("string|binary", dtype):
            total += zeroifnull(octet_length(value.cast("string")))
        return total

    return sum(estimate_column_bytes(*column) for column in table.dtypes)


def broadcast_threshold(table: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if it is off."""
    return _get_sql_conf(table).autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame, keys: Sequence[str] = ()) -> bool:
    """Return whether a materialized table fits ``broadcast_threshold``, accounting for decoding.

    Long repeated values compress very well, so file size alone is not enough. If the files fit,
    a single task also measures the string, array and map columns other than the unique ``keys``.
    """
    threshold = broadcast_threshold(table)
    if estimate_table_bytes(table) > threshold:
        return False
    size_exprs = [
        F.sum(octet_length(col(name).cast("string")))
        for name, dtype in table.dtypes
        if name not in keys and re.search("string|array|map", dtype)
    ]
    decoded_sizes = table.coalesce(1).agg(*size_exprs).first() if size_exprs else ()
    return sum(size or 0 for size in decoded_sizes) <= _EXPANSION_FACTOR * threshold


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a table too small for Spark to split, to parallelize expensive per-row work.

    A table large enough to give every core a file split is returned unchanged.
    """
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    table_bytes = estimate_table_bytes(table)
    num_partitions = min(parallelism, table_bytes // _MIN_BYTES_PER_TASK)
    num_splits = table_bytes // _get_sql_conf(table).filesOpenCostInBytes() + 1
    return (
        table.repartition(num_partitions) if num_partitions >= 2 * num_splits else table
    )


def estimate_num_partitions(
    table: DataFrame, total_size: int, max_task_size: int
) -> int:
    """Return a partition count that keeps tasks within ``max_task_size`` and uses idle cores."""
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return max(
        total_size // max_task_size + 1,
        min(parallelism, _MAX_PARTS * total_size // max_task_size),
    )


def shuffle_partitions(table: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_sql_conf(table: DataFrame):
    return table.sparkSession._jsparkSession.sessionState().conf()
