"""Row numbers, ranks and running aggregates that never put a whole table or group in one task.

Rows are range-partitioned into blocks by sort key. Each block is processed independently, and only
one or two summary rows per block are needed to carry the result into the next block.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from mailquarry.plans.checkpoints import materialize

SortOrder = Sequence[Column | str]


def top_rows(
    df: DataFrame, order_by: SortOrder, n: int, output_col: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(output_col), "*"
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a skewed group shuffles ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def rank_by_count(df: DataFrame, count_col: str, output_col: str = "rank") -> DataFrame:
    """Add a rank by descending ``count_col``. As in SQL ``RANK``, ties share a rank and leave gaps.

    Only the distinct counts are ranked and broadcast. Counts that sum to N have fewer than
    sqrt(2 N) + 1 distinct values, which is under half a million for 10^11 messages.
    """
    higher_counts_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        df.groupBy(count_col)
        .agg(count("*").alias("_ties"))
        .select(
            count_col,
            (coalesce(F.sum("_ties").over(higher_counts_window), lit(0)) + 1).alias(
                output_col
            ),
        )
    )
    return df.join(broadcast(ranks), count_col).select(*df.columns, output_col)


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str = "pos"
) -> DataFrame:
    """Assign consecutive row numbers starting at 1, using a single shuffle."""
    # These ids are consecutive within a block, so one offset per block converts them to row numbers.
    ids = monotonically_increasing_id()
    blocks = materialize(_range_partition(df, order_by).withColumn("_id", ids))
    cumulative_count = F.sum(count("*")).over(Window.orderBy("_block"))
    offsets = blocks.groupBy("_block").agg(
        (cumulative_count - F.max("_id")).alias("_shift")
    )
    return blocks.join(broadcast(offsets), "_block").select(
        (col("_id") + col("_shift")).alias(output_col), *df.columns
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row."""
    return _running_aggregate(
        df, keys, order_by, F.sum(value), F.sum, operator.add, output_col
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative maximum of non-null ``value`` within each group, including the current row."""
    return _running_aggregate(
        df, keys, order_by, F.max(value), F.max, greatest, output_col
    )


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    row_agg: Column,
    block_agg: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    output_col: str,
) -> DataFrame:
    """Add a running aggregate within each group. The grouping ``keys`` must not be null."""
    blocks = materialize(_range_partition(df, [*keys, *order_by]))
    block_keys = [*keys, "_block"]
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a block's first group can start in an earlier block, so this has at most one row per block.
    carryover = (
        blocks.groupBy(*block_keys)
        .agg(block_agg(row_agg).over(preceding_blocks_window).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    local_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    combined = combine(col("_carried"), col("_local"))
    return (
        blocks.withColumn("_local", row_agg.over(local_window))
        .join(broadcast(carryover), block_keys, "left")
        .select(*df.columns, coalesce(combined, "_local", "_carried").alias(output_col))
    )


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition into sorted, numbered blocks. Bounds are sampled, so materialize before reuse.

    The source partition id breaks ties, which lets a long run of equal keys span several blocks.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, spark_partition_id().alias("_block"))
    )
