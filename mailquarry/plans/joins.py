"""Skew-resistant joins between a large DataFrame and a lookup table."""

import contextlib
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from mailquarry.plans.evaluation import cached
from mailquarry.plans.sizing import (
    broadcast_threshold,
    fits_broadcast,
    shuffle_partitions,
)

# A key is hot if it holds at least 1 / MAX_HOT_KEYS of the rows, which bounds the hot key count.
MAX_HOT_KEYS = 1000
# Enough salt values to bring a key that holds half of all rows below the hot key threshold.
MAX_SALTS = 512
# Estimated size of a short key or a number in a broadcast row.
_BYTES_PER_COLUMN = 16


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    census: DataFrame | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Join ``df`` to a stored or materialized ``lookup`` with an inner, left, semi or anti join.

    A lookup within the broadcast threshold is broadcast. A larger one uses a shuffle join with the
    hot keys of ``df`` salted. Detecting hot keys takes an extra pass over ``df`` unless the caller
    provides key counts as ``census``: the join key columns followed by a row count column.
    For ``row_id``, see ``salted_join``.
    """
    if fits_broadcast(lookup, keys):
        return df.join(broadcast(lookup), list(keys), how)
    hot_keys = find_hot_keys(df.select(*keys, lit(1)) if census is None else census)
    return salted_join(df, lookup, keys, hot_keys, how, row_id)


def hybrid_broadcast_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    frequency_col: str,
    *,
    partitioned_by: Sequence[int | str] = (),
) -> DataFrame:
    """Inner-join a skewed ``df`` to a stored ``lookup`` with short, unique keys.

    ``frequency_col`` is the lookup column holding each key's row count. If the whole lookup is too
    large to broadcast, only the most frequent keys that fit the threshold are broadcast. For keys
    distributed like words, this joins most rows without a shuffle and leaves no hot keys in the
    shuffled remainder.

    ``partitioned_by`` gives the ``repartition`` arguments that ``df`` was partitioned with, and the
    remainder is repartitioned to match. If they start with a partition count, the remainder is also
    joined in at least that many partitions.
    """
    keys = list(keys)
    if fits_broadcast(lookup, keys):
        return df.join(broadcast(lookup), keys)
    is_frequent = _is_frequent_key(lookup, frequency_col)
    frequent_lookup = broadcast(lookup.filter(is_frequent))
    rare_df = df.join(frequent_lookup, keys, "anti")
    num_partitions = next(iter(partitioned_by), None)
    # The higher the key cardinality, the larger the share of rows that the broadcast misses.
    if isinstance(num_partitions, int) and num_partitions > shuffle_partitions(df):
        rare_df = rare_df.repartition(num_partitions, *keys)
    rare_joined = rare_df.join(lookup.filter(~is_frequent).hint("merge"), keys)
    if partitioned_by:
        rare_joined = rare_joined.repartition(*partitioned_by)
    return df.join(frequent_lookup, keys).union(rare_joined)


def select_frequent_keys(
    lookup: DataFrame, keys: Sequence[str], frequency_col: str
) -> DataFrame:
    """Return the rows of a stored ``lookup`` that ``hybrid_broadcast_join`` would broadcast."""
    return (
        lookup
        if fits_broadcast(lookup, keys)
        else lookup.filter(_is_frequent_key(lookup, frequency_col))
    )


def prefilter_lookup(lookup: DataFrame, required_keys: DataFrame) -> DataFrame:
    """Filter a large stored ``lookup`` to ``required_keys`` if they are few enough to broadcast.

    A job that repeatedly joins a few rows to the lookup then only scans it each time instead of
    shuffling it. In all other cases the lookup is returned unchanged.
    """
    if fits_broadcast(lookup, required_keys.columns):
        return lookup
    distinct_keys = required_keys.distinct()
    if distinct_keys.count() > _max_broadcast_rows(distinct_keys):
        return lookup
    return lookup.join(broadcast(distinct_keys), distinct_keys.columns, "semi")


def prepare_repeated_join(
    df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner-joins a stored ``df`` to a DataFrame with unique keys.

    Intended for loops: the size check and hot key detection run only once, up front.
    """
    if fits_broadcast(df, keys):
        broadcast_df = broadcast(df)
        return lambda other: other.join(broadcast_df, list(keys))
    hot_keys = find_hot_keys(df.select(*keys, lit(1)))
    return lambda other: salted_join(df, other, keys, hot_keys)


@contextlib.contextmanager
def standing_join(
    lookup: DataFrame, keys: Sequence[str], is_hot: Column, row_id: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that left-joins to a large stored ``lookup``, shuffling only the left side.

    Intended for loops: the lookup is salted, partitioned and sorted once, and stays cached for the
    duration of the ``with`` block.
    """
    salted_keys = [*keys, "_salt"]
    partitioned = _replicate_across_salts(lookup, is_hot).repartition(
        shuffle_partitions(lookup), *salted_keys
    )
    with cached(partitioned.sortWithinPartitions(*salted_keys)) as cached_lookup:
        # The planner only uses a cache's partitioning and sort order once it has been populated.
        cached_lookup.count()
        hinted_lookup = cached_lookup.hint("merge")

        def join(df: DataFrame) -> DataFrame:
            return (
                _with_salt(df, is_hot, row_id)
                .join(hinted_lookup, salted_keys, "left")
                .drop("_salt")
            )

        yield join


def find_hot_keys(census: DataFrame) -> list[int]:
    """Return the hashes of up to ``MAX_HOT_KEYS`` hot keys, given key columns and a row count."""
    *keys, count_col = census.columns
    key_counts = (
        census.select(xxhash64(*keys).alias("key"), col(count_col).alias("n"))
        .rollup("key")
        .agg(F.sum("n").alias("load"))
        .filter("load > 1")
    )
    # The rollup also produces the grand total, which is the largest count.
    top_counts = key_counts.orderBy(desc("load")).limit(MAX_HOT_KEYS + 1)
    candidates = top_counts.agg(collect_list(struct("key", "load"))).first()[0]
    total = max((count for _, count in candidates), default=0)
    return [
        key
        for key, count in candidates
        if key is not None and count >= total / MAX_HOT_KEYS
    ]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot: Sequence[int],
    how: str = "inner",
    row_id: str | None = None,
) -> DataFrame:
    """Join with each hot key salted across many tasks and its lookup rows replicated to each.

    The salt is derived from the row's source partition id. This spreads even exact duplicates and,
    unlike a random salt, is stable across task retries. A ``row_id`` column also spreads rows from
    the same partition, which matters for tables with few files and for chained joins.
    """
    # Without the hint, Spark may broadcast exploded rows, whose size it underestimates.
    lookup = lookup.hint("merge")
    if not hot:
        return df.join(lookup, list(keys), how)
    is_hot = xxhash64(*keys).isin(list(hot))
    salted_df = _with_salt(df, is_hot, row_id)
    return salted_df.join(
        _replicate_across_salts(lookup, is_hot), [*keys, "_salt"], how
    ).drop("_salt")


def _with_salt(df: DataFrame, is_hot: Column, row_id: str | None) -> DataFrame:
    num_salts = min(MAX_SALTS, shuffle_partitions(df))
    raw_salt = spark_partition_id() + (F.hash(row_id) % num_salts if row_id else 0)
    return df.withColumn("_salt", when(is_hot, pmod(raw_salt, num_salts)).otherwise(0))


def _replicate_across_salts(lookup: DataFrame, is_hot: Column) -> DataFrame:
    max_salt = when(is_hot, min(MAX_SALTS, shuffle_partitions(lookup)) - 1).otherwise(0)
    return lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))


def _is_frequent_key(lookup: DataFrame, frequency_col: str) -> Column:
    """Return a predicate with the lowest frequency cutoff whose matching rows fit in a broadcast.

    Frequencies that sum to N have fewer than sqrt(2 N) + 1 distinct values, and only those are
    collected to the driver.
    """
    remaining_capacity = _max_broadcast_rows(lookup)
    for frequency, num_keys in sorted(
        lookup.groupBy(frequency_col).agg(F.count("*")).collect(), reverse=True
    ):
        remaining_capacity -= num_keys
        if remaining_capacity < 0:
            return col(frequency_col) > frequency
    return lit(True)


def _max_broadcast_rows(df: DataFrame) -> int:
    """Estimate how many rows can be broadcast, assuming columns hold short keys or numbers."""
    return max(
        MAX_HOT_KEYS, broadcast_threshold(df) // (_BYTES_PER_COLUMN * len(df.columns))
    )
