"""A bounded-size Bloom filter that removes non-matching rows before a join's shuffle.

The filter is only an optimization. An exact join always follows, so a saturated filter produces
more false positives without affecting the result.
"""

import functools
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from mailquarry.plans.joins import lookup_join
from mailquarry.plans.sizing import fits_broadcast

# A filter has between 2^16 and 2^22 64-bit words. The bit array is at most 32 MB, which takes
# about 160 MB as a broadcast table.
_MIN_WORDS, _MAX_WORDS = 1 << 16, 1 << 22
# The low bits of a hash select a word. The six-bit fields at these offsets select bits within it.
_BIT_FIELDS = (34, 40, 46, 52, 58)
# Maximum number of keys to push down to a Parquet scan, where they also enable page skipping.
_PUSHED_KEYS = 200


class BloomFilter(NamedTuple):
    """A Bloom filter of ``size`` words, with non-zero ``words`` stored as ``(_word, _bits)``."""

    words: DataFrame
    size: int

    def mark(self, df: DataFrame, key_hash: Column, name: str) -> DataFrame:
        """Add column ``name``: true if the filter might contain ``key_hash``, otherwise false."""
        mask = _bit_mask(key_hash)
        joined = df.join(
            broadcast(self.words),
            key_hash.bitwiseAND(self.size - 1) == col("_word"),
            "left",
        )
        might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return joined.withColumn(name, might_contain).drop("_word", "_bits")

    def for_tasks(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a vectorized membership test for NumPy arrays of unsigned hashes."""
        nonzero_words = self.words.toArrow()
        bits = np.zeros(self.size, np.uint64)
        bits[nonzero_words["_word"].to_numpy()] = (
            nonzero_words["_bits"].to_numpy().view(np.uint64)
        )

        def might_contain(hashes: np.ndarray) -> np.ndarray:
            words = bits[hashes & np.uint64(len(bits) - 1)]
            matches = np.ones(len(hashes), np.uint64)
            for offset in _BIT_FIELDS:
                matches &= words >> ((hashes >> np.uint64(offset)) & np.uint64(63))
            return matches.astype(bool)

        return might_contain


def build_bloom_filter(keys: DataFrame, key_hash: Column) -> BloomFilter:
    """Build a Bloom filter from the 64-bit ``key_hash`` of every row in a materialized table."""
    num_words = min(max(1 << (keys.count() // 4).bit_length(), _MIN_WORDS), _MAX_WORDS)
    word_index = key_hash.bitwiseAND(num_words - 1).alias("_word")
    return BloomFilter(
        keys.groupBy(word_index).agg(bit_or(_bit_mask(key_hash)).alias("_bits")),
        num_words,
    )


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the materialized ``keys`` on their columns, allowing false positives."""
    if fits_broadcast(keys, keys.columns):
        return df.join(broadcast(keys), keys.columns, "semi")
    key_hash = xxhash64(*keys.columns)
    return (
        build_bloom_filter(keys, key_hash)
        .mark(df, key_hash, "_passes")
        .filter("_passes")
        .drop("_passes")
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter by single-column keys, pushing down small sets or using ``apply_bloom_filter``."""
    (name,), key_rows = keys.columns, keys.take(_PUSHED_KEYS + 1)
    if len(key_rows) > _PUSHED_KEYS:
        return apply_bloom_filter(df, keys).select(*df.columns)
    return df.filter(col(name).isin([key for (key,) in key_rows]))


def sparse_left_join(
    df: DataFrame, lookup: DataFrame, key: str, census: DataFrame | None = None
) -> DataFrame:
    """Left-join a wide ``df`` to a materialized ``lookup`` that matches a minority of its rows.

    A small lookup is broadcast. Otherwise ``df`` is scanned twice, and only rows that pass a
    Bloom filter of the lookup's keys are shuffled. For ``census``, see ``lookup_join``.
    """
    if fits_broadcast(lookup, [key]):
        return df.join(broadcast(lookup), key, "left")
    flagged = build_bloom_filter(lookup, xxhash64(key)).mark(
        df, xxhash64(key), "_passes"
    )
    joined = lookup_join(
        flagged.filter("_passes"), lookup, [key], "left", census=census
    )
    return joined.unionByName(
        flagged.filter("NOT _passes"), allowMissingColumns=True
    ).drop("_passes")


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_FIELDS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return functools.reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
