"""Partition the MinHash LSH buckets of the Jaccard join into tiles of bounded size.

A bucket's *members* are rows ``(fingerprint, room, band, bucket)``, where ``room`` is the fraction
of a block's capacity that the text uses. Members are hash-partitioned into blocks, and a *tile* is
a pair of blocks, or a block paired with itself. The number of tiles is quadratic in the bucket
size, so this module provides two exact ways to reduce it for oversized buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.graphs import connected_components
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.sieve import apply_bloom_filter

BUCKET_KEYS = ["band", "bucket"]

# When sizing blocks, a text counts as at least this many shingles and at most one whole block.
_SHINGLES_PER_TEXT = 512


def assign_lsh_buckets(
    texts: DataFrame, texts_per_block: int, band_size: int
) -> DataFrame:
    """Return one member row per text and band, with ``room`` as its fraction of a block."""
    block_fraction = (
        greatest(col("size") / _SHINGLES_PER_TEXT, lit(1)) / texts_per_block
    )
    bands = posexplode(_band_hashes(band_size)).alias(*BUCKET_KEYS)
    return texts.select(
        "fingerprint", least(block_fraction, lit(1)).alias("room"), bands
    )


def find_candidate_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets with more than one text, with their ``texts`` and ``blocks`` counts."""
    size_aggs = count("*").alias("texts"), ceil(F.sum("room")).cast("int").alias(
        "blocks"
    )
    return materialize(
        members.groupBy(*BUCKET_KEYS).agg(*size_aggs).filter("texts > 1")
    )


def join_bucket_members(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Inner-join members to the materialized ``buckets``, adding the bucket columns."""
    prefiltered = apply_bloom_filter(members, buckets.select(*BUCKET_KEYS))
    key_counts = buckets.select(*BUCKET_KEYS, "texts")
    return lookup_join(
        prefiltered, buckets.drop("texts"), BUCKET_KEYS, census=key_counts
    )


def assign_all_pair_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile of its block, so that each pair is compared once."""
    return _explode_tiles(members, _assign_block("blocks"), lit(0), col("blocks") - 1)


def assign_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Assign each member only to the tile that pairs its block with itself.

    This is enough to connect almost all of a dense cluster of near-duplicates.
    """
    return _explode_tiles(members, _assign_block("blocks"), col("block"), col("block"))


def assign_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles covering all pairs except those within a bucket's largest ``component``."""
    largest_component = F.max(struct("room", "component"))
    buckets = materialize(
        members.groupBy(*BUCKET_KEYS, "component")
        .agg(count("*").alias("texts"), F.sum("room").alias("room"))
        .groupBy(*BUCKET_KEYS)
        .agg(
            F.sum("texts").alias("texts"),
            largest_component["component"].alias("largest"),
            ceil(F.sum("room") - largest_component["room"])
            .cast("int")
            .alias("outer_blocks"),
        )
        .filter("outer_blocks > 0")
    )
    # Members outside the largest component fill the first blocks. The later blocks are paired only
    # with those, never with each other.
    in_largest = col("component") == col("largest")
    outer_blocks = col("outer_blocks")
    block = when(in_largest, outer_blocks + _assign_block("blocks")).otherwise(
        _assign_block("outer_blocks")
    )
    last_block = (
        when(in_largest, outer_blocks).otherwise(outer_blocks + col("blocks")) - 1
    )
    return _explode_tiles(
        join_bucket_members(members, buckets), block, lit(0), last_block
    )


def split_buckets_by_shingles(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Use prefix filtering to split buckets of texts that only share a common passage.

    ``shingles`` has columns ``(fingerprint, size, shingle)``. Each text's shingles are ranked by
    descending document frequency. Two linked texts share at least ``threshold`` of each one's
    shingles, so their last shared shingle ranks at least that far down in both. Texts connected by
    such rare shingles form a component, ``family``. No link crosses components, and texts that
    belong to none are dropped.
    """
    doc_freqs = materialize(
        shingles.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("fingerprint").alias("first"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("fingerprint").orderBy(
        desc("holders"), "shingle"
    )
    edges = (
        lookup_join(shingles, doc_freqs, ["shingle"], census=doc_freqs.drop("first"))
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= floor(threshold * col("size")))
        .selectExpr("fingerprint AS a", "first AS b")
    )
    with_component = members.join(
        connected_components(edges).toDF("fingerprint", "family"), "fingerprint"
    )
    sub_bucket = xxhash64("bucket", "family").alias("bucket")
    rebucketed = materialize(
        with_component.select("fingerprint", "room", "band", sub_bucket)
    )
    return join_bucket_members(rebucketed, find_candidate_buckets(rebucketed))


def _band_hashes(band_size: int) -> Column:
    """Return the MinHash signature as an array with one integer per band."""
    band_bits = 16 * band_size
    if band_bits == 64:
        return col("signature")

    def unpack_bands(word: Column) -> Column:
        shifted = (shiftright(word, shift) for shift in range(0, 64, band_bits))
        return array(*(part.bitwiseAND(2**band_bits - 1) for part in shifted))

    return flatten(transform("signature", unpack_bands))


def _assign_block(num_blocks_col: str) -> Column:
    """Hash a member to a block. The hash includes the band, so each band partitions differently."""
    return pmod(F.hash("fingerprint", "band"), num_blocks_col)


def _explode_tiles(
    members: DataFrame, block: Column, first_block: Column, last_block: Column
) -> DataFrame:
    return (
        members.withColumn("block", block)
        .withColumn("other", explode(sequence(first_block, last_block)))
        .select(
            "fingerprint",
            *BUCKET_KEYS,
            least("block", "other").alias("low_block"),
            greatest("block", "other").alias("high_block"),
            "block",
        )
    )
