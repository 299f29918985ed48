"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one *text*, keyed by a 128-bit
   fingerprint.
2. Texts that match on a band of their MinHash signatures share an LSH bucket, which ``buckets``
   splits into *tiles* of bounded size.
3. Within a tile, signatures are compared incrementally. A pair is pruned once the posterior
   probability that it reaches the threshold falls below the tolerance.
4. Shingles are fetched only for the remaining candidates, whose pairs are verified exactly.

Pairs exist only inside a tile's task. A tile emits one row per text, with its link count and one
text that it is connected to. Large clusters of near-duplicates are handled by ``crowds``.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, expr, first

from mailquarry.llm import buckets, crowds
from mailquarry.llm.batches import (
    find_group_offsets,
    small_batches,
    slice_text_batches,
    align_batches_to_groups,
)
from mailquarry.llm.minhash import (
    BANDS,
    TILE_KEYS,
    choose_band_size,
    find_component_roots,
    compute_jaccard,
    filter_candidate_pairs,
    compute_min_matches,
    shingle_sets,
    compute_signatures,
)
from mailquarry.llm.rows import doc_identity, pack_row, unpack_row, sanitize_text
from mailquarry.llm.words import to_list_array, sizes_to_offsets, segment_ids
from mailquarry.plans.checkpoints import (
    materialize,
    materialize_with_cleanup,
    release_checkpoints,
)
from mailquarry.plans.graphs import connected_components
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.sieve import apply_bloom_filter, sparse_left_join
from mailquarry.plans.sizing import shuffle_partitions

Batches = Iterator[pa.RecordBatch]

_SHINGLE_ROW_SCHEMA = "fingerprint BINARY, size BIGINT, shingle BIGINT"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for when two documents are linked and how the pair search is partitioned.

    Shingles are sequences of ``shingle_words`` lower-cased, whitespace-delimited words, compared by
    64-bit hash. A shorter text forms a single shingle, so null, empty and blank texts are
    duplicates of each other. There are no false positives. With the defaults, the false negative
    rate is about 1 in 100,000 for a pair exactly at the threshold, and under 1 in 10 million at
    0.85. Lower thresholds use narrower bands to keep the rate at the threshold within 1 in 4,000.
    No band size achieves that below 0.07.

    The last two settings do not affect the result. ``block_texts`` is the block size, which bounds
    task memory. Buckets of more than ``crowd_blocks`` blocks are treated as oversized, and are
    worth the extra passes that reduce their comparisons.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    block_texts: int = 1024
    crowd_blocks: int = 8

    def __post_init__(self) -> None:
        choose_band_size(self.threshold)


def assign_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(key, class_id, n_links)`` for every row.

    ``n_links`` counts the other rows whose similarity to this one reaches the threshold, including
    exact duplicates and repeated rows. ``class_id`` is the smallest key in the row's connected
    component, or null if all of its keys are null. Empty input returns no rows.
    """
    classes = _cluster_documents(
        _with_doc_identity(docs, key, text), similarity, every_link=True
    )
    return classes.select(
        col("doc.id").alias(key), col("first.id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each duplicate class. Null keys sort last.

    The classes match those of ``assign_duplicate_classes``. Link counts are not needed here, so
    texts in an oversized bucket that are already known to be connected are not compared.
    """
    classes = _cluster_documents(
        _with_doc_identity(docs, key, text), similarity, every_link=False
    )
    duplicates = classes.filter("n_links > 0")
    keep_flags = materialize(
        duplicates.groupBy("doc", expr("doc = first AS stays")).count()
    )
    rows = docs.select(pack_row(docs), doc_identity(key, text))
    flagged = sparse_left_join(
        rows, keep_flags, "doc", keep_flags.select("doc", "count")
    )
    deduplicated = flagged.filter("stays IS NULL OR stays AND count = 1")
    is_repeated = expr("stays AND count > 1")
    if not keep_flags.filter(is_repeated).isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(is_repeated).dropDuplicates(["doc"])
        )
    return unpack_row(deduplicated)


def _with_doc_identity(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(doc_identity(key, text), sanitize_text(text).alias("text"))


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Return each row's ``doc``, the ``first`` doc of its class and the ``n_links`` found."""
    doc_type = docs.schema["doc"].dataType.simpleString()
    schema = f"doc {doc_type}, fingerprint BINARY, size BIGINT, signature ARRAY<BIGINT>"
    sketches = materialize(
        docs.mapInArrow(partial(_compute_sketches, similarity), schema)
    )
    texts = materialize(
        sketches.groupBy("fingerprint").agg(
            F.min("doc").alias("doc"),
            count("*").alias("copies"),
            first("size").alias("size"),
            first("signature").alias("signature"),
        )
    )
    with small_batches(docs.sparkSession):
        links = materialize_with_cleanup(
            lambda: _find_similar_texts(docs, texts, similarity, every_link)
        )
    classes = materialize_with_cleanup(lambda: _assign_class_ids(texts, links))
    release_checkpoints(texts, links)
    rows = sketches.select("doc", "fingerprint")
    key_counts = classes.select("fingerprint", "copies")
    return lookup_join(
        rows, classes, ["fingerprint"], "left", census=key_counts
    ).selectExpr(
        "doc", "coalesce(first, doc) AS first", "coalesce(n_links, 0) AS n_links"
    )


def _find_similar_texts(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Run ``_find_links_in_tiles`` on enough tiles to find every link, or just every class."""

    def find_links(tiles: DataFrame, settled_expr: str = "0L") -> DataFrame:
        tagged = tiles.selectExpr(
            "fingerprint", *TILE_KEYS, "block", f"{settled_expr} AS settled"
        )
        return _find_links_in_tiles(docs, texts, similarity, tagged)

    band_size = choose_band_size(similarity.threshold)
    members = buckets.assign_lsh_buckets(texts, similarity.block_texts, band_size)
    candidate_buckets = buckets.find_candidate_buckets(members)
    is_oversized = col("blocks") > similarity.crowd_blocks
    tiles = buckets.assign_all_pair_tiles(
        buckets.join_bucket_members(members, candidate_buckets.filter(~is_oversized))
    )
    if candidate_buckets.filter(is_oversized).isEmpty():
        return find_links(tiles)

    oversized = materialize(
        buckets.join_bucket_members(members, candidate_buckets.filter(is_oversized))
    )
    oversized_texts = materialize(
        texts.join(oversized, "fingerprint", "semi").select("doc")
    )
    shingle_rows = materialize(
        _fetch_shingles(docs, oversized_texts, similarity).mapInArrow(
            _explode_shingles, _SHINGLE_ROW_SCHEMA
        )
    )
    oversized = buckets.split_buckets_by_shingles(
        oversized, shingle_rows, similarity.threshold
    )
    if every_link:
        tiles = tiles.union(
            buckets.assign_all_pair_tiles(oversized.filter(~is_oversized))
        )
        oversized = materialize(oversized.filter(is_oversized))
        clusters = materialize(
            crowds.find_dense_clusters(oversized, shingle_rows, similarity.threshold)
        )
        tiles = tiles.union(crowds.assign_remaining_tiles(oversized, clusters)).join(
            clusters, "fingerprint", "left"
        )
        settled_expr = (
            f"if(is_inner OR band != {crowds.CLUSTER_BAND}, coalesce(crowd, 0), 0)"
        )
        return find_links(tiles, settled_expr).union(
            crowds.build_inner_links(clusters, texts)
        )

    links = materialize(
        find_links(tiles.union(buckets.assign_diagonal_tiles(oversized)))
    )
    with_components = oversized.filter("blocks > 1").join(
        _find_link_components(links), "fingerprint", "left"
    )
    with_components = materialize(
        with_components.withColumn("component", coalesce("component", "fingerprint"))
    )
    return links.union(
        find_links(buckets.assign_cross_component_tiles(with_components))
    )


def _find_links_in_tiles(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tiles: DataFrame
) -> DataFrame:
    """Return the ``linked`` document count and component ``root`` per tile and linked text."""
    tiles = tiles.join(texts.hint("merge"), "fingerprint")
    candidates = materialize(
        _partition_by_tile(tiles).mapInArrow(
            partial(_prune_candidates, similarity), tiles.schema
        )
    )
    shingles = _fetch_shingles(docs, candidates.select("doc"), similarity)
    return _partition_by_tile(
        candidates.drop("doc").join(shingles.hint("merge"), "fingerprint")
    ).mapInArrow(
        partial(_verify_candidates, similarity),
        "fingerprint BINARY, root BINARY, linked BIGINT",
    )


def _fetch_shingles(
    docs: DataFrame, doc_keys: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the shingle sets for a superset of ``doc_keys``, without shuffling any text."""
    return (
        apply_bloom_filter(docs, doc_keys)
        .select("text")
        .mapInArrow(
            partial(_compute_shingles, similarity),
            "fingerprint BINARY, shingles BINARY",
        )
        .dropDuplicates(["fingerprint"])
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    # A tile's cost is not proportional to its bytes, so Spark must not coalesce partitions by size.
    partitioned = members.repartition(shuffle_partitions(members), *TILE_KEYS)
    return partitioned.sortWithinPartitions(*TILE_KEYS, "block")


def _find_link_components(links: DataFrame) -> DataFrame:
    """Return ``(fingerprint, linked, component)`` for each text with at least one link."""
    # Represent each text by one of its roots, so connected components runs on a far smaller graph.
    per_text = materialize(
        links.groupBy("fingerprint").agg(
            F.sum("linked").alias("linked"),
            F.min("root").alias("root"),
            collect_set("root").alias("roots"),
        )
    )
    components = connected_components(
        per_text.selectExpr("root AS a", "explode(roots) AS b")
    )
    joined = lookup_join(
        per_text, components.toDF("root", "component"), ["root"], "left"
    )
    return joined.selectExpr(
        "fingerprint", "linked", "coalesce(component, root) AS component"
    )


def _assign_class_ids(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(fingerprint, copies, first, n_links)`` for texts with a duplicate or a link."""
    members = materialize(
        texts.join(_find_link_components(links), "fingerprint", "left")
        .selectExpr(
            "fingerprint",
            "doc",
            "copies",
            "coalesce(component, fingerprint) AS component",
            "coalesce(linked, 0) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    representatives = materialize(
        members.groupBy("component").agg(
            F.min("doc").alias("first"), count("*").alias("texts")
        )
    )
    joined = lookup_join(
        members, representatives, ["component"], census=representatives.drop("first")
    )
    return joined.select("fingerprint", "copies", "first", "n_links")


def _compute_sketches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for docs in slice_text_batches(batches):
        sets = shingle_sets(docs["text"], similarity.shingle_words)
        yield pa.record_batch(
            {
                "doc": docs["doc"],
                "fingerprint": _compute_fingerprints(sets),
                "size": [len(shingles) for shingles in sets],
                "signature": to_list_array(
                    compute_signatures(sets).ravel(), BANDS * np.arange(len(sets) + 1)
                ),
            }
        )


def _compute_shingles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for docs in slice_text_batches(batches):
        sets = shingle_sets(docs["text"], similarity.shingle_words)
        shingles = [hashes.tobytes() for hashes in sets]
        yield pa.record_batch(
            {"fingerprint": _compute_fingerprints(sets), "shingles": shingles}
        )


def _explode_shingles(batches: Batches) -> Batches:
    for texts in batches:
        sets = _decode_shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        text_idx = segment_ids(sizes_to_offsets(sizes))
        columns = [
            texts["fingerprint"].take(text_idx),
            sizes[text_idx],
            np.concatenate(sets),
        ]
        yield pa.record_batch(columns, ["fingerprint", "size", "shingle"])


def _decode_shingle_sets(texts: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(hashes.as_buffer(), np.int64) for hashes in texts["shingles"]]


def _compute_fingerprints(sets: list[np.ndarray]) -> list[bytes]:
    return [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets]


def _prune_candidates(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Keep the members of each tile that appear in a candidate pair."""
    min_matches = compute_min_matches(similarity.threshold, similarity.tolerance)
    for tiles in align_batches_to_groups(batches, TILE_KEYS):
        is_candidate = np.zeros(tiles.num_rows, bool)
        for pairs in filter_candidate_pairs(tiles, similarity.threshold, min_matches):
            is_candidate[pairs] = True
        yield tiles.filter(is_candidate)


def _verify_candidates(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Recompute the candidate pairs (cheaper than shuffling them) and verify by exact Jaccard."""
    min_matches = compute_min_matches(similarity.threshold, similarity.tolerance)
    for tiles in align_batches_to_groups(batches, TILE_KEYS):
        offsets = find_group_offsets(tiles, TILE_KEYS)
        roots, link_counts = np.zeros((2, tiles.num_rows), np.int64)
        for start, end in zip(offsets, offsets[1:]):
            tile = tiles[start:end]
            pairs = np.hstack(
                list(filter_candidate_pairs(tile, similarity.threshold, min_matches))
            )
            pairs = pairs[
                :,
                compute_jaccard(_decode_shingle_sets(tile), pairs)
                >= similarity.threshold,
            ]
            roots[start:end] = start + find_component_roots(end - start, pairs)
            np.add.at(
                link_counts,
                start + pairs.ravel(),
                tile["copies"].to_numpy()[pairs[::-1].ravel()],
            )
        fingerprints = tiles["fingerprint"]
        result = pa.record_batch(
            {
                "fingerprint": fingerprints,
                "root": fingerprints.take(roots),
                "linked": link_counts,
            }
        )
        yield result.filter(link_counts > 0)
