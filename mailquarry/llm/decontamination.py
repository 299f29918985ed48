"""Detect benchmark items in documents, even when their parts have been reordered.

Greedy string tiling (Wise, 1993) covers an item with the longest token runs that it shares with a
document, using each token of either at most once. An item has leaked if the tiles cover enough of
it.

Tiles are built from *seeds*: token windows (n-grams) of the minimum tile length. The scan therefore
emits only the document windows that may match a benchmark seed, and each item is tiled using only
the seeds that it shares with the document.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)

from mailquarry.llm.batches import slice_text_batches
from mailquarry.llm.rows import doc_identity, pack_row, unpack_row, sanitize_text
from mailquarry.llm.tiling import greedy_string_tiling
from mailquarry.llm.words import (
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    split_terms,
    rolling_hashes,
)
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.sieve import build_bloom_filter, sparse_left_join

Batches = Iterator[pa.RecordBatch]

_ADDED = ("contaminated", "leaked_items", "item_id", "coverage")
_TILE = pa.struct(
    [(name, pa.int64()) for name in ("item_start", "doc_start", "length")]
)
_TILED = "coverage DOUBLE, tiles ARRAY<STRUCT<item_start BIGINT, doc_start BIGINT, length BIGINT>>"
_SEEDED = "tokens ARRAY<BIGINT>, seeds ARRAY<BIGINT>"
_WINDOWS = (
    "windows ARRAY<STRUCT<seed BIGINT, places ARRAY<BIGINT>, window ARRAY<BIGINT>>>"
)


class TilingConfig(NamedTuple):
    """Thresholds for tiling and leak detection.

    Tiles have at least ``min_tile`` tokens. An item has leaked if its tiles cover at least
    ``min_coverage`` of it, or if its excerpts total at least ``min_tokens``, regardless of item
    length. Only tiles of at least ``long_tile`` tokens count as excerpts, because two long texts
    share many short phrases by chance.

    Tokens are lowercased runs of letters and digits, compared by 64-bit hash. Items shorter than
    ``min_tile``, including null and empty ones, are never reported.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    min_tokens: int = 25
    long_tile: int = 13


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(key, item_id, coverage, tiles)`` for each benchmark item found in each document.

    ``benchmark`` has columns ``(item_id, text)``. ``tiles`` are ``(item_start, doc_start, length)``
    in tokens, with zero-based offsets, in the order they were matched. Rows with the same key or
    item ID are tiled separately, and the best result is kept. Documents with a null key are
    skipped. The result is empty if either input is empty.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    key_type = docs.schema[key].dataType.simpleString()
    items = materialize(
        benchmark.select("item_id", sanitize_text("text").alias("text"))
        .distinct()
        .mapInArrow(
            partial(_extract_item_seeds, tiling.min_tile),
            f"item_id {item_type}, {_SEEDED}",
        )
        .filter("size(seeds) > 0")
        .withColumn("item", monotonically_increasing_id())
        .withColumn("needed", _min_required_seeds(tiling))
    )
    is_seed = build_bloom_filter(
        items.select(explode("seeds").alias("seed")), col("seed")
    ).for_tasks()
    min_seed_matches = items.agg(F.min("needed")).first()[0] or 1
    find_windows = partial(
        _find_seed_windows, tiling.min_tile, is_seed, min_seed_matches
    )
    windows = materialize(
        docs.select(col(key).alias("id"), sanitize_text(text).alias("text"))
        .filter("id IS NOT NULL")
        .mapInArrow(find_windows, f"id {key_type}, {_WINDOWS}")
        .withColumn("doc", monotonically_increasing_id())
        .select("id", "doc", inline("windows"))
    )
    schema = f"id {key_type}, item_id {item_type}, {_TILED}"
    excerpt_lengths = F.filter(
        "tiles.length", lambda length: length >= tiling.long_tile
    )
    excerpt_tokens = aggregate(
        excerpt_lengths, lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        _find_shared_windows(windows, items)
        .mapInArrow(partial(_compute_pair_tiles, tiling), schema)
        .filter(
            (col("coverage") >= tiling.min_coverage)
            | (excerpt_tokens >= tiling.min_tokens)
        )
        .groupBy("id", "item_id")
        .agg(F.max(struct("coverage", "tiles")).alias("best"))
        .select(col("id").alias(key), "item_id", "best.*")
    )


def mark_contaminated(
    docs: DataFrame, leaks: DataFrame, *, key: str = "doc_id"
) -> DataFrame:
    """Add the ``contaminated``, ``leaked_items``, ``item_id`` and ``coverage`` columns.

    ``leaked_items`` is the number of leaked items. ``item_id`` and ``coverage`` describe the one
    with the highest coverage, with ties broken by smallest ID. Clean rows have a null ``item_id``
    and a coverage of 0.
    """
    leak_stats = materialize(
        leaks.groupBy(col(key).alias("id")).agg(
            count("*").alias("leaked_items"),
            F.min(struct(-col("coverage"), "item_id"))["item_id"].alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
    )
    packed_docs = docs.select(pack_row(docs, _ADDED), col(key).alias("id"))
    return unpack_row(
        sparse_left_join(packed_docs, leak_stats, "id"),
        expr("leaked_items IS NOT NULL AS contaminated"),
        expr("coalesce(leaked_items, 0) AS leaked_items"),
        "item_id",
        expr("coalesce(coverage, 0) AS coverage"),
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Run ``find_leaks`` and ``mark_contaminated``, evaluating each row on its own text.

    Rows with a null key are also checked, and a clean row is not flagged just because it shares a
    key with a contaminated one.
    """
    packed_docs = docs.select(
        pack_row(docs, _ADDED), doc_identity(key, text), col(text).alias("text")
    )
    leaks = find_leaks(packed_docs, benchmark, tiling, key="doc")
    return unpack_row(
        mark_contaminated(packed_docs.drop("text"), leaks, key="doc"), *_ADDED
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``detect_contamination``, keeping only the input columns."""
    packed_docs = docs.select(
        pack_row(docs), col(key).alias("doc_id"), col(text).alias("text")
    )
    return unpack_row(
        detect_contamination(packed_docs, benchmark, tiling).filter("NOT contaminated")
    )


def _min_required_seeds(tiling: TilingConfig) -> Column:
    """Return the minimum number of windows in a leak. An n-token tile has n - min_tile + 1."""
    min_excerpt_length = max(tiling.long_tile, tiling.min_tile)
    min_for_excerpts = min(
        max(tiling.min_tokens, num_tiles * min_excerpt_length)
        - num_tiles * (tiling.min_tile - 1)
        for num_tiles in {
            max(tiling.min_tokens // min_excerpt_length, 1),
            tiling.min_tokens // min_excerpt_length + 1,
        }
    )
    min_for_coverage = ceil(
        floor(size("tokens") * tiling.min_coverage) / tiling.min_tile
    )
    return greatest(least(min_for_coverage, lit(min_for_excerpts)), lit(1))


def _build_seed_index(items: DataFrame, doc_freqs: DataFrame) -> DataFrame:
    """Return ``(item, seed, uses, is_spared, lacking)`` for seeds of items that may have leaked.

    The join can skip up to ``needed - 1`` of an item's windows, because a leak must then still
    match ``lacking`` of the others. Skipped seeds, flagged by ``is_spared``, are those with the
    highest document frequency. They make up half of ``needed``, which leaves a minimum match count
    for pruning pairs, plus any further seed more frequent than all unskippable seeds combined.
    """
    seeds = items.select("item", "needed", explode("seeds").alias("seed"))
    seed_counts = seeds.groupBy(*seeds.columns).agg(count("*").alias("uses"))
    item_window = Window.partitionBy("item")
    skip_condition = "so_far < needed AND (2 * so_far <= needed OR holders > unspared)"
    return (
        lookup_join(seed_counts, doc_freqs, ["seed"], row_id="item")
        .withColumn(
            "so_far", F.sum("uses").over(item_window.orderBy(desc("holders"), "seed"))
        )
        .withColumn(
            "unspared",
            F.sum(expr("if(so_far >= needed, holders, 0)")).over(item_window),
        )
        .filter("unspared > 0")
        .withColumn("is_spared", expr(skip_condition))
        .withColumn("spared", F.sum(expr("if(is_spared, uses, 0)")).over(item_window))
        .selectExpr("item", "seed", "uses", "is_spared", "needed - spared AS lacking")
    )


def _candidate_pairs(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``(doc, item, seeds)`` for each candidate pair, with the seeds that it may share."""
    doc_freqs = materialize(windows.groupBy("seed").agg(count("*").alias("holders")))
    seed_index = materialize(_build_seed_index(items, doc_freqs))
    doc_seeds = windows.select("doc", "seed", size("places").alias("places"))
    shared_count = F.sum(least("uses", "places"))
    pairs = materialize(
        lookup_join(
            doc_seeds,
            seed_index.filter("NOT is_spared"),
            ["seed"],
            census=doc_freqs,
            row_id="doc",
        )
        .groupBy("doc", "item", "lacking")
        .agg(collect_list("seed").alias("seeds"), shared_count.alias("shared"))
        .filter("shared >= lacking")
    )
    skipped_seeds = (
        seed_index.filter("is_spared")
        .groupBy("item")
        .agg(collect_list("seed").alias("spared"))
    )
    return lookup_join(
        pairs, materialize(skipped_seeds), ["item"], "left", row_id="doc"
    ).selectExpr("doc", "item", "concat(seeds, coalesce(spared, array())) AS seeds")


def _find_shared_windows(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Collect the ``windows`` shared by each candidate pair, dropping pairs with too few.

    A pair collects one row per shared seed, so a document that contains an entire benchmark is not
    replicated for every item. That row has all of the seed's positions in the document
    (``places``), because any of them may be part of the longest match.
    """
    pairs = _candidate_pairs(windows, items)
    shared_windows = (
        pairs.select("doc", "item", explode("seeds").alias("seed"))
        .join(windows.hint("merge"), ["doc", "seed"])
        .groupBy("doc", "id", "item")
        .agg(
            collect_list(struct("places", "window")).alias("windows"),
            F.sum(size("places")).alias("occurrences"),
        )
    )
    key_counts = pairs.select("item", lit(1))
    joined = lookup_join(
        shared_windows, items.drop("seeds"), ["item"], census=key_counts, row_id="doc"
    )
    return joined.filter("occurrences >= needed")


def _extract_item_seeds(width: int, batches: Batches) -> Batches:
    for items in slice_text_batches(batches):
        terms = split_terms(items["text"])
        tokens = terms.hashes()
        window_counts = np.maximum(terms.counts - width + 1, 0)
        seeds = rolling_hashes(tokens, width)[
            concat_ranges(terms.bounds[:-1], window_counts)
        ]
        yield pa.record_batch(
            {
                "item_id": items["item_id"],
                "tokens": to_list_array(tokens.view(np.int64), terms.bounds),
                "seeds": to_list_array(
                    seeds.view(np.int64), sizes_to_offsets(window_counts)
                ),
            }
        )


def _find_seed_windows(
    width: int, is_seed: Callable, fewest: int, batches: Batches
) -> Batches:
    """Yield each document's distinct windows that pass the ``is_seed`` filter.

    Documents with fewer than ``fewest`` matching positions are dropped.
    """
    for docs in slice_text_batches(batches):
        terms = split_terms(docs["text"])
        tokens = terms.hashes()
        doc_indices = segment_ids(terms.bounds)
        seeds = rolling_hashes(tokens, width)
        starts = np.flatnonzero(is_seed(seeds))
        starts = starts[doc_indices[starts] == doc_indices[starts + width - 1]]
        starts = starts[np.lexsort((seeds[starts], doc_indices[starts]))]
        is_first = np.ones(len(starts), bool)
        is_first[1:] = (np.diff(doc_indices[starts]) != 0) | (
            np.diff(seeds[starts]) != 0
        )
        first_starts = starts[is_first]
        window_tokens = tokens[first_starts[:, None] + np.arange(width)].view(np.int64)
        positions = starts - terms.bounds[doc_indices[starts]]
        fields = {
            "seed": seeds[first_starts].view(np.int64),
            "places": to_list_array(
                positions, np.append(np.flatnonzero(is_first), len(starts))
            ),
            "window": to_list_array(
                window_tokens.ravel(), width * np.arange(len(first_starts) + 1)
            ),
        }
        offsets = np.searchsorted(
            doc_indices[first_starts], np.arange(docs.num_rows + 1)
        )
        windows = to_list_array(pa.record_batch(fields).to_struct_array(), offsets)
        matches = pa.record_batch({"id": docs["id"], "windows": windows})
        yield matches.filter(
            np.bincount(doc_indices[starts], minlength=docs.num_rows) >= fewest
        )


def _compute_pair_tiles(tiling: TilingConfig, batches: Batches) -> Batches:
    """Compute each pair's tiles and coverage. Pairs with too few shared tokens get no tiles."""
    for pairs in batches:
        coverage, tiles = [], []
        for item_tokens, windows in zip(pairs["tokens"], pairs["windows"]):
            doc_tokens, positions = _build_excerpt(windows.values, tiling.min_tile)
            num_shared, pair_tiles = np.count_nonzero(doc_tokens), []
            if (
                num_shared / len(item_tokens) >= tiling.min_coverage
                or num_shared >= tiling.min_tokens
            ):
                pair_tiles = greedy_string_tiling(
                    item_tokens.values.to_numpy().view(np.uint64),
                    doc_tokens,
                    tiling.min_tile,
                )
            tiles.append(
                [(i, int(positions[j]), length) for i, j, length in pair_tiles]
            )
            coverage.append(sum(length for *_, length in pair_tiles) / len(item_tokens))
        columns = [
            pairs["id"],
            pairs["item_id"],
            coverage,
            pa.array(tiles, pa.list_(_TILE)),
        ]
        yield pa.record_batch(columns, ["id", "item_id", "coverage", "tiles"])


def _build_excerpt(windows: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens covered by the windows and their positions, with a 0 sentinel per gap."""
    starts, tokens = windows.flatten()
    window_tokens = tokens.flatten().to_numpy().view(np.uint64).reshape(-1, width)
    covered_positions = starts.flatten().to_numpy()[:, None] + np.arange(width)
    positions, first_indices = np.unique(covered_positions, return_index=True)
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    ordered_tokens = window_tokens.repeat(
        starts.value_lengths().to_numpy(), axis=0
    ).ravel()[first_indices]
    return np.insert(ordered_tokens, gaps, 0), np.insert(positions, gaps, 0)
