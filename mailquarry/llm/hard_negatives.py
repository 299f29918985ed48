"""Hard negative mining for contrastive training, using exact search over labelled embeddings.

Vectors are quantized to integers, so scores are exact and ties break the same way on every machine.
Anchors are hash-partitioned into blocks of bounded size, and the stored rows' files are split into
stripes. A *tile* holds one block in memory and streams one stripe, using ``residues`` to compute
inner products. A tile emits only the top N scores of each *window*, a score range in which to
search for an anchor's matches. Rows are never replicated per tile, so only the computation grows
with anchors times rows.

The first pass finds the positives using a single unbounded window. Their scores define the windows
in which the second pass finds the negatives.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from mailquarry.llm.residues import MAX_SCORE, ResidueMatrix, max_l2_norm
from mailquarry.llm.score_windows import WindowedTopN
from mailquarry.llm.words import sizes_to_offsets
from mailquarry.llm.zip_directory import locate
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.ordering import top_per_group

_RESULT_COLUMNS = ("anchor_id", "positive_id", "positive_score", "id", "score")
# Limits shuffle size: each anchor is replicated to every stripe, and each returns its top N rows.
_MAX_STRIPES = 32
# A tile of this size takes minutes, which bounds the work to redo when an executor is lost.
_MAX_SCORES_PER_TILE = 1 << 34
_SCORE_BATCH_SIZE = 1 << 16
_ROWS_AT_ONCE, _FIRST_ROWS = 2048, 256
_OUT_OF_RANGE_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score: high
    enough to be hard, but not so high that it is probably mislabelled. Each vector component x is
    quantized to ``floor(scale * x)``. A block holds about ``block_components`` components and at
    most as many results, which bounds task memory without affecting the output.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256
    block_components: int = 1 << 21

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale, self.block_components) < 1:
            raise ValueError("Counts, the scale and the block size must be at least 1")
        if not 0 <= self.min_percent <= self.max_percent <= 200:
            raise ValueError("The window must lie between 0 and 200 percent")


class _SearchGrid(NamedTuple):
    anchor_blocks: int
    stripes: list[list[str]]


def mine_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` rows.

    A score is the inner product with the anchor. Rows are ranked by descending score, with ties
    broken by the smaller integer key. An anchor's positives are the top-ranked other rows with the
    same label. Each positive's negatives are the top-ranked rows with a different label within its
    score window, with ``rank`` starting at 1. A positive that scores below zero therefore has no
    negatives and is omitted from the output.

    Rows with a null key, label or vector, or with a null or non-finite component, are ignored.
    Rows are deduplicated by key, keeping the first when ordered by label and vector. Short or empty
    vectors are zero-padded. Empty input returns no rows. Vector norms so large that a score might
    not fit in 62 bits raise an error.

    Tasks read the rows directly from the checkpoint directory using PyArrow.
    """
    rows = materialize(
        _quantize_embeddings(embeddings, is_anchor, config.scale, key, vector, label)
    )
    anchors = rows.filter("is_anchor")
    grid = _plan_grid(rows, config)

    unbounded = _make_score_window(col("id"), lit(0), lit(-MAX_SCORE), lit(MAX_SCORE))
    queries = anchors.withColumn("windows", array(unbounded))
    positives = _search_top_n(queries, grid, config.positives, same_label=True)

    one_percent = col("score").cast("decimal(19, 0)") * expr("0.01")
    low = ceil(one_percent * config.min_percent)
    high = floor(one_percent * config.max_percent)
    windows = positives.groupBy("anchor_id").agg(
        collect_list(_make_score_window(col("id"), col("score"), low, high)).alias(
            "windows"
        )
    )
    queries = anchors.join(
        materialize(windows.withColumnRenamed("anchor_id", "id")), "id"
    )
    return _search_top_n(queries, grid, config.negatives, same_label=False).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_embeddings(
    embeddings: DataFrame,
    is_anchor: Column,
    scale: int,
    key: str,
    vector: str,
    label: str,
) -> DataFrame:
    """Return ``(id, label, vector, is_anchor)`` with integer vectors, deduplicated by key."""
    rows = embeddings.select(
        col(key).cast("long").alias("id"),
        col(label).alias("label"),
        col(vector).cast("array<double>").alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    valid_rows = rows.dropna().filter(forall("vector", lambda x: F.abs(x) < math.inf))
    payload = struct(
        "label", transform("vector", lambda x: floor(scale * x)).alias("vector")
    )
    return (
        valid_rows.groupBy("id")
        .agg(F.min(payload).alias("first"), bool_or("is_anchor").alias("is_anchor"))
        .selectExpr("id", "string(first.label) AS label", "first.vector", "is_anchor")
    )


def _make_score_window(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    fields = dict(
        positive_id=positive_id, positive_score=positive_score, low=low, high=high
    )
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _plan_grid(rows: DataFrame, config: MiningConfig) -> _SearchGrid:
    """Plan enough tiles to bound block size, keep tasks short and use every core."""
    num_anchors, num_rows, max_dim = rows.selectExpr(
        "count_if(is_anchor)", "count(*)", "max(size(vector))"
    ).first()
    paths = sorted(map(unquote, rows.inputFiles()))
    num_tiles = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        num_anchors * num_rows / _MAX_SCORES_PER_TILE,
    )
    size_per_anchor = max(max_dim or 0, config.positives * config.negatives)
    num_blocks = max(num_anchors * size_per_anchor / config.block_components, 1)
    num_stripes = max(min(int(num_tiles / num_blocks), len(paths), _MAX_STRIPES), 1)
    num_blocks = min(
        math.ceil(max(num_blocks, num_tiles / num_stripes)), max(num_anchors, 1)
    )
    return _SearchGrid(num_blocks, [paths[i::num_stripes] for i in range(num_stripes)])


def _search_top_n(
    anchors: DataFrame, grid: _SearchGrid, n: int, *, same_label: bool
) -> DataFrame:
    """Return the top ``n`` rows in each of the anchors' ``windows``, with their ``rank``."""
    num_stripes = len(grid.stripes)

    def search_tile(block: pa.Table) -> pa.Table:
        stripe = grid.stripes[block["tile"][0].as_py() % num_stripes]
        return _search_stripe(block, stripe, n, same_label)

    first_tile = (pmod(xxhash64("id"), grid.anchor_blocks) * num_stripes).cast("int")
    candidates = (
        anchors.withColumn(
            "tile", explode(sequence(first_tile, first_tile + num_stripes - 1))
        )
        .repartitionById(grid.anchor_blocks * num_stripes, "tile")
        .groupBy("tile")
        .applyInArrow(
            search_tile, ", ".join(f"{name} BIGINT" for name in _RESULT_COLUMNS)
        )
    )
    return top_per_group(
        candidates, ["anchor_id", "positive_id"], [desc("score"), "id"], n
    )


def _search_stripe(
    anchors: pa.Table, stripe: list[str], n: int, same_label: bool
) -> pa.Table:
    """Return ``_RESULT_COLUMNS`` for a stripe's top ``n`` rows in each window of a block."""
    window_lists = anchors["windows"].combine_chunks()
    windows = pa.Table.from_struct_array(window_lists.flatten())
    top_n = WindowedTopN(windows["low"].to_numpy(), windows["high"].to_numpy(), n)
    block = _AnchorBlock(anchors)
    for batch in _read_stripe(stripe):
        ids = batch["id"].to_numpy()
        for window_slice, scores in block.scores_by_window(batch, same_label):
            top_n.offer(window_slice, scores, ids)
    window_idx, ids, scores = top_n.found()
    positive_cols = [
        windows[name].take(window_idx) for name in ("positive_id", "positive_score")
    ]
    anchor_ids = anchors["id"].take(
        window_lists.value_parent_indices().take(window_idx)
    )
    return pa.table([anchor_ids, *positive_cols, ids, scores], _RESULT_COLUMNS)


class _AnchorBlock:
    """The anchors of one tile, prepared for scoring against successive record batches."""

    def __init__(self, anchors: pa.Table) -> None:
        self._ids = anchors["id"].to_numpy()
        self._vectors = _to_padded_matrix(anchors["vector"])
        self._longest = max_l2_norm(self._vectors)
        self._known_labels = pc.unique(anchors["label"])
        self._labels = self._numbered(anchors["label"])
        self._windows = pc.list_value_length(anchors["windows"]).to_numpy()

    def scores_by_window(
        self, batch: pa.RecordBatch, same_label: bool
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of windows with their anchors' scores, masking out ineligible rows."""
        ids = batch["id"].to_numpy()
        labels = self._numbered(batch["label"])
        vectors = _to_padded_matrix(batch["vector"])
        # Truncate to the smaller dimension, since all products beyond it are zero.
        dim = min(vectors.shape[1], self._vectors.shape[1])
        matrix = ResidueMatrix(vectors[:, :dim], self._longest)
        offsets = sizes_to_offsets(self._windows)
        step = max(_SCORE_BATCH_SIZE // len(ids), 1)
        for start in range(0, len(self._ids), step):
            chunk = slice(start, min(start + step, len(self._ids)))
            eligible = (labels == self._labels[chunk, None]) == same_label
            if same_label:
                eligible &= ids != self._ids[chunk, None]
            scores = matrix.scores(self._vectors[chunk, :dim])
            scores = np.where(eligible, scores, _OUT_OF_RANGE_SCORE)
            yield slice(offsets[start], offsets[chunk.stop]), scores.repeat(
                self._windows[chunk], 0
            )

    def _numbered(self, labels: pa.Array) -> np.ndarray:
        return pc.index_in(labels, self._known_labels).fill_null(-1).to_numpy()


def _read_stripe(locations: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Yield bounded-size batches. The first is small, to seed the windows with little sorting."""
    split_at = _FIRST_ROWS
    for filesystem, path in map(locate, locations):
        with pq.ParquetFile(path, filesystem=filesystem) as file:
            columns = ["id", "label", "vector"]
            for batch in file.iter_batches(
                _ROWS_AT_ONCE, columns=columns, use_threads=False
            ):
                yield from filter(len, (batch[:split_at], batch[split_at:]))
                split_at = _ROWS_AT_ONCE


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
