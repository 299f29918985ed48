"""Document quality classifier based on a factorisation machine trained on labelled documents.

Each feature has a weight and a short vector of latent factors, and the interaction of two features
is the dot product of their factors. The sum over all pairs is half of (square of sums - sum of
squares), so scoring is linear in the number of features in the document (Rendle, ICDM 2010).
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    log2,
    pmod,
    rint,
    shiftrightunsigned,
    signum,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from mailquarry.llm.batches import make_text_udf, slice_text_batches
from mailquarry.llm.rows import sanitize_text
from mailquarry.llm.words import (
    TokenizedTexts,
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    split_words,
)
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.evaluation import cached

_WORD_SLOTS, _METADATA_SLOTS = 1 << 16, 1 << 12
# Word shapes whose frequencies are measured per text: all caps, capitalised, contains a digit,
# contains a symbol, has no letters, ends a sentence, and very long.
_WORD_SHAPE_PATTERNS = (
    r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    r"^\p{Lu}\p{Ll}",
    r"\pN",
    r"[#*$%&|<>{}^~\\]|[!?]{2}",
    r"^\PL*$",
    r"\pL[.!?]$",
    r"^.{20}",
)
# These frequencies and five other statistics are used as both continuous and binned features.
_STATISTICS = len(_WORD_SHAPE_PATTERNS) + 5
_BINS = 8
_STATISTICS_OFFSET = _WORD_SLOTS + _METADATA_SLOTS
_BINS_OFFSET = _STATISTICS_OFFSET + _STATISTICS
_BIAS_INDEX = _BINS_OFFSET + _STATISTICS * _BINS

_SHARD_EXAMPLES, _STEP_EXAMPLES = 4000, 32


class TrainingConfig(NamedTuple):
    """Training hyperparameters. At most ``max_examples`` documents are sampled, using ``seed``."""

    max_examples: int = 24_000
    rank: int = 8
    epochs: int = 3
    learning_rate: float = 0.3
    penalty: float = 0.003
    seed: int = 0


class QualityModel(NamedTuple):
    """A fitted model. ``parameters`` has one column per feature: its weight, then its factors."""

    parameters: np.ndarray
    metadata: tuple[str, ...]


class SparseFeatures(NamedTuple):
    """CSR features: document ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``slots`` and ``values``."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    metadata: Sequence[str] = (),
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit a quality model to ``labels`` ``(key, label)``, where 1 is good and 0 is bad.

    The features are hashed words, text structure statistics and the ``metadata`` columns, where
    null is treated as its own category. In each epoch, tasks run mini-batch gradient descent on
    separate shards of the examples, and the resulting parameters are averaged.

    Null keys and labels are skipped, documents are deduplicated by key, and multiple labels for a
    document are averaged. With no training examples, the model scores every document 0.5.
    """
    sampled_df = materialize(_sample_examples(docs, labels, key, label, config))
    num_shards = math.ceil(sampled_df.count() / _SHARD_EXAMPLES)
    parameters = np.zeros((1 + config.rank, _BIAS_INDEX + 1), np.float32)
    if not num_shards:
        return QualityModel(parameters, tuple(metadata))

    input_df = docs.select(
        col(key).alias("id"),
        sanitize_text(text).alias("text"),
        _hash_metadata_features(docs, metadata),
    )
    examples = (
        input_df.join(broadcast(sampled_df), "id")
        .mapInArrow(
            _featurize_batches,
            "draw BIGINT, target DOUBLE, slots ARRAY<INT>, values ARRAY<FLOAT>",
        )
        .groupBy("draw")
        .agg(F.min(struct("target", "slots", "values")).alias("example"))
        .select("draw", "example.*", pmod("draw", lit(num_shards)).alias("shard"))
        .repartitionByRange(num_shards, "shard")
    )
    parameters[1:] = np.random.default_rng(config.seed).normal(
        0, 0.02, parameters[1:].shape
    )
    with cached(examples):
        for epoch in range(config.epochs):
            rate = config.learning_rate / (epoch + 1)
            parameters = _train_and_average(examples, parameters, rate, config.penalty)
    return QualityModel(parameters, tuple(metadata))


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability that each row is good. Requires no shuffle.

    Empty texts are scored too, and rows with the same text and metadata get the same score. Empty
    input produces empty output.
    """
    return docs.withColumn("score", _score_column(docs, model, text))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float, *, text: str = "text"
) -> DataFrame:
    """Keep the rows that score at least ``min_score``."""
    return docs.filter(_score_column(docs, model, text) >= min_score)


def model_to_dataframe(spark: SparkSession, model: QualityModel) -> DataFrame:
    """Serialize a model to a single-row DataFrame for storage."""
    metadata = pa.array([model.metadata], pa.list_(pa.string()))
    return spark.createDataFrame(
        pa.table({"parameters": [model.parameters.ravel()], "metadata": metadata})
    )


def model_from_dataframe(df: DataFrame) -> QualityModel:
    """Deserialize a model from the output of ``model_to_dataframe``."""
    parameters, metadata = df.select("parameters", "metadata").first()
    return QualityModel(
        np.array(parameters, np.float32).reshape(-1, _BIAS_INDEX + 1), tuple(metadata)
    )


def predict(
    parameters: np.ndarray, features: SparseFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's score and its sums of value * parameter, reused for gradients."""
    terms = parameters.take(features.slots, axis=1) * features.values
    sums = np.add.reduceat(terms, features.bounds[:-1], axis=1).astype(np.float64)
    sum_of_squares = np.add.reduceat(
        np.square(terms[1:]).sum(axis=0), features.bounds[:-1]
    )
    logits = sums[0] + (sum(np.square(sums[1:])) - sum_of_squares) / 2
    return (1 + np.tanh(logits / 2)) / 2, sums


def _score_column(docs: DataFrame, model: QualityModel, text_col: str) -> Column:
    score_udf = make_text_udf(partial(_score_slice, model.parameters), "DOUBLE")
    return score_udf(
        sanitize_text(text_col), _hash_metadata_features(docs, model.metadata)
    )


def _score_slice(
    parameters: np.ndarray, texts: pa.Array, metadata: pa.Array
) -> pa.Array:
    return pa.array(predict(parameters, _extract_features(texts, metadata))[0])


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    key_col: str,
    label_col: str,
    config: TrainingConfig,
) -> DataFrame:
    """Return ``(id, target, draw)`` for the labelled documents with the smallest seeded hashes."""
    targets = materialize(
        labels.select(
            col(key_col).alias("id"), (col(label_col).cast("int") == 1).alias("good")
        )
        .dropna()
        .groupBy("id")
        .agg(avg(col("good").cast("int")).alias("target"))
        .join(docs.select(col(key_col).alias("id")).distinct(), "id", "semi")
        .withColumn("draw", shiftrightunsigned(xxhash64(lit(config.seed), "id"), 1))
    )
    # Pre-filter by hash so that only about twice the needed rows reach the single top-k task.
    fraction = (2 * config.max_examples + 100) / max(targets.count(), 1)
    return (
        targets.filter(col("draw") / 2.0**63 < fraction)
        .orderBy("draw")
        .limit(config.max_examples)
    )


def _train_and_average(
    examples: DataFrame, initial_parameters: np.ndarray, rate: float, penalty: float
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        parameters = initial_parameters.copy()
        num_steps = math.ceil(max(shard.num_rows, _SHARD_EXAMPLES) / _STEP_EXAMPLES)
        for batch_indices in (
            np.arange(num_steps * _STEP_EXAMPLES).reshape(num_steps, -1)
            % shard.num_rows
        ):
            _gradient_step(parameters, shard.take(batch_indices).to_batches()[0], rate)
            parameters *= 1 - rate * penalty
        return pa.table({"parameters": [parameters.tobytes()]})

    shard_results = (
        examples.groupBy("shard")
        .applyInArrow(train_shard, "parameters BINARY")
        .collect()
    )
    shard_parameters = [
        np.frombuffer(row.parameters, np.float32) for row in sorted(shard_results)
    ]
    return np.mean(shard_parameters, axis=0).reshape(initial_parameters.shape)


def _gradient_step(
    parameters: np.ndarray, examples: pa.RecordBatch, rate: float
) -> None:
    """Update the parameters in place with one gradient descent step on the mean logistic loss."""
    slots, values = (
        examples[name].flatten().to_numpy() for name in ("slots", "values")
    )
    offsets = sizes_to_offsets(examples["slots"].value_lengths().to_numpy())
    scores, sums = predict(parameters, SparseFeatures(slots, values, offsets))
    doc_indices = segment_ids(offsets)
    scaled_errors = (
        rate
        / examples.num_rows
        * (scores - examples["target"].to_numpy())[doc_indices]
        * values
    )
    gradient_terms = sums[:, doc_indices] - parameters[:, slots] * values
    gradient_terms[0] = 1
    for row, update in zip(
        parameters, (gradient_terms * scaled_errors).astype(np.float32)
    ):
        np.subtract.at(row, slots, update)


def _hash_metadata_features(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value to a feature index, bucketing numbers by order of magnitude."""
    slots = []
    for name in columns:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * rint(log2(1 + F.abs(value.cast("double"))))
        slots.append(_WORD_SLOTS + pmod(F.hash(lit(name), value), lit(_METADATA_SLOTS)))
    return array(*slots).cast("ARRAY<INT>").alias("metadata")


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        slots, values, offsets = _extract_features(batch["text"], batch["metadata"])
        columns = [
            batch["draw"],
            batch["target"],
            to_list_array(slots, offsets),
            to_list_array(values, offsets),
        ]
        yield pa.record_batch(columns, ["draw", "target", "slots", "values"])


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseFeatures:
    """Extract L2-normalised word features, then statistics, their bins, metadata and a bias term."""
    num_docs, words = len(texts), split_words(texts)
    hashed_words = (words.hashes() % np.uint64(_WORD_SLOTS)).astype(np.int64)
    doc_slot_keys, term_counts = np.unique(
        segment_ids(words.bounds) * _WORD_SLOTS + hashed_words, return_counts=True
    )
    doc_indices, word_slots = np.divmod(doc_slot_keys, _WORD_SLOTS)
    distinct_counts = np.bincount(doc_indices, minlength=num_docs)

    statistics = _compute_text_statistics(texts, words, distinct_counts)
    stat_indices = np.arange(_STATISTICS)
    bins = np.minimum(np.sqrt(statistics) * _BINS, _BINS - 1).astype(np.int64)
    slots = np.column_stack(
        [
            np.tile(_STATISTICS_OFFSET + stat_indices, (num_docs, 1)),
            _BINS_OFFSET + stat_indices * _BINS + bins,
            metadata.flatten().to_numpy().reshape(num_docs, -1),
            np.full(num_docs, _BIAS_INDEX),
        ]
    )
    values = np.ones(slots.shape)
    values[:, :_STATISTICS] = 3 * statistics
    insert_positions = np.repeat(np.cumsum(distinct_counts), slots.shape[1])
    word_values = np.sqrt(term_counts / words.counts[doc_indices])
    return SparseFeatures(
        np.insert(word_slots, insert_positions, slots.ravel()).astype(np.int32),
        np.insert(word_values, insert_positions, values.ravel()).astype(np.float32),
        sizes_to_offsets(distinct_counts + slots.shape[1]),
    )


def _compute_text_statistics(
    texts: pa.Array, words: TokenizedTexts, distinct_counts: np.ndarray
) -> np.ndarray:
    """Compute ``_STATISTICS`` values in the range [0, 1] for each text."""
    shape_masks = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in _WORD_SHAPE_PATTERNS
    )
    doc_indices = segment_ids(words.bounds)
    adjacent_repeat_docs = doc_indices[1:][
        (words.ids[1:] == words.ids[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ]
    counts = [
        *(words.total(mask.to_numpy(zero_copy_only=False)) for mask in shape_masks),
        words.counts - distinct_counts,
        np.bincount(adjacent_repeat_docs, minlength=len(texts)),
        pc.count_substring(texts, "\n").to_numpy(),
        words.total(pc.utf8_length(words.vocabulary).to_numpy()) / 16,
    ]
    per_word_rates = np.array(counts) / np.maximum(words.counts, 1)
    return np.minimum([*per_word_rates, np.log2(1 + words.counts) / 16], 1).T
