"""Topic modeling over all messages and the full vocabulary.

Each message is a mixture of topics, and each of its distinct terms is drawn from one of them. The
model has one row per term, ``(term, df, emphasis, topic_0, topic_1, ...)``, holding the term's
weighted count in each topic. It is fitted by expectation maximization (EM): model rows are sent to
the message blocks that contain their term, each message's topic mixture is inferred, and the
expected counts are summed by term to produce the next model.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    posexplode,
    split,
    xxhash64,
    zeroifnull,
)

from mailquarry.functions.lists import collect_sorted_list
from mailquarry.functions.numbers import quantized_score_desc
from mailquarry.operators import tfidf
from mailquarry.plans.checkpoints import materialize, replace_checkpoint
from mailquarry.plans.ordering import top_per_group
from mailquarry.plans.term_blocks import TermBlocks, term_blocks, term_rows

# Number of folds (mini-batches) per epoch, and the step size of the update after each fold.
_FOLDS, _STEP = 4, 0.9
# Pseudo-count per term, split evenly across topics, so that rare terms cannot seed a topic.
_UNIFORM_PRIOR_COUNT = 30
# Inference iterations per message, and the minimum weight every topic keeps during inference.
_REFINEMENTS, _MIX_FLOOR = 30, 0.002
# Counts are stored as fixed-point integers so that sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 100_000
# Approximate number of terms per inference batch. A message is never split across batches.
_TERMS_PER_BATCH = 10_000


def learn_topics(
    mail: tfidf.CountedMail, k: int, seed: int, epochs: int = 2
) -> DataFrame:
    """Fit ``k`` topics with ``epochs`` of mini-batch updates followed by one full-batch pass.

    The vocabulary is not pruned. Each term has an ``emphasis`` weight that grows with its squared
    IDF, which keeps office boilerplate from dominating every topic. Each message is weighted by the
    square root of its total emphasis, so a few very long messages cannot dominate either. The
    result is deterministic for a given seed.
    """
    if k < 1:
        raise ValueError("A model needs at least one topic")
    names = [f"topic_{j}" for j in range(k)]
    emphasis = (col("idf") + 0.01) ** 2
    draws = (1 + pmod(xxhash64(lit(seed), lit(j), "term"), 100) for j in range(k))
    initial_model = tfidf.vocabulary(mail.weights).select(
        "term",
        "df",
        emphasis.alias("emphasis"),
        *(
            ceil(col("df") * emphasis * draw).alias(name)
            for draw, name in zip(draws, names)
        ),
    )
    with term_blocks(
        _message_terms(mail.counted), _FOLDS, xxhash64(lit(seed), "uuid")
    ) as blocks:
        model = materialize(blocks.addressed(initial_model))
        for step in range(epochs * _FOLDS):
            fold = blocks.of_fold(step % _FOLDS)
            model = replace_checkpoint(
                model, _update_model(model, fold, 1 - _STEP, _STEP * _FOLDS)
            )
        return replace_checkpoint(
            model, _update_model(model, blocks, 0, 1).drop("blocks")
        )


def topic_keywords(model: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` terms of each topic as ``(topic_id, rank, term, weight)``."""
    term_probs = (col(name) / total for name, total in _topic_totals(model).items())
    weights = model.select(
        "term", posexplode(array(*term_probs)).alias("topic_id", "weight")
    )
    top_terms = top_per_group(
        weights, ["topic_id"], [quantized_score_desc("weight", 12), "term"], n
    )
    return top_terms.select("topic_id", "rank", "term", "weight")


def assign_topics(
    term_counts: DataFrame, model: DataFrame, num_keywords: int = 10
) -> DataFrame:
    """Return each message's ``topic_mix``, its ``main_topic`` and that topic's ``topic_terms``.

    Only messages with no vocabulary terms get a uniform mixture and a null main topic.
    """
    k = len(_topic_columns(model))
    terms = array_join(collect_sorted_list("term", "rank"), " ")
    labels = topic_keywords(model, num_keywords).groupBy("topic_id").agg(terms)
    with term_blocks(_message_terms(term_counts)) as blocks:
        evidence = blocks.rows_of(_pack_term_features(model))
        mixtures = materialize(
            blocks.apply(_topic_mixtures, evidence, "uuid STRING, mix ARRAY<DOUBLE>")
        )
    mixture = coalesce("mix", array_repeat(lit(1 / k), k))
    return (
        mixtures.withColumn(
            "main_topic", array_position("mix", array_max("mix")).cast("int") - 1
        )
        .join(broadcast(labels.toDF("main_topic", "topic_terms")), "main_topic", "left")
        .select("uuid", mixture.alias("topic_mix"), "main_topic", "topic_terms")
    )


def _update_model(
    model: DataFrame, blocks: TermBlocks, old_weight: float, new_weight: float
) -> DataFrame:
    """Run one EM step: a weighted sum of the model and its expected topic counts in ``blocks``.

    The model must have the ``blocks`` column added by ``TermBlocks.addressed``.
    """
    names = _topic_columns(model)
    schema = ", ".join(["term STRING", *(f"{name} BIGINT" for name in names)])
    evidence = blocks.delivered(_pack_term_features(model, "blocks"))
    counts = blocks.apply(
        functools.partial(_expected_topic_counts, names), evidence, schema
    )
    totals = (
        _repartition_by_term(counts)
        .groupBy("term")
        .agg(*(F.sum(n).alias(f"new_{n}") for n in names))
    )
    weighted_sums = (
        old_weight * col(n) + new_weight * zeroifnull(f"new_{n}") for n in names
    )
    updated_cols = (
        ceil(value).alias(name) for value, name in zip(weighted_sums, names)
    )
    joined = _repartition_by_term(model).join(totals.hint("merge"), "term", "left")
    return joined.select("term", "df", "emphasis", *updated_cols, "blocks")


def _repartition_by_term(counts: DataFrame) -> DataFrame:
    """Repartition by term. Most counts have few digits, so they are shuffled as text to save space."""
    names = _topic_columns(counts)
    shuffled = (
        counts.withColumn("uses", concat_ws(" ", *names))
        .drop(*names)
        .repartition("term")
    )
    parsed = shuffled.withColumn("uses", split("uses", " ").cast("ARRAY<BIGINT>"))
    return parsed.withColumns(
        {name: col("uses")[j] for j, name in enumerate(names)}
    ).drop("uses")


def _message_terms(term_counts: DataFrame) -> DataFrame:
    return term_counts.select("uuid", col("token_counts.term").alias("terms"))


def _pack_term_features(model: DataFrame, *columns: str) -> DataFrame:
    """Select ``term``, ``columns`` and a ``numbers`` array of df, emphasis and per-topic probabilities.

    In a shuffle, a float takes half as much space in an array as in a separate column.
    """
    term_probs = (col(name) / total for name, total in _topic_totals(model).items())
    features = array("df", "emphasis", *term_probs).cast("ARRAY<FLOAT>")
    return model.select("term", *columns, features.alias("numbers"))


def _topic_columns(model: DataFrame) -> list[str]:
    return [name for name in model.columns if name.startswith("topic_")]


def _topic_totals(model: DataFrame) -> dict[str, int]:
    names = _topic_columns(model)
    totals = model.agg(*map(F.sum, names)).first()
    return {name: total or 1 for name, total in zip(names, totals)}


def _infer_in_batches(
    messages: pa.Table, evidence: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the message indices, term indices and ``_infer_topics`` results of each batch."""
    message_idx = messages["terms"].combine_chunks().value_parent_indices().to_numpy()
    term_idx = term_rows(messages, evidence)
    message_idx = message_idx[term_idx >= 0]
    term_idx = term_idx[term_idx >= 0]
    if not len(term_idx):
        return
    features = (
        evidence["numbers"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    doc_freq, emphasis, *term_probs = features.reshape(len(evidence), -1).T
    affinity = np.array(term_probs) / sum(
        term_probs
    ) * doc_freq + _UNIFORM_PRIOR_COUNT / len(term_probs)
    boundaries = np.unique(
        np.searchsorted(message_idx, message_idx[::_TERMS_PER_BATCH])
    )[1:]
    for batch_messages, batch_terms in zip(
        np.split(message_idx, boundaries), np.split(term_idx, boundaries)
    ):
        offsets = np.flatnonzero(np.diff(batch_messages, prepend=-1))
        yield batch_messages[offsets], batch_terms, *_infer_topics(
            offsets, emphasis[batch_terms], affinity.take(batch_terms, axis=1)
        )


def _infer_topics(
    offsets: np.ndarray, emphasis: np.ndarray, affinity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return mixtures (topics x messages) and weighted responsibilities (topics x term occurrences)."""
    lengths = np.diff(offsets, append=len(emphasis))
    message_emphasis = np.add.reduceat(emphasis, offsets).repeat(lengths)
    term_weights = emphasis / message_emphasis
    mixtures = np.ones((len(affinity), len(lengths)), np.float32)
    for _ in range(_REFINEMENTS):
        responsibilities = mixtures.repeat(lengths, axis=1) * affinity
        responsibilities /= responsibilities.sum(axis=0)
        mixtures = (
            np.add.reduceat(responsibilities * term_weights, offsets, axis=1)
            + _MIX_FLOOR
        )
    return mixtures / mixtures.sum(
        axis=0, dtype=np.float64
    ), responsibilities * term_weights * np.sqrt(message_emphasis)


def _expected_topic_counts(
    names: list[str], messages: pa.Table, evidence: pa.Table
) -> pa.Table:
    counts = np.zeros((len(names), len(evidence)), np.int64)
    for _, term_idx, _, responsibilities in _infer_in_batches(messages, evidence):
        for topic_counts, weights in zip(counts, responsibilities):
            np.add.at(
                topic_counts,
                term_idx,
                np.ceil(weights * _FIXED_POINT_SCALE).astype(np.int64),
            )
    return pa.table({"term": evidence["term"], **dict(zip(names, counts))})


def _topic_mixtures(messages: pa.Table, evidence: pa.Table) -> pa.Table:
    mixtures = [None] * len(messages)
    for message_idx, _, batch_mixtures, _ in _infer_in_batches(messages, evidence):
        for i, mixture in zip(message_idx, batch_mixtures.T):
            mixtures[i] = mixture
    return pa.table(
        {"uuid": messages["uuid"], "mix": pa.array(mixtures, pa.list_(pa.float64()))}
    )
