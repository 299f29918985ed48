"""Score ``(sentence_id, sentence)`` rows by their likelihood under a trigram model.

Probabilities are accumulated in log space to avoid underflow on long sentences. A null sentence
gets null scores.
"""

import functools
import math
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    when,
    zeroifnull,
)

from mailquarry.operators.trigrams import (
    STATE_COLUMNS,
    TRIGRAM_COLUMNS,
    explode_trigrams,
    with_probabilities,
)
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.sizing import repartition_if_small

# Smaller probabilities are reported as 0, since doubles lose precision in that range.
MIN_PROBABILITY = 1e-300

# Grouping columns for each marginal sum of ``n`` that smoothing needs.
_MARGINAL_KEYS = {
    "trigram": TRIGRAM_COLUMNS,
    "state": STATE_COLUMNS,
    "bigram": ["w2", "w3"],
    "previous_word": ["w2"],
    "word": ["w3"],
}


def sentence_probability(sentences: DataFrame, model: DataFrame) -> DataFrame:
    """Compute each sentence's unsmoothed probability under the model.

    Returns ``n_trigrams``, ``n_unseen``, ``probability`` and ``log_probability``. A single unseen
    trigram makes the probability 0 and the log probability null.
    """
    trigrams = _explode_sentence_trigrams(sentences)
    log_probs = with_probabilities(model).select(
        *TRIGRAM_COLUMNS, log("probability").alias("log_p")
    )
    sentence_totals = (
        lookup_join(
            trigrams,
            materialize(log_probs),
            TRIGRAM_COLUMNS,
            "left",
            row_id="sentence_id",
        )
        .groupBy("sentence_id")
        .agg(
            count("*").cast("int").alias("n_trigrams"),
            count_if(col("log_p").isNull()).cast("int").alias("n_unseen"),
            F.sum("log_p").alias("log_p"),
        )
    )
    log_p = when(col("n_unseen") == 0, col("log_p"))
    probability = when(log_p >= math.log(MIN_PROBABILITY), exp(log_p)).otherwise(0.0)
    scores = sentence_totals.withColumns(
        {"probability": probability, "log_probability": log_p}
    )
    return _append_unscored_sentences(scores.drop("log_p"), sentences)


def smoothed_scores(sentences: DataFrame, model: DataFrame) -> DataFrame:
    """Compute ``n_trigrams``, ``log_probability`` and ``perplexity``, smoothed to stay finite.

    A trigram's probability is the mean of its trigram, bigram and add-one unigram estimates. An
    unseen context backs off to the next shorter one.
    """
    trigrams = _explode_sentence_trigrams(sentences)
    log_probs = _interpolate(
        materialize(trigrams.select(*TRIGRAM_COLUMNS).distinct()), model
    )
    scores = (
        lookup_join(
            trigrams, materialize(log_probs), TRIGRAM_COLUMNS, row_id="sentence_id"
        )
        .groupBy("sentence_id")
        .agg(
            count("*").cast("int").alias("n_trigrams"),
            F.sum("log_p").alias("log_probability"),
        )
        .withColumn("perplexity", exp(-col("log_probability") / col("n_trigrams")))
    )
    return _append_unscored_sentences(scores, sentences)


def _interpolate(trigrams: DataFrame, model: DataFrame) -> DataFrame:
    """Add the smoothed ``log_p`` to distinct trigrams."""
    grouped_counts = materialize(
        model.groupingSets(_MARGINAL_KEYS.values(), *TRIGRAM_COLUMNS).agg(
            F.sum("n").alias("n")
        )
    )
    marginals = {
        name: _select_marginal(grouped_counts, keys).toDF(*keys, name)
        for name, keys in _MARGINAL_KEYS.items()
    }
    joined = trigrams
    for name, keys in _MARGINAL_KEYS.items():
        key_weights = trigrams.select(*keys, lit(1))
        joined = lookup_join(joined, marginals[name], keys, "left", census=key_weights)

    smoothed_total = (
        marginals["word"].agg(zeroifnull(F.sum("word")) + count("*") + 1).scalar()
    )
    p1 = (zeroifnull("word") + 1) / smoothed_total
    p2 = coalesce(zeroifnull("bigram") / col("previous_word"), p1)
    p3 = coalesce(zeroifnull("trigram") / col("state"), p2)
    return joined.select(*TRIGRAM_COLUMNS, log((p1 + p2 + p3) / 3).alias("log_p"))


def _select_marginal(grouped_counts: DataFrame, keys: list[str]) -> DataFrame:
    conditions = (
        col(column).isNotNull() == (column in keys) for column in TRIGRAM_COLUMNS
    )
    return grouped_counts.filter(functools.reduce(operator.and_, conditions)).select(
        *keys, "n"
    )


def _explode_sentence_trigrams(sentences: DataFrame) -> DataFrame:
    return explode_trigrams(repartition_if_small(sentences), "sentence_id")


def _append_unscored_sentences(scores: DataFrame, sentences: DataFrame) -> DataFrame:
    unscored = sentences.filter(col("sentence").isNull()).select("sentence_id")
    return scores.unionByName(unscored, allowMissingColumns=True)
