"""Trigram models: tables ``(w1, w2, w3, n)`` that count how often ``w3`` followed ``w1 w2``.

``(w1, w2)`` is a *state*. A sentence starts in the state of two empty words and ends at the first
empty ``w3``. Words keep their case and punctuation, and no pruning or smoothing is applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    sort_array,
    struct,
)

from mailquarry.functions.lists import argmax_by_count
from mailquarry.functions.text import padded_trigrams, tokenize_sentence
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.ordering import running_sum, top_rows

MODEL_SCHEMA = "w1 STRING, w2 STRING, w3 STRING, n BIGINT"
STATE_COLUMNS = ["w1", "w2"]
TRIGRAM_COLUMNS = ["w1", "w2", "w3"]


def explode_trigrams(sentences: DataFrame, *keys: str) -> DataFrame:
    """Explode each ``sentence`` into padded trigrams, keeping ``keys``; k words give k + 2 rows."""
    tokenized = sentences.select(*keys, tokenize_sentence("sentence").alias("words"))
    return tokenized.select(
        *keys, inline(padded_trigrams("words")).alias(*TRIGRAM_COLUMNS)
    )


def count_trigrams(sentences: DataFrame, *keys: str) -> DataFrame:
    """Train a model on a ``sentence`` column, or one model for each value of ``keys``."""
    return (
        explode_trigrams(sentences, *keys)
        .groupBy(*keys, *TRIGRAM_COLUMNS)
        .agg(count("*").alias("n"))
    )


def state_totals(model: DataFrame) -> DataFrame:
    """Return each state's ``total`` count and its number of distinct ``successors``."""
    return model.groupBy(*STATE_COLUMNS).agg(
        F.sum("n").alias("total"), count("*").alias("successors")
    )


def with_probabilities(model: DataFrame) -> DataFrame:
    """Add each transition's ``probability`` given its state. The model is scanned twice."""
    totals = materialize(state_totals(model))
    return lookup_join(
        model, totals, STATE_COLUMNS, census=totals.drop("total")
    ).select(*model.columns, (col("n") / col("total")).alias("probability"))


def with_intervals(model: DataFrame) -> DataFrame:
    """Add the cumulative count bounds ``low`` and ``high`` within each state, ordered by ``w3``."""
    cumulative = running_sum(model, STATE_COLUMNS, ["w3"], col("n"), "high")
    return cumulative.select(
        *model.columns, (col("high") - col("n")).alias("low"), "high"
    )


def transition_distribution(model: DataFrame) -> DataFrame:
    """Return every transition with its ``probability`` and its ``low`` to ``high`` interval."""
    return with_intervals(with_probabilities(model))


def successor_lists(model: DataFrame) -> DataFrame:
    """Return one row per state with its sorted ``next_words``, their ``counts`` and the ``total``.

    The arrays hold distinct words, so they grow with the author's vocabulary, not with mail volume.
    """
    grouped = model.groupBy(*STATE_COLUMNS).agg(
        sort_array(collect_list(struct("w3", "n"))).alias("next"),
        F.sum("n").alias("total"),
    )
    return grouped.select(
        *STATE_COLUMNS,
        col("next.w3").alias("next_words"),
        col("next.n").alias("counts"),
        "total"
    )


def most_likely_words(model: DataFrame) -> DataFrame:
    """Return each state's most frequent ``w3``, its ``n`` and the ``total``; ties break by ``w3``."""
    most_frequent = argmax_by_count(struct("w3", "n"), "n", "w3")
    grouped = model.groupBy(*STATE_COLUMNS).agg(
        most_frequent.alias("best"), F.sum("n").alias("total")
    )
    return grouped.select(*STATE_COLUMNS, "best.*", "total")


def top_start_words(model: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` words that most often begin a sentence; ties break lexicographically."""
    start_trigrams = model.filter((col("w1") == "") & (col("w2") == ""))
    return top_rows(
        start_trigrams.select(col("w3").alias("word"), "n"), [desc("n"), "word"], n
    )
