"""Evaluate trigram models on held-out text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from mailquarry.operators.corpus import split_sentences
from mailquarry.operators.trigrams import (
    STATE_COLUMNS,
    TRIGRAM_COLUMNS,
    count_trigrams,
    explode_trigrams,
)
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.joins import find_hot_keys, lookup_join
from mailquarry.plans.sizing import estimate_num_partitions

# Target text size per task. The trigrams that the task sorts are about 30 times larger.
_TEXT_BYTES = 4 << 20


def leave_one_out(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score each ``text`` against the unsmoothed model of the other texts with the same ``keys``.

    Returns per-key counts of ``texts``, ``sentences``, ``trigrams``, ``unseen_trigrams`` (found in
    no other text) and ``scored_sentences`` (those with no unseen trigram), plus the ``perplexity``
    of the scored sentences' trigrams, which is null if there are none.

    Only one model is trained per key, and each text's own counts are subtracted from it. Except for
    hot keys, a key's texts are colocated in one partition to avoid shuffling trigrams.
    """
    texts = materialize(texts.withColumn("text_id", monotonically_increasing_id()))
    hot_key_hashes = find_hot_keys(
        texts.select(*keys, octet_length("text").alias("bytes"))
    )
    is_hot = xxhash64(*keys).isin(hot_key_hashes)
    sentence_scores = DataFrame.union(
        _score_sentences(_count_with_window(texts.filter(~is_hot), keys), keys),
        _score_sentences(_count_with_join(texts.filter(is_hot), keys), keys),
    )
    scored_filter = "FILTER (WHERE unseen = 0)"
    return sentence_scores.groupBy(*keys).agg(
        expr("count_if(pos = 1) AS texts"),
        expr("count(*) AS sentences"),
        expr("sum(size) AS trigrams"),
        expr("sum(unseen) AS unseen_trigrams"),
        expr(f"count(*) {scored_filter} AS scored_sentences"),
        expr(
            f"exp(-sum(log_chance) {scored_filter} / sum(size) {scored_filter}) AS perplexity"
        ),
    )


def _count_with_window(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each trigram with its count ``n`` and its state's ``total``, per key and per text."""
    trigrams = _repartition_and_explode_trigrams(texts, keys, keys).withColumn(
        "_state", xxhash64(*keys, *STATE_COLUMNS)
    )
    # The leading hash column speeds up the sort, which the last three window counts share.
    state_keys = ["_state", *keys, *STATE_COLUMNS]
    return (
        trigrams.withColumn(
            "own_total", _window_count("text_id", *STATE_COLUMNS, *keys)
        )
        .withColumn("own_n", _window_count(*state_keys, "w3", "text_id"))
        .withColumn("n", _window_count(*state_keys, "w3"))
        .withColumn("total", _window_count(*state_keys))
    )


def _count_with_join(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the same counts as ``_count_with_window`` for keys too large for one task.

    ``n`` is null for a trigram that occurs only once.
    """
    model = materialize(count_trigrams(split_sentences(texts), *keys))
    state_keys = [*keys, *STATE_COLUMNS]
    trigram_keys = [*keys, *TRIGRAM_COLUMNS]
    totals = materialize(
        model.groupBy(*state_keys).agg(F.sum("n").alias("total")).filter("total > 1")
    )
    # Most trigrams occur only once and so cannot be in another text; exclude them from the join.
    repeated = materialize(
        lookup_join(model.filter("n > 1"), totals, state_keys, census=totals)
    )
    text_counts = _repartition_and_explode_trigrams(
        texts, keys, ["text_id"]
    ).withColumns(
        {
            "own_n": _window_count("text_id", *TRIGRAM_COLUMNS),
            "own_total": _window_count("text_id", *STATE_COLUMNS),
        }
    )
    return lookup_join(
        text_counts,
        repeated,
        trigram_keys,
        "left",
        census=repeated.select(*trigram_keys, "n"),
    )


def _repartition_and_explode_trigrams(
    texts: DataFrame, keys: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Repartition materialized texts on ``partition_by``, then explode them into trigrams."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    repartitioned = texts.repartition(
        estimate_num_partitions(texts, total_bytes, _TEXT_BYTES), *partition_by
    )
    return explode_trigrams(split_sentences(repartitioned), *keys, "text_id", "pos")


def _window_count(*columns: str) -> Column:
    return count("*").over(Window.partitionBy(*columns))


def _score_sentences(counted: DataFrame, keys: Sequence[str]) -> DataFrame:
    log_p = expr("if(n > own_n, ln((n - own_n) / (total - own_total)), NULL)")
    return counted.groupBy(*keys, "text_id", "pos").agg(
        count("*").alias("size"),
        count_if(log_p.isNull()).alias("unseen"),
        F.sum(log_p).alias("log_chance"),
    )
