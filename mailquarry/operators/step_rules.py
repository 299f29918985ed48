"""Sentence generation with a user-defined rule for selecting the next word.

A *rule* is a function ``rule(walks, successors)`` that returns one row per walk, with its selected
successor. It is applied to all walks at once, as a DataFrame with these columns:

* ``prompt``: the prompt's row, whose ``prompt_id`` is unique.
* ``w1``, ``w2`` and ``total``: the state, and the sum of its successors' counts.
* ``words``: the words generated so far. ``taken`` has their trigrams ``(w1, w2, w3, n, low)``.

``Successors`` has two selection methods, and neither collects a state's successors into one row::

    def shortest_new_word(walks, successors):
        is_new = ~F.array_contains("words", F.col("w3"))
        return successors.first_by(walks, F.length("w3"), where=is_new)
"""

import contextlib
import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from mailquarry.operators import generation
from mailquarry.operators.trigrams import STATE_COLUMNS
from mailquarry.plans.checkpoints import materialize, release_checkpoints
from mailquarry.plans.joins import find_hot_keys, lookup_join, standing_join
from mailquarry.plans.sizing import fits_broadcast

_CHOICE_COLUMNS = ["w3", "n", "low", "next_total", "next_width"]
# Number of steps between checkpoints. Rules may build large expressions and may shuffle.
_STEPS_PER_PASS = 5


class Successors:
    """A rule's interface to the model: each state's successors ``w3`` and their counts ``n``.

    Cumulative counts in ``w3`` order assign each successor the range ``[low, low + n)``, and a
    *ticket* is an index into these ranges. Both methods add the selected successor's columns to the
    walks, or nulls if none is selected.
    """

    def __init__(
        self, join_factory: Callable[[tuple[str, ...]], generation.Step]
    ) -> None:
        self._join_on = functools.cache(join_factory)

    def holding(self, walks: DataFrame, ticket: Column) -> DataFrame:
        """Select the successor whose range contains ``ticket``. Cost is independent of fan-out."""
        with_slot = walks.withColumn("ticket", ticket).withColumn(
            "slot", expr("if(ticket >= 0 AND ticket < total, ticket div width, NULL)")
        )
        candidates = self._join_on(tuple(generation.SLOT))(with_slot)
        return candidates.filter("w3 IS NULL OR (low <= ticket AND ticket < low + n)")

    def first_by(
        self, walks: DataFrame, *order: Column, where: Column | None = None
    ) -> DataFrame:
        """Select the first successor matching ``where``, by ascending ``order`` and then ``w3``.

        The expressions are evaluated for every (walk, successor) pair, so the cost grows with the
        number of successors.
        """
        is_eligible = isnotnull("w3") if where is None else isnotnull("w3") & where
        choice = min_by(
            struct(*_CHOICE_COLUMNS), when(is_eligible, struct(*order, "w3"))
        )
        candidates = self._join_on(tuple(STATE_COLUMNS))(walks)
        selected = candidates.groupBy(*walks.columns).agg(choice.alias("choice"))
        return selected.select(*walks.columns, "choice.*")


StepRule = Callable[[DataFrame, Successors], DataFrame]


def generate_sentences_by_rule(
    prompts: DataFrame,
    model: DataFrame,
    rule: StepRule,
    max_words: int = generation.MAX_WORDS,
) -> DataFrame:
    """Run ``generation.walk`` from each prompt, using ``rule`` to select each next word.

    A walk stops with the reason "stuck" if the rule selects no successor. A small model is
    broadcast. A large one is partitioned once, with its hot states split across partitions, and
    only the walks are shuffled after that.
    """
    states, transitions = generation.lottery(model)
    initial_walks = lookup_join(
        generation.start_walks(prompts), states, STATE_COLUMNS, "left"
    )
    empty_trigrams_sql = "CAST(array() AS ARRAY<STRUCT<w1 STRING, w2 STRING, w3 STRING, n LONG, low LONG>>)"
    initial_walks = materialize(
        initial_walks.withColumn("taken", expr(empty_trigrams_sql))
    )

    with contextlib.ExitStack() as stack:

        def build_join(keys: tuple[str, ...]) -> generation.Step:
            lookup_df = (
                transitions if "slot" in keys else transitions.filter("is_first_slot")
            )
            lookup_df = lookup_df.withColumn("n", expr("high - low")).select(
                *keys, *_CHOICE_COLUMNS
            )
            if fits_broadcast(lookup_df, keys):
                return generation.broadcast_join(lookup_df, list(keys))
            is_hot = _is_hot_key(initial_walks, states, transitions, keys, max_words)
            return stack.enter_context(standing_join(lookup_df, keys, is_hot, "prompt"))

        step = functools.partial(_advance_walks, rule, Successors(build_join))
        sentences = generation.walk(initial_walks, step, max_words, _STEPS_PER_PASS)
    release_checkpoints(initial_walks, transitions)
    return sentences


def never_reuse_trigram(walks: DataFrame, successors: Successors) -> DataFrame:
    """Sample a trigram by weight without replacement, deterministically for each prompt.

    ``prompt_id`` modulo the state's remaining total is an index into the unused tickets. Skipping
    the used ranges converts it to a ticket in the state's full range.
    """
    state_trigrams_sql = "filter(taken, trigram -> trigram.w1 = w1 AND trigram.w2 = w2)"
    used_ranges_sql = f"sort_array(transform({state_trigrams_sql}, trigram -> struct(trigram.low AS low, trigram.n AS n)))"
    remaining_sql = "aggregate(used, total, (rest, gone) -> rest - gone.n)"
    with_remaining = walks.withColumn("used", expr(used_ranges_sql)).withColumn(
        "remaining", expr(remaining_sql)
    )
    index_sql = "if(remaining > 0, pmod(prompt.prompt_id, remaining), NULL)"
    ticket_sql = f"aggregate(used, {index_sql}, (at, gone) -> if(gone.low <= at, at + gone.n, at))"
    return successors.holding(with_remaining, expr(ticket_sql))


def likeliest_new_word(walks: DataFrame, successors: Successors) -> DataFrame:
    """Select the most frequent successor the walk has not generated yet, which prevents loops."""
    return successors.first_by(
        walks, -col("n"), where=~expr("array_contains(words, w3)")
    )


RULES: dict[str, StepRule] = {
    "never-reuse-trigram": never_reuse_trigram,
    "likeliest-new-word": likeliest_new_word,
}


def _advance_walks(
    rule: StepRule, successors: Successors, walks: DataFrame
) -> DataFrame:
    return rule(walks.withColumn("words", col("taken.w3")), successors).selectExpr(
        *("prompt", *STATE_COLUMNS, "sentence", "n_words", "w3"),
        "coalesce(stop_reason, if(w3 IS NULL AND total > 0, 'stuck', NULL)) AS stop_reason",
        "concat(taken, array(struct(w1, w2, w3, n, low))) AS taken",
        "next_total AS total",
        "next_width AS width",
    )


def _is_hot_key(
    initial_walks: DataFrame,
    states: DataFrame,
    transitions: DataFrame,
    keys: tuple[str, ...],
    max_words: int,
) -> Column:
    """Return whether a join key is shared by so many walks that it must be split across tasks."""
    hot_key_hashes = generation.crowded_states(
        initial_walks, states, transitions, max_words
    )
    if "slot" not in keys:
        hot_key_hashes += find_hot_keys(states.drop("width")) + find_hot_keys(
            initial_walks.select(*STATE_COLUMNS, lit(1))
        )
    return (
        isnull("w2") | isnull(keys[-1]) | xxhash64(*STATE_COLUMNS).isin(hot_key_hashes)
    )
