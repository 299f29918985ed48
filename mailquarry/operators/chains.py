"""Compute exact properties of the sentences a trigram model generates, over all possible paths.

The model is a Markov chain. Each result is computed by propagating one value per state forwards or
backwards along the transitions, with one join and one aggregation per word.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    struct,
    trim,
    when,
)

from mailquarry.functions.lists import collect_sorted_list
from mailquarry.operators.generation import MAX_WORDS
from mailquarry.operators.trigrams import STATE_COLUMNS, most_likely_words, state_totals
from mailquarry.plans.checkpoints import materialize, replace_checkpoint
from mailquarry.plans.graphs import follow_pointers, trace_paths
from mailquarry.plans.joins import lookup_join, prepare_repeated_join

# The terminal state, reached by an empty ``w3``. The model's own states have non-negative IDs.
END_STATE = -1

_STEPS_PER_CHECKPOINT = 6


@dataclass(frozen=True)
class Chain:
    """A Markov chain with integer state IDs, which keep rows narrow across the many shuffles.

    ``states`` is ``(w1, w2, state)`` and ``steps`` holds the transitions as
    ``(state, next_state, probability, w3)``.
    """

    states: DataFrame
    steps: DataFrame

    @classmethod
    def of(cls, model: DataFrame) -> "Chain":
        """Assign state IDs and materialize the states and transitions of a trained model."""
        states_with_ids = state_totals(model).withColumn(
            "state", monotonically_increasing_id()
        )
        states = materialize(states_with_ids)
        targets = states.filter(col("w2") != "").select(*STATE_COLUMNS, "state")
        transitions = lookup_join(
            lookup_join(
                model,
                states,
                STATE_COLUMNS,
                census=states.select(*STATE_COLUMNS, "successors"),
            ),
            targets.toDF("w2", "w3", "next_state"),
            ["w2", "w3"],
            "left",
            census=model.select("w2", "w3", lit(1)),
        ).select(
            "state",
            coalesce("next_state", lit(END_STATE)).alias("next_state"),
            (col("n") / col("total")).alias("probability"),
            "w3",
        )
        return cls(states.select(*STATE_COLUMNS, "state"), materialize(transitions))

    def with_tail(self, length: int) -> DataFrame:
        """Return the transitions extended with a tail of ``length`` states after ``END_STATE``.

        The tail counts down from ``END_STATE`` to the absorbing state ``END_STATE - length``.
        """
        absorbing_state = END_STATE - length
        tail = self.steps.sparkSession.range(
            absorbing_state, END_STATE + 1, numPartitions=1
        )
        return self.steps.union(
            tail.selectExpr("id", f"greatest(id - 1, {absorbing_state})", "1D", "''")
        )


def length_distribution(model: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Return the ``probability`` of each sentence length ``n_words``, from 0 to ``max_words``."""
    chain = Chain.of(model)
    # Probability mass keeps moving along the tail, so its position records when the sentence ended.
    join_outgoing = prepare_repeated_join(chain.with_tail(max_words), ["state"])
    target = col("next_state").alias("state")
    inflow = F.sum(col("mass") * col("probability")).alias("mass")

    initial = chain.states.filter("w1 = '' AND w2 = ''").select(
        "state", lit(1.0).alias("mass")
    )
    final = _iterate_with_checkpoints(
        initial,
        lambda mass: join_outgoing(mass).groupBy(target).agg(inflow),
        max_words + 1,
    )

    mass_by_length = final.filter(col("state") <= END_STATE).select(
        col("state") - END_STATE + max_words, "mass"
    )
    all_lengths = initial.select(explode(sequence(lit(0), lit(max_words))), lit(0.0))
    return (
        all_lengths.union(mass_by_length)
        .toDF("n_words", "mass")
        .groupBy(col("n_words").cast("int").alias("n_words"))
        .agg(F.sum("mass").alias("probability"))
    )


def expected_length(model: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Return each state's ``expected_words`` until the sentence ends or gains ``max_words`` words."""
    chain = Chain.of(model)
    transitions = chain.with_tail(0)
    join_incoming = prepare_repeated_join(transitions, ["next_state"])
    remaining_words = when(col("next_state") == END_STATE, 0.0).otherwise(
        1 + col("expected_words")
    )
    expectation = F.sum(col("probability") * remaining_words).alias("expected_words")

    def update_expectations(values: DataFrame) -> DataFrame:
        return (
            join_incoming(values.toDF("next_state", "expected_words"))
            .groupBy("state")
            .agg(expectation)
        )

    final = _iterate_with_checkpoints(
        transitions.select("state", lit(0.0)).distinct(), update_expectations, max_words
    )
    capped = least("expected_words", lit(float(max_words))).alias("expected_words")
    return chain.states.join(final.toDF("state", "expected_words"), "state").select(
        *STATE_COLUMNS, capped
    )


def most_probable_completions(prompts: DataFrame, model: DataFrame) -> DataFrame:
    """Add each prompt's most probable complete ``sentence`` and its ``log_probability``, or nulls.

    Sentence length is unbounded. Paths are reconstructed only for the prompts' states.
    """
    chain = Chain.of(model)
    best_steps = materialize(_shortest_path_steps(chain))
    prompt_states = materialize(
        chain.states.join(
            prompts.select(*STATE_COLUMNS).distinct(), STATE_COLUMNS, "semi"
        )
    )
    paths = trace_paths(
        prompt_states.selectExpr("state AS start"),
        best_steps.selectExpr("state AS node", "next_state AS next"),
    )
    suffixes = (
        lookup_join(paths, best_steps.withColumnRenamed("state", "node"), ["node"])
        .groupBy(col("start").alias("state"))
        .agg(
            collect_sorted_list("w3", "place").alias("words"),
            (0 - F.max("cost")).alias("log_probability"),
        )
    )
    sentence = trim(concat_ws(" ", "w2", "words")).alias("sentence")
    completions = prompt_states.join(suffixes, "state").select(
        *STATE_COLUMNS, sentence, "log_probability"
    )
    return lookup_join(prompts, materialize(completions), STATE_COLUMNS, "left").select(
        *prompts.columns, "sentence", "log_probability"
    )


def detect_greedy_loops(model: DataFrame) -> DataFrame:
    """Return whether greedy decoding from each state ``loops`` forever, or its ``words_to_end``."""
    next_state = struct(col("w2").alias("w1"), col("w3").alias("w2"))
    pointers = most_likely_words(model).select(
        struct(*STATE_COLUMNS).alias("node"),
        when(col("w3") != "", next_state).alias("next"),
    )
    return follow_pointers(pointers).selectExpr(
        "node.*", "distance IS NULL AS loops", "distance AS words_to_end"
    )


def _shortest_path_steps(chain: Chain) -> DataFrame:
    """Return the first transition and ``cost`` (-ln p) of each state's most probable path to the end.

    A run of single-successor states has zero cost and can be as long as a message, so these runs
    are contracted first: every transition is pointed at the ``fork`` where its run ends.
    """
    run_pointers = (
        chain.with_tail(0)
        .groupBy(col("state").alias("node"))
        .agg(
            expr("if(count(*) = 1, nullif(min(next_state), min(state)), NULL) AS next")
        )
    )
    forks = follow_pointers(run_pointers).selectExpr(
        "node AS next_state", "end AS fork"
    )
    transitions = materialize(
        lookup_join(chain.with_tail(0), forks, ["next_state"]).withColumn(
            "step_cost", 0 - log("probability")
        )
    )
    branch_edges = transitions.filter(
        (col("probability") < 1) | (col("state") == END_STATE)
    )
    remaining_costs = _shortest_path_costs(branch_edges).selectExpr(
        "state AS fork", "cost AS rest"
    )
    return (
        lookup_join(
            transitions.filter(col("state") != END_STATE), remaining_costs, ["fork"]
        )
        .groupBy("state")
        .agg(expr("min(struct(step_cost + rest AS cost, w3, next_state)) AS best"))
        .select("state", "best.*")
    )


def _shortest_path_costs(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each ``state`` to ``END_STATE`` using Bellman-Ford.

    ``edges`` is ``(state, fork, step_cost)``. After k relaxations, the shortest paths of up to k
    edges are known. If none of them uses all k edges, no longer path can be cheaper.
    """
    join_incoming = prepare_repeated_join(
        edges.select("state", "fork", "step_cost"), ["fork"]
    )
    min_cost_aggs = [
        expr("min(step_cost + cost) AS cost"),
        expr(f"min_by(steps + int(state != {END_STATE}), step_cost + cost) AS steps"),
    ]

    def relax(paths: DataFrame) -> DataFrame:
        return (
            join_incoming(paths.toDF("fork", "cost", "steps"))
            .groupBy("state")
            .agg(*min_cost_aggs)
        )

    paths = edges.filter(col("state") == END_STATE).selectExpr(
        "state", "0D AS cost", "0 AS steps"
    )
    num_relaxations = 0
    while not paths.filter(col("steps") == num_relaxations).isEmpty():
        paths = _iterate_with_checkpoints(paths, relax, _STEPS_PER_CHECKPOINT)
        num_relaxations += _STEPS_PER_CHECKPOINT
    return paths


def _iterate_with_checkpoints(
    df: DataFrame, step: Callable[[DataFrame], DataFrame], num_iterations: int
) -> DataFrame:
    checkpoint = df
    for iteration in range(1, num_iterations + 1):
        df = step(df)
        if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == num_iterations:
            df = checkpoint = replace_checkpoint(checkpoint, df)
    return df
