import math
from collections import Counter, defaultdict

import pytest

from mailquarry.operators import chains, scoring, trigrams, voices
from mailquarry.plans.checkpoints import materialize
from mailquarry.queries import markov
from tests.brute_force import TrigramModel
from tests.support import (
    assert_same_rows,
    make_df,
    make_mail_df,
    read_rows,
    rows,
)


def make_sentences_df(spark, *texts):
    return make_df(spark, "sentence_id LONG, sentence STRING", list(enumerate(texts)))


def make_prompts_df(spark, *states):
    prompts = [(i, *state) for i, state in enumerate(states)]
    return make_df(spark, "prompt_id LONG, w1 STRING, w2 STRING", prompts)


def train(spark, *texts):
    return materialize(trigrams.count_trigrams(make_sentences_df(spark, *texts)))


@pytest.fixture(scope="module")
def likes(spark):
    return train(spark, "I like gas.", "I like gas.", "I like oil.", "We like gas.")


@pytest.fixture(scope="module", params=["tiny_archive", "awkward_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def author(spark, archive):
    return TrigramModel(markov.markov_train_json(spark, archive).collect())


def test_training_counts_padded_trigrams(likes):
    assert likes.selectExpr("count(*)", "sum(n)").first() == (11, 20)
    assert rows(trigrams.top_start_words(likes)) == [(1, "I", 3), (2, "We", 1)]


def test_transition_intervals_are_contiguous_and_sorted_by_word(likes):
    transitions_df = trigrams.transition_distribution(likes).filter("probability < 1")
    assert rows(transitions_df.select("w3", "probability", "low", "high")) == [
        ("I", 3 / 4, 0, 3),
        ("We", 1 / 4, 3, 4),
        ("gas.", 2 / 3, 0, 2),
        ("oil.", 1 / 3, 2, 3),
    ]


def test_sentence_probabilities(spark, likes):
    sentences_df = make_sentences_df(
        spark, "I like gas.", "I like oil.", "We like oil.", "They like gas.", None
    )
    assert_same_rows(
        rows(scoring.sentence_probability(sentences_df, likes)),
        [
            (0, 5, 0, 0.5, math.log(0.5)),
            (1, 5, 0, 0.25, math.log(0.25)),
            (2, 5, 1, 0.0, None),
            (3, 5, 3, 0.0, None),
            (4, None, None, None, None),
        ],
    )


def test_smoothed_perplexity_is_lower_for_seen_sentences(spark, likes):
    sentences_df = make_sentences_df(
        spark, "I like gas.", "We like oil.", "Never seen before"
    )
    perplexities = [
        row[-1] for row in rows(scoring.smoothed_scores(sentences_df, likes))
    ]
    assert 1 < perplexities[0] < perplexities[1] < perplexities[2] < math.inf


def test_holdout_scores_use_leave_one_out_per_owner(spark):
    bodies = [
        "We like gas. Bye now. Ann",
        "We like gas. Ann",
        "We like gas. Ann",
        "We like oil. Ann",
    ]
    records = [
        {"sender": "ann", "body": body} for body in [*bodies, "Not signed", None]
    ]
    mail_df = make_mail_df(
        spark, *records, {"sender": "bob", "body": "Same again. Same again. Bob"}
    )
    owner_rows = [
        ("a", "ann", "Ann"),
        ("twin", "ann", "Ann"),
        ("b", "bob", "Bob"),
        ("c", "cy", "Cy"),
    ]
    owners_df = make_df(
        spark, "user_name STRING, address STRING, signature STRING", owner_rows
    )
    # "We like gas." is scored twice, with probabilities 1/2 and 2/3 * 1/2, over ten trigrams total.
    ann_scores = (3, 4, 19, 7, 2, 6 ** (1 / 10))
    expected = [("a", *ann_scores), ("twin", *ann_scores), ("b", 1, 2, 8, 8, 0, None)]
    assert_same_rows(rows(voices.owner_holdout_scores(mail_df, owners_df)), expected)


def test_random_sentences_follow_transition_probabilities(spark, archive, author):
    generated = markov.generate_random_sentences(spark, archive).collect()
    prompts = [tuple(row.values()) for row in read_rows(archive, "sentence_prompts")]
    assert_same_rows([row[:3] for row in generated], prompts)

    first_words = {}
    transition_counts = defaultdict(Counter)
    for prompt_id, w1, w2, sentence, n_words, stop_reason in generated:
        if (w1, w2) not in author.chances:
            assert (sentence, n_words, stop_reason) == (None, 0, "unknown_state")
            continue
        assert stop_reason == ("limit" if n_words == 30 else "end")
        steps = author.steps((w1, w2), sentence, ended=stop_reason == "end")
        assert n_words == sum(1 for _, word in steps if word)
        first_words[prompt_id] = steps[0][1]
        for state, word in steps:
            transition_counts[state][word] += 1
    for state, word_counts in transition_counts.items():
        for word, probability in author.chances[state].items():
            expected = word_counts.total() * probability
            assert abs(word_counts[word] - expected) <= 6 * math.sqrt(expected) + 6

    next_words = rows(markov.random_next_word(spark, archive))
    assert_same_rows(next_words, [(*row, first_words.get(row[0])) for row in prompts])


def test_length_distribution_matches_brute_force(spark, archive, author):
    expected = list(enumerate(author.length_distribution(30)))
    assert_same_rows(rows(markov.markov_length_distribution(spark, archive)), expected)


def test_expected_length_matches_brute_force(spark, archive, author):
    expected = [
        (*state, length) for state, length in author.expected_lengths(30).items()
    ]
    assert_same_rows(rows(markov.markov_expected_length(spark, archive)), expected)


def test_greedy_loops_match_brute_force(spark, archive, author):
    greedy_paths = {state: author.greedy_words(state) for state in author.chances}
    expected = [
        (*state, words is None, None if words is None else len(words))
        for state, words in greedy_paths.items()
    ]
    assert_same_rows(rows(markov.greedy_loop_states(spark, archive)), expected)


def test_best_completions_match_dijkstra(spark, archive, author):
    prompts = read_rows(archive, "sentence_prompts")
    states = {row["prompt_id"]: (row["w1"], row["w2"]) for row in prompts}
    completions = markov.most_probable_completion(spark, archive).collect()
    assert sorted(row.prompt_id for row in completions) == sorted(states)
    for prompt_id, sentence, log_probability in completions:
        state = states[prompt_id]
        if state not in author.chances:
            assert (sentence, log_probability) == (None, None)
            continue
        path_log_probability = sum(
            math.log(author.chances[s][w]) for s, w in author.steps(state, sentence)
        )
        assert log_probability == pytest.approx(path_log_probability)
        assert log_probability == pytest.approx(author.best_log_probability(state))


def test_chain_results_match_brute_force_without_broadcast_joins(
    spark, as_on_a_cluster
):
    trigrams_df = train(spark, "a b a b a b", "a b c", " a", "c")
    model = TrigramModel(trigrams_df.collect())
    expected_lengths = [
        (*state, length) for state, length in model.expected_lengths(4).items()
    ]
    assert_same_rows(rows(chains.expected_length(trigrams_df, 4)), expected_lengths)
    expected_distribution = list(enumerate(model.length_distribution(4)))
    assert_same_rows(
        rows(chains.length_distribution(trigrams_df, 4)), expected_distribution
    )
    expected_scores = [
        (*state, model.best_log_probability(state)) for state in model.chances
    ]
    completions_df = chains.most_probable_completions(
        make_prompts_df(spark, *model.chances), trigrams_df
    )
    assert_same_rows(
        rows(completions_df.drop("prompt_id", "sentence")), expected_scores
    )


def test_completes_long_sentence_without_truncation(spark):
    long_sentence = " ".join(f"w{i}" for i in range(3000))
    trigrams_df = train(spark, long_sentence, long_sentence, "short")
    completions_df = chains.most_probable_completions(
        make_prompts_df(spark, ("", "")), trigrams_df
    )
    assert_same_rows(
        rows(completions_df), [(0, "", "", long_sentence, math.log(2 / 3))]
    )
    assert ("", "", False, 3000) in rows(chains.detect_greedy_loops(trigrams_df))
