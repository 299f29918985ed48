"""TF-IDF scores computed with minimal shuffling match the brute-force reference."""

import random
import re

import pytest

from mailquarry.operators import tfidf
from tests import brute_force
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    final_plan,
    make_mail_df,
    rows,
    settings,
)

# Synthetic bodies, each covering a different case for the most frequent token.
EDGE_CASE_TOP_TERM_BODIES = [
    "budget budget budget audit",
    "the the the the budget budget audit",
    "unshared unshared unshared budget budget audit",
    "loooooong loooooong loooooong budget audit",
    "loooooong budget",
    "aardvark aardvark budget budget audit",
    "seldom seldom seldom budget",
    "seldom audit",
    "alone alone",
    "the the",
    "",
    None,
]


def make_synthetic_mail() -> list[dict]:
    rng = random.Random(8)
    words = [f"{a}{b}ing" for a in "bcdfg" for b in "aeiou"]
    bodies = EDGE_CASE_TOP_TERM_BODIES + [
        " ".join(rng.choices([*words, "budget"], k=20)) for _ in range(300)
    ]
    records = [{"uuid": f"m{n}", "body": body} for n, body in enumerate(bodies)]
    return records + [{"uuid": "copied", "body": "twice twice twice budget"}] * 2


@pytest.mark.parametrize("session_settings", [{}, NO_BROADCAST], ids=["whole", "split"])
def test_scores_match_brute_force_for_any_top_token(spark, session_settings):
    records = make_synthetic_mail()
    reference = brute_force.TfidfIndex(records, tfidf.STOP_WORDS)
    expected = [
        (uuid, *entry)
        for uuid, term_scores in reference.scores.items()
        for entry in term_scores.items()
    ]
    with settings(spark, session_settings):
        corpus = tfidf.count_tokens_and_fit_weights(make_mail_df(spark, *records))
        assert_same_rows(rows(corpus.scores_in_place()), expected)


def test_low_shuffle_postings_match_standard_postings_with_external_weights(spark):
    weights = tfidf.fit_weights(
        make_mail_df(spark, "audit seldom", "audit seldom the", "the")
    )
    token_counts = tfidf.materialize_token_counts(
        make_mail_df(spark, *EDGE_CASE_TOP_TERM_BODIES)
    )
    expected = rows(tfidf.postings(token_counts, weights))
    assert (
        expected
        and rows(tfidf.build_postings_low_shuffle(token_counts, weights)) == expected
    )


def test_only_messages_with_out_of_vocabulary_top_token_are_shuffled(spark):
    scores = tfidf.count_tokens_and_fit_weights(
        make_mail_df(spark, *make_synthetic_mail())
    ).scores_in_place()
    final_plan(scores)
    formatted_plan = spark._jvm.PythonSQLUtils.explainString(
        scores._jdf.queryExecution(), "formatted"
    )
    # The three shuffled messages have the top tokens "unshared", "loooooong" and "alone".
    assert re.findall(r"ShuffleQueryStage .*rowCount=(\d+)", formatted_plan) == ["3"]


def test_empty_archive_has_no_scores(spark):
    assert (
        rows(tfidf.count_tokens_and_fit_weights(make_mail_df(spark)).scores_in_place())
        == []
    )
