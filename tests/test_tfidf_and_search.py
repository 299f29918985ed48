import math
from collections import Counter

import pytest

from mailquarry.operators import keywords, search, tfidf
from mailquarry.sources.tables import read_table
from tests import brute_force
from tests.awkward import DAY, HOUR, OTHER_BODIES, SIGNED_BODIES
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    final_plan,
    logical_plan,
    make_mail_df,
    rows,
    settings,
)


@pytest.fixture(scope="module")
def mail(spark):
    return make_mail_df(
        spark,
        "Gas gas price, the FBI!",
        "gas price price zzzzz ok",
        "FBI investigation zzzzz the the the",
        "investigation: gas2gas ok unique unique unique",
        "12345",
    )


@pytest.fixture(scope="module")
def weights(mail):
    return tfidf.fit_weights(mail)


def test_vocabulary_applies_every_token_filter(weights):
    terms = tfidf.vocabulary(weights).select("term", "df")
    assert rows(terms) == [("fbi", 2), ("gas", 3), ("investigation", 2), ("price", 2)]


def test_stop_words_are_configurable(mail):
    terms = tfidf.vocabulary(tfidf.fit_weights(mail, ["gas", "price"])).select("term")
    assert rows(terms) == [("fbi",), ("investigation",), ("the",)]


def test_scores_count_all_records_but_only_vocabulary_terms(mail, weights):
    rare_idf = math.log(5 / 2)
    common_idf = math.log(5 / 3)
    assert_same_rows(
        rows(tfidf.score(mail, weights)),
        [
            ("m1", "fbi", 0.75 * rare_idf),
            ("m1", "gas", common_idf),
            ("m1", "price", 0.75 * rare_idf),
            ("m2", "gas", 0.75 * common_idf),
            ("m2", "price", rare_idf),
            ("m3", "fbi", rare_idf),
            ("m3", "investigation", rare_idf),
            ("m4", "gas", common_idf),
            ("m4", "investigation", 0.75 * rare_idf),
        ],
    )


def test_token_counts_match_brute_force(spark):
    bodies = SIGNED_BODIES + OTHER_BODIES + ["gas gasp gas gasp gasps " * 5000]
    token_counts = tfidf.count_message_tokens(make_mail_df(spark, *bodies))
    assert {uuid: dict(counts or []) for uuid, counts in token_counts.collect()} == {
        f"m{i}": Counter(token for token in brute_force.tokens(body) if len(token) > 2)
        for i, body in enumerate(bodies, 1)
    }


def test_summaries_break_ties_by_term(mail, weights):
    assert rows(keywords.summaries(tfidf.score(mail, weights), n=2)) == [
        ("m1", ["fbi", "price"]),
        ("m2", ["price", "gas"]),
        ("m3", ["fbi", "investigation"]),
        ("m4", ["investigation", "gas"]),
    ]


def test_summaries_shuffle_and_tokenize_mail_once(mail, weights):
    summaries = keywords.summaries(tfidf.score(mail, weights))
    assert final_plan(summaries).count("Exchange hashpartitioning") == 1
    assert logical_plan(summaries).count("lower(") == 1


def test_scores_are_unchanged_when_vocabulary_is_not_broadcast(spark, small_archive):
    mail = read_table(spark, small_archive, "mail_records")
    weights = tfidf.fit_weights(mail)
    expected = rows(tfidf.score(mail, weights))
    with settings(spark, NO_BROADCAST):
        scores = tfidf.score(mail, weights)
        assert rows(scores) == expected
        assert "Exchange" not in final_plan(scores).partition("Union")[0]


def test_find_hits_requires_all_terms_ignoring_order_and_case(mail, weights):
    hits = search.find_hits(mail, weights, ["Investigation", "FBI", "fbi"])
    assert rows(hits) == [("m3", ["fbi", "investigation"])]
    assert rows(search.find_hits(mail, weights, ["investigatio"])) == []


@pytest.mark.parametrize("terms", [[], "fbi"])
def test_find_hits_requires_non_empty_term_list(mail, weights, terms):
    with pytest.raises(ValueError, match="at least one term"):
        search.find_hits(mail, weights, terms)


def test_find_hits_matches_only_summary_terms(spark):
    filler_text = " ".join(f"word{letter}" for letter in "abcdefghij")
    mail = make_mail_df(
        spark, f"{filler_text} {filler_text} zebra", filler_text, "zebra", ""
    )
    assert rows(search.find_hits(mail, tfidf.fit_weights(mail), ["zebra"])) == [
        ("m3", ["zebra"])
    ]


def test_span_bounds_are_exclusive_and_first_day_depends_on_time_zone(spark):
    timestamps = [
        9 * HOUR,
        10 * HOUR,
        11 * HOUR,
        DAY + 4 * HOUR,
        2 * DAY + 10 * HOUR,
        None,
    ]
    mail = make_mail_df(
        spark, *({"date_utc_epoch": timestamp} for timestamp in timestamps)
    )
    span = search.HitSpan(2, timestamps[1], timestamps[4])
    assert rows(search.filter_within_span(mail, span).select("uuid")) == [
        ("m3",),
        ("m4",),
    ]
    assert rows(search.filter_first_hit_day(mail, span).select("uuid")) == [("m3",)]
    assert search.filter_first_hit_day(mail, span, "America/Chicago").count() == 2


def test_undated_hits_have_no_span_and_no_digest(mail, weights):
    span = search.compute_hit_span(mail, weights, ["fbi"])
    assert span == search.HitSpan(2, None, None)
    assert rows(search.digest(search.filter_first_hit_day(mail, span), weights)) == []
