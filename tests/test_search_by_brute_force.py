"""Compare search and keyword queries with plain Python on synthetic mail with ties and duplicates."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from mailquarry.operators import tfidf
from mailquarry.plans import positions
from mailquarry.plans.checkpoints import materialize
from mailquarry.queries import index
from mailquarry.queries.parameters import SUBJECT
from mailquarry.sources.tables import MAIL_SCHEMA
from tests import brute_force
from tests.awkward import DAY, HOUR
from tests.brute_force import top_n_keys
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    logical_plan,
    rows,
    settings,
    shuffled_columns,
    write_archive,
    write_parquet,
)

WORDS = [
    *SUBJECT,
    *"gas gap oil price prize meter valve court flight hotel audit lease our the".split(),
]


def make_records() -> list[dict]:
    rng = random.Random(11)
    bodies = [
        " ".join(rng.choices(WORDS, k=rng.choice([2, 4, 25]))) + " regards"
        for _ in range(70)
    ]
    timestamps = [
        None,
        *(day * DAY + hour * HOUR for day in (-1, 0, 40, 70) for hour in (0, 5, 23)),
    ]
    records = [
        {
            "uuid": f"m{i}",
            "sender": rng.choice(["ann", "Ann", None]),
            "date_utc_epoch": rng.choice(timestamps),
            "body": rng.choice([*bodies, None, "42"]),
        }
        for i in range(220)
    ]
    return [
        *records,
        *records[::5],
        {**records[0], "uuid": "rare", "body": "Solitary a aaa"},
    ]


RECORDS = make_records()
REQUESTS = [
    *(
        random.Random(seed).choices([*WORDS, "regards"], k=1 + seed % 4)
        for seed in range(60)
    ),
    ["regards"],
    ["GAS", None, "gas", "Oil"],
    ["gaz", "pryce", "your"],
    ["gas oil"],
    [" gas", ""],
    [None],
    [],
    None,
]
REFERENCE_INDEX = brute_force.TfidfIndex(RECORDS, tfidf.STOP_WORDS)
EXPECTED_HITS = REFERENCE_INDEX.totals(SUBJECT, REFERENCE_INDEX.summaries)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("searched"),
        mail_records=RECORDS,
        search_requests=list(enumerate(REQUESTS)),
        term_probes=list(enumerate(["gaz", "our", None])),
    )


@pytest.fixture(params=[{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def either_plan(spark, request):
    with settings(spark, request.param):
        yield


def normalize_terms(terms: list | None) -> set[str]:
    return {term.lower() for term in terms or [] if term is not None}


def span(timestamps: list[int]) -> tuple:
    return min(timestamps, default=None), max(timestamps, default=None)


def test_bodies_are_tokenized_once_and_never_shuffled(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    def materialize_spy(df):
        steps.append(df)
        return materialize(df)

    hot_record = next(record for record in RECORDS if record["uuid"] in EXPECTED_HITS)
    steps = []
    records = RECORDS + [hot_record] * (len(RECORDS) // 2)
    mail = spark.read.parquet(write_parquet(tmp_path / "mail", MAIL_SCHEMA, records))
    monkeypatch.setattr(tfidf, "materialize", materialize_spy)
    monkeypatch.setattr(positions, "materialize", materialize_spy)
    corpus = tfidf.count_tokens_and_fit_weights(mail)
    steps.append(corpus.scores())
    expected = brute_force.TfidfIndex(records, tfidf.STOP_WORDS).scores
    assert_same_rows(
        rows(steps[-1]),
        [(u, *score) for u in expected for score in expected[u].items()],
    )
    assert sum(logical_plan(step).count("lower(") for step in steps) == 1
    assert rows(tfidf.fit_weights(mail)) == rows(corpus.weights)
    shuffled = set().union(*map(shuffled_columns, steps))
    assert "uuid" in shuffled and "body" not in shuffled


def test_sender_keywords(spark, archive):
    expected = []
    for sender in ("ann", "Ann"):
        sender_scores = [
            s
            for uuid, s in REFERENCE_INDEX.scores.items()
            if REFERENCE_INDEX.messages[uuid]["sender"] == sender
        ]
        totals = sum(map(Counter, sender_scores), Counter())
        for rank, term in enumerate(top_n_keys(totals, 10, decimals=6), 1):
            expected.append(
                (
                    sender,
                    rank,
                    term,
                    totals[term],
                    sum(term in scores for scores in sender_scores),
                )
            )
    assert_same_rows(rows(index.sender_keywords(spark, archive)), expected)


def test_keyword_first_seen(spark, archive):
    uuids_by_term, expected = defaultdict(list), []
    for uuid, summary in REFERENCE_INDEX.summaries.items():
        for term in summary:
            uuids_by_term[term].append(uuid)
    for term, uuids in uuids_by_term.items():
        timestamps = REFERENCE_INDEX.times(uuids)
        monthly_counts = Counter(
            (date(1970, 1, 1) + timedelta(t // DAY)).replace(day=1) for t in timestamps
        )
        (peak_month,) = top_n_keys(monthly_counts, 1)
        expected.append(
            (
                term,
                len(uuids),
                *span(timestamps),
                peak_month,
                monthly_counts[peak_month],
            )
        )
    assert rows(index.keyword_first_seen(spark, archive)) == sorted(expected)


def test_document_frequency_includes_duplicates_and_short_tokens(spark, archive):
    doc_freqs = Counter(
        token for record in RECORDS for token in set(brute_force.tokens(record["body"]))
    )
    expected = [
        (term, count, 3 if term == "aaa" else 1) for term, count in doc_freqs.items()
    ]
    assert rows(index.document_frequency(spark, archive)) == sorted(expected)
    assert rows(index.single_document_terms(spark, archive)) == [
        (len(RECORDS), len(doc_freqs), 3)
    ]
