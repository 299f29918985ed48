"""Each estimate stays within its stated error bound of the exact value."""

import bisect
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from mailquarry.queries import sketches
from tests import brute_force
from tests.support import read_rows, rows


@pytest.fixture(
    scope="module", params=["large_archive", "awkward_archive", "empty_archive"]
)
def archive(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def mail(archive):
    return read_rows(archive, "mail_records")


def test_distinct_folders_and_senders(spark, archive, mail):
    mailboxes = defaultdict(list)
    for record in mail:
        fields = dict(record["mail_fields"] or ())
        mailboxes[fields.get("UserName")].append(
            (fields.get("FolderName"), record["sender"])
        )
    mailboxes.pop(None, None)

    estimates = rows(sketches.approx_mailbox_distincts(spark, archive))
    assert [row[:2] for row in estimates] == sorted(
        (u, len(m)) for u, m in mailboxes.items()
    )
    for user, _, *estimated in estimates:
        exact = [len(set(values) - {None}) for values in zip(*mailboxes[user])]
        assert estimated == pytest.approx(exact, rel=0.05)


def test_monthly_vocabulary(spark, archive, mail):
    tokens_by_month = defaultdict(list)
    for record in mail:
        if record["date_utc_epoch"] is not None:
            sent_at = datetime(1970, 1, 1) + timedelta(
                milliseconds=record["date_utc_epoch"]
            )
            tokens_by_month[sent_at.date().replace(day=1)].append(
                brute_force.tokens(record["body"])
            )

    estimates = rows(sketches.approx_monthly_vocabulary(spark, archive))
    assert [row[:2] for row in estimates] == sorted(
        (m, len(b)) for m, b in tokens_by_month.items()
    )
    cumulative_vocab = set()
    for month, _, *estimated in estimates:
        monthly_vocab = set().union(*tokens_by_month[month])
        cumulative_vocab |= monthly_vocab
        assert estimated == pytest.approx(
            [len(monthly_vocab), len(cumulative_vocab)], rel=0.05
        )


def test_frequent_terms(spark, archive, mail):
    exact = Counter(
        token for record in mail for token in brute_force.tokens(record["body"])
    )
    total = exact.total()
    estimates = rows(sketches.approx_frequent_terms(spark, archive))
    assert {term for term, n in exact.items() if n >= 0.002 * total} <= {
        row[0] for row in estimates
    }
    for term, occurrences, total_tokens in estimates:
        assert total_tokens == total
        assert exact[term] >= 0.001 * total
        assert 0 <= occurrences - exact[term] <= 0.0005 * total


def test_letter_ratio_quantiles(spark, archive, mail):
    ratios = (brute_force.letter_ratio(record["body"]) for record in mail)
    exact = sorted(ratio for ratio in ratios if ratio is not None)
    estimates = rows(sketches.approx_letter_ratio_quantiles(spark, archive))
    assert [row[0] for row in estimates] == (
        [1, 5, 25, 50, 75, 95, 99] if exact else []
    )
    for percentile, ratio, body_count in estimates:
        min_rank = bisect.bisect_left(exact, ratio) + 1
        max_rank = bisect.bisect_right(exact, ratio)
        tolerance = 0.001 * body_count + 1
        assert body_count == len(exact) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= percentile / 100 * body_count
            <= max_rank + tolerance
        )
