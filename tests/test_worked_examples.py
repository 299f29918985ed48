"""Test queries on small synthetic datasets against hand-calculated results."""

import json
import math
from datetime import datetime

import pytest

from mailquarry.jobs import archive as archive_jobs
from mailquarry.queries import folders, markov, prose, records, senders, timeline, words
from mailquarry.queries.parameters import AUTHOR
from mailquarry.sources import store
from mailquarry.sources.tables import table_location
from tests.awkward import DAY, HOUR, NEW_YEAR_2018
from tests.support import assert_same_rows, rows, write_archive

ARRIVED_AT = datetime(2019, 10, 1)
DUPLICATED_RECORD = (
    "a",
    "ann@x",
    5,
    {"UserName": "ann", "FolderName": "in"},
    2,
    "It is\n\n it_s é9!",
)
MAILBOX_TABLES = {
    "mail_records": [
        DUPLICATED_RECORD,
        DUPLICATED_RECORD,
        (
            "b",
            "ANN@x",
            None,
            {"UserName": "ann", "FolderName": None, "é": "😀 "},
            5,
            "",
        ),
        ("c", None, 7, {"username": "ann"}, None, None),
        ("d", None, 9, {"UserName": "cy"}, None, "?"),
    ],
    "mail_arrivals": [
        (1, ARRIVED_AT, "a", None, None, {"FolderName": "out"}),
        (2, ARRIVED_AT, "a", None, None, {"FolderName": "Zoo"}),
        (3, ARRIVED_AT, "e"),
    ],
    "mailbox_owners": [
        ("ann", "ann@x"),
        ("twin", "ann@x"),
        ("cy", None),
        ("idle", "idle@x"),
    ],
    "message_requests": [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, "c")],
}
MAILBOX_RESULTS = {
    records.mail_field_entries: [
        *[("a", "UserName", "ann", 3), ("a", "FolderName", "in", 2)] * 2,
        ("b", "UserName", "ann", 3),
        ("b", "FolderName", None, None),
        ("b", "é", "😀 ", 2),
        ("c", "username", "ann", 3),
        ("d", "UserName", "cy", 2),
    ],
    records.lookup_by_uuid: [
        (1, "a", 2, "ann@x", 5, DUPLICATED_RECORD[-1]),
        (2, "a", 2, "ann@x", 5, DUPLICATED_RECORD[-1]),
        (3, "A", 0, None, None, None),
        (4, None, 0, None, None, None),
        (5, "c", 1, None, 7, None),
    ],
    words.line_words: [
        *[("a", 1, 1, "It"), ("a", 1, 2, "is")] * 2,
        *[("a", 3, 1, "it_s"), ("a", 3, 2, "9")] * 2,
    ],
    words.character_counts: [
        ("I", 2),
        ("t", 4),
        ("i", 4),
        ("s", 4),
        ("_", 2),
        ("9", 2),
    ],
    words.word_length_distribution: [(1, 2), (2, 4), (4, 2)],
    senders.mail_with_owner: [
        *[("a", "ann", True, "ann@x", True)] * 2,
        ("b", "ann", True, "ann@x", False),
        ("c", None, False, None, False),
        ("d", "cy", True, None, False),
    ],
    senders.owner_sent_counts: [
        ("ann", "ann@x", 2, 5, 5),
        ("twin", "ann@x", 2, 5, 5),
        ("cy", None, 0, None, None),
        ("idle", "idle@x", 0, None, None),
    ],
    senders.attachment_totals: [(5, 3, 9, 5, 3.0, math.sqrt(2), 2)],
    senders.sender_attachment_stats: [
        ("ann@x", 2, 4, 2, 2.0),
        ("ANN@x", 1, 5, 5, 5.0),
        (None, 2, 0, None, None),
    ],
    folders.message_folder_cogroup: [
        ("a", 2, 2, ["in", "in"], ["Zoo", "out"]),
        *((uuid, 1, 0, [], []) for uuid in "bcd"),
        ("e", 0, 1, [], []),
    ],
}

# The author's letter ratios are r = 19 / 23, 0, 0 and 0, so the threshold is r / 4 * (1 + sqrt(3)).
# The other sender's ratios are 1 and 0; the larger exactly equals that sender's threshold.
BODIES = ["Hello all;\nGo on. Go! Ulvan?", "1", "2", "3", " "]
LINES = ["é Ulvan!", "é Ulvan!", "abcd1", " "]
PROSE_TABLES = {
    "mail_records": [
        *({"uuid": f"m{i}", "sender": AUTHOR, "body": b} for i, b in enumerate(BODIES)),
        *({"uuid": body, "sender": "other", "body": body} for body in ("abc", "123")),
        *({"uuid": body, "body": body} for body in ("def", "4", "5")),
    ],
    "mail_json": [
        (number, f'{{"headers": {{"From": "{sender}"}}, "payload": "{body}"}}')
        for number, (sender, body) in enumerate(
            [*((AUTHOR, b) for b in LINES), ("other", "abc")]
        )
    ],
}
PROSE_RESULTS = {
    prose.sender_prose_filter: [("m0", AUTHOR, 19 / 23, 19 / 92 * (1 + math.sqrt(3)))],
    prose.cut_signature_inclusive: [("m0", "Go on. Go! Ulvan")],
    prose.author_sentences_avro: [("m0", 1, "Go on."), ("m0", 2, "Go!")],
    markov.markov_train_avro: [
        ("", "", ["Go", "Go!"], [1, 1], 2),
        ("", "Go", ["on."], [1], 1),
        *(
            (*state, [""], [1], 1)
            for state in (("Go", "on."), ("on.", ""), ("", "Go!"), ("Go!", ""))
        ),
    ],
    prose.sql_letter_ratio: [(0, "é Ulvan!", 6 / 7), (1, "é Ulvan!", 6 / 7)],
    prose.sentences_per_text_stats: [(1, 3.0, 0.0, 3, 3)],
}


@pytest.fixture(scope="module")
def mailboxes(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("mailboxes"), **MAILBOX_TABLES)


@pytest.fixture(scope="module")
def writing(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("writing"), **PROSE_TABLES)


@pytest.mark.parametrize("query", MAILBOX_RESULTS)
def test_mailbox_queries_return_expected_rows(spark, mailboxes, query):
    assert_same_rows(rows(query(spark, mailboxes)), MAILBOX_RESULTS[query])


@pytest.mark.parametrize("query", PROSE_RESULTS)
def test_prose_queries_return_expected_rows(spark, writing, query):
    assert_same_rows(rows(query(spark, writing)), PROSE_RESULTS[query])


@pytest.mark.parametrize(
    ("choice", "users", "mondays"),
    [
        ({}, {"", "ann"}, [3, 1]),
        ({"user": ""}, {""}, [1]),
        ({"folder_count": 2}, {"ann"}, [2, 1]),
    ],
)
def test_drill_down_returns_unchanged_rows_for_selected_users(
    spark, tmp_path, choice, users, mondays
):
    messages = [("ann", "in", hours * HOUR) for hours in (9, 4, 7 * 24 + 20, -1)]
    messages += [
        ("ann", "in", None),
        ("ann", "out", DAY),
        ("", "", 1),
        ("ann", None, 1),
    ]
    mail_records = [
        (
            f"m{i}",
            None,
            offset and NEW_YEAR_2018 + offset,
            {"UserName": user, "FolderName": folder},
        )
        for i, (user, folder, offset) in enumerate(messages)
    ]
    location = table_location(
        write_archive(tmp_path, mail_records=mail_records), "mail_records"
    )
    profiles_df = archive_jobs.drill_down(
        spark, location, str(tmp_path / "report"), **choice
    )
    all_profiles = [
        ("", "", 1, 1, [1, 0, 0, 0, 0, 0, 0], 0),
        ("ann", "in", 2, 5, [3, 0, 0, 0, 0, 0, 1], 4),
        ("ann", "out", 2, 1, [0, 1, 0, 0, 0, 0, 0], None),
    ]
    expected = [row for row in all_profiles if row[0] in users]
    assert rows(profiles_df) == expected
    hours, series = (
        rows(store.load(spark, f"{tmp_path}/report/{t}")) for t in ("hours", "series")
    )
    assert sum(row[2] for row in hours) == sum(sum(row[4]) for row in expected)
    assert [row[3] for row in series] == mondays


def test_earliest_mail_breaks_ties_by_uuid_and_sorts_null_timestamps_last(
    spark, tmp_path
):
    times = [
        ("z", -1),
        ("b", 5),
        ("B", 5),
        ("b", 5),
        ("a", None),
        ("A", None),
        ("é", None),
    ]
    times += [(f"m{time}", time) for time in (9, 8, 7, 10)]
    mail_records = [
        {"uuid": uuid, "date_utc_epoch": time, "body": uuid} for uuid, time in times
    ]
    earliest_df = timeline.earliest_mail(
        spark, write_archive(tmp_path, mail_records=mail_records)
    )
    order = ["z", "B", "b", "b", "m7", "m8", "m9", "m10", "A", "a"]
    assert rows(earliest_df) == [
        (pos, u, None, dict(times)[u], u) for pos, u in enumerate(order, 1)
    ]


def test_most_likely_next_word_ranks_by_frequency_then_lexicographically(
    spark, tmp_path
):
    bodies = ["Go on Ulvan", "Go Up Ulvan", "Be Ulvan", None]
    lines = [
        json.dumps({"headers": {"From": AUTHOR}, "payload": body}) for body in bodies
    ]
    archive = write_archive(tmp_path, mail_json=list(enumerate([*lines, None])))
    assert rows(markov.most_likely_next_word(spark, archive)) == [
        ("", "", "Go", 2, 3),
        ("", "Be", "", 1, 1),
        ("", "Go", "Up", 1, 2),
        ("Be", "", "", 1, 1),
        ("Go", "Up", "", 1, 1),
        ("Go", "on", "", 1, 1),
        ("Up", "", "", 1, 1),
        ("on", "", "", 1, 1),
    ]
