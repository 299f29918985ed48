"""A small archive of edge cases: nulls, duplicates, ties, invalid timestamps and unusual text.

All data, including the deliberately malformed JSON, is synthetic.
"""

import json
from datetime import datetime

from mailquarry.functions.text import FORWARD_MARKER
from mailquarry.queries.parameters import AUTHOR

HOUR = 3_600_000
DAY = 24 * HOUR
NEW_YEAR_2018 = 1_514_764_800_000
OCTOBER_2019 = 1_569_888_000_000

SIGNED_BODIES = [
    "We like gas and we like oil Ulvan",
    "Lost first line\nWe like natural gas pipelines very much indeed. Ulvan",
    "  Leading space here\x0bUlvan",
    "Before\u2028after the separator\tUlvania is no word boundary",
    "Line one\r\nLine two is kept\r\n\r\nUlvan\r\n",
    "\n\nUlvan",
    "Ulvan starts the text and is not after white space",
    "No\u00a0Ulvan after a no-break space",
    f"I like gas. I like gas. I like oil.\nUlvan\n{FORWARD_MARKER} X\nOld text. Ulvan",
    f"Unsigned above.\n-{FORWARD_MARKER} X\nOld text. Ulvan",
    f"Near miss. {FORWARD_MARKER[1:]} somebody who wrote at great length about many other things "
    "that are worth repeating here in full Ulvan",
    FORWARD_MARKER.replace(" ", "\n") + " split over lines Ulvan",
    "a b a b a b a b Ulvan",
    "Été. Ärger? Yes! ok? Done. 漢字 \U0001f600 \uff5e Ulvan",
    " ".join(f"w{first}{second}" for first in "abcdefg" for second in "abcdef")
    + " Ulvan",
    "12,000 $3.50 -1.1% 14,000 $2.75 Ulvan",
    "abcd1",
    "0123456789",
    "-- == --",
    "",
    " \t\n",
    None,
]

OTHER_BODIES = [
    "The FBI investigation began.",
    "gas price gas GAS zzzzz ok",
    "price of oil, zzzzz and bookkeeper",
    "12345",
    "fbi Investigation: bookkeeper investigations",
    "investigations without the bureau, \u212aelvin kelvin \u0130stanbul",
    "x" * 76 + " " + "ab" * 38 + " " + "ab" * 39 + " kelvin stanbul",
    "ab" * 38 + " " + "ab" * 39 + " cart card care core bore bored dart",
    "cart card care core bore bored dart one_two IN The or",
    "Short note. Second sentence. Third one here A.B(+)",
    "Only one sentence in this rather longer message A.B(+)",
    "It is. So it. Goes on. And on. For long. Enough now. Really it. Does stop here A.B(+)",
    "The dot is literal here AxB(+)",
]

FIELDS = [
    {"UserName": "ann", "FolderName": "inbox"},
    {"UserName": "ann", "FolderName": "Inbox", "X-Priority": None},
    {"UserName": "ann", "FolderName": "inbox "},
    {"UserName": "bob", "FolderName": "\U0001f600"},
    {"UserName": "bob", "FolderName": "\uff5e"},
    {"UserName": "bob", "FolderName": "projects/gas"},
    {"UserName": "", "FolderName": ""},
    {"UserName": "cy", "FolderName": None},
    {"username": "dee", "FolderName": "projects/oil"},
    {"UserName": "eve", "FolderName": "projects/oil"},
    {},
    None,
]


def _make_record(uuid, sender, epoch_millis, index, body):
    attachments = [0, 1, None, 2**31 - 1, -3][index % 5]
    return uuid, sender, epoch_millis, FIELDS[index % len(FIELDS)], attachments, body


def _make_mail_records():
    edge_timestamps = [
        None,
        -1,
        0,
        NEW_YEAR_2018,
        NEW_YEAR_2018 + 364 * DAY,
        2_335_501_800_000,
    ]
    signed = [
        _make_record(
            f"a{i}", AUTHOR, edge_timestamps[i % len(edge_timestamps)], i, body
        )
        for i, body in enumerate(SIGNED_BODIES)
    ]
    senders = [None, "", AUTHOR.upper(), f" {AUTHOR}"] + ["shared@example.com"] * 9
    others = [
        _make_record(f"b{i}", senders[i], NEW_YEAR_2018 + i * 7 * HOUR, i, body)
        for i, body in enumerate(OTHER_BODIES)
    ]
    undated_hit = _make_record("c", None, None, 0, "fbi investigation")
    duplicate = _make_record(
        "d", "copy@example.com", NEW_YEAR_2018 + HOUR, 0, "gas price onlyhere"
    )
    numeric = [_make_record(f"e{i}", AUTHOR, None, 0, "ab 123") for i in range(40)]
    return (
        signed
        + others
        + numeric
        + [undated_hit, signed[0], others[0]]
        + [duplicate] * 40
    )


def _make_mail_json():
    def to_json(sender, body):
        headers = {
            "From": sender,
            "To": f" {AUTHOR},,",
            "Cc": AUTHOR.upper(),
            "X-Priority": 1,
        }
        return json.dumps({"headers": headers, "payload": body})

    valid_line = to_json(AUTHOR, "Trailing text spoils this line Ulvan")
    lines = [to_json(AUTHOR, body) for body in SIGNED_BODIES] + [
        to_json("ulvan.dr@elsewhere.example", "We like gas. Ulvan"),
        to_json(AUTHOR.upper(), "Wrong case Ulvan"),
        to_json("", "Empty sender"),
        to_json(None, "Null sender"),
        f"  {to_json(AUTHOR, 'Padded lines are sound Ulvan')} \r",
        '{"payload": "No headers", "a.b": 1.5, "a": {"b": 2, "c": {"d": [{"e": 1}], "f": true}}}',
        '{"headers": {"X-Priority": "high", "from": "wrong case"}}',
        '{"headers": null}',
        "{}",
        valid_line + " x",
        valid_line + valid_line,
        f"{valid_line},{valid_line}",
        valid_line + "]}",
        valid_line[:-1],
        f"[{valid_line}]",
        valid_line.replace('"', "'"),
        "null",
        "12",
        "not JSON",
        "\u00a0",
        "",
        " \t",
        None,
    ]
    return list(enumerate(lines + lines[:1] * 15, 2**40))


def _make_mail_arrivals():
    def ts(day, microsecond=0):
        return datetime(2019, 10, day, microsecond=microsecond)

    arrivals = [
        (
            1,
            ts(2),
            *_make_record(
                "n1", "new@example.com", OCTOBER_2019, 0, "FBI investigation of gas"
            ),
        ),
        (
            2,
            ts(2, 1),
            *_make_record("n2", "new@example.com", OCTOBER_2019, 5, "brandnew gas"),
        ),
        (4, ts(3), *_make_record("n2", "new@example.com", -1, 9, "brandnew oil")),
        (3, ts(3), *_make_record("n2", None, None, 11, "loses the tie")),
        (5, ts(4), *_make_record("b1", None, None, 11, None)),
        (6, ts(1), *_make_record("b1", AUTHOR, 0, 1, "arrived earlier")),
        (7, ts(5), *_make_record("d", "", 2_335_501_800_000, 6, "brandnew fbi")),
        (8, ts(5), "n3", AUTHOR, 5, {"UserName": "new", "FolderName": "inbox"}, 0, ""),
        (
            9,
            ts(5),
            "n4",
            AUTHOR,
            5,
            {"UserName": "ann", "FolderName": "fresh"},
            0,
            "unheardof",
        ),
    ]
    return arrivals + arrivals[:1] * 4


def _numbered(values):
    return [
        (i, *(v if isinstance(v, tuple) else (v,))) for i, v in enumerate(values, 2**33)
    ]


TABLES = {
    "mail_records": _make_mail_records(),
    "mail_json": _make_mail_json(),
    "mail_arrivals": _make_mail_arrivals(),
    "mailbox_owners": [
        ("ann", AUTHOR, "Ulvan", "Asia/Kathmandu"),
        ("bob", "shared@example.com", "A.B(+)", "America/Chicago"),
        ("twin", "shared@example.com", "A.B(+)", None),
        ("cy", "shared@example.com", "here", "+02:00"),
        ("eve", None, "Eve", "america/chicago"),
        ("", "", "", "Mars/Olympus"),
        ("silent", "silent@example.com", None, "EST"),
    ],
    "search_requests": _numbered(
        [
            ["fbi", "investigation"],
            ["INVESTIGATION", "fbi", "Fbi", None],
            ["price", "gas"],
            None,
        ]
        + [
            [],
            [None],
            [""],
            ["gas "],
            ["gas", "the"],
            ["gas", "unknown"],
            ["onlyhere"],
            ["kelvin"],
        ]
        + [["gas"]] * 6
    ),
    "message_requests": _numbered(
        ["d", "d", "d", "D", "a0", "a21", "missing", "", None]
    ),
    "term_probes": _numbered(
        [
            "gas",
            "GAS",
            " gas",
            "ga",
            "g",
            "",
            None,
            "gás",
            "g\U0001f600s",
            "cars",
            "crat",
            "prcie",
        ]
        + ["ab" * 38 + "c", "ab" * 39, "ab" * 5000, "gas", "gas"]
    ),
    "sentence_prompts": _numbered(
        [("", "")] * 5
        + [
            ("We", "like"),
            ("", "We"),
            ("a", "b"),
            ("", "waa"),
            ("gas.", ""),
            ("like", "gas."),
        ]
        + [
            ("wbe", "wbf"),
            ("wbf", "wca"),
            ("we", "like"),
            ("", "We "),
            (None, ""),
            (None, None),
        ]
    ),
    "candidate_sentences": _numbered(
        [
            "I like gas.",
            "I  like\tgas. ",
            " I like gas.",
            "We like oil.",
            "i like gas.",
            "",
            "  ",
        ]
        + [None, "Nothing known", "a b " * 3000]
    ),
    "weighted_items": [
        (-5, 1, "first", 1),
        (2, 1, "ignored", 0),
        (3, 1, None, 1),
        (4, 1, "ignored", -7),
        (5, 1, "first", 2),
        (6, 2, "weightless", None),
        (7, 3, "huge", 2**63 - 1),
        (8, 3, "lost in rounding", 1),
        (9, 3, "huge too", 2**63 - 1),
    ],
    "draw_requests": _numbered(
        [(1, draw) for draw in (0.0, -0.0, 0.25, 0.2500001, 0.5, 0.99, 1.0, -0.1, None)]
        + [(1, float("nan")), (2, 0.5), (3, 0.5), (3, 0.75), (4, 0.5), (None, 0.5)]
        + [(1, 0.3)] * 8
    ),
}
