"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import time

import pytest

from mailquarry.llm import queries
from mailquarry.llm.assignments import find_sensitive_literals
from mailquarry.llm.secret_scan import redact_secrets, scan_secrets
from mailquarry.llm.tables import SCHEMAS
from tests.llm.corpus import (
    documents,
    add_conflicting_columns,
    collect_without_conflicting_columns,
)
from tests.support import rows, write_parquet

FAKE_SECRET = "kq7!Zr2-wPx9"


def extract_sensitive_literals(text: str) -> list[tuple]:
    return sorted(
        (kind, text[start:end])
        for kind, start, end, *_ in find_sensitive_literals(text, 0.5)
    )


@pytest.mark.parametrize(
    "form",
    [
        'self.db_password = "@"',
        "const clientSecret: string = '@';",
        "signingKey := `@`",
        '{"user": "ann", "pwd": "@"}',
        "$config['auth_token'] = '@';",
        "'passphrase' => '@',",
        "db:\n  pass: @\n  port: 5432",
        "export API_KEY2=@ OTHER=1",
        "run --access-key=@ now",
        "<password>@</password>",
        'dsn = "Server=db;Pwd=@;Port=1"',
        'secret = b"""@"""',
        'password = os.getenv("DB_PW", "@")',
        "connect(pwd=os.environ.get(NAME, default='@'))",
        'String token = System.getProperty(\n    "app.token",\n    "@");',
        r'"source": ["db_password = \"@\"\n", "port = \"5432\"\n"]',
        r'{"body": "{\"pwd\": \"@\", \"user\": \"ann-1984\"}"}',
        "db:\r\n  password: >-\r\n    @\r\n  port: 5432",
    ],
)
def test_detects_literal_in_each_assignment_syntax(form):
    assert extract_sensitive_literals(form.replace("@", FAKE_SECRET)) == [
        ("literal", FAKE_SECRET)
    ]


@pytest.mark.parametrize(
    "form",
    [
        'PRIVATE_KEY = """@"""\nname = """other-1234"""',
        "signingKey := `@`",
        "tls:\n  private_key: |\n    @\n\n  port: 8443",
        "private_key: |\n    @",
    ],
)
def test_detects_multiline_literals(form):
    key = f"{FAKE_SECRET}\n    bWFkZSB1cA==\n\n    {FAKE_SECRET}"
    assert extract_sensitive_literals(form.replace("@", key)) == [("literal", key)]


@pytest.mark.parametrize(
    ("text", "propagated", "direct"),
    [
        ('a = "kq7!Zr2"\nb = a\npassword = b + "wPx9"', ["kq7!Zr2"], ["wPx9"]),
        ('a = "kq7"; b = "Zr2"; token = a+b', ["Zr2", "kq7"], []),
        ("A=kq7Zr2\nSECRET=${A}wPx9", ["kq7Zr2"], ["wPx9"]),
        ('a = "kq7"\na += "Zr2wPx9"\npwd = f"{a}"', ["Zr2wPx9", "kq7"], []),
        (
            'a = "old-value-1"\na = "new-value-2"\npwd = a\ntoken = a',
            ["new-value-2"],
            [],
        ),
        ('a = "old-value-1"\na = read()\npwd = a', [], []),
    ],
)
def test_constant_propagation_finds_source_literals(text, propagated, direct):
    assert extract_sensitive_literals(text) == [("literal", x) for x in direct] + [
        ("propagated", x) for x in propagated
    ]


@pytest.mark.parametrize(
    "text",
    [
        f'greeting = "{FAKE_SECRET}"',
        f'password_file = "{FAKE_SECRET}"',
        f'compass = "{FAKE_SECRET}"',
        f'if password == "{FAKE_SECRET}":',
        'password = os.environ["DB_PASSWORD"]',
        "password = read_secret2(path)",
        'password = parser.get("database", "db_password")',
        'password = os.getenv("DB_PW", fallback)',
        "password: ${DB_PASSWORD}",
        'password = "<your password 1>"',
        'token = "changeme"',
        '"password": "Please enter it again"',
        "It was no secret: everybody knew.",
        f'password = "never closed\ngreeting = "{FAKE_SECRET}"',
        f"db:\n  password: |\n  greeting: {FAKE_SECRET}",
    ],
)
def test_ignores_benign_text(text):
    assert extract_sensitive_literals(text) == []


def test_identifiers_passed_as_arguments_are_not_redacted(spark):
    benign_texts = [
        "Client(api_key=self.api_key)",
        "connect(password=password)",
        "login(token=args.token)",
        'connect(\n    host(1),  # it\'s near\n    ")", secret=settings.S3_SECRET or other,\n)',
    ]
    secret_templates = [
        "PASSWORD=@",
        "start()\n(cd app; PASSWORD=@ run)",
        'connect("host=db,password=@ user=ann")',
        'pw = "@"\nconnect(password=pw)',
        "Session(token=@12345678)",
    ]
    docs = documents(
        spark,
        *benign_texts,
        *(template.replace("@", "vexolimtrap") for template in secret_templates),
    )
    expected = benign_texts + [
        re.sub(r"@\d*", "[REDACTED]", template) for template in secret_templates
    ]
    assert rows(redact_secrets(docs).select("doc_id", "text")) == list(
        enumerate(expected)
    )
    assert scan_secrets(docs).first().findings == [("assign", 7, 27, 15, None, 0.0)]


@pytest.mark.parametrize(
    ("form", "phrase"),
    [
        ('passphrase = "@"', "correct horse battery staple"),
        ('{"db_password": "@"}', "correct horse battery staple"),
        ("sshPassPhrase: '@'", "My dog eats purple socks."),
        ("<passphrase>@</passphrase>", "nobody guesses this secret"),
    ],
)
def test_detects_and_redacts_long_passphrases(spark, form, phrase):
    text = form.replace("@", phrase)
    assert extract_sensitive_literals(text) == [("literal", phrase)]
    assert redact_secrets(documents(spark, text)).first().text == form.replace(
        "@", "[REDACTED]"
    )


@pytest.mark.parametrize(
    "text",
    [
        'passphrase = "not set yet"',
        '"passphrase": "Please enter it once more"',
        '"passphrase": "Passphrase of the private key"',
        'a = "enter the "\npassphrase = a + "passphrase once more"',
        '"password": "Introduzca su contraseña de nuevo"',
        'It was no secret: "everybody in the village knew."',
    ],
)
def test_ignores_ui_labels_and_short_phrases(text):
    assert extract_sensitive_literals(text) == []


@pytest.mark.parametrize(
    "unit",
    ["a=", "pwd=", 'pwd="', "a = a + a\npwd = a\n", "<pwd>", "a", " ", "pwd = 'x1' + "],
)
def test_adversarial_input_takes_linear_time(unit):
    start_time = time.process_time()
    extract_sensitive_literals('a = "kq7!Zr2"\n' + unit * 20_000)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "unit", ['a=\\"', 'pwd=x\\"""\n', "pwd=`", "  pwd: |\n", "pwd=\\\\'"]
)
def test_unclosed_strings_and_blocks_take_linear_time(unit):
    start_time = time.process_time()
    extract_sensitive_literals(unit * 40_000)
    assert time.process_time() - start_time < 10


def reference_spans(text: str) -> list[str]:
    keywords = "(?:password|passwd|secret|token|api_?key)"
    case_insensitive_keywords = re.sub(
        "[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", keywords
    )
    rules = [
        (
            "assign",
            case_insensitive_keywords + """["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    findings = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(findings)]


def test_secret_findings_query_matches_reference_regexes(spark, tmp_path):
    fragments = [
        "Token=",
        "api_KEY' : \"",
        "to\u212aen=",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "1234567",
        " ",
        "😀",
    ]
    rng = random.Random(9)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)] + ["", None]
    write_parquet(
        tmp_path / "documents.parquet", SCHEMAS["documents"], list(enumerate(texts))
    )
    actual = rows(queries.secret_findings(spark, str(tmp_path)))
    assert len(actual) == len(texts) and all(
        sum(row[i] for row in actual) > 50 for i in (1, 2, 3)
    )
    for text, (_, *counts, checksum, spans) in zip(texts, actual):
        expected_spans = ",".join(reference_spans(text or ""))
        assert counts == [
            expected_spans.count(kind) for kind in ("assign", "access", "hex")
        ]
        assert checksum == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (
            re.sub(r"(literal|propagated):\d+:\d+,?", "", spans).rstrip(",")
            == expected_spans
        )


def test_finding_reports_full_match_span_and_secret_offset(spark):
    docs = documents(spark, "😀 token = 0123456789abcdef;")
    (row,) = scan_secrets(docs).collect()
    assert [finding[:4] for finding in row.findings] == [
        ("assign", 2, 26, 10),
        ("hex", 10, 26, 10),
    ]
    assert redact_secrets(docs).first().text == "😀 token = [REDACTED];"


def test_redaction_merges_overlaps_and_preserves_clean_rows(spark):
    filler = "é word " * 300_000
    leak = f"token = zz{'ab12' * 5}zz, pwd: '{FAKE_SECRET}'"
    docs = documents(
        spark,
        filler + leak,
        {"text": "clean", "n_chars": 77},
        None,
        "",
        {"doc_id": None, "text": leak},
    )
    docs = add_conflicting_columns(docs.union(docs), "findings")
    redacted = collect_without_conflicting_columns(
        redact_secrets(docs, length="n_chars")
    )
    expected_text = "token = [REDACTED], pwd: '[REDACTED]'"
    assert len(redacted) == 10
    assert {row["doc_id"]: (row["text"], row["n_chars"]) for row in redacted} == {
        0: (filler + expected_text, len(filler + expected_text)),
        1: ("clean", 77),
        2: (None, None),
        3: ("", None),
        None: (expected_text, len(expected_text)),
    }
    kinds = {
        r["doc_id"]: [f["kind"] for f in r["findings"]]
        for r in collect_without_conflicting_columns(scan_secrets(docs))
    }
    assert (
        kinds[0] == kinds[None] == ["assign", "hex", "literal"]
        and kinds[2] == kinds[3] == []
    )
    assert rows(scan_secrets(documents(spark))) == []
