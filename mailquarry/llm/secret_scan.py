"""Detection and redaction of credentials in text, without a shuffle.

Regex patterns match well-known secret formats. The lexer in ``assignments`` also finds literals
that are sensitive only because of the name they are assigned to.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from mailquarry.llm.assignments import (
    NAME_STEMS_PATTERN,
    find_keyword_arg_identifiers,
    is_likely_identifier,
    find_sensitive_literals,
)
from mailquarry.llm.batches import make_text_udf
from mailquarry.llm.rows import sanitize_text

# Maps each kind to a regex whose last group captures the secret, and that group's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

_FINDING_SCHEMA = "kind STRING, start BIGINT, end BIGINT, secret_start BIGINT, name STRING, score DOUBLE"
_ARROW_TYPES = (
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.int64(),
    pa.string(),
    pa.float64(),
)


class Finding(NamedTuple):
    """A match spanning code points ``[start, end)``. Lexer findings also have a name and a score.

    The secret itself begins at ``secret_start``, which in ``token=...`` follows the equals sign. A
    regex match whose value is just an identifier passed to a call scores 0 and is not redacted.
    """

    kind: str
    start: int
    end: int
    secret_start: int
    name: str | None = None
    score: float | None = None


def scan_secrets(
    docs: DataFrame, *, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add a ``findings`` column: an array of ``Finding`` structs sorted by start offset.

    At equal offsets, regex matches come first, in ``PATTERNS`` order. They are leftmost and do not
    overlap within a kind. Lexer findings must reach ``min_score`` and are dropped if a regex
    already matched the same secret. Null and empty texts get an empty array, and empty input
    yields empty output.
    """
    scan_udf = make_text_udf(
        partial(_scan_slice, min_score), f"ARRAY<STRUCT<{_FINDING_SCHEMA}>>"
    )
    return docs.withColumn("findings", scan_udf(sanitize_text(text)))


def redact_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    length: str | None = None,
    min_score: float = 0.5,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret with ``marker``, merging overlaps. Key and variable names are preserved.

    If ``length`` names a column, it is updated with the length of each redacted text. Rows without
    findings are unchanged, including those with null text.
    """
    redacted = make_text_udf(partial(_redact_slice, min_score, marker), "STRING")(
        sanitize_text(text)
    )
    updates = {text: redacted} | ({length: F.length(redacted)} if length else {})
    return docs.withColumns(
        {name: coalesce(value, name) for name, value in updates.items()}
    )


def _scan_slice(min_score: float, texts: pa.Array) -> pa.Array:
    finding_type = pa.struct(list(zip(Finding._fields, _ARROW_TYPES)))
    return pa.array(_find_secrets(texts, min_score), pa.list_(finding_type))


def _redact_slice(min_score: float, marker: str, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with null where there is nothing to redact."""

    def redact(text: str, findings: list[Finding]) -> str:
        segments, cursor = [], 0
        for start, end in sorted(
            (finding.secret_start, finding.end) for finding in findings
        ):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return marker.join([*segments, text[cursor:]])

    secrets = (
        [f for f in findings if f.score != 0]
        for findings in _find_secrets(texts, min_score)
    )
    pairs = zip(texts, secrets)
    return pa.array(
        [
            redact(text.as_py(), findings) if findings else None
            for text, findings in pairs
        ],
        pa.string(),
    )


def _find_secrets(texts: pa.Array, min_score: float) -> list[list[Finding]]:
    findings_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row, text in _iter_matching_texts(texts, pattern):
            findings_by_row[row] += [
                Finding(kind, *match.span(), match.start(match.lastindex))
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[match.lastindex]) >= min_length
            ]
    for row, text in _iter_matching_texts(texts, f"(?i){NAME_STEMS_PATTERN}"):
        findings_by_row[row] = _suppress_identifier_matches(text, findings_by_row[row])
        matched_spans = {
            (finding.secret_start, finding.end) for finding in findings_by_row[row]
        }
        findings_by_row[row] += [
            Finding(kind, start, end, start, name, score)
            for kind, start, end, name, score in find_sensitive_literals(
                text, min_score
            )
            if (start, end) not in matched_spans
        ]
    return [
        sorted(findings, key=lambda finding: finding.start)
        for findings in findings_by_row
    ]


def _suppress_identifier_matches(text: str, matches: list[Finding]) -> list[Finding]:
    identifier_spans = find_keyword_arg_identifiers(text) if matches else {}
    return [
        (
            match._replace(score=0.0)
            if identifier_spans.get(match.secret_start) == match.end
            and is_likely_identifier(text[match.secret_start : match.end])
            else match
        )
        for match in matches
    ]


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Iterate over ``(row index, text)`` for matching texts. Only these few are decoded."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())
