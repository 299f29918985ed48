"""Discover the fields of JSON lines with an unknown schema."""

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Objects are decoded as tuples of key-value pairs to preserve duplicate keys.
_JSON_TYPES = {
    tuple: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
# Matches a string literal (possibly unterminated) or a bracket.
_STRING_OR_BRACKET = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[][{}]', re.DOTALL)


def discover_fields(lines: DataFrame) -> DataFrame:
    """Count the ``json_text`` lines containing each ``path`` and ``json_type``, as ``n_lines``.

    Nested objects are traversed to any depth; arrays are not traversed. Lines that are not a single
    JSON object are skipped. Column expressions cannot recurse, so lines are parsed in Python in a
    single pass, and each Arrow batch emits only its partial counts.
    """
    return (
        lines.select("json_text")
        .dropna()
        .mapInArrow(_count_fields, "path STRING, json_type STRING, n BIGINT")
        .groupBy("path", "json_type")
        .agg(F.sum("n").alias("n_lines"))
    )


class _Decoder:
    """Decodes standard JSON of any depth, and raises ``ValueError`` for anything else."""

    def __init__(self) -> None:
        self._inner: list = []
        self._decode = json.JSONDecoder(
            object_pairs_hook=tuple, parse_int=float, parse_constant=self._next_inner
        ).decode

    def decode(self, text: str) -> object:
        self._inner = []
        try:
            return self._decode(text)
        except RecursionError:
            return self._decode_inside_out(text)

    def _decode_inside_out(self, text: str) -> object:
        """Decode containers iteratively, innermost first, with NaN placeholders for nested ones."""
        stack, offset = [([], [])], 0
        for token in _STRING_OR_BRACKET.finditer(text):
            if token[0] in ("[", "{"):
                stack[-1][0].append(text[offset : token.start()])
                stack.append(([], []))
                offset = token.start()
            elif token[0] in ("]", "}") and len(stack) > 1:
                value = self._decode_flat(*stack.pop(), text[offset : token.end()])
                stack[-1][1].append(value)
                offset = token.end()
        return self._decode_flat(*stack[-1], text[offset:])

    def _decode_flat(
        self, fragments: list[str], children: list, last_fragment: str
    ) -> object:
        self._inner = children[::-1]
        return self._decode("NaN".join([*fragments, last_fragment]))

    def _next_inner(self, constant: str) -> object:
        if not self._inner:
            raise ValueError(f"{constant} is not JSON")
        return self._inner.pop()


def _extract_fields(document: tuple) -> set[tuple[str, str]]:
    fields, stack = set(), [("", document)]
    while stack:
        prefix, members = stack.pop()
        for name, value in members:
            fields.add((prefix + name, _JSON_TYPES[type(value)]))
            if isinstance(value, tuple):
                stack.append((f"{prefix}{name}.", value))
    return fields


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = _Decoder()
    for batch in batches:
        counts = Counter()
        for text in batch["json_text"].to_pylist():
            try:
                document = decoder.decode(text)
            except ValueError:
                continue
            if isinstance(document, tuple):
                counts.update(_extract_fields(document))
        # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
        paths = pa.array(
            [path.encode(errors="replace") for path, _ in counts], pa.string()
        )
        json_types = pa.array([json_type for _, json_type in counts], pa.string())
        totals = pa.array(counts.values(), pa.int64())
        yield pa.record_batch({"path": paths, "json_type": json_types, "n": totals})
