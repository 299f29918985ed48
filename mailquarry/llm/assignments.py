"""Detect literals that source code or configuration text assigns to sensitive names.

The lexer supports the syntax shared by common languages and formats: ``name = value``,
``name: value``, ``"name" => value``, ``table["name"] = value``, ``name += value``, ``--name=value``
and ``<name>value</name>``. A value is a concatenation of literals, previously assigned names and
``${name}`` variables. Literals may span lines, as in triple quotes and YAML blocks, and their
quotes may be escaped, as in the JSON of notebooks and logs. Inside a call, a bare word is treated
as an identifier. A lookup such as ``getenv("NAME", "default")`` evaluates to its default.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

# Sensitivity weight for each name suffix pattern.
NAME_WEIGHTS = {
    r"password|passwd|pass_?phrase|(?<![a-z])pass|pwd|secret|credentials?": 1.0,
    r"(?:api|access|auth|encryption|master|private|secret|signing)_?key": 1.0,
    r"token": 0.9,
    r"(?<![a-z])(?:auth|authorization|salt)": 0.7,
}
# Prefilter: every sensitive name contains one of these stems, so texts without any can skip lexing.
NAME_STEMS_PATTERN = "pass|pwd|secret|credential|key|token|auth|salt"

_ASSIGNMENT_TARGET_RE = re.compile(
    r"""(?<![\w.-]) (?P<name>[\w.-]+) (?:\\?["'])? \]?
        (?: :[ ][A-Za-z][\w\[\]]* (?=[ ]=[ ]) )?
        (?P<sign> [ \t]* (?: := | => | \+= | =(?!=) | :(?![:/]) ) [ \t]* )
      | <(?P<tag>[\w.-]+)> (?= (?P<content>[^<\n]+) </ )""",
    re.VERBOSE,
)
_OPERAND_RE = re.compile(
    r"""[rbfu]{0,2} (?P<quote> (?P<multiline>"{3}|'{3}|`) | \\?["'] )
      | (?P<bare>(?: \$\{\w+\} | \\(?!["']) | [^\s"'`,;&<>(){}\[\]\\]+ )+) (?P<call>[(\[])?""",
    re.VERBOSE,
)
_IDENTIFIER_PATTERN = r"[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*"
# Matches escapes and single-line strings first, so that parentheses inside them are ignored, then
# parentheses, blank lines and keyword arguments.
_CALL_SYNTAX_RE = re.compile(
    rf"""\\. | "[^"\\\n]*(?:\\.[^"\\\n]*)*" | (?<!\w)[rbfu]{{0,2}}'[^'\\\n]*(?:\\.[^'\\\n]*)*'
      | (?P<call>(?<=[\w)\]])\() | [()] | (?P<paragraph>\n\r?\n)
      | (?<=[\s(,]) \w+ = (?P<passed>{_IDENTIFIER_PATTERN}) (?=[\s,)])""",
    re.VERBOSE,
)
_LOOKUP_CALL_RE = re.compile(
    r"(?i)(?:^|\.)(?:get(?:env|property|ordefault)?|env|fetch|setdefault)$"
)
# Matches a lookup's key. Group 1 is the quoted word after it, which may be a second key rather
# than a default.
_DEFAULT_ARG_PREFIX_RE = re.compile(
    r"""\s*[\w."'-]+\s*,\s*(?:\w+\s*=\s*|(?=["'](\w+)["']))?"""
)
_YAML_BLOCK_HEADER_RE = re.compile(r"[|>][+-]?[ \t]*\r?\n(?P<indent> +)(?=\S)")
_CONCAT_OPERATOR_RE = re.compile(r"""[ \t]*\+\s*|[ \t]+\.[ \t]+|[ \t]*(?=["'])""")
_VARIABLE_RE = re.compile(r"\$?\{(\w+)\}|\$([A-Z][A-Z0-9_]+)\b")
_PLACEHOLDER_RE = re.compile(
    r"\W*|<.*>|\[.*\]|\{.*\}|%.*[%s]|x+|none|null|nil|true|false|todo|change_?me|your[-_ ].*",
    re.IGNORECASE,
)
# Entropy, estimated from a value's length and distinct characters, that earns the maximum strength.
_FULL_STRENGTH_BITS = 24
# Minimum number of characters for a plain phrase to count as a secret.
_LONG_PHRASE_LENGTH = 20
# Patterns suggesting that a phrase is a label or a message.
_LABEL_INDICATORS = {
    "sentence": re.compile(r"^[A-Z][a-z]|[.:!?…] ?$"),
    "prompt": re.compile(
        r"\b(?:please|enter|confirm|your|must|required|missing|invalid|incorrect)\b",
        re.IGNORECASE,
    ),
    "credential": re.compile(
        r"\b(?:pass ?(?:word|phrase)|secret|key|token)s?\b", re.IGNORECASE
    ),
}
_PHRASE_NAME_RE = re.compile(r"phrase[-_.\d]*$", re.IGNORECASE)


@dataclass(eq=False)
class _Value:
    """A literal's ``span`` or a concatenation of ``parts``. The full string is never built."""

    length: int = 0
    alphabet: frozenset[str] = frozenset()
    span: tuple[int, int] | None = None
    parts: tuple["_Value", ...] = ()
    label_signs: frozenset[str] = frozenset()
    reported: bool = False


def find_sensitive_literals(
    text: str, min_score: float
) -> Iterator[tuple[str, int, int, str, float]]:
    """Yield ``(kind, start, end, name, score)`` for each literal that flows into a sensitive name.

    The score is the name's weight times the strength of its whole value. The kind is ``literal``
    if the literal is part of the assignment itself, or ``propagated`` if it came through other
    names. Each literal is reported once. Runs in time linear in the length of the text.
    """
    constants: dict[str, _Value] = {}
    lexed_end = scored_end = 0
    kwarg_spans = find_keyword_arg_identifiers(text)
    for target in _ASSIGNMENT_TARGET_RE.finditer(text):
        name = target["name"] or target["tag"]
        weight = score_name_sensitivity(name)
        # Inside another value, such as a connection string, only consider sensitive names.
        if target.start() < (scored_end if weight else lexed_end):
            continue
        if target["tag"]:
            value = _interpolate_template(text, *target.span("content"), constants)
            end = target.end()
        elif weight and (block_span := _find_yaml_block_span(text, target)):
            value = _interpolate_template(text, *block_span, constants)
            end = block_span[1]
        else:
            value, end = _parse_expression(
                text, target.end(), target["sign"] == "=", constants
            )
            kwarg_identifier = text[target.end() : kwarg_spans.get(target.end(), 0)]
            if kwarg_identifier and kwarg_identifier not in constants:
                value = _concat_values(value.parts[1:])
            if "+" in target["sign"]:
                value = _concat_values([constants.get(name, _Value()), value])
        constants[name], lexed_end = value, max(lexed_end, end)
        scored_end = end if weight else scored_end
        if (
            weight
            and (score := weight * _score_secret_strength(value, name)) >= min_score
        ):
            for start, stop in _consume_unreported_spans(value):
                yield (
                    "literal" if start >= target.end() else "propagated"
                ), start, stop, name, score


def find_keyword_arg_identifiers(text: str) -> dict[int, int]:
    """The start and end of each name that is passed by keyword, as in ``f(token=args.token)``."""
    if not re.search(r"\((?<=[\w)\]]\()", text):
        return {}
    spans, is_call_stack = {}, []
    for token in _CALL_SYNTAX_RE.finditer(text):
        if token[0] == "(":
            is_call_stack.append(bool(token["call"]))
        elif token[0] == ")":
            del is_call_stack[-1:]
        elif token["paragraph"]:
            is_call_stack.clear()
        elif token["passed"] and is_call_stack[-1:] == [True]:
            spans[token.start("passed")] = token.end("passed")
    return spans


def is_likely_identifier(word: str) -> bool:
    """Return whether an argument is clearly an identifier, not an unquoted secret in a log."""
    return score_name_sensitivity(word) > 0 or bool(
        re.search("[._]", word) and not re.search(r"\d", word)
    )


def score_name_sensitivity(name: str) -> float:
    """Score a name from 0 to 1. ``dbPassword2`` is sensitive, while ``password_file`` is not."""
    normalized = (
        re.sub(r"(?<=[a-z])(?=[A-Z])|[.-]", "_", name).lower().rstrip("_0123456789")
    )
    return max(
        (
            w
            for suffix, w in NAME_WEIGHTS.items()
            if re.search(f"(?:{suffix})$", normalized)
        ),
        default=0,
    )


def _parse_expression(
    text: str, pos: int, shell_style: bool, constants: dict
) -> tuple[_Value, int]:
    """Parse the concatenated operands starting at ``pos`` and return their value and end offset."""
    parts, end = [], pos
    while operand := _OPERAND_RE.match(text, pos):
        bare_word, end = operand["bare"], operand.end()
        if operand["call"]:
            default_match = _LOOKUP_CALL_RE.search(
                bare_word
            ) and _DEFAULT_ARG_PREFIX_RE.match(text, end)
            if not default_match or score_name_sensitivity(default_match[1] or ""):
                break
            pos, shell_style = default_match.end(), False
            continue
        if bare_word is None:
            if not (closing_quote := _find_closing_quote(text, operand)):
                break
            parts.append(
                _interpolate_template(text, end, closing_quote.start(), constants)
            )
            end = closing_quote.end()
        elif all(
            name.lstrip("$") in constants for name in bare_word.split("+") if name
        ):
            parts += [
                constants[name.lstrip("$")] for name in bare_word.split("+") if name
            ]
        # Treat plain words as prose or unknown identifiers, except in shell-style NAME=value.
        elif shell_style or re.search(r"[\d@#%^*/=]|\$\{", bare_word):
            parts.append(_interpolate_template(text, *operand.span("bare"), constants))
        if not (concat_operator := _CONCAT_OPERATOR_RE.match(text, end)):
            break
        pos = concat_operator.end()
    return _concat_values(parts), end


def _find_closing_quote(text: str, opening_quote: re.Match) -> re.Match | None:
    """Return the closing quote, or None if the text or a single-line string's line ends first."""
    token_re = re.compile(rf"{re.escape(opening_quote['quote'])}|\\.|\n", re.DOTALL)
    for token in token_re.finditer(text, opening_quote.end()):
        if token[0] == opening_quote["quote"]:
            return token
        if token[0] == "\n" and not opening_quote["multiline"]:
            break
    return None


def _find_yaml_block_span(text: str, target: re.Match) -> tuple[int, int] | None:
    """Return the span of the YAML block indented under ``name: |`` or ``name: >``, if any."""
    if not (header := _YAML_BLOCK_HEADER_RE.match(text, target.end())):
        return None
    indent = len(header["indent"])
    if indent < target.start() - text.rfind("\n", 0, target.start()):
        return None
    dedent = re.compile(rf"\n {{0,{indent - 1}}}\S|\Z").search(text, header.end())
    return header.end(), header.end() + len(
        text[header.end() : dedent.start()].rstrip()
    )


def _interpolate_template(text: str, start: int, end: int, constants: dict) -> _Value:
    """Return a literal's value with its variables resolved. Unknown variables are left empty."""
    parts = []
    for variable in _VARIABLE_RE.finditer(text, start, end):
        resolved = constants.get(variable[variable.lastindex], _Value())
        parts += [_parse_literal(text, start, variable.start()), resolved]
        start = variable.end()
    return _concat_values([*parts, _parse_literal(text, start, end)])


def _parse_literal(text: str, start: int, end: int) -> _Value:
    if _PLACEHOLDER_RE.fullmatch(text, start, end):
        return _Value()
    literal = text[start:end]
    indicators = frozenset(
        name for name, pattern in _LABEL_INDICATORS.items() if pattern.search(literal)
    )
    return _Value(end - start, frozenset(literal), (start, end), label_signs=indicators)


def _concat_values(parts: list[_Value]) -> _Value:
    # Cap the length: longer values score no higher, and self-concatenation would grow it unbounded.
    length = min(sum(part.length for part in parts), _FULL_STRENGTH_BITS)
    alphabet = frozenset().union(*(part.alphabet for part in parts))
    indicators = frozenset().union(*(part.label_signs for part in parts))
    return _Value(length, alphabet, parts=tuple(parts), label_signs=indicators)


def _score_secret_strength(value: _Value, name: str) -> float:
    """Score a value from 0 to 1. Plain phrases are down-weighted because most are labels."""
    entropy_bits = value.length * math.log2(max(len(value.alphabet), 1))
    is_phrase = " " in value.alphabet and not any(map(str.isdigit, value.alphabet))
    return min(entropy_bits / _FULL_STRENGTH_BITS, 1) * (
        _phrase_weight(value, name) if is_phrase else 1
    )


def _phrase_weight(value: _Value, name: str) -> float:
    """Return a phrase's weight, which is higher if it is long and has no label indicators.

    One indicator is allowed if the name itself suggests a passphrase.
    """
    max_indicators = 1 if _PHRASE_NAME_RE.search(name) else 0
    return (
        0.6
        if value.length >= _LONG_PHRASE_LENGTH
        and len(value.label_signs) <= max_indicators
        else 0.4
    )


def _consume_unreported_spans(value: _Value) -> Iterator[tuple[int, int]]:
    stack = [value]
    while stack:
        value = stack.pop()
        if not value.reported:
            value.reported = True
            stack += value.parts
            if value.span:
                yield value.span
