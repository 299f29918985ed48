"""Column expressions for character counts, tokenization and sentence splitting.

Whitespace always means ASCII whitespace, and lengths are in code points. Every regex runs in
linear time, so message bodies of any size are processed without truncation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring_index,
    transform,
    try_divide,
)

# Separator that mail clients insert above forwarded text.
FORWARD_MARKER = "---------------------- Forwarded by"
# Matches whitespace between sentence-ending punctuation and an uppercase letter.
SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?])\s+(?=[A-Z])"
# Line width of an encoded attachment; longer runs of letters are not treated as words.
MAX_TOKEN_LENGTH = 76

LETTERS_PATTERN = r"\p{L}+"
WHITESPACE_PATTERN = r"\s+"

# Matches a line prefix and the whitespace after it. Anchoring to the start of the line and to the
# start of the whitespace run avoids quadratic backtracking when no signature follows.
_SIGNATURE_PREFIX_PATTERN = r"(?m)^.*?(?<!\s)\s+"


def has_content(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return regexp_like(text, lit(r"\S"))


def letter_count(text: Column | str) -> Column:
    """Count Unicode letters in any script."""
    return (length(text) - length(_remove_letters(text))).cast("long")


def non_space_count(text: Column | str) -> Column:
    """Count non-whitespace characters."""
    return letter_count(text) + length(
        regexp_replace(_remove_letters(text), WHITESPACE_PATTERN, "")
    )


def letter_ratio(text: Column | str) -> Column:
    """Return the ratio of letters to non-whitespace characters, or null for blank text."""
    return try_divide(letter_count(text), non_space_count(text))


def words(text: Column | str) -> Column:
    """Extract runs of ASCII letters, digits and underscores, in order."""
    return _extract_matches(text, r"\w+")


def tokens(text: Column | str, min_length: int = 1) -> Column:
    """Extract runs of a-z from the lowercased text in order, dropping any too short or too long."""
    return _extract_matches(
        lower(text), f"(?<![a-z])[a-z]{{{min_length},{MAX_TOKEN_LENGTH}}}+(?![a-z])"
    )


def max_char_run_length(text: Column | str) -> Column:
    """Return the length of the longest run of a single character, or 0 for an empty string."""
    return array_max(
        transform(_extract_matches(text, r"(?s)(.)\1*+|\z"), lambda run: length(run))
    )


def replace_newlines(text: Column | str) -> Column:
    """Replace each line feed with a space."""
    return replace(text, lit("\n"), lit(" "))


def strip_forwarded_text(text: Column | str, marker: str = FORWARD_MARKER) -> Column:
    """Replace newlines with spaces and truncate at the first forward marker, if any."""
    return substring_index(replace_newlines(text), marker, 1)


def extract_through_signature(text: Column | str, name: Column) -> Column:
    """Extract the line up to and including the first whitespace-preceded ``name``, or null."""
    return regexp_substr(
        text, concat(lit(_SIGNATURE_PREFIX_PATTERN), _escape_regex(name))
    )


def extract_before_signature(text: Column | str, name: Column) -> Column:
    """Like ``extract_through_signature``, but exclude the name and keep the space before it."""
    pattern = concat(
        lit(f"{_SIGNATURE_PREFIX_PATTERN}(?="), _escape_regex(name), lit(")")
    )
    return regexp_substr(text, pattern)


def sentences(text: Column | str) -> Column:
    """Split the text into untrimmed sentences, in order."""
    return split(text, SENTENCE_BOUNDARY_PATTERN)


def tokenize_sentence(sentence: Column | str) -> Column:
    """Split a sentence on whitespace, preserving case and punctuation.

    Leading whitespace yields one empty first token; trailing whitespace yields none. An empty
    sentence yields one empty token, and a whitespace-only sentence yields no tokens.
    """
    return _extract_matches(sentence, r"\S+|\A(?=\s++\S|\z)")


def padded_trigrams(word_list: Column | str) -> Column:
    """Return the ``(w1, w2, w3)`` trigrams of a word list padded with two empty words per side."""
    pad = array(lit(""))
    return arrays_zip(
        concat(pad, pad, word_list).alias("w1"),
        concat(pad, word_list, pad).alias("w2"),
        concat(word_list, pad, pad).alias("w3"),
    )


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _remove_letters(text: Column | str) -> Column:
    """Remove letters. Both counts share this subexpression, so the full text is scanned once."""
    return regexp_replace(text, LETTERS_PATTERN, "")


def _escape_regex(text: Column) -> Column:
    """Escape regex metacharacters so that the text matches literally."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
