"""Word-level operators on message bodies. A word is a run of ASCII letters, digits and underscores."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    explode,
    length,
    lower,
    posexplode,
    regexp_replace,
    split,
)

from mailquarry.functions.text import words
from mailquarry.plans.sizing import repartition_if_small

# Stop words to remove when the caller does not supply any.
DEFAULT_STOP_WORDS = ("in", "it", "let", "no", "or", "the")


def explode_line_words(mail: DataFrame) -> DataFrame:
    """Return one row per word with its 1-based ``line_no`` in the body and ``pos`` in the line."""
    lines = repartition_if_small(mail.select("uuid", "body")).select(
        "uuid", posexplode(split("body", "\n")).alias("line_no", "line")
    )
    word_positions = lines.select(
        "uuid", "line_no", posexplode(words("line")).alias("pos", "word")
    )
    return word_positions.withColumns(
        {name: col(name) + 1 for name in ("line_no", "pos")}
    )


def remove_stop_words(
    mail: DataFrame, stop_words: Collection[str] = DEFAULT_STOP_WORDS
) -> DataFrame:
    """Return each body's lowercased words without stop words, with kept and removed counts."""
    lowercase_stop_words = [word.lower() for word in stop_words]
    # Replace non-ASCII characters first, because a few of them lowercase to ASCII letters.
    lowercase_words = words(lower(regexp_replace("body", r"\P{ASCII}", " ")))
    return (
        repartition_if_small(mail.select("uuid", "body"))
        .select("uuid", lowercase_words.alias("words"))
        .withColumn(
            "rest", F.filter("words", lambda word: ~word.isin(lowercase_stop_words))
        )
        .select(
            "uuid",
            array_join("rest", " ").alias("kept_text"),
            array_size("rest").alias("kept"),
            (array_size("words") - array_size("rest")).alias("removed"),
        )
    )


def word_lengths(mail: DataFrame) -> DataFrame:
    """Count word occurrences by ``word_length``."""
    by_length = _explode_words(mail).groupBy(length("word").alias("word_length"))
    return by_length.agg(count("*").alias("words"))


def character_counts(mail: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each character in words, splitting each distinct word once."""
    word_counts = _explode_words(mail).groupBy("word").count()
    characters = word_counts.select("count", explode(split("word", "")).alias("ch"))
    return characters.groupBy("ch").agg(F.sum("count").alias("occurrences"))


def _explode_words(mail: DataFrame) -> DataFrame:
    return repartition_if_small(mail.select("body")).select(
        explode(words("body")).alias("word")
    )
