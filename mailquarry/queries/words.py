"""Queries that tokenize message bodies and compute word statistics."""

from pyspark.sql import DataFrame, SparkSession

from mailquarry.operators import words
from mailquarry.queries.sql_fragments import WORDS
from mailquarry.sources.tables import read_table


def line_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each body into one row per word, with its line number and position in the line."""
    return words.explode_line_words(read_table(spark, data_dir, "mail_records"))


LINE_WORDS_SQL = f"""
WITH lines AS (
    SELECT uuid, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS body
    FROM (SELECT uuid, string_split(body, chr(10)) AS lines FROM mail_records))
SELECT uuid, line_no, generate_subscripts(words, 1)::INT AS pos, unnest(words) AS word
FROM (SELECT uuid, line_no, {WORDS} AS words FROM lines)
"""


def filter_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each record's words and remove the six stop words, preserving word order."""
    return words.remove_stop_words(read_table(spark, data_dir, "mail_records"))


FILTER_STOPWORDS_SQL = f"""
SELECT uuid, if(rest = [], '', array_to_string(rest, ' ')) AS kept_text, len(rest)::INT AS kept,
       (len(words) - len(rest))::INT AS removed
FROM (SELECT *, list_filter(words, lambda w: w NOT IN ('in', 'it', 'let', 'no', 'or', 'the')) rest
      FROM (SELECT uuid, list_transform({WORDS}, lambda w: lower(w)) AS words FROM mail_records))
"""


def word_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences by word length."""
    return words.word_lengths(read_table(spark, data_dir, "mail_records"))


WORD_LENGTH_DISTRIBUTION_SQL = f"""
SELECT length(word)::INT AS word_length, count(*) AS words
FROM (SELECT unnest({WORDS}) AS word FROM mail_records) GROUP BY 1
"""


def character_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word character."""
    return words.character_counts(read_table(spark, data_dir, "mail_records"))


CHARACTER_COUNTS_SQL = r"""
SELECT ch, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(body, '\w')) AS ch FROM mail_records) GROUP BY ch
"""
