"""Queries that separate prose from pasted numeric data and extract an author's sentences."""

from pyspark.sql import DataFrame, SparkSession

from mailquarry.functions import text
from mailquarry.jobs import authors
from mailquarry.operators import corpus, prose, statistics, voices
from mailquarry.queries import sql_fragments as sql
from mailquarry.queries.parameters import AUTHOR, AUTHOR_PREFIX, SIGNATURE
from mailquarry.sources.tables import read_table, table_location

# Each *_SENTENCES fragment below defines the CTEs texts(id, text) and sentences(id, pos, sentence).
_SPLIT = rf"""
pieces AS (
    SELECT id, string_split(regexp_replace(
        text, '([.!?]){sql.SPACE}+([A-Z])', '\1' || chr(1114111) || '\2', 'g'), chr(1114111)) pieces
    FROM texts WHERE text <> ''),
sentences AS (
    SELECT id, generate_subscripts(pieces, 1)::INT AS pos, unnest(pieces) AS sentence FROM pieces)
"""

RECORD_SENTENCES = f"""
authored AS (SELECT *, {sql.LETTER_RATIO} AS ratio FROM mail_records WHERE sender = '{AUTHOR}'),
texts AS (
    SELECT uuid AS id, regexp_extract(body, '{sql.LINE_CHARACTER}*?{sql.SPACE}+{SIGNATURE}') AS text
    FROM authored WHERE ratio > (SELECT avg(ratio) + stddev_pop(ratio) FROM authored)),
{_SPLIT}"""

JSON_SENTENCES = f"""{sql.JSON_MAIL},
texts AS (
    SELECT line_id AS id, regexp_extract(
        {sql.BEFORE_FORWARD}, '({sql.LINE_CHARACTER}*?{sql.SPACE}+){SIGNATURE}', 1) AS text
    FROM json_mail WHERE starts_with(sender, '{AUTHOR_PREFIX}') AND {sql.LETTER_RATIO} > 0.8),
{_SPLIT}"""


def _owner_sentences_sql(id_expr: str, mail_relation: str) -> str:
    return f"""
texts AS (
    SELECT {id_expr} AS id, regexp_extract({sql.BEFORE_FORWARD},
        '({sql.LINE_CHARACTER}*?{sql.SPACE}+)' || regexp_escape(signature), 1) AS text
    FROM {mail_relation} JOIN mailbox_owners ON sender = address
    WHERE signature <> '' AND {sql.LETTER_RATIO} > 0.8),
{_SPLIT}"""


OWNER_SENTENCES = _owner_sentences_sql("user_name", "mail_records")
DISTINCT_OWNER_SENTENCES = _owner_sentences_sql(
    "(user_name, sha256(body))", "(SELECT DISTINCT sender, body FROM mail_records)"
)

ARCHIVE_SENTENCES = f"""
texts AS (
    SELECT uuid AS id, body AS text
    FROM mail_records WHERE regexp_matches(body, '{sql.NON_SPACE}')),
{_SPLIT}"""


def letter_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's ratio of letters to non-whitespace characters."""
    return prose.letter_counts(read_table(spark, data_dir, "mail_records"))


LETTER_RATIO_SQL = f"""
SELECT uuid, {sql.LETTER_COUNT} AS letters, {sql.NON_SPACE_COUNT} AS non_space, {sql.LETTER_RATIO} AS ratio
FROM mail_records
"""


def letter_ratio_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the author's letter ratios, to choose a threshold that excludes spreadsheets."""
    author_df = corpus.filter_by_sender(
        read_table(spark, data_dir, "mail_records"), AUTHOR
    )
    stats_df = statistics.summarize(author_df, text.letter_ratio("body"))
    return stats_df.toDF("bodies", "mean", "stdev", "min_ratio", "max_ratio")


LETTER_RATIO_STATS_SQL = f"""
WITH {RECORD_SENTENCES}
SELECT count(ratio) AS bodies, avg(ratio) AS mean, stddev_pop(ratio) AS stdev,
       min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM authored
"""


def sql_letter_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the author's JSON mail by letter ratio using a registered SQL view and function."""
    authors.register_author_view(
        spark, table_location(data_dir, "mail_json"), AUTHOR_PREFIX
    )
    return spark.sql(
        """
        SELECT line_id, payload, letter_ratio(payload) AS ratio
        FROM author_mail
        WHERE letter_ratio(payload) > :min_ratio
        """,
        {"min_ratio": prose.MIN_PROSE_RATIO},
    )


SQL_LETTER_RATIO_SQL = f"""
WITH {sql.JSON_MAIL}
SELECT line_id, body AS payload, {sql.LETTER_RATIO} AS ratio
FROM json_mail WHERE starts_with(sender, '{AUTHOR_PREFIX}') AND ratio > 0.8
"""


def sender_prose_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose letter ratio exceeds the sender's mean plus one standard deviation."""
    return prose.filter_high_letter_ratio_per_sender(
        read_table(spark, data_dir, "mail_records")
    )


SENDER_PROSE_FILTER_SQL = f"""
SELECT *, avg(ratio) OVER own + stddev_pop(ratio) OVER own AS cutoff
FROM (SELECT uuid, sender, {sql.LETTER_RATIO} AS ratio FROM mail_records WHERE sender IS NOT NULL)
WINDOW own AS (PARTITION BY sender) QUALIFY ratio - cutoff > 1e-9
"""


def strip_forwarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip forwarded content from each record, keeping the text before the forward marker."""
    return corpus.strip_forwarded(read_table(spark, data_dir, "mail_records"))


STRIP_FORWARDED_SQL = f"""
SELECT uuid, {sql.BEFORE_FORWARD} AS own_text,
       contains(replace(body, chr(10), ' '), {sql.FORWARD_MARKER}) AS forwarded
FROM mail_records
"""


def cut_signature_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the closing line and signature from the author's high-letter-ratio records."""
    author_df = corpus.filter_by_sender(
        read_table(spark, data_dir, "mail_records"), AUTHOR
    )
    return corpus.extract_closing_texts(author_df.select("uuid", "body"), SIGNATURE)


CUT_SIGNATURE_INCLUSIVE_SQL = f"""
WITH {RECORD_SENTENCES}
SELECT id AS uuid, text FROM texts WHERE text <> ''
"""


def cut_signature_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the author's prose from JSON mail, up to the signature and any forwarded content."""
    author_df = authors.read_author_json(
        spark, table_location(data_dir, "mail_json"), AUTHOR_PREFIX
    )
    return corpus.extract_authored_texts(author_df, SIGNATURE)


CUT_SIGNATURE_EXCLUSIVE_SQL = f"""
WITH {JSON_SENTENCES}
SELECT id AS line_id, text FROM texts WHERE text <> ''
"""


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each non-blank body into one row per sentence, with its position."""
    return corpus.extract_all_sentences(
        read_table(spark, data_dir, "mail_records").select("uuid", "body")
    )


SPLIT_SENTENCES_SQL = (
    f"WITH {ARCHIVE_SENTENCES} SELECT id AS uuid, pos, sentence FROM sentences"
)


def author_sentences_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sentences from the closing lines of the author's high-letter-ratio records."""
    mail_location = table_location(data_dir, "mail_records")
    return authors.sentences_from_records(spark, mail_location, AUTHOR, SIGNATURE)


AUTHOR_SENTENCES_AVRO_SQL = f"""
WITH {RECORD_SENTENCES}
SELECT id AS uuid, pos, sentence FROM sentences WHERE sentence <> '{SIGNATURE}'
"""


def author_sentences_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the author's sentences from JSON mail, excluding forwarded text and the signature."""
    json_location = table_location(data_dir, "mail_json")
    return authors.sentences_from_json(spark, json_location, AUTHOR_PREFIX, SIGNATURE)


AUTHOR_SENTENCES_JSON_SQL = f"""
WITH {JSON_SENTENCES}
SELECT id AS line_id, pos, sentence FROM sentences
"""


def sentences_per_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of sentences per closing line in the author's messages."""
    counts_df = corpus.count_sentences(cut_signature_inclusive(spark, data_dir))
    stats_df = statistics.summarize(counts_df, "sentences")
    return stats_df.toDF("texts", "mean", "stdev", "min_sentences", "max_sentences")


SENTENCES_PER_TEXT_STATS_SQL = f"""
WITH {RECORD_SENTENCES}
SELECT count(*) AS texts, avg(len(pieces)) AS mean, stddev_pop(len(pieces)) AS stdev,
       min(len(pieces)) AS min_sentences, max(len(pieces)) AS max_sentences
FROM pieces
"""


def sentence_count_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gamma and negative binomial distributions to each owner's sentence counts per message."""
    return voices.owner_sentence_fits(
        read_table(spark, data_dir, "mail_records"),
        read_table(spark, data_dir, "mailbox_owners"),
    )


SENTENCE_COUNT_FIT_SQL = f"""
WITH {OWNER_SENTENCES},
moments AS (
    SELECT id AS user_name, count(*) AS texts, avg(x) AS mean, var_pop(x) AS variance,
           min(x) < max(x) AS varied,
           count(*) * sum(x * x) - sum(x) * sum(x) > count(*) * sum(x) AS dispersed
    FROM (SELECT id, len(pieces) AS x FROM pieces) GROUP BY id)
SELECT user_name, texts, mean, variance,
       CASE WHEN varied THEN mean * mean / variance END AS gamma_shape,
       CASE WHEN varied THEN variance / mean END AS gamma_scale,
       CASE WHEN dispersed THEN mean * mean / (variance - mean) END AS nb_size,
       CASE WHEN dispersed THEN mean / variance END AS nb_prob
FROM moments
"""
