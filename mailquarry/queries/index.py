"""Queries that build the dictionary, the inverted index, the TF-IDF scores and the keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailquarry.jobs import index
from mailquarry.operators import keywords, tfidf
from mailquarry.plans.checkpoints import new_temp_location
from mailquarry.plans.ordering import number_rows
from mailquarry.queries.parameters import EXTRA_STOP_WORDS
from mailquarry.queries.records import MAIL_UPSERT_SQL
from mailquarry.queries.sql_fragments import SENT_AT, TOKENS
from mailquarry.sources.tables import read_table, table_location

_LONG_RUN = "|".join(letter * 5 for letter in "abcdefghijklmnopqrstuvwxyz")


def _scoring_sql(
    archive_sql: str, stop_words: tuple[str, ...] = tfidf.STOP_WORDS
) -> str:
    return f"""
archive AS ({archive_sql}),
counts AS (
    SELECT uuid, term, copies, count(*) AS tf
    FROM (SELECT uuid, copies, unnest({TOKENS}) AS term
          FROM (SELECT uuid, body, count(*) AS copies FROM archive GROUP BY ALL))
    GROUP BY ALL),
dictionary AS (SELECT term, sum(copies)::BIGINT AS records, count(*) AS df FROM counts GROUP BY 1),
vocabulary AS (
    SELECT term, df, ln((SELECT count(*) FROM archive) / df) AS idf FROM dictionary
    WHERE length(term) >= 3 AND records > 1 AND term NOT IN {stop_words}
      AND NOT regexp_matches(term, '{_LONG_RUN}')),
postings AS (
    SELECT term, uuid, tf, max(tf) OVER (PARTITION BY uuid) AS max_tf, df, idf
    FROM counts JOIN vocabulary USING (term)),
scores AS (SELECT uuid, term, (0.5 + 0.5::DOUBLE * tf / max_tf) * idf AS tfidf FROM postings)"""


_SUMMARISED = """
keywords AS (
    SELECT uuid,
           (row_number() OVER (PARTITION BY uuid ORDER BY round(tfidf, 9) DESC, term))::INT AS rank,
           term, tfidf
    FROM scores QUALIFY rank <= 10),
summaries AS (
    SELECT uuid, list(term ORDER BY rank) AS best, string_agg(term, ' ' ORDER BY rank) AS summary
    FROM keywords GROUP BY uuid),
messages AS (SELECT DISTINCT uuid, sender, date_utc_epoch FROM mail_records)"""

# CTEs for the archive's dictionary, vocabulary, postings, scores, keywords, summaries and messages.
INDEXED = f"{_scoring_sql('FROM mail_records')},{_SUMMARISED}"
ALL_STOP_WORDS = tfidf.STOP_WORDS + EXTRA_STOP_WORDS
INDEXED_WITH_EXTRA_STOPS = (
    f"{_scoring_sql('FROM mail_records', ALL_STOP_WORDS)},{_SUMMARISED}"
)

_AFTER_ARRIVALS = """
    SELECT uuid, body FROM mail_records ANTI JOIN mail_arrivals USING (uuid)
    UNION ALL
    SELECT uuid, body FROM mail_arrivals
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY arrived_at DESC, arrival_id DESC) = 1"""
INDEXED_AFTER_ARRIVALS = f"{_scoring_sql(_AFTER_ARRIVALS)},{_SUMMARISED}"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's lowercase tokens and their positions, before vocabulary filtering."""
    return tfidf.token_positions(read_table(spark, data_dir, "mail_records"))


TOKENIZE_SQL = f"""
SELECT uuid, generate_subscripts(tokens, 1)::INT AS pos, unnest(tokens) AS term
FROM (SELECT uuid, {TOKENS} AS tokens FROM mail_records)
"""


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unfiltered token's document frequency and longest repeated-character run."""
    return tfidf.document_frequency(read_table(spark, data_dir, "mail_records"))


DOCUMENT_FREQUENCY_SQL = f"""
WITH {INDEXED}
SELECT term, records, list_max(list_transform(
    regexp_extract_all(term, '{"+|".join("abcdefghijklmnopqrstuvwxyz")}+'),
    lambda run: length(run)))::INT AS longest_run
FROM dictionary
"""


def single_document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, the distinct terms, and the terms that occur in only one record."""
    return tfidf.dictionary_size(read_table(spark, data_dir, "mail_records"))


SINGLE_DOCUMENT_TERMS_SQL = f"""
WITH {INDEXED}
SELECT (SELECT count(*) FROM mail_records) AS records, count(*) AS distinct_terms,
       count(*) FILTER (dictionary.records = 1) AS single_terms
FROM dictionary
"""


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filtered vocabulary with document frequencies, numbered in term order."""
    terms = tfidf.vocabulary(
        tfidf.fit_weights(read_table(spark, data_dir, "mail_records"))
    )
    return number_rows(terms.select("term", "df"), ["term"]).select("term", "pos", "df")


VOCABULARY_SQL = f"""
WITH {INDEXED}
SELECT term, row_number() OVER (ORDER BY term) AS pos, df FROM vocabulary
"""


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index from vocabulary terms to messages, with term frequencies."""
    corpus = tfidf.count_tokens_and_fit_weights(
        read_table(spark, data_dir, "mail_records")
    )
    return corpus.postings().select(
        "term", "uuid", col("tf").cast("long"), col("max_tf").cast("long"), "df"
    )


TERM_POSTINGS_SQL = f"WITH {INDEXED} SELECT term, uuid, tf, max_tf, df FROM postings"


def tfidf_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF scores per message and vocabulary term, save them and read them back."""
    scores_path = new_temp_location(spark)
    index.build_scores(spark, table_location(data_dir, "mail_records"), scores_path)
    return index.read_scores(spark, scores_path)


TFIDF_BUILD_SQL = f"WITH {INDEXED} SELECT * FROM scores"


def tfidf_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the archive, upsert new arrivals and return the refreshed scores."""
    counts_path = new_temp_location(spark)
    scores_path = new_temp_location(spark)
    index.build_index(
        spark, table_location(data_dir, "mail_records"), counts_path, scores_path
    )
    index.refresh_index(
        spark, table_location(data_dir, "mail_arrivals"), counts_path, scores_path
    )
    return index.read_scores(spark, scores_path)


TFIDF_REFRESH_SQL = f"WITH {_scoring_sql(MAIL_UPSERT_SQL)} SELECT * FROM scores"


def keyword_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's top ten terms, ranked by the saved TF-IDF scores."""
    return keywords.top_terms(tfidf_build(spark, data_dir)).select(
        "uuid", "rank", "term", "tfidf"
    )


KEYWORD_SUMMARIES_SQL = f"WITH {INDEXED} SELECT * FROM keywords"


def sender_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's top ten terms by total TF-IDF score."""
    corpus = tfidf.count_tokens_and_fit_weights(
        read_table(spark, data_dir, "mail_records"), "sender"
    )
    return keywords.sender_keywords(
        corpus.scores_in_place("sender").dropna(subset="sender")
    )


SENDER_KEYWORDS_SQL = f"""
WITH {INDEXED}
SELECT sender,
       (row_number() OVER (PARTITION BY sender ORDER BY round(sum(tfidf), 6) DESC, term))::INT rank,
       term, sum(tfidf) AS score, count(*) AS messages
FROM scores JOIN messages USING (uuid) WHERE sender IS NOT NULL
GROUP BY sender, term QUALIFY rank <= 10
"""


def keyword_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's first and last occurrence times and its peak month."""
    corpus = tfidf.count_tokens_and_fit_weights(
        read_table(spark, data_dir, "mail_records"), "date_utc_epoch"
    )
    return keywords.keyword_history(corpus.scores("date_utc_epoch"))


KEYWORD_FIRST_SEEN_SQL = f"""
WITH {INDEXED},
uses AS (SELECT term, date_utc_epoch FROM keywords JOIN messages USING (uuid)),
peaks AS (
    SELECT term, date_trunc('month', {SENT_AT})::DATE AS peak_month, count(*) AS peak_messages
    FROM uses WHERE date_utc_epoch IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY peak_messages DESC, peak_month) = 1)
SELECT term, count(*) AS messages, min(date_utc_epoch) AS first_seen,
       max(date_utc_epoch) AS last_seen, peak_month, peak_messages
FROM uses LEFT JOIN peaks USING (term) GROUP BY ALL
"""
