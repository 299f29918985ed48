"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from mailquarry.jobs import streams
from mailquarry.plans.checkpoints import new_temp_location
from mailquarry.queries.index import INDEXED
from mailquarry.queries.markov import MARKOV_TRAIN_JSON_SQL
from mailquarry.queries.parameters import AUTHOR_PREFIX, SIGNATURE, SUBJECT
from mailquarry.queries.sql_fragments import FOLDER_NAME, SENT_AT, TOKENS, USER_NAME
from mailquarry.sources.tables import table_location


def stream_mail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivery exactly once into a table partitioned by arrival date."""
    ingested_df = streams.follow_mail(
        spark, _arrivals_location(data_dir), new_temp_location(spark)
    )
    return ingested_df.select(
        "arrival_id", "arrived_on", "uuid", "sender", "date_utc_epoch", "body"
    )


STREAM_MAIL_INGEST_SQL = """
SELECT DISTINCT arrival_id, arrived_at::DATE AS arrived_on, uuid, sender, date_utc_epoch, body
FROM mail_arrivals
"""


def stream_sender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of distinct messages per sender."""
    return streams.follow_senders(
        spark, _arrivals_location(data_dir), new_temp_location(spark)
    )


STREAM_SENDER_COUNTS_SQL = """
SELECT sender, count(DISTINCT uuid) AS messages, min(date_utc_epoch) AS first_sent,
       max(date_utc_epoch) AS last_sent
FROM mail_arrivals GROUP BY sender
"""


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running delivery counts by sent date (event time), including late arrivals."""
    return streams.follow_daily_volume(
        spark, _arrivals_location(data_dir), new_temp_location(spark)
    )


STREAM_DAILY_VOLUME_SQL = f"""
SELECT sent_at::DATE AS sent_on, dayname(sent_at) AS day_name, count(*) AS deliveries,
       count(*) FILTER (arrived_at > sent_at + INTERVAL 24 HOUR) AS late_deliveries
FROM (SELECT DISTINCT arrival_id, arrived_at, {SENT_AT} AS sent_at FROM mail_arrivals)
WHERE sent_at IS NOT NULL GROUP BY ALL
"""


def stream_folders_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running folder count per user, initialized from the archive."""
    archive_location = table_location(data_dir, "mail_records")
    return streams.follow_folders(
        spark, _arrivals_location(data_dir), archive_location, new_temp_location(spark)
    )


STREAM_FOLDERS_PER_USER_SQL = f"""
SELECT user_name, count(*) AS folder_count, count(*) FILTER (is_new) AS new_folders
FROM (SELECT {USER_NAME} AS user_name, {FOLDER_NAME} AS folder_name, bool_and(arrived) AS is_new
      FROM (SELECT mail_fields, false AS arrived FROM mail_records
            UNION ALL SELECT mail_fields, true FROM mail_arrivals)
      GROUP BY ALL)
WHERE user_name IS NOT NULL AND folder_name IS NOT NULL GROUP BY user_name
"""


def stream_keyword_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming mail matching ``SUBJECT``, using the archive's IDF weights."""
    archive_location = table_location(data_dir, "mail_records")
    output_location = new_temp_location(spark)
    alerts_df = streams.follow_keywords(
        spark, _arrivals_location(data_dir), archive_location, SUBJECT, output_location
    )
    return alerts_df.drop("arrived_on")


STREAM_KEYWORD_ALERTS_SQL = f"""
WITH {INDEXED},
delivered AS (
    SELECT arrival_id, uuid, sender, term,
           (0.5 + 0.5::DOUBLE * count(*) / max(count(*)) OVER (PARTITION BY arrival_id)) * idf score
    FROM (SELECT *, unnest({TOKENS}) AS term
          FROM (SELECT DISTINCT arrival_id, uuid, sender, body FROM mail_arrivals))
    JOIN vocabulary USING (term) GROUP BY arrival_id, uuid, sender, term, idf)
SELECT arrival_id, uuid, sender, array_to_string(best, ' ') AS summary
FROM (SELECT arrival_id, uuid, sender, list(term ORDER BY round(score, 9) DESC, term)[:10] AS best
      FROM delivered GROUP BY ALL)
WHERE list_has_all(best, {list(SUBJECT)})
"""


def stream_markov_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the author's trigram model incrementally on streaming JSON mail."""
    json_location = table_location(data_dir, "mail_json")
    return streams.follow_author(
        spark, json_location, AUTHOR_PREFIX, SIGNATURE, new_temp_location(spark)
    )


STREAM_MARKOV_COUNTS_SQL = MARKOV_TRAIN_JSON_SQL


def _arrivals_location(data_dir: str) -> str:
    return table_location(data_dir, "mail_arrivals")
