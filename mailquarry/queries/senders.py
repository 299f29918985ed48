"""Queries on senders, their attachments and the mailbox owners."""

from pyspark.sql import DataFrame, SparkSession

from mailquarry.operators import owners, senders
from mailquarry.plans.sizing import repartition_if_small
from mailquarry.queries.sql_fragments import JSON_MAIL, USER_NAME
from mailquarry.sources.json_lines import parse_json_mail
from mailquarry.sources.tables import read_table


def sender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank JSON mail senders by message count. Malformed lines count under a null sender."""
    return senders.ranked_senders(
        parse_json_mail(repartition_if_small(read_table(spark, data_dir, "mail_json")))
    )


SENDER_COUNTS_SQL = f"""
WITH {JSON_MAIL}
SELECT sender, count(*) AS messages, rank() OVER (ORDER BY count(*) DESC) AS rank
FROM json_mail GROUP BY sender
"""


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten senders by message count."""
    return senders.top_senders(read_table(spark, data_dir, "mail_records"))


TOP_SENDERS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, sender))::INT AS rank, sender,
       count(*) AS messages
FROM mail_records WHERE sender IS NOT NULL GROUP BY sender QUALIFY rank <= 10
"""


def attachment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for attachment counts across the archive."""
    return senders.attachment_totals(read_table(spark, data_dir, "mail_records"))


ATTACHMENT_TOTALS_SQL = """
SELECT count(*) AS records, count(attachment_count) AS known,
       sum(attachment_count)::BIGINT AS total, max(attachment_count) AS max_count,
       avg(attachment_count) AS mean, stddev_pop(attachment_count) AS stdev,
       count(*) FILTER (attachment_count % 2 = 0) AS even_records
FROM mail_records
"""


def sender_attachment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's message count and total, maximum and mean attachment count."""
    return senders.attachments_by_sender(read_table(spark, data_dir, "mail_records"))


SENDER_ATTACHMENT_STATS_SQL = """
SELECT sender, count(*) AS messages, coalesce(sum(attachment_count), 0)::BIGINT AS total,
       max(attachment_count) AS max_count, avg(attachment_count) AS mean
FROM mail_records GROUP BY sender
"""


def mail_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join records to their mailbox owners and flag messages sent by the owner."""
    joined_df = owners.with_owner(
        read_table(spark, data_dir, "mail_records"),
        read_table(spark, data_dir, "mailbox_owners"),
    )
    return joined_df.select("uuid", "user_name", "listed", "owner_address", "own_mail")


MAIL_WITH_OWNER_SQL = f"""
SELECT uuid, {USER_NAME} AS user_name, o.user_name IS NOT NULL AS listed,
       address AS owner_address, coalesce(sender = address, false) AS own_mail
FROM mail_records LEFT JOIN mailbox_owners o ON o.user_name = {USER_NAME}
"""


def owner_sent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's sent message count and time range, including owners who sent nothing."""
    return owners.count_sent_by_owner(
        read_table(spark, data_dir, "mailbox_owners"),
        read_table(spark, data_dir, "mail_records"),
    )


OWNER_SENT_COUNTS_SQL = """
SELECT user_name, address, count(uuid) AS messages, min(date_utc_epoch) AS first_sent,
       max(date_utc_epoch) AS last_sent
FROM mailbox_owners LEFT JOIN mail_records ON sender = address GROUP BY ALL
"""
