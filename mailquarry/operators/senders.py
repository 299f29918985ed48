"""Message and attachment statistics by sender. Addresses are compared without normalization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    stddev_pop,
)

from mailquarry.functions.fields import sent_at
from mailquarry.plans.ordering import rank_by_count, top_rows


def sender_counts(mail: DataFrame) -> DataFrame:
    """Count ``messages`` per sender. Null senders form a single group."""
    return mail.groupBy("sender").agg(count("*").alias("messages"))


def ranked_senders(mail: DataFrame) -> DataFrame:
    """Return ``sender_counts`` with a ``rank`` by descending count. Ties share a rank."""
    return rank_by_count(sender_counts(mail), "messages")


def top_senders(mail: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` non-null senders by message count, with ties in address order."""
    counts = sender_counts(mail.filter(col("sender").isNotNull()))
    return top_rows(counts, [desc("messages"), "sender"], n)


def sent_time_aggregates() -> list[Column]:
    """Return aggregates for the ``first_sent`` and ``last_sent`` timestamps of a group."""
    return [F.min(sent_at()).alias("first_sent"), F.max(sent_at()).alias("last_sent")]


def attachment_totals(mail: DataFrame) -> DataFrame:
    """Return one row of totals and summary statistics for the non-null attachment counts."""
    attachment_count = col("attachment_count")
    return mail.agg(
        count("*").alias("records"),
        count(attachment_count).alias("known"),
        F.sum(attachment_count).alias("total"),
        F.max(attachment_count).alias("max_count"),
        avg(attachment_count).alias("mean"),
        stddev_pop(attachment_count).alias("stdev"),
        count_if(attachment_count.bitwiseAND(1) == 0).alias("even_records"),
    )


def attachments_by_sender(mail: DataFrame) -> DataFrame:
    """Return each sender's message count and total, maximum and mean attachment count."""
    attachment_count = col("attachment_count")
    return mail.groupBy("sender").agg(
        count("*").alias("messages"),
        coalesce(F.sum(attachment_count), lit(0)).alias("total"),
        F.max(attachment_count).alias("max_count"),
        avg(attachment_count).alias("mean"),
    )
