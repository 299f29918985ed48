"""Extract keywords from TF-IDF scores. A message's *summary* is its top ten terms in rank order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    map_from_entries,
    map_keys,
    min_by,
    struct,
    when,
)

from mailquarry.functions.calendar import millis_to_month_start
from mailquarry.functions.fields import sent_at
from mailquarry.functions.lists import collect_sorted_list
from mailquarry.functions.numbers import quantized_score_desc, quantize_score
from mailquarry.plans.ordering import top_per_group
from mailquarry.plans.positions import has_positions
from mailquarry.plans.sizing import estimate_num_partitions

SUMMARY_SIZE = 10

# Approximate maximum number of persisted scores to rank per task.
_SCORES_PER_TASK = 2_000_000


def top_terms(
    scores: DataFrame, id_column: str = "uuid", n: int = SUMMARY_SIZE
) -> DataFrame:
    """Return each message's top ``n`` term rows with their ``rank``, breaking ties by term."""
    # Persisted scores compress so well that one file split has too many rows to sort in one task.
    if has_positions(scores) and (row_count := scores.count()) > _SCORES_PER_TASK:
        scores = scores.repartition(
            estimate_num_partitions(scores, row_count, _SCORES_PER_TASK), id_column
        )
    return top_per_group(
        scores, [id_column], [quantized_score_desc("tfidf"), "term"], n
    )


def summaries(
    scores: DataFrame, id_column: str = "uuid", n: int = SUMMARY_SIZE
) -> DataFrame:
    """Return one row per message with its message-level columns and its ``summary`` array."""
    message_columns = [name for name in scores.columns if name not in ("term", "tfidf")]
    summary_terms = top_terms(scores, id_column, n)
    return summary_terms.groupBy(*message_columns).agg(
        collect_sorted_list("term", "rank").alias("summary")
    )


def ranked_terms(scores: DataFrame) -> DataFrame:
    """Collect each message's ``(term, tfidf)`` pairs into ``ranked``, by descending score."""
    message_columns = [name for name in scores.columns if name not in ("term", "tfidf")]
    term_scores = scores.withColumn("scored", struct("term", "tfidf"))
    return term_scores.groupBy(*message_columns).agg(
        collect_sorted_list("scored", -quantize_score("tfidf")).alias("ranked")
    )


def partial_summaries(postings: DataFrame) -> DataFrame:
    """Build each message's partial ``summary`` from the summary postings of a subset of terms.

    The array is unordered, and ``summary_scores`` maps its terms to their scores. This is enough to
    determine the search hits for those terms.
    """
    message_columns = [
        name for name in postings.columns if name not in ("term", "tfidf")
    ]
    scores = map_from_entries(collect_list(struct("term", "tfidf"))).alias(
        "summary_scores"
    )
    return (
        postings.groupBy(*message_columns)
        .agg(scores)
        .withColumn("summary", map_keys("summary_scores"))
    )


def join_summary_terms(message_summaries: DataFrame) -> DataFrame:
    """Convert each ``summary`` array to a space-separated string."""
    return message_summaries.withColumn("summary", array_join("summary", " "))


def sender_keywords(scores: DataFrame, n: int = 10) -> DataFrame:
    """Return each sender's top ``n`` terms by total ``score``. Requires a ``sender`` column."""
    totals = scores.groupBy("sender", "term").agg(
        F.sum("tfidf").alias("score"), count("*").alias("messages")
    )
    top_keywords = top_per_group(
        totals, ["sender"], [quantized_score_desc("score", decimals=6), "term"], n
    )
    return top_keywords.select("sender", "rank", "term", "score", "messages")


def keyword_history(scores: DataFrame) -> DataFrame:
    """Return each summary term's first and last occurrence and peak month, from dated scores."""
    monthly = (
        top_terms(scores)
        .groupBy("term", millis_to_month_start(sent_at()).alias("month"))
        .agg(
            count("*").alias("n"),
            F.min(sent_at()).alias("first_seen"),
            F.max(sent_at()).alias("last_seen"),
        )
    )
    has_date = col("month").isNotNull()
    return monthly.groupBy("term").agg(
        F.sum("n").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        min_by("month", when(has_date, struct(-col("n"), "month"))).alias("peak_month"),
        F.max(when(has_date, col("n"))).alias("peak_messages"),
    )
