"""Jobs that build and refresh TF-IDF scores and search the archive.

A parameter named ``location`` accepts either raw mail or a search index. With an index, the job
reads only the files it needs, without scanning message bodies or refitting term weights.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailquarry.jobs.search_index import SPELLING_EDITS, open_search_index
from mailquarry.operators import bulk_search, keywords, search, spelling, tfidf
from mailquarry.plans.checkpoints import materialize, release_checkpoints
from mailquarry.sources import store
from mailquarry.sources.mail import read_mail
from mailquarry.sources.message_store import MessageStore
from mailquarry.sources.tables import SCHEMAS, read_validated

log = logging.getLogger(__name__)


class SearchDigest(NamedTuple):
    """The time span of a search's hits, with summaries of same-day mail after the first hit."""

    span: search.HitSpan
    rows: DataFrame


def build_scores(
    spark: SparkSession,
    mail_location: str,
    scores_location: str,
    stop_words: Sequence[str] = tfidf.STOP_WORDS,
) -> str:
    """Compute TF-IDF for each vocabulary term in each message, overwriting the stored scores."""
    counted_mail = tfidf.count_tokens_and_fit_weights(
        read_mail(spark, mail_location), stop_words=stop_words
    )
    output_dir = store.publish(counted_mail.scores_in_place(), scores_location)
    release_checkpoints(*counted_mail)
    return output_dir


def read_scores(spark: SparkSession, scores_location: str) -> DataFrame:
    """Read ``(uuid, term, tfidf)`` scores from a standalone table or a search index."""
    if index := open_search_index(spark, scores_location):
        return index.scores.rows()
    return read_validated(spark, scores_location, tfidf.SCORES_SCHEMA)


def search_scores(
    spark: SparkSession, scores_location: str, terms: Sequence[str]
) -> DataFrame:
    """Find messages whose summary contains all the terms, using only stored scores."""
    if index := open_search_index(spark, scores_location):
        hits = index.with_summaries(materialize(index.hits(terms)))
    else:
        hits = search.find_hits_in_scores(read_scores(spark, scores_location), terms)
    return keywords.join_summary_terms(hits.select("uuid", "summary"))


def build_index(
    spark: SparkSession,
    mail_location: str,
    index_location: str,
    scores_location: str,
    stop_words: Sequence[str] = tfidf.STOP_WORDS,
) -> str:
    """Build a refreshable index of token counts per distinct message and publish its scores."""
    token_counts = tfidf.materialize_token_counts(read_mail(spark, mail_location))
    _open_token_index(spark, index_location).create_from_distinct(
        token_counts.drop("copies")
    )
    release_checkpoints(token_counts)
    return _publish_index_scores(spark, index_location, scores_location, stop_words)


def refresh_index(
    spark: SparkSession,
    arrivals_location: str,
    index_location: str,
    scores_location: str,
    stop_words: Sequence[str] = tfidf.STOP_WORDS,
) -> str:
    """Upsert new and updated messages into the index and overwrite the scores.

    Only the delivered bodies are read and only their token counts are added. All scores are
    rewritten because each depends on the message count. An interrupted refresh is safe to rerun.
    """
    deliveries = read_validated(spark, arrivals_location, SCHEMAS["mail_arrivals"])
    token_counts = tfidf.count_message_tokens(
        deliveries, "arrived_at", "uuid", id_column="arrival_id"
    )
    _open_token_index(spark, index_location).add(token_counts)
    return _publish_index_scores(spark, index_location, scores_location, stop_words)


def build_first_day_digest(
    spark: SparkSession, location: str, terms: Sequence[str], zone: str = "UTC"
) -> SearchDigest:
    """Summarise the mail that followed the first search hit on the same day."""
    if index := open_search_index(spark, location):
        span = search.HitSpan.of(index.hits(terms))
        candidates = index.timeline.between(*span.first_days())
        digest_df = search.build_digest_from_summaries(
            search.filter_first_hit_day(candidates, span, zone)
        )
    else:
        mail = read_mail(spark, location)
        weights = tfidf.fit_weights(mail)
        span = search.compute_hit_span(mail, weights, terms)
        digest_df = search.digest(
            search.filter_first_hit_day(mail, span, zone), weights
        )
    log.info(
        "%d hits, first at %s and last at %s", span.hits, span.first_hit, span.last_hit
    )
    return SearchDigest(span, keywords.join_summary_terms(digest_df))


def rank_searches(
    spark: SparkSession, location: str, requests_location: str, results: int = 10
) -> DataFrame:
    """Return the top-ranked messages for each search request."""
    requests = read_validated(spark, requests_location, SCHEMAS["search_requests"])
    if index := open_search_index(spark, location):
        weights = index.weights_for(requests)
        scores = index.scores.holding(weights.select("term"))
        return bulk_search.ranked_search(requests, scores, weights, results)
    counted_mail = tfidf.count_tokens_and_fit_weights(read_mail(spark, location))
    return bulk_search.ranked_search(
        requests, counted_mail.scores_in_place(), counted_mail.weights, results
    )


def suggest_spellings(
    spark: SparkSession, location: str, probes_location: str, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest vocabulary term by edit distance for each probe word."""
    probes = read_validated(spark, probes_location, SCHEMAS["term_probes"])
    index = open_search_index(spark, location)
    if index and max_edits <= SPELLING_EDITS:
        return spelling.suggest_spellings(probes, index.speller(), max_edits)
    weights = (
        index.weights.rows() if index else tfidf.fit_weights(read_mail(spark, location))
    )
    return spelling.suggest_spellings(probes, tfidf.vocabulary(weights), max_edits)


def _open_token_index(spark: SparkSession, index_location: str) -> MessageStore:
    return MessageStore(
        spark,
        index_location,
        tfidf.COUNTS_SCHEMA,
        keeps_history=False,
        bucket_bytes=tfidf.COUNTS_BUCKET_BYTES,
    )


def _publish_index_scores(
    spark: SparkSession,
    index_location: str,
    scores_location: str,
    stop_words: Sequence[str],
) -> str:
    token_counts = (
        _open_token_index(spark, index_location).latest().withColumn("copies", lit(1))
    )
    counted_mail = tfidf.CountedMail(
        token_counts, tfidf.fit_weights_to_counts(token_counts, stop_words)
    )
    return store.publish(counted_mail.scores_in_place(), scores_location)
