"""Keyword search over the archive, and analysis of the results.

A *hit* is a message whose summary contains every search term; a match in the body alone is not
enough. ``weights`` is always the result of ``tfidf.fit_weights`` on the archive.
"""

import functools
import operator
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    sequence,
    struct,
    try_subtract,
)

from mailquarry.functions.calendar import DAY_MILLIS, millis_to_date
from mailquarry.functions.fields import sent_at
from mailquarry.functions.numbers import quantized_score_desc, l2_norm
from mailquarry.operators import tfidf
from mailquarry.operators.keywords import partial_summaries, summaries, top_terms
from mailquarry.operators.timeline import number_chronologically
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.ordering import running_max, top_rows
from mailquarry.plans.sieve import prefilter_by_keys

_COPIES_PER_CHUNK = 100_000


@dataclass(frozen=True)
class HitSpan:
    """A search's hit count and its first and last hit timestamps (``None`` if no hit is dated)."""

    hits: int
    first_hit: int | None
    last_hit: int | None

    @classmethod
    def of(cls, hits: DataFrame) -> "HitSpan":
        """Compute the span from a DataFrame of hits with their sent timestamps."""
        return cls(*aggregate_hits(hits).first())

    def bounds(self) -> tuple[Column, Column]:
        """Return the first and last timestamps as literals, for Parquet predicate pushdown."""
        return lit(self.first_hit).cast("long"), lit(self.last_hit).cast("long")

    def first_days(self) -> tuple[int | None, int | None]:
        """Return a timestamp range that covers ``filter_first_hit_day`` in any time zone."""
        if self.first_hit is None:
            return None, None
        return self.first_hit, min(self.first_hit + 2 * DAY_MILLIS, self.last_hit)

    def surrounds(self, millis: Column) -> Column:
        """Return whether a timestamp is strictly between the first and last hit."""
        first, last = self.bounds()
        return (millis > first) & (millis < last)


def normalize_terms(terms: Collection[str]) -> list[str]:
    """Lowercase, deduplicate and sort the search terms."""
    if isinstance(terms, str) or not terms:
        raise ValueError("A search needs a list of at least one term")
    return sorted({term.lower() for term in terms})


def filter_by_body_terms(mail: DataFrame, terms: Collection[str]) -> DataFrame:
    """Keep mail whose body contains every term as a substring. Only these rows can be hits."""
    return mail.filter(
        _all_of(lower("body").contains(term) for term in normalize_terms(terms))
    )


def filter_by_summary_terms(summary_df: DataFrame, terms: Collection[str]) -> DataFrame:
    """Keep rows whose ``summary`` array contains every term."""
    return summary_df.filter(
        _all_of(array_contains("summary", term) for term in normalize_terms(terms))
    )


def find_hits(
    mail: DataFrame,
    weights: DataFrame,
    terms: Collection[str],
    *columns: str,
    id_column: str = "uuid",
) -> DataFrame:
    """Return each hit's id, the given columns and its ``summary``. Only body matches are scored."""
    scores = tfidf.score(
        filter_by_body_terms(mail, terms), weights, *columns, id_column=id_column
    )
    return filter_by_summary_terms(summaries(scores, id_column), terms)


def find_hits_in_scores(scores: DataFrame, terms: Collection[str]) -> DataFrame:
    """Return ``(uuid, summary)`` per hit in stored scores, ranking only messages with all terms."""
    matched_terms = partial_summaries(
        scores.filter(col("term").isin(normalize_terms(terms)))
    )
    candidate_ids = materialize(
        filter_by_summary_terms(matched_terms, terms).select("uuid")
    )
    return filter_by_summary_terms(
        summaries(prefilter_by_keys(scores, candidate_ids)), terms
    )


def find_hit_records(
    mail: DataFrame, weights: DataFrame, terms: Collection[str]
) -> DataFrame:
    """Return every record of each hit, including duplicates, with its ``summary``."""
    candidates = materialize(filter_by_body_terms(mail, terms))
    return lookup_join(
        candidates, materialize(find_hits(candidates, weights, terms)), ["uuid"]
    )


def hit_aggregates() -> list[Column]:
    """Return aggregates for the ``hits`` count and ``first_hit`` and ``last_hit`` timestamps."""
    return [
        count("*").alias("hits"),
        F.min(sent_at()).alias("first_hit"),
        F.max(sent_at()).alias("last_hit"),
    ]


def aggregate_hits(hits: DataFrame) -> DataFrame:
    """Aggregate a DataFrame of hits into a single row of ``hit_aggregates``."""
    return hits.agg(*hit_aggregates())


def compute_hit_span(
    mail: DataFrame, weights: DataFrame, terms: Collection[str]
) -> HitSpan:
    """Run the search and return its hit count and first and last hit timestamps."""
    return HitSpan.of(find_hits(mail, weights, terms, "date_utc_epoch"))


def filter_within_span(mail: DataFrame, span: HitSpan) -> DataFrame:
    """Keep mail sent strictly inside the span, and add ``first_hit`` and ``last_hit``."""
    first, last = span.bounds()
    return mail.filter(span.surrounds(sent_at())).withColumns(
        {"first_hit": first, "last_hit": last}
    )


def filter_first_hit_day(
    mail: DataFrame, span: HitSpan, zone: str = "UTC"
) -> DataFrame:
    """Keep mail inside the span that was sent on the same date as the first hit."""
    first, _ = span.bounds()
    # Redundant with the date comparison, but can be pushed down so that the scan skips files.
    pushdown_filter = sent_at().between(*span.first_days())
    same_date = millis_to_date(sent_at(), zone) == millis_to_date(first, zone)
    return mail.filter(span.surrounds(sent_at()) & pushdown_filter & same_date)


def find_mail_after_hits(
    mail: DataFrame, hits: DataFrame, max_gap_millis: int
) -> DataFrame:
    """Return mail sent within ``max_gap_millis`` after a hit, adding ``hit_time`` and ``hit_uuid``.

    This is an as-of join to the latest strictly earlier hit, with ties going to the largest id.
    Mail and hits are unioned and sorted, so a burst of both costs O(n + m) rather than O(n * m).
    """
    hit = struct(sent_at().alias("hit_time"), col("uuid").alias("hit_uuid"))
    timeline = mail.unionByName(
        hits.select(sent_at(), hit.alias("hit")), allowMissingColumns=True
    )
    dated = timeline.filter(sent_at().isNotNull())
    with_latest_hit = running_max(
        dated, [], [sent_at(), isnotnull("hit")], col("hit"), "latest"
    )
    is_within_gap = try_subtract(sent_at(), "latest.hit_time") <= max_gap_millis
    return with_latest_hit.filter(isnull("hit") & is_within_gap).select(
        *mail.columns, "latest.*"
    )


def digest(mail: DataFrame, weights: DataFrame) -> DataFrame:
    """Return ``(pos, uuid, date_utc_epoch, summary)`` per record with a summary, oldest first."""
    summary_df = materialize(summaries(tfidf.score(mail, weights)))
    return number_chronologically(
        lookup_join(mail.select("uuid", "date_utc_epoch"), summary_df, ["uuid"])
    )


def build_digest_from_summaries(summary_df: DataFrame) -> DataFrame:
    """Build the ``digest`` from one row per message with its ``summary`` and ``copies`` count."""
    # Explode in chunks so that a heavily duplicated message is spread across tasks.
    chunk_starts = explode(sequence(lit(1), "copies", lit(_COPIES_PER_CHUNK)))
    chunks = summary_df.withColumn("first", chunk_starts).repartition("uuid", "first")
    chunk_end = least(col("first") + _COPIES_PER_CHUNK - 1, "copies")
    records = chunks.withColumn("copy", explode(sequence("first", chunk_end)))
    return number_chronologically(records.select("uuid", "date_utc_epoch", "summary"))


def keyword_lift(mail: tfidf.CountedMail, terms: Collection[str]) -> DataFrame:
    """Compute the lift of each keyword in the hit span: its rate there over its overall rate.

    ``inside`` and ``overall`` count the distinct dated messages with the term in their summary.
    """
    hits = filter_by_summary_terms(
        summaries(_count_mail_with_terms(mail, terms).scores("date_utc_epoch")), terms
    )
    in_span = HitSpan.of(hits).surrounds(sent_at())
    is_top_term = col("rank") == 1
    counts = materialize(
        top_terms(mail.scores("date_utc_epoch").filter(sent_at().isNotNull()))
        .groupBy("term")
        .agg(
            count_if(in_span).alias("inside"),
            count("*").alias("overall"),
            count_if(in_span & is_top_term).alias("leads_inside"),
            count_if(is_top_term).alias("leads_overall"),
        )
    )
    # Every message has exactly one top-ranked term, so these sums are message counts.
    message_counts = counts.agg(
        array(F.sum("leads_inside"), F.sum("leads_overall"))
    ).scalar()
    lift = (col("inside") / message_counts[0]) / (col("overall") / message_counts[1])
    return counts.filter(col("inside") > 0).select(
        "term", "inside", "overall", lift.alias("lift")
    )


def find_similar_to_hits(
    mail: tfidf.CountedMail, terms: Collection[str], n: int = 100
) -> DataFrame:
    """Return the top ``n`` non-hits by positive ``cosine`` similarity to the summed hit vectors."""
    candidate_scores = materialize(_count_mail_with_terms(mail, terms).scores())
    hits = materialize(
        filter_by_summary_terms(summaries(candidate_scores), terms).select("uuid")
    )
    query_vector = materialize(
        lookup_join(candidate_scores, hits, ["uuid"], "semi")
        .groupBy("term")
        .agg(F.sum("tfidf").alias("pull"))
    )
    query_norm = query_vector.agg(l2_norm("pull")).scalar()
    key_counts = tfidf.term_key_counts(mail.weights)
    dot_products = (
        lookup_join(mail.scores(), query_vector, ["term"], "left", census=key_counts)
        .groupBy("uuid")
        .agg(expr("sum(tfidf * pull) AS dot"), l2_norm("tfidf").alias("length"))
        .filter(col("dot") > 0)
    )
    cosine = col("dot") / (col("length") * query_norm)
    non_hits = dot_products.join(hits, "uuid", "anti").select(
        "uuid", cosine.alias("cosine")
    )
    return top_rows(non_hits, [quantized_score_desc("cosine"), "uuid"], n)


def _count_mail_with_terms(
    mail: tfidf.CountedMail, terms: Collection[str]
) -> tfidf.CountedMail:
    """Keep the messages whose ``token_counts`` contain every term."""
    has_all_terms = _all_of(
        array_contains("token_counts.term", term) for term in normalize_terms(terms)
    )
    return mail._replace(counted=mail.counted.filter(has_all_terms))


def _all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions)
