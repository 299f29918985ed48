"""The term dictionary, the inverted index and TF-IDF scores.

``count_tokens_and_fit_weights`` tokenizes an archive once, for both its vocabulary and its scores.
When only a few messages are scored, such as search candidates or newly arrived mail,
``fit_weights`` learns the vocabulary without materializing token counts and ``score`` applies it.

A score is ``(0.5 + 0.5 * tf / max_tf) * ln(N / df)``. ``N`` counts all records, including duplicate
and empty ones, while ``df`` counts distinct messages.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    inline_outer,
    isnull,
    lit,
    log,
    nullif,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from mailquarry.functions.text import max_char_run_length, tokens
from mailquarry.operators.records import deduplicate_messages, deduplicate_in_batches
from mailquarry.plans.checkpoints import union_sequentially, materialize
from mailquarry.plans.joins import select_frequent_keys, hybrid_broadcast_join
from mailquarry.plans.sizing import (
    input_file_bytes,
    repartition_if_small,
    estimate_num_partitions,
)

WEIGHTS_SCHEMA = "term STRING, df BIGINT, idf DOUBLE"
SCORES_SCHEMA = "uuid STRING, term STRING, tfidf DOUBLE"
COUNTS_SCHEMA = "uuid STRING, token_counts ARRAY<STRUCT<term: STRING, tf: INT>>"

# Criteria for including a token in the vocabulary. The stop words are the most common English words
# and fragments of the company's own email addresses.
STOP_WORDS = tuple(
    "and are com ect for from have hou quorvath that the this will with you".split()
)
MIN_TERM_LENGTH = 3
MAX_LETTER_RUN = 4
MIN_RECORDS = 2

# Token counts take 10x their on-disk size in memory, and 30x as postings. These on-disk target
# sizes keep the sorts within a bucket and within a scoring task from spilling.
COUNTS_BUCKET_BYTES = 16 << 20
_SCORING_BYTES = 4 << 20
# How many of the most frequent rejected tokens to skip when finding a message's top token.
_PASSED_OVER = 1000


class CountedMail(NamedTuple):
    """Materialized per-message ``token_counts`` and the ``weights`` fitted to them."""

    counted: DataFrame
    weights: DataFrame

    def postings(self) -> DataFrame:
        """Return the ``postings`` of all messages."""
        return build_postings_low_shuffle(self._counts_with(), self.weights)

    def scores(self, *columns: str) -> DataFrame:
        """Return ``uuid``, the given columns, ``term`` and ``tfidf``, partitioned by message."""
        num_partitions = estimate_num_partitions(
            self.counted, input_file_bytes(self.counted), _SCORING_BYTES
        )
        # Shuffle one row per message here, instead of one row per term downstream.
        partitioned = _repartition_by_message(
            self._counts_with(*columns), num_partitions
        )
        return score_counts(partitioned, self.weights, tasks=num_partitions)

    def scores_in_place(self, *columns: str) -> DataFrame:
        """Return the same rows as ``scores`` more cheaply, without partitioning by message."""
        postings_df = build_postings_low_shuffle(
            self._counts_with(*columns), self.weights
        )
        return postings_df.select("uuid", *columns, "term", _tfidf())

    def _counts_with(self, *columns: str) -> DataFrame:
        return self.counted.select("uuid", *columns, "token_counts")


def count_tokens_and_fit_weights(
    mail: DataFrame, *columns: str, stop_words: Collection[str] = STOP_WORDS
) -> CountedMail:
    """Run ``materialize_token_counts`` and fit weights to the result."""
    counted = materialize_token_counts(mail, *columns)
    return CountedMail(counted, fit_weights_to_counts(counted, stop_words))


def materialize_token_counts(mail: DataFrame, *columns: str) -> DataFrame:
    """Tokenize each message once, map-side, and materialize its counts, copies and columns."""
    return materialize(
        *map(count_tokens, deduplicate_in_batches(mail, *columns, "body"))
    )


def explode_distinct_tokens(min_length: int = MIN_TERM_LENGTH) -> Column:
    """Explode ``body`` into one ``term`` row per distinct token."""
    return explode(array_distinct(tokens("body", min_length))).alias("term")


def token_positions(mail: DataFrame) -> DataFrame:
    """Return one row per token of each record, with its 1-based ``pos``."""
    exploded = repartition_if_small(mail.select("uuid", "body")).select(
        "uuid", posexplode(tokens("body")).alias("pos", "term")
    )
    return exploded.withColumn("pos", col("pos") + 1)


def document_frequency(mail: DataFrame) -> DataFrame:
    """For each token, return the number of ``records`` containing it and its ``longest_run``."""
    record_terms = repartition_if_small(mail.select("body")).select(
        explode_distinct_tokens(min_length=1)
    )
    counts = record_terms.groupBy("term").agg(count("*").alias("records"))
    return counts.withColumn("longest_run", max_char_run_length("term"))


def dictionary_size(mail: DataFrame) -> DataFrame:
    """Return one row counting ``records``, ``distinct_terms`` and terms in only one record."""
    sizes = document_frequency(mail).agg(
        count("*").alias("distinct_terms"),
        count_if(col("records") == 1).alias("single_terms"),
    )
    return sizes.select(_row_count(mail).alias("records"), "*")


def fit_weights(mail: DataFrame, stop_words: Collection[str] = STOP_WORDS) -> DataFrame:
    """Compute ``(term, df, idf)`` for every token in at least ``MIN_RECORDS`` records.

    Stop words and other rejected tokens have a null ``idf``. They stay in the table because they
    are among the hottest keys, which joins on ``term`` need to know to handle skew.
    """
    term_batches = (
        batch.select("copies", explode_distinct_tokens())
        for batch in deduplicate_in_batches(mail, "body")
    )
    return _fit_from_term_counts(
        union_sequentially(list(map(_aggregate_term_counts, term_batches))),
        _row_count(mail),
        stop_words,
    )


def fit_weights_to_counts(
    counted: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Like ``fit_weights``, but from the ``token_counts`` and ``copies`` of distinct messages."""
    message_terms = counted.select("copies", explode("token_counts.term").alias("term"))
    return _fit_from_term_counts(
        _aggregate_term_counts(message_terms),
        counted.agg(F.sum("copies")).scalar(),
        stop_words,
    )


def vocabulary(weights: DataFrame) -> DataFrame:
    """Filter fitted weights to the indexable terms, which have a non-null ``idf``."""
    return weights.filter(col("idf").isNotNull())


def term_key_counts(weights: DataFrame) -> DataFrame:
    """Return each token's document frequency, for the ``census`` argument of ``lookup_join``."""
    return weights.select("term", "df")


def count_tokens(messages: DataFrame) -> DataFrame:
    """Replace ``body`` with ``token_counts``, an array of ``(term, tf)``.

    Each row's tokens are sorted and run-length encoded, which needs no shuffle or hash table.
    """
    sorted_tokens = col("_tokens")
    bounds = col("_bounds")
    run_bounds = F.filter(
        sequence(lit(0), array_size(sorted_tokens)),
        lambda i: ~get(sorted_tokens, i).eqNullSafe(get(sorted_tokens, i - 1)),
    )
    token_counts = transform(
        F.slice(bounds, 2, array_size(bounds)),
        lambda end, i: struct(
            sorted_tokens[end - 1].alias("term"), (end - bounds[i]).alias("tf")
        ),
    )
    return (
        messages.withColumn("_tokens", sort_array(tokens("body", MIN_TERM_LENGTH)))
        .withColumn("_bounds", run_bounds)
        .withColumn("token_counts", token_counts)
        .drop("body", "_tokens", "_bounds")
    )


def postings(
    counted: DataFrame,
    weights: DataFrame,
    id_column: str = "uuid",
    tasks: int | None = None,
) -> DataFrame:
    """Return ``tf``, ``max_tf``, ``df`` and ``idf`` for each vocabulary term in ``token_counts``.

    ``counted`` has one row per message, and its other columns are kept. ``max_tf`` is computed over
    vocabulary terms only. If ``counted`` is already partitioned by id, pass its partition count as
    ``tasks``.
    """
    vocabulary_terms = _explode_vocabulary_terms(
        counted, weights, [tasks, id_column] if tasks else [id_column]
    )
    return vocabulary_terms.withColumn(
        "max_tf", F.max("tf").over(Window.partitionBy(id_column))
    )


def build_postings_low_shuffle(counted: DataFrame, weights: DataFrame) -> DataFrame:
    """Build ``postings`` from stored counts, shuffling and sorting only a few messages.

    A message's *top token* is its most frequent token, excluding stop words. If that is a frequent
    vocabulary term, or if no token repeats, ``max_tf`` is known from the row alone. Only messages
    with a rare or rejected top token need all their tokens looked up before computing ``max_tf``.
    """
    frequent_tokens = select_frequent_keys(weights, ["term"], "df")
    rejected = (
        frequent_tokens.filter(isnull("idf"))
        .orderBy(desc("df"), "term")
        .take(_PASSED_OVER)
    )
    frequent_vocabulary = broadcast(
        vocabulary(frequent_tokens).select(col("term").alias("_sure"))
    )
    # Use a generator so that the top token is computed once and not again in each filter.
    top_token = inline(array(_leader([row.term for row in rejected])))
    with_top_token = counted.select("*", top_token).join(
        frequent_vocabulary, col("_leader") == col("_sure"), "left"
    )

    is_max_tf_known = col("_leader").eqNullSafe(col("_sure"))
    resolved = with_top_token.filter(is_max_tf_known).select(*counted.columns, "max_tf")
    unresolved = (
        with_top_token.filter(~is_max_tf_known)
        .select(*counted.columns)
        .repartition("uuid")
    )
    return postings(unresolved, weights).unionByName(
        _explode_vocabulary_terms(resolved, weights)
    )


def score_counts(
    counted: DataFrame,
    weights: DataFrame,
    id_column: str = "uuid",
    tasks: int | None = None,
) -> DataFrame:
    """Explode ``token_counts`` into one row per vocabulary ``term`` with its ``tfidf``."""
    passthrough_cols = [name for name in counted.columns if name != "token_counts"]
    return postings(counted, weights, id_column, tasks).select(
        *passthrough_cols, "term", _tfidf()
    )


def score(
    mail: DataFrame, weights: DataFrame, *columns: str, id_column: str = "uuid"
) -> DataFrame:
    """Return the id, the given columns, ``term`` and ``tfidf`` per distinct message and term."""
    return score_counts(
        count_message_tokens(mail, *columns, id_column=id_column), weights, id_column
    )


def count_message_tokens(
    mail: DataFrame, *columns: str, id_column: str = "uuid"
) -> DataFrame:
    """Return the id, the given columns and ``token_counts`` for each distinct message."""
    messages = deduplicate_messages(mail, *columns, "body", id_column=id_column)
    return count_tokens(messages.drop("copies"))


def _repartition_by_message(counted: DataFrame, tasks: int) -> DataFrame:
    """Repartition by id, shuffling the counts as strings, which are half the size of structs."""
    fields = ("term", "tf")
    counts = col("token_counts")
    serialized = (
        array_join(counts[name].cast("ARRAY<STRING>"), " ").alias(name)
        for name in fields
    )
    terms, tfs = (split(nullif(counts[name], lit("")), " ") for name in fields)
    deserialized = arrays_zip(terms.alias("term"), tfs.cast("ARRAY<INT>").alias("tf"))
    partitioned = counted.withColumn("token_counts", struct(*serialized)).repartition(
        tasks, "uuid"
    )
    return partitioned.withColumn("token_counts", deserialized)


def _explode_vocabulary_terms(
    counted: DataFrame, weights: DataFrame, partitioned_by: Sequence[int | str] = ()
) -> DataFrame:
    """Explode ``token_counts`` into one row per vocabulary term, with its count and weights."""
    # inline_outer stops Spark from recomputing each body's counts to check for an empty array.
    counts = counted.select("*", inline_outer("token_counts")).drop("token_counts")
    return vocabulary(
        hybrid_broadcast_join(
            counts, weights, ["term"], "df", partitioned_by=partitioned_by
        )
    )


def _leader(excluded_terms: list[str]) -> Column:
    """Return ``(_leader, max_tf)`` of the first most frequent token, or (null, 1) if none repeats."""

    def to_struct(term: Column, tf: Column) -> Column:
        return struct(term.alias("_leader"), tf.alias("max_tf"))

    def update_max(acc: Column, token: Column) -> Column:
        is_new_max = (token["tf"] > acc["max_tf"]) & ~token["term"].isin(excluded_terms)
        return when(is_new_max, to_struct(token["term"], token["tf"])).otherwise(acc)

    return aggregate(
        "token_counts", to_struct(lit(None).cast("string"), lit(1)), update_max
    )


def _tfidf() -> Column:
    return ((0.5 + 0.5 * col("tf") / col("max_tf")) * col("idf")).alias("tfidf")


def _aggregate_term_counts(held: DataFrame) -> DataFrame:
    """Compute ``(term, records, df)`` from one ``(term, copies)`` row per message and token."""
    return held.groupBy("term").agg(
        F.sum("copies").alias("records"), count("*").alias("df")
    )


def _fit_from_term_counts(
    partial_counts: DataFrame, total_records: Column, stop_words: Collection[str]
) -> DataFrame:
    """Compute the weights from the ``_aggregate_term_counts`` output of each batch."""
    term = col("term")
    is_valid_term = ~term.isin(list(stop_words)) & ~term.rlike(
        rf"(.)\1{{{MAX_LETTER_RUN}}}"
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("records", "df"))
    )
    idf = when(is_valid_term, log(total_records / col("df"))).alias("idf")
    return materialize(
        counts.filter(col("records") >= MIN_RECORDS).select("term", "df", idf)
    )


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()
