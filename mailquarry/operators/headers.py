"""Header statistics for JSON mail: value frequencies and sender-recipient pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    when,
)

from mailquarry.functions.fields import sent_at
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.joins import lookup_join

# Matches one comma-separated item, excluding leading and trailing whitespace.
_ADDRESS_PATTERN = r"[^,\s](?:[^,]*[^,\s])?"


def header_counts(mail: DataFrame) -> DataFrame:
    """Return ``(header, header_value, messages, rank)`` for every header in the ``headers`` maps.

    Mail that lacks a header is counted under a null value, so each header's counts sum to the total
    row count. ``rank`` is 1 plus the number of that header's values with more messages.
    """
    entries = mail.select(explode("headers").alias("header", "header_value"))
    value_counts = materialize(
        entries.groupBy(*entries.columns).agg(count("header_value").alias("messages"))
    )
    null_counts = value_counts.groupBy("header").agg(
        (mail.count() - F.sum("messages")).alias("messages")
    )
    counts = value_counts.unionByName(null_counts, allowMissingColumns=True).filter(
        "messages > 0"
    )

    # Counts that sum to N have under sqrt(2 N) + 1 distinct values, so window partitions are small.
    rank_window = Window.partitionBy("header").orderBy(desc("messages"))
    ties = counts.groupBy("header", "messages").agg(count("*").alias("ties"))
    ranks = materialize(
        ties.withColumn("rank", F.sum("ties").over(rank_window) - col("ties") + 1)
    )
    ranked = lookup_join(
        counts,
        ranks,
        ["header", "messages"],
        census=ranks.drop("rank"),
        row_id="header_value",
    )
    return ranked.select(*counts.columns, "rank")


def parse_addresses(header: str) -> Column:
    """Split a header on every comma into distinct, trimmed addresses; null gives an empty array."""
    addresses = regexp_extract_all(coalesce(header, lit("")), lit(_ADDRESS_PATTERN), 0)
    return array_distinct(addresses)


def correspondent_pairs(mail: DataFrame) -> DataFrame:
    """Return one row per ``sender`` and ``recipient``, from mail with ``to`` and ``cc`` headers.

    ``messages`` counts each message once, and ``cc_only`` counts those where the recipient is not
    in ``to``. ``first_sent`` and ``last_sent`` cover dated messages, and ``messages_back`` is the
    count in the reverse direction. Mail without a sender is skipped. Both directions of a pair are
    computed in one aggregation.
    """
    parsed = mail.filter(col("sender") != "").select(
        "sender",
        sent_at(),
        parse_addresses("to").alias("to"),
        parse_addresses("cc").alias("cc"),
    )
    recipients = parsed.select(
        "sender",
        sent_at(),
        size("to").alias("direct"),
        posexplode(concat("to", array_except("cc", "to"))).alias("place", "recipient"),
    )

    def aggregate_sent_by(endpoint: str) -> Column:
        is_sender = col("sender") == col(endpoint)
        return struct(
            count_if(is_sender).alias("messages"),
            count_if(is_sender & (col("place") >= col("direct"))).alias("cc_only"),
            F.min(when(is_sender, sent_at())).alias("first_sent"),
            F.max(when(is_sender, sent_at())).alias("last_sent"),
        ).alias(f"by_{endpoint}")

    def build_edge(sender: str, recipient: str) -> Column:
        return expr(
            f"struct({sender} AS sender, {recipient} AS recipient, by_{sender} AS sent, "
            f"by_{recipient}.messages AS messages_back)"
        )

    endpoints = {
        "a": least("sender", "recipient"),
        "b": greatest("sender", "recipient"),
    }
    pairs = (
        recipients.withColumns(endpoints)
        .groupBy(*endpoints)
        .agg(*map(aggregate_sent_by, endpoints))
    )
    edges = array(
        build_edge("a", "b"), when(col("a") != col("b"), build_edge("b", "a"))
    )
    return (
        pairs.select(inline(edges))
        .filter("sent.messages > 0")
        .select("sender", "recipient", "sent.*", "messages_back")
    )
