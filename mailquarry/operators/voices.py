"""Text analyses for all mailbox owners at once.

An owner's texts come from applying ``extract_authored_texts`` to the mail sent from their address,
truncated at their signature. Owners with the same address and signature count as one *author*,
whose result is computed once and then joined back to each of them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mailquarry.operators.corpus import (
    count_sentences,
    extract_authored_texts,
    split_sentences,
)
from mailquarry.operators.holdout import leave_one_out
from mailquarry.operators.statistics import fit_count_distributions
from mailquarry.operators.trigrams import count_trigrams
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.sizing import repartition_if_small

_AUTHOR_KEYS = ["address", "signature"]


def owner_trigrams(mail: DataFrame, owners: DataFrame) -> DataFrame:
    """Train one trigram model per owner: ``(user_name, w1, w2, w3, n)``."""
    return _analyze_per_owner(
        mail,
        owners,
        lambda texts: count_trigrams(split_sentences(texts), *_AUTHOR_KEYS),
    )


def owner_sentence_fits(mail: DataFrame, owners: DataFrame) -> DataFrame:
    """Run ``fit_count_distributions`` on the sentence counts of each owner's texts."""

    def fit_sentence_counts(texts: DataFrame) -> DataFrame:
        return fit_count_distributions(
            count_sentences(texts), _AUTHOR_KEYS, "sentences"
        )

    return _analyze_per_owner(mail, owners, fit_sentence_counts).withColumnRenamed(
        "n", "texts"
    )


def owner_holdout_scores(mail: DataFrame, owners: DataFrame) -> DataFrame:
    """Run ``leave_one_out`` on each owner's texts, after deduplicating bodies per sender."""
    return _analyze_per_owner(
        mail, owners, lambda texts: leave_one_out(texts, _AUTHOR_KEYS), distinct=True
    )


def _analyze_per_owner(
    mail: DataFrame,
    owners: DataFrame,
    analyze: Callable[[DataFrame], DataFrame],
    distinct: bool = False,
) -> DataFrame:
    valid_owners = owners.filter(col("address").isNotNull() & (col("signature") != ""))
    sent_mail = mail.select(col("sender").alias("address"), "body")
    # Count messages per address once and reuse the counts to detect hot keys in both joins.
    authors = materialize(
        valid_owners.select(*_AUTHOR_KEYS)
        .distinct()
        .join(sent_mail.groupBy("address").count(), "address")
    )
    bodies = (
        sent_mail.dropna().distinct() if distinct else repartition_if_small(sent_mail)
    )
    address_counts = authors.select("address", "count")
    author_bodies = lookup_join(
        bodies, authors.drop("count"), ["address"], census=address_counts
    )
    result = analyze(extract_authored_texts(author_bodies, col("signature")))
    return lookup_join(
        result,
        valid_owners.select("user_name", *_AUTHOR_KEYS),
        _AUTHOR_KEYS,
        census=authors,
    ).select(
        "user_name", *(name for name in result.columns if name not in _AUTHOR_KEYS)
    )
