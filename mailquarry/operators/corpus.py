"""Extract an author's own text, excluding pasted numeric data, forwarded mail and signatures.

There are two strategies. ``extract_closing_texts`` is strict: it keeps only the line leading up to
the signature, from bodies with an unusually high letter ratio. ``extract_authored_texts`` is
lenient: it keeps all prose above the signature.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, lit, octet_length, posexplode

from mailquarry.functions import text
from mailquarry.operators.prose import (
    MIN_PROSE_RATIO,
    filter_by_letter_ratio,
    filter_high_letter_ratio,
)
from mailquarry.plans.evaluation import with_computed_column
from mailquarry.plans.sizing import repartition_if_small


def filter_by_sender(mail: DataFrame, address: str) -> DataFrame:
    """Return the mail whose sender exactly matches ``address``."""
    return mail.filter(col("sender") == address)


def filter_by_sender_prefix(mail: DataFrame, prefix: str) -> DataFrame:
    """Return the mail whose sender starts with ``prefix``."""
    return mail.filter(col("sender").startswith(prefix))


def strip_forwarded(mail: DataFrame, marker: str = text.FORWARD_MARKER) -> DataFrame:
    """Return each record's single-line ``own_text`` and whether ``forwarded`` text was removed."""
    stripped = mail.withColumn("own_text", text.strip_forwarded_text("body", marker))
    has_forwarded = octet_length("own_text") < octet_length("body")
    return stripped.select("uuid", "own_text", has_forwarded.alias("forwarded"))


def extract_closing_texts(
    mail: DataFrame, signature: str, num_stddevs: float = 1.0
) -> DataFrame:
    """Replace ``body`` with ``text``, the line that ends in the signature.

    Expects one author's mail, and keeps only messages with an unusually high letter ratio.
    """
    closing_text = text.extract_through_signature("body", lit(signature))
    return _replace_body_with_text(
        filter_high_letter_ratio(mail, num_stddevs), closing_text
    )


def extract_authored_texts(
    mail: DataFrame, signature: Column | str, min_ratio: float = MIN_PROSE_RATIO
) -> DataFrame:
    """Replace ``body`` with ``text``, everything before the signature and any forwarded part.

    ``signature`` is a name or a column of names. Non-prose and unsigned mail is filtered out.
    """
    authored_text = text.extract_before_signature(
        text.strip_forwarded_text("body"), lit(signature)
    )
    return _replace_body_with_text(
        filter_by_letter_ratio(mail, min_ratio), authored_text
    )


def split_sentences(texts: DataFrame) -> DataFrame:
    """Explode each ``text`` into one row per ``sentence``, with a 1-based ``pos``."""
    sentences = texts.select(
        "*", posexplode(text.sentences("text")).alias("pos", "sentence")
    )
    return sentences.withColumn("pos", col("pos") + 1).drop("text")


def count_sentences(texts: DataFrame) -> DataFrame:
    """Replace each ``text`` with its number of ``sentences``."""
    count = array_size(text.sentences("text")).cast("long")
    return texts.withColumn("sentences", count).drop("text")


def extract_all_sentences(mail: DataFrame) -> DataFrame:
    """Return the sentences of every non-blank body, regardless of author."""
    bodies = repartition_if_small(mail).filter(text.has_content("body"))
    return split_sentences(bodies.withColumnRenamed("body", "text"))


def extract_closing_sentences(
    mail: DataFrame, signature: str, num_stddevs: float = 1.0
) -> DataFrame:
    """Return the sentences of ``extract_closing_texts``, excluding signature-only sentences."""
    sentences = split_sentences(extract_closing_texts(mail, signature, num_stddevs))
    return sentences.filter(col("sentence") != signature)


def extract_authored_sentences(
    mail: DataFrame, signature: Column | str, min_ratio: float = MIN_PROSE_RATIO
) -> DataFrame:
    """Return the sentences of ``extract_authored_texts``."""
    return split_sentences(extract_authored_texts(mail, signature, min_ratio))


def _replace_body_with_text(mail: DataFrame, text_expr: Column) -> DataFrame:
    return (
        with_computed_column(mail, "text", text_expr)
        .filter(col("text").isNotNull())
        .drop("body")
    )
