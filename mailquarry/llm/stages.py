"""Stages from raw documents to a training mix, each a function of ``(spark, docs, data_dir)``.

Every stage except the mix preserves the input columns. ``data_dir`` is the corpus directory, from
which the labels and benchmark tables are read.

Empty input yields empty output, texts are never truncated, and null text is treated as empty.
Identical rows get the same result, except that deduplication keeps only one. Rows with null or
duplicate ids are each evaluated on their own text, and deduplication prefers a row with an id.

The stages before the mix lower the session's Arrow batch size and do not restore it, because their
results are evaluated lazily. This saves executor memory and does not affect the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, when

from mailquarry.llm import settings
from mailquarry.llm.batches import limit_arrow_batch_size, make_text_udf
from mailquarry.llm.decontamination import decontaminate
from mailquarry.llm.jaccard_join import drop_near_duplicates
from mailquarry.llm.mixing import mix_sources
from mailquarry.llm.quality_classifier import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
)
from mailquarry.llm.rows import sanitize_text
from mailquarry.llm.secret_scan import redact_secrets
from mailquarry.llm.tables import read_corpus
from mailquarry.llm.words import count_ascii_words
from mailquarry.plans.sizing import repartition_if_small


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a quality classifier on ``docs`` and drop those it rejects. Keep all if unlabeled."""
    limit_arrow_batch_size(spark)
    docs = repartition_if_small(docs)
    return drop_low_quality(
        docs, train_corpus_quality_model(spark, docs, data_dir), settings.MIN_QUALITY
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the smallest id per group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(repartition_if_small(docs))


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain half of a benchmark item in any order, or long excerpts."""
    limit_arrow_batch_size(spark)
    return decontaminate(
        repartition_if_small(docs), read_corpus(spark, data_dir, "benchmark")
    )


def blank_out_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. Rows without credentials are unchanged."""
    limit_arrow_batch_size(spark)
    return redact_secrets(docs, length="n_chars")


def draw_training_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents so that word counts match the recipe's weights.

    Adds ``n_tokens``, ``epoch`` and ``shuffle_key``, and drops texts with no words. If the input
    has no ``domain`` column, one is derived from ``source``.
    """
    domain = lit(settings.DEFAULT_DOMAIN)
    for name, sources in settings.DOMAIN_SOURCES.items():
        domain = when(col("source").isin(*sources), name).otherwise(domain)
    if "domain" not in map(str.lower, docs.columns):
        docs = docs.withColumn("domain", domain)
    # Use a UDF because Spark's regexp_count would allocate every word on the heap just to count it.
    n_words = make_text_udf(count_ascii_words, "BIGINT")(sanitize_text("text"))
    return mix_sources(repartition_if_small(docs), settings.RECIPE, n_words)


def train_corpus_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on the corpus labels, excluding the holdout fold."""
    labels = read_corpus(spark, data_dir, "labels").filter(
        ~held_out(*settings.QUALITY_HOLDOUT)
    )
    return fit_quality_model(docs, labels, metadata=settings.QUALITY_METADATA)


def held_out(num_folds: int, fold_index: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to the given fold."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold_index
