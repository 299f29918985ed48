"""Approximate queries with stated error bounds."""

from pyspark.sql import DataFrame, SparkSession

from mailquarry.operators import sketches
from mailquarry.sources.tables import read_table


def approx_mailbox_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct folders and senders per mailbox."""
    return sketches.approx_mailbox_distinct_counts(
        read_table(spark, data_dir, "mail_records")
    )


def approx_monthly_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tokens per month and vocabulary growth over time."""
    return sketches.monthly_vocabulary(read_table(spark, data_dir, "mail_records"))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop-word candidates: tokens that account for at least 0.2% of all occurrences."""
    return sketches.frequent_terms(read_table(spark, data_dir, "mail_records"))


def approx_letter_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate letter ratio percentiles across all mail, to choose a prose threshold."""
    return sketches.letter_ratio_quantiles(read_table(spark, data_dir, "mail_records"))
