"""Distinguish prose from pasted numeric data by the ratio of letters in a body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, stddev_pop, try_divide

from mailquarry.functions.text import letter_count, letter_ratio, non_space_count
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.evaluation import with_computed_column
from mailquarry.plans.joins import lookup_join
from mailquarry.plans.sizing import repartition_if_small

# The letter ratio above which a body counts as prose.
MIN_PROSE_RATIO = 0.8

# The larger of two values lies exactly one standard deviation above their mean. The tolerance
# keeps such ties from depending on floating-point summation order.
_FLOAT_TOLERANCE = 1e-12


def letter_counts(mail: DataFrame) -> DataFrame:
    """Count each body's ``letters`` and non-whitespace characters, and compute their ``ratio``."""
    counts = repartition_if_small(mail.select("uuid", "body")).select(
        "uuid",
        letter_count("body").alias("letters"),
        non_space_count("body").alias("non_space"),
    )
    return counts.withColumn("ratio", try_divide("letters", "non_space"))


def filter_by_letter_ratio(
    mail: DataFrame, min_ratio: Column | float = MIN_PROSE_RATIO
) -> DataFrame:
    """Return the mail whose letter ratio is strictly above ``min_ratio``."""
    mail_with_ratio = with_computed_column(mail, "_ratio", letter_ratio("body"))
    return mail_with_ratio.filter(col("_ratio") > min_ratio).drop("_ratio")


def filter_high_letter_ratio(mail: DataFrame, num_stddevs: float = 1.0) -> DataFrame:
    """Return the mail whose letter ratio is over ``num_stddevs`` standard deviations above average.

    Intended for one author's mail, which is scanned twice: to compute the cutoff and to apply it.
    """
    cutoff = (
        mail.select(letter_ratio("body").alias("ratio"))
        .agg(_ratio_cutoff(num_stddevs))
        .scalar()
    )
    return filter_by_letter_ratio(mail, cutoff + _FLOAT_TOLERANCE)


def filter_high_letter_ratio_per_sender(
    mail: DataFrame, num_stddevs: float = 1.0, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``(uuid, sender, ratio, cutoff)`` for mail above its sender's letter ratio cutoff.

    Bodies are read once. Cutoffs are joined back because a window would put all of a sender's rows
    in one task.
    """
    mail_with_sender = repartition_if_small(
        mail.filter(col("sender").isNotNull()).select("uuid", "sender", "body")
    )
    ratios = materialize(
        mail_with_sender.select("uuid", "sender", letter_ratio("body").alias("ratio"))
    )
    cutoffs = materialize(
        ratios.groupBy("sender").agg(_ratio_cutoff(num_stddevs), count("*").alias("n"))
    )
    return (
        lookup_join(ratios, cutoffs, ["sender"], census=cutoffs.select("sender", "n"))
        .filter(col("ratio") - col("cutoff") > tolerance)
        .select("uuid", "sender", "ratio", "cutoff")
    )


def _ratio_cutoff(num_stddevs: float) -> Column:
    return (avg("ratio") + num_stddevs * stddev_pop("ratio")).alias("cutoff")
