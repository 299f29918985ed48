"""Single-pass approximate aggregations using mergeable sketches. Only sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode_outer,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from mailquarry.functions.calendar import millis_to_month_start
from mailquarry.functions.fields import folder_name, sent_at, user_name
from mailquarry.functions.text import letter_ratio, tokens
from mailquarry.plans.sizing import repartition_if_small

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 8 KB, less for small sets.
_HLL_PRECISION = 14
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def approx_mailbox_distinct_counts(mail: DataFrame) -> DataFrame:
    """Count exact ``messages`` and approximate distinct ``folders`` and ``senders`` per mailbox."""
    mailbox_records = mail.select(user_name(), folder_name(), "sender").dropna(
        subset="user_name"
    )
    return mailbox_records.groupBy("user_name").agg(
        count("*").alias("messages"),
        hll_sketch_estimate(_distinct_sketch("folder_name")).alias("folders"),
        hll_sketch_estimate(_distinct_sketch("sender")).alias("senders"),
    )


def monthly_vocabulary(mail: DataFrame) -> DataFrame:
    """Per UTC month, count ``messages`` and estimate monthly and cumulative distinct tokens."""
    with_month = repartition_if_small(
        mail.select(millis_to_month_start(sent_at()).alias("month_start"), "body")
    )
    monthly_sketches = (
        with_month.dropna(subset="month_start")
        .select("month_start", posexplode_outer(tokens("body")).alias("place", "term"))
        .groupBy("month_start", _merge_group())
        .agg(
            count_if(zeroifnull("place") == 0).alias("messages"),
            _distinct_sketch("term").alias("sketch"),
        )
        .groupBy("month_start")
        .agg(
            F.sum("messages").alias("messages"), hll_union_agg("sketch").alias("sketch")
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "messages",
        hll_sketch_estimate("sketch").alias("month_terms"),
        hll_sketch_estimate(cumulative_sketch).alias("terms_so_far"),
    )


def frequent_terms(mail: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the tokens that make up at least ``min_share`` of the exact ``total_tokens``.

    There are no false negatives, and no token below half that share is returned. ``occurrences``
    overestimates by at most ``min_share / 4`` of the total, because a frequent-items sketch with
    m entries has an error bound of 3.5 / m.
    """
    sketch_size = lit(round(14 / min_share))
    partial_sketches = (
        repartition_if_small(mail.select("body"))
        .select(explode(tokens("body")).alias("term"))
        .groupBy(_merge_group())
        .agg(
            call_function("approx_top_k_accumulate", "term", sketch_size).alias(
                "sketch"
            ),
            count("*").alias("tokens"),
        )
    )
    # Group by a constant so that input without tokens yields no row instead of an empty sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", sketch_size).alias("sketch"),
        F.sum("tokens").alias("total_tokens"),
    )
    top_k = call_function("approx_top_k_estimate", "sketch", lit(round(2 / min_share)))
    return merged.select(
        inline(top_k).alias("term", "occurrences"), "total_tokens"
    ).filter(col("occurrences") >= 0.75 * min_share * col("total_tokens"))


def letter_ratio_quantiles(
    mail: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    error: float = 0.001,
) -> DataFrame:
    """Return an observed letter ``ratio`` per ``pct``, within ``error * bodies`` of that rank."""
    ratios = repartition_if_small(mail.select("body")).select(
        letter_ratio("body").alias("ratio")
    )
    # A KLL sketch of size k has a rank error below 4 / k with high probability.
    sketch_size = round(4 / error)
    merged = (
        ratios.groupBy(_merge_group())
        .agg(
            kll_sketch_agg_double("ratio", sketch_size).alias("sketch"),
            count("ratio").alias("n"),
        )
        .agg(
            kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
            F.sum("n").alias("bodies"),
        )
        .filter(col("bodies") > 0)
    )
    probabilities = lit([percentile / 100 for percentile in percentiles])
    quantiles = arrays_zip(
        lit(list(percentiles)), kll_sketch_get_quantile_double("sketch", probabilities)
    )
    return merged.select(inline(quantiles).alias("pct", "ratio"), "bodies")


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("group")


def _distinct_sketch(col_name: str) -> Column:
    # Hash first because the sketch ignores empty strings, which are valid values here.
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), _HLL_PRECISION
    )
