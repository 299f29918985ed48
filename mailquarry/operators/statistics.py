"""Summary statistics, outliers and histograms of a numeric column, using population variance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from mailquarry.functions.numbers import exact_sum, scaled_variance


def summary_aggregates(value: Column | str) -> list[Column]:
    """Return ``n``, ``mean``, ``stdev``, ``min`` and ``max`` aggregates of the non-null values."""
    return [
        count(value).alias("n"),
        avg(value).alias("mean"),
        stddev_pop(value).alias("stdev"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]


def summarize(df: DataFrame, value: Column | str) -> DataFrame:
    """Aggregate a column into a single row of ``summary_aggregates``."""
    return df.select(value).toDF("value").agg(*summary_aggregates("value"))


def flag_outliers(df: DataFrame, count_col: str, num_stdevs: float = 2.0) -> DataFrame:
    """Add ``outlier``: whether an integer column has a z-score of at least ``num_stdevs``.

    Both sides of the comparison are scaled to exact integers first, so a value exactly at the
    threshold is flagged regardless of partitioning.
    """
    moments = df.agg(
        struct(
            count(count_col).cast("decimal(19, 0)").alias("n"),
            exact_sum(count_col).alias("total"),
            sqrt(scaled_variance(count_col)).alias("scaled_stdev"),
        )
    ).scalar()
    scaled_deviation = col(count_col) * moments["n"] - moments["total"]
    return df.withColumn(
        "outlier", scaled_deviation >= num_stdevs * moments["scaled_stdev"]
    )


def summarize_trimmed(
    df: DataFrame, count_col: str, num_stdevs: float = 2.0
) -> DataFrame:
    """Summarize an integer column with (``scope`` "all") and without ("trimmed") high outliers."""
    scopes = {"all": col(count_col), "trimmed": when(~col("outlier"), col(count_col))}
    summary_structs = [
        struct(lit(scope).alias("scope"), *summary_aggregates(value))
        for scope, value in scopes.items()
    ]
    aggregated = flag_outliers(df, count_col, num_stdevs).agg(
        array(*summary_structs).alias("rows")
    )
    return aggregated.select(inline("rows"))


def histogram(df: DataFrame, count_col: str, num_buckets: int = 100) -> DataFrame:
    """Return equal-width buckets ``(bucket, low, high, n)`` over the range of an integer column.

    Empty buckets are included, the last bucket contains the maximum, and a constant column yields
    a single bucket.
    """
    if num_buckets < 1:
        raise ValueError("A histogram needs at least one bucket")
    value_counts = (
        df.groupBy(col(count_col).alias("value")).agg(count("*").alias("n")).dropna()
    )
    value_range = value_counts.agg(
        struct(
            F.min("value").alias("start"),
            (F.max("value") - F.min("value")).alias("span"),
        )
    ).scalar()
    start = value_range["start"]
    span = value_range["span"]

    bucket_index = call_function(
        "div", (col("value") - start) * num_buckets, greatest(span, lit(1))
    )
    bucketed = value_counts.select(
        least(bucket_index, lit(num_buckets - 1)).alias("bucket"), "n"
    )
    all_buckets = df.sparkSession.range(num_buckets, numPartitions=1).filter(span > 0)
    bucket = col("bucket")
    return (
        bucketed.union(all_buckets.select("id", lit(0)))
        .groupBy(bucket.cast("int").alias("bucket"))
        .agg(F.sum("n").alias("n"))
        .select(
            bucket,
            (start + bucket * span / num_buckets).alias("low"),
            (start + (bucket + 1) * span / num_buckets).alias("high"),
            "n",
        )
    )


def fit_count_distributions(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Fit gamma and negative binomial distributions per group by the method of moments.

    The gamma parameters are null for constant counts, and the negative binomial parameters are null
    unless the variance exceeds the mean. Both conditions are evaluated on exact integers.
    """
    n = col("n")
    total = col("total")
    scaled_var = col("spread")
    moments = df.groupBy(*keys).agg(
        count(count_col).alias("n"),
        exact_sum(count_col).alias("total"),
        scaled_variance(count_col).alias("spread"),
    )
    # The next four quantities are all scaled by n squared, which cancels in their ratios.
    mean = (n * total).cast("double")
    mean_squared = (total * total).cast("double")
    variance = when(scaled_var > 0, scaled_var.cast("double"))
    excess_variance = when(
        scaled_var > n * total, (scaled_var - n * total).cast("double")
    )
    return moments.select(
        *keys,
        n,
        (total.cast("double") / n).alias("mean"),
        (scaled_var.cast("double") / n / n).alias("variance"),
        (mean_squared / variance).alias("gamma_shape"),
        (variance / mean).alias("gamma_scale"),
        (mean_squared / excess_variance).alias("nb_size"),
        when(excess_variance.isNotNull(), mean / variance).alias("nb_prob"),
    )
