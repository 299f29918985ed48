"""Deterministic aggregates that select or collect values independently of input row order."""

from pyspark.sql import Column
from pyspark.sql.functions import collect_list, min_by, negative, sort_array, struct


def collect_sorted_list(value: str, *order_by: Column | str) -> Column:
    """Collect the group's values into an array sorted by ``order_by``, then by value."""
    return sort_array(collect_list(struct(*order_by, value)))[value]


def argmax_by_count(
    value: Column | str, count: Column | str, tie_breaker: str
) -> Column:
    """Return the value with the highest ``count``, breaking ties by smallest ``tie_breaker``."""
    return min_by(value, struct(negative(count), tie_breaker))
