"""Numeric sort keys and aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rint, sqrt


def quantize_score(score: Column | str, decimals: int = 9) -> Column:
    """Scale a score by ``10**decimals`` and round, so floating-point error does not break ties."""
    column = col(score) if isinstance(score, str) else score
    return rint(column * 10.0**decimals)


def quantized_score_desc(score: Column | str, decimals: int = 9) -> Column:
    """Return a descending sort key based on ``quantize_score``."""
    return quantize_score(score, decimals).desc()


def l2_norm(component: str) -> Column:
    """Aggregate: return the L2 norm of the group's values."""
    return sqrt(F.sum(col(component) * col(component)))


def exact_sum(value: Column | str) -> Column:
    """Aggregate: sum integers as decimals to avoid overflow."""
    return F.sum(_to_decimal(value))


def scaled_variance(value: Column | str) -> Column:
    """Aggregate: return n^2 times the population variance of n integers, as an exact integer."""
    total = exact_sum(value)
    return count(value) * F.sum(_to_decimal(value) * _to_decimal(value)) - total * total


def _to_decimal(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("decimal(19, 0)")
