"""Helpers that avoid recomputing expensive expressions and DataFrames."""

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_computed_column(table: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters read without re-evaluating its expression.

    Predicate pushdown inlines a column's expression into every filter that references it, unless a
    generator sits in between. Exploding a single-element array provides that barrier.
    """
    return table.withColumn(name, value).withColumn(name, explode(array(name)))


@contextlib.contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed.

    Intended for streaming, where a checkpoint per micro-batch would accumulate.
    """
    try:
        yield table.persist()
    finally:
        table.unpersist()
