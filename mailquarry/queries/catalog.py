"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mailquarry.queries import (
    folders,
    index,
    learning,
    markov,
    prose,
    records,
    sampling,
    search,
    senders,
    sketches,
    spelling,
    streams,
    timeline,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    folders,
    senders,
    timeline,
    records,
    words,
    prose,
    index,
    search,
    spelling,
    markov,
    sampling,
    sketches,
    learning,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }


def duckdb_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
