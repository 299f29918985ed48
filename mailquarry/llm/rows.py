"""Helpers for passing a caller's columns through an operator without name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)


def pack_row(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """Pack the columns into a single struct named ``row``, to be restored by ``unpack_row``.

    Nesting prevents collisions with intermediate columns. ``exclude`` lists the lowercase names of
    the columns that the operator will add.
    """
    passthrough_columns = [name for name in df.columns if name.lower() not in exclude]
    return struct(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_columns)
    ).alias("row")


def unpack_row(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Restore the packed columns and append ``extra_columns``, resolved before unpacking."""
    selected_df = df.select("row", *extra_columns)
    return selected_df.select("row.*", *selected_df.columns[1:])


def doc_identity(key: str, text: str) -> Column:
    """Build a ``doc`` struct that distinguishes different texts, even with duplicate or null keys.

    The struct is never null and sorts by ``id``, with null keys last.
    """
    return struct(
        isnull(key).alias("keyless"),
        col(key).alias("id"),
        xxhash64(text).alias("checksum"),
    ).alias("doc")


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))
