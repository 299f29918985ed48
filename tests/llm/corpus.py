"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailquarry.llm.tables import SCHEMAS
from mailquarry.sources.tables import table_location
from tests.support import make_df

# Names that the operators use for intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "row doc id address token tokens words lines fingerprint size counts result item "
    "_word _bits _passes _salt a.b `"
).split()


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate random words. Different seeds produce no common word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def documents(
    spark: SparkSession, *records: dict | list[str] | str | None
) -> DataFrame:
    """Build a documents table from texts, word lists or partial rows. IDs default to 0, 1, ..."""
    texts = (
        " ".join(record) if isinstance(record, list) else record for record in records
    )
    partial_rows = (
        text if isinstance(text, dict) else {"text": text} for text in texts
    )
    return make_df(
        spark,
        SCHEMAS["documents"],
        [{"doc_id": i} | row for i, row in enumerate(partial_rows)],
    )


def add_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS``, plus ``output_cols`` that the operator should overwrite."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *output_cols))
    )


def collect_without_conflicting_columns(df: DataFrame) -> list[dict]:
    """Collect rows as dicts without ``CONFLICTING_COLUMNS``.

    Asserts that those columns are unchanged and that all column names are unique.
    """
    assert len(set(df.columns)) == len(df.columns)
    result = [row.asDict(recursive=True) for row in df.collect()]
    assert all(
        row.pop(name) == "mine" for row in result for name in CONFLICTING_COLUMNS
    )
    return result


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as db:
        for name in SCHEMAS:
            db.execute(f"CREATE VIEW {name} AS FROM '{table_location(data_dir, name)}'")
        return pa.table(db.sql(sql))
