"""Shared test helpers."""

import contextlib
import math
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailquarry.sources.tables import MAIL_SCHEMA, SCHEMAS, table_location

# Disable automatic broadcast joins so that small inputs exercise the code paths for large ones.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextlib.contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs started within the context."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def make_mail_df(spark: SparkSession, *records: dict | str | None) -> DataFrame:
    """Build a mail DataFrame from bodies or partial records. IDs default to m1, m2, and so on."""
    rows = [
        {"uuid": f"m{i}", **(record if isinstance(record, dict) else {"body": record})}
        for i, record in enumerate(records, 1)
    ]
    return make_df(spark, MAIL_SCHEMA, rows)


def write_parquet(path: Path | str, schema: str, rows: list) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)
    return str(path)


def write_archive(folder: Path, **tables: list) -> str:
    """Write an archive with the given rows per table. All other tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(table_location(str(folder), name), schema, tables.get(name, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_location(data_dir, table)).to_pylist()


def rows(table: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, table.collect()), key=_sort_key)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{table_location(data_dir, name)}'"
            )
        return pa.table(conn.sql(sql))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared to nine significant digits.
    """
    result = actual.toArrow()
    assert _column_types(result) == _column_types(expected)
    assert_same_rows(_to_tuples(result), _to_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row!r:.400} != {expected_row!r:.400}"
    assert len(actual) == len(expected)


def final_plan(table: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    table.collect()
    return (
        table._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial")[0]
    )


def shuffled_columns(table: DataFrame) -> set[str]:
    """Return the names of all columns that pass through a shuffle exchange in the query plan."""

    def iter_exchange_columns(node) -> Iterator[str]:
        if node.nodeName() == "Exchange":
            yield from node.schema().fieldNames()
        children = node.children()
        for i in range(children.size()):
            yield from iter_exchange_columns(children.apply(i))

    plan = table._jdf.queryExecution().executedPlan()
    return set(
        iter_exchange_columns(
            plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )


@contextlib.contextmanager
def only_readable(folder: str, column: str, is_wanted: Callable) -> Iterator[float]:
    """Temporarily corrupt the Parquet files in which no `column` value satisfies `is_wanted`.

    Yield the fraction of files that remain readable.
    """
    paths = list(Path(folder).glob("*.parquet"))
    backups = {
        path: path.read_bytes()
        for path in paths
        if not any(map(is_wanted, pq.read_table(path)[column].drop_null().to_pylist()))
    }
    for path, content in backups.items():
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"x" * len(content))
    try:
        yield 1 - len(backups) / len(paths)
    finally:
        for path, content in backups.items():
            path.write_bytes(content)


def logical_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().optimizedPlan().toString()


def _column_types(table: pa.Table) -> list[tuple]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"{format_type(dtype.value_type)}[]"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list:
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
    return a == b
