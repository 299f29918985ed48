"""Read and write Spark bucketed tables, which can be joined without being shuffled.

Spark stores bucketing metadata in its catalog. These functions register a directory as an external
table only while writing or opening it, so no persistent metastore is needed.
"""

import contextlib
import re
import uuid
from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, regexp_extract

from mailquarry.sources import files, store


def get_bucket_id(key_col: str, num_buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to a row."""
    return pmod(F.hash(key_col), num_buckets)


def write_buckets(df: DataFrame, location: str, key_col: str, num_buckets: int) -> None:
    """Write to a new directory without a shuffle. Each task writes one sorted file per bucket."""
    spark = df.sparkSession
    writer = store.writer_with_success_marker(df).option(
        "path", files.qualify_path(spark, location)
    )
    with _temp_table_name(spark) as table_name:
        writer.bucketBy(num_buckets, key_col).sortBy(key_col).saveAsTable(
            table_name, format="parquet"
        )


def read_buckets(
    spark: SparkSession, location: str, schema: str, key_col: str, num_buckets: int
) -> DataFrame:
    """Read a directory as a bucketed table so the planner can use its bucketing."""
    escaped_location = re.sub(r"['\\]", r"\\\g<0>", files.qualify_path(spark, location))
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({key_col}) INTO {num_buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        return spark.table(table_name)


def build_bucket_filter(bucket_ids: Collection[int]) -> Column:
    """Build a predicate that prunes a scan to the files of the given buckets."""
    bucket_id = regexp_extract("_metadata.file_name", r"_(\d+)\.[^_]*$", 1).try_cast(
        "int"
    )
    return bucket_id.isin(list(bucket_ids))


@contextlib.contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table_name = f"mailquarry_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
