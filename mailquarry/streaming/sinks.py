"""Idempotent streaming sinks. A batch can be safely replayed, even after a partial write."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from mailquarry.plans.evaluation import cached
from mailquarry.plans.joins import prefilter_lookup
from mailquarry.sources import files, store


@dataclass(frozen=True)
class RunningTotals:
    """A table of running aggregates, where ``totals`` maps columns to their merge functions.

    The remaining columns of ``schema`` form the grouping key.

    A batch appends only its own partial aggregates, so its cost does not grow with the table. Every
    ``compact_every`` batches, the partials are compacted into a new version with one row per key.
    """

    schema: str
    totals: Mapping[str, Callable[[str], Column]]
    compact_every: int = 20

    def initialize(self, location: str, initial_totals: DataFrame) -> None:
        """Create the table with its initial totals if it does not exist."""
        if store.current_version(initial_totals.sparkSession, location) is None:
            store.publish(self._tagged(initial_totals, -1), location)

    def add(self, location: str, batch_totals: DataFrame, batch_id: int) -> None:
        """Merge one batch's partial aggregates, one row per key, into the table."""
        spark = batch_totals.sparkSession
        batch = self._tagged(batch_totals, batch_id)
        version_path = store.current_version(spark, location)
        if version_path is None:
            store.publish(batch, location)
        elif (batch_id + 1) % self.compact_every:
            store.append(batch, version_path)
        else:
            previous = self._parts(spark, version_path).filter(
                col("batch_id") < batch_id
            )
            store.publish(
                self._tagged(self._fold(previous), batch_id - 1).union(batch), location
            )

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Return the current totals, one row per key."""
        return self._fold(self._parts(spark, store.current_version(spark, location)))

    def _parts(self, spark: SparkSession, version_path: str | None) -> DataFrame:
        reader = spark.read.schema(f"{self.schema}, batch_id BIGINT")
        return reader.parquet(version_path) if version_path else reader.parquet()

    def _tagged(self, df: DataFrame, batch_id: int) -> DataFrame:
        conformed = df.to(StructType.fromDDL(self.schema))
        return conformed.withColumn("batch_id", lit(batch_id).cast("long"))

    def _fold(self, partials: DataFrame) -> DataFrame:
        keys = [
            name for name in partials.columns if name not in (*self.totals, "batch_id")
        ]
        # Each key has one row per batch, so exact duplicates can only come from replayed batches.
        deduped = partials.repartition(*keys).distinct()
        return deduped.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.totals.items())
        )


def append_deliveries(deliveries: DataFrame, location: str) -> None:
    """Append deliveries to a table partitioned by ``arrived_on``, skipping those already present.

    Duplicates of a delivery share its arrival time, so only the batch's own date partitions need to
    be checked for existing ids, however late a duplicate is. No streaming state is required.
    """
    spark = deliveries.sparkSession
    with cached(deliveries.dropDuplicates(["arrival_id"])) as new_rows:
        dates = new_rows.agg(collect_set(col("arrived_on").cast("string"))).first()[0]
        batch_partitions = {f"arrived_on={date}" for date in dates}
        existing_partitions = batch_partitions.intersection(
            files.names(spark, location, "arrived_on=*")
        )
        if existing_partitions:
            paths = (
                files.child(location, partition) for partition in existing_partitions
            )
            existing_ids = spark.read.schema("arrival_id BIGINT").parquet(*paths)
            new_rows = new_rows.join(
                prefilter_lookup(existing_ids, new_rows.select("arrival_id")),
                "arrival_id",
                "anti",
            )
        partitioned = new_rows.repartitionByRange("arrived_on", "arrival_id")
        store.append(partitioned, location, partition_by=["arrived_on"])
