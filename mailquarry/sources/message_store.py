"""A merge-on-read message store, keyed by id and made of immutable Parquet segments.

New deliveries are written as delta segments and applied at read time. The whole table is rewritten
only when the deltas exceed a fraction of its size. Segments use Spark's bucketed layout, so neither
step shuffles stored messages. Each segment is a directory named after its sequence number, role and
bucket count, and becomes visible only once it has a success marker. The roles are:

* ``base`` resets the store, and ``merged`` is a base with all earlier deliveries applied.
* ``delta`` holds deliveries, and ``folded`` is a compaction of all preceding deltas.
* ``history`` holds the versions that the next ``merged`` segment replaced.
"""

import functools
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailquarry.operators import versions
from mailquarry.plans.checkpoints import materialize
from mailquarry.plans.sieve import prefilter_by_keys
from mailquarry.plans.sizing import estimate_table_bytes
from mailquarry.sources import files, store
from mailquarry.sources.buckets import (
    get_bucket_id,
    build_bucket_filter,
    read_buckets,
    write_buckets,
)

_VERSION_COLUMNS = "arrival_id BIGINT, arrived_at TIMESTAMP_NTZ, in_archive BOOLEAN"
_MAX_BUCKETS = 1 << 16


class _Segment(NamedTuple):
    folder: str
    number: int
    role: str
    buckets: int


@dataclass(frozen=True)
class MessageStore:
    """A versioned message table at ``location`` with the given ``schema``.

    Deltas are merged into the base when they exceed ``merge_share`` of its size, and compacted into
    one segment when there are more than ``max_deltas``. If ``keeps_history`` is set, a merge
    retains the versions it replaces.
    """

    spark: SparkSession
    location: str
    schema: str
    keeps_history: bool = True
    merge_share: float = 0.25
    max_deltas: int = 16
    bucket_bytes: int = 128 << 20

    def exists(self) -> bool:
        """Return whether the location has any segments, committed or not."""
        return bool(self._segments())

    def create(self, mail: DataFrame) -> str:
        """Reset the store to the deduplicated ``mail``, and return the new base segment's path."""
        return self._write(
            versions.from_archive(mail), "base", estimate_table_bytes(mail)
        )

    def create_from_distinct(self, messages: DataFrame) -> str:
        """Like ``create``, but skip deduplication for messages that are already distinct."""
        return self._write(
            versions.as_archived_versions(messages),
            "base",
            estimate_table_bytes(messages),
        )

    def add(self, deliveries: DataFrame) -> str:
        """Upsert deliveries and return the delta's path. Idempotent and order-independent."""
        self._live()
        deduped = deliveries.dropDuplicates(["arrival_id"]).withColumn(
            "in_archive", lit(False)
        )
        path = self._write(deduped, "delta", estimate_table_bytes(deliveries))
        self._compact()
        return path

    def continued_at(self, location: str, deliveries: DataFrame) -> "MessageStore":
        """Merge this store and persisted deliveries into a new store without history.

        This store is unchanged, and its messages are copied bucket by bucket without a shuffle.
        """
        base, *deltas = self._live()
        updates = self._read(deltas).unionByName(
            deliveries.withColumn("in_archive", lit(False))
        )
        size_bytes = estimate_table_bytes(self._read([base])) + estimate_table_bytes(
            updates
        )
        new_store = replace(self, location=location, keeps_history=False)
        new_store._merge(
            base, updates, max(base.buckets, self._buckets_for(size_bytes))
        )
        return new_store

    def latest(self) -> DataFrame:
        """Return the latest version of every message."""
        base, *deltas = self._live()
        base_df = self._read_in_place(base)
        if not deltas:
            return base_df
        return DataFrame.union(
            *versions.merge_deliveries(base_df, self._read(deltas), base.buckets)
        )

    def latest_of(self, ids: DataFrame) -> DataFrame:
        """Return the latest record for each ``uuid`` in ``ids``, using bucket pruning."""
        keys = materialize(ids.select("uuid").dropna().distinct())
        base, *deltas = self._live()
        candidates = self._look_up([base, *deltas], keys)
        records = (
            versions.get_latest_versions(candidates) if deltas else candidates
        ).join(keys, "uuid", "semi")
        return records.drop("arrival_id", "arrived_at", "in_archive")

    def versions_of(self, ids: DataFrame) -> DataFrame:
        """Return every version of each ``uuid`` in ``ids``, using bucket pruning."""
        keys = materialize(ids.select("uuid").dropna().distinct())
        candidates = self._look_up(self._live() + self._history(), keys)
        return candidates.dropDuplicates(["uuid", "arrival_id"]).join(
            keys, "uuid", "semi"
        )

    def superseded(self) -> list[str]:
        """List the segment paths that new readers no longer use, for a retention job to expire."""
        active = self._live()
        in_use = active + self._history()
        return [
            s.folder
            for s in self._segments()
            if s not in in_use and s.number < active[-1].number
        ]

    def _compact(self) -> None:
        base, *deltas = self._live()
        updates = self._read(deltas)
        base_bytes = estimate_table_bytes(self._read([base]))
        delta_bytes = estimate_table_bytes(updates)
        if delta_bytes > self.merge_share * base_bytes:
            self._merge(
                base,
                updates,
                max(base.buckets, self._buckets_for(base_bytes + delta_bytes)),
            )
        elif len(deltas) > self.max_deltas:
            self._write(updates.dropDuplicates(["arrival_id"]), "folded", delta_bytes)

    def _merge(self, base: _Segment, updates: DataFrame, num_buckets: int) -> None:
        """Merge updates into the base. Each task reads a base bucket and writes its sub-buckets."""

        def write_segment(
            role: str, base_rows: DataFrame, delta_rows: DataFrame
        ) -> None:
            df = base_rows.union(delta_rows.repartition(num_buckets, "uuid"))
            write_buckets(df, self._next_folder(role, num_buckets), "uuid", num_buckets)

        base_df = self._read_in_place(base)
        if self.keeps_history:
            write_segment(
                "history",
                versions.find_redelivered_rows(base_df, updates, base.buckets),
                updates,
            )
        write_segment(
            "merged", *versions.merge_deliveries(base_df, updates, base.buckets)
        )

    def _live(self) -> list[_Segment]:
        """Return the current base segment, followed by its unmerged deltas."""
        active = []
        for segment in self._since_base():
            retained = {
                "base": [],
                "merged": [],
                "folded": active[:1],
                "delta": active,
            }.get(segment.role)
            active = active if retained is None else [*retained, segment]
        return active

    def _history(self) -> list[_Segment]:
        return [segment for segment in self._since_base() if segment.role == "history"]

    def _since_base(self) -> list[_Segment]:
        committed = [
            s for s in self._segments() if store.is_complete(self.spark, s.folder)
        ]
        if not any(segment.role in ("base", "merged") for segment in committed):
            raise FileNotFoundError(f"No messages have been stored at {self.location}")
        base_indices = (
            i for i, segment in enumerate(committed) if segment.role == "base"
        )
        return committed[max(base_indices, default=0) :]

    def _segments(self) -> list[_Segment]:
        names = files.names(self.spark, self.location, "s" + "[0-9]" * 8 + "-*-[0-9]*")
        parts = ((name, *name[1:].split("-")) for name in names)
        return [
            _Segment(
                files.child(self.location, name), int(number), role, int(num_buckets)
            )
            for name, number, role, num_buckets in parts
        ]

    def _buckets_for(self, size_bytes: int) -> int:
        """Return a power-of-two bucket count, so each finer bucket maps to one coarser bucket."""
        return min(1 << (size_bytes // self.bucket_bytes).bit_length(), _MAX_BUCKETS)

    def _next_folder(self, role: str, num_buckets: int) -> str:
        number = max((segment.number for segment in self._segments()), default=0) + 1
        return files.child(self.location, f"s{number:08d}-{role}-{num_buckets}")

    def _write(self, df: DataFrame, role: str, size_bytes: int) -> str:
        num_buckets = self._buckets_for(size_bytes)
        path = self._next_folder(role, num_buckets)
        partitioned = df.repartition(num_buckets, "uuid") if num_buckets > 1 else df
        write_buckets(partitioned, path, "uuid", num_buckets)
        return path

    def _read(self, segments: list[_Segment]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {_VERSION_COLUMNS}")
        return reader.parquet(*(segment.folder for segment in segments))

    def _read_in_place(self, segment: _Segment) -> DataFrame:
        schema = f"{self.schema}, {_VERSION_COLUMNS}"
        return read_buckets(self.spark, segment.folder, schema, "uuid", segment.buckets)

    def _look_up(self, segments: list[_Segment], ids: DataFrame) -> DataFrame:
        """Return the rows matching the materialized ``ids``, possibly with false positives."""
        bucket_column = get_bucket_id(
            "uuid", max(segment.buckets for segment in segments)
        )
        bucket_ids = [
            bucket for (bucket,) in ids.select(bucket_column).distinct().collect()
        ]
        segment_dfs = (
            self._read([segment]).filter(
                build_bucket_filter({bucket % segment.buckets for bucket in bucket_ids})
            )
            for segment in segments
        )
        return prefilter_by_keys(functools.reduce(DataFrame.union, segment_dfs), ids)
