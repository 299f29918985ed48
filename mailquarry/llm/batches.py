"""Run vectorized code over texts in slices, so that task memory is independent of input size."""

import contextlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Maximum bytes of text per slice. A slice may exceed this by one text of any length.
SLICE_BYTES = 1 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func(texts, *others)``, which must return one value per text."""

    def apply(*columns: pa.Array) -> pa.Array:
        slice_indices = _plan_slice_indices(columns[0])
        results = [
            func(*(column.take(indices) for column in columns))
            for indices in slice_indices
        ]
        _release_memory()
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(slice_indices)))

    return arrow_udf(apply, result_type)


@contextlib.contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few slices, for jobs with large rows."""
    previous_limit = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, 8 * SLICE_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, previous_limit)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at two slices for the rest of the session, keeping any lower limit.

    Use this for lazy results that are evaluated after a ``small_batches`` block would have exited.
    """
    current_limit = spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    spark.conf.set(_BATCH_BYTES, min(current_limit, 2 * SLICE_BYTES))


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches with a non-null ``text`` column into slices. Row order is not preserved."""
    for batch in batches:
        if batch.num_rows:
            yield from map(batch.take, _plan_slice_indices(batch["text"]))
        _release_memory()


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into consecutive chunks whose total size is at most ``limit`` plus one row."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return list(map(slice, starts, [*starts[1:], len(sizes)]))


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer ``keys`` so that no group spans two batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = find_group_offsets(batch, keys)[-2]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending


def find_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the row count."""
    columns = [batch[key].to_numpy() for key in keys]
    key_changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [batch.num_rows]])


def _plan_slice_indices(texts: pa.Array) -> list[np.ndarray]:
    """Return each slice's row indices, grouping texts of similar length to aid vectorization."""
    sizes = pc.binary_length(texts).to_numpy()
    order = np.argsort(sizes, kind="stable")
    slice_ids = np.cumsum(sizes[order], dtype=np.int64) // SLICE_BYTES
    return np.split(order, np.flatnonzero(np.diff(slice_ids)) + 1)


def _release_memory() -> None:
    """Release unused Arrow memory.

    Python workers outlive their tasks, and an executor may keep several idle ones.
    """
    pa.default_memory_pool().release_unused()
