"""Intermediate results stored in the shared checkpoint directory, so they survive executor loss.

Only directories that ``materialize`` created in this run are ever deleted, and any that remain are
deleted at exit.
"""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from mailquarry.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_RUN_FOLDER = f"mailquarry-{uuid.uuid4().hex}"
_checkpoint_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediate_checkpoints: ContextVar[list[DataFrame]] = ContextVar("by_products")


def materialize(df: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to the checkpoint directory and return a scan of the files.

    This truncates the lineage like ``checkpoint()``. It also gives the planner the actual data
    size, whereas ``checkpoint()`` keeps an estimate that grows with every upstream join. Any
    ``extra_dfs`` are computed sequentially and appended.
    """
    spark = df.sparkSession
    location = new_temp_location(spark)
    df.write.parquet(location)
    for extra_df in extra_dfs:
        extra_df.write.parquet(location, mode="append")
    materialized = spark.read.schema(df.schema).parquet(location)
    _checkpoint_dirs[materialized] = location
    _intermediate_checkpoints.get([]).append(materialized)
    return materialized


def union_sequentially(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that must not be computed concurrently. A single input stays lazy."""
    return dfs[0] if len(dfs) == 1 else materialize(*dfs)


def release_checkpoints(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Others are ignored."""
    for df in dfs:
        if location := _checkpoint_dirs.pop(df, None):
            files.remove_run_subfolder(df.sparkSession, location)


def replace_checkpoint(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize the next iteration of a loop, then release the previous iteration's checkpoint."""
    materialized = materialize(df)
    release_checkpoints(previous_df)
    return materialized


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, then release the intermediate checkpoints it created."""
    intermediates: list[DataFrame] = []
    token = _intermediate_checkpoints.set(intermediates)
    try:
        df = build()
    finally:
        _intermediate_checkpoints.reset(token)
    materialized = materialize(df)
    release_checkpoints(*intermediates)
    return materialized


def new_temp_location(spark: SparkSession) -> str:
    """Return an unused path in the checkpoint directory, valid until the application exits."""
    run_dir = files.child(checkpoint_root(spark), _RUN_FOLDER)
    files.make_run_folder(spark, run_dir)
    return files.child(run_dir, uuid.uuid4().hex)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temp directory."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()
