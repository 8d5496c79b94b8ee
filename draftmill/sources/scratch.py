"""Scratch directories under the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from draftmill.sources.locations import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)
_intermediates: ContextVar[list[DataFrame]] = ContextVar("intermediates")


def is_local_master(spark: SparkSession) -> bool:
    """Return True for `local` masters, where tasks share the driver's disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a single-process session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_master(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="draftmill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted on application exit, and return its URI."""
    return TemporaryFolder(spark, get_checkpoint_root(spark), f"draftmill-{label}").uri


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to Parquet on shared storage and return a DataFrame that reads them back.

    Unlike a cache, the files survive executor loss. They also truncate the lineage, allow column
    pruning, and give the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    temp_dir = TemporaryFolder(spark, get_checkpoint_root(spark), "draftmill-rows")
    rows.write.mode("append").parquet(temp_dir.uri, partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(temp_dir.uri)
    _materialized_folders[materialized_df] = temp_dir
    _intermediates.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if temp_dir := _materialized_folders.pop(df, None):
            temp_dir.remove()


def replace_checkpoint(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next state of an iteration, then release the state it was computed from."""
    next_df = materialize(next_df)
    release(previous_df)
    return next_df


@contextmanager
def intermediates() -> Iterator[list[DataFrame]]:
    """Track the DataFrames this thread materializes inside the block and release them on exit."""
    tracked_dfs: list[DataFrame] = []
    token = _intermediates.set(tracked_dfs)
    try:
        yield tracked_dfs
    finally:
        _intermediates.reset(token)
        release(*tracked_dfs)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to materialize its result and release its intermediates."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        with intermediates() as tracked_dfs:
            result_df = operator(*args, **kwargs)
            result_df = (
                result_df if result_df in tracked_dfs else materialize(result_df)
            )
            tracked_dfs.remove(result_df)
        _intermediates.get([]).append(result_df)
        return result_df

    return wrapper
