"""Micro-batch processing helpers and idempotent sinks that tolerate batch replays."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from draftmill.functions.dates import run_day
from draftmill.sources.warehouse import Warehouse

STATE_NAMESPACE = "stream_state"

COMPACTION_INTERVAL = 32

_PARTITION_COLUMNS = ("run_date", "batch_id")


def process_available_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all available micro-batches, then stop.

    After a failure, Spark replays the last batch with the same ID, so `process_batch` must be idempotent.
    """
    checkpoint_path = warehouse.location("checkpoints", name).uri
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def get_batch_source_files(warehouse: Warehouse, name: str, batch_id: int) -> DataFrame:
    """Return a batch's input file URIs from the file source log in a `process_available_batches` checkpoint."""
    log_path = warehouse.location("checkpoints", name) / f"sources/0/{batch_id}"
    log_path = log_path.uri if log_path.exists() else f"{log_path.uri}.compact"
    log_df = warehouse.spark.read.schema("path string, batchId bigint").json(log_path)
    return log_df.filter(col("batchId") == batch_id).select("path")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist an expensive DataFrame for reuse within the block. Spark recomputes partitions lost with an executor."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class BatchLog:
    """An append-only table partitioned by run date and batch ID. Rows must have a `run_at` column.

    A replayed batch overwrites its own partitions, so every row is stored exactly once.
    """

    def __init__(self, warehouse: Warehouse, namespace: str, name: str):
        self._table = warehouse.partitioned_table(namespace, name, *_PARTITION_COLUMNS)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._table.overwrite(
            rows.withColumns({"run_date": run_day(), "batch_id": lit(batch_id)})
        )

    def append_unseen(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        run_dates: Collection[date],
        batch_id: int,
    ) -> DataFrame:
        """Append and return rows whose key is not in an earlier batch. Expects distinct rows within `run_dates`."""
        if self._table.stored(run_dates):
            rows = rows.join(
                self.before(batch_id, run_dates), list(key_columns), "left_anti"
            )
        self.append(rows, batch_id)
        return (
            self._table.read(run_dates)
            .filter(col("batch_id") == batch_id)
            .drop(*_PARTITION_COLUMNS)
        )

    def before(self, batch_id: int, run_dates: Collection[date]) -> DataFrame:
        """Return the rows for `run_dates` that were appended by batches before `batch_id`."""
        return (
            self._table.read(run_dates)
            .filter(col("batch_id") < batch_id)
            .drop(*_PARTITION_COLUMNS)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(*_PARTITION_COLUMNS)


class VersionedTable:
    """A merge-on-read table: batches write only new row versions, and `merge_fn` selects the current ones.

    Batches write to a ring buffer of slot partitions. When it is full, the current rows are compacted into a base
    table and later batches reuse the slots. `merge_fn` must therefore also deduplicate, which makes replays idempotent.
    The number of slots must not change for an existing table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        namespace: str,
        name: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        slots: int,
    ):
        self._base = warehouse.table(namespace, name)
        self._recent = warehouse.partitioned_table(namespace, f"{name}_recent", "slot")
        self._resolve = merge_fn
        self._slots = slots

    def append(self, rows: DataFrame, batch_id: int) -> None:
        slot = batch_id % self._slots
        self._recent.overwrite(rows.withColumn("slot", lit(slot)))
        if slot == self._slots - 1:
            self._base.replace(self.read())

    def read(self) -> DataFrame:
        recent_df = self._recent.read().drop("slot")
        return self._resolve(
            recent_df.unionByName(self._base.read())
            if self._base.exists()
            else recent_df
        )
