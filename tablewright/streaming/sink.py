"""A streaming file source and an exactly-once micro-batch sink for the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewright.jobs.compaction import compact_small_folders
from tablewright.sources.warehouse import Transaction, Warehouse

BatchStep = Callable[[Transaction, DataFrame, int], object]


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under `path` recursively as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path, recursiveFileLookup=True)


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    step: BatchStep,
    *,
    interval: str | None = None,
    after_commit: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Apply `step(txn, batch_df, batch_id)` to the warehouse exactly once per micro-batch of a stateless stream.

    Spark replays a batch if the query stopped before checkpointing it. The batch ID is committed with the
    step's writes, so replays are detected and skipped. For the same reason, a step must persist any state
    in tables. `after_commit` also runs on replays and must be idempotent. The checkpoint is stored in the
    warehouse under `name`, and small folders are compacted as they accumulate.
    """
    last_batch_key = f"last_batch:{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = warehouse.begin()
        if batch_id > txn.notes.get(last_batch_key, -1):
            step(txn, batch_df, batch_id)
            compact_small_folders(txn)
            txn.notes[last_batch_key] = batch_id
            txn.commit(name, batch_id=batch_id)
        if after_commit:
            after_commit()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    ).start()
