"""SparkSession setup and execution helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.folders import Folder

Materializer = Callable[[DataFrame], DataFrame]

_MAX_CONCURRENT_JOBS = 8
_MAX_TASKS_PER_SPLIT = 8
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every expression triples the time to build a wide table design.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Observed row counts arrive through this queue, so it must not overflow on a large cluster.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
}


def build_session(
    app_name: str = "tablewright", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and cluster size come from spark-submit or `conf`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_DEFAULTS, **(conf or {})})
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregated DataFrame to shared storage so it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(frame.sparkSession))
    return frame.checkpoint()


def stash(
    frame: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    Prefer this to `materialize` for input-sized data, since Parquet is compressed and columnar.
    Filters on the `partition_by` column benefit from partition pruning.
    """
    path = path or make_scratch_path(frame.sparkSession, "stash")
    frame.write.parquet(path, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def stashed(frame: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Materialize a DataFrame as temporary Parquet files that are deleted on exit."""
    spark = frame.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).temporary_path() as path:
        yield stash(frame, path, partition_by)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action. Intended for steps that persist all their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results. No Parquet or shuffle files remain after exit."""
    with ExitStack() as stack, freeing_shuffles(spark):
        yield lambda frame: stack.enter_context(stashed(frame))


def observe_metrics(
    frame: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be computed by the next action on the returned DataFrame, avoiding an extra scan."""
    observation = Observation()
    return (
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def repartition_small_scan(frame: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a file scan that would leave most cores idle during parsing. Large scans are not shuffled."""
    num_splits = frame.rdd.getNumPartitions()
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    if 0 < num_splits <= num_cores // 2:
        return frame.repartition(
            min(num_cores, num_splits * _MAX_TASKS_PER_SPLIT), *unique_key
        )
    return frame


def on_all_cores(frame: DataFrame, *key: str) -> DataFrame:
    """Repartition compute-heavy rows across all cores. AQE would otherwise coalesce the partitions by size."""
    return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism, *key)


def rebalance_for_write(frame: DataFrame) -> DataFrame:
    """Rebalance rows into evenly sized files. A selective query would otherwise write a small file per input split."""
    return frame.hint("rebalance")


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a schema-sized result, raising ValueError instead of truncating if it exceeds `limit` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table([list(column) for column in columns], schema=to_arrow_schema(struct)),
        struct,
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, frame: acc.unionByName(frame), frames)


def aggregate_to_rows(
    frame: DataFrame, row_exprs: Sequence[Sequence], schema: str
) -> DataFrame:
    """Scan `frame` once to compute several result rows, each a sequence of aggregates and literals."""
    empty_df = create_local_df(frame.sparkSession, [], schema)
    if not row_exprs:
        return empty_df
    exprs = [lit(expr) for row in row_exprs for expr in row]
    return empty_df.union(frame.select(F.stack(lit(len(row_exprs)), *exprs)))


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(with_job_properties(action)) for action in actions]
        return [future.result() for future in futures]
