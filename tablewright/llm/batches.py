"""Run this package's Python code in Spark tasks on size-limited Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.folders import Folder
from tablewright.llm.arrays import lengths_to_offsets
from tablewright.runtime import make_scratch_path

MEGABYTE = 2**20
MAX_BLOCK_ROWS = 2**13

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class TextMetrics:
    """Metric columns as a DDL string, and a function that computes one array per column from a record batch."""

    columns: str
    compute: Callable[[pa.RecordBatch], Sequence]


def compute_text_metrics(
    df: DataFrame, column: str, *metrics: TextMetrics, block_bytes: int = 2 * MEGABYTE
) -> DataFrame:
    """Replace a text column with the metrics computed from it. The column must not contain nulls."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    metrics_schema = StructType.fromDDL(", ".join(metric.columns for metric in metrics))

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for block in split_batches(batches, column, block_bytes):
            metric_arrays = [
                values for metric in metrics for values in metric.compute(block)
            ]
            yield [*(block[field.name] for field in passthrough_fields), *metric_arrays]

    return map_batches(
        df, compute_metrics, StructType([*passthrough_fields, *metrics_schema])
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, casting each list of columns it yields to `schema`."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(apply_and_cast, spark_schema)


@contextmanager
def small_batches(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Limit Arrow batches to about `max_bytes` for actions in this context. The JVM and Python each buffer a full batch."""
    previous_limit = spark.conf.get(_MAX_BATCH_BYTES_CONF)
    spark.conf.set(_MAX_BATCH_BYTES_CONF, str(max_bytes))
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, previous_limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `column` holds at most `max_bytes` in each. An oversized value gets its own batch."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), MAX_BLOCK_ROWS)
            yield batch.slice(start, num_rows)
            start += num_rows


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Zip this library and distribute it to the executors, unless it was already deployed as an archive."""
    if not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    scratch_dir, _, zip_name = f"{make_scratch_path(spark, 'library')}.zip".rpartition(
        "/"
    )
    folder = Folder(spark, scratch_dir)
    folder.publish(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{zip_name}")


def _release_unused_memory() -> None:
    """Release unused Arrow memory, which Spark's reused Python workers would otherwise retain between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
