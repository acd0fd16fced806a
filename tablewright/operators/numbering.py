"""Distributed row numbering for tables and groups that are too large for one task.

`row_number()` sorts each window partition in a single task. This module range-partitions the rows,
numbers each partition independently, and offsets it by the row count of the preceding partitions. Range
bounds are sampled, so the partitions are materialized to stop a retry from moving rows between them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tablewright.runtime import materialize, create_local_df

_MAX_PARTITIONS = 2**24


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add consecutive, 1-based row numbers ordered by the `order_by` columns."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_sizes = dict(sorted(sorted_df.groupBy("range_no").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=1))
    offsets_df = create_local_df(
        df.sparkSession, offsets, "range_no int, range_start bigint"
    )
    row_number = col("range_start") + col("row_in_range")
    return sorted_df.join(broadcast(offsets_df), "range_no").select(
        *df.columns, row_number.alias(output_column)
    )


def with_group_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add 1-based row numbers within each group. The `group_by` columns must not be NULL."""
    sorted_df = _range_partition_and_sort(df, [*group_by, *order_by])
    segment_keys = [*group_by, "range_no"]
    segments_df = sorted_df.groupBy(*segment_keys).agg(
        count("*").alias("size"), F.min("row_in_range").alias("first_row")
    )
    preceding_row_count = F.sum("size").over(
        Window.partitionBy(*group_by).orderBy("range_no")
    ) - col("size")
    offsets_df = segments_df.select(
        *segment_keys, (preceding_row_count - col("first_row") + 1).alias("shift")
    )
    return sorted_df.join(offsets_df, segment_keys).select(
        *df.columns, (col("row_in_range") + col("shift")).alias(output_column)
    )


def with_unique_id(df: DataFrame, output_column: str) -> DataFrame:
    """Add unique positive ids without a shuffle. The ids are neither consecutive nor ordered.

    They depend on the partitioning, so write the result before reusing it.
    """
    return df.withColumn(
        output_column, _row_in_partition() * _MAX_PARTITIONS + spark_partition_id() + 1
    )


def _row_in_partition() -> Column:
    """Return the row index within its partition, documented as the lower 33 bits of `monotonically_increasing_id`."""
    return monotonically_increasing_id() % 2**33


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {"range_no": spark_partition_id(), "row_in_range": _row_in_partition()}
        )
    )
