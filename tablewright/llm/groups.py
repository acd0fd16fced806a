"""Quantiles and samples of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, percentile, row_number

from tablewright.operators.joins import broadcast_if_small

_DECIMALS = 3
_OVERSAMPLING_FACTOR = 1.5
_EXTRA_SAMPLE_ROWS = 20


def compute_group_quantiles(
    df: DataFrame, group_columns: Sequence[str], log_value: Column, **quantiles: float
) -> DataFrame:
    """Compute each group's row count (`rows`) and named quantiles over all rows, to three decimal places.

    Quantiles are computed from a histogram, which stays small for narrow-range values such as logarithms.
    """
    histogram = df.groupBy(
        *group_columns, F.round(log_value, _DECIMALS).alias("value")
    ).count()
    return histogram.groupBy(*group_columns).agg(
        F.sum("count").alias("rows"),
        *(
            percentile("value", quantile, col("count")).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def sample_per_group(
    df: DataFrame, group_column: str, hash_column: str, sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` rows per group, one for each of the lowest values of a 64-bit hash column."""
    group_sizes = broadcast_if_small(
        df.groupBy(group_column).agg(
            approx_count_distinct(hash_column).alias("group_size")
        )
    )
    expected_rank = (col(hash_column) / 2.0**64 + 0.5) * col("group_size")
    candidates = df.join(group_sizes, group_column).where(
        expected_rank <= _OVERSAMPLING_FACTOR * sample_size + _EXTRA_SAMPLE_ROWS
    )
    rank = row_number().over(Window.partitionBy(group_column).orderBy(hash_column))
    ranked = candidates.dropDuplicates([group_column, hash_column]).withColumn(
        "sample_rank", rank
    )
    return ranked.where(col("sample_rank") <= sample_size).select(*df.columns)
