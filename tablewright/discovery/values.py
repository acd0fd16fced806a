"""Per-key value profiling. All DataFrame functions take (`field_key`, `token`) rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from tablewright.functions import tokens
from tablewright.functions.times import LONG_DATE, ISO_DATE

# Order matters: the first matching pattern determines a scalar's class.
_CLASS_PATTERNS = {
    "integer": r"^-?[0-9]++\z",
    "email": r"^[^@ ]++@[^@ .]*+\.[^@ ]*+\z",
    "date": rf"^(?:{ISO_DATE}|{LONG_DATE}\z)",
}

_HLL_PRECISION = 14
_TRACKED_VALUES = 1_000
_FREQUENCY_ERROR = 0.005


def value_class(token: Column) -> Column:
    """Classify a token as 'json', 'integer', 'email', 'date' or 'text'. Return NULL for JSON null and ''."""
    text = tokens.to_scalar_text(token)
    class_expr = when(~tokens.is_populated(token), None).when(
        tokens.is_container(token), "json"
    )
    # Byte comparisons are much cheaper than regex matching and rule out most values.
    prefilters = {
        "integer": tokens.may_be_number(token),
        "email": token.contains("@"),
        "date": tokens.may_be_number(token) | token.contains(", "),
    }
    for name, pattern in _CLASS_PATTERNS.items():
        class_expr = class_expr.when(prefilters[name] & text.rlike(pattern), name)
    return class_expr.otherwise("text")


def select_scalar_values(fields: DataFrame) -> DataFrame:
    """Select string, number and boolean fields as (`field_key`, `text_value`) rows."""
    token = col("token")
    scalars = fields.where(~tokens.is_container(token) & (token != tokens.JSON_NULL))
    return scalars.select("field_key", tokens.to_scalar_text(token).alias("text_value"))


def profile_value_classes(fields: DataFrame) -> DataFrame:
    """Compute the share of each value class per key and flag the most frequent class."""
    key_window = Window.partitionBy("field_key")
    return (
        fields.where(tokens.is_populated(col("token")))
        .groupBy("field_key", value_class(col("token")).alias("value_class"))
        .agg(count("*").alias("value_count"))
        .withColumn("share", col("value_count") / F.sum("value_count").over(key_window))
        .withColumn(
            "is_main",
            row_number().over(key_window.orderBy(desc("value_count"), "value_class"))
            == 1,
        )
    )


def estimate_cardinalities(fields: DataFrame) -> DataFrame:
    """Estimate the distinct scalar count per key using a HyperLogLog sketch with 0.8% standard error."""
    # Hash the values first because the sketch ignores empty strings.
    estimate = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("text_value"), _HLL_PRECISION)
    )
    return (
        select_scalar_values(fields)
        .groupBy("field_key")
        .agg(
            count("*").alias("value_count"),
            least(count("*"), estimate).alias("distinct_estimate"),
        )
    )


def compute_length_quantiles(
    fields: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute string length percentiles per key.

    Lengths have low cardinality regardless of a key's value count, so a histogram is as compact
    as a quantile sketch and gives exact results.
    """
    token = col("token")
    length = col("length")
    key_window = Window.partitionBy("field_key")
    histogram = (
        fields.where(tokens.is_string(token))
        .groupBy("field_key", F.length(tokens.to_scalar_text(token)).alias("length"))
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(key_window.orderBy(length)),
                "total": F.sum("count").over(key_window),
            }
        )
    )
    quantiles = [
        F.min(when(col("up_to") * 100 >= col("total") * percentile, length)).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    ]
    return histogram.groupBy("field_key").agg(
        F.sum("count").alias("value_count"),
        *quantiles,
        F.max(length).alias("max_length"),
    )


def estimate_frequent_values(
    fields: DataFrame, min_share: float = 0.05, min_values: int = 100
) -> DataFrame:
    """Find scalars that make up at least `min_share` of a key's values, using a frequent-items sketch.

    The estimation error is below 0.5% of the key's value count. The threshold is lowered by that
    margin so that no frequent value is missed.
    """
    threshold = min_share - _FREQUENCY_ERROR
    if threshold < _FREQUENCY_ERROR:
        raise ValueError("shares below 1% are lost in the error of the sketch")
    top_k = call_function(
        "approx_top_k", col("text_value"), lit(int(2 / threshold)), lit(_TRACKED_VALUES)
    )
    return (
        select_scalar_values(fields)
        .groupBy("field_key")
        .agg(count("*").alias("value_count"), top_k.alias("top"))
        .where(col("value_count") >= min_values)
        .select(
            "field_key",
            "value_count",
            inline("top").alias("text_value", "count_estimate"),
        )
        .where(col("count_estimate") >= col("value_count") * threshold)
        .select("field_key", "text_value", "value_count", "count_estimate")
    )
