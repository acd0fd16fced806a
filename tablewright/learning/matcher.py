"""Match keys to columns by value distribution, so that a renamed key can be mapped to its column.

Each column is modelled as histograms over several value features: the pattern of letters and
digits, the length, and the first and last word. A key is matched to the column whose histograms overlap
most with its own (the Bhattacharyya coefficient). Whole distributions are compared because single
values are ambiguous: a 3 may be a rating or a quantity.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    least,
    length,
    lit,
    log2,
    lower,
    min_by,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
)

from tablewright.operators.joins import broadcast_if_small
from tablewright.operators.migrate import unpivot_columns
from tablewright.plans.design import JSON, get_column_types
from tablewright.runtime import materialize, union_all

_HASH_BUCKETS_PER_FEATURE = 1024
_WORD_SEQUENCE_PATTERN = r"\p{L}+(?: \p{L}+)*+"
_FIRST_WORD_PATTERN = r"\p{L}+|[0-9]{1,4}"


@dataclass(frozen=True)
class ColumnMatcher:
    """Learned column names and their value histograms. Created by `fit_column_matcher`."""

    names: list[str]
    histograms: DataFrame

    def suggest(self, values_df: DataFrame, min_values: int = 20) -> DataFrame:
        """Suggest the most similar column for each key in (`field_key`, `text_value`) rows, based on values alone."""
        key_histograms_df = _build_histograms(values_df, "field_key").where(
            col("value_count") >= min_values
        )
        column_histograms_df = broadcast_if_small(
            self.histograms.withColumnRenamed("share", "column_share")
        )
        # Decimal sums are order-independent, which keeps the ranking of close scores deterministic.
        overlap = F.sum(sqrt(col("share") * col("column_share")).cast("decimal(8, 7)"))
        best_match = min_by("column_name", struct(-col("overlap"), "column_name"))
        return (
            key_histograms_df.join(column_histograms_df, ["view", "slot"], "left")
            .groupBy("field_key", "value_count", "column_name")
            .agg(coalesce(overlap, lit(0)).alias("overlap"))
            .groupBy("field_key", "value_count")
            .agg(
                col("field_key").isin(self.names).alias("is_known"),
                coalesce(best_match, lit(min(self.names, default=None))).alias(
                    "suggested_column"
                ),
                least(F.max("overlap").cast("double"), lit(1.0)).alias("confidence"),
            )
        )


def fit_column_matcher(tables: Iterable[DataFrame]) -> ColumnMatcher:
    """Fit a matcher on the scalar, non-lineage columns of one or more tables. Columns that share a name are merged."""
    unpivoted_dfs, column_names = [], set()
    for table_df in tables:
        scalar_columns = [
            name
            for name, column_type in get_column_types(table_df.schema).items()
            if column_type != JSON
        ]
        unpivoted_dfs.append(unpivot_columns(table_df, scalar_columns))
        column_names.update(scalar_columns)
    return ColumnMatcher(
        sorted(column_names),
        materialize(
            _build_histograms(union_all(unpivoted_dfs), "column_name").drop(
                "value_count"
            )
        ),
    )


def _extract_value_features(text: Column) -> list[Column]:
    return [
        translate(
            regexp_replace(text, _WORD_SEQUENCE_PATTERN, "a"), "012345678", "999999999"
        ),
        floor(3 * log2(length(text))),
        lower(regexp_extract(text, _FIRST_WORD_PATTERN, 0)),
        lower(substring_index(text, " ", -1)),
    ]


def _build_histograms(values_df: DataFrame, group_column: str) -> DataFrame:
    """Build a histogram per group over features and hash buckets. Its shares sum to 1 and its row count is bounded."""
    text = col("text_value")
    buckets = [
        pmod(F.hash(feature), lit(_HASH_BUCKETS_PER_FEATURE))
        for feature in _extract_value_features(text)
    ]
    total = F.sum("count").over(Window.partitionBy(group_column))
    return (
        values_df.where(text != "")
        .select(group_column, posexplode(array(*buckets)).alias("view", "slot"))
        .groupBy(group_column, "view", "slot")
        .count()
        .withColumns(
            {"share": col("count") / total, "value_count": floor(total / len(buckets))}
        )
        .drop("count")
    )
