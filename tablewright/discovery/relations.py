"""Key and relationship discovery: functional dependencies within typed tables and value overlap between them.

The number of column pairs depends on the schemas, not on the data. Columns are encoded as
integer IDs for the shuffles and mapped back to their names at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    stack,
    substring,
    transform,
    unhex,
    when,
)

from tablewright.functions.columns import string_array, values_as_text
from tablewright.plans.design import JSON, TEXT, field_type
from tablewright.runtime import materialize, union_all

_DIGEST_BYTES = 16


class _NumberedColumns:
    """Sequential IDs, unique across tables, for the columns that pass a type filter."""

    def __init__(
        self, tables: Mapping[str, DataFrame], type_filter: Callable[[str], bool]
    ) -> None:
        fields = [
            (entity, field)
            for entity, table in tables.items()
            for field in table.schema
        ]
        self._columns = [
            (entity, field.name)
            for entity, field in fields
            if type_filter(field_type(field))
        ]

    def of(self, entity: str) -> dict[int, str]:
        """Return one table's column names, keyed by their consecutive IDs."""
        return {
            col_id: name
            for col_id, (col_entity, name) in enumerate(self._columns)
            if col_entity == entity
        }

    def entity(self, id_col: str) -> Column:
        return get(string_array(entity for entity, _ in self._columns), id_col)

    def name(self, id_col: str) -> Column:
        return get(string_array(name for _, name in self._columns), id_col)


def find_functional_dependencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Measure approximate functional dependencies between all pairs of non-JSON columns in each table.

    `violating_rows` is the fewest rows to remove for the dependency to hold (the g3 measure).
    """
    columns = _NumberedColumns(tables, lambda dtype: dtype != JSON)
    value_pairs = union_all(
        _build_value_pairs(table, columns.of(entity))
        for entity, table in tables.items()
    )
    # Count value combinations once per column pair and reuse the counts for both directions.
    both_directions = stack(lit(2), "a", "b", "x", "b", "a", "y").alias(
        "source", "target", "value"
    )
    violating_rows = F.sum(col("total") - col("majority"))
    metrics = {
        "pair_rows": F.sum("total"),
        "determinant_values": count("*"),
        "violating_rows": violating_rows,
        "strength": 1 - violating_rows / F.sum("total"),
    }
    return (
        value_pairs.groupBy("a", "b", "x", "y")
        .count()
        .select(both_directions, "count")
        .groupBy("source", "target", "value")
        .agg(F.sum("count").alias("total"), F.max("count").alias("majority"))
        .groupBy("source", "target")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            columns.entity("source").alias("entity"),
            columns.name("source").alias("determinant"),
            columns.name("target").alias("dependent"),
            *metrics,
        )
    )


def shared_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute distinct value overlap and containment between text columns of different tables.

    Each value is reduced to the set of columns it occurs in. Column pairs are generated only from
    those sets and their counts.
    """
    columns = _NumberedColumns(tables, lambda dtype: dtype == TEXT)
    column_sets = materialize(
        union_all(
            _unpivot_values(table, columns.of(entity))
            for entity, table in tables.items()
        )
        .where(col("value") != "")
        .groupBy("value")
        .agg(sort_array(collect_set("number")).alias("holders"))
        .groupBy("holders")
        .count()
    )
    sources = column_sets.withColumn("source", explode("holders"))
    distinct_counts = sources.groupBy("source").agg(F.sum("count"))
    return (
        sources.withColumn("target", explode("holders"))
        .where(columns.entity("source") != columns.entity("target"))
        .groupBy("source", "target")
        .agg(F.sum("count").alias("shared_values"))
        .join(distinct_counts.toDF("source", "from_values"), "source")
        .join(distinct_counts.toDF("target", "to_values"), "target")
        .select(
            columns.entity("source").alias("from_entity"),
            columns.name("source").alias("from_column"),
            columns.entity("target").alias("to_entity"),
            columns.name("target").alias("to_column"),
            "from_values",
            "to_values",
            "shared_values",
            (col("shared_values") / col("from_values")).alias("containment"),
        )
    )


def _unpivot_values(table: DataFrame, columns: Mapping[int, str]) -> DataFrame:
    """Unpivot to one row per cell, with its column ID (`number`) and its `value`."""
    cells = table.select(
        posexplode(values_as_text(table, columns.values())).alias("position", "value")
    )
    return cells.select((col("position") + min(columns)).alias("number"), "value")


def _build_value_pairs(table: DataFrame, columns: Mapping[int, str]) -> DataFrame:
    """Emit column IDs (`a`, `b`) and encoded values (`x`, `y`) for each pair of non-null columns in a row."""
    encoded = table.select(
        transform(values_as_text(table, columns.values()), _hash_if_long).alias("cells")
    )
    values = encoded.selectExpr(
        *(f"cells[{position}] AS v{col_id}" for position, col_id in enumerate(columns))
    )
    pairs = [f"{a}, {b}, v{a}, v{b}" for a, b in combinations(columns, 2)]
    return values.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (a, b, x, y)"
    ).dropna()


def _hash_if_long(text: Column) -> Column:
    """Cast short values to binary and replace longer ones with the first 128 bits of their SHA-256 hash."""
    digest = unhex(substring(sha2(text, 256), 1, 2 * _DIGEST_BYTES))
    return when(octet_length(text) < _DIGEST_BYTES, text.cast("binary")).otherwise(
        digest
    )
