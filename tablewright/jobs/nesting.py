"""Normalize nested data in the waiting records into typed child tables, without a predefined design.

Each child row has its record's lineage columns and its `positions` in the enclosing arrays. Its parent is
the row with the same lineage whose positions are a prefix of the child's.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    col,
    concat,
    explode_outer,
    inline,
    length,
    lit,
    map_filter,
    map_keys,
    sort_array,
    substr,
    transform,
    when,
    xxhash64,
)

from tablewright.discovery.entities import discover_entities
from tablewright.discovery.stems import count_stem_shapes, label_by_stem, with_stem
from tablewright.discovery.types import inferred_type, type_evidence
from tablewright.functions import documents, tokens
from tablewright.functions.columns import string_array
from tablewright.functions.names import column_base
from tablewright.jobs import staging
from tablewright.operators.buffer import WAITING_STATUSES
from tablewright.operators.fields import with_members
from tablewright.operators.migrate import unpivot_columns
from tablewright.operators.nested import explode_nested
from tablewright.plans.design import (
    LINEAGE,
    MAX_DESIGN_COLUMNS,
    ColumnDesign,
    make_unique_name,
)
from tablewright.runtime import (
    collect_bounded,
    run_in_parallel,
    create_local_df,
    stashed,
    union_all,
)
from tablewright.sources.layout import CHILD_PREFIX, NESTING_DESIGN
from tablewright.sources.warehouse import Snapshot, Warehouse

_LINK_COLUMNS = (*LINEAGE, "positions")
_DESIGN_SCHEMA = """table_name string, entity string, table_path string, parent_table string,
    columns array<struct<column_name: string, value_path: string, column_type: string>>"""
_CELLS_SCHEMA = "table_name string, source_id bigint, positions array<int>, column_name string, text_value string"


class _ChildTable(NamedTuple):
    table_name: str
    entity: str
    table_path: str
    parent_table: str | None
    columns: list[tuple[str, str, str]]


def write_child_tables(warehouse: Warehouse) -> DataFrame:
    """Rebuild the `child_*` tables, one per discovered entity and path, and return their stored design.

    The design lists each table's path, its `parent_table` (NULL for the root record) and each column's path.
    """
    txn = warehouse.begin()
    nested_members = map_filter("members", lambda _, token: tokens.is_container(token))
    parsed_df = with_stem(
        with_members(staging.read_rows_to_parse(txn, *WAITING_STATUSES))
    ).select(
        col("id").alias("source_id"),
        col("object_name").alias("source_object"),
        "stem",
        sort_array(map_keys("members")).alias("keys"),
        documents.to_json_object(nested_members).alias("raw_payload"),
    )
    with stashed(parsed_df) as payloads_df:
        stems = discover_entities(count_stem_shapes(payloads_df))
        records_df = label_by_stem(
            payloads_df.where(col("raw_payload") != "{}"), stems, "entity"
        )
        exploded_df = explode_nested(records_df, "entity", *LINEAGE).withColumn(
            "table_key", xxhash64("entity", "table_path")
        )
        with stashed(exploded_df, partition_by="table_key") as child_rows_df:
            tables = _design_child_tables(child_rows_df)
            txn.tables = {
                name: table
                for name, table in txn.tables.items()
                if not name.startswith(CHILD_PREFIX)
            }

            def write_table(table: _ChildTable) -> None:
                txn.replace(table.table_name, _build_typed_rows(child_rows_df, table))

            run_in_parallel(
                txn.spark, [partial(write_table, table) for table in tables]
            )
    txn.replace(
        NESTING_DESIGN, create_local_df(txn.spark, tables, _DESIGN_SCHEMA).coalesce(1)
    )
    return txn.commit("write_child_tables", tables=len(tables)).read(NESTING_DESIGN)


def read_child_values(snapshot: Snapshot) -> DataFrame:
    """Unpivot the stored child tables to one row per value, with its paths and dot-separated positions."""
    design_df = snapshot.read(NESTING_DESIGN)
    value_dfs = [create_local_df(snapshot.spark, [], _CELLS_SCHEMA)]
    for name, df in snapshot.read_all(CHILD_PREFIX).items():
        unpivoted_df = unpivot_columns(
            df, df.columns[len(_LINK_COLUMNS) :], "source_id", "positions"
        )
        value_dfs.append(
            unpivoted_df.withColumn("table_name", lit(CHILD_PREFIX + name))
        )
    columns_df = design_df.select(
        "table_name", "entity", "table_path", inline("columns")
    )
    return (
        union_all(value_dfs)
        .join(broadcast(columns_df), ["table_name", "column_name"])
        .withColumn(
            "positions", array_join(col("positions").cast("array<string>"), ".")
        )
        .select(
            "entity",
            "source_id",
            "table_path",
            "positions",
            "value_path",
            "column_type",
            "text_value",
        )
    )


def _design_child_tables(df: DataFrame) -> list[_ChildTable]:
    group_keys = ["entity", "table_path", "parent_path"]
    relative_path = substr("value_path", length("table_path") + 1)
    columns_df = (
        df.select(*group_keys, explode_outer("cells").alias("value_path", "token"))
        .groupBy(*group_keys, "value_path")
        .agg(
            column_base(concat("entity", "table_path")).alias("table_base"),
            when(relative_path == "", "value")
            .otherwise(column_base(relative_path))
            .alias("base"),
            inferred_type(lit(""), bit_or(type_evidence(col("token")))).alias(
                "column_type"
            ),
        )
    )
    column_rows = collect_bounded(
        columns_df, MAX_DESIGN_COLUMNS, "columns in the child tables"
    )
    # A parent's path is a prefix of its children's paths, so sorting ensures parents are named first.
    column_rows.sort(
        key=lambda column: (column.entity, column.table_path, column.value_path or "")
    )
    tables, names = [], {}
    for (entity, path, parent_path), group in groupby(
        column_rows, key=lambda column: column[:3]
    ):
        table_columns = list(group)
        names[entity, path] = make_unique_name(
            CHILD_PREFIX + table_columns[0].table_base, names.values()
        )
        tables.append(
            _ChildTable(
                names[entity, path],
                entity,
                path,
                names.get((entity, parent_path)),
                _columns(table_columns),
            )
        )
    return tables


def _columns(column_rows: Sequence[Row]) -> list[tuple[str, str, str]]:
    columns, used_names = [], set(_LINK_COLUMNS)
    for row in (row for row in column_rows if row.value_path is not None):
        columns.append(
            (make_unique_name(row.base, used_names), row.value_path, row.column_type)
        )
        used_names.add(columns[-1][0])
    return columns


def _build_typed_rows(df: DataFrame, table: _ChildTable) -> DataFrame:
    columns = [
        ColumnDesign(name, dtype, (path,)) for name, path, dtype in table.columns
    ]
    paths = string_array(path for _, path, _ in table.columns)
    cast_exprs = (
        f"CAST(texts[{index}] AS {column.sql_type})"
        for index, column in enumerate(columns)
    )
    return (
        df.where(col("table_key") == xxhash64(lit(table.entity), lit(table.table_path)))
        .select(
            *_LINK_COLUMNS,
            transform(
                paths, lambda path: tokens.to_scalar_text(col("cells")[path])
            ).alias("texts"),
        )
        .selectExpr(*_LINK_COLUMNS, *cast_exprs)
        .toDF(*_LINK_COLUMNS, *(column.name for column in columns))
    )
