"""Schema evolution proposals based on the live columns and incoming fields."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, inline
from pyspark.sql.types import StructType

from tablewright.discovery.entities import discover_entities, match_live_tables
from tablewright.discovery.keys import distinct_keys, assign_column_names
from tablewright.discovery.stems import count_typed_shapes, label_by_stem, with_stem
from tablewright.discovery.types import inferred_type, type_evidence, widen_type
from tablewright.functions.columns import any_of
from tablewright.operators.extract import ASSIGNED_TABLE
from tablewright.operators.fields import with_members
from tablewright.operators.joins import join_lookup, materialize_lookup
from tablewright.plans.design import (
    LINEAGE,
    MAX_DESIGN_COLUMNS,
    ColumnDesign,
    TableDesign,
    get_column_types,
    field_type,
)
from tablewright.runtime import (
    collect_bounded,
    run_in_parallel,
    materialize,
    create_local_df,
)

NEW_COLUMN_PERCENT = 1

_DESCRIPTION_SCHEMA = """table_name string, column_name string, column_no int, column_type string, origin string,
    source_keys array<string>, earlier_type string"""


@dataclass(frozen=True)
class KeyRegistry:
    """Key-to-column mappings from earlier designs, kept so that a key is never remapped.

    Attributes:
        names: The `column_name` of every `field_key` seen so far.
        merged: The source keys of each multi-key column in priority order, by table and column.
    """

    names: DataFrame | None = None
    merged: Mapping[str, Mapping[str, Sequence[str]]] = field(default_factory=dict)


@dataclass(frozen=True)
class Proposal:
    """Table designs and, for discovered designs, the mapping that routes records to them.

    Attributes:
        stem_tables: The target `table_name` for each `stem`.
        new_names: The `column_name` of each `field_key` that was seen for the first time.
        rare_fields: If set, values not mapped to any column are preserved. Lists, per table, the
            groups of keys that represent one field but are too sparse to get a column.
    """

    designs: Sequence[TableDesign]
    stem_tables: DataFrame | None = None
    new_names: DataFrame | None = None
    rare_fields: Mapping[str, Sequence[tuple[str, ...]]] | None = None

    @property
    def is_discovered(self) -> bool:
        return self.stem_tables is not None

    def assign(self, rows: DataFrame) -> DataFrame:
        """Prepare buffer rows for `extract` by assigning each a target table based on its stem."""
        if not self.is_discovered:
            return rows
        labelled = join_lookup(
            with_stem(rows), self.stem_tables, ["stem"], weight="stem_rows", how="left"
        )
        return labelled.select(*rows.columns, col("table_name").alias(ASSIGNED_TABLE))


def propose_schema(
    rows: DataFrame,
    live: Mapping[str, StructType],
    memory: KeyRegistry = KeyRegistry(),
    *,
    small_stems: bool = False,
) -> Proposal:
    """Propose table designs that cover both the live tables and the given buffer rows.

    No live table or column is dropped, and integer columns are never narrowed. Entities that match no
    live table get a new one. A key gets a new column if at least 1% of a table's records have it.
    """
    shapes = count_typed_shapes(with_stem(with_members(rows)), evidence=type_evidence)
    stem_tables, new_names = run_in_parallel(
        rows.sparkSession,
        [
            partial(_map_stems_to_tables, shapes, live, small_stems),
            partial(name_new_keys, shapes, memory),
        ],
    )
    column_names = (
        new_names if memory.names is None else new_names.unionByName(memory.names)
    )
    row_counts = stem_tables.groupBy("table_name").agg(
        F.sum("stem_rows").alias("table_rows")
    )
    table_rows = dict(
        collect_bounded(row_counts, MAX_DESIGN_COLUMNS, "tables in the proposal")
    )
    keys = _select_column_keys(
        label_by_stem(shapes, stem_tables, "table_name"),
        column_names,
        table_rows,
        live,
        memory,
    )

    keys_by_table: dict[str, list[Row]] = {
        table: [] for table in sorted({*live, *table_rows})
    }
    for key in collect_bounded(keys, MAX_DESIGN_COLUMNS, "columns in the proposal"):
        keys_by_table[key.table_name].append(key)
    designs = [
        _design_table(
            table,
            get_column_types(live.get(table, StructType())),
            memory.merged.get(table, {}),
            keys_by_table[table],
        )
        for table in keys_by_table
    ]
    return Proposal(designs, stem_tables, new_names)


def name_new_keys(shapes: DataFrame, memory: KeyRegistry) -> DataFrame:
    """Assign a `column_name` to each unregistered `field_key` in `shapes` and materialize the result."""
    return materialize(
        assign_column_names(distinct_keys(shapes), memory.names).drop("needs_quotes")
    )


def describe_proposal(
    spark: SparkSession, designs: Sequence[TableDesign], live: Mapping[str, StructType]
) -> DataFrame:
    """Return one row per proposed column, with its source keys and origin."""
    rows = []
    for design in designs:
        live_types = {
            live_field.name: field_type(live_field)
            for live_field in live.get(design.entity, ())
        }
        keys = {column.name: list(column.keys) for column in design.columns}
        for position, (name, dtype) in enumerate(
            zip(design.schema.names, map(field_type, design.schema)), start=1
        ):
            origin = (
                "lineage"
                if name in LINEAGE
                else "live" if name in live_types else "new"
            )
            rows.append(
                (
                    design.entity,
                    name,
                    position,
                    dtype,
                    origin,
                    keys.get(name, []),
                    live_types.get(name),
                )
            )
    return create_local_df(spark, rows, _DESCRIPTION_SCHEMA)


def _map_stems_to_tables(
    shapes: DataFrame, live: Mapping[str, StructType], small_stems: bool
) -> DataFrame:
    stems = discover_entities(shapes, small_stems=small_stems)
    matched = join_lookup(
        stems, match_live_tables(stems, live), ["entity"], weight="stem_count"
    )
    return materialize_lookup(matched.select("stem", "table_name", "stem_rows"))


def _select_column_keys(
    shapes: DataFrame,
    column_names: DataFrame,
    table_rows: Mapping[str, int],
    live: Mapping[str, StructType],
    memory: KeyRegistry,
) -> DataFrame:
    """Select each table's keys that are frequent or map to a live column, with their type evidence."""
    row_counts = create_local_df(
        shapes.sparkSession, table_rows.items(), "table_name string, table_rows bigint"
    )
    is_frequent = col("key_rows") * 100 >= col("table_rows") * NEW_COLUMN_PERCENT
    has_live_column = any_of(
        (col("table_name") == table)
        & col("column_name").isin(list(get_column_types(schema)))
        for table, schema in live.items()
    )
    is_merged = any_of(
        (col("table_name") == table)
        & col("field_key").isin([key for keys in columns.values() for key in keys])
        for table, columns in memory.merged.items()
    )
    return (
        shapes.select("table_name", "n", inline("fields"))
        .groupBy("table_name", "field_key")
        .agg(F.sum("n").alias("key_rows"), bit_or("evidence").alias("evidence"))
        .join(column_names, "field_key")
        .join(broadcast(row_counts), "table_name")
        .where(is_frequent | has_live_column | is_merged)
        .withColumn("inferred_type", inferred_type(col("field_key"), col("evidence")))
    )


def _design_table(
    table: str,
    live_types: Mapping[str, str],
    merged: Mapping[str, Sequence[str]],
    keys: Sequence[Row],
) -> TableDesign:
    """Build a table design with existing columns in their current order, then new columns sorted by name."""
    merged_key_to_column = {
        key: name for name, source_keys in merged.items() for key in source_keys
    }
    sources = defaultdict(list)
    for key in keys:
        sources[merged_key_to_column.get(key.field_key, key.column_name)].append(key)

    columns = []
    for name in [*live_types, *sorted(sources.keys() - live_types.keys())]:
        evidence = reduce(or_, (key.evidence for key in sources[name]), 0)
        dtype = (
            widen_type(live_types[name], evidence)
            if name in live_types
            else sources[name][0].inferred_type
        )
        columns.append(
            ColumnDesign(
                name,
                dtype,
                tuple(merged.get(name) or (key.field_key for key in sources[name])),
            )
        )
    return TableDesign(table, tuple(columns))
