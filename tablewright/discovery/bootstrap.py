"""Bootstrap the initial table designs from a buffer of any size, merging alias keys into one column."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bit_or,
    broadcast,
    coalesce,
    col,
    inline,
)
from pyspark.sql.types import StructType

from tablewright.discovery.aliases import alias_pairs
from tablewright.discovery.entities import discover_entities
from tablewright.discovery.proposal import (
    NEW_COLUMN_PERCENT,
    KeyRegistry,
    Proposal,
    name_new_keys,
    propose_schema,
)
from tablewright.discovery.stems import count_typed_shapes, label_by_stem, with_stem
from tablewright.discovery.types import inferred_type, type_evidence
from tablewright.discovery.values import value_class
from tablewright.operators.components import union_find
from tablewright.operators.fields import with_members
from tablewright.plans.design import MAX_DESIGN_COLUMNS, ColumnDesign, TableDesign
from tablewright.runtime import (
    collect_bounded,
    run_in_parallel,
    materialize,
    create_local_df,
)

# Maps (entity, canonical key) to all of the field's keys, highest priority first.
_Fields = Mapping[tuple[str, str], tuple[str, ...]]
_ALIASES_SCHEMA = "entity string, first string, field_key string, better array<string>"


def propose_first_tables(
    rows: DataFrame, live: Mapping[str, StructType], memory: KeyRegistry = KeyRegistry()
) -> Proposal:
    """Propose initial tables from as few as ten records, preserving every value of each loaded record.

    Each entity gets a table of the same name. Alias keys are merged into one field, which is named after
    the first key in code point order and gives priority to the last, so `email_address` populates `email`.
    Fields populated in at least 1% of the records become columns, and all other values go to the overflow.
    If live tables already exist, `propose_schema` extends them and their merged columns are preserved.
    """
    if live:
        return replace(
            propose_schema(rows, live, memory, small_stems=True), rare_fields={}
        )

    spark = rows.sparkSession
    shapes = count_typed_shapes(
        with_stem(with_members(rows)), value_class=value_class, evidence=type_evidence
    )
    stems, new_names = run_in_parallel(
        spark,
        [
            partial(discover_entities, shapes, small_stems=True),
            partial(name_new_keys, shapes, memory),
        ],
    )
    labelled_shapes = materialize(label_by_stem(shapes, stems, "entity"))
    entity_counts = sorted(
        collect_bounded(
            stems.groupBy("entity").sum("stem_rows"), MAX_DESIGN_COLUMNS, "entities"
        )
    )
    merged_fields = _get_merged_fields(labelled_shapes)
    frequent_fields = (
        _count_fields(labelled_shapes, merged_fields)
        .join(
            broadcast(
                create_local_df(spark, entity_counts, "entity string, records bigint")
            ),
            "entity",
        )
        .where(col("filled") * 100 >= col("records") * NEW_COLUMN_PERCENT)
        .join(
            new_names if memory.names is None else new_names.unionByName(memory.names),
            "field_key",
        )
        .select(
            "entity",
            "column_name",
            inferred_type(col("field_key"), col("evidence")),
            "field_key",
        )
    )

    columns = defaultdict(list)
    rare_fields = defaultdict(list)
    for entity, name, data_type, key in sorted(
        collect_bounded(frequent_fields, MAX_DESIGN_COLUMNS, "columns in the proposal")
    ):
        columns[entity].append(
            ColumnDesign(name, data_type, merged_fields.pop((entity, key), (key,)))
        )
    for (entity, _), keys in merged_fields.items():
        rare_fields[entity].append(keys)
    designs = [
        TableDesign(entity, tuple(columns[entity])) for entity, _ in entity_counts
    ]
    stem_tables = stems.select("stem", col("entity").alias("table_name"), "stem_rows")
    return Proposal(designs, stem_tables, new_names, rare_fields)


def _get_merged_fields(shapes: DataFrame) -> dict[tuple[str, str], tuple[str, ...]]:
    pairs = collect_bounded(
        alias_pairs(shapes).where("should_merge"), MAX_DESIGN_COLUMNS, "aliases"
    )
    canonical_keys = union_find(
        ((pair.entity, pair.key_a), (pair.entity, pair.key_b)) for pair in pairs
    )
    fields = defaultdict(tuple)
    for (_, key), canonical_key in sorted(canonical_keys.items(), reverse=True):
        fields[canonical_key] += (key,)
    return dict(fields)


def _count_fields(shapes: DataFrame, merged_fields: _Fields) -> DataFrame:
    """Aggregate the `filled` count and type `evidence` per entity and field, coalescing aliases in priority order."""
    aliases = [
        (*field, key, keys[:rank])
        for field, keys in merged_fields.items()
        for rank, key in enumerate(keys)
    ]
    alias_lookup = create_local_df(shapes.sparkSession, aliases, _ALIASES_SCHEMA)
    populated_fields = F.filter(
        "fields", lambda field: field["value_class"].isNotNull()
    )
    return (
        shapes.select(
            "entity",
            "n",
            populated_fields["field_key"].alias("filled_keys"),
            inline(populated_fields),
        )
        .join(broadcast(alias_lookup), ["entity", "field_key"], "left")
        .where(~arrays_overlap("better", "filled_keys").eqNullSafe(True))
        .groupBy("entity", coalesce("first", "field_key").alias("field_key"))
        .agg(F.sum("n").alias("filled"), bit_or("evidence").alias("evidence"))
    )
