"""Store a learned design, load waiting records into its tables, and read their values back.

Loading is lossless: no value is dropped or reformatted. Each column uses the first source key whose value it
can represent exactly, and `sent_as` tracks that key. Values that fit no column or child table go to `other_fields`.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform_values,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from tablewright.functions import documents, numbers, tokens
from tablewright.functions.columns import (
    any_of,
    column_named,
    null,
    evaluate_once,
    sql_string,
)
from tablewright.jobs import staging
from tablewright.learning import drafts
from tablewright.learning.clustering import Clustering
from tablewright.learning.designer import element_members, learn_design, parsed_records
from tablewright.operators.buffer import WAITING_STATUSES
from tablewright.operators.migrate import unpivot_table
from tablewright.plans.design import (
    BIGINT,
    INTEGER,
    JSON,
    LINEAGE,
    MAX_DESIGN_COLUMNS,
    TEXT,
    make_struct_field,
)
from tablewright.runtime import (
    collect_bounded,
    run_in_parallel,
    create_local_df,
    stashed,
    union_all,
)
from tablewright.sources.layout import (
    DRAFT_COLUMNS,
    DRAFT_ROUTES,
    LEARNED_PREFIX,
    LIVE_PREFIX,
)
from tablewright.sources.warehouse import Snapshot, Warehouse

_ROUTES_SCHEMA = "cluster_no int, typical_keys array<string>, table_name string"
_FIELDS_SCHEMA = "array<struct<column_name: string, column_type: string, source_keys: array<string>>>"
_VALUES_SCHEMA = """source_id bigint, field_key string, table_name string, place string, column_name string,
    text_value string, json_value string"""
# Maps each column type to the value types it can store, as inferred by `_narrowest_type`.
_COMPATIBLE_TYPES = {
    JSON: [JSON],
    INTEGER: [INTEGER],
    BIGINT: [INTEGER, BIGINT],
    TEXT: [TEXT, INTEGER, BIGINT],
}


@dataclass(frozen=True)
class _Table:
    name: str
    parent: str | None
    columns: Sequence[Row]

    @property
    def fields(self) -> list[Row]:
        return [column for column in self.columns if column.role == drafts.FIELD]

    def with_role(self, role: str) -> Row | None:
        return next((column for column in self.columns if column.role == role), None)


def parse_waiting_records(snapshot: Snapshot) -> AbstractContextManager[DataFrame]:
    """Parse the waiting rows once, so that a `with` block can reuse them to store a design and load its tables."""
    return parsed_records(_waiting(snapshot))


def store_learned_design(
    warehouse: Warehouse, records: DataFrame | None = None
) -> DataFrame:
    """Learn a design from the waiting rows and live tables, commit it to the warehouse, and return its description.

    Pass the result of `parse_waiting_records` as `records` to avoid parsing the rows again.
    """
    transaction = warehouse.begin()
    draft = learn_design(
        _waiting(transaction, records), transaction.read_all(LIVE_PREFIX)
    )
    routes = [
        (cluster_no, list(keys), table)
        for cluster_no, (keys, table) in enumerate(draft.routes)
    ]
    transaction.replace(DRAFT_COLUMNS, draft.columns.coalesce(1))
    transaction.replace(
        DRAFT_ROUTES,
        create_local_df(transaction.spark, routes, _ROUTES_SCHEMA).coalesce(1),
    )
    transaction.commit(
        "store_learned_design", tables=sorted({table for _, table in draft.routes})
    )
    return draft.describe()


def load_learned_tables(
    warehouse: Warehouse, records: DataFrame | None = None
) -> Snapshot:
    """Rebuild the `learned_*` tables from the waiting records using the stored design.

    Pass the result of `parse_waiting_records` as `records` to avoid parsing the rows again.
    """
    transaction = warehouse.begin()
    tables = _read_draft_tables(transaction)
    routes = sorted(transaction.read(DRAFT_ROUTES).collect())
    transaction.tables = {
        name: table
        for name, table in transaction.tables.items()
        if not name.startswith(LEARNED_PREFIX)
    }
    with (
        parsed_records(_waiting(transaction, records)) as parsed_df,
        stashed(
            _route_records(parsed_df, routes), partition_by="table_name"
        ) as routed_df,
    ):

        def write_table(table: _Table) -> None:
            source_df = routed_df.where(
                col("table_name") == (table.parent or table.name)
            )
            build_rows = _build_child_rows if table.parent else _build_main_rows
            transaction.replace(
                LEARNED_PREFIX + table.name, build_rows(source_df, table, tables)
            )

        run_in_parallel(
            transaction.spark,
            [partial(write_table, table) for table in tables.values()],
        )
    return transaction.commit("load_learned_tables", tables=list(tables))


def read_learned_values(snapshot: Snapshot) -> DataFrame:
    """Return one row per loaded record and populated key. `place` is its location: column, child or overflow."""
    value_dfs = [create_local_df(snapshot.spark, [], _VALUES_SCHEMA)]
    for table in _read_draft_tables(snapshot).values():
        table_df = snapshot.read(LEARNED_PREFIX + table.name)
        extractors = (
            {"child": _extract_child_values}
            if table.parent
            else {
                "column": _extract_column_values,
                "overflow": _extract_overflow_values,
            }
        )
        for location, extract in extractors.items():
            literals = {
                "table_name": lit(table.parent or table.name),
                "place": lit(location),
            }
            values_df = extract(table_df, table).withColumns(literals)
            value_dfs.append(
                values_df
                if location == "column"
                else values_df.withColumn("column_name", null("string"))
            )
    return union_all(df.select(value_dfs[0].columns) for df in value_dfs)


def _waiting(snapshot: Snapshot, records: DataFrame | None = None) -> DataFrame:
    return (
        staging.read_rows_to_parse(snapshot, *WAITING_STATUSES)
        if records is None
        else records
    )


def _route_records(records: DataFrame, routes: Sequence[Row]) -> DataFrame:
    clustering = Clustering([tuple(route.typical_keys) for route in routes], sizes=[])
    table_name = get(lit([route.table_name for route in routes]), "cluster_no")
    clustered_df = clustering.assign_records(
        records.withColumn("keys", map_keys("members"))
    )
    return clustered_df.select("id", "object_name", "members", table_name).toDF(
        *LINEAGE, "members", "table_name"
    )


def _read_draft_tables(snapshot: Snapshot) -> dict[str, _Table]:
    draft_rows = collect_bounded(
        snapshot.read(DRAFT_COLUMNS), MAX_DESIGN_COLUMNS, "columns"
    )
    columns_by_table = defaultdict(list)
    for column in sorted(draft_rows, key=lambda column: column.column_no):
        columns_by_table[column.table_name].append(column)
    return {
        name: _Table(name, columns[0].parent_table, columns)
        for name, columns in sorted(columns_by_table.items())
    }


def _narrowest_type(token: Column) -> Column:
    """Infer the narrowest column type that round-trips the value exactly. Return NULL for JSON null and ''."""
    number = tokens.to_integer(token, BIGINT)
    return (
        when(~tokens.is_populated(token), None)
        .when(tokens.is_container(token), JSON)
        .when(~tokens.may_be_number(token), TEXT)
        .when(~number.cast("string").eqNullSafe(tokens.to_scalar_text(token)), TEXT)
        .when(numbers.fits_int(number), INTEGER)
        .otherwise(BIGINT)
    )


def _belongs_to_child(
    child: _Table, parent: _Table, key: Column, token: Column
) -> Column:
    if element_column := child.with_role(drafts.ELEMENT):
        return (
            key.isin(element_column.source_keys)
            & tokens.is_array(token)
            & (token != "[]")
        )
    (prefix,), value_column = child.with_role(
        drafts.FAMILY_KEY
    ).source_keys, child.with_role(drafts.FAMILY_VALUE)
    parent_keys = [
        source_key
        for field in parent.fields
        for source_key in field.source_keys
        if source_key.startswith(prefix)
    ]
    return (
        key.startswith(prefix)
        & ~key.isin(parent_keys)
        & _narrowest_type(token).isin(_COMPATIBLE_TYPES[value_column.column_type])
    )


def _fields_literal(table: _Table) -> Column:
    """Encode the table's fields as one array literal, so expressions can iterate over it without growing per field."""
    return from_json(
        lit(json.dumps([field.asDict() for field in table.fields])), _FIELDS_SCHEMA
    )


def _first_compatible_key_sql(field: Row) -> str:
    """Build SQL that selects a field's first type-compatible source key, using the `types` map of narrowest types.

    A CASE expression supports codegen, whereas a loop over the fields is interpreted. It also takes only one JVM call.
    """
    compatible_types = ", ".join(
        f"'{value_type}'" for value_type in _COMPATIBLE_TYPES[field.column_type]
    )
    cases = (
        f"WHEN types[{key}] IN ({compatible_types}) THEN {key}"
        for key in map(sql_string, field.source_keys)
    )
    return f"CASE {' '.join(cases)} END"


def _build_typed_rows(
    rows: DataFrame, table: _Table, exprs_by_role: Mapping[str, Column]
) -> DataFrame:
    """Build typed rows from lineage and `members`. `exprs_by_role` fills the other columns and may reference `chosen`."""
    types = transform_values("members", lambda _, token: _narrowest_type(token))
    texts = transform_values("members", lambda _, token: tokens.to_text(token))
    chosen_keys = F.expr(
        f"array({', '.join(map(_first_compatible_key_sql, table.fields))})"
    ).cast("array<string>")
    resolved_df = rows.withColumn("types", types).withColumns(
        {"chosen": chosen_keys, "texts": texts}
    )
    projected_df = resolved_df.select(
        *LINEAGE,
        "chosen",
        "texts",
        *(expr.alias(role) for role, expr in exprs_by_role.items()),
    )
    source_exprs = {
        field.column_name: f"texts[chosen[{i}]]" for i, field in enumerate(table.fields)
    }
    source_exprs |= dict(zip(LINEAGE, LINEAGE))
    schema = StructType(
        [
            make_struct_field(column.column_name, column.column_type)
            for column in table.columns
        ]
    )
    cast_exprs = (
        f"CAST({source_exprs.get(column.column_name, column.role)} AS {field.dataType.simpleString()})"
        for column, field in zip(table.columns, schema)
    )
    return projected_df.selectExpr(*cast_exprs).toDF(*schema.names).to(schema)


def _build_main_rows(
    records: DataFrame, table: _Table, tables: Mapping[str, _Table]
) -> DataFrame:
    def is_overflow(key: Column, token: Column) -> Column:
        in_child = any_of(
            _belongs_to_child(child, table, key, token)
            for child in tables.values()
            if child.parent == table.name
        )
        return (
            tokens.is_populated(token)
            & ~array_contains("chosen", key).eqNullSafe(True)
            & ~in_child
        )

    def build_origin_entry(field: Column, key: Column) -> Column:
        return when(key != field["source_keys"][0], struct(field["column_name"], key))

    origins = to_json(
        map_from_entries(
            array_compact(
                zip_with(_fields_literal(table), "chosen", build_origin_entry)
            )
        )
    )
    all_keys_mapped = size(array_compact("chosen")) == size("members")
    overflow = when(all_keys_mapped, "{}").otherwise(
        documents.to_json_object(map_filter("members", is_overflow))
    )
    return _build_typed_rows(
        records, table, {drafts.ORIGINS: origins, drafts.OVERFLOW: overflow}
    )


def _build_child_rows(
    records: DataFrame, table: _Table, tables: Mapping[str, _Table]
) -> DataFrame:
    key, token = col("key"), col("token")
    fields_df = records.select(*LINEAGE, explode("members").alias("key", "token"))
    values_df = fields_df.where(
        _belongs_to_child(table, tables[table.parent], key, token)
    )
    if table.with_role(drafts.ELEMENT):
        values_df = values_df.select(
            *LINEAGE, posexplode(documents.nested_elements(token)).alias("key", "token")
        )
        exprs_by_role = {
            drafts.POSITION: key + 1,
            drafts.ELEMENT: tokens.to_json(token),
        }
    else:
        exprs_by_role = {
            drafts.FAMILY_KEY: key,
            drafts.FAMILY_VALUE: tokens.to_text(token),
        }
    return _build_typed_rows(
        values_df.withColumn("members", evaluate_once(element_members(token))),
        table,
        exprs_by_role,
    )


def _extract_column_values(rows: DataFrame, table: _Table) -> DataFrame:
    origins_name = table.with_role(drafts.ORIGINS).column_name
    field_names = [field.column_name for field in table.fields]
    fields = _fields_literal(table)
    column_name = col("column_name")
    default_key = map_from_arrays(fields["column_name"], fields["source_keys"])[
        column_name
    ][0]
    sent_as = from_json(
        nullif(column_named(origins_name), lit("{}")), "map<string, string>"
    ).alias("_sent_as")
    unpivoted_df = unpivot_table(
        rows.select(*LINEAGE, *map(column_named, field_names), sent_as),
        table.name,
        "_sent_as",
    )
    return unpivoted_df.withColumn(
        "field_key", coalesce(col("_sent_as")[column_name], default_key)
    )


def _extract_overflow_values(rows: DataFrame, table: _Table) -> DataFrame:
    members = documents.members(
        column_named(table.with_role(drafts.OVERFLOW).column_name)
    )
    values_df = rows.select("source_id", explode(members).alias("field_key", "token"))
    return values_df.select(
        "source_id", "field_key", *tokens.text_or_json(col("token"))
    )


def _extract_child_values(rows: DataFrame, table: _Table) -> DataFrame:
    columns_by_role = {
        column.role: column_named(column.column_name) for column in table.columns
    }
    if element_column := table.with_role(drafts.ELEMENT):
        indexed_element = struct(
            columns_by_role[drafts.POSITION],
            columns_by_role[drafts.ELEMENT].alias("json"),
        )
        json_array = concat(
            lit("["),
            array_join(sort_array(collect_list(indexed_element))["json"], ","),
            lit("]"),
        )
        values_df = rows.groupBy("source_id").agg(
            lit(element_column.source_keys[0]), null("string"), json_array
        )
    else:
        text = columns_by_role[drafts.FAMILY_VALUE].cast("string")
        values_df = rows.select(
            "source_id", columns_by_role[drafts.FAMILY_KEY], text, null("string")
        )
    return values_df.toDF("source_id", "field_key", "text_value", "json_value")
