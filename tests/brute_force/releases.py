from collections import Counter
from types import SimpleNamespace

from tests.brute_force import designs as d
from tests.brute_force import entities, intake, profiling
from tests.brute_force import values as v

LINEAGE_COLUMNS = [("source_id", "bigint"), ("source_object", "text")]


def live_table_state(tables):
    row_counts = {
        entity: len(d.get_live_rows(tables, entity)) for entity in d.ENTITY_NAMES
    }
    state = "PROD_HAS_DATA" if any(row_counts.values()) else "PROD_TABLES_EMPTY"
    return [
        (f"prod_{entity}", entity, count, sum(row_counts.values()), state)
        for entity, count in row_counts.items()
    ]


def build_proposal(tables, live_types=None, source_keys=None):
    """Map each proposed table to (records, columns), where a column is (name, type, origin, source key)."""
    live_types = live_types or _get_live_types()
    source_keys = source_keys or {
        name: key for key, name, _ in profiling.column_naming(tables)
    }
    records_by_entity = entities.group_records_by_entity(tables)
    records_by_table = {table: [] for table in live_types}
    for entity, table, *_ in entities.entity_match_live(tables, live_types):
        records_by_table.setdefault(table, []).extend(records_by_entity[entity])
    proposal = {}
    for table, rows in records_by_table.items():
        values_by_key, live_schema = v.group_values_by_key(rows), live_types.get(
            table, {}
        )
        columns = [(*column, "lineage", None) for column in LINEAGE_COLUMNS]
        for name, dtype in live_schema.items():
            texts = [
                v.text(value) for value in values_by_key.get(source_keys.get(name), [])
            ]
            if dtype in ("integer", "bigint") and any(map(v.is_bad, texts)):
                dtype = (
                    "text" if any(v.is_bad(text, 64) for text in texts) else "bigint"
                )
            columns.append((name, dtype, "live", source_keys[name] if texts else None))
        for name, key in sorted(source_keys.items()):
            if (
                name not in live_schema
                and key in values_by_key
                and len(values_by_key[key]) * 100 >= len(rows)
            ):
                columns.append(
                    (name, profiling.column_type(key, values_by_key[key]), "new", key)
                )
        proposal[table] = rows, columns
    return proposal


class StatusFilteredTables:
    """A view of a dataset that exposes only the staging rows with the given status."""

    def __init__(self, tables, status):
        self.rows = v.filter_by_status(tables, status)

    def __getitem__(self, _):
        return self.rows


def apply_proposal(existing_tables, proposal):
    """Return each table's rows as dicts, appending the proposed records that are not already stored."""
    tables = {}
    for table, (records, columns) in proposal.items():
        existing_ids = {row["source_id"] for row in existing_tables.get(table, [])}
        tables[table] = existing_tables.get(table, []) + [
            {name: v.key_text(row, key) or None for name, _, _, key in columns}
            | {"source_id": row.id, "source_object": row.object_name}
            for row in records
            if row.id not in existing_ids
        ]
    return tables


def count_non_null(rows, column_name):
    return sum(row.get(column_name) is not None for row in rows)


def proposal_review(tables):
    accepted_rows = [
        row for row in v.filter_by_status(tables, "processing") if d.reason(row) == "ok"
    ]
    baseline_tables = {}
    for entity, types in _get_live_types().items():
        existing_ids, column_names = d.live_ids(tables, entity), [
            *dict(LINEAGE_COLUMNS),
            *types,
        ]
        loaded_rows = [
            dict(zip(column_names, row))
            for row in d.load(accepted_rows, entity)
            if row[0] not in existing_ids
        ]
        baseline_tables[entity] = d.get_live_rows(tables, entity) + loaded_rows
    proposal = build_proposal(StatusFilteredTables(tables, "pending"))
    for table, rows in apply_proposal(baseline_tables, proposal).items():
        live_rows, new_schema = d.get_live_rows(tables, table), {
            name: dtype for name, dtype, *_ in proposal[table][1]
        }
        old_schema = (
            dict(LINEAGE_COLUMNS) | _get_live_types()[table]
            if table in d.ENTITY_NAMES
            else {}
        )
        status = (
            "NEW"
            if not old_schema
            else "UNCHANGED" if old_schema == new_schema else "MODIFIED"
        )
        for name, dtype in new_schema.items():
            change = (
                "added"
                if name not in old_schema
                else "same" if old_schema[name] == dtype else "retyped"
            )
            non_null_counts = (
                count_non_null(snapshot, name) for snapshot in (live_rows, rows, rows)
            )
            yield table, name, old_schema.get(name), dtype, change, status, len(
                live_rows
            ), len(rows), len(rows), *non_null_counts


def schema_propose(tables):
    for table, (_, columns) in build_proposal(tables).items():
        yield from (
            (table, name, position, dtype, origin)
            for position, (name, dtype, origin, _) in enumerate(columns, 1)
        )


def _get_live_types():
    return {
        entity: {name: d.get_live_type(name) for name in d.get_live_columns(entity)}
        for entity in d.ENTITY_NAMES
    }


def _get_spec_types(tables):
    return {
        entity: {c.column_name: d.get_spec_type(c) for c in columns}
        for entity, columns in d.get_spec_by_entity(tables).items()
    }


def schema_describe(tables):
    for prefix, schemas in (
        ("prod_", _get_live_types()),
        ("dev_", _get_spec_types(tables)),
    ):
        for entity, types in schemas.items():
            yield from (
                (prefix + entity, position, *column, True)
                for position, column in enumerate([*LINEAGE_COLUMNS, *types.items()], 1)
            )


def schema_diff(tables):
    for entity in {*d.ENTITY_NAMES, *d.get_spec_by_entity(tables)}:
        old_schema = _get_live_types().get(entity, {})
        new_schema = _get_spec_types(tables).get(entity, {})
        status = (
            "NEW"
            if not old_schema
            else (
                "DROPPED"
                if not new_schema
                else "UNCHANGED" if old_schema == new_schema else "MODIFIED"
            )
        )
        for name in old_schema.keys() | new_schema.keys():
            change = (
                "added"
                if name not in old_schema
                else "dropped" if name not in new_schema else "retyped"
            )
            types = old_schema.get(name), new_schema.get(name)
            yield entity, name, *types, (
                "same" if types[0] == types[1] else change
            ), status


def review_summary(tables):
    for entity, diff in v.group(schema_diff(tables), lambda row: row[0]).items():
        columns, change_counts = d.get_spec_by_entity(tables).get(entity, []), Counter(
            row[4] for row in diff
        )
        yield (
            entity,
            diff[0][5],
            [column.column_name for column in columns],
            *(change_counts[change] for change in ("added", "dropped", "retyped")),
            len(d.get_live_rows(tables, entity)) if columns else 0,
            len(list(d.extract_rows(tables, columns))),
            sum(d.has_cast_failure(row, columns) for row in v.waiting(tables)),
        )


def _build_released_rows(tables, entity, columns):
    existing_ids = d.live_ids(tables, entity)
    backfilled_rows = [
        (*row, "backfill") for row in d.backfill_rows(tables, entity, columns)
    ]
    return backfilled_rows + [
        (*row, "load")
        for row in d.extract_rows(tables, columns)
        if row[0] not in existing_ids
    ]


def data_dictionary(tables):
    for entity, columns in d.get_spec_by_entity(tables).items():
        rows = [
            (row_id, name, *cells)
            for row_id, name, cells, _ in _build_released_rows(tables, entity, columns)
        ]
        column_metadata = [
            (*LINEAGE_COLUMNS[0], ["id"]),
            (*LINEAGE_COLUMNS[1], ["object_name"]),
        ]
        column_metadata += [
            (c.column_name, d.get_spec_type(c), c.source_keys) for c in columns
        ]
        for index, column in enumerate(column_metadata):
            non_null_count = sum(row[index] is not None for row in rows)
            yield entity, index + 1, *column, len(rows), non_null_count, (
                non_null_count / len(rows) if rows else None
            )


def release_audit(tables):
    for entity in d.ENTITY_NAMES:
        spec_columns = {
            column.column_name: column
            for column in d.get_spec_by_entity(tables).get(entity, [])
        }
        for name in d.get_live_columns(entity):
            rows = [
                row for row in d.get_live_rows(tables, entity) if row[name] is not None
            ]
            lost_rows = [
                row
                for row in rows
                if name not in spec_columns
                or d.cast_column_value(row, spec_columns[name]) is None
            ]
            cause = (
                "type_narrowed"
                if name in spec_columns
                else "column_dropped" if spec_columns else "table_dropped"
            )
            example_id = min(
                {row["source_id"] for row in lost_rows} - {None}, default=None
            )
            yield entity, name, len(rows), len(rows) - len(lost_rows), len(lost_rows), (
                cause if lost_rows else "none"
            ), example_id


def migration_backfill(tables):
    for entity, columns in d.get_spec_by_entity(tables).items():
        yield from d.unpivot_to_cells(
            entity, columns, d.backfill_rows(tables, entity, columns)
        )


def merge_release(tables):
    for entity, columns in d.get_spec_by_entity(tables).items():
        for *lineage, cells, origin in _build_released_rows(tables, entity, columns):
            yield f"prod_{entity}", *lineage, origin, sum(
                cell is not None for cell in cells
            )


def first_release(tables):
    """Yield the rows published by releasing the announced uploads, excluding their ids."""
    staged_rows = [
        SimpleNamespace(object_name=row[1], raw_payload=row[-1])
        for row in intake.build_staged_rows(tables)
    ]
    for row in staged_rows if len(staged_rows) >= 10 else []:
        for entity in d.routes(row) if d.reason(row) == "ok" else []:
            integer_values = (
                (
                    v.integer(v.key_text(row, name))
                    if name in d.get_live_columns(entity)
                    else None
                )
                for name in ("quantity", "price_cents", "age", "rating")
            )
            yield f"prod_{entity}", row.object_name, d.resolve_email(
                row, entity
            ), *integer_values
