"""Row-by-row reference logic for the built-in loads and models and the user-defined table spec."""

from tests.brute_force import values as v
from tests.support.tables import column_names

ENTITY_NAMES = ("orders", "users", "feedback")
INTEGER_COLUMNS = ("quantity", "price_cents", "age", "rating", "employee_count", "nps")
JSON_COLUMNS = ("items", "tags", "feature_flags")


def get_live_columns(entity):
    return column_names(f"prod_{entity}")[2:]


def get_live_type(column):
    return (
        "integer"
        if column in INTEGER_COLUMNS
        else "json" if column in JSON_COLUMNS else "text"
    )


def get_live_rows(tables, entity):
    return (
        [vars(row) for row in tables[f"prod_{entity}"]]
        if entity in ENTITY_NAMES
        else []
    )


def live_ids(tables, entity):
    return {row["source_id"] for row in get_live_rows(tables, entity)}


def resolve_email(row, entity):
    if entity == "orders":
        return v.key_text(row, "customer_email")
    return (
        v.key_text(row, "email_address" if entity == "users" else "user")
        or v.key_text(row, "email")
        or None
    )


def routes(row):
    return [entity for entity in ENTITY_NAMES if resolve_email(row, entity) is not None]


def find_uncastable_columns(row, entity):
    return [
        name
        for name in get_live_columns(entity)
        if name in INTEGER_COLUMNS and v.is_bad(v.key_text(row, name))
    ]


def reason(row):
    if any(find_uncastable_columns(row, entity) for entity in routes(row)):
        return "cast_failed"
    return "ok" if routes(row) else "unrouted"


def verdict(row):
    return "accepted" if reason(row) == "ok" else "rejected"


def load(rows, entity, extra_columns="", bigint_columns=()):
    columns = [*get_live_columns(entity)[1:], *extra_columns.split()]
    bit_widths = {
        name: 64 if name in bigint_columns else 32
        for name in columns
        if name in INTEGER_COLUMNS
    }
    for row in rows:
        if entity in routes(row) and not any(
            v.is_bad(v.key_text(row, name), bit_widths[name]) for name in bit_widths
        ):
            cells = {
                name: (v.key_json if name in JSON_COLUMNS else v.key_text)(row, name)
                for name in columns
            }
            cells |= {
                name: v.integer(cells[name], bit_widths[name]) for name in bit_widths
            }
            yield row.id, row.object_name, resolve_email(row, entity), *cells.values()


def get_spec_by_entity(tables):
    sorted_columns = sorted(
        tables["spec_columns"],
        key=lambda column: (column.column_no, column.column_name),
    )
    return dict(v.group(sorted_columns, lambda column: column.entity))


def get_spec_type(column):
    return column.column_type if column.column_type in ("integer", "json") else "text"


def source_key(row, column):
    """Return the column's first source key that is populated in the row, or None."""
    get_value = v.key_json if get_spec_type(column) == "json" else v.key_text
    return next((key for key in column.source_keys if get_value(row, key)), None)


def read_as(row, key, dtype):
    if dtype == "json":
        return v.key_json(row, key)
    return (
        v.integer(v.key_text(row, key)) if dtype == "integer" else v.key_text(row, key)
    )


def matches_table(row, columns):
    has_selector = any(
        key in v.members(row) for c in columns if c.is_selector for key in c.source_keys
    )
    return has_selector and all(
        source_key(row, c) is not None for c in columns if c.is_required
    )


def has_cast_failure(row, columns):
    texts = [
        v.key_text(row, source_key(row, c))
        for c in columns
        if get_spec_type(c) == "integer"
    ]
    return matches_table(row, columns) and any(map(v.is_bad, texts))


def extract_rows(tables, columns):
    """Yield (source ID, source object, values) for unprocessed rows that match the spec with no cast failures."""
    for row in v.waiting(tables):
        if matches_table(row, columns) and not has_cast_failure(row, columns):
            yield row.id, row.object_name, [
                read_as(row, source_key(row, c), get_spec_type(c)) for c in columns
            ]


def cast_column_value(row, column):
    value = row.get(column.column_name)
    if value is None or (
        get_spec_type(column) == "json" and column.column_name in JSON_COLUMNS
    ):
        return value
    return {"text": str, "integer": v.integer, "json": v.compact}[
        get_spec_type(column)
    ](str(value))


def backfill_rows(tables, entity, columns):
    for row in get_live_rows(tables, entity):
        yield row["source_id"], row["source_object"], [
            cast_column_value(row, column) for column in columns
        ]


def unpivot_to_cells(entity, columns, rows):
    for *lineage, cells in rows:
        for column, cell in zip(columns, cells):
            if cell is not None:
                value = (
                    (None, cell)
                    if get_spec_type(column) == "json"
                    else (str(cell), None)
                )
                yield entity, *lineage, column.column_name, *value


def round_trip_value(value, dtype):
    """Return a populated value as (text, JSON) after a round trip through a column of type `dtype`."""
    if isinstance(value, (list, dict)):
        return None, v.compact(value)
    return str(int(value)) if dtype in ("integer", "bigint") else v.text(value), None
