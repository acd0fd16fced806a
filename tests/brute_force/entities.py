import re
from functools import cache
from itertools import combinations

from tests.brute_force import designs as d
from tests.brute_force import values as v
from tests.brute_force.profiling import (
    column_type,
    find_connected_components,
    count_value_classes,
)


def stem_of(row):
    name = re.sub(r"\.[A-Za-z]+\Z", "", row.object_name.split("/")[-1])
    return v.ascii_lower(name.rstrip("0123456789 -_").lstrip("._"))


def stem_profile(tables):
    for stem, rows in v.group(v.records(tables), stem_of).items():
        for key, values in v.group_values_by_key(rows).items():
            yield stem, key, len(values), len(rows), len(values) / len(rows)


def _has_key_overlap(a, b):
    return bool(a & b) and 2 * len(a & b) >= min(len(a), len(b))


@cache
def _discover_entities(tables, small_stems=False):
    """Cluster filename stems by key overlap and return {entity: {stem: core keys}}."""
    row_counts = {}
    core_keys = {}
    total_rows = len(v.records(tables))
    for stem, key, key_rows, stem_rows, _ in stem_profile(tables):
        if stem_rows >= 10 or (small_stems and 10 * stem_rows >= total_rows):
            row_counts[stem] = stem_rows
            core_keys.setdefault(stem, set()).update(
                [key] if 4 * key_rows >= stem_rows else []
            )
    clusters = find_connected_components(
        core_keys, lambda a, b: _has_key_overlap(core_keys[a], core_keys[b])
    )
    return {
        v.most_common({s: row_counts[s] for s in stems}): {
            s: core_keys[s] for s in stems
        }
        for stems in clusters
    }


def group_records_by_entity(tables, small_stems=False):
    entity_by_stem = {
        stem: entity
        for entity, stems in _discover_entities(tables, small_stems).items()
        for stem in stems
    }
    return v.group(v.records(tables), lambda row: entity_by_stem.get(stem_of(row)))


def entity_discover(tables):
    return [
        (row.id, stem_of(row), entity)
        for entity, rows in group_records_by_entity(tables).items()
        for row in rows
    ]


def entity_match_live(tables, live_schemas=None):
    records, live_schemas = group_records_by_entity(tables), live_schemas or {
        table: d.get_live_columns(table) for table in d.ENTITY_NAMES
    }
    for entity, stems in _discover_entities(tables).items():
        keys, columns = set().union(*stems.values()), {
            table: set(names) for table, names in live_schemas.items()
        }
        overlap_counts = {
            table: len(keys & names)
            for table, names in columns.items()
            if _has_key_overlap(keys, names)
        }
        table = v.most_common(overlap_counts) if overlap_counts else f"new_{entity}"
        yield entity, table, bool(overlap_counts), overlap_counts.get(table, 0), len(
            stems
        ), len(records[entity])


def alias_discover(tables, small_stems=False):
    def tokenize(key):
        return set(re.findall("[a-z0-9]+", v.ascii_lower(key)))

    for entity, rows in group_records_by_entity(tables, small_stems).items():
        class_counts = {
            k: count_value_classes(values)
            for k, values in v.group_values_by_key(rows).items()
            if len(values) * 20 >= len(rows)
        }
        top_class = {
            key: v.most_common(counts)
            for key, counts in class_counts.items()
            if counts and entity is not None
        }
        for a, b in combinations(sorted(top_class), 2):
            presence_counts = [
                (a in v.members(row)) + (b in v.members(row)) for row in rows
            ]
            both_count = presence_counts.count(2)
            either_count = len(rows) - presence_counts.count(0)
            if (
                top_class[a] == top_class[b]
                and both_count * 50 <= len(rows)
                and either_count * 20 >= len(rows) * 19
            ):
                should_merge = top_class[a] == "email" or bool(
                    tokenize(a) & tokenize(b)
                )
                yield entity, a, b, top_class[a], both_count, either_count / len(
                    rows
                ), should_merge


def child_tables_discovered(tables):
    def extend_path(path, key):
        return (
            path
            + "."
            + key.replace("\\", "\\\\").replace(".", "\\.").replace("[", "\\[")
        )

    def flatten(value, path, table_path, positions):
        if isinstance(value, list):
            for n, item in enumerate(value, 1):
                yield from flatten(item, path + "[]", path + "[]", [*positions, str(n)])
        elif isinstance(value, dict):
            for key, item in value.items():
                yield from flatten(item, extend_path(path, key), table_path, positions)
        elif v.text(value):
            yield table_path, ".".join(positions), path, value

    cells = [
        (entity, row.id, *scalar)
        for entity, rows in group_records_by_entity(tables).items()
        for row in rows
        for key, value in v.members(row).items()
        if entity is not None and isinstance(value, (list, dict))
        for scalar in flatten(value, extend_path("$", key), extend_path("$", key), [])
    ]
    for column_cells in v.group(cells, lambda cell: (cell[0], cell[4])).values():
        dtype = column_type("", [cell[5] for cell in column_cells])
        yield from (
            (*cell[:5], dtype, d.round_trip_value(cell[5], dtype)[0])
            for cell in column_cells
        )


def labels(tables):
    """Return (label, is_test) by staging ID, for IDs labelled with exactly one distinct entity."""
    labels_by_id = {}
    for row_id, rows in v.group(
        tables["record_labels"], lambda row: row.staging_id
    ).items():
        if len(distinct_labels := {row.entity for row in rows} - {None}) == 1:
            labels_by_id[row_id] = distinct_labels.pop(), any(
                row.is_test for row in rows
            )
    return labels_by_id
