"""Build named tables and column descriptions from the schema-sized profiles collected by `designer`."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Row

from tablewright.learning.clustering import Clustering
from tablewright.learning.wording import describe_field
from tablewright.operators.components import union_find
from tablewright.plans.design import (
    BIGINT,
    INTEGER,
    JSON,
    TEXT,
    find_common_type,
    make_unique_name,
)

# Column roles. Depending on the role, `source_keys` holds a field's keys, a list's key, or a key family's prefix.
LINK = "link"
FIELD = "field"
ORIGINS = "origins"
OVERFLOW = "overflow"
POSITION = "position"
ELEMENT = "element"
FAMILY_KEY = "family_key"
FAMILY_VALUE = "family_value"

DRAFT_SCHEMA = """table_name string, parent_table string, column_no int, column_name string, column_type string, role string,
    source_keys array<string>, fill_rate double, description string"""

_DOMINANT_PERCENT = 85


class DraftProfiles(NamedTuple):
    """Profiling results used to build a draft schema.

    Attributes:
        tables: Names of the tables that records can be routed to.
        keys: One row per key that is frequent in its table.
        links: One row per key that is an alias of an `other` key in the same table.
        list_members: One row per member of the elements of a `list_key`.
        families: One row per key family, a large set of sparse keys in a table that share a `prefix`.
    """

    tables: Sequence[str]
    keys: Sequence[Row]
    links: Sequence[Row]
    list_members: Sequence[Row]
    families: Sequence[Row]


class _Column(NamedTuple):
    name: str
    type: str
    role: str
    source_keys: list[str]
    fill_rate: float
    description: str


def assign_table_names(
    clustering: Clustering,
    stems: Mapping[int, str],
    live_columns: Mapping[str, set[str]],
) -> list[str]:
    """Assign each cluster, largest first, to the best-matching table that has over half of its typical keys.

    A cluster with no match gets a new table, named after its most common file name stem.
    """
    keys_by_table = dict(sorted(live_columns.items()))
    table_names = [""] * len(clustering.centres)
    for cluster_no in sorted(
        range(len(table_names)), key=lambda i: -clustering.sizes[i]
    ):
        centre = set(clustering.centres[cluster_no])
        overlaps = {table: len(keys & centre) for table, keys in keys_by_table.items()}
        candidates = [
            table for table, count in overlaps.items() if 2 * count > len(centre)
        ]
        default_name = (
            stems.get(cluster_no, "record").removesuffix("s") + "s"
            if centre
            else "other_records"
        )
        table_names[cluster_no] = max(
            candidates, key=overlaps.get, default=default_name
        )
        keys_by_table.setdefault(table_names[cluster_no], centre)
    return table_names


def draft_columns(profiles: DraftProfiles) -> list[tuple]:
    """Return one `DRAFT_SCHEMA` row per column of the draft."""
    members_by_list: dict[str, list[Row]] = defaultdict(list)
    for member in sorted(profiles.list_members, key=_frequency_sort_key):
        members_by_list[member.list_key].append(member)
    fields = _merge_keys(profiles.keys, profiles.links)
    rows, table_names = [], set(profiles.tables)
    for table in sorted(table_names):
        list_fields = [
            field
            for field in fields.get(table, [])
            if _is_list(field[0], members_by_list)
        ]
        children = [
            (
                field[0].base,
                _design_list_table(
                    table, field[0], members_by_list[field[0].field_key]
                ),
            )
            for field in list_fields
        ]
        children += [
            _design_family_table(family)
            for family in sorted(profiles.families)
            if family.entity == table
        ]
        rows += _number_columns(
            table,
            None,
            _design_main_table(
                table, [f for f in fields.get(table, []) if f not in list_fields]
            ),
        )
        for suffix, columns in children:
            table_names.add(
                child_name := make_unique_name(f"{table}_{suffix}", table_names)
            )
            rows += _number_columns(child_name, table, columns)
    return rows


def _frequency_sort_key(key: Row) -> tuple[int, str]:
    return -key.present, key.field_key


def _merge_keys(
    keys: Sequence[Row], links: Sequence[Row]
) -> dict[str, list[list[Row]]]:
    """Group each table's keys into fields. A field is a list of alias keys, the most frequent first."""
    profiles = {(key.entity, key.field_key): key for key in keys}
    links = [link for link in links if (link.entity, link.other) in profiles]
    profiles |= {(link.entity, link.field_key): link for link in links}
    alias_pairs = [
        ((link.entity, link.field_key), (link.entity, link.other)) for link in links
    ]
    # Treat `<key>_address` as an alias of `<key>`, regardless of how often they co-occur.
    address_pairs = (
        ((table, key), (table, f"{key}_address")) for table, key in profiles
    )
    component_by_key = union_find(
        [*alias_pairs, *(pair for pair in address_pairs if pair[1] in profiles)]
    )

    fields_by_table: dict[str, dict[tuple, list[Row]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for key in sorted(profiles.values(), key=_frequency_sort_key):
        key_id = key.entity, key.field_key
        fields_by_table[key.entity][component_by_key.get(key_id, key_id)].append(key)
    return {table: list(fields.values()) for table, fields in fields_by_table.items()}


def _is_list(key: Row, members_by_list: Mapping[str, Sequence[Row]]) -> bool:
    return 2 * key.arrays > key.filled and key.field_key in members_by_list


def _design_main_table(table: str, fields: Sequence[Sequence[Row]]) -> list[_Column]:
    return [
        *(_design_field_column(field, table.removesuffix("s")) for field in fields),
        _Column(
            "sent_as",
            JSON,
            ORIGINS,
            [],
            1.0,
            "By column, the key its value came under, if not the first one.",
        ),
        _Column(
            "other_fields",
            JSON,
            OVERFLOW,
            [],
            1.0,
            "By key, every value that has no other place.",
        ),
    ]


def _design_list_table(table: str, key: Row, members: Sequence[Row]) -> list[_Column]:
    return [
        _Column(
            "position",
            INTEGER,
            POSITION,
            [],
            1.0,
            f"The element's place in {key.field_key}, from 1.",
        ),
        _Column(
            "element",
            JSON,
            ELEMENT,
            [key.field_key],
            1.0,
            f"The whole element, as the row of {table} sent it.",
        ),
        *(
            _design_field_column([member], key.base.removesuffix("s"))
            for member in members
        ),
    ]


def _design_family_table(family: Row) -> tuple[str, list[_Column]]:
    key_description = f"Which of the {family.key_count} keys that begin with {family.prefix!r} the value came under."
    value_type = (
        INTEGER if family.integers * 100 > family.filled * _DOMINANT_PERCENT else TEXT
    )
    return f"{family.prefix[:-1].lower()}_values", [
        _Column("name", TEXT, FAMILY_KEY, [family.prefix], 1.0, key_description),
        _Column(
            "value",
            value_type,
            FAMILY_VALUE,
            [],
            1.0,
            f"What the {family.entity.removesuffix('s')} had for that key.",
        ),
    ]


def _design_field_column(key_profiles: Sequence[Row], entity: str) -> _Column:
    """Design the column for a field's keys. Rare type mismatches go to the overflow column and do not affect its type."""
    main_key = key_profiles[0]
    populated_count = sum(key.filled for key in key_profiles)
    integer_count = sum(key.integers for key in key_profiles)
    column_type = (
        JSON
        if main_key.value_class == "json"
        else find_common_type(key.column_type for key in key_profiles if key.filled)
    )
    if (
        column_type == TEXT
        and integer_count * 100 > populated_count * _DOMINANT_PERCENT
    ):
        column_type = INTEGER
    # Prefer the alias that describes the values, e.g. `email` over `user`.
    name = next(
        (
            key.base
            for key in key_profiles
            if main_key.value_class == "email" and "mail" in key.base
        ),
        main_key.base,
    )
    keys = [key.field_key for key in key_profiles]
    return _Column(
        name,
        column_type,
        FIELD,
        keys,
        min(1.0, populated_count / main_key.total),
        describe_field(name, entity, main_key),
    )


def _number_columns(
    table: str, parent: str | None, columns: Sequence[_Column]
) -> Iterator[tuple]:
    lineage = [
        _Column(
            "source_id",
            BIGINT,
            LINK,
            [],
            1.0,
            "The buffer row that the record came from.",
        ),
        _Column(
            "source_object",
            TEXT,
            LINK,
            [],
            1.0,
            "The uploaded file that held the record.",
        ),
    ]
    used_names: set[str] = set()
    for position, column in enumerate([*lineage, *columns], start=1):
        used_names.add(name := make_unique_name(column.name, used_names))
        yield table, parent, position, *column._replace(name=name)
