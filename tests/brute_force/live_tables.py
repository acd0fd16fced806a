import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

from tests.brute_force import designs as d
from tests.brute_force import values as v
from tests.support.tables import column_names


def _group_by_source_id(tables, entity):
    rows_by_id = v.group(d.get_live_rows(tables, entity), lambda row: row["source_id"])
    rows_by_id.pop(None, None)
    return rows_by_id


def lineage_trace(tables):
    staged = {row.id: row for row in tables["staging_raw"]}
    live_tables = [_group_by_source_id(tables, e) for e in d.ENTITY_NAMES]
    for row_id in set(staged).union(*live_tables):
        counts = [len(table[row_id]) for table in live_tables]
        if row := staged.get(row_id):
            yield row_id, row.object_name, row.status, *counts, (
                "both" if any(counts) else "buffer"
            )
        else:
            object_names = {
                row["source_object"] for table in live_tables for row in table[row_id]
            } - {None}
            yield row_id, min(object_names, default=None), None, *counts, "live"


def live_deduplicate(tables):
    for entity in d.ENTITY_NAMES:
        for row_id, rows in _group_by_source_id(tables, entity).items():
            versions = {tuple(row.values()) for row in rows}
            yield entity, row_id, len(rows), len(versions), max(
                len(r) - r.count(None) for r in versions
            )


def order_lines_normalize(tables):
    def to_cents(price):
        if price is None or not re.fullmatch(r"-?[0-9]{1,15}(\.[0-9]{1,15})?", price):
            return None
        return int(Decimal(price + "e2").to_integral_value(ROUND_HALF_UP))

    for row in tables["prod_orders"]:
        items = v.parse(row.items)
        lineage = (row.source_id, row.source_object)
        if isinstance(items, list) and items:
            for n, item in enumerate(items, start=1):
                if isinstance(item, dict):
                    name, quantity, price = (
                        v.text(item.get(key)) for key in ("name", "qty", "price")
                    )
                    yield *lineage, n, name, v.integer(quantity), to_cents(price)
        elif row.item is not None:
            yield *lineage, 0, row.item, row.quantity, row.price_cents


def dependency_discover(tables):
    for entity in d.ENTITY_NAMES:
        rows = d.get_live_rows(tables, entity)
        for a, b in permutations(
            [
                name
                for name in column_names(f"prod_{entity}")
                if name not in d.JSON_COLUMNS
            ],
            2,
        ):
            if pairs := [
                (row[a], row[b])
                for row in rows
                if row[a] is not None and row[b] is not None
            ]:
                groups = v.group(pairs, lambda pair: pair[0])
                violation_count = sum(
                    len(group) - max(Counter(group).values())
                    for group in groups.values()
                )
                yield entity, a, b, len(pairs), len(
                    groups
                ), violation_count, 1 - violation_count / len(pairs)


def join_key_discover(tables):
    values = {
        (entity, name): {
            row[name] for row in d.get_live_rows(tables, entity) if row[name]
        }
        for entity in d.ENTITY_NAMES
        for name in ("source_object", *d.get_live_columns(entity))
        if d.get_live_type(name) == "text"
    }
    for a, b in permutations(values, 2):
        if a[0] != b[0] and (overlap_count := len(values[a] & values[b])):
            yield *a, *b, len(values[a]), len(
                values[b]
            ), overlap_count, overlap_count / len(values[a])
