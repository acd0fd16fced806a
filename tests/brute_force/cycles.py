from collections import Counter

from tests.brute_force import designs as d
from tests.brute_force import entities, profiling
from tests.brute_force import values as v
from tests.brute_force.releases import build_proposal


def pending_gate(tables):
    count = len(v.filter_by_status(tables, "pending"))
    return [(count, 10, "buffered" if count < 10 else "ready")]


def staging_sample(tables):
    return [
        (row.id, row.object_name, row.raw_payload) for row in v.waiting(tables)[:50]
    ]


def staging_claim(tables):
    rows = enumerate(v.waiting(tables), start=1)
    return [
        (row.id, row.bucket, row.object_name, row.status == "pending", n)
        for n, row in rows
    ]


def get_marked_ids(tables, mark):
    return {row.staging_id for row in tables["settle_marks"] if row.mark == mark}


def staging_settle(tables):
    accepted_ids = get_marked_ids(tables, "accepted")
    rejected_ids = get_marked_ids(tables, "rejected")
    for row in tables["staging_raw"]:
        if row.id not in accepted_ids:
            yield tuple(
                (
                    vars(row)
                    | ({"status": "rejected"} if row.id in rejected_ids else {})
                ).values()
            )


def rejected_retry(tables):
    spec = d.get_spec_by_entity(tables)
    for row in v.filter_by_status(tables, "rejected"):
        matched_entities = sorted(
            entity for entity in spec if d.matches_table(row, spec[entity])
        )
        if not matched_entities:
            yield row.id, matched_entities, "unrouted", "rejected"
        elif any(d.has_cast_failure(row, columns) for columns in spec.values()):
            yield row.id, matched_entities, "cast_failed", "rejected"
        else:
            yield row.id, matched_entities, "recovered", "pending"


def cycle_run(tables):
    pending_count = len(v.filter_by_status(tables, "pending"))
    status = (
        "complete"
        if pending_count >= 10
        else "buffered" if pending_count else "no_rows"
    )
    claimed = v.waiting(tables) if status == "complete" else []
    accepted = [row for row in claimed if d.reason(row) == "ok"]
    totals = (
        len(claimed),
        len(accepted),
        len(claimed) - len(accepted),
        len(tables["staging_raw"]) - len(accepted),
    )
    for entity in d.ENTITY_NAMES:
        ids = {row.id for row in accepted if entity in d.routes(row)}
        live_ids = d.live_ids(tables, entity)
        live_count = len(d.get_live_rows(tables, entity))
        yield entity, live_count, len(ids - live_ids), len(
            ids & live_ids
        ), live_count + len(ids - live_ids), *totals, status


def cycle_run_discovered(tables):
    proposal = build_proposal(tables)
    rejected_count = len(v.waiting(tables)) - sum(
        len(rows) for rows, _ in proposal.values()
    )
    for table, (rows, columns) in proposal.items():
        live_ids = d.live_ids(tables, table)
        new_rows = [row for row in rows if row.id not in live_ids]
        cell_count = sum(
            bool(v.key_text(row, key)) for row in new_rows for _, _, _, key in columns
        )
        yield table, len(columns), len(d.get_live_rows(tables, table)), len(
            new_rows
        ), len(rows) - len(new_rows), cell_count, rejected_count


def cycle_bootstrap(tables):
    merges = {
        (pair[0], frozenset(pair[1:3]))
        for pair in entities.alias_discover(tables, small_stems=True)
        if pair[-1]
    }
    for entity, rows in entities.group_records_by_entity(
        tables, small_stems=True
    ).items():
        aliased_keys = {
            key
            for merge_entity, keys in merges
            if merge_entity == entity
            for key in keys
        }
        groups = profiling.find_connected_components(
            aliased_keys, lambda a, b: (entity, frozenset((a, b))) in merges
        )
        canonical_keys = {key: min(keys) for keys in groups for key in keys}
        cells = {
            (canonical_keys.get(key, key), row.id): value
            for row in (rows if entity is not None else [])
            for key, value in sorted(v.members(row).items())
            if v.text(value)
        }
        for field, field_cells in v.group(cells, lambda cell: cell[0]).items():
            has_column = len(field_cells) * 100 >= len(rows)
            dtype = (
                profiling.column_type(field, [cells[cell] for cell in field_cells])
                if has_column
                else "overflow"
            )
            yield from (
                (entity, cell[1], field, dtype, *d.round_trip_value(cells[cell], dtype))
                for cell in field_cells
            )


def cycle_resume(tables):
    live_counts = Counter(
        (row["source_id"], e)
        for e in d.ENTITY_NAMES
        for row in d.get_live_rows(tables, e)
    )
    for row in v.filter_by_status(tables, "processing"):
        for entity in d.routes(row) or ["unrouted"]:
            live_count = live_counts[row.id, entity]
            if d.reason(row) != "ok":
                yield row.id, entity, "rejected", live_count
            else:
                yield row.id, entity, (
                    "already_loaded" if live_count else "loaded"
                ), live_count or 1


def cycle_batch_policy(tables):
    pending = v.filter_by_status(tables, "pending")
    for batch_index in range(len(pending) // 10):
        batch = pending[batch_index * 10 : batch_index * 10 + 10]
        failed_entities = {
            entity
            for row in batch
            for entity in d.routes(row)
            if d.find_uncastable_columns(row, entity)
        }
        successful_routes = [set(d.routes(row)) - failed_entities for row in batch]
        loaded_counts = [
            sum(entity in targets for targets in successful_routes)
            for entity in d.ENTITY_NAMES
        ]
        outcome = (
            ("rejected", 0)
            if len(failed_entities) == 3
            else ("accepted", successful_routes.count(set()))
        )
        yield batch_index + 1, batch[0].id, batch[-1].id, *loaded_counts, len(
            failed_entities
        ), *outcome
