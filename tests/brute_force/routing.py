from tests.brute_force import designs as d
from tests.brute_force import loading
from tests.brute_force import values as v


def entity_route(tables):
    return [
        (row.id, entity)
        for row in v.waiting(tables)
        for entity in d.routes(row) or ["unrouted"]
    ]


def route_counts(tables):
    routes = [d.routes(row) or ["unrouted"] for row in v.waiting(tables)]
    for entity in (*d.ENTITY_NAMES, "unrouted"):
        matching_routes = [route for route in routes if entity in route]
        yield entity, len(matching_routes), sum(
            len(route) > 1 for route in matching_routes
        )


def cast_check(tables):
    for row in v.waiting(tables):
        for entity in d.routes(row):
            yield from (
                (row.id, entity, name, v.key_text(row, name))
                for name in d.find_uncastable_columns(row, entity)
            )


def row_verdicts(tables):
    return [
        (row.id, d.verdict(row), d.reason(row), len(d.routes(row)))
        for row in v.waiting(tables)
    ]


def classification_counts(tables):
    total = len(v.waiting(tables))
    rows_by_reason = v.group(v.waiting(tables), d.reason)
    for verdict, reason in (
        ("accepted", "ok"),
        ("rejected", "unrouted"),
        ("rejected", "cast_failed"),
    ):
        ids = [row.id for row in rows_by_reason[reason]]
        yield verdict, reason, len(ids), total, (
            len(ids) / total if total else None
        ), min(ids, default=None)


def unmapped_fields(tables):
    accepted_rows = [row for row in v.waiting(tables) if d.reason(row) == "ok"]
    for route, rows in v.group(
        accepted_rows, lambda row: tuple(sorted(d.routes(row)))
    ).items():
        mapped_keys = {key for entity in route for key in d.get_live_columns(entity)}
        mapped_keys |= {"email_address"} if "users" in route else set()
        for key in v.group_values_by_key(rows).keys() - mapped_keys:
            if ids := [row.id for row in rows if v.key_text(row, key)]:
                yield "+".join(route), key, len(ids), len(rows), min(ids)


def load_model_reconcile(tables):
    for entity in d.ENTITY_NAMES:
        load_emails = {row[0]: row[2] for row in d.load(v.waiting(tables), entity)}
        model_emails = {
            row[0]: row[2] for row in getattr(loading, f"model_{entity}")(tables)
        }
        for row_id, _ in dict(load_emails.items() ^ model_emails.items()).items():
            mismatch = (
                "load_only"
                if row_id not in model_emails
                else "model_only" if row_id not in load_emails else None
            )
            yield entity, row_id, mismatch or "email_differs", load_emails.get(
                row_id
            ), model_emails.get(row_id)
