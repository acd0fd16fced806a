from collections import Counter
from types import SimpleNamespace

from tests.brute_force.values import INVALID, compact, group, json_type, parse


def file_of(row):
    return row.bucket, row.object_name


def parsed(content):
    try:
        payload = parse(content.removeprefix(b"\xef\xbb\xbf").decode())
    except UnicodeDecodeError:
        payload = INVALID
    raw_text = content.decode(errors="replace") if payload is INVALID else None
    payload = {"_raw": raw_text} if payload is INVALID else payload
    return SimpleNamespace(
        is_json=raw_text is None,
        kind={"integer": "number", "decimal": "number"}.get(
            json_type(payload), json_type(payload)
        ),
        size=len(payload) if isinstance(payload, (dict, list)) else None,
        raw_text=raw_text,
        payload=compact(payload),
    )


def deliveries(tables):
    for row in sorted(tables["push_envelopes"], key=lambda row: row.delivery_id):
        delivery = SimpleNamespace(**vars(row), outcome="invalid", message_id="")
        body = parse(row.body)
        message = body.get("message") if isinstance(body, dict) else None
        if isinstance(message, dict) and isinstance(
            attributes := message.get("attributes", {}), dict
        ):
            string_fields = [
                message.get(name, "") for name in ("data", "messageId", "publishTime")
            ]
            if all(
                type(value) is str
                for value in [*string_fields, body.get("subscription", "")]
            ):
                delivery.message_id = message.get("messageId", "")
                delivery.bucket = attributes.get("bucketId", "")
                delivery.object_name = attributes.get("objectId", "")
                if attributes.get("eventType") != "OBJECT_FINALIZE":
                    delivery.outcome = "ignored"
                elif all(type(name) is str for name in file_of(delivery)):
                    delivery.outcome = "accepted"
        yield delivery


def uploads(tables):
    return [
        delivery for delivery in deliveries(tables) if delivery.outcome == "accepted"
    ]


def notification_decode(tables):
    return [
        (d.delivery_id, *file_of(d), "OBJECT_FINALIZE", d.message_id)
        for d in uploads(tables)
    ]


def delivery_outcomes(tables):
    seen_ids = set()
    totals = Counter()
    redelivery_counts = Counter()
    for delivery in deliveries(tables):
        group_key = (
            delivery.delivered_at.replace(minute=0, second=0, microsecond=0),
            delivery.outcome,
        )
        totals[group_key] += 1
        if delivery.outcome != "invalid" and delivery.message_id:
            redelivery_counts[group_key] += delivery.message_id in seen_ids
            seen_ids.add(delivery.message_id)
    return [
        (*group_key, count, redelivery_counts[group_key])
        for group_key, count in totals.items()
    ]


def payload_parse(tables):
    return [
        (*file_of(row), *vars(parsed(row.content)).values())
        for row in tables["bucket_objects"]
    ]


def build_staged_rows(tables):
    """Return the expected staging rows for objects with upload notifications, in ID order but without IDs."""
    payloads = {file_of(row): parsed(row.content) for row in tables["bucket_objects"]}
    return [
        (
            *object_key,
            min(d.delivered_at for d in notifications),
            "pending",
            result.is_json,
            result.kind,
            result.payload,
        )
        for object_key, notifications in group(uploads(tables), file_of).items()
        if (result := payloads.get(object_key))
    ]


def bucket_reconcile(tables):
    last_modified = {file_of(row): row.updated_at for row in tables["bucket_objects"]}
    notification_counts = Counter(map(file_of, uploads(tables)))
    staged = group(tables["staging_raw"], file_of)
    for object_key in last_modified.keys() | notification_counts.keys():
        if object_key not in last_modified:
            state = "done" if staged[object_key] else "missing"
        elif any(
            row.received_at and row.received_at >= last_modified[object_key]
            for row in staged[object_key]
        ):
            state = "leftover"
        else:
            state = "waiting" if notification_counts[object_key] else "unannounced"
        yield *object_key, state, notification_counts[object_key], len(
            staged[object_key]
        )


def staged_duplicates(tables):
    for object_key, rows in group(
        sorted(tables["staging_raw"], key=lambda row: row.id), file_of
    ).items():
        for n, row in enumerate(rows[1:], start=1):
            is_duplicate = any(
                row.raw_payload == earlier.raw_payload for earlier in rows[:n]
            )
            yield row.id, *object_key, rows[0].id, n + 1, (
                "repeat" if is_duplicate else "new_version"
            )
