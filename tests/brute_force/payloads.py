import re
from datetime import datetime, timedelta, timezone

from tests.brute_force import values as v

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def payload_fields(tables):
    for row in tables["staging_raw"]:
        for key, value in v.members(row).items():
            scalar = None if isinstance(value, (dict, list)) else v.text(value)
            yield row.id, key, v.json_type(value), scalar, v.compact(value)


def key_presence(tables):
    key_groups = (
        "email",
        "item items customer_email customer",
        "name full_name email email_address plan",
        "user email rating score comment feedback",
    )
    return [
        (row.id, *(v.has_any(row, keys) for keys in key_groups))
        for row in tables["staging_raw"]
    ]


def alias_precedence(tables):
    for row in tables["staging_raw"]:
        user, email, address = (
            v.key_text(row, key) for key in ("user", "email", "email_address")
        )
        if (user, email, address) != (None, None, None):
            coalesced = (
                email,
                address or email,
                email or address,
                user or email,
                email if user is None else user,
            )
            yield row.id, *(text or None for text in coalesced)


def integer_casts(tables):
    for row in tables["staging_raw"]:
        for key in ("quantity", "price_cents", "age", "rating"):
            if (text := v.key_text(row, key)) is not None:
                yield row.id, key, text, v.integer(text), v.is_bad(text), v.integer(
                    text
                ) is None


def timestamp_typing(tables):
    for row in v.waiting(tables):
        for key in (
            "signed_up",
            "signup_date",
            "ordered_at",
            "order_date",
            "submitted_at",
            "timestamp",
        ):
            if text := v.key_text(row, key):
                try:
                    yield row.id, key, text, *_parse_timestamp(text)
                except ValueError:
                    yield row.id, key, text, "other", None


def _parse_timestamp(text):
    def match_pattern(pattern):
        return re.fullmatch(pattern, text, re.ASCII)

    if match_pattern(
        r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
    ):
        if abs(datetime.fromisoformat(text).utcoffset()) <= timedelta(hours=18):
            return "iso_time", datetime.fromisoformat(text)
    if match_pattern(r"\d{4}-\d\d-\d\d"):
        return "iso_date", datetime.fromisoformat(text + "T00:00Z")
    if match := match_pattern(r"(\w+) (\d\d?), (\d{4})"):
        return "words", datetime(
            int(match[3]),
            v.MONTHS.index(match[1]) + 1,
            int(match[2]),
            tzinfo=timezone.utc,
        )
    if match_pattern(r"\d{10}"):
        return "epoch_seconds", EPOCH + timedelta(seconds=int(text))
    if match_pattern(r"\d{13}"):
        return "epoch_millis", EPOCH + timedelta(milliseconds=int(text))
    raise ValueError(text)
