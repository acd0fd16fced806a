"""A small edge-case dataset. All names, email addresses and malformed strings are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from random import Random

from tests.support.tables import envelope

START = datetime(2026, 6, 1, 21, 30, tzinfo=timezone.utc)

# Values are raw JSON text, to cover number formats that Python's serializer would not emit.
NUMBERS = (
    '1 1 2 2 3 3 4 5 0 -7 "3" "+4" "007" "\\t3\\u0020" "" null 2.0 2.50 1e2 -0 true "n/a" "\\u0020" "1,200"'
    ' 2147483647 2147483648 -2147483648 9223372036854775808 "\\u00013" "3\\n" "٣" [1] {"n":1.10}'
).split()
EMAILS = [
    *['"hot@shop.example"'] * 5,
    *(f'"person{n}@shop.example"' for n in range(30)),
    *[
        '"Hot@shop.example"',
        '" hot@shop.example"',
        '""',
        '""',
        '" "',
        "null",
        "null",
        "17",
        '["a@b.c"]',
    ],
]
TEXTS = [
    *(
        json.dumps(text)
        for text in (
            "plain",
            "",
            " ",
            "null",
            "[1]",
            "{}",
            "true",
            "12",
            'a "b" \\',
            "é🙂",
        )
    ),
    *(
        json.dumps(text)
        for text in (
            "trail ",
            "a@b.c",
            "@b.c",
            "a@b",
            "a@@b.c",
            "a@b .c",
            '": ',
            "${env:HOME}",
        )
    ),
    *[
        "null",
        "false",
        "12345678.50",
        '{"b": [1.0, "x y", null], "a": {}}',
        "[ ]",
        '["\\"", "\\\\", " "]',
    ],
]
DATES = [
    *(
        json.dumps(text)
        for text in (
            *(
                "2026-06-05",
                "2026-02-30",
                "0000-01-01",
                "1500-03-01",
                "2026-06-05 ",
                "2026-06-05\n",
                "",
                "10/05/2026",
            ),
            *(
                "2026-06-05T10:11:12Z",
                "2026-06-05T10:11:12.123456+05:45",
                "2026-06-05T24:00:00Z",
            ),
            *(
                "2026-06-05T10:11:60Z",
                "2026-06-05T10:11:12-18:00",
                "2026-06-05T10:11:12+18:01",
            ),
            *(
                "2026-06-05T10:11:12",
                "2026-06-05T10:11:12.1234567Z",
                "2026-06-05T10:11:12.5Z",
            ),
            *(
                "June 5, 2026",
                "February 29, 2024",
                "February 29, 2026",
                "june 5, 2026",
                "May 00, 2026",
                "1780273877",
            ),
        )
    ),
    *["1780273877", "1780273877123", "178027387", "null"],
]
ITEMS = [
    '[{"qty": 2, "name": "lamp", "price": 19.995}, 7, {"qty": "x", "name": {"a": 1.0}, "price": "-0.005"}]',
    '[{"qty": " 3", "price": 1e2}, {}, null, {"name": "", "price": 999999999999999.999}]',
    *["[]", "[1]", "null", '""', '"[1]"', '{"qty": 1}'],
]
EDGE_CASE_KEYS = [
    *(
        "",
        " email",
        "Email",
        "EMAIL",
        "e.mail",
        "e-mail",
        "Full Name",
        "2fa",
        "名前",
        "größe",
        "select",
        "Order",
    ),
    *(
        "source_id",
        "it's",
        "back`tick",
        'say "when"',
        "a\\b",
        "tags[0]",
        "$ref",
        "${env:HOME}",
        "utm.source",
    ),
]
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "null",
        "17",
        "2.5",
        "true",
        '"email"',
        '"comment"',
        '""',
        "[]",
        "{}",
        " { } ",
        "",
    ),
    *(
        '["email", "rating", 3]',
        '["customer_email", null]',
        '[{"email": "a@b.c"}]',
        '[["email"]]',
        '"a","email"',
    ),
    '{"_raw": "some text"}',
    '{"_raw": "text", "email": "raw@shop.example"}',
    '{"email": "first@shop.example", "age": "x", "email": "last@shop.example", "age": 4}',
    '{"customer_email": "gone@shop.example", "customer_email": null}',
    '\n {"em\\u0061il"\t: "escaped@shop.example"}\r\n',
    '{"user": "", "email": "hidden@shop.example", "rating": 1}',
    '{"email": "a@shop.example", "email_address": "b@shop.example", "customer_email": "", "rating": "x"}',
    '{"deep": ' + '{"a.b": [' * 20 + "1" + "]}" * 20 + "}",
    json.dumps({f"wide_{n}": n for n in range(150)}),
    *(
        '{"email": "a@b.c"} trailing',
        '{"email": "a@b.c"}{"email": "d@e.f"}',
        '{"email": "a@b.c"},{}',
    ),
    *(
        "{'email': 'a@b.c'}",
        '{"email": "a@b.c",}',
        '{"email": "a@b.c", "x": NaN}',
        '{"email": "cut',
        "{1: 2}",
    ),
]
FAMILIES = {
    "order": {
        "customer_email": EMAILS,
        "item": TEXTS,
        "quantity": NUMBERS,
        "ordered_at": DATES,
    },
    "daily/_Purchase": {
        "customer_email": EMAILS,
        "item": TEXTS,
        "price_cents": ["5", "0", "3000000000"],
    },
    "cart": {
        "customer_email": EMAILS,
        "items": ITEMS,
        "order_date": DATES,
        "notes": TEXTS,
    },
    "signup": {
        "email|email_address": EMAILS,
        "name|full_name": TEXTS,
        "plan": TEXTS,
        "age": NUMBERS[:12],
    },
    "member": {
        "email": EMAILS,
        "plan": TEXTS,
        "tags": TEXTS,
        "signed_up": DATES,
        "employee_count": NUMBERS,
    },
    "feedback": {
        "user|email": EMAILS,
        "rating": NUMBERS,
        "comment|feedback": TEXTS,
        "timestamp": DATES,
    },
    "poll": {"email": EMAILS, "score": TEXTS, "nps": NUMBERS, "feature_flags": TEXTS},
    "Lesung ü'`": {
        "device": TEXTS,
        "read_at": ["1780273877"],
        "bytes": ["1", "4294967296"],
        "trace": ITEMS[:5],
    },
    "": {"ticket_no": ["1", "2", '""'], "subject": TEXTS},
}
SPEC = [
    ("orders", "customer_email", 3, "text", ["customer_email", "Email"], True, True),
    ("orders", "quantity", 4, "integer", ["quantity", "2fa"], False, False),
    ("orders", "price_cents", 5, "text", ["price_cents"], False, False),
    ("orders", "notes", 6, "json", ["notes", "item"], False, False),
    ("orders", "items", 6, "varchar", ["items"], True, False),
    (
        "orders",
        "select",
        8,
        "text",
        ["utm.source", "it's", 'say "when"', "a\\b", "${env:HOME}", ""],
        False,
        False,
    ),
    ("orders", "never fed", 9, "integer", [], False, False),
    ("feedback", "email", 3, "text", ["user", "email"], False, True),
    ("feedback", "rating", 4, "json", ["rating"], True, False),
    ("feedback", "timestamp", 5, "integer", ["timestamp", "nps"], True, False),
    ("feedback", "Score", 6, "text", ["score"], False, False),
    ("people", "e.mail", 3, "text", ["email", "email_address"], True, False),
    ("people", "age", 4, "integer", ["age", "employee_count"], False, False),
    ("refunds", "refund_no", 3, "text", ["email"], False, True),
]


def make_edge_case_tables() -> dict[str, list]:
    rng = Random(7)
    staging_rows = _make_staging_rows(rng)
    ids = [row[0] for row in staging_rows]
    objects = _objects(rng, staging_rows)
    marks = [
        (rng.choice([*ids, 1]), rng.choice(["accepted", "rejected", "Accepted"]))
        for _ in range(200)
    ]
    labels = [
        (rng.choice([*ids, 1]), rng.choice(["a", "b", None]), rng.random() < 0.3)
        for _ in range(150)
    ]
    return {
        "staging_raw": staging_rows,
        "bucket_objects": objects,
        "push_envelopes": _make_envelopes(rng, objects, staging_rows),
        "settle_marks": marks,
        "record_labels": labels,
        "spec_columns": SPEC,
        **_make_live_tables(rng, ids),
    }


def _make_payload(rng: Random, family: str) -> str:
    fields = {
        rng.choice(keys.split("|")): rng.choice(values)
        for keys, values in FAMILIES[family].items()
    }
    if rng.random() < 0.25:
        fields[rng.choice(EDGE_CASE_KEYS)] = rng.choice(TEXTS)
    return (
        "{"
        + ", ".join(f"{json.dumps(key)}: {value}" for key, value in fields.items())
        + "}"
    )


def _make_staging_rows(rng: Random) -> list[tuple]:
    files = [
        (
            f"{family}-{rng.randrange(60)}{rng.choice(['.json', '.JSON', ''])}",
            _make_payload(rng, family),
        )
        for family in FAMILIES
        for _ in range(55)
    ]
    files += [
        (f"{rng.choice(['order', 'note'])}-{n % 9}.json", p)
        for n, p in enumerate(EDGE_CASE_PAYLOADS * 2)
    ]
    files += [
        (f"{stem}_{n}.json", json.dumps({f"{stem}_{n}": n}))
        for stem in ("lone", "solo")
        for n in range(18)
    ]
    files += rng.sample(files, 25)
    rng.shuffle(files)
    statuses = (
        ["pending"] * 12
        + ["processing"] * 5
        + ["rejected"] * 2
        + ["accepted", "Pending"]
    )
    rows = []
    for index, (name, payload) in enumerate(files):
        received_at = (
            START + timedelta(minutes=13 * index) if rng.random() < 0.9 else None
        )
        row_id = 5_000_000_000 + 7 * index if index else -3
        rows.append(
            (
                row_id,
                rng.choice(["north", "south"]),
                name,
                received_at,
                rng.choice(statuses),
                payload,
            )
        )
    rng.shuffle(rows)
    return rows


def _objects(rng: Random, staging_rows: list[tuple]) -> list[tuple]:
    contents = [
        payload.encode() for payload in EDGE_CASE_PAYLOADS if payload is not None
    ]
    contents += [
        b"\xef\xbb\xbf" + body
        for body in (b'{"email": "bom@shop.example"}', b"text", b"", b"\xef\xbb\xbf1")
    ]
    contents += [
        b"12 apples",
        b'{"a": "\xff"}',
        b"\xed\xa0\x80\xf0\x9f",
        b"\x00",
        b'"a\nb"',
        b"01",
        b"1,2",
        b"\x0c1",
    ]
    contents += [
        _make_payload(rng, family).encode() for family in FAMILIES for _ in range(6)
    ]
    patterns = [
        "f-{}.json",
        ".hidden-{}",
        "_under-{}.gz",
        "a/b/c {}.JSON",
        "50% off+more/{}%2F",
        "Übergabe/名前 {}",
    ]
    object_keys = {
        (rng.choice(["north", "b ü"]), rng.choice(patterns).format(n))
        for n in range(len(contents) - 12)
    }
    object_keys |= {(bucket, name) for _, bucket, name, *_ in staging_rows[:12]}
    return [
        (bucket, name, START + timedelta(hours=rng.randrange(140)), content)
        for (bucket, name), content in zip(sorted(object_keys), contents)
    ]


def _make_envelopes(
    rng: Random, objects: list[tuple], staging_rows: list[tuple]
) -> list[tuple]:
    object_keys = [
        (bucket, name) for bucket, name, *_ in rng.sample(objects, len(objects) - 8)
    ]
    object_keys += [
        ("north", "gone.json"),
        *((bucket, name) for _, bucket, name, *_ in staging_rows[20:24]),
    ]
    bodies = [
        envelope(*key, message_id=rng.choice([f"m{n}"] * 8 + ["", "m1"]))
        for n, key in enumerate(object_keys)
    ]
    bodies += [
        *(
            None,
            "",
            "[]",
            "{}",
            '{"message": null}',
            '{"message": ""}',
            '{"message": {}}',
            '{"message": {}} x',
        ),
        *(
            '{"message": {"attributes": null}}',
            '{"message": {"attributes": []}}',
            '{"message": {"data": null}}',
        ),
        '{"message": {}, "subscription": 1}',
        '{"Message": {}}',
        '{"message": {"attributes": {"eventType": "OBJECT_FINALIZE"}, "extra": [1]}}',
        *(
            envelope("north", 7, "m2"),
            envelope(None, "x", "m3"),
            envelope("north", "x", 4),
            envelope({}, "x"),
        ),
        *(
            envelope("north", 7, "m5", "OBJECT_DELETE"),
            envelope("north", "x", "m6", "object_finalize"),
        ),
        *(
            envelope("north", "x", "m7", None),
            envelope("north", "x", "m8", ["OBJECT_FINALIZE"]),
        ),
    ]
    bodies += rng.choices(bodies, k=60)
    rng.shuffle(bodies)
    delivery_ids = sorted(rng.sample(range(-(2**62), 2**62 - 1), len(bodies)))
    return [
        (n, START + timedelta(minutes=rng.randrange(300)), body)
        for n, body in zip(delivery_ids, bodies)
    ]


def _make_live_tables(rng: Random, staging_ids: list[int]) -> dict[str, list[dict]]:
    emails = ["hot@shop.example"] * 3 + ["HOT@shop.example", "", None]
    emails += ["person1@shop.example", "person2@shop.example"]
    strings = ["lamp", "kettle", "", None, 'a "b"', "long " * 20]
    integers = [1, 2, 2147483647, None]
    choices_by_table = {
        "prod_orders": {
            "customer_email": emails,
            "item": strings,
            "quantity": integers,
            "price_cents": integers,
            "notes": strings,
            "items": [*ITEMS, None, "not json"],
        },
        "prod_users": {
            "email": emails,
            "name": strings,
            "age": integers,
            "tags": ['["a"]', "null", None],
        },
        "prod_feedback": {
            "email": emails,
            "rating": integers,
            "score": strings,
            "timestamp": ["1780273877", "1780273877123", "", " 7 ", "soon", None],
        },
    }
    tables = {}
    for table, columns in choices_by_table.items():
        lineage = {
            "source_id": [*staging_ids[:120], *range(20), *[None] * 10],
            "source_object": ["é", "z", None],
        }
        rows = [
            {name: rng.choice(values) for name, values in (lineage | columns).items()}
            for _ in range(120)
        ]
        tables[table] = [*rows, *rows[:15], {}]
    return tables
