"""Tests for synthetic orders and notifications with one field that exceeds typical JSON parser limits."""

import pytest
from pyspark.sql import functions as F

from tablewright.queries import intake, payloads, profiling, routing
from tests.support.awkward import START
from tests.support.tables import assert_rows_equal, write_tables

EXTREME_FIELDS = [
    ("k" * 50_001, "1", "integer"),
    ("text", '"' + "x" * 20_000_001 + '"', "string"),
    ("number", "9" * 1001, "integer"),
    ("deep", "[" * 1100 + '"a\\"b",2.50' + "]" * 1100, "array"),
]


def order(key, value):
    return f'{{"customer_email": "a@shop.example", "{key}": {value}}}'


def make_staging_rows(documents):
    return [
        (n, "inbox", f"order-{n}.json", START, "pending", document)
        for n, document in enumerate(documents)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = make_staging_rows(order(key, value) for key, value, _ in EXTREME_FIELDS)
    objects = [("inbox", str(n), START, document.encode()) for n, *_, document in rows]
    objects.append(
        ("inbox", "list", START, f"[1, {EXTREME_FIELDS[-1][1]}, 3]".encode())
    )
    return write_tables(
        tmp_path_factory.mktemp("extreme"), staging_raw=rows, bucket_objects=objects
    ).folder


def test_extreme_payloads_parse_as_json(spark, folder):
    parsed_df = intake.payload_parse(spark, folder).select(
        "is_json", "payload_type", "member_count"
    )
    assert_rows_equal(
        parsed_df, [*[(True, "object", 2)] * len(EXTREME_FIELDS), (True, "array", 3)]
    )


def test_extreme_fields_are_not_truncated(spark, folder):
    fields_df = payloads.payload_fields(spark, folder).where(
        "field_key <> 'customer_email'"
    )
    rows = (
        fields_df.orderBy("id").select("field_key", "json_value", "json_type").collect()
    )
    assert [
        tuple(row) == field for row, field in zip(rows, EXTREME_FIELDS, strict=True)
    ] == [True] * len(EXTREME_FIELDS)


def test_extreme_payloads_are_routed_and_profiled(spark, folder):
    assert_rows_equal(
        routing.entity_route(spark, folder),
        [(n, "orders") for n in range(len(EXTREME_FIELDS))],
    )
    assert_rows_equal(
        profiling.shape_census(spark, folder).select("key_count"),
        [(2,)] * len(EXTREME_FIELDS),
    )


def test_notifications_with_extreme_fields_are_decoded_if_valid(spark, tmp_path):
    def make_envelope(name, extra_field):
        attributes = f'{{{extra_field}, "bucketId": "inbox", "objectId": "{name}", "eventType": "OBJECT_FINALIZE"}}'
        return f'{{{extra_field}, "message": {{"attributes": {attributes}, {extra_field}}}}}'

    long_key = "k" * 50_001
    valid = [
        (key[:6], f'"{key}": {value}')
        for key, value, json_type in EXTREME_FIELDS
        if json_type != "string"
    ]
    valid += [
        (long_key, f'"{long_key}\\"" : {{"{long_key}": 1}}'),
        ("accents", f'"{"é" * 50_001}": 1'),
    ]
    invalid = [
        ("bad escape", f'"{long_key}\\x": 1'),
        ("bare tab", f'"{long_key}\t": 1'),
        ("no value", f'"{long_key}":'),
    ]
    rows = [(n, START, make_envelope(*case)) for n, case in enumerate(valid + invalid)]
    decoded_df = intake.notification_decode(
        spark, write_tables(tmp_path, push_envelopes=rows).folder
    )
    assert_rows_equal(
        decoded_df.select("delivery_id", "object_name"),
        [(n, name) for n, (name, _) in enumerate(valid)],
    )


def test_path_profile_handles_values_beyond_python_limits(spark, tmp_path):
    documents = [order("n", "9" * 4400), order("d", "[" * 20_000 + "]" * 20_000)]
    paths_df = profiling.nested_path_profile(
        spark, write_tables(tmp_path, staging_raw=make_staging_rows(documents)).folder
    )
    assert_rows_equal(
        paths_df.groupBy("json_type").agg(F.sum("value_count"), F.max("depth")),
        [
            ("object", 2, 0),
            ("string", 2, 1),
            ("integer", 1, 1),
            ("array", 20_000, 20_000),
        ],
    )
