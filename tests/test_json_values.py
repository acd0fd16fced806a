"""Fuzz tests comparing the JSON expressions with Python's parser on random and corrupted documents."""

import json
from random import Random

import pytest
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    crc32,
    explode,
    length,
    lit,
    map_filter,
    size,
    struct,
    substr,
    when,
)

from tablewright.functions import documents, tokens
from tablewright.functions.columns import column_named
from tablewright.operators.nested import JsonParser
from tablewright.runtime import create_local_df
from tablewright.sources.objects import parse_payloads
from tests.brute_force import values as v
from tests.support.tables import assert_rows_equal, collect_rows

JSON_STRING_CHARACTERS = [
    '"',
    "\\",
    " ",
    ":",
    ",",
    "[",
    "]",
    "{",
    "}",
    "a",
    "b",
    "1",
    "-",
    "$",
    "é",
    "\n",
    " ",
    "/",
]
JSON_SCALARS = "0 -0 7 -12 2.50 1e2 1E-2 0.0 123456789012345678901234567890 true false null".split()


def generate_random_json(rng, depth=0):
    def random_whitespace():
        return rng.choice(["", "", " ", "\n\t"])

    def random_string():
        text = "".join(rng.choices(JSON_STRING_CHARACTERS, k=rng.randrange(4)))
        return json.dumps(text, ensure_ascii=rng.random() < 0.5)

    type_selector = rng.random() + depth * 0.25
    items = (
        [generate_random_json(rng, depth + 1) for _ in range(rng.randrange(4))]
        if type_selector < 0.8
        else []
    )
    if type_selector < 0.65:
        body = (
            "{"
            + ",".join(
                f"{random_whitespace()}{random_string()}{random_whitespace()}:{item}"
                for item in items
            )
            + "}"
        )
    elif type_selector < 0.8:
        body = "[" + ",".join(items) + "]"
    else:
        body = rng.choice([random_string(), rng.choice(JSON_SCALARS)])
    return random_whitespace() + body + random_whitespace()


def serialize_top_level_values(document):
    """Return the last value of each top-level key as compact JSON, preserving duplicate keys in nested objects."""

    def serialize(value):
        if isinstance(value, tuple):
            return (
                "{"
                + ",".join(f"{serialize(key)}:{serialize(item)}" for key, item in value)
                + "}"
            )
        return (
            "[" + ",".join(map(serialize, value)) + "]"
            if isinstance(value, list)
            else v.compact(value)
        )

    pairs = json.loads(
        document,
        object_pairs_hook=tuple,
        parse_int=v.JsonNumber,
        parse_float=v.JsonNumber,
    )
    return {key: serialize(value) for key, value in pairs}


@pytest.fixture(scope="module")
def texts(spark):
    """Return a DataFrame of random JSON documents, half of them deliberately corrupted at one position."""
    rng = Random(3)
    samples = [generate_random_json(rng) for _ in range(3000)]
    for text in list(samples):
        offset = rng.randrange(len(text))
        samples.append(
            text[:offset]
            + rng.choice(["", *JSON_STRING_CHARACTERS])
            + text[offset + rng.randrange(2) :]
        )
    return create_local_df(spark, zip(samples), "text string")


def test_only_standard_json_is_valid(texts):
    rows = collect_rows(texts.withColumn("valid", documents.is_json(col("text"))))
    assert [
        row.text for row in rows if row.valid == (v.parse(row.text) is v.INVALID)
    ] == []
    assert 1000 < sum(not row.valid for row in rows) < 3000


def test_parsing_nested_tokens_matches_parsing_their_json_text(spark, texts):
    deep_array = "[" * 1200 + "]" * 1200
    oversized_df = create_local_df(
        spark,
        [(f'{{"a": {deep_array}, "b": {{"{"k" * 60_000}": {deep_array}}}}}',)],
        "text string",
    )
    members_df = texts.union(oversized_df).select(
        explode(documents.members(col("text"))).alias("key", "token")
    )
    token = col("token")
    text = tokens.to_json(col("token"))
    direct = struct(
        documents.nested_members(token), documents.nested_elements(token)
    ).alias("direct")
    rows = collect_rows(
        members_df.select(
            direct,
            struct(documents.members(text), documents.elements(text)).alias("parsed"),
        )
    )
    assert [row for row in rows if row.direct != row.parsed] == []
    assert sum(any(row.direct.values()) for row in rows) > 1000


def test_members_preserve_type_and_literal_text(texts):
    members_df = texts.select(
        "text", explode(documents.members(col("text"))).alias("key", "token")
    )
    token = col("token")
    actual_df = members_df.select(
        "text",
        "key",
        tokens.json_type(token),
        tokens.to_text(token),
        tokens.to_json(token),
    )
    expected = []
    for row in collect_rows(texts):
        if isinstance(payload := v.parse(row.text), dict):
            for key, serialized in serialize_top_level_values(row.text).items():
                text = (
                    serialized
                    if isinstance(payload[key], (dict, list))
                    else v.text(payload[key])
                )
                expected.append(
                    (row.text, key, v.json_type(payload[key]), text, serialized)
                )
    assert_rows_equal(
        actual_df.toDF("document", "key", "type", "text", "written"), expected
    )


def test_keys_and_extract_keys_match_python_parser(texts):
    keys = ["", "a", "A", '"', "\\", "$"]
    text = col("text")
    extracted = array(
        *(tokens.to_json(col(f"struct.k{position}")) for position in range(len(keys)))
    )
    parsed_df = texts.withColumns(
        {"keys": documents.keys(text), "struct": documents.extract_keys(text, keys)}
    )
    for row in collect_rows(
        parsed_df.withColumn("picked", when(col("struct").isNotNull(), extracted))
    ):
        if isinstance(payload := v.parse(row.text), dict):
            assert row.keys == sorted(payload)
            assert row.picked == list(
                map(serialize_top_level_values(row.text).get, keys)
            )
        else:
            assert (row.keys, row.picked) == (None, None)


def test_key_prefilter_has_no_false_negatives(texts):
    keys = ["a", "é", '"', "/"]
    rows = collect_rows(
        texts.withColumn("passes", documents.may_contain_any(col("text"), keys))
    )
    objects = [
        (row.passes, v.parse(row.text))
        for row in rows
        if isinstance(v.parse(row.text), dict)
    ]
    assert all(passes for passes, payload in objects if payload.keys() & keys)
    assert sum(not passes for passes, _ in objects) > 100


def test_large_documents_are_not_truncated(spark):
    payload = {"note": 'x"\\' * 400_000, "list": list(range(100_000)), "last": "end"}
    document_df = create_local_df(spark, [(json.dumps(payload),)], "text string")
    members_df = document_df.select(
        explode(documents.members(col("text"))).alias("key", "token")
    )
    actual = dict(members_df.select("key", tokens.to_text(col("token"))).collect())
    assert actual == payload | {
        "list": json.dumps(payload["list"], separators=(",", ":"))
    }


@pytest.mark.parametrize(
    "oversized",
    ['"deep":' + "[" * 1100 + "]" * 1100, f'"{"k" * 50_001}":0'],
    ids=["deep", "key"],
)
def test_documents_exceeding_parser_limits_parse_like_regular_documents(
    texts, oversized
):
    def parse_documents(text):
        members = map_filter(documents.members(text), lambda key, _: length(key) < 4)
        extracted = documents.extract_keys(text, ["a", '"'])
        columns = {
            "valid": documents.is_json(text),
            "keys": size(documents.written_keys(text)),
            "raw_payload": documents.to_json_object(members),
            "json_value": tokens.to_json(coalesce(extracted["k0"], extracted["k1"])),
        }
        return suffixes_df.select(
            "rest", *(expr.alias(name) for name, expr in columns.items())
        )

    objects_df = texts.where(col("text").startswith("{") & (crc32("text") % 8 == 0))
    suffixes_df = objects_df.select(substr("text", lit(2)).alias("rest")).repartition(4)
    expected = parse_documents(concat(lit('{"tiny":0,'), "rest")).collect()
    assert {row.valid for row in expected} == {True, False}
    assert_rows_equal(
        parse_documents(concat(lit("{" + oversized + ","), "rest")), expected
    )


def test_deep_nesting_parser_matches_recursive_parser(texts):
    parser = JsonParser()
    for row in collect_rows(texts):
        try:
            value = parser._read_inside_out(row.text)
        except ValueError:
            value = v.INVALID
        assert value == v.parse(row.text)


def test_invalid_utf8_replacement_matches_python(spark):
    rng = Random(5)
    contents = [
        bytes(rng.choices(b"A\x80\x90\xa0\xbf\xc2\xe0\xed\xf0\xf4\xff", k=5))
        for _ in range(2000)
    ]
    parsed_df = parse_payloads(create_local_df(spark, zip(contents), "content binary"))
    assert_rows_equal(
        parsed_df.select("content", "raw_text"),
        [(c, c.decode(errors="replace")) for c in contents],
    )


def test_duplicate_keys_keep_last_value(spark):
    upload_df = create_local_df(
        spark, [(b'{"a": 1, "b": [2.50], "a": null}',)], "content binary"
    )
    assert parse_payloads(upload_df).first().raw_payload == '{"a":null,"b":[2.50]}'


def test_special_characters_in_column_names_and_literals_are_escaped(spark):
    for text in (
        "it's",
        "\\' OR 1=1 --",
        "a`b",
        "${env:HOME}",
        "\\u0041",
        "50\\%",
        "two\nlines",
        ":name ?",
        "a.b",
    ):
        row = spark.range(1).toDF(text).select(column_named(text), lit(text)).first()
        assert tuple(row) == (0, text)
