"""Parse the binary content of uploaded objects into JSON payloads."""

from __future__ import annotations

from codecs import BOM_UTF8
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    startswith,
    struct,
    substr,
    to_json,
    when,
)

from tablewright.functions import documents
from tablewright.functions.columns import evaluate_once

RAW_KEY = "_raw"


def parse_payloads(objects: DataFrame) -> DataFrame:
    """Parse each object's `content` into a JSON payload.

    Content that is a single UTF-8 JSON value becomes the payload. Parsers handle duplicate keys
    inconsistently, so only the last occurrence is stored. Any other content is decoded with
    replacement characters and wrapped as `{"_raw": text}`, so no upload is rejected.

    Adds `size_bytes`, `is_json`, `raw_text`, `raw_payload`, `payload_type` and `member_count`.
    """
    content = col("content")
    body = _decode_content()
    keys = col("written_keys")
    is_json = col("is_json")
    is_valid = is_valid_utf8(body) & (keys.isNotNull() | documents.is_json(body))

    raw_text = make_valid_utf8(content.cast("string"))
    payload = (
        when(~is_json, to_json(struct(raw_text.alias(RAW_KEY))))
        .when(
            documents.has_duplicate_keys(keys),
            documents.to_json_object(documents.members(body)),
        )
        .otherwise(body)
    )
    member_count = array_size(coalesce(array_distinct(keys), documents.elements(body)))
    return (
        objects.withColumn("written_keys", evaluate_once(documents.written_keys(body)))
        .withColumn("is_json", evaluate_once(is_valid))
        .withColumns(
            {
                "size_bytes": length(content).cast("bigint"),
                "raw_text": when(~is_json, raw_text),
                "raw_payload": payload,
                "payload_type": when(is_json, documents.kind(body)).otherwise("object"),
                "member_count": when(is_json, member_count).otherwise(1),
            }
        )
        .drop("written_keys")
    )


@cache
def _decode_content() -> Column:
    """Cast `content` to a string, stripping any UTF-8 byte order mark (BOM)."""
    content = col("content")
    without_bom = substr(content, lit(len(BOM_UTF8) + 1))
    return (
        when(startswith(content, lit(BOM_UTF8)), without_bom)
        .otherwise(content)
        .cast("string")
    )
