"""Extract top-level fields from `raw_payload`, parsing each row once."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from tablewright.functions import documents, tokens
from tablewright.functions.columns import evaluate_once
from tablewright.functions.times import date_form, to_instant
from tablewright.plans.design import JSON, ColumnDesign, Precedence
from tablewright.sources.objects import RAW_KEY

# CASE branches for one source key under each precedence rule. A design can have hundreds of keys, and
# a SQL string needs only one JVM call, whereas `Column` objects need several per expression node.
_PRECEDENCE_SQL_TEMPLATES = {
    Precedence.PRESENT: "WHEN {token} IS NOT NULL THEN {token}",
    Precedence.NON_EMPTY: "WHEN {token} NOT IN ('{null}', '{empty}') THEN {token}",
    Precedence.NON_NULL: "WHEN {token} = '{empty}' THEN NULL WHEN {token} <> '{null}' THEN {token}",
}


class FieldExtractor:
    """Extracts a fixed set of keys from each payload, skipping all other fields.

    `read` parses the payloads. The other methods build expressions over the DataFrame it returns.
    """

    def __init__(self, keys: Iterable[str]) -> None:
        self._fields = {
            key: f"picked.k{position}"
            for position, key in enumerate(dict.fromkeys(keys))
        }

    def read(self, rows: DataFrame) -> DataFrame:
        """Add the extracted fields as the `picked` column, which is NULL unless the payload is a JSON object."""
        return rows.withColumn("picked", _extract_payload_fields(tuple(self._fields)))

    def token(self, key: str) -> Column:
        """Return the token for `key`, or NULL if the key is missing or the payload is not an object."""
        return col(self._fields[key])

    def has_any(self, keys: Sequence[str], *, bare_names: bool = False) -> Column:
        """Check whether any key is present. With `bare_names`, also match non-object payloads that name a key."""
        has_key = expr(self._choice(keys, Precedence.PRESENT)).isNotNull()
        if not bare_names:
            return has_key
        return when(
            col("picked").isNull(), documents.matches_any_name(_payload_column(), keys)
        ).otherwise(has_key)

    def find(self, column: ColumnDesign) -> Column:
        """Resolve a column's token from its source keys by precedence, or return NULL."""
        return expr(self._choice(column.keys, column.precedence))

    def find_all(self, columns: Iterable[ColumnDesign]) -> Column:
        """Return an array with the resolved token for each column."""
        return expr(
            f"array({', '.join(self._choice(column.keys, column.precedence) for column in columns)})"
        )

    def has_value(self, column: ColumnDesign) -> Column:
        """Check whether the column has a source value. JSON null counts as a value only for JSON columns."""
        token = self.find(column)
        return (
            token.isNotNull()
            if column.type == JSON
            else (token != tokens.JSON_NULL).eqNullSafe(True)
        )

    def is_record(self) -> Column:
        """Apply the module-level `is_record` check without listing all keys. `_raw` must be an extracted key."""
        is_unwrapped = col("picked").isNotNull() & self.token(RAW_KEY).isNull()
        return is_unwrapped & ~documents.is_empty_object(_payload_column())

    def _choice(self, keys: Sequence[str], precedence: Precedence) -> str:
        constants = {"null": tokens.JSON_NULL, "empty": tokens.EMPTY_STRING}
        cases = [
            _PRECEDENCE_SQL_TEMPLATES[precedence].format(
                token=self._fields[key], **constants
            )
            for key in keys
        ]
        return f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS string)"


def payload_keys() -> Column:
    """Return the sorted distinct keys of `raw_payload`, or NULL if it is not a JSON object."""
    return documents.keys(_payload_column())


def payload_members() -> Column:
    """Parse `raw_payload` into a key-to-token map, or NULL if it is not a JSON object."""
    return documents.members(_payload_column())


def is_record(keys: Column) -> Column:
    """Check whether an object with these keys is a structured record: non-empty and not a raw text wrapper."""
    return (size(keys) > 0) & ~array_contains(keys, RAW_KEY)


def prefilter_by_keys(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Filter out payloads that cannot contain any of the keys. This is much cheaper than parsing them."""
    return rows.where(documents.may_contain_any(_payload_column(), keys))


def with_keys(rows: DataFrame) -> DataFrame:
    """Filter to JSON object payloads and add their sorted distinct keys as `keys`."""
    return rows.withColumn("keys", evaluate_once(payload_keys())).where(
        col("keys").isNotNull()
    )


def records_with_keys(rows: DataFrame) -> DataFrame:
    """Filter to structured records and add their sorted `keys`."""
    return with_keys(rows).where(is_record(col("keys")))


def with_members(rows: DataFrame) -> DataFrame:
    """Filter to JSON object payloads and add a key-to-token map as `members`."""
    return rows.withColumn("members", evaluate_once(payload_members())).where(
        col("members").isNotNull()
    )


def explode_fields(rows: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode object payloads into one row per field, with `passthrough_columns`, `field_key` and `token`."""
    return rows.select(
        *passthrough_columns, explode(payload_members()).alias("field_key", "token")
    )


def describe_fields(rows: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per top-level field, with its JSON type and its text and JSON representations."""
    token = col("token")
    return explode_fields(rows, *passthrough_columns).select(
        *passthrough_columns,
        "field_key",
        tokens.json_type(token).alias("json_type"),
        tokens.to_text(token).alias("text_value"),
        tokens.to_scalar_text(token).alias("scalar_text"),
        tokens.to_json(token).alias("json_value"),
    )


def parse_integer_fields(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse the given fields as integers and flag cast failures in lenient and strict modes."""
    token = col("token")
    return _explode_non_null_fields(rows, keys).select(
        "id",
        "field_key",
        "text_value",
        tokens.to_integer(token).alias("int_value"),
        tokens.is_bad_integer(token).alias("lenient_error"),
        tokens.is_bad_integer(token, strict=True).alias("strict_error"),
    )


def parse_date_fields(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse the given fields as timestamps and report each value's date format ('other' if unparseable)."""
    text = col("text_value")
    date_format = col("date_form")
    return (
        _explode_non_null_fields(rows, keys)
        .where(tokens.is_populated(col("token")))
        .select("id", "field_key", text, date_form(text).alias("date_form"))
        .withColumn("parsed_at", to_instant(text, date_format))
        .withColumn(
            "date_form", when(col("parsed_at").isNull(), "other").otherwise(date_format)
        )
    )


@cache
def _payload_column() -> Column:
    """Return a single cached `raw_payload` Column so that expressions built from it can be reused."""
    return col("raw_payload")


@lru_cache(maxsize=64)
def _extract_payload_fields(keys: tuple[str, ...]) -> Column:
    return evaluate_once(documents.extract_keys(_payload_column(), keys))


def _explode_non_null_fields(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per payload and requested key, skipping missing keys and JSON nulls."""
    extractor = FieldExtractor(keys)
    fields = [
        struct(lit(key).alias("field_key"), extractor.token(key).alias("token"))
        for key in keys
    ]
    return (
        extractor.read(prefilter_by_keys(rows, keys))
        .select("id", inline(array(*fields)))
        .where(col("token") != tokens.JSON_NULL)
        .withColumn("text_value", tokens.to_text(col("token")))
    )
