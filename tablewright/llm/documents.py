"""How operators read a table of documents, and how their verdicts are applied to it."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

_JOIN_KEY_COLUMN = f"key_{uuid.uuid4().hex}"


def sanitize_text(column: str) -> Column:
    """A text as valid UTF-8, empty if it is null."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def text_hash() -> Column:
    """Tells apart rows that share a `doc_id` or have none."""
    return xxhash64(coalesce(col("text"), lit("")))


def prepare_documents(documents: DataFrame, *others: Column | str) -> DataFrame:
    """Just `doc_id`, `text_hash`, the given columns and a `text` that is never null."""
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_hash().alias("text_hash"),
        *others,
        sanitize_text("text").alias("text"),
    )


def without(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents, with all their columns, that no row of `verdicts` names by `doc_id` and `text_hash`."""
    return (
        _with_join_key(documents)
        .join(_keys(verdicts), _JOIN_KEY_COLUMN, "left_anti")
        .drop(_JOIN_KEY_COLUMN)
    )


def select_unique_documents(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that `verdicts` names. Of rows with the same id and text, a hash of all columns picks one."""
    # A ranking filter is applied before the shuffle too, so a row that repeats very often is no hot key.
    rank = row_number().over(
        Window.partitionBy(_JOIN_KEY_COLUMN).orderBy(
            xxhash64(struct("*").cast("string"))
        )
    )
    firsts = (
        _with_join_key(documents)
        .withColumn(f"{_JOIN_KEY_COLUMN}_rank", rank)
        .where(col(f"{_JOIN_KEY_COLUMN}_rank") == 1)
    )
    return firsts.join(_keys(verdicts).distinct(), _JOIN_KEY_COLUMN, "left_semi").drop(
        _JOIN_KEY_COLUMN, f"{_JOIN_KEY_COLUMN}_rank"
    )


def _with_join_key(documents: DataFrame) -> DataFrame:
    return documents.withColumn(_JOIN_KEY_COLUMN, _build_join_key(text_hash()))


def _keys(verdicts: DataFrame) -> DataFrame:
    return verdicts.select(_build_join_key(col("text_hash")).alias(_JOIN_KEY_COLUMN))


def _build_join_key(hashed: Column) -> Column:
    """Inside a struct, a null id equals a null id."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), hashed.alias("text_hash")
    )
