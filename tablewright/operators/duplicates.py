"""Detect duplicate files in the buffer and deduplicate rows in tables without a primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, unhex

from tablewright.functions.columns import count_non_null
from tablewright.operators.joins import join_lookup
from tablewright.operators.numbering import with_group_row_number
from tablewright.runtime import materialize
from tablewright.sources.schemas import OBJECT_KEY_COLUMNS


def find_restaged_files(buffer: DataFrame) -> DataFrame:
    """Return all but the first buffer row per file, labelled 'repeat' (payload seen before) or 'new_version'.

    Payloads are compared by SHA-256, so only their digests are shuffled. To avoid skew, no step
    sends all copies of a file to a single task.
    """
    files = buffer.groupBy(*OBJECT_KEY_COLUMNS).agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    )
    restaged = files.where(col("copies") > 1)
    digests = buffer.select(
        "id", *OBJECT_KEY_COLUMNS, unhex(sha2("raw_payload", 256)).alias("digest")
    )
    copies = materialize(
        join_lookup(digests, restaged, OBJECT_KEY_COLUMNS, weight="copies").drop(
            "copies"
        )
    )

    versions = copies.groupBy("first_id", "digest").agg(F.min("id").alias("id"))
    return (
        with_group_row_number(copies.drop("digest"), ["first_id"], ["id"], "copy_no")
        .where(col("copy_no") > 1)
        .join(
            versions.select("id", lit("new_version").alias("copy_kind")), "id", "left"
        )
        .fillna({"copy_kind": "repeat"})
        .select("id", *OBJECT_KEY_COLUMNS, "first_id", "copy_no", "copy_kind")
    )


def deduplicate_by_source_id(table: DataFrame) -> DataFrame:
    """Keep the row with the most non-null columns per `source_id`, plus all rows with a null `source_id`.

    Ties are broken by column values, so the result is deterministic.
    """
    most_complete = (
        _get_row_versions(table)
        .groupBy("source_id")
        .agg(F.max(struct("filled", "version")).alias("fullest"))
    )
    return most_complete.select("fullest.version.*").unionByName(
        table.where(col("source_id").isNull())
    )


def count_duplicates(table: DataFrame) -> DataFrame:
    """Return the row count, distinct row count and maximum number of non-null columns per `source_id`."""
    return (
        _get_row_versions(table)
        .groupBy("source_id", "filled", "version")
        .count()
        .groupBy("source_id")
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            F.max("filled").alias("filled_columns"),
        )
    )


def _get_row_versions(table: DataFrame) -> DataFrame:
    keyed_rows = table.where(col("source_id").isNotNull())
    return keyed_rows.select(
        "source_id",
        count_non_null(table.columns).alias("filled"),
        struct("*").alias("version"),
    )
