"""Join helpers that broadcast a side based on its measured size, and otherwise salt hot keys to handle skew."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tablewright.runtime import materialize, observe_metrics

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_ROWS_PER_KEY = 2_000_000

_size_bytes_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and measure its size in one pass. Joins in this module reuse the result as is."""
    if df in _size_bytes_cache:
        return df
    observed_df, observation = observe_metrics(
        df, bytes=F.sum(octet_length(to_json(struct("*"))))
    )
    materialized_df = materialize(observed_df)
    _size_bytes_cache[materialized_df] = observation.get["bytes"] or 0
    return materialized_df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it is small. Larger ones fall back to a shuffle join."""
    df, is_small = _materialize_and_check_size(df)
    return broadcast(df) if is_small else df


def anti_join_history(
    rows: DataFrame, history_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key is absent from a large history table. `rows` must be materialized.

    For small inputs, a broadcast semi join filters the history during the scan to avoid shuffling all of it.
    """
    keys_df, is_small = _materialize_and_check_size(rows.select(*on))
    if is_small:
        history_df = history_df.join(broadcast(keys_df), list(on), "left_semi")
    return rows.join(history_df, list(on), "left_anti")


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    weight: str,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has one row per join key.

    A small lookup is broadcast. Otherwise each hot key is salted: its rows are distributed across
    several tasks, and its lookup row is replicated for each salt value.

    Args:
        weight: The lookup column holding the approximate number of input rows per key.
        how: 'inner', 'left' or 'left_semi'.
    """
    lookup_df, is_small = _materialize_and_check_size(lookup_df)
    if is_small:
        return rows.join(broadcast(lookup_df), list(on), how)
    return join_salted(rows, lookup_df, on, weight=weight, how=how)


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    weight: str,
    how: str = "inner",
) -> DataFrame:
    """Join like `join_lookup`, but never broadcast the lookup. Use for materialized lookups that grow with the data."""
    num_salts = greatest(ceil(col(weight) / MAX_ROWS_PER_KEY), lit(1))
    hot_keys_df = broadcast_if_small(
        lookup_df.select(*on, num_salts.alias("salts")).where(col("salts") > 1)
    )
    salt = when(col("salts").isNull(), 0).otherwise(
        pmod(xxhash64(*rows.columns), "salts")
    )
    salted_df = rows.join(hot_keys_df, list(on), "left").withColumn("salt", salt)
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "salt"], how).drop("salt", "salts")


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    materialized_df = materialize_lookup(df)
    return materialized_df, _size_bytes_cache[materialized_df] <= MAX_BROADCAST_BYTES
