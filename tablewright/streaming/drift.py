"""Detect schema drift between streaming payloads and the live tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewright.functions import tokens
from tablewright.operators.fields import explode_fields
from tablewright.plans.design import BIGINT, INTEGER, get_column_types
from tablewright.sources.layout import DRIFT_ALERTS, LIVE_PREFIX
from tablewright.sources.warehouse import Transaction, Warehouse
from tablewright.streaming.sink import start_stream


def alert_on_drift(
    rows: DataFrame, warehouse: Warehouse, *, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts alerts for unknown keys and invalid integer values into `drift_alerts`.

    Each micro-batch is validated against the current live schemas, so an alert stops firing once
    a release resolves it.
    """

    def upsert_alerts(txn: Transaction, batch_df: DataFrame, _: int) -> None:
        alerts = _build_drift_alerts(
            batch_df, [table.schema for table in txn.with_prefix(LIVE_PREFIX).values()]
        )
        if DRIFT_ALERTS in txn.tables:
            alerts = alerts.unionByName(txn.read(DRIFT_ALERTS))
        merged_alerts = alerts.groupBy("field_key", "alert_kind").agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_id").alias("first_id"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        txn.replace(DRIFT_ALERTS, merged_alerts)

    fields = explode_fields(rows, "id", "received_at")
    return start_stream(
        fields, warehouse, "alert_on_drift", upsert_alerts, interval=interval
    )


def _build_drift_alerts(
    fields: DataFrame, live_schemas: Iterable[StructType]
) -> DataFrame:
    """Return an alert with a `row_count` of 1 for each field that is incompatible with the live schemas."""
    key, token = col("field_key"), col("token")
    columns = sorted(
        {
            column
            for schema in live_schemas
            for column in get_column_types(schema).items()
        }
    )

    def is_invalid_integer(integer_type: str) -> Column:
        column_names = [name for name, dtype in columns if dtype == integer_type]
        return key.isin(column_names) & tokens.is_bad_integer(token, integer_type)

    is_unknown_key = ~key.isin([name for name, _ in columns])
    return fields.where(
        is_unknown_key | is_invalid_integer(INTEGER) | is_invalid_integer(BIGINT)
    ).select(
        key,
        when(is_unknown_key, "unknown_key")
        .otherwise("bad_integer")
        .alias("alert_kind"),
        lit(1).cast("bigint").alias("row_count"),
        col("id").alias("first_id"),
        col("received_at").alias("first_seen"),
        col("received_at").alias("last_seen"),
    )
