"""Reconciliation checks across buckets, notifications, the buffer and the tables.

Each check unions its sources and aggregates once. This replaces a chain of outer joins with a
single shuffle, and partial aggregation reduces a hot name or id to one row per task beforehand.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    explode_outer,
    lit,
    when,
)

from tablewright.functions.columns import null
from tablewright.operators.buffer import REJECTED
from tablewright.operators.extract import UNROUTED
from tablewright.plans.design import LINEAGE
from tablewright.runtime import union_all
from tablewright.sources.schemas import OBJECT_KEY_COLUMNS

LEFTOVER, UNANNOUNCED = "leftover", "unannounced"


def object_states(
    objects_df: DataFrame, uploads: DataFrame, buffer_df: DataFrame
) -> DataFrame:
    """Return the ingestion state of each object that is in storage or has an upload notification.

    Objects in storage are 'leftover' (already staged), 'waiting' (notification received) or 'unannounced'
    (no notification). The rest are 'done' (staged and removed) or 'missing' (notified but never staged).
    """

    def select_events(df: DataFrame, source: str, timestamp_column: str) -> DataFrame:
        return df.select(
            *OBJECT_KEY_COLUMNS,
            lit(source).alias("source"),
            col(timestamp_column).alias("seen_at"),
        )

    events_df = union_all(
        [
            select_events(objects_df, "stored", "updated_at"),
            select_events(uploads, "announced", "delivered_at"),
            select_events(buffer_df, "staged", "received_at"),
        ]
    )
    source = col("source")
    seen_at = col("seen_at")
    object_stats_df = events_df.groupBy(*OBJECT_KEY_COLUMNS).agg(
        bool_or(source == "stored").alias("is_stored"),
        count_if(source == "announced").alias("deliveries"),
        count_if(source == "staged").alias("staged_rows"),
        F.max(when(source == "stored", seen_at)).alias("stored_at"),
        F.max(when(source == "staged", seen_at)).alias("staged_at"),
    )
    is_stored = col("is_stored")
    has_notification = col("deliveries") > 0
    state = (
        when(col("staged_at") >= col("stored_at"), LEFTOVER)
        .when(is_stored & has_notification, "waiting")
        .when(is_stored, UNANNOUNCED)
        .when(col("staged_rows") > 0, "done")
        .otherwise("missing")
    )
    return object_stats_df.where(is_stored | has_notification).select(
        *OBJECT_KEY_COLUMNS, state.alias("object_state"), "deliveries", "staged_rows"
    )


def trace_lineage(
    buffer_df: DataFrame, live_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each source id's buffer status and its row count in each live table as `<entity>_rows`."""
    source_dfs = [buffer_df.select("id", "object_name", "status", null("int"))]
    source_dfs += [
        df.select(*LINEAGE, null("string"), lit(index))
        for index, df in enumerate(live_tables.values())
    ]
    table_index = col("table_no")
    source_object = col("source_object")
    in_buffer = table_index.isNull()
    found_in = (
        when(bool_and(in_buffer), "buffer")
        .when(bool_or(in_buffer), "both")
        .otherwise("live")
    )
    return (
        union_all(df.toDF(*LINEAGE, "status", "table_no") for df in source_dfs)
        .where(col("source_id").isNotNull())
        .groupBy("source_id")
        .agg(
            coalesce(F.min(when(in_buffer, source_object)), F.min(source_object)).alias(
                "source_object"
            ),
            F.min("status").alias("buffer_status"),
            *(
                count_if(table_index == index).alias(f"{entity}_rows")
                for index, entity in enumerate(live_tables)
            ),
            found_in.alias("found_in"),
        )
    )


def reconcile_loads(
    verdicts_df: DataFrame,
    before: Mapping[str, DataFrame],
    added: Mapping[str, DataFrame],
) -> DataFrame:
    """Return a cycle's load outcome and the number of stored copies for each claimed row and target table.

    `before` and `added` map each entity to its pre-existing rows and to the rows the cycle wrote, respectively.
    """
    routes_df = verdicts_df.select(
        "id", explode_outer("entities").alias("entity"), col("verdict").alias("source")
    )
    stored_dfs = [
        df.select("source_id", lit(entity), lit(label)).toDF(*routes_df.columns)
        for label, tables in (("before", before), ("added", added))
        for entity, df in tables.items()
    ]
    source = col("source")
    is_stored = source.isin("before", "added")
    outcome = (
        when(bool_or(source == REJECTED), REJECTED)
        .when(bool_or(source == "added"), "loaded")
        .otherwise("already_loaded")
    )
    return (
        union_all([routes_df.fillna({"entity": UNROUTED}), *stored_dfs])
        .groupBy("id", "entity")
        .agg(
            bool_or(~is_stored).alias("is_claimed"),
            outcome.alias("outcome"),
            count_if(is_stored).alias("copies"),
        )
        .where("is_claimed")
        .drop("is_claimed")
    )
