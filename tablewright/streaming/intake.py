"""Streaming ingestion of uploaded objects and their upload notifications."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tablewright.jobs.handover import CleanupHandler, hand_over_staged
from tablewright.jobs.ingest import stage_announced, stage_files, stage_objects
from tablewright.operators.joins import join_salted, anti_join_history
from tablewright.runtime import (
    rebalance_for_write,
    run_in_parallel,
    materialize,
    stashed,
)
from tablewright.sources.layout import INVALID_ENVELOPES, MISSING_OBJECTS, NOTIFICATIONS
from tablewright.sources.notifications import (
    decode_deliveries,
    deduplicate_messages,
    invalid_envelopes,
)
from tablewright.sources.object_stores import ObjectSource, open_store
from tablewright.sources.objects import parse_payloads
from tablewright.sources.schemas import OBJECT_KEY_COLUMNS
from tablewright.sources.upload_folder import UploadFolder
from tablewright.sources.warehouse import Transaction, Warehouse
from tablewright.streaming.sink import BatchStep, start_stream

# Called for every micro-batch so that a running query sees objects uploaded after it started.
ObjectReader = Callable[[], ObjectSource]


def stage_arrivals(
    objects: DataFrame, warehouse: Warehouse, *, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming object to the staging buffer and record it in `staged_objects`.

    Source files are left in place. To delete them after staging, open the stream with
    Spark's `cleanSource` option. Note that Spark only logs failed deletes.
    """

    def stage_batch(change: Transaction, batch_df: DataFrame, _: int) -> None:
        stage_objects(change, batch_df)

    return start_stream(
        objects, warehouse, "stage_arrivals", stage_batch, interval=interval
    )


def stage_arriving_files(
    file_names_df: DataFrame,
    warehouse: Warehouse,
    uploads: UploadFolder,
    *,
    clear: CleanupHandler | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stage each file once from a stream of names, e.g. `uploads.arrivals()`. See `drain_buckets` for `clear`."""

    def stage_batch(change: Transaction, batch_df: DataFrame, _: int) -> None:
        stage_files(change, uploads, uploads.locate(batch_df.distinct()))

    cleanup = clear and partial(hand_over_staged, warehouse, uploads, clear)
    return start_stream(
        file_names_df,
        warehouse,
        "stage_arriving_files",
        stage_batch,
        interval=interval,
        after_commit=cleanup,
    )


def drain_buckets(
    envelopes: DataFrame,
    warehouse: Warehouse,
    uploads: UploadFolder,
    *,
    clear: CleanupHandler | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Read only the files referenced by incoming notification envelopes, and stage each once.

    Invalid envelopes and missing files are recorded in `invalid_envelopes` and `missing_objects`. Files are left
    in place unless the folder's owner passes a `clear` handler, which receives them after their rows are committed.
    """
    cleanup = clear and partial(hand_over_staged, warehouse, uploads, clear)
    stage_batch = make_staging_step(lambda: uploads)
    return start_stream(
        envelopes,
        warehouse,
        "drain_buckets",
        stage_batch,
        interval=interval,
        after_commit=cleanup,
    )


def make_staging_step(read_objects: ObjectReader) -> BatchStep:
    """Build a batch step that stages referenced objects and records invalid envelopes and missing objects."""

    def stage_batch(change: Transaction, batch_df: DataFrame, _: int) -> None:
        result = stage_announced(change, batch_df, read_objects())
        change.extend(INVALID_ENVELOPES, result.invalid)
        change.extend(MISSING_OBJECTS, result.missing)

    return stage_batch


def fetch_announced(
    envelopes: DataFrame,
    warehouse: Warehouse,
    read_objects: ObjectReader,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each upload notification to `notifications`, enriched with the referenced object's payload.

    That table also serves as the deduplication state, so a redelivered message is dropped however
    late it arrives. Invalid envelopes are written to `invalid_envelopes`.
    """

    def fetch_batch(change: Transaction, batch_df: DataFrame, _: int) -> None:
        with stashed(batch_df) as deliveries:
            run_in_parallel(
                change.spark,
                [
                    partial(_append_notifications, change, deliveries, read_objects()),
                    partial(
                        change.append,
                        INVALID_ENVELOPES,
                        rebalance_for_write(invalid_envelopes(deliveries)),
                    ),
                ],
            )

    return start_stream(
        decode_deliveries(envelopes),
        warehouse,
        "fetch_announced",
        fetch_batch,
        interval=interval,
    )


def _append_notifications(
    change: Transaction, deliveries: DataFrame, objects: ObjectSource
) -> None:
    messages_df = materialize(deduplicate_messages(deliveries))
    if NOTIFICATIONS in change.tables:
        messages_df = materialize(
            _filter_new_messages(messages_df, change.read(NOTIFICATIONS))
        )
    store = open_store(objects, messages_df)
    located_df = store.locate(
        messages_df.groupBy(*OBJECT_KEY_COLUMNS).agg(count("*").alias("messages"))
    ).dropna(subset="updated_at")
    parsed_df = parse_payloads(store.read(located_df).dropna())
    payload_columns = ["size_bytes", "is_json", "raw_payload"]
    with stashed(
        parsed_df.select(*OBJECT_KEY_COLUMNS, "messages", *payload_columns)
    ) as payloads_df:
        enriched_df = join_salted(
            messages_df, payloads_df, OBJECT_KEY_COLUMNS, weight="messages", how="left"
        )
        is_found = col("size_bytes").isNotNull().alias("is_found")
        change.append(
            NOTIFICATIONS,
            enriched_df.select(
                "message_id", *OBJECT_KEY_COLUMNS, is_found, *payload_columns
            ),
        )


def _filter_new_messages(messages_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Drop previously seen messages. If IDs increase over time, the range filter lets Parquet skip most history."""
    message_id = col("message_id")
    min_id, max_id = (
        messages_df.where(message_id != "")
        .select(F.min(message_id), F.max(message_id))
        .first()
    )
    return anti_join_history(
        messages_df,
        history_df.where(message_id.between(min_id, max_id)),
        ["message_id", *OBJECT_KEY_COLUMNS],
    )
