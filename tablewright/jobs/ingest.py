"""Ingest uploaded objects into the staging buffer.

Every staged object is also recorded in `staged_objects`, in the same commit as its buffer row. That
table makes reruns idempotent, and it lists the objects that are safe to delete
from their buckets. The library itself never deletes an upload.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, lit

from tablewright.jobs import staging
from tablewright.operators.buffer import PENDING
from tablewright.operators.joins import anti_join_history
from tablewright.operators.numbering import with_row_number, with_unique_id
from tablewright.runtime import (
    rebalance_for_write,
    run_in_parallel,
    observe_metrics,
    stashed,
)
from tablewright.sources import layout
from tablewright.sources.notifications import (
    get_notified_objects,
    decode_deliveries,
    invalid_envelopes,
)
from tablewright.sources.object_stores import ObjectSource, open_store
from tablewright.sources.objects import parse_payloads
from tablewright.sources.schemas import OBJECT_KEY_COLUMNS, UPLOAD_KEY_COLUMNS
from tablewright.sources.upload_folder import NameDecoder, UploadFolder
from tablewright.sources.warehouse import Transaction, Snapshot, Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestStats:
    """Result of ingesting a batch of envelopes: new buffer rows, undecodable envelopes and missing objects."""

    staged: Table
    invalid: Table
    missing: Table


def ingest_folder(
    warehouse: Warehouse, folder: str, decode_name: NameDecoder | None = None
) -> DataFrame:
    """Stage new or modified files under `folder/<bucket>/` and return the new rows."""
    txn = warehouse.begin()
    uploads = UploadFolder(warehouse.spark, folder, decode_name)
    staged = stage_files(txn, uploads, uploads.listing())
    return txn.commit(
        "ingest_folder", folder=folder, staged=txn.count_rows(staged)
    ).read(staged)


def ingest_notified(
    warehouse: Warehouse, envelopes_df: DataFrame, source: ObjectSource
) -> DataFrame:
    """Stage each notified object once, in notification order, and return the new rows.

    This run's undecodable envelopes are recorded in `invalid_envelopes`. Notified objects that are
    neither in the store nor previously staged are recorded in `missing_objects`.
    """
    txn = warehouse.begin()
    result = stage_announced(txn, envelopes_df, source)
    txn.tables |= {
        layout.INVALID_ENVELOPES: result.invalid,
        layout.MISSING_OBJECTS: result.missing,
    }
    staged, invalid, missing = map(
        txn.count_rows, (result.staged, result.invalid, result.missing)
    )
    return txn.commit(
        "ingest_notified", staged=staged, invalid=invalid, missing=missing
    ).read(result.staged)


def stage_announced(
    txn: Transaction, envelopes_df: DataFrame, source: ObjectSource
) -> IngestStats:
    """Append the uploads referenced by notification envelopes to the buffer, skipping those already staged.

    Uploads are filtered by name and timestamp first, so content is fetched only for new ones.
    """
    with stashed(decode_deliveries(envelopes_df)) as deliveries_df:
        notified_df = with_row_number(
            get_notified_objects(deliveries_df), ["first_delivery_id"], "position"
        )
        store = open_store(source, notified_df)
        located_df = store.locate(notified_df)
        is_stored = col("updated_at").isNotNull()

        def stage_new_uploads() -> tuple[Table, int]:
            return _append_to_buffer(
                txn,
                store.read(
                    _filter_unstaged(
                        txn.base, located_df.where(is_stored), UPLOAD_KEY_COLUMNS
                    )
                ),
            )

        def write_missing(snapshot: Snapshot, candidates_df: DataFrame) -> Table:
            metadata_df = candidates_df.select(
                *OBJECT_KEY_COLUMNS, "first_delivery_id", "received_at"
            )
            return txn.write(
                rebalance_for_write(
                    _filter_unstaged(snapshot, metadata_df, OBJECT_KEY_COLUMNS)
                )
            )

        write_invalid = partial(
            txn.write, rebalance_for_write(invalid_envelopes(deliveries_df))
        )
        tasks = [
            stage_new_uploads,
            write_invalid,
            partial(write_missing, txn.base, located_df.where(~is_stored)),
        ]
        (staged, deleted_count), invalid, missing = run_in_parallel(txn.spark, tasks)
        return IngestStats(
            staged,
            invalid,
            write_missing(txn, notified_df) if deleted_count else missing,
        )


def stage_files(txn: Transaction, uploads: UploadFolder, files_df: DataFrame) -> Table:
    """Append listed or located files to the buffer, skipping those that are already staged or no longer exist."""
    existing_df = files_df.where(col("updated_at").isNotNull())
    return stage_objects(
        txn, uploads.read(_filter_unstaged(txn, existing_df, UPLOAD_KEY_COLUMNS))
    )


def stage_objects(txn: Transaction, objects_df: DataFrame) -> Table:
    """Append objects to the buffer as pending rows with `received_at` set to now. Order is not guaranteed."""
    staged, _ = _append_to_buffer(
        txn,
        with_unique_id(
            objects_df.withColumn("received_at", current_timestamp()), "position"
        ),
    )
    return staged


def _append_to_buffer(txn: Transaction, objects_df: DataFrame) -> tuple[Table, int]:
    """Append objects to the buffer and return the new rows and the number skipped for null content.

    Each object must have a `received_at` and a unique positive `position`.
    """
    buffer = staging.get_buffer_table(txn)
    row_id = col("position") + staging.last_id(txn)
    objects_df, metrics = observe_metrics(
        objects_df, highest_id=F.max(row_id), vanished=count_if(col("content").isNull())
    )
    parsed_df = parse_payloads(objects_df.dropna(subset="content")).withColumns(
        {"id": row_id, "status": lit(PENDING)}
    )
    written = txn.write(parsed_df.select(*buffer.schema.names, "updated_at"))
    txn.tables[layout.STAGING_TABLE] = buffer.plus(written)
    txn.append(
        layout.STAGED_OBJECTS, txn.read(written).select("id", *UPLOAD_KEY_COLUMNS)
    )
    staging.reserve_ids(txn, metrics.get["highest_id"] or 0)
    if deleted_count := metrics.get["vanished"]:
        log.warning("%d files vanished before they could be read", deleted_count)
    return Table(buffer.schema, written.parts), deleted_count


def _filter_unstaged(
    snapshot: Snapshot, uploads: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    if layout.STAGED_OBJECTS not in snapshot.tables:
        return uploads
    return anti_join_history(uploads, snapshot.read(layout.STAGED_OBJECTS), join_keys)
