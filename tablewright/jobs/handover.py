"""Pass staged files that the warehouse no longer needs to the upload folder's owner for cleanup.

The library never deletes uploads. To empty the folder, the owner supplies a `CleanupHandler`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, when

from tablewright.jobs import staging
from tablewright.sources.layout import (
    MISSING_OBJECTS,
    STAGED_OBJECTS,
    UNCLEARED_OBJECTS,
)
from tablewright.sources.schemas import OBJECT_KEY_COLUMNS, UPLOAD_KEY_COLUMNS
from tablewright.sources.upload_folder import UploadFolder
from tablewright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Takes files as (`bucket`, `object_name`, `updated_at`, `path`), deletes or archives them, and returns
# the rows that failed, with an `error` column.
CleanupHandler = Callable[[DataFrame], DataFrame]

_HANDOVER_WATERMARK_KEY = "handed_over_id"


def hand_over_staged(
    warehouse: Warehouse, uploads: UploadFolder, clear: CleanupHandler
) -> None:
    """Call `clear` with the files whose rows were committed since the last call, plus previous failures.

    Files that were deleted or re-uploaded since staging are skipped, so this is safe to retry after an
    interruption. Failures are logged and recorded in `uncleared_objects`.
    """
    txn = warehouse.begin()
    if STAGED_OBJECTS not in txn.tables:
        return
    id_range = txn.notes.get(_HANDOVER_WATERMARK_KEY, 0) + 1, staging.last_id(txn)
    pending_df = (
        txn.read(STAGED_OBJECTS)
        .where(col("id").between(*id_range))
        .select(*UPLOAD_KEY_COLUMNS)
    )
    if UNCLEARED_OBJECTS in txn.tables:
        pending_df = pending_df.unionByName(
            txn.read(UNCLEARED_OBJECTS).select(*UPLOAD_KEY_COLUMNS)
        )

    located_df = uploads.locate(
        pending_df.withColumnRenamed("updated_at", "staged_version")
    )
    unchanged_df = located_df.where(col("updated_at") == col("staged_version")).select(
        *UPLOAD_KEY_COLUMNS, "path"
    )
    if failure_count := txn.count_rows(
        txn.replace(
            UNCLEARED_OBJECTS, clear(unchanged_df).select(*UPLOAD_KEY_COLUMNS, "error")
        )
    ):
        log.warning(
            "%d staged files could not be cleared and will be offered again",
            failure_count,
        )
    txn.notes[_HANDOVER_WATERMARK_KEY] = id_range[1]
    txn.commit("hand_over_staged", failures=failure_count)


def get_file_outcomes(snapshot: Snapshot, uploads: UploadFolder) -> DataFrame:
    """Classify each file as staged (in the buffer), missing (notified but not found) or unannounced (folder only)."""
    payload_columns = ["size_bytes", "is_json", "payload_type", "raw_payload"]
    staged = staging.read_buffer(snapshot).groupBy(*OBJECT_KEY_COLUMNS)
    staged = staged.agg(
        count("*").alias("staged_rows"),
        *(max_by(name, "id").alias(name) for name in payload_columns),
    )
    missing = (
        snapshot.read(MISSING_OBJECTS)
        .select(*OBJECT_KEY_COLUMNS, lit(True).alias("is_missing"))
        .distinct()
    )
    stored = uploads.listing().select(
        *OBJECT_KEY_COLUMNS, lit(True).alias("still_stored")
    )
    outcome = (
        when(col("staged_rows") > 0, "staged")
        .when(col("is_missing"), "missing")
        .otherwise("unannounced")
    )
    return (
        staged.join(missing, OBJECT_KEY_COLUMNS, "full")
        .join(stored, OBJECT_KEY_COLUMNS, "full")
        .fillna({"staged_rows": 0, "still_stored": False})
        .select(
            *OBJECT_KEY_COLUMNS,
            outcome.alias("outcome"),
            "staged_rows",
            "still_stored",
            *payload_columns,
        )
    )
