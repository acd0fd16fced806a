"""Buffer row lifecycle: pending, then processing, then removed or rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, when

PENDING = "pending"
PROCESSING = "processing"
ACCEPTED = "accepted"
REJECTED = "rejected"
WAITING_STATUSES = (PENDING, PROCESSING)
MODELLED_STATUSES = (*WAITING_STATUSES, ACCEPTED)

BUFFERED, READY = "buffered", "ready"
DEFAULT_THRESHOLD = 10


def has_status(*statuses: str) -> Column:
    """Check whether a row's status exactly matches one of `statuses`."""
    return col("status").isin(*statuses)


def filter_by_status(buffer: DataFrame, *statuses: str) -> DataFrame:
    """Return rows whose status is in `statuses`."""
    return buffer.where(has_status(*statuses))


def exclude_by_status(buffer: DataFrame, *statuses: str) -> DataFrame:
    """Return rows whose status is null or not in `statuses` (the complement of `filter_by_status`)."""
    return buffer.where(col("status").isNull() | ~has_status(*statuses))


def waiting(buffer: DataFrame) -> DataFrame:
    """Return rows that are still pending or processing."""
    return filter_by_status(buffer, *WAITING_STATUSES)


def set_status(buffer: DataFrame, status: str, where: Column) -> DataFrame:
    """Set the status of rows that match `where`."""
    return buffer.withColumn("status", when(where, status).otherwise(col("status")))


def check_pending_threshold(
    buffer: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return a single row indicating whether enough rows are pending to start a cycle."""
    return filter_by_status(buffer, PENDING).agg(
        count("*").alias("pending_count"),
        lit(threshold).alias("threshold"),
        when(count("*") < threshold, BUFFERED).otherwise(READY).alias("gate_status"),
    )


def sample(buffer: DataFrame, size: int = 50) -> DataFrame:
    """Return the oldest pending or processing rows as a small, deterministic sample."""
    return (
        waiting(buffer)
        .select("id", "object_name", "raw_payload")
        .orderBy("id")
        .limit(size)
    )


def claim(buffer: DataFrame) -> DataFrame:
    """Mark all pending rows as processing."""
    return set_status(buffer, PROCESSING, where=has_status(PENDING))


def reject_processing_rows(buffer: DataFrame) -> DataFrame:
    """Reject every row that is still processing."""
    return set_status(buffer, REJECTED, where=has_status(PROCESSING))


def resolve_decisions(decisions: DataFrame) -> DataFrame:
    """Aggregate (`staging_id`, `mark`) rows to one `is_accepted` flag per `id`. Accepted overrides rejected."""
    return (
        decisions.where(col("mark").isin(ACCEPTED, REJECTED))
        .groupBy(col("staging_id").alias("id"))
        .agg(bool_or(col("mark") == ACCEPTED).alias("is_accepted"))
    )


def settle(buffer: DataFrame) -> DataFrame:
    """Remove buffer rows where `is_accepted` is true and mark rows where it is false as rejected."""
    is_accepted = col("is_accepted")
    remaining = buffer.where(~is_accepted.eqNullSafe(True))
    return set_status(remaining, REJECTED, where=~is_accepted).drop("is_accepted")
