"""Queries for notifications, uploaded objects and ingestion into the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.ingest import ingest_notified
from tablewright.jobs.upkeep import reconcile_buckets
from tablewright.operators.duplicates import find_restaged_files
from tablewright.sources.dataset import Dataset
from tablewright.sources.notifications import (
    decode_deliveries,
    filter_upload_events,
    count_hourly_outcomes,
)
from tablewright.sources.objects import parse_payloads


def notification_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid notification deliveries for completed uploads."""
    uploads_df = filter_upload_events(
        decode_deliveries(Dataset(spark, data_dir).envelopes())
    )
    return uploads_df.select(
        "delivery_id", "bucket", "object_name", "event_type", "message_id"
    )


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, ignored, invalid and duplicate deliveries per hour to monitor feed health."""
    return count_hourly_outcomes(
        decode_deliveries(Dataset(spark, data_dir).envelopes())
    )


def payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored object into the payload that would be staged."""
    return parse_payloads(Dataset(spark, data_dir).objects()).select(
        "bucket",
        "object_name",
        "is_json",
        "payload_type",
        "member_count",
        "raw_text",
        "raw_payload",
    )


def ingest_notified_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each object with an upload notification once and return the new staging rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(live=False)
    return ingest_notified(warehouse, dataset.envelopes(), dataset.objects()).drop(
        "size_bytes"
    )


def bucket_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each object's state to detect failed deletes, uploads without notifications and missing files."""
    dataset = Dataset(spark, data_dir)
    return reconcile_buckets(
        dataset.trial_warehouse(live=False), dataset.envelopes(), dataset.objects()
    )


def staged_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files staged more than once, either as duplicates or as new versions."""
    return find_restaged_files(Dataset(spark, data_dir).buffer())
