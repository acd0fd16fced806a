"""Push notifications for object upload, update and delete events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from tablewright.functions import documents, tokens
from tablewright.functions.columns import all_of, evaluate_once
from tablewright.functions.times import utc_hour
from tablewright.sources.schemas import OBJECT_KEY_COLUMNS

UPLOAD_EVENT = "OBJECT_FINALIZE"
ACCEPTED = "accepted"
IGNORED = "ignored"
INVALID = "invalid"

# Schema of a push notification envelope.
_ENVELOPE_SCHEMA = """
    message struct<
        data: string,
        attributes: struct<bucketId: string, objectId: string, eventType: string>,
        messageId: string,
        publishTime: string>,
    subscription string
"""


def decode_deliveries(envelopes: DataFrame) -> DataFrame:
    """Parse and validate the `body` of each envelope in a batch or streaming DataFrame.

    Adds `bucket`, `object_name`, `event_type` and `message_id` ('' where missing) and `outcome`:
    'accepted' for a completed upload, 'ignored' for any other event and 'invalid' for a body that
    is malformed or has a field of the wrong type. Only invalid deliveries keep their `body`.
    """
    envelope = documents.to_struct(col("body"), StructType.fromDDL(_ENVELOPE_SCHEMA))
    message = col("envelope.message")
    attributes = col("envelope.message.attributes")
    has_valid_types = message.isNotNull() & _are_strings_or_null(
        col("envelope.subscription"),
        message["data"],
        message["messageId"],
        message["publishTime"],
    )
    outcome = (
        when(~has_valid_types, INVALID)
        .when(
            ~attributes["eventType"].eqNullSafe(tokens.of_string(UPLOAD_EVENT)), IGNORED
        )
        .when(
            _are_strings_or_null(attributes["bucketId"], attributes["objectId"]),
            ACCEPTED,
        )
        .otherwise(INVALID)
    )
    return envelopes.withColumn("envelope", evaluate_once(envelope)).select(
        "delivery_id",
        "delivered_at",
        _text_or_empty(attributes["bucketId"]).alias("bucket"),
        _text_or_empty(attributes["objectId"]).alias("object_name"),
        _text_or_empty(attributes["eventType"]).alias("event_type"),
        _text_or_empty(message["messageId"]).alias("message_id"),
        outcome.alias("outcome"),
        when(outcome == INVALID, col("body")).alias("body"),
    )


def filter_upload_events(deliveries: DataFrame) -> DataFrame:
    """Filter decoded deliveries to upload events, including redeliveries."""
    return deliveries.where(col("outcome") == ACCEPTED)


def invalid_envelopes(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that failed to decode, with their raw bodies."""
    return deliveries.where(col("outcome") == INVALID).select(
        "delivery_id", "delivered_at", "body"
    )


def get_notified_objects(deliveries: DataFrame) -> DataFrame:
    """Aggregate upload events to one row per object, with its lowest delivery ID and earliest delivery time."""
    return (
        filter_upload_events(deliveries)
        .groupBy(*OBJECT_KEY_COLUMNS)
        .agg(
            F.min("delivery_id").alias("first_delivery_id"),
            F.min("delivered_at").alias("received_at"),
        )
    )


def deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Deduplicate redelivered upload events. Events without a message ID cannot be matched, so all are kept."""
    fallback_key = when(col("message_id") == "", col("delivery_id")).alias(
        "unmatched_id"
    )
    return (
        filter_upload_events(deliveries)
        .select("message_id", *OBJECT_KEY_COLUMNS, fallback_key)
        .distinct()
        .drop("unmatched_id")
    )


def count_hourly_outcomes(deliveries: DataFrame) -> DataFrame:
    """Count deliveries and redeliveries per UTC hour and outcome.

    Each message is pre-aggregated to one row per hour and outcome, so the window partition used
    to find its first delivery stays small regardless of how often it was redelivered.
    """
    has_dedup_key = (col("outcome") != INVALID) & (col("message_id") != "")
    message_counts = deliveries.groupBy(
        when(has_dedup_key, col("message_id")).alias("message"),
        utc_hour(col("delivered_at")).alias("hour_start"),
        "outcome",
    ).agg(count("*").alias("deliveries"), F.min("delivery_id").alias("first_id"))
    has_first_delivery = col("first_id") == F.min("first_id").over(
        Window.partitionBy("message")
    )
    redeliveries = when(col("message").isNull(), 0).otherwise(
        col("deliveries") - has_first_delivery.cast("int")
    )
    return (
        message_counts.withColumn("repeats", redeliveries)
        .groupBy("hour_start", "outcome")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("repeats").alias("redeliveries"),
        )
    )


def _are_strings_or_null(*fields: Column) -> Column:
    return all_of(token.isNull() | tokens.is_string(token) for token in fields)


def _text_or_empty(token: Column) -> Column:
    return coalesce(tokens.to_scalar_text(token), lit(""))
