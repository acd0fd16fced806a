"""Queries that parse individual payload fields as text, JSON, email addresses, integers and timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions import tokens
from tablewright.functions.columns import any_of
from tablewright.operators.buffer import waiting
from tablewright.operators.fields import (
    FieldExtractor,
    parse_date_fields,
    describe_fields,
    parse_integer_fields,
    prefilter_by_keys,
)
from tablewright.plans import presets
from tablewright.plans.design import TEXT, ColumnDesign
from tablewright.sources.dataset import Dataset


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every top-level field of each staged payload as JSON, and also as text for scalars."""
    return describe_fields(Dataset(spark, data_dir).buffer(), "id").drop("text_value")


def key_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each payload has an `email` key and, for each load, any of its selector keys."""
    keys_by_flag = {
        "has_email": ("email",),
        "has_order_key": presets.ORDERS_LOAD.selector_keys,
        "has_user_key": presets.USERS_LOAD.selector_keys,
        "has_feedback_key": presets.FEEDBACK_LOAD.selector_keys,
    }
    extractor = FieldExtractor(key for keys in keys_by_flag.values() for key in keys)
    flags = [
        extractor.has_any(keys, bare_names=True).alias(name)
        for name, keys in keys_by_flag.items()
    ]
    return extractor.read(Dataset(spark, data_dir).buffer()).select("id", *flags)


def alias_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the email address that each load and model resolves from a payload's alias keys."""
    email_columns = {
        "plain_email": ColumnDesign("email", TEXT, ("email",)),
        "load_user_email": presets.USERS_LOAD.column("email"),
        "model_user_email": presets.USERS_MODEL.column("email"),
        "load_feedback_email": presets.FEEDBACK_LOAD.column("email"),
        "model_feedback_email": presets.FEEDBACK_MODEL.column("email"),
    }
    keys = sorted({key for column in email_columns.values() for key in column.keys})
    extractor = FieldExtractor(keys)
    return (
        extractor.read(prefilter_by_keys(Dataset(spark, data_dir).buffer(), keys))
        .where(any_of(extractor.token(key) != tokens.JSON_NULL for key in keys))
        .select(
            "id",
            *(
                tokens.to_text(extractor.find(column)).alias(name)
                for name, column in email_columns.items()
            ),
        )
    )


def integer_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric fields to integers using both the lenient load rule and the strict model rule."""
    return parse_integer_fields(Dataset(spark, data_dir).buffer(), presets.INTEGER_KEYS)


def timestamp_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text dates in unprocessed rows to identify candidate timestamp columns."""
    return parse_date_fields(
        waiting(Dataset(spark, data_dir).buffer()), presets.DATE_KEYS
    )
