"""Queries that profile the keys, values and shapes (key sets) of unprocessed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.discovery import keys, shapes, values
from tablewright.discovery.covering import select_covering_rows
from tablewright.discovery.overlaps import find_value_overlaps
from tablewright.discovery.paths import profile_paths
from tablewright.discovery.types import infer_types
from tablewright.operators.buffer import waiting
from tablewright.operators.fields import explode_fields, with_keys
from tablewright.sources.dataset import Dataset


def _read_unprocessed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return waiting(Dataset(spark, data_dir).buffer())


def _read_unprocessed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_fields(_read_unprocessed_rows(spark, data_dir))


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and JSON types of each incoming key."""
    return keys.profile_keys(_read_unprocessed_rows(spark, data_dir))


def type_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a column type for each incoming key."""
    return infer_types(_read_unprocessed_fields(spark, data_dir))


def column_naming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a sanitised, unique column name to each incoming key."""
    return keys.assign_column_names(
        keys.distinct_keys(with_keys(_read_unprocessed_rows(spark, data_dir)))
    )


def drift_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema drift across the entire staging table: new keys, their share and type changes."""
    return keys.profile_daily_drift(Dataset(spark, data_dir).buffer())


def nested_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON paths and their types at every nesting level."""
    return profile_paths(_read_unprocessed_rows(spark, data_dir))


def value_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each key's values as email addresses, dates, integers, JSON or plain text."""
    return values.profile_value_classes(_read_unprocessed_fields(spark, data_dir))


def key_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each key's cardinality to distinguish identifiers from categorical fields."""
    return values.estimate_cardinalities(_read_unprocessed_fields(spark, data_dir))


def value_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length quantiles for each text field to size columns and detect oversized values."""
    return values.compute_length_quantiles(_read_unprocessed_fields(spark, data_dir))


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each key's most frequent values to identify enums, defaults and hot keys."""
    return values.estimate_frequent_values(_read_unprocessed_fields(spark, data_dir))


def key_value_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with overlapping values, which may be renamed fields or join keys."""
    return find_value_overlaps(_read_unprocessed_fields(spark, data_dir))


def shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct key set with its frequency and an example."""
    return shapes.describe_shapes(_read_unprocessed_rows(spark, data_dir))


def key_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key co-occurrences to identify keys that belong in the same table."""
    return shapes.count_key_cooccurrences(_read_unprocessed_rows(spark, data_dir))


def shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records by key set similarity. Useful when file names are uninformative."""
    return shapes.cluster_by_shape(_read_unprocessed_rows(spark, data_dir))


def covering_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 50 rows that together cover as many incoming fields as possible."""
    return select_covering_rows(_read_unprocessed_rows(spark, data_dir))
