"""Rule-based and ML-based entity discovery for incoming records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablewright.discovery.aliases import discover_aliases
from tablewright.discovery.entities import (
    discover_entities,
    label_records,
    match_live_tables,
)
from tablewright.discovery.stems import count_stem_shapes, profile_stems, with_stem
from tablewright.discovery.values import select_scalar_values
from tablewright.jobs.nesting import read_child_values, write_child_tables
from tablewright.learning.classifier import get_unambiguous_labels, train_classifier
from tablewright.learning.clustering import cluster_records
from tablewright.learning.designer import learn_design
from tablewright.learning.loader import (
    read_learned_values,
    load_learned_tables,
    store_learned_design,
    parse_waiting_records,
)
from tablewright.learning.matcher import fit_column_matcher
from tablewright.operators.buffer import waiting
from tablewright.operators.fields import explode_fields, with_keys
from tablewright.sources.dataset import Dataset
from tablewright.sources.warehouse import create_scratch_warehouse


def stem_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys by file name stem, the main indicator of a file's contents."""
    return profile_stems(_get_stem_shape_counts(Dataset(spark, data_dir)))


def entity_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an entity to each record by grouping file name stems with similar keys."""
    return label_records(waiting(Dataset(spark, data_dir).buffer()))


def entity_match_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each discovered entity extends a live table or needs a new one."""
    dataset = Dataset(spark, data_dir)
    return match_live_tables(
        discover_entities(_get_stem_shape_counts(dataset)), dataset.live_schemas()
    )


def alias_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are aliases for the same field within an entity."""
    return discover_aliases(waiting(Dataset(spark, data_dir).buffer()))


def entity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an entity classifier on the labelled rows and classify the entire staging table."""
    dataset = Dataset(spark, data_dir)
    staging_df = dataset.buffer()
    labels_df = dataset.labels()
    classifier = train_classifier(
        create_scratch_warehouse(spark), staging_df, labels_df
    )
    role = (
        when(col("label").isNull(), "unlabelled")
        .when(col("is_test"), "test")
        .otherwise("train")
    )
    return (
        classifier.predict(staging_df)
        .join(get_unambiguous_labels(labels_df), "id", "left")
        .select("id", role.alias("role"), "label", "predicted_entity", "confidence")
    )


def entity_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records by payload alone. Labels are included only for comparison."""
    dataset = Dataset(spark, data_dir)
    clustered_df = cluster_records(
        create_scratch_warehouse(spark), waiting(dataset.buffer())
    )
    return clustered_df.join(
        get_unambiguous_labels(dataset.labels()), "id", "left"
    ).select("id", "cluster_no", "label")


def column_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a live column for each incoming key, matching on values to handle renamed keys."""
    dataset = Dataset(spark, data_dir)
    values_df = select_scalar_values(explode_fields(waiting(dataset.buffer())))
    return fit_column_matcher(dataset.live_tables().values()).suggest(values_df)


def schema_design_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose normalised tables for unprocessed records, with descriptions and a mapping for every key."""
    dataset = Dataset(spark, data_dir)
    return learn_design(waiting(dataset.buffer()), dataset.live_tables()).describe()


def learned_design_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unprocessed records with a learned design and read back all values. Labels are only for comparison."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse()
    with parse_waiting_records(warehouse.snapshot()) as records:
        store_learned_design(warehouse, records)
        loaded = load_learned_tables(warehouse, records)
    labels_df = get_unambiguous_labels(dataset.labels()).select(
        col("id").alias("source_id"), "label"
    )
    return read_learned_values(loaded).join(labels_df, "source_id", "left")


def child_tables_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise nested fields of unprocessed records into typed child tables and return all stored values."""
    warehouse = Dataset(spark, data_dir).trial_warehouse(live=False)
    write_child_tables(warehouse)
    return read_child_values(warehouse.snapshot())


def _get_stem_shape_counts(dataset: Dataset) -> DataFrame:
    return count_stem_shapes(with_stem(with_keys(waiting(dataset.buffer()))))
