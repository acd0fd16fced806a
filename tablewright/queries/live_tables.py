"""Queries for auditing and normalising the live tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.discovery.relations import find_functional_dependencies, shared_values
from tablewright.jobs.upkeep import deduplicate_live_tables, write_order_lines
from tablewright.operators.reconcile import trace_lineage
from tablewright.plans.presets import LOADS
from tablewright.sources import schemas
from tablewright.sources.dataset import Dataset
from tablewright.sources.layout import STAGING_TABLE


def lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each source ID across tables to detect rows that were loaded but never finalised in staging."""
    dataset = Dataset(spark, data_dir)
    live_tables = dataset.live_tables(*(design.entity for design in LOADS))
    return trace_lineage(
        dataset.read(STAGING_TABLE, schemas.STAGING_SCHEMA), live_tables
    )


def live_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by reruns and report the original row count for each source ID."""
    return deduplicate_live_tables(
        Dataset(spark, data_dir).trial_warehouse(buffer=False)
    )


def order_lines_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise single-item and multi-item orders into one child table of order lines."""
    return write_order_lines(Dataset(spark, data_dir).trial_warehouse(buffer=False))


def dependency_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functional dependencies between columns to identify candidate keys and guide normalisation."""
    return find_functional_dependencies(Dataset(spark, data_dir).live_tables())


def join_key_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate join keys: columns in different tables with overlapping values."""
    return shared_values(Dataset(spark, data_dir).live_tables())
