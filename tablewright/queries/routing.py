"""Dry-run queries that show how the built-in loads would route and validate unprocessed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import tallies
from tablewright.operators.buffer import waiting
from tablewright.operators.extract import Extraction, extract
from tablewright.plans.presets import EMAIL_COLUMNS, LOADS, MODELS
from tablewright.sources.dataset import Dataset


def _extract_unprocessed_rows(spark: SparkSession, data_dir: str) -> Extraction:
    designs = [design.deciding_part() for design in LOADS]
    return extract(waiting(Dataset(spark, data_dir).buffer()), designs)


def entity_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target tables (zero or more) for each unprocessed row."""
    return _extract_unprocessed_rows(spark, data_dir).routes()


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unprocessed rows routed to each table and those that match no table."""
    return tallies.count_routes(_extract_unprocessed_rows(spark, data_dir))


def cast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that would cause a cast failure during a load."""
    return _extract_unprocessed_rows(spark, data_dir).cast_failures()


def row_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a cycle would accept or reject each unprocessed row, with the reason."""
    return _extract_unprocessed_rows(spark, data_dir).verdicts().drop("entities")


def classification_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unprocessed rows that a cycle would accept and reject, grouped by reason."""
    return tallies.count_verdicts(_extract_unprocessed_rows(spark, data_dir))


def unmapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that a cycle would drop because they are not mapped to any column."""
    return tallies.find_unmapped_fields(
        waiting(Dataset(spark, data_dir).buffer()), LOADS
    )


def load_model_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that differ between the incremental loads and the full model rebuilds."""
    staging_df = Dataset(spark, data_dir).buffer()
    return tallies.compare_loads_with_models(staging_df, LOADS, MODELS, EMAIL_COLUMNS)
