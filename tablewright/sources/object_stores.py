"""Fetch the objects referenced by notifications, from files or from a table of object contents."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tablewright.functions.columns import any_of
from tablewright.operators.joins import broadcast_if_small
from tablewright.sources.schemas import OBJECT_KEY_COLUMNS, UPLOAD_KEY_COLUMNS
from tablewright.sources.upload_folder import UploadFolder

ObjectSource = DataFrame | UploadFolder

_MAX_NAME_RANGES = 16


class ObjectStore(Protocol):
    """Object storage interface. Metadata is looked up first so that already staged objects are never read."""

    def locate(self, object_keys: DataFrame) -> DataFrame:
        """Add each object's `updated_at`, which is NULL if the object does not exist."""

    def read(self, object_metadata: DataFrame) -> DataFrame:
        """Add each object's `content`, which is NULL if the object was deleted after the lookup."""


class ObjectTable:
    """An object store backed by a DataFrame of `bucket`, `object_name`, `updated_at` and `content`."""

    def __init__(self, objects: DataFrame) -> None:
        self._objects = objects

    def locate(self, object_keys: DataFrame) -> DataFrame:
        return object_keys.join(
            self._objects.select(*UPLOAD_KEY_COLUMNS), OBJECT_KEY_COLUMNS, "left"
        )

    def read(self, object_metadata: DataFrame) -> DataFrame:
        return self._objects.join(
            broadcast_if_small(object_metadata), UPLOAD_KEY_COLUMNS
        )


def open_store(source: ObjectSource, object_keys: DataFrame) -> ObjectStore:
    """Return a store for the given objects. Tables are filtered by key range; sort them by name for data skipping."""
    return (
        ObjectTable(source.where(build_name_range_filter(object_keys)))
        if isinstance(source, DataFrame)
        else source
    )


def build_name_range_filter(object_keys: DataFrame) -> Column:
    """Build a Parquet pushdown predicate from a few ranges covering all keys. It is selective for small key sets."""
    bounds = [
        agg_fn(column) for column in OBJECT_KEY_COLUMNS for agg_fn in (F.min, F.max)
    ]
    ranges = (
        object_keys.groupBy(pmod(xxhash64(*OBJECT_KEY_COLUMNS), lit(_MAX_NAME_RANGES)))
        .agg(*bounds)
        .collect()
    )
    return any_of(
        col("bucket").between(*row[1:3]) & col("object_name").between(*row[3:])
        for row in ranges
    )
