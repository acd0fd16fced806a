"""A directory of exported tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.folders import Folder
from tablewright.plans.design import (
    JSON,
    TEXT,
    TableDesign,
    designs_from_spec,
    field_type,
    make_struct_field,
)
from tablewright.plans.presets import COLUMN_TYPES
from tablewright.runtime import run_in_parallel, repartition_small_scan
from tablewright.sources import schemas
from tablewright.sources.layout import STAGING_TABLE, LIVE_PREFIX
from tablewright.sources.warehouse import Table, Warehouse, create_scratch_warehouse


class Dataset:
    """Read-only access to the staging table, live tables, uploads and table designs in one directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, folder)

    def path(self, name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self._folder.path}/{name}.parquet"

    def read(self, name: str, schema: str | StructType) -> DataFrame:
        """Read a table with the given schema."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def buffer(self) -> DataFrame:
        """Read the staging table, repartitioning if needed to parallelize parsing."""
        return repartition_small_scan(
            self.read(STAGING_TABLE, schemas.STAGING_SCHEMA), "id"
        )

    def objects(self) -> DataFrame:
        """Read the objects currently in the buckets."""
        return repartition_small_scan(
            self.read("bucket_objects", schemas.OBJECTS), *schemas.OBJECT_KEY_COLUMNS
        )

    def envelopes(self) -> DataFrame:
        """Read the push notification log."""
        return repartition_small_scan(
            self.read("push_envelopes", schemas.ENVELOPES_SCHEMA), "delivery_id"
        )

    def marks(self) -> DataFrame:
        """Read the staging IDs that a loader marked as accepted or rejected."""
        return self.read("settle_marks", schemas.MARKS_SCHEMA)

    def labels(self) -> DataFrame:
        """Read the entity labels manually assigned to a subset of staging rows."""
        return self.read("record_labels", schemas.LABELS_SCHEMA)

    def designs(self) -> list[TableDesign]:
        """Load the proposed table designs from the hand-written spec."""
        return designs_from_spec(self.read("spec_columns", schemas.SPEC_SCHEMA))

    def live_schemas(self, *entities: str) -> dict[str, StructType]:
        """Return live table schemas keyed by entity. Defaults to all entities in the dataset."""
        if not entities:
            filenames = self._folder.names(f"{LIVE_PREFIX}*.parquet")
            entities = tuple(
                f.removeprefix(LIVE_PREFIX).removesuffix(".parquet") for f in filenames
            )
        table_schemas = run_in_parallel(
            self.spark, [partial(self._live_schema, e) for e in entities]
        )
        return dict(zip(entities, table_schemas))

    def live_tables(self, *entities: str) -> dict[str, DataFrame]:
        """Read live tables keyed by entity. Defaults to all entities in the dataset."""
        table_schemas = self.live_schemas(*entities)
        return {
            entity: self.read(LIVE_PREFIX + entity, table_schemas[entity])
            for entity in table_schemas
        }

    def attach_to(
        self, warehouse: Warehouse, *, buffer: bool = True, live: bool = True
    ) -> None:
        """Register the staging and live tables in a warehouse without copying their files."""
        table_schemas = {}
        if buffer:
            table_schemas[STAGING_TABLE] = StructType.fromDDL(schemas.BUFFER_SCHEMA)
        if live:
            table_schemas |= {
                LIVE_PREFIX + name: schema
                for name, schema in self.live_schemas().items()
            }
        txn = warehouse.begin()
        if conflicts := sorted(table_schemas.keys() & txn.tables.keys()):
            raise ValueError(f"the warehouse already has the tables {conflicts}")
        txn.tables |= {
            name: Table(table_schemas[name], (self.path(name),))
            for name in table_schemas
        }
        txn.commit("attach", folder=self._folder.path, tables=sorted(table_schemas))

    def trial_warehouse(self, *, buffer: bool = True, live: bool = True) -> Warehouse:
        """Create a scratch warehouse in the checkpoint directory to run jobs without modifying the dataset."""
        warehouse = create_scratch_warehouse(self.spark)
        self.attach_to(warehouse, buffer=buffer, live=live)
        return warehouse

    def _live_schema(self, entity: str) -> StructType:
        """Read a live table's schema and re-tag the built-in JSON columns, which exports store as plain text."""
        stored_schema = self.spark.read.parquet(self.path(LIVE_PREFIX + entity)).schema
        return StructType(
            [
                (
                    make_struct_field(field.name, JSON)
                    if COLUMN_TYPES.get(field.name) == JSON
                    and field_type(field) == TEXT
                    else field
                )
                for field in stored_schema
            ]
        )
