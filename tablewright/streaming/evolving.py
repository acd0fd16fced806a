"""Schema evolution for a streaming table: add columns and widen types based on incoming payloads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tablewright.discovery.types import inferred_type, type_evidence
from tablewright.functions import tokens
from tablewright.functions.columns import column_named, null, quoted, string_array
from tablewright.functions.names import column_base
from tablewright.operators.buffer import waiting
from tablewright.operators.extract import extract_routed
from tablewright.operators.fields import with_members
from tablewright.operators.joins import broadcast_if_small
from tablewright.plans.design import (
    BIGINT,
    INTEGER,
    LINEAGE,
    ColumnDesign,
    TableDesign,
    make_unique_name,
)
from tablewright.runtime import (
    rebalance_for_write,
    run_in_parallel,
    create_local_df,
    stashed,
)
from tablewright.sources.warehouse import Transaction, Snapshot, Table, Warehouse
from tablewright.streaming.sink import start_stream

# The only JSON integer whose text does not round-trip through an integer column.
_NEGATIVE_ZERO = "-0 "
_CHANGES_SCHEMA = "batch_id bigint, field_key string, column_name string, old_type string, new_type string"
_COLUMNS_SCHEMA = "field_key string, column_name string, column_type string, filled_count bigint, table_rows bigint"


class EvolvingTable:
    """A table with no predefined schema, whose columns are inferred from incoming payload keys.

    A key is promoted to a column once it appears in `min_rows` rows. Until then its values are buffered in
    `<name>_waiting_values`, so each payload is parsed only once. Adding a column rewrites only the folders
    with buffered values to backfill, and changing a type only those that contain the column; widening an
    integer to bigint needs no rewrite. Each schema change is logged in `<name>_schema_changes`.
    """

    def __init__(self, name: str, min_rows: int = 10) -> None:
        self.name = name
        self.min_rows = min_rows
        self.waiting_table = f"{name}_waiting_values"
        self.keys_table = f"{name}_keys"
        self.changes_table = f"{name}_schema_changes"
        self._columns_note = f"columns:{name}"

    def follow(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        route: TableDesign,
        *,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that appends unprocessed rows matching `route`, evolving the schema as needed."""
        routed = extract_routed(waiting(stream_df), [route.deciding_part()])
        parsed_df = (
            with_members(routed.frame)
            .select("id", "object_name", "members")
            .toDF(*LINEAGE, "members")
        )
        return start_stream(
            parsed_df, warehouse, f"evolve_{self.name}", self._append, interval=interval
        )

    def columns(self, snapshot: Snapshot) -> dict[str, ColumnDesign]:
        """Return the column definitions by payload key, excluding lineage columns."""
        return {
            key: ColumnDesign(name, dtype, (key,))
            for key, name, dtype in snapshot.notes.get(self._columns_note, ())
        }

    def describe(self, snapshot: Snapshot) -> DataFrame:
        """Return each column's payload key, name, type and non-null count, with the table's row count."""
        columns = self.columns(snapshot)
        count_exprs = [count(quoted(column.name)) for column in columns.values()]
        total_rows, *non_null_counts = (
            snapshot.read(self.name).agg(count("*"), *count_exprs).first()
        )
        rows = [
            (key, columns[key].name, columns[key].type, n, total_rows)
            for key, n in zip(columns, non_null_counts)
        ]
        return create_local_df(snapshot.spark, rows, _COLUMNS_SCHEMA)

    def _append(self, txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        with stashed(batch_df) as df:
            fields_df = df.select(
                "source_id", explode("members").alias("field_key", "token")
            )
            old_columns = self.columns(txn)
            columns = _evolve_columns(old_columns, self._update_keys(txn, fields_df))
            txn.notes[self._columns_note] = [
                [key, column.name, column.type] for key, column in columns.items()
            ]
            design = TableDesign(self.name, tuple(columns.values()))

            old_types = {key: column.type for key, column in old_columns.items()}
            changed = {
                key: column
                for key, column in columns.items()
                if column != old_columns.get(key)
            }
            to_rewrite = [
                new
                for key, new in changed.items()
                if (old_types.get(key), new.type) != (INTEGER, BIGINT)
            ]
            txn.tables[self.name] = Table(
                design.schema, self._revised_parts(txn, to_rewrite)
            )

            writes = {
                self.name: _cast_to_design(df, design),
                self.waiting_table: _waiting(fields_df, list(columns)),
            }
            if changed:
                log_rows = [
                    (batch_id, key, new.name, old_types.get(key), new.type)
                    for key, new in changed.items()
                ]
                writes[self.changes_table] = create_local_df(
                    txn.spark, log_rows, _CHANGES_SCHEMA
                ).coalesce(1)
            run_in_parallel(
                txn.spark,
                [
                    partial(txn.append, name, output_df)
                    for name, output_df in writes.items()
                ],
            )

    def _update_keys(self, txn: Transaction, fields_df: DataFrame) -> list[Row]:
        """Merge a batch into the cumulative key statistics and return the keys seen in at least `min_rows` rows."""
        stats_df = fields_df.select(
            "field_key",
            lit(1).cast("bigint").alias("row_count"),
            type_evidence(col("token")).alias("evidence"),
        )
        if self.keys_table in txn.tables:
            stats_df = stats_df.unionByName(txn.read(self.keys_table))
        totals_df = stats_df.groupBy("field_key").agg(
            F.sum("row_count").alias("row_count"), bit_or("evidence").alias("evidence")
        )
        key = col("field_key")
        stored_df = txn.read(txn.replace(self.keys_table, totals_df))
        frequent_keys_df = stored_df.where(col("row_count") >= self.min_rows).select(
            key,
            column_base(key).alias("base"),
            inferred_type(key, col("evidence")).alias("column_type"),
        )
        # Safe to collect: one row per column, so the result is no larger than the table's schema.
        return frequent_keys_df.collect()

    def _revised_parts(
        self, txn: Transaction, changed_columns: Sequence[ColumnDesign]
    ) -> tuple[str, ...]:
        """Rewrite folders that contain a changed column or need a backfill, and return all the table's folders."""
        table = txn.tables.get(self.name)
        if not (table and changed_columns):
            return table.parts if table else ()
        key = col("field_key")
        pivot_exprs = [
            F.max(when(key == column.keys[0], col("text_value")))
            for column in changed_columns
        ]
        backfill_df = txn.read(self.waiting_table).where(
            key.isin([column.keys[0] for column in changed_columns])
        )
        backfill_df = broadcast_if_small(
            backfill_df.groupBy("source_id").agg(array(*pivot_exprs).alias("_due"))
        )
        id_range = backfill_df.select(F.min("source_id"), F.max("source_id")).first()
        in_id_range = (
            col("source_id").between(*id_range)
            if id_range[0] is not None
            else lit(False)
        )

        def rewrite_part(part: str) -> tuple[str, ...]:
            df = txn.spark.read.parquet(part)
            has_column = any(column.name in df.columns for column in changed_columns)
            if (
                not has_column
                and df.where(in_id_range)
                .join(backfill_df, "source_id", "left_semi")
                .isEmpty()
            ):
                return (part,)
            column_exprs = {}
            for position, column in enumerate(changed_columns):
                old_value = (
                    column_named(column.name).cast("string")
                    if column.name in df.columns
                    else null("string")
                )
                column_exprs[column.name] = coalesce(
                    col("_due")[position], old_value
                ).cast(column.sql_type)
            return txn.write(
                df.join(backfill_df, "source_id", "left")
                .withColumns(column_exprs)
                .drop("_due")
            ).parts

        return sum(
            run_in_parallel(
                txn.spark, [partial(rewrite_part, part) for part in table.parts]
            ),
            (),
        )


def _evolve_columns(
    columns: Mapping[str, ColumnDesign], frequent_keys: Sequence[Row]
) -> dict[str, ColumnDesign]:
    evolved = dict(columns)
    used_names = {*LINEAGE, *(column.name for column in columns.values())}
    for row in sorted(
        frequent_keys, key=lambda row: (row.field_key != row.base, row.field_key)
    ):
        name = (
            columns[row.field_key].name
            if row.field_key in columns
            else make_unique_name(row.base, used_names)
        )
        used_names.add(name)
        evolved[row.field_key] = ColumnDesign(name, row.column_type, (row.field_key,))
    return evolved


def _cast_to_design(df: DataFrame, design: TableDesign) -> DataFrame:
    """Cast payload fields to the table schema. The inferred types fit every value, so a plain cast is safe."""
    field_tokens = transform(
        string_array(design.source_keys), lambda key: col("members")[key]
    )
    texts = transform(
        field_tokens,
        lambda token: when(tokens.is_populated(token), tokens.to_text(token)),
    )
    cast_exprs = (
        f"CAST(texts[{position}] AS {column.sql_type})"
        for position, column in enumerate(design.columns)
    )
    return (
        df.select(*LINEAGE, texts.alias("texts"))
        .selectExpr(*LINEAGE, *cast_exprs)
        .toDF(*design.schema.names)
    )


def _waiting(fields_df: DataFrame, promoted_keys: Sequence[str]) -> DataFrame:
    key, token = col("field_key"), col("token")
    buffered_df = fields_df.where(
        tokens.is_populated(token)
        & (~key.isin(promoted_keys) | (token == _NEGATIVE_ZERO))
    )
    return rebalance_for_write(
        buffered_df.select(
            "source_id", "field_key", tokens.to_text(token).alias("text_value")
        )
    )
