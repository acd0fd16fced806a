"""Schema evolution: check a design against an existing table's schema and adapt it to that table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.types import StructType

from tablewright.plans.design import (
    BIGINT,
    INTEGER,
    ColumnDesign,
    TableDesign,
    get_column_types,
    find_common_type,
)


def is_read_compatible(design: TableDesign, stored: StructType) -> bool:
    """Return whether Parquet files with the stored schema can be read with the design's schema without a rewrite."""
    proposed_types = get_column_types(design.schema)
    return all(
        proposed_types.get(name) == dtype
        or (dtype, proposed_types.get(name)) == (INTEGER, BIGINT)
        for name, dtype in get_column_types(stored).items()
    )


def is_lossless_change(design: TableDesign, stored: StructType) -> bool:
    """Return whether the design keeps every stored column with the same or a wider type."""
    proposed_types = get_column_types(design.schema)
    return all(
        name in proposed_types
        and find_common_type([proposed_types[name], dtype]) == proposed_types[name]
        for name, dtype in get_column_types(stored).items()
    )


def find_narrowed_columns(
    design: TableDesign, stored: StructType
) -> list[ColumnDesign]:
    """Return the design columns whose new type cannot represent every value of the stored type."""
    stored_types = get_column_types(stored)
    return [
        column
        for column in design.columns
        if column.is_integer
        and stored_types.get(column.name, INTEGER) not in (INTEGER, column.type)
    ]


def adapt_to_stored_schema(design: TableDesign, stored: StructType) -> TableDesign:
    """Adapt a design to the column types and extra columns of an existing table.

    Design columns missing from the table are kept because they may affect row routing.
    """
    return design.with_columns(
        *(
            replace(column, type=dtype)
            for column, dtype in _match_stored_columns(design, stored)
        )
    )


def covering(design: TableDesign, stored: StructType | None) -> TableDesign:
    """Widen a design so that backfilling from an existing table loses no columns or values."""
    if stored is None:
        return design
    return design.with_columns(
        *(
            replace(column, type=find_common_type([column.type, dtype]))
            for column, dtype in _match_stored_columns(design, stored)
        )
    )


def _match_stored_columns(
    design: TableDesign, stored: StructType
) -> list[tuple[ColumnDesign, str]]:
    """Return each stored column's design and stored type. Columns missing from the design get no source keys."""
    by_name = {column.name: column for column in design.columns}
    return [
        (by_name.get(name) or ColumnDesign(name, dtype, ()), dtype)
        for name, dtype in get_column_types(stored).items()
    ]
