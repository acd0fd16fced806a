"""Target table definitions that drive extraction and backfill."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from enum import Enum
from itertools import count, groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tablewright.runtime import collect_bounded

TEXT = "text"
INTEGER = "integer"
BIGINT = "bigint"
JSON = "json"
# Both values are also valid SQL type names.
INTEGER_TYPES = (INTEGER, BIGINT)
LINEAGE = ("source_id", "source_object")
MAX_DESIGN_COLUMNS = 100_000

_SPARK_TYPES = {
    TEXT: StringType(),
    INTEGER: IntegerType(),
    BIGINT: LongType(),
    JSON: StringType(),
}
_TYPE_METADATA = "column_type"


class Precedence(Enum):
    """Rule for choosing which source key supplies a column's value."""

    PRESENT = "the first key that is present, whatever it holds"
    NON_EMPTY = "the first key that holds neither JSON null nor ''"
    NON_NULL = (
        "the first key that does not hold JSON null; if it holds '', there is no value"
    )


def make_struct_field(name: str, column_type: str) -> StructField:
    """Build a nullable field. JSON is stored as a string to preserve number formatting, and tagged in metadata."""
    metadata = {_TYPE_METADATA: JSON} if column_type == JSON else {}
    return StructField(name, _SPARK_TYPES[column_type], True, metadata)


def field_type(field: StructField) -> str:
    """Return a stored column's design type, falling back to the Spark type name."""
    if field.dataType == StringType():
        return field.metadata.get(_TYPE_METADATA, TEXT)
    return INTEGER if field.dataType == IntegerType() else field.dataType.simpleString()


def get_column_types(schema: StructType) -> dict[str, str]:
    """Map each non-lineage column to its design type, in schema order."""
    return {
        field.name: field_type(field) for field in schema if field.name not in LINEAGE
    }


def find_common_type(types: Iterable[str]) -> str:
    """Return the narrowest type that can represent values of all the given types."""
    distinct_types = set(types)
    if distinct_types == {INTEGER, BIGINT}:
        return BIGINT
    return distinct_types.pop() if len(distinct_types) == 1 else TEXT


def make_unique_name(base: str, existing_names: Collection[str]) -> str:
    """Return the first unused name in the sequence `base`, `base__2`, `base__3`, etc."""
    candidates = (base if suffix == 1 else f"{base}__{suffix}" for suffix in count(1))
    return next(name for name in candidates if name not in existing_names)


@dataclass(frozen=True)
class ColumnDesign:
    """A target column and its top-level payload source keys, in priority order.

    Rows with no value for a `required` column are excluded from the table.
    """

    name: str
    type: str
    keys: tuple[str, ...]
    precedence: Precedence = Precedence.NON_EMPTY
    required: bool = False

    def __post_init__(self) -> None:
        if self.type not in _SPARK_TYPES:
            raise ValueError(
                f"column {self.name!r} has the unsupported type {self.type!r}"
            )

    @property
    def is_integer(self) -> bool:
        return self.type in INTEGER_TYPES

    @property
    def sql_type(self) -> str:
        return _SPARK_TYPES[self.type].simpleString()


@dataclass(frozen=True)
class TableDesign:
    """A target table definition: the two lineage columns followed by `columns`.

    Attributes:
        selector_keys: A payload must have at least one of these keys to match. `None` disables this filter.
        match_bare_names: Also match array or string payloads that have a selector key's name as a value.
        strict_integers: Treat '' in an integer column as an error instead of a missing value.
    """

    entity: str
    columns: tuple[ColumnDesign, ...]
    selector_keys: tuple[str, ...] | None = None
    match_bare_names: bool = False
    strict_integers: bool = False

    def __post_init__(self) -> None:
        name_counts = Counter(name.lower() for name in self.schema.names)
        if duplicates := sorted(
            name for name, occurrences in name_counts.items() if occurrences > 1
        ):
            raise ValueError(
                f"table {self.entity!r} repeats column names: {duplicates}"
            )

    @property
    def schema(self) -> StructType:
        lineage_fields = [
            make_struct_field(name, dtype)
            for name, dtype in zip(LINEAGE, (BIGINT, TEXT))
        ]
        return StructType(
            lineage_fields + [make_struct_field(c.name, c.type) for c in self.columns]
        )

    @property
    def source_keys(self) -> tuple[str, ...]:
        """The distinct source keys across all columns."""
        return tuple(
            dict.fromkeys(key for column in self.columns for key in column.keys)
        )

    @property
    def entry_keys(self) -> tuple[str, ...] | None:
        """Prefilter keys: every matching payload has at least one. `None` if no such keys exist."""
        return next(
            (column.keys for column in self.columns if column.required),
            self.selector_keys,
        )

    def column(self, name: str) -> ColumnDesign:
        """Look up a column by name."""
        return {column.name: column for column in self.columns}[name]

    def columns_by_type(self) -> dict[str, list[ColumnDesign]]:
        """Group columns by type, preserving table order."""
        types = dict.fromkeys(column.type for column in self.columns)
        return {
            dtype: [column for column in self.columns if column.type == dtype]
            for dtype in types
        }

    def deciding_part(self) -> TableDesign:
        """Prune the design to the columns needed for routing and cast validation, making extraction cheaper."""
        return replace(
            self, columns=tuple(c for c in self.columns if c.required or c.is_integer)
        )

    def with_columns(self, *columns: ColumnDesign) -> TableDesign:
        """Return a copy with new columns appended and same-named columns replaced at their existing positions."""
        by_name = {column.name: column for column in (*self.columns, *columns)}
        return replace(self, columns=tuple(by_name.values()))


def designs_from_spec(spec_df: DataFrame) -> list[TableDesign]:
    """Parse a user-defined spec with one row per column into table designs, sorted by name."""
    rows = collect_bounded(spec_df, MAX_DESIGN_COLUMNS, "columns in the design")
    rows.sort(key=lambda row: (row.entity, row.column_no, row.column_name))
    designs = []
    for entity, group in groupby(rows, key=lambda row: row.entity):
        column_specs = [(row, _column_from_spec(row)) for row in group]
        selector_keys = [
            key
            for row, column in column_specs
            if row.is_selector
            for key in column.keys
        ]
        designs.append(
            TableDesign(entity, tuple(c for _, c in column_specs), tuple(selector_keys))
        )
    return designs


def _column_from_spec(row: Row) -> ColumnDesign:
    column_type = row.column_type if row.column_type in (INTEGER, JSON) else TEXT
    keys = tuple(key for key in row.source_keys if key is not None)
    precedence = Precedence.PRESENT if column_type == JSON else Precedence.NON_EMPTY
    return ColumnDesign(row.column_name, column_type, keys, precedence, row.is_required)
