"""Apply table designs to buffer rows: route them to tables, cast values and report validation results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    exists,
    explode_outer,
    inline,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from tablewright.functions import tokens
from tablewright.functions.columns import all_of, any_of, count_true, string_array
from tablewright.operators.buffer import ACCEPTED, REJECTED
from tablewright.operators.fields import FieldExtractor, prefilter_by_keys
from tablewright.plans.design import (
    BIGINT,
    INTEGER,
    INTEGER_TYPES,
    JSON,
    TEXT,
    ColumnDesign,
    TableDesign,
)
from tablewright.runtime import observe_metrics, stashed
from tablewright.sources.objects import RAW_KEY

OK = "ok"
UNROUTED = "unrouted"
CAST_FAILED = "cast_failed"
ASSIGNED_TABLE = "assigned_table"

_FAILURES_TYPE = "array<struct<column_name: string, text_value: string>>"
_CONVERTERS = {
    TEXT: tokens.to_text,
    JSON: tokens.to_json,
    INTEGER: lambda token: tokens.to_integer(token, INTEGER),
    BIGINT: lambda token: tokens.to_integer(token, BIGINT),
}


@dataclass(frozen=True)
class ExtractionTarget:
    """A target table's design, with its routing and validation expressions."""

    design: TableDesign
    slot: int
    picker: FieldExtractor

    @property
    def entity(self) -> str:
        return self.design.entity

    @cached_property
    def routed(self) -> Column:
        """Whether the row is routed to this table."""
        return col(f"routed_{self.slot}")

    @cached_property
    def failed(self) -> Column:
        """Whether the row is routed to this table but fails an integer cast."""
        return col(f"failed_{self.slot}")

    @cached_property
    def kept(self) -> Column:
        """Whether the row is routed to this table and has no cast failures."""
        return self.routed & ~self.failed

    def failures(self) -> Column:
        """Return the row's integer cast failures as an array of (`column_name`, `text_value`)."""
        by_type = self.design.columns_by_type()
        failure_arrays = [
            self._failures(dtype, by_type[dtype])
            for dtype in INTEGER_TYPES
            if dtype in by_type
        ]
        return concat(array().cast(_FAILURES_TYPE), *failure_arrays)

    def text(self, column_name: str) -> Column:
        """Return the source value of a target column as text."""
        return tokens.to_text(self.picker.find(self.design.column(column_name)))

    def routing_test(self, has_assigned_table: bool) -> Column:
        """Build the aliased expression that `routed` references."""
        design, extractor = self.design, self.picker
        conditions = [
            extractor.has_value(column) for column in design.columns if column.required
        ]
        if design.selector_keys is not None:
            conditions.append(
                extractor.has_any(
                    design.selector_keys, bare_names=design.match_bare_names
                )
            )
        if has_assigned_table:
            conditions.append(col(ASSIGNED_TABLE).eqNullSafe(design.entity))
        return all_of(conditions).alias(f"routed_{self.slot}")

    def failure_test(self) -> Column:
        """Build the aliased expression that `failed` references."""
        by_type = self.design.columns_by_type()
        tokens_by_type = {
            dtype: self.picker.find_all(by_type[dtype])
            for dtype in INTEGER_TYPES
            if dtype in by_type
        }
        conditions = [
            exists(candidates, self._is_bad(dtype))
            for dtype, candidates in tokens_by_type.items()
        ]
        return (self.routed & any_of(conditions)).alias(f"failed_{self.slot}")

    def _is_bad(self, dtype: str) -> Callable[[Column], Column]:
        return lambda token: tokens.is_bad_integer(
            token, dtype, strict=self.design.strict_integers
        )

    def _failures(self, dtype: str, columns: Sequence[ColumnDesign]) -> Column:
        def build_failure(name: Column, token: Column) -> Column:
            failure = struct(
                name.alias("column_name"), tokens.to_text(token).alias("text_value")
            )
            return when(self._is_bad(dtype)(token), failure)

        names = string_array(column.name for column in columns)
        return array_compact(
            zip_with(names, self.picker.find_all(columns), build_failure)
        )


@dataclass(frozen=True)
class ExtractionCounts:
    """Row counts of an extraction; `routed`, `failed` and `accepted` are keyed by entity."""

    rows: int
    accepted_rows: int
    id_range: tuple[int, int] | None
    routed: dict[str, int]
    failed: dict[str, int]
    accepted: dict[str, int]


@dataclass(frozen=True)
class Extraction:
    """The result of `extract`: one row per buffer row, with the values extracted for all table designs."""

    frame: DataFrame
    targets: tuple[ExtractionTarget, ...]

    def over(self, df: DataFrame) -> Extraction:
        """Return an extraction with the same targets over `df`, which must have this extraction's columns."""
        return Extraction(df, self.targets)

    def where(self, condition: Column) -> Extraction:
        """Filter to rows that match `condition`."""
        return self.over(self.frame.where(condition))

    def accepted(self) -> Extraction:
        """Filter to rows routed to at least one table, with no cast failures in any of them."""
        return self.where(col("reason") == OK)

    def rejected(self) -> Extraction:
        """Filter to rows that are unrouted or have a cast failure."""
        return self.where(col("reason") != OK)

    def kept_nowhere(self) -> Extraction:
        """Filter to rows that no table accepts, even when each table is validated independently."""
        return self.where(~any_of(target.kept for target in self.targets))

    @contextmanager
    def stashed(self) -> Iterator[tuple[Extraction, ExtractionCounts]]:
        """Parse and count the rows in one pass, and keep them materialized while the target tables are written.

        Only rejected rows retain `raw_payload`, so the materialized data is about the size of the new rows.
        """
        pruned = self.frame.withColumn(
            "raw_payload", when(col("reason") != OK, col("raw_payload"))
        )
        observed, metrics = observe_metrics(pruned, **self._measures())
        with stashed(observed) as df:
            yield self.over(df), self._to_tally(metrics.get)

    @property
    def entities(self) -> Column:
        """The names of the tables a row is routed to, sorted by code point."""
        sorted_targets = sorted(self.targets, key=lambda target: target.entity)
        return array_compact(
            string_array(
                when(target.routed, target.entity) for target in sorted_targets
            )
        )

    def rows(self, target: ExtractionTarget) -> DataFrame:
        """Return the typed rows for a target table, with lineage columns first."""
        # Cast all columns of a type in one transform. With one expression per column, a wide table
        # generates a method that is too large for the JIT compiler and runs three times slower.
        typed_arrays, column_exprs = [], {}
        for dtype, columns in target.design.columns_by_type().items():
            typed_arrays.append(
                transform(target.picker.find_all(columns), _CONVERTERS[dtype]).alias(
                    f"{dtype}_values"
                )
            )
            column_exprs |= {
                column: f"{dtype}_values[{position}]"
                for position, column in enumerate(columns)
            }
        return (
            self.frame.where(target.kept)
            .select("id", "object_name", *typed_arrays)
            .selectExpr(
                "id",
                "object_name",
                *(column_exprs[column] for column in target.design.columns),
            )
            .toDF(*target.design.schema.names)
        )

    def quarantine(self, target: ExtractionTarget) -> DataFrame:
        """Return rows that fail an integer cast for a target table, with the invalid values and raw payload."""
        return self.frame.where(target.failed).select(
            col("id").alias("source_id"),
            col("object_name").alias("source_object"),
            target.failures().alias("failures"),
            "raw_payload",
        )

    def cast_failures(self) -> DataFrame:
        """Return one row per value that would fail to cast during a load."""
        table_failures = [
            struct(
                lit(target.entity).alias("entity"),
                when(target.failed, target.failures()).alias("failures"),
            )
            for target in self.targets
        ]
        return (
            self.frame.where(col("reason") == CAST_FAILED)
            .select("id", inline(array(*table_failures)))
            .select("id", "entity", inline("failures"))
        )

    def routes(self) -> DataFrame:
        """Return one row per buffer row and matching table, using 'unrouted' if no table matches."""
        return self.frame.select(
            "id", explode_outer(self.entities).alias("entity")
        ).fillna({"entity": UNROUTED})

    def verdicts(self) -> DataFrame:
        """Return whether each row is accepted or rejected, with the reason and its target tables."""
        verdict = (
            when(col("reason") == OK, ACCEPTED).otherwise(REJECTED).alias("verdict")
        )
        return self.frame.select(
            "id", verdict, "reason", "entity_count", self.entities.alias("entities")
        )

    def tally(self) -> ExtractionCounts:
        """Count rows overall and per table in one pass."""
        metrics = [metric.alias(name) for name, metric in self._measures().items()]
        return self._to_tally(self.frame.agg(*metrics).first().asDict())

    def _measures(self) -> dict[str, Column]:
        def count_per_table(conditions: Iterable[Column]) -> Column:
            return array(*map(count_if, conditions))

        is_accepted = col("reason") == OK
        return {
            "rows": count("*"),
            "accepted_rows": count_if(is_accepted),
            "id_range": array(F.min("id"), F.max("id")),
            "routed": count_per_table(target.routed for target in self.targets),
            "failed": count_per_table(target.failed for target in self.targets),
            "accepted": count_per_table(
                target.routed & is_accepted for target in self.targets
            ),
        }

    def _to_tally(self, counts: Mapping[str, Any]) -> ExtractionCounts:
        entities = [target.entity for target in self.targets]
        return ExtractionCounts(
            rows=counts["rows"],
            accepted_rows=counts["accepted_rows"],
            id_range=tuple(counts["id_range"]) if counts["rows"] else None,
            routed=dict(zip(entities, counts["routed"])),
            failed=dict(zip(entities, counts["failed"])),
            accepted=dict(zip(entities, counts["accepted"])),
        )


def extract(df: DataFrame, designs: Sequence[TableDesign]) -> Extraction:
    """Apply all designs to a batch or streaming DataFrame of buffer rows, with one parse per row and no shuffle.

    Designs apply independently, so a row may be routed to zero or more tables. If `df` has an
    `assigned_table` column, only structured records are routed, and only to the design with that name.

    The result keeps the columns of `df` and adds `entity_count` and `reason`, which is 'ok',
    'unrouted' or 'cast_failed'.
    """
    has_assigned_table = ASSIGNED_TABLE in df.columns
    keys = [
        key
        for design in designs
        for key in (*design.source_keys, *(design.selector_keys or ()))
    ]
    extractor = FieldExtractor([*keys, RAW_KEY] if has_assigned_table else keys)
    targets = tuple(
        ExtractionTarget(design, index, extractor)
        for index, design in enumerate(designs)
    )
    reason = (
        when(any_of(target.failed for target in targets), CAST_FAILED)
        .when(any_of(target.routed for target in targets), OK)
        .otherwise(UNROUTED)
    )
    parsed = extractor.read(df)
    if has_assigned_table:
        parsed = parsed.withColumn(
            ASSIGNED_TABLE, when(extractor.is_record(), col(ASSIGNED_TABLE))
        )
    validated = (
        parsed.select(
            "*", *(target.routing_test(has_assigned_table) for target in targets)
        )
        .select("*", *(target.failure_test() for target in targets))
        .withColumns(
            {
                "entity_count": count_true(target.routed for target in targets),
                "reason": reason,
            }
        )
    )
    return Extraction(validated, targets)


def extract_routed(df: DataFrame, designs: Sequence[TableDesign]) -> Extraction:
    """Run `extract` for load-only jobs, returning just the routed rows, including those with cast failures.

    Most unrouted payloads are never parsed. Only the buffer's lineage and payload columns are kept.
    """
    payloads = df.select("id", "object_name", "raw_payload")
    entry_keys = [design.entry_keys for design in designs]
    if None not in entry_keys:
        payloads = prefilter_by_keys(payloads, chain(*entry_keys))
    extraction = extract(payloads, designs)
    return extraction.where(any_of(target.routed for target in extraction.targets))
