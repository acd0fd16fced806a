"""Build models: tables that are fully refreshed from a design or a SQL query.

Models are stored as `model_<name>`, separately from the proposed tables, because they reflect the
current buffer and do not include rows from the live tables.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_filter, map_keys, transform_values
from pyspark.sql.types import StructType

from tablewright.discovery.proposal import propose_schema
from tablewright.discovery.stems import with_stem
from tablewright.functions import tokens
from tablewright.functions.columns import quoted
from tablewright.jobs import design_log, proposed, staging
from tablewright.operators.buffer import MODELLED_STATUSES, WAITING_STATUSES
from tablewright.operators.extract import (
    Extraction,
    ExtractionCounts,
    ExtractionTarget,
    extract_routed,
)
from tablewright.operators.fields import describe_fields, is_record, with_members
from tablewright.plans.design import MAX_DESIGN_COLUMNS, TableDesign
from tablewright.plans.model_sql import RECORDS_VIEW, model_sql
from tablewright.plans.presets import MODELS
from tablewright.runtime import (
    collect_bounded,
    rebalance_for_write,
    run_in_parallel,
    create_local_df,
    repartition_small_scan,
)
from tablewright.sources.layout import (
    STAGING_TABLE,
    MODEL_PREFIX,
    PROPOSED_PREFIX,
    QUARANTINE_PREFIX,
    SQL_MODELS,
)
from tablewright.sources.warehouse import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

FIELDS_VIEW = "staging_fields"

_SPARK_ERRORS = (PySparkException, Py4JJavaError)
_STORED_MODELS_SCHEMA = "entity string, sql string, schema string"
_REPORT_SCHEMA = """model string, matched_rows bigint, bad_rows bigint, rows_written bigint, column_count int,
    strict_status string, error string"""


@dataclass(frozen=True)
class SqlResult:
    """Result of a SQL model build: the output table name and either its row count or the error."""

    table: str
    row_count: int | None = None
    error: str | None = None


def rebuild_models(
    warehouse: Warehouse,
    models: Sequence[TableDesign] = MODELS,
    select: Collection[str] = (),
) -> DataFrame:
    """Rebuild all models, or only the entities in `select`, from a single snapshot of the buffer.

    A model that fails to write keeps its previous table and does not block the others. The report
    identifies each model by its corresponding proposed table name; `strict_status` is the status the
    build would have if any bad row caused it to fail.
    """
    txn = warehouse.begin()
    selected_models = _select_models(models, select)
    with extract_routed(
        staging.read_rows_to_parse(txn, *MODELLED_STATUSES), selected_models
    ).stashed() as (extraction, counts):
        build_tasks = [
            partial(_build_model, txn, extraction, counts, target)
            for target in extraction.targets
        ]
        report_rows = run_in_parallel(warehouse.spark, build_tasks)
    txn.commit("rebuild_models", models=report_rows)
    return create_local_df(warehouse.spark, report_rows, _REPORT_SCHEMA)


def run_sql_model(warehouse: Warehouse, name: str, sql: str) -> SqlResult:
    """Materialize a Spark SQL query as `model_<name>`. Nothing is committed if the query fails.

    The query can reference warehouse tables by name, and the buffer's fields as `staging_fields`
    (`id`, `object_name`, `status`, `field_key`, `json_type`, `text_value`, `scalar_text`, `json_value`).
    `staging_records` exposes the `id`, `object_name` and `stem` of each waiting record, and its populated
    values by key in the map columns `texts` and `jsons`.
    """
    txn = warehouse.begin()
    tables = {
        view: txn.read(view) for view in txn.tables if view.lower() in sql.lower()
    }
    result = _build_sql_model(txn, name, sql, tables | _get_buffer_views(txn, sql))
    if result.error is None:
        txn.commit("run_sql_model", table=result.table, rows=result.row_count)
    return result


def write_discovered_models(warehouse: Warehouse) -> DataFrame:
    """Infer tables from the waiting rows and store a buffer query for each in `sql_models`."""
    txn = warehouse.begin()
    waiting_df = staging.read_rows_to_parse(txn, *WAITING_STATUSES)
    proposal = propose_schema(
        waiting_df, proposed.get_current_schemas(txn), design_log.load_key_registry(txn)
    )
    stems_by_table = defaultdict(list)
    for row in collect_bounded(
        proposal.stem_tables, MAX_DESIGN_COLUMNS, "stems to name in the models"
    ):
        stems_by_table[row.table_name].append(row.stem)
    models = [
        (d.entity, model_sql(d, stems_by_table[d.entity]), d.schema.json())
        for d in proposal.designs
    ]
    txn.replace(
        SQL_MODELS,
        create_local_df(txn.spark, models, _STORED_MODELS_SCHEMA).coalesce(1),
    )
    return txn.commit(
        "write_discovered_models", models=[entity for entity, *_ in models]
    ).read(SQL_MODELS)


def rebuild_stored_models(
    warehouse: Warehouse, select: Collection[str] = ()
) -> list[SqlResult]:
    """Rebuild all models in `sql_models`, or only the entities in `select`. A failed model keeps its previous table."""
    txn = warehouse.begin()
    models = _select_models(
        collect_bounded(txn.read(SQL_MODELS), MAX_DESIGN_COLUMNS, "models"), select
    )
    views = _get_buffer_views(txn, " ".join(model.sql for model in models))
    build_tasks = [
        partial(
            _build_sql_model,
            txn,
            model.entity,
            model.sql,
            views,
            StructType.fromJson(json.loads(model.schema)),
        )
        for model in models
    ]
    results = run_in_parallel(txn.spark, build_tasks)
    txn.commit("rebuild_stored_models", models=[astuple(result) for result in results])
    return results


def _select_models(models: Sequence, select: Collection[str]) -> list:
    if unknown := set(select) - {model.entity for model in models}:
        raise ValueError(f"there are no models for {sorted(unknown)}")
    return [model for model in models if not select or model.entity in select]


def _get_buffer_views(snapshot: Snapshot, sql: str) -> dict[str, DataFrame]:
    """Return the buffer and any of its derived views referenced in the SQL text."""
    views = {STAGING_TABLE: staging.read_buffer(snapshot)}
    if FIELDS_VIEW in sql.lower():
        views[FIELDS_VIEW] = describe_fields(
            repartition_small_scan(views[STAGING_TABLE], "id"),
            "id",
            "object_name",
            "status",
        )
    if RECORDS_VIEW in sql.lower():
        # Compute the stem before parsing so that a model parses only the records it selects.
        parsed_df = with_members(
            with_stem(staging.read_rows_to_parse(snapshot, *WAITING_STATUSES))
        )
        populated_members = map_filter(
            "members", lambda _, token: tokens.is_populated(token)
        )
        views[RECORDS_VIEW] = parsed_df.where(is_record(map_keys("members"))).select(
            "id",
            "object_name",
            "stem",
            transform_values(
                populated_members, lambda _, token: tokens.to_text(token)
            ).alias("texts"),
            transform_values(
                populated_members, lambda _, token: tokens.to_json(token)
            ).alias("jsons"),
        )
    return views


def _build_sql_model(
    change: Transaction,
    name: str,
    sql: str,
    views: Mapping[str, DataFrame],
    schema: StructType | None = None,
) -> SqlResult:
    table_name = MODEL_PREFIX + name
    try:
        df = _run_query(change.spark, sql, views)
        return SqlResult(
            table_name,
            change.count_rows(
                change.replace(table_name, df.to(schema) if schema else df)
            ),
        )
    except _SPARK_ERRORS as exc:
        log.error("could not build %s: %s", table_name, exc)
        return SqlResult(table_name, error=str(exc))


def _build_model(
    change: Transaction,
    extraction: Extraction,
    tally: ExtractionCounts,
    target: ExtractionTarget,
) -> tuple:
    """Overwrite a model's output and quarantine tables, and return its report row."""
    name = MODEL_PREFIX + target.entity
    rows_written = 0
    error = None
    try:
        dfs = (
            extraction.rows(target),
            rebalance_for_write(extraction.quarantine(target)),
        )
        table, quarantine = run_in_parallel(
            change.spark, [partial(change.write, df) for df in dfs]
        )
    except _SPARK_ERRORS as exc:
        log.error("could not build %s: %s", name, exc)
        error = str(exc)
    else:
        change.tables.update({name: table, QUARANTINE_PREFIX + name: quarantine})
        rows_written = change.count_rows(table)
    matched_rows = tally.routed[target.entity]
    bad_rows = tally.failed[target.entity]
    status = "SUCCESS" if error is None and not bad_rows else "FAILED"
    return (
        PROPOSED_PREFIX + target.entity,
        matched_rows,
        bad_rows,
        rows_written,
        len(target.design.schema),
        status,
        error,
    )


def _run_query(
    spark: SparkSession, sql: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query with each DataFrame in `views` bound to its name.

    The bindings are common table expressions that wrap the query, so no views are left in the session
    and non-query statements, such as DROP TABLE, raise an error.
    """
    dfs = {f"view{index}": df for index, df in enumerate(views.values())}
    ctes = ", ".join(
        f"{_escape_braces(quoted(view))} AS (TABLE {{{placeholder}}})"
        for view, placeholder in zip(views, dfs)
    )
    query = _escape_braces(sql.rstrip("; \t\r\n"))
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{query}\n)", **dfs)


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
