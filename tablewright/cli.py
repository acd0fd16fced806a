"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablewright.discovery.bootstrap import propose_first_tables
from tablewright.discovery.proposal import propose_schema
from tablewright.jobs import (
    batches,
    cycle,
    design_log,
    ingest,
    load,
    models,
    nesting,
    release,
    staging,
    upkeep,
)
from tablewright.jobs.proposed import UnsafeRelease
from tablewright.learning.classifier import load_classifier, train_classifier
from tablewright.learning.loader import load_learned_tables, store_learned_design
from tablewright.operators.buffer import DEFAULT_THRESHOLD, WAITING_STATUSES
from tablewright.plans.design import TableDesign, designs_from_spec
from tablewright.plans.presets import LOADS, ORDERS_LOAD
from tablewright.queries import discover_queries
from tablewright.runtime import build_session
from tablewright.sources import layout, schemas
from tablewright.sources.dataset import Dataset
from tablewright.sources.object_stores import ObjectSource
from tablewright.sources.upload_folder import UploadFolder
from tablewright.sources.warehouse import (
    CommitConflictError,
    TableNotFoundError,
    Warehouse,
)
from tablewright.streaming import drift, evolving, intake, loading
from tablewright.streaming.sink import read_stream

_MAX_DISPLAY_ROWS = 100
_ARGUMENTS = {
    "folder": {"help": "the folder to read"},
    "envelopes": {"help": "Parquet path of the push notifications"},
    "objects": {"help": "Parquet path of the uploaded objects"},
    "uploads": {"help": "a folder of <bucket>/<object name> files"},
    "marks": {"help": "Parquet path of (staging_id, mark) rows"},
    "labels": {"help": "Parquet path of (staging_id, entity, is_test) rows"},
    "name": {"help": "the table or model"},
    "file": {"help": "a file that holds one Spark SQL query"},
    "entities": {"nargs": "*", "help": "default: all"},
    "--design": {
        "help": "Parquet or JSON lines, one row per column; default: the built-in loads"
    },
    "--discover": {
        "action": "store_true",
        "help": "derive the design from the claimed rows",
    },
    "--bootstrap": {
        "action": "store_true",
        "help": "--discover for few rows, merging alias keys",
    },
    "--files": {
        "action": "store_true",
        "help": "OBJECTS is a folder of <bucket>/<object name> files",
    },
    "--reviewed": {
        "action": "store_true",
        "help": "refuse unless review-proposal saw exactly these tables",
    },
    "--discard-unpublished": {
        "action": "store_true",
        "help": "drop proposed tables that the design lacks",
    },
    "--threshold": {
        "type": int,
        "default": DEFAULT_THRESHOLD,
        "help": "pending rows that start a cycle",
    },
    "--interval": {
        "help": "keep running, e.g. '1 minute'; default: stop when caught up"
    },
}
_PLANNER_OPTIONS = ("--design", "--discover", "--bootstrap", "--threshold")

Handler = Callable[[Warehouse, Namespace], object]
_COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {}


class JobFailed(RuntimeError):
    """Raised when a job terminates cleanly but reports a failure."""


def _register_command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _read_designs(warehouse: Warehouse, args: Namespace) -> Sequence[TableDesign]:
    if not args.design:
        return LOADS
    reader = warehouse.spark.read.schema(schemas.SPEC_SCHEMA)
    is_json = args.design.endswith((".json", ".jsonl"))
    return designs_from_spec(
        reader.json(args.design, mode="FAILFAST")
        if is_json
        else reader.parquet(args.design)
    )


def _build_planner(warehouse: Warehouse, args: Namespace) -> cycle.Planner:
    if args.bootstrap:
        return propose_first_tables
    return (
        propose_schema
        if args.discover
        else cycle.make_fixed_planner(_read_designs(warehouse, args))
    )


def _objects(warehouse: Warehouse, args: Namespace) -> ObjectSource:
    if args.files:
        return UploadFolder(warehouse.spark, args.objects)
    return warehouse.spark.read.schema(schemas.OBJECTS).parquet(args.objects)


def _read_uploads(
    warehouse: Warehouse, args: Namespace
) -> tuple[DataFrame, ObjectSource]:
    return warehouse.spark.read.schema(schemas.ENVELOPES_SCHEMA).parquet(
        args.envelopes
    ), _objects(warehouse, args)


def _row_counts(results: Sequence[models.SqlResult]) -> dict[str, int]:
    if errors := [
        f"{result.table}: {result.error}"
        for result in results
        if result.error is not None
    ]:
        raise JobFailed("; ".join(errors))
    return {result.table: result.row_count for result in results}


def _run_stream(
    start_query: Callable, schema: str, warehouse: Warehouse, args: Namespace
) -> None:
    stream_df = read_stream(warehouse.spark, args.folder, schema)
    start_query(stream_df, warehouse, interval=args.interval).awaitTermination()


@_register_command("attach", "folder")
def _attach(warehouse: Warehouse, args: Namespace) -> None:
    """Initialise a warehouse from an exported buffer and live tables, without copying them."""
    Dataset(warehouse.spark, args.folder).attach_to(warehouse)


@_register_command("ingest-folder", "folder")
def _ingest_folder(warehouse: Warehouse, args: Namespace) -> object:
    """Stage the new files under FOLDER/<bucket>/."""
    return {"staged": ingest.ingest_folder(warehouse, args.folder).count()}


@_register_command("ingest-notified", "envelopes", "objects", "--files")
def _ingest_notified(warehouse: Warehouse, args: Namespace) -> object:
    """Stage the objects referenced by upload notifications."""
    return {
        "staged": ingest.ingest_notified(
            warehouse, *_read_uploads(warehouse, args)
        ).count()
    }


@_register_command("cycle", *_PLANNER_OPTIONS)
def _cycle(warehouse: Warehouse, args: Namespace) -> object:
    """Claim and load the pending rows and update their status, or resume an interrupted cycle."""
    result = cycle.run_cycle(
        warehouse, _build_planner(warehouse, args), threshold=args.threshold
    )
    if result.error is not None:
        raise JobFailed(f"{result.status}: {result.error}")
    return (
        result.report()
        if result.status == cycle.COMPLETE
        else {"status": result.status}
    )


@_register_command("batches", "--design", "--threshold")
def _batches(warehouse: Warehouse, args: Namespace) -> object:
    """Process the pending rows in atomic batches. If a load fails, its rows are lost."""
    return batches.run_batches(
        warehouse, _read_designs(warehouse, args), args.threshold
    )


@_register_command("load", "--design")
def _load(warehouse: Warehouse, args: Namespace) -> object:
    """Append the unprocessed rows to the proposed tables, without deduplication."""
    return load.append_loads(warehouse, _read_designs(warehouse, args)).report()


@_register_command("evolve", "--design")
def _evolve(warehouse: Warehouse, args: Namespace) -> object:
    """Build the next version of the proposed tables without updating buffer statuses."""
    return load.evolve_tables(warehouse, _read_designs(warehouse, args)).report()


@_register_command("propose")
def _propose(warehouse: Warehouse, _: Namespace) -> object:
    """Infer and store a design for the unprocessed rows."""
    return release.propose_tables(warehouse)


@_register_command("draft")
def _draft(warehouse: Warehouse, _: Namespace) -> object:
    """Draft and store a normalised design for the unprocessed rows using the trained models."""
    return store_learned_design(warehouse)


@_register_command("load-draft")
def _load_draft(warehouse: Warehouse, _: Namespace) -> object:
    """Rebuild the learned_* tables from the unprocessed rows using the stored draft."""
    return release.get_table_sizes(
        load_learned_tables(warehouse), (layout.LEARNED_PREFIX,)
    )


@_register_command("child-tables")
def _child_tables(warehouse: Warehouse, _: Namespace) -> object:
    """Rebuild the child_* tables from the nested fields of the unprocessed rows."""
    return nesting.write_child_tables(warehouse)


@_register_command("columns")
def _columns(warehouse: Warehouse, _: Namespace) -> object:
    """Show which schema discovery cycle added or widened each column."""
    return design_log.get_column_history(warehouse.snapshot())


@_register_command("review-proposal")
def _review_proposal(warehouse: Warehouse, _: Namespace) -> object:
    """Compare the stored proposed tables with the live ones, and report any data loss promotion would cause."""
    return release.review_proposal(warehouse)


@_register_command("review", "--design")
def _review(warehouse: Warehouse, args: Namespace) -> object:
    """Summarise the impact of releasing a design."""
    return release.review_release(warehouse, _read_designs(warehouse, args))


@_register_command("dictionary", "--design")
def _dictionary(warehouse: Warehouse, args: Namespace) -> object:
    """List the columns that releasing a design would publish, with their fill rates."""
    return release.build_data_dictionary(
        warehouse.snapshot(), _read_designs(warehouse, args)
    )


@_register_command("backfill", "--design")
def _backfill(warehouse: Warehouse, args: Namespace) -> object:
    """Backfill a design's proposed tables from the live tables."""
    return release.get_table_sizes(
        release.backfill_tables(warehouse, _read_designs(warehouse, args)),
        (layout.PROPOSED_PREFIX,),
    )


@_register_command("release", "--design", "--discard-unpublished")
def _release(warehouse: Warehouse, args: Namespace) -> object:
    """Publish an approved design as the live tables, and clean up the buffer."""
    loads = release.merge_release(
        warehouse,
        _read_designs(warehouse, args),
        discard_unpublished=args.discard_unpublished,
    )
    return [table.entity for table in loads]


@_register_command(
    "release-uploads", "envelopes", "objects", "--files", *_PLANNER_OPTIONS
)
def _release_uploads(warehouse: Warehouse, args: Namespace) -> object:
    """Stage the uploads referenced by notifications, run a cycle and publish its tables."""
    return release.release_uploads(
        warehouse,
        *_read_uploads(warehouse, args),
        _build_planner(warehouse, args),
        args.threshold,
    )


@_register_command("promote", "--reviewed")
def _promote(warehouse: Warehouse, args: Namespace) -> object:
    """Promote the proposed tables to live."""
    return release.promote(warehouse, reviewed=args.reviewed)


@_register_command("write-models")
def _write_models(warehouse: Warehouse, _: Namespace) -> object:
    """Store a SQL model for each table inferred from the unprocessed rows."""
    return models.write_discovered_models(warehouse)


@_register_command("build-models", "entities")
def _build_models(warehouse: Warehouse, args: Namespace) -> object:
    """Rebuild the tables defined by the stored SQL models."""
    return _row_counts(models.rebuild_stored_models(warehouse, args.entities))


@_register_command("models", "entities")
def _models(warehouse: Warehouse, args: Namespace) -> object:
    """Rebuild the built-in models."""
    report = models.rebuild_models(warehouse, select=args.entities)
    if failures := report.where("error IS NOT NULL").collect():
        raise JobFailed("; ".join(f"{row.model}: {row.error}" for row in failures))
    return report


@_register_command("sql", "name", "file")
def _sql(warehouse: Warehouse, args: Namespace) -> object:
    """Store the result of a query as the table model_NAME."""
    return _row_counts(
        [models.run_sql_model(warehouse, args.name, Path(args.file).read_text())]
    )


@_register_command("claim")
def _claim(warehouse: Warehouse, _: Namespace) -> object:
    """Mark the pending rows as processing for an external loader."""
    return {"cycle_id": cycle.claim_pending(warehouse)}


@_register_command("settle", "marks")
def _settle(warehouse: Warehouse, args: Namespace) -> object:
    """Update the buffer from lists of accepted and rejected ids."""
    return upkeep.settle_buffer(
        warehouse, warehouse.spark.read.schema(schemas.MARKS_SCHEMA).parquet(args.marks)
    )


@_register_command("retry", "--design")
def _retry(warehouse: Warehouse, args: Namespace) -> object:
    """Reset rejected rows to pending if the design accepts them."""
    return (
        upkeep.retry_rejected(warehouse, _read_designs(warehouse, args))
        .groupBy("outcome")
        .count()
    )


@_register_command("reconcile", "envelopes", "objects")
def _reconcile(warehouse: Warehouse, args: Namespace) -> object:
    """Report the uploads that are awaiting deletion or have no notification."""
    return (
        upkeep.reconcile_buckets(warehouse, *_read_uploads(warehouse, args))
        .groupBy("object_state")
        .count()
    )


@_register_command("deduplicate")
def _deduplicate(warehouse: Warehouse, _: Namespace) -> object:
    """Deduplicate each live table by source id."""
    return (
        upkeep.deduplicate_live_tables(warehouse)
        .where("copies > 1")
        .groupBy("entity")
        .count()
    )


@_register_command("compact", "name")
def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact a table into evenly sized files."""
    upkeep.compact_table(warehouse, args.name)


@_register_command("train", "labels")
def _train(warehouse: Warehouse, args: Namespace) -> object:
    """Train an entity classifier on labelled buffer rows, and save the model."""
    labels = warehouse.spark.read.schema(schemas.LABELS_SCHEMA).parquet(args.labels)
    train_classifier(warehouse, staging.read_buffer(warehouse.snapshot()), labels)
    return warehouse.history(last=1)


@_register_command("classify")
def _classify(warehouse: Warehouse, _: Namespace) -> object:
    """Predict the entity of each unprocessed row with the saved model."""
    snapshot = warehouse.snapshot()
    predictions = load_classifier(snapshot).predict(
        staging.read_rows_to_parse(snapshot, *WAITING_STATUSES)
    )
    return predictions.select("id", "object_name", "predicted_entity", "confidence")


@_register_command("stream-objects", "folder", "--interval")
def _stream_objects(warehouse: Warehouse, args: Namespace) -> None:
    """Stream objects from a Parquet folder into staging."""
    _run_stream(intake.stage_arrivals, schemas.OBJECTS, warehouse, args)


@_register_command("stream-files", "folder", "--interval")
def _stream_files(warehouse: Warehouse, args: Namespace) -> None:
    """Stream files from FOLDER/<bucket>/ into staging."""
    uploads = UploadFolder(warehouse.spark, args.folder)
    intake.stage_arriving_files(
        uploads.arrivals(), warehouse, uploads, interval=args.interval
    ).awaitTermination()


@_register_command("stream-announced", "folder", "uploads", "--interval")
def _stream_announced(warehouse: Warehouse, args: Namespace) -> None:
    """Stage only the files referenced by incoming notifications."""
    start_query = partial(
        intake.drain_buckets, uploads=UploadFolder(warehouse.spark, args.uploads)
    )
    _run_stream(start_query, schemas.ENVELOPES_SCHEMA, warehouse, args)


@_register_command("stream-notifications", "folder", "objects", "--files", "--interval")
def _stream_notifications(warehouse: Warehouse, args: Namespace) -> None:
    """Fetch the objects referenced by incoming notifications."""
    start_query = partial(
        intake.fetch_announced, read_objects=partial(_objects, warehouse, args)
    )
    _run_stream(start_query, schemas.ENVELOPES_SCHEMA, warehouse, args)


@_register_command(
    "stream-uploads", "folder", "objects", "--files", *_PLANNER_OPTIONS, "--interval"
)
def _stream_uploads(warehouse: Warehouse, args: Namespace) -> None:
    """Stage the objects referenced by incoming notifications, and run a cycle whenever the threshold is reached."""
    start_query = partial(
        loading.cycle_on_uploads,
        read_objects=partial(_objects, warehouse, args),
        planner=_build_planner(warehouse, args),
        threshold=args.threshold,
    )
    _run_stream(start_query, schemas.ENVELOPES_SCHEMA, warehouse, args)


@_register_command("stream-cycles", "folder", *_PLANNER_OPTIONS, "--interval")
def _stream_cycles(warehouse: Warehouse, args: Namespace) -> None:
    """Buffer incoming rows, and run a cycle whenever the threshold is reached."""
    start_query = partial(
        loading.cycle_on_threshold,
        planner=_build_planner(warehouse, args),
        threshold=args.threshold,
    )
    _run_stream(start_query, schemas.STAGING_SCHEMA, warehouse, args)


@_register_command("stream-fanout", "folder", "--design", "--interval")
def _stream_fanout(warehouse: Warehouse, args: Namespace) -> None:
    """Append incoming rows directly to the proposed tables."""
    _run_stream(
        partial(loading.fan_out, designs=_read_designs(warehouse, args)),
        schemas.STAGING_SCHEMA,
        warehouse,
        args,
    )


@_register_command("stream-alerts", "folder", "--interval")
def _stream_alerts(warehouse: Warehouse, args: Namespace) -> None:
    """Count the incoming keys and values that are incompatible with the live table schemas."""
    _run_stream(drift.alert_on_drift, schemas.STAGING_SCHEMA, warehouse, args)


@_register_command("stream-orders", "folder", "name", "--interval")
def _stream_orders(warehouse: Warehouse, args: Namespace) -> None:
    """Stream payloads into an orders table with schema evolution."""
    _run_stream(
        partial(evolving.EvolvingTable(args.name).follow, route=ORDERS_LOAD),
        schemas.STAGING_SCHEMA,
        warehouse,
        args,
    )


@_register_command("tables")
def _tables(warehouse: Warehouse, _: Namespace) -> object:
    """List the tables with their sizes."""
    return release.get_table_sizes(warehouse.snapshot())


@_register_command("show", "name")
def _show(warehouse: Warehouse, args: Namespace) -> object:
    """Print the first rows of a table."""
    return warehouse.read(args.name)


@_register_command("history")
def _history(warehouse: Warehouse, _: Namespace) -> object:
    """Print the recent commit history."""
    return warehouse.history()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tablewright", description="Turn JSON uploads into typed tables."
    )
    parser.set_defaults(files=False)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of exported tables."
    )
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    query_parser.add_argument("folder", **_ARGUMENTS["folder"])
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("warehouse", help="the warehouse's root folder")
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--out", help="write a resulting table whole to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("tablewright")
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if args.command == "query":
            result = discover_queries()[args.name](spark, args.folder)
        else:
            result = _COMMANDS[args.command][0](Warehouse(spark, args.warehouse), args)
    except (JobFailed, TableNotFoundError, CommitConflictError, UnsafeRelease) as exc:
        logger.error("%s", exc)
        return 1
    if isinstance(result, DataFrame) and args.out:
        result.write.parquet(args.out)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    elif result is not None:
        print(json.dumps(result, indent=2))
    return 0
