"""CLI tests: end to end from an upload folder to a published table, and each command in isolation."""

import json
from os.path import relpath
from pathlib import Path

import pytest

from tablewright.cli import main
from tablewright.queries import discover_queries
from tests.support.awkward import START
from tests.support.tables import envelope, write_table
from tests.support.warehouses import column, fill, orders, write_uploads

# Sample tables for a fictional shop.
SHOP_TABLES = {
    "staging_raw": [*orders([1, 2], color="red"), *orders([3], "rejected")],
    "prod_orders": [{"source_id": 0, "item": "lamp"}] * 2,
    "bucket_objects": [
        ("inbox", "order-9.json", START, b'{"customer_email": "a@shop.example"}')
    ],
    "push_envelopes": [(1, START, envelope("inbox", "order-9.json"))],
    "settle_marks": [(1, "accepted")],
    "record_labels": [(1, "orders", False), (2, "orders", True)],
}


@pytest.fixture
def run(warehouse, tmp_path):
    """Return a CLI runner for the shop warehouse; a `{table}` placeholder expands to that table's folder."""
    fill(warehouse, **SHOP_TABLES)
    for table, rows in SHOP_TABLES.items():
        write_table(tmp_path / table / "rows.parquet", table, rows)

    def run_command(line):
        command, *arguments = line.format(
            out=tmp_path / "out", **{table: tmp_path / table for table in SHOP_TABLES}
        ).split()
        assert main([command, warehouse.root, *arguments]) == 0

    return run_command


def test_uploads_are_staged_loaded_with_design_file_and_published(
    warehouse, tmp_path, capsys
):
    (tmp_path / "uploads" / "inbox").mkdir(parents=True)
    for n in range(3):
        (tmp_path / "uploads" / "inbox" / f"parcel-{n}.json").write_text(
            json.dumps({"grams": n})
        )
    weight_spec = {
        "entity": "parcels",
        "column_name": "weight",
        "column_no": 3,
        "column_type": "integer",
        "source_keys": ["grams"],
        "is_selector": True,
        "is_required": True,
    }
    (tmp_path / "design.jsonl").write_text(json.dumps(weight_spec))

    assert main(["ingest-folder", warehouse.root, str(tmp_path / "uploads")]) == 0
    assert json.loads(capsys.readouterr().out) == {"staged": 3}
    assert (
        main(
            [
                "cycle",
                warehouse.root,
                "--threshold",
                "3",
                "--design",
                str(tmp_path / "design.jsonl"),
            ]
        )
        == 0
    )
    assert "complete" in capsys.readouterr().out
    assert main(["promote", warehouse.root]) == 0
    assert column(warehouse, "prod_parcels", "weight") == [0, 1, 2]


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    [
        ("ingest-notified {push_envelopes} {bucket_objects}", "staging_raw", 4),
        ("batches --threshold 2", "dev_orders", 4),
        ("load", "dev_orders", 4),
        ("evolve", "dev_orders", 4),
        ("backfill", "dev_orders", 2),
        ("propose", "schema_proposal", 31),
        ("review", "release_summaries", 3),
        ("release", "prod_orders", 4),
        (
            "release-uploads {push_envelopes} {bucket_objects} --threshold 3",
            "prod_orders",
            5,
        ),
        ("models orders", "model_orders", 2),
        ("claim", "cycle_claims", 2),
        ("settle {settle_marks}", "staging_raw", 2),
        ("reconcile {push_envelopes} {bucket_objects}", "unannounced_objects", 0),
        ("deduplicate", "prod_orders", 1),
        ("compact prod_orders", "prod_orders", 2),
        ("stream-objects {bucket_objects}", "staging_raw", 4),
        ("stream-notifications {push_envelopes} {bucket_objects}", "notifications", 1),
        (
            "stream-uploads {push_envelopes} {bucket_objects} --threshold 3",
            "dev_orders",
            5,
        ),
        ("stream-cycles {staging_raw}", "staging_raw", 5),
        ("stream-fanout {staging_raw}", "dev_orders", 4),
        ("stream-alerts {staging_raw}", "drift_alerts", 1),
        ("stream-orders {staging_raw} grown", "grown", 2),
    ],
)
def test_command_writes_output_table(run, warehouse, line, table, rows):
    run(line)
    assert warehouse.read(table).count() == rows


@pytest.mark.parametrize(
    ("lines", "rows"),
    [
        (["tables"], 4),
        (["show prod_orders"], 2),
        (["dictionary"], 31),
        (["draft"], 11),
        (["review-proposal"], 0),
        (["child-tables"], 0),
        (["retry"], 1),
        (["train {record_labels}", "classify"], 2),
    ],
)
def test_command_writes_report(spark, run, tmp_path, lines, rows):
    for line in lines:
        run(line + " --out {out}")
    assert spark.read.parquet(str(tmp_path / "out")).count() == rows


def test_inferred_schema_is_modelled_loaded_reviewed_and_published(run, warehouse):
    for line in (
        "write-models",
        "build-models orders",
        "draft",
        "load-draft",
        "cycle --bootstrap --threshold 2",
    ):
        run(line)
    assert main(["promote", warehouse.root, "--reviewed"]) == 1
    for line in ("columns", "review-proposal", "promote --reviewed"):
        run(line)
    assert column(warehouse, "prod_orders", "color") == [None, None, "red", "red"]
    assert column(warehouse, "learned_orders", "color") == ["red", "red"]


@pytest.mark.parametrize(
    "line",
    [
        "stream-files FILES",
        "stream-announced {push_envelopes} FILES",
        "ingest-notified {push_envelopes} FILES --files",
    ],
)
def test_uploads_are_staged_from_files(run, warehouse, tmp_path, line):
    run(
        line.replace(
            "FILES", write_uploads(tmp_path / "uploads", {"inbox/order-9.json": b"{}"})
        )
    )
    assert column(warehouse, "staged_objects", "object_name") == ["order-9.json"]


def test_failed_job_returns_nonzero_exit_code(warehouse, tmp_path):
    (tmp_path / "broken.sql").write_text("SELECT nothing")
    assert main(["sql", warehouse.root, "broken", str(tmp_path / "broken.sql")]) == 1
    assert main(["show", warehouse.root, "no_such_table"]) == 1


def test_relative_paths_are_stored_as_absolute(warehouse, tmp_path):
    uploads_dir = tmp_path / "my uploads ü"
    (uploads_dir / "inbox").mkdir(parents=True)
    (uploads_dir / "inbox" / "note.txt").write_text("hello")
    assert (
        main(["ingest-folder", relpath(tmp_path / "warehouse"), relpath(uploads_dir)])
        == 0
    )
    (part,) = warehouse.snapshot().tables["staging_raw"].parts
    assert part.startswith(f"file:{tmp_path}/") and column(
        warehouse, "staging_raw", "bucket"
    ) == ["inbox"]


def test_query_result_is_written_to_parquet(spark, awkward, tmp_path):
    assert (
        main(["query", "route_counts", awkward.folder, "--out", str(tmp_path / "out")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


def test_every_query_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, query in discover_queries().items()
        if not query.__doc__ or f"`{name}`" not in readme
    ] == []
