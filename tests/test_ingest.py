"""Tests for ingesting uploads into staging from folders and notifications. File contents are synthetic."""

import os
from unittest.mock import patch

from pyspark.sql.functions import regexp_replace

from tablewright.jobs.cycle import run_cycle
from tablewright.jobs.ingest import ingest_folder, ingest_notified
from tablewright.jobs.upkeep import reconcile_buckets
from tablewright.runtime import create_local_df
from tablewright.sources import schemas
from tablewright.sources.dataset import Dataset
from tablewright.sources.upload_folder import UploadFolder
from tests.brute_force import intake
from tests.support.awkward import START
from tests.support.tables import assert_rows_equal, envelope, collect_rows
from tests.support.warehouses import column, write_uploads


def test_stages_one_row_per_file_regardless_of_name_depth_or_size(warehouse, tmp_path):
    files = {
        "north/order.json": b'{\n "item": "lamp"\n}\n',
        "north/_under/.hidden": b"[1, 2]",
        "north/a/b/c/empty.txt": b"",
        "south ü/50% off+more/not-packed.gz": b"two\nlines",
        "south ü/a%20b": b"\xff",
    }
    staged_df = ingest_folder(warehouse, write_uploads(tmp_path / "uploads", files))
    assert_rows_equal(
        staged_df.select(
            "bucket", "object_name", "status", "size_bytes", "raw_payload"
        ),
        [
            (*name.split("/", 1), "pending", len(data), intake.parsed(data).payload)
            for name, data in files.items()
        ],
    )
    assert all((tmp_path / "uploads" / name).exists() for name in files)


def test_only_new_or_changed_files_are_staged_and_ids_are_never_reused(
    warehouse, tmp_path
):
    order = b'{"customer_email": "a@shop.example"}'
    folder = write_uploads(tmp_path / "uploads", {"b/same": order, "b/changed": order})
    first_batch_ids = [row.id for row in collect_rows(ingest_folder(warehouse, folder))]
    run_cycle(warehouse, threshold=1)
    assert warehouse.read("staging_raw").isEmpty()

    write_uploads(tmp_path / "uploads", {"b/new": b"1", "b/changed": b"2"})
    os.utime(f"{folder}/b/changed", (2e9, 2e9))
    second_batch = collect_rows(ingest_folder(warehouse, folder))
    assert sorted(row.object_name for row in second_batch) == ["changed", "new"]
    assert min(row.id for row in second_batch) > max(first_batch_ids)


def test_ingest_notified_reports_errors_and_is_idempotent(spark, warehouse, awkward):
    dataset = Dataset(spark, awkward.folder)
    dataset.attach_to(warehouse)
    staged_rows = collect_rows(
        ingest_notified(warehouse, dataset.envelopes(), dataset.objects())
    )
    invalid_ids = [
        d.delivery_id for d in intake.deliveries(awkward) if d.outcome == "invalid"
    ]
    assert column(warehouse, "invalid_envelopes", "delivery_id") == invalid_ids
    assert "gone.json" in column(warehouse, "missing_objects", "object_name")
    assert column(warehouse, "staged_objects", "id") == sorted(
        row.id for row in staged_rows
    )
    assert (
        warehouse.history()[-1].items()
        >= {"staged": len(staged_rows), "invalid": len(invalid_ids)}.items()
    )

    assert ingest_notified(warehouse, dataset.envelopes(), dataset.objects()).isEmpty()
    existing_df = (
        warehouse.read("staging_raw")
        .where("is_json IS NULL")
        .select(*dataset.buffer().columns)
    )
    assert_rows_equal(
        existing_df, [tuple(vars(row).values()) for row in awkward["staging_raw"]]
    )
    assert warehouse.read("staging_raw").count() == len(awkward["staging_raw"]) + len(
        staged_rows
    )


def test_file_deleted_before_read_is_reported_as_missing(spark, warehouse, tmp_path):
    uploads = UploadFolder(
        spark, write_uploads(tmp_path / "uploads", {"b/stays": b"1", "b/goes": b"2"})
    )
    original_read = UploadFolder.read

    def read_with_missing_file(self, files):
        return original_read(
            self, files.withColumn("path", regexp_replace("path", "goes$", "gone"))
        )

    envelopes = [
        (n, START, envelope("b", name)) for n, name in enumerate(["stays", "goes"])
    ]
    with patch.object(UploadFolder, "read", read_with_missing_file):
        staged_df = ingest_notified(
            warehouse,
            create_local_df(spark, envelopes, schemas.ENVELOPES_SCHEMA),
            uploads,
        )
    assert_rows_equal(staged_df.select("object_name"), [("stays",)])
    assert column(warehouse, "missing_objects", "object_name") == ["goes"]


def test_reconciliation_lists_objects_to_delete_and_to_stage(spark, warehouse, awkward):
    dataset = Dataset(spark, awkward.folder)
    dataset.attach_to(warehouse, live=False)
    reconcile_buckets(warehouse, dataset.envelopes(), dataset.objects())
    for state in ("leftover", "unannounced"):
        expected = [
            row[:2] for row in intake.bucket_reconcile(awkward) if row[2] == state
        ]
        assert expected
        assert_rows_equal(warehouse.read(f"{state}_objects"), expected)
