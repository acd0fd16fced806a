"""Tests for streaming jobs across restarts, batch replays and failures between writes."""

import json
import time
from functools import partial
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tablewright.jobs.cycle import make_fixed_planner
from tablewright.jobs.ingest import ingest_folder
from tablewright.jobs.staging import read_backlog
from tablewright.plans.presets import ORDERS_LOAD
from tablewright.sources import schemas
from tablewright.sources.upload_folder import UploadFolder
from tablewright.sources.warehouse import Transaction
from tablewright.streaming.drift import alert_on_drift
from tablewright.streaming.evolving import EvolvingTable
from tablewright.streaming.intake import (
    drain_buckets,
    fetch_announced,
    stage_arrivals,
    stage_arriving_files,
)
from tablewright.streaming.sink import read_stream
from tests.support.awkward import START
from tests.support.tables import (
    assert_rows_equal,
    envelope,
    collect_rows,
    staged,
    write_table,
)
from tests.support.warehouses import column, fill, orders, write_uploads

SCHEMAS = {
    "staging_raw": schemas.STAGING_SCHEMA,
    "bucket_objects": schemas.OBJECTS,
    "push_envelopes": schemas.ENVELOPES_SCHEMA,
}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes one source file per batch, then runs the stream to completion."""
    file_ids = count()

    def run(start_query, *batches, table="staging_raw"):
        for rows in batches:
            write_table(
                tmp_path / "arrivals" / f"{next(file_ids)}.parquet", table, rows
            )
        start_query(
            read_stream(spark, str(tmp_path / "arrivals"), SCHEMAS[table], 1), warehouse
        ).awaitTermination()

    return run


def fail_after_batch_commit(run_stream):
    """Fail after a batch is committed but before it is checkpointed, so Spark replays it on restart."""
    original_commit = Transaction.commit

    def commit_and_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("lost before the progress was saved")

    with patch.object(Transaction, "commit", commit_and_fail), pytest.raises(
        StreamingQueryException
    ):
        run_stream()


def test_stages_objects_exactly_once_with_increasing_ids(deliver, warehouse):
    run_batches = partial(deliver, stage_arrivals, table="bucket_objects")
    fail_after_batch_commit(
        lambda: run_batches(
            [("b", "first", START, b""), ("b", "first too", START, b"{}")]
        )
    )
    run_batches([("b", "second", START.replace(year=1999), b"1")])
    rows = collect_rows(warehouse.read("staging_raw").orderBy("id"))
    assert len({row.id for row in rows}) == 3 and rows[-1].object_name == "second"
    assert column(warehouse, "staged_objects", "id") == [row.id for row in rows]


def test_clean_source_option_deletes_files_after_staging(spark, warehouse, tmp_path):
    for n in range(3):
        write_table(
            tmp_path / "arrivals" / f"{n}.parquet",
            "bucket_objects",
            [("b", str(n), START, b"1")],
        )
    reader = spark.readStream.schema(schemas.OBJECTS).options(
        cleanSource="delete", maxFilesPerTrigger=1
    )
    stage_arrivals(
        reader.parquet(str(tmp_path / "arrivals")), warehouse
    ).awaitTermination()
    assert column(warehouse, "staging_raw", "object_name") == ["0", "1", "2"]
    deadline = time.monotonic() + 30
    while len(list((tmp_path / "arrivals").iterdir())) == 3:
        assert (
            time.monotonic() < deadline
        ), "Spark deletes in the background, but not this late"
        time.sleep(0.1)


def test_stream_stages_new_files_and_batch_ingest_adds_only_skipped_files(
    spark, warehouse, tmp_path
):
    uploads = UploadFolder(
        spark,
        write_uploads(
            tmp_path / "my uploads", {"b/50% é.json": b"1", "b/_hidden": b"2"}
        ),
    )
    stage_arriving_files(uploads.arrivals(), warehouse, uploads).awaitTermination()
    upload_dir = write_uploads(tmp_path / "my uploads", {"c/deep/later": b"3"})
    stage_arriving_files(uploads.arrivals(), warehouse, uploads).awaitTermination()
    assert column(warehouse, "staging_raw", "object_name") == [
        "50% é.json",
        "deep/later",
    ]
    assert_rows_equal(
        ingest_folder(warehouse, upload_dir).select("object_name"), [("_hidden",)]
    )


def test_reads_only_notified_files_and_runs_cleanup_after_commit(
    spark, deliver, warehouse, tmp_path
):
    files = {"b/one": b"1", "b/.empty": b"", "b/unannounced": b"3", "../outside": b"4"}
    uploads = UploadFolder(spark, write_uploads(tmp_path / "uploads", files))
    cleanup_calls = []
    (tmp_path / "uploads" / "b" / "link").symlink_to(tmp_path / "outside")

    def fake_cleanup(df):
        cleanup_calls.append(sorted(row.object_name for row in df.collect()))
        return df.where(
            (col("object_name") == "one") & (len(cleanup_calls) == 1)
        ).withColumn("error", lit("locked"))

    run_batches = partial(
        deliver,
        partial(drain_buckets, uploads=uploads, clear=fake_cleanup),
        table="push_envelopes",
    )
    invalid_paths = [
        ("b", "gone"),
        ("b", "../../outside"),
        ("..", "outside"),
        ("", "b/unannounced"),
        ("b", "link"),
    ]
    bodies = [
        envelope(*path)
        for path in [("b", "one"), ("b", ".empty"), ("b", "x" * 5000), *invalid_paths]
    ]
    with patch.object(
        UploadFolder, "listing", side_effect=AssertionError("no folder may be listed")
    ):
        fail_after_batch_commit(
            lambda: run_batches(
                [(n, START, body) for n, body in enumerate([*bodies, "broken"])]
            )
        )
        assert cleanup_calls == []
        run_batches([(20, START, bodies[0])], [(21, START, bodies[0])])

    assert cleanup_calls == [[".empty", "one"], ["one"], []]
    assert column(warehouse, "staging_raw", "object_name") == [".empty", "one"]
    assert_rows_equal(
        warehouse.read("missing_objects").select("bucket", "object_name"),
        [*invalid_paths, ("b", "x" * 5000)],
    )
    assert all((tmp_path / "uploads" / name).exists() for name in files)


def test_deduplicates_messages_across_restarts_and_replays(deliver, warehouse):
    dataset = fill(warehouse, bucket_objects=[("b", "here", START, b"[1]")])
    run_batches = partial(
        deliver,
        partial(fetch_announced, read_objects=dataset.objects),
        table="push_envelopes",
    )
    bodies = [
        envelope("b", "here", "m1"),
        envelope("b", "here", "m1"),
        envelope("b", "gone"),
        "broken",
    ]
    fail_after_batch_commit(
        lambda: run_batches([(n, START, body) for n, body in enumerate(bodies)])
    )
    run_batches(
        [(n, START.replace(year=2030), body) for n, body in enumerate(bodies, 10)]
    )
    assert_rows_equal(
        warehouse.read("notifications"),
        [
            ("m1", "b", "here", True, 3, True, "[1]"),
            *[("", "b", "gone", False, None, None, None)] * 2,
        ],
    )
    assert column(warehouse, "invalid_envelopes", "delivery_id") == [3, 13]


def test_alert_counts_survive_restarts_and_replays(deliver, warehouse):
    fill(warehouse)
    fail_after_batch_commit(
        lambda: deliver(alert_on_drift, orders([5], color=None, quantity=""))
    )
    deliver(
        alert_on_drift,
        [(2, "b", "late", START, "rejected", json.dumps({"color": 1, "age": 1.5}))],
    )
    assert_rows_equal(
        warehouse.read("drift_alerts"),
        [
            ("color", "unknown_key", 2, 2, START, START),
            ("age", "bad_integer", 1, 2, START, START),
        ],
    )


def test_schema_evolution_backfills_new_columns_and_rewrites_only_affected_parts(
    deliver, warehouse
):
    table = EvolvingTable("grown", min_rows=2)
    run_batches = partial(deliver, partial(table.follow, route=ORDERS_LOAD))
    run_batches(orders([1, 2]))
    (first_part,) = warehouse.snapshot().tables["grown"].parts
    run_batches(orders([3], size=1, Item="x"))
    assert warehouse.read("grown").columns[2:] == ["customer_email", "item"]

    run_batches(orders([4], size=2, Item=None))
    assert column(warehouse, "grown", "size") == [None, None, 1, 2]
    run_batches(orders([5], size="large"))
    assert column(warehouse, "grown", "size") == [None, None, "1", "2", "large"]
    assert first_part in warehouse.snapshot().tables["grown"].parts
    assert_rows_equal(
        warehouse.read("grown_schema_changes").where("batch_id > 0"),
        [
            (2, "size", "size", None, "integer"),
            (2, "Item", "item__2", None, "text"),
            (3, "size", "size", "integer", "text"),
        ],
    )


def test_promotes_all_frequent_keys_to_columns_without_limit(spark, warehouse):
    num_keys = 100_001
    fields_df = spark.range(2 * num_keys + 1).selectExpr(
        "concat('k', id DIV 2) AS field_key", "'1 ' AS token"
    )
    promoted_keys = EvolvingTable("grown", min_rows=2)._update_keys(
        warehouse.begin(), fields_df
    )
    assert len({row.field_key for row in promoted_keys}) == num_keys


def test_schema_change_does_not_rewrite_parts_without_the_key(deliver, warehouse):
    run_batches = partial(
        deliver, partial(EvolvingTable("grown", min_rows=2).follow, route=ORDERS_LOAD)
    )
    negative_zero_row = (
        2,
        "b",
        "zero",
        START,
        "pending",
        '{"customer_email": "a@shop.example", "n": -0}',
    )
    run_batches(orders([1], n=1, gift=True) + [negative_zero_row], orders([3], n=3))
    part_with_gift, part_without_gift = warehouse.snapshot().tables["grown"].parts
    run_batches(orders([4], n=2**40))
    assert warehouse.snapshot().tables["grown"].parts[:2] == (
        part_with_gift,
        part_without_gift,
    )

    run_batches(orders([5], gift=False))
    assert (
        len(
            {part_with_gift, part_without_gift}
            & {*warehouse.snapshot().tables["grown"].parts}
        )
        == 1
    )
    assert column(warehouse, "grown", "gift") == [None, None, None, "false", "true"]
    run_batches(orders([6], n="many"))
    assert column(warehouse, "grown", "n") == [None, "-0", "1", str(2**40), "3", "many"]
