"""Tests that releases publish all tables atomically, keep the previous tables on failure and are idempotent."""

import pytest
from pyspark.sql.types import StructType

from tablewright.jobs import load, release
from tablewright.jobs.upkeep import deduplicate_live_tables
from tablewright.plans.design import INTEGER, ColumnDesign, TableDesign
from tablewright.plans.presets import ORDERS_EVOLVED_LOAD, USERS_LOAD
from tablewright.sources.dataset import Dataset
from tests.brute_force.releases import first_release
from tests.support.tables import assert_rows_equal, staged
from tests.support.warehouses import column, fill, orders, read_statuses, stopped_at

DESIGNS = [ORDERS_EVOLVED_LOAD, USERS_LOAD]


@pytest.fixture
def filled(warehouse):
    rows = orders([1, 2]) + orders([3], quantity="x") + [staged(4, [])]
    fill(warehouse, staging_raw=rows, prod_orders=[{"source_id": 0}, {"source_id": 1}])
    return warehouse


def test_promotion_replaces_all_live_tables_atomically(filled):
    assert release.promote(filled) == [] and filled.latest_version() == 1
    load.evolve_tables(filled, DESIGNS)
    transaction = filled.begin()
    transaction.create("_migrate_orders", StructType.fromDDL("note string"))
    old_snapshot = transaction.commit("scratch")

    with stopped_at("commit", 1):
        release.promote(filled)
    assert filled.snapshot().tables == old_snapshot.tables
    assert release.promote(filled) == ["orders", "users"]
    table_names = [
        name
        for name in filled.snapshot().tables
        if name.startswith(("prod_", "dev_", "_"))
    ]
    assert table_names == ["prod_orders", "prod_users"]
    assert (
        old_snapshot.read("prod_orders").count(),
        filled.read("prod_orders").count(),
    ) == (2, 3)


def test_promotion_requires_backfill_of_live_rows(filled):
    load.create_tables(filled, DESIGNS)
    load.append_loads(filled, DESIGNS)
    with pytest.raises(ValueError, match="backfill"):
        release.promote(filled)
    release.backfill_tables(filled, DESIGNS)
    release.promote(filled)
    assert column(filled, "prod_orders") == [0, 1, 1, 2]


@pytest.mark.parametrize(("commit", "live_ids"), [(1, [0, 1]), (2, [0, 1, 2])])
def test_interrupted_release_keeps_staging_rows_and_rerun_adds_no_duplicates(
    filled, commit, live_ids
):
    with stopped_at("commit", commit):
        release.merge_release(filled, DESIGNS)
    assert (column(filled, "prod_orders"), len(read_statuses(filled))) == (live_ids, 4)
    release.merge_release(filled, DESIGNS)
    assert (column(filled, "prod_orders"), column(filled, "quarantine_dev_orders")) == (
        [0, 1, 2],
        [3],
    )
    assert read_statuses(filled) == {3: "pending", 4: "pending"}


def test_review_writes_only_release_summary(filled):
    before = filled.snapshot().tables
    for _ in range(2):
        release.review_release(filled, DESIGNS)
    after = filled.snapshot().tables
    assert column(filled, "release_summaries", "cycle_id") == [1, 1, 1]
    assert {
        name: table for name, table in after.items() if name != "release_summaries"
    } == before


def test_backfill_reports_cast_failures(warehouse):
    fill(
        warehouse,
        prod_feedback=[
            {"source_id": n, "score": score}
            for n, score in enumerate(["4", "4/5", None])
        ],
    )
    release.backfill_tables(
        warehouse, [TableDesign("feedback", (ColumnDesign("score", INTEGER, ()),))]
    )
    assert column(warehouse, "dev_feedback", "score") == [None, None, 4]
    assert_rows_equal(
        warehouse.read("backfill_misfits"), [("feedback", 1, None, "score", "4/5")]
    )


def test_empty_warehouse_reports_no_prod_tables(warehouse):
    state, sizes_df = release.get_live_table_sizes(warehouse.snapshot())
    assert state == "NO_PROD_TABLES" and sizes_df.isEmpty()


def test_release_uploads_recovers_from_interruption_after_each_step(
    spark, warehouse, awkward
):
    dataset = Dataset(spark, awkward.folder)
    for commit in (2, 3, 3):
        with stopped_at("commit", commit):
            release.release_uploads(warehouse, dataset.envelopes(), dataset.objects())
        assert not warehouse.snapshot().with_prefix("prod_")
    assert release.release_uploads(
        warehouse, dataset.envelopes(), dataset.objects()
    ) == ["feedback", "orders", "users"]
    for table in ("prod_orders", "prod_users", "prod_feedback"):
        expected = sorted(
            name
            for target_table, name, *_ in first_release(awkward)
            if target_table == table
        )
        assert column(warehouse, table, "source_object") == expected
    assert set(read_statuses(warehouse).values()) == {"rejected"}


def test_deduplication_keeps_most_complete_row_and_all_rows_with_null_id(warehouse):
    fill(
        warehouse,
        prod_orders=[{"source_id": 1}, *[{"source_id": 1, "item": ""}] * 2, {}, {}],
    )
    schema = warehouse.snapshot().tables["prod_orders"].schema
    for expected_copies in (3, 1):
        assert [row.copies for row in deduplicate_live_tables(warehouse).collect()] == [
            expected_copies
        ]
        assert_rows_equal(
            warehouse.read("prod_orders").select("source_id", "item"),
            [(1, ""), (None, None), (None, None)],
        )
    assert warehouse.snapshot().tables["prod_orders"].schema == schema
