"""Tests that running different jobs in sequence on one warehouse does not lose live data or uploads."""

import pytest

from tablewright.jobs import cycle, load, release
from tablewright.jobs.batches import run_batches
from tablewright.jobs.ingest import ingest_folder
from tablewright.jobs.proposed import UnsafeRelease
from tablewright.jobs.upkeep import compact_table
from tablewright.plans.design import INTEGER, ColumnDesign, TableDesign
from tablewright.plans.presets import (
    LOADS,
    ORDERS_EVOLVED_LOAD,
    ORDERS_LOAD,
    USERS_LOAD,
)
from tests.support.tables import assert_rows_equal, staged, write_table
from tests.support.warehouses import append_staging_rows, column, fill, orders

NARROW_TABLE_DESIGN = TableDesign("orders", (ColumnDesign("item", INTEGER, ("item",)),))
LIVE_ORDER = {"source_id": 0, "item": "lamp", "notes": "ring twice"}


@pytest.mark.parametrize("by_cycle", [False, True])
def test_abandoned_draft_causes_no_data_loss(warehouse, by_cycle):
    fill(
        warehouse,
        staging_raw=orders([1], notes="unpublished"),
        prod_orders=[LIVE_ORDER],
    )
    cycle.run_cycle(warehouse, threshold=1)
    for _ in range(2):
        release.backfill_tables(warehouse, [NARROW_TABLE_DESIGN])
    compact_table(warehouse, "dev_orders")
    assert column(warehouse, "backfill_misfits") == [0, 1]

    if by_cycle:
        cycle.run_cycle(warehouse, cycle.make_fixed_planner([USERS_LOAD]), threshold=0)
        release.promote(warehouse)
    else:
        release.merge_release(warehouse, LOADS)
    published_df = warehouse.read("prod_orders").select("item", "notes")
    assert_rows_equal(published_df, [("lamp", "ring twice"), ("lamp", "unpublished")])
    assert not warehouse.snapshot().with_prefix("original_of_")


def test_release_summary_and_data_dictionary_match_published_row_counts(warehouse):
    feedback = staged(20, {"user": "a@shop.example", "rating": 5})
    fill(
        warehouse,
        staging_raw=[*orders(range(1, 11)), feedback],
        prod_orders=[LIVE_ORDER],
    )
    cycle.run_cycle(warehouse)
    append_staging_rows(warehouse, orders([21]))

    review_df = release.review_release(warehouse, [ORDERS_LOAD])
    summary_df = review_df.select("entity", "backfill_rows", "load_rows", "lost_rows")
    assert_rows_equal(
        summary_df, [("orders", 11, 1, 0), ("users", 0, 0, 0), ("feedback", 0, 0, 1)]
    )
    assert_rows_equal(
        release.build_data_dictionary(warehouse.snapshot(), [ORDERS_LOAD])
        .select("row_count")
        .distinct(),
        [(12,)],
    )
    with pytest.raises(UnsafeRelease, match="feedback"):
        release.merge_release(warehouse, [ORDERS_LOAD])
    release.merge_release(warehouse, [ORDERS_LOAD], discard_unpublished=True)
    assert warehouse.read("prod_orders").count() == 12


def test_generated_upload_ids_do_not_collide_with_explicit_ids(warehouse, tmp_path):
    (tmp_path / "uploads" / "inbox").mkdir(parents=True)
    for name in ("first", "second"):
        (tmp_path / "uploads" / "inbox" / name).write_text(
            '{"customer_email": "a@shop.example"}'
        )
        (row,) = ingest_folder(warehouse, str(tmp_path / "uploads")).collect()
        append_staging_rows(warehouse, orders([row.id + 1]))
        cycle.run_cycle(warehouse, threshold=1)
    assert column(warehouse, "dev_orders") == [1, 2, 3, 4]
