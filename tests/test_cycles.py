"""Tests for load cycle thresholds, crash recovery and failure handling."""

import pytest

from tablewright.discovery.proposal import propose_schema
from tablewright.jobs import cycle, staging, upkeep
from tablewright.jobs.batches import run_batches
from tablewright.jobs.release import promote
from tablewright.plans.presets import ORDERS_EVOLVED_LOAD
from tests.support.tables import assert_rows_equal, staged
from tests.support.warehouses import (
    append_staging_rows,
    column,
    failing,
    fill,
    orders,
    read_statuses,
    stopped_at,
)

UNLOADABLE_ROWS = [
    staged(90, {"_raw": "a note"}),
    *orders([91], quantity="many", email="a@shop.example"),
]


def test_cycle_starts_when_pending_rows_reach_threshold(warehouse):
    fill(warehouse)
    assert cycle.run_cycle(warehouse).status == "no_rows"
    append_staging_rows(warehouse, orders(range(7)) + UNLOADABLE_ROWS)
    assert cycle.run_cycle(warehouse).status == "buffered"
    append_staging_rows(warehouse, orders([7]))
    prod_before = warehouse.snapshot().with_prefix("prod_")
    assert cycle.run_cycle(warehouse).status == "complete"

    assert (column(warehouse, "dev_orders"), column(warehouse, "dev_users")) == (
        list(range(8)),
        [],
    )
    remaining_df = warehouse.read("staging_raw").select("id", "status", "raw_payload")
    assert_rows_equal(
        remaining_df, [(row[0], "rejected", row[-1]) for row in UNLOADABLE_ROWS]
    )
    reasons_df = (
        warehouse.read("cycle_verdicts")
        .where("verdict = 'rejected'")
        .select("id", "reason")
    )
    assert_rows_equal(reasons_df, [(90, "unrouted"), (91, "cast_failed")])
    assert warehouse.snapshot().with_prefix("prod_") == prod_before


@pytest.mark.parametrize(
    ("method", "call"), [("write", 2), ("write", 4), ("commit", 2)]
)
def test_crashed_cycle_resumes_on_next_run(warehouse, method, call):
    fill(
        warehouse,
        staging_raw=orders([1, 2], email="a@shop.example") + UNLOADABLE_ROWS,
        prod_orders=[{"source_id": 2}],
    )
    with stopped_at(method, call):
        cycle.run_cycle(warehouse, threshold=1)
    assert not warehouse.snapshot().with_prefix("dev_")
    assert cycle.run_cycle(warehouse, threshold=1).cycle_id == 1
    assert column(warehouse, "dev_orders") == column(warehouse, "dev_users") == [1, 2]
    assert column(warehouse, "cycle_claims", "id") == [1, 2, 90, 91]
    assert read_statuses(warehouse) == {90: "rejected", 91: "rejected"}

    version = warehouse.latest_version()
    assert (
        cycle.resume_cycle(warehouse).status == "no_rows"
        and warehouse.latest_version() == version
    )


def test_rows_arriving_after_claim_stay_pending(warehouse):
    fill(warehouse, staging_raw=orders([1]))
    assert cycle.claim_pending(warehouse) == 1
    append_staging_rows(warehouse, orders([2]))
    assert cycle.claim_pending(warehouse) == 1
    assert_rows_equal(
        warehouse.read("staging_raw").select("id", "status"),
        [(1, "processing"), (2, "pending")],
    )
    cycle.run_cycle(warehouse)
    assert (column(warehouse, "dev_orders"), read_statuses(warehouse)) == (
        [1],
        {2: "pending"},
    )


@pytest.mark.parametrize("compact", [False, True])
def test_claim_avoids_staging_rewrite_and_excludes_late_arrivals(warehouse, compact):
    fill(warehouse, staging_raw=orders([1]))
    staging_before = warehouse.snapshot().tables["staging_raw"]
    with stopped_at("commit", 2):
        cycle.run_cycle(warehouse, threshold=1)
    assert warehouse.snapshot().tables["staging_raw"] == staging_before

    append_staging_rows(warehouse, orders([2]))
    if compact:
        upkeep.compact_table(warehouse, "staging_raw")
    assert read_statuses(warehouse) == {1: "processing", 2: "pending"}
    cycle.run_cycle(warehouse)
    assert (column(warehouse, "dev_orders"), read_statuses(warehouse)) == (
        [1],
        {2: "pending"},
    )
    cycle.run_cycle(warehouse, threshold=1)
    assert (column(warehouse, "dev_orders"), read_statuses(warehouse)) == ([1, 2], {})


def test_previously_rejected_rows_are_not_reread_or_rewritten(warehouse):
    fill(warehouse, staging_raw=UNLOADABLE_ROWS)
    cycle.run_cycle(warehouse, threshold=1)
    (rejected_part,) = warehouse.snapshot().tables["staging_raw"].parts
    append_staging_rows(warehouse, orders([1]))
    assert_rows_equal(staging.read_backlog(warehouse.snapshot()).select("id"), [(1,)])
    cycle.run_cycle(warehouse, threshold=1)
    assert rejected_part in warehouse.snapshot().tables["staging_raw"].parts
    assert read_statuses(warehouse) == {90: "rejected", 91: "rejected"}


def test_planner_failure_rejects_only_newly_claimed_rows(warehouse):
    def failing_planner(*_):
        raise RuntimeError("no design")

    fill(warehouse, staging_raw=orders([1]) + orders([2], "processing"))
    result = cycle.run_cycle(warehouse, failing_planner, threshold=1)
    assert (result.status, result.error) == ("design_failed", "no design")
    assert read_statuses(warehouse) == {1: "rejected", 2: "processing"}
    assert not warehouse.snapshot().with_prefix("dev_")


def test_load_failure_rejects_all_claimed_rows_and_retry_recovers_loadable_rows(
    warehouse,
):
    fill(
        warehouse, staging_raw=orders([1]) + orders([2], "processing") + UNLOADABLE_ROWS
    )
    with failing("write", 3, OSError("the disk is full")):
        assert cycle.run_cycle(warehouse, threshold=1).status == "load_failed"
    assert set(read_statuses(warehouse).values()) == {
        "rejected"
    } and not warehouse.snapshot().with_prefix("dev_")

    upkeep.retry_rejected(warehouse, [ORDERS_EVOLVED_LOAD])
    assert read_statuses(warehouse) == {
        1: "pending",
        2: "pending",
        90: "rejected",
        91: "rejected",
    }
    assert cycle.run_cycle(warehouse, threshold=1).cycle_id == 2
    assert column(warehouse, "dev_orders") == [1, 2]


def test_successive_cycles_preserve_tables_columns_and_values(warehouse):
    readings = [
        staged(n, {"device": "d", "level": n}, name=f"reading-{n}.json")
        for n in range(20, 30)
    ]
    drifted_orders = orders(range(10), quantity=2**40, color="red")
    fill(
        warehouse,
        staging_raw=drifted_orders + readings,
        prod_orders=[{"source_id": -1, "quantity": 3}],
    )
    cycle.run_cycle(warehouse, propose_schema)
    append_staging_rows(warehouse, orders([10], quantity=2**41))
    cycle.run_cycle(warehouse, threshold=1)

    assert promote(warehouse) == ["feedback", "new_reading", "orders", "users"]
    assert column(warehouse, "prod_new_reading", "level") == list(range(20, 30))
    expected = [(3, None), *[(2**40, "red")] * 10, (2**41, None)]
    assert_rows_equal(
        warehouse.read("prod_orders").select("quantity", "color"), expected
    )


def test_settle_buffer_is_idempotent(warehouse):
    marks = [
        (1, "accepted"),
        (1, "rejected"),
        (2, "rejected"),
        (2, "rejected"),
        (7, "accepted"),
    ]
    dataset = fill(warehouse, staging_raw=orders([1, 2, 3]), settle_marks=marks)
    for expected_removed in (1, 0):
        assert upkeep.settle_buffer(warehouse, dataset.marks()) == {
            "removed": expected_removed,
            "rejected": 1,
        }
        assert read_statuses(warehouse) == {2: "rejected", 3: "pending"}
    assert_rows_equal(dataset.buffer(), orders([1, 2, 3]))


def test_batches_are_accepted_unless_every_load_fails(warehouse):
    invalid_for_all = {
        "quantity": "x",
        "email": "a@shop.example",
        "age": "x",
        "rating": "x",
    }
    fill(
        warehouse,
        staging_raw=orders([1, 2, 3, 5, 7])
        + orders([4], quantity="x")
        + orders([6], **invalid_for_all),
    )
    report_df = run_batches(warehouse, size=2).select(
        "cycle_no", "verdict", "lost_rows"
    )
    assert_rows_equal(
        report_df, [(1, "accepted", 0), (2, "accepted", 2), (3, "rejected", 0)]
    )
    assert column(warehouse, "dev_orders") == [1, 2]
    assert read_statuses(warehouse) == {5: "rejected", 6: "rejected", 7: "pending"}
