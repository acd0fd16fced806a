"""Tests for warehouse state after loads and model builds, including reruns and failures."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from tablewright.jobs import load
from tablewright.jobs.models import rebuild_models, run_sql_model
from tablewright.plans.design import INTEGER, TEXT, ColumnDesign, TableDesign
from tablewright.plans.presets import (
    LOADS,
    ORDERS_EVOLVED_LOAD,
    ORDERS_LOAD,
    USERS_LOAD,
)
from tablewright.sources.warehouse import Transaction
from tests.support.tables import assert_rows_equal, collect_rows, staged
from tests.support.warehouses import column, fill, orders, stopped_at


def test_rows_with_invalid_integers_are_quarantined_once_with_their_payload(warehouse):
    rows = orders([1]) + orders([2], quantity="two", price_cents=2.5)
    fill(warehouse, staging_raw=rows)
    for _ in range(2):
        load.append_loads(warehouse, [ORDERS_LOAD])
    assert column(warehouse, "dev_orders") == [1, 1]
    (quarantined,) = collect_rows(warehouse.read("quarantine_dev_orders"))
    assert (quarantined.source_id, quarantined.raw_payload) == (2, rows[1][-1])
    assert [tuple(failure.values()) for failure in quarantined.failures] == [
        ("quantity", "two"),
        ("price_cents", "2.5"),
    ]


def test_interrupted_load_leaves_tables_unchanged(warehouse):
    fill(warehouse, staging_raw=orders([1], email="a@shop.example"))
    before = warehouse.snapshot().tables
    with stopped_at("write", 3):
        load.append_loads(warehouse, LOADS)
    assert warehouse.snapshot().tables == before


def test_schema_evolution_reuses_live_files_and_is_idempotent(warehouse):
    live_rows = [{"source_id": 1, "price_cents": 5}]
    fill(
        warehouse,
        staging_raw=orders([1, 2], price_cents=2**40, currency="XAV"),
        prod_orders=live_rows,
    )
    for _ in range(2):
        result = load.evolve_tables(warehouse, [ORDERS_EVOLVED_LOAD])
        evolved_df = result.table("orders").select(
            "source_id", "price_cents", "currency"
        )
        assert_rows_equal(evolved_df, [(1, 5, None), (2, 2**40, "XAV")])
        assert_rows_equal(
            evolved_df.where("price_cents IN (5, 4294967296)"), [(1, 5, None)]
        )
    tables = result.snapshot.tables
    assert tables["prod_orders"] == warehouse.snapshot(1).tables["prod_orders"]
    assert set(tables["prod_orders"].parts) < set(tables["dev_orders"].parts)


def test_insert_ignore_by_email_is_idempotent(warehouse):
    users = [
        staged(n, {"email": f"{name}@shop.example"})
        for n, name in enumerate(["old", "new", "new"])
    ]
    fill(
        warehouse,
        staging_raw=users,
        prod_users=[{"source_id": 9, "email": "old@shop.example"}],
    )
    for inserted_count in (1, 0):
        load.insert_ignore(warehouse, USERS_LOAD, ["email"])
        assert (
            warehouse.history()[-1].items()
            >= {"inserted": inserted_count, "ignored": 3 - inserted_count}.items()
        )
    assert column(warehouse, "dev_users") == [1, 9]


def test_repair_load_reports_retyped_and_dropped_columns(warehouse):
    fill(
        warehouse,
        staging_raw=orders([1], price_cents=7) + orders([2], price_cents=2**40),
    )
    with pytest.raises(ValueError, match="do not fit"):
        load.append_loads(warehouse, [ORDERS_EVOLVED_LOAD])
    load.repair_load(warehouse, ORDERS_EVOLVED_LOAD)
    report = warehouse.history()[-1]
    assert (
        report["retyped_columns"] == ["price_cents"]
        and "currency" in report["dropped_columns"]
    )
    assert warehouse.read("dev_orders").schema == warehouse.read("prod_orders").schema
    assert (
        column(warehouse, "dev_orders"),
        column(warehouse, "quarantine_dev_orders"),
    ) == ([1], [2])


def test_creating_existing_table_is_noop(warehouse):
    fill(warehouse, staging_raw=orders([1]))
    before = load.append_loads(warehouse, [ORDERS_LOAD]).snapshot.tables
    assert load.create_tables(warehouse, [ORDERS_EVOLVED_LOAD]).tables == before


def test_designs_reject_duplicate_column_names_and_unsupported_types():
    with pytest.raises(ValueError, match="repeats"):
        ORDERS_LOAD.with_columns(ColumnDesign("Item", TEXT, ("Item",)))
    with pytest.raises(ValueError, match="repeats"):
        TableDesign("t", (ColumnDesign("source_id", INTEGER, ()),))
    with pytest.raises(ValueError, match="unsupported"):
        replace(ORDERS_LOAD.column("item"), type="double")


def test_failed_model_keeps_its_table_and_does_not_block_other_models(
    warehouse, monkeypatch
):
    fill(warehouse, staging_raw=orders([1], email="a@shop.example"))
    rebuild_models(warehouse)
    before = warehouse.snapshot().tables
    original_write = Transaction.write

    def fail_on_users_write(transaction, rows):
        if "plan" in rows.columns:
            raise PySparkException("the disk is full")
        return original_write(transaction, rows)

    monkeypatch.setattr(Transaction, "write", fail_on_users_write)
    errors = {row.model: row.error for row in collect_rows(rebuild_models(warehouse))}
    assert errors == {
        "dev_orders": None,
        "dev_users": "the disk is full",
        "dev_feedback": None,
    }
    after = warehouse.snapshot().tables
    assert (
        after["model_users"] == before["model_users"]
        and after["model_orders"] != before["model_orders"]
    )
    assert column(warehouse, "model_orders") == column(warehouse, "model_users") == [1]


def test_sql_model_is_materialized_and_reports_row_count(warehouse):
    fill(warehouse, staging_raw=orders([1, 2]))
    result = run_sql_model(
        warehouse,
        "ids",
        "SELECT id, '{braces}' AS text FROM STAGING_RAW -- all of them\n;",
    )
    assert (result.row_count, column(warehouse, "model_ids", "text")) == (
        2,
        ["{braces}"] * 2,
    )
    assert warehouse.spark.sql("SHOW VIEWS").isEmpty()


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT nothing FROM prod_users",
        "DROP TABLE prod_users",
        "SELECT int(status) AS n FROM staging_raw",
    ],
)
def test_failed_sql_model_reports_error_without_committing(warehouse, sql):
    fill(warehouse, staging_raw=orders([1]))
    assert run_sql_model(warehouse, "broken", sql).error
    assert warehouse.latest_version() == 1
