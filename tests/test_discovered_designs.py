"""Tests for inferred schemas: evolution across cycles, SQL models and child tables. All records are synthetic."""

from tablewright.discovery.bootstrap import propose_first_tables
from tablewright.discovery.proposal import propose_schema
from tablewright.jobs import cycle, design_log, models, nesting
from tablewright.jobs.release import promote
from tests.support.tables import assert_rows_equal, collect_rows, staged
from tests.support.warehouses import append_staging_rows, column, read_statuses


def make_rows_with_stem(stem, payloads, first_id=1):
    return [
        staged(n, payload, name=f"{stem}-{n}.json")
        for n, payload in enumerate(payloads, first_id)
    ]


def test_key_to_column_mapping_is_stable_across_cycles(warehouse):
    append_staging_rows(
        warehouse,
        make_rows_with_stem(
            "quote", [{"sku": "a", "size": 1, "price $": 1, "price €": 2}] * 10
        ),
    )
    cycle.run_cycle(warehouse, propose_schema, reject_on_failure=False)
    promote(warehouse)
    append_staging_rows(
        warehouse,
        make_rows_with_stem(
            "quote",
            [{"sku": "b", "size": 2**40, "price €": 3, "price": 4}] * 10,
            first_id=11,
        ),
    )
    cycle.run_cycle(warehouse, propose_schema, reject_on_failure=False)

    prices_df = warehouse.read("dev_new_quote").select("price", "price__2", "price__3")
    assert_rows_equal(prices_df, [(1, 2, None)] * 10 + [(None, 3, 4)] * 10)
    assert_rows_equal(
        design_log.get_column_history(warehouse.snapshot())
        .where("column_no > 2")
        .drop("table_name", "table_rows"),
        [
            ("price", 3, "integer", "price $", 1, "integer", "same", 10),
            ("price__2", 4, "integer", "price €", 1, "integer", "same", 20),
            ("size", 5, "bigint", "size", 1, "integer", "widened", 20),
            ("sku", 6, "text", "sku", 1, "text", "same", 20),
            ("price__3", 7, "integer", "price", 2, None, "added", 10),
        ],
    )


def test_bootstrap_infers_three_tables_with_one_email_column_each(warehouse):
    users = [{"name": "N", "email": "a@shop.example", "plan": "free"}] * 3
    users += [
        {"full_name": "F", "email_address": "b@shop.example", "plan": ["pro"]}
    ] * 2
    purchases = [
        {"customer_email": "c@shop.example", "item": "lamp", "quantity": 2}
    ] * 3
    feedback = [
        {"user": "d@shop.example", "rating": 5},
        {"email": "e@shop.example", "score": "good"},
    ]
    append_staging_rows(
        warehouse,
        make_rows_with_stem("user", users)
        + make_rows_with_stem("order", purchases, 6)
        + make_rows_with_stem("feedback", feedback, 9),
    )
    cycle.run_cycle(warehouse, propose_first_tables, reject_on_failure=False)

    assert {
        name: df.columns[2:]
        for name, df in warehouse.snapshot().read_all("dev_").items()
    } == {
        "user": ["email", "full_name", "plan"],
        "order": ["customer_email", "item", "quantity"],
        "feedback": ["email", "rating", "score"],
    }
    assert column(warehouse, "dev_feedback", "email") == [
        "d@shop.example",
        "e@shop.example",
    ]
    assert (
        read_statuses(warehouse) == {}
        and cycle.run_cycle(warehouse, propose_first_tables).status == "no_rows"
    )

    conflicting_payload = {
        "name": "B",
        "email": "old@shop.example",
        "email_address": "new@shop.example",
        "plan": "free",
    }
    append_staging_rows(
        warehouse,
        [
            *make_rows_with_stem("user", [conflicting_payload], 11),
            staged(12, "no record"),
        ],
    )
    cycle.run_cycle(
        warehouse, propose_first_tables, threshold=1, reject_on_failure=False
    )
    new_users_df = warehouse.read("dev_user").where("source_id > 10")
    assert_rows_equal(
        new_users_df, [(11, "user-11.json", "new@shop.example", "B", "free")]
    )
    assert_rows_equal(
        warehouse.read("overflow_values").select(
            "source_id", "source_key", "reason", "text_value"
        ),
        [
            (4, "plan", "nested", None),
            (5, "plan", "nested", None),
            (11, "email", "shadowed", "old@shop.example"),
        ],
    )
    assert read_statuses(warehouse) == {12: "rejected"}


def test_model_rebuild_includes_new_records_and_keeps_table_on_failure(warehouse):
    edge_case_payload = {"select": 1, "it's ${a}.{b}\\": "x", "名前": [2.50]}
    append_staging_rows(
        warehouse,
        make_rows_with_stem("o'dd", [edge_case_payload] * 10)
        + make_rows_with_stem("ping", [{"ms": 7}] * 10, 11),
    )
    sql_by_entity = {
        model.entity: model.sql
        for model in collect_rows(models.write_discovered_models(warehouse))
    }
    assert (
        "CAST(texts['ms'] AS int) AS `ms`\nFROM staging_records\nWHERE stem IN ('ping')"
        in sql_by_entity["new_ping"]
    )
    assert [result.row_count for result in models.rebuild_stored_models(warehouse)] == [
        10,
        10,
    ]
    assert_rows_equal(
        warehouse.read("model_new_o'dd").where("source_id = 1"),
        [(1, "o'dd-1.json", "[2.5]", "x", 1)],
    )

    append_staging_rows(
        warehouse,
        make_rows_with_stem("o'dd", [edge_case_payload], 21)
        + make_rows_with_stem("ping", [{"ms": "slow"}], 22),
    )
    rebuild_results = models.rebuild_stored_models(warehouse)
    assert [(result.row_count, result.error is None) for result in rebuild_results] == [
        (11, True),
        (None, False),
    ]
    assert (
        warehouse.read("model_new_ping").count() == 10
        and len(read_statuses(warehouse)) == 22
    )
    assert [
        result.table for result in models.rebuild_stored_models(warehouse, ["new_o'dd"])
    ] == ["model_new_o'dd"]


def test_nested_values_become_typed_child_tables_with_parent_references(warehouse):
    payload = {
        "no": 1,
        "to": {
            "geo": {"zip": 5},
            "lines": [{"qty": 2, "positions": [[None, "a"]]}, None],
        },
    }
    append_staging_rows(warehouse, make_rows_with_stem("parcel", [payload] * 10))
    design_df = nesting.write_child_tables(warehouse)
    lines_table = "child_parcel_to_lines"
    assert_rows_equal(
        design_df.select("table_name", "table_path", "parent_table"),
        [
            ("child_parcel_to", "$.to", None),
            (lines_table, "$.to.lines[]", "child_parcel_to"),
            (f"{lines_table}_positions", "$.to.lines[].positions[]", lines_table),
            (
                f"{lines_table}_positions__2",
                "$.to.lines[].positions[][]",
                f"{lines_table}_positions",
            ),
        ],
    )
    assert warehouse.read("child_parcel_to").dtypes[2:] == [
        ("positions", "array<int>"),
        ("geo_zip", "int"),
    ]
    innermost_df = warehouse.read(f"{lines_table}_positions__2").where("source_id = 1")
    assert_rows_equal(
        innermost_df,
        [(1, "parcel-1.json", [1, 1, 1], None), (1, "parcel-1.json", [1, 1, 2], "a")],
    )
