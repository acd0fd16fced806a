"""Tests for the held-out accuracy and reproducibility of the learned models."""

from collections import Counter
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from tablewright.discovery.shapes import count_shapes
from tablewright.discovery.values import select_scalar_values
from tablewright.learning.classifier import load_classifier, train_classifier
from tablewright.learning.clustering import Clustering, fit_clusters
from tablewright.learning.loader import (
    read_learned_values,
    load_learned_tables,
    store_learned_design,
)
from tablewright.learning.matcher import fit_column_matcher
from tablewright.operators import fields
from tablewright.operators.buffer import waiting
from tablewright.operators.fields import explode_fields, records_with_keys
from tablewright.queries import entities
from tablewright.runtime import materialize, create_local_df
from tablewright.sources.dataset import Dataset
from tests.brute_force import values as v
from tests.brute_force.designs import round_trip_value
from tests.brute_force.entities import labels
from tests.support.tables import (
    Tables,
    assert_rows_equal,
    collect_rows,
    staged,
    write_tables,
)
from tests.support.warehouses import fill, orders

EQUIVALENT_COLUMN_GROUPS = [
    {"customer_email", "email", "user"},
    {"name", "full_name"},
    {"notes", "comment", "feedback"},
    {"ordered_at", "signed_up", "signup_date", "submitted_at"},
]


@pytest.fixture(scope="module")
def sample(sample_root):
    return Tables(sample_root / "sf0.01")


def test_classifier_covers_every_row(spark, tables):
    rows = collect_rows(entities.entity_classifier(spark, tables.folder))
    labels_by_id = labels(tables)
    assert sorted(row.id for row in rows) == sorted(
        row.id for row in tables["staging_raw"]
    )
    train_labels = {row.label for row in rows if row.role == "train"}
    for row in rows:
        label, is_test = labels_by_id.get(row.id, (None, None))
        assert (row.label, row.role) == (
            label,
            {None: "unlabelled", True: "test", False: "train"}[is_test],
        )
        assert row.predicted_entity in (train_labels or {None})
        assert 0 <= row.confidence <= 1 if train_labels else row.confidence is None


def test_classifier_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample, warehouse
):
    dataset = Dataset(spark, sample.folder)

    def predict(classifier):
        return classifier.predict(dataset.buffer()).select(
            "id", "predicted_entity", "confidence"
        )

    baseline_model = train_classifier(warehouse, dataset.buffer(), dataset.labels())
    metrics = warehouse.history()[-1]
    assert metrics["test_rows"] >= 100 and metrics["accuracy"] >= 0.93

    corrupted_df = dataset.labels().selectExpr(
        "staging_id", "IF(is_test, reverse(entity), entity) AS entity", "is_test"
    )
    train_classifier(warehouse, dataset.buffer().repartition(3), corrupted_df)
    assert warehouse.history()[-1]["accuracy"] == 0
    assert_rows_equal(
        predict(load_classifier(warehouse.snapshot())),
        predict(baseline_model).collect(),
    )


def test_clustering_covers_every_record(spark, tables):
    rows = {
        row.id: row
        for row in collect_rows(entities.entity_clustering(spark, tables.folder))
    }
    labels_by_id = labels(tables)
    assert sorted(rows) == [row.id for row in v.records(tables)]
    assert all(
        0 <= row.cluster_no < 16 and row.label == labels_by_id.get(row.id, [None])[0]
        for row in rows.values()
    )
    for duplicates in v.group(v.records(tables), lambda row: row.raw_payload).values():
        assert len({rows[row.id].cluster_no for row in duplicates}) == 1


def test_clusters_have_high_label_purity(spark, sample):
    labelled = [
        row
        for row in collect_rows(entities.entity_clustering(spark, sample.folder))
        if row.label
    ]
    clusters = v.group(labelled, lambda row: row.cluster_no).values()
    assert sum(
        max(Counter(row.label for row in rows).values()) for rows in clusters
    ) >= 0.9 * len(labelled)


def test_clusters_do_not_depend_on_partitioning(spark, awkward):
    records_df = records_with_keys(Dataset(spark, awkward.folder).buffer())
    shapes_df = count_shapes(records_df)
    clustering = fit_clusters(shapes_df.coalesce(1), max_clusters=5)
    assert clustering == fit_clusters(shapes_df.repartition(7), max_clusters=5)
    assert sum(clustering.sizes) == records_df.count()


@pytest.mark.parametrize("seed_shapes", [400, 3])
def test_entities_with_highly_variable_shapes_get_separate_clusters(
    spark, monkeypatch, seed_shapes
):
    monkeypatch.setattr("tablewright.learning.clustering._SEED_SHAPES", seed_shapes)
    rng = Random(1)
    shape_counts = Counter(
        {("item", "price", f"x{n}", f"y{n}"): 200 for n in range(30)}
    )
    for entity in "abc" * 3000:
        shape_counts[
            tuple(f"{entity}{n}" for n in range(20) if n < 4 or rng.random() < 0.5)
        ] += 1
    shapes_df = materialize(
        create_local_df(spark, shape_counts.items(), "keys array<string>, n bigint")
    )
    assigned_df = fit_clusters(shapes_df).assign(shapes_df)
    sizes_df = assigned_df.groupBy("cluster_no", col("keys")[0]).agg(
        F.sum("n").alias("n")
    )
    assert (
        sum(row[1] for row in sizes_df.groupBy("cluster_no").max("n").collect())
        == shape_counts.total()
    )
    assert (
        assigned_df.where(col("keys")[0] != "item")
        .select("cluster_no")
        .distinct()
        .count()
        >= 3
    )


def test_matcher_covers_every_key_with_enough_values(spark, tables):
    counts = {
        key: sum(isinstance(value, (str, bool)) and value != "" for value in values)
        for key, values in v.group_values_by_key(v.waiting(tables)).items()
    }
    rows = collect_rows(entities.column_matcher(spark, tables.folder))
    assert {row.field_key: row.value_count for row in rows} == {
        key: n for key, n in counts.items() if n >= 20
    }
    assert all(row.suggested_column and 0 <= row.confidence <= 1 for row in rows)


def test_matcher_recognises_known_columns_regardless_of_key_name(spark, sample):
    rows = collect_rows(entities.column_matcher(spark, sample.folder))
    pairs = [{row.field_key, row.suggested_column} for row in rows if row.is_known]
    assert (
        sum(
            len(pair) == 1 or any(pair <= group for group in EQUIVALENT_COLUMN_GROUPS)
            for pair in pairs
        )
        >= 0.9 * len(pairs)
        > 0
    )

    dataset = Dataset(spark, sample.folder)
    values_df = select_scalar_values(explode_fields(waiting(dataset.buffer())))
    renamed_df = values_df.withColumn("field_key", concat(lit("renamed "), "field_key"))
    assert_rows_equal(
        fit_column_matcher(dataset.live_tables().values()).suggest(renamed_df),
        [
            (
                f"renamed {row.field_key}",
                row.value_count,
                False,
                row.suggested_column,
                row.confidence,
            )
            for row in rows
        ],
    )


def test_draft_is_a_valid_design(spark, tables):
    draft = collect_rows(
        entities.schema_design_learned(spark, tables.folder).where(
            "overflow_key IS NULL"
        )
    )
    assert any(column.source_keys for column in draft) == bool(v.records(tables))
    columns_by_table = v.group(draft, lambda column: column.table_name)
    for columns in columns_by_table.values():
        assert [column.column_no for column in columns] == list(
            range(1, len(columns) + 1)
        )
        assert len({column.column_name for column in columns}) == len(columns)
        assert all(
            c.column_name.isidentifier() and c.description and 0 <= c.fill_rate <= 1
            for c in columns
        )
        assert columns[0].column_name == "source_id" and columns[0].parent_table in (
            None,
            *columns_by_table,
        )


def test_draft_merges_renamed_keys_moves_arrays_to_child_tables_and_maps_all_keys(
    spark, sample
):
    draft = collect_rows(entities.schema_design_learned(spark, sample.folder))
    source_keys = {
        (column.table_name, column.column_name): set(column.source_keys)
        for column in draft
    }
    assert {"orders", "users", "feedback", "tickets", "readings"} <= {
        table for table, _ in source_keys
    }
    assert {"email", "email_address"} <= source_keys["users", "email"]
    assert "manager_email" not in source_keys["users", "email"]
    assert "customerEmail" in source_keys["orders", "customer_email"]
    assert ("orders_items", "qty") in source_keys and (
        "orders",
        "items",
    ) not in source_keys
    types = {
        (column.table_name, column.column_name): column.column_type for column in draft
    }
    assert (types["orders", "quantity"], types["feedback", "timestamp"]) == (
        "integer",
        "text",
    )

    assert {"signed_up", "signup_date"} <= source_keys[
        "users", "signed_up"
    ] and "user" in source_keys["feedback", "email"]
    assert ("readings_ch_values", "value") in source_keys and sum(
        table == "readings" for table, _ in source_keys
    ) < 12
    (carrier,) = (column for column in draft if column.column_name == "carrier")
    assert "categories, such as" in carrier.description

    mapped_keys = {key for column in draft for key in column.source_keys}
    assert all(
        key in mapped_keys or key.startswith("ch_")
        for row in v.records(sample)
        for key in v.members(row)
    )


def verify_and_get_loaded_values(spark, tables):
    """Assert that the loaded values exactly match the non-empty source values, then return them."""
    loaded_df = entities.learned_design_load(spark, tables.folder).cache()
    labels_by_id = labels(tables)
    expected = [
        (
            row.id,
            key,
            *round_trip_value(value, "text"),
            labels_by_id.get(row.id, [None])[0],
        )
        for row in v.records(tables)
        for key, value in v.members(row).items()
        if v.text(value)
    ]
    assert_rows_equal(loaded_df.drop("table_name", "place", "column_name"), expected)
    rows = collect_rows(loaded_df)
    column_values = [row for row in rows if row.place == "column"]
    assert len({(row.source_id, row.table_name) for row in rows}) == len(
        {row.source_id for row in rows}
    )
    assert len({(row.source_id, row.column_name) for row in column_values}) == len(
        column_values
    )
    mappings = {
        (row.table_name, row.field_key.removesuffix("_address"), row.column_name)
        for row in column_values
    }
    assert len(mappings) == len({mapping[:2] for mapping in mappings})
    return rows


def test_learned_design_round_trips_every_value(spark, tables):
    verify_and_get_loaded_values(spark, tables)


def test_design_and_load_parse_payloads_only_once(spark, tmp_path):
    with patch.object(
        fields, "payload_members", wraps=fields.payload_members
    ) as parse_spy:
        verify_and_get_loaded_values(
            spark,
            write_tables(
                tmp_path, staging_raw=orders(range(12), tags=["new", {"rank": 2}])
            ),
        )
    assert parse_spy.call_count == 1


def test_cluster_assignment_is_the_same_with_or_without_shape_lookup(
    spark, monkeypatch
):
    monkeypatch.setattr("tablewright.learning.clustering._LOOKUP_SHAPES", 1)
    expected = [
        *[(["a", "b"], 0)] * 3,
        *[(["c", "k" * 2000], 1)] * 4,
        (["b", "c"], 1),
        (["b"], 0),
        (["z"], 2),
    ]
    records_df = create_local_df(
        spark, [(keys,) for keys, _ in expected], "keys array<string>"
    )
    assert_rows_equal(
        Clustering([("a", "b"), ("b", "c"), ()], []).assign_records(records_df),
        expected,
    )


def test_lossy_casts_go_to_overflow_even_with_special_characters_in_key(warehouse):
    key = "it's a \\ ${key} é"
    overflow_values = ["07", "+7", " 7", "-0", 2**31, 7.5, True]
    values = [*range(60), "7", -(2**31), 2**31 - 1, *overflow_values]
    fill(
        warehouse,
        live=False,
        staging_raw=[staged(n, {key: value}) for n, value in enumerate(values)],
    )
    store_learned_design(warehouse)
    destinations = ["column"] * (len(values) - len(overflow_values)) + [
        "overflow"
    ] * len(overflow_values)
    assert_rows_equal(
        read_learned_values(load_learned_tables(warehouse)).select(
            "source_id", "field_key", "text_value", "place"
        ),
        [
            (n, key, str(value).lower(), destinations[n])
            for n, value in enumerate(values)
        ],
    )


def test_learned_tables_match_labels_and_store_most_values_in_columns(spark, sample):
    rows = verify_and_get_loaded_values(spark, sample)
    assert sum(row.place == "column" for row in rows) >= 0.85 * len(rows)
    records = {(row.source_id, row.table_name, row.label) for row in rows if row.label}
    for key_index in (1, 2):
        groups = v.group(records, lambda record: record[key_index]).values()
        assert sum(
            max(Counter(record[1:] for record in group).values()) for group in groups
        ) >= 0.9 * len(records)
