"""Tests for the physical plan properties that determine query scalability."""

import pytest

from tablewright.operators.buffer import check_pending_threshold, waiting
from tablewright.operators.extract import extract, extract_routed
from tablewright.operators.migrate import get_loaded_ids
from tablewright.plans.presets import LOADS, ORDERS_LOAD
from tablewright.runtime import create_local_df, repartition_small_scan
from tablewright.sources import schemas
from tablewright.sources.dataset import Dataset
from tablewright.sources.notifications import decode_deliveries, filter_upload_events
from tablewright.sources.object_stores import build_name_range_filter

OVERSIZED_TEXT_PARSE_COUNT = 3


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_parses(plan):
    """Count the from_json calls in a plan, excluding the length-guarded fallback for oversized text."""
    return plan.count("from_json(") - OVERSIZED_TEXT_PARSE_COUNT * plan.count(
        "octet_length("
    )


@pytest.fixture
def data(spark, awkward):
    return Dataset(spark, awkward.folder)


def test_load_uses_one_pruned_scan_with_one_parse_and_no_shuffle(data, plan_of):
    extraction = extract(
        waiting(data.read("staging_raw", schemas.STAGING_SCHEMA)), LOADS
    ).accepted()
    plan = plan_of(extraction.rows(extraction.targets[0]))
    assert count_parses(plan) == 1 and plan.count("octet_length(") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "PushedFilters: [In(status, [pending,processing])]" in plan
    assert (
        "ReadSchema: struct<id:bigint,object_name:string,status:string,raw_payload:string>"
        in plan
    )


def test_single_load_prefilters_payloads_before_parsing(data, plan_of):
    plan = plan_of(
        extract_routed(
            data.read("staging_raw", schemas.STAGING_SCHEMA), [ORDERS_LOAD]
        ).frame
    )
    assert (
        'StringContains(raw_payload,"customer_email")' in plan
        and count_parses(plan) == 1
    )


def test_envelopes_are_parsed_once(data, plan_of):
    assert (
        plan_of(filter_upload_events(decode_deliveries(data.envelopes()))).count(
            "from_json("
        )
        == 1
    )


def test_pending_threshold_check_reads_only_status_column(data, plan_of):
    assert "ReadSchema: struct<status:string>" in plan_of(
        check_pending_threshold(data.read("staging_raw", schemas.STAGING_SCHEMA))
    )


def test_get_loaded_ids_pushes_down_batch_id_range(data, plan_of):
    plan = plan_of(get_loaded_ids(data.live_tables("orders")["orders"], (5, 9)))
    assert "GreaterThanOrEqual(source_id,5), LessThanOrEqual(source_id,9)" in plan
    assert "ReadSchema: struct<source_id:bigint>" in plan


def test_small_batch_pushes_down_name_filter_to_object_scan(spark, data, plan_of):
    objects_df = data.read("bucket_objects", schemas.OBJECTS)
    filtered_df = objects_df.where(
        build_name_range_filter(
            create_local_df(
                spark, [objects_df.first()[:2]], "bucket string, object_name string"
            )
        )
    )
    assert filtered_df.count() == 1 and "GreaterThanOrEqual(object_name," in plan_of(
        filtered_df
    )


def test_scans_with_enough_partitions_are_not_repartitioned(spark):
    df = spark.range(0, 100, numPartitions=64)
    assert repartition_small_scan(df, "id") is df
