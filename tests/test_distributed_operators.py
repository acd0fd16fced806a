"""Tests that force large-input code paths to run on small datasets."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tablewright.discovery.covering import select_covering_rows
from tablewright.operators import joins, set_groups
from tablewright.operators.buffer import waiting
from tablewright.operators.components import connected_components
from tablewright.operators.link_rules import Containment, Jaccard
from tablewright.operators.migrate import without_conflicts
from tablewright.operators.numbering import (
    with_row_number,
    with_group_row_number,
    with_unique_id,
)
from tablewright.queries import discover_queries
from tablewright.runtime import collect_bounded, create_local_df
from tablewright.sources.dataset import Dataset
from tests.brute_force import cycles, entities, intake, profiling
from tests.brute_force import values as v
from tests.support.tables import assert_rows_equal, collect_rows


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Force shuffle joins and salt all but the rarest keys."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def partition(rows):
    return {
        frozenset(row.node for row in group)
        for group in v.group(rows, lambda row: row.component).values()
    }


def test_rows_are_numbered_across_range_partitions(spark, uncoalesced):
    ids = Random(1).sample(range(-(10**12), 10**12), 3000)
    numbered_df = with_row_number(
        create_local_df(spark, zip(ids), "id bigint"), ["id"], "n"
    )
    assert_rows_equal(
        numbered_df, [(row_id, n) for n, row_id in enumerate(sorted(ids), 1)]
    )


def test_skewed_group_is_numbered_across_range_partitions(spark, uncoalesced):
    rows = [("hot" if n % 3 else f"g{n % 50}", n) for n in range(3000)]
    numbered_df = with_group_row_number(
        create_local_df(spark, rows, "name string, id int"), ["name"], ["id"], "n"
    )
    groups = v.group(rows, lambda row: row[0]).values()
    assert_rows_equal(
        numbered_df, [(*row, n) for group in groups for n, row in enumerate(group, 1)]
    )


def test_unique_ids_are_positive_and_distinct(spark):
    ids = {
        row.n
        for row in collect_rows(
            with_unique_id(spark.range(0, 1000, numPartitions=7), "n")
        )
    }
    assert len(ids) == 1000 and min(ids) == 1


def test_graph_contraction_finds_chain_and_star_components(spark):
    components = [range(0, 60), range(100, 160), range(200, 202), range(300, 303)]
    edges = [(n, n + 1) for n in (*range(59), 200, 300, 301)] + [
        (n, 130) for n in components[1]
    ]
    labels_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), max_collected=5
    )
    assert partition(collect_rows(labels_df)) == set(map(frozenset, components))


@pytest.mark.parametrize(
    ("rule", "linked", "vocabulary"),
    [
        (Jaccard(70), lambda a, b: 10 * len(a & b) >= 7 * len(a | b) > 0, 30),
        (Containment(50), lambda a, b: 2 * len(a & b) >= min(len(a), len(b)) > 0, 4000),
    ],
)
@pytest.mark.parametrize("sets_per_tile", [10**6, 600, 20])
def test_set_groups_match_all_pairs_linkage(
    spark, monkeypatch, rule, linked, vocabulary, sets_per_tile
):
    monkeypatch.setattr(set_groups, "_SETS_PER_TILE", sets_per_tile)
    monkeypatch.setattr(set_groups, "_SMALL_BLOCK", 5)
    rng = Random(2)
    sets = [
        {f"k{int(vocabulary * rng.random() ** 2)}" for _ in range(rng.randrange(11))}
        for _ in range(700)
    ]
    df = create_local_df(
        spark, enumerate(map(list, sets)), "id bigint, keys array<string>"
    )
    expected = set(
        map(
            frozenset,
            profiling.find_connected_components(
                range(len(sets)), lambda a, b: linked(sets[a], sets[b])
            ),
        )
    )
    assert sum(len(group) > 1 for group in expected) > 5
    grouped_df = set_groups.group_sets(df, rule, F.min("id").alias("first_id"))
    assert_rows_equal(
        grouped_df.select("id", "first_id"),
        [(member, min(group)) for group in expected for member in group],
    )


def test_random_optional_key_combinations_are_grouped_exactly(spark, monkeypatch):
    monkeypatch.setattr(set_groups, "_SETS_PER_TILE", 100)
    rng = Random(4)
    sets = [
        {"id", *(f"k{n}" for n in range(28) if rng.random() < 0.25)}
        for _ in range(2000)
    ]
    groups = profiling.find_connected_components(
        range(len(sets)),
        lambda a, b: 10 * len(sets[a] & sets[b]) >= 7 * len(sets[a] | sets[b]),
    )
    df = create_local_df(
        spark, enumerate(map(list, sets)), "id bigint, keys array<string>"
    )
    grouped_df = set_groups.group_sets(df, Jaccard(70), F.min("id").alias("first_id"))
    assert_rows_equal(
        grouped_df.select("id", "first_id"),
        [(member, min(group)) for group in groups for member in group],
    )


def test_covering_sample_is_exact_with_small_shortlist(spark, awkward):
    sample_df = select_covering_rows(
        waiting(Dataset(spark, awkward.folder).buffer()), size=20, shortlist=6
    )
    assert_rows_equal(sample_df, list(profiling.covering_sample(awkward))[:20])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join_and_splits_hot_key(
    spark, nothing_is_small, uncoalesced, how
):
    skewed_df = spark.range(900).withColumn(
        "key", when(col("id") < 300, -1).otherwise(col("id") % 200)
    )
    lookup_df = skewed_df.groupBy("key").count().where(col("key") < 150)
    joined_df = joins.join_lookup(
        skewed_df, lookup_df, ["key"], weight="count", how=how
    )
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how).collect())
    partition_assignments = collect_rows(
        joined_df.select("key", spark_partition_id().alias("task"))
    )
    assert (
        max(
            Counter(row.task for row in partition_assignments if row.key == -1).values()
        )
        < 150
    )


@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
def test_anti_join_history_excludes_existing_rows_with_or_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    assert_rows_equal(
        joins.anti_join_history(spark.range(98, 102), spark.range(100), ["id"]),
        [(100,), (101,)],
    )


@pytest.mark.parametrize(
    "brute_force",
    [
        cycles.cycle_run_discovered,
        entities.alias_discover,
        entities.entity_discover,
        intake.staged_duplicates,
        profiling.drift_timeline,
        profiling.key_cooccurrence,
        profiling.shape_clusters,
    ],
)
def test_queries_match_brute_force_with_broadcast_disabled(
    spark, awkward, nothing_is_small, brute_force
):
    assert_rows_equal(
        discover_queries()[brute_force.__name__](spark, awkward.folder),
        brute_force(awkward),
    )


def test_keys_containing_null_never_conflict(spark):
    schema = "source_id bigint, a string, b int"
    existing_df = create_local_df(spark, [(1, "x", 1), (2, "x", None)], schema)
    incoming = [(3, "x", 1), (5, "x", 2), (4, "x", 2), (6, "x", None), (7, "x", None)]
    assert_rows_equal(
        without_conflicts(
            create_local_df(spark, incoming, schema), existing_df, ["a", "b"]
        ),
        incoming[2:],
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")
