"""Tests for minimax sharding, using a dynamic programming solution as the reference."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablewright.llm.queries import minimax_shards, read_table
from tablewright.llm.sharding import assign_shards, shard_documents
from tests.llm.corpus import collect_multiset, frame, make_edge_case_rows, prose


def minimize_max_shard_size(sizes, n_shards):
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best[: n + 1], prefix_sums[n] - prefix_sums[: n + 1]).min()
                for n in range(len(prefix_sums))
            ]
        )
    return best[-1]


def validate_and_get_shard_sizes(rows, size_col):
    """Assert that each shard's slots are contiguous from 0, and return the total size of each shard."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return {
        shard: sum(row[size_col] for row in shard_rows)
        for shard, shard_rows in shards.items()
    }


@pytest.mark.parametrize(
    "positions, groups, shards, tail",
    [
        (2**63, 3000, 24, 1.2),
        (2**63, 3000, 7, 0.6),
        (2000, 1500, 24, 3),
        (40, 30, 24, 50),
        (3, 3, 5, 1),
        (9, 50, 1, 2),
    ],
)
def test_max_shard_size_matches_optimal_contiguous_partitioning(
    spark, positions, groups, shards, tail
):
    rng = random.Random(groups)
    sort_keys = [rng.randrange(-positions, positions) for _ in range(groups)]
    rows = [
        (key, int(10 * rng.paretovariate(tail))) for key in sort_keys + sort_keys[::5]
    ]
    result = assign_shards(
        frame(spark, rows, "place bigint, bytes bigint"),
        col("place"),
        col("bytes"),
        shards,
    )
    sorted_rows = sorted(result.collect(), key=lambda row: (row.shard, row.slot))

    group_sizes = Counter()
    for key, size in sorted(rows):
        group_sizes[key] += size
    assert [(row.place, row.bytes) for row in sorted_rows] == sorted(rows)
    assert len({(row.place, row.shard) for row in sorted_rows}) == len(group_sizes)
    shard_sizes = validate_and_get_shard_sizes(sorted_rows, "bytes")
    assert sorted(shard_sizes) == list(range(min(shards, len(group_sizes))))
    assert max(shard_sizes.values()) == minimize_max_shard_size(
        group_sizes.values(), shards
    )


def test_isolates_skewed_group_and_balances_remaining_shards(spark):
    rows = [(n, prose(n if n % 3 else 0, 10), None) for n in range(3000)]
    result = shard_documents(frame(spark, rows), 8).collect()
    *other_sizes, _ = sorted(validate_and_get_shard_sizes(result, "size").values())
    assert len({row.shard for row in result if row.doc_id % 3 == 0}) == 1
    assert len(other_sizes) == 7 and max(other_sizes) <= sum(other_sizes) / 5.9


def test_assigns_slot_to_every_edge_case_row(spark):
    result = shard_documents(frame(spark, make_edge_case_rows()), 4, "text").collect()
    expected = Counter(
        (doc_id, len((text or "").encode()) + 8)
        for doc_id, text, _ in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.size) for row in result) == expected
    assert len({(row.text or "", row.shard) for row in result}) == len(
        {row.text or "" for row in result}
    )
    assert len(validate_and_get_shard_sizes(result, "size")) == 4


def test_handles_null_positions_null_sizes_and_empty_input(spark):
    df = frame(spark, [(None, None), (0, 5), (1, -3)], "place bigint, bytes bigint")
    result = assign_shards(df, col("place"), col("bytes"), 2)
    assert collect_multiset(result, "place", "shard", "slot").keys() == {
        (None, 0, 0),
        (0, 0, 1),
        (1, 1, 0),
    }
    assert shard_documents(frame(spark, []), 24).collect() == []


def test_balances_sample_documents_without_python_udfs(spark, sample_root):
    sf_dir = str(sample_root / "sf0.1")
    result = minimax_shards(spark, sf_dir)
    rows = result.collect()
    documents = read_table(spark, sf_dir, "documents").collect()
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        r.doc_id: zlib.crc32(r.text.encode()) for r in documents
    }
    shard_sizes = validate_and_get_shard_sizes(rows, "size")
    assert (
        len(shard_sizes) == 24
        and max(shard_sizes.values()) <= 1.02 * sum(shard_sizes.values()) / 24
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
