"""Tests that sketch-based profiles match exact results within their error bounds."""

from collections import Counter
from itertools import combinations
from math import ceil
from random import Random

import pytest

from tablewright.queries import profiling
from tests.brute_force import values as v
from tests.support.tables import collect_rows, staged, write_tables


def group_texts_by_key(tables, predicate=lambda value: isinstance(value, (str, bool))):
    values = v.group_values_by_key(v.waiting(tables))
    return {
        key: texts
        for key in values
        if (texts := [v.text(x) for x in values[key] if predicate(x)])
    }


def check_cardinalities(spark, tables):
    texts = group_texts_by_key(tables)
    rows = collect_rows(profiling.key_cardinality_approx(spark, tables.folder))
    assert {row.field_key: row.value_count for row in rows} == {
        key: len(texts[key]) for key in texts
    }
    for row in rows:
        assert row.distinct_estimate == pytest.approx(
            len(set(texts[row.field_key])), rel=0.05, abs=2
        )


def check_lengths(spark, tables):
    texts = group_texts_by_key(tables, lambda value: type(value) is str)
    rows = collect_rows(profiling.value_length_quantiles_approx(spark, tables.folder))
    assert sorted(row.field_key for row in rows) == sorted(texts)
    for row in rows:
        lengths = sorted(map(len, texts[row.field_key]))
        expected = [
            lengths[ceil(len(lengths) * percentile / 100) - 1]
            for percentile in (50, 90, 99, 100)
        ]
        assert [row.value_count, row.p50, row.p90, row.p99, row.max_length] == [
            len(lengths),
            *expected,
        ]


def check_frequent_values(spark, tables):
    counts = {
        key: Counter(texts)
        for key, texts in group_texts_by_key(tables).items()
        if len(texts) >= 100
    }
    rows = collect_rows(profiling.frequent_values_approx(spark, tables.folder))
    heavy_hitters = {
        (key, text)
        for key, freqs in counts.items()
        for text, n in freqs.most_common(20)
        if n * 20 >= freqs.total()
    }
    assert heavy_hitters <= {(row.field_key, row.text_value) for row in rows}
    for row in rows:
        exact_count = counts[row.field_key][row.text_value]
        assert row.value_count == counts[row.field_key].total()
        assert exact_count >= 0.04 * row.value_count
        assert abs(row.count_estimate - exact_count) <= 0.01 * row.value_count


def check_overlaps(spark, tables):
    texts = group_texts_by_key(tables, lambda value: type(value) is str and value)
    sets = {key: set(texts[key]) for key in sorted(texts) if len(set(texts[key])) >= 20}
    exact_jaccard = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sets, 2)
    }
    rows = collect_rows(profiling.key_value_overlap_approx(spark, tables.folder))
    assert {pair for pair in exact_jaccard if exact_jaccard[pair] >= 0.3} <= {
        (row.key_a, row.key_b) for row in rows
    }
    for row in rows:
        assert exact_jaccard[row.key_a, row.key_b] >= 0.1
        assert row.similarity_estimate == pytest.approx(
            exact_jaccard[row.key_a, row.key_b], abs=0.1
        )


CHECKS = [check_cardinalities, check_lengths, check_frequent_values, check_overlaps]


@pytest.fixture(scope="module")
def many_values(tmp_path_factory):
    """Build a dataset whose cardinality exceeds every sketch size, with frequencies and overlaps at the thresholds."""
    rng, num_rows = Random(11), 30_000

    def make_payload(n):
        return {
            "all": f"v{n}",
            "three_tenths": f"v{n % 9000}",
            "few": f"v{n % 2500}",
            "skewed": (
                "common"
                if n % 20 == 0
                else "nearly" if n % 26 == 1 else "x" * rng.randrange(40) + str(n)
            ),
            "small_a": f"s{n % 20}",
            "small_b": f"s{10 + n % 20}",
        }

    return write_tables(
        tmp_path_factory.mktemp("many"),
        staging_raw=[staged(n, make_payload(n)) for n in range(num_rows)],
    )


@pytest.mark.parametrize("check", CHECKS)
def test_error_bounds_hold(spark, tables, check):
    check(spark, tables)


@pytest.mark.parametrize("check", CHECKS)
def test_error_bounds_hold_beyond_sketch_capacity(spark, many_values, check):
    check(spark, many_values)
