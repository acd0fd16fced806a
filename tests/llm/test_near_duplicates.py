"""Tests for DartMinHash signatures and near-duplicate clustering, using an all-pairs comparison as the reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm.darts import compute_dart_minhash
from tablewright.llm.near_duplicates import (
    SimilarityConfig,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from tablewright.llm.queries import near_duplicates, read_table
from tablewright.operators.components import union_find
from tests.llm.corpus import (
    collect_multiset,
    replace_random_words,
    frame,
    make_edge_case_rows,
    prose,
)


def reference_clusters(texts):
    shingle_counts = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        shingle_counts[doc_id] = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )

    def is_near_duplicate(a, b):
        intersection = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle])
            for shingle in shingle_counts[a].keys() & shingle_counts[b].keys()
        )
        return 5 * intersection >= 4 * (
            shingle_counts[a].total() + shingle_counts[b].total() - intersection
        )

    roots = union_find(
        pair for pair in combinations(texts, 2) if is_near_duplicate(*pair)
    )
    return {doc_id: roots.get(doc_id, doc_id) for doc_id in texts}


@pytest.mark.parametrize("elements, scale", [(2, 1), (3, 500), (60, 4), (3000, 1)])
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    rng = np.random.default_rng(elements)
    hashes = rng.integers(0, 2**63, elements).astype(np.uint64)
    weights_a, weights_b = scale * (0.2 + rng.random((2, elements)))
    signatures = compute_dart_minhash(
        np.repeat([0, 1], elements),
        np.tile(hashes, 2),
        np.concatenate([weights_a, weights_b]),
        4000,
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.03
    )
    assert (
        compute_dart_minhash(
            np.zeros(elements, int), hashes[::-1], weights_b[::-1], 4000
        )
        == signatures[1]
    ).all()


@pytest.mark.parametrize("tile_seats", [512, 6])
def test_clusters_match_reference_with_skewed_buckets(spark, monkeypatch, tile_seats):
    monkeypatch.setattr("tablewright.operators.joins.MAX_ROWS_PER_KEY", 10)
    chain = [prose(1, 150)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        *chain,
        *[prose(2)] * 70,
        *(replace_random_words(prose(3, 150), n, 1 + n % 4) for n in range(60)),
        *(f"{prose(4, 60)} {prose(100 + n, 12)}" for n in range(30)),
        *(f"{prose(4, 60)} {prose(100 + n, 12)} more" for n in range(0, 30, 3)),
        *(
            prose(5, 14),
            prose(5, 12),
            prose(6, 15),
            prose(6, 12),
            prose(7).upper(),
            prose(7),
        ),
        *(" ".join([prose(8, 10)] * repeats) for repeats in (2, 9, 10)),
    ]
    random.Random(1).shuffle(texts)
    documents = frame(spark, [(n, text, None) for n, text in enumerate(texts)])
    result = cluster_near_duplicates(documents, SimilarityConfig(tile_seats=tile_seats))
    clusters = reference_clusters(dict(enumerate(texts)))
    sizes = Counter(clusters.values())
    expected = Counter(
        (n, root, sizes[root], n == root) for n, root in clusters.items()
    )
    assert (
        collect_multiset(
            result, "doc_id", "class_id", "class_size", "is_representative"
        )
        == expected
    )


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    duplicates = [
        (None, prose(907), "north"),
        (None, prose(912), "south"),
        (999, replace_random_words(prose(904, 60_000), 1, 9), None),
    ]
    documents = frame(spark, [*make_edge_case_rows(), *duplicates])
    deduplicated = remove_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    expected_ids = [
        900,
        903,
        904,
        905,
        906,
        907,
        909,
        909,
        None,
        None,
        -(2**63),
        2**63 - 1,
    ]
    assert collect_multiset(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(frame(spark, [])).collect() == []


def test_sample_clusters_match_reference(spark, sample_root):
    sf_dir = str(sample_root / "sf0.001")
    texts = {
        row.doc_id: row.text for row in read_table(spark, sf_dir, "documents").collect()
    }
    assert {
        row.doc_id: row.class_id for row in near_duplicates(spark, sf_dir).collect()
    } == reference_clusters(texts)
