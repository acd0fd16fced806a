"""Tests for suffix arrays and benchmark contamination detection."""

import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.decontamination import find_contamination, remove_contaminated
from tablewright.llm.queries import benchmark_overlap
from tablewright.llm.statements import BENCHMARK_OVERLAP_SQL
from tablewright.llm.suffix_array import SuffixArray, sort_suffixes
from tablewright.llm.words import split_words
from tests.llm.corpus import collect_multiset, frame, make_edge_case_rows, prose

BENCHMARK_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark covering long and short items, duplicate and null ids, and items with no words.
LONG = prose(1, 40, "south")
OTHER = prose(2, 25, "south")
BENCHMARK = [
    (10, LONG),
    (9, f"{OTHER} {LONG}"),
    (9, "Two words"),
    (None, "no id"),
    (3, None),
    (4, "?!"),
    (10, LONG),
]

short_texts = st.lists(
    st.lists(st.sampled_from("aab"), max_size=14).map(" ".join), min_size=1, max_size=4
)


def reference_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_overlap(text, benchmark):
    words = reference_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, reference_words(item_text)) for item_id, item_text in benchmark
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in (
            i for i in range(len(words)) if words[i : i + ngram_size] in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
        bool(matched_positions),
    )


@given(st.lists(st.integers(0, 2), max_size=60))
def test_sort_suffixes_returns_lexicographic_order(symbols):
    symbols = [*symbols, 3]
    assert sort_suffixes(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@settings(deadline=None, max_examples=300)
@given(short_texts, short_texts)
def test_finds_exactly_the_maximal_matches(documents, passages):
    matches = SuffixArray(split_words(pa.array(documents))).matches(
        split_words(pa.array(passages)), 3
    )
    documents, passages = (
        [text.replace(" ", "") for text in texts] for texts in (documents, passages)
    )
    spans = {
        (d, start, stop, p)
        for d, text in enumerate(documents)
        for p, passage in enumerate(passages)
        for stop in range(len(text) + 1)
        for start in range(stop)
        if stop - start >= min(3, len(passage)) and text[start:stop] in passage
    }
    maximal_matches = [
        (d, start, stop - start, p)
        for d, start, stop, p in spans
        if not {(d, start - 1, stop, p), (d, start, stop + 1, p)} & spans
    ]
    assert sorted(zip(*matches[:4])) == sorted(maximal_matches)
    assert all(
        passages[p].index(documents[d][start : start + length]) == offset
        for d, start, length, p, offset in zip(*matches)
    )


def test_word_repeated_in_document_and_passage_matches_once_per_position():
    index = SuffixArray(split_words(pa.array(["a " * 50_000])))
    assert (
        len(index.matches(split_words(pa.array(["a " * 200])), 10).start)
        == 50_000 - 199
    )


@pytest.mark.parametrize(
    "text", [prose(3, 100_000), "ka ti " * 50_000], ids=["prose", "periodic"]
)
def test_long_item_quoted_in_full_yields_single_match(text):
    matches = SuffixArray(split_words(pa.array([f"before {text} after"]))).matches(
        split_words(pa.array([text])), 10
    )
    assert list(zip(*matches)) == [(0, 1, 100_000, 0, 0)]


def test_items_sharing_a_passage_are_matched_in_batches(monkeypatch):
    monkeypatch.setattr("tablewright.llm.suffix_array._HITS_PER_TURN", 500)
    documents, items = (
        [f"{prefix}{n} {OTHER}" for n in range(20)] for prefix in ("document", "item")
    )
    matches = SuffixArray(split_words(pa.array(documents))).matches(
        split_words(pa.array(items)), 10
    )
    assert sorted(zip(*matches)) == [
        (document, 1, 25, item, 1) for document in range(20) for item in range(20)
    ]


def test_injected_passages_and_edge_cases_match_reference_implementation(spark):
    words = LONG.split()
    injected_texts = [
        f"{prose(1, 7)} {LONG} {prose(2)}",
        "--".join(
            word.capitalize() if word.isascii() else word for word in words[5:15]
        ),
        f"{' '.join(words[:9])} break {' '.join(words[9:18])}",
        f"{OTHER} and TWO, words; {OTHER}",
        "two",
        "words and no id",
    ]
    rows = [
        *make_edge_case_rows(),
        *((n, text, None) for n, text in enumerate(injected_texts)),
    ]
    documents_df = frame(spark, rows)
    benchmark_df = frame(spark, BENCHMARK, BENCHMARK_SCHEMA)
    expected = Counter(
        (doc_id, *reference_overlap(text, BENCHMARK)) for doc_id, text, _ in rows
    )
    for shard_bytes in (300, 10**6):
        result = find_contamination(
            documents_df, benchmark_df, shard_bytes=shard_bytes
        ).collect()
        assert (
            Counter(
                (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
                for r in result
            )
            == expected
        )
        (first_doc,) = (row for row in result if row.doc_id == 0)
        assert (
            list(map(tuple, first_doc.matches)) == [(7, 40, "10", 0), (7, 40, "9", 25)]
            and first_doc.longest_match == 40
        )

    clean_df = remove_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert collect_multiset(clean_df, "doc_id") == Counter(
        (row[0],) for row in rows if row[0] not in (0, 1, 3, 5)
    )


def test_empty_tables_return_no_matches(spark):
    assert collect_multiset(
        find_contamination(
            frame(spark, [(1, LONG, None)]), frame(spark, [], BENCHMARK_SCHEMA)
        ),
        "n_hit",
    ) == {(0,): 1}
    assert (
        find_contamination(
            frame(spark, []), frame(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_benchmark_overlap_matches_reference_sql_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(BENCHMARK_OVERLAP_SQL).fetchall()
    assert any(row[5] for row in expected)
    assert sorted(
        map(tuple, benchmark_overlap(spark, str(data_dir)).collect())
    ) == sorted(expected)
