"""Tests for surface statistics, the Kneser-Ney model and perplexity thresholds."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm.kneser_ney import train_ngram_model
from tablewright.llm.quality import evaluate_quality
from tablewright.llm.queries import perplexity_quality, read_table
from tablewright.llm.surface import SurfaceStats, compute_surface_stats
from tablewright.runtime import create_local_df
from tests.llm.corpus import (
    collect_multiset,
    replace_random_words,
    frame,
    make_edge_case_rows,
    prose,
)


def reference_surface_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter()
            for ngram, count in self.counts[length + 1].items():
                self.counts[length][ngram[1:]] += count if ngram[1] == "start" else 1
        self.followers = defaultdict(list)
        for counts in self.counts.values():
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)
        self.discounts = {
            length: self.estimate(Counter(counts.values()))
            for length, counts in self.counts.items()
        }

    @staticmethod
    def estimate(n):
        if n[1] and n[2] and n[3]:
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text):
        symbols = ("start",) * (self.order - 1) + tuple(text.encode()) + ("end",)
        return [
            symbols[n : n + self.order] for n in range(len(symbols) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        backoff_prob = self.probability(ngram[1:])
        followers = self.followers[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not followers:
            return backoff_prob
        count = self.counts[len(ngram)][ngram]
        backoff_mass = sum(discount[min(n, 3)] for n in followers)
        return (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            followers
        )

    def perplexity(self, text):
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


@given(st.lists(st.text("ab é#|\n\t\r\x0b ", max_size=60), min_size=1, max_size=5))
def test_surface_stats_match_reference(texts):
    assert list(zip(*compute_surface_stats(pa.array(texts)))) == [
        reference_surface_metrics(text) for text in texts
    ]


@pytest.mark.parametrize("order", [2, 5])
def test_perplexity_matches_reference_across_broadcast_thresholds(spark, order):
    train_rows = [
        (lang, n % 2, prose(n, 40, lang))
        for n in range(24)
        for lang in ("north", "east")
    ]
    input_rows = [*train_rows, ("north", 0, "! not learned")]
    eval_rows = [
        *input_rows[-5:],
        ("north", 0, ""),
        ("north", 1, prose(77, 30, "south")),
        ("", 1, "ka да"),
        ("new", 0, "ka"),
    ]
    model = train_ngram_model(
        create_local_df(
            spark, input_rows, "lang string, half int, text string"
        ).repartition(3),
        order,
        learn_from=lambda texts: ~pc.starts_with(texts, "!").to_numpy(
            zero_copy_only=False
        ),
    )
    assert all(
        list(shard["keys"]) == sorted(shard["keys"]) for shard in model.shards.collect()
    )

    expected = {
        n: ReferenceKneserNeyModel(
            [
                t
                for train_lang, train_fold, t in train_rows
                if train_fold == fold and lang in (train_lang, "")
            ],
            order,
        ).perplexity(text)
        for n, (lang, fold, text) in enumerate(eval_rows)
    }
    eval_df = create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(eval_rows)],
        "n int, lang string, half int, text string",
    )
    results = [
        collect_multiset(
            model.score(eval_df, max_broadcast_keys=threshold), "n", "perplexity"
        )
        for threshold in (0, 500, 10**6)
    ]
    assert dict(results[0].keys()) == pytest.approx(expected, rel=1e-5)
    assert results[0] == results[1] == results[2]


def test_rejects_high_and_low_perplexity_but_keeps_duplicated_clean_text(spark):
    notice = "Every right is reserved by whoever wrote these pages, unless they explicitly say otherwise."
    languages = enumerate(["north", "south", "east"] * 30)
    clean_rows = [
        (n, f"{prose(n, 300, lang)}\n{notice}", lang) for n, lang in languages
    ]
    duplicates = [(200 + n, prose(0, 120), "north") for n in range(45)]
    # Synthetic low-quality text: random letters, a wrong language label, markup noise, and boilerplate only.
    bad_texts = {
        300: " ".join(
            "".join(random.Random(n).choices("abcdefghijklmnopqrstuvwxyz", k=7))
            for n in range(20)
        ),
        301: prose(301, 12, "east"),
        302: prose(302).replace(" ", "### "),
        303: notice,
    }
    rows = [
        *clean_rows,
        *duplicates,
        *((doc_id, text, "north") for doc_id, text in bad_texts.items()),
    ]
    # These ten-syllable languages have a perplexity under 3, so the default lower bound would be about 1.
    results = {
        row.doc_id: row
        for row in evaluate_quality(frame(spark, rows), min_ratio=1.5).collect()
    }
    assert {
        doc_id for doc_id, row in results.items() if not row.kept
    } == bad_texts.keys()
    assert not any(results[doc_id].base_failed for doc_id in bad_texts)
    assert (
        results[300].perplexity > results[300].upper_bound
        and results[303].perplexity < results[303].lower_bound
    )
    assert len({(row.lang, row.upper_bound) for row in results.values()}) == 3 * 2
    assert len({round(row.upper_bound, 1) for row in results.values()}) > 1


def run_quality_filter_with_duplicates(spark, **copies):
    """Return quality results by doc_id for clean text (0-499), noisy text (500-999) and mostly near duplicates (1000+)."""
    languages = ["north"] * 180 + ["east"] * 180 + ["south"] * 40
    rows = [(n, prose(n, 200, lang), lang) for n, lang in enumerate(languages)]
    for start_id, lang in ((500, "north"), (750, "south")):
        # Synthetic low-quality text: prose with markup noise.
        rows += [
            (start_id + n, prose(start_id + n, 80, lang).replace(" ", "### "), lang)
            for n in range(3)
        ]
        original = prose(1000, 200, lang)
        rows += [
            (2 * start_id + n, replace_random_words(original, n, min(n % 5, 1)), lang)
            for n in range(copies.get(lang, 1))
        ]
    return {row.doc_id: row for row in evaluate_quality(frame(spark, rows)).collect()}


@pytest.fixture(scope="module")
def uncopied(spark):
    return run_quality_filter_with_duplicates(spark)


@pytest.mark.parametrize("lang", ["north", "south"])
def test_thresholds_are_stable_when_a_third_of_rows_are_duplicates(
    spark, uncopied, lang
):
    with_duplicates = run_quality_filter_with_duplicates(spark, **{lang: 204})
    assert len(with_duplicates) == 611
    for column in ("upper_bound", "lower_bound", "perplexity"):
        for doc_id in range(400):
            assert with_duplicates[doc_id][column] == pytest.approx(
                uncopied[doc_id][column], rel=0.1
            )
    assert {doc_id for doc_id, row in with_duplicates.items() if not row.kept} == {
        500,
        501,
        502,
        750,
        751,
        752,
    }


def test_keeps_short_and_long_document_in_two_document_language(spark):
    rows = [
        (2 * n + is_long, prose(2 * n + is_long, 3000 if is_long else 12), str(n))
        for n in range(12)
        for is_long in (0, 1)
    ]
    assert collect_multiset(
        evaluate_quality(frame(spark, rows), min_ratio=1.2), "kept"
    ) == {(True,): 24}


def test_rejects_markup_noise_in_low_resource_language(spark):
    clean_rows = [(n, prose(n, 300), "north") for n in range(8)]
    # Synthetic low-quality text: prose with an increasing number of spaces replaced by menu-style pipe separators.
    noisy_rows = [
        (100 + n, prose(100 + n, 100).replace(" ", " | ", n), "north")
        for n in range(12, 100, 3)
    ]
    results = evaluate_quality(frame(spark, clean_rows + noisy_rows)).collect()
    assert all(row.kept for row in results if row.doc_id < 100)
    threshold = 2.5 * max(row.perplexity for row in results if row.doc_id < 100)
    assert {
        row.kept for row in results if threshold < row.perplexity < row.upper_bound
    } == {False}


def test_computes_stats_and_kept_flag_for_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (1, "| " * 5 + prose(1, 12), "only junk")]
    result = evaluate_quality(frame(spark, rows)).cache()
    assert collect_multiset(result, "doc_id", *SurfaceStats._fields) == Counter(
        (row[0], *reference_surface_metrics(row[1])) for row in rows
    )
    assert collect_multiset(
        result.where("base_failed OR doc_id = 1"), "kept"
    ).keys() == {(False,)}
    assert collect_multiset(result.where("doc_id IN (908, 909)"), "kept") == {
        (True,): 4
    }


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(frame(spark, [])).collect() == []


def test_quality_filter_agrees_with_sample_labels(spark, sample_root):
    sf_dir = str(sample_root / "sf0.01")
    labelled_results = perplexity_quality(spark, sf_dir).join(
        read_table(spark, sf_dir, "labels"), "doc_id"
    )
    counts = collect_multiset(
        labelled_results.where("NOT base_failed"), "quality", "kept"
    )
    assert counts[1, False] == 0 and counts[0, False] >= 9 * counts[0, True]
