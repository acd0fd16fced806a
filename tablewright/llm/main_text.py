"""Main text extraction by maximum subsequence (Pasternack and Roth, WWW 2009).

Each word gets a positive score: the probability that a word with its features belongs to the main text.
Each tag gets a negative score: the log probability that the main text spans a tag with its features.
The main text is the contiguous token span with the highest total score, found in a single pass.

Probabilities are estimated from labelled pages, where a label is the manually extracted main text. Pages that wrap
their main text in an `article` or `main` element are labelled automatically, so a crawl can serve as training data.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod, xxhash64

from tablewright.llm.batches import TextMetrics, map_batches, compute_text_metrics
from tablewright.llm.documents import sanitize_text
from tablewright.llm.groups import sample_per_group
from tablewright.llm.markup import (
    FAR,
    FURNITURE,
    INSIDE,
    LAYOUT_TAGS,
    OUTSIDE,
    Feature,
    Page,
)
from tablewright.runtime import on_all_cores

_PRIOR_TOKENS = 10
_MIN_PROBABILITY = 0.001
_PRIOR_BY_BLOCK_LENGTH = (0.3, 0.5, 0.8, 0.95)
_SAMPLE_STRATA = 50
_ARTICLE_TAG_PATTERN = r"(?i)<(?:article|main)[\s/>]"


class TokenWeights(dict):
    """Maps a feature to the score of one tag or word. Without counts, uses priors based on common page layouts.

    Attributes:
        counts: For each feature, the number of labelled tokens in the main text and in total.
    """

    def __init__(self, counts: Mapping[tuple, tuple[int, int]] | None = None) -> None:
        super().__init__()
        self.counts = dict(counts or {})

    def __missing__(self, key: tuple) -> float:
        feature = Feature(*key)
        in_text, total = self.counts.get(key, (0, 0))
        probability = (in_text + _PRIOR_TOKENS * _get_prior_probability(feature)) / (
            total + _PRIOR_TOKENS
        )
        self[key] = (
            math.log(max(probability, _MIN_PROBABILITY))
            if feature.kind in ("open", "close")
            else probability
        )
        return self[key]


def fit_token_weights(
    pages: DataFrame, *, label: str | None = None, max_pages: int = 5000
) -> TokenWeights:
    """Fit weights on all manually labelled pages and a sample of pages with article markup. Duplicates count once.

    Args:
        label: Column containing the main text of each `html`; it need not match exactly. If omitted or null,
            the label is derived from the page's article markup. Labels not found in the page are ignored.
        max_pages: Size of the hash sample of unlabelled pages that have an `article` or `main` element.
    """
    label_text = make_valid_utf8(label) if label else lit(None).cast("string")
    num_strata = min(_SAMPLE_STRATA, max_pages)
    page_hash = xxhash64("html", "label")
    sanitized_df = pages.select(
        sanitize_text("html").alias("html"), label_text.alias("label")
    )
    hashed_df = sanitized_df.withColumns(
        {"part": pmod(page_hash, lit(num_strata)), "draw": page_hash}
    )
    labelled_df = hashed_df.where(col("label").isNotNull()).dropDuplicates(["draw"])
    articles_df = hashed_df.where(
        col("label").isNull() & col("html").rlike(_ARTICLE_TAG_PATTERN)
    )
    train_df = on_all_cores(
        labelled_df.unionByName(
            sample_per_group(articles_df, "part", "draw", max_pages // num_strata)
        ),
        "draw",
    )
    schema = "zone string, kind string, element string, length int, in_text bigint, total bigint"
    # Safe to collect: features come from fixed lists of elements, so there are at most a few thousand.
    counts = (
        map_batches(train_df, _count_labels, schema)
        .groupBy(*Feature._fields)
        .sum("in_text", "total")
        .collect()
    )
    return TokenWeights(
        {tuple(feature): (in_text, total) for *feature, in_text, total in counts}
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return the `page_id`, `url` and main `text` for each (`page_id`, `url`, `html`) row.

    Character references are decoded, and blocks and words are separated by a single space. Boilerplate within
    the selected span, such as an ad between two paragraphs, is removed. Null, empty and boilerplate-only
    pages produce ''. Null or duplicate IDs and URLs are passed through unchanged.
    Pages are not truncated, other columns are ignored, and empty input produces no rows.
    """
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(weights)
    extractor = TextMetrics(
        "text string",
        lambda batch: [
            [
                extract_page_text(h, broadcast_weights.value)
                for h in batch["html"].to_pylist()
            ]
        ],
    )
    sanitized_df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )
    return compute_text_metrics(sanitized_df, "html", extractor)


def extract_page_text(html: str, weights: TokenWeights) -> str:
    """Extract the main text from a single page."""
    page = Page(html)
    scores = (
        weights[feature] * token.words if token.kind == "words" else weights[feature]
        for token, feature in zip(page.tokens, page.features())
    )
    return page.text(*find_max_subarray(scores))


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return (start, stop) of the first maximum-sum subarray, or (0, 0) if no sum is positive."""
    best_span, best_sum = (0, 0), 0.0
    start, running_sum = 0, 0.0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_span, best_sum = (start, stop), running_sum
        elif running_sum <= 0:
            start, running_sum = stop, 0.0
    return best_span


def _count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    in_text, total = Counter(), Counter()
    for html, label_text in (
        pair for batch in batches for pair in zip(batch["html"], batch["label"])
    ):
        page = Page(html.as_py())
        is_main_text = (
            page.quoted_words(label_text.as_py())
            if label_text.is_valid
            else page.marked_words()
        )
        if any(is_main_text):
            start, stop = is_main_text.index(True), len(is_main_text) - is_main_text[
                ::-1
            ].index(True)
            labels = [
                is_main_text[i] or (t.kind != "words" and start < i < stop)
                for i, t in enumerate(page.tokens)
            ]
            # Count the page again with its article markup ignored, so the model generalizes to pages without any.
            for use_marks in {page.marks_article, False}:
                for token, feature, label in zip(
                    page.tokens, page.features(use_marks=use_marks), labels
                ):
                    if token.words or token.kind != "words":
                        total[feature] += 1
                        in_text[feature] += label
    if total:
        yield list(
            zip(
                *(
                    (*feature, in_text[feature], count)
                    for feature, count in total.items()
                )
            )
        )


def _get_prior_probability(feature: Feature) -> float:
    """Return the prior probability that a token with this feature is part of the main text."""
    if feature.zone == OUTSIDE:
        return _MIN_PROBABILITY
    if feature.kind in ("open", "close"):
        if feature.zone == INSIDE:
            return 0.95
        is_section_break = (
            feature.element == FURNITURE or feature.element in LAYOUT_TAGS
        )
        return (
            (0.02 if is_section_break else 0.6)
            if feature.zone == FAR
            else (0.6 if is_section_break else 0.95)
        )
    if feature.element == FURNITURE:
        return _MIN_PROBABILITY
    if feature.zone == INSIDE or (feature.kind, feature.element) == ("words", "h1"):
        return 0.95
    probability = (
        0.02 if feature.kind == "links" else _PRIOR_BY_BLOCK_LENGTH[feature.length]
    )
    return probability / 5 if feature.zone == FAR else probability
