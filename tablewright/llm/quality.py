"""Perplexity-based quality filtering: reject documents whose perplexity is an outlier for their language."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, greatest, lit, log, sqrt, when

from tablewright.llm.documents import prepare_documents
from tablewright.llm.families import deduplicate_by_cluster, with_duplicate_clusters
from tablewright.llm.groups import compute_group_quantiles
from tablewright.llm.kneser_ney import train_ngram_model
from tablewright.llm.surface import SURFACE_METRICS, SurfaceStats, compute_surface_stats
from tablewright.llm.words import Words
from tablewright.operators.joins import broadcast_if_small
from tablewright.runtime import freeing_shuffles, stash

_MIN_WORDS_PER_SYMBOL = 10
_SMALL_SAMPLE_ALLOWANCE = 3.0
# For low-resource languages, one fold's model can be much better than the other's, so bounds are computed per fold.
_MODEL_KEY_COLUMNS = ["lang", "half"]


def evaluate_quality(
    documents: DataFrame, *, order: int = 5, fence: float = 7.0, min_ratio: float = 2.5
) -> DataFrame:
    """Score each (`doc_id`, `text`, `lang`) row and flag those that pass the quality filter as `kept`.

    Each language's models are trained on documents that pass the quality heuristics: the base rules of
    `surface.SurfaceStats` and at most one symbol per ten words. A model assigns low perplexity to its own training
    data, so the corpus is split into two folds, each scored by the model trained on the other. A cluster of exact
    and near duplicates stays in one fold and counts once toward the model and the bounds, but each of its rows
    is scored on its own text. A document is kept if it passes the base rules and its perplexity is within its
    language's bounds. Higher perplexity indicates gibberish or leftover markup; lower indicates boilerplate.

    Rows with a null or empty `lang` are scored by a model pooled over all languages and share bounds. If no
    document in a language passes the heuristics, the language has no bounds and all its rows are rejected. Null or
    empty text fails the base rules. Identical rows get identical results. Texts are not truncated, other columns
    are ignored, and empty input returns no rows.

    Args:
        order: Maximum n-gram length.
        fence: Distance from the median log perplexity to each bound, as a multiple of the distance to the
            quartile on that side. 7 gives Tukey's outer fences.
        min_ratio: The bounds always cover at least `median / min_ratio` to `median * min_ratio`.
            For languages with few documents, the upper limit is relaxed to `upper_bound`, but only
            documents that pass the quality heuristics are kept in that extra range.

    Returns:
        `doc_id`, the `SurfaceStats` fields, `kept`, `perplexity`, `lower_bound`, `upper_bound`, `lang`, `text_hash`.
    """
    docs_df = prepare_documents(documents, coalesce(col("lang"), lit("")).alias("lang"))
    fold = col("family").bitwiseAND(1)
    has_unlabelled = docs_df.where(col("lang") == "").count() > 0
    docs_df = with_duplicate_clusters(docs_df, prefer=_mark_training_texts)
    with freeing_shuffles(documents.sparkSession):
        deduplicated_df = deduplicate_by_cluster(docs_df).withColumn("half", fold)
        model = train_ngram_model(
            deduplicated_df, order, _mark_training_texts, pooled=has_unlabelled
        )
        scores_df = stash(
            model.score(docs_df.withColumn("half", 1 - fold), SURFACE_METRICS)
        )
    bounds_df = compute_perplexity_bounds(
        deduplicate_by_cluster(scores_df.where(_passes_quality_heuristics(scores_df))),
        fence,
        min_ratio,
    )
    max_perplexity = when(
        _passes_quality_heuristics(scores_df), col("upper_bound")
    ).otherwise(col("strict_bound"))
    within_bounds = coalesce(
        col("perplexity").between(col("lower_bound"), max_perplexity), lit(False)
    )
    return scores_df.join(
        broadcast_if_small(bounds_df), _MODEL_KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        *SurfaceStats._fields,
        (within_bounds & ~col("base_failed")).alias("kept"),
        "perplexity",
        "lower_bound",
        "upper_bound",
        "lang",
        "text_hash",
    )


def compute_perplexity_bounds(
    scores_df: DataFrame, fence: float, min_ratio: float
) -> DataFrame:
    """Compute `lower_bound` and `upper_bound` from the `perplexity` of all rows in each (`lang`, `half`) group.

    `strict_bound` is the upper bound without the small-sample allowance.
    """
    quantiles_df = compute_group_quantiles(
        scores_df,
        _MODEL_KEY_COLUMNS,
        log("perplexity"),
        low=0.25,
        median=0.5,
        high=0.75,
    )
    median = col("median")
    min_margin = lit(math.log(min_ratio))
    # A model trained on few documents has not seen the notices and quotations that valid ones sometimes contain.
    small_sample_factor = 1 + _SMALL_SAMPLE_ALLOWANCE / sqrt("rows")
    return quantiles_df.select(
        *_MODEL_KEY_COLUMNS,
        exp(median - greatest(fence * (median - col("low")), min_margin)).alias(
            "lower_bound"
        ),
        exp(
            median
            + greatest(fence * (col("high") - median), min_margin * small_sample_factor)
        ).alias("upper_bound"),
        exp(median + greatest(fence * (col("high") - median), min_margin)).alias(
            "strict_bound"
        ),
    )


def _mark_training_texts(texts: pa.Array, words: Words | None = None) -> np.ndarray:
    return _passes_quality_heuristics(compute_surface_stats(texts, words))


def _passes_quality_heuristics(stats: SurfaceStats | DataFrame) -> np.ndarray | Column:
    return ~stats.base_failed & (
        stats.n_symbols * _MIN_WORDS_PER_SYMBOL <= stats.n_words
    )
