"""Language identification with a nearest-centroid classifier that uses multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed byte n-grams. Spherical k-means fits
several centroids per language to model different scripts and registers separately. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that similarity is too low.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from tablewright.llm.arrays import get_string_buffers, mark_run_starts
from tablewright.llm.batches import (
    MEGABYTE,
    TextMetrics,
    split_batches,
    map_batches,
    compute_text_metrics,
)
from tablewright.llm.documents import prepare_documents
from tablewright.llm.groups import compute_group_quantiles, sample_per_group
from tablewright.llm.words import fold_ascii
from tablewright.runtime import materialize, on_all_cores, stash

UNDETERMINED = "und"
MAX_CENTROIDS = 1024

_FEATURES = 2**16
# One row per n-gram length (2 to 4): a byte mask and an odd multiplier for hashing.
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_NGRAM_FACTORS = np.array([[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D]], np.uint32)
_MIN_TEXTS_PER_CENTROID = 8
_MAX_ITERATIONS = 20
_MISLABEL_COSINE_THRESHOLD = 0.8

_SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Normalized centroids (one per column), their language labels, and per-feature inverse document frequencies."""

    languages: tuple[str, ...]
    centroids: np.ndarray
    idf: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return each text's language, cosine similarity and feature count. Ties are broken alphabetically."""
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        languages = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        feature_counts = np.zeros(len(texts), np.int64)
        for row, (features, weights) in enumerate(
            _compute_tfidf_vectors(texts, self.idf)
        ):
            feature_counts[row] = has_letter[row] * len(features)
            if has_letter[row] and self.languages:
                similarities = weights @ self.centroids.take(features, axis=0)
                languages[row], scores[row] = self.languages[
                    similarities.argmax()
                ], min(similarities.max(), 1.0)
        return languages, scores, feature_counts


def identify_languages(
    documents: DataFrame,
    *,
    held_out: Column | None = None,
    centroids_per_language: int = 4,
    max_examples: int = 1000,
    min_score_ratio: float = 0.5,
) -> DataFrame:
    """Train a classifier on (`doc_id`, `text`, `lang`) rows and predict each row's language from its text alone.

    Training uses rows that have a `lang`, contain a letter and are not `held_out` (a null condition counts as
    false). Null texts and texts without letters get 'und' with score 0 and are rejected. If there are no training
    rows, all other texts also get 'und' but are not rejected. Identical texts get identical results.
    Texts are not truncated, other columns are ignored, and empty input produces no rows.

    Args:
        max_examples: Maximum number of distinct texts per language in the hash sample used to fit centroids.
            Document frequencies and rejection thresholds are computed from all training rows.
        min_score_ratio: Reject a text if its cosine similarity is below this fraction of the expected score
            for its language and feature count.

    Returns:
        `doc_id`, `held_out`, `lang_pred`, `score` (cosine similarity), `min_score`, `rejected`, `text_hash`.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    label = when(~is_held_out, col("lang").cast("string"))
    prepared_df = prepare_documents(
        documents, is_held_out.alias("held_out"), label.alias("lang")
    )
    model = fit_language_model(prepared_df, centroids_per_language, max_examples)
    predictions_df = stash(predict_languages(prepared_df, model))

    # The squared tangent of the angle to the centroid is inversely proportional to the feature count.
    dispersion = greatest(try_divide(lit(1), F.pow("score", 2)) - 1, lit(1e-6)) * col(
        "n_features"
    )
    correct_df = predictions_df.where(
        (col("lang") == col("lang_pred")) & (col("n_features") > 0)
    )
    language_stats_df = compute_group_quantiles(
        correct_df, ["lang_pred"], log(dispersion), log_scatter=0.5
    )
    expected_score = F.pow(1 + try_divide(exp("log_scatter"), "n_features"), -0.5)
    min_score = min_score_ratio * coalesce(
        expected_score, lit(1.0 if model.languages else 0.0)
    )
    return predictions_df.join(
        broadcast(language_stats_df), "lang_pred", "left"
    ).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        min_score.alias("min_score"),
        ((col("score") < min_score) | (col("n_features") == 0)).alias("rejected"),
        "text_hash",
    )


def predict_languages(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace the `text` column, which must be non-null, with `lang_pred`, `score` and `n_features`."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, n_features bigint"
    return compute_text_metrics(
        df,
        "text",
        TextMetrics(schema, lambda batch: broadcast_model.value.nearest(batch["text"])),
    )


def fit_language_model(
    df: DataFrame, centroids_per_language: int, max_examples: int
) -> LanguageModel:
    """Fit a model on the rows from `documents.prepare_documents` that have a `lang` and contain a letter.

    Each centroid uses 256 kB. Raises `ValueError` if there are more than `MAX_CENTROIDS`.
    """
    train_df = df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}")).select(
        "lang", "text_hash", "text"
    )
    idf = _compute_idf(train_df)

    def fit_clusters(examples: pa.Table) -> pa.Table:
        vectors = list(
            _compute_tfidf_vectors(
                examples.sort_by("text_hash")["text"].combine_chunks(), idf
            )
        )
        cluster_sums = _spherical_kmeans(
            vectors,
            min(centroids_per_language, len(vectors) // _MIN_TEXTS_PER_CENTROID) or 1,
        )
        sums = pa.array(list(cluster_sums), pa.list_(pa.float32()))
        return pa.table(
            {
                "lang": pa.repeat(examples["lang"][0], len(sums)),
                "number": range(len(sums)),
                "sum": sums,
            }
        )

    sample_df = on_all_cores(
        sample_per_group(train_df, "lang", "text_hash", max_examples), "lang"
    )
    clusters_df = materialize(
        sample_df.groupBy("lang").applyInArrow(
            fit_clusters, "lang string, number long, sum array<float>"
        )
    )
    if clusters_df.count() > MAX_CENTROIDS:
        raise ValueError(f"more than {MAX_CENTROIDS} centroids; use fewer per language")
    table = clusters_df.toArrow().sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    languages = np.array(table["lang"].to_pylist(), object)
    sums = pc.list_flatten(table["sum"]).to_numpy().reshape(-1, _FEATURES)
    is_valid = _mark_valid_clusters(languages, sums)
    return LanguageModel(
        tuple(languages[is_valid]),
        np.ascontiguousarray(_normalize_rows(sums[is_valid]).T),
        idf,
    )


def _count_ngrams(texts: pa.Array) -> Iterator[_SparseVector]:
    """Yield each text's distinct hashed n-grams and their counts, ignoring case, ASCII digits and punctuation."""
    data, offsets = get_string_buffers(
        fold_ascii(pc.utf8_lower(texts), string.ascii_lowercase)
    )
    for start, stop in zip(offsets, offsets[1:]):
        padded = np.frombuffer(b"  " + data[start:stop].tobytes() + b" ", np.uint8)
        is_non_space = padded != ord(" ")
        collapsed = padded[:-1][is_non_space[1:] | is_non_space[:-1]]
        windows = np.ndarray(
            len(collapsed), "<u4", collapsed.tobytes() + b"    ", strides=(1,)
        ).copy()
        features = np.sort(
            ((windows & _NGRAM_MASKS) * _NGRAM_FACTORS >> 16).astype(np.uint16),
            None,
            "stable",
        )
        run_starts = np.flatnonzero(mark_run_starts(features))
        yield features[run_starts].astype(np.intp), np.diff(
            run_starts, append=len(features)
        )


def _compute_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[_SparseVector]:
    for features, counts in _count_ngrams(texts):
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        yield features, weights / (np.linalg.norm(weights) or 1)


def _compute_idf(train_df: DataFrame) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Sequence]:
        # The extra element at the end holds the total document count.
        frequencies = np.zeros(_FEATURES + 1, np.int64)
        for batch in split_batches(batches, "text", MEGABYTE):
            frequencies[-1] += batch.num_rows
            for features, _ in _count_ngrams(batch["text"]):
                frequencies[features] += 1
        yield np.flatnonzero(frequencies), frequencies[frequencies > 0]

    partial_counts_df = map_batches(
        train_df.select("text"),
        count_document_frequencies,
        "feature bigint, texts bigint",
    )
    table = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    frequencies = np.bincount(
        table["feature"].to_numpy(), table["texts"].to_numpy(), _FEATURES + 1
    )
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _spherical_kmeans(vectors: list[_SparseVector], num_clusters: int) -> np.ndarray:
    """Return each cluster's vector sum. Centroids are initialized from the first vectors, which are in hash order."""
    members = vectors[:num_clusters]
    assignments = np.arange(num_clusters)
    for _ in range(_MAX_ITERATIONS):
        sums = np.zeros((num_clusters, _FEATURES), np.float32)
        for (features, weights), cluster_id in zip(members, assignments):
            sums[cluster_id, features] += weights
        centroids = np.ascontiguousarray(_normalize_rows(sums).T)
        nearest = np.array(
            [
                (weights @ centroids.take(features, axis=0)).argmax()
                for features, weights in vectors
            ]
        )
        if np.array_equal(nearest, assignments):
            break
        members, assignments = vectors, nearest
    return sums[sums.any(axis=1)]


def _mark_valid_clusters(languages: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return a mask of clusters to keep. Mislabelled texts form a minor cluster close to one of another language."""
    centroids = _normalize_rows(sums)
    weights = np.linalg.norm(sums, axis=1)
    is_same_language = languages[:, None] == languages
    is_larger = weights[:, None] < weights
    similarities = centroids @ centroids.T - np.eye(len(sums))
    thresholds = (similarities * is_same_language).max(
        axis=1, initial=_MISLABEL_COSINE_THRESHOLD, keepdims=True
    )
    matches_other_language = (
        ~is_same_language & is_larger & (similarities > thresholds)
    ).any(axis=1)
    return ~(matches_other_language & (is_same_language & is_larger).any(axis=1))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
