"""Cluster exact and near duplicates so that corpus statistics can count each cluster once.

Texts are linked if they share an LSH band of four MinHash values, and each connected component is a cluster.
A single MinHash is not enough: edits change it for some members of every large cluster, and unrelated texts
can share it through common boilerplate. Candidate pairs are not verified, because they are not used to remove
rows from the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, min_by, struct

from tablewright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    mix64,
    hash_windows,
)
from tablewright.llm.batches import (
    MEGABYTE,
    TextMetrics,
    compute_text_metrics,
    small_batches,
)
from tablewright.llm.words import Words, split_words
from tablewright.operators.components import connected_components
from tablewright.operators.joins import join_lookup, join_salted, materialize_lookup
from tablewright.runtime import Materializer, workspace

PreferenceScorer = Callable[[pa.Array, Words], np.ndarray]

_SHINGLE_WORDS = 5
_BANDS, _BAND_LENGTH = 16, 4
_MINHASH_MULTIPLIERS = (
    mix64(np.arange(1, _BANDS * _BAND_LENGTH + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)
_TEXT_KEY_COLUMNS = ["lang", "text_hash"]


def with_duplicate_clusters(df: DataFrame, prefer: PreferenceScorer) -> DataFrame:
    """Add duplicate cluster columns to rows with non-null `lang`, `text_hash` and `text`.

    `family` is the cluster id (the hash of one of its texts), and `copies` counts the rows with the same
    language and text. `represents` flags one representative text per cluster and language, chosen from
    those marked by `prefer` if there are any.
    """
    sketch_metrics = TextMetrics(
        "preferred boolean, keys array<bigint>",
        lambda batch: _sketch_texts(batch["text"], prefer),
    )
    with workspace(df.sparkSession) as materialize:
        with small_batches(df.sparkSession, 4 * MEGABYTE):
            sketches = materialize(
                compute_text_metrics(
                    df.select(*_TEXT_KEY_COLUMNS, "text"),
                    "text",
                    sketch_metrics,
                    block_bytes=MEGABYTE,
                )
            )
        components = connected_components(
            _links(sketches, materialize)
        ).withColumnRenamed("node", "text_hash")
        text_counts = sketches.groupBy(*_TEXT_KEY_COLUMNS, "preferred").agg(
            count("*").alias("copies")
        )
        duplicates = text_counts.join(components, "text_hash", "left").where(
            col("component").isNotNull() | (col("copies") > 1)
        )
        members = materialize(
            duplicates.withColumn("family", coalesce("component", "text_hash"))
        )
        representative_hash = min_by(
            "text_hash", struct(~col("preferred"), "text_hash")
        ).alias("text_hash")
        representatives = (
            members.groupBy("lang", "family")
            .agg(representative_hash)
            .select(*_TEXT_KEY_COLUMNS, lit(True).alias("represents"))
        )
        assignments = (
            members.select(*_TEXT_KEY_COLUMNS, "family", "copies")
            .join(representatives, _TEXT_KEY_COLUMNS, "left")
            .fillna({"represents": False})
        )
        lookup = materialize_lookup(assignments)
    singleton_defaults = {
        "family": col("text_hash"),
        "copies": lit(1),
        "represents": lit(True),
    }
    joined = join_lookup(df, lookup, _TEXT_KEY_COLUMNS, weight="copies", how="left")
    return joined.withColumns(
        {name: coalesce(name, value) for name, value in singleton_defaults.items()}
    )


def deduplicate_by_cluster(df: DataFrame) -> DataFrame:
    """Keep one row per cluster and language from the output of `with_duplicate_clusters`.

    Only rows with exact duplicates are shuffled.
    """
    representatives = df.where("represents")
    has_duplicates = col("copies") > 1
    return representatives.where(~has_duplicates).unionByName(
        representatives.where(has_duplicates).dropDuplicates(_TEXT_KEY_COLUMNS)
    )


def _links(sketches: DataFrame, materialize: Materializer) -> DataFrame:
    """Link each text to the minimum text hash in each of its LSH buckets, avoiding an all-pairs self-join."""
    banded = sketches.select(col("text_hash").alias("a"), explode("keys").alias("key"))
    buckets = banded.groupBy("key").agg(
        F.min("a").alias("b"), F.max("a").alias("last"), count("*").alias("size")
    )
    return join_salted(
        banded,
        materialize(buckets.where(col("b") != col("last")).drop("last")),
        ["key"],
        weight="size",
    )


def _sketch_texts(
    texts: pa.Array, prefer: PreferenceScorer
) -> tuple[np.ndarray, pa.ListArray]:
    words = split_words(texts)
    return prefer(texts, words), _compute_lsh_band_keys(
        Words(words.ids, words.offsets, pc.utf8_lower(words.vocabulary))
    )


def _compute_lsh_band_keys(words: Words) -> pa.ListArray:
    """Hash each band of each text's MinHash signature. Texts shorter than one shingle get no keys."""
    has_shingle = words.counts >= _SHINGLE_WORDS
    # Every second segment between these bounds holds windows that cross a text boundary and is discarded.
    bounds = np.column_stack(
        (words.offsets[:-1], words.offsets[1:] - _SHINGLE_WORDS + 1)
    )[has_shingle].ravel()
    shingles = np.append(
        hash_windows(words.hashes(), _SHINGLE_WORDS).astype(np.uint32), np.uint32(0)
    )
    keys = np.zeros((_BANDS, np.count_nonzero(has_shingle)), np.uint64)
    for hash_idx, multiplier in enumerate(_MINHASH_MULTIPLIERS):
        band = hash_idx // _BAND_LENGTH
        keys[band] = mix64(
            keys[band] + np.minimum.reduceat(shingles * multiplier, bounds)[::2]
        )
    return to_list_array(
        keys.T.ravel().view(np.int64), lengths_to_offsets(has_shingle * _BANDS)
    )
