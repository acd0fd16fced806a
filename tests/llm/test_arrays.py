"""Tests for the array helpers and for splitting batches into blocks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tablewright.llm.arrays import xxhash64
from tablewright.llm.batches import split_batches
from tablewright.llm.groups import sample_per_group
from tablewright.llm.words import split_words
from tablewright.runtime import create_local_df


def test_xxhash64_matches_spark(spark):
    numbers = [0, 1, -1, 2**63 - 1, -(2**63), 123456789]
    spark_hashes = (
        create_local_df(spark, [(n,) for n in numbers], "n bigint")
        .select(F.xxhash64("n"))
        .collect()
    )
    assert xxhash64(np.array(numbers)).tolist() == [row[0] for row in spark_hashes]


def test_split_batches_limits_block_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["aaa", "bb", "", "c" * 50, "d", "ee"]})
    blocks = [
        block["text"].to_pylist()
        for block in split_batches([batch, batch[:0]], "text", 5)
    ]
    assert blocks == [["aaa", "bb", ""], ["c" * 50], ["d", "ee"]]


def test_word_hashes_are_consistent_across_blocks():
    first = split_words(pa.array([" ab  ba ", ""]))
    second = split_words(pa.array(["x", "ba\tab"])[1:])
    assert first.counts.tolist() == [2, 0]
    assert first.hashes().tolist() == second.hashes().tolist()[::-1]
    assert len(set(first.hashes())) == 2


def test_sample_per_group_limits_size_and_deduplicates(spark):
    value = when(col("id") < 3000, 0).otherwise(col("id"))
    df = spark.range(5003).select(
        (col("id") >= 5000).alias("group"), F.xxhash64(value).alias("hashed")
    )
    sample = sample_per_group(df, "group", "hashed", 50).collect()
    assert sorted(row.group for row in sample) == [False] * 50 + [True] * 3
    assert len({row.hashed for row in sample}) == 53
