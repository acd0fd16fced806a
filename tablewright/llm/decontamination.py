"""Detect benchmark contamination in training documents with suffix arrays (based on Lee et al., ACL 2022).

Each task splits its documents into shards, builds a suffix array per shard and searches it for the suffixes
of all benchmark items. The documents are read once and never shuffled. The benchmark is written to
shared storage and streamed in batches for each shard, so it can be of any size.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    lit,
)

from tablewright.folders import Folder, resolve_arrow_filesystem
from tablewright.llm.arrays import to_list_array, lengths_to_offsets
from tablewright.llm.batches import (
    MEGABYTE,
    TextMetrics,
    split_batches,
    compute_text_metrics,
)
from tablewright.llm.documents import prepare_documents, sanitize_text, without
from tablewright.llm.suffix_array import SuffixArray
from tablewright.llm.words import Words, fold_ascii, split_words
from tablewright.runtime import make_scratch_path

_ITEMS_PER_FILE = 100_000
_MATCH_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "item_id": pa.string(),
        "item_start": pa.int64(),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shard_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Search each (`doc_id`, `text`) row for `window` consecutive words of any (`item_id`, `text`) item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items shorter than
    `window` must match in full. Null texts have no words, and an item without words matches nothing. Items
    that share an id count as one. Items with a null id produce matches but are omitted from `item_ids`.
    Every row is searched in full and yields one output row. Other columns are ignored, and an empty
    benchmark produces no matches.

    Args:
        shard_bytes: Bytes of text per suffix array. A task needs about 25 times as much memory. Increase it
            for a large benchmark, which is scanned once per shard. It does not affect the result.

    Returns:
        `doc_id`, `text_hash`, `n_words`, `n_hit` (words inside a match), `matches` (the longest verbatim runs:
        `start` and `length` in words, `item_id`, and the first `item_start`), `longest_match`, `item_ids`
        (distinct, sorted as strings) and `contaminated`.
    """
    spark = documents.sparkSession
    benchmark_path = make_scratch_path(spark, "benchmark")
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    items.repartition(benchmark.count() // _ITEMS_PER_FILE + 1).write.parquet(
        benchmark_path, compression="snappy"
    )
    filesystem, root = resolve_arrow_filesystem(spark, benchmark_path)
    file_names = Folder(spark, benchmark_path).names("part-*")

    def read_item_batches() -> Iterator[pa.RecordBatch]:
        for name in file_names:
            with pq.ParquetFile(f"{root}/{name}", filesystem=filesystem) as file:
                yield from file.iter_batches(batch_size=4096, use_threads=False)

    match_metrics = TextMetrics(
        "n_words bigint, n_hit bigint, matches array<struct<start bigint, length bigint, item_id string, "
        "item_start bigint>>",
        lambda shard: _search_shard(
            shard["text"],
            split_batches(read_item_batches(), "text", 4 * MEGABYTE),
            window,
        ),
    )
    return compute_text_metrics(
        prepare_documents(documents), "text", match_metrics, block_bytes=shard_bytes
    ).withColumns(
        {
            "longest_match": coalesce(array_max("matches.length"), lit(0)),
            "item_ids": array_sort(array_distinct(array_compact("matches.item_id"))),
            "contaminated": col("n_hit") > 0,
        }
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, window: int = 10
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    return without(
        documents,
        find_contamination(documents, benchmark, window=window).where("contaminated"),
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(fold_ascii(texts, string.ascii_lowercase + string.digits))


def _search_shard(
    texts: pa.Array, item_batches: Iterable[pa.RecordBatch], window: int
) -> Sequence:
    words = _tokenize(texts)
    suffix_array = SuffixArray(words)
    match_batches = []
    for items in item_batches:
        raw_matches = suffix_array.matches(_tokenize(items["text"]), window)
        matches_with_ids = raw_matches._replace(
            passage=items["item_id"].take(raw_matches.passage)
        )
        match_batches.append(
            pa.record_batch(list(matches_with_ids), schema=_MATCH_SCHEMA)
        )
    matches = pa.Table.from_batches(match_batches, _MATCH_SCHEMA).sort_by(
        [(name, "ascending") for name in _MATCH_SCHEMA.names]
    )

    rows, starts, lengths = (
        matches[name].to_numpy() for name in ("row", "start", "length")
    )
    starts = starts + words.offsets[rows]
    running_max_end = np.maximum.accumulate(np.concatenate([[0], starts + lengths]))
    new_hit_counts = running_max_end[1:] - np.maximum(running_max_end[:-1], starts)
    return (
        words.counts,
        np.bincount(rows, new_hit_counts, len(texts)).astype(np.int64),
        to_list_array(
            pa.StructArray.from_arrays(
                [column.combine_chunks() for column in matches.columns[1:]],
                _MATCH_SCHEMA.names[1:],
            ),
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
        ),
    )
