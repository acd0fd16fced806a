"""Pack documents into fixed-capacity sequences, splitting only documents that exceed the capacity."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tablewright.llm.arrays import (
    to_binary_array,
    expand_segments,
    lengths_to_offsets,
    lengths_to_segment_ids,
    mark_run_starts,
    segment_sums,
)
from tablewright.llm.batches import MEGABYTE, split_batches, map_batches, ship_library
from tablewright.llm.bins import Bin, pack_lengths, consolidate_bins
from tablewright.llm.documents import prepare_documents
from tablewright.llm.encoding import Encoder
from tablewright.operators.numbering import with_unique_id
from tablewright.runtime import stash, union_all

_PLACEMENT_SCHEMA = (
    "number bigint, length bigint, sequence_id bigint, offset bigint, fill bigint"
)


def chunk_documents(documents: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize (`doc_id`, `text`) rows into chunks of `capacity` token IDs, with any remainder in the first chunk.

    A null or empty text produces one chunk containing the end token. Rows with null or duplicate IDs are chunked
    normally. Texts are not truncated, other columns are ignored, and empty input produces no rows.

    Returns:
        `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`,
        `ids` (little-endian uint32).
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in split_batches(batches, "text", 8 * MEGABYTE):
            token_ids, offsets = broadcast_encoder.value.encode(batch["text"])
            lengths = np.diff(offsets)
            row_idx, chunk_idx = expand_segments(-(-lengths // capacity))
            starts = np.maximum(
                chunk_idx * capacity - (-lengths % capacity)[row_idx], 0
            )
            bounds = np.append(offsets[row_idx] + starts, len(token_ids))
            yield batch["doc_id"].take(row_idx), chunk_idx, starts, np.diff(
                bounds
            ), to_binary_array(token_ids.astype("<u4"), bounds)

    return map_batches(
        prepare_documents(documents),
        chunk_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, *, pieces_per_task: int = 20_000
) -> DataFrame:
    """Bin-pack rows by `length` into a small number of sequences, assigning each a `sequence_id` and an `offset`.

    A full-length chunk gets its own sequence. Shorter chunks are hash-partitioned by a unique ID, so every task
    gets a similar length distribution, and packed using `bins`. Underfilled sequences are then repartitioned
    and consolidated in a second pass. Which chunks share a sequence depends on the input partitioning.

    Duplicate rows are all packed. Existing `sequence_id` and `offset` columns are replaced; others are preserved.
    Rows whose length is null or not between 1 and `capacity` are left unassigned, with null in both columns.
    """
    ship_library(chunks.sparkSession)
    wrapped_df = chunks.drop("sequence_id", "offset").select(
        struct("*").alias("row"), col("length").cast("bigint")
    )
    indexed_df = stash(with_unique_id(wrapped_df, "number"))
    is_short = coalesce(col("length").between(1, capacity - 1), lit(False))
    is_full = col("length") == capacity

    def pack_group(group: pa.Table) -> pa.Table:
        return _assign_chunks_to_bins(
            group, pack_lengths(group["length"].to_pylist(), capacity)
        )

    def consolidate_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sequence_starts = np.flatnonzero(
            mark_run_starts(group["sequence_id"].to_numpy())
        )
        bins = (
            lengths.tolist()
            for lengths in np.split(group["length"].to_numpy(), sequence_starts[1:])
        )
        return _assign_chunks_to_bins(group, consolidate_bins(bins, capacity))

    def group_by_hash(df: DataFrame, *key_columns: str) -> GroupedData:
        num_tasks = max(math.ceil(df.count() / pieces_per_task), 1)
        assigned_df = df.withColumn(
            "task", pmod(xxhash64(*key_columns), lit(num_tasks))
        )
        return assigned_df.repartition(num_tasks, "task").groupBy("task")

    first_pass_df = stash(
        group_by_hash(indexed_df.where(is_short).drop("row"), "number").applyInArrow(
            pack_group, _PLACEMENT_SCHEMA
        )
    )
    second_pass_df = group_by_hash(
        first_pass_df.where(col("fill") < capacity), "sequence_id", "fill"
    ).applyInArrow(consolidate_group, _PLACEMENT_SCHEMA)
    packed_df = indexed_df.where(is_short).join(
        first_pass_df.where(col("fill") == capacity).unionByName(second_pass_df),
        "number",
    )
    full_chunk_placement = {
        "sequence_id": when(is_full, col("number")),
        "offset": when(is_full, 0),
    }
    full_or_invalid_df = indexed_df.where(~is_short).withColumns(full_chunk_placement)
    return union_all(
        df.select("row.*", "sequence_id", "offset")
        for df in (packed_df, full_or_invalid_df)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `ids`, plus chunk `doc_ids` and `lengths` for attention masks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _assign_chunks_to_bins(group: pa.Table, bins: list[Bin]) -> pa.Table:
    """Assign each chunk to a bin position of matching length. A sequence uses the ID of its first chunk."""
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    counts = np.fromiter(map(len, bins), np.int64)
    ids_by_length = group.sort_by([("length", "ascending"), ("number", "ascending")])[
        "number"
    ].to_numpy()
    chunk_ids = ids_by_length[np.argsort(np.argsort(lengths, kind="stable"))]
    bounds = lengths_to_offsets(counts)
    bin_idx = lengths_to_segment_ids(counts)
    starts = lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "number": chunk_ids,
            "length": lengths,
            "sequence_id": chunk_ids[bounds[bin_idx]],
            "offset": starts - starts[bounds[bin_idx]],
            "fill": segment_sums(lengths, bounds)[bin_idx],
        }
    )
