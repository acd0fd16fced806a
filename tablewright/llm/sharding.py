"""Range-partition ordered rows into shards, minimizing the size of the largest shard.

Binary search finds the smallest capacity at which a greedy fill fits in the available shards. The search runs
on a histogram of position ranges and their total sizes. Whenever a shard boundary would fall inside a range,
Spark subdivides that range, and the search repeats until every boundary lies between two groups. The result
is exact, and the histogram size scales with the number of shards rather than the number of rows.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    shiftright,
    struct,
    try_element_at,
    when,
)

from tablewright.llm.documents import text_hash
from tablewright.operators.numbering import with_group_row_number
from tablewright.runtime import stash

ROW_OVERHEAD_BYTES = 8

_SPLIT_BITS = 8


class _PositionRange(NamedTuple):
    """An inclusive position range and the total size of its rows. If `first == last`, it is a single group."""

    first: int
    last: int
    size: int


def shard_documents(
    documents: DataFrame, n_shards: int, *passthrough_columns: Column | str
) -> DataFrame:
    """Assign (`doc_id`, `text`) rows to byte-balanced shards in text hash order, keeping duplicates together.

    A row's `size` is its text's UTF-8 byte length plus 8; null and empty texts form one group. Within a group,
    slots are ordered by `doc_id`, nulls first, and duplicate rows each get a slot. An oversized text gets its own
    shard. Other columns are dropped unless listed in `passthrough_columns`, and empty input returns no rows.

    Returns:
        `doc_id`, `size`, the `passthrough_columns`, `shard` and `slot`.
    """
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
    keyed_df = documents.select(
        struct("doc_id", size.alias("size"), *passthrough_columns).alias("row"),
        text_hash().alias("group"),
    )
    return assign_shards(keyed_df, col("group"), col("row.size"), n_shards).select(
        "row.*", "shard", "slot"
    )


def assign_shards(
    df: DataFrame, position: Column, size: Column, n_shards: int
) -> DataFrame:
    """Range-partition rows by a bigint `position`, adding `shard` and `slot`, the zero-based row number in the shard.

    Rows with the same position form a group and stay together, sorted by their columns. A group that exceeds the
    capacity gets its own shard, so one skewed group does not unbalance the others. If there are fewer groups
    than shards, the trailing shards are empty. A null position is treated as 0, and a size that is null or
    below 1 as 1. Existing `shard` and `slot` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("at least one shard is needed")
    materialized_df = stash(
        df.select(
            coalesce(position.cast("bigint"), lit(0)).alias("position"),
            greatest(size.cast("bigint"), lit(1)).alias("size"),
            struct("*").dropFields("shard", "slot").alias("row"),
        )
    )
    sharded_df = materialized_df.withColumn(
        "shard", _find_shard_index(find_minimax_boundaries(materialized_df, n_shards))
    )
    numbered_df = with_group_row_number(
        sharded_df, ["shard"], ["position", "row"], "number"
    )
    return numbered_df.select("row.*", "shard", (col("number") - 1).alias("slot"))


def find_minimax_boundaries(df: DataFrame, n_shards: int) -> list[int]:
    """Return the start position of each shard after the first. Rows must have a `position` and a positive `size`."""
    ranges = _summarize_ranges(df, shiftright("position", 64 - _SPLIT_BITS))
    while True:
        range_offsets = list(
            accumulate((pos_range.size for pos_range in ranges), initial=0)
        )
        shard_offsets, unresolved = _fill_shards(
            ranges,
            range_offsets,
            _find_min_capacity(ranges, range_offsets, n_shards),
            n_shards,
        )
        if len(ranges) < n_shards:
            unresolved = set(range(len(ranges)))
        # The next search will shift the boundaries slightly, so split adjacent ranges in the same pass.
        candidates = {
            ranges[i]
            for index in unresolved
            for i in (index - 1, index, index + 1)
            if 0 <= i < len(ranges)
        }
        if not (
            ranges_to_split := {
                pos_range
                for pos_range in candidates
                if pos_range.first < pos_range.last
            }
        ):
            break
        ranges = sorted(
            {*ranges, *_summarize_ranges(df, _build_subrange_key(ranges_to_split))}
            - ranges_to_split
        )

    # If the greedy fill would leave shards empty, move the last boundaries earlier to use them.
    n_used_shards = min(n_shards, len(ranges))
    return [
        ranges[
            min(
                bisect_left(range_offsets, shard_offsets[i]),
                len(ranges) - n_used_shards + i,
            )
        ].first
        for i in range(1, n_used_shards)
    ]


def _find_min_capacity(
    ranges: Sequence[_PositionRange], range_offsets: Sequence[int], n_shards: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        shard_offsets, _ = _fill_shards(ranges, range_offsets, capacity, n_shards)
        return shard_offsets[-1] == range_offsets[-1]

    return bisect_left(range(range_offsets[-1]), True, key=is_feasible)


def _fill_shards(
    ranges: Sequence[_PositionRange],
    range_offsets: Sequence[int],
    capacity: int,
    n_shards: int,
) -> tuple[list[int], set[int]]:
    """Fill shards greedily, returning their cumulative sizes from 0 and the indices of ranges that need splitting.

    Multi-group ranges are treated optimistically, so a capacity that is infeasible here is also infeasible for
    the individual groups.
    """
    shard_offsets, unresolved = [0], set()
    for _ in range(n_shards):
        start = shard_offsets[-1]
        end = min(shard_offsets[-1] + capacity, range_offsets[-1])
        if end < range_offsets[-1]:
            index = bisect_right(range_offsets, end) - 1
            is_splittable = ranges[index].first < ranges[index].last
            contains_start = range_offsets[index] <= start
            if is_splittable and (contains_start or range_offsets[index] < end):
                unresolved.add(index)
            if contains_start:
                end = range_offsets[index + 1]
            elif not is_splittable:
                end = range_offsets[index]
        shard_offsets.append(end)
    return shard_offsets, unresolved


def _summarize_ranges(df: DataFrame, key: Column) -> list[_PositionRange]:
    """Collect one range per non-null key. Callers produce at most 256 distinct keys per range being split."""
    keyed_df = df.select(key.alias("key"), "position", "size").where(
        col("key").isNotNull()
    )
    ranges_df = (
        keyed_df.groupBy("key")
        .agg(F.min("position"), F.max("position"), F.sum("size"))
        .drop("key")
    )
    return sorted(_PositionRange(*row) for row in ranges_df.collect())


def _build_subrange_key(ranges: set[_PositionRange]) -> Column:
    """Build a key that splits each range on the bits after its positions' common prefix; null outside the ranges."""
    prefixes_by_shift = defaultdict(list)
    position = col("position")
    for pos_range in ranges:
        suffix_bits = (pos_range.first ^ pos_range.last).bit_length()
        prefixes_by_shift[suffix_bits].append(pos_range.first >> suffix_bits)
    keys = (
        when(
            shiftright(position, shift).isin(prefixes),
            position.bitwiseAND(-1 << max(shift - _SPLIT_BITS, 0)),
        )
        for shift, prefixes in prefixes_by_shift.items()
    )
    return coalesce(*keys)


def _find_shard_index(boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries at or before each row's position, using binary search."""
    boundary_array = lit(list(boundaries)).cast("array<bigint>")
    steps = lit(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    ).cast("array<int>")

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            try_element_at(boundary_array, index + step) <= col("position"),
            index + step,
        ).otherwise(index)

    return aggregate(steps, lit(0), advance_index)
