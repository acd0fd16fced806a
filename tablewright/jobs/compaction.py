"""Compact the small folders created by frequent appends to keep each table's folder count bounded."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

from tablewright.jobs import proposed, staging
from tablewright.runtime import rebalance_for_write, run_in_parallel
from tablewright.sources.warehouse import Transaction, Snapshot

MERGE_WIDTH = 8
MAX_SMALL_ROWS = 2_000_000


def compact_small_folders(transaction: Transaction) -> None:
    """Run size-tiered compaction, merging eight or more similarly sized small folders of a table into one.

    The output is about eight times as large, so each row is rewritten at most a few times regardless of history length.
    """
    row_counts = transaction.warehouse.part_rows
    compaction_groups = []
    for table_name in transaction.tables:
        for group in _group_compactable_folders(transaction, table_name):
            parts_by_tier = defaultdict(list)
            for part in group:
                if row_counts.get(part, math.inf) < MAX_SMALL_ROWS:
                    parts_by_tier[
                        int(math.log(row_counts[part] + 1, MERGE_WIDTH))
                    ].append(part)
            compaction_groups += [
                (table_name, parts)
                for parts in parts_by_tier.values()
                if len(parts) >= MERGE_WIDTH
            ]
    _compact_groups(transaction, compaction_groups)


def compact_all_folders(transaction: Transaction, table_name: str) -> None:
    """Rewrite an entire table into evenly sized files."""
    _compact_groups(
        transaction,
        [
            (table_name, parts)
            for parts in _group_compactable_folders(transaction, table_name)
        ],
    )


def _group_compactable_folders(
    snapshot: Snapshot, table_name: str
) -> Iterator[list[str]]:
    """Group a table's folders by the metadata entries that list them, excluding copies linked to their original."""
    groups = defaultdict(list)
    metadata_part_sets = [
        set(snapshot.notes.get(key, ())) for key in staging.FOLDER_METADATA_KEYS
    ]
    for part in snapshot.table(table_name).parts:
        if proposed.get_original_table_name(part) not in snapshot.tables:
            groups[tuple(part in parts for parts in metadata_part_sets)].append(part)
    return iter(groups.values())


def _compact_groups(
    transaction: Transaction, groups: list[tuple[str, list[str]]]
) -> None:
    dfs = [
        rebalance_for_write(
            transaction.read(transaction.tables[table_name].only(parts))
        )
        for table_name, parts in groups
    ]
    compacted_tables = run_in_parallel(
        transaction.spark, [partial(transaction.write, df) for df in dfs]
    )
    for (table_name, parts), compacted in zip(groups, compacted_tables):
        transaction.tables[table_name] = (
            transaction.tables[table_name].without(parts).plus(compacted)
        )
        for key in staging.FOLDER_METADATA_KEYS:
            if parts[0] in transaction.notes.get(key, ()):
                transaction.notes[key] = sorted(
                    {*transaction.notes[key], *compacted.parts}.difference(parts)
                )
