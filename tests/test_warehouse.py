"""Tests for atomic, single-writer warehouse commits."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tablewright.jobs.upkeep import compact_table
from tablewright.sources.warehouse import CommitConflictError, Warehouse
from tests.support.warehouses import column


def commit_rows(warehouse, write_mode, start, end, table="t"):
    txn = warehouse.begin()
    getattr(txn, write_mode)(table, warehouse.spark.range(start, end))
    return txn.commit(write_mode, rows=end - start)


def test_tables_become_visible_atomically_on_commit(spark, warehouse):
    txn = warehouse.begin()
    txn.append("a", spark.range(2))
    txn.replace("b", spark.range(3))
    assert warehouse.snapshot().tables == {}
    txn.commit("both")
    snapshot = Warehouse(spark, warehouse.root).snapshot()
    assert [snapshot.count_rows(table) for table in snapshot.tables.values()] == [2, 3]


def test_earlier_versions_stay_readable(warehouse):
    commit_rows(warehouse, "replace", 0, 2)
    commit_rows(warehouse, "replace", 5, 6)
    assert column(warehouse, "t", "id") == [5]
    assert warehouse.snapshot(1).read("t").count() == 2
    assert [(entry["version"], entry["rows"]) for entry in warehouse.history()] == [
        (1, 2),
        (2, 1),
    ]


def test_finds_latest_version_after_each_commit(spark, warehouse):
    for version in range(1, 14):
        warehouse.begin().commit("nothing")
        assert Warehouse(spark, warehouse.root).latest_version() == version


def test_concurrent_writes_conflict_even_on_different_tables(spark, warehouse):
    txn = warehouse.begin()
    txn.append("t", spark.range(1))
    commit_rows(warehouse, "append", 9, 10, table="other")
    with pytest.raises(CommitConflictError):
        txn.commit("slow")
    assert list(warehouse.snapshot().tables) == ["other"]


def test_empty_writes_add_no_part_and_id_ranges_map_to_matching_parts(spark, warehouse):
    for start, end in ((0, 5), (5, 5), (5, 9)):
        commit_rows(warehouse, "append", start, end)
    snapshot = Warehouse(spark, warehouse.root).snapshot()
    table = snapshot.table("t")
    assert len(table.parts) == 2

    def find_parts(min_id, max_id):
        files = (
            snapshot.read(table)
            .where(col("id").between(min_id, max_id))
            .select("_metadata.file_path")
            .collect()
        )
        return tuple(
            part
            for part in table.parts
            if any(Path(file).parent.name == Path(part).name for file, in files)
        )

    assert [find_parts(*id_range) for id_range in ((4, 5), (8, 20), (9, 20))] == [
        table.parts,
        table.parts[1:],
        (),
    ]


def test_commit_metadata_omits_id_statistics(warehouse, tmp_path):
    commit_rows(warehouse, "append", 0, 5)
    (commit_file,) = (tmp_path / "warehouse" / "commits").glob("*.json")
    assert json.loads(commit_file.read_text()).keys() == {
        "summary",
        "notes",
        "tables",
        "part_rows",
    }


def test_concurrent_table_overwrites_conflict(spark, warehouse):
    commit_rows(warehouse, "append", 0, 1)
    txn = warehouse.begin()
    txn.replace("t", spark.range(1, 2))
    commit_rows(warehouse, "replace", 2, 3)
    with pytest.raises(CommitConflictError):
        txn.commit("slow")
    assert column(warehouse, "t", "id") == [2]


def test_concurrent_metadata_updates_conflict_even_with_equal_values(warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.notes["last_id"] = second_txn.notes["last_id"] = 5
    first_txn.commit("first")
    with pytest.raises(CommitConflictError):
        second_txn.commit("second")


def test_append_resolves_columns_by_name_and_enforces_schema(spark, warehouse):
    txn = warehouse.begin()
    txn.append("t", spark.sql("SELECT 1 AS a, 'x' AS b, 'y' AS c"))
    txn.append("t", spark.sql("SELECT 'z' AS c, 2 AS a"))
    assert sorted(map(tuple, txn.read("t").collect())) == [
        (1, "x", "y"),
        (2, None, "z"),
    ]
    with pytest.raises(ValueError, match=r"\['a', 'd'\]"):
        txn.append("t", spark.sql("SELECT 'text' AS a, 1 AS d"))


def test_compaction_preserves_rows(warehouse):
    for start in range(3):
        commit_rows(warehouse, "append", start, start + 1)
    compact_table(warehouse, "t")
    assert len(warehouse.read("t").inputFiles()) == 1
    assert column(warehouse, "t", "id") == [0, 1, 2]
