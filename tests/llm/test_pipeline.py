"""Tests for the corpus pipeline and each of its stages."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, lit

import corpus_pipeline
from tablewright.runtime import stash
from tests.llm.corpus import (
    collect_multiset,
    replace_random_words,
    frame,
    make_edge_case_rows,
    prose,
)
from tests.llm.test_packing import validate_and_count_sequences

BENCHMARK_TEXT = prose(500, 20)


def write_tables(spark, folder, rows):
    frame(spark, rows).write.parquet(str(folder / "documents.parquet"))
    benchmark = frame(
        spark, [(1, BENCHMARK_TEXT), (None, None)], "item_id bigint, text string"
    )
    benchmark.write.parquet(str(folder / "benchmark.parquet"))


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    clean_rows = [
        (n, prose(n, 150, lang), lang) for n, lang in enumerate(["north", "south"] * 30)
    ]
    # Synthetic cases in stage order: markup noise, text without letters, two duplicates, and benchmark contamination.
    bad_rows = [
        (100, prose(100).replace(" ", " | "), "north"),
        (101, " ".join(map(str, range(1000, 1040))), "digits"),
        (102, prose(0, 150), "north"),
        (103, replace_random_words(prose(2, 150), 1, 1), "north"),
        (104, f"{prose(104)} {BENCHMARK_TEXT}", "north"),
    ]
    write_tables(spark, tmp_path, [*clean_rows, *bad_rows, *make_edge_case_rows()])
    removed_ids_by_stage = [
        [100, 900, 901, 902, 903, 905, 906, None, 2**63 - 1],
        [101],
        [102, 103, 908, 909],
        [104],
    ]

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        filtered = stash(stage(spark, docs, str(tmp_path)))
        assert filtered.schema == docs.schema and filtered.exceptAll(docs).isEmpty()
        assert collect_multiset(docs, "doc_id") - collect_multiset(
            filtered, "doc_id"
        ) == Counter((doc_id,) for doc_id in removed_ids)
        docs = filtered

    packed = corpus_pipeline.pack(spark, docs, str(tmp_path)).cache()
    assert collect_multiset(packed.where("piece = 0"), "doc_id") == collect_multiset(
        docs, "doc_id"
    )
    assert validate_and_count_sequences(packed.collect(), 1024) < packed.count()


def test_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    write_tables(spark, tmp_path, [(n, prose(n), "north") for n in range(10)])
    data_dir = str(tmp_path)
    work_dir = str(tmp_path / "work")
    call_counts = Counter()

    def halve(spark, docs, sf_dir):
        call_counts["halve"] += 1
        return docs.where("doc_id < 5")

    def fail_once(spark, docs, sf_dir):
        call_counts["fail_once"] += 1
        return docs.where(
            assert_true((docs.doc_id != 3) | lit(call_counts["fail_once"] > 1)).isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("halve", halve), ("fail_once", fail_once)]
    )
    with pytest.raises(PySparkException):
        corpus_pipeline.resume_pipeline(spark, data_dir, work_dir)
    for _ in range(2):
        assert collect_multiset(
            corpus_pipeline.resume_pipeline(spark, data_dir, work_dir), "doc_id"
        ) == Counter(zip(range(5)))
    assert call_counts == {"halve": 1, "fail_once": 2}

    write_tables(spark, tmp_path / "other", [])
    with pytest.raises(ValueError, match="holds halve of"):
        corpus_pipeline.resume_pipeline(spark, str(tmp_path / "other"), work_dir)


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
