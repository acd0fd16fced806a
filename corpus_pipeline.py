"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains `documents.parquet` and `benchmark.parquet`. Each stage is fitted on and applied
to the full output of the previous stage. The filters preserve all input columns, including extra ones.
Rows are identified by id and text, so null and duplicate ids need no special handling. An empty input
produces an empty output at every stage.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tablewright.folders import Folder
from tablewright.llm.decontamination import remove_contaminated
from tablewright.llm.documents import without
from tablewright.llm.encoding import Encoder, get_tokenizer_path
from tablewright.llm.language import identify_languages
from tablewright.llm.near_duplicates import remove_near_duplicates
from tablewright.llm.packing import chunk_documents, pack_chunks
from tablewright.llm.quality import evaluate_quality
from tablewright.llm.queries import END_ID, SEQUENCE_TOKENS, read_table
from tablewright.llm.stages import StageStore
from tablewright.runtime import build_session, freeing_shuffles, make_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, very short, repetitive or outside their language's perplexity range."""
    return without(docs, evaluate_quality(docs).where(~col("kept")))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from the `lang` column."""
    return without(docs, identify_languages(docs).where("rejected"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a packed sequence."""
    chunks = chunk_documents(
        docs, Encoder(get_tokenizer_path("byte_bpe_50k.json"), END_ID), SEQUENCE_TOKENS
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each output as Parquet in the shared folder."""
    return resume_pipeline(spark, sf_dir, make_scratch_path(spark, "corpus-pipeline"))


def resume_pipeline(spark: SparkSession, sf_dir: str, work_folder: str) -> DataFrame:
    """Run the pipeline with checkpoints in `work_folder`, skipping stages that a previous run completed there."""
    store = StageStore(spark, work_folder, source=Folder(spark, sf_dir).path)
    docs = read_table(spark, sf_dir, "documents")
    with freeing_shuffles(spark):
        for name, stage in STAGES:
            docs = store.advance(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    parser.add_argument(
        "--work-folder",
        help="keep each stage's result here, and go on after the last one found",
    )
    arguments = parser.parse_args()
    session = build_session("corpus-pipeline")
    work = arguments.work_folder or make_scratch_path(session, "corpus-pipeline")
    resume_pipeline(session, arguments.data_folder, work).write.parquet(
        arguments.output_folder
    )
