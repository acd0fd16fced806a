"""Queries that run each operator with production settings, as functions of `(spark, data_dir)`.

`data_dir` contains `documents.parquet` (doc_id, text, lang), `pages.parquet` (page_id, url, html) and
`benchmark.parquet` (item_id, text). Output files are written to new directories under `spark.checkpoint.dir`, and
tokenizers are loaded from `$TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    substring_index,
    when,
)

from tablewright.llm.archive import ContentArchive
from tablewright.llm.decontamination import find_contamination
from tablewright.llm.encoding import Encoder, get_tokenizer_path
from tablewright.llm.language import identify_languages
from tablewright.llm.main_text import extract_main_text, fit_token_weights
from tablewright.llm.near_duplicates import cluster_near_duplicates
from tablewright.llm.packing import chunk_documents, pack_chunks
from tablewright.llm.quality import evaluate_quality
from tablewright.llm.sharding import shard_documents
from tablewright.llm.token_files import read_token_files, write_token_files
from tablewright.llm.warc import (
    base32_sha1,
    http_field,
    read_warc_files,
    warc_field,
    write_warc_files,
)
from tablewright.llm.word_pieces import WordPieceAutomaton, count_word_pieces
from tablewright.runtime import make_scratch_path, repartition_small_scan

END_ID = 2
SEQUENCE_TOKENS = 1024
SHARDS = 24
FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` without transforming it."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's surface statistics, perplexity, per-language bounds and `kept` flag."""
    return evaluate_quality(_read_documents(spark, data_dir)).drop("text_hash")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = repartition_small_scan(read_table(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages, fit_token_weights(pages)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def arrow_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's location, length and checksum."""
    output_dir = make_scratch_path(spark, "token-files")
    encoder = Encoder(get_tokenizer_path("word_bpe_49k.json"), END_ID)
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, encoder)
    summary_columns = {
        "n_tokens": (octet_length("ids") / 4).cast("bigint"),
        "ids_crc32": crc32("ids"),
    }
    return read_token_files(spark, output_dir).withColumns(summary_columns).drop("ids")


def centroid_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of five folds (marked `held_out`) from training."""
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    return identify_languages(_read_documents(spark, data_dir), held_out=held_out).drop(
        "text_hash"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word pieces per document using greedy matching against a 32,000-piece vocabulary."""
    automaton = WordPieceAutomaton.from_file(get_tokenizer_path("piece_bpe_32k.model"))
    return count_word_pieces(_read_documents(spark, data_dir), automaton).drop(
        "text_hash"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position and token ID checksum."""
    encoder = Encoder(get_tokenizer_path("byte_bpe_50k.json"), END_ID)
    chunks_df = chunk_documents(
        _read_documents(spark, data_dir), encoder, SEQUENCE_TOKENS
    )
    return pack_chunks(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a hash of the matched item IDs, and its longest match length."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and weighted Jaccard similarity of at least 0.8."""
    return cluster_near_duplicates(_read_documents(spark, data_dir)).drop("text_hash")


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping identical texts in the same shard."""
    checksum = crc32(coalesce(col("text"), lit(""))).alias("text_crc32")
    sharded_df = shard_documents(
        read_table(spark, data_dir, "documents"),
        SHARDS,
        checksum,
        lit("bytes").alias("law"),
    )
    # Size-based boundaries move when a shard is added, so there is no guarantee about a row's shard after resharding.
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages in a content-addressed archive, export them as WARC files, and summarize each exported record."""
    output_dir = make_scratch_path(spark, "web-archive")
    archive = ContentArchive(spark, f"{output_dir}/store")
    archive.add_pages(read_table(spark, data_dir, "pages"))
    write_warc_files(archive.records(), f"{output_dir}/warc")

    is_response = col("record_type") == "response"
    payload_size = when(is_response, octet_length("payload")).otherwise(
        http_field("Content-Length").cast("bigint")
    )
    header_digest = substring_index(warc_field("WARC-Payload-Digest"), ":", -1)
    records_df = read_warc_files(spark, f"{output_dir}/warc").withColumn(
        "record_type", warc_field("WARC-Type")
    )
    return records_df.select(
        warc_field("Page-ID").cast("bigint").alias("page_id"),
        payload_size.alias("payload_bytes"),
        when(is_response, base32_sha1(col("payload")))
        .otherwise(header_digest)
        .alias("payload_digest"),
        "record_type",
        when(~is_response, warc_field("Refers-To-Page-ID").cast("bigint")).alias(
            "refers_to"
        ),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")
