"""Store a tokenized corpus as a folder of Arrow files (see `sequence_file`) with a manifest defining their order."""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.folders import Folder, resolve_arrow_filesystem
from tablewright.llm.arrays import to_binary_array
from tablewright.llm.batches import MEGABYTE, split_batches, map_batches
from tablewright.llm.documents import prepare_documents
from tablewright.llm.encoding import Encoder
from tablewright.llm.sequence_file import SequenceReader, SequenceWriter, TokenSequence
from tablewright.runtime import freeing_shuffles

_MANIFEST = "manifest"
_MAX_OPEN_FILES = 256


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    *,
    sequence_length: int = 2048,
    rows_per_batch: int = 256,
    files: int | None = None,
) -> DataFrame:
    """Tokenize (`doc_id`, `text`) rows, write them to a new folder in `doc_id` order, and return the manifest.

    Null or empty text produces only the end token. Document IDs sort ascending with nulls first, and
    rows with duplicate IDs are all written, ordered by text hash. Each task attempt writes its own file.
    The manifest is written last and lists the committed files, so partial output from a lost executor
    is never read. Texts are encoded in full, other columns are ignored, and empty input produces an
    empty manifest.

    Args:
        files: Target number of output files. Defaults to the session's number of shuffle partitions.

    Returns:
        One row per file: `name`, `n_documents`, `n_tokens`, `n_sequences`, `first_token`, `first_sequence`.
    """
    spark = documents.sparkSession
    if Folder(spark, folder).exists(_MANIFEST):
        raise FileExistsError(f"{folder} already holds token files")
    filesystem, root = resolve_arrow_filesystem(spark, folder)
    filesystem.create_dir(root)
    id_type = encoder.id_type()
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        chunks = split_batches(batches, "text", 8 * MEGABYTE)
        if (first_chunk := next(chunks, None)) is not None:
            name = (
                f"tokens-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.arrow"
            )
            with filesystem.open_output_stream(f"{root}/{name}") as sink:
                writer = SequenceWriter(sink, id_type, sequence_length, rows_per_batch)
                for chunk in chain([first_chunk], chunks):
                    writer.add(
                        chunk["doc_id"], *broadcast_encoder.value.encode(chunk["text"])
                    )
                writer.close()
            yield [name], [writer.n_documents], [writer.n_tokens], [writer.n_sequences]

    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = ("doc_id", "text_hash")
    sorted_df = (
        prepare_documents(documents)
        .repartitionByRange(files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    manifest = map_batches(
        sorted_df,
        write_partition,
        "name string, n_documents bigint, n_tokens bigint, n_sequences bigint",
    )
    # An unpartitioned window is safe here because there is only one row per file.
    window = Window.orderBy("name")
    offsets = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(window) - col(f"n_{unit}s")
        for unit in ("token", "sequence")
    }
    with freeing_shuffles(spark):
        manifest.withColumns(offsets).write.parquet(f"{folder}/{_MANIFEST}")
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset) and `ids` (little-endian uint32)."""
    filesystem, root = resolve_arrow_filesystem(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["first_token"]
            with filesystem.open_input_file(f"{root}/{entry['name']}") as source:
                for doc_ids, token_ids, offsets in SequenceReader(source).documents():
                    yield doc_ids, start + offsets[:-1], to_binary_array(
                        token_ids.astype("<u4"), offsets
                    )
                    start += len(token_ids)

    manifest = spark.read.parquet(f"{folder}/{_MANIFEST}")
    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        partitioned_manifest, read_files, "doc_id bigint, start bigint, ids binary"
    )


class TokenDataset:
    """Random-access dataset of token sequences for training. Needs no SparkSession and memory-maps local files."""

    def __init__(self, folder: str, filesystem: fs.FileSystem | None = None) -> None:
        filesystem = filesystem or fs.LocalFileSystem(use_mmap=True)
        manifest = (
            pq.read_table(f"{folder}/{_MANIFEST}", filesystem=filesystem)
            .sort_by("name")
            .to_pydict()
        )
        self._firsts = manifest["first_sequence"]
        self._count = sum(manifest["n_sequences"])
        self._reader = lru_cache(_MAX_OPEN_FILES)(
            lambda file_index: SequenceReader(
                filesystem.open_input_file(f"{folder}/{manifest['name'][file_index]}")
            )
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, number: int) -> TokenSequence:
        number = range(self._count)[number]
        file_index = bisect_right(self._firsts, number) - 1
        return self._reader(file_index)[number - self._firsts[file_index]]
