"""Read and write WARC files (ISO 28500) as rows of `head` and `payload`.

`head` holds the raw bytes before the payload: the WARC header, plus the HTTP header if the content
block is an HTTP message. A record consists of its head, its payload and two CRLFs.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    conv,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sha1,
    transform,
    translate,
)

from tablewright.folders import Folder, resolve_arrow_filesystem
from tablewright.llm.batches import MEGABYTE, map_batches
from tablewright.runtime import create_local_df

RECORD_END = b"\r\n\r\n"

_MANIFEST = "manifest"
_GZIP_WBITS = 31
_BATCH_BYTES = 8 * MEGABYTE
_CONTENT_LENGTH = re.compile(rb"\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE = re.compile(rb"\n\r?\n")


def warc_field(name: str) -> Column:
    """Extract a WARC header field from `head`, or null if it is missing or empty."""
    return _extract_header_field(r"\A", name)


def http_field(name: str) -> Column:
    """Extract an HTTP header field from `head`, or null if it is missing or empty."""
    return _extract_header_field(r"\n\r?\n", name)


def base32_sha1(payload: Column) -> Column:
    """Compute the Base32 SHA-1 digest used in WARC headers, without the 'sha1:' prefix."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_warc_files(records: DataFrame, folder: str, *, level: int = 3) -> DataFrame:
    """Write each partition of (`head`, `payload`) rows as a `.warc.gz` file with one gzip member per record.

    A null head or payload is treated as empty. Each task attempt writes its own file. The returned
    manifest (`name`, `n_records`) is written last and lists the committed files.
    """
    spark = records.sparkSession
    filesystem, root = resolve_arrow_filesystem(spark, folder)
    filesystem.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        buffers = (
            record.as_buffer() for batch in batches for record in batch["record"]
        )
        if (first_buffer := next(buffers, None)) is not None:
            name = f"records-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.warc.gz"
            count = 0
            with filesystem.open_output_stream(
                f"{root}/{name}", compression=None, buffer_size=MEGABYTE
            ) as sink:
                for buffer in chain([first_buffer], buffers):
                    sink.write(zlib.compress(buffer, level, _GZIP_WBITS))
                    count += 1
            yield [name], [count]

    record = concat(
        *(coalesce(column, lit(b"")) for column in ("head", "payload")), lit(RECORD_END)
    )
    manifest = map_batches(
        records.select(record.alias("record")),
        write_partition,
        "name string, n_records bigint",
    )
    manifest.write.parquet(f"{folder}/{_MANIFEST}")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/{_MANIFEST}")


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's records as (`file`, `record_no`, `head`, `payload`) rows, streaming one file per task.

    If there is no manifest, all `.warc` and `.warc.gz` files are read. A malformed record raises an error.
    """
    filesystem, root = resolve_arrow_filesystem(spark, folder)
    input_folder = Folder(spark, folder)
    if input_folder.exists(_MANIFEST):
        files = spark.read.schema("name string").parquet(f"{folder}/{_MANIFEST}")
    else:
        files = create_local_df(
            spark,
            [(name,) for name in input_folder.names("*.{warc,warc.gz}")],
            "name string",
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        rows, buffered_bytes = [], 0
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            with io.BufferedReader(
                filesystem.open_input_stream(f"{root}/{name}"), MEGABYTE
            ) as stream:
                for record_no, (head, payload) in enumerate(split_records(stream)):
                    rows.append((name, record_no, head, payload))
                    buffered_bytes += len(head) + len(payload)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    partitioned_files = files.repartition(max(files.count(), 1))
    return map_batches(
        partitioned_files,
        read_files,
        "file string, record_no bigint, head binary, payload binary",
    )


def split_records(stream: io.BufferedIOBase) -> Iterator[tuple[bytes, bytes]]:
    """Yield (head, payload) for each record in an uncompressed WARC stream."""
    while line := stream.readline():
        lines = [line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not header.startswith(b"WARC/") or not (
            length_match := _CONTENT_LENGTH.search(header)
        ):
            raise ValueError(f"not a WARC header: {header[:60]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"a WARC record does not have its stated length: {header[:200]!r}"
            )
        separator = (
            _BLANK_LINE.search(block) if _HTTP_CONTENT_TYPE.search(header) else None
        )
        payload_start = separator.end() if separator else 0
        yield header + block[:payload_start], block[payload_start:]


def _extract_header_field(header_start: str, name: str) -> Column:
    pattern = (
        rf"(?i){header_start}(?:[^\r\n]++\r?\n)+?{re.escape(name)}:[ \t]*([^\r\n]*)"
    )
    return nullif(regexp_extract(col("head").cast("string"), pattern, 1), lit(""))
