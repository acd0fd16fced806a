"""A directory tree of uploaded files, laid out as `<root>/<bucket>/<object name>`.

Spark's `binaryFile` source skips empty files and names that start with '.' or '_', and holds the
whole listing on the driver. Here the executors list the tree breadth-first, or look up only the files
referenced by notifications. Both return a DataFrame, so already staged files are filtered out without being opened.
"""

from __future__ import annotations

import errno
import os
import sys
from collections.abc import Callable, Iterator
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract, substr, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tablewright.folders import Folder, resolve_arrow_filesystem
from tablewright.runtime import materialize, create_local_df, union_all

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NameDecoder = Callable[[Column], Column]
PathEncoder = Callable[[Column, Column], Column]

_LISTING_SCHEMA = "path string, is_folder boolean, updated_at timestamp"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_TIMESTAMP = pa.timestamp("us", "UTC")
_BUCKET_AND_NAME_PATTERN = r"(?s)^(?:([^/]*)/)?(.*)"
_UNSAFE_PATH_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)|\x00"
_ENTRIES_PER_TASK = 20_000
_BYTES_PER_BATCH = 32 * 1024 * 1024


def plain_path(bucket: Column, name: Column) -> Column:
    """Build an object's unescaped relative path. Files directly under the root have the bucket ''."""
    bucket_path = when(~bucket.contains("/"), concat(bucket, lit("/"), name))
    return when((bucket == "") & ~name.contains("/"), name).otherwise(bucket_path)


class UploadFolder:
    """An object store backed by a directory on any filesystem supported by `pyarrow.fs`.

    If the uploader escapes names, `decode_name` (e.g. `F.url_decode`) converts directory and file names
    back to bucket and object names, and `encode_path` builds the relative path from a bucket and name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        decode_name: NameDecoder | None = None,
        encode_path: PathEncoder = plain_path,
    ) -> None:
        self.spark, self._root = spark, root
        self._filesystem, self._base = resolve_arrow_filesystem(spark, root)
        self._prefix = self._base.rstrip("/") + "/"
        self._decode_name = decode_name or (lambda name: name)
        self._encode_path = encode_path

    def listing(self) -> DataFrame:
        """Recursively list the `bucket`, `object_name`, `updated_at` and `path` of every file."""
        directories = create_local_df(self.spark, [(self._base,)], "path string")
        directory_count = 1
        levels = []
        while directory_count:
            levels.append(
                materialize(
                    self._entries(_repartition_by_path(directories, directory_count))
                )
            )
            directories = levels[-1].where("is_folder")
            directory_count = directories.count()
        files = union_all(levels).where(~col("is_folder"))
        return files.select(*self._names(self._prefix), "updated_at", "path")

    def arrivals(self, reader: DataStreamReader | None = None) -> DataFrame:
        """Stream the `bucket` and `object_name` of new files, using the options set on `reader`.

        Spark does not report empty files, hidden files or re-uploads under the same name; `listing` finds those.
        """
        root = Folder(self.spark, self._root).path
        files = (reader or self.spark.readStream).load(
            root, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
        return files.select(*self._names(f"{root}/"))

    def locate(self, object_keys: DataFrame) -> DataFrame:
        """Add the `path` and `updated_at` of the given objects without listing any directory.

        `updated_at` is NULL if the file does not exist. Paths that escape the root are treated as missing.
        """
        filesystem = self._filesystem
        base_path = self._base

        def add_modification_times(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                mtimes = [
                    path and _get_modification_time(filesystem, base_path, path)
                    for path in batch["path"].to_pylist()
                ]
                yield batch.append_column("updated_at", pa.array(mtimes, _TIMESTAMP))

        relative_path = self._encode_path(col("bucket"), col("object_name"))
        path = when(
            ~relative_path.rlike(_UNSAFE_PATH_PATTERN),
            concat(lit(self._prefix), relative_path),
        )
        files = _repartition_by_path(
            object_keys.withColumn("path", path), object_keys.count()
        )
        return materialize(
            files.mapInArrow(
                add_modification_times,
                StructType([*files.schema]).add("updated_at", "timestamp"),
            )
        )

    def read(self, object_metadata: DataFrame) -> DataFrame:
        """Replace each file's `path` with its `content`, which is NULL if it was deleted after the listing or lookup.

        Files are distributed evenly across tasks, so large directories do not cause skew.
        """
        filesystem = self._filesystem

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                contents, buffered_bytes = [], 0
                for files_read, path in enumerate(batch["path"].to_pylist(), start=1):
                    contents.append(_read_content(filesystem, path))
                    buffered_bytes += len(contents[-1] or b"")
                    if buffered_bytes >= _BYTES_PER_BATCH or files_read == len(batch):
                        metadata_batch = batch[
                            files_read - len(contents) : files_read
                        ].drop_columns(["path"])
                        yield metadata_batch.append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        contents, buffered_bytes = [], 0

        schema = StructType([*object_metadata.drop("path").schema]).add(
            "content", "binary"
        )
        return _repartition_by_path(
            object_metadata, object_metadata.count()
        ).mapInArrow(read_files, schema)

    def _names(self, prefix: str) -> list[Column]:
        relative_path = substr("path", lit(len(prefix) + 1))
        bucket, name = (
            self._decode_name(
                regexp_extract(relative_path, _BUCKET_AND_NAME_PATTERN, n)
            )
            for n in (1, 2)
        )
        return [bucket.alias("bucket"), name.alias("object_name")]

    def _entries(self, directories: DataFrame) -> DataFrame:
        filesystem = self._filesystem
        schema = pa.schema(
            {"path": pa.string(), "is_folder": pa.bool_(), "updated_at": _TIMESTAMP}
        )

        def list_directories(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for directory in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                for page in batched(
                    _list_entries(filesystem, directory), _ENTRIES_PER_TASK
                ):
                    yield pa.record_batch(list(zip(*page)), schema=schema)

        return directories.mapInArrow(list_directories, _LISTING_SCHEMA)


def _list_entries(filesystem: fs.FileSystem, directory: str) -> Iterator[tuple]:
    """List a directory. Local and mounted directories are streamed; for other stores Arrow loads the full listing."""
    if isinstance(filesystem, fs.LocalFileSystem):
        entries = (
            filesystem.get_file_info(entry.path) for entry in os.scandir(directory)
        )
    else:
        entries = filesystem.get_file_info(fs.FileSelector(directory))
    existing_entries = (
        entry for entry in entries if entry.type != fs.FileType.NotFound
    )
    return (
        (entry.path, entry.type == fs.FileType.Directory, entry.mtime)
        for entry in existing_entries
    )


def _get_modification_time(
    filesystem: fs.FileSystem, base_path: str, path: str
) -> object:
    try:
        file_info = filesystem.get_file_info(path)
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return None
    may_be_symlink = file_info.is_file and isinstance(filesystem, fs.LocalFileSystem)
    is_outside_root = may_be_symlink and not Path(path).resolve().is_relative_to(
        Path(base_path).resolve()
    )
    return file_info.mtime if file_info.is_file and not is_outside_root else None


def _read_content(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def _repartition_by_path(entries: DataFrame, entry_count: int) -> DataFrame:
    num_partitions = max(
        entries.sparkSession.sparkContext.defaultParallelism,
        entry_count // _ENTRIES_PER_TASK,
    )
    return entries.repartition(max(1, min(num_partitions, entry_count)), "path")
