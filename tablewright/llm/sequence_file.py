"""Read and write Arrow IPC files of fixed-length token sequences.

A file is an Arrow stream followed by a footer that indexes its record batches. Each row is one sequence:

    input_ids       fixed_size_list<uint16 or uint32>
    attention_mask  fixed_size_list<bool>   false for padding in the file's last row
    doc_ids         list<int64>             IDs of the documents that start in this row
    doc_starts      list<int32>             their start offsets within the row

Documents are concatenated without gaps and may span rows. All batches except the last have the same row count
and the data is uncompressed, so a memory-mapped file allows zero-copy access to any sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import to_list_array

PAD_ID = 0


class TokenSequence(NamedTuple):
    """One row of a sequence file, exposed as zero-copy views."""

    input_ids: np.ndarray
    attention_mask: pa.BooleanArray
    doc_ids: pa.Int64Array
    doc_starts: pa.Int32Array


class SequenceWriter:
    """Writes tokenized documents to a sink, buffering less than one batch between calls."""

    def __init__(
        self,
        sink: pa.NativeFile,
        id_type: pa.DataType,
        length: int,
        rows_per_batch: int,
    ) -> None:
        self.n_documents = self.n_tokens = self.n_sequences = 0
        self._length = length
        self._batch_tokens = length * rows_per_batch
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(id_type, length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._ids = np.zeros(0, id_type.to_pandas_dtype())
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.zeros(0, np.int64)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents. Each must contain at least one token."""
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._starts = np.concatenate([self._starts, offsets[:-1] + len(self._ids)])
        self._ids = np.concatenate([self._ids, token_ids.astype(self._ids.dtype)])
        while len(self._ids) >= self._batch_tokens:
            self._write_batch(self._batch_tokens)

    def close(self) -> None:
        """Pad and flush any buffered tokens, then write the footer."""
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._writer.close()

    def _write_batch(self, n_tokens: int) -> None:
        padding = (0, -n_tokens % self._length)
        token_ids = np.pad(self._ids[:n_tokens], padding, constant_values=PAD_ID)
        mask = np.pad(np.ones(n_tokens, bool), padding)
        row_doc_offsets = np.searchsorted(
            self._starts, np.arange(0, len(token_ids) + 1, self._length)
        )
        n_started_docs = row_doc_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(token_ids), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self._length),
            to_list_array(self._doc_ids[:n_started_docs], row_doc_offsets),
            to_list_array(
                (self._starts[:n_started_docs] % self._length).astype(np.int32),
                row_doc_offsets,
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self.n_sequences += len(token_ids) // self._length
        self._ids = self._ids[n_tokens:]
        self._doc_ids, self._starts = (
            self._doc_ids[n_started_docs:],
            self._starts[n_started_docs:] - n_tokens,
        )


class SequenceReader:
    """Provides random access to the sequences in an open file, such as `pa.memory_map(path)`."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._file = pa.ipc.open_file(source)
        self._batches = self._file.num_record_batches
        self._rows_per_batch = self._file.get_batch(0).num_rows
        self._rows = (self._batches - 1) * self._rows_per_batch + self._file.get_batch(
            self._batches - 1
        ).num_rows

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, number: int) -> TokenSequence:
        batch_index, row_index = divmod(range(self._rows)[number], self._rows_per_batch)
        token_ids, *other_fields = (
            column[row_index].values
            for column in self._file.get_batch(batch_index).columns
        )
        return TokenSequence(token_ids.to_numpy(zero_copy_only=True), *other_fields)

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield documents in `(doc_ids, token_ids, offsets)` batches, as accepted by `SequenceWriter.add`."""
        pending_doc_id = pa.array([], pa.int64())
        pending_chunks = []
        for batch_index in range(self._batches):
            batch = self._file.get_batch(batch_index)
            row_indices = batch["doc_starts"].value_parent_indices().to_numpy()
            starts = (
                batch["doc_starts"].flatten().to_numpy()
                + row_indices * batch["input_ids"].type.list_size
            )
            offsets = np.concatenate(
                [
                    np.zeros(len(pending_doc_id), np.int64),
                    starts + sum(map(len, pending_chunks)),
                ]
            )
            pending_chunks.append(
                batch["input_ids"]
                .flatten()
                .filter(batch["attention_mask"].flatten())
                .to_numpy()
            )
            if len(starts):
                doc_ids = pa.concat_arrays([pending_doc_id, batch["doc_ids"].flatten()])
                token_ids = np.concatenate(pending_chunks)
                yield doc_ids[:-1], token_ids[: offsets[-1]], offsets
                pending_doc_id = doc_ids[-1:]
                pending_chunks = [token_ids[offsets[-1] :]]
        token_ids = np.concatenate(pending_chunks)
        yield pending_doc_id, token_ids, np.array([0, len(token_ids)])
