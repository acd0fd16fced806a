"""Split a batch of texts into dictionary-encoded words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    combine_hashes,
    expand_segments,
    lengths_to_offsets,
    segment_sums,
)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in their original order.

    Attributes:
        ids: Index of each word in `vocabulary`.
        offsets: Start offset of each text in `ids`, followed by the end offset of the last text.
        vocabulary: The distinct words.
    """

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def sum_per_text(self, vocabulary_values: np.ndarray) -> np.ndarray:
        """Sum values over the words of each text, given one value per vocabulary entry."""
        return segment_sums(vocabulary_values[self.ids], self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word's bytes. Unlike word IDs, hashes are stable across batches."""
        data, offsets = get_string_buffers(self.vocabulary)
        _, positions = expand_segments(np.diff(offsets))
        return segment_sums(
            combine_hashes(data.astype(np.uint64), positions), offsets, np.uint64
        )[self.ids]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and the control characters from tab to carriage return)."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
    return Words(
        ids[is_word],
        lengths_to_offsets(segment_sums(is_word, parts.offsets.to_numpy())),
        encoded.dictionary,
    )


def fold_ascii(texts: pa.Array, allowed_chars: str) -> pa.Array:
    """Lowercase A-Z, then replace every ASCII character not in `allowed_chars` with a space."""
    lowercase_bytes = bytes(range(256)).lower()
    table = bytes(
        byte if byte > 0x7F or chr(byte) in allowed_chars else ord(" ")
        for byte in lowercase_bytes
    )
    data, offsets = get_string_buffers(texts)
    return to_binary_array(
        np.frombuffer(data.tobytes().translate(table), np.uint8), offsets
    ).view(pa.large_string())
