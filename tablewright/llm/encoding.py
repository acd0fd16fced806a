"""Encode text with the `tokenizers` library, caching token ids so each distinct word is tokenized once."""

from __future__ import annotations

import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablewright.llm.arrays import to_binary_array, get_string_buffers

_MAX_KNOWN_BYTES = 48 * 2**20
_TEXTS_PER_CALL = 4096
_ID_LISTS = pa.large_list(pa.uint32())
# UTF-8 lead bytes that never start a whitespace character.
_NON_WHITESPACE_LEAD_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# Covers every kind of split boundary, next to characters that could affect tokenization there.
_PROBE_TEXT = "It's  a test, isn't it?! We'll see...\n\nÉté 12,345.67 x=(y)\t 'quoted'\r\n é 中文 a-b\n c_d   end  "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Caching encoder that returns the ids of `Tokenizer.encode(text, add_special_tokens=False)`, then `end_id`.

    Most tokenizers never merge across word boundaries, so texts are split into segments at those boundaries
    and each segment's ids are stored in a size-limited cache. If splitting changes the encoding of a probe
    text, the encoder falls back to tokenizing whole texts. Broadcast the encoder so that each Python worker
    reuses its cache across tasks.
    """

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self.end_id = end_id
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], _ID_LISTS)

    def id_type(self) -> pa.DataType:
        """Return the narrowest unsigned type that holds every token id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )
        return pa.uint16() if max_id < 2**16 else pa.uint32()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat uint32 array, and each text's offset into it."""
        segments, segment_offsets = (
            self._cut(texts) if self._may_cut else (texts, np.arange(len(texts) + 1))
        )
        id_lists = self._recall(segments) if self._may_cut else self._tokenize(segments)
        offsets = id_lists.offsets.to_numpy()[segment_offsets]
        return np.insert(
            id_lists.values.to_numpy(), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _may_cut(self) -> bool:
        probes = pa.array(
            [
                _PROBE_TEXT,
                *(f"a{token}b {token} c\n{token}\nd" for token in self._added_tokens),
            ]
        )
        return (
            self._tokenize(self._cut(probes)[0]).flatten()
            == self._tokenize(probes).flatten()
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at word boundaries. Return the segments and the index of each text's first segment."""
        data, offsets = get_string_buffers(texts)
        raw = data.tobytes()

        def match_bytes(characters: bytes) -> np.ndarray:
            return np.frombuffer(
                raw.translate(bytes(byte in characters for byte in range(256))), bool
            )

        punctuation = "".join(set(string.punctuation).difference(*self._added_tokens))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & match_bytes(
            _NON_WHITESPACE_LEAD_BYTES
        )[1:]
        is_boundary[1:-1] |= (
            match_bytes(string.ascii_letters.encode())[:-1]
            & match_bytes(punctuation.encode())[1:]
        )
        is_boundary[1:-1] |= (
            (data[:-1] > 0x20) & (data[:-1] < 0x7F) & (data[1:] == ord("\n"))
        )
        # Ignore boundaries at a text's last byte, where the lookahead reads into the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _recall(self, segments: pa.Array) -> pa.LargeListArray:
        while self._known.nbytes + self._known_ids.nbytes > _MAX_KNOWN_BYTES:
            # Evict the newer half of the cache: the earliest segments tend to be the most frequent.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        encoded = segments.dictionary_encode()
        # Build the hash table on the batch's distinct segments, which are the smaller side.
        batch_indices = pc.index_in(self._known, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices.drop_null()] = pc.indices_nonzero(
            batch_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))

        new_segments = encoded.dictionary.take(cache_misses)
        cached_ids = pa.concat_arrays([self._known_ids, self._tokenize(new_segments)])
        self._known, self._known_ids = (
            pa.concat_arrays([self._known, new_segments]),
            cached_ids,
        )
        return cached_ids.take(cache_indices).take(encoded.indices)

    def _tokenize(self, texts: pa.Array) -> pa.LargeListArray:
        chunks = [pa.array([], _ID_LISTS)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            strings = (
                texts[start : start + _TEXTS_PER_CALL]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
            )
            encodings = self._tokenizer.encode_batch_fast(
                strings.tolist(), add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _ID_LISTS))
        return pa.concat_arrays(chunks)
