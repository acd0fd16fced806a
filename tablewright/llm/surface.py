"""Model-free text quality heuristics based on word, symbol and repetition counts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import (
    get_string_buffers,
    combine_hashes,
    lengths_to_segment_ids,
    mark_run_starts,
    segment_sums,
    hash_windows,
)
from tablewright.llm.batches import TextMetrics
from tablewright.llm.words import Words, split_words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


class SurfaceStats(NamedTuple):
    """Per-text statistics. Words are split on ASCII whitespace and lines on line feeds.

    Attributes:
        word_chars: Total number of code points in words.
        n_symbols: Number of characters from the set `#*$%&|<>`.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words covered by a repeated 5-gram, including its first occurrence.
        base_failed: Whether the text has fewer than 10 words or more than 20% repeated words.
    """

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    base_failed: np.ndarray


def compute_surface_stats(texts: pa.Array, words: Words | None = None) -> SurfaceStats:
    """Compute surface statistics for a batch of texts, reusing pre-split `words` if provided."""
    words = words or split_words(texts)
    vocab_bytes, offsets = get_string_buffers(words.vocabulary)
    n_repeat_words = _count_repeated_words(words)
    return SurfaceStats(
        n_words=words.counts,
        word_chars=words.sum_per_text(pc.utf8_length(words.vocabulary).to_numpy()),
        n_symbols=words.sum_per_text(segment_sums(_IS_SYMBOL[vocab_bytes], offsets)),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=n_repeat_words,
        base_failed=(words.counts < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEATED_PERCENT * words.counts),
    )


SURFACE_METRICS = TextMetrics(
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean",
    lambda batch: compute_surface_stats(batch["text"]),
)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    line_ids = encoded.indices.to_numpy().astype(np.int64)
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    keys = np.sort(
        (line_ids * len(texts) + lines.value_parent_indices().to_numpy())[
            is_nonblank[line_ids]
        ]
    )
    return np.bincount(keys[~mark_run_starts(keys)] % len(texts), minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    text_ids = lengths_to_segment_ids(words.counts)
    # Salt each word hash with its text ID so n-grams never match those in another text or spanning a text boundary.
    ngram_hashes = hash_windows(
        combine_hashes(words.ids.astype(np.uint64), text_ids), REPEAT_WINDOW
    )
    sorted_hashes = np.sort(ngram_hashes)
    is_repeated = pc.is_in(
        pa.array(ngram_hashes), pa.array(sorted_hashes[~mark_run_starts(sorted_hashes)])
    )
    starts = np.flatnonzero(is_repeated.to_numpy(zero_copy_only=False))
    is_covered = np.zeros(len(text_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return segment_sums(is_covered, words.offsets)
