"""Count greedy longest-match word pieces in linear time (Song et al., "Fast WordPiece Tokenization", 2021)."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tablewright.llm.batches import MEGABYTE, TextMetrics, compute_text_metrics
from tablewright.llm.documents import prepare_documents
from tablewright.llm.words import split_words

_WORD_START, _CONTINUATION = 0, 1
_NO_LINK = -1


class WordPieceAutomaton:
    """A vocabulary trie with separate roots for word-initial and continuation pieces.

    When a node has no edge for the next character, greedy matching emits pieces from the start of the
    node's string and continues with the remaining suffix. Each node stores a failure link to that suffix
    and the number of pieces emitted (its failure pops), so counting never backtracks or builds the pieces.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_CONTINUATION, piece) for piece in continuation_pieces
        }
        self._links, self._pops = [_NO_LINK] * len(self._edges), [0] * len(self._edges)

        queue = deque([_WORD_START, _CONTINUATION])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                fallback = (
                    (_CONTINUATION, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, character)
                )
                self._links[node], self._pops[node] = fallback

    @classmethod
    def from_file(cls, path: str) -> WordPieceAutomaton:
        """Load a SentencePiece `.model`, a `tokenizers` WordPiece `.json`, or a text vocabulary with '##' prefixes."""
        if path.endswith(".model"):
            model = SentencePieceProcessor(model_file=path)
            special_checks = (model.is_control, model.is_unknown, model.is_byte)
            pieces = [
                model.id_to_piece(i)
                for i in range(len(model))
                if not any(check(i) for check in special_checks)
            ]
            suffixes = [piece for piece in pieces if "▁" not in piece]
            # As in every WordPiece vocabulary, any known character may begin a word.
            return cls(
                [p[1:] for p in pieces if p.startswith("▁")]
                + [p for p in suffixes if len(p) == 1],
                suffixes,
            )
        content = Path(path).read_text(encoding="utf-8")
        if not path.endswith(".json"):
            return cls.from_pieces(content.split("\n"))
        model = json.loads(content)["model"]
        if not model.get("continuing_subword_prefix"):
            raise ValueError(f"{path} does not mark the pieces that continue a word")
        return cls.from_pieces(list(model["vocab"]), model["continuing_subword_prefix"])

    @classmethod
    def from_pieces(
        cls, pieces: Sequence[str], prefix: str = "##"
    ) -> WordPieceAutomaton:
        """Build an automaton from a vocabulary whose continuation pieces start with `prefix`."""
        continuation_pieces = (
            piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
        )
        return cls(
            (piece for piece in pieces if not piece.startswith(prefix)),
            continuation_pieces,
        )

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        node = _WORD_START
        piece_count = 0
        for character in word:
            next_node = edges[node].get(character)
            if next_node is None:
                next_node, pop_count = self._fall_back(node, character)
                if next_node == _NO_LINK:
                    return 0
                piece_count += pop_count
            node = next_node
        while node not in (_CONTINUATION, _NO_LINK):
            node, piece_count = self._links[node], piece_count + self._pops[node]
        return piece_count if node == _CONTINUATION else 0

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fall_back(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until `character` matches. Return the next node and the number of pieces popped."""
        pop_count = 0
        while self._links[node] != _NO_LINK:
            node, pop_count = self._links[node], pop_count + self._pops[node]
            if character in self._edges[node]:
                return self._edges[node][character], pop_count
        return _NO_LINK, 0


def count_word_pieces(documents: DataFrame, automaton: WordPieceAutomaton) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_words`, `n_tokens` and `n_unknown` for each (`doc_id`, `text`) row.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized counts
    as one unknown token. All three counts are zero for null or empty text. Rows with null or duplicate
    IDs are counted normally, other columns are ignored, and empty input produces no rows.
    """
    broadcast_automaton = documents.sparkSession.sparkContext.broadcast(automaton)

    def count_batch(batch: pa.RecordBatch) -> Sequence:
        words = split_words(batch["text"])
        piece_counts = np.fromiter(
            map(
                broadcast_automaton.value.count,
                words.vocabulary.to_numpy(zero_copy_only=False),
            ),
            np.int64,
        )
        return (
            words.counts,
            words.sum_per_text(np.maximum(piece_counts, 1)),
            words.sum_per_text(piece_counts == 0),
        )

    metrics = TextMetrics(
        "n_words bigint, n_tokens bigint, n_unknown bigint", count_batch
    )
    return compute_text_metrics(
        prepare_documents(documents), "text", metrics, block_bytes=16 * MEGABYTE
    )
