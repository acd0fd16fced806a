"""Tests for the longest-match WordPiece automaton, using greedy matching and the `tokenizers` library as references."""

import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tablewright.llm.encoding import get_tokenizer_path
from tablewright.llm.queries import read_table, word_piece_counts
from tablewright.llm.word_pieces import WordPieceAutomaton, count_word_pieces
from tests.llm.corpus import SYLLABLES, collect_multiset, frame, make_edge_case_rows

PIECES = [
    "[UNK]",
    "k",
    "##k",
    "kaki",
    "##tati",
    *SYLLABLES["north"],
    *(f"##{s}" for s in SYLLABLES["north"][1:]),
]


def count_pieces_greedily(word, initial_pieces, continuation_pieces):
    count = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if count else initial_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return 0
        word, count = word[max(map(len, matches)) :], count + 1
    return count


def build_reference_tokenizer(pieces):
    vocabulary = {
        piece: token_id for token_id, piece in enumerate(dict.fromkeys(pieces))
    }
    return Tokenizer(
        models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )


def reference_token_counts(tokenizer, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ids = tokenizer.encode(words, is_pretokenized=True).ids
    return len(words), len(ids), ids.count(0)


vocabularies = st.sets(st.text("abé", min_size=1, max_size=5), max_size=25)


@given(vocabularies, vocabularies, st.lists(st.text("abé", max_size=14), max_size=30))
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, words
):
    automaton = WordPieceAutomaton(initial_pieces, continuation_pieces)
    assert [automaton.count(word) for word in words] == [
        count_pieces_greedily(word, initial_pieces, continuation_pieces)
        for word in words
    ]


def test_counts_long_word_in_linear_time_with_long_vocabulary_piece():
    assert (
        WordPieceAutomaton(["a"], ["a", "a" * 5000 + "b"]).count("a" * 500_000)
        == 500_000
    )


def test_edge_case_counts_match_reference_tokenizer(spark, tmp_path):
    tokenizer = build_reference_tokenizer(PIECES)
    tokenizer.save(str(tmp_path / "pieces.json"))
    result = count_word_pieces(
        frame(spark, make_edge_case_rows()),
        WordPieceAutomaton.from_file(str(tmp_path / "pieces.json")),
    )
    # Hardcode the counts for document 905: `tokenizers` takes cubic time on a single very long word.
    expected = [
        (
            (doc_id, 1, 30_000, 0)
            if doc_id == 905
            else (doc_id, *reference_token_counts(tokenizer, text))
        )
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert collect_multiset(
        result, "doc_id", "n_words", "n_tokens", "n_unknown"
    ) == Counter(expected)


def test_loads_vocab_txt_and_rejects_vocabulary_without_subword_markers(tmp_path):
    (tmp_path / "vocab.txt").write_text("\n".join(PIECES) + "\n")
    assert (
        WordPieceAutomaton.from_file(str(tmp_path / "vocab.txt")).count("kakitatiku")
        == 3
    )
    with pytest.raises(ValueError):
        WordPieceAutomaton.from_file(get_tokenizer_path("byte_bpe_50k.json"))


def test_empty_input_returns_no_counts(spark):
    assert (
        count_word_pieces(
            frame(spark, []), WordPieceAutomaton.from_pieces(PIECES)
        ).collect()
        == []
    )


def test_sample_counts_match_reference_tokenizer(spark, sample_root):
    model = SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))
    pieces = [
        model.id_to_piece(n) for n in range(3, len(model)) if not model.is_byte(n)
    ]
    initial_pieces = [
        piece.removeprefix("▁")
        for piece in pieces
        if piece.startswith("▁") or len(piece) == 1
    ]
    vocabulary = [
        "[UNK]",
        *initial_pieces,
        *(f"▁{piece}" for piece in pieces if "▁" not in piece),
    ]
    tokenizer = build_reference_tokenizer(vocabulary)
    tokenizer.model.continuing_subword_prefix = "▁"
    sf_dir = str(sample_root / "sf0.001")
    documents = read_table(spark, sf_dir, "documents").collect()
    expected = [
        (row.doc_id, *reference_token_counts(tokenizer, row.text)) for row in documents
    ]
    assert sorted(map(tuple, word_piece_counts(spark, sf_dir).collect())) == sorted(
        expected
    )
