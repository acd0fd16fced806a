"""Tests for tokenization and for reading and writing token sequences as Arrow files."""

import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tablewright.llm.encoding import Encoder, get_tokenizer_path
from tablewright.llm.queries import arrow_token_files, read_table
from tablewright.llm.token_files import (
    TokenDataset,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import frame, make_edge_case_rows, prose

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *"ast Zé中\n\r\t.,'!|<>1\x85\xa0 ́Σ\x1c",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def local_encoder(name):
    return Encoder(get_tokenizer_path(name), 2)


def reference_token_ids(text, name=WORD_BPE):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_text_splitting_preserves_token_ids(name, texts):
    assert encode_texts(local_encoder(name), texts) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr("tablewright.llm.encoding._MAX_KNOWN_BYTES", 1000)
    encoder = Encoder(get_tokenizer_path(BYTE_BPE), 2)
    assert all(
        encode_texts(encoder, [prose(n)]) == [reference_token_ids(prose(n), BYTE_BPE)]
        for n in range(5)
    )


def test_skips_splitting_when_tokenizer_merges_across_words(tmp_path):
    Tokenizer(models.WordLevel({"?": 0, "a b": 70_000}, "?")).save(
        str(tmp_path / "phrases.json")
    )
    encoder = Encoder(str(tmp_path / "phrases.json"), 2)
    assert encode_texts(encoder, ["a b", "a"]) == [[70_000, 2], [0, 2]]
    assert encoder.id_type() == pa.uint32()


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [*make_edge_case_rows(), *((n, prose(n, n), None) for n in range(40))]
    output_dir = str(tmp_path / "tokens")
    encoder = Encoder(get_tokenizer_path(WORD_BPE), 2)
    manifest = write_token_files(
        frame(spark, rows),
        output_dir,
        encoder,
        sequence_length=16,
        rows_per_batch=4,
        files=5,
    )
    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]

    assert [row.doc_id for row in stored_rows] == [None] * 3 + sorted(
        row[0] for row in rows if row[0] is not None
    )
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )
    assert Counter((row.doc_id, *i) for row, i in zip(stored_rows, ids)) == Counter(
        (r[0], *reference_token_ids(r[1])) for r in rows
    )

    sequences = list(TokenDataset(output_dir))
    assert len(sequences) == sum(row.n_sequences for row in manifest.collect())
    assert {
        (len(sequence.input_ids), len(sequence.attention_mask))
        for sequence in sequences
    } == {(16, 16)}
    unpadded_ids = [
        sequence.input_ids[sequence.attention_mask.to_pylist()]
        for sequence in sequences
    ]
    assert np.concatenate(unpadded_ids).tolist() == [
        token for document in ids for token in document
    ]
    with pytest.raises(FileExistsError):
        write_token_files(frame(spark, rows), output_dir, encoder)


def test_random_access_is_zero_copy_and_ignores_orphaned_files(spark, tmp_path):
    documents = frame(spark, [(n, prose(n, 3000), None) for n in range(4)])
    write_token_files(
        documents,
        str(tmp_path),
        Encoder(get_tokenizer_path(WORD_BPE), 2),
        rows_per_batch=2,
        files=1,
    )
    (tmp_path / "tokens-00000000-lost.arrow").write_bytes(b"cut short")
    dataset = TokenDataset(str(tmp_path))
    first_ids = dataset[0].input_ids
    assert not first_ids.flags.owndata and np.shares_memory(
        first_ids, dataset[0].input_ids
    )
    assert first_ids.tolist() == reference_token_ids(prose(0, 3000))[:2048]
    assert dataset[-1].attention_mask.false_count > 0
    assert read_token_files(spark, str(tmp_path)).count() == 4


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(
        frame(spark, []), str(tmp_path), Encoder(get_tokenizer_path(WORD_BPE), 2)
    )
    assert (
        read_token_files(spark, str(tmp_path)).collect() == []
        and len(TokenDataset(str(tmp_path))) == 0
    )


def test_sample_documents_round_trip_with_matching_checksums(spark, sample_root):
    sf_dir = str(sample_root / "sf0.001")
    ids = {
        row.doc_id: reference_token_ids(row.text)
        for row in read_table(spark, sf_dir, "documents").sort("doc_id").collect()
    }
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, start, len(ids[doc_id]), zlib.crc32(np.array(ids[doc_id], "<u4")))
        for doc_id, start in zip(ids, starts)
    ]
    assert sorted(map(tuple, arrow_token_files(spark, sf_dir).collect())) == expected
