"""Token ids against the libraries whose vocabularies are used."""

from __future__ import annotations

import os
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeaudit.llm import sentence_pieces, token_files
from lakeaudit.llm.common import read_table
from lakeaudit.session import new_work_dir

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = st.lists(
    st.sampled_from([" ", "  ", "\n", "\t", "the", "The", "don't", "'s", "12", "3.5", ",", ".", "é", "漢字", "🙂", " ", " ", "<|endoftext|>", "_"]),
    max_size=12,
).map("".join)


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=sentence_pieces.model_path())


def test_piece_ids_equal_those_of_the_library(spark, sf0001, pieces):
    docs = read_table(spark, sf0001, "documents")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = sentence_pieces.encode_and_decode(docs, sentence_pieces.model_path()).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["ids"] == pieces.encode(texts[r["doc_id"]] or "")
        assert r["restored"] and r["n_tokens"] == len(r["ids"])


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_piece_ids_of_odd_texts(text):
    library = SentencePieceProcessor(model_file=sentence_pieces.model_path())
    vocabulary, cache = sentence_pieces.piece_encoder(sentence_pieces.model_path())
    ids, counts = cache.tokens(cache.numbers([sentence_pieces.words_of(text)]))
    assert ids.tolist() == library.encode(text)
    assert vocabulary.decode(ids, counts) == [text.encode()]


@pytest.mark.parametrize(
    "unit", ["a", "ab", "word", "Donaudampfschifffahrt", "漢字仮名交じり文", "0123456789", "é🙂", "=", "QmFzZTY0IGlzIG5vdCBhIHdvcmQ"]
)
def test_piece_ids_of_long_unbroken_texts(unit, pieces):
    vocabulary, _ = sentence_pieces.piece_encoder(sentence_pieces.model_path())
    rng = np.random.default_rng(len(unit))
    shuffled = "".join(rng.choice([*unit, *"aeinrst"], 5_000))
    for text in (unit * (5_000 // len(unit)), shuffled):
        ids, counts = vocabulary.encode([text, "and", text[:600]])
        expected = [pieces.encode(t) for t in (text, "and", text[:600])]
        assert ids.tolist() == [i for x in expected for i in x] and counts.tolist() == [*map(len, expected)]


def test_time_grows_with_the_length_of_a_word(pieces):
    vocabulary, _ = sentence_pieces.piece_encoder(sentence_pieces.model_path())
    text = "".join(np.random.default_rng(7).choice([*"abcdefghijklmnopqrstuvwxyz"], 1_000_000))
    began = time.process_time()
    ids, _ = vocabulary.encode([text])
    assert time.process_time() - began < 60  # merging one pair at a time over the whole word takes hours
    assert ids.tolist() == pieces.encode(text)


def test_pieces_of_odd_rows(odd_docs, clashing_docs, no_docs):
    path = sentence_pieces.model_path()
    rows = sentence_pieces.encode_and_decode(odd_docs, path).collect()
    assert [r["doc_id"] for r in rows if not r["restored"]] == [6]  # it holds the model's own blank
    assert all(r["ids"] == [] for r in rows if r["doc_id"] in (1, 2))
    assert sorted(map(repr, sentence_pieces.encode_and_decode(clashing_docs, path).collect())) == sorted(map(repr, rows))
    assert sentence_pieces.encode_and_decode(no_docs, path).isEmpty()


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_byte_level_ids_equal_those_of_the_library(text):
    encoder = token_files.text_encoder(BYTE_LEVEL)
    ids = np.frombuffer(encoder(text), encoder.kind)
    assert ids.tolist() == Tokenizer.from_file(BYTE_LEVEL).encode(text, add_special_tokens=False).ids if text else not len(ids)


def test_texts_encoded_together_look_up_each_piece_once():
    class Counting(token_files.TextEncoder):
        asked = Counter()

        def __getitem__(self, piece):
            self.asked[piece] += 1
            return super().__getitem__(piece)

    texts = ["one sea, one land", None, "", "two  blanks", "the sea and\nthe land", " sea", "land ", "one land"] * 20
    encoder = Counting(BYTE_LEVEL)
    library = Tokenizer.from_file(BYTE_LEVEL)
    found = [np.frombuffer(ids, encoder.kind).tolist() for ids in encoder.encode(pa.array(texts)).to_pylist()]
    assert found == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert encoder.asked["land"] == 1


@given(st.lists(st.integers(0, (1 << 32) - 1)))
def test_packed_ranks_come_back(ranks):
    values = np.array(ranks, np.uint32)
    assert token_files.unpack(*token_files.pack(values), len(values)).tolist() == ranks


def expected_files(rows: list[tuple]) -> list[tuple]:
    """Start, length and checksum of each document, worked out one after the other."""
    library, start, out = Tokenizer.from_file(BYTE_LEVEL), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    return out


def written(docs) -> str:
    folder = new_work_dir(docs.sparkSession, "token-files")
    token_files.write_documents(docs, BYTE_LEVEL, folder)
    return folder


def test_token_files_hold_all_documents_in_order(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").repartition(5)
    folder = written(docs)
    found = token_files.token_checksums(spark, folder).orderBy("start").collect()
    assert [tuple(r) for r in found] == expected_files([(r["doc_id"], r["text"]) for r in docs.collect()])
    other = spark.newSession()  # it has nothing but the folder
    rows = token_files.read_token_files(other, folder).orderBy("start").collect()
    assert [(*r[:3], zlib.crc32(np.array(r["ids"], "<u4"))) for r in rows] == [tuple(r) for r in found]


def test_token_files_of_odd_rows(spark, odd_docs, clashing_docs, no_docs):
    found = token_files.token_checksums(spark, written(clashing_docs)).collect()
    expected = expected_files([(r["doc_id"], r["text"]) for r in odd_docs.collect()])
    # Rows that share an id may stand in either order; what they hold is the same.
    assert sorted((str(r[0]), r[2], r[3]) for r in found) == sorted((str(r[0]), r[2], r[3]) for r in expected)
    places = sorted((r["start"], r["n_tokens"]) for r in found)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert token_files.read_token_files(spark, written(no_docs)).isEmpty()
