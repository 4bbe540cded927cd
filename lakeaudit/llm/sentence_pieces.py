"""SentencePiece encoding and decoding of whole corpora with a published BPE model.

The distinct words of a batch are put in a row and indexed by a suffix array. A binary search finds
the range of suffixes that start with each piece of the vocabulary; every hit is an edge from one
position to another. The edges are laid out by position and relaxed: each word starts as single
characters, and as long as an edge spans two neighbouring tokens of it, the best-scored such edge,
the leftmost among equals, joins them. That is the order in which the model's merges apply, so the
ids equal those of the ``sentencepiece`` library. Characters without a piece become byte tokens.

Words are relaxed together, one edge of each in a turn. Long ones, such as encoded data or text without
blanks, take their edges from a heap instead, so the time grows with their length and not with its square.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakeaudit.llm.common import read_table, slices
from lakeaudit.llm.piece_cache import Encoded, PieceCache, ragged

#: The character that stands for a blank in pieces.
BLANK = "▁"
_RUNS = re.compile(f"{BLANK}+[^{BLANK}]*")
_NONE = np.int64(1) << 62
#: Characters from which a word is relaxed by itself.
LONG = 100


class Vocabulary:
    """Pieces of a SentencePiece BPE model, for search and for decoding."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = [
            i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
        ]
        texts = [model.id_to_piece(i) for i in range(size)]
        self.first_byte = model.piece_to_id("<0x00>")
        self.pieces = np.setdiff1d(np.arange(size), special)
        spelled = [texts[i].encode() for i in self.pieces]
        self.lengths = np.array([len(p) for p in spelled])
        self.words = -(-self.lengths.max() // 8)
        padded = np.frombuffer(b"".join(p.ljust(8 * self.words, b"\0") for p in spelled), ">u8")
        self.heads = padded.reshape(-1, self.words).astype(np.uint64)
        scores = np.array([model.get_score(int(i)) for i in range(size)])
        self.order = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        plain = [b"" if model.is_control(i) or model.is_unknown(i) else texts[i].replace(BLANK, " ").encode() for i in range(size)]
        for b in range(256):
            plain[self.first_byte + b] = bytes([b])
        self.plain = np.frombuffer(b"".join(plain), np.uint8)
        self.plain_lengths = np.array([len(p) for p in plain])
        self.plain_starts = np.cumsum(self.plain_lengths) - self.plain_lengths

    def edges(self, text: np.ndarray) -> np.ndarray:
        """Piece id by start position and length in ``text``; 0 where no piece lies."""
        n = len(text)
        room = np.concatenate([text, np.zeros(8 * self.words + 8, np.uint8)]).astype(np.uint64)
        heads = np.zeros(n + 8 * self.words, np.uint64)
        for k in range(8):
            heads = (heads << np.uint64(8)) | room[k : k + len(heads)]
        suffixes = np.argsort(heads[:n])
        ranked = heads[:n][suffixes]
        rest = np.uint64(8) * (8 - np.minimum(self.lengths, 8)).astype(np.uint64)
        first = np.searchsorted(ranked, self.heads[:, 0])
        last = np.searchsorted(ranked, self.heads[:, 0] | ((np.uint64(1) << rest) - np.uint64(1)), "right")
        hits = last - first
        starts, which = suffixes[ragged(first, hits)], np.repeat(np.arange(len(hits)), hits)
        for k in range(1, self.words):  # the search saw eight bytes; compare what longer pieces have besides
            long = np.flatnonzero(self.lengths[which] > 8 * k)
            over = np.uint64(8) * (8 - np.clip(self.lengths[which[long]] - 8 * k, 0, 8)).astype(np.uint64)
            same = (heads[starts[long] + 8 * k] ^ self.heads[which[long], k]) >> over == 0
            if not same.all():
                kept = np.ones(len(which), bool)
                kept[long[~same]] = False
                starts, which = starts[kept], which[kept]
        table = np.zeros((n, self.lengths.max() + 1), np.int16 if len(self.order) < 1 << 15 else np.int32)
        table[starts, self.lengths[which]] = self.pieces[which]
        return table

    def join_long(self, table: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the tokens of one word, whose characters are given, by a heap of edges."""
        n, widest, none = len(start), table.shape[1] - 1, int(_NONE)
        at = [*start.tolist(), int(end[-1])]
        before, after = list(range(-1, n)), list(range(1, n + 2))
        span = end[1:] - start[:-1]
        edge = np.where(span <= widest, table[start[:-1], np.minimum(span, widest)], 0)
        cost = [*np.where(edge > 0, (self.order[edge] << 32) | np.arange(n - 1), _NONE).tolist(), none]
        heap = [c for c in cost if c < none]
        heapify(heap)
        while heap:
            best = heappop(heap)
            left = best & 0xFFFFFFFF
            if cost[left] != best:  # one of its tokens has been joined with another
                continue
            right = after[left]
            cost[right] = none
            after[left] = after[right]
            before[after[left]] = left
            for token in (before[left], left):
                if token < 0:
                    continue
                cost[token] = none
                following = after[token]
                if following < n and (span := at[after[following]] - at[token]) <= widest:
                    if edge := table.item(at[token], span):
                        cost[token] = (self.order.item(edge) << 32) | token
                        heappush(heap, cost[token])
        tokens, token = [], 0
        while token < n:
            tokens.append(token)
            token = after[token]
        starts = start[tokens]
        return starts, np.append(starts[1:], end[-1])

    def encode(self, words: list[str]) -> Encoded:
        """Ids of each word, a blank before it."""
        text = np.frombuffer("".join(f"{BLANK}{w}\0" for w in words).encode(), np.uint8)
        lengths = np.array([len(w.encode()) + 4 for w in words], np.int64)
        cuts = np.cumsum(lengths)
        table = self.edges(text)
        widest = table.shape[1] - 1
        start = np.flatnonzero((text & 0xC0) != 0x80)
        word = np.searchsorted(cuts, start, "right")
        inside = start < cuts[word] - 1
        end = np.append(start[1:], len(text))[inside]
        start, word = start[inside], word[inside]
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        sizes = np.bincount(word, minlength=len(words))
        for w in np.flatnonzero(sizes >= LONG):
            own = slice(*np.searchsorted(word, [w, w + 1]))
            starts, ends = self.join_long(table, start[own], end[own])
            done.append((starts, ends, np.full(len(starts), w)))
        if done:
            short = sizes[word] < LONG
            start, end, word = start[short], end[short], word[short]
        while len(start):
            span = np.append(end[1:], 0) - start
            joins = np.append(word[1:] == word[:-1], False) & (span <= widest)
            edge = np.where(joins, table[start, np.where(joins, span, 0)], 0)
            cost = np.where(edge > 0, (self.order[edge] << 32) | np.arange(len(start)), _NONE)
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(cost, heads)
            sizes = np.diff(np.append(heads, len(start)))
            going = np.repeat(best < _NONE, sizes)
            done.append((start[~going], end[~going], word[~going]))
            left = best[best < _NONE] & 0xFFFFFFFF
            end[left] = end[left + 1]
            going[left + 1] = False
            start, end, word = start[going], end[going], word[going]
        start, end, word = (np.concatenate(x) for x in zip(*done, strict=True))
        by_place = np.argsort(start)
        start, end, word = start[by_place], end[by_place], word[by_place]
        ids = table[start, np.minimum(end - start, widest)].astype(np.int32)
        size = np.where(ids > 0, 1, end - start)
        spelled = np.repeat(ids == 0, size)
        ids = np.repeat(ids, size)
        ids[spelled] = self.first_byte + text[ragged(start, size)[spelled]]
        return ids, np.bincount(np.repeat(word, size), minlength=len(words))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Text of each run of ``counts`` ids, in UTF-8, without the blank put before it."""
        lengths = self.plain_lengths[ids]
        text = self.plain[ragged(self.plain_starts[ids], lengths)].tobytes()
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
        return [text[a + 1 : b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def words_of(text: str) -> list[str]:
    """Parts of ``text`` that no piece reaches across, each without the blank before it."""
    text = text.replace(" ", BLANK)
    if text[:1] == BLANK or BLANK * 2 in text:
        return [w[1:] for w in _RUNS.findall(BLANK + text)]
    return text.split(BLANK) if text else []


@cache
def piece_encoder(model: str) -> tuple[Vocabulary, PieceCache]:
    """One vocabulary and one cache of words for all tasks of a worker process."""
    vocabulary = Vocabulary(model)
    return vocabulary, PieceCache(vocabulary.encode)


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_tokens, ids, restored`` for every row of ``docs``.

    ``restored`` tells that decoding the ids gives the text back; only texts with the blank
    character of the model (U+2581) itself lose it to a plain blank. NULL and empty texts have no
    ids. Repeated rows and NULL ids are rows like others; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, pieces = piece_encoder(model)
        for batch in slices(batches, 64):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids, counts = pieces.tokens(pieces.numbers([words_of(t) for t in texts]))
            back = vocabulary.decode(ids, counts)
            cuts = np.append(0, np.cumsum(counts)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids)),
                    pa.array([a == b.encode() for a, b in zip(back, texts, strict=True)]),
                ],
                ["doc_id", "n_tokens", "ids", "restored"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids array<int>, restored boolean"
    )


def model_path() -> str:
    """The piece model in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def corpus_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents."""
    return encode_and_decode(read_table(spark, folder, "documents"), model_path())
