"""Score texts with a smoothed word n-gram model, kept as a weighted backoff automaton.

Known words are states, and so are word pairs that occur ``SEEN`` times or more. From a pair's state an arc
leads to each word that was seen after it; for all others a failure arc leads to the state of the last word,
and from there to the root, from where every word can be reached. The weight of a failure arc comes
from the state's count: the more often a state was seen, the less is left to the shorter context. A text is
read once from left to right while the log probabilities of its arcs add up.

The counts grow with the corpus, so no task ever holds all of them. Texts are packed into blocks.
Each block asks for the counts of the words and pairs that it holds, then of what follows its frequent pairs.
The requests are dealt out by hash, summed over all blocks and answered; with the answers each block has its
part of the automaton and reads its texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.llm.common import read_table, slices, stored, word_hashes

#: Tokens in a block, unless a single text has more.
BLOCK_TOKENS = 750_000
#: Keys that a hash range should get from all blocks.
RANGE_KEYS = 2_000_000
#: Occurrences that a shorter context counts for at a word's and at a pair's state.
SHORTER = (100, 10)
#: How often a pair must occur to be a state.
SEEN = 2
SMOOTHING = 0.1

#: Hash of the token that ends each text.
END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
_MIX, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def tokens(text: str) -> np.ndarray:
    """Hashes of the lower-cased words of ``text``, and of its end."""
    return np.append(word_hashes(text), END)


def _planes(values: np.ndarray) -> bytes:
    """``values`` packed: all first bytes before all second ones and so on, compressed."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _values(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Blocks of texts: ids, token counts, distinct word hashes, and the tokens as indexes to them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids: list[int | None] = []
        texts: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            words, codes = np.unique(np.concatenate(texts), return_inverse=True)
            row = [number], [ids], [[len(t) for t in texts]], [_planes(words)], [_planes(codes.astype(np.uint32))]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, kinds, strict=True)], names)

        for batch in slices(batches):
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                ids.append(doc_id)
                texts.append(tokens(text or ""))
            if sum(map(len, texts)) >= BLOCK_TOKENS:
                yield block()
                ids, texts, number = [], [], number + 1
        if ids:
            yield block()

    names = ["block", "ids", "sizes", "words", "codes"]
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "block long, ids array<long>, sizes array<long>, words binary, codes binary"
    )


def held_out(doc_id: int | None) -> bool:
    """A tenth of the documents, by the checksum of their id, is kept from learning."""
    return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 10 == 0


class Asked:
    """Keys of words or n-grams in ascending order, as they are asked for and answered."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def requests(self, block: int, counts: np.ndarray, ranges: int) -> pa.Table:
        """A row for each hash range, with the block's keys in it and their ``counts`` in the block."""
        counts = counts[self.order].astype(np.uint32)
        of = (self.keys >> np.uint64(65 - ranges.bit_length())).astype(np.int64) if ranges > 1 else np.zeros(len(counts), np.int64)
        cuts = np.searchsorted(of, np.arange(ranges + 1))
        filled = np.flatnonzero(np.diff(cuts))
        own = [slice(cuts[k], cuts[k + 1]) for k in filled]
        return pa.table(
            {
                "range": pa.array(filled, pa.int32()),
                "block": pa.array([block] * len(own), pa.int64()),
                "keys": pa.array([_planes(np.diff(self.keys[s], prepend=np.uint64(0))) for s in own], pa.binary()),
                "counts": pa.array([_planes(counts[s]) for s in own], pa.binary()),
            }
        )

    def totals(self, answers: pa.Table) -> np.ndarray:
        """What was answered for each key, in the order in which the keys were given."""
        found = np.empty(len(self.keys), np.int64)
        parts = answers.sort_by("range").column("totals").to_pylist()
        found[self.order] = np.concatenate([_values(p, np.int64) for p in parts]) if parts else 0
        return found


class Block:
    """The texts of a block as indexes to its words, word pairs and triples, each of which it holds once."""

    def __init__(self, row: dict):
        self.number, self.ids, self.sizes = row["block"], row["ids"], np.array(row["sizes"])
        self.words, self.codes = _values(row["words"], np.uint64), _values(row["codes"], np.uint32).astype(np.int64)
        self.learned = np.repeat([not held_out(i) for i in self.ids], self.sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        place = np.arange(len(self.codes)) - np.repeat(self.starts, self.sizes)
        self.seconds, self.thirds = np.flatnonzero(place > 0), np.flatnonzero(place > 1)
        pairs, of = np.unique(self.codes[self.seconds - 1] * len(self.words) + self.codes[self.seconds], return_inverse=True)
        self.pair_of = np.zeros(len(self.codes), np.int64)  # the pair that ends at a token
        self.pair_of[self.seconds] = of
        self.first, self.second = np.divmod(pairs, len(self.words))
        self.pair_keys = (self.words[self.first] * _MIX ^ self.words[self.second]) * _SPREAD
        # The lowest bit keeps the keys of words and of pairs apart.
        self.asked = Asked(np.concatenate([self.words & ~np.uint64(1), self.pair_keys | np.uint64(1)]))

    def counts(self) -> np.ndarray:
        """How often each word and pair occurs in the texts to learn from."""
        words = np.bincount(self.codes[self.learned], minlength=len(self.words))
        pairs = np.bincount(self.pair_of[self.seconds][self.learned[self.seconds]], minlength=len(self.first))
        return np.concatenate([words, pairs])

    def read_totals(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Corpus-wide counts of words and pairs; finds the triples that begin with a frequent pair."""
        totals = self.asked.totals(answers)
        words, pairs = totals[: len(self.words)], totals[len(self.words) :]
        self.after_pairs = self.thirds[pairs[self.pair_of[self.thirds - 1]] >= SEEN]
        before, last = self.pair_of[self.after_pairs - 1], self.codes[self.after_pairs]
        triples, self.triple_of = np.unique(before * len(self.words) + last, return_inverse=True)
        before, last = np.divmod(triples, len(self.words))
        self.triples = Asked((self.pair_keys[before] * _MIX ^ self.words[last]) * _SPREAD)
        return words, pairs

    def triple_counts(self) -> np.ndarray:
        return np.bincount(self.triple_of[self.learned[self.after_pairs]], minlength=len(self.triples.keys))


REQUEST = "range int, block long, keys binary, counts binary"


def answer_requests(requests: DataFrame) -> DataFrame:
    """For each block and hash range the corpus-wide counts of its keys, and once for each range the number
    of different words in it."""

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_values(k, np.uint64), dtype=np.uint64) for k in table.column("keys").to_pylist()]
        counts = np.concatenate([_values(c, np.uint32) for c in table.column("counts").to_pylist()])
        known, of = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(of, counts, len(known)).astype(np.int64)
        words = int(((known & np.uint64(1) == 0) & (total > 0)).sum())
        ends = np.cumsum([len(k) for k in keys])
        return pa.table(
            {
                "block": table.column("block"),
                "range": table.column("range"),
                "totals": pa.array([_planes(total[of[end - len(k) : end]]) for k, end in zip(keys, ends, strict=True)], pa.binary()),
                "words": pa.array([words] + [0] * (len(keys) - 1), pa.int64()),
            }
        )

    return requests.groupBy("range").applyInArrow(answer, "block long, range int, totals binary, words long")


def score_texts(docs: DataFrame) -> DataFrame:
    """Token counts, the single-word base score and the model's score for every row of ``docs``.

    NULL and empty texts hold the end token alone; long texts are read whole. Rows with a NULL ``doc_id``
    are learned from or held out by the checksum of an empty id; repeated rows are rows like others and
    count as often as they occur; further columns are ignored.
    """
    blocks = stored(pack_texts(docs), "text-blocks")
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)
    all_tokens = blocks.agg(F.sum(size)).first()[0] or 0
    ranges = 1 << max(0, all_tokens // RANGE_KEYS).bit_length()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            block = Block(batch.to_pylist()[0])
            yield from block.asked.requests(block.number, block.counts(), ranges).to_batches()

    answers = stored(answer_requests(blocks.mapInArrow(ask, REQUEST)), "text-counts")
    different = answers.agg(F.sum("words")).first()[0] or 0

    def count_learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("ids").to_pylist(), batch.column("sizes").to_pylist(), strict=True)
            learned = sum(n for ids, sizes in rows for i, n in zip(ids, sizes, strict=True) if not held_out(i))
            yield pa.RecordBatch.from_arrays([pa.array([learned], pa.int64())], ["n"])

    seen = blocks.select("ids", "sizes").mapInArrow(count_learned, "n long").agg(F.sum("n")).first()[0] or 0

    def ask_further(texts: pa.Table, told: pa.Table) -> pa.Table:
        block = Block(texts.to_pylist()[0])
        block.read_totals(told)
        return block.triples.requests(block.number, block.triple_counts(), ranges)

    by_block = blocks.groupBy("block")
    further = answer_requests(by_block.cogroup(answers.groupBy("block")).applyInArrow(ask_further, REQUEST))
    told_all = answers.drop("words").withColumn("of", F.lit(2)).union(further.drop("words").withColumn("of", F.lit(3)))

    def score(texts: pa.Table, told: pa.Table) -> pa.Table:
        block = Block(texts.to_pylist()[0])
        words, pairs = block.read_totals(told.filter(pc.field("of") == 2))
        triples = block.triples.totals(told.filter(pc.field("of") == 3))
        single = (words + SMOOTHING) / (seen + SMOOTHING * (different + 1))
        from_root = single[block.codes]
        # Each token is reached from the root, from the state of the word before, or from that of the pair before.
        by_word = (pairs + SHORTER[0] * single[block.second]) / (words[block.first] + SHORTER[0])
        taken = from_root.copy()
        taken[block.seconds] = by_word[block.pair_of[block.seconds]]
        at = block.after_pairs
        taken[at] = (triples[block.triple_of] + SHORTER[1] * taken[at]) / (pairs[block.pair_of[at - 1]] + SHORTER[1])
        return pa.table(
            {
                "doc_id": pa.array(block.ids, pa.int64()),
                "held_out": pa.array([held_out(i) for i in block.ids]),
                "n_tokens": pa.array(block.sizes),
                "n_known": pa.array(np.add.reduceat((words > 0)[block.codes].astype(np.int64), block.starts)),
                "train_tokens": pa.array(np.full(len(block.ids), seen, np.int64)),
                "base_score": pa.array(np.add.reduceat(np.log10(from_root), block.starts)),
                "score": pa.array(np.add.reduceat(np.log10(taken), block.starts)),
            }
        )

    return by_block.cogroup(told_all.groupBy("block")).applyInArrow(
        score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(read_table(spark, folder, "documents"))
