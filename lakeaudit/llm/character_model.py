"""A character n-gram model with modified Kneser-Ney smoothing, counted by Spark.

Bytes fall into 64 classes, so that four of them make a number below 2**24. That bounds the counts,
the model and what the driver gets, whatever the size of the corpus. The model is kept in sorted
arrays, one for each order, and read by binary search.

A group of copies or near copies weighs as much as one text, however many there are: texts of a
group share the least hash of their passages, or one of a few such marks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.common import slices, stored

ORDER, BITS = 4, 6
#: Marks of a text; near copies miss all of them only by a rare chance.
MARKS = 3
_ODD = np.uint64(0x9E3779B97F4A7C15)
SPACE, DIGIT, STOP, OTHER, FOREIGN = 52, 53, 54, 55, 56


def _classes() -> np.ndarray:
    """Small and capital letters are classes of their own; other bytes share a few."""
    table = np.full(256, OTHER, np.uint32)
    table[ord("a") : ord("z") + 1] = np.arange(26)
    table[ord("A") : ord("Z") + 1] = np.arange(26, 52)
    table[ord("0") : ord("9") + 1] = DIGIT
    table[[9, 10, 11, 12, 13, 32]] = SPACE
    table[[ord("."), ord(",")]] = STOP
    table[128:] = FOREIGN + np.arange(128) % 8
    return table


CLASSES = _classes()


def grams(text: bytes) -> np.ndarray:
    """Codes of the n-grams that end at each byte; blanks precede the text."""
    found = CLASSES[np.frombuffer(b" " * (ORDER - 1) + text, np.uint8)]
    codes = found[: len(text)]
    for k in range(1, ORDER):
        codes = (codes << BITS) | found[k : k + len(text)]
    return codes


def copy_marks(codes: np.ndarray) -> list[int]:
    """The least hashes, in ``MARKS`` orders, of all passages of 32 characters, given a text's n-grams."""
    if not len(codes):
        return [0] * MARKS
    passages = np.append(codes, np.zeros(28, np.uint32)).astype(np.uint64)
    for step in (4, 8, 16):
        passages = passages[:-step] * _ODD + passages[step:]
    marks = []
    for _ in range(MARKS):
        passages = (passages ^ (passages >> np.uint64(31))) * _ODD
        marks.append(int(passages.min() >> np.uint64(1)))
    return marks


def find_copies(docs: DataFrame) -> DataFrame:
    """``text_key, copies, n`` for each text that has copies or near copies: the mark that it shares with
    most others, and how many texts have that mark. ``text_key`` is the text's hash.

    Equal texts are counted before their marks are, so a text found in many places is one row.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            marks = [copy_marks(grams(t.encode())) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), pa.array(marks, pa.list_(pa.int64()))], ["text_key", "marks"])

    texts = docs.filter("text != ''").select(F.xxhash64("text").alias("text_key"), "text")
    marked = stored(
        texts.mapInArrow(mark, "text_key long, marks array<long>")
        .groupBy("text_key", "marks")
        .agg(F.count("*").alias("times"))
        .select("text_key", "times", F.posexplode("marks").alias("at", "copies")),
        "text-marks",
    )
    shared = marked.groupBy("copies").agg(F.sum("times").alias("n")).filter("n > 1")
    most = F.max(F.struct("n", (-F.col("at")).alias("first"), "copies"))
    return marked.join(shared, "copies").groupBy("text_key").agg(most.alias("most")).select("text_key", "most.copies", "most.n")


def count_grams(docs: DataFrame, copies: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of all n-grams of ``text``, in ascending order of code.

    The texts of a group of copies count as one between them, rounded up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << (ORDER * BITS))
        for batch in slices(batches):
            for text, n in zip(batch.column("text").to_pylist(), batch.column("n").to_pylist(), strict=True):
                np.add.at(total, grams(text.encode()), 1 / (n or 1))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["code", "n"])

    texts = docs.filter("text != ''").select("text", F.xxhash64("text").alias("text_key"))
    table = (
        texts.join(copies.hint("merge"), "text_key", "left")  # the same plan at every size
        .select("text", "n")
        .mapInArrow(count, "code long, n double")
        .groupBy("code")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    codes, counts = (table.column(c).to_numpy() for c in ("code", "n"))
    by_code = np.argsort(codes)
    return codes[by_code].astype(np.uint32), np.ceil(counts[by_code] - 1e-3).clip(1).astype(np.int64)


@dataclass
class Order:
    """N-grams of one length: log10 probabilities by code, log10 back-off weights by context."""

    codes: np.ndarray
    scores: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def score(orders: list[Order], codes: np.ndarray) -> np.ndarray:
    """log10 probability of the last character of each n-gram, given those before it."""
    out = np.zeros(len(codes), np.float64)
    open_, rest = np.arange(len(codes)), codes
    for k in range(len(orders) - 1, -1, -1):
        order = orders[k]
        at, known = _find(order.codes, rest)
        out[open_[known]] += order.scores[at[known]]
        open_, rest = open_[~known], rest[~known]
        if not len(open_):
            return out
        at, known = _find(order.contexts, rest >> BITS)
        out[open_[known]] += order.weights[at[known]]
        rest = rest & np.uint32((1 << (BITS * k)) - 1)
    out[open_] -= np.log10(1 << BITS)
    return out


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> list[Order]:
    """Orders from single characters up to ``ORDER``, with three discounts each.

    Lower orders count the different characters seen before an n-gram, not its occurrences.
    """
    levels = [(codes, counts)]
    for k in range(ORDER - 1, 0, -1):
        levels.append(np.unique(levels[-1][0] & np.uint32((1 << (BITS * k)) - 1), return_counts=True))
    orders: list[Order] = []
    for own, n in reversed(levels):
        n1, n2, n3, n4 = (max(1, int((n == k).sum())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        steps = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [1, 0.95, 1.9, 2.9])
        taken = steps[np.minimum(n, 3)]
        contexts, first = np.unique(own >> BITS, return_index=True)
        total = np.add.reduceat(n, first)
        weights = np.log10(np.add.reduceat(taken, first) / total)
        lower = score(orders, own & np.uint32((1 << (BITS * len(orders))) - 1)) if orders else -np.log10(1 << BITS)
        of = np.repeat(np.arange(len(contexts)), np.diff(np.append(first, len(own))))
        scores = np.log10((n - taken) / total[of] + 10 ** (weights[of] + lower))
        orders.append(Order(own, scores.astype(np.float32), contexts, weights.astype(np.float32)))
    return orders
