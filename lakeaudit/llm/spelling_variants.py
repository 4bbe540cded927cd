"""Group the spellings of a word: each rare word points to a frequent one that differs by one letter.

Letters are reduced to ``SYMBOLS``, a few groups of letters. One edit of a word is at most one edit of its
reduced form, and with so few symbols all reduced words one edit away can be written down. Joined with
the reduced words that occur, they give each word's candidates, which are then compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.common import slices, stored

SYMBOLS = "01234567"
#: Letters of a word, and how often it has to occur.
SHORTEST, RAREST = 5, 3
#: How many times as frequent a word must be to count as the usual form.
USUAL = 2
#: Different words that a task counts before it passes them on.
COUNTED = 300_000

#: Lower-case letters for A-Z, blanks for all that is no letter, in Latin-1.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
_REDUCED = {c: SYMBOLS[c * 5 // 3 % len(SYMBOLS)] for c in {*_LETTERS} - {32}}


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` for the words of ``text``: runs of the letters A-Z, a-z and U+00C0 to U+00FF, with only
    A-Z put in lower case."""

    def counted(found: Counter) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in found], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                found.update((text or "").encode("latin-1", "replace").translate(_LETTERS).split())
            if len(found) > COUNTED:
                yield counted(found)
                found.clear()
        yield counted(found)

    parts = docs.select("text").mapInArrow(count, "word string, n long")
    return parts.filter(F.length("word") >= SHORTEST).groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= RAREST)


def neighbourhood(reduced: str) -> set[str]:
    """``reduced`` and all words one deleted, replaced or inserted symbol away."""
    ends = [(reduced[:i], reduced[i:]) for i in range(len(reduced) + 1)]
    return {
        reduced,
        *(a + b[1:] for a, b in ends if b),
        *(a + s + b[1:] for a, b in ends if b for s in SYMBOLS),
        *(a + s + b for a, b in ends for s in SYMBOLS),
    }


def find_near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for both directions of each pair of ``words`` that differ by one letter."""

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 5000):
            own, around = [], []
            for reduced in batch.column("reduced").to_pylist():
                # A pair of reduced words is found from the smaller of the two.
                found = [x for x in neighbourhood(reduced) if x >= reduced]
                own += [reduced] * len(found)
                around += found
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array(around, pa.string())], ["reduced", "around"])

    letters = "".join(map(chr, _REDUCED))
    known = stored(words.withColumn("reduced", F.translate("word", letters, "".join(_REDUCED.values()))), "reduced-words")
    around = known.select("reduced").distinct().mapInArrow(surround, "reduced string, around string")
    near = known.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("reduced").alias("around"))
    pairs = around.join(near, "around").join(known, "reduced")
    pairs = pairs.filter((F.col("reduced") != F.col("around")) | (F.col("word") < F.col("near")))
    pairs = pairs.filter(F.levenshtein("word", "near", 1) == 1)
    names = ("word", "n", "near", "near_n")
    ways = (names, ("near", "near_n", "word", "n"))
    both = F.array(*(F.struct(*(F.col(c).alias(n) for c, n in zip(way, names, strict=True))) for way in ways))
    return pairs.select(F.inline(both))


def find_roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for all rows ``word, form``: where following the forms ends.

    Each round doubles the steps that are taken at once. Forms must not lead back to a word.
    """
    now = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = stored(now.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        now = after.select("word", "root")
        if after.filter("further is not null").isEmpty():
            return now


def group_spellings(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of enough letters that occurs often enough.

    ``n_near`` words differ from a word by one inserted, deleted or replaced letter. The most frequent of
    them (of equals the first in the order of code points) is its ``form``, if it occurs ``USUAL`` times as
    often; ``root`` is the last word that is reached by following forms, or the word itself.

    NULL, empty and blank texts hold no words; long texts are read whole. Repeated rows count as often as
    they occur, whatever their ``doc_id``. Further columns are ignored.
    """
    words = stored(count_words(docs), "words")
    most = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = find_near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), most.alias("most"))
    usual = -F.col("most.less") >= USUAL * F.col("n")
    judged = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("most.near")).alias("form"), F.when(usual, -F.col("most.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = find_roots(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
