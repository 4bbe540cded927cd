"""Quality rules: counts of words, symbols and repeats, and a band of perplexity for each language.

A character model counted over the whole corpus gives each text a perplexity. A text passes if its
log perplexity lies near the median of its language: within ``BAND`` times the spread between the
quartiles, more for short texts, whose perplexity varies by chance. Model, median and quartiles count
each group of copies or near copies once, so that a text found in many places does not set the norm.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.llm.character_model import count_grams, find_copies, grams, kneser_ney, score
from lakeaudit.llm.common import broadcast_if_bounded, read_table, slices, stored

MIN_WORDS = 50
#: Most words, in percent, that may lie in repeated windows of three.
MAX_REPEATED = 50
BAND = 3.0
#: Length in bytes at which chance adds as much variance as texts differ by.
SHORT = 400
#: Least width of a band, in log10 of perplexity, where all texts of a language are alike.
LEAST = 0.02

_BLANKS, _SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three words that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))  # the last two words start none
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    inside = bytearray(len(words))
    for i, window in enumerate(windows):
        if times[window] > 1:
            inside[i : i + 3] = b"\1\1\1"
    return sum(inside)


def rule_counts(text: str) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - len(raw) + len(raw.translate(None, _BLANKS)),
        len(raw) - len(raw.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, the five counts, ``log_perplexity``, ``base_failed`` and ``kept`` for every row.

    A NULL or blank text has no words and fails. Texts with a NULL ``lang`` form a group of their
    own. Repeated rows and NULL ids are rows like others; further columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("lang", F.lit("")).alias("lang"))
    copies = stored(find_copies(rows), "copies")
    codes, counts = count_grams(rows, copies)
    orders = kneser_ney(codes, counts) if len(codes) else []
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = np.array([rule_counts(t) for t in texts], np.int64).reshape(-1, 5)
            size, log = [], []
            for text in map(str.encode, texts):
                size.append(len(text))
                log.append(-float(score(orders, grams(text)).mean()) if text else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "lang", "text_key")), *map(pa.array, found.T.copy()),
                 pa.array(size, pa.int64()), pa.array(log, pa.float64())],
                ["doc_id", "lang", "text_key", *names, "size", "log_perplexity"],
            )

    schema = f"doc_id long, lang string, text_key long, {', '.join(f'{n} long' for n in names)}, size long, log_perplexity double"
    measured = stored(rows.withColumn("text_key", F.xxhash64("text")).mapInArrow(measure, schema), "quality-counts")
    texts = measured.groupBy("lang", "text_key").agg(F.max("log_perplexity").alias("log_perplexity"))  # equal for equal texts
    once = (
        texts.join(copies, "text_key", "left")
        .groupBy("lang", F.coalesce("copies", "text_key"))
        .agg(F.avg("log_perplexity").alias("log_perplexity"))
    )
    quartiles = once.groupBy("lang").agg(F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 1000).alias("q"))
    width = F.greatest(F.lit(BAND) * (F.col("q")[2] - F.col("q")[0]), F.lit(LEAST)) * F.sqrt(1 + SHORT / F.col("size"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    usual = F.abs(F.col("log_perplexity") - F.col("q")[1]) <= width
    return measured.join(broadcast_if_bounded(quartiles, 10_000), "lang").select(
        "doc_id", *names, "log_perplexity", failed.alias("base_failed"), (~failed & usual).alias("kept")
    )


def corpus_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for all documents."""
    return judge_quality(read_table(spark, folder, "documents"))
