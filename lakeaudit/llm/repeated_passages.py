"""Remove passages of ``DEPTH`` words or more that a document with a smaller id holds too.

A passage repeats where two suffixes of the corpus share a node that lies ``DEPTH`` words deep in its
suffix tree. The tree is built in parts, one for each prefix, so that a part fits into memory:

* Every run of ``DEPTH`` words starts the search at the same one of its ``PREFIX``-word runs, the one
  with the least hash, wherever it stands. Those prefixes are counted over the corpus, and all that a
  single document holds go: no deep node can lie below them. What is left is a small part of the text.
* The words around each remaining prefix are sent to the prefix's group. A group's suffixes are sorted by
  doubling the length that is compared; those equal up to ``DEPTH`` words hang under one deep node.
* A prefix with more words around it than a group may hold is lengthened to all ``DEPTH`` words. Such a
  group is a single node, of which only the smallest document is needed, so it is reduced before the
  shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeaudit.llm.common import read_table, slices, stored

DEPTH, PREFIX = 50, 16
#: Words that a group may hold; groups with more get longer prefixes.
GROUP_WORDS = 1_000_000
#: Tasks among which the copies of one text are dealt.
SPREAD = 64
#: Bytes of text for which suffixes are sorted at a time, unless a single group holds more.
SORTED_BYTES = 8_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words."""
    done = 1
    while done < length:
        step = min(done, length - done)
        codes = (codes[:-step] * _MIX) ^ codes[step:]
        codes = (codes ^ (codes >> np.uint64(29))) * _MIX
        done += step
    return codes


def find_prefixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``prefix, first, last`` of each series of ``DEPTH``-word runs that share a place for their prefix."""
    if len(codes) < DEPTH:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    prefixes = run_codes(codes, PREFIX)
    # The upper half orders the prefixes by hash, the lower half tells where they are.
    least = prefixes >> np.uint64(32) << np.uint64(32) | np.arange(len(prefixes), dtype=np.uint64)
    width, done = DEPTH - PREFIX + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    return prefixes[places[first]].view(np.int64), first, np.append(first[1:], len(places)) - 1


def deep_nodes(codes: np.ndarray) -> np.ndarray:
    """For each suffix of ``codes`` the node that it passes ``DEPTH`` words below the root.

    Suffixes are ranked by their first word, then by twice as many words in each round.
    """
    ranks, done = np.unique(codes, return_inverse=True)[1], 1
    while done < DEPTH:
        step = min(done, DEPTH - done)
        ranks = np.unique(ranks[:-step] * (ranks.max() + 1) + ranks[step:], return_inverse=True)[1]
        done += step
    return ranks


def repeated_runs(table: pa.Table) -> pa.RecordBatch:
    """``doc_id, text_key, start, stop`` of the words that a smaller document holds too, for whole groups."""
    passages = [p.split(b" ") for p in table.column("passage").to_pylist()]
    sizes = np.array([len(p) for p in passages])
    begins = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(sizes)), sizes - DEPTH + 1)
    places = np.arange(len(of)) + np.repeat(np.arange(len(sizes)) * (DEPTH - 1), sizes - DEPTH + 1)
    nodes = deep_nodes(word_codes([w for p in passages for w in p]))[places]
    doc = table.column("doc_id").to_numpy()
    smallest = np.full(nodes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, nodes, doc[of])
    found = np.flatnonzero(doc[of] > smallest[nodes])
    # Neighbouring starts in one passage make one run of words.
    new = np.flatnonzero(np.diff(places[found], prepend=-2) != 1)
    last = np.append(new[1:], len(found)) - 1 if len(found) else new
    rows = of[found[new]]
    starts = table.column("start").to_numpy()[rows] - begins[rows]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(doc[rows]),
            pa.array(table.column("text_key").to_numpy()[rows]),
            pa.array((starts + places[found[new]]).astype(np.int32)),
            pa.array((starts + places[found[last]] + DEPTH).astype(np.int32)),
        ],
        ["doc_id", "text_key", "start", "stop"],
    )


def search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs of passages that arrive in the order of their prefixes."""
    held: list[pa.RecordBatch] = []
    for batch in slices(batches, 1000):
        held.append(batch)
        if sum(b.nbytes for b in held) < SORTED_BYTES:
            continue
        table = pa.Table.from_batches(held)
        prefixes = table.column("prefix").to_numpy()
        whole = int(np.searchsorted(prefixes, prefixes[-1]))  # the last group may go on
        if whole:
            yield repeated_runs(table.slice(0, whole))
        held = table.slice(whole).to_batches()
    if held:
        yield repeated_runs(pa.Table.from_batches(held))


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words of each text, its different prefixes and how many words stand around each."""
    for batch in slices(batches):
        n_words, prefixes, sizes = [], [], []
        for text in batch.column("text").to_pylist():
            words = text.encode().split()
            own, first, last = find_prefixes(word_codes(words))
            different, of = np.unique(own, return_inverse=True)
            n_words.append(len(words))
            prefixes.append(different)
            sizes.append(np.bincount(of, last - first + DEPTH, len(different)).astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), batch.column("text_key"), batch.column("digest"), pa.array(n_words, pa.int32()),
                pa.array(prefixes, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int64())),
            ],
            ["doc_id", "text_key", "digest", "n_words", "prefixes", "sizes"],
        )


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around shared prefixes: as text, or for crowded ones as a hash of each run."""
    for batch in slices(batches):
        prefix, run, doc, key, start, passage = [], [], [], [], [], []
        for row in batch.to_pylist():
            words = row["text"].encode().split()
            codes = word_codes(words)
            shared = {s["prefix"]: s["crowded"] for s in row["shared"]}
            runs = None
            for p, a, b in zip(*(x.tolist() for x in find_prefixes(codes)), strict=True):
                crowded = shared.get(p)
                if crowded is None:
                    continue
                if crowded:
                    runs = run_codes(codes, DEPTH).view(np.int64).tolist() if runs is None else runs
                    run += runs[a : b + 1]
                    start += range(a, b + 1)
                    passage += [None] * (b - a + 1)
                else:
                    run.append(None)
                    start.append(a)
                    passage.append(b" ".join(words[a : b + DEPTH]))
                new = len(start) - len(doc)
                prefix += [p] * new
                doc += [row["doc_id"]] * new
                key += [row["text_key"]] * new
        kinds = [pa.int64()] * 4 + [pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(v, t) for v, t in zip((prefix, run, doc, key, start, passage), kinds, strict=True)],
            ["prefix", "run", "doc_id", "text_key", "start", "passage"],
        )


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, runs``: for each text that has any, the words ``[start, stop)`` to remove.

    ``text_key`` is the hash of the text that stands under ``doc_id``.
    """
    key = F.xxhash64("text").alias("text_key")
    texts = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), key, "text")
    outline = stored(
        texts.select("doc_id", "text_key", F.unhex(F.md5("text")).alias("digest"), "text")
        .mapInArrow(
            _outline, "doc_id long, text_key long, digest binary, n_words int, prefixes array<long>, sizes array<long>"
        )
        .filter(F.col("n_words") >= DEPTH),
        "outlines",
    )
    # Of equal texts only the smallest document is searched; the others go as a whole.
    originals = stored(
        outline.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"),
            *(F.first(c).alias(c) for c in ("text_key", "prefixes", "sizes")),
        ),
        "different-texts",
    )
    copied = originals.filter("doc_id < last").select(
        "digest", F.col("doc_id").alias("smallest"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share")
    )
    copies = (
        outline.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))
        .join(copied, ["digest", "share"])
        .filter("doc_id > smallest")
        .select("doc_id", "text_key", F.lit(0).alias("start"), F.col("n_words").alias("stop"))
    )
    places = originals.select("doc_id", "text_key", F.inline(F.arrays_zip(F.col("prefixes").alias("prefix"), F.col("sizes").alias("size"))))
    places = places.toDF("doc_id", "text_key", "prefix", "size")
    shared = (
        places.groupBy("prefix")
        .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.sum("size").alias("size"))
        .filter("a < b")
        .select("prefix", (F.col("size") > GROUP_WORDS).alias("crowded"))
    )
    wanted = (
        places.drop("size")
        .join(stored(shared, "shared-prefixes"), "prefix")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("prefix", "crowded")).alias("shared"))
    )
    passages = stored(
        texts.join(wanted, ["doc_id", "text_key"]).mapInArrow(
            _cut_passages, "prefix long, run long, doc_id long, text_key long, start int, passage binary"
        ),
        "passages",
    )
    grouped = passages.filter("passage is not null").drop("run").repartition("prefix").sortWithinPartitions("prefix")
    in_groups = grouped.mapInArrow(search_groups, "doc_id long, text_key long, start int, stop int")

    runs = passages.filter("run is not null")
    nodes = runs.groupBy("prefix", "run").agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("last"))
    in_nodes = (
        runs.join(stored(nodes.filter("smallest < last").drop("last"), "crowded-nodes"), ["prefix", "run"])
        .filter("doc_id > smallest")
        .select("doc_id", "text_key", "start", (F.col("start") + DEPTH).alias("stop"))
    )
    found = in_groups.union(in_nodes).union(copies)
    return found.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("runs"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with the text that is left, ``n_words`` and ``n_removed``.

    Words stand between ASCII blanks. A word goes if it lies in ``DEPTH`` consecutive words of its
    document that also stand in a document with a smaller ``doc_id``, be they removed there or not; the
    blanks before it go too. Texts without such words stay as they are.

    NULL texts stay NULL and have no words; empty and short texts and those of rows with a NULL ``doc_id``
    stay, and the latter are no reason to remove words elsewhere. Rows with the same ``doc_id`` are one
    document. Long texts are searched whole. Columns named ``n_words`` or ``n_removed`` are replaced.
    """
    columns = [f for f in docs.schema.fields if f.name not in ("n_words", "n_removed")]
    names = [f"c{i}" for i in range(len(columns))]  # names with dots, or of columns here, do no harm
    at = [f.name for f in columns].index("text")
    found = find_repeated_runs(docs).select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "runs")
    rows = docs.select(*(F.col(f"`{f.name}`").alias(n) for f, n in zip(columns, names, strict=True)))
    doc_id = F.col(names[[f.name for f in columns].index("doc_id")]).cast("long")
    joined = rows.join(found, (doc_id == F.col("found_id")) & (F.xxhash64(names[at]) == F.col("found_key")), "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, n_words, n_removed = [], [], []
            for text, runs in zip(batch.column(names[at]).to_pylist(), batch.column("runs").to_pylist(), strict=True):
                gone = 0
                words = (text or "").encode().split()
                if runs:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, [r["start"] for r in runs], 1)
                    np.add.at(edges, [r["stop"] for r in runs], -1)
                    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()
                    gone = len(words) - len(kept)
                    with_blanks = _WORD.findall(text.encode())
                    text = b"".join([with_blanks[i] for i in kept]).decode().lstrip(" \t\n\v\f\r")
                texts.append(text)
                n_words.append(len(words))
                n_removed.append(gone)
            arrays = [batch.column(n) for n in names]
            arrays[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], [*names, "n_words", "n_removed"]
            )

    counts = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    schema = T.StructType([T.StructField(n, f.dataType) for f, n in zip(columns, names, strict=True)] + counts)
    return joined.select(*names, "runs").mapInArrow(remove, schema).toDF(*(f.name for f in columns), "n_words", "n_removed")


def corpus_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For all documents the numbers of words and of removed words, and a digest of those left."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = [b" ".join((t or "").encode().split()) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_words", "n_removed")), pa.array([hashlib.sha256(w).hexdigest() for w in words])],
                ["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    left = remove_repeated_passages(read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text"))
    return left.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
