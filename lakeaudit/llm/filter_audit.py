"""Show what each filter of a chain removes, in every order in which the filters could run.

The sets of filters that have run so far form a lattice, from none to all; an edge adds one filter.
What an edge removes depends only on its two ends, so documents are counted once, by the set of
filters that they fail, and every order is read from the same edges. Counting the ways from the
bottom to each set and from each set to the top gives the number of orders that take an edge: its
weight in a filter's Shapley value, the share of the removals that the filter accounts for.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.llm.common import read_table, slices, stored

#: Short texts, few different words, many capitals, odd symbols, and copies of an earlier document.
FILTERS = "ABCDE"
COPIES = 1 << FILTERS.index("E")

_CAPITALS, _SYMBOLS = bytes(range(ord("A"), ord("Z") + 1)), re.compile(rb"[#$%&*|]")


def failed_by_text(text: str) -> int:
    """The filters that a text fails by itself, one bit for each."""
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    failed = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * capitals > 5 * len(text),
        _SYMBOLS.search(raw) is not None,
    )
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def count_ways(n_filters: int) -> tuple[list[int], list[int]]:
    """For each set of filters, how many orders lead to it from none and from it to all."""
    sets = range(1 << n_filters)
    reaching, leaving = [1] + [0] * (len(sets) - 1), [0] * (len(sets) - 1) + [1]
    for ran in sets:
        for one in range(n_filters):
            if not ran >> one & 1:
                reaching[ran | 1 << one] += reaching[ran]
    for ran in reversed(sets):
        for one in range(n_filters):
            if not ran >> one & 1:
                leaving[ran] += leaving[ran | 1 << one]
    return reaching, leaving


def _with_copies(rows: DataFrame) -> DataFrame:
    """``part, good, toxic, failed, n``: documents counted, with the filter for copies added.

    Equal texts are counted before they meet, so a text's group holds one row for each part and label.
    """
    same = ["text_key", "failed", "part", "good", "toxic"]
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    groups = stored(
        rows.groupBy(*same, "doc_id")
        .agg(F.count("*").alias("n"))
        .groupBy(*same)
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))).alias("nameless"), first.alias("first")),
        "equal-texts",
    )
    smallest = groups.groupBy("text_key").agg(F.min("first.doc_id").alias("smallest"))
    originals = F.coalesce("nameless", F.lit(0)) + F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    counts = F.array(
        F.struct(F.col("failed"), originals.alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(COPIES)).alias("failed"), (F.col("n") - originals).alias("n")),
    )
    return groups.join(smallest, "text_key").select("part", "good", "toxic", F.inline(counts))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each ``part``, order of the filters and ``step``, with what the step did.

    ``kept`` documents are left after the step and ``removed`` ones went by it; ``redundant`` ones
    fail its filter too but were gone, and ``unique_fails`` fail no other. ``good_lost`` and
    ``toxic_lost`` are removed documents that ``labels`` call good or toxic. ``shapley`` adds up the
    filter's removals over all orders.

    Parts are the values of ``source``; NULL counts as an empty name. A NULL text is an empty one, and
    long texts are read whole. A row with a NULL ``doc_id`` is no copy and has no labels; rows that repeat
    id and text are no copies of each other. If labels contradict each other, a document is good or toxic
    if any row says so. Without documents there are no rows. Further columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("part"),
                    pa.array([hashlib.md5(t.encode(), usedforsecurity=False).digest() for t in texts], pa.binary()),
                    pa.array([failed_by_text(t) for t in texts], pa.int32()),
                ],
                ["doc_id", "part", "text_key", "failed"],
            )

    judged = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), "text").mapInArrow(
        judge, "doc_id long, part string, text_key binary, failed int"
    )
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    rows = judged.join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
    failures = (
        _with_copies(rows)
        .groupBy("part", "failed")
        .agg(F.sum("n").alias("n"), *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")))
        .groupBy("part")  # at most one entry for each set of filters
        .agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))
    )

    size = len(FILTERS)
    sets = np.arange(1 << size)
    reaching, leaving = count_ways(size)
    orders = list(permutations(range(size)))
    filters = np.array(orders)
    after = np.cumsum(1 << filters, axis=1)
    before = after - (1 << filters)
    fails = (sets >> np.arange(size)[:, None] & 1).astype(bool)  # by filter and set of failures
    passes = (sets[:, None] & sets) == 0  # by filters that ran and set of failures
    ways = np.array([[reaching[s] * leaving[s | 1 << f] if not s >> f & 1 else 0 for s in sets] for f in range(size)])
    names = pa.array(["".join(FILTERS[f] for f in order) for order in orders for _ in order])
    steps = pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)))

    def read_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                of = np.zeros((3, len(sets)), np.int64)
                for c in row["counts"]:
                    of[:, c["failed"]] = c["n"], c["good"], c["toxic"]
                # What each edge removes: by kind of document, filter and filters that ran before.
                edges = np.einsum("km,fm,sm->kfs", of, fails, passes)
                removed, good, toxic = edges[:, filters, before]
                columns = {
                    "kept": (passes @ of[0])[after],
                    "removed": removed,
                    "redundant": (fails @ of[0])[filters] - removed,
                    "unique_fails": of[0][1 << filters],
                    "good_lost": good,
                    "toxic_lost": toxic,
                    "shapley": (edges[0] * ways).sum(axis=1)[filters],
                }
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(names)), names, steps, *(pa.array(c.ravel()) for c in columns.values())],
                    ["part", "filter_order", "step", *columns],
                )

    return failures.mapInArrow(
        read_orders,
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long",
    )


def corpus_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the filters over all documents and their labels."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
