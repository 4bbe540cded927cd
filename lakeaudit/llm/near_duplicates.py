"""Group documents whose sets of word shingles are nearly equal.

Each distinct set is sketched once: minima of ``HASHES`` hash functions name its buckets, one for
each band of ``ROWS`` minima, and the lowest ``BITS`` bits of each minimum form a packed signature.
At a similarity of 0.8, two sets miss each other in all bands once in twenty million pairs.

Sets that share a bucket are compared with one member of it, drawn anew in each turn, and each set
tries the one with the most equal signature bits. That joins large groups of near copies within a few
turns. Once a turn joins few sets, those of a bucket that are still in different groups and have similar
bits are paired by their rarest shingles. So neither thousands of near copies nor a passage that
thousands of texts share ever turn into all their pairs, and no link is lost. Every link is confirmed
on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.llm.common import broadcast_if_bounded, read_table, slices, stored, word_hashes

BANDS, ROWS, BITS = 32, 4, 4
HASHES = BANDS * ROWS
#: How far an estimate may lie below the threshold: over five standard errors.
MARGIN = 0.2
#: Share of the tried pairs that must be links for another turn.
FEW = 0.1

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 63, HASHES, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, length: int) -> np.ndarray:
    """Distinct hashes of all runs of ``length`` words; of all words as one run if there are fewer."""
    words = word_hashes(text)
    runs = max(1, len(words) - length + 1) if len(words) else 0
    out = np.zeros(runs, np.uint64)
    for k in range(min(length, len(words))):
        out = (out ^ words[k : k + runs]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set, in 32 bits."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 1024):
        part = hashes[at : at + 1024, None] * _FACTORS + _OFFSETS
        np.minimum(least, part.min(axis=0), out=least)
    return least >> np.uint64(32)


def signature(least: np.ndarray) -> np.ndarray:
    """The lowest bits of the minima, the first bits of all hash functions before the second ones."""
    bits = (least[None, :] >> np.arange(BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def bucket_keys(least: np.ndarray) -> np.ndarray:
    """A key for each band."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * _MIX
    for row in least.reshape(BANDS, ROWS).T:
        keys = (keys ^ row) * _MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def similarity(a: Column, b: Column) -> Column:
    """Estimated similarity of two signatures: the share of hash functions whose bits all agree, less
    what agrees by chance."""
    per_bit = HASHES // 64
    differ = F.lit(0)
    for word in range(per_bit):
        unlike = F.lit(0).cast("long")
        for bit in range(BITS):
            unlike = unlike.bitwiseOR(a[bit * per_bit + word].bitwiseXOR(b[bit * per_bit + word]))
        differ = differ + F.bit_count(unlike)
    chance = 2.0**-BITS
    return (1 - differ / HASHES - chance) / (1 - chance)


def _sketches(docs: DataFrame, length: int) -> DataFrame:
    """Size, fingerprint, bucket keys and signature of each document's set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, marks, keys, signs = [], [], [], []
            for text in batch.column("text").to_pylist():
                own = shingles(text or "", length)
                sizes.append(len(own))
                marks.append(xxhash.xxh3_128_digest(own.tobytes()))
                least = minima(own)
                keys.append(bucket_keys(least) if len(own) else [])
                signs.append(signature(least))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(marks, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(signs, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "mark", "buckets", "bits"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, mark binary, buckets array<long>, bits array<long>"
    )


def _sets(docs: DataFrame, sets: DataFrame, length: int) -> DataFrame:
    """The full shingle sets of the documents that stand for ``sets``."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = [shingles(t or "", length) for t in batch.column("text").to_pylist()]
            marks = [xxhash.xxh3_128_digest(s.tobytes()) for s in own]
            arrays = [pa.array(marks, pa.binary()), pa.array([s.view(np.int64) for s in own], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "mark", "shingles"])

    wanted = sets.select("id.doc_id", "mark", "id")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        broadcast_if_bounded(wanted.select("doc_id"), 500_000), "doc_id", "left_semi"
    )
    found = texts.mapInArrow(full, "doc_id long, mark binary, shingles array<long>")
    # A doc_id may stand in several rows, with one text or with different ones; the mark tells which are meant.
    return found.join(wanted, ["doc_id", "mark"]).dropDuplicates(["id"]).select("id", "shingles")


def pairs_by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` from different groups of ``id, group, shingles`` that may be similar enough.

    Each set is put in one common order, its rarest shingles first. Two similar sets must share one of
    their first shingles, with enough of both sets after it to make up what they have to share.
    Sets that have little more than a common passage in common are told apart without being paired.
    """
    shingle = stored(sets.select("id", "group", F.size("shingles").alias("size"), F.explode("shingles").alias("s")), "set-shingles")
    common = stored(shingle.groupBy("s").agg(F.count("*").alias("n")).filter("n > 1"), "common-shingles")
    in_order = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "s")))
    first = stored(
        shingle.join(common, "s", "left")
        .groupBy("id", "group", "size")
        .agg(in_order.alias("s"))
        .select("id", "group", "size", F.posexplode(F.slice("s", F.lit(1), F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1)).alias("at", "s"))
        .filter("s.n > 1")
        .select("id", "group", "size", "at", "s.s"),
        "rare-shingles",
    )
    left, right = (first.select("s", *(F.col(c).alias(f"{c}_{x}") for c in ("id", "group", "size", "at"))) for x in ("a", "b"))
    most = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    enough = (100 + percent) * most >= percent * (F.col("size_a") + F.col("size_b"))
    return (
        left.join(right, (left["s"] == right["s"]) & (F.col("group_a") < F.col("group_b")) & enough)
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
        .distinct()
    )


def connected(links: DataFrame) -> DataFrame:
    """``id, component`` for both ends ``a`` and ``b`` of all links; a component is its smallest id.

    In each round an id takes the smallest component among its neighbours, then the component of
    that one, so the rounds grow with the logarithm of the longest chain.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    now = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("component")), "components")
    while True:
        near = (
            both.join(now.select(F.col("id").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        least = now.join(near, "id").select("id", F.least("component", "near").alias("via"), F.col("component").alias("was"))
        jump = now.select(F.col("id").alias("via"), F.col("component").alias("further"))
        after = stored(
            least.join(jump, "via").select("id", F.least("via", "further").alias("component"), "was"), "components"
        )
        now = after.drop("was")
        if after.filter("component != was").isEmpty():
            return now


def group_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if their sets share ``percent`` of what both hold together. A component's
    id is the smallest ``doc_id`` in it, and that document is kept. NULL, empty and blank texts have
    no shingles and no links. Rows with a NULL ``doc_id`` are kept and have no component; rows that
    repeat an id share their text's component. Other columns are ignored.
    """
    sketches = stored(_sketches(docs, length), "sketches")
    sets = stored(
        sketches.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("mark")
        .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "buckets", "bits")))
        # Texts that share a doc_id are sets of their own.
        .select(F.struct("doc_id", F.xxhash64("mark").alias("text")).alias("id"), "mark", "n_shingles", "buckets", "bits"),
        "distinct-sets",
    )
    places = sets.select("id", F.explode("buckets").alias("bucket"))
    shared = stored(places.groupBy("bucket").count().filter("count > 1").select("bucket"), "shared-buckets")
    bits = sets.select("id", "n_shingles", "bits")
    members = stored(
        places.join(shared, "bucket").join(bits, "id").withColumn("group", F.col("id")), "bucket-members"
    )

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("bucket", *(F.col(c).alias(f"{c}_{name}") for c in ("id", "group", "n_shingles", "bits")))

    sizes = F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent
    plausible = sizes & (similarity(F.col("bits_a"), F.col("bits_b")) >= percent / 100 - MARGIN)

    def full_sets(ids: DataFrame) -> DataFrame:
        return stored(_sets(docs, sets.join(ids.select("id").distinct(), "id", "left_semi"), length), "shingle-sets")

    def confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
        """The pairs ``a, b`` whose full sets are similar enough."""
        common = F.size(F.array_intersect("of_a", "of_b"))
        return (
            pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(full.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .filter(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common))
            .select("a", "b")
        )

    links = groups = None
    for turn in count():
        lead = F.min_by(F.struct("id", "group", "n_shingles", "bits"), F.xxhash64(F.lit(turn), "bucket", "id"))
        leads = stored(members.groupBy("bucket").agg(lead.alias("lead")).select("bucket", "lead.*"), "bucket-leads")
        tried = stored(
            side(members, "a")
            .join(side(leads, "b"), "bucket")
            .filter((F.col("group_a") != F.col("group_b")) & plausible)
            .groupBy(F.col("id_a").alias("a"))
            .agg(F.max(F.struct(similarity(F.col("bits_a"), F.col("bits_b")), "id_b"))["id_b"].alias("b")),
            "best-pairs",
        )
        full = full_sets(tried.select(F.col("a").alias("id")).union(tried.select("b")))
        found = stored(confirmed(tried, full), "links-found")
        links = found if links is None else links.union(found)
        groups = connected(links)
        members = stored(
            members.drop("group").join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component"),
            "bucket-members",
        )
        mixed = members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
        members = stored(members.join(mixed.select("bucket"), "bucket"), "members-apart")
        if found.count() <= FEW * tried.count():
            break
    # What is still apart within a bucket, unless the bits are too unlike.
    left, right = side(members, "a"), side(members, "b")
    near = stored(
        left.join(right, (left["bucket"] == right["bucket"]) & (F.col("group_a") != F.col("group_b")) & plausible, "left_semi")
        .select(F.col("id_a").alias("id"), F.col("group_a").alias("group"))
        .distinct(),
        "sets-apart",
    )
    full = full_sets(near)
    across = stored(pairs_by_rare_shingles(full.join(near, "id"), percent), "pairs-across")
    links = links if across.isEmpty() else links.union(confirmed(across, full))
    components = groups if across.isEmpty() else connected(links)
    of_set = stored(
        sets.join(components, "id", "left").select("mark", F.coalesce("component", "id")["doc_id"].alias("component")),
        "set-components",
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "mark")
        .join(of_set, "mark", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents by shingles of four words."""
    return group_near_duplicates(read_table(spark, folder, "documents"), length=4)
