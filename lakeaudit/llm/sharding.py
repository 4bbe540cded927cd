"""Spread documents over storage shards with a hierarchical weighted hash tree.

The tree has regions, racks and shards. At each level every child draws ``-ln(u) / weight`` with
``u`` hashed from the document's key and the child's name, and the smallest draw wins. A draw
depends on nothing but its own child's weight, so a change of weights moves documents only into
or out of the subtrees whose weights changed. A shard that is added opens a region of its own:
no other weight changes, hence documents move only into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeaudit.llm.common import read_table

#: A region is a list of racks, a rack a mapping of shard number to weight.
Tree = list[list[dict[int, float]]]

#: Groups per shard in which slots are numbered side by side.
SLOT_GROUPS = 1024


def even_tree(regions: int = 2, racks: int = 2, shards: int = 4) -> Tree:
    """Shards of weight 1, numbered from 0 through the regions and racks."""
    number = iter(range(regions * racks * shards))
    return [[{next(number): 1.0 for _ in range(shards)} for _ in range(racks)] for _ in range(regions)]


def add_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a new region."""
    return [*tree, [{1 + max(s for region in tree for rack in region for s in rack): weight}]]


def _winner(key: Column, names: list[str], weights: list[float]) -> Column:
    """Index of the child with the smallest weighted draw."""
    if len(names) == 1:
        return F.lit(0)
    draws = []
    for i, (name, weight) in enumerate(zip(names, weights, strict=True)):
        u = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + 1) / F.lit(2.0**53)
        draws.append(F.struct((-F.ln(u) / F.lit(weight)).alias("draw"), F.lit(i).alias("child")))
    return F.least(*draws)["child"]


def _by_value(of: Column, choices: list[Column]) -> Column:
    chosen = F.when(of == 0, choices[0])
    for i, choice in enumerate(choices[1:], 1):
        chosen = chosen.when(of == i, choice)
    return chosen


def shard_of(key: Column, tree: Tree) -> Column:
    """Shard number of ``key``: the walk down from the root of ``tree``."""
    regions = []
    for r, racks in enumerate(tree):
        leaves = [
            _by_value(
                _winner(key, [f"shard {s}" for s in rack], list(rack.values())),
                [F.lit(s) for s in rack],
            )
            for rack in racks
        ]
        weights = [sum(rack.values()) for rack in racks]
        regions.append(_by_value(_winner(key, [f"rack {r}/{k}" for k in range(len(racks))], weights), leaves))
    weights = [sum(sum(rack.values()) for rack in racks) for racks in tree]
    return _by_value(_winner(key, [f"region {r}" for r in range(len(tree))], weights), regions)


def shard_documents(docs: DataFrame, tree: Tree) -> DataFrame:
    """Shard, slot and the shard after one more is added, for every row of ``docs``.

    Only ``doc_id`` and the tree decide the shard. Slots number the rows of a shard from 0
    without gaps. A NULL or empty text has size 1 and checksum 0; rows with a NULL ``doc_id``
    share one shard; repeated rows get slots of their own; other columns are ignored.
    """
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), add_shard(tree)).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("slot"), "doc_id"), F.lit(SLOT_GROUPS)).cast("int").alias("slot_group"),
    )
    before = Window.partitionBy("shard").orderBy("slot_group").rowsBetween(Window.unboundedPreceding, -1)
    first = (  # at most shards * SLOT_GROUPS rows
        placed.groupBy("shard", "slot_group")
        .agg(F.count("*").alias("rows"))
        .select("shard", "slot_group", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_slot"))
    )
    within = Window.partitionBy("shard", "slot_group").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("nth", F.row_number().over(within))
        .join(F.broadcast(first), ["shard", "slot_group"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("first_slot") + F.col("nth") - 1).alias("slot"),
            "grown_shard",
        )
    )


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 16 shards: 2 regions of 2 racks of 4."""
    return shard_documents(read_table(spark, folder, "documents"), even_tree())
