"""G/L account hierarchies: flatten parent links, find broken chains, roll balances up.

Nodes are identified within one hierarchy and validity start date by ``HierarchyNode``; a
node's parent is the node named by its ``ParentNode``, and NULL or ``''`` marks a root.

Flattening uses pointer doubling: every round joins each unresolved node with the state of the
highest ancestor it knows, so the known path doubles in length per round and a chain of depth
``d`` resolves in about ``log2(d)`` rounds, each one equi-join on the node key. Rounds are
checkpointed to the shared checkpoint folder so lineage stays short and lost executors only
recompute the current round. A revisited node in the joined path marks a cycle; a parent that
is not a node marks a missing parent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.operators.cdc import CHANGE_TYPE, COMMIT_TS, VERSION, latest_changes
from lakeaudit.operators.quality import clean_rows
from lakeaudit.session import checkpoint_root

GROUP = ("GLAccountHierarchy", "ValidityStartDate")
NODE = "HierarchyNode"
PARENT = "ParentNode"
NODE_KEY = GROUP + (NODE,)


def current_nodes(node_cdc: DataFrame) -> DataFrame:
    """Clean node rows reduced to the latest change per node key, deletes dropped."""
    return latest_changes(clean_rows(node_cdc), list(NODE_KEY))


def _parent(col: str = PARENT):
    p = F.col(col)
    return F.when(p.isNull() | (p == ""), F.lit(None).cast("string")).otherwise(p)


def _materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and save it to the checkpoint folder, cutting its lineage."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint()
    cached.unpersist()
    return saved


def resolve_paths(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Every node with ``status`` (``root``, ``missing_parent`` or ``cycle``), ``root_node``,
    ``depth`` and ``path`` (root first, node last; set when status is ``root``).

    ``nodes`` holds the group columns, ``HierarchyNode`` and ``ParentNode`` with one row per
    node key.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    group = list(GROUP)
    state = nodes.select(
        *group,
        F.col(NODE).alias("node"),
        F.col(NODE).alias("top"),
        _parent().alias("top_parent"),
        F.array(F.col(NODE)).alias("path"),
    ).withColumn("status", F.when(F.col("top_parent").isNull(), F.lit("root")).otherwise(F.lit("open")))
    state = _materialize(state)
    for _ in range(max_rounds):
        if state.where(F.col("status") == "open").limit(1).count() == 0:
            break
        lookup = state.select(
            *[F.col(g).alias(f"_l{i}") for i, g in enumerate(group)],
            F.col("node").alias("_l_node"),
            F.col("top").alias("_l_top"),
            F.col("top_parent").alias("_l_top_parent"),
            F.col("path").alias("_l_path"),
            F.col("status").alias("_l_status"),
        )
        open_rows = state.where(F.col("status") == "open")
        done = state.where(F.col("status") != "open")
        cond = [open_rows[g].eqNullSafe(F.col(f"_l{i}")) for i, g in enumerate(group)]
        cond.append(open_rows["top_parent"] == F.col("_l_node"))
        j = open_rows.join(lookup, cond, "left")
        joined_path = F.concat(F.col("_l_path"), F.col("path"))
        has_cycle = F.size(F.array_distinct(joined_path)) < F.size(joined_path)
        status = (
            F.when(F.col("_l_node").isNull(), F.lit("missing_parent"))
            .when(has_cycle | (F.col("_l_status") == "cycle"), F.lit("cycle"))
            .when(F.col("_l_status") == "missing_parent", F.lit("missing_parent"))
            .when(F.col("_l_status") == "root", F.lit("root"))
            .otherwise(F.lit("open"))
        )
        advanced = j.select(
            *group,
            "node",
            F.when(F.col("_l_node").isNull(), F.col("top")).otherwise(F.col("_l_top")).alias("top"),
            F.when(F.col("_l_node").isNull(), F.col("top_parent")).otherwise(F.col("_l_top_parent")).alias("top_parent"),
            F.when(F.col("_l_node").isNull(), F.col("path")).otherwise(joined_path).alias("path"),
            status.alias("status"),
        )
        state = _materialize(done.unionByName(advanced))
    else:
        raise RuntimeError(f"hierarchy not resolved after {max_rounds} rounds")
    return state.select(
        *group,
        F.col("node").alias(NODE),
        "status",
        F.when(F.col("status") == "root", F.col("top")).alias("root_node"),
        F.when(F.col("status") == "root", F.size("path") - 1).cast("int").alias("depth"),
        F.when(F.col("status") == "root", F.col("path")).alias("path"),
    )


def flatten(nodes: DataFrame) -> DataFrame:
    """Nodes whose chain reaches a root: group columns, node, root, depth and path."""
    return resolve_paths(nodes).where(F.col("status") == "root").drop("status")


def integrity_issues(nodes: DataFrame) -> DataFrame:
    """Nodes cut off from a root: ``cycle`` or ``missing_parent``."""
    return (
        resolve_paths(nodes)
        .where(F.col("status") != "root")
        .select(*GROUP, NODE, F.col("status").alias("issue"))
    )


def balance_rollup(
    resolved: DataFrame,
    nodes: DataFrame,
    lines: DataFrame,
    account: str = "GLAccount",
    posting_date: str = "PostingDate",
    amount: str = "AmountInCompanyCodeCurrency",
) -> DataFrame:
    """Lines and balance of every node's subtree.

    Lines are first summed per account and posting date, which removes any hot account before
    the join; each leaf (``NodeType`` ``A``) then takes the sums of its account over its
    validity period, and every node on the leaf's path receives them.
    """
    daily = (
        lines.select(
            F.col(account).alias("_acct"),
            F.try_to_date(F.col(posting_date), "yyyy-MM-dd").alias("_day"),
            F.col(amount).alias("_amt"),
        )
        .where(F.col("_day").isNotNull() & F.col("_acct").isNotNull())
        .groupBy("_acct", "_day")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_amt").alias("_sum"))
    )
    leaves = (
        nodes.where(F.col("NodeType") == "A")
        .select(
            *GROUP,
            NODE,
            F.col(account).alias("_leaf_acct"),
            F.try_to_date(F.col("ValidityStartDate"), "yyyy-MM-dd").alias("_from"),
            F.try_to_date(F.col("ValidityEndDate"), "yyyy-MM-dd").alias("_to"),
        )
        .join(resolved.select(*GROUP, NODE, "path"), list(NODE_KEY))
    )
    matched = leaves.join(
        daily,
        (leaves["_leaf_acct"] == daily["_acct"])
        & (daily["_day"] >= leaves["_from"])
        & (daily["_day"] <= leaves["_to"]),
    )
    per_leaf = matched.groupBy(*GROUP, NODE, "path").agg(
        F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum")
    )
    return (
        per_leaf.select(*GROUP, F.explode("path").alias("_anc"), "_n", "_sum")
        .groupBy(*GROUP, F.col("_anc").alias(NODE))
        .agg(F.sum("_n").cast("bigint").alias("lines"), F.sum("_sum").cast("decimal(28,2)").alias("balance"))
    )


def current_lines(journal: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Clean journal lines reduced to their latest change per key, deletes dropped. Of the other
    columns only ``columns`` are read."""
    needed = dict.fromkeys([*keys, *columns, CHANGE_TYPE, VERSION, COMMIT_TS])
    return latest_changes(clean_rows(journal).select(*needed), list(keys))
