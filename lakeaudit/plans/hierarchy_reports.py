"""Reports over the G/L account hierarchies and the journal of a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeaudit.operators import hierarchy as h
from lakeaudit.sources.lake import KeyRegistry, Lake

NODES = "gl_hierarchy_node_cdc"
JOURNAL = "journalentry"


def flatten_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Root, depth and path of every hierarchy node that reaches a root."""
    return h.flatten(h.current_nodes(Lake(spark, lake_dir).table(NODES)))


def integrity_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hierarchy nodes cut off from their root by a missing parent or a cycle."""
    return h.integrity_issues(h.current_nodes(Lake(spark, lake_dir).table(NODES)))


def balance_rollup_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current journal lines and balances rolled up every hierarchy node's subtree."""
    lake = Lake(spark, lake_dir)
    nodes = h.current_nodes(lake.table(NODES))
    entry = KeyRegistry(lake.table("key_registry")).entry(JOURNAL)
    lines = h.current_lines(
        lake.table(entry.source_table), entry.primary_key, ["GLAccount", "PostingDate", "AmountInCompanyCodeCurrency"]
    )
    return h.balance_rollup(h.flatten(nodes), nodes, lines)


# Plain SQL of the hierarchy walk (one parent step per recursion), used to check the jobs.
_WALK_SQL = """
WITH RECURSIVE r AS (
  SELECT *, row_number() OVER (
    PARTITION BY GLAccountHierarchy, HierarchyNode, ValidityStartDate
    ORDER BY _commit_version DESC, _commit_timestamp DESC,
             CASE _change_type WHEN 'delete' THEN 3 WHEN 'update_postimage' THEN 2
                               WHEN 'insert' THEN 1 ELSE 0 END DESC) AS rn
  FROM gl_hierarchy_node_cdc
  WHERE _quality_ak IS NOT DISTINCT FROM '' AND _change_type <> 'update_preimage'),
cur AS (
  SELECT GLAccountHierarchy AS h, ValidityStartDate AS v, HierarchyNode AS node,
         NULLIF(ParentNode, '') AS parent, NodeType, GLAccount, ValidityEndDate
  FROM r WHERE rn = 1 AND _change_type <> 'delete'),
walk(h, v, node, parent, path, status) AS (
  SELECT h, v, node, parent, [node], CASE WHEN parent IS NULL THEN 'root' ELSE 'open' END FROM cur
  UNION ALL
  SELECT w.h, w.v, w.node, c.parent, list_prepend(c.node, w.path),
         CASE WHEN list_contains(w.path, c.node) THEN 'cycle'
              WHEN c.parent IS NULL THEN 'root' ELSE 'open' END
  FROM walk w JOIN cur c ON c.h = w.h AND c.v IS NOT DISTINCT FROM w.v AND c.node = w.parent
  WHERE w.status = 'open'),
resolved AS (
  SELECT h, v, node,
         CASE WHEN bool_or(status = 'root') THEN 'root'
              WHEN bool_or(status = 'cycle') THEN 'cycle' ELSE 'missing_parent' END AS status,
         max(path) FILTER (WHERE status = 'root') AS path
  FROM walk GROUP BY h, v, node)
"""

GL_HIERARCHY_FLATTEN_SQL = _WALK_SQL + """
SELECT h AS GLAccountHierarchy, v AS ValidityStartDate, node AS HierarchyNode,
       path[1] AS root_node, CAST(len(path) - 1 AS INTEGER) AS depth, path
FROM resolved WHERE status = 'root'
"""

GL_HIERARCHY_INTEGRITY_SQL = _WALK_SQL + """
SELECT h AS GLAccountHierarchy, v AS ValidityStartDate, node AS HierarchyNode, status AS issue
FROM resolved WHERE status <> 'root'
"""

GL_BALANCE_ROLLUP_SQL = _WALK_SQL + """,
jr AS (
  SELECT *, row_number() OVER (
    PARTITION BY CompanyCode, FiscalYear, AccountingDocument, LedgerGLLineItem
    ORDER BY _commit_version DESC, _commit_timestamp DESC,
             CASE _change_type WHEN 'delete' THEN 3 WHEN 'update_postimage' THEN 2
                               WHEN 'insert' THEN 1 ELSE 0 END DESC) AS rn
  FROM journal_entry_cdc
  WHERE _quality_ak IS NOT DISTINCT FROM '' AND _change_type <> 'update_preimage'),
lines AS (
  SELECT GLAccount, TRY_CAST(TRY_STRPTIME(PostingDate, '%Y-%m-%d') AS DATE) AS d,
         AmountInCompanyCodeCurrency AS amt
  FROM jr WHERE rn = 1 AND _change_type <> 'delete'),
leaves AS (
  SELECT r.h, r.v, r.path, c.GLAccount,
         TRY_CAST(TRY_STRPTIME(c.v, '%Y-%m-%d') AS DATE) AS from_d,
         TRY_CAST(TRY_STRPTIME(c.ValidityEndDate, '%Y-%m-%d') AS DATE) AS to_d
  FROM resolved r JOIN cur c ON c.h = r.h AND c.v IS NOT DISTINCT FROM r.v AND c.node = r.node
  WHERE r.status = 'root' AND c.NodeType = 'A'),
matched AS (
  SELECT l.h, l.v, unnest(l.path) AS anc, x.amt
  FROM leaves l JOIN lines x ON x.GLAccount = l.GLAccount AND x.d BETWEEN l.from_d AND l.to_d)
SELECT h AS GLAccountHierarchy, v AS ValidityStartDate, anc AS HierarchyNode,
       count(*) AS lines, CAST(sum(amt) AS DECIMAL(28, 2)) AS balance
FROM matched GROUP BY ALL
"""
