"""Physical plans: key-wide steps are partially aggregated first, lineage does not shuffle by key,
scans read only the columns they need, and results hold with one key holding a third of rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeaudit.operators import cdc, files
from lakeaudit.operators import lineage as L
from lakeaudit.operators import quality as q
from lakeaudit.session import broadcast_if_small
from lakeaudit.sources.lake import Lake
from lakeaudit.sources.sql_corpus import scripts_table

JOURNAL_KEYS = ["CompanyCode", "FiscalYear", "AccountingDocument", "LedgerGLLineItem"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_checks_aggregate_before_every_exchange(spark, sf001):
    df = Lake(spark, sf001).table("journal_entry_cdc")
    for p in (plan(q.key_violations_by_month(df, JOURNAL_KEYS)), plan(cdc.latest_changes(df, JOURNAL_KEYS))):
        lines = p.split("\n")
        exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
        assert exchanges
        # every shuffle carries aggregated rows: its input is an aggregate, never raw rows
        for i in exchanges:
            below = lines[i + 1]
            assert "Aggregate(" in below, below
        first = lines[exchanges[-1] + 1]
        assert "partial_" in first, first


def test_key_violation_scan_reads_only_key_and_ingest_columns(spark, sf001):
    df = Lake(spark, sf001).table("journal_entry_cdc")
    scan = [line for line in plan(q.key_violations_by_month(df, JOURNAL_KEYS)).split("\n") if "FileScan" in line][0]
    assert "DocumentItemText" not in scan and "_dt_ingest" in scan


def test_lineage_never_shuffles_by_key(spark, sf001):
    scripts = scripts_table(Lake(spark, sf001).table("sql_scripts"))
    for df in (L.select_items(scripts), L.selected_columns(scripts), L.alias_map(scripts)):
        p = plan(df)
        assert "hashpartitioning" not in p
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_catalog_side_is_broadcast_after_its_size_check(spark, sf001):
    lake = Lake(spark, sf001)
    tables = broadcast_if_small(files.table_objects(lake.table("catalog_objects")), 1000)
    p = plan(files.orphan_files(lake.table("file_listing"), lake.table("commit_log"), tables))
    assert "BroadcastHashJoin" in p and "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_hot_key_holding_a_third_of_rows(spark):
    # Made-up rows for the test: key 'hot' holds a third of 3,000 rows.
    base = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 1000).cast("string"))).alias("k"),
        F.col("id").alias("_commit_version"),
        F.lit("insert").alias("_change_type"),
        F.to_timestamp(F.lit("2025-01-01 00:00:00")).cast("timestamp_ntz").alias("_commit_timestamp"),
        F.concat(F.lit("2025-0"), (F.col("id") % 3 + 1).cast("string"), F.lit("-01")).alias("_dt_ingest"),
    )
    flagged = q.flag_rows(base, ["k"])
    counts = {r[0]: r[1] for r in flagged.groupBy("_quality_ak").count().collect()}
    expected = base.groupBy("k").count()
    dup_rows = expected.where("count > 1").agg(F.sum("count")).first()[0]
    assert counts.get("duplicate_key", 0) == dup_rows
    months = q.key_violations_by_month(base, ["k"]).agg(F.sum("rows")).first()[0]
    assert months == dup_rows
    latest = {r["k"]: r["_commit_version"] for r in cdc.latest_changes(base, ["k"]).collect()}
    assert latest["hot"] == 2997
