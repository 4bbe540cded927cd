"""Actuals, history, open issues and the bucketed silver table against plain SQL."""

from __future__ import annotations

import pytest
from table_rows import bag, duck
from pyspark.sql import functions as F

from lakeaudit.operators import quality as q
from lakeaudit.plans import journal_reports as reports
from lakeaudit.plans import silver_buckets

TABLES = ["journal_entry_cdc", "gl_account_text_cdc", "commitment_item_cdc"]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (reports.actuals_report, reports.ACTUALS_BY_MONTH_SQL),
        (reports.restated_report, reports.ACTUALS_RESTATED_SQL),
        (reports.history_report, reports.SILVER_HISTORY_SQL),
        (reports.open_issues_report, reports.OPEN_ISSUES_SQL),
        (silver_buckets.merge_journal, silver_buckets.SILVER_JOURNAL_SQL),
    ],
)
def test_report_equals_sql(spark, sf001, job, sql):
    assert bag(job(spark, sf001).collect()) == bag(duck(sf001, TABLES).sql(sql).fetchall())


def changes(spark, *rows):
    """Change rows made up for the tests: year, name, change type, version."""
    df = spark.createDataFrame(list(rows), "Year string, Name string, _change_type string, _commit_version long")
    return df.withColumn("_commit_timestamp", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")).withColumn("_dt_ingest", F.lit("2026-01-01"))


def test_flags_with_a_hot_key(spark):
    """A key on half of the rows: the join that flags it is split."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")}
    for name, value in zip(old, ("-1", "16k", "32k"), strict=True):
        spark.conf.set(name, value)
    try:
        key = F.when(F.col("id") % 2 == 0, F.lit(-1)).otherwise(F.col("id"))
        df = q.flag_rows(spark.range(0, 400_000, 1, 8).select(key.alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v")), ["k"])
        counts = {r[q.FLAG]: r["count"] for r in df.groupBy(q.FLAG).count().collect()}
        assert counts == {"": 200_000, q.DUPLICATE_KEY: 200_000}
        df.write.format("noop").mode("overwrite").save()
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
