"""Jobs over many tables report a failing table and go on with the others."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeaudit.operators import files
from lakeaudit.plans import maintenance_reports
from lakeaudit.sources import tables


def test_maintenance_reports_the_table_at_fault(spark, sf0001, monkeypatch):
    """One table's profile fails while it runs; every other row is as before."""
    whole = {tuple(r)[:3]: tuple(r) for r in maintenance_reports.database_maintenance_report(spark, sf0001, ("bronze",)).collect()}
    broken = sorted(whole)[0][1]
    profile = files.table_file_profile

    def failing(listing, log, targets):
        fails = F.when(F.col("table_name") == broken, F.raise_error(F.lit("no such disk")).cast("bigint"))
        return profile(listing, log, targets).withColumn("live_files", F.coalesce(fails, F.col("live_files")))

    monkeypatch.setattr(files, "table_file_profile", failing)
    rows = maintenance_reports.database_maintenance_report(spark, sf0001, ("bronze",)).collect()
    assert len(rows) == len(whole)
    for r in rows:
        if (r["table_name"], r["step"]) == (broken, "profile"):
            assert r["status"] == "error" and "no such disk" in r["error"] and r["files"] is None
        else:
            assert tuple(r) == whole[tuple(r)[:3]]
