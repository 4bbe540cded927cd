"""Quarantine laws on generated rows, and key checks on inputs derived from the shared tables."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_rows import bag
from lakeaudit.operators import cdc
from lakeaudit.operators import quality as q
from lakeaudit.sources.lake import Lake

RUN = q.RunInfo("bronze_stg", "events", "job", "run", "dev")
SCHEMA = "k string, v string, _dt_ingest string, _quality_ak string, row_sha2 string, ak_sha2 string"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x,y", None, "z"]),
                          st.sampled_from(["2025-01-01", "2025-01-02"]),
                          st.sampled_from(["", " ", None, "bad", "BAD "])), max_size=12))
def test_quarantine_laws(spark, rows):
    df = spark.createDataFrame([(*r, "r", "k") for r in rows], SCHEMA)
    clean, bad = q.clean_rows(df), q.quarantined_rows(df)
    assert bag(clean.unionAll(bad).collect()) == bag(df.collect())
    assert bag(bad.collect()) == bag(df.exceptAll(clean).collect())
    body = q.body(bad, ["k"], RUN).collect()
    assert all(len(r["column_names"]) == len(r["column_values"]) == 6 for r in body)
    header = q.header(q.stamp_run(bad, RUN)).collect()
    assert sum(r["counted_ak_issues"] for r in header) == sum(1 for r in body if r["_quality_ak"] is not None)


def test_lineitem_key_violations(spark, sf001):
    lineitem = Lake(spark, sf001).table("lineitem")
    flagged = lineitem.withColumn("_dt_ingest", F.date_format("l_shipdate", "yyyy-MM-01"))
    counts = {r[0]: r[1] for r in q.key_violations_by_month(flagged, ["l_orderkey", "l_linenumber"]).groupBy("issue").agg(F.sum("rows")).collect()}
    assert counts == {"duplicate_key": 25953}
    marked = q.flag_rows(lineitem, ["l_orderkey", "l_linenumber"])
    assert marked.where(F.col("_quality_ak") == "").count() == 34047


def test_awkward_event_rows(spark, sf001):
    events = Lake(spark, sf001).table("events")
    rows = events.unionAll(events.where(F.col("event_id") % 97 == 0))
    awkward = rows.select(
        "event_id", "user_id", "event_type",
        F.when(F.col("event_id") % 7 != 0, F.col("value").cast("decimal(18,2)")).alias("amount"),
        F.concat_ws(",", "event_type", "props").alias("note"),
        F.col("ts").cast("date").cast("string").alias("_dt_ingest"),
        F.when(F.col("event_id") % 50 == 0, F.lit(None)).when(F.col("event_id") % 50 == 1, F.lit(" "))
        .when(F.col("event_type") == "error", F.lit("bad_key")).otherwise(F.lit("")).alias("_quality_ak"),
    )
    hashed = awkward.withColumn("row_sha2", q.digest(awkward, awkward.columns)).withColumn("ak_sha2", q.digest(awkward, ["event_id"]))
    assert hashed.count() == 10104
    split = q.split_counts(hashed).first()
    assert (split["clean_rows"], split["quarantined_rows"]) == (7748, 2356)
    header = q.header(q.stamp_run(q.quarantined_rows(hashed), RUN))
    assert header.agg(F.sum("counted_ak_issues")).first()[0] == 2153


def test_event_change_log_latest(spark, sf001):
    events = Lake(spark, sf001).table("events").select(
        "user_id", "event_id", "event_type",
        F.when(F.col("event_type") == "error", "delete").otherwise("insert").alias("_change_type"),
        F.col("ts").alias("_commit_timestamp"), F.col("event_id").alias("_commit_version"),
    )
    # version order follows (ts, event_id); one window over 10,000 test rows
    ordered = events.withColumn(
        "_commit_version", F.row_number().over(Window.orderBy("_commit_timestamp", "event_id")).cast("bigint")
    )
    assert cdc.latest_changes(ordered, ["user_id"]).count() == 120
