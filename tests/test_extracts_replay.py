"""Change feeds from two extracts, states at several moments and the release of quarantined repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeaudit.operators import cdc
from lakeaudit.operators import quality as q

EXTRACT = "Name string, Year int, Amount double"
RUN = q.RunInfo("bronze", "plans", "job", "run")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_feed_turns_the_old_extract_into_the_new(spark):
    old = [("a", 1, 1.0), ("a", None, 2.0), (None, 1, 3.0), ("b", 1, None), ("c", 1, 5.0), ("c ", 1, 6.0)]
    new = [("a", 1, 1.0), ("a", None, 2.5), (None, 1, 3.0), ("b", 1, 4.0), ("c ", 1, None), (None, None, None)]
    new_df = spark.createDataFrame(new, EXTRACT)
    feed = cdc.changes_between(spark.createDataFrame(old, EXTRACT).select("Amount", "Year", "Name"), new_df, ["Name", "Year"])
    assert feed.columns == ["Name", "Year", "Amount", "_change_type"]
    found = [tuple(r) for r in feed.collect()]
    taken = {r[:3] for r in found if r[3] in ("delete", "update_preimage")}
    given = {r[:3] for r in found if r[3] in ("insert", "update_postimage")}
    assert taken == set(old) - set(new) and given == set(new) - set(old)
    assert {r[3]: r[:2] for r in found if r[3] in ("insert", "delete")} == {"insert": (None, None), "delete": ("c", 1)}
    assert cdc.changes_between(new_df, new_df, ["Name", "Year"]).count() == 0


def test_extracts_with_repeated_keys_or_other_columns_fail(spark):
    once = spark.createDataFrame([("a", 1, 1.0)], EXTRACT)
    for pair in ((once, once.unionAll(once)), (once.unionAll(once), once)):
        with pytest.raises(Exception, match="repeats the key"):
            cdc.changes_between(*pair, ["Name", "Year"]).collect()
    with pytest.raises(ValueError, match="Amount"):
        cdc.changes_between(once.drop("Amount"), once, ["Name", "Year"])


def changes(spark, *given):
    """Flagged change rows made up for the tests: key, value, change type, version, flag."""
    df = spark.createDataFrame(list(given), "Plan string, Value string, _change_type string, _commit_version long, _quality_ak string")
    return df.withColumns({
        "_commit_timestamp": F.lit("2026-01-01 00:00:00.123456").cast("timestamp_ntz"),
        "_dt_ingest": F.lit("2026-01-01"), "row_sha2": F.lit("r"), "ak_sha2": F.lit("k"),
    })


def test_states_at_two_moments(spark):
    df = changes(spark, ("a", "1", "insert", 1, ""), ("a", "2", "update_postimage", 3, ""), ("b", "1", "insert", 1, ""),
                 ("b", "1", "delete", 2, ""), ("c", None, "insert", 3, ""))
    version = F.col("_commit_version")
    got = cdc.states_at(df, ["Plan"], {"early": version <= 1, "late": version <= 3}, ["Value"])
    assert {r[0]: (r[1] and r[1][0], r[2] and r[2][0]) for r in got.collect()} == {"a": ("1", "2"), "b": ("1", None), "c": (None, None)}
    assert got.where("Plan = 'c' AND early IS NULL AND late IS NOT NULL").count() == 1
