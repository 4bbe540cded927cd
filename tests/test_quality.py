"""Quarantine, packing, header and key checks: examples, laws over the odd tables, SQL oracles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_rows import bag, duck
from lakeaudit.operators import quality as q
from lakeaudit.plans import quality_reports as r
from lakeaudit.sources.lake import Lake

RUN = q.RunInfo("bronze_stg", "gl_hierarchy_node_cdc", "nightly", "r-1", "test")


def test_header_counts_per_group(spark):
    run = ("bronze", "funds", "nightly", "r-7", "test")
    days = [("2025-03-01", None), ("2025-03-01", None), ("2025-03-01", "null_key"), ("2025-03-02", "null_key"), ("2025-03-02", " null_key")]
    schema = "schema string, from_table string, job_id string, run_id string, environment string, _dt_ingest string, _quality_ak string"
    out = q.header(spark.createDataFrame([(*run, *d) for d in days], schema))
    # A NULL flag is a group without a flag to count; padded flags are kept apart.
    assert bag(out.collect()) == bag([
        (*run, "2025-03-01", None, 0),
        (*run, "2025-03-01", "null_key", 1),
        (*run, "2025-03-02", "null_key", 1),
        (*run, "2025-03-02", " null_key", 1),
    ])


@pytest.fixture(scope="module")
def awkward(spark):
    # Made-up rows for the test: NULLs, embedded commas and line breaks, a repeated row,
    # NULL, blank and padded flags.
    rows = [
        ("H1", "000001", "2025-01-01", "a,b", None, "2025-01-02", "", "r1", "k1"),
        ("H1", "000001", "2025-01-01", "a,b", None, "2025-01-02", "", "r1", "k1"),
        ("H1", "000002", None, "line\nbreak", 3, "2025-01-02", "null_key", "r2", "k2"),
        ("H1", "000002", None, "line\nbreak", 3, "2025-01-02", "null_key", "r2", "k2"),
        ("H2", "000003", "2025-01-01", None, 4, "2025-01-03", None, "r3", "k3"),
        ("H2", "000004", "2025-01-01", "x", 5, "2025-01-03", " ", "r4", "k4"),
        ("H2", "000005", "2025-01-01", "y", 6, "2025-01-03", "DUPLICATE_KEY ", "r5", "k5"),
    ]
    schema = (
        "GLAccountHierarchy string, HierarchyNode string, ValidityStartDate string, note string, "
        "job_id int, _dt_ingest string, _quality_ak string, row_sha2 string, ak_sha2 string"
    )
    return spark.createDataFrame(rows, schema)


def test_clean_and_quarantine_partition_the_bag(awkward):
    clean = q.clean_rows(awkward)
    bad = q.quarantined_rows(awkward)
    assert clean.count() == 2
    assert bag(clean.unionAll(bad).collect()) == bag(awkward.collect())
    assert bag(bad.collect()) == bag(awkward.exceptAll(clean).collect())


def test_body_packs_one_element_per_column(awkward):
    ak = ["GLAccountHierarchy", "HierarchyNode", "ValidityStartDate"]
    body = q.body(q.quarantined_rows(awkward), ak, RUN)
    assert body.columns == list(q.BODY_COLUMNS)
    rows = body.collect()
    assert len(rows) == 5
    for row in rows:
        assert len(row["column_values"]) == len(row["column_names"]) == len(awkward.columns)
        assert len(row["ak_keys_values"]) == 3
        assert row["job_id"] == RUN.job_id
    null_key = [r for r in rows if r["_quality_ak"] == "null_key"][0]
    assert null_key["ak_keys_values"] == ["H1", "000002", None]
    assert null_key["column_values"][3] == "line\nbreak"
    # the payload column named job_id keeps its own value in the packed values
    assert null_key["column_values"][4] == "3"


def test_header_null_flag_group_reports_zero(awkward):
    h = q.header(q.stamp_run(q.quarantined_rows(awkward), RUN))
    by_flag = {r["_quality_ak"]: r["counted_ak_issues"] for r in h.collect()}
    assert by_flag[None] == 0
    assert by_flag["null_key"] == 2
    assert by_flag[" "] == 1 and by_flag["DUPLICATE_KEY "] == 1


def test_body_restore_round_trips_quarantine(spark, odd_dir):
    df = Lake(spark, odd_dir).table("journal_entry_cdc")
    ak = ["CompanyCode", "FiscalYear", "AccountingDocument", "LedgerGLLineItem"]
    restored = q.body_restore(q.body(q.quarantined_rows(df), ak, RUN), df.schema)
    assert restored.schema == df.schema
    assert restored.exceptAll(q.quarantined_rows(df)).count() == 0
    assert q.quarantined_rows(df).exceptAll(restored).count() == 0


def test_body_long_has_one_row_per_column(spark, odd_dir):
    df = Lake(spark, odd_dir).table("journal_entry_cdc")
    body = q.body(q.quarantined_rows(df), ["CompanyCode"], RUN)
    long = q.body_long(body)
    assert long.count() == body.count() * len(df.columns)
    assert long.agg(F.min("pos"), F.max("pos")).first() == (1, len(df.columns))


def test_text_forms(spark):
    df = spark.sql(
        "SELECT CAST(-12.3 AS DECIMAL(18,2)) d, CAST('2025-01-02 03:04:05.120000' AS TIMESTAMP_NTZ) t, "
        "CAST('2025-01-02 03:04:05' AS TIMESTAMP_NTZ) t0, 2025 i, CAST(NULL AS STRING) s"
    )
    packed = q.pack_row(df.withColumn("row_sha2", F.lit("x"))).first()["column_values"]
    assert packed[:5] == ["-12.30", "2025-01-02 03:04:05.12", "2025-01-02 03:04:05", "2025", None]


def test_flag_rows_matches_window_definition(spark, odd_dir):
    lake = Lake(spark, odd_dir)
    keys = ["FinancialManagementArea", "FinMgmtAreaFiscalYear", "CommitmentItem", "ValidityStartDate"]
    flagged = q.flag_rows(lake.table("commitment_item_cdc"), keys)
    con = duck(odd_dir, ["commitment_item_cdc"])
    expected = con.sql(
        """SELECT *, CASE WHEN FinancialManagementArea IS NULL OR FinMgmtAreaFiscalYear IS NULL
                 OR CommitmentItem IS NULL OR ValidityStartDate IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY FinancialManagementArea, FinMgmtAreaFiscalYear,
                 CommitmentItem, ValidityStartDate) > 1 THEN 'duplicate_key' ELSE '' END
           FROM commitment_item_cdc"""
    ).fetchall()
    got = flagged.drop("row_sha2", "ak_sha2").collect()
    assert bag(got) == bag(expected)
    # digests: equal exactly when the key (or row) is equal
    pairs = flagged.select(F.struct(*keys).alias("k"), "ak_sha2").distinct()
    assert pairs.groupBy("ak_sha2").count().where("count > 1").count() == 0
    assert pairs.groupBy("k").count().where("count > 1").count() == 0
    rows = flagged.select(F.struct(*lake.table("commitment_item_cdc").columns).alias("r"), "row_sha2").distinct()
    assert rows.groupBy("row_sha2").count().where("count > 1").count() == 0
    assert flagged.where(F.length("ak_sha2") != 64).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_key_violations_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = r.key_violations_report(spark, d).collect()
    expected = duck(d, ["journal_entry_cdc"]).sql(r.KEY_VIOLATIONS_BY_MONTH_SQL).fetchall()
    assert bag(got) == bag(expected)


@pytest.mark.parametrize(
    "fn,sql",
    [
        (r.journal_header, r.DQ_HEADER_SQL),
        (r.split_counts_report, r.DQ_SPLIT_COUNTS_SQL),
        (r.flag_histogram_report, r.DQ_FLAG_HISTOGRAM_SQL),
        (r.issue_rate_report, r.DQ_ISSUE_RATE_BY_DAY_SQL),
        (r.exact_duplicates_report, r.DQ_EXACT_DUPLICATES_SQL),
        (r.duplicate_key_groups_report, r.DQ_DUPLICATE_KEY_GROUPS_SQL),
        (r.clean_journal_rows, r.DQ_CLEAN_ROWS_SQL),
        (r.quarantined_journal_rows, r.DQ_QUARANTINE_SQL),
        (r.journal_stamped_rows, r.DQ_STAMP_RUN_SQL),
        (r.journal_packed_rows, r.DQ_PACK_ROW_SQL),
        (r.journal_packed_keys, r.DQ_PACK_KEYS_SQL),
        (r.journal_body, r.DQ_BODY_SQL),
        (r.journal_body_long, r.DQ_BODY_LONG_SQL),
        (r.journal_body_restore, r.DQ_BODY_RESTORE_SQL),
        (r.key_digest_report, r.AK_HASH_CONSISTENCY_SQL),
    ],
)
def test_reports_match_sql_on_odd_tables(spark, odd_dir, fn, sql):
    got = fn(spark, odd_dir).collect()
    expected = duck(odd_dir, ["journal_entry_cdc", "gl_hierarchy_node_cdc"]).sql(sql).fetchall()
    assert bag(got) == bag(expected)


def test_key_digest_consistency_finds_both_issues(spark):
    # Made-up digests for the test: one digest on two keys, one key with two digests.
    rows = [("a", "1", "d1"), ("b", "1", "d1"), ("c", "1", "d2"), ("c", "1", "d3"), (None, "1", "d4")]
    df = spark.createDataFrame(rows, "k1 string, k2 string, ak_sha2 string")
    out = {(r["issue"], r["ak_sha2"], tuple(r["ak_keys_values"] or ()), r["n"]) for r in q.key_digest_consistency(df, ["k1", "k2"]).collect()}
    assert out == {("shared_digest", "d1", (), 2), ("unstable_digest", None, ("c", "1"), 2)}


def test_require_columns_names_missing(spark, awkward):
    with pytest.raises(ValueError, match="nope"):
        q.body(awkward, ["nope"], RUN)


def test_filters_and_packing_do_not_shuffle(spark, sf001):
    df = Lake(spark, sf001).table("journal_entry_cdc")
    for plan_df in (q.clean_rows(df), q.quarantined_rows(df), q.body(q.quarantined_rows(df), ["CompanyCode"], RUN)):
        plan = plan_df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
