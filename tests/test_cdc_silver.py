"""CDC reduction and silver tables: SQL oracles, laws of snapshot and merge, key registry."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from table_rows import bag, duck
from lakeaudit.operators import cdc
from lakeaudit.plans import cdc_reports
from lakeaudit.sources.lake import CDC_TABLES, KeyRegistry, Lake, TableNotFound, cdc_source

KEYS = ["FinancialManagementArea", "FinMgmtAreaFiscalYear", "CommitmentItem", "ValidityStartDate"]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_latest_by_key_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = cdc_reports.latest_by_key_report(spark, d).collect()
    expected = duck(d, ["commitment_item_cdc"]).sql(cdc_reports.CDC_LATEST_BY_KEY_SQL).fetchall()
    assert bag(got) == bag(expected)


@pytest.mark.parametrize(
    "fn,sql",
    [
        (cdc_reports.change_counts_report, cdc_reports.CDC_CHANGE_COUNTS_SQL),
        (cdc_reports.late_changes_report, cdc_reports.CDC_LATE_CHANGES_SQL),
        (cdc_reports.key_version_counts_report, cdc_reports.CDC_KEY_VERSION_COUNTS_SQL),
        (cdc_reports.source_scan, cdc_reports.CDC_SOURCE_SCAN_SQL),
        (cdc_reports.deleted_keys_report, cdc_reports.CDC_DELETED_KEYS_SQL),
        (cdc_reports.snapshot_report, cdc_reports.CDC_SNAPSHOT_AS_OF_SQL),
        (cdc_reports.required_fields_report, cdc_reports.REQUIRED_FIELDS_AUDIT_SQL),
        (cdc_reports.snake_case_registry_keys, cdc_reports.SNAKE_CASE_IDENTIFIERS_SQL),
        (cdc_reports.hot_company_codes, cdc_reports.HOT_KEY_REPORT_SQL),
        (cdc_reports.registry_key_audit, cdc_reports.REGISTRY_KEY_AUDIT_SQL),
        (cdc_reports.null_profile_report, cdc_reports.COLUMN_NULL_PROFILE_SQL),
        (cdc_reports.snake_case_journal, cdc_reports.SNAKE_CASE_COLUMNS_SQL),
    ],
)
def test_cdc_reports_match_sql(spark, odd_dir, fn, sql):
    got = fn(spark, odd_dir).collect()
    assert bag(got) == bag(duck(odd_dir, list(CDC_TABLES) + ["key_registry"]).sql(sql).fetchall())


def test_snapshot_after_every_commit_equals_latest(spark, odd_dir):
    df = Lake(spark, odd_dir).table("commitment_item_cdc")
    late = cdc.snapshot_as_of(df, KEYS, dt.datetime(2999, 1, 1))
    assert bag(late.collect()) == bag(cdc.latest_changes(df, KEYS).collect())
    early = cdc.snapshot_as_of(df, KEYS, dt.datetime(2025, 12, 31, 23, 59, 59, 999999))
    assert early.where(F.col("_commit_timestamp") > F.lit("2025-12-31 23:59:59.999999").cast("timestamp_ntz")).count() == 0


def test_deleted_keys_are_exactly_the_dropped_keys(spark, odd_dir):
    df = Lake(spark, odd_dir).table("commitment_item_cdc")
    all_keys = cdc.latest_changes(df, KEYS, keep_deletes=True).select(*KEYS)
    kept = cdc.latest_changes(df, KEYS).select(*KEYS)
    deleted = cdc.deleted_keys(df, KEYS).select(*KEYS)
    assert bag(all_keys.exceptAll(kept).collect()) == bag(deleted.collect())


def test_tie_break_prefers_delete_then_postimage(spark):
    ts = dt.datetime(2025, 1, 1)
    rows = [
        ("k", "v1", "insert", 5, ts, "2025-01-01"),
        ("k", "v2", "update_postimage", 5, ts, "2025-01-01"),
        ("k", "v0", "update_preimage", 9, ts, "2025-01-01"),
        ("j", "a", "insert", 1, ts, "2025-01-01"),
        ("j", "b", "delete", 1, ts, "2025-01-01"),
        (None, "n", "insert", 1, ts, "2025-01-01"),
    ]
    df = spark.createDataFrame(rows, "k string, v string, _change_type string, _commit_version bigint, _commit_timestamp timestamp_ntz, _dt_ingest string")
    assert bag(cdc.latest_changes(df, ["k"]).select("k", "v").collect()) == bag([("k", "v2"), (None, "n")])


def test_source_scan_resolves_and_fails_with_the_name(spark, odd_dir):
    lake = Lake(spark, odd_dir)
    reg = KeyRegistry(lake.table("key_registry"))
    assert cdc_source(lake, reg, "commitmentitem").count() == lake.table("commitment_item_cdc").count()
    with pytest.raises(TableNotFound, match="funds_center_cdc"):
        cdc_source(lake, reg, "fundscenter")
    with pytest.raises(TableNotFound, match="nosuchtable"):
        cdc_source(lake, reg, "nosuchtable")


def test_registry_key_audit(spark, odd_dir):
    rows = {(r["table_name"], r["pos"]): r for r in cdc_reports.registry_key_audit(spark, odd_dir).collect()}
    assert rows[("fundscenter", 1)]["table_exists"] is False
    assert rows[("fundscenter", 1)]["null_count"] is None
    ci = rows[("commitmentitem", 1)]
    assert ci["present"] is True
    expected = duck(odd_dir, ["commitment_item_cdc"]).sql(
        "SELECT count(*) FILTER (WHERE FinancialManagementArea IS NULL) FROM commitment_item_cdc"
    ).fetchall()[0][0]
    assert ci["null_count"] == expected


def test_unpaired_images_match_sql(spark, odd_dir):
    got = cdc_reports.unpaired_images_report(spark, odd_dir).collect()
    expected = duck(odd_dir, ["journal_entry_cdc"]).sql(cdc_reports.CDC_UNPAIRED_IMAGES_SQL).fetchall()
    assert bag(got) == bag(expected)
