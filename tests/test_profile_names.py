"""Profiles, approximate counts against exact ones, snake_case names, required fields."""

from __future__ import annotations

import pytest

from table_rows import duck
from lakeaudit.plans import cdc_reports
from lakeaudit.sources.lake import CDC_TABLES

NAMES = [
    ("CostCenter", "cost_center"),
    ("IsStatisticalItem", "is_statistical_item"),
    ("ChartOfAccounts", "chart_of_accounts"),
    ("GLAccountHierarchy", "gl_account_hierarchy"),
    ("LedgerGLLineItem", "ledger_gl_line_item"),
    ("WBSElement", "wbs_element"),
    ("FinMgmtAreaFiscalYear", "fin_mgmt_area_fiscal_year"),
    ("_dt_ingest", "_dt_ingest"),
]


def test_null_profile_matches_sql(spark, odd_dir):
    got = {(r["table_name"], r["column_name"]): (r["pos"], r["rows"], r["null_count"], r["blank_count"])
           for r in cdc_reports.null_profile_report(spark, odd_dir).collect()}
    con = duck(odd_dir, list(CDC_TABLES))
    for t in CDC_TABLES:
        cols = con.sql(f"DESCRIBE {t}").fetchall()
        for i, (c, typ, *_rest) in enumerate(cols):
            blank = f"count(*) FILTER (WHERE regexp_full_match(\"{c}\", '[ \\t\\r\\n]*'))" if typ == "VARCHAR" else "NULL"
            exp = con.sql(f'SELECT count(*), count(*) FILTER (WHERE "{c}" IS NULL), {blank} FROM {t}').fetchall()[0]
            assert got[(t, c)] == (i + 1, *exp), (t, c)


def test_approx_counts_within_five_percent(spark, sf001):
    approx = {(r["table_name"], r["column_name"]): r["approx_distinct"] for r in cdc_reports.approx_profile_report(spark, sf001).collect()}
    con = duck(sf001, list(CDC_TABLES))
    for (t, c), a in approx.items():
        exact = con.sql(f'SELECT count(DISTINCT "{c}") FROM {t}').fetchall()[0][0]
        assert abs(a - exact) <= 0.05 * exact + 1e-9, (t, c, a, exact)
    keys = {r["table_name"]: r["approx_distinct_keys"] for r in cdc_reports.approx_key_cardinality_report(spark, sf001).collect()}
    exact_keys = con.sql(
        "SELECT count(*) FROM (SELECT DISTINCT CompanyCode, FiscalYear, AccountingDocument, LedgerGLLineItem FROM journal_entry_cdc)"
    ).fetchall()[0][0]
    assert abs(keys["journal_entry_cdc"] - exact_keys) <= 0.05 * exact_keys


def test_heavy_hitters(spark, odd_dir):
    got = {r["CompanyCode"]: r["share"] for r in cdc_reports.hot_company_codes(spark, odd_dir).collect()}
    shares = duck(odd_dir, ["journal_entry_cdc"]).sql(
        "SELECT CompanyCode, count(*) / sum(count(*)) OVER () FROM journal_entry_cdc GROUP BY 1"
    ).fetchall()
    for code, share in shares:
        if share >= 0.05:
            assert abs(got[code] - share) <= 0.005
        if share < 0.04:
            assert code not in got


def test_snake_case_identifiers(spark, odd_dir):
    rows = cdc_reports.snake_case_registry_keys(spark, odd_dir).collect()
    assert ("commitmentitem", 2, "FinMgmtAreaFiscalYear", "fin_mgmt_area_fiscal_year") in [tuple(r) for r in rows]
