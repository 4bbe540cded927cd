"""Reports for finance and for data owners: monthly actuals, change history and open issues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.functions.text import quoted
from lakeaudit.operators import cdc
from lakeaudit.operators.hierarchy import current_lines
from lakeaudit.operators.quality import clean_rows, open_issues
from lakeaudit.sources.lake import KeyRegistry, Lake

AMOUNT = "AmountInCompanyCodeCurrency"


def posting_month() -> Column:
    """Month (``yyyy-MM``) of the posting date, NULL where that is no valid ``yyyy-MM-dd`` date."""
    date = F.col("PostingDate")
    valid = date.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(date, "yyyy-MM-dd").isNotNull()
    return F.when(valid, F.substring(date, 1, 7)).alias("posting_month")


def monthly_actuals(lines: DataFrame, texts: DataFrame, language: str = "NL") -> DataFrame:
    """Current journal lines summed per company, month, account and currency.

    The month is NULL where the posting date is no valid ``yyyy-MM-dd`` date. The account's name
    comes from the first chart of accounts that has a text in ``language``; names meet the sums,
    not the lines.
    """
    sums = lines.groupBy("CompanyCode", posting_month(), "GLAccount", "CompanyCodeCurrency").agg(F.count(F.lit(1)).alias("line_count"), F.sum(AMOUNT).cast("decimal(28,2)").alias("amount"))
    names = (
        texts.where(F.col("Language") == language)
        .groupBy("GLAccount")
        .agg(F.min(F.struct("ChartOfAccounts", "GLAccountName"))["GLAccountName"].alias("account_name"))
    )
    return sums.join(names, "GLAccount", "left").select(
        "CompanyCode", "posting_month", "GLAccount", "CompanyCodeCurrency", "account_name", "line_count", "amount"
    )


def actuals_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Monthly actuals of the clean journal with Dutch account names."""
    lake = Lake(spark, lake_dir)
    registry = KeyRegistry(lake.table("key_registry"))
    journal, text = registry.entry("journalentry"), registry.entry("glaccounttext")
    columns = ["CompanyCode", "PostingDate", "GLAccount", "CompanyCodeCurrency", AMOUNT]
    lines = current_lines(lake.table(journal.source_table), journal.primary_key, columns)
    return monthly_actuals(lines, cdc.latest_changes(lake.table(text.source_table), text.primary_key))


def restated_actuals(journal: DataFrame, keys: Sequence[str], before: str, after: str) -> DataFrame:
    """How the monthly actuals moved between two reporting dates (ingest dates, inclusive).

    Lines are the clean journal's current state at each date, grouped by company, month and
    currency. A line that moved to another group is removed from the one and added to the other. Only
    groups in which a line was added, removed or changed its amount are returned.
    """
    group = F.struct("CompanyCode", posting_month(), "CompanyCodeCurrency").alias("group")
    lines = clean_rows(journal).select(
        *[quoted(k) for k in keys], *cdc.CDC_COLUMNS, group, F.col(AMOUNT).alias("amount")
    )
    then_known, now_known = (F.col(cdc.INGEST) <= day for day in (before, after))
    states = cdc.states_at(lines, keys, {"then": then_known, "now": now_known}, ["group", "amount"])
    then, now = F.col("then"), F.col("now")

    def part(side: Column, was: bool, is_now: bool) -> Column:
        amounts = [F.when(F.lit(was), then["amount"]).alias("before"), F.when(F.lit(is_now), now["amount"]).alias("after")]
        return F.struct(side["group"].alias("group"), F.lit(was).alias("was"), F.lit(is_now).alias("is_now"), *amounts)

    stayed = then["group"] == now["group"]
    parts = F.when(stayed, F.array(part(now, True, True))).otherwise(F.array(part(then, True, False), part(now, False, True)))
    was, is_now = F.col("was"), F.col("is_now")
    return (
        states.select(F.inline(parts))
        .where(F.col("group").isNotNull())
        .groupBy("group.CompanyCode", "group.posting_month", "group.CompanyCodeCurrency")
        .agg(
            F.count_if(~was).alias("lines_added"),
            F.count_if(~is_now).alias("lines_removed"),
            F.count_if(was & is_now & ~F.col("before").eqNullSafe(F.col("after"))).alias("lines_changed"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(f"amount_{c}") for c in ("before", "after")],
        )
        .where(F.col("lines_added") + F.col("lines_removed") + F.col("lines_changed") > 0)
    )


def restated_report(
    spark: SparkSession, lake_dir: str, before: str = "2026-06-30", after: str = "2026-09-30"
) -> DataFrame:
    """Monthly actuals that moved between the reporting dates of two quarters."""
    lake = Lake(spark, lake_dir)
    entry = KeyRegistry(lake.table("key_registry")).entry("journalentry")
    return restated_actuals(lake.table(entry.source_table), entry.primary_key, before, after)


def history_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every state of each commitment item with the period in which it held."""
    lake = Lake(spark, lake_dir)
    entry = KeyRegistry(lake.table("key_registry")).entry("commitmentitem")
    return cdc.history(lake.table(entry.source_table), entry.primary_key)


def open_issues_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Journal keys whose newest change is still quarantined."""
    lake = Lake(spark, lake_dir)
    entry = KeyRegistry(lake.table("key_registry")).entry("journalentry")
    return open_issues(lake.table(entry.source_table), entry.primary_key)


_RANK_SQL = """CASE _change_type WHEN 'delete' THEN 3 WHEN 'update_postimage' THEN 2
                               WHEN 'insert' THEN 1 ELSE 0 END"""

ACTUALS_BY_MONTH_SQL = f"""
WITH j AS (
  SELECT *, row_number() OVER (PARTITION BY CompanyCode, FiscalYear, AccountingDocument, LedgerGLLineItem
                               ORDER BY _commit_version DESC, _commit_timestamp DESC, {_RANK_SQL} DESC) AS rn
  FROM journal_entry_cdc WHERE _quality_ak = '' AND _change_type <> 'update_preimage'),
t AS (
  SELECT *, row_number() OVER (PARTITION BY ChartOfAccounts, GLAccount, Language
                               ORDER BY _commit_version DESC, _commit_timestamp DESC, {_RANK_SQL} DESC) AS rn
  FROM gl_account_text_cdc WHERE _change_type <> 'update_preimage'),
n AS (
  SELECT GLAccount, GLAccountName FROM t WHERE rn = 1 AND _change_type <> 'delete' AND Language = 'NL'
  QUALIFY row_number() OVER (PARTITION BY GLAccount ORDER BY ChartOfAccounts) = 1)
SELECT CompanyCode,
       CASE WHEN regexp_full_match(PostingDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND TRY_CAST(PostingDate AS DATE) IS NOT NULL THEN PostingDate[1:7] END AS posting_month,
       j.GLAccount, CompanyCodeCurrency, any_value(GLAccountName) AS account_name,
       count(*) AS line_count, sum(AmountInCompanyCodeCurrency)::DECIMAL(28,2) AS amount
FROM j LEFT JOIN n ON n.GLAccount = j.GLAccount
WHERE rn = 1 AND _change_type <> 'delete'
GROUP BY 1, 2, 3, 4
"""

SILVER_HISTORY_SQL = f"""
WITH c AS (
  SELECT * FROM commitment_item_cdc WHERE _change_type <> 'update_preimage'
  QUALIFY row_number() OVER (
    PARTITION BY FinancialManagementArea, FinMgmtAreaFiscalYear, CommitmentItem, ValidityStartDate, _commit_version
    ORDER BY _commit_timestamp DESC, {_RANK_SQL} DESC) = 1),
h AS (
  SELECT *, lead(_commit_timestamp) OVER (
    PARTITION BY FinancialManagementArea, FinMgmtAreaFiscalYear, CommitmentItem, ValidityStartDate
    ORDER BY _commit_version) AS valid_to FROM c)
SELECT FinancialManagementArea, FinMgmtAreaFiscalYear, CommitmentItem, ValidityStartDate, ValidityEndDate,
       CommitmentItemName, CommitmentItemCategory, FinancialTransactionType, IsStatisticalItem,
       _commit_version, _commit_timestamp AS valid_from, valid_to
FROM h WHERE _change_type <> 'delete'
"""

OPEN_ISSUES_SQL = """
WITH r AS (
  SELECT *, _quality_ak IS DISTINCT FROM '' AS issue,
         max(_commit_version) OVER (PARTITION BY CompanyCode, FiscalYear, AccountingDocument, LedgerGLLineItem) AS newest
  FROM journal_entry_cdc WHERE _change_type <> 'update_preimage')
SELECT CompanyCode, FiscalYear, AccountingDocument, LedgerGLLineItem, count(*) AS issue_rows,
       min(_dt_ingest) AS first_ingest, max(_dt_ingest) AS last_ingest
FROM r WHERE issue GROUP BY 1, 2, 3, 4 HAVING bool_or(_commit_version = newest)
"""

ACTUALS_RESTATED_SQL = f"""
WITH d(moment, day) AS (VALUES ('b', '2026-06-30'), ('a', '2026-09-30')),
s AS (
  SELECT moment, CompanyCode, FiscalYear, AccountingDocument, LedgerGLLineItem, CompanyCodeCurrency, _change_type,
         CASE WHEN regexp_full_match(PostingDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
               AND TRY_CAST(PostingDate AS DATE) IS NOT NULL THEN PostingDate[1:7] END AS posting_month,
         AmountInCompanyCodeCurrency AS amount
  FROM journal_entry_cdc JOIN d ON _dt_ingest <= day
  WHERE _quality_ak = '' AND _change_type <> 'update_preimage'
  QUALIFY row_number() OVER (PARTITION BY moment, CompanyCode, FiscalYear, AccountingDocument, LedgerGLLineItem
                             ORDER BY _commit_version DESC, _commit_timestamp DESC, {_RANK_SQL} DESC) = 1),
k AS (
  SELECT CompanyCode, posting_month, CompanyCodeCurrency, FiscalYear, AccountingDocument, LedgerGLLineItem,
         bool_or(moment = 'b') AS was, bool_or(moment = 'a') AS is_now,
         max(amount) FILTER (WHERE moment = 'b') AS b, max(amount) FILTER (WHERE moment = 'a') AS a
  FROM s WHERE _change_type <> 'delete' GROUP BY ALL)
SELECT CompanyCode, posting_month, CompanyCodeCurrency,
       count(*) FILTER (WHERE NOT was) AS lines_added, count(*) FILTER (WHERE NOT is_now) AS lines_removed,
       count(*) FILTER (WHERE was AND is_now AND a IS DISTINCT FROM b) AS lines_changed,
       coalesce(sum(b), 0)::DECIMAL(28,2) AS amount_before, coalesce(sum(a), 0)::DECIMAL(28,2) AS amount_after
FROM k GROUP BY 1, 2, 3 HAVING lines_added + lines_removed + lines_changed > 0
"""
