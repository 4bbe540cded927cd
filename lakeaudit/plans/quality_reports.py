"""Data-quality reports over the finance bronze lake.

Each function takes a session and the lake folder and returns a lazy DataFrame. The journal
feed (registry entry ``journalentry``) is the flagged table most reports read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.operators import quality as q
from lakeaudit.sources.lake import KeyRegistry, Lake

JOURNAL = "journalentry"
COMMITMENT_ITEM = "commitmentitem"
REGISTRY = "key_registry"

# Run values of the standard quarantine run of the journal feed (job parameters).
DEFAULT_RUN = q.RunInfo(
    schema="bronze_stg",
    from_table="journal_entry_cdc",
    job_id="test12345",
    run_id="test12345",
    environment="dev",
)


def _journal(spark: SparkSession, lake_dir: str):
    lake = Lake(spark, lake_dir)
    entry = KeyRegistry(lake.table(REGISTRY)).entry(JOURNAL)
    return lake.table(entry.source_table), list(entry.primary_key)


def key_violations_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows breaking the journal's alternate-key rule per ingest month and issue.

    The stored flag is ignored: every row is re-flagged by its registered key.
    """
    df, ak = _journal(spark, lake_dir)
    return q.key_violations_by_month(df, ak)


KEY_VIOLATIONS_BY_MONTH_SQL = """
WITH k AS (
  SELECT substr(_dt_ingest, 1, 7) AS month,
         CompanyCode IS NULL OR FiscalYear IS NULL OR AccountingDocument IS NULL
           OR LedgerGLLineItem IS NULL AS has_null,
         count(*) OVER (PARTITION BY CompanyCode, FiscalYear, AccountingDocument, LedgerGLLineItem) AS n
  FROM journal_entry_cdc
)
SELECT month,
       CASE WHEN has_null THEN 'null_key' ELSE 'duplicate_key' END AS issue,
       count(*) AS rows
FROM k
WHERE has_null OR n > 1
GROUP BY ALL
"""


def clean_journal_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Journal rows whose flag is exactly ``''``."""
    df, _ = _journal(spark, lake_dir)
    return q.clean_rows(df)


def quarantined_journal_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Journal rows with any issue, NULL flags included."""
    df, _ = _journal(spark, lake_dir)
    return q.quarantined_rows(df)


def journal_packed_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quarantined journal rows packed into parallel name and value arrays."""
    df, _ = _journal(spark, lake_dir)
    return q.pack_row(q.quarantined_rows(df))


def journal_packed_keys(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Alternate keys of quarantined journal rows packed into parallel arrays."""
    df, ak = _journal(spark, lake_dir)
    return q.pack_keys(q.quarantined_rows(df), ak)


def journal_stamped_rows(spark: SparkSession, lake_dir: str, run: q.RunInfo = DEFAULT_RUN) -> DataFrame:
    """Quarantined journal rows stamped with the run's metadata columns."""
    df, _ = _journal(spark, lake_dir)
    return q.stamp_run(q.quarantined_rows(df), run)


def journal_body(spark: SparkSession, lake_dir: str, run: q.RunInfo = DEFAULT_RUN) -> DataFrame:
    """Audit body rows of the quarantined journal rows."""
    df, ak = _journal(spark, lake_dir)
    return q.body(q.quarantined_rows(df), ak, run)


def journal_body_long(spark: SparkSession, lake_dir: str, run: q.RunInfo = DEFAULT_RUN) -> DataFrame:
    """The journal audit body unpacked to one row per quarantined row and column."""
    return q.body_long(journal_body(spark, lake_dir, run))


def journal_body_restore(spark: SparkSession, lake_dir: str, run: q.RunInfo = DEFAULT_RUN) -> DataFrame:
    """Typed journal rows rebuilt from their audit body rows."""
    df, _ = _journal(spark, lake_dir)
    return q.body_restore(journal_body(spark, lake_dir, run), df.schema)


def journal_header(spark: SparkSession, lake_dir: str, run: q.RunInfo = DEFAULT_RUN) -> DataFrame:
    """Audit header of the journal's quarantined rows: issues per ingest date and flag."""
    df, _ = _journal(spark, lake_dir)
    return q.header(q.stamp_run(q.quarantined_rows(df), run))


DQ_HEADER_SQL = """
SELECT 'bronze_stg' AS schema, 'journal_entry_cdc' AS from_table, 'test12345' AS job_id,
       'test12345' AS run_id, 'dev' AS environment, _dt_ingest, _quality_ak,
       count(_quality_ak) AS counted_ak_issues
FROM journal_entry_cdc
WHERE _quality_ak IS DISTINCT FROM ''
GROUP BY _dt_ingest, _quality_ak
"""


def split_counts_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Clean, quarantined and total rows of each flagged table."""
    lake = Lake(spark, lake_dir)
    parts = [
        q.split_counts(lake.table(name)).select(F.lit(name).alias("table_name"), "*")
        for name in ("journal_entry_cdc", "gl_hierarchy_node_cdc")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "clean_rows", "quarantined_rows", "total_rows")


DQ_SPLIT_COUNTS_SQL = """
SELECT 'journal_entry_cdc' AS table_name,
       count(*) FILTER (WHERE _quality_ak IS NOT DISTINCT FROM '') AS clean_rows,
       count(*) FILTER (WHERE _quality_ak IS DISTINCT FROM '') AS quarantined_rows,
       count(*) AS total_rows
FROM journal_entry_cdc
UNION ALL
SELECT 'gl_hierarchy_node_cdc',
       count(*) FILTER (WHERE _quality_ak IS NOT DISTINCT FROM ''),
       count(*) FILTER (WHERE _quality_ak IS DISTINCT FROM ''),
       count(*)
FROM gl_hierarchy_node_cdc
"""


def flag_histogram_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Journal rows per ingest date and exact flag value."""
    df, _ = _journal(spark, lake_dir)
    return q.flag_histogram(df)


DQ_FLAG_HISTOGRAM_SQL = """
SELECT _dt_ingest, _quality_ak, count(*) AS rows FROM journal_entry_cdc GROUP BY ALL
"""


def issue_rate_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily share of quarantined journal rows."""
    df, _ = _journal(spark, lake_dir)
    return q.issue_rate_by_day(df)


DQ_ISSUE_RATE_BY_DAY_SQL = """
SELECT _dt_ingest, count(*) AS total_rows,
       count(*) FILTER (WHERE _quality_ak IS NOT DISTINCT FROM '') AS clean_rows,
       count(*) FILTER (WHERE _quality_ak IS DISTINCT FROM '') AS quarantined_rows,
       (count(*) FILTER (WHERE _quality_ak IS DISTINCT FROM ''))::DOUBLE / count(*) AS quarantined_share
FROM journal_entry_cdc GROUP BY ALL
"""


def exact_duplicates_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Journal rows delivered more than once, with their number of copies."""
    df, _ = _journal(spark, lake_dir)
    return q.exact_duplicates(df)


DQ_EXACT_DUPLICATES_SQL = """
SELECT *, count(*) AS copies FROM journal_entry_cdc GROUP BY ALL HAVING count(*) > 1
"""


def duplicate_key_groups_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Journal AK tuples occurring in several rows, exact repeats told apart from versions."""
    df, ak = _journal(spark, lake_dir)
    return q.duplicate_key_groups(df, ak)


DQ_DUPLICATE_KEY_GROUPS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM journal_entry_cdc
           WHERE CompanyCode IS NOT NULL AND FiscalYear IS NOT NULL
             AND AccountingDocument IS NOT NULL AND LedgerGLLineItem IS NOT NULL
           GROUP BY ALL)
SELECT CompanyCode, FiscalYear, AccountingDocument, LedgerGLLineItem,
       sum(c)::BIGINT AS rows, count(*) AS distinct_rows,
       min(_commit_timestamp) AS first_commit, max(_commit_timestamp) AS last_commit
FROM d GROUP BY ALL HAVING sum(c) > 1
"""


def key_digest_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Disagreements between the journal's upstream key digest and its key values."""
    df, ak = _journal(spark, lake_dir)
    return q.key_digest_consistency(df, ak)


def flag_commitment_items(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The commitment item feed with quality flag and row and key digests added by its
    registered key."""
    lake = Lake(spark, lake_dir)
    entry = KeyRegistry(lake.table(REGISTRY)).entry(COMMITMENT_ITEM)
    return q.flag_rows(lake.table(entry.source_table), list(entry.primary_key))


DQ_CLEAN_ROWS_SQL = "SELECT * FROM journal_entry_cdc WHERE _quality_ak IS NOT DISTINCT FROM ''"
DQ_QUARANTINE_SQL = "SELECT * FROM journal_entry_cdc WHERE _quality_ak IS DISTINCT FROM ''"
DQ_STAMP_RUN_SQL = """
SELECT *, 'bronze_stg' AS schema, 'journal_entry_cdc' AS from_table, 'test12345' AS job_id,
       'test12345' AS run_id, 'dev' AS environment
FROM journal_entry_cdc WHERE _quality_ak IS DISTINCT FROM ''
"""
AK_HASH_CONSISTENCY_SQL = """
WITH p AS (SELECT DISTINCT CompanyCode, FiscalYear, AccountingDocument, LedgerGLLineItem, ak_sha2
           FROM journal_entry_cdc)
SELECT 'shared_digest' AS issue, ak_sha2, NULL::VARCHAR[] AS ak_keys_values, count(*) AS n
FROM p GROUP BY ak_sha2 HAVING count(*) > 1
UNION ALL
SELECT 'unstable_digest', NULL, [CompanyCode, CAST(FiscalYear AS VARCHAR), AccountingDocument, LedgerGLLineItem],
       count(*)
FROM p GROUP BY CompanyCode, FiscalYear, AccountingDocument, LedgerGLLineItem HAVING count(*) > 1
"""


# Columns of the journal feed in table order, for the SQL statements below.
JOURNAL_COLUMNS = (
    "CompanyCode", "FiscalYear", "AccountingDocument", "LedgerGLLineItem", "GLAccount",
    "CostCenter", "WBSElement", "FundsCenter", "CommitmentItem", "PostingDate",
    "AmountInCompanyCodeCurrency", "CompanyCodeCurrency", "DebitCreditCode", "DocumentItemText",
    "_change_type", "_commit_version", "_commit_timestamp", "_dt_ingest", "_quality_ak",
    "row_sha2", "ak_sha2",
)
JOURNAL_KEY = ("CompanyCode", "FiscalYear", "AccountingDocument", "LedgerGLLineItem")


def _text_list(cols) -> str:
    return "[" + ", ".join(f'CAST("{c}" AS VARCHAR)' for c in cols) + "]"


def _name_list(cols) -> str:
    return "[" + ", ".join(f"'{c}'" for c in cols) + "]"


_QUARANTINED = "SELECT * FROM journal_entry_cdc WHERE _quality_ak IS DISTINCT FROM ''"

DQ_PACK_ROW_SQL = f"""
SELECT row_sha2, {_name_list(JOURNAL_COLUMNS)} AS column_names, {_text_list(JOURNAL_COLUMNS)} AS column_values
FROM ({_QUARANTINED})
"""

DQ_PACK_KEYS_SQL = f"""
SELECT row_sha2, {_name_list(JOURNAL_KEY)} AS ak_keys, {_text_list(JOURNAL_KEY)} AS ak_keys_values
FROM ({_QUARANTINED})
"""

DQ_BODY_SQL = f"""
SELECT 'bronze_stg' AS schema, 'journal_entry_cdc' AS from_table, 'test12345' AS job_id,
       'test12345' AS run_id, 'dev' AS environment, _dt_ingest, _quality_ak, row_sha2, ak_sha2,
       {_text_list(JOURNAL_KEY)} AS ak_keys_values, {_name_list(JOURNAL_KEY)} AS ak_keys,
       {_text_list(JOURNAL_COLUMNS)} AS column_values, {_name_list(JOURNAL_COLUMNS)} AS column_names
FROM ({_QUARANTINED})
"""

DQ_BODY_LONG_SQL = f"""
SELECT 'test12345' AS run_id, row_sha2, _quality_ak, CAST(p AS INTEGER) AS pos,
       {_name_list(JOURNAL_COLUMNS)}[p] AS column_name, {_text_list(JOURNAL_COLUMNS)}[p] AS column_value
FROM ({_QUARANTINED}) q, range(1, {len(JOURNAL_COLUMNS) + 1}) t(p)
"""

DQ_BODY_RESTORE_SQL = _QUARANTINED
