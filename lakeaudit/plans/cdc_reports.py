"""Reports over the CDC tables of the finance bronze lake and its key registry."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.functions.names import snake_case_columns
from lakeaudit.operators import cdc, profile
from lakeaudit.sources.lake import CDC_TABLES, KeyRegistry, Lake, TableNotFound, cdc_source

REGISTRY = "key_registry"
COMMITMENT_ITEM = "commitmentitem"
JOURNAL = "journalentry"
# Moment of the standard point-in-time snapshot (end of fiscal year 2025).
SNAPSHOT_AS_OF = dt.datetime(2025, 12, 31, 23, 59, 59, 999999)
# Fields a quarantine job needs on the commitment item feed, in the order reported.
COMMITMENT_ITEM_REQUIRED = (
    "FinancialManagementArea", "FinMgmtAreaFiscalYear", "CommitmentItem", "ValidityStartDate",
    "_dt_ingest", "_quality_ak", "row_sha2", "ak_sha2",
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _registered(spark: SparkSession, lake_dir: str, name: str):
    lake = Lake(spark, lake_dir)
    registry = KeyRegistry(lake.table(REGISTRY))
    entry = registry.entry(name)
    return cdc_source(lake, registry, name), list(entry.primary_key)


def source_scan(spark: SparkSession, lake_dir: str, table_name: str = COMMITMENT_ITEM) -> DataFrame:
    """Every row of the CDC table registered under ``table_name``."""
    lake = Lake(spark, lake_dir)
    return cdc_source(lake, KeyRegistry(lake.table(REGISTRY)), table_name)


def latest_by_key_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current row of every surviving commitment item key."""
    df, keys = _registered(spark, lake_dir, COMMITMENT_ITEM)
    return cdc.latest_changes(df, keys)


CDC_LATEST_BY_KEY_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY FinancialManagementArea, FinMgmtAreaFiscalYear, CommitmentItem, ValidityStartDate
    ORDER BY _commit_version DESC, _commit_timestamp DESC,
             CASE _change_type WHEN 'delete' THEN 3 WHEN 'update_postimage' THEN 2
                               WHEN 'insert' THEN 1 ELSE 0 END DESC) AS rn
  FROM commitment_item_cdc WHERE _change_type <> 'update_preimage')
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1 AND _change_type <> 'delete'
"""


def snapshot_report(spark: SparkSession, lake_dir: str, as_of: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """State of the commitment items as of ``as_of``."""
    df, keys = _registered(spark, lake_dir, COMMITMENT_ITEM)
    return cdc.snapshot_as_of(df, keys, as_of)


def deleted_keys_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Commitment item keys whose latest change is a delete."""
    df, keys = _registered(spark, lake_dir, COMMITMENT_ITEM)
    return cdc.deleted_keys(df, keys)


def change_counts_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Change rows per CDC table, ingest date and change type."""
    lake = Lake(spark, lake_dir)
    return _union([cdc.change_counts(lake.table(t), t) for t in CDC_TABLES])


CDC_CHANGE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, _dt_ingest, _change_type, count(*) AS rows FROM {t} GROUP BY ALL"
    for t in CDC_TABLES
)


def late_changes_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows and late rows per CDC table and ingest date."""
    lake = Lake(spark, lake_dir)
    return _union([cdc.late_changes(lake.table(t), t) for t in CDC_TABLES])


CDC_LATE_CHANGES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, _dt_ingest, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', CAST(_commit_timestamp AS DATE),
                                        TRY_CAST(_dt_ingest AS DATE)) > 1) AS late_rows,
       max(date_diff('day', CAST(_commit_timestamp AS DATE), TRY_CAST(_dt_ingest AS DATE)))::INT AS max_lag_days
       FROM {t} GROUP BY ALL"""
    for t in CDC_TABLES
)


def key_version_counts_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Changes, rows and version range per journal key."""
    df, keys = _registered(spark, lake_dir, JOURNAL)
    return cdc.key_version_counts(df, keys)


CDC_KEY_VERSION_COUNTS_SQL = """
SELECT CompanyCode, FiscalYear, AccountingDocument, LedgerGLLineItem, count(*) AS rows,
       count(DISTINCT (_commit_version, _change_type)) AS changes,
       min(_commit_version) AS first_version, max(_commit_version) AS last_version
FROM journal_entry_cdc GROUP BY ALL
"""


def approx_key_cardinality_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Approximate distinct primary keys of every registered CDC table."""
    lake = Lake(spark, lake_dir)
    frames = []
    for e in KeyRegistry(lake.table(REGISTRY)).entries():
        if e.source_table in CDC_TABLES:
            frames.append(
                profile.approx_key_cardinality(lake.table(e.source_table), e.primary_key).select(
                    F.lit(e.source_table).alias("table_name"), "approx_distinct_keys"
                )
            )
    return _union(frames)


def null_profile_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """NULL and blank counts of every column of the CDC tables."""
    lake = Lake(spark, lake_dir)
    return _union([profile.null_profile(lake.table(t), t) for t in CDC_TABLES])


def approx_profile_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Exact NULL counts and approximate distinct counts of every CDC column."""
    lake = Lake(spark, lake_dir)
    return _union([profile.approx_profile(lake.table(t), t) for t in CDC_TABLES])


def hot_company_codes(spark: SparkSession, lake_dir: str, min_share: float = 0.05) -> DataFrame:
    """Company codes holding at least ``min_share`` of the journal's rows."""
    df, _ = _registered(spark, lake_dir, JOURNAL)
    return profile.heavy_hitters(df, "CompanyCode", min_share)


def required_fields_report(spark: SparkSession, lake_dir: str, strict: bool = False) -> DataFrame:
    """Presence and NULL counts of the fields a quarantine of commitment items needs."""
    df, _ = _registered(spark, lake_dir, COMMITMENT_ITEM)
    return profile.required_fields(df, COMMITMENT_ITEM_REQUIRED, strict=strict)


def registry_key_audit(spark: SparkSession, lake_dir: str, available=CDC_TABLES) -> DataFrame:
    """Every registered key column checked against its source table: table exists, column
    present (case-sensitive), NULL count."""
    lake = Lake(spark, lake_dir)
    frames = []
    for e in KeyRegistry(lake.table(REGISTRY)).entries():
        exists = e.source_table in available
        df = None
        if exists:
            try:
                df = lake.table(e.source_table)
            except TableNotFound:
                exists = False
        checked = profile.required_fields(df, e.primary_key) if df is not None else None
        if checked is None:
            checked = spark.createDataFrame(
                [(i + 1, k, False, None) for i, k in enumerate(e.primary_key)],
                "pos int, field string, present boolean, null_count bigint",
            )
        frames.append(
            checked.select(
                F.lit(e.table_name).alias("table_name"),
                F.lit(e.source_table).alias("source_table"),
                "pos",
                F.col("field").alias("key_column"),
                F.lit(exists).alias("table_exists"),
                "present",
                "null_count",
            )
        )
    return _union(frames)


def snake_case_journal(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The journal with every column renamed to snake_case."""
    df, _ = _registered(spark, lake_dir, JOURNAL)
    return snake_case_columns(df)


def snake_case_registry_keys(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Registered key column names with their snake_case forms."""
    return profile.identifier_snake_names(Lake(spark, lake_dir).table(REGISTRY))


CDC_SOURCE_SCAN_SQL = "SELECT * FROM commitment_item_cdc"
CDC_DELETED_KEYS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY FinancialManagementArea, FinMgmtAreaFiscalYear, CommitmentItem, ValidityStartDate
    ORDER BY _commit_version DESC, _commit_timestamp DESC,
             CASE _change_type WHEN 'delete' THEN 3 WHEN 'update_postimage' THEN 2
                               WHEN 'insert' THEN 1 ELSE 0 END DESC) AS rn
  FROM commitment_item_cdc WHERE _change_type <> 'update_preimage')
SELECT FinancialManagementArea, FinMgmtAreaFiscalYear, CommitmentItem, ValidityStartDate,
       _commit_version AS deleted_version, _commit_timestamp AS deleted_at
FROM r WHERE rn = 1 AND _change_type = 'delete'
"""
CDC_SNAPSHOT_AS_OF_SQL = CDC_LATEST_BY_KEY_SQL.replace(
    "WHERE _change_type <> 'update_preimage'",
    "WHERE _change_type <> 'update_preimage' AND _commit_timestamp <= TIMESTAMP '2025-12-31 23:59:59.999999'",
)
REQUIRED_FIELDS_AUDIT_SQL = """
SELECT * FROM (VALUES
  (1, 'FinancialManagementArea', true, (SELECT count(*) FILTER (WHERE FinancialManagementArea IS NULL) FROM commitment_item_cdc)),
  (2, 'FinMgmtAreaFiscalYear', true, (SELECT count(*) FILTER (WHERE FinMgmtAreaFiscalYear IS NULL) FROM commitment_item_cdc)),
  (3, 'CommitmentItem', true, (SELECT count(*) FILTER (WHERE CommitmentItem IS NULL) FROM commitment_item_cdc)),
  (4, 'ValidityStartDate', true, (SELECT count(*) FILTER (WHERE ValidityStartDate IS NULL) FROM commitment_item_cdc)),
  (5, '_dt_ingest', true, (SELECT count(*) FILTER (WHERE _dt_ingest IS NULL) FROM commitment_item_cdc)),
  (6, '_quality_ak', false, NULL::BIGINT),
  (7, 'row_sha2', false, NULL::BIGINT),
  (8, 'ak_sha2', false, NULL::BIGINT)) AS v(pos, field, present, null_count)
"""


def unpaired_images_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Update images of the journal without their partner image."""
    df, keys = _registered(spark, lake_dir, JOURNAL)
    return cdc.unpaired_images(df, keys)


CDC_UNPAIRED_IMAGES_SQL = """
SELECT CompanyCode, FiscalYear, AccountingDocument, LedgerGLLineItem, _commit_version,
       count(*) FILTER (WHERE _change_type = 'update_preimage') AS preimages,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS postimages,
       CASE WHEN count(*) FILTER (WHERE _change_type = 'update_postimage') = 0 THEN 'missing_postimage'
            ELSE 'missing_preimage' END AS issue
FROM journal_entry_cdc
WHERE _change_type IN ('update_preimage', 'update_postimage')
GROUP BY ALL
HAVING count(*) FILTER (WHERE _change_type = 'update_postimage') = 0
    OR count(*) FILTER (WHERE _change_type = 'update_preimage') = 0
"""
SNAKE_CASE_IDENTIFIERS_SQL = r"""
SELECT table_name, CAST(pos AS INTEGER) AS pos, key_name,
       lower(regexp_replace(regexp_replace(key_name, '([A-Z]+)([A-Z][a-z])', '\1_\2', 'g'),
                            '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS snake_name
FROM (SELECT table_name, unnest(primary_key) AS key_name, generate_subscripts(primary_key, 1) AS pos
      FROM key_registry)
"""
HOT_KEY_REPORT_SQL = """
SELECT CompanyCode, count(*) / sum(count(*)) OVER () AS share
FROM journal_entry_cdc GROUP BY CompanyCode
QUALIFY count(*) / sum(count(*)) OVER () >= 0.05
"""


def _per_column(expr: str, name: str) -> str:
    """One row per column of every CDC table: ``expr`` applied to each column, unpivoted."""
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, * FROM (UNPIVOT (SELECT {expr} FROM {t}) "
        f"ON COLUMNS(*) INTO NAME column_name VALUE {name})"
        for t in CDC_TABLES
    )


REGISTRY_KEY_AUDIT_SQL = f"""
WITH nulls AS ({_per_column("count(*) - count(COLUMNS(*))", "null_count")}),
keys AS (SELECT table_name, source_table, unnest(primary_key) AS key_column,
                generate_subscripts(primary_key, 1) AS pos FROM key_registry)
SELECT k.table_name, k.source_table, CAST(k.pos AS INTEGER) AS pos, k.key_column,
       k.source_table IN (SELECT DISTINCT table_name FROM nulls) AS table_exists,
       n.column_name IS NOT NULL AS present, CAST(n.null_count AS BIGINT) AS null_count
FROM keys k LEFT JOIN nulls n ON n.table_name = k.source_table AND n.column_name = k.key_column
"""

COLUMN_NULL_PROFILE_SQL = f"""
WITH nulls AS ({_per_column("count(*) - count(COLUMNS(*))", "null_count")}),
blanks AS ({_per_column("sum(CASE WHEN regexp_full_match(TRY_CAST(COLUMNS(*) AS VARCHAR), '[ \\t\\r\\n]*') THEN 1 ELSE 0 END)", "blank_count")}),
counts AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in CDC_TABLES)})
SELECT c.table_name, CAST(c.ordinal_position AS INTEGER) AS pos, c.column_name, r.rows,
       CAST(n.null_count AS BIGINT) AS null_count,
       CASE WHEN c.data_type = 'VARCHAR' THEN CAST(b.blank_count AS BIGINT) END AS blank_count
FROM information_schema.columns c
JOIN counts r ON r.table_name = c.table_name
JOIN nulls n ON n.table_name = c.table_name AND n.column_name = c.column_name
JOIN blanks b ON b.table_name = c.table_name AND b.column_name = c.column_name
"""

# The renamed journal keeps every row and value; the names are checked against the schema.
SNAKE_CASE_COLUMNS_SQL = "SELECT * FROM journal_entry_cdc"
