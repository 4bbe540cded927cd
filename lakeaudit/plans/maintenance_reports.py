"""Table-upkeep reports over the catalog, commit log and storage listing of a lake."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.operators import files
from lakeaudit.session import broadcast_if_small, saved
from lakeaudit.sources.lake import Lake

# Databases the nightly maintenance covers.
MAINTAINED_DATABASES = ("bronze_stg", "bronze", "silver", "audit")
# Moment the standard vacuum report is taken at.
VACUUM_AS_OF = dt.datetime(2027, 1, 1)
# Largest catalog that is broadcast to the file-level joins.
MAX_BROADCAST_TABLES = 100_000


def _inputs(spark: SparkSession, lake_dir: str):
    lake = Lake(spark, lake_dir)
    tables = broadcast_if_small(files.table_objects(lake.table("catalog_objects")), MAX_BROADCAST_TABLES)
    return lake, tables


def live_files_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Data files of each table's current version."""
    lake, tables = _inputs(spark, lake_dir)
    return files.live_files(lake.table("commit_log"), tables).drop("location")


def orphan_files_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Files in table folders that no commit recorded."""
    lake, tables = _inputs(spark, lake_dir)
    return files.orphan_files(lake.table("file_listing"), lake.table("commit_log"), tables)


def missing_live_files_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Live files missing from storage."""
    lake, tables = _inputs(spark, lake_dir)
    return files.missing_live_files(lake.table("file_listing"), lake.table("commit_log"), tables)


def vacuum_candidates_report(spark: SparkSession, lake_dir: str, as_of: dt.datetime = VACUUM_AS_OF) -> DataFrame:
    """Unused files past the retention period (report only)."""
    lake, tables = _inputs(spark, lake_dir)
    return files.vacuum_candidates(lake.table("file_listing"), lake.table("commit_log"), tables, as_of)


def restorable_versions_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Versions of each table with the files they need and whether storage still holds them all."""
    lake, tables = _inputs(spark, lake_dir)
    return files.restorable_versions(lake.table("file_listing"), lake.table("commit_log"), tables)


def version_history_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Files and bytes added and removed by every table version."""
    return files.version_history(Lake(spark, lake_dir).table("commit_log"))


TABLE_VERSION_HISTORY_SQL = """
SELECT database, table_name, version, max(commit_ts) AS commit_ts, max(operation) AS operation,
       count(*) FILTER (WHERE action = 'add') AS files_added,
       count(*) FILTER (WHERE action = 'remove') AS files_removed,
       coalesce(sum(size_bytes) FILTER (WHERE action = 'add'), 0)::BIGINT AS bytes_added,
       coalesce(sum(size_bytes) FILTER (WHERE action = 'remove'), 0)::BIGINT AS bytes_removed,
       count(*) FILTER (WHERE action = 'remove' AND size_bytes IS NULL) AS removes_without_size
FROM commit_log GROUP BY ALL
"""


def storage_growth_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily bytes added and removed per table with the running live size."""
    lake, tables = _inputs(spark, lake_dir)
    return files.storage_growth_by_day(lake.table("commit_log"), tables)


def table_file_profile_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Listed, live and small live files of every table."""
    lake, tables = _inputs(spark, lake_dir)
    return files.table_file_profile(lake.table("file_listing"), lake.table("commit_log"), tables)


def compaction_plan_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Partitions with many small live files and the files compaction would leave."""
    lake, tables = _inputs(spark, lake_dir)
    return files.compaction_plan(lake.table("commit_log"), tables)


def file_size_quantiles_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Approximate quantiles of live file sizes per table."""
    lake, tables = _inputs(spark, lake_dir)
    return files.live_size_quantiles(lake.table("commit_log"), tables)


def maintenance_targets_report(spark: SparkSession, lake_dir: str, databases=MAINTAINED_DATABASES) -> DataFrame:
    """Tables maintenance processes in the given databases, views skipped."""
    return files.maintenance_targets(Lake(spark, lake_dir).table("catalog_objects"), databases)


def database_maintenance_report(
    spark: SparkSession,
    lake_dir: str,
    databases=MAINTAINED_DATABASES,
    as_of: dt.datetime = VACUUM_AS_OF,
) -> DataFrame:
    """Profile, compaction and vacuum report of every maintained table, three rows per table.

    Each step is one distributed job over all tables. If it fails, the step runs table by table, so
    that only the tables at fault are reported with status ``error`` and the whole message.
    """
    lake = Lake(spark, lake_dir)
    targets = files.maintenance_targets(lake.table("catalog_objects"), databases).select("database", "table_name", "location")
    key = ["database", "table_name"]

    def profile(tables: DataFrame) -> DataFrame:
        found = files.table_file_profile(lake.table("file_listing"), lake.table("commit_log"), tables)
        return found.select(*key, F.col("live_files").alias("files"), F.col("live_bytes").alias("bytes"))

    def compact(tables: DataFrame) -> DataFrame:
        plan = files.compaction_plan(lake.table("commit_log"), tables)
        return plan.groupBy(*key).agg(F.sum("small_files").alias("files"), F.sum("small_bytes").alias("bytes"))

    def vacuum(tables: DataFrame) -> DataFrame:
        unused = files.vacuum_candidates(lake.table("file_listing"), lake.table("commit_log"), tables, as_of)
        return unused.groupBy(*key).agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))

    def report(step: str, measured: DataFrame, error: str | None = None) -> DataFrame:
        status = F.lit("ok" if error is None else "error").alias("status")
        figures = [
            (F.lit(None) if error is not None else F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
            for c in ("files", "bytes")
        ]
        return measured.select(*key, F.lit(step).alias("step"), status, F.lit(error).cast("string").alias("error"), *figures)

    def run(step: str, measure, tables: DataFrame) -> DataFrame:
        return saved(report(step, tables.select(*key).join(measure(tables), key, "left")), f"maintenance-{step}")

    frames = []
    for step, measure in (("profile", profile), ("compact", compact), ("vacuum", vacuum)):
        try:
            frames.append(run(step, measure, targets))
        except Exception:
            for database, table in targets.select(*key).collect():
                one = targets.where((F.col("database") == database) & (F.col("table_name") == table))
                try:
                    frames.append(run(step, measure, one))
                except Exception as exc:  # a failed step is reported as data, the job carries on
                    frames.append(report(step, one, f"{type(exc).__name__}: {exc}"))
    return reduce(DataFrame.unionByName, frames)


# Plain SQL statements of the file accounting, used to check the jobs above on small lakes.
_FILE_STATE_SQL = """
WITH t AS (SELECT database, table_name, location FROM catalog_objects WHERE object_type <> 'VIEW'),
l AS (
  SELECT c.*, t.location,
         CASE WHEN url_decode(c.path) LIKE 'file:%'
              THEN regexp_replace(url_decode(c.path), '^file:///', 'file:/')
              ELSE t.location || '/' || url_decode(c.path) END AS full_path
  FROM commit_log c JOIN t USING (database, table_name)),
s AS (
  SELECT database, table_name, location, full_path,
         arg_max(action, version) AS last_action,
         arg_max(commit_ts, version) AS last_ts,
         arg_max(size_bytes, version) FILTER (WHERE action = 'add') AS add_size,
         max(version) FILTER (WHERE action = 'add') AS add_version
  FROM l GROUP BY ALL),
f AS (
  SELECT f.*, t.database, t.table_name, t.location,
         list_bool_or(list_transform(string_split(substr(f.path, length(t.location) + 2), '/'),
           lambda x: (starts_with(x, '_') OR starts_with(x, '.')) AND NOT contains(x, '='))) AS hidden
  FROM file_listing f JOIN t ON starts_with(f.path, t.location || '/'))
"""

LIVE_FILES_SNAPSHOT_SQL = _FILE_STATE_SQL + """
SELECT database, table_name, full_path AS path, add_size AS size_bytes, add_version AS added_version
FROM s WHERE last_action = 'add'
"""

ORPHAN_FILES_SQL = _FILE_STATE_SQL + """
SELECT database, table_name, path, size_bytes, modification_time FROM f
WHERE NOT hidden AND NOT EXISTS (
  SELECT 1 FROM l WHERE l.database = f.database AND l.table_name = f.table_name AND l.full_path = f.path)
"""

MISSING_LIVE_FILES_SQL = _FILE_STATE_SQL + """
SELECT database, table_name, full_path AS path, add_size AS size_bytes, add_version AS added_version
FROM s WHERE last_action = 'add' AND full_path NOT IN (SELECT path FROM file_listing)
"""

RESTORABLE_VERSIONS_SQL = _FILE_STATE_SQL + """,
v AS (SELECT database, table_name, version, max(commit_ts) AS commit_ts FROM l GROUP BY ALL),
n AS (
  SELECT v.database, v.table_name, v.version, l.full_path
  FROM v JOIN l ON l.database = v.database AND l.table_name = v.table_name AND l.version <= v.version
  GROUP BY ALL HAVING max(l.version) = max(l.version) FILTER (WHERE l.action = 'add'))
SELECT v.*, count(n.full_path) AS files,
       count(n.full_path) FILTER (WHERE n.full_path NOT IN (SELECT path FROM file_listing)) AS missing_files,
       missing_files = 0 AS restorable
FROM v LEFT JOIN n USING (database, table_name, version) GROUP BY ALL
"""

VACUUM_CANDIDATES_SQL = _FILE_STATE_SQL + """
SELECT f.database, f.table_name, f.path, f.size_bytes,
       CASE WHEN s.full_path IS NULL THEN 'untracked' ELSE 'removed' END AS reason
FROM f LEFT JOIN s ON s.database = f.database AND s.table_name = f.table_name AND s.full_path = f.path
WHERE NOT f.hidden AND (
  (s.full_path IS NOT NULL AND s.last_action = 'remove' AND s.last_ts < TIMESTAMP '2026-12-25 00:00:00')
  OR (s.full_path IS NULL AND f.modification_time < TIMESTAMP '2026-12-25 00:00:00'))
"""

TABLE_FILE_PROFILE_SQL = _FILE_STATE_SQL + """
SELECT t.database, t.table_name,
       coalesce((SELECT count(*) FROM f WHERE f.database = t.database AND f.table_name = t.table_name AND NOT hidden), 0) AS listed_files,
       coalesce((SELECT sum(size_bytes) FROM f WHERE f.database = t.database AND f.table_name = t.table_name AND NOT hidden), 0)::BIGINT AS listed_bytes,
       coalesce((SELECT count(*) FROM s WHERE s.database = t.database AND s.table_name = t.table_name AND last_action = 'add'), 0) AS live_files,
       coalesce((SELECT sum(add_size) FROM s WHERE s.database = t.database AND s.table_name = t.table_name AND last_action = 'add'), 0)::BIGINT AS live_bytes,
       coalesce((SELECT count(*) FROM s WHERE s.database = t.database AND s.table_name = t.table_name AND last_action = 'add' AND add_size < 134217728), 0) AS small_live_files
FROM t
"""

COMPACTION_PLAN_SQL = _FILE_STATE_SQL + """
SELECT database, table_name,
       coalesce(regexp_extract(substr(full_path, length(location) + 2), '^(.*)/[^/]*$', 1), '') AS partition_dir,
       count(*) AS small_files, sum(add_size)::BIGINT AS small_bytes,
       ceil(sum(add_size) / 1073741824)::BIGINT AS planned_files
FROM s WHERE last_action = 'add' AND add_size < 134217728
GROUP BY ALL HAVING count(*) >= 2
"""

MAINTENANCE_TARGETS_SQL = """
SELECT database, table_name, location,
       '`' || replace(database, '`', '``') || '`.`' || replace(table_name, '`', '``') || '`' AS quoted_name
FROM catalog_objects
WHERE database IN ('bronze_stg', 'bronze', 'silver', 'audit') AND object_type <> 'VIEW'
"""

STORAGE_GROWTH_BY_DAY_SQL = _FILE_STATE_SQL + """,
sized AS (
  SELECT database, table_name, CAST(commit_ts AS DATE) AS day, action,
         CASE WHEN action = 'remove' THEN coalesce(size_bytes,
              (SELECT arg_max(a.size_bytes, a.version) FROM l a
               WHERE a.database = l.database AND a.table_name = l.table_name AND a.full_path = l.full_path
                 AND a.action = 'add' AND a.version < l.version), 0)
              ELSE size_bytes END AS size
  FROM l),
daily AS (
  SELECT database, table_name, day,
         coalesce(sum(size) FILTER (WHERE action = 'add'), 0)::BIGINT AS bytes_added,
         coalesce(sum(size) FILTER (WHERE action = 'remove'), 0)::BIGINT AS bytes_removed
  FROM sized GROUP BY ALL)
SELECT database, table_name, day, bytes_added, bytes_removed, bytes_added - bytes_removed AS net_bytes,
       sum(bytes_added - bytes_removed) OVER (PARTITION BY database, table_name ORDER BY day)::BIGINT AS live_bytes_end
FROM daily
"""

APPROX_FILE_SIZE_QUANTILES_SQL = _FILE_STATE_SQL + """,
live AS (SELECT database, table_name, count(*) AS live_files,
                list_sort(list(add_size) FILTER (WHERE add_size IS NOT NULL)) AS sizes
         FROM s WHERE last_action = 'add' GROUP BY ALL)
SELECT database, table_name, live_files,
       sizes[CAST(ceil(0.5 * len(sizes)) AS INTEGER)] AS p50,
       sizes[CAST(ceil(0.9 * len(sizes)) AS INTEGER)] AS p90,
       sizes[CAST(ceil(0.99 * len(sizes)) AS INTEGER)] AS p99
FROM live
"""

DATABASE_MAINTENANCE_SQL = _FILE_STATE_SQL + """,
tg AS (SELECT database, table_name FROM t WHERE database IN ('bronze_stg', 'bronze', 'silver', 'audit')),
prof AS (SELECT database, table_name, count(*) AS files, sum(add_size) AS bytes
         FROM s WHERE last_action = 'add' GROUP BY ALL),
comp AS (SELECT database, table_name, count(*) AS files, sum(add_size) AS bytes
         FROM (SELECT *, count(*) OVER (PARTITION BY database, table_name,
                 coalesce(regexp_extract(substr(full_path, length(location) + 2), '^(.*)/[^/]*$', 1), '')) AS n
               FROM s WHERE last_action = 'add' AND add_size < 134217728)
         WHERE n >= 2 GROUP BY ALL),
vac AS (SELECT f.database, f.table_name, count(*) AS files, sum(f.size_bytes) AS bytes
        FROM f LEFT JOIN s ON s.database = f.database AND s.table_name = f.table_name AND s.full_path = f.path
        WHERE NOT f.hidden AND (
          (s.full_path IS NOT NULL AND s.last_action = 'remove' AND s.last_ts < TIMESTAMP '2026-12-25 00:00:00')
          OR (s.full_path IS NULL AND f.modification_time < TIMESTAMP '2026-12-25 00:00:00'))
        GROUP BY ALL)
SELECT tg.database, tg.table_name, 'profile' AS step, 'ok' AS status, NULL::VARCHAR AS error,
       coalesce(x.files, 0)::BIGINT AS files, coalesce(x.bytes, 0)::BIGINT AS bytes
FROM tg LEFT JOIN prof x USING (database, table_name)
UNION ALL
SELECT tg.database, tg.table_name, 'compact', 'ok', NULL, coalesce(x.files, 0), coalesce(x.bytes, 0)
FROM tg LEFT JOIN comp x USING (database, table_name)
UNION ALL
SELECT tg.database, tg.table_name, 'vacuum', 'ok', NULL, coalesce(x.files, 0), coalesce(x.bytes, 0)
FROM tg LEFT JOIN vac x USING (database, table_name)
"""
