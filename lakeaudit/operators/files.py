"""File accounting from table commit logs and storage listings.

Inputs:

* tables   - ``(database, table_name, location)`` of the non-view catalog objects;
* log      - ``commit_log`` rows ``(database, table_name, version, commit_ts, operation, action,
  path, size_bytes, data_change)``, paths relative to the table location and percent-encoded,
  or absolute ``file:`` URIs;
* listing  - ``file_listing`` rows ``(path, size_bytes, modification_time)``, absolute and not
  encoded.

A log path is normalised to the listing's form: percent-decoded, appended to ``location/`` when
relative, ``file:///x`` written as ``file:/x``. A listed file belongs to a table when its path
starts with ``location/``; this is resolved with an equality join on the file's ancestor
folders, never a nested-loop prefix match. Files whose path below the location has a segment
starting with ``_`` or ``.`` and holding no ``=`` are hidden (commit-log files, markers).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SMALL_FILE_BYTES = 128 * 1024 * 1024
TARGET_FILE_BYTES = 1024 * 1024 * 1024
VACUUM_RETENTION = dt.timedelta(days=7)


def table_objects(catalog: DataFrame) -> DataFrame:
    """Non-view catalog objects with their location."""
    return catalog.where(F.col("object_type") != "VIEW").select("database", "table_name", "location")


def decode_path(path: Column) -> Column:
    """Percent-decoding that keeps ``+`` (a path is not form data)."""
    return F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def full_log_path(path: Column, location: Column) -> Column:
    decoded = decode_path(path)
    return F.when(
        decoded.startswith("file:"), F.regexp_replace(decoded, r"^file:///", "file:/")
    ).otherwise(F.concat(location, F.lit("/"), decoded))


def log_with_paths(log: DataFrame, tables: DataFrame) -> DataFrame:
    """Commit-log rows of known tables with ``full_path`` and the table ``location``."""
    return log.join(tables, ["database", "table_name"]).withColumn(
        "full_path", full_log_path(F.col("path"), F.col("location"))
    )


def file_states(log: DataFrame, tables: DataFrame) -> DataFrame:
    """One row per table and file the log mentions: the action, version and commit time of its
    latest entry, and the size and version of its latest add."""
    entries = log_with_paths(log, tables)
    return entries.groupBy("database", "table_name", "location", "full_path").agg(
        F.max_by(F.struct("action", "version", "commit_ts"), F.col("version")).alias("last"),
        F.max_by(
            F.struct("size_bytes", "version"), F.when(F.col("action") == "add", F.col("version"))
        ).alias("last_add"),
    )


def live_files(log: DataFrame, tables: DataFrame) -> DataFrame:
    """Files whose latest action is an add: ``database, table_name, path, size_bytes,
    added_version`` (plus ``location`` for callers that need the relative path)."""
    return file_states(log, tables).where(F.col("last.action") == "add").select(
        "database",
        "table_name",
        F.col("full_path").alias("path"),
        F.col("last_add.size_bytes").alias("size_bytes"),
        F.col("last_add.version").alias("added_version"),
        "location",
    )


def _ancestors(path: Column) -> Column:
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/"))


def listed_table_files(listing: DataFrame, tables: DataFrame) -> DataFrame:
    """Listed files of each table, with ``relative`` path and ``hidden`` flag."""
    candidates = listing.select("*", F.explode(_ancestors(F.col("path"))).alias("_dir"))
    joined = candidates.join(tables, candidates["_dir"] == tables["location"])
    relative = F.substring(F.col("path"), F.length("location") + 2, 1 << 30)
    segments = F.split(relative, "/")
    hidden = F.exists(
        segments, lambda s: (s.startswith("_") | s.startswith(".")) & ~s.contains("=")
    )
    return joined.select(
        "database", "table_name", "location", "path", "size_bytes", "modification_time",
        relative.alias("relative"), hidden.alias("hidden"),
    )


def orphan_files(listing: DataFrame, log: DataFrame, tables: DataFrame) -> DataFrame:
    """Non-hidden listed files of a table that its commit log never mentions."""
    listed = listed_table_files(listing, tables).where(~F.col("hidden"))
    mentioned = log_with_paths(log, tables).select(
        "database", "table_name", F.col("full_path").alias("path")
    )
    return listed.join(mentioned, ["database", "table_name", "path"], "left_anti").select(
        "database", "table_name", "path", "size_bytes", "modification_time"
    )


def missing_live_files(listing: DataFrame, log: DataFrame, tables: DataFrame) -> DataFrame:
    """Live files the commit log promises that the storage listing lacks."""
    live = live_files(log, tables)
    return live.join(listing.select("path"), ["path"], "left_anti").select(
        "database", "table_name", "path", "size_bytes", "added_version"
    )


def vacuum_candidates(
    listing: DataFrame,
    log: DataFrame,
    tables: DataFrame,
    as_of: dt.datetime,
    retention: dt.timedelta = VACUUM_RETENTION,
) -> DataFrame:
    """Listed, non-hidden, non-live files past retention: ``removed`` when the log's latest
    action on them is a remove committed before the cutoff, ``untracked`` when the log never
    mentions them and they were modified before the cutoff. Reports only; deletes nothing."""
    cutoff = F.lit(as_of - retention).cast("timestamp_ntz")
    listed = listed_table_files(listing, tables).where(~F.col("hidden"))
    states = file_states(log, tables).select(
        "database", "table_name", F.col("full_path").alias("path"), "last"
    )
    j = listed.join(states, ["database", "table_name", "path"], "left")
    reason = (
        F.when(
            F.col("last").isNotNull() & (F.col("last.action") == "remove") & (F.col("last.commit_ts") < cutoff),
            F.lit("removed"),
        )
        .when(F.col("last").isNull() & (F.col("modification_time") < cutoff), F.lit("untracked"))
    )
    return j.select("database", "table_name", "path", "size_bytes", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def version_history(log: DataFrame) -> DataFrame:
    """One row per table version: commit time, operation, files and bytes added and removed."""
    add = F.col("action") == "add"
    remove = F.col("action") == "remove"
    return log.groupBy("database", "table_name", "version").agg(
        F.max("commit_ts").alias("commit_ts"),
        F.max("operation").alias("operation"),
        F.count_if(add).alias("files_added"),
        F.count_if(remove).alias("files_removed"),
        F.coalesce(F.sum(F.when(add, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes_added"),
        F.coalesce(F.sum(F.when(remove, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes_removed"),
        F.count_if(remove & F.col("size_bytes").isNull()).alias("removes_without_size"),
    )


def restorable_versions(listing: DataFrame, log: DataFrame, tables: DataFrame) -> DataFrame:
    """Per table version: the files it needs, how many of them storage lacks, and whether it can
    still be read or restored.

    A version needs the files whose latest action up to it is an add; within one version an add
    beats a remove. Each file contributes only where it enters or leaves the table, and these changes
    are summed along the versions, so no version's file list is ever built. Files, their history and
    the listing meet in one shuffle by path.
    """
    table = ["database", "table_name"]
    needed = (
        log_with_paths(log, tables)
        .repartition("full_path")
        .groupBy(*table, "full_path", "version")
        .agg(F.max("commit_ts").alias("commit_ts"), F.max((F.col("action") == "add").cast("int")).alias("needed"))
    )
    earlier = F.lag("needed", 1, 0).over(Window.partitionBy(*table, "full_path").orderBy("version"))
    stored = listing.select(F.col("path").alias("full_path")).distinct().withColumn("stored", F.lit(True))
    per_version = (
        needed.withColumn("change", F.col("needed") - earlier)
        .join(stored, "full_path", "left")
        .groupBy(*table, "version")
        .agg(
            F.max("commit_ts").alias("commit_ts"),
            F.sum("change").alias("files"),
            F.sum(F.when(F.col("stored").isNull(), F.col("change")).otherwise(0)).alias("missing"),
        )
    )
    so_far = Window.partitionBy(*table).orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_version.select(
        *table, "version", "commit_ts", F.sum("files").over(so_far).alias("files"), F.sum("missing").over(so_far).alias("missing_files")
    ).withColumn("restorable", F.col("missing_files") == 0)


def storage_growth_by_day(log: DataFrame, tables: DataFrame) -> DataFrame:
    """Per table and commit day: bytes added, bytes removed (an unknown remove size taken from
    the file's latest earlier add), net bytes and the running live size."""
    entries = log_with_paths(log, tables)
    per_file = Window.partitionBy("database", "table_name", "full_path").orderBy("version").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier_add = F.last(F.when(F.col("action") == "add", F.col("size_bytes")), ignorenulls=True).over(per_file)
    sized = entries.select(
        "database",
        "table_name",
        F.to_date("commit_ts").alias("day"),
        "action",
        F.when(
            F.col("action") == "remove", F.coalesce(F.col("size_bytes"), earlier_add, F.lit(0))
        ).otherwise(F.col("size_bytes")).alias("size"),
    )
    daily = sized.groupBy("database", "table_name", "day").agg(
        F.coalesce(F.sum(F.when(F.col("action") == "add", F.col("size"))), F.lit(0)).cast("bigint").alias("bytes_added"),
        F.coalesce(F.sum(F.when(F.col("action") == "remove", F.col("size"))), F.lit(0)).cast("bigint").alias("bytes_removed"),
    ).withColumn("net_bytes", F.col("bytes_added") - F.col("bytes_removed"))
    running = Window.partitionBy("database", "table_name").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("live_bytes_end", F.sum("net_bytes").over(running).cast("bigint"))


def partition_dir(path: Column, location: Column) -> Column:
    """Folder of a file between ``location/`` and the file name; ``''`` when none."""
    relative = F.substring(path, F.length(location) + 2, 1 << 30)
    return F.regexp_extract(relative, r"^(.*)/[^/]*$", 1)


def compaction_plan(
    log: DataFrame,
    tables: DataFrame,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Partitions whose live data sits in two or more small files, and how many files
    compaction to ``target_bytes`` would leave."""
    live = live_files(log, tables).where(F.col("size_bytes") < small_bytes)
    return (
        live.groupBy("database", "table_name", partition_dir(F.col("path"), F.col("location")).alias("partition_dir"))
        .agg(F.count(F.lit(1)).alias("small_files"), F.sum("size_bytes").cast("bigint").alias("small_bytes"))
        .where(F.col("small_files") >= 2)
        .withColumn("planned_files", F.ceil(F.col("small_bytes") / F.lit(target_bytes)).cast("bigint"))
    )


def table_file_profile(
    listing: DataFrame, log: DataFrame, tables: DataFrame, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Per table: listed files and bytes (non-hidden), live files and bytes, small live files."""
    listed = (
        listed_table_files(listing, tables)
        .where(~F.col("hidden"))
        .groupBy("database", "table_name")
        .agg(F.count(F.lit(1)).alias("listed_files"), F.sum("size_bytes").alias("listed_bytes"))
    )
    live = (
        live_files(log, tables)
        .groupBy("database", "table_name")
        .agg(
            F.count(F.lit(1)).alias("live_files"),
            F.sum("size_bytes").alias("live_bytes"),
            F.count_if(F.col("size_bytes") < small_bytes).alias("small_live_files"),
        )
    )
    out = tables.select("database", "table_name").join(listed, ["database", "table_name"], "left").join(
        live, ["database", "table_name"], "left"
    )
    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "database", "table_name", zero("listed_files"), zero("listed_bytes"), zero("live_files"),
        zero("live_bytes"), zero("small_live_files"),
    )


def live_size_quantiles(log: DataFrame, tables: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per table with live files: count and the 0.5, 0.9 and 0.99 quantiles of live file sizes
    (each an actual size; rank error at most ``n / accuracy``; files whose logged size is NULL
    count as live files but take no rank)."""
    live = live_files(log, tables)
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy)
    return live.groupBy("database", "table_name").agg(
        F.count(F.lit(1)).alias("live_files"), q.alias("_q")
    ).select(
        "database", "table_name", "live_files",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def quote_identifier(name: Column) -> Column:
    """Backquoted identifier with inner backquotes doubled."""
    return F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))


def maintenance_targets(catalog: DataFrame, databases) -> DataFrame:
    """Non-view tables of the given databases with their safely quoted names."""
    return (
        catalog.where(F.col("database").isin(*databases) & (F.col("object_type") != "VIEW"))
        .select(
            "database",
            "table_name",
            "location",
            F.concat(quote_identifier(F.col("database")), F.lit("."), quote_identifier(F.col("table_name"))).alias(
                "quoted_name"
            ),
        )
    )
