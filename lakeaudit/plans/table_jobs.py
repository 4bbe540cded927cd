"""Jobs that register, append to and compact catalog tables."""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeaudit.session import saved, unique_name
from lakeaudit.sources import tables
from lakeaudit.sources.lake import Lake

TARGET_FILE_BYTES = 1024 * 1024 * 1024
#: Files below this size are worth merging.
SMALL_FILE_BYTES = 128 * 1024 * 1024
#: How the catalog shows the partition of rows without a value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def register_journal(spark: SparkSession, lake_dir: str, name: str | None = None) -> DataFrame:
    """Register the stored journal files as a new table (no copy) and read it in full."""
    name = name or f"bronze.{unique_name('journal_entry_ext')}"
    return tables.register_external(spark, name, Lake(spark, lake_dir).path("journal_entry_cdc"))


class CompactionRefused(RuntimeError):
    """Compaction cannot safely run on this table."""


def data_files(spark: SparkSession, location: str) -> DataFrame:
    """``(path, length)`` of the data files under ``location``; file contents are not read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(location)
        .select("path", "length")
    )


def compact_table(spark: SparkSession, name: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite table ``name`` as ``ceil(total bytes / target_bytes)`` files without changing
    its rows; a table that has no more files than that stays as it is.

    The new files go to a fresh folder; their row count is checked against the table before the
    catalog entry is switched to them, so readers see either the old or the new files. Input
    partitions are merged without a shuffle. A partitioned table is compacted by
    :func:`compact_partitions`, and a partition that fails raises after all others are done.
    """
    if any(c.isPartition for c in spark.catalog.listColumns(tables.quote_name(name))):
        failed = [r["error"] for r in compact_partitions(spark, name, target_bytes).collect() if r["error"]]
        if failed:
            raise RuntimeError(f"{len(failed)} partitions of {name} were not compacted, the first because of: {failed[0]}")
        return spark.table(tables.quote_name(name))
    location = tables.table_location(spark, name)
    if not location:
        raise CompactionRefused(f"{name} has no storage location")
    sizes = data_files(spark, location).agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("b")).first()
    n_files = max(1, math.ceil(int(sizes["b"] or 0) / target_bytes))
    current = spark.table(tables.quote_name(name))
    if sizes["n"] <= n_files:
        return current
    expected = current.count()

    def same_rows(written: DataFrame) -> None:
        got = written.count()
        if got != expected:
            raise RuntimeError(f"compaction of {name} wrote {got} rows, expected {expected}; table unchanged")

    tables.replace_table(spark, name, current.coalesce(n_files), check=same_rows)
    return spark.table(tables.quote_name(name))


def _quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _partition_clause(partition: str) -> str:
    """``PARTITION (...)`` for a partition as the catalog shows it, such as ``day=2026-01-01/part=a%2Fb``."""
    values = (item.split("=", 1) for item in partition.split("/"))
    literals = []
    for column, value in values:
        text = unquote(value).replace("\\", "\\\\").replace("'", "\\'")
        literals.append(f"{_quoted(unquote(column))} = " + ("NULL" if value == NULL_PARTITION else f"'{text}'"))
    return f"PARTITION ({', '.join(literals)})"


def _file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Bytes of each data file in ``folder``, asked from its file system without a job."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return [f.getLen() for f in found if f.isFile() and f.getPath().getName()[0] not in "._"]


def _compact_partition(
    spark: SparkSession, name: str, partition: str, stored: T.StructType, root: str, target_bytes: int
) -> tuple:
    """Compact one partition; files before and after, its rows, and the files it no longer uses."""
    q, clause = tables.quote_name(name), _partition_clause(partition)
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {q} {clause}").collect()
    # The partition's details come before those of the table.
    location = next(r["data_type"] for r in detail if r["col_name"] == "Location")
    rows = spark.read.schema(stored).parquet(location)
    sizes = _file_sizes(spark, location)
    small = [size for size in sizes if size < SMALL_FILE_BYTES]
    if len(small) < 2:
        return len(sizes), len(sizes), rows.count(), []
    folder = f"{root}/{partition}"
    expected = 0
    in_small = F.col("_metadata.file_size") < SMALL_FILE_BYTES
    for part, files in ((in_small, math.ceil(sum(small) / target_bytes)), (~in_small, len(sizes) - len(small))):
        if files:
            seen = Observation()
            rows.where(part).observe(seen, F.count(F.lit(1)).alias("n")).coalesce(files).write.mode("append").parquet(folder)
            expected += seen.get["n"]
    written = spark.read.schema(stored).parquet(folder)
    got = written.count()
    if got != expected:
        raise RuntimeError(f"{got} rows were written, expected {expected}; the partition is unchanged")
    before = rows.inputFiles()
    spark.sql(f"ALTER TABLE {q} {clause} SET LOCATION '{folder}'")
    return len(sizes), len(written.inputFiles()), got, before


def compact_partitions(
    spark: SparkSession, name: str, target_bytes: int = TARGET_FILE_BYTES, at_once: int = 8
) -> DataFrame:
    """Compact partitioned table ``name`` partition by partition; one row for each of them.

    Only partitions with at least two files below ``SMALL_FILE_BYTES`` are touched. Their small files
    become ``ceil(bytes / target_bytes)`` ones in a new folder, and the catalog's entry of the partition is
    switched to it once the row count is checked: readers see a partition's old or its new files. As a
    partition moves as a whole, large files beside small ones are copied too, into as many files.

    ``partition`` is the partition as the catalog shows it; ``error`` says why one failed, which keeps its
    old files and does not stop the others. ``at_once`` partitions are worked on at the same time.
    """
    q = tables.quote_name(name)
    root = tables.new_version_path(spark, name)
    parts = {c.name for c in spark.catalog.listColumns(q) if c.isPartition}
    stored = T.StructType([f for f in spark.table(q).schema.fields if f.name not in parts])

    def compact(partition: str) -> tuple:
        try:
            return partition, *_compact_partition(spark, name, partition, stored, root, target_bytes), None
        except Exception as exc:  # reported as data, the other partitions are still compacted
            return partition, None, None, None, [], f"{type(exc).__name__}: {exc}"

    partitions = [r[0] for r in spark.sql(f"SHOW PARTITIONS {q}").collect()]
    with ThreadPoolExecutor(at_once) as pool:
        done = list(pool.map(inheritable_thread_target(spark)(compact), partitions))
    spark.catalog.refreshTable(q)
    tables.record_left_files(spark, name, [f for row in done for f in row[4]])
    return spark.createDataFrame(
        [(*row[:4], row[5]) for row in done],
        "partition string, files_before bigint, files_after bigint, row_count bigint, error string",
    )


def vacuum_report(
    spark: SparkSession,
    name: str,
    as_of: dt.datetime,
    retention: dt.timedelta = dt.timedelta(days=7),
    in_use: DataFrame | None = None,
) -> DataFrame:
    """``path, left_at`` of data files that table ``name`` stopped using before ``as_of - retention``.

    Time counts from when a file was replaced, not from when it was written. Files that any table or
    view of the catalog reads (``in_use``, looked up if not given) are never listed, nor are files that the
    table never used. Reports only: nothing is deleted, and files that someone has deleted are still listed.
    """
    in_use = tables.files_in_use(spark) if in_use is None else in_use
    left = tables.left_files(spark, name).where(F.col("left_at") < F.lit(as_of - retention).cast("timestamp"))
    return left.join(in_use, "path", "left_anti")


def maintain_databases(
    spark: SparkSession,
    databases,
    as_of: dt.datetime,
    retention: dt.timedelta = dt.timedelta(days=7),
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact every table of ``databases``, then report the files that each no longer uses.

    Views are skipped. ``compact`` counts the files it replaced and the rows that the table holds
    afterwards, ``vacuum`` the unused files past retention. A failing step is returned as data (status
    ``error`` and the whole message), and the job carries on with the next one. Nothing is deleted.
    """
    names = [
        (database, t.name)
        for database in databases
        for t in spark.catalog.listTables(tables.quote_name(database))
        if not t.isTemporary and (t.tableType or "").upper() != "VIEW"
    ]
    rows = []

    def run(step: str, database: str, table: str, work) -> None:
        try:
            rows.append((database, table, step, "ok", None, *work(f"{database}.{table}")))
        except Exception as exc:  # a failed step is reported as data
            rows.append((database, table, step, "error", f"{type(exc).__name__}: {exc}", None, None))

    def compact(name: str) -> tuple[int, int]:
        before = tables.table_files(spark, name)
        row_count = compact_table(spark, name, target_bytes).count()
        return len({*before} - {*tables.table_files(spark, name)}), row_count

    in_use: list[DataFrame] = []

    def unused(name: str) -> tuple[int, None]:
        if not in_use:  # listed once, after all tables are compacted
            in_use.append(saved(tables.files_in_use(spark), "files-in-use"))
        return vacuum_report(spark, name, as_of, retention, in_use[0]).count(), None

    for step, work in (("compact", compact), ("vacuum", unused)):
        for database, table in names:
            run(step, database, table, work)
    return spark.createDataFrame(
        rows,
        "database string, table_name string, step string, status string, error string, files bigint, row_count bigint",
    )


# The registered journal table reads exactly the stored rows.
EXTERNAL_TABLE_SCAN_SQL = "SELECT * FROM journal_entry_cdc"
