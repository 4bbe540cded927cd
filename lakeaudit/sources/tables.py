"""Catalog tables stored as Parquet: atomic replacement, schema-evolving append, external
registration.

Parquet tables have no transaction log, so a replacement writes the new rows to a fresh folder,
checks them there, and then switches the catalog entry to that folder in one metadata call:
readers see either the old or the new files, never a mix.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeaudit.functions.text import quoted


def quote_name(name: str) -> str:
    """Backquote every part of a possibly qualified table name."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def ensure_database(spark: SparkSession, name: str) -> None:
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(name.split('.')[0])}")


def table_root(spark: SparkSession) -> str:
    """Folder new table versions are written below: the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_lakeaudit_tables"


def new_version_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    base = (root or table_root(spark)).rstrip("/")
    return f"{base}/{name}/v-{uuid.uuid4().hex[:16]}"


def table_location(spark: SparkSession, name: str) -> str | None:
    """Folder of the files that table ``name`` reads; None if it has none."""
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()
    location = next((r["data_type"] for r in detail if r["col_name"] == "Location"), None)
    return location.rstrip("/") if location else None


def table_files(spark: SparkSession, name: str) -> list[str]:
    """Data files that table ``name`` reads, as Spark lists them on the driver to plan a scan."""
    spark.catalog.refreshTable(quote_name(name))
    return spark.table(quote_name(name)).inputFiles()


def record_left_files(spark: SparkSession, name: str, files: list[str], root: str | None = None) -> None:
    """Note that table ``name`` has stopped using ``files`` now."""
    if files:
        left = spark.createDataFrame([(f,) for f in files], "path string")
        left.withColumn("left_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(_left_path(spark, name, root))


def left_files(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """``path, left_at`` of the files that table ``name`` has stopped using, and when it last did."""
    schema = "path string, left_at timestamp"
    try:
        found = spark.read.schema(schema).parquet(_left_path(spark, name, root))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return found.groupBy("path").agg(F.max("left_at").alias("left_at"))


def _left_path(spark: SparkSession, name: str, root: str | None) -> str:
    return f"{(root or table_root(spark)).rstrip('/')}/_left_files/{name}"


def files_in_use(spark: SparkSession) -> DataFrame:
    """``path`` of the files that any table or view of the catalog reads."""
    used: set[str] = set()
    for database in spark.catalog.listDatabases():
        for table in spark.catalog.listTables(quote_name(database.name)):
            name = f"{database.name}.{table.name}"
            if table.isTemporary:
                continue
            if (table.tableType or "").upper() != "VIEW":
                used.update(table_files(spark, name))
                continue
            try:  # views can read files without a table of their own
                used.update(spark.table(quote_name(name)).inputFiles())
            except AnalysisException:  # such a view reads nothing
                continue
    return spark.createDataFrame([(f,) for f in used], "path string")


def point_table_at(
    spark: SparkSession, name: str, path: str, root: str | None = None, left: list[str] | None = None
) -> None:
    """Create ``name`` over the version folder ``path`` or switch its location there (one catalog
    operation). The files that it no longer uses are recorded afterwards, or added to ``left`` if given."""
    ensure_database(spark, name)
    q = quote_name(name)
    if table_exists(spark, name):
        before = table_files(spark, name)
        spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")
        _leave(spark, name, sorted({*before} - {*table_files(spark, name)}), root, left)
    else:
        spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{path}'")


def _leave(spark: SparkSession, name: str, files: list[str], root: str | None, left: list[str] | None) -> None:
    if left is None:
        record_left_files(spark, name, files, root)
    else:
        left.extend(files)


def replace_table(
    spark: SparkSession, name: str, df: DataFrame, check=None, root: str | None = None, left: list[str] | None = None
) -> str:
    """Write ``df`` as a new version of table ``name`` and switch the table to it.

    ``check`` (a function of the written DataFrame) runs on the new files before the switch and
    raises to keep the old version. Returns the new folder. If the columns change, the table is
    registered anew, so that for a moment the catalog does not list it. A caller that replaces a table
    many times gives a list ``left`` for the files it stops using and records them itself, once.
    """
    path = new_version_path(spark, name, root)
    df.write.parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    if check is not None:
        check(written)
    if table_exists(spark, name) and _columns(spark.table(quote_name(name))) != _columns(written):
        _register_anew(spark, name, path, root, left)
    else:
        point_table_at(spark, name, path, root, left)
    return path


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def _register_anew(spark: SparkSession, name: str, path: str, root: str | None, left: list[str] | None) -> None:
    """Replace the catalog entry of ``name``, as switching its location would keep the old columns."""
    if spark.catalog.getTable(quote_name(name)).tableType != "EXTERNAL":
        raise SchemaConflict(f"{name} has other columns and holds files of its own, which a replacement would delete")
    before = table_files(spark, name)
    spark.sql(f"DROP TABLE {quote_name(name)}")  # its files stay
    point_table_at(spark, name, path, root)
    _leave(spark, name, before, root, left)


def register_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Register existing files as table ``name`` without copying them; the schema comes from
    the files, and so do the partitions of a partitioned folder. Dropping the table later leaves
    the files in place."""
    ensure_database(spark, name)
    spark.sql(f"CREATE TABLE {quote_name(name)} USING {fmt} LOCATION '{path}'")
    if any(c.isPartition for c in spark.catalog.listColumns(quote_name(name))):
        spark.catalog.recoverPartitions(quote_name(name))
    return spark.table(name)


class SchemaConflict(TypeError):
    """A batch column whose type differs from the table's column of the same name."""


def append_evolve(spark: SparkSession, name: str, batch: DataFrame, root: str | None = None) -> None:
    """Append ``batch`` to table ``name``, matching columns by name.

    Creates the table on first use. New columns are added to the table first (older rows read
    NULL there); columns the batch lacks are filled with typed NULLs. A column whose type differs
    from the table's raises :class:`SchemaConflict` before anything changes. Rows are appended
    as they are: no deduplication, and a rerun appends again.
    """
    if not table_exists(spark, name):
        ensure_database(spark, name)
        path = new_version_path(spark, name, root)
        batch.write.parquet(path)
        point_table_at(spark, name, path)
        return
    current = spark.table(name).schema
    resolver = spark.conf.get("spark.sql.caseSensitive", "false") == "true"

    def norm(n: str) -> str:
        return n if resolver else n.lower()

    by_name = {norm(f.name): f for f in current.fields}
    conflicts = []
    added = []
    for f in batch.schema.fields:
        existing = by_name.get(norm(f.name))
        if existing is None:
            added.append(f)
        elif existing.dataType != f.dataType:
            conflicts.append(f"{f.name}: table {existing.dataType.simpleString()}, batch {f.dataType.simpleString()}")
    if conflicts:
        raise SchemaConflict(f"cannot append to {name}: " + "; ".join(conflicts))
    if added:
        cols = ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {quote_name(name)} ADD COLUMNS ({cols})")
    target = spark.table(name).schema
    batch_names = {norm(f.name): f.name for f in batch.schema.fields}
    aligned = batch.select(
        *[
            (quoted(batch_names[norm(f.name)]) if norm(f.name) in batch_names else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
    )
    aligned.write.mode("append").insertInto(quote_name(name))
