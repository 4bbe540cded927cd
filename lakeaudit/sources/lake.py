"""Reading the tables of a lake and resolving logical names through the key registry.

A lake is a folder holding one Parquet table per name (``<folder>/<name>.parquet``), the
layout bronze tables land in. :class:`Lake` reads them lazily, so filters and column
selections reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The four change-data-capture tables of the finance bronze layer, by stored name.
CDC_TABLES = (
    "journal_entry_cdc",
    "gl_hierarchy_node_cdc",
    "commitment_item_cdc",
    "gl_account_text_cdc",
)


class TableNotFound(LookupError):
    """A logical or stored table name that cannot be resolved or read."""


@dataclass(frozen=True)
class Lake:
    """A folder of Parquet tables, one sub-folder or file per table name."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read table ``name``; raises :class:`TableNotFound` naming it when it is absent."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as exc:
            raise TableNotFound(f"table {name!r} does not exist in {self.root}") from exc

    def exists(self, name: str) -> bool:
        try:
            self.table(name)
        except TableNotFound:
            return False
        return True


@dataclass(frozen=True)
class RegistryEntry:
    table_name: str
    source_table: str
    primary_key: tuple[str, ...]


class KeyRegistry:
    """Logical table name to stored source table and ordered primary key.

    The registry is a small control table (one row per logical table); only the entry asked
    for is brought to the driver.
    """

    def __init__(self, df: DataFrame):
        self.df = df

    def entry(self, table_name: str) -> RegistryEntry:
        rows = self.df.where(F.col("table_name") == table_name).limit(2).collect()
        if not rows:
            raise TableNotFound(f"table {table_name!r} is not in the key registry")
        if len(rows) > 1:
            raise ValueError(f"table {table_name!r} is registered more than once")
        r = rows[0]
        return RegistryEntry(r["table_name"], r["source_table"], tuple(r["primary_key"]))

    def entries(self) -> list[RegistryEntry]:
        """All entries, for jobs that sweep the registry (one small control table)."""
        rows = self.df.select("table_name", "source_table", "primary_key").collect()
        return [RegistryEntry(r[0], r[1], tuple(r[2] or ())) for r in sorted(rows, key=lambda r: r[0])]


def source_name(
    table_name: str, catalog: str = "spark_catalog", schema: str = "bronze", prefix: str = "", suffix: str = ""
) -> str:
    """Full catalog name of the source of a logical table: ``catalog.schema.<prefix><table_name><suffix>``."""
    return f"{catalog}.{schema}.{prefix}{table_name}{suffix}"


def catalog_source(spark: SparkSession, table_name: str, **naming: str) -> DataFrame:
    """All rows of a logical table's source, found in the catalog by the rule of :func:`source_name`.

    Raises :class:`TableNotFound` with the full name when there is no such table.
    """
    name = source_name(table_name, **naming)
    quoted = ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
    if not spark.catalog.tableExists(quoted):
        raise TableNotFound(f"source table {name!r} of {table_name!r} does not exist")
    return spark.table(quoted)


def cdc_source(lake: Lake, registry: KeyRegistry, table_name: str) -> DataFrame:
    """Resolve a logical name through the registry and read all of its stored CDC table.

    Fails with an error naming the table when the name is not registered or its stored
    table does not exist.
    """
    entry = registry.entry(table_name)
    try:
        return lake.table(entry.source_table)
    except TableNotFound as exc:
        raise TableNotFound(
            f"source table {entry.source_table!r} of {table_name!r} does not exist"
        ) from exc
