"""Column-lineage reports over the script table of a lake (``sql_scripts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeaudit.operators import lineage as L
from lakeaudit.sources.lake import CDC_TABLES, Lake
from lakeaudit.sources.sql_corpus import scripts_table

SCRIPTS = "sql_scripts"


def _scripts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return scripts_table(Lake(spark, lake_dir).table(SCRIPTS))


def select_items_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Select-list items of every script, with position and kind."""
    return L.select_items(_scripts(spark, lake_dir))


def plain_sources_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Source column of every plain item."""
    return L.plain_sources(_scripts(spark, lake_dir))


def cast_lineage_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Source column and alias of every cast item."""
    return L.cast_lineage(_scripts(spark, lake_dir))


def case_sources_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Source column of every CASE item."""
    return L.case_sources(_scripts(spark, lake_dir))


def case_renames_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Renames made by CASE null guards."""
    return L.case_renames(_scripts(spark, lake_dir))


def as_renames_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Renames made by plain ``column as name`` items."""
    return L.as_renames(_scripts(spark, lake_dir))


def selected_columns_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Source columns of each script in select order."""
    return L.selected_columns(_scripts(spark, lake_dir))


def alias_map_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rename map of each script."""
    return L.alias_map(_scripts(spark, lake_dir))


def column_usage_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How often each source column is selected across the corpus."""
    return L.column_usage(_scripts(spark, lake_dir))


def rename_conflicts_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Source columns renamed to different names across scripts and items."""
    return L.rename_conflicts(_scripts(spark, lake_dir))


def unparsed_scripts_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Scripts without a readable select list, with the reason."""
    return L.unparsed_scripts(_scripts(spark, lake_dir))


def table_lineage_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Object created and bronze table read by each script."""
    return L.table_lineage(_scripts(spark, lake_dir))


def snake_case_collisions_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Output names of each script that clash once converted to snake_case."""
    return L.snake_case_collisions(_scripts(spark, lake_dir))


def bronze_columns(spark: SparkSession, lake: Lake, tables=CDC_TABLES) -> DataFrame:
    """``(table_name, column_name)`` of the given tables, built from their schemas (a few
    hundred rows at most, so it is safe to broadcast)."""
    rows = [(t, f.name) for t in tables for f in lake.table(t).schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def schema_check_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each selected column checked against the bronze table its script reads."""
    lake = Lake(spark, lake_dir)
    return L.schema_check(_scripts(spark, lake_dir), bronze_columns(spark, lake))


def column_impact_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Objects built from each bronze column, for impact analysis of column changes."""
    return L.column_impact(_scripts(spark, lake_dir))


def view_changes_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Columns that each new script of a silver object adds or drops, before dependants break."""
    scripts = Lake(spark, lake_dir).table(SCRIPTS)
    return L.view_changes(scripts.withColumnRenamed("script_id", "query_id"))
