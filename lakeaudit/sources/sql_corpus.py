"""SQL scripts as a table: one row per script file with its whole text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sql_folder(spark: SparkSession, folder: str, glob: str = "*.sql") -> DataFrame:
    """``(file_name, sql_text)``: one row per file matching ``glob`` in ``folder``, the whole file
    content with its line breaks (read as UTF-8)."""
    return (
        spark.read.text(folder, wholetext=True, pathGlobFilter=glob)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("sql_text"))
    )


def scripts_table(df: DataFrame) -> DataFrame:
    """Normalise a script table to ``(query_id, sql_text, script_path)``."""
    return df.select(
        F.col("script_id").alias("query_id"), "sql_text", "script_path"
    )
