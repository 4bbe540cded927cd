"""The corpus pipeline: from raw documents to token ids, in stages.

Each stage takes ``(spark, docs, folder)``, works on all that the one before it kept, and returns a
table that is written as Parquet and read again as the next one's ``docs``. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.llm.common import read_table, stored, without
from lakeaudit.llm.decontamination import leaked_items
from lakeaudit.llm.line_windows import remove_repeated_lines
from lakeaudit.llm.near_duplicates import group_near_duplicates
from lakeaudit.llm.quality_classifier import classify
from lakeaudit.llm.sentence_pieces import encode_and_decode, model_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    verdicts = stored(classify(docs, read_table(spark, folder, "labels")), "quality")
    return without(docs, verdicts.filter(~F.col("kept")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of lines that occurred before, and documents of which nothing is left."""
    left = remove_repeated_lines(docs)
    left = left.filter((F.col("lines_removed") == 0) | (F.trim(F.translate("text", "\r\n\t", "   ")) != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without(docs, stored(group_near_duplicates(docs), "near-duplicates").filter(~F.col("kept")))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark items."""
    return without(docs, leaked_items(docs, read_table(spark, folder, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of what is left."""
    return encode_and_decode(docs, model_path())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
