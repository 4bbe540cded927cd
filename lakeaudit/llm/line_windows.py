"""Remove passages that an earlier document, or an earlier line of the same one, already holds.

Short lines are units; long lines are cut into units at sentence ends, long sentences after some
words. Every three consecutive units form a window, known by two hashes; blank lines between them
do not count. Two short lines around a blank one form a window as well. Of each window that occurs
more than once in the corpus the first occurrence (by ``doc_id``, then position) is kept; the units
that later occurrences cover are merged and removed. Each removed unit survives where its window
first occurred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.functions.sqltext import let
from lakeaudit.llm.common import read_table, stored

WINDOW = 3


#: Characters up to which a line stays whole.
LONG = 100
#: A sentence, or 80 characters and the rest of the word.
PIECE = r"(?s).{1,79}?(?:[.!?]+\s+|[。！？]+)|.{80}\S{0,40}\s*|.+"


def _units(text: Column) -> Column:
    """``(line, whole, piece)`` of each unit: its line's number, whether it is all of it, and its text."""

    def cut(line: Column, i: Column) -> Column:
        whole = F.length(line) <= LONG
        pieces = F.when(whole, F.array(line)).otherwise(F.regexp_extract_all(line, F.lit(PIECE), F.lit(0)))
        return F.transform(pieces, lambda x: F.struct(i.alias("line"), whole.alias("whole"), x.alias("piece")))

    return F.flatten(F.transform(F.split(text, "\n"), cut))


def _windows(text: Column) -> Column:
    """``(line, start, stop, high, low)`` of each window: its line, first and last unit and two hashes."""

    def bare(unit: Column, i: Column) -> Column:
        plain = F.trim(F.translate(unit["piece"], "\r\t", "  "))
        return F.struct(i.alias("at"), unit["line"].alias("line"), unit["whole"].alias("whole"), plain.alias("text"))

    def window(units: Column, i: Column) -> Column:
        own = [F.get(units, i + k) for k in range(WINDOW)]
        texts = [x["text"] for x in own]
        return F.struct(
            own[0]["line"].alias("line"), own[0]["at"].alias("start"), own[-1]["at"].alias("stop"),
            F.xxhash64(*texts).alias("high"), F.hash(*texts).alias("low"),
        )

    def starts(units: Column) -> Column:
        last = F.size(units) - WINDOW
        return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))

    def of(units: Column) -> Column:
        def around_blank(i: Column) -> Column:
            own = [F.get(units, i + k) for k in range(WINDOW)]
            blanks = sum((F.when(x["text"] == "", 1).otherwise(0) for x in own), F.lit(0))
            return (blanks == 1) & own[0]["whole"] & own[1]["whole"] & own[2]["whole"]

        filled = F.filter(units, lambda x: x["text"] != "")
        return F.concat(
            let(filled, lambda found: F.transform(starts(found), lambda i: window(found, i))),
            F.transform(F.filter(starts(units), around_blank), lambda i: window(units, i)),
        )

    return let(F.transform(_units(text), bare), of)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with the text that is left, and ``lines_removed``.

    ``lines_removed`` counts lines that are gone in whole or in part. Texts of fewer than three units,
    empty and NULL texts stay as they are. A text whose every line is removed becomes empty. Rows equal in ``doc_id`` and text count as one document and
    are treated alike; rows with a NULL ``doc_id`` come first in the order. A column named
    ``lines_removed`` is replaced.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "lines_removed")]
    # Numbered, so that names with dots or of columns here do no harm.
    kept = F.struct(F.lit(0).alias("none"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)))
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), kept.alias("others"))
    windows = stored(
        rows.select("doc_id", "text_key", F.explode(_windows(F.col("text"))).alias("w")).select(
            "doc_id", "text_key", "w.*"
        ),
        "line-windows",
    )
    place = F.struct("doc_id", "text_key", "line", "start")
    repeated = stored(
        windows.groupBy("high", "low")
        .agg(F.count("*").alias("n"), F.min(place).alias("first"))
        .filter("n > 1")
        .drop("n"),
        "line-windows-repeated",
    )
    covered = (
        windows.join(repeated, ["high", "low"])
        .filter(~F.struct("doc_id", "text_key", "line").eqNullSafe(F.struct("first.doc_id", "first.text_key", "first.line")))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "stop")).alias("later"))
        .withColumnsRenamed({"doc_id": "covered_id", "text_key": "covered_key"})
    )

    def rest(units: Column) -> Column:
        """The text that is left, and the number of lines that lost something."""
        gone = F.array_distinct(F.flatten(F.transform("later", lambda w: F.sequence(w["start"], w["stop"]))))

        def joined(left: Column) -> Column:
            def piece(x: Column, i: Column) -> Column:
                new_line = (i > 0) & (F.get(left, i - 1)["line"] != x["line"])
                return F.when(new_line, F.concat(F.lit("\n"), x["piece"])).otherwise(x["piece"])

            return F.array_join(F.transform(left, piece), "")

        kept = F.array_except(F.sequence(F.lit(0), F.size(units) - 1), gone)
        return F.struct(
            let(F.transform(kept, lambda i: F.get(units, i)), joined).alias("text"),
            F.size(F.array_distinct(F.transform(gone, lambda i: F.get(units, i)["line"]))).alias("lines"),
        )

    named = {c: F.col("others")[f"c{i}"].alias(c) for i, c in enumerate(others)}
    return (
        rows.join(
            covered,
            rows["doc_id"].eqNullSafe(covered["covered_id"]) & (rows["text_key"] == covered["covered_key"]),
            "left",
        )
        .select(
            "doc_id",
            "others",
            "text",
            F.when(F.col("later").isNotNull(), let(_units(F.col("text")), rest)).alias("rest"),
        )
        .select(
            "doc_id",
            "others",
            F.when(F.col("rest").isNull(), F.col("text")).otherwise(F.col("rest.text")).alias("text"),
            F.coalesce("rest.lines", F.lit(0)).alias("lines_removed"),
        )
        .select(*(named.get(c, c) for c in docs.columns if c != "lines_removed"), "lines_removed")
    )


def corpus_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of lines that occurred before."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))
