"""Find documents that leak benchmark questions, also with other numbers, names or units.

Texts are brought to templates: numbers, capitalised words and units after a number become typed
placeholders. Documents and items meet in a hash join on windows of five template words.
Where enough of an item's windows occur, the values in the placeholders are compared: within the
windows of one passage each value of the item must stand for one value of the document throughout. A capitalised word that
begins a sentence may be no name: if the texts mostly write it small, it has to be the same in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.functions.sqltext import let
from lakeaudit.llm.common import broadcast_if_bounded, read_table, stored

WINDOW = 5
#: Share of an item's windows that a document must hold.
CONTAINED = 0.8
#: Windows or document ids that may be sent to every task; with more, joins are shuffled.
BROADCAST_ROWS = 500_000

NAME = r"\p{Lu}(?<!\p{L}\p{Lu})\p{Ll}+"
NAME_INSIDE = r"\p{Lu}(?<=[\p{Ll},;] \p{Lu})\p{Ll}+"
NUMBER = r"[0-9][0-9.,]*(?<=[0-9])"
UNIT = (
    r"(?:kilometers?|meters?|miles?|feet|inches|kilograms?|grams?|pounds?|liters?|gallons?|hours?|minutes?"
    r"|seconds?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|km|cm|mm|kg|lb|ml|mph|kmh|m|g|l|h|s)"
)
PUNCTUATION = ".,;:!?\"'()[]"


def _template(text: Column) -> Column:
    """``text`` with typed placeholders, in lower case."""
    named = F.regexp_replace(text, NAME, "<name>")
    counted = F.regexp_replace(named, NUMBER, "<num>")
    return F.lower(F.regexp_replace(counted, rf"<num>( ?){UNIT}(?![\p{{L}}])", "<num>$1<unit>"))


def _plain(text: Column) -> Column:
    return F.translate(text, PUNCTUATION, "")


def _words(text: Column) -> Column:
    return F.split(text, r"[ \t\n\u000B\f\r]+")


def _tokens(text: Column) -> Column:
    """``t``, the template word, and ``v``, what the text has there; free-standing punctuation is none.

    Capitalised words are ``<name>`` inside a sentence and ``<first>`` elsewhere.
    """
    named = F.regexp_replace(F.regexp_replace(text, NAME_INSIDE, "<name>"), NAME, "<first>")
    pairs = F.arrays_zip(_words(_template(named)).alias("t"), _words(text).alias("v"))
    plain = F.transform(pairs, lambda w: F.struct(_plain(w["t"]).alias("t"), _plain(w["v"]).alias("v")))
    return F.filter(plain, lambda w: w["t"] != "")


def _small_words(texts: DataFrame) -> DataFrame:
    """``word``: those that the texts write small more often than as a name inside a sentence."""
    small = F.when(F.col("w.t") == "<name>", -1).when(F.col("w.t") == F.col("w.v"), 1)
    return (
        texts.select(F.explode(_tokens(F.col("text"))).alias("w"))
        .select(F.lower("w.v").alias("word"), small.alias("small"))
        .groupBy("word")
        .agg(F.sum("small").alias("small"))
        .filter("small > 0")
        .select("word")
    )


def _compared(found: Column, values: Column) -> Column:
    """``windows`` of a passage that hold, ``changed`` and ``consistent`` for the values in them.

    Windows with another word where both texts must have the same do not hold.
    """

    def covers(window: Column, value: Column) -> Column:
        return value["slot"].between(window["at"], window["at"] + WINDOW - 1)

    def of(held: Column) -> Column:
        def judge(inside: Column) -> Column:
            readings = F.array_distinct(F.transform(inside, lambda v: F.struct(v["value"], v["here"])))
            return F.struct(
                F.transform(held, lambda w: w["window"]).alias("windows"),
                F.exists(inside, lambda v: v["here"] != v["value"]).alias("changed"),
                (F.size(readings) == F.size(F.array_distinct(F.transform(inside, lambda v: v["value"])))).alias("consistent"),
            )

        return let(F.filter(values, lambda v: ~v["other"] & F.exists(held, lambda w: covers(w, v))), judge)

    return let(F.filter(found, lambda w: ~F.exists(values, lambda v: v["other"] & covers(w, v))), of)


def _window_hashes(text: Column) -> Column:
    """A hash for each window of template words; a shorter text is one window."""

    def of(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - WINDOW + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    words = F.array_remove(_words(_plain(_template(text))), "")
    return let(F.transform(words, lambda w: F.xxhash64(w)), of)


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, contained, changed_values`` for each item that a document leaks.

    ``contained`` is the share of the item's distinct windows found, ``changed_values`` tells that
    a number, name or unit differs from the item's. NULL and blank texts and items match nothing;
    an item of fewer than five words is one window, found only in a document of just these words.
    Repeated rows count once; a NULL ``doc_id`` is an id like others; other columns are ignored.
    """
    filled = F.trim(F.translate("text", "\n\r\t", "   ")) != ""
    questions = items.filter(filled).select("item_id", "text").distinct()
    windows = stored(
        questions.select("item_id", F.posexplode(_window_hashes(F.col("text"))).alias("at", "window")),
        "item-windows",
    )
    totals = windows.groupBy("item_id").agg(F.countDistinct("window").alias("windows"))
    known = broadcast_if_bounded(windows.select("window", "item_id").distinct(), BROADCAST_ROWS)
    texts = docs.filter(filled).select("doc_id", "text")
    candidates = stored(
        texts.select("doc_id", F.explode(_window_hashes(F.col("text"))).alias("window"))
        .join(known, "window")
        .groupBy("doc_id", "item_id")
        .agg(F.countDistinct("window").alias("found"))
        .join(totals, "item_id")
        .filter(F.col("found") >= CONTAINED * F.col("windows"))
        .select(F.col("doc_id").alias("candidate_id"), "item_id", "windows"),
        "leak-candidates",
    )
    ids = broadcast_if_bounded(candidates.select("candidate_id").distinct(), BROADCAST_ROWS)
    suspects = stored(
        texts.join(ids, texts["doc_id"].eqNullSafe(ids["candidate_id"]), "left_semi").distinct(), "leak-suspects"
    )
    # A passage is one run of windows at a fixed distance between its places in item and document.
    passages = (
        suspects.select("doc_id", F.posexplode(_window_hashes(F.col("text"))).alias("place", "window"))
        .join(windows, "window")
        .groupBy("doc_id", "item_id", (F.col("place") - F.col("at")).alias("shift"))
        .agg(F.collect_set(F.struct("at", "window")).alias("found"))
    )
    slots = questions.select("item_id", F.posexplode(_tokens(F.col("text"))).alias("slot", "word")).filter(
        F.col("word.t").rlike("<(num|name|first|unit)>")
    )
    own = suspects.select(F.col("doc_id").alias("own_id"), _tokens(F.col("text")).alias("words"))
    small = stored(_small_words(suspects.select("text").unionByName(questions.select("text"))), "leak-small-words")
    small = broadcast_if_bounded(small, BROADCAST_ROWS)
    covered = F.exists("found", lambda w: F.col("slot").between(w["at"], w["at"] + WINDOW - 1))
    read = (
        passages.join(slots, "item_id")
        .filter(covered)
        .join(own, F.col("doc_id").eqNullSafe(F.col("own_id")))
        .select("doc_id", "item_id", "shift", "slot", "word", F.get("words", F.col("slot") + F.col("shift")).alias("here"))
    )
    for side in ("word", "here"):
        first = F.when(F.col(f"{side}.t") == "<first>", F.lower(f"{side}.v"))
        known = small.select(F.col("word").alias(f"{side}_small"))
        read = read.join(known, first == F.col(f"{side}_small"), "left")
    ordinary = F.col("word_small").isNotNull() | F.col("here_small").isNotNull()
    value = F.struct(
        "slot",
        F.col("word.v").alias("value"),
        F.col("here.v").alias("here"),
        (ordinary & (F.col("word.v") != F.col("here.v"))).alias("other"),
    )
    values = (
        read.groupBy("doc_id", "item_id", "shift")
        .agg(F.collect_set(value).alias("values"))
        .withColumnsRenamed({"doc_id": "c_doc", "item_id": "c_item", "shift": "c_shift"})
    )
    none = F.array().cast("array<struct<slot:int,value:string,here:string,other:boolean>>")
    return (
        passages.join(
            values,
            F.col("doc_id").eqNullSafe(F.col("c_doc"))
            & (F.col("item_id") == F.col("c_item"))
            & (F.col("shift") == F.col("c_shift")),
            "left",
        )
        .select("doc_id", "item_id", _compared(F.col("found"), F.coalesce("values", none)).alias("passage"))
        .filter("passage.consistent")
        .groupBy("doc_id", "item_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("passage.windows")))).alias("found"),
            F.max("passage.changed").alias("changed_values"),
        )
        .join(totals, "item_id")
        .withColumn("contained", F.col("found") / F.col("windows"))
        .filter(F.col("contained") >= CONTAINED)
        .select("doc_id", "item_id", "contained", "changed_values")
    )


def corpus_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents leak."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
