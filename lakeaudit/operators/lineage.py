"""Column lineage of SQL scripts, as per-row expressions over a ``(query_id, sql_text)`` table.

Input is any table of SQL texts: a query log, the script table of a repository, or a folder of
script files read with :func:`lakeaudit.sources.sql_corpus.read_sql_folder`. Nothing here
shuffles except the corpus-wide summaries (column usage and rename conflicts), which aggregate
partially before their exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.functions import sqltext as s
from lakeaudit.functions.names import snake_case_col
from lakeaudit.session import spread_for_cpu


def parse_scripts(df: DataFrame, id_col: str = "query_id", text_col: str = "sql_text") -> DataFrame:
    """Add ``_toks``, ``_bounds`` and ``_items`` (array of ``struct(pos, item, kind)``).

    Scripts that have them already are returned as they are, so a job can parse once for several reports.
    """
    if {"_toks", "_bounds", "_items"} <= {*df.columns}:
        return df
    toks = spread_for_cpu(df).withColumn("_toks", s.tokens(F.col(text_col)))
    bounds = toks.withColumn("_bounds", s.select_bounds(F.col("_toks")))
    items = bounds.withColumn("_texts", s.list_items(F.col("_toks"), F.col("_bounds")))
    return items.withColumn(
        "_items",
        F.transform(
            "_texts",
            lambda it, i: F.struct((i + 1).cast("int").alias("pos"), it.alias("item"), s.item_kind(it).alias("kind")),
        ),
    ).drop("_texts")


def _items(df: DataFrame, id_col: str = "query_id") -> DataFrame:
    return parse_scripts(df).select(id_col, F.inline("_items"))


def select_items(df: DataFrame) -> DataFrame:
    """One row per select-list item: ``query_id, pos, item, kind``."""
    return _items(df)


def plain_sources(df: DataFrame) -> DataFrame:
    """Source column of each plain item."""
    return (
        _items(df)
        .where(F.col("kind") == "plain")
        .select("query_id", "pos", s.plain_source(F.col("item")).alias("source_column"))
    )


def cast_lineage(df: DataFrame) -> DataFrame:
    """Source column and alias of each cast / try_cast item."""
    return (
        _items(df)
        .where(F.col("kind") == "cast")
        .select(
            "query_id",
            "pos",
            s.cast_source(F.col("item")).alias("source_column"),
            s.cast_alias(F.col("item")).alias("alias"),
        )
    )


def case_sources(df: DataFrame) -> DataFrame:
    """Source column of each CASE item: first column after its first WHEN."""
    return (
        _items(df)
        .where(F.col("kind") == "case")
        .select("query_id", "pos", s.case_source(F.col("item")).alias("source_column"))
    )


def case_renames(df: DataFrame) -> DataFrame:
    """Renames made by CASE null guards (``case when c is null then null ... end as n``)."""
    r = (
        _items(df)
        .where(F.col("kind") == "case")
        .select("query_id", "pos", s.null_guard_rename(F.col("item")).alias("r"))
    )
    return r.where(F.col("r.source").isNotNull() & (F.col("r.source") != F.col("r.alias"))).select(
        "query_id", "pos", F.col("r.source").alias("source_column"), F.col("r.alias").alias("alias")
    )


def as_renames(df: DataFrame) -> DataFrame:
    """Renames made by plain ``<column> as <name>`` items."""
    r = (
        _items(df)
        .where(F.col("kind") == "plain")
        .select("query_id", "pos", s.plain_rename(F.col("item")).alias("r"))
    )
    return r.where(F.col("r.source").isNotNull() & (F.col("r.source") != F.col("r.alias"))).select(
        "query_id", "pos", F.col("r.source").alias("source_column"), F.col("r.alias").alias("alias")
    )


def _sources(items: Column) -> Column:
    """Source of every item of an ``_items`` array, NULLs removed, order kept."""
    return F.filter(
        F.transform(items, lambda x: s.item_source(x["item"], x["kind"])),
        lambda c: c.isNotNull(),
    )


def selected_columns(df: DataFrame) -> DataFrame:
    """Source columns of each script in select order, duplicates kept."""
    p = parse_scripts(df)
    return p.where(F.size("_items") > 0).select("query_id", _sources(F.col("_items")).alias("columns"))


def _rename_pairs(items: Column) -> Column:
    """``struct(pos, source, alias)`` of every rename made by an item: casts with an alias that
    differs from the source, null guards and plain renames."""

    def pair(x):
        cast_src = s.cast_source(x["item"])
        cast_al = s.cast_alias(x["item"])
        guard = s.null_guard_rename(x["item"])
        plain = s.plain_rename(x["item"])
        src = (
            F.when(x["kind"] == "cast", cast_src)
            .when(x["kind"] == "case", guard["source"])
            .otherwise(plain["source"])
        )
        alias = (
            F.when(x["kind"] == "cast", cast_al)
            .when(x["kind"] == "case", guard["alias"])
            .otherwise(plain["alias"])
        )
        return F.struct(x["pos"].alias("pos"), src.alias("source"), alias.alias("alias"))

    return F.filter(
        F.transform(items, pair),
        lambda p: p["source"].isNotNull() & p["alias"].isNotNull() & (p["source"] != p["alias"]),
    )


def alias_map(df: DataFrame) -> DataFrame:
    """All renames of each script as a map; a source renamed twice keeps the alias of its
    highest-position item."""
    pairs = parse_scripts(df).select("query_id", _rename_pairs(F.col("_items")).alias("_p"))

    def last_wins(ps):
        kept = F.filter(ps, lambda p: ~F.exists(ps, lambda q: (q["source"] == p["source"]) & (q["pos"] > p["pos"])))
        return F.map_from_entries(F.transform(kept, lambda p: F.struct(p["source"], p["alias"])))

    return pairs.where(F.size("_p") > 0).select("query_id", s.let(F.col("_p"), last_wins).alias("aliases"))


def column_usage(df: DataFrame) -> DataFrame:
    """Per source column: number of scripts selecting it and total number of uses.

    Each script contributes one row per distinct column with its local count, so the shuffle
    carries at most one row per script and column and is partially aggregated.
    """
    cols = selected_columns(df)
    def counts(cs):
        return F.transform(
            F.array_distinct(cs),
            lambda c: F.struct(c.alias("c"), F.size(F.filter(cs, lambda d: d == c)).alias("n")),
        )

    per_script = cols.select(F.explode(s.let(F.col("columns"), counts)).alias("u"))
    return per_script.groupBy(F.col("u.c").alias("source_column")).agg(
        F.count(F.lit(1)).alias("scripts"), F.sum("u.n").alias("uses")
    )


def rename_conflicts(df: DataFrame) -> DataFrame:
    """Source columns renamed to more than one distinct alias across the corpus."""
    pairs = parse_scripts(df).select("query_id", F.explode(_rename_pairs(F.col("_items"))).alias("p"))
    return (
        pairs.groupBy(F.col("p.source").alias("source_column"))
        .agg(
            F.array_sort(F.collect_set("p.alias")).alias("aliases"),
            F.count_distinct("query_id").alias("scripts"),
        )
        .where(F.size("aliases") > 1)
    )


def unparsed_scripts(df: DataFrame) -> DataFrame:
    """Scripts without a readable select list, with ``null_text``, ``blank`` or
    ``no_select_list`` as the reason."""
    p = parse_scripts(df)
    remaining = s.strip_edges(F.array_join("_toks", ""))
    reason = (
        F.when(F.col("sql_text").isNull(), F.lit("null_text"))
        .when(remaining == "", F.lit("blank"))
        .otherwise(F.lit("no_select_list"))
    )
    return p.where(F.coalesce(F.size("_items"), F.lit(0)) == 0).select(
        "query_id", "script_path", reason.alias("reason")
    )


def _target_object() -> Column:
    """Object that the CREATE statement before the select list of a parsed script makes."""
    prefix = F.when(
        F.col("_bounds.sel").isNotNull(),
        F.array_join(F.slice("_toks", F.lit(1), F.col("_bounds.sel") - 1), ""),
    ).otherwise(F.array_join("_toks", ""))
    return s.create_target(prefix)


def table_lineage(df: DataFrame) -> DataFrame:
    """Per script: the object its CREATE statement makes and the table its select list reads."""
    p = parse_scripts(df)
    has_list = F.size("_items") > 0
    return p.select(
        "query_id",
        _target_object().alias("target_object"),
        F.when(has_list, s.source_table(F.col("_toks"), F.col("_bounds"))).alias("source_table"),
    )


def schema_check(df: DataFrame, table_columns: DataFrame) -> DataFrame:
    """Each selected column (``*`` skipped) against the columns of the table the script reads.

    ``table_columns`` holds ``(table_name, column_name)`` of the known tables; names compare
    ignoring case. Status is ``unknown_table``, ``ok`` or ``unknown_column``.
    """
    p = parse_scripts(df).where(F.size("_items") > 0)
    cols = p.select(
        "query_id",
        s.source_table(F.col("_toks"), F.col("_bounds")).alias("source_table"),
        F.posexplode(_sources(F.col("_items"))).alias("p0", "source_column"),
    ).where(F.col("source_column") != "*")
    known_tables = table_columns.select(F.col("table_name").alias("_t")).distinct()
    known_cols = table_columns.select(
        F.col("table_name").alias("_t2"), F.lower("column_name").alias("_c")
    ).distinct()
    j = cols.join(F.broadcast(known_tables), cols["source_table"] == F.col("_t"), "left").join(
        F.broadcast(known_cols),
        (cols["source_table"] == F.col("_t2")) & (F.lower(cols["source_column"]) == F.col("_c")),
        "left",
    )
    status = (
        F.when(F.col("_t").isNull(), F.lit("unknown_table"))
        .when(F.col("_c").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("unknown_column"))
    )
    return j.select(
        "query_id",
        (F.col("p0") + 1).cast("int").alias("pos"),
        "source_column",
        "source_table",
        status.alias("status"),
    )


def item_lineage(df: DataFrame, id_col: str = "file_name") -> DataFrame:
    """Item-level lineage of every item that has a source: position, kind, source column and
    the item's output (target) column."""
    items = parse_scripts(df, id_col=id_col).select(id_col, F.inline("_items"))
    return items.select(
        id_col,
        "pos",
        "kind",
        s.item_source(F.col("item"), F.col("kind")).alias("source_column"),
        s.output_name(F.col("item")).alias("target_column"),
    ).where(F.col("source_column").isNotNull())


def snake_case_collisions(df: DataFrame) -> DataFrame:
    """Per script, snake_case names shared by two or more distinct output names."""
    p = parse_scripts(df)
    names = F.array_distinct(
        F.filter(F.transform("_items", lambda x: s.output_name(x["item"])), lambda n: n.isNotNull())
    )
    def groups(ns):
        pairs = F.transform(ns, lambda n: F.struct(n.alias("n"), snake_case_col(n).alias("sn")))

        def by_snake(ps):
            return F.transform(
                F.array_distinct(F.transform(ps, lambda p: p["sn"])),
                lambda sn: F.struct(
                    sn.alias("snake_name"),
                    F.array_sort(F.transform(F.filter(ps, lambda p: p["sn"] == sn), lambda p: p["n"])).alias("names"),
                ),
            )

        return s.let(pairs, by_snake)

    return p.select("query_id", F.inline(s.let(names, groups))).where(F.size("names") > 1)


def column_impact(df: DataFrame) -> DataFrame:
    """Impact of each bronze column: the objects whose scripts select it.

    One row per source table and source column (``*`` skipped): ``targets``, the distinct
    objects created by scripts selecting it, sorted; ``scripts``, the number of such scripts.
    Scripts without a CREATE target count under no target. Per-script columns are made
    distinct before the shuffle, which is partially aggregated.
    """
    p = parse_scripts(df).where(F.size("_items") > 0)
    used = p.select(
        "query_id",
        _target_object().alias("target_object"),
        s.source_table(F.col("_toks"), F.col("_bounds")).alias("source_table"),
        F.explode(F.array_distinct(_sources(F.col("_items")))).alias("source_column"),
    ).where(F.col("source_column") != "*")
    return used.groupBy("source_table", "source_column").agg(
        F.array_sort(F.collect_set("target_object")).alias("targets"),
        F.count(F.lit(1)).alias("scripts"),
    )


def view_changes(df: DataFrame) -> DataFrame:
    """Columns that each script of an object adds or drops against the object's previous script.

    ``df`` has ``modified_ts`` beside the columns of a script table; an object's scripts are ordered by
    it, then by ``query_id``. Names are compared and returned in lower case. Scripts with an item ``*``
    or ``q.*`` are passed over, since their columns are unknown, and so are items without an output
    name. The window sorts one row per script, which carries column names only.
    """
    p = parse_scripts(df).where(F.size("_items") > 0)
    names = F.transform("_items", lambda x: F.lower(s.unquoted_output_name(x["item"])))
    scripts = p.where(~F.exists("_items", lambda x: x["item"].rlike(s.STAR_ITEM_RE))).select(
        "query_id",
        "modified_ts",
        F.lower(_target_object()).alias("target_object"),
        F.array_distinct(F.filter(names, lambda n: n.isNotNull())).alias("_columns"),
    )
    in_order = Window.partitionBy("target_object").orderBy("modified_ts", "query_id")
    compared = scripts.where(F.col("target_object").isNotNull()).select(
        "*", F.lag(F.struct("query_id", "_columns")).over(in_order).alias("_previous")
    )

    def only(these, those, change: str) -> Column:
        return F.transform(F.array_except(these, those), lambda c: F.struct(c.alias("column_name"), F.lit(change).alias("change")))

    previous = F.col("_previous._columns")
    changes = F.concat(only("_columns", previous, "added"), only(previous, F.col("_columns"), "dropped"))
    return compared.where(F.col("_previous").isNotNull()).select(
        "query_id", F.col("_previous.query_id").alias("previous_query_id"), "target_object", F.inline(changes)
    )
