"""Column expressions that read the select list of SQL text, without leaving the JVM.

A script is cut into tokens with one regular expression (quoted text, comments, the words
select and from, runs of other text, single brackets, commas and semicolons). A single fold over the token array (``aggregate``) tracks
bracket depth and records where the first depth-0 ``select`` starts, where the list ends
(depth-0 ``from``, ``;`` or the end) and where its depth-0 commas are. Items are slices of the
token array. Everything is a per-row expression, so lineage never shuffles.

A *column reference* is a dotted name of letters, digits and underscores, outside quotes, not
a number, not followed by ``(`` and not a keyword; its last segment is the column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token per match: quoted text, backquoted names, line and block comments, the words
# select and from, a run of any other text that holds none of these nor a bracket, comma or
# semicolon, then any single character. Keeping the other text in runs keeps the token arrays
# short, so the depth fold touches little more than the structural tokens.
KEYWORD_TOKEN = r"(?<![\p{L}\p{M}\p{Nd}_])(?i:select|from)(?![\p{L}\p{M}\p{Nd}_])"
TOKEN_RE = (
    r"'(?:[^']|'')*+'?"
    r"|`(?:[^`]|``)*+`?"
    r"|--[^\r\n]*+"
    r"|/\*(?:[^*]|\*(?!/))*+(?:\*/)?"
    r"|" + KEYWORD_TOKEN
    + r"|(?:(?!" + KEYWORD_TOKEN + r")[^'`(),;/\-]|/(?!\*)|-(?!-))++"
    r"|[\s\S]"
)

# Words that are never column references (compared ignoring case).
KEYWORDS = (
    "as", "from", "null", "true", "false", "and", "or", "not", "is", "in",
    "case", "when", "then", "else", "end", "distinct", "year", "month", "day",
)

NAME = r"[\p{L}\p{M}\p{Nd}_]++(?:\.[\p{L}\p{M}\p{Nd}_]++)*+"
# Group 1 holds a candidate reference. Quoted text, numbers with exponents and the name after 'as' are consumed by
# the other alternatives, so they never become candidates.
REFERENCE_RE = (
    r"'(?:[^']|'')*+'?"
    r"|`(?:[^`]|``)*+`?"
    r"|(?<![\p{L}\p{M}\p{Nd}_.])[Aa][Ss]\s++" + NAME
    + r"|(?<![\p{L}\p{M}\p{Nd}_.])[0-9]++(?:\.[0-9]*+)?[eE][+-]?[0-9]++(?![\p{L}\p{M}\p{Nd}_.])"
    + r"|(?<![\p{L}\p{M}\p{Nd}_.])(" + NAME + r")(?!\s*\(|\.)"
)
NUMBER_RE = r"^[0-9]+(\.[0-9]+)*([eE][0-9]+)?$"
STAR_ITEM_RE = r"^(?:[\p{L}\p{M}\p{Nd}_]+\s*\.\s*)*\*$"
# An item ending in 'as <name>'; group 1 is the name.
ENDS_WITH_ALIAS_RE = r"(?is)(?<![\p{L}\p{M}\p{Nd}_.])as\s+([\p{L}\p{M}\p{Nd}_]+)$"
# An item that ends in 'as `name`', or that is a column reference ending in `name`; group 1 is the name.
QUOTED_OUTPUT_RE = r"(?is)^(?:.*\sas\s+|(?:(?:[\p{L}\p{M}\p{Nd}_]+|`[^`]+`)\.)*)`([^`]+)`$"
# A word in backquotes that needs none.
QUOTED_WORD_RE = r"`([\p{L}\p{M}\p{Nd}_]+)`"
# '<ref> as <name>' as the whole item.
PLAIN_RENAME_RE = r"(?is)^((?:[\p{L}\p{M}\p{Nd}_]+\.)*([\p{L}\p{M}\p{Nd}_]+))\s+as\s+([\p{L}\p{M}\p{Nd}_]+)$"
# 'case when <ref> is null then null ... end as <name>'.
NULL_GUARD_RE = (
    r"(?is)^case\s+when\s+((?:[\p{L}\p{M}\p{Nd}_]+\.)*([\p{L}\p{M}\p{Nd}_]+))\s+is\s+null\s+then\s+null\b"
    r".*(?<![\p{L}\p{M}\p{Nd}_.])end\s+as\s+([\p{L}\p{M}\p{Nd}_]+)$"
)
AFTER_FIRST_WHEN_RE = r"(?is)(?<![\p{L}\p{M}\p{Nd}_.])when(?![\p{L}\p{M}\p{Nd}_])(.*)$"
CAST_ITEM_RE = r"(?i)^(?:try_)?cast\s*\("
CASE_ITEM_RE = r"(?i)^case(?![\p{L}\p{M}\p{Nd}_])"
DISTINCT_RE = r"(?i)^distinct(?![\p{L}\p{M}\p{Nd}_])\s*"
EDGE_SPACE_RE = r"^\s+|\s+$"
SEGMENT = r"(?:`(?:[^`]|``)*`|[\p{L}\p{M}\p{Nd}_]+)"
DOTTED_SEGMENTS = SEGMENT + r"(?:\s*\.\s*" + SEGMENT + r")*"
LAST_SEGMENT_RE = r"(?:`((?:[^`]|``)*)`|([\p{L}\p{M}\p{Nd}_]+))$"
CREATE_TARGET_RE = (
    r"(?is)(?<![\p{L}\p{M}\p{Nd}_])create\b.*?(?<![\p{L}\p{M}\p{Nd}_])(?:view|table)\s+"
    r"(?:if\s+not\s+exists\s+)?(" + DOTTED_SEGMENTS + r")"
)
CTE_RE = (
    r"(?is)(?:(?<![\p{L}\p{M}\p{Nd}_])with|,)\s*([\p{L}\p{M}\p{Nd}_]+)\s+as\s*\(.*?(?<![\p{L}\p{M}\p{Nd}_])from\s+("
    + DOTTED_SEGMENTS + r")"
)


def let(value: Column, fn) -> Column:
    """Evaluate ``value`` once per row and pass it to ``fn`` as a lambda variable.

    Expressions used inside a higher-order function's lambda are otherwise re-evaluated for
    every element; binding them first keeps each fold linear.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def _is_comment(t: Column) -> Column:
    return t.startswith("--") | t.startswith("/*")


def tokens(text: Column) -> Column:
    """Tokens of ``text`` with comments removed; quoted text stays one token."""
    return F.filter(F.regexp_extract_all(text, F.lit(TOKEN_RE), 0), lambda t: ~_is_comment(t))


def strip_edges(s: Column) -> Column:
    return F.regexp_replace(s, EDGE_SPACE_RE, "")


def _depth_step(t: Column) -> Column:
    return F.when(t == "(", 1).when(t == ")", -1).otherwise(0)


def select_bounds(toks: Column) -> Column:
    """Fold over tokens: ``struct(depth, sel, end, commas)``.

    ``sel`` is the 1-based index of the first depth-0 ``select``; ``end`` that of the depth-0
    ``from`` or ``;`` closing its list (NULL at the end of the text); ``commas`` the depth-0
    commas in between. Only scalars and the comma list are carried, so the fold is linear in
    the number of tokens.
    """
    indexed = F.transform(toks, lambda t, i: F.struct((i + 1).alias("i"), t.alias("t"), F.lower(t).alias("lt")))
    zero = F.struct(
        F.lit(0).alias("depth"),
        F.lit(None).cast("int").alias("sel"),
        F.lit(None).cast("int").alias("end"),
        F.array().cast("array<int>").alias("commas"),
    )

    def step(acc, x):
        top = acc["depth"] == 0
        open_list = acc["sel"].isNotNull() & acc["end"].isNull() & top
        return F.struct(
            (acc["depth"] + _depth_step(x["t"])).alias("depth"),
            F.when(acc["sel"].isNull() & top & (x["lt"] == "select"), x["i"]).otherwise(acc["sel"]).alias("sel"),
            F.when(open_list & ((x["lt"] == "from") | (x["t"] == ";")), x["i"]).otherwise(acc["end"]).alias("end"),
            F.when(open_list & (x["t"] == ","), F.concat(acc["commas"], F.array(x["i"]))).otherwise(acc["commas"]).alias("commas"),
        )

    return F.aggregate(indexed, zero, step)


def _join_slice(toks: Column, start: Column, stop: Column) -> Column:
    """Text of tokens ``start .. stop-1`` (1-based)."""
    return F.array_join(F.slice(toks, start, stop - start), "")


def list_items(toks: Column, bounds: Column) -> Column:
    """Item texts of the select list: trimmed, a leading ``distinct`` removed from the first,
    empty items dropped. Empty when there is no select list."""
    stop = F.coalesce(bounds["end"], F.size(toks) + 1)
    cuts = F.concat(F.array(bounds["sel"]), bounds["commas"], F.array(stop))

    def items(env):
        def piece(k):
            text = strip_edges(_join_slice(env["toks"], F.element_at(env["cuts"], k) + 1, F.element_at(env["cuts"], k + 1)))
            return strip_edges(F.when(k == 1, F.regexp_replace(text, DISTINCT_RE, "")).otherwise(text))

        raw = F.transform(F.sequence(F.lit(1), F.size(env["cuts"]) - 1), piece)
        return F.filter(raw, lambda x: x != "")

    return F.when(bounds["sel"].isNull(), F.array().cast("array<string>")).otherwise(
        let(F.struct(toks.alias("toks"), cuts.alias("cuts")), items)
    )


def item_kind(item: Column) -> Column:
    """``cast`` (cast or try_cast then ``(``), ``case`` or ``plain``, ignoring case."""
    return (
        F.when(item.rlike(CAST_ITEM_RE), F.lit("cast"))
        .when(item.rlike(CASE_ITEM_RE), F.lit("case"))
        .otherwise(F.lit("plain"))
    )


def _valid_reference(name: Column) -> Column:
    return (name != "") & ~F.lower(name).isin(*KEYWORDS) & ~name.rlike(NUMBER_RE)


def last_segment(name: Column) -> Column:
    return F.substring_index(name, ".", -1)


def first_reference(text: Column) -> Column:
    """Column (last segment) of the first column reference in ``text``; NULL if none."""
    cands = F.filter(F.regexp_extract_all(text, F.lit(REFERENCE_RE), 1), _valid_reference)
    return last_segment(F.get(cands, 0))


def plain_source(item: Column) -> Column:
    """Source of a plain item: ``*`` for ``*`` / ``q.*``, else its first column reference."""
    return F.when(item.rlike(STAR_ITEM_RE), F.lit("*")).otherwise(first_reference(item))


def case_source(item: Column) -> Column:
    """Source of a CASE item: the first column reference after its first ``when``."""
    rest = F.regexp_extract(item, AFTER_FIRST_WHEN_RE, 1)
    return F.when(item.rlike(AFTER_FIRST_WHEN_RE), first_reference(rest))


def cast_parts(item: Column) -> Column:
    """``struct(inner, after)`` of a cast item: the text inside the cast's brackets and the text
    after its closing bracket (NULL when the bracket never closes)."""

    def parts(toks):
        open_at = F.array_position(toks, "(").cast("int")

        def with_open(o):
            indexed = F.transform(toks, lambda t, i: F.struct((i + 1).alias("i"), t.alias("t")))
            zero = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("int").alias("close"))

            def step(acc, x):
                after_open = x["i"] > o
                depth = F.when(after_open, acc["depth"] + _depth_step(x["t"])).otherwise(acc["depth"])
                closes = after_open & acc["close"].isNull() & (x["t"] == ")") & (acc["depth"] == 0)
                return F.struct(depth.alias("depth"), F.when(closes, x["i"]).otherwise(acc["close"]).alias("close"))

            close = F.aggregate(indexed, zero, step)["close"]
            return let(close, lambda c: F.struct(
                _join_slice(toks, o + 1, F.coalesce(c, F.size(toks) + 1)).alias("inner"),
                F.when(c.isNotNull(), _join_slice(toks, c + 1, F.size(toks) + 1)).alias("after"),
            ))

        return let(open_at, with_open)

    return let(F.regexp_extract_all(item, F.lit(TOKEN_RE), 0), parts)


def cast_source(item: Column) -> Column:
    """Source of a cast item: the first column reference inside the cast's brackets."""
    return first_reference(cast_parts(item)["inner"])


def cast_alias(item: Column) -> Column:
    """Alias of a cast item: the name after ``as`` that ends the item after the closing
    bracket; NULL if there is none."""
    after = cast_parts(item)["after"]
    return F.when(after.rlike(ENDS_WITH_ALIAS_RE), F.regexp_extract(after, ENDS_WITH_ALIAS_RE, 1))


def item_source(item: Column, kind: Column) -> Column:
    """Source column of an item by its kind."""
    return (
        F.when(kind == "cast", cast_source(item))
        .when(kind == "case", case_source(item))
        .otherwise(plain_source(item))
    )


def bracket_balance(item: Column) -> Column:
    toks = F.regexp_extract_all(item, F.lit(TOKEN_RE), 0)
    return F.size(F.filter(toks, lambda t: t == "(")) - F.size(F.filter(toks, lambda t: t == ")"))


def output_name(item: Column) -> Column:
    """Output name: the name after the last depth-0 ``as`` when the item ends in ``as <name>``,
    else the last segment of an item that is a single column reference, else NULL."""
    alias = F.regexp_extract(item, ENDS_WITH_ALIAS_RE, 1)
    single = item.rlike(r"^" + NAME + r"$") & _valid_reference(item)
    return (
        F.when(item.rlike(ENDS_WITH_ALIAS_RE) & (bracket_balance(item) == 0), alias)
        .when(single, last_segment(item))
    )


def unquoted_output_name(item: Column) -> Column:
    """Output name of an item whose names may stand in backquotes, which are removed."""
    quoted = F.regexp_extract(item, QUOTED_OUTPUT_RE, 1)
    return F.when(quoted != "", quoted).otherwise(output_name(F.regexp_replace(item, QUOTED_WORD_RE, "$1")))


def plain_rename(item: Column) -> Column:
    """``struct(source, alias)`` of a ``<ref> as <name>`` item, NULL fields otherwise."""
    ref = F.regexp_extract(item, PLAIN_RENAME_RE, 1)
    ok = item.rlike(PLAIN_RENAME_RE) & _valid_reference(ref)
    return F.struct(
        F.when(ok, F.regexp_extract(item, PLAIN_RENAME_RE, 2)).alias("source"),
        F.when(ok, F.regexp_extract(item, PLAIN_RENAME_RE, 3)).alias("alias"),
    )


def null_guard_rename(item: Column) -> Column:
    """``struct(source, alias)`` of a ``case when <ref> is null then null ... end as <name>``
    item, NULL fields otherwise."""
    ref = F.regexp_extract(item, NULL_GUARD_RE, 1)
    ok = item.rlike(NULL_GUARD_RE) & _valid_reference(ref)
    return F.struct(
        F.when(ok, F.regexp_extract(item, NULL_GUARD_RE, 2)).alias("source"),
        F.when(ok, F.regexp_extract(item, NULL_GUARD_RE, 3)).alias("alias"),
    )


def unquote_last_segment(name: Column) -> Column:
    """Last dotted segment of a name, backquotes removed, spaces and hyphens kept."""
    quoted_part = F.regexp_extract(name, LAST_SEGMENT_RE, 1)
    bare = F.regexp_extract(name, LAST_SEGMENT_RE, 2)
    return F.when(name.isNull() | (name == ""), F.lit(None).cast("string")).when(
        bare != "", bare
    ).otherwise(F.replace(quoted_part, F.lit("``"), F.lit("`")))


def create_target(prefix: Column) -> Column:
    """Object created by a ``CREATE ... VIEW|TABLE <name>`` statement in ``prefix``."""
    return unquote_last_segment(F.regexp_extract(prefix, CREATE_TARGET_RE, 1))


def source_table(toks: Column, bounds: Column) -> Column:
    """Table the select list reads: the first name after the depth-0 ``from`` that ends it,
    followed into a WITH block of the same script; NULL when the list ends at ``;`` or the end."""
    end = bounds["end"]
    ends_at_from = F.lower(F.element_at(toks, end)) == "from"
    rest = _join_slice(toks, end + 1, F.size(toks) + 1)
    name = unquote_last_segment(F.regexp_extract(rest, r"^\s*(" + DOTTED_SEGMENTS + r")", 1))
    prefix = _join_slice(toks, F.lit(1), bounds["sel"])

    def resolve(env):
        idx = F.array_position(F.transform(env["names"], lambda n: F.lower(n)), F.lower(env["name"])).cast("int")
        return F.when(idx > 0, unquote_last_segment(F.element_at(env["froms"], idx))).otherwise(env["name"])

    env = F.struct(
        name.alias("name"),
        F.regexp_extract_all(prefix, F.lit(CTE_RE), 1).alias("names"),
        F.regexp_extract_all(prefix, F.lit(CTE_RE), 2).alias("froms"),
    )
    return F.when(end.isNotNull() & ends_at_from, let(env, resolve))
