"""Select items and selected columns of the whole script table against a plain Python reading
of the same rules, character by character."""

from __future__ import annotations

import re

from lakeaudit.operators import lineage as L
from lakeaudit.sources.lake import Lake
from lakeaudit.sources.sql_corpus import scripts_table

KEYWORDS = {"as", "from", "null", "true", "false", "and", "or", "not", "is", "in", "case", "when",
            "then", "else", "end", "distinct", "year", "month", "day"}
WORD = re.compile(r"[\w]")


def strip_comments(text: str) -> str:
    out, i, n = [], 0, len(text)
    while i < n:
        c = text[i]
        if c in "'`":
            j = i + 1
            while j < n:
                if text[j] == c:
                    if j + 1 < n and text[j + 1] == c:
                        j += 2
                        continue
                    break
                j += 1
            out.append(text[i:j + 1])
            i = j + 1
        elif text.startswith("--", i):
            j = text.find("\n", i)
            j = n if j < 0 else j
            i = j if text[j - 1:j] != "\r" else j - 1
        elif text.startswith("/*", i):
            j = text.find("*/", i + 2)
            i = n if j < 0 else j + 2
        else:
            out.append(c)
            i += 1
    return "".join(out)


def word_at(text: str, i: int, word: str) -> bool:
    end = i + len(word)
    return (text[i:end].lower() == word and (i == 0 or not WORD.match(text[i - 1]))
            and (end >= len(text) or not WORD.match(text[end])))


def select_items(text):
    if text is None:
        return []
    s = strip_comments(text)
    depth, i, n = 0, 0, len(s)
    start = cuts = None
    while i < n:
        c = s[i]
        if c in "'`":
            j = i + 1
            while j < n:
                if s[j] == c:
                    if j + 1 < n and s[j + 1] == c:
                        j += 2
                        continue
                    break
                j += 1
            i = j + 1
            continue
        if start is None:
            if depth == 0 and word_at(s, i, "select"):
                start, cuts = i + 6, []
                i += 6
                continue
        elif depth == 0 and (word_at(s, i, "from") or c == ";"):
            cuts.append(i)
            break
        elif depth == 0 and c == ",":
            cuts.append(i)
        depth += 1 if c == "(" else -1 if c == ")" else 0
        i += 1
    if start is None:
        return []
    if not cuts or (cuts[-1] < n and s[cuts[-1]] == ","):
        cuts.append(n)
    items, prev = [], start
    for k, cut in enumerate(cuts):
        item = s[prev:cut].strip()
        if k == 0:
            item = re.sub(r"(?i)^distinct(?![\w])\s*", "", item).strip()
        items.append(item)
        prev = cut + 1
    return [x for x in items if x]


def references(text):
    out, i, n = [], 0, len(text)
    while i < n:
        c = text[i]
        if c in "'`":
            j = i + 1
            while j < n:
                if text[j] == c:
                    if j + 1 < n and text[j + 1] == c:
                        j += 2
                        continue
                    break
                j += 1
            i = j + 1
            continue
        m = re.compile(r"[\w]+(?:\.[\w]+)*").match(text, i)
        if m and (i == 0 or not re.match(r"[\w.]", text[i - 1])):
            name, end = m.group(0), m.end()
            after_as = re.search(r"(?i)(?<![\w.])as\s+$", text[:i])
            followed = re.match(r"\s*\(|\.", text[end:])
            if not after_as and not followed and name.lower() not in KEYWORDS and not re.fullmatch(r"[0-9]+(\.[0-9]+)*", name):
                out.append(name.split(".")[-1])
            i = end
            continue
        i += 1
    return out


def item_source(item):
    if re.match(r"(?i)^(try_)?cast\s*\(", item):
        open_at, depth = item.index("("), 0
        close = None
        for j in range(open_at + 1, len(item)):
            if item[j] == "(":
                depth += 1
            elif item[j] == ")":
                if depth == 0:
                    close = j
                    break
                depth -= 1
        refs = references(item[open_at + 1:close])
        return refs[0] if refs else None
    if re.match(r"(?i)^case(?![\w])", item):
        m = re.search(r"(?is)(?<![\w.])when(?![\w])(.*)$", item)
        refs = references(m.group(1)) if m else []
        return refs[0] if refs else None
    if re.fullmatch(r"(?:[\w]+\s*\.\s*)*\*", item):
        return "*"
    refs = references(item)
    return refs[0] if refs else None


def test_items_and_sources_match_python_reading(spark, data_root):
    for folder in ("sf0.01", "odd"):
        scripts = scripts_table(Lake(spark, f"{data_root}/{folder}").table("sql_scripts"))
        rows = scripts.collect()
        got_items = {}
        for r in L.select_items(scripts).collect():
            got_items.setdefault(r["query_id"], []).append((r["pos"], r["item"]))
        got_cols = {r["query_id"]: r["columns"] for r in L.selected_columns(scripts).collect()}
        for r in rows:
            expected = select_items(r["sql_text"])
            assert [t for _, t in sorted(got_items.get(r["query_id"], []))] == expected, r["query_id"]
            if expected:
                cols = [c for c in (item_source(x) for x in expected) if c is not None]
                assert got_cols[r["query_id"]] == cols, r["query_id"]
            else:
                assert r["query_id"] not in got_cols


def output_name(item):
    m = re.search(r"(?is)(?<![\w.])as\s+([\w]+)$", item)
    depth = item.count("(") - item.count(")")
    if m and depth == 0:
        return m.group(1)
    if re.fullmatch(r"[\w]+(?:\.[\w]+)*", item) and item.lower() not in KEYWORDS \
            and not re.fullmatch(r"[0-9]+(\.[0-9]+)*", item):
        return item.split(".")[-1]
    return None


def is_reference(name):
    return name.lower() not in KEYWORDS and not re.fullmatch(r"[0-9]+(\.[0-9]+)*", name)


def renames(item):
    """(source, alias) made by one item, or None."""
    if re.match(r"(?i)^(try_)?cast\s*\(", item):
        src = item_source(item)
        open_at, depth, close = item.index("("), 0, None
        for j in range(open_at + 1, len(item)):
            if item[j] == "(":
                depth += 1
            elif item[j] == ")":
                if depth == 0:
                    close = j
                    break
                depth -= 1
        alias = None
        if close is not None:
            m = re.search(r"(?is)(?<![\w.])as\s+([\w]+)$", item[close + 1:])
            alias = m.group(1) if m else None
        return (src, alias) if src and alias and src != alias else None
    if re.match(r"(?i)^case(?![\w])", item):
        m = re.match(r"(?is)^case\s+when\s+((?:[\w]+\.)*([\w]+))\s+is\s+null\s+then\s+null\b"
                     r".*(?<![\w.])end\s+as\s+([\w]+)$", item)
        if m and is_reference(m.group(1)) and m.group(2) != m.group(3):
            return (m.group(2), m.group(3))
        return None
    m = re.match(r"(?is)^((?:[\w]+\.)*([\w]+))\s+as\s+([\w]+)$", item)
    if m and is_reference(m.group(1)) and m.group(2) != m.group(3):
        return (m.group(2), m.group(3))
    return None


def snake(name):
    return re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)).lower()


def test_renames_and_output_names_match_python_reading(spark, data_root):
    scripts = scripts_table(Lake(spark, f"{data_root}/sf0.01").table("sql_scripts"))
    rows = scripts.collect()
    got_maps = {r["query_id"]: r["aliases"] for r in L.alias_map(scripts).collect()}
    got_collisions = {(r["query_id"], r["snake_name"]): r["names"] for r in L.snake_case_collisions(scripts).collect()}
    exp_collisions = {}
    for r in rows:
        items = select_items(r["sql_text"])
        pairs = [renames(x) for x in items]
        expected = {}
        for p in pairs:
            if p:
                expected[p[0]] = p[1]
        assert got_maps.get(r["query_id"]) == (expected or None), r["query_id"]
        names = sorted({n for n in (output_name(x) for x in items) if n is not None})
        groups = {}
        for n in names:
            groups.setdefault(snake(n), set()).add(n)
        for s, ns in groups.items():
            if len(ns) > 1:
                exp_collisions[(r["query_id"], s)] = sorted(ns)
    assert got_collisions == exp_collisions


def test_view_changes_match_python_reading(spark, data_root):
    for folder in ("sf0.01", "odd"):
        df = Lake(spark, f"{data_root}/{folder}").table("sql_scripts").withColumnRenamed("script_id", "query_id")
        targets = {r["query_id"]: r["target_object"] for r in L.table_lineage(scripts_table(df.withColumnRenamed("query_id", "script_id"))).collect()}
        newest, expected = {}, []
        for r in sorted(df.collect(), key=lambda r: (r["modified_ts"], r["query_id"])):
            items, target = select_items(r["sql_text"]), targets[r["query_id"]]
            if not items or target is None or any(item_source(x) == "*" for x in items):
                continue
            names = {n.lower() for n in map(output_name, items) if n is not None}
            before = newest.get(target.lower())
            if before:
                for change, left in (("added", names - before[1]), ("dropped", before[1] - names)):
                    expected += [(r["query_id"], before[0], target.lower(), n, change) for n in left]
            newest[target.lower()] = (r["query_id"], names)
        assert sorted(tuple(r) for r in L.view_changes(df).collect()) == sorted(expected)
        assert expected
