"""Near duplicates, repeated lines and benchmark leaks against plain Python versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import re
from itertools import combinations

import pytest

from lakeaudit.llm.common import read_table
from lakeaudit.llm.decontamination import leaked_items
from lakeaudit.llm.line_windows import remove_repeated_lines
from lakeaudit.llm.near_duplicates import group_near_duplicates

SCHEMA = "doc_id long, text string"


def shingle_set(text: str | None, length: int) -> frozenset:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if len(words) < length:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + length]) for i in range(len(words) - length + 1))


def all_pairs_components(rows: list[tuple], length: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable id of each document, by comparing all pairs."""
    sets = {i: shingle_set(t, length) for i, t in rows}
    root = {i: i for i in sets}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.mark.parametrize("length", [4, 5])
def test_components_equal_those_of_all_pairs(spark, sf0001, length):
    docs = read_table(spark, sf0001, "documents")
    expected = all_pairs_components([(r["doc_id"], r["text"]) for r in docs.collect()], length)
    found = group_near_duplicates(docs, length).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_chains_and_crowds_of_near_copies(spark):
    base = [f"w{i}" for i in range(120)]
    chain = [(i, " ".join([*base[4 * i :], *(f"x{k}" for k in range(4 * i))])) for i in range(12)]
    crowd = [(100 + i, " ".join([*(f"c{k}" for k in range(100)), f"end{i}"])) for i in range(300)]
    copies = [(500 + i, "the same text in many places at once") for i in range(300)]
    # They share half of their words: they meet in buckets, but are no near copies.
    halves = [(900 + i, " ".join([*(f"h{k}" for k in range(60)), *(f"h{i}-{k}" for k in range(30))])) for i in range(60)]
    rows = [*chain, *crowd, *copies, *halves]
    found = group_near_duplicates(spark.createDataFrame(rows, SCHEMA), 4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == all_pairs_components(rows, 4)


def test_texts_that_share_an_id_keep_their_own_links(spark):
    texts = {name: " ".join(f"{name}{k}" for k in range(60)) for name in "abc"}
    rows = [(5, texts["a"]), (5, texts["b"]), (5, texts["c"]), (5, texts["a"])]
    rows += [(n, f"{texts[name]} end") for n, name in ((3, "a"), (4, "b"), (9, "c"))]
    found = group_near_duplicates(spark.createDataFrame(rows, SCHEMA), 4).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(3, 3), (4, 4), (5, 3), (5, 3), (5, 4), (5, 5), (9, 5)]


def test_near_duplicates_of_odd_rows(clashing_docs, no_docs):
    rows = group_near_duplicates(clashing_docs).collect()
    assert len(rows) == 11
    assert all(r["component_id"] == r["doc_id"] for r in rows)
    assert all(r["kept"] for r in rows)
    assert {r["n_shingles"] for r in rows if r["doc_id"] in (1, 2, 3)} == {0}
    assert group_near_duplicates(no_docs).isEmpty()


def line_units(text: str) -> list[tuple[int, bool, str]]:
    """Line number, whether it is the whole line, and text of each unit."""
    piece = r"(?s).{1,79}?(?:[.!?]+[ \t\n\x0b\f\r]+|[。！？]+)|.{80}[^ \t\n\x0b\f\r]{0,40}[ \t\n\x0b\f\r]*|.+"
    return [
        (i, len(line) <= 100, x)
        for i, line in enumerate(text.split("\n"))
        for x in ([line] if len(line) <= 100 else re.findall(piece, line))
    ]


def without_repeats(rows: list[tuple]) -> dict[int, tuple[str, int]]:
    """Text that is left and lines that lost something, reading all units in order."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        units = line_units(text)
        bare = [re.sub("[\r\t]", " ", x).strip(" ") for _, _, x in units]
        filled = [i for i, x in enumerate(bare) if x]
        windows = list(zip(filled, filled[1:], filled[2:]))
        for i in range(len(units) - 2):
            if all(w for _, w, _ in units[i : i + 3]) and bare[i : i + 3].count("") == 1:
                windows.append((i, i + 1, i + 2))
        gone = set()
        for window in sorted(windows):
            place = (doc_id, units[window[0]][0])
            if seen.setdefault(tuple(bare[i] for i in window), place) != place:
                gone |= set(range(window[0], window[-1] + 1))
        left: dict[int, str] = {}
        for i, (line, _, x) in enumerate(units):
            if i not in gone:
                left[line] = left.get(line, "") + x
        out[doc_id] = ("\n".join(left.values()), len({units[i][0] for i in gone}))
    return out


def test_passages_in_one_or_two_lines_are_found(spark):
    sentences = [f"Sentence {i} of this passage says something that no other text has said before." for i in range(5)]
    unbroken = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, f"one\n{' '.join(sentences)}\n\n{unbroken}\nfirst end"),
        (2, f"two\n\n{' '.join(sentences)}\n\nsecond end"),
        (3, f"three\n{unbroken}\nthird end"),
        (4, "a\n\nb\n\nc\n4"),
        (5, "5\na\nb\n\n\nc"),
    ]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: rows[0][1], 2: "two\n\n\nsecond end", 3: "three\nthird end", 4: rows[3][1], 5: "5"}


def test_repeated_lines_equal_a_reading_in_order(spark, sf0001):
    passage = "first line of it\nsecond line\n\nfourth line"
    rows = [
        (1, f"start\n{passage}\nend of one"),
        (2, f"{passage}\nend of two"),
        (3, f"a\nb\nc\nd\n{passage}\n{passage}"),
        (4, passage),
        (5, "a\nb\nc\r\nd"),
        (6, "\n\n\n\n\n"),
        (7, "first line of it\nsecond line"),
    ]
    rows += [(100 + r["doc_id"], r["text"]) for r in read_table(spark, sf0001, "documents").collect() if r["text"] is not None]
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["text"], r["lines_removed"]) for r in found} == without_repeats(rows)
    assert sum(r["lines_removed"] for r in found) > 10


def test_repeated_lines_of_odd_rows(odd_docs, clashing_docs, no_docs):
    left = remove_repeated_lines(clashing_docs)
    assert left.columns == [*(c for c in clashing_docs.columns if c != "lines_removed"), "lines_removed"]
    assert sorted(map(repr, left.select(odd_docs.columns).collect())) == sorted(map(repr, odd_docs.collect()))
    assert remove_repeated_lines(no_docs).isEmpty()


ITEM = "A train from Dover covers 120 miles in 3 hours, so how far does the train from Dover travel in 7 hours at that speed?"


@pytest.mark.parametrize(
    "text, leaked, changed",
    [
        (ITEM, True, False),
        (f"Some words before. {ITEM} And some words after it.", True, False),
        (ITEM.replace("120", "95").replace("Dover", "Leeds").replace("miles", "km"), True, True),
        (f"Question : {ITEM}", True, False),
        (ITEM.replace(",", " ,").replace("?", " ?"), True, False),
        (ITEM.replace("how far does", "how far then does"), True, False),
        (ITEM.replace("Dover", "Leeds", 1), False, None),  # one name of the item cannot stand for two
        ("A train from Dover is late today, and nobody knows how far it will travel.", False, None),
    ],
)
def test_leaks_with_other_values(spark, text, leaked, changed):
    docs = spark.createDataFrame([(1, text), (2, "a text that has nothing to do with any question at all")], SCHEMA)
    found = leaked_items(docs, spark.createDataFrame([(9, ITEM)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["changed_values"]) for r in found] == ([(1, 9, changed)] if leaked else [])


APPLES = (
    "Anna has 12 apples and buys 7 more. Anna then gives 5 apples to each of her 2 friends. "
    "The rest of the apples stay in the box. The box is full. How many apples are left?"
)


@pytest.mark.parametrize(
    "text, leaked, changed",
    [
        (APPLES.replace("Anna", "Ben"), True, True),
        (APPLES.replace("The rest", "This rest"), True, False),  # no name: it need not change throughout
        (APPLES.replace("Anna", "Ben", 1), False, None),
    ],
)
def test_leaks_with_names_that_begin_sentences(spark, text, leaked, changed):
    docs = spark.createDataFrame([(1, text)], SCHEMA)
    found = leaked_items(docs, spark.createDataFrame([(9, APPLES)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["changed_values"]) for r in found] == ([(1, 9, changed)] if leaked else [])


def test_all_verbatim_items_are_found(spark, sf001):
    docs, items = read_table(spark, sf001, "documents"), read_table(spark, sf001, "benchmark")
    plain = lambda text: " ".join((text or "").split())
    questions = [(r["item_id"], plain(r["text"])) for r in items.collect() if len(plain(r["text"]).split()) >= 8]
    held = {(r["doc_id"], i) for r in docs.collect() for i, q in questions if q in plain(r["text"])}
    found = {(r["doc_id"], r["item_id"]) for r in leaked_items(docs, items).collect()}
    assert held and held <= found
    assert len({d for d, _ in found}) <= 2 * len({d for d, _ in held})


def test_leaks_of_odd_rows(spark, clashing_docs, no_docs):
    items = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (None, "a row without an id", "x"), (3, "one two three", "x"), (3, "one two three", "x")],
        "item_id long, text string, doc_id string",
    )
    found = {(r["doc_id"], r["item_id"]) for r in leaked_items(clashing_docs, items).collect()}
    assert (4, 3) in found and not {d for d, _ in found} & {1, 2, 3, 5, 7}
    assert leaked_items(no_docs, items).isEmpty()
    assert leaked_items(clashing_docs, items.limit(0)).isEmpty()
