"""Spelling variants against comparing all pairs of words. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from lakeaudit.llm.spelling_variants import group_spellings, neighbourhood

SCHEMA = "doc_id long, text string"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def compare_all_words(texts: list[str | None]) -> dict[str, tuple]:
    """``form, root, n, n_near, form_n`` of each word."""
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in Counter(runs).items() if len(w) >= 5 and k >= 3}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def agree(df, texts: list[str | None]) -> dict[str, tuple]:
    rows = df.collect()
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert len(found) == len(rows) and found == compare_all_words(texts)
    return found


def test_equals_comparing_all_words(spark):
    choose = random.Random(13)
    letters = "abéÿÀstXY×"
    usual = ["".join(choose.choice(letters) for _ in range(choose.randrange(4, 9))) for _ in range(60)]
    texts = []
    for _ in range(300):
        words = []
        for _ in range(40):
            word = choose.choice(usual[: choose.choice([3, 10, 60])])
            for _ in range(choose.choice([0, 0, 0, 1, 1, 2])):
                at = choose.randrange(len(word) + 1)
                word = word[:at] + choose.choice(["", *letters]) + word[at + choose.randrange(2) :]
            words.append(word)
        texts.append(choose.choice([" ", "1", "-", "Ÿ", "\n"]).join(words))
    found = agree(group_spellings(spark.createDataFrame(list(enumerate(texts)), SCHEMA)), texts)
    assert any(form for form, *_ in found.values())


def test_long_chain_of_forms(spark):
    chain = ["a" * i + "b" * (12 - i) for i in range(10)]
    texts = [" ".join([w] * (3 << i)) for i, w in enumerate(chain)]
    found = agree(group_spellings(spark.createDataFrame(list(enumerate(texts)), SCHEMA)), texts)
    assert {v[1] for v in found.values()} == {chain[-1]}


def test_odd_rows(spark, odd_docs, clashing_docs, no_docs):
    texts = [r["text"] for r in odd_docs.collect()] * 3
    docs = odd_docs.union(odd_docs).union(odd_docs)
    agree(group_spellings(docs), texts)
    agree(group_spellings(clashing_docs.union(clashing_docs).union(clashing_docs)), texts)
    assert group_spellings(no_docs).isEmpty()


def test_neighbourhood_is_complete():
    around = neighbourhood("0120")
    assert all(one_edit("0120", x) for x in around - {"0120"}) and {"012", "00120", "0770"[:3] + "0"} - around == {"0770"}
    assert len(around) == 1 + 4 + 4 * 7 + (4 * 7 + 8)
