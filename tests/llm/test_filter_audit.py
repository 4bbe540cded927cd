"""The audit of filters against running every order one document at a time. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from lakeaudit.llm.common import read_table
from lakeaudit.llm.filter_audit import audit_filters

COLUMNS = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()


def run_every_order(docs: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    """Docs are ``(doc_id, text, source)``."""
    smallest = {}
    for i, text, _ in docs:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    parts = defaultdict(list)
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and smallest[text] < i,
        }
        parts[source or ""].append(({f for f in failed if failed[f]}, *labels.get(i, (0, 0))))
    out, shares = {}, defaultdict(int)
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                shares[part, f] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in r[0] for r in rows) - len(gone), sum(r[0] == {f} for r in rows),
                    sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone),
                )
    return {(p, o, s): (*v, shares[p, o[s - 1]]) for (p, o, s), v in out.items()}


def found(df) -> dict[tuple, tuple]:
    rows = df.collect()
    out = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in COLUMNS) for r in rows}
    assert len(out) == len(rows)
    return out


def test_equals_running_every_order(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    expected = run_every_order(
        [tuple(r) for r in docs.select("doc_id", "text", "source").collect()],
        {r["doc_id"]: (r["quality"], r["toxic"]) for r in labels.collect()},
    )
    assert found(audit_filters(docs, labels)) == expected


def test_copies_across_parts_and_odd_rows(spark, odd_docs, clashing_docs, no_docs):
    choose = random.Random(5)
    texts = [None, "", "A SHORT TEXT", "price: 5 $", "word " * 60, " ".join(f"w{i}" for i in range(60))]
    rows = [(choose.choice([None, *range(40)]), choose.choice(texts), choose.choice([None, "", "web", "books"])) for _ in range(200)]
    marks = {i: (i % 2, i % 3) for i in range(0, 40, 2)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert found(audit_filters(docs, labels)) == run_every_order(rows, marks)
    odd = run_every_order([(r["doc_id"], r["text"], r["source"]) for r in odd_docs.collect()], marks)
    assert found(audit_filters(odd_docs, labels)) == odd == found(audit_filters(clashing_docs, labels))
    assert audit_filters(no_docs, labels).isEmpty()
    assert all(v[4] == v[5] == 0 for v in found(audit_filters(docs, labels.limit(0))).values())
