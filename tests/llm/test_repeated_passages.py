"""Repeated passages against looking up every run of words. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest

from lakeaudit.llm import repeated_passages as rp
from lakeaudit.llm.common import read_table

SCHEMA = "doc_id long, text string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def look_up_all_runs(rows: list[tuple]) -> dict[tuple, tuple]:
    """Words, removed words and words left of each row ``(doc_id, text)``."""
    smallest: dict[tuple, int] = {}
    for i, text in rows:
        words = words_of(text)
        for at in range(len(words) - 49 if i is not None else 0):
            run = tuple(words[at : at + 50])
            smallest[run] = min(i, smallest.get(run, i))
    out = {}
    for i, text in rows:
        words = words_of(text)
        gone = set()
        for at in range(len(words) - 49 if i is not None else 0):
            if smallest[tuple(words[at : at + 50])] < i:
                gone.update(range(at, at + 50))
        out[i, text] = len(words), len(gone), [w for k, w in enumerate(words) if k not in gone]
    return out


def agree(df, rows: list[tuple]) -> None:
    expected = look_up_all_runs(rows)
    found = rp.remove_repeated_passages(df).select("doc_id", "text", "n_words", "n_removed").collect()
    assert sorted((r["doc_id"] or -1, r["n_words"], r["n_removed"], words_of(r["text"])) for r in found) == sorted(
        (i or -1, *expected[i, text]) for i, text in rows
    )


@pytest.fixture(params=[10**6, 400], ids=["groups", "crowded"])
def group_words(request, monkeypatch):
    monkeypatch.setattr(rp, "GROUP_WORDS", request.param)


def test_equals_looking_up_all_runs(spark, group_words):
    choose = random.Random(11)
    passages = [[f"{choose.choice('abcdefgh')}{choose.randrange(30)}" for _ in range(choose.randrange(45, 120))] for _ in range(12)]
    passages += [["same"] * 70, ["to", "and", "fro"] * 30]
    rows = []
    for i in choose.sample(range(1000), 150):
        words = []
        for _ in range(choose.randrange(4)):
            one = choose.choice(passages)
            words += one[choose.randrange(20) :] if choose.random() < 0.5 else one
            words += [f"own{i}"] * choose.randrange(3)
        rows.append((i, choose.choice([" ", "\n", " \t "]).join(words)))
    agree(spark.createDataFrame(rows, SCHEMA), rows)


def test_groups_are_never_split(monkeypatch):
    passage = b" ".join(b"w%d" % i for i in range(60))
    rows = [(p, i, i, 0, passage + b" p%d" % p) for p in range(5) for i in range(2500)]
    names = ["prefix", "doc_id", "text_key", "start", "passage"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    table = pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kinds, strict=True)], names)
    monkeypatch.setattr(rp, "SORTED_BYTES", 100_000)
    found = pa.Table.from_batches(rp.search_groups(iter(table.to_batches(1700)))).to_pylist()
    assert sorted((r["doc_id"], r["start"], r["stop"]) for r in found) == sorted((i, 0, 61) for _ in range(5) for i in range(1, 2500))


def test_query_equals_looking_up_all_runs(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    expected = look_up_all_runs([(r["doc_id"], r["text"]) for r in docs.collect()])
    found = rp.corpus_repeated_passages(spark, sf0001).collect()
    assert {(r["doc_id"], r["n_words"], r["n_removed"], r["kept_sha256"]) for r in found} == {
        (i, n, gone, hashlib.sha256(" ".join(left).encode()).hexdigest()) for (i, _), (n, gone, left) in expected.items()
    }
    assert any(r["n_removed"] for r in found)


def test_odd_rows(spark, odd_docs, clashing_docs, no_docs):
    more = spark.createDataFrame([(8, "word " * 49, "en", "web", 1), (9, "word " * 50, "en", "web", 1)], odd_docs.schema)
    docs = odd_docs.union(more)
    agree(docs, [(r["doc_id"], r["text"]) for r in docs.collect()])
    found = rp.remove_repeated_passages(clashing_docs)
    assert sorted(found.columns) == sorted({*clashing_docs.columns, "n_removed"})
    assert found.count() == clashing_docs.count() and rp.remove_repeated_passages(no_docs).isEmpty()


def test_layout_around_removed_words_stays(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"{passage}"), (2, f"A  first line.\n{passage}\n\n\tThe end. ")]
    left = rp.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).filter("doc_id = 2").first()
    assert (left["text"], left["n_removed"]) == ("A  first line.\n\n\tThe end.", 60)
